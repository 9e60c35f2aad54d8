"""Spark session setup, and shared checkpoint and scratch storage that lets jobs survive executor loss."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from skyledger.sources.files import StorageDirectory

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# Rows consist largely of hex IDs, which Zstandard compresses by half and Snappy (Spark's default) does not compress.
PARQUET_CODEC = "zstd"

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A warehouse run compiles far more than the default 100 classes, many of them repeatedly.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Listing a few months of daily partitions on the driver is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_CHECKPOINT_SETUP_LOCK = threading.Lock()


def build_session(
    master: str | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If `master` is omitted, the one passed to spark-submit is used.

    If a session is already active, only settings that are modifiable at runtime and not yet set are applied.
    """
    if active_session := SparkSession.getActiveSession():
        for key, value in {**DEFAULT_SPARK_CONF, **(extra_conf or {})}.items():
            if (
                active_session.conf.isModifiable(key)
                and active_session.conf.get(key, None) is None
            ):
                active_session.conf.set(key, value)
        return active_session
    builder = SparkSession.builder.appName("skyledger").config(
        map={**DEFAULT_SPARK_CONF, **(extra_conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    with _CHECKPOINT_SETUP_LOCK:
        current_dir = sc.getCheckpointDir()
        if configured_dir and not (
            current_dir
            and StorageDirectory(spark, configured_dir).contains(current_dir)
        ):
            sc.setCheckpointDir(configured_dir)
        elif current_dir is None:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
                )
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="skyledger-"))
        return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create a temporary directory in shared storage that lasts until the application exits."""
    return StorageDirectory(spark, get_checkpoint_dir(spark)).make_temporary(
        f"{prefix}-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to shared storage, so that reusing it avoids recomputation and returns the same rows."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def write_scratch_table(df: DataFrame) -> DataFrame:
    """Write `df` to scratch Parquet and read it back. Prefer this to `materialize` in loops and for partial reads.

    Parquet supports column pruning and predicate pushdown. It also has accurate size statistics, whereas a
    checkpoint inherits its plan's size estimate, which every join multiplies until planning takes minutes.
    """
    path = f"{create_scratch_dir(df.sparkSession, 'pass')}/rows"
    df.write.parquet(path, compression=PARQUET_CODEC)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_in_parallel(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent Spark jobs concurrently and return their results in submission order.

    Waits for all jobs to finish before raising the first error, if any.
    """
    with ThreadPoolExecutor(max_workers=max(len(jobs), 1)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
