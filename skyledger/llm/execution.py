"""Execution helpers for the corpus operators: Arrow batch processing and staging of intermediate tables."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from skyledger.session import create_scratch_dir
from skyledger.sources.files import StorageDirectory

Batches = Iterator[pa.RecordBatch]

# Keep slices small: per-character and per-word arrays use about 40 times the memory of the source text.
SLICE_BYTES = 1 << 20

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_shipped_app_ids: set[str] = set()
_ship_lock = threading.Lock()


def map_batches(df: DataFrame, func: Callable[[Batches], Batches], schema) -> DataFrame:
    """Run `mapInArrow`, first shipping this package so that it need not be installed on the executors."""
    _ship_package(df.sparkSession)
    return df.mapInArrow(func, schema)


def _ship_package(spark: SparkSession) -> None:
    sc = spark.sparkContext
    with _ship_lock:
        # A package imported from an archive was submitted with --py-files, so the executors already have it.
        if sc.applicationId in _shipped_app_ids or not _PACKAGE_DIR.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for source in _PACKAGE_DIR.rglob("*.py"):
                archive.writestr(
                    source.relative_to(_PACKAGE_DIR.parent).as_posix(),
                    source.read_bytes(),
                )
        code_dir = StorageDirectory(spark, create_scratch_dir(spark, "code"))
        zip_name = f"{_PACKAGE_DIR.name}-code.zip"
        code_dir.create(zip_name, zip_buffer.getvalue())
        sc.addPyFile(f"{code_dir.location}/{zip_name}")
        _shipped_app_ids.add(sc.applicationId)


def stage(df: DataFrame, location: str | None = None) -> DataFrame:
    """Materialize `df` as Parquet, by default in shared scratch storage, and read it back.

    Downstream steps can then recover from executor loss without this step's shuffle files, so those are cleaned
    up immediately.
    """
    spark = df.sparkSession
    location = location or f"{create_scratch_dir(spark, 'stage')}/rows"
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.option("parquet.block.size", 32 << 20).parquet(
            location, compression="zstd"
        )
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(location)


def split_ranges_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Yield consecutive (start, stop) ranges of total size at most `limit`. An oversized item gets its own range."""
    ends, start = np.cumsum(sizes), 0
    while start < len(sizes):
        stop = max(
            int(
                np.searchsorted(ends, ends[start] - sizes[start] + limit, side="right")
            ),
            start + 1,
        )
        yield start, stop
        start = stop


def iter_text_slices(
    batches: Batches, limit: int = SLICE_BYTES, column: str = "text"
) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Yield (slice, texts) pairs with at most `limit` bytes of text, never splitting a row. Null texts become ""."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for start, stop in split_ranges_by_size(sizes, limit):
            batch_slice = batch.slice(start, stop - start)
            yield batch_slice, batch_slice[column].fill_null("").cast(pa.string())


def batch_by_size[Item](
    items: Iterable[Item], size_fn: Callable[[Item], int], limit: int
) -> Iterator[list[Item]]:
    """Group consecutive items into lists, flushing each as soon as its total size reaches `limit`."""
    buffer, total_size = [], 0
    for item in items:
        buffer.append(item)
        total_size += size_fn(item)
        if total_size >= limit:
            yield buffer
            buffer, total_size = [], 0
    if buffer:
        yield buffer


def iter_rows(batches: Batches, chunk_size: int = 256) -> Iterator[dict]:
    """Yield rows as dictionaries, converting `chunk_size` rows at a time to bound memory use."""
    for batch in batches:
        for start in range(0, batch.num_rows, chunk_size):
            yield from batch.slice(start, chunk_size).to_pylist()
