"""Run streaming jobs on live files or on a replay of stored feeds."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce
from typing import ClassVar, Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyledger.session import (
    PARQUET_CODEC,
    run_in_parallel,
    materialize,
    create_scratch_dir,
)
from skyledger.sources.feeds import (
    FeedReader,
    get_ingestion_time_column,
    read_feed_stream,
)
from skyledger.sources.files import StorageDirectory


class StreamJob(Protocol):
    """A streaming job that receives one DataFrame per feed in each micro-batch, in the order of `feeds`."""

    feeds: ClassVar[tuple[str, ...]]

    def apply(self, batch_key: str, *feed_dfs: DataFrame) -> None:
        """Process one micro-batch. `batch_key` identifies the batch and is stable across Spark retries."""

    def read(self) -> DataFrame:
        """Return the job's current result."""


def start_stream(
    job: StreamJob,
    streams: Mapping[str, DataFrame],
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming job, resuming from `checkpoint`.

    A micro-batch is triggered every `interval`, such as "1 minute". Without an interval, the query processes
    all available data and stops.
    """
    tagged_streams = [
        streams[name].select(F.struct("*").alias(name)) for name in job.feeds
    ]
    union_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        tagged_streams,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        feed_dfs = [
            batch_df.filter(F.isnotnull(name)).select(f"{name}.*") for name in job.feeds
        ]
        job.apply(f"{checkpoint}#{batch_id}", *feed_dfs)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        union_df.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


def replay(
    job: StreamJob, feeds: FeedReader, *, by_arrival: bool = False, deliveries: int = 3
) -> DataFrame:
    """Replay a copy of the stored feeds through a job and return its result.

    The copy is split into `deliveries` micro-batches of roughly equal size, by `ingest_seq` or, with `by_arrival`,
    by ingestion time. The stream stops after each one and resumes from its checkpoint for the next. A backfill
    needs no copy: point `start_stream` at the stored files.
    """
    spark = feeds.spark
    replay_dir = StorageDirectory(spark, create_scratch_dir(spark, "replay"))

    def stage_feed(name: str) -> None:
        order_by = get_ingestion_time_column(name) if by_arrival else "ingest_seq"
        _split_into_micro_batches(
            feeds.read(name),
            order_by,
            deliveries,
            f"{replay_dir.location}/pending/{name}",
        )

    run_in_parallel(spark, *[partial(stage_feed, name) for name in job.feeds])
    streams = {
        name: read_feed_stream(spark, name, replay_dir.make(f"landed/{name}"))
        for name in job.feeds
    }
    for batch_index in range(deliveries):
        for name in job.feeds:
            if replay_dir.has(pending_path := f"pending/{name}/delivery={batch_index}"):
                replay_dir.rename(pending_path, f"landed/{name}/{batch_index}")
        start_stream(
            job, streams, f"{replay_dir.location}/checkpoint"
        ).awaitTermination()
    return job.read()


def _split_into_micro_batches(
    df: DataFrame, order_by: str, deliveries: int, location: str
) -> None:
    quantiles = [(i + 1) / deliveries for i in range(deliveries)]
    bounds = materialize(df.agg(F.percentile_approx(order_by, quantiles, 100))).scalar()
    exceeds_bound = [
        (F.col(order_by) > F.col("_bounds")[i]).cast("int")
        for i in range(deliveries - 1)
    ]
    batched_df = df.withColumn("_bounds", bounds).withColumn(
        "delivery", sum(exceeds_bound, F.lit(0))
    )
    spark = df.sparkSession

    def write_batch(batch_index: int, row_count: int) -> None:
        # Write about one file per core to simulate parallel producers, without a shuffle.
        writer = (
            batched_df.filter(F.col("delivery") == batch_index).select(df.columns).write
        )
        writer = writer.option(
            "maxRecordsPerFile", row_count // spark.sparkContext.defaultParallelism + 1
        )
        writer.parquet(f"{location}/delivery={batch_index}", compression=PARQUET_CODEC)

    run_in_parallel(
        spark,
        *[
            partial(write_batch, *row)
            for row in batched_df.groupBy("delivery").count().dropna().collect()
        ],
    )
