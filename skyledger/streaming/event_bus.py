"""Event bus monitoring: hourly traffic metrics and message bursts per routing key."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta
from typing import ClassVar

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.measures import total
from skyledger.functions.temporal import utc_timestamp_lit, start_of_hour, time_bucket
from skyledger.functions.text import clean_text
from skyledger.model.spec import ColumnSpec, TableSpec, text, time
from skyledger.operators.merge import filter_new_rows
from skyledger.plans.loads import clustered, merge_with_combiner
from skyledger.plans.silver.events import slv_flight_events
from skyledger.session import materialize
from skyledger.sources.feeds import INGESTION_ORDER, EVENTS
from skyledger.sources.tables import Table
from skyledger.sources.warehouse import Warehouse

_VOLUME_METRICS = ("deliveries", "event_count", "total_bytes", "late_deliveries")

HOURLY_TRAFFIC = TableSpec(
    "gold",
    "live_bus_traffic",
    (
        time("window_start", required=True),
        text("producer_system"),
        text("consumer_system"),
        *(ColumnSpec(name, "bigint", required=True) for name in _VOLUME_METRICS),
    ),
    key=("window_start", "producer_system", "consumer_system"),
    dated_by="window_start",
)

BURSTS = TableSpec(
    "gold",
    "live_message_bursts",
    (
        text("message_key", required=True),
        time("burst_start", required=True),
        time("burst_end", required=True),
        ColumnSpec("message_count", "bigint", required=True),
    ),
    key=("message_key", "burst_start"),
    dated_by="burst_end",
)


def _aggregate_exactly_once(
    warehouse: Warehouse,
    target: TableSpec,
    batch_id: str,
    df: DataFrame,
    merge_fn: Callable[[Table, DataFrame, datetime], None],
) -> None:
    """Call `merge_fn` with the target table, the unprocessed rows and the batch's earliest ingestion time.

    Processed rows are tracked by `ingest_seq`. A replayed row keeps its original ingestion time, so deduplication
    only searches the batch's time range. The tracking table is written after the target, which skips batches it
    has already committed, so a failure between the two writes neither loses nor double-counts rows.
    """
    columns = (ColumnSpec("ingest_seq", "bigint"), time("ingested_ts"))
    processed_table = warehouse.table(
        TableSpec(
            target.layer, f"{target.name}_counted", columns, dated_by="ingested_ts"
        )
    )
    df = materialize(df.distinct())
    bounds_df = df.agg(
        F.min("ingested_ts"),
        F.max("ingested_ts"),
        F.collect_set(processed_table.period_column()),
    )
    min_ts, max_ts, partitions = bounds_df.first()
    if not partitions:
        return
    processed_df = processed_table.read(partitions).filter(
        F.col("ingested_ts").between(
            utc_timestamp_lit(min_ts), utc_timestamp_lit(max_ts)
        )
    )
    new_df = filter_new_rows(processed_df, df, ["ingest_seq"])
    target_table = warehouse.table(target)
    if target_table.properties.last_batch != batch_id:
        merge_fn(target_table, new_df, min_ts)
    processed_table.write(clustered(processed_table, new_df))


@dataclass(frozen=True)
class BusTrafficStream:
    """Aggregates valid deliveries by event-time hour, producer and consumer.

    Resends count as separate deliveries; replays are deduplicated. A delivery ingested more than `late_after`
    after its event time is counted as late, but is still included in its event-time hour.
    """

    feeds: ClassVar = (EVENTS,)
    warehouse: Warehouse
    late_after: timedelta = timedelta(hours=1)

    def apply(self, batch_id: str, messages: DataFrame) -> None:
        is_late = F.col("ingested_ts") - F.col("event_timestamp") > F.lit(
            self.late_after
        )
        deliveries_df = (
            slv_flight_events(messages)
            .valid_rows()
            .select(
                *INGESTION_ORDER,
                start_of_hour("event_timestamp").alias("window_start"),
                "producer_system",
                "consumer_system",
                F.lit(1).alias("deliveries"),
                "event_count",
                F.col("message_size_bytes").alias("total_bytes"),
                is_late.cast("int").alias("late_deliveries"),
            )
        )

        def aggregate_traffic(df: DataFrame) -> DataFrame:
            return df.groupBy(*HOURLY_TRAFFIC.key).agg(
                *[total(name).alias(name) for name in _VOLUME_METRICS]
            )

        def merge_traffic(table: Table, new_df: DataFrame, _: datetime) -> None:
            merge_with_combiner(
                table, aggregate_traffic(new_df), aggregate_traffic, batch_id
            )

        _aggregate_exactly_once(
            self.warehouse, HOURLY_TRAFFIC, batch_id, deliveries_df, merge_traffic
        )

    def read(self) -> DataFrame:
        return self.warehouse.read(HOURLY_TRAFFIC)


@dataclass(frozen=True)
class MessageBurstStream:
    """Sessionizes each routing key's messages into bursts separated by gaps longer than `max_pause`.

    Messages in the same `max_pause`-wide time bucket always belong to one burst, so they are pre-aggregated before
    the shuffle. By default a hot key then contributes two rows per hour to its window, regardless of its volume.
    """

    feeds: ClassVar = (EVENTS,)
    warehouse: Warehouse
    max_pause: timedelta = timedelta(minutes=30)

    def apply(self, batch_id: str, messages: DataFrame) -> None:
        keyed_df = messages.select(
            *INGESTION_ORDER, clean_text("message_key").alias("message_key")
        ).dropna()

        def merge_bursts(
            table: Table, new_df: DataFrame, min_ingested_ts: datetime
        ) -> None:
            time_buckets = new_df.groupBy(
                "message_key",
                time_bucket("ingested_ts", int(self.max_pause.total_seconds())),
            )
            time_buckets = time_buckets.agg(
                F.min("ingested_ts").alias("burst_start"),
                F.max("ingested_ts").alias("burst_end"),
                F.count("*").alias("message_count"),
            ).select(*BURSTS.names)
            is_open = F.col("burst_end") >= utc_timestamp_lit(min_ingested_ts) - F.lit(
                self.max_pause
            )
            partitions = table.periods_of(table.read().filter(is_open))
            existing_df = table.read(partitions)
            merged_df = clustered(
                table,
                self._join_bursts(
                    existing_df.filter(is_open).unionByName(time_buckets)
                ),
            )
            table.write(
                existing_df.filter(~is_open).unionByName(merged_df),
                replacing=partitions,
                last_batch=batch_id,
            )

        _aggregate_exactly_once(
            self.warehouse, BURSTS, batch_id, keyed_df, merge_bursts
        )

    def read(self) -> DataFrame:
        return self.warehouse.read(BURSTS)

    def _join_bursts(self, intervals_df: DataFrame) -> DataFrame:
        window = Window.partitionBy("message_key").orderBy("burst_start")
        prev_max_end = F.max("burst_end").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_same_burst = F.col("burst_start") - prev_max_end <= F.lit(self.max_pause)
        with_starts_df = intervals_df.withColumn(
            "opened", F.when(~is_same_burst.eqNullSafe(True), F.col("burst_start"))
        )
        bursts = with_starts_df.withColumn(
            "burst_start", F.max("opened").over(window)
        ).groupBy(*BURSTS.key)
        return bursts.agg(
            F.max("burst_end").alias("burst_end"),
            F.sum("message_count").alias("message_count"),
        )
