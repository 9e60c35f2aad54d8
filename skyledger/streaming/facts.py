"""Streaming loads that update and link the flight, event and archive facts. The dimensions must be loaded first."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.temporal import utc_now
from skyledger.model import gold, silver
from skyledger.model.spec import ColumnSpec, TableSpec, text, time
from skyledger.operators.dedup import dedup_earliest, dedup_latest
from skyledger.operators.merge import (
    classify_insert_heavy_changes,
    classify_newer_changes,
)
from skyledger.operators.quality import filter_valid
from skyledger.operators.sizing import resolve_duplicate_keys
from skyledger.plans.gold.events import append_events, relink_late_events
from skyledger.plans.gold.flights import (
    LINEAGE_COLUMNS,
    quarantine_invalid_flights,
    with_dimension_keys,
)
from skyledger.plans.gold.history import load_history_fact, relink_history
from skyledger.plans.gold.preflight import open_fact
from skyledger.plans.gold.views import build_events_view, build_flights_view, with_codes
from skyledger.plans.loads import read_merge_target, write_changes
from skyledger.plans.quarantine import quarantine_rejects
from skyledger.plans.silver.events import slv_flight_events
from skyledger.plans.silver.flights import current_flights
from skyledger.plans.silver.history import slv_flight_history
from skyledger.session import run_in_parallel, materialize
from skyledger.sources.feeds import ARCHIVE, INGESTION_ORDER, EVENTS, FLIGHT_REVISIONS
from skyledger.sources.warehouse import Warehouse

# Ingestion time and sequence number of each stored archive record, used to detect stale updates.
ARCHIVE_ARRIVALS = TableSpec(
    "gold",
    "live_archive_arrivals",
    (text("history_id"), time("ingested_ts"), ColumnSpec("ingest_seq", "bigint")),
    key=("history_id",),
    buckets=16,
)


@dataclass(frozen=True)
class FlightFactStream:
    """Upserts flight revisions, which may arrive out of order. A stale revision never overwrites a newer one."""

    feeds: ClassVar = (FLIGHT_REVISIONS,)
    warehouse: Warehouse

    def apply(self, batch_id: str, revisions: DataFrame) -> None:
        load_ts = utc_now()
        table = open_fact(self.warehouse, gold.FACT_FLIGHT_OPERATIONS)
        flights_df = resolve_duplicate_keys(
            filter_valid(revisions), table.spec.key, current_flights
        )
        source_df = materialize(with_dimension_keys(self.warehouse, flights_df))
        target_df, carry_over = read_merge_target(table, batch=source_df)
        changes_df = classify_insert_heavy_changes(
            target_df, source_df, table.spec.key, list(LINEAGE_COLUMNS), carry_over
        )
        run_in_parallel(
            self.warehouse.spark,
            lambda: write_changes(table, changes_df, load_ts),
            lambda: quarantine_invalid_flights(self.warehouse, revisions, load_ts),
        )

    def read(self) -> DataFrame:
        return build_flights_view(self.warehouse)


@dataclass(frozen=True)
class EventFactStream:
    """Appends the first valid copy of each message and links existing events to late-arriving flights.

    Messages are deduplicated against the ids in the fact table itself, with no time limit.
    """

    feeds: ClassVar = (EVENTS,)
    warehouse: Warehouse

    def apply(self, batch_id: str, messages: DataFrame) -> None:
        relink_late_events(self.warehouse)
        self.append(messages)

    def append(self, messages: DataFrame) -> None:
        load_ts = utc_now()
        feed = slv_flight_events(messages).parsed_once()
        keep_earliest = partial(dedup_earliest, keys=feed.key, order_by=INGESTION_ORDER)
        deduped_df = resolve_duplicate_keys(
            feed.valid_rows(), feed.key, lambda df: materialize(keep_earliest(df))
        )
        run_in_parallel(
            self.warehouse.spark,
            lambda: append_events(self.warehouse, deduped_df, load_ts),
            lambda: quarantine_rejects(
                self.warehouse,
                gold.FACT_FLIGHT_EVENTS,
                feed.rejects(with_faulty=True),
                load_ts,
            ),
        )

    def read(self) -> DataFrame:
        return build_events_view(self.warehouse)


@dataclass(frozen=True)
class LinkedFactsStream:
    """Loads flights, events and archive rows together, linking the latter two to flights regardless of arrival order.

    After a batch's flights are written, links are recomputed for their current and previous dates. The flight fact
    records these partitions in its properties, so a batch that fails before relinking catches up on retry.
    Archive rows are validated against the Silver airline and airport tables.
    """

    feeds: ClassVar = (FLIGHT_REVISIONS, EVENTS, ARCHIVE)
    warehouse: Warehouse

    def apply(
        self,
        batch_id: str,
        revisions: DataFrame,
        messages: DataFrame,
        archive: DataFrame,
    ) -> None:
        """Process a micro-batch, writing events and archive rows first while the flight fact is still empty.

        After that, flights are written first, so the batch's other rows are written once, already linked.
        """
        steps = [
            partial(self._store_flights, batch_id, revisions),
            partial(self._store_children, messages, archive),
        ]
        for step in (
            steps
            if self.warehouse.table(gold.FACT_FLIGHT_OPERATIONS).periods
            else reversed(steps)
        ):
            step()

    def read(self) -> DataFrame:
        """Return the flight link of each event and archive row, with `flight_key` resolved to its flight id."""
        events_df, history_df = (
            self.warehouse.read(fact).select(
                F.lit(fact.name).alias("table_name"),
                F.col(fact.key[0]).alias("record_id"),
                "date_key",
                "flight_key",
            )
            for fact in (gold.FACT_FLIGHT_EVENTS, gold.FACT_FLIGHT_HISTORY)
        )
        return with_codes(
            self.warehouse, events_df.union(history_df), ["flight_id"], "record_id"
        )

    def _store_flights(self, batch_id: str, revisions: DataFrame) -> None:
        warehouse = self.warehouse
        spark = self.warehouse.spark
        FlightFactStream(warehouse).apply(batch_id, revisions)
        partitions = warehouse.table(
            gold.FACT_FLIGHT_OPERATIONS
        ).properties.last_periods
        run_in_parallel(
            spark,
            *[
                partial(relink, warehouse, partitions)
                for relink in (relink_late_events, relink_history)
            ],
        )

    def _store_children(self, messages: DataFrame, archive: DataFrame) -> None:
        event_stream = EventFactStream(self.warehouse)
        run_in_parallel(
            self.warehouse.spark,
            partial(event_stream.append, messages),
            partial(self._merge_archive, archive),
        )

    def _merge_archive(self, archive: DataFrame) -> None:
        """Upsert archive rows. The arrivals table is written last, so a failed batch merges the same rows on retry."""
        warehouse = self.warehouse
        load_ts = utc_now()
        fact = gold.FACT_FLIGHT_HISTORY
        feed = slv_flight_history(
            archive, *map(warehouse.read, (silver.AIRLINE, silver.AIRPORT))
        ).parsed_once()
        arrivals_table = warehouse.table(ARCHIVE_ARRIVALS)
        target_df, carry_over = read_merge_target(
            arrivals_table, arrivals_table.periods_of(feed.valid_rows())
        )
        latest_df = resolve_duplicate_keys(
            feed.valid_rows(),
            feed.key,
            lambda df: dedup_latest(df, feed.key, INGESTION_ORDER),
        )
        changes_df = materialize(
            classify_newer_changes(
                target_df, latest_df, feed.key, INGESTION_ORDER, carry_over
            )
        )
        run_in_parallel(
            warehouse.spark,
            lambda: load_history_fact(warehouse, changes_df, load_ts),
            lambda: quarantine_rejects(
                warehouse, fact, feed.rejects(with_faulty=True), load_ts
            ),
        )
        write_changes(arrivals_table, changes_df, load_ts)
