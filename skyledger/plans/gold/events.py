"""Load the append-only event fact. An event may be loaded before its parent flight."""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.temporal import date_key, collect_date_keys
from skyledger.model import gold
from skyledger.model.spec import TableSpec
from skyledger.operators.lookups import lookup_join, lookup_surrogate_key
from skyledger.operators.sizing import prefilter_by_keys, salted_lookup, exclude_by_keys
from skyledger.plans.gold.preflight import open_fact
from skyledger.plans.loads import clustered, insert_rows, load_valid_records
from skyledger.plans.result import LoadResult
from skyledger.session import materialize
from skyledger.sources.warehouse import Warehouse

FACT = gold.FACT_FLIGHT_EVENTS
# Flight ids and dates of events whose flight is not loaded yet. Relinking reads only the partitions for these dates.
PENDING_FLIGHTS = TableSpec(
    "gold", "awaited_flights", (FACT.column("flight_id"), FACT.column("date_key"))
)

_UNLINKED_CONDITION = "flight_key IS NULL AND flight_id IS NOT NULL"


def with_event_keys(warehouse: Warehouse, events: DataFrame) -> DataFrame:
    """Add `event_type_key` and `date_key` to each event."""
    df = lookup_surrogate_key(
        events,
        warehouse.members(gold.DIM_EVENT_TYPE),
        ["event_type_code"],
        "event_type_key",
    )
    return df.withColumn("date_key", date_key("event_timestamp"))


def resolve_parent_flight(
    events: DataFrame, flight_facts: DataFrame, how: str = "left"
) -> DataFrame:
    """Add `flight_key`. Merging on schedule id can duplicate a flight, in which case its latest row is the parent.

    The join is salted to handle skew: one stuck gateway can send a large share of all events for a single flight.
    """
    return _join_parent_flights(
        events, prefilter_by_keys(flight_facts, events, ["flight_id"]), how
    )


def append_events(
    warehouse: Warehouse, events: DataFrame, load_ts: datetime
) -> LoadResult:
    """Append new events, skipping ids that have already been loaded.

    `events` must be unique by id and is read more than once.
    """

    def record_pending_flights(_: TableSpec, new_rows: DataFrame) -> None:
        warehouse.table(PENDING_FLIGHTS).write(
            new_rows.filter(_UNLINKED_CONDITION)
            .select(*PENDING_FLIGHTS.names)
            .distinct()
        )

    table = open_fact(warehouse, FACT, record_pending_flights)
    if table.periods:
        existing_keys = materialize(
            prefilter_by_keys(table.read().select(*FACT.key), events, FACT.key)
        )
        events = exclude_by_keys(events, existing_keys, FACT.key)
    rows = resolve_parent_flight(events, warehouse.read(gold.FACT_FLIGHT_OPERATIONS))
    return insert_rows(table, with_event_keys(warehouse, rows), load_ts)


def load_event_fact(
    warehouse: Warehouse, records: DataFrame, load_ts: datetime
) -> LoadResult:
    """Append the valid Silver events and report the rejected ones."""
    return load_valid_records(
        FACT, records, lambda valid_df: append_events(warehouse, valid_df, load_ts)
    )


def relink_late_events(
    warehouse: Warehouse, flight_periods: Collection[str] | None = None
) -> LoadResult:
    """Backfill the null `flight_key` of events whose flight has since been loaded. Other columns are unchanged.

    `flight_periods` limits the flight fact partitions scanned for new flights; by default all are scanned.
    """
    table = warehouse.table(FACT)
    pending_table = warehouse.table(PENDING_FLIGHTS)
    if not pending_table.periods:
        return LoadResult()
    flights = (
        warehouse.for_reading(gold.FACT_FLIGHT_OPERATIONS)
        .read(flight_periods)
        .select("flight_id", "flight_key")
    )
    pending = materialize(
        lookup_join(
            pending_table.read(),
            prefilter_by_keys(flights, pending_table.read(), ["flight_id"]),
            ["flight_id"],
        )
    )
    resolved_flights = pending.filter(F.isnotnull("flight_key"))
    if not (dates := collect_date_keys(resolved_flights)):
        return LoadResult()
    pending_events = (
        table.read(table.periods_of_dates(dates))
        .filter(_UNLINKED_CONDITION)
        .drop("flight_key")
    )
    pending_events = materialize(
        clustered(table, _join_parent_flights(pending_events, resolved_flights))
    )
    period_col = table.period_column()
    linked_count, periods = (
        pending_events.filter(F.isnotnull("flight_key"))
        .agg(F.count("*"), F.collect_set(period_col))
        .first()
    )
    if linked_count:
        unchanged_events = table.read(periods).filter(f"NOT ({_UNLINKED_CONDITION})")
        table.write(
            unchanged_events.unionByName(
                pending_events.filter(period_col.isin(periods))
            ),
            replacing=periods,
        )
    pending_table.overwrite(
        pending.filter(F.isnull("flight_key")).select(*PENDING_FLIGHTS.names).distinct()
    )
    return LoadResult(rows_updated=linked_count)


def _join_parent_flights(
    events: DataFrame, flights: DataFrame, how: str = "left"
) -> DataFrame:
    return salted_lookup(
        events,
        flights,
        "flight_id",
        "event_id",
        how,
        [F.max("flight_key").alias("flight_key")],
    )
