"""Load the flight history fact. It has its own airline and route keys, so it is unaffected by flight retention."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.temporal import (
    date_key,
    collect_date_keys,
    date_keys_predicate,
)
from skyledger.model import gold
from skyledger.operators.dedup import filter_unique_keys
from skyledger.operators.lookups import lookup_join, lookup_surrogate_key
from skyledger.plans.gold.preflight import open_fact
from skyledger.plans.loads import (
    purge_expired_rows,
    load_valid_records,
    update_rows,
    upsert,
)
from skyledger.plans.result import LoadResult
from skyledger.sources.warehouse import Warehouse

FACT = gold.FACT_FLIGHT_HISTORY

_SERVICE_KEYS = ("airline_key", "route_key", "date_key")


def match_history_flight(history: DataFrame, flight_facts: DataFrame) -> DataFrame:
    """Look up `flight_key` by airline, route and date. It is null unless exactly one flight matches."""
    return lookup_join(
        history,
        filter_unique_keys(flight_facts, _SERVICE_KEYS, ["flight_key"]),
        _SERVICE_KEYS,
        hot_keys=True,
    )


def with_service_keys(warehouse: Warehouse, records: DataFrame) -> DataFrame:
    """Add the airline, route and date keys, resolved from the record's own codes rather than its linked flight."""
    rows = lookup_surrogate_key(
        records,
        warehouse.members(gold.DIM_AIRLINE),
        {"carrier_code": "airline_code"},
        "airline_key",
    )
    rows = lookup_surrogate_key(
        rows, warehouse.members(gold.DIM_ROUTE), ["route_id"], "route_key"
    )
    return rows.withColumn("date_key", date_key("flight_date"))


def with_history_keys(warehouse: Warehouse, records: DataFrame) -> DataFrame:
    return match_history_flight(
        with_service_keys(warehouse, records),
        warehouse.read(gold.FACT_FLIGHT_OPERATIONS),
    )


def load_history_fact(
    warehouse: Warehouse, records: DataFrame, load_ts: datetime
) -> LoadResult:
    """Upsert the valid Silver history records and report the number of invalid records skipped."""
    table = open_fact(warehouse, FACT)
    # Only records on dates in the flight fact can match, so skip the join to avoid shuffling decades of other history.
    is_linkable = date_keys_predicate(
        "flight_date", collect_date_keys(warehouse.read(gold.FACT_FLIGHT_OPERATIONS))
    ).eqNullSafe(True)

    def upsert_records(valid_records: DataFrame) -> LoadResult:
        linkable = with_history_keys(warehouse, valid_records.filter(is_linkable))
        unlinkable = with_service_keys(warehouse, valid_records.filter(~is_linkable))
        return upsert(
            table, linkable.unionByName(unlinkable, allowMissingColumns=True), load_ts
        )

    return load_valid_records(FACT, records, upsert_records)


def relink_history(warehouse: Warehouse, flight_periods: Collection[str]) -> LoadResult:
    """Set, update or clear `flight_key` on history rows dated within the given flight fact partitions."""
    table = warehouse.table(FACT)
    flights = warehouse.for_reading(gold.FACT_FLIGHT_OPERATIONS)
    if not (table.periods and flight_periods):
        return LoadResult()
    period_start_keys = {
        int(period) * flights.properties.period for period in flight_periods
    }
    history = table.read(table.periods_of_dates(period_start_keys)).filter(
        flights.period_column().isin(list(flight_periods))
    )
    matched = match_history_flight(
        history.withColumnRenamed("flight_key", "stored_key"),
        flights.read(flight_periods),
    )
    return update_rows(
        table,
        matched.filter("flight_key IS DISTINCT FROM stored_key").drop("stored_key"),
    )


def purge_flights(warehouse: Warehouse, cutoff_date: date) -> LoadResult:
    """Purge flights dated before `cutoff_date` from the flight fact. Later loads do not reinsert them.

    History and event rows that reference them are retained and unlinked first, so an interrupted purge
    leaves no dangling foreign keys and is safe to retry.
    """
    flights = warehouse.table(gold.FACT_FLIGHT_OPERATIONS)
    cutoff_key = int(f"{cutoff_date:%Y%m%d}")
    expired_flights = flights.read().filter(F.col("date_key") < cutoff_key)
    unlink_result = LoadResult()
    for child_table in map(warehouse.table, (FACT, gold.FACT_FLIGHT_EVENTS)):
        if child_table.periods:
            linked = lookup_join(
                child_table.read().filter(F.isnotnull("flight_key")),
                expired_flights,
                ["flight_key"],
                [],
                how="left_semi",
            )
            unlink_result += update_rows(
                child_table, linked.withColumn("flight_key", F.lit(None).cast("bigint"))
            )
    return unlink_result + purge_expired_rows(flights, cutoff_key)
