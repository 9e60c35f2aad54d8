"""Incremental fact refresh: reprocess only the data affected by changes in Silver and in the dimensions."""

from __future__ import annotations

from collections.abc import Callable, Collection
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.temporal import (
    date_key,
    collect_date_keys,
    date_from_key,
    date_keys_predicate,
)
from skyledger.model import gold, silver
from skyledger.model.spec import TableSpec
from skyledger.operators.lookups import (
    EFFECTIVE_START,
    lookup_join,
    lookup_as_of,
    filter_by_any_value,
)
from skyledger.operators.merge import filter_new_rows
from skyledger.operators.quality import filter_valid
from skyledger.plans.changes import ChangeSet
from skyledger.plans.gold.events import load_event_fact, relink_late_events
from skyledger.plans.gold.flights import (
    update_fact_keys,
    load_flight_fact,
    rekey_flights,
)
from skyledger.plans.gold.history import load_history_fact, relink_history
from skyledger.plans.gold.route_performance import load_route_performance
from skyledger.plans.gold.subscriptions import load_subscription_fact
from skyledger.plans.gold.utilization import (
    get_dates_affected_by_orders,
    load_aircraft_utilization,
)
from skyledger.plans.loads import load_valid_records
from skyledger.plans.result import LoadResult
from skyledger.session import materialize
from skyledger.sources.warehouse import Warehouse

# Flight columns that hold the natural key of an SCD Type 1 dimension.
_FLIGHT_CODE_DIMENSIONS = {
    "carrier_code": gold.DIM_AIRLINE,
    "route_id": gold.DIM_ROUTE,
    "origin_airport_code": gold.DIM_AIRPORT,
    "destination_airport_code": gold.DIM_AIRPORT,
}


def _refresh_flight_fact(changes: ChangeSet, load_ts: datetime) -> LoadResult:
    """Merge the changed flights, then update the foreign keys affected by late-arriving or changed dimension rows."""
    warehouse = changes.warehouse
    fact = gold.FACT_FLIGHT_OPERATIONS
    load = partial(load_flight_fact, warehouse, load_ts=load_ts)
    result = load_valid_records(fact, changes.current(silver.FLIGHT_OPERATIONS), load)

    flights = filter_valid(warehouse.read(silver.FLIGHT_OPERATIONS))
    new_codes = {
        code_col: changes.added(spec).select(spec.key[0])
        for code_col, spec in _FLIGHT_CODE_DIMENSIONS.items()
    }
    affected_flights = _filter_affected_by_version_changes(
        changes, flights, date_key("flight_date")
    )
    result += rekey_flights(
        warehouse,
        filter_by_any_value(flights, new_codes).unionByName(affected_flights),
        load_ts,
    )

    # For flights no longer valid in Silver, recover the tail number from the aircraft version the fact referenced.
    old_versions = changes.former(gold.DIM_AIRCRAFT).select(
        "aircraft_key", "tail_number"
    )
    facts = _filter_affected_by_version_changes(
        changes,
        warehouse.read(fact).join(old_versions, "aircraft_key"),
        F.col("date_key"),
    )
    facts = facts.select(
        "flight_id", "date_key", "tail_number", date_from_key("date_key").alias("day")
    )
    facts = lookup_as_of(
        facts,
        warehouse.members(gold.DIM_AIRCRAFT),
        ["tail_number"],
        "day",
        ["aircraft_key"],
    )
    return result + update_fact_keys(warehouse, facts, ["aircraft_key"], load_ts)


def _refresh_route_fact(changes: ChangeSet, load_ts: datetime) -> LoadResult:
    """Rebuild the old and new dates of changed flights, and the dates on which a newly added route was flown."""
    warehouse = changes.warehouse
    new_routes = {"route_id": changes.added(gold.DIM_ROUTE).select("route_id")}
    dates = _get_changed_flight_dates(changes)
    dates |= collect_date_keys(
        filter_by_any_value(warehouse.read(gold.FACT_ROUTE_PERFORMANCE), new_routes)
    )
    return load_route_performance(
        warehouse, _read_flights_for_dates(warehouse, dates), load_ts, dates
    )


def _refresh_aircraft_fact(changes: ChangeSet, load_ts: datetime) -> LoadResult:
    """Rebuild the dates that changed flights, work orders or aircraft versions touch or touched."""
    warehouse = changes.warehouse
    read_flights = partial(_read_flights_for_dates, changes.warehouse)
    changed_orders = filter_valid(changes.before_and_after(silver.AIRCRAFT_MAINTENANCE))
    existing = warehouse.read(gold.FACT_AIRCRAFT_UTILIZATION)
    dates = _get_changed_flight_dates(changes) | collect_date_keys(
        _filter_affected_by_version_changes(changes, existing, F.col("date_key"))
    )
    dates |= get_dates_affected_by_orders(
        changed_orders, warehouse.read(silver.FLIGHT_OPERATIONS), read_flights
    )
    orders = filter_valid(warehouse.read(silver.AIRCRAFT_MAINTENANCE))
    return load_aircraft_utilization(
        warehouse, read_flights(dates), orders, load_ts, dates
    )


def _refresh_event_fact(changes: ChangeSet, load_ts: datetime) -> LoadResult:
    relink_result = relink_late_events(changes.warehouse)
    return relink_result + load_event_fact(
        changes.warehouse, changes.current(silver.FLIGHT_EVENTS), load_ts
    )


def _refresh_history_fact(changes: ChangeSet, load_ts: datetime) -> LoadResult:
    """Merge changed records and records on newly added routes, then relink history for the dates of changed flights."""
    warehouse = changes.warehouse
    records = changes.current(silver.FLIGHT_HISTORY)
    new_routes = {"route_id": changes.added(gold.DIM_ROUTE).select("route_id")}
    new_route_records = filter_by_any_value(
        filter_valid(warehouse.read(silver.FLIGHT_HISTORY)), new_routes
    )
    result = load_history_fact(
        warehouse,
        records.unionByName(
            filter_new_rows(records, new_route_records, ["history_id"])
        ),
        load_ts,
    )
    dates = _get_changed_flight_dates(changes) | collect_date_keys(
        changes.current(gold.FACT_FLIGHT_OPERATIONS)
    )
    return result + relink_history(
        warehouse, warehouse.table(gold.FACT_FLIGHT_OPERATIONS).periods_of_dates(dates)
    )


def _refresh_subscription_fact(changes: ChangeSet, load_ts: datetime) -> LoadResult:
    return load_subscription_fact(
        changes.warehouse, changes.current(silver.SUBSCRIPTION), load_ts
    )


INCREMENTAL_LOADERS: dict[TableSpec, Callable[[ChangeSet, datetime], LoadResult]] = {
    gold.FACT_FLIGHT_OPERATIONS: _refresh_flight_fact,
    gold.FACT_ROUTE_PERFORMANCE: _refresh_route_fact,
    gold.FACT_AIRCRAFT_UTILIZATION: _refresh_aircraft_fact,
    gold.FACT_FLIGHT_EVENTS: _refresh_event_fact,
    gold.FACT_FLIGHT_HISTORY: _refresh_history_fact,
    gold.FACT_PRODUCT_SUBSCRIPTIONS: _refresh_subscription_fact,
}


def _get_changed_flight_dates(changes: ChangeSet) -> set[int]:
    return collect_date_keys(
        filter_valid(changes.before_and_after(silver.FLIGHT_OPERATIONS)), "flight_date"
    )


def _read_flights_for_dates(
    warehouse: Warehouse, date_keys: Collection[int]
) -> DataFrame:
    table = warehouse.for_reading(silver.FLIGHT_OPERATIONS)
    return filter_valid(table.read(table.periods_of_dates(date_keys))).filter(
        date_keys_predicate("flight_date", date_keys)
    )


def _filter_affected_by_version_changes(
    changes: ChangeSet, df: DataFrame, date_key_col: Column
) -> DataFrame:
    """Keep rows dated on or after the start of their aircraft's earliest added, removed or operator-changed version."""
    changed_versions = changes.differences(
        gold.DIM_AIRCRAFT,
        "tail_number",
        EFFECTIVE_START,
        "aircraft_key",
        "operator_airline_key",
    )
    changed_aircraft = materialize(
        changed_versions.groupBy("tail_number").agg(
            F.min(date_key(EFFECTIVE_START)).alias("changed_from")
        )
    )
    candidates = df.filter(
        date_key_col >= F.lit(changed_aircraft.agg(F.min("changed_from")).first()[0])
    )
    return lookup_join(
        candidates,
        changed_aircraft,
        ["tail_number"],
        how="left_semi",
        where=date_key_col >= F.col("changed_from"),
    )
