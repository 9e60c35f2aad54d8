"""Load the daily route fact: flights, delays, cancellations and on-time performance."""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame

from skyledger.functions.measures import (
    ON_TIME_MINUTES,
    concat_sources,
    punctuality_metrics,
    sum_flight_measures,
)
from skyledger.functions.temporal import date_key
from skyledger.model import gold
from skyledger.operators.lookups import lookup_surrogate_key
from skyledger.plans.gold.preflight import open_fact
from skyledger.plans.loads import overwrite_dates
from skyledger.plans.result import LoadResult
from skyledger.plans.silver.flights import get_changed_date_keys, current_flights_on
from skyledger.sources.warehouse import Warehouse


def aggregate_route_daily_counts(
    flights: DataFrame, threshold: int = ON_TIME_MINUTES
) -> DataFrame:
    """Aggregate flights to one row per route and date. Flights with a null route form their own group."""
    grouped = flights.groupBy("route_id", date_key("flight_date").alias("date_key"))
    return grouped.agg(
        *sum_flight_measures(threshold), concat_sources().alias("source_system")
    ).withColumns(punctuality_metrics())


def load_route_performance(
    warehouse: Warehouse,
    flights: DataFrame,
    load_ts: datetime,
    date_keys: Collection[int] | None = None,
) -> LoadResult:
    """Rebuild the fact for the given dates (all by default). `flights` must have one row per flight."""
    rows = lookup_surrogate_key(
        aggregate_route_daily_counts(flights),
        warehouse.members(gold.DIM_ROUTE),
        ["route_id"],
        "route_key",
    )
    return overwrite_dates(
        open_fact(warehouse, gold.FACT_ROUTE_PERFORMANCE), rows, load_ts, date_keys
    )


def rerun_changed_dates(
    warehouse: Warehouse, revisions: DataFrame, since: datetime, load_ts: datetime
) -> LoadResult:
    """Run the daily incremental load, overwriting only dates affected by flights added or corrected since the last run."""
    date_keys = get_changed_date_keys(revisions, since)
    return load_route_performance(
        warehouse, current_flights_on(revisions, date_keys), load_ts, date_keys
    )
