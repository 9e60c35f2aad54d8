"""Load the daily aircraft fact, which splits each aircraft's 24 hours into flying, ground, maintenance and available time."""

from __future__ import annotations

from collections.abc import Callable, Collection
from datetime import datetime
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.measures import concat_sources, mean, total
from skyledger.functions.temporal import (
    seconds_to_hours,
    date_key,
    collect_date_keys,
    elapsed_fractional_seconds,
    date_keys_predicate,
)
from skyledger.functions.text import concat_matching_labels
from skyledger.model import gold
from skyledger.operators.intervals import covered_seconds, find_gaps, overlap_join
from skyledger.operators.lookups import lookup_as_of
from skyledger.plans.gold.preflight import open_fact
from skyledger.plans.loads import overwrite_dates
from skyledger.plans.result import LoadResult
from skyledger.sources.warehouse import Warehouse

HOURS_PER_DAY = 24
USED_HOUR_COLUMNS = ("utilization_hours", "maintenance_hours", "ground_hours")
HOUR_COLUMNS = (*USED_HOUR_COLUMNS, "available_hours")

# Flight columns required by `aircraft_days`, which scans the flights twice.
FLIGHT_COLUMNS = (
    "flight_id",
    "tail_number",
    "flight_date",
    "actual_departure_ts",
    "actual_arrival_ts",
    "block_hours",
    "delay_minutes",
    "cancelled_flag",
    "source_system",
)

_HOURS_TYPE = "decimal(10,2)"


def get_flight_periods(flights: DataFrame) -> DataFrame:
    """Return time intervals for non-cancelled flights that have a tail number and both actual timestamps."""
    start = F.col("actual_departure_ts")
    end = F.col("actual_arrival_ts")
    completed_flights = flights.filter(
        ~F.col("cancelled_flag") & F.isnotnull("tail_number") & (start <= end)
    )
    return completed_flights.select(
        "flight_id",
        "tail_number",
        "flight_date",
        start.alias("start"),
        end.alias("end"),
    )


def get_maintenance_periods(orders: DataFrame, *columns: str) -> DataFrame:
    """Return time intervals for closed work orders."""
    start = F.col("maintenance_start_ts")
    end = F.col("maintenance_end_ts")
    return orders.filter(start <= end).select(
        "tail_number", start.alias("start"), end.alias("end"), *columns
    )


def compute_turnarounds(flights: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the gaps between an aircraft's same-day flights, split into `maintenance_seconds` and `idle_seconds`.

    Each gap runs from the latest preceding arrival to the departure of the flight identified by `flight_id`.
    """
    gaps = find_gaps(
        get_flight_periods(flights), ["tail_number", "flight_date"], "flight_id"
    )
    turnarounds = covered_seconds(
        gaps, get_maintenance_periods(orders), ["tail_number"]
    )
    idle_seconds = elapsed_fractional_seconds("start", "end") - F.col("covered_seconds")
    turnarounds = turnarounds.withColumn(
        "idle_seconds", idle_seconds.cast("decimal(18,6)")
    )
    return turnarounds.withColumnRenamed("covered_seconds", "maintenance_seconds")


def flight_aggregates() -> list[Column]:
    """Return the daily flight aggregates per aircraft, including cancelled flights."""
    return [
        F.count("flight_id").cast("int").alias("flight_count"),
        total("block_hours").try_cast(_HOURS_TYPE).alias("utilization_hours"),
        mean("delay_minutes").alias("average_delay_minutes"),
    ]


def maintenance_aggregates() -> dict[str, Column]:
    """Return the aggregates for work orders opened per aircraft and day, keyed by input column."""
    return {
        "downtime_hours": total("downtime_hours")
        .try_cast(_HOURS_TYPE)
        .alias("maintenance_hours"),
        "total_labor_hours": total("total_labor_hours")
        .try_cast(_HOURS_TYPE)
        .alias("total_labor_hours"),
        "parts_count": total("parts_count").cast("int").alias("total_parts_used"),
        "discrepancy_count": total("discrepancy_count")
        .cast("int")
        .alias("total_discrepancies"),
    }


def ground_hours() -> Column:
    """Return the aggregate for an aircraft's daily turnaround hours, excluding time in maintenance."""
    return seconds_to_hours(total("idle_seconds")).alias("ground_hours")


def add_available_hours(daily_usage: DataFrame) -> DataFrame:
    """Add `available_hours` as 24 minus the hours used. It can be negative if records overlap or run past midnight."""
    used_hours = reduce(add, map(F.col, USED_HOUR_COLUMNS))
    return daily_usage.withColumn(
        "available_hours", (HOURS_PER_DAY - used_hours).try_cast(_HOURS_TYPE)
    )


def aircraft_days(
    flights: DataFrame, orders: DataFrame, *, with_effort: bool = True
) -> DataFrame:
    """Return one row per aircraft and date with a flight or a newly opened work order.

    Flights are attributed entirely to their flight date, and orders (including effort) to the date they opened.
    Flights, orders and turnarounds are unioned and aggregated in one shuffle; joining three aggregates would take
    three. With `with_effort=False`, labor, parts and discrepancy totals are omitted, so order lines are not needed.
    """
    order_aggs = {
        name: expr
        for name, expr in maintenance_aggregates().items()
        if with_effort or name == "downtime_hours"
    }

    def select_with_day(df: DataFrame, date_column: str, *columns: str) -> DataFrame:
        selected = df.select(
            "tail_number", F.col(date_column).cast("date").alias("day"), *columns
        )
        return selected.dropna(subset=["tail_number", "day"])

    # `flight_id` is only a tie-breaker for equal departure times here, so hash it to reduce the shuffle size.
    turnarounds = compute_turnarounds(
        flights.withColumn("flight_id", F.hash("flight_id")), orders
    )
    inputs = [
        select_with_day(
            flights,
            "flight_date",
            "flight_id",
            "block_hours",
            "delay_minutes",
            "source_system",
        ),
        select_with_day(orders, "maintenance_start_ts", *order_aggs, "source_system"),
        select_with_day(turnarounds, "flight_date", "idle_seconds"),
    ]
    unioned = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), inputs
    )
    daily_usage = unioned.groupBy("tail_number", "day")
    daily_usage = daily_usage.agg(
        *flight_aggregates(),
        *order_aggs.values(),
        ground_hours(),
        concat_sources().alias("source_system"),
    )
    return add_available_hours(daily_usage).withColumn("date_key", date_key("day"))


def get_dates_affected_by_orders(
    orders: DataFrame,
    flight_rows: DataFrame,
    get_flights: Callable[[Collection[int]], DataFrame],
) -> set[int]:
    """Return the date keys on which the orders opened or overlap their aircraft's first-departure-to-last-arrival span.

    `get_flights` returns the current flights for the given date keys. It is called only with dates on which a
    flight in `flight_rows` arrives after the earliest order opened.
    """
    maintenance_periods = get_maintenance_periods(orders)
    candidate_flights = flight_rows.filter(
        F.col("actual_arrival_ts") > maintenance_periods.agg(F.min("start")).scalar()
    )
    grouped = get_flight_periods(
        get_flights(collect_date_keys(candidate_flights, "flight_date"))
    ).groupBy("tail_number", "flight_date")
    daily_spans = grouped.agg(F.min("start").alias("start"), F.max("end").alias("end"))
    overlaps = overlap_join(daily_spans, maintenance_periods, ["tail_number"])
    return collect_date_keys(orders, "maintenance_start_ts") | collect_date_keys(
        overlaps, "flight_date"
    )


def _sum_hour_columns() -> Column:
    return reduce(add, map(F.col, HOUR_COLUMNS))


def reconcile_daily_hours(daily_usage: DataFrame) -> DataFrame:
    """Return the aircraft days whose hour components include a negative value or do not sum to 24."""
    negative_components = concat_matching_labels(
        {name: F.col(name) < 0 for name in sorted(HOUR_COLUMNS)}, ","
    )
    checked = daily_usage.select(
        "tail_number",
        "date_key",
        *HOUR_COLUMNS,
        negative_components.alias("negative_components"),
    )
    return checked.filter(
        F.isnotnull("negative_components")
        | ~_sum_hour_columns().eqNullSafe(HOURS_PER_DAY)
    )


def load_aircraft_utilization(
    warehouse: Warehouse,
    flights: DataFrame,
    orders: DataFrame,
    load_ts: datetime,
    date_keys: Collection[int] | None = None,
) -> LoadResult:
    """Rebuild the fact for the given dates (all by default). The load fails if a row's hours do not sum to 24."""
    if date_keys is not None:
        flights = flights.filter(date_keys_predicate("flight_date", date_keys))
        first_departure, last_arrival = (
            flights.agg(bound).scalar()
            for bound in (F.min("actual_departure_ts"), F.max("actual_arrival_ts"))
        )
        may_overlap = (F.col("maintenance_end_ts") > first_departure) & (
            F.col("maintenance_start_ts") < last_arrival
        )
        orders = orders.filter(
            date_keys_predicate("maintenance_start_ts", date_keys) | may_overlap
        )
    aircraft_versions = warehouse.members(gold.DIM_AIRCRAFT)
    key_columns = ["aircraft_key", "operator_airline_key"]
    rows = lookup_as_of(
        aircraft_days(flights, orders),
        aircraft_versions,
        ["tail_number"],
        "day",
        key_columns,
    )
    error_message = F.format_string(
        "Validation failed: the hours of %s on %d do not sum to 24",
        "tail_number",
        "date_key",
    )
    validated_hours = F.when(
        _sum_hour_columns() != HOURS_PER_DAY, F.raise_error(error_message)
    ).otherwise(F.col("available_hours"))
    rows = rows.withColumn("available_hours", validated_hours)
    return overwrite_dates(
        open_fact(warehouse, gold.FACT_AIRCRAFT_UTILIZATION), rows, load_ts, date_keys
    )
