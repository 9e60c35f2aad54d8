"""Aircraft utilization and maintenance reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.measures import ratio, total
from skyledger.functions.temporal import seconds_to_hours
from skyledger.model.calendar import FIRST_DAY
from skyledger.operators.dedup import top_contributor
from skyledger.operators.intervals import (
    daily_coverage,
    overlap_join,
    sum_within_intervals,
)
from skyledger.operators.lookups import lookup_join, lookup_as_of
from skyledger.operators.ordered import add_running_aggregates
from skyledger.operators.versions import backdate_first_versions
from skyledger.plans.gold.utilization import (
    get_flight_periods,
    get_maintenance_periods,
    compute_turnarounds,
)
from skyledger.plans.silver.maintenance import aggregate_effort_by_technician
from skyledger.plans.silver.reading import TypedFeed
from skyledger.session import materialize

_TOTAL_HOURS_TYPE = "decimal(18,2)"


def join_aircraft_as_of(
    flights: DataFrame, aircraft_versions: DataFrame, backdate_to: date = FIRST_DAY
) -> DataFrame:
    """Join each flight to the aircraft version in effect on its flight date.

    `resolution` is AS_OF for a point-in-time match, BACKDATED for a fallback to the tail's first version, and
    NONE otherwise. Aircraft often fly before they appear in the registry, so the first version is the best guess.
    """
    attribute_cols = ["operator_airline_code", "aircraft_type", "delivery_year"]
    backdated_versions = backdate_first_versions(
        aircraft_versions, "tail_number", backdate_to
    )
    joined_df = lookup_as_of(
        flights,
        backdated_versions,
        ["tail_number"],
        "flight_date",
        [*attribute_cols, "known_since"],
    )
    known_since = F.col("known_since")
    resolution = (
        F.when(known_since.isNull(), "NONE")
        .when(known_since <= F.col("flight_date"), "AS_OF")
        .otherwise("BACKDATED")
    )
    return joined_df.select(
        "flight_id",
        "tail_number",
        "flight_date",
        resolution.alias("resolution"),
        *attribute_cols,
    )


def fleet_monthly_utilization(
    flights: DataFrame, aircraft_versions: DataFrame
) -> DataFrame:
    """Aggregate monthly utilization per operator and aircraft type, using the operator as of each flight date.

    A flight counts as leased if its carrier differs from the aircraft's operator.
    """
    fleet_cols = ["operator_airline_code", "aircraft_type"]
    daily_df = flights.filter(~F.col("cancelled_flag")).groupBy(
        "tail_number", "flight_date", "carrier_code"
    )
    daily_df = daily_df.agg(
        F.count("*").alias("flight_count"), F.sum("block_hours").alias("block_hours")
    )
    daily_df = lookup_as_of(
        daily_df,
        aircraft_versions,
        ["tail_number"],
        "flight_date",
        fleet_cols,
        how="inner",
    )
    is_leased = F.col("carrier_code") != F.col("operator_airline_code")
    # Count each aircraft's distinct days with a day-of-month bitmask to avoid an extra shuffle.
    day_bit = F.expr("shiftleft(1L, day(flight_date))")
    aircraft_monthly_df = daily_df.groupBy(
        *fleet_cols, F.trunc("flight_date", "month").alias("month"), "tail_number"
    ).agg(
        F.bit_count(F.bit_or(day_bit)).alias("aircraft_days"),
        total(F.when(is_leased, F.col("flight_count"))).alias("leased_flights"),
        *[F.sum(name).alias(name) for name in ("flight_count", "block_hours")],
    )
    return aircraft_monthly_df.groupBy(*fleet_cols, "month").agg(
        F.count("*").alias("aircraft_count"),
        *[
            F.sum(name).alias(name)
            for name in ("aircraft_days", "flight_count", "leased_flights")
        ],
        total("block_hours").cast(_TOTAL_HOURS_TYPE).alias("block_hours"),
        ratio(total("block_hours"), F.sum("aircraft_days"), 18).alias(
            "hours_per_aircraft_day"
        ),
    )


def turnaround_gaps(flights: DataFrame, work_orders: DataFrame) -> DataFrame:
    """Return each gap between an aircraft's same-day flights, split into whole seconds of maintenance and idle time."""
    return compute_turnarounds(flights, work_orders).select(
        "flight_id",
        "tail_number",
        "flight_date",
        F.col("start").alias("gap_start"),
        F.col("end").alias("gap_end"),
        *[
            F.col(name).cast("bigint")
            for name in ("maintenance_seconds", "idle_seconds")
        ],
    )


def maintenance_hours_by_day(work_orders: DataFrame) -> DataFrame:
    """Allocate the downtime of closed work orders to the days they cover, and their labor to the opening day.

    Overlapping work orders are summed in `maintenance_hours` but counted once in `out_of_service_hours`.
    """
    daily_df = daily_coverage(
        get_maintenance_periods(work_orders, "total_labor_hours"),
        ["tail_number"],
        ["total_labor_hours"],
    )
    return daily_df.select(
        "tail_number",
        F.col("day").alias("maintenance_date"),
        F.col("period_count").cast("int").alias("work_order_count"),
        seconds_to_hours(F.col("summed_seconds")).alias("maintenance_hours"),
        seconds_to_hours(F.col("covered_seconds")).alias("out_of_service_hours"),
        F.col("total_labor_hours").cast(_TOTAL_HOURS_TYPE),
    )


def find_flights_during_maintenance(
    flights: DataFrame, work_orders: DataFrame
) -> DataFrame:
    """Return flights that overlap a work order on the same aircraft; daily utilization double-counts that time."""
    flight_periods = get_flight_periods(flights).drop("flight_date")
    overlaps_df = overlap_join(
        flight_periods,
        get_maintenance_periods(work_orders, "maintenance_id"),
        ["tail_number"],
    )
    overlap_duration = F.col("overlap_end") - F.col("overlap_start")
    return overlaps_df.select(
        "flight_id",
        "maintenance_id",
        "tail_number",
        "overlap_start",
        "overlap_end",
        overlap_duration.cast("bigint").alias("overlap_seconds"),
        (overlap_duration == F.col("end") - F.col("start")).alias("whole_flight"),
    )


def _with_previous_close(work_orders: DataFrame) -> DataFrame:
    """Add the latest close time of any other work order of the same tail and type, at or before each order's start.

    Uses a sweep over distinct open and close timestamps, because a zero-duration order must not count as its
    own predecessor but does precede any other order that opens at the same time.
    """
    partition_cols = ["tail_number", "maintenance_type"]
    open_ts = F.col("maintenance_start_ts")
    close_ts = F.col("maintenance_end_ts")
    endpoints = work_orders.select(
        *partition_cols, F.posexplode(F.array(open_ts, close_ts)).alias("closes", "at")
    ).dropna(subset=["at"])
    timeline_df = endpoints.groupBy(*partition_cols, "at").agg(
        F.sum("closes").alias("closes")
    )
    timeline_df = add_running_aggregates(
        timeline_df,
        partition_cols,
        ["at"],
        maxima={"earlier_close": F.when(F.col("closes") > 0, F.col("at"))},
    )
    joined_df = lookup_join(
        work_orders.withColumn("at", open_ts),
        timeline_df,
        [*partition_cols, "at"],
        hot_keys=True,
    )
    has_other_close_at_open = F.col("closes") > close_ts.eqNullSafe(open_ts).cast("int")
    return joined_df.withColumn(
        "previous_close_ts",
        F.when(has_other_close_at_open, open_ts).otherwise(F.col("earlier_close")),
    )


def utilization_between_maintenance(
    flights: DataFrame, work_orders: DataFrame
) -> DataFrame:
    """Sum the flights and block hours of each work order's aircraft since its previous maintenance of that type."""
    id_cols = ["maintenance_id", "tail_number", "maintenance_type"]
    eligible_orders = work_orders.dropna(
        subset=["maintenance_type", "maintenance_start_ts"]
    )
    eligible_orders = materialize(
        eligible_orders.select(*id_cols, "maintenance_start_ts", "maintenance_end_ts")
    )
    intervals = _with_previous_close(eligible_orders).select(
        *id_cols,
        F.col("previous_close_ts").alias("start"),
        F.col("maintenance_start_ts").alias("end"),
    )
    departed_flights = flights.filter(~F.col("cancelled_flag")).dropna(
        subset=["tail_number", "actual_departure_ts"]
    )
    departure_events = departed_flights.withColumns(
        {"at": F.col("actual_departure_ts"), "flight_count": F.lit(1)}
    )
    return sum_within_intervals(
        intervals, departure_events, ["tail_number"], ["flight_count", "block_hours"]
    ).select(
        *id_cols,
        F.col("start").alias("previous_close_ts"),
        "flight_count",
        F.col("block_hours").cast(_TOTAL_HOURS_TYPE),
    )


def technician_workload(work_orders: DataFrame, work_lines: TypedFeed) -> DataFrame:
    """Aggregate each technician's labor hours, work orders, aircraft and orders led, by work order opening month."""
    effort_df = aggregate_effort_by_technician(work_lines).dropna(
        subset=["technician_id", "labor_hours"]
    )
    lead_technicians = effort_df.groupBy("maintenance_id").agg(
        top_contributor("technician_id", "labor_hours").alias("lead")
    )
    month = F.trunc(F.col("maintenance_start_ts").cast("date"), "month")
    order_months = work_orders.filter(month.isNotNull()).select(
        "maintenance_id", "tail_number", month.alias("month")
    )
    joined_df = lookup_join(
        effort_df,
        order_months.join(lead_technicians, "maintenance_id"),
        ["maintenance_id"],
        how="inner",
    )
    return joined_df.groupBy("technician_id", "month").agg(
        F.sum("labor_hours").cast(_TOTAL_HOURS_TYPE).alias("labor_hours"),
        F.count("*").alias("work_order_count"),
        F.count_distinct("tail_number").alias("aircraft_count"),
        F.count_if(F.col("technician_id") == F.col("lead")).alias(
            "primary_order_count"
        ),
    )
