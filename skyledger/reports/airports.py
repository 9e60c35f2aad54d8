"""Airport traffic reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.measures import alias_columns, ratio
from skyledger.model.spec import ColumnSpec, TableSpec, text
from skyledger.plans.gold.calendar import add_business_day_flags

# 2**14 registers: a sketch takes at most 16 KiB, and its standard error is 0.8%.
_HLL_LG_CONFIG_K = 14

AIRCRAFT_SKETCHES = TableSpec(
    "gold",
    "airport_aircraft_sketches",
    (
        text("origin_airport_code", required=True),
        ColumnSpec("flight_date", "date", required=True),
        ColumnSpec("flight_count", "bigint", required=True),
        ColumnSpec("tails", "binary", required=True),
    ),
    key=("origin_airport_code", "flight_date"),
    dated_by="flight_date",
)


def airport_daily_movements(
    flights: DataFrame, holidays: DataFrame | None = None
) -> DataFrame:
    """Aggregate departures, arrivals, average taxi times and the peak hour per airport and UTC date.

    Diverted flights count as departures but not as arrivals. Ties for the peak hour go to the earliest hour.
    """

    def build_movement_struct(
        is_departure: bool, airport_col: str, movement_ts: Column, taxi_col: str
    ) -> Column:
        fields = {
            "departs": F.lit(is_departure),
            "airport_code": F.col(airport_col),
            "taxi": F.col(taxi_col),
        }
        return F.struct(
            *alias_columns(
                {
                    **fields,
                    "movement_date": movement_ts.cast("date"),
                    "hour": F.hour(movement_ts),
                }
            )
        )

    arrival_ts = F.when(~F.col("diverted_flag"), F.col("actual_arrival_ts"))
    movement_array = F.array(
        build_movement_struct(
            True,
            "origin_airport_code",
            F.col("actual_departure_ts"),
            "taxi_out_minutes",
        ),
        build_movement_struct(
            False, "destination_airport_code", arrival_ts, "taxi_in_minutes"
        ),
    )
    movements = (
        flights.filter(~F.col("cancelled_flag"))
        .select(F.inline(movement_array))
        .filter(F.isnotnull("hour"))
    )

    directions = {"out": F.col("departs"), "in": ~F.col("departs")}
    agg_exprs = {
        "departures": F.count_if(directions["out"]),
        "arrivals": F.count_if(directions["in"]),
    }
    for direction, condition in directions.items():
        taxi_minutes = F.when(condition, F.col("taxi"))
        agg_exprs |= {
            f"taxi_{direction}": F.sum(taxi_minutes),
            f"timed_{direction}": F.count(taxi_minutes),
        }
    hourly_df = movements.groupBy("airport_code", "movement_date", "hour").agg(
        *alias_columns(agg_exprs)
    )

    movement_count = F.col("departures") + F.col("arrivals")
    daily_df = hourly_df.groupBy("airport_code", "movement_date").agg(
        F.sum("departures").alias("departures"),
        F.sum("arrivals").alias("arrivals"),
        *[
            ratio(F.sum(f"taxi_{direction}"), F.sum(f"timed_{direction}"), 12).alias(
                f"avg_taxi_{direction}_minutes"
            )
            for direction in directions
        ],
        F.max_by("hour", movement_count * 24 - F.col("hour")).alias("peak_hour"),
        F.max(movement_count).alias("peak_movements"),
    )
    flagged_df = add_business_day_flags(daily_df, "movement_date", holidays)
    return flagged_df.select(
        *daily_df.columns[:2], "business_day_flag", *daily_df.columns[2:]
    )


def daily_aircraft_sketches(flights: DataFrame) -> DataFrame:
    """Count departures and build a HyperLogLog sketch of their tail numbers per airport and date."""
    operated_flights = flights.filter(
        ~F.col("cancelled_flag") & F.isnotnull("tail_number")
    )
    # Hash the tail number first, because the sketch ignores empty strings.
    tail_sketch = F.hll_sketch_agg(F.xxhash64("tail_number"), _HLL_LG_CONFIG_K)
    return operated_flights.groupBy(*AIRCRAFT_SKETCHES.key).agg(
        F.count("*").alias("flight_count"), tail_sketch.alias("tails")
    )


def estimate_distinct_aircraft(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct departing aircraft per airport, monthly and overall (null month)."""
    with_month_df = sketches.withColumn("month", F.trunc("flight_date", "month"))
    group_cols = ["origin_airport_code", "month"]
    return with_month_df.groupingSets([group_cols, group_cols[:1]], *group_cols).agg(
        F.sum("flight_count").alias("flight_count"),
        F.hll_sketch_estimate(F.hll_union_agg("tails")).alias("approx_aircraft"),
    )
