"""On-time performance by carrier, alliance and route, and delay propagation across an aircraft's flights."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.measures import (
    ADDITIVE_MEASURES,
    is_delayed,
    is_on_time,
    alias_columns,
    otp_percentage,
    percentage,
    punctuality_metrics,
    sum_flight_measures,
    total,
)
from skyledger.functions.temporal import fiscal_period
from skyledger.operators.dedup import top_n_per_key
from skyledger.operators.lookups import lookup_join
from skyledger.operators.ordered import add_running_aggregates
from skyledger.session import materialize


def carrier_on_time_performance(flights: DataFrame) -> DataFrame:
    """Compute on-time performance per carrier and date, both counting cancellations as late and ignoring them."""
    return flights.groupBy("carrier_code", "flight_date").agg(
        F.count("*").alias("flight_count"),
        F.count_if(is_on_time(cancelled_is_late=True)).alias("on_time_count"),
        otp_percentage(cancelled_is_late=True).alias("otp_percentage"),
        otp_percentage().alias("lenient_otp_percentage"),
    )


def punctuality_rollup(flights: DataFrame, airlines: DataFrame) -> DataFrame:
    """Roll up punctuality at the QUARTER (carrier and fiscal quarter), CARRIER, ALLIANCE and TOTAL levels.

    Flights are pre-aggregated once at the finest grain, and only that small result is joined and rolled up.
    The measures are additive, so every level matches a direct aggregation over the flights.
    """
    quarterly_df = flights.groupBy(
        "carrier_code", *alias_columns(fiscal_period("flight_date"))
    ).agg(*sum_flight_measures())
    quarterly_df = lookup_join(
        quarterly_df, airlines, {"carrier_code": "airline_code"}, ["alliance"]
    )
    group_cols = ["alliance", "carrier_code", "fiscal_year", "fiscal_quarter"]
    grouping_sets = {
        "QUARTER": group_cols,
        "CARRIER": group_cols[:2],
        "ALLIANCE": group_cols[:1],
    }
    level = F.coalesce(
        *[
            F.when(F.grouping(cols[-1]) == 0, name)
            for name, cols in grouping_sets.items()
        ]
    )
    sum_exprs = [total(name).alias(name) for name in ADDITIVE_MEASURES]
    rollup_df = quarterly_df.groupingSets(
        list(grouping_sets.values()), *group_cols
    ).agg(level.alias("level"), *sum_exprs)
    rollup_df = rollup_df.unionByName(
        quarterly_df.agg(F.lit("TOTAL").alias("level"), *sum_exprs),
        allowMissingColumns=True,
    )
    return rollup_df.select(
        "level",
        *group_cols,
        "flight_count",
        "delay_count",
        "cancel_count",
        *alias_columns(punctuality_metrics(12)),
    )


def route_rolling_punctuality(flights: DataFrame) -> DataFrame:
    """Compute the rolling 7-day on-time percentage per route and flight date, compared with the previous 7 days.

    The windows run over daily aggregates, so high-volume routes do not cause skew.
    """
    daily_df = (
        flights.filter(F.isnotnull("route_id"))
        .groupBy("route_id", "flight_date")
        .agg(*sum_flight_measures())
    )
    route_window = Window.partitionBy("route_id").orderBy(F.unix_date("flight_date"))

    def rolling_7d_metrics(end_offset: int) -> tuple[Column, Column, Column]:
        frame = route_window.rangeBetween(end_offset - 6, end_offset)
        flight_count = F.sum("flight_count").over(frame)
        delay_count = F.sum("delay_count").over(frame)
        return (
            flight_count,
            delay_count,
            percentage(flight_count - delay_count, flight_count),
        )

    measures = dict(
        zip(("flights_7d", "delays_7d", "otp_7d"), rolling_7d_metrics(0)),
        otp_previous_7d=rolling_7d_metrics(-7)[2],
    )
    rolling_df = daily_df.select("route_id", "flight_date", *alias_columns(measures))
    return rolling_df.withColumn(
        "otp_change", (F.col("otp_7d") - F.col("otp_previous_7d")).cast("decimal(5,2)")
    )


def rank_worst_routes(
    flights: DataFrame, routes: DataFrame, top_n: int = 10, min_flights: int = 5
) -> DataFrame:
    """Return the `top_n` least punctual routes per region and month, among those with at least `min_flights`."""
    monthly_df = flights.groupBy(
        "route_id", F.trunc("flight_date", "month").alias("month")
    ).agg(*sum_flight_measures())
    eligible_df = monthly_df.filter(F.col("flight_count") >= min_flights).withColumns(
        punctuality_metrics()
    )
    with_region_df = lookup_join(
        eligible_df, routes, ["route_id"], ["region"], how="inner"
    )
    order_cols = [F.asc("otp_percentage"), F.desc("flight_count"), F.asc("route_id")]
    ranked_df = top_n_per_key(
        with_region_df, ["region", "month"], order_cols, top_n, "route_rank"
    )
    return ranked_df.select(
        "region",
        "month",
        "route_rank",
        "route_id",
        "flight_count",
        "delay_count",
        "otp_percentage",
    )


def trace_delay_propagation(
    flights: DataFrame, max_turnaround: timedelta = timedelta(hours=3)
) -> DataFrame:
    """Trace each delayed flight to the first flight in its aircraft's chain of consecutive delays.

    A chain continues if the previous flight was also delayed and arrived at this flight's origin at most
    `max_turnaround` before departure. One ordered pass over all flights marks the chain starts; a second, over
    delayed flights only, forward-fills the latest start. Chain position is then a difference of running totals.
    """
    partition_cols = ["tail_number"]
    order_cols = ["actual_departure_ts", "flight_id"]
    lag_cols = ["delayed", "destination_airport_code", "actual_arrival_ts"]
    legs = flights.filter(~F.col("cancelled_flag")).dropna(
        subset=[*partition_cols, "actual_departure_ts"]
    )
    legs = legs.withColumn("delayed", is_delayed())
    legs = legs.select(
        *partition_cols, *order_cols, *lag_cols, "origin_airport_code", "delay_minutes"
    )
    running_sums = {
        "delays": F.col("delayed").cast("int"),
        "minutes": F.when(F.col("delayed"), F.col("delay_minutes")),
    }
    legs = add_running_aggregates(
        legs,
        partition_cols,
        order_cols,
        sums=running_sums,
        maxima={"previous": F.struct(*order_cols, *lag_cols)},
    )

    turnaround = F.col("actual_departure_ts") - F.col("previous.actual_arrival_ts")
    is_same_airport = F.col("previous.destination_airport_code") == F.col(
        "origin_airport_code"
    )
    continues_chain = (
        F.col("previous.delayed")
        & is_same_airport
        & turnaround.between(F.lit(timedelta()), F.lit(max_turnaround))
    )
    chain_start = F.when(
        ~continues_chain.eqNullSafe(True), F.struct(*order_cols, *running_sums)
    ).alias("start")
    delayed_legs = legs.filter("delayed").select(
        *partition_cols, *order_cols, *running_sums, "delay_minutes", chain_start
    )
    with_last_start_df = add_running_aggregates(
        delayed_legs, partition_cols, order_cols, maxima={"last_start": F.col("start")}
    )

    chain_root = F.coalesce("start", "last_start")
    chain_flights = materialize(
        with_last_start_df.select(
            "flight_id",
            "tail_number",
            chain_root["flight_id"].alias("root_flight_id"),
            (F.col("delays") - chain_root["delays"] + 1)
            .cast("int")
            .alias("chain_position"),
            (F.col("minutes") - chain_root["minutes"] + F.col("delay_minutes")).alias(
                "chain_delay_minutes"
            ),
        )
    )
    chain_lengths = chain_flights.groupBy("root_flight_id").agg(
        F.max("chain_position").alias("chain_length")
    )
    output_cols = [
        "flight_id",
        "tail_number",
        "root_flight_id",
        "chain_position",
        "chain_length",
        "chain_delay_minutes",
    ]
    return lookup_join(
        chain_flights, chain_lengths, ["root_flight_id"], hot_keys=True
    ).select(*output_cols)
