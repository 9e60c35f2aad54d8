"""Long-term trends in the flight archive, and reconciliation against live flights."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.measures import mean, otp_percentage
from skyledger.functions.temporal import calendar_day
from skyledger.session import materialize

# The archive has no flight numbers, so these are the only key columns it shares with live flights.
RECONCILIATION_KEY = ("carrier_code", "route_id", "flight_date")


def yearly_trend(history: DataFrame) -> DataFrame:
    """Aggregate traffic, punctuality and load factor per carrier and year, with year-over-year changes."""
    yearly_df = history.groupBy(
        "carrier_code", F.year("flight_date").alias("year")
    ).agg(
        F.count("*").alias("flight_count"),
        F.count_if("cancelled_flag").alias("cancel_count"),
        otp_percentage().alias("otp_percentage"),
        mean("delay_minutes", 12).alias("avg_delay_minutes"),
        mean("load_factor", 5).alias("avg_load_factor"),
    )
    previous_year_window = (
        Window.partitionBy("carrier_code").orderBy("year").rangeBetween(-1, -1)
    )

    def yoy_change(measure: str) -> Column:
        return F.col(measure) - F.max(measure).over(previous_year_window)

    return yearly_df.withColumns(
        {
            "flight_count_change": yoy_change("flight_count"),
            "load_factor_change": yoy_change("avg_load_factor"),
        }
    )


def delay_percentiles(history: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate the p50, p90 and p99 delay per carrier and decade, with a relative rank error of 1 / `accuracy`."""
    operated_flights = history.filter(
        ~F.col("cancelled_flag") & F.isnotnull("delay_minutes")
    )
    decade = (F.floor(F.year("flight_date") / 10) * 10).cast("int")
    percentiles = (50, 90, 99)
    estimates = F.percentile_approx(
        "delay_minutes", [percentile / 100 for percentile in percentiles], accuracy
    )
    return operated_flights.groupBy("carrier_code", decade.alias("decade")).agg(
        F.count("*").alias("flight_count"),
        *[
            estimates[index].alias(f"p{percentile}_delay")
            for index, percentile in enumerate(percentiles)
        ],
    )


def filter_to_live_date_range(history: DataFrame, live_df: DataFrame) -> DataFrame:
    """Return the archive records between the minimum and maximum `flight_date` of `live_df`, inclusive."""
    date_range = live_df.agg(F.min("flight_date"), F.max("flight_date")).first()
    return history.filter(F.col("flight_date").between(*map(calendar_day, date_range)))


def reconcile_with_live_flights(history: DataFrame, flights: DataFrame) -> DataFrame:
    """Compare archived and live flights per carrier, route and date, within the live flights' date range.

    The outcome is LIVE_ONLY or ARCHIVE_ONLY for unmatched keys, AMBIGUOUS if either side has multiple rows,
    and otherwise AGREES or DIFFERS based on delay and cancellation.
    """

    def aggregate_by_key(df: DataFrame, prefix: str) -> DataFrame:
        return df.groupBy(*RECONCILIATION_KEY).agg(
            F.count("*").alias(f"{prefix}_count"),
            F.min("delay_minutes").cast("bigint").alias(f"{prefix}_delay"),
            F.bool_or("cancelled_flag").alias(f"{prefix}_cancelled"),
        )

    live_df = materialize(aggregate_by_key(flights, "live"))
    archive_df = aggregate_by_key(
        filter_to_live_date_range(history, live_df), "archive"
    )
    joined_df = archive_df.join(live_df, list(RECONCILIATION_KEY), "full").dropna(
        subset=list(RECONCILIATION_KEY)
    )
    joined_df = joined_df.fillna(0, subset=["archive_count", "live_count"])

    archive_count = F.col("archive_count")
    live_count = F.col("live_count")
    is_one_to_one = (archive_count == 1) & (live_count == 1)
    delay_matches = F.col("archive_delay").eqNullSafe(F.col("live_delay"))
    outcome = (
        F.when(archive_count == 0, "LIVE_ONLY")
        .when(live_count == 0, "ARCHIVE_ONLY")
        .when(~is_one_to_one, "AMBIGUOUS")
        .when(
            delay_matches & (F.col("archive_cancelled") == F.col("live_cancelled")),
            "AGREES",
        )
        .otherwise("DIFFERS")
    )
    delay_difference = F.when(
        is_one_to_one, F.col("archive_delay") - F.col("live_delay")
    ).alias("delay_difference")
    return joined_df.select(
        *RECONCILIATION_KEY,
        archive_count,
        live_count,
        outcome.alias("outcome"),
        delay_difference,
    )
