"""Aggregate expressions. Ratios use decimal division because doubles cannot represent rounding ties exactly."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maximum departure delay (inclusive) for a flight to count as on time.
ON_TIME_MINUTES = 15

ADDITIVE_MEASURES = (
    "flight_count",
    "delay_count",
    "cancel_count",
    "delay_total",
    "delays_known",
)


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def ratio(numerator: Column, denominator: Column, precision: int = 10) -> Column:
    """Divide and round half-up to two decimal places; null if the denominator is zero."""
    return F.try_divide(numerator.cast("decimal(22,2)"), denominator).try_cast(
        f"decimal({precision},2)"
    )


def percentage(numerator: Column, denominator: Column) -> Column:
    return ratio(numerator.cast("bigint") * 100, denominator, 5)


def mean(values: Column | str, precision: int = 10) -> Column:
    """Return the mean of the non-null values, rounded half-up to two decimal places."""
    return ratio(F.sum(values), F.count(values), precision)


def total(values: Column | str) -> Column:
    """Sum the values, returning zero instead of null if there are none."""
    return F.coalesce(F.sum(values), F.lit(0))


def concat_sources(sources: Column | str = "source_system") -> Column:
    """Merge a group's comma-separated source lists into one sorted, deduplicated list.

    Only distinct lists are collected, so the aggregation buffer grows with the number of sources, not rows.
    """
    source_names = F.split(F.array_join(F.collect_set(sources), ","), ",")
    merged = F.array_join(
        F.sort_array(F.array_remove(F.array_distinct(source_names), "")), ","
    )
    return F.when(merged != "", merged)


def is_delayed(threshold: int = ON_TIME_MINUTES) -> Column:
    """Check whether the delay exceeds the threshold. A null delay counts as not delayed."""
    return F.coalesce(F.col("delay_minutes") > threshold, F.lit(False))


def is_on_time(
    cancelled_is_late: bool = False, threshold: int = ON_TIME_MINUTES
) -> Column:
    not_delayed = ~is_delayed(threshold)
    return not_delayed & ~F.col("cancelled_flag") if cancelled_is_late else not_delayed


def otp_percentage(
    cancelled_is_late: bool = False, threshold: int = ON_TIME_MINUTES
) -> Column:
    """Return on-time performance (OTP) as a percentage of all flights, including cancelled ones."""
    return percentage(
        F.count_if(is_on_time(cancelled_is_late, threshold)), F.count("*")
    )


def additive_flight_measures(threshold: int = ON_TIME_MINUTES) -> dict[str, Column]:
    """Return the additive measures for one flight. Unlike means, their sums can be merged and retracted."""
    measures = {
        "flight_count": F.lit(1),
        "delay_count": is_delayed(threshold),
        "cancel_count": F.col("cancelled_flag"),
        "delay_total": F.zeroifnull("delay_minutes"),
        "delays_known": F.isnotnull("delay_minutes"),
    }
    return {name: value.cast("bigint") for name, value in measures.items()}


def sum_flight_measures(threshold: int = ON_TIME_MINUTES) -> list[Column]:
    return [
        F.sum(value).alias(name)
        for name, value in additive_flight_measures(threshold).items()
    ]


def punctuality_metrics(precision: int = 10) -> dict[str, Column]:
    """Derive mean delay and on-time performance from the summed additive measures."""
    flight_count = F.col("flight_count")
    return {
        "avg_delay_minutes": ratio(
            F.col("delay_total"), F.col("delays_known"), precision
        ),
        "otp_percentage": percentage(flight_count - F.col("delay_count"), flight_count),
    }
