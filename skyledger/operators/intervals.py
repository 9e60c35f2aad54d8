"""Time interval operations per key: gaps, coverage, overlaps and sums within an interval.

Intervals are half-open: [`start`, `end`). Only `overlap_join`, which returns pairs, joins a key's intervals
pairwise. The other operations use a sweep line over the intervals in time order.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.measures import total
from skyledger.functions.temporal import elapsed_fractional_seconds, time_bucket
from skyledger.operators.lookups import lookup_join
from skyledger.operators.ordered import add_running_aggregates


def _explode_endpoints(sign_col: str) -> Column:
    """Explode each interval into two events timestamped `at`, with `sign_col` 1 for the start and -1 for the end."""
    endpoints = [
        F.struct(F.col(endpoint).alias("at"), F.lit(sign).alias(sign_col))
        for endpoint, sign in (("start", 1), ("end", -1))
    ]
    return F.inline(F.array(*endpoints))


def split_by_day(intervals: DataFrame) -> DataFrame:
    """Split each interval into one segment per `day`: its start day and every later day it overlaps."""
    start, end = F.col("start"), F.col("end")
    first_day = start.cast("date")
    last_day = F.greatest(start, end - F.expr("INTERVAL 1 MICROSECOND")).cast("date")
    days = intervals.withColumn("day", F.explode(F.sequence(first_day, last_day)))
    return days.withColumn("is_first_day", F.col("day") == first_day).withColumns(
        {
            "start": F.greatest(start, F.col("day").cast("timestamp_ntz")),
            "end": F.least(end, F.date_add("day", 1).cast("timestamp_ntz")),
        }
    )


def _sweep_open_intervals(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the number of `open` intervals after each event and the `seconds` until the next event that day."""
    day_window = Window.partitionBy(*keys, "day").orderBy("at")
    return events.withColumns(
        {
            "open": F.sum("change").over(day_window),
            "seconds": elapsed_fractional_seconds("at", F.lead("at").over(day_window)),
        }
    )


def daily_coverage(
    intervals: DataFrame, keys: Sequence[str], first_day_sums: Sequence[str] = ()
) -> DataFrame:
    """Compute `period_count`, `summed_seconds` and `covered_seconds` (overlaps counted once) per key and day.

    The `first_day_sums` columns are summed over the intervals that start that day. Endpoints with the same timestamp
    are aggregated before the shuffle, so a window partition holds at most one row per distinct timestamp in a day.
    """
    is_start = F.col("change") == 1
    endpoints = split_by_day(intervals).select(
        *keys, "day", "is_first_day", *first_day_sums, _explode_endpoints("change")
    )
    events = endpoints.groupBy(*keys, "day", "at").agg(
        F.sum("change").alias("change"),
        F.count_if(is_start).alias("opened"),
        *[
            F.sum(F.when(is_start & F.col("is_first_day"), F.col(name))).alias(name)
            for name in first_day_sums
        ],
    )
    return (
        _sweep_open_intervals(events, keys)
        .groupBy(*keys, "day")
        .agg(
            F.sum("opened").alias("period_count"),
            total(F.col("open") * F.col("seconds"))
            .cast("decimal(28,6)")
            .alias("summed_seconds"),
            total(F.when(F.col("open") > 0, F.col("seconds"))).alias("covered_seconds"),
            *[total(name).alias(name) for name in first_day_sums],
        )
    )


def _coverage_for_days(
    days: DataFrame, coverage: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return daily segments equivalent to `coverage` on each key's given days, without exploding long intervals.

    Each interval produces a segment on its start day only. All intervals that extend into a requested day from
    earlier days are merged into one segment, from midnight to their latest end.
    """
    segments = coverage.select(
        *keys, F.col("start").cast("date").alias("day"), "start", "end"
    )
    grouped = segments.unionByName(
        days.select(*keys, "day"), allowMissingColumns=True
    ).groupBy(*keys, "day")
    preceding_days_window = (
        Window.partitionBy(*keys)
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover = grouped.agg(F.max("end").alias("end")).withColumn(
        "end", F.max("end").over(preceding_days_window)
    )
    segments = segments.unionByName(
        carryover.withColumn("start", F.col("day").cast("timestamp_ntz"))
    ).filter("start < end")
    return segments.withColumn(
        "end", F.least("end", F.date_add("day", 1).cast("timestamp_ntz"))
    )


def covered_seconds(
    intervals: DataFrame, coverage: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add `covered_seconds`, the time each interval overlaps any `coverage` interval with the same key.

    `intervals` must be distinct. One sweep per key and day computes a running total of covered time. An interval's
    coverage is the total at its end minus the total at its start.
    """
    probes = split_by_day(intervals.withColumn("span", F.struct(*intervals.columns)))
    coverage_events = _coverage_for_days(probes, coverage, keys).select(
        *keys, "day", _explode_endpoints("change")
    )
    coverage_events = coverage_events.groupBy(*keys, "day", "at").agg(
        F.sum("change").alias("change")
    )
    probes = probes.select(*keys, "day", "span", _explode_endpoints("sign"))

    preceding_window = (
        Window.partitionBy(*keys, "day")
        .orderBy("at")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_seconds = (
        F.sum(F.when(F.col("open") > 0, F.col("seconds")))
        .over(preceding_window)
        .cast("decimal(18,6)")
    )
    timeline = _sweep_open_intervals(
        coverage_events.unionByName(probes, allowMissingColumns=True), keys
    ).withColumn("clock", running_seconds)
    signed_seconds = F.when(F.col("sign") == 1, -F.col("clock")).otherwise(
        F.col("clock")
    )
    per_interval = (
        timeline.filter(F.col("span").isNotNull())
        .groupBy("span")
        .agg(total(signed_seconds).alias("covered_seconds"))
    )
    return per_interval.select("span.*", "covered_seconds")


def find_gaps(intervals: DataFrame, keys: Sequence[str], id_col: str) -> DataFrame:
    """Return the gaps between each key's intervals, each with the `id_col` of the interval that follows it."""
    with_max_end = add_running_aggregates(
        intervals, keys, ["start", id_col], maxima={"reached": F.col("end")}
    )
    return with_max_end.filter(F.col("start") > F.col("reached")).select(
        *keys, id_col, F.col("reached").alias("start"), F.col("start").alias("end")
    )


def overlap_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    slot: timedelta = timedelta(hours=6),
) -> DataFrame:
    """Join overlapping intervals with the same key, adding `overlap_start` and `overlap_end`.

    Intervals are joined within time buckets of size `slot`, which spreads a hot key across tasks and avoids comparing
    distant intervals. To prevent duplicates, a pair is emitted only in the bucket where its overlap starts. Intervals
    in `right` may be of any length: they are expanded only into buckets where `left` has an interval for that key.
    """
    bucket_seconds = int(slot.total_seconds())
    buckets = F.sequence(
        time_bucket("start", bucket_seconds), time_bucket("end", bucket_seconds)
    )
    left_bucketed = left.filter("start < end").withColumn("_slot", F.explode(buckets))
    spans_bucket = F.col("_slot").between(
        time_bucket("start", bucket_seconds), time_bucket("end", bucket_seconds)
    )
    left_buckets = left_bucketed.select(*keys, "_slot").distinct()
    right_bucketed = lookup_join(
        right.filter("start < end"),
        left_buckets,
        keys,
        how="inner",
        where=spans_bucket,
        hot_keys=True,
    )
    right_bucketed = right_bucketed.withColumnsRenamed(
        {"start": "_start", "end": "_end"}
    )
    overlap_start = F.greatest("start", "_start")
    overlap_end = F.least("end", "_end")
    overlap_starts_in_bucket = (overlap_start < overlap_end) & (
        time_bucket(overlap_start, bucket_seconds) == F.col("_slot")
    )
    pairs = lookup_join(
        left_bucketed,
        right_bucketed,
        [*keys, "_slot"],
        how="inner",
        where=overlap_starts_in_bucket,
    )
    return pairs.withColumns(
        {"overlap_start": overlap_start, "overlap_end": overlap_end}
    ).drop("_slot", "_start", "_end")


def sum_within_intervals(
    intervals: DataFrame,
    points: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
) -> DataFrame:
    """Sum `measures` for each interval over the `points` with the same key whose `at` timestamp falls within it.

    `intervals` must be distinct, and a null start means no lower bound. Each sum is the running total at the
    interval's end minus the running total at its start.
    """
    probes = intervals.select(
        *keys, F.struct(*intervals.columns).alias("span"), _explode_endpoints("sign")
    )
    point_totals = points.groupBy(*keys, "at").agg(
        *[F.sum(name).alias(name) for name in measures]
    )
    timeline = probes.filter(F.col("at").isNotNull()).unionByName(
        point_totals, allowMissingColumns=True
    )
    timeline = timeline.withColumn("is_point", F.col("span").isNull())
    running_totals = add_running_aggregates(
        timeline,
        keys,
        ["at", "is_point", "span"],
        sums={f"_{name}": F.col(name) for name in measures},
    )
    per_interval = running_totals.filter(~F.col("is_point")).groupBy("span")
    per_interval = per_interval.agg(
        *[F.sum(-F.col("sign") * F.col(f"_{name}")).alias(name) for name in measures]
    )
    return per_interval.select("span.*", *measures)
