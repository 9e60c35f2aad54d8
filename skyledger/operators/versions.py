"""SCD Type 2 history: one row per version of a key, valid over an inclusive date range.

The input is daily snapshots: at most one row per key and `effective_start_date`. Window partitions are
therefore bounded by the number of days, regardless of how many raw rows a key had.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.temporal import calendar_day
from skyledger.operators.lookups import END, EFFECTIVE_START, semi_join
from skyledger.operators.merge import MERGE_ACTION_COL, INSERT, UPDATE

CURRENT_FLAG_COL = "is_current_flag"


def _differs_from_previous(key: str, tracked_cols: Sequence[str]) -> Column:
    values = F.struct(*tracked_cols)
    return ~values.eqNullSafe(
        F.lag(values).over(Window.partitionBy(key).orderBy(EFFECTIVE_START))
    )


def add_effective_ranges(versions: DataFrame, key: str) -> DataFrame:
    """End each version the day before the next one starts, leaving the latest open-ended and flagged as current."""
    next_start = F.lead(EFFECTIVE_START).over(
        Window.partitionBy(key).orderBy(EFFECTIVE_START)
    )
    return versions.withColumn(END, F.date_sub(next_start, 1)).withColumn(
        CURRENT_FLAG_COL, F.col(END).isNull()
    )


def build_scd2_history(
    snapshots: DataFrame, key: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Create a version for each key's first snapshot and for every snapshot in which a tracked column changes."""
    versions = (
        snapshots.withColumn("_opens", _differs_from_previous(key, tracked_cols))
        .filter("_opens")
        .drop("_opens")
    )
    return add_effective_ranges(versions, key)


def classify_scd2_changes(
    target: DataFrame,
    snapshots: DataFrame,
    key: str,
    tracked_cols: Sequence[str],
    carry: Sequence[str],
) -> DataFrame:
    """Return the inserts and updates that extend the `target` history with snapshots that do not predate it.

    The current version of every key in `snapshots` is updated and keeps its `carry` columns: it is expired if a later
    snapshot differs, and overwritten by a snapshot with the same start date. Other keys are unaffected.
    """
    current = semi_join(
        target.filter(F.col(CURRENT_FLAG_COL)), snapshots, [key]
    ).select(*snapshots.columns, *carry)
    timeline = current.withColumn(MERGE_ACTION_COL, F.lit(UPDATE)).unionByName(
        snapshots.withColumn(MERGE_ACTION_COL, F.lit(INSERT)), allowMissingColumns=True
    )
    value_cols = [
        name for name in snapshots.columns if name not in (key, EFFECTIVE_START)
    ]
    from_source = F.col(MERGE_ACTION_COL) == INSERT
    daily = timeline.repartition(key).groupBy(key, EFFECTIVE_START)
    daily = daily.agg(
        F.max_by(F.struct(*value_cols), from_source).alias("_values"),
        F.min_by(F.struct(*carry, MERGE_ACTION_COL), from_source).alias("_identity"),
    ).select(key, EFFECTIVE_START, "_values.*", "_identity.*")
    flagged = daily.withColumn(
        "_opens", ~from_source | _differs_from_previous(key, tracked_cols)
    )
    return add_effective_ranges(flagged.filter("_opens").drop("_opens"), key)


def backdate_first_versions(versions: DataFrame, key: str, start: date) -> DataFrame:
    """Backdate each key's first version to `start`, preserving the original start date in `known_since`."""
    is_first = (
        F.row_number().over(Window.partitionBy(key).orderBy(EFFECTIVE_START)) == 1
    )
    backdated = F.when(
        is_first, F.least(F.col(EFFECTIVE_START), calendar_day(start))
    ).otherwise(F.col(EFFECTIVE_START))
    return versions.withColumn("known_since", F.col(EFFECTIVE_START)).withColumn(
        EFFECTIVE_START, backdated
    )
