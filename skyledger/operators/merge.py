"""Upserts implemented as joins.

Matching reads only the target's keys and labels each source row with its merge action. A load can therefore
match against a whole table and still rewrite only the partitions that change.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.temporal import utc_timestamp_lit
from skyledger.operators.lookups import lookup_join
from skyledger.operators.sizing import split_by_keys_if_large

MERGE_ACTION_COL = "merge_action"
INSERT = "INSERT"
UPDATE = "UPDATE"
DELETE = "DELETE"
KEEP = "KEEP"
CONFLICT = "CONFLICT"


def is_merge_action(action: str) -> Column:
    return F.col(MERGE_ACTION_COL) == action


def classify_changes(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    carry: Sequence[str] = (),
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Label each source row INSERT or UPDATE and add the `carry` columns from the matching target row.

    `keys` must be unique on both sides. Set `nulls_match` only if a key is nullable: it prevents Spark
    from reusing the partitioning of a source that was just deduplicated by those keys.
    """
    labelled_target = target.withColumn(MERGE_ACTION_COL, F.lit(UPDATE))
    return lookup_join(
        source,
        labelled_target,
        keys,
        [*carry, MERGE_ACTION_COL],
        nulls_match=nulls_match,
    ).fillna({MERGE_ACTION_COL: INSERT})


def classify_newer_changes(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    version_cols: Sequence[str],
    carry: Sequence[str] = (),
) -> DataFrame:
    """Like `classify_changes`, but drop updates that are not newer than the target row according to `version_cols`."""
    version = F.struct(*version_cols)
    changes = classify_changes(
        target.withColumn("_stored_version", version),
        source,
        keys,
        [*carry, "_stored_version"],
    )
    return changes.filter(
        is_merge_action(INSERT) | (version > F.col("_stored_version"))
    ).drop("_stored_version")


def classify_insert_heavy_changes(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    version_cols: Sequence[str],
    carry: Sequence[str] = (),
) -> DataFrame:
    """Like `classify_newer_changes`, but skip the shuffle for definitely new keys. `source` must be stored or checkpointed."""
    candidates, new_rows = split_by_keys_if_large(source, target, keys)
    changes = classify_newer_changes(target, candidates, keys, version_cols, carry)
    return changes.unionByName(
        new_rows.withColumn(MERGE_ACTION_COL, F.lit(INSERT)), allowMissingColumns=True
    )


def classify_changes_with_fallback(
    target: DataFrame,
    source: DataFrame,
    key: str,
    fallback_keys: Sequence[str],
    carry: Sequence[str] = (),
) -> DataFrame:
    """Like `classify_changes` on `key`, but match on `fallback_keys` where `key` is null on both sides.

    Fallback keys need not be unique. A source row updates every target row for which it is the only match. Source
    rows that match the same target row are labelled CONFLICT, and all unmatched rows are inserted.
    Conflicts are detected by counting, so m source rows and n target rows never produce m * n pairs. Fallback keys
    are nulled out where `key` is set, which allows a single equi-join; an OR condition would plan a nested loop join.
    """
    key_is_null = F.col(key).isNull()
    masked_fallback = {
        f"_fallback_{name}": F.when(key_is_null, F.col(name)) for name in fallback_keys
    }
    duplicate_keys = (
        source.filter(key_is_null).groupBy(*fallback_keys).count().filter("count > 1")
    )
    null_key_target = lookup_join(
        target.filter(key_is_null),
        duplicate_keys,
        fallback_keys,
        {"_rivals": "count"},
        nulls_match=True,
        hot_keys=True,
    )

    non_conflicting = target.filter(~key_is_null).unionByName(
        null_key_target.filter("_rivals IS NULL").drop("_rivals")
    )
    conflicting = (
        null_key_target.filter("_rivals IS NOT NULL")
        .select(key, *fallback_keys, F.lit(CONFLICT).alias(MERGE_ACTION_COL))
        .distinct()
    )
    labelled_target = non_conflicting.withColumn(
        MERGE_ACTION_COL, F.lit(UPDATE)
    ).unionByName(conflicting, allowMissingColumns=True)
    join_inputs = [df.withColumns(masked_fallback) for df in (source, labelled_target)]
    return (
        lookup_join(
            *join_inputs,
            [key, *masked_fallback],
            [*carry, MERGE_ACTION_COL],
            nulls_match=True,
        )
        .fillna({MERGE_ACTION_COL: INSERT})
        .drop(*masked_fallback)
    )


def count_rows_per_key(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return `source_count` and `target_count` for every key on either side. Nulls are treated as equal."""
    combined = target.select(*keys, F.lit(False).alias("_source")).union(
        source.select(*keys, F.lit(True))
    )
    return combined.groupBy(*keys).agg(
        F.count_if("_source").alias("source_count"),
        F.count_if(~F.col("_source")).alias("target_count"),
    )


def merge_upsert(
    target: DataFrame, source: DataFrame, keys: Sequence[str], carry: Sequence[str] = ()
) -> DataFrame:
    """Return the full target after the upsert. Matched rows are overwritten, even with nulls, except for `carry` columns."""
    unchanged = lookup_join(
        target, source, keys, [], how="left_anti", nulls_match=True
    ).withColumn(MERGE_ACTION_COL, F.lit(KEEP))
    return unchanged.unionByName(
        classify_changes(target, source, keys, carry, nulls_match=True),
        allowMissingColumns=True,
    )


def filter_new_rows(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return source rows whose key is not yet in the target. `keys` must be unique in the target."""
    return lookup_join(source, target, keys, [], how="left_anti")


def stamp_audit_columns(
    merged: DataFrame, load_ts: datetime, created_col: str, updated_col: str
) -> DataFrame:
    """Set the created timestamp on inserted rows and the updated timestamp on inserted and updated rows."""

    def audit_timestamp(name: str, *actions: str) -> Column:
        timestamp = F.when(
            F.col(MERGE_ACTION_COL).isin(*actions), utc_timestamp_lit(load_ts)
        )
        return timestamp.otherwise(F.col(name)) if name in merged.columns else timestamp

    return merged.withColumns(
        {
            created_col: audit_timestamp(created_col, INSERT),
            updated_col: audit_timestamp(updated_col, INSERT, UPDATE),
        }
    )


def merge_count_aggregates() -> list[Column]:
    """Return aggregates that count a merge's inserted and updated rows."""
    return [
        F.count_if(is_merge_action(INSERT)).alias("rows_inserted"),
        F.count_if(is_merge_action(UPDATE)).alias("rows_updated"),
    ]
