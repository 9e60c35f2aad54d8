"""Deduplication and top-N selection per key.

Filtering directly on a rank lets Spark limit each group within every input partition before the
shuffle. A key with a billion duplicates therefore shuffles only one row per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[Column | str],
    order_by: Sequence[Column],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows per key in the given order, numbered from 1 in `rank_col`."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def first_row_per_key(
    df: DataFrame, keys: Sequence[Column | str], order_by: Sequence[Column]
) -> DataFrame:
    return top_n_per_key(df, keys, order_by, 1, "_rank").drop("_rank")


def dedup_latest(
    df: DataFrame, keys: Sequence[Column | str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the row with the highest `order_by` values for each key. Keys may be expressions."""
    return first_row_per_key(df, keys, [F.desc(name) for name in order_by])


def dedup_earliest(
    df: DataFrame, keys: Sequence[Column | str], order_by: Sequence[str]
) -> DataFrame:
    return first_row_per_key(df, keys, [F.asc_nulls_last(name) for name in order_by])


def top_contributor(member_col: str, weight_col: str) -> Column:
    """Build an aggregate that returns the member with the highest weight, or the lowest such member on ties.

    The input must already be summed per member. Rows with a null member or weight are ignored.
    """
    is_eligible = F.col(member_col).isNotNull() & F.col(weight_col).isNotNull()
    return F.min(F.when(is_eligible, F.struct(-F.col(weight_col), member_col)))[
        member_col
    ]


def filter_unique_keys(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return keys that occur exactly once, with that row's `columns`. Keys containing a null are excluded."""
    grouped = df.dropna(subset=list(keys)).groupBy(*keys)
    grouped = grouped.agg(
        F.count("*").alias("_rows"), *[F.min(name).alias(name) for name in columns]
    )
    return grouped.filter(F.col("_rows") == 1).drop("_rows")
