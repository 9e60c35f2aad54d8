"""Two-level prefix sums that avoid shuffling all rows of a key to a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_prefix_sum(
    df: DataFrame,
    output_col: str,
    value: Column,
    *,
    keys: Sequence[str],
    bucket: Column,
    order: Sequence[str | Column],
) -> DataFrame:
    """Add `output_col`, the exclusive prefix sum of `value` per key, ordered by `bucket` and then `order`.

    One window runs within each bucket and another over the bucket totals. If a key's n rows are spread over about
    sqrt(n) buckets, neither window partition exceeds about sqrt(n) rows. Keys and buckets must not be null.
    `df` appears twice in the query plan, so it should be a materialised table or an aggregate.
    """
    df = df.withColumn("_bucket", bucket)
    bucket_keys = [*keys, "_bucket"]
    bucket_totals = df.groupBy(*bucket_keys).agg(F.sum(value).alias("_total"))
    bucket_offsets = bucket_totals.select(
        *bucket_keys,
        exclusive_prefix_sum(F.col("_total"), keys, ["_bucket"]).alias("_start"),
    )
    result = df.join(bucket_offsets, bucket_keys).withColumn(
        output_col, F.col("_start") + exclusive_prefix_sum(value, bucket_keys, order)
    )
    return result.drop("_bucket", "_start")


def exclusive_prefix_sum(
    value: Column, partition_cols: Sequence[str], order: Sequence[str | Column]
) -> Column:
    """Sum `value` over the preceding rows of each partition (0 for the first row). Partitions must be of bounded size."""
    preceding_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum(value).over(preceding_window), F.lit(0))
