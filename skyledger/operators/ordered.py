"""Skew-tolerant running aggregates.

A plain window sends all rows of a key to one task, and a single placeholder tail number or stuck gateway can
account for a third of a table. Here rows are range-partitioned by key and sort order, which splits a hot key into
even ranges. Each range computes its own window, then combines it with the aggregates of the key's preceding ranges.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from skyledger.operators.lookups import lookup_join
from skyledger.session import materialize

RANGE_ID_COL = "_slice"


def partition_by_range(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition `df` and add the range ID. The result is checkpointed because range boundaries are sampled."""
    return materialize(
        df.repartitionByRange(*order_by).withColumn(
            RANGE_ID_COL, F.spark_partition_id()
        )
    )


def add_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running sums and maxima per key, excluding the current row. A key's first row gets 0 and null respectively.

    The maximum of a struct that starts with the `order_by` columns is the previous row, equivalent to `lag`.
    """
    sums, maxima = sums or {}, maxima or {}
    measures = [(name, F.sum, value) for name, value in sums.items()]
    measures += [(name, F.max, value) for name, value in maxima.items()]
    partitioned = partition_by_range(df, [*keys, *order_by])
    range_keys = [*keys, RANGE_ID_COL]

    preceding_ranges_window = _preceding_rows_window(keys, [RANGE_ID_COL])
    carryover = partitioned.groupBy(*range_keys).agg(
        *[agg_fn(value).alias(name) for name, agg_fn, value in measures]
    )
    carryover = carryover.select(
        *range_keys,
        F.count("*").over(preceding_ranges_window).alias("_earlier_slices"),
        *[
            agg_fn(name).over(preceding_ranges_window).alias(f"_carried_{name}")
            for name, agg_fn, _ in measures
        ],
    )
    # Safe to broadcast: only one key can span each range boundary, so fewer rows remain than there are partitions.
    carryover = F.broadcast(
        carryover.filter(F.col("_earlier_slices") > 0).drop("_earlier_slices")
    )

    # Keep one task per range; hash partitioning could put several ranges of a hot key in the same task.
    local_df = partitioned.repartitionById(
        max(partitioned.rdd.getNumPartitions(), 1), RANGE_ID_COL
    )
    local_window = _preceding_rows_window(range_keys, order_by)
    local_df = local_df.withColumns(
        {name: agg_fn(value).over(local_window) for name, agg_fn, value in measures}
    )
    totals = {
        name: F.zeroifnull(name) + F.zeroifnull(f"_carried_{name}") for name in sums
    }
    totals |= {name: F.greatest(name, f"_carried_{name}") for name in maxima}
    joined = lookup_join(local_df, carryover, range_keys, nulls_match=True)
    return joined.withColumns(totals).drop(
        RANGE_ID_COL, *[f"_carried_{name}" for name in totals]
    )


def _preceding_rows_window(
    partition_by: Sequence[str], order_by: Sequence[str]
) -> WindowSpec:
    return (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
