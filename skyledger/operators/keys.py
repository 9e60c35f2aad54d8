"""Generate dense surrogate keys without moving the table to a single partition.

Rows are range-partitioned evenly and numbered within each partition, then offset by the row counts of the
preceding partitions. Only those counts are collected, one per partition. If the sort order is unique, the keys
do not depend on the input partitioning.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.ordered import RANGE_ID_COL
from skyledger.session import materialize

# monotonically_increasing_id() stores a row's position within its partition in the lower 33 bits.
_ROW_POSITION_MASK = (1 << 33) - 1


def partition_for_key_assignment(
    df: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Range-partition and sort `df` so that rows with a null or missing `key` can be numbered in `order_by` order.

    The result is checkpointed because range boundaries are sampled: recomputing them after an executor
    failure could move rows between partitions.
    """
    if key not in df.columns:
        df = df.withColumn(key, F.lit(None).cast("bigint"))
    position_cols = {
        RANGE_ID_COL: F.spark_partition_id(),
        "_position": F.monotonically_increasing_id().bitwiseAND(_ROW_POSITION_MASK),
    }
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(
        F.isnotnull(key), *order_by
    )
    return materialize(sorted_df.withColumns(position_cols))


def assign_surrogate_keys(
    partitioned_df: DataFrame, key: str, new_row_counts: Mapping[int, int], after: int
) -> DataFrame:
    """Assign keys starting at `after + 1`. `new_row_counts` maps each partition ID to its number of rows without a key."""
    offsets = accumulate(
        (
            new_row_counts.get(partition_id, 0)
            for partition_id in range(max(new_row_counts, default=0))
        ),
        initial=after + 1,
    )
    offset_array = F.from_json(F.lit(str(list(offsets))), "array<bigint>")
    surrogate_key = F.coalesce(
        F.col(key), F.get(offset_array, F.col(RANGE_ID_COL)) + F.col("_position")
    )
    return partitioned_df.withColumn(key, surrogate_key).drop(RANGE_ID_COL, "_position")
