"""Detect rows that are already colocated by date, so a partitioned write can skip shuffling them.

A feed's files tend to be clustered by date, apart from late-arriving rows. This is measured rather than assumed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Identifies the file split a row was read from. Null or absent for rows that have since been shuffled.
SOURCE_SPLIT_COL = "_origin"

_ROWS_PER_SPLIT = 1_000_000
# A split's rows for a partition get their own output file if they reach this row count or this fraction of the partition.
_MIN_FILE_ROWS = 50_000
_MIN_FILE_FRACTION = 1 / 32


def with_source_split(df: DataFrame) -> DataFrame:
    """Add `SOURCE_SPLIT_COL` to a DataFrame read directly from Parquet files."""
    return df.withColumn(
        SOURCE_SPLIT_COL,
        F.expr(
            f"xxhash64(_metadata.file_path, _metadata.row_index div {_ROWS_PER_SPLIT})"
        ),
    )


def is_colocated(df: DataFrame, partition: Column) -> Column:
    """Return a predicate for rows whose source split holds enough rows of their `partition` to form an output file.

    Collects one hash per such file to the driver.
    """
    group_id = F.xxhash64(SOURCE_SPLIT_COL, partition)
    group_sizes = (
        df.filter(F.isnotnull(SOURCE_SPLIT_COL))
        .groupBy(partition.alias("partition"), group_id.alias("group"))
        .count()
    )
    min_rows = F.least(
        F.lit(_MIN_FILE_ROWS),
        F.sum("count").over(Window.partitionBy("partition")) * _MIN_FILE_FRACTION,
    )
    large_group_ids = (
        group_sizes.withColumn("enough", min_rows)
        .filter("count >= enough")
        .agg(F.collect_list("group"))
        .first()[0]
    )
    return F.isnotnull(SOURCE_SPLIT_COL) & group_id.isin(large_group_ids)
