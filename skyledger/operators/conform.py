"""Conform DataFrames to a declared table schema."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.temporal import utc_timestamp_lit
from skyledger.model.spec import ColumnSpec, RuntimeDefault, TableSpec


def apply_mapping(df: DataFrame, columns: Mapping[str, Column | str]) -> DataFrame:
    """Copy, rename or derive each target column, and drop all others."""
    return df.select(
        *[
            (F.col(source) if isinstance(source, str) else source).alias(name)
            for name, source in columns.items()
        ]
    )


def apply_defaults(df: DataFrame, spec: TableSpec, load_ts: datetime) -> DataFrame:
    """Add declared columns missing from `df`, filled with their default or null. Existing nulls are preserved."""

    def default_value(column: ColumnSpec) -> Column:
        return (
            utc_timestamp_lit(load_ts)
            if column.default is RuntimeDefault.LOAD_TIME
            else F.lit(column.default).cast(column.type)
        )

    present_cols = set(df.columns)
    missing_cols = {
        column.name: default_value(column)
        for column in spec.columns
        if column.name not in present_cols
    }
    return df.withColumns(missing_cols) if missing_cols else df


def conform_types(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Select the declared columns in schema order and cast them to their declared types.

    A null in a required column fails the job. Overlong strings are not truncated, so quality checks can report them.
    """

    def null_checked_expr(column: ColumnSpec) -> str:
        error_expr = (
            f"raise_error('{spec.qualified_name}.{column.name} must not be null')"
        )
        return (
            f"coalesce(`{column.name}`, {error_expr})"
            if column.required
            else f"`{column.name}`"
        )

    return df.selectExpr(
        *[_cast_expr(null_checked_expr(column), column) for column in spec.columns]
    )


def create_empty_df(spark: SparkSession, spec: TableSpec) -> DataFrame:
    """Create an empty DataFrame with the declared schema. The optimizer knows it is empty and eliminates joins to it."""
    return (
        spark.range(1)
        .selectExpr(*[_cast_expr("NULL", column) for column in spec.columns])
        .limit(0)
    )


def _cast_expr(expr: str, column: ColumnSpec) -> str:
    return f"CAST({expr} AS {column.type}) AS `{column.name}`"
