"""Preflight checks for fact loads. Lookups against a missing or ambiguous dimension would produce incorrect keys."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.temporal import calendar_day
from skyledger.model import gold
from skyledger.model.spec import TableSpec
from skyledger.operators.lookups import END, EFFECTIVE_START, UNKNOWN_KEY
from skyledger.operators.quality import ValidationError
from skyledger.plans.gold.calendar import extend_calendar
from skyledger.sources.files import StorageDirectory
from skyledger.sources.tables import PublishCheck, Table
from skyledger.sources.warehouse import TABLES, Warehouse

MISSING_LAYER = "MISSING_LAYER"
MISSING_TABLE = "MISSING_TABLE"
MISSING_COLUMN = "MISSING_COLUMN"
DUPLICATE_KEY = "DUPLICATE_KEY"
OVERLAPPING_VERSIONS = "OVERLAPPING_VERSIONS"

_PROBLEM_SCHEMA = (
    "struct<finding: string, table_name: string, item: string, row_count: bigint>"
)


class PreflightError(ValidationError):
    """Raised when a load fails validation before writing any data. `problems` lists every finding."""

    def __init__(self, message: str, problems: DataFrame):
        super().__init__(message)
        self.problems = problems


def open_fact(warehouse: Warehouse, fact: TableSpec, *checks: PublishCheck) -> Table:
    """Validate a fact's dimensions and return its table. Writes first extend the date dimension to cover their dates."""
    problems = find_dimension_problems(warehouse, fact)
    if (
        findings := problems.select(F.concat_ws(" ", "finding", "table_name"))
        .distinct()
        .collect()
    ):
        summary = ", ".join(sorted(finding for (finding,) in findings))
        raise PreflightError(
            f"Validation failed: cannot load {fact.name} into {warehouse.gold}: {summary}",
            problems,
        )
    if gold.DIM_DATE in get_referenced_dimensions(fact):
        checks = (lambda _, rows: extend_calendar(warehouse, rows), *checks)
    return warehouse.table(fact, *checks)


def get_referenced_dimensions(fact: TableSpec) -> set[TableSpec]:
    return {TABLES[column.parent] for column in fact.columns if column.parent} - {
        gold.FACT_FLIGHT_OPERATIONS
    }


def find_dimension_problems(warehouse: Warehouse, fact: TableSpec) -> DataFrame:
    """Return one row per problem in a fact's stored dimensions: `finding`, `table_name`, `item`, `row_count`."""
    spark, dimensions, missing, key_ranges = (
        warehouse.spark,
        get_referenced_dimensions(fact),
        [],
        [],
    )
    if not StorageDirectory(spark, warehouse.gold).has():
        dimensions, missing = set(), [(MISSING_LAYER, None, None)]
    for spec in filter(dimensions.__contains__, gold.TABLES):
        if (table := Table.find(spark, warehouse.gold, spec.name)) is None:
            missing.append((MISSING_TABLE, spec.name, None))
            continue
        missing_columns = [name for name in spec.names if name not in table.spec.names]
        missing += [(MISSING_COLUMN, spec.name, name) for name in missing_columns]
        if {*spec.key, *spec.primary_key, END}.isdisjoint(missing_columns):
            key_ranges.append(_get_key_validity_ranges(table.read(), spec))

    problem_array = F.array(
        *[
            F.struct(*map(F.lit, (*problem, None))).cast(_PROBLEM_SCHEMA)
            for problem in missing
        ]
    )
    problems = spark.range(1, numPartitions=1).select(
        F.inline(problem_array.cast(f"array<{_PROBLEM_SCHEMA}>"))
    )
    return (
        problems.union(_find_ambiguous_keys(reduce(DataFrame.union, key_ranges)))
        if key_ranges
        else problems
    )


def _get_key_validity_ranges(dimension: DataFrame, spec: TableSpec) -> DataFrame:
    """Return each member's business key and validity range. In a dimension without history, all rows share one range."""
    has_history = EFFECTIVE_START in spec.key
    max_date = calendar_day(date.max)
    return dimension.filter(F.col(spec.primary_key[0]) != UNKNOWN_KEY).select(
        F.lit(OVERLAPPING_VERSIONS if has_history else DUPLICATE_KEY).alias("finding"),
        F.lit(spec.name).alias("table_name"),
        F.col(spec.key[0]).cast("string").alias("item"),
        (F.col(EFFECTIVE_START) if has_history else max_date).alias(EFFECTIVE_START),
        (F.coalesce(END, max_date) if has_history else max_date).alias(END),
    )


def _find_ambiguous_keys(ranges: DataFrame) -> DataFrame:
    """Find duplicate or overlapping keys. Pre-aggregating by start date bounds the window size, even for skewed keys."""
    group_columns = ["finding", "table_name", "item"]
    by_start_date = ranges.groupBy(*group_columns, EFFECTIVE_START).agg(
        F.count("*").alias("rows"), F.max(END).alias(END)
    )
    has_conflict = (F.col("rows") > 1) | (
        F.lag(END).over(Window.partitionBy(*group_columns).orderBy(EFFECTIVE_START))
        >= F.col(EFFECTIVE_START)
    )
    by_key = by_start_date.withColumn("clashes", has_conflict).groupBy(*group_columns)
    by_key = by_key.agg(
        F.sum("rows").alias("row_count"), F.max("clashes").alias("clashes")
    )
    return by_key.filter("clashes").drop("clashes")
