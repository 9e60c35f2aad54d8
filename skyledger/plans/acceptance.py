"""Post-load acceptance checks for the warehouse. Failed checks are reported but do not stop the pipeline."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.measures import alias_columns
from skyledger.model import gold, silver
from skyledger.model.spec import TableSpec
from skyledger.operators.assertions import (
    unpivot_counts,
    find_duplicate_keys,
    count_version_violations,
)
from skyledger.operators.lookups import add_exists_flag, lookup_join
from skyledger.operators.quality import filter_invalid
from skyledger.plans.silver.flights import current_flights
from skyledger.sources.warehouse import TABLES, Warehouse, scan_table

_NULL_CHECKS = {
    "null_date_key": "date_key",
    "null_airline_key": "airline_key",
    "null_route_key": "route_key",
    "null_origin_key": "origin_airport_key",
    "null_destination_key": "destination_airport_key",
    "null_schedule_id": "schedule_id",
}


def check_flight_fact(
    spark: SparkSession, source_layer: str, target_layer: str
) -> DataFrame:
    """Run the eleven acceptance checks on the flight fact and return the `failures` count for each."""
    warehouse = Warehouse(spark, source_layer, target_layer)
    revisions = scan_table(spark, source_layer, silver.FLIGHT_OPERATIONS.name)
    facts = scan_table(spark, target_layer, gold.FACT_FLIGHT_OPERATIONS.name)

    flagged, orphan_flags = _with_orphan_flags(warehouse, gold.FACT_FLIGHT_OPERATIONS)
    failure_conditions = {
        name: F.isnull(column) for name, column in _NULL_CHECKS.items()
    }
    failure_conditions["orphan_keys"] = reduce(or_, map(F.col, orphan_flags))
    with_tail_number = current_flights(revisions).filter(F.isnotnull("tail_number"))
    unresolved = lookup_join(
        facts.filter(F.isnull("aircraft_key")),
        with_tail_number,
        ["flight_id"],
        [],
        how="left_semi",
    )
    return _combine_check_results(
        [
            _count_violations("invalid_source_rows", filter_invalid(revisions)),
            _count_violations(
                "repeated_flight_ids", find_duplicate_keys(facts, ["flight_id"])
            ),
            _count_row_failures(flagged, failure_conditions),
            _count_violations("aircraft_misses", unresolved),
            _count_violations(
                "repeated_schedule_dates",
                find_duplicate_keys(facts, ["schedule_id", "date_key"]),
            ),
        ]
    )


def check_constraints(warehouse: Warehouse, spec: TableSpec) -> DataFrame:
    """Validate a stored table against the constraints in its spec, which Parquet does not enforce.

    Returns one row per not-null, length, foreign key and unique constraint, with its `failures` count.
    """
    flagged, orphan_flags = _with_orphan_flags(warehouse, spec)
    failure_conditions = {flag: F.col(flag) for flag in orphan_flags}
    for column in spec.columns:
        if column.required:
            failure_conditions[f"null_{column.name}"] = F.isnull(column.name)
        if column.length:
            failure_conditions[f"long_{column.name}"] = (
                F.length(column.name) > column.length
            )
    checks = [_count_row_failures(flagged, failure_conditions)]
    for key in dict.fromkeys([spec.primary_key, spec.key]):
        checks.append(
            _count_violations(
                f"repeated_{'_and_'.join(key)}",
                find_duplicate_keys(warehouse.read(spec), key),
            )
        )
    if spec is gold.DIM_AIRCRAFT:
        violations = count_version_violations(
            warehouse.members(spec), ["tail_number"], spec.surrogate
        )
        checks.append(_count_violations("broken_version_ranges", violations))
    return _combine_check_results(checks).select(
        F.lit(spec.name).alias("table_name"), "*"
    )


def _with_orphan_flags(
    warehouse: Warehouse, spec: TableSpec
) -> tuple[DataFrame, list[str]]:
    """Return the table with an `orphan_<column>` flag per foreign key, along with the flag column names."""
    df, flag_cols = warehouse.read(spec), []
    for column in spec.columns:
        if column.parent:
            parent = TABLES[column.parent]
            flag_col = f"orphan_{column.name}"
            df = add_exists_flag(
                df,
                warehouse.read(parent),
                {column.name: parent.primary_key[0]},
                flag_col,
            )
            df = df.withColumn(flag_col, F.isnotnull(column.name) & ~F.col(flag_col))
            flag_cols.append(flag_col)
    return df, flag_cols


def _count_row_failures(
    df: DataFrame, failure_conditions: dict[str, Column]
) -> DataFrame:
    totals = df.agg(
        *alias_columns(
            {
                name: F.count_if(condition)
                for name, condition in failure_conditions.items()
            }
        )
    )
    return unpivot_counts(totals, list(failure_conditions), "check_name", "failures")


def _count_violations(check_name: str, violations: DataFrame) -> DataFrame:
    return violations.agg(
        F.lit(check_name).alias("check_name"), F.count("*").alias("failures")
    )


def _combine_check_results(checks: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, checks).withColumn(
        "passed", F.col("failures") == 0
    )
