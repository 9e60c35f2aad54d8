"""Data quality checks. Each check returns counts or offending rows instead of raising on violations."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.measures import alias_columns
from skyledger.functions.text import clean_text
from skyledger.operators.dedup import dedup_latest
from skyledger.operators.lookups import END, EFFECTIVE_START, lookup_as_of, anti_join
from skyledger.operators.merge import count_rows_per_key
from skyledger.operators.ordered import add_running_aggregates
from skyledger.operators.versions import backdate_first_versions, add_effective_ranges


def unpivot_counts(
    totals: DataFrame, count_cols: Sequence[str], label_col: str, value_col: str
) -> DataFrame:
    """Turn the count columns `names` into one row each, beside the other columns."""
    return totals.unpivot(
        [name for name in totals.columns if name not in count_cols],
        list(count_cols),
        label_col,
        value_col,
    )


def assert_not_null(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """Check `columns` for nulls in a single scan, returning PASS or FAIL with the null count for each."""
    totals = df.agg(*[F.count_if(F.isnull(name)).alias(name) for name in columns])
    counts = unpivot_counts(totals, columns, "column_name", "null_count").select(
        F.lit(table).alias("table_name"), "*"
    )
    failure_message = F.format_string(
        "FAIL: %s NULL(s) found in %s.%s", "null_count", "table_name", "column_name"
    )
    return counts.withColumn(
        "verdict", F.when(F.col("null_count") == 0, "PASS").otherwise(failure_message)
    )


def profile_null_keys(
    df: DataFrame, group_by: Sequence[str], null_count_cols: Mapping[str, str]
) -> DataFrame:
    """Return `row_count`, null counts and `complete_rows` per group. `null_count_cols` maps output names to columns."""
    return df.groupBy(*group_by).agg(
        F.count("*").alias("row_count"),
        *[
            F.count_if(F.isnull(column)).alias(name)
            for name, column in null_count_cols.items()
        ],
        F.count_if(reduce(and_, map(F.isnotnull, null_count_cols.values()))).alias(
            "complete_rows"
        ),
    )


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their `row_count`. Nulls are treated as equal."""
    return (
        df.groupBy(*keys)
        .agg(F.count("*").alias("row_count"))
        .filter(F.col("row_count") > 1)
    )


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: DataFrame
    parent_column: str


def orphan_keys(child: DataFrame, foreign_keys: Mapping[str, ForeignKey]) -> DataFrame:
    """Return each foreign key's non-null values that are missing from its parent table, with their `child_count`.

    The child table is scanned once for all foreign keys and aggregated before the anti join to the parents.
    """

    def reference_struct(name: str, column: str) -> Column:
        return F.struct(
            F.lit(name).alias("reference_name"),
            F.col(column).cast("string").alias("missing_value"),
        )

    join_keys = ["reference_name", "missing_value"]
    child_values = child.select(
        F.inline(
            F.array(
                *[
                    reference_struct(name, fk.column)
                    for name, fk in foreign_keys.items()
                ]
            )
        )
    )
    child_counts = (
        child_values.filter(F.isnotnull("missing_value"))
        .groupBy(*join_keys)
        .agg(F.count("*").alias("child_count"))
    )
    parent_keys = [
        fk.parent.select(reference_struct(name, fk.parent_column).alias("key"))
        for name, fk in foreign_keys.items()
    ]
    return anti_join(
        child_counts,
        reduce(DataFrame.unionByName, parent_keys).select("key.*"),
        join_keys,
    )


def find_as_of_misses(
    df: DataFrame, versions: DataFrame, key: str, date_col: str
) -> DataFrame:
    """Return rows with a non-null key but no version effective on `date_col`, adding `reason` and `first_version_date`.

    Each key's effective ranges are extended to cover all dates, so a single join finds the nearest version for each row.
    """
    first_version_date = F.min(EFFECTIVE_START).over(Window.partitionBy(key))
    extended = add_effective_ranges(
        versions.withColumns(
            {"first_version_date": first_version_date, "_ended": F.col(END)}
        ),
        key,
    )
    extended = backdate_first_versions(extended, key, date.min)
    joined = lookup_as_of(
        df.filter(F.isnotnull(key)),
        extended,
        [key],
        date_col,
        ["first_version_date", "_ended"],
    )
    reason = (
        F.when(F.isnull("first_version_date"), "UNKNOWN_KEY")
        .when(F.col(date_col) < F.col("first_version_date"), "BEFORE_FIRST_VERSION")
        .when(F.col(date_col) > F.col("_ended"), "OUTSIDE_VERSIONS")
    )
    return (
        joined.withColumn("reason", reason).filter(F.isnotnull("reason")).drop("_ended")
    )


def count_version_violations(
    versions: DataFrame,
    keys: Sequence[str],
    tiebreaker: str,
    start: str = EFFECTIVE_START,
    end: str = END,
) -> DataFrame:
    """Count violations in each key's inclusive effective date ranges. Keys without violations are omitted.

    A range can be INVERTED, OVERLAP the next range or leave a GAP before it. A key can have SEVERAL_CURRENT or
    NO_CURRENT open-ended ranges.
    """
    ranges = versions.select(*keys, start, end, tiebreaker)
    ranges = add_running_aggregates(
        ranges,
        keys,
        [start, tiebreaker],
        maxima={"previous": F.struct(start, tiebreaker, end)},
    )
    previous_end = F.col("previous")[end]
    open_range_count = F.count_if(F.isnull(end))
    counts = {
        "INVERTED": F.count_if(F.col(end) < F.col(start)),
        "OVERLAP": F.count_if(
            F.isnotnull("previous")
            & (previous_end.isNull() | (previous_end >= F.col(start)))
        ),
        "GAP": F.count_if(F.datediff(start, previous_end) > 1),
        "SEVERAL_CURRENT": F.when(open_range_count > 1, open_range_count),
        "NO_CURRENT": (open_range_count == 0).cast("bigint"),
    }
    violations = unpivot_counts(
        ranges.groupBy(*keys).agg(*alias_columns(counts)),
        list(counts),
        "violation",
        "violation_count",
    )
    return violations.filter(F.col("violation_count") > 0)


def find_dedup_ties(
    df: DataFrame, keys: Sequence[str], order_by: str, id_col: str, value_col: str
) -> DataFrame:
    """Return keys where multiple distinct `id_col` values tie for the maximum `order_by` value.

    The result includes `tied_rows`, the `winner` (the highest ID) and `differs`, which is true if the tied rows
    disagree on `value_col`. Null is treated as a distinct value.
    """
    row_count = F.count("*")
    non_null_count = F.count(value_col)
    differs = ~F.min(value_col).eqNullSafe(F.max(value_col)) | (
        (non_null_count > 0) & (non_null_count < row_count)
    )
    grouped = (
        df.select(*keys, order_by, id_col, value_col)
        .distinct()
        .groupBy(*keys, order_by)
    )
    grouped = grouped.agg(
        row_count.alias("tied_rows"),
        F.max(id_col).alias("winner"),
        differs.alias("differs"),
    )
    return dedup_latest(grouped, keys, [order_by]).filter(F.col("tied_rows") > 1)


def find_merge_conflicts(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return merge keys that are duplicated in the source or the target. Nulls are treated as equal.

    `blocks_merge` flags keys where multiple source rows would match the same target row.
    """
    key_counts = count_rows_per_key(target, source, keys)
    source_count = F.col("source_count")
    target_count = F.col("target_count")
    return key_counts.filter((source_count > 1) | (target_count > 1)).withColumn(
        "blocks_merge", (source_count > 1) & (target_count > 0)
    )


@dataclass(frozen=True)
class ColumnRule:
    """Constraints a raw column must satisfy to be loaded. `parse` returns null for values it cannot convert."""

    required: bool = False
    length: int | None = None
    parse: Callable[[Column], Column] | None = None


def count_contract_violations(
    raw: DataFrame, rules: Mapping[str, ColumnRule]
) -> DataFrame:
    """Count null, length and type violations in each column's cleaned values, in a single scan."""
    present_cols = [name for name in rules if name in raw.columns]

    def count_violations(name: str) -> Column:
        value = F.col(name)
        rule = rules[name] if name in present_cols else ColumnRule()
        violation_conditions = {
            "null_violations": value.isNull() if rule.required else False,
            "length_violations": (
                F.length(value) > rule.length if rule.length else False
            ),
            "type_violations": (
                value.isNotNull() & rule.parse(value).isNull() if rule.parse else False
            ),
        }
        counts = [
            F.count_if(F.lit(condition)).alias(kind)
            for kind, condition in violation_conditions.items()
        ]
        return F.struct(
            F.lit(name).alias("column_name"),
            F.lit(name not in present_cols).alias("column_missing"),
            *counts,
        )

    cleaned = raw.select(
        *[clean_text(F.col(name).cast("string")).alias(name) for name in present_cols]
    )
    return cleaned.agg(F.array(*map(count_violations, rules)).alias("findings")).select(
        F.inline("findings")
    )
