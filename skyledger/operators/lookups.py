"""Many-to-one joins: surrogate key lookups, as-of lookups, existence checks and bridge tables.

No broadcast hints are used. Spark broadcasts a side that is below its size threshold and shuffles otherwise.
Adaptive query execution then splits partitions skewed by hot keys, including null.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.operators.quality import REJECT_REASON_COL, apply_dq_rules, filter_valid

# Columns with the same name on both sides, or a mapping from the left name to the right name.
JoinKeys = Sequence[str] | Mapping[str, str]

EFFECTIVE_START = "effective_start_date"
END = "effective_end_date"
UNKNOWN_KEY = -1


def _to_column_mapping(names: JoinKeys) -> dict[str, str]:
    return dict(names) if isinstance(names, Mapping) else {name: name for name in names}


def lookup_join(
    df: DataFrame,
    other: DataFrame,
    on: JoinKeys,
    columns: JoinKeys | None = None,
    *,
    how: str = "left",
    nulls_match: bool = False,
    where: Column | None = None,
    hot_keys: bool = False,
    scatter_nulls_by: str | None = None,
) -> DataFrame:
    """Equi-join `df` to `other` and add the given `columns` from `other` (by default, all except its join keys).

    Spark only splits a skewed partition if both sides come directly from a shuffle. Set `hot_keys` if `df` may be
    skewed and `other` was just grouped by the join key, at the cost of a second shuffle of `other`. Set
    `scatter_nulls_by` to salt rows whose first join key is null with that column's hash; these rows match nothing.
    """
    on = _to_column_mapping(on)
    columns = _to_column_mapping(
        [name for name in other.columns if name not in on.values()]
        if columns is None
        else columns
    )
    aliases = {left_key: f"_key_{position}" for position, left_key in enumerate(on)}
    # greatest(key, key) has the same value but is a new attribute, so Spark cannot reuse the existing partitioning.
    key_template = "greatest(`{0}`, `{0}`)" if hot_keys else "`{0}`"
    right = other.selectExpr(
        *[
            f"{key_template.format(on[left_key])} AS {alias}"
            for left_key, alias in aliases.items()
        ],
        *[f"`{source}` AS `{name}`" for name, source in columns.items()],
    )
    equality_op = "<=>" if nulls_match else "="
    predicates = [
        f"`{left_key}` {equality_op} {alias}" for left_key, alias in aliases.items()
    ]
    if scatter_nulls_by:
        left_key, alias = next(iter(aliases.items()))
        salt = f"CAST(hash(`{scatter_nulls_by}`) AS {df.schema[left_key].dataType.simpleString()})"
        predicates[0] = (
            f"coalesce(`{left_key}`, {salt}) = {alias} AND `{left_key}` IS NOT NULL"
        )
    condition = F.expr(" AND ".join(predicates))
    return df.join(right, condition if where is None else condition & where, how).drop(
        *aliases.values()
    )


def semi_join(
    df: DataFrame, other: DataFrame, on: JoinKeys, *, nulls_match: bool = False
) -> DataFrame:
    """Return the rows of `df` whose join key exists in `other`, which may contain duplicate keys."""
    keys = other.select(*_to_column_mapping(on).values()).distinct()
    return lookup_join(
        df, keys, on, how="left_semi", nulls_match=nulls_match, hot_keys=True
    )


def anti_join(
    df: DataFrame, other: DataFrame, on: JoinKeys, *, nulls_match: bool = False
) -> DataFrame:
    """Return the rows of `df` whose join key does not exist in `other`."""
    keys = other.select(*_to_column_mapping(on).values()).distinct()
    return lookup_join(
        df, keys, on, how="left_anti", nulls_match=nulls_match, hot_keys=True
    )


def add_exists_flag(
    df: DataFrame,
    other: DataFrame,
    on: JoinKeys,
    flag_col: str,
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Add a boolean `flag_col` indicating whether the row's join key exists in `other`, without duplicating rows."""
    keys = (
        other.select(*_to_column_mapping(on).values())
        .distinct()
        .withColumn(flag_col, F.lit(True))
    )
    flagged = lookup_join(
        df, keys, on, [flag_col], nulls_match=nulls_match, hot_keys=True
    )
    return flagged.withColumn(flag_col, F.col(flag_col).isNotNull())


def filter_by_any_value(df: DataFrame, values: Mapping[str, DataFrame]) -> DataFrame:
    """Keep rows where any column named in `values` matches one of its values. If there are no values, `df` is not scanned."""
    flags = {
        f"_mentions_{column}": column
        for column, values_df in values.items()
        if not values_df.isEmpty()
    }
    for flag_col, column in flags.items():
        df = add_exists_flag(df, values[column].toDF(column), [column], flag_col)
    return df.filter(" OR ".join(flags) or "false").drop(*flags)


def lookup_surrogate_key(
    df: DataFrame, dimension: DataFrame, on: JoinKeys, key: str
) -> DataFrame:
    """Add the dimension's surrogate key for the row's business key, or null if there is no match."""
    return lookup_join(df, dimension, on, [key])


def lookup_role_playing_keys(
    df: DataFrame,
    dimension: DataFrame,
    join_key: str,
    value_col: str,
    roles: Mapping[str, str],
) -> DataFrame:
    """Look up `value_col` in a role-playing dimension once per role, such as origin and destination.

    `roles` maps each output column to the column of `df` that is joined to the dimension's `join_key`.
    """
    for output_col, input_col in roles.items():
        df = lookup_join(df, dimension, {input_col: join_key}, {output_col: value_col})
    return df


def lookup_as_of(
    df: DataFrame,
    versions: DataFrame,
    on: JoinKeys,
    date_col: str,
    columns: JoinKeys,
    **options,
) -> DataFrame:
    """Add `columns` from the version effective on `date_col`. Both bounds are inclusive; a null end is open-ended.

    This remains a hash join on the key. A key has at most one version per day, so the number of versions checked
    per row is bounded by the date range rather than the data volume. `options` are passed to `lookup_join`.
    """
    is_effective = (F.col(date_col) >= F.col("_from")) & (
        F.col("_to").isNull() | (F.col(date_col) <= F.col("_to"))
    )
    lookup_cols = {**_to_column_mapping(columns), "_from": EFFECTIVE_START, "_to": END}
    return lookup_join(
        df, versions, on, lookup_cols, where=is_effective, **options
    ).drop("_from", "_to")


def lookup_via_bridge(
    df: DataFrame,
    bridge: DataFrame,
    dimension: DataFrame,
    on: JoinKeys,
    bridge_on: JoinKeys,
) -> DataFrame:
    """Join to a dimension that lacks the row's business key through a bridge table that has both keys.

    The two small tables are joined first, so the large table is joined only once.
    """
    return lookup_join(df, lookup_join(bridge, dimension, bridge_on), on)


def validate_references(
    df: DataFrame, references: Mapping[str, tuple[DataFrame, str]]
) -> DataFrame:
    """Flag rows whose foreign keys do not match a valid master row. Null foreign keys pass.

    `references` maps a column to its master table and that table's key.
    """
    for column, (master, key) in references.items():
        df = add_exists_flag(
            df, filter_valid(master), {column: key}, f"_listed_{column}"
        )
    rules = {
        f"unlisted {column}": F.col(column).isNotNull() & ~F.col(f"_listed_{column}")
        for column in references
    }
    return apply_dq_rules(df, rules).drop(
        *[f"_listed_{column}" for column in references]
    )


def revalidate_references(
    df: DataFrame, references: Mapping[str, tuple[DataFrame, str]]
) -> DataFrame:
    """Rerun `validate_references` on previously validated rows, preserving their other reject reasons."""
    other_reasons = F.nullif(
        F.regexp_replace(REJECT_REASON_COL, r"(^|; )unlisted \w+", ""), F.lit("")
    )
    return validate_references(
        df.withColumn(REJECT_REASON_COL, other_reasons), references
    )


def fill_unknown_keys(facts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace null keys from failed lookups with the key of the dimension's UNKNOWN row."""
    return facts.fillna(UNKNOWN_KEY, subset=list(keys))
