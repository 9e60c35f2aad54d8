"""Table load strategies, such as upsert, append and overwrite. Each rewrites only the affected partitions."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.text import map_domain
from skyledger.model.spec import TableSpec
from skyledger.operators.conform import apply_defaults, conform_types
from skyledger.operators.keys import assign_surrogate_keys, partition_for_key_assignment
from skyledger.operators.lookups import UNKNOWN_KEY, lookup_join
from skyledger.operators.merge import (
    MERGE_ACTION_COL,
    CONFLICT,
    DELETE,
    INSERT,
    UPDATE,
    is_merge_action,
    classify_changes,
    stamp_audit_columns,
    filter_new_rows,
)
from skyledger.operators.ordered import RANGE_ID_COL
from skyledger.operators.placement import SOURCE_SPLIT_COL, is_colocated
from skyledger.operators.quality import filter_invalid, filter_valid
from skyledger.operators.sizing import (
    key_bytes,
    select_join_keys,
    prefilter_by_keys,
    split_by_keys_if_large,
    filter_by_keys,
    exclude_by_keys,
)
from skyledger.plans.changes import get_before_image_spec
from skyledger.plans.quarantine import (
    to_reject_rows,
    get_quarantine_spec,
    write_rejects,
)
from skyledger.plans.result import LoadResult
from skyledger.session import run_in_parallel, materialize, write_scratch_table
from skyledger.sources.tables import Table

_TARGET_PERIOD_COL = "_stored_period"
_TARGET_ROW_COL = "_stored_row"
_EXPIRED = "AGED"
# Merge actions whose rows are quarantined instead of written, mapped to the reject reason.
_REJECT_REASONS = {
    CONFLICT: "competes with another row for a stored one",
    _EXPIRED: "dated before the purge horizon",
}

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class _StagedChanges:
    """Changes ready to write. `periods` lists the partitions of the replaced rows; `key_bytes` is the size of their keys."""

    rows: DataFrame
    result: LoadResult
    periods: set[str]
    key_bytes: int
    last_key: int


def read_merge_target(
    table: Table, periods: Collection[str] | None = None, batch: DataFrame | None = None
) -> tuple[DataFrame, list[str]]:
    """Return the target rows for a merge and the columns that an update must carry over from them.

    An update can move a row to another date, so pass `periods` only if the business key determines the date.
    Passing the checkpointed source `batch` prefilters the target, which avoids shuffling unmatched rows.
    """
    spec = table.spec
    target = table.read(periods).withColumn(_TARGET_PERIOD_COL, table.period_column())
    if batch is not None and table.periods:
        target = prefilter_by_keys(target, batch, spec.key)
    preserved_columns = [_TARGET_PERIOD_COL, *(spec.stamps or ())[:1]]
    if spec.surrogate is None:
        return target, preserved_columns
    return target.filter(F.col(spec.surrogate) != UNKNOWN_KEY), [
        spec.surrogate,
        *preserved_columns,
    ]


def write_changes(
    table: Table, changes: DataFrame, load_ts: datetime, tie_break: Sequence[str] = ()
) -> LoadResult:
    """Add audit columns and surrogate keys to changes classified against `read_merge_target`, then write them.

    Changes are staged once. New keys are assigned in order of date, business key and then `tie_break`. Conflicts
    and inserts dated before the retention cutoff are counted and quarantined.
    """
    spec = table.spec
    cutoff_key = table.properties.kept_from
    if spec.stamps:
        changes = stamp_audit_columns(changes, load_ts, *spec.stamps)
    if cutoff_key is not None:
        is_expired = is_merge_action(INSERT) & (table.date_column() < cutoff_key)
        changes = changes.withColumn(
            MERGE_ACTION_COL,
            F.when(is_expired, _EXPIRED).otherwise(F.col(MERGE_ACTION_COL)),
        )
    staged = _stage_changes(table, changes, tie_break)
    if staged.result.rows_left_out:
        reason = map_domain(F.col(MERGE_ACTION_COL), _REJECT_REASONS)
        payload = F.struct(*spec.attributes)
        rejects = to_reject_rows(
            staged.rows.filter(F.col(MERGE_ACTION_COL).isin(*_REJECT_REASONS)),
            spec.name,
            reason,
            payload,
        )
        write_rejects(table.beside(get_quarantine_spec(spec)), rejects, load_ts)
    if _TARGET_ROW_COL in staged.rows.columns and staged.periods:
        before_images = staged.rows.filter(F.isnotnull(_TARGET_ROW_COL)).select(
            f"{_TARGET_ROW_COL}.*"
        )
        table.beside(get_before_image_spec(spec)).write(before_images, load_ts)
    if staged.result.rows_affected or not table.exists:
        retained = _read_retained_rows(
            table,
            staged.rows.filter(~is_merge_action(INSERT)),
            staged.periods,
            staged.key_bytes,
        )
        rows = retained.unionByName(
            staged.rows.filter(is_merge_action(INSERT) | is_merge_action(UPDATE)),
            allowMissingColumns=True,
        )
        table.write(rows, load_ts, replacing=staged.periods, last_key=staged.last_key)
    return staged.result


def upsert(
    table: Table,
    source: DataFrame,
    load_ts: datetime,
    keys: Sequence[str] | None = None,
) -> LoadResult:
    """Update the rows that match on `keys` (the business key by default) and insert the rest.

    Matched rows keep their surrogate key and created timestamp, as in SCD Type 1. No rows are deleted.
    """
    spec = table.spec
    if table.periods:
        target, preserved_columns = read_merge_target(table)
        changes = classify_changes(
            target,
            _select_attributes(table, source, load_ts),
            keys or spec.key,
            preserved_columns,
        )
        return write_changes(table, changes, load_ts)
    if spec.surrogate or table.properties.kept_from:
        return insert_rows(table, source, load_ts)
    rows = apply_defaults(source, spec, load_ts).select(
        *spec.attributes, *{SOURCE_SPLIT_COL}.intersection(source.columns)
    )
    table.write(clustered(table, rows), load_ts)
    return LoadResult(rows_inserted=table.read().count())


def upsert_changed(
    table: Table,
    source: DataFrame,
    load_ts: datetime,
    periods: Collection[str] | None = None,
    *,
    keep_former: bool = False,
    delete_others: bool = False,
) -> LoadResult:
    """Upsert only new and changed rows. Unchanged rows keep their updated timestamp.

    Only the partitions in `periods` are compared; by default, they are found by scanning the target for the source's
    keys. `delete_others` deletes rows in those partitions that are missing from the source. With `keep_former`,
    updated and deleted rows are first copied to the before-image table, which `ChangeSet` reads.
    """
    spec = table.spec
    if not table.periods:
        return upsert(table, source, load_ts)
    source = _select_attributes(table, source, load_ts)
    if periods is None or delete_others:
        source = write_scratch_table(source)
    matched_keys = None
    if periods is None and table.partition_name:
        target_keys = table.read().select(
            *spec.key, table.period_column().alias(_TARGET_PERIOD_COL)
        )
        matched_keys = materialize(filter_by_keys(target_keys, source, spec.key))
        periods = matched_keys.agg(F.collect_set(_TARGET_PERIOD_COL)).first()[0]

    target, preserved_columns = read_merge_target(
        table, periods, None if delete_others else matched_keys
    )
    target = target.withColumn(_TARGET_ROW_COL, F.struct(*spec.names))
    is_unchanged = F.struct(*spec.attributes).eqNullSafe(
        F.struct(*[f"{_TARGET_ROW_COL}.{name}" for name in spec.attributes])
    )
    candidates, new_rows = (
        (source, source.limit(0))
        if matched_keys is None
        else split_by_keys_if_large(source, matched_keys, spec.key)
    )
    changes = classify_changes(
        target, candidates, spec.key, [*preserved_columns, _TARGET_ROW_COL]
    ).filter(is_merge_action(INSERT) | ~is_unchanged)
    changes = changes.unionByName(
        new_rows.withColumn(MERGE_ACTION_COL, F.lit(INSERT)), allowMissingColumns=True
    )
    if delete_others:
        deletes = filter_new_rows(source, target, spec.key).withColumn(
            MERGE_ACTION_COL, F.lit(DELETE)
        )
        changes = changes.unionByName(deletes, allowMissingColumns=True)
    return write_changes(
        table, changes if keep_former else changes.drop(_TARGET_ROW_COL), load_ts
    )


def insert_rows(
    table: Table, rows: DataFrame, load_ts: datetime, tie_break: Sequence[str] = ()
) -> LoadResult:
    """Insert rows that are known to be new, without reading or rewriting existing files."""
    inserts = _select_attributes(table, rows, load_ts).withColumn(
        MERGE_ACTION_COL, F.lit(INSERT)
    )
    return write_changes(table, inserts, load_ts, tie_break)


def append_new(table: Table, source: DataFrame, load_ts: datetime) -> LoadResult:
    """Insert the rows whose business key is not yet in the table. Existing rows are never modified."""
    return insert_rows(
        table, filter_new_rows(table.read(), source, table.spec.key), load_ts
    )


def overwrite_dates(
    table: Table,
    source: DataFrame,
    load_ts: datetime,
    date_keys: Collection[int] | None = None,
) -> LoadResult:
    """Overwrite a daily aggregate with `source` for the given dates (all by default).

    Matched rows keep their surrogate key, but both audit timestamps are reset to `load_ts`. Rows on those
    dates that are missing from `source` are deleted.
    """
    spec = table.spec
    if date_keys is not None and not date_keys:
        return LoadResult()
    periods = table.periods if date_keys is None else table.periods_of_dates(date_keys)
    should_overwrite = (
        F.lit(True) if date_keys is None else F.col(spec.dated_by).isin(list(date_keys))
    )
    target = table.read(periods)
    source = _select_attributes(table, source.filter(should_overwrite), load_ts)
    replaced = target.filter(should_overwrite)
    staged = _stage_changes(
        table,
        classify_changes(
            replaced, source, spec.key, [spec.surrogate], nulls_match=True
        ),
    )
    rows = target.filter(~should_overwrite).unionByName(
        apply_defaults(staged.rows, spec, load_ts).drop(MERGE_ACTION_COL)
    )
    deleted_count = replaced.count() - staged.result.rows_updated if periods else 0
    table.write(rows, load_ts, replacing=periods, last_key=staged.last_key)
    return staged.result + LoadResult(rows_deleted=deleted_count)


def update_rows(table: Table, rows: DataFrame) -> LoadResult:
    """Replace existing rows with modified copies by primary key, leaving their audit timestamps and dates unchanged."""
    rows = materialize(clustered(table, rows))
    stats = rows.agg(
        F.count("*"),
        F.collect_set(table.period_column()),
        key_bytes(table.spec.primary_key),
    )
    updated_count, periods, key_size_bytes = stats.first()
    if updated_count:
        table.write(
            _read_retained_rows(table, rows, periods, key_size_bytes).unionByName(rows),
            replacing=periods,
        )
    return LoadResult(rows_updated=updated_count)


def purge_expired_rows(table: Table, cutoff_key: int) -> LoadResult:
    """Delete rows dated before `cutoff_key` (yyyyMMdd) and block later inserts before it. Purged keys are never reused."""
    is_retained = table.date_column() >= cutoff_key
    deleted_count, periods = (
        table.read()
        .filter(~is_retained)
        .agg(F.count("*"), F.collect_set(table.period_column()))
        .first()
    )
    effective_cutoff = max(cutoff_key, table.properties.kept_from or 0)
    if deleted_count:
        table.write(
            table.read(periods).filter(is_retained),
            replacing=periods,
            kept_from=effective_cutoff,
        )
    elif effective_cutoff != table.properties.kept_from:
        table.mark(kept_from=effective_cutoff)
    return LoadResult(rows_deleted=deleted_count)


def merge_with_combiner(
    table: Table,
    source: DataFrame,
    combine: Callable[[DataFrame], DataFrame],
    batch: str | None = None,
) -> set[int]:
    """Merge `source` into the table by applying `combine` to the union of `source` and the matching target rows.

    The business key must determine a row's date, because only the partitions in `source` are read. If `batch`
    is the last batch applied, it is skipped, which makes retries idempotent even for sums. Returns the date
    keys that were merged.
    """
    if batch is not None and batch == table.properties.last_batch:
        return set()
    key = table.spec.key
    source = materialize(conform_types(source, table.spec))
    date_keys, key_size_bytes = source.agg(
        F.collect_set(table.date_column()), key_bytes(key)
    ).first()
    if date_keys:
        periods = table.periods_of_dates(date_keys)
        target = table.read(periods)
        source_keys = select_join_keys(source, key, key_size_bytes)
        matched, unmatched = (
            lookup_join(target, source_keys, key, how=how, nulls_match=True)
            for how in ("left_semi", "left_anti")
        )
        combined = clustered(table, combine(matched.unionByName(source)))
        table.write(
            unmatched.unionByName(combined), replacing=periods, last_batch=batch
        )
    return set(date_keys)


def compact_partitions(table: Table) -> None:
    """Compact partitions fragmented by multiple loads into evenly sized files."""
    if periods := table.fragmented_periods():
        table.write(clustered(table, table.read(periods)), replacing=periods)


def load_valid_records(
    target: TableSpec, records: DataFrame, load: Callable[[DataFrame], LoadResult]
) -> LoadResult:
    """Run `load` on the valid Silver records and report the number of invalid records skipped."""
    result, invalid_count = run_in_parallel(
        records.sparkSession,
        lambda: load(filter_valid(records)),
        filter_invalid(records).count,
    )
    logger.info(
        "%d faulty record(s) were left out of %s", invalid_count, target.qualified_name
    )
    return result + LoadResult(rows_left_out=invalid_count)


def clustered(table: Table, rows: DataFrame) -> DataFrame:
    """Cluster rows by table partition so that tasks do not each write a small file to every partition.

    Rows that are already colocated according to `SOURCE_SPLIT_COL` are not shuffled.
    """
    if SOURCE_SPLIT_COL in rows.columns:
        colocated = is_colocated(rows, table.period_column())
        return (
            rows.filter(colocated)
            .drop(SOURCE_SPLIT_COL)
            .unionByName(
                clustered(table, rows.filter(~colocated).drop(SOURCE_SPLIT_COL))
            )
        )
    if table.partition_name is None:
        return rows.hint("rebalance")
    return (
        rows.withColumn("_period", table.period_column())
        .hint("rebalance", "_period")
        .drop("_period")
    )


def _read_retained_rows(
    table: Table, rows: DataFrame, periods: Collection[str], key_size_bytes: int
) -> DataFrame:
    """Read the existing rows in `periods` that `rows` does not replace. `key_size_bytes` is the size of the keys in `rows`."""
    key = table.spec.primary_key
    target = table.read(periods)
    return (
        exclude_by_keys(target, rows, key, key_size_bytes, partial(clustered, table))
        if periods
        else target
    )


def _select_attributes(table: Table, source: DataFrame, load_ts: datetime) -> DataFrame:
    return apply_defaults(source, table.spec, load_ts).select(*table.spec.attributes)


def _stage_changes(
    table: Table, changes: DataFrame, tie_break: Sequence[str] = ()
) -> _StagedChanges:
    """Checkpoint the changes, collect their statistics in one pass and assign surrogate keys to inserts.

    Ordering by date first lets the single range shuffle also cluster the rows for a partitioned write.
    """
    spec = table.spec
    last_key = table.properties.last_key
    target_period = (
        F.col(_TARGET_PERIOD_COL)
        if _TARGET_PERIOD_COL in changes.columns
        else F.lit(None).cast("string")
    )
    rows = changes.drop(
        *set(changes.columns)
        - {*spec.names, MERGE_ACTION_COL, _TARGET_PERIOD_COL, _TARGET_ROW_COL}
    )
    is_rejected = F.col(MERGE_ACTION_COL).isin(*_REJECT_REASONS)
    if spec.surrogate:
        # Rejected rows must not consume a surrogate key.
        existing_key = (
            F.col(spec.surrogate)
            if spec.surrogate in rows.columns
            else F.lit(None).cast("bigint")
        )
        rows = rows.withColumn(
            spec.surrogate, F.when(is_rejected, 0).otherwise(existing_key)
        )
        sort_columns = dict.fromkeys(
            filter(None, (spec.dated_by, *spec.key, *tie_break))
        )
        rows = partition_for_key_assignment(rows, spec.surrogate, list(sort_columns))
    else:
        rows = materialize(clustered(table, rows)).withColumn(RANGE_ID_COL, F.lit(0))

    counts = F.array(
        *map(
            F.count_if,
            (
                is_merge_action(INSERT),
                is_merge_action(UPDATE),
                is_merge_action(DELETE),
                is_rejected,
            ),
        )
    ).alias("counts")
    key_size_bytes = key_bytes(spec.primary_key, ~is_merge_action(INSERT)).alias("size")
    aggregates = [counts, F.collect_set(target_period).alias("periods"), key_size_bytes]
    range_stats = (
        rows.groupBy(F.col(RANGE_ID_COL).alias("number")).agg(*aggregates).collect()
    )
    results_by_range = {
        stats.number: LoadResult(*stats.counts) for stats in range_stats
    }
    result = sum(results_by_range.values(), LoadResult())
    if spec.surrogate:
        insert_counts = {
            range_id: range_result.rows_inserted
            for range_id, range_result in results_by_range.items()
        }
        rows = assign_surrogate_keys(rows, spec.surrogate, insert_counts, last_key)
        last_key = last_key + result.rows_inserted
    periods = {period for stats in range_stats for period in stats.periods}
    return _StagedChanges(
        rows.drop(RANGE_ID_COL),
        result,
        periods,
        sum(stats.size for stats in range_stats),
        last_key,
    )
