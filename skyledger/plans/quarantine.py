"""Quarantine rejected rows with their reject reason so that none are silently dropped."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.model.spec import TableSpec, load_time, text
from skyledger.operators.merge import filter_new_rows
from skyledger.plans.result import LoadResult
from skyledger.session import run_in_parallel, materialize
from skyledger.sources.tables import Table
from skyledger.sources.warehouse import Warehouse

_QUARANTINE_COLUMNS = (
    text("feed"),
    text("reason"),
    text("rejected_row"),
    load_time("quarantined_ts"),
)


def get_quarantine_spec(target: TableSpec) -> TableSpec:
    """Return the spec of the quarantine table for `target`, in the same layer."""
    return TableSpec(
        target.layer,
        f"{target.name}_quarantine",
        _QUARANTINE_COLUMNS,
        key=("feed", "reason", "rejected_row"),
    )


def to_reject_rows(
    df: DataFrame, feed: str, reason: Column | str, payload: Column | None = None
) -> DataFrame:
    """Convert rows to the quarantine schema, serializing `payload` (all columns by default) as JSON."""
    payload = F.struct(*df.columns) if payload is None else payload
    return df.select(
        F.lit(feed).alias("feed"),
        F.lit(reason).alias("reason"),
        F.to_json(payload).alias("rejected_row"),
    )


def quarantine_rejects(
    warehouse: Warehouse, target: TableSpec, rejects: DataFrame, load_ts: datetime
) -> LoadResult:
    return write_rejects(warehouse.table(get_quarantine_spec(target)), rejects, load_ts)


def write_rejects(table: Table, rejects: DataFrame, load_ts: datetime) -> LoadResult:
    """Append rejects not already quarantined, so reruns are idempotent. All distinct rejects count as `rows_left_out`."""
    rejects = materialize(rejects.distinct())
    new_rejects = filter_new_rows(table.read(), rejects, table.spec.key)
    reject_count, _ = run_in_parallel(
        table.spark, rejects.count, lambda: table.write(new_rejects, load_ts)
    )
    return LoadResult(rows_left_out=reject_count)
