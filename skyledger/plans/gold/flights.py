"""Load the flight fact: validate and deduplicate the Silver flights, look up their dimension keys, then upsert."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from enum import Enum
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.temporal import date_key, utc_timestamp_lit
from skyledger.model import gold, silver
from skyledger.operators.dedup import dedup_latest
from skyledger.operators.lookups import lookup_join, lookup_as_of, lookup_surrogate_key
from skyledger.operators.merge import classify_changes_with_fallback, filter_new_rows
from skyledger.operators.quality import (
    REJECT_REASON_COL,
    dq_gate,
    filter_invalid,
    filter_valid,
)
from skyledger.operators.sizing import prefilter_by_keys, resolve_duplicate_keys
from skyledger.plans.audit import DEFAULT_AUDIT_TABLE, AuditLog, LoadStatus
from skyledger.plans.gold.dimensions import with_airport_keys
from skyledger.plans.gold.preflight import open_fact
from skyledger.plans.loads import (
    insert_rows,
    read_merge_target,
    write_changes,
    update_rows,
    upsert,
)
from skyledger.plans.quarantine import to_reject_rows, quarantine_rejects
from skyledger.plans.result import LoadResult
from skyledger.plans.silver.flights import with_revision_order
from skyledger.session import run_in_parallel, materialize
from skyledger.sources.feeds import REVISION_ORDER
from skyledger.sources.files import StorageDirectory
from skyledger.sources.tables import Table
from skyledger.sources.warehouse import Warehouse, scan_table

FACT = gold.FACT_FLIGHT_OPERATIONS
SOURCE = silver.FLIGHT_OPERATIONS

# Merge key used when neither the source nor the target row has a schedule id.
FALLBACK_KEY = (
    "date_key",
    "airline_key",
    "origin_airport_key",
    "destination_airport_key",
    "scheduled_departure_ts",
)
DIMENSION_KEYS = (
    "airline_key",
    "aircraft_key",
    "route_key",
    "origin_airport_key",
    "destination_airport_key",
)
# Fact columns that record the source revision of each row.
LINEAGE_COLUMNS = dict(zip(("source_updated_ts", "source_seq"), REVISION_ORDER))

_DEDUP_ORDER = (*REVISION_ORDER, "flight_id")


class Match(Enum):
    """How source flights are matched to existing fact rows.

    FLIGHT is the fact's true grain. Schedule ids are reused and can change, so the other two can collapse
    several flights into one row or duplicate a flight; they exist for consumers that key on schedule ids.
    """

    FLIGHT = "flight"
    SCHEDULE = "schedule"
    SCHEDULE_DATE = "schedule-date"


def merge_key() -> Column:
    return F.coalesce("schedule_id", "flight_id")


def with_dimension_keys(warehouse: Warehouse, flights: DataFrame) -> DataFrame:
    """Convert flights to fact rows. The aircraft is looked up as of the flight date; unmatched keys are null."""
    df = lookup_surrogate_key(
        flights,
        warehouse.members(gold.DIM_AIRLINE),
        {"carrier_code": "airline_code"},
        "airline_key",
    )
    df = lookup_surrogate_key(
        df, warehouse.members(gold.DIM_ROUTE), ["route_id"], "route_key"
    )
    df = with_airport_keys(warehouse, df)
    versions = warehouse.members(gold.DIM_AIRCRAFT)
    df = lookup_as_of(
        df,
        versions,
        ["tail_number"],
        "flight_date",
        ["aircraft_key"],
        scatter_nulls_by="flight_id",
    )
    lineage = {name: F.col(source) for name, source in LINEAGE_COLUMNS.items()}
    return (
        with_revision_order(df)
        .withColumns({"date_key": date_key("flight_date"), **lineage})
        .select(*FACT.attributes)
    )


def rekey_flights(
    warehouse: Warehouse, flights: DataFrame, load_ts: datetime
) -> LoadResult:
    """Update the foreign keys of the fact rows for these Silver flights to match the current dimensions."""
    return update_fact_keys(
        warehouse, with_dimension_keys(warehouse, flights), DIMENSION_KEYS, load_ts
    )


def update_fact_keys(
    warehouse: Warehouse, updates: DataFrame, keys: Sequence[str], load_ts: datetime
) -> LoadResult:
    """Copy `keys` from `updates` to facts with the same flight id and date. Changed rows get a new update timestamp."""
    table = open_fact(warehouse, FACT)
    join_keys = ["flight_id", "date_key"]
    new_key_cols = {f"due_{key}": key for key in keys}
    updates = materialize(updates.select(*join_keys, *keys).distinct())
    existing = prefilter_by_keys(
        table.read(table.periods_of(updates)), updates, join_keys
    )
    facts = lookup_join(existing, updates, join_keys, new_key_cols, how="inner")
    stale_facts = facts.filter(~F.array(*keys).eqNullSafe(F.array(*new_key_cols)))
    assignments = {key: F.col(name) for name, key in new_key_cols.items()} | {
        FACT.stamps[1]: utc_timestamp_lit(load_ts)
    }
    return update_rows(table, stale_facts.withColumns(assignments).drop(*new_key_cols))


def quarantine_invalid_flights(
    warehouse: Warehouse, revisions: DataFrame, load_ts: datetime
) -> DataFrame:
    """Quarantine the rows that are not flagged valid and return the valid ones."""
    reason = F.coalesce(REJECT_REASON_COL, F.lit("not flagged valid"))
    quarantine_rejects(
        warehouse,
        FACT,
        to_reject_rows(filter_invalid(revisions), SOURCE.name, reason),
        load_ts,
    )
    return filter_valid(revisions)


def load_flight_fact(
    warehouse: Warehouse,
    revisions: DataFrame,
    load_ts: datetime,
    match: Match = Match.FLIGHT,
) -> LoadResult:
    """Upsert the latest Silver revisions. A failed dimension check or any invalid row aborts before writing."""
    checks = partial(open_fact, warehouse, FACT), partial(
        dq_gate, revisions, SOURCE.qualified_name
    )
    table, revisions = run_in_parallel(warehouse.spark, *checks)
    merge_fns = {
        Match.FLIGHT: _merge_by_flight_id,
        Match.SCHEDULE: _merge_by_schedule_id,
        Match.SCHEDULE_DATE: _merge_by_schedule_date,
    }
    return merge_fns[match](warehouse, table, with_revision_order(revisions), load_ts)


def _merge_by_flight_id(
    warehouse: Warehouse, table: Table, revisions: DataFrame, load_ts: datetime
) -> LoadResult:
    flights = resolve_duplicate_keys(
        revisions, FACT.key, lambda df: dedup_latest(df, FACT.key, REVISION_ORDER)
    )
    return upsert(table, with_dimension_keys(warehouse, flights), load_ts)


def _merge_by_schedule_id(
    warehouse: Warehouse, table: Table, revisions: DataFrame, load_ts: datetime
) -> LoadResult:
    """Merge on schedule id. If several source rows match one target row, they are quarantined and it is unchanged."""
    rows = with_dimension_keys(
        warehouse, dedup_latest(revisions, [merge_key()], _DEDUP_ORDER)
    )
    if not table.periods:
        return insert_rows(table, rows, load_ts, tie_break=["schedule_id"])
    target, carry = read_merge_target(table)
    changes = classify_changes_with_fallback(
        target, rows, "schedule_id", FALLBACK_KEY, carry
    )
    return write_changes(table, changes, load_ts, tie_break=["schedule_id"])


def _merge_by_schedule_date(
    warehouse: Warehouse, table: Table, revisions: DataFrame, load_ts: datetime
) -> LoadResult:
    """Merge on schedule id and date, quarantining flights that lack a schedule id or are superseded by a later one."""
    flights = materialize(dedup_latest(revisions, ["flight_id"], REVISION_ORDER))
    deduplicated = dedup_latest(
        flights.filter(F.isnotnull("schedule_id")),
        ["schedule_id", "flight_date"],
        _DEDUP_ORDER,
    )
    reason = F.when(F.isnull("schedule_id"), "missing schedule_id").otherwise(
        "a later flight has its schedule id"
    )
    rejects = to_reject_rows(
        filter_new_rows(deduplicated, flights, ["flight_id"]), SOURCE.name, reason
    )
    rows = with_dimension_keys(warehouse, deduplicated)
    upsert_result, quarantine_result = run_in_parallel(
        warehouse.spark,
        lambda: upsert(table, rows, load_ts, ["schedule_id", "date_key"]),
        lambda: quarantine_rejects(warehouse, FACT, rejects, load_ts),
    )
    return upsert_result + quarantine_result


def load_flights_between_layers(
    spark: SparkSession,
    source_layer: str,
    target_layer: str,
    load_ts: datetime,
    *,
    audit_table: str = DEFAULT_AUDIT_TABLE,
    match: Match = Match.FLIGHT,
    updated_before: datetime | None = None,
    quarantine_invalid: bool = False,
) -> LoadStatus:
    """Run an audited load of the Silver flights in `source_layer` into the star schema in `target_layer`.

    Invalid source rows fail the load unless `quarantine_invalid` is set, which quarantines them first. A rejected
    load never creates a layer, so it is not logged if the audit table's own layer is missing.
    """
    warehouse = Warehouse(spark, source_layer, target_layer)
    audit = AuditLog(warehouse, audit_table)

    def load() -> LoadResult:
        revisions = scan_table(spark, source_layer, SOURCE.name)
        if updated_before is not None:
            revisions = revisions.filter(
                F.col("updated_ts") < utc_timestamp_lit(updated_before)
            )
        if quarantine_invalid:
            open_fact(warehouse, FACT)
            revisions = quarantine_invalid_flights(warehouse, revisions, load_ts)
        return load_flight_fact(warehouse, revisions, load_ts, match)

    if not StorageDirectory(spark, layer := getattr(warehouse, audit.spec.layer)).has():
        raise FileNotFoundError(f"There is no layer {layer}")
    return audit.audited_load(FACT, load)
