"""Orchestrate the full warehouse run: 26 audited, resumable table loads in dependency order."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from skyledger.model import gold, silver
from skyledger.model.spec import TableSpec
from skyledger.plans.audit import DEFAULT_AUDIT_TABLE, AuditLog, LoadStatus
from skyledger.plans.changes import ChangeSet
from skyledger.plans.gold import dimensions
from skyledger.plans.gold.calendar import load_dim_date
from skyledger.plans.gold.catch_up import INCREMENTAL_LOADERS
from skyledger.plans.gold.events import load_event_fact
from skyledger.plans.gold.flights import load_flight_fact
from skyledger.plans.gold.history import load_history_fact
from skyledger.plans.gold.route_performance import load_route_performance
from skyledger.plans.gold.subscriptions import load_subscription_fact
from skyledger.plans.gold.utilization import FLIGHT_COLUMNS, load_aircraft_utilization
from skyledger.plans.loads import load_valid_records
from skyledger.plans.result import LoadResult
from skyledger.plans.silver.layer import SilverLayer
from skyledger.plans.silver.stored import StoredSilverLayer
from skyledger.session import run_in_parallel
from skyledger.sources.warehouse import Warehouse

LoadStages = Sequence[Sequence[TableSpec]]

# Tables within a stage are loaded in parallel; each depends only on tables from earlier stages.
LOAD_STAGES: LoadStages = (
    (
        silver.AIRLINE,
        silver.AIRPORT,
        silver.EVENT_TYPE,
        silver.DATA_PRODUCT,
        silver.CUSTOMER,
        gold.DIM_DATE,
    ),
    (
        silver.AIRCRAFT,
        silver.ROUTE,
        silver.SUBSCRIPTION,
        gold.DIM_AIRLINE,
        gold.DIM_AIRPORT,
        gold.DIM_EVENT_TYPE,
        gold.DIM_DATA_PRODUCT,
        gold.DIM_CUSTOMER,
    ),
    (
        silver.FLIGHT_OPERATIONS,
        silver.AIRCRAFT_MAINTENANCE,
        silver.FLIGHT_HISTORY,
        gold.DIM_AIRCRAFT,
        gold.DIM_ROUTE,
        gold.FACT_PRODUCT_SUBSCRIPTIONS,
    ),
    (silver.FLIGHT_EVENTS, gold.FACT_FLIGHT_OPERATIONS, gold.FACT_AIRCRAFT_UTILIZATION),
    (gold.FACT_FLIGHT_EVENTS, gold.FACT_FLIGHT_HISTORY, gold.FACT_ROUTE_PERFORMANCE),
)


def load_table(
    warehouse: Warehouse, source: SilverLayer, spec: TableSpec, load_ts: datetime
) -> LoadResult:
    """Load any one of the 26 tables. Its upstream tables must already be loaded.

    With a stored Silver layer, the load is incremental: each table records its last load time as a watermark.
    """
    is_stored = isinstance(source, StoredSilverLayer)
    changes = ChangeSet.awaiting(warehouse, spec, load_ts) if is_stored else None
    if spec in silver.TABLES:
        result = source.store(warehouse, spec, load_ts)
    elif changes and spec in dimensions.DIMENSION_SOURCES:
        result = dimensions.load_dimension(
            warehouse,
            spec,
            changes.current(dimensions.DIMENSION_SOURCES[spec]),
            load_ts,
        )
    elif changes and spec in INCREMENTAL_LOADERS:
        result = INCREMENTAL_LOADERS[spec](changes, load_ts)
    else:
        result = _run_full_load(warehouse, source, spec, load_ts)
    if is_stored:
        warehouse.table(spec).mark(loaded_at=load_ts.isoformat())
    return result


def _run_full_load(
    warehouse: Warehouse, source: SilverLayer, spec: TableSpec, load_ts: datetime
) -> LoadResult:
    def read_silver(silver_spec: TableSpec) -> DataFrame:
        return source.reusable(source.records(silver_spec))

    match spec:
        case _ if spec in dimensions.DIMENSION_SOURCES:
            return dimensions.load_dimension(
                warehouse,
                spec,
                read_silver(dimensions.DIMENSION_SOURCES[spec]),
                load_ts,
            )
        case gold.DIM_DATE:
            return load_dim_date(
                warehouse, warehouse.calendar, source.holidays(), load_ts
            )
        case gold.DIM_AIRCRAFT:
            return dimensions.rebuild_dim_aircraft(
                warehouse, source.aircraft_states(), load_ts
            )
        case gold.FACT_FLIGHT_OPERATIONS:
            return load_valid_records(
                spec,
                source.flight_rows(),
                lambda valid_df: load_flight_fact(warehouse, valid_df, load_ts),
            )
        case gold.FACT_FLIGHT_EVENTS:
            return load_event_fact(
                warehouse, read_silver(silver.FLIGHT_EVENTS), load_ts
            )
        case gold.FACT_FLIGHT_HISTORY:
            return load_history_fact(
                warehouse, read_silver(silver.FLIGHT_HISTORY), load_ts
            )
        case gold.FACT_PRODUCT_SUBSCRIPTIONS:
            return load_subscription_fact(
                warehouse, read_silver(silver.SUBSCRIPTION), load_ts
            )
        case gold.FACT_ROUTE_PERFORMANCE:
            return load_route_performance(warehouse, source.flights(), load_ts)
        case gold.FACT_AIRCRAFT_UTILIZATION:
            flights, work_orders = run_in_parallel(
                warehouse.spark,
                partial(source.reusable, source.flights(), FLIGHT_COLUMNS),
                partial(source.reusable, source.valid(silver.AIRCRAFT_MAINTENANCE)),
            )
            return load_aircraft_utilization(warehouse, flights, work_orders, load_ts)
    raise ValueError(f"No load makes {spec.qualified_name}")


def get_load_stages(tables: Sequence[TableSpec]) -> LoadStages:
    """Return `LOAD_STAGES` filtered to the given tables, omitting empty stages."""
    return [
        selected
        for stage in LOAD_STAGES
        if (selected := [spec for spec in stage if spec in tables])
    ]


def load_tables(
    warehouse: Warehouse,
    source: SilverLayer,
    tables: Sequence[TableSpec],
    load_ts: datetime,
) -> None:
    """Load the given tables in dependency order, without audit logging."""
    for stage in get_load_stages(tables):
        run_in_parallel(
            warehouse.spark,
            *[partial(load_table, warehouse, source, spec, load_ts) for spec in stage],
        )


def run_loads(
    audit_log: AuditLog,
    source: SilverLayer,
    load_ts: datetime,
    waves: LoadStages = LOAD_STAGES,
) -> list[LoadStatus]:
    """Run the audited loads that the audit log does not yet show as successful for its run id.

    To resume a failed run, call this again with the same run id. A load that published its table but
    failed before logging success is rerun, which leaves row counts and keys unchanged.
    """
    warehouse = audit_log.warehouse
    finished_tables = audit_log.finished_tables()
    statuses = []
    for stage in waves:
        pending_loads = [
            partial(
                audit_log.audited_load,
                spec,
                partial(load_table, warehouse, source, spec, load_ts),
            )
            for spec in stage
            if spec.qualified_name not in finished_tables
        ]
        statuses += run_in_parallel(warehouse.spark, *pending_loads)
    return statuses


def bronze_to_gold(
    warehouse: Warehouse,
    input_location: str,
    load_ts: datetime,
    *,
    audit_table: str = DEFAULT_AUDIT_TABLE,
    ingested_since: datetime | None = None,
    ingested_before: datetime | None = None,
    waves: LoadStages = LOAD_STAGES,
) -> list[LoadStatus]:
    """Load the warehouse from the Bronze feeds, optionally limited to an ingestion time window.

    Runs over consecutive windows produce the same Silver tables, aircraft history and daily facts as one full
    load; the other Gold tables also retain records that have since become invalid. `load_ts` serves as the
    run id, so calling this again with the same value resumes the run.
    """
    audit_log = AuditLog(warehouse, audit_table, run_id=load_ts.isoformat())
    warehouse.create_layers()
    source = StoredSilverLayer(
        warehouse, input_location, ingested_since, ingested_before
    )
    return run_loads(audit_log, source, load_ts, waves)
