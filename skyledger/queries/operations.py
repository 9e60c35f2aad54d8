"""Warehouse operations: creating tables, running and resuming loads, reprocessing dates, relinking and purging."""

from __future__ import annotations

from contextlib import suppress
from dataclasses import replace
from datetime import date, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.temporal import utc_timestamp_lit
from skyledger.functions.text import clean_text
from skyledger.model import gold, silver
from skyledger.model.spec import ColumnSpec, TableSpec, text
from skyledger.operators.lookups import lookup_join
from skyledger.operators.quality import ValidationError, filter_valid
from skyledger.plans import run
from skyledger.plans.audit import DEFAULT_AUDIT_TABLE, FAILED, SUCCESS, AuditLog
from skyledger.plans.gold import events, route_performance, utilization
from skyledger.plans.gold.dimensions import DIMENSION_SOURCES
from skyledger.plans.gold.flights import load_flight_fact
from skyledger.plans.gold.history import purge_flights
from skyledger.plans.gold.views import with_codes
from skyledger.plans.loads import append_new, clustered
from skyledger.plans.quarantine import get_quarantine_spec
from skyledger.plans.silver.flights import (
    get_changed_date_keys,
    current_flights,
    current_flights_on,
)
from skyledger.queries.loading import (
    FIRST_LOAD_TS,
    FLEET_DIMENSIONS,
    FLIGHT_DIMENSIONS,
    ROUTE_DIMENSIONS,
    SECOND_LOAD_TS,
    records_as_of,
    updated_before,
    build_temp_warehouse,
)
from skyledger.reports.scorecard import AIRLINE_SCORECARD
from skyledger.session import materialize
from skyledger.sources.feeds import EVENTS
from skyledger.sources.names import run_catalog_query
from skyledger.sources.warehouse import Warehouse

FIRST_DAILY_RUN = datetime(2024, 4, 8)

EVENT_KEYS = TableSpec(
    "gold",
    "event_keys",
    (
        text("event_id", required=True),
        ColumnSpec("batch", "int"),
        ColumnSpec("event_key", "bigint"),
    ),
    key=("event_id",),
    surrogate="event_key",
)


class InterruptedWrite(RuntimeError):
    """Raised after rows are written but before they are published, to simulate a failure and test recovery."""


def create_warehouse_layers(spark: SparkSession, input_location: str) -> DataFrame:
    """Create the 26 tables, write the current flights, then rerun table creation, which must preserve those rows."""
    warehouse, source = build_temp_warehouse(spark, input_location)
    warehouse.create_layers()
    table = warehouse.table(silver.FLIGHT_OPERATIONS)
    table.write(clustered(table, source.flights()))
    warehouse.create_layers()
    return warehouse.inventory().drop("invalid_count")


def assign_surrogate_keys(spark: SparkSession, input_location: str) -> DataFrame:
    """Assign dense surrogate keys to all message IDs in two appended batches; the second continues the sequence."""
    warehouse, source = build_temp_warehouse(spark, input_location)
    batch_number = F.when(
        F.min("ingested_ts") < utc_timestamp_lit(FIRST_LOAD_TS), 1
    ).otherwise(2)
    messages_df = (
        source.feeds.read(EVENTS)
        .withColumn("event_id", clean_text("message_id"))
        .dropna(subset=["event_id"])
    )
    event_ids_df = materialize(
        messages_df.groupBy("event_id").agg(batch_number.alias("batch"))
    )
    table = warehouse.table(EVENT_KEYS)
    append_new(table, event_ids_df.filter(F.col("batch") == 1), FIRST_LOAD_TS)
    append_new(table, event_ids_df.filter(F.col("batch") == 2), SECOND_LOAD_TS)
    return table.read()


def bronze_to_gold(spark: SparkSession, input_location: str) -> DataFrame:
    """Run all 26 loads into empty layers and return each table's total and invalid row counts."""
    warehouse = Warehouse.temporary(spark)
    run.bronze_to_gold(warehouse, input_location, SECOND_LOAD_TS)
    return warehouse.inventory()


def query_gold_by_name(
    spark: SparkSession, input_location: str, sql: str = AIRLINE_SCORECARD
) -> DataFrame:
    """Load the warehouse and query it by table name. The default query returns airline metrics per fiscal quarter."""
    warehouse = Warehouse.temporary(spark)
    run.bronze_to_gold(warehouse, input_location, SECOND_LOAD_TS)
    return run_catalog_query(warehouse, sql)


def resume_warehouse_load(spark: SparkSession, input_location: str) -> DataFrame:
    """Simulate a failed flight fact write, resume the run, and return row and load attempt counts per table."""
    warehouse, source = build_temp_warehouse(spark, input_location)
    dimensions = (gold.DIM_DATE, gold.DIM_AIRLINE, *ROUTE_DIMENSIONS, gold.DIM_AIRCRAFT)
    sequential_stages = [
        [spec]
        for spec in (
            *dimensions,
            gold.FACT_FLIGHT_OPERATIONS,
            gold.FACT_ROUTE_PERFORMANCE,
        )
    ]

    def fail_flight_fact_write(spec: TableSpec, _: DataFrame) -> None:
        if spec.name == gold.FACT_FLIGHT_OPERATIONS.name:
            raise InterruptedWrite(
                f"The write of {spec.qualified_name} was interrupted"
            )

    def run_stages(target: Warehouse) -> None:
        run.run_loads(
            AuditLog(target, run_id="recovery drill"),
            source,
            SECOND_LOAD_TS,
            sequential_stages,
        )

    with suppress(InterruptedWrite):
        run_stages(replace(warehouse, before_publish=fail_flight_fact_write))
    run_stages(warehouse)

    log_by_table = (
        AuditLog(warehouse)
        .read()
        .groupBy(F.substring_index("target_table", ".", -1).alias("table_name"))
    )
    load_counts_df = log_by_table.agg(
        F.count_if(F.col("status") == FAILED).cast("int").alias("failed_loads"),
        F.count_if(F.col("status") == SUCCESS).cast("int").alias("successful_loads"),
    )
    return (
        warehouse.inventory()
        .select("table_name", "row_count")
        .join(load_counts_df, "table_name")
    )


def audited_flight_load(
    spark: SparkSession, input_location: str, audit_table: str = DEFAULT_AUDIT_TABLE
) -> DataFrame:
    """Return the audit log after four flight loads: pre-cutoff rows, unfiltered rows, then all valid rows twice.

    The second load fails if any row is invalid. The fourth is not logged because its audit table is its own target.
    """
    fact_spec = gold.FACT_FLIGHT_OPERATIONS
    warehouse, source = build_temp_warehouse(
        spark, input_location, gold.DIM_DATE, *FLIGHT_DIMENSIONS
    )
    revisions_df = source.revisions()
    valid_df = filter_valid(revisions_df)
    loads = [
        (valid_df.filter(updated_before(FIRST_LOAD_TS)), FIRST_LOAD_TS, audit_table),
        (revisions_df, SECOND_LOAD_TS, audit_table),
        (valid_df, SECOND_LOAD_TS, audit_table),
        (valid_df, SECOND_LOAD_TS, fact_spec.qualified_name.upper()),
    ]
    for call_number, (batch_df, load_ts, log_table) in enumerate(loads, start=1):
        with suppress(ValidationError):
            audit_log = AuditLog(warehouse, log_table, run_id=str(call_number))
            audit_log.audited_load(
                fact_spec, partial(load_flight_fact, warehouse, batch_df, load_ts)
            )
    audit_cols = [
        "status",
        "target_table",
        "start_ts",
        "end_ts",
        "rows_inserted",
        "rows_updated",
        "error_message",
    ]
    return (
        AuditLog(warehouse, audit_table)
        .read()
        .select(F.col("run_id").cast("int").alias("call_number"), *audit_cols)
    )


def audited_dimension_loads(spark: SparkSession, input_location: str) -> DataFrame:
    """Load the SCD Type 1 dimensions and return the audit log's counts of inserted rows and skipped invalid rows."""
    warehouse, source = build_temp_warehouse(spark, input_location)
    audit_log = AuditLog(warehouse, run_id="dimensions")
    run.run_loads(
        audit_log, source, SECOND_LOAD_TS, run.get_load_stages(list(DIMENSION_SOURCES))
    )
    return audit_log.read().select(
        "target_table", "status", "rows_inserted", "rows_left_out"
    )


def quarantine_reasons(spark: SparkSession, input_location: str) -> DataFrame:
    """Load the twelve Silver tables and count their quarantined rows by feed and reason."""
    warehouse, _ = build_temp_warehouse(spark, input_location, *silver.TABLES)
    rejects_df = reduce(
        DataFrame.unionByName,
        [warehouse.read(get_quarantine_spec(spec)) for spec in silver.TABLES],
    )
    return rejects_df.groupBy("feed", "reason").agg(F.count("*").alias("row_count"))


def rerun_aircraft_days(
    spark: SparkSession, input_location: str, first_run: datetime = FIRST_DAILY_RUN
) -> DataFrame:
    """Return the utilization fact after a full load and a rerun that overwrites only dates with revised flights."""
    fact_spec = gold.FACT_AIRCRAFT_UTILIZATION
    warehouse, source = build_temp_warehouse(
        spark, input_location, *FLEET_DIMENSIONS, ready_for=[fact_spec]
    )
    revisions_df = source.revisions()
    work_orders_df = source.reusable(source.valid(silver.AIRCRAFT_MAINTENANCE))
    initial_flights_df = current_flights(revisions_df.filter(updated_before(first_run)))
    changed_dates = get_changed_date_keys(revisions_df, first_run)
    runs = [
        (initial_flights_df, first_run, None),
        (
            current_flights_on(revisions_df, changed_dates),
            SECOND_LOAD_TS,
            changed_dates,
        ),
    ]
    for flights_df, load_ts, date_keys in runs:
        flights_df = source.reusable(flights_df, utilization.FLIGHT_COLUMNS)
        utilization.load_aircraft_utilization(
            warehouse, flights_df, work_orders_df, load_ts, date_keys
        )
    fact_df = with_codes(
        warehouse, warehouse.read(fact_spec), ["operator_airline_code"]
    )
    return fact_df.select(
        "tail_number",
        "date_key",
        "operator_airline_code",
        *fact_spec.measures,
        "dw_updated_ts",
    )


def rerun_changed_dates(
    spark: SparkSession, input_location: str, first_run: datetime = FIRST_DAILY_RUN
) -> DataFrame:
    """Return the route fact after a full load and a rerun that overwrites only dates revised since `first_run`."""
    fact_spec = gold.FACT_ROUTE_PERFORMANCE
    warehouse, source = build_temp_warehouse(
        spark, input_location, ready_for=[fact_spec]
    )
    revisions_df = source.revisions()
    initial_flights_df = current_flights(revisions_df.filter(updated_before(first_run)))
    route_performance.load_route_performance(warehouse, initial_flights_df, first_run)
    route_performance.rerun_changed_dates(
        warehouse, revisions_df, first_run, SECOND_LOAD_TS
    )
    fact_df = warehouse.read(fact_spec).select(
        fact_spec.surrogate,
        "route_id",
        "date_key",
        *fact_spec.measures,
        *fact_spec.stamps,
    )
    return fact_df.drop("source_system")


def relink_late_events(spark: SparkSession, input_location: str) -> DataFrame:
    """Load the first batch of events, then relink them to late-arriving flights; `link_state` holds the outcome."""
    fact_specs = [gold.FACT_FLIGHT_OPERATIONS, gold.FACT_FLIGHT_EVENTS]
    warehouse, source = build_temp_warehouse(
        spark, input_location, ready_for=fact_specs
    )
    valid_df = filter_valid(source.revisions())
    load_flight_fact(
        warehouse, valid_df.filter(updated_before(FIRST_LOAD_TS)), FIRST_LOAD_TS
    )
    events.load_event_fact(
        warehouse,
        records_as_of(source, silver.FLIGHT_EVENTS, FIRST_LOAD_TS),
        FIRST_LOAD_TS,
    )
    # Surrogate keys increase monotonically, so keys up to this value identify exactly the flights in the first load.
    first_load_max_key = warehouse.table(
        gold.FACT_FLIGHT_OPERATIONS
    ).properties.last_key
    load_flight_fact(warehouse, valid_df, SECOND_LOAD_TS)
    events.relink_late_events(warehouse)

    link_state = (
        F.when(F.isnull("flight_id"), "NO_FLIGHT")
        .when(F.isnull("flight_key"), "UNLINKED")
        .when(F.col("flight_key") <= first_load_max_key, "ON_LOAD")
        .otherwise("RELINKED")
    )
    return warehouse.read(gold.FACT_FLIGHT_EVENTS).select(
        "event_id",
        "flight_id",
        "event_timestamp",
        link_state.alias("link_state"),
        "flight_key",
        "dw_updated_ts",
    )


def purge_aged_flights(
    spark: SparkSession, input_location: str, before: date = date(2024, 3, 1)
) -> DataFrame:
    """Return the history fact after purging older flights. All rows are kept; links to purged flights are nulled."""
    fact_spec = gold.FACT_FLIGHT_HISTORY
    tables = (
        gold.DIM_AIRLINE,
        *ROUTE_DIMENSIONS,
        gold.FACT_FLIGHT_OPERATIONS,
        fact_spec,
    )
    warehouse, _ = build_temp_warehouse(spark, input_location, *tables)
    pre_purge_links_df = materialize(
        warehouse.read(fact_spec).select("history_key", "flight_key").dropna()
    )
    purge_flights(warehouse, before)

    fact_df = lookup_join(
        warehouse.read(fact_spec),
        pre_purge_links_df,
        ["history_key"],
        {"former_key": "flight_key"},
    )
    link_purged = (F.isnotnull("former_key") & F.isnull("flight_key")).alias(
        "link_purged"
    )
    return with_codes(
        warehouse, fact_df, ["flight_id", "airline_code", "route_id"]
    ).select(
        "history_id",
        "flight_id",
        link_purged,
        "airline_code",
        "route_id",
        "date_key",
        "delay_minutes",
        "load_factor",
    )
