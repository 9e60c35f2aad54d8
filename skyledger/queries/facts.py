"""Fact load queries. Facts store dimension surrogate keys; results resolve them to business codes."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.model import gold, silver
from skyledger.operators.quality import filter_valid
from skyledger.plans.audit import DEFAULT_AUDIT_TABLE, AuditLog
from skyledger.plans.gold.events import load_event_fact
from skyledger.plans.gold.flights import (
    Match,
    load_flight_fact,
    load_flights_between_layers,
    quarantine_invalid_flights,
)
from skyledger.plans.gold.history import load_history_fact
from skyledger.plans.gold.subscriptions import load_subscription_fact
from skyledger.plans.gold.views import build_events_view, build_flights_view, with_codes
from skyledger.plans.run import load_tables
from skyledger.queries.loading import (
    LOAD_CUTOFFS,
    FIRST_LOAD_TS,
    FLEET_DIMENSIONS,
    FLIGHT_DIMENSIONS,
    ROUTE_DIMENSIONS,
    iter_load_batches,
    updated_before,
    build_temp_warehouse,
)
from skyledger.session import run_in_parallel


def _load_flights_in_two_batches(
    spark: SparkSession, input_location: str, match: Match, audit_table: str
) -> DataFrame:
    warehouse, source = build_temp_warehouse(spark, input_location)
    audit_log = AuditLog(warehouse, audit_table)
    valid_df, _ = run_in_parallel(
        spark,
        partial(
            quarantine_invalid_flights, warehouse, source.revisions(), FIRST_LOAD_TS
        ),
        partial(
            load_tables,
            warehouse,
            source,
            (gold.DIM_DATE, *FLIGHT_DIMENSIONS),
            FIRST_LOAD_TS,
        ),
    )
    for load_ts, cut_off in LOAD_CUTOFFS.items():
        load_fn = partial(
            load_flight_fact,
            warehouse,
            valid_df.filter(updated_before(cut_off)),
            load_ts,
            match,
        )
        audit_log.audited_load(gold.FACT_FLIGHT_OPERATIONS, load_fn)
    return build_flights_view(warehouse).drop("source_updated_ts")


def fact_flight_operations(
    spark: SparkSession, input_location: str, audit_table: str = DEFAULT_AUDIT_TABLE
) -> DataFrame:
    """Return the flight fact after two audited loads that merge on schedule ID, or a fallback key if it is null."""
    return _load_flights_in_two_batches(
        spark, input_location, Match.SCHEDULE, audit_table
    )


def fact_flight_operations_by_flight(
    spark: SparkSession, input_location: str, audit_table: str = DEFAULT_AUDIT_TABLE
) -> DataFrame:
    """Return the flight fact after two audited loads that merge on flight ID, giving exactly one row per leg."""
    return _load_flights_in_two_batches(
        spark, input_location, Match.FLIGHT, audit_table
    )


def fact_flight_operations_by_schedule_date(
    spark: SparkSession, input_location: str, audit_table: str = DEFAULT_AUDIT_TABLE
) -> DataFrame:
    """Return the flight fact after two loads between named layers that merge on schedule ID and date."""
    warehouse, _ = build_temp_warehouse(
        spark, input_location, gold.DIM_DATE, *FLIGHT_DIMENSIONS
    )
    for load_ts, cut_off in LOAD_CUTOFFS.items():
        load_flights_between_layers(
            spark,
            input_location,
            warehouse.gold,
            load_ts,
            audit_table=audit_table,
            match=Match.SCHEDULE_DATE,
            updated_before=cut_off,
            quarantine_invalid=True,
        )
    return build_flights_view(warehouse).drop("source_updated_ts")


def fact_flight_events(spark: SparkSession, input_location: str) -> DataFrame:
    """Return the event fact after two appends. An event is linked only if its flight was already loaded."""
    fact_specs = [gold.FACT_FLIGHT_OPERATIONS, gold.FACT_FLIGHT_EVENTS]
    warehouse, source = build_temp_warehouse(
        spark, input_location, gold.DIM_EVENT_TYPE, ready_for=fact_specs
    )
    valid_df = filter_valid(source.revisions())
    for batch_df, load_ts in iter_load_batches(source, silver.FLIGHT_EVENTS):
        load_flight_fact(
            warehouse, valid_df.filter(updated_before(LOAD_CUTOFFS[load_ts])), load_ts
        )
        load_event_fact(warehouse, batch_df, load_ts)
    return build_events_view(warehouse)


def fact_aircraft_utilization(spark: SparkSession, input_location: str) -> DataFrame:
    """Return utilization and maintenance effort per tail number and date.

    Flying, ground, maintenance and available hours sum to 24.
    """
    fact_spec = gold.FACT_AIRCRAFT_UTILIZATION
    warehouse, _ = build_temp_warehouse(
        spark, input_location, gold.DIM_DATE, *FLEET_DIMENSIONS, fact_spec
    )
    fact_df = with_codes(
        warehouse, warehouse.read(fact_spec), ["operator_airline_code"]
    )
    return fact_df.select(
        "tail_number", "date_key", "operator_airline_code", *fact_spec.measures
    )


def fact_route_performance(spark: SparkSession, input_location: str) -> DataFrame:
    """Return flight, delay and cancellation counts, mean delay and on-time percentage per route and date."""
    fact_spec = gold.FACT_ROUTE_PERFORMANCE
    warehouse, _ = build_temp_warehouse(
        spark, input_location, gold.DIM_DATE, *ROUTE_DIMENSIONS, fact_spec
    )
    is_route_listed = F.isnotnull("route_key").alias("route_listed")
    return warehouse.read(fact_spec).select(
        "route_id", "date_key", is_route_listed, *fact_spec.measures
    )


def fact_flight_history(spark: SparkSession, input_location: str) -> DataFrame:
    """Return the history fact after two loads. A row is linked to a live flight only if the match is unique."""
    fact_spec = gold.FACT_FLIGHT_HISTORY
    parent_specs = (gold.DIM_AIRLINE, *ROUTE_DIMENSIONS, gold.FACT_FLIGHT_OPERATIONS)
    warehouse, source = build_temp_warehouse(spark, input_location, *parent_specs)
    for batch_df, load_ts in iter_load_batches(source, silver.FLIGHT_HISTORY):
        load_history_fact(warehouse, batch_df, load_ts)
    code_cols = ["flight_id", "airline_code", "route_id"]
    fact_df = with_codes(warehouse, warehouse.read(fact_spec), code_cols)
    return fact_df.select(
        "history_key",
        "history_id",
        *code_cols,
        "date_key",
        *fact_spec.measures,
        *fact_spec.stamps,
    )


def fact_product_subscriptions(spark: SparkSession, input_location: str) -> DataFrame:
    """Return the subscription fact after two loads. A row is left unchanged if its source record becomes invalid."""
    fact_spec = gold.FACT_PRODUCT_SUBSCRIPTIONS
    warehouse, source = build_temp_warehouse(
        spark, input_location, gold.DIM_CUSTOMER, gold.DIM_DATA_PRODUCT
    )
    for batch_df, load_ts in iter_load_batches(source, silver.SUBSCRIPTION):
        load_subscription_fact(warehouse, batch_df, load_ts)
    code_cols = ["customer_id", "product_code"]
    fact_df = with_codes(warehouse, warehouse.read(fact_spec), code_cols)
    return fact_df.select(
        "subscription_key",
        "subscription_id",
        *code_cols,
        *fact_spec.measures,
        *fact_spec.stamps,
    )
