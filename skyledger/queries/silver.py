"""The twelve Bronze to Silver loads. Each quarantines rejected records and returns the stored table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.functions.temporal import utc_now
from skyledger.model import silver
from skyledger.model.spec import TableSpec
from skyledger.queries.loading import build_temp_warehouse


def _load_silver_table(
    spark: SparkSession, input_location: str, spec: TableSpec
) -> DataFrame:
    warehouse, source = build_temp_warehouse(spark, input_location)
    source.store(warehouse, spec, utc_now())
    return warehouse.read(spec).select(*spec.attributes)


def silver_airline(spark: SparkSession, input_location: str) -> DataFrame:
    """Load one row per airline, keyed by IATA code (falling back to ICAO), with a standardized carrier type."""
    return _load_silver_table(spark, input_location, silver.AIRLINE)


def silver_airport(spark: SparkSession, input_location: str) -> DataFrame:
    """Load one row per airport, with range checks on latitude and longitude."""
    return _load_silver_table(spark, input_location, silver.AIRPORT)


def silver_route(spark: SparkSession, input_location: str) -> DataFrame:
    """Load one row per origin-destination pair, flagged if either code does not match a valid airport."""
    return _load_silver_table(spark, input_location, silver.ROUTE)


def silver_aircraft(spark: SparkSession, input_location: str) -> DataFrame:
    """Load one row per tail number, with parsed dates and the operator resolved to an airline code."""
    return _load_silver_table(spark, input_location, silver.AIRCRAFT)


def silver_event_type(spark: SparkSession, input_location: str) -> DataFrame:
    """Load one row per event type."""
    return _load_silver_table(spark, input_location, silver.EVENT_TYPE)


def silver_data_product(spark: SparkSession, input_location: str) -> DataFrame:
    """Load one row per data product."""
    return _load_silver_table(spark, input_location, silver.DATA_PRODUCT)


def silver_customer(spark: SparkSession, input_location: str) -> DataFrame:
    """Load one row per customer account."""
    return _load_silver_table(spark, input_location, silver.CUSTOMER)


def silver_flight_operations(spark: SparkSession, input_location: str) -> DataFrame:
    """Load one row per scheduled leg, with actual times from the highest-priority source that reports them."""
    return _load_silver_table(spark, input_location, silver.FLIGHT_OPERATIONS)


def silver_flight_events(spark: SparkSession, input_location: str) -> DataFrame:
    """Load one row per event-bus message, with the payload parsed into typed columns."""
    return _load_silver_table(spark, input_location, silver.FLIGHT_EVENTS)


def silver_aircraft_maintenance(spark: SparkSession, input_location: str) -> DataFrame:
    """Load one row per work order, with downtime, labor hours, primary technician, and part and discrepancy counts."""
    return _load_silver_table(spark, input_location, silver.AIRCRAFT_MAINTENANCE)


def silver_subscription(spark: SparkSession, input_location: str) -> DataFrame:
    """Load one row per subscription, flagged if its customer or product fails the foreign key check."""
    return _load_silver_table(spark, input_location, silver.SUBSCRIPTION)


def silver_flight_history(spark: SparkSession, input_location: str) -> DataFrame:
    """Load one typed row per archived flight, flagged if its carrier or either airport fails the foreign key check."""
    return _load_silver_table(spark, input_location, silver.FLIGHT_HISTORY)
