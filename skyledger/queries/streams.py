"""Queries that replay the stored feeds through each streaming job in micro-batches, with restarts in between."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.temporal import elapsed_minutes
from skyledger.model import gold, silver
from skyledger.operators.lookups import END, EFFECTIVE_START
from skyledger.operators.versions import CURRENT_FLAG_COL
from skyledger.plans.gold.dimensions import AIRCRAFT_ATTRIBUTES
from skyledger.queries.loading import (
    FLIGHT_DIMENSIONS,
    ROUTE_DIMENSIONS,
    build_temp_warehouse,
)
from skyledger.streaming.aircraft import AircraftVersionStream
from skyledger.streaming.event_bus import BusTrafficStream, MessageBurstStream
from skyledger.streaming.facts import (
    EventFactStream,
    FlightFactStream,
    LinkedFactsStream,
)
from skyledger.streaming.legs import ConsolidationStream, LegStatusStream
from skyledger.streaming.route_performance import RoutePerformanceStream
from skyledger.streaming.runner import replay


def stream_flight_events(spark: SparkSession, input_location: str) -> DataFrame:
    """Stream events into the event fact table, writing redelivered and late messages exactly once."""
    warehouse, source = build_temp_warehouse(
        spark, input_location, gold.DIM_EVENT_TYPE, gold.FACT_FLIGHT_OPERATIONS
    )
    return replay(EventFactStream(warehouse), source.feeds, by_arrival=True).drop(
        *gold.FACT_FLIGHT_EVENTS.stamps
    )


def stream_flight_operations(spark: SparkSession, input_location: str) -> DataFrame:
    """Upsert streamed revisions into the flight fact table. A stale revision never overwrites a newer one."""
    warehouse, source = build_temp_warehouse(
        spark, input_location, gold.DIM_DATE, *FLIGHT_DIMENSIONS
    )
    return replay(FlightFactStream(warehouse), source.feeds).drop(
        *gold.FACT_FLIGHT_OPERATIONS.stamps
    )


def stream_late_flight_links(spark: SparkSession, input_location: str) -> DataFrame:
    """Stream flights, events and archive records, and return the flight linked to each event and archive record."""
    reference_tables = (
        silver.AIRLINE,
        silver.AIRPORT,
        gold.DIM_DATE,
        gold.DIM_EVENT_TYPE,
        gold.DIM_AIRLINE,
        *ROUTE_DIMENSIONS,
    )
    warehouse, source = build_temp_warehouse(
        spark,
        input_location,
        *reference_tables,
        ready_for=[gold.FACT_FLIGHT_OPERATIONS],
    )
    return replay(LinkedFactsStream(warehouse), source.feeds, by_arrival=True)


def stream_oooi_legs(spark: SparkSession, input_location: str) -> DataFrame:
    """Maintain one current status row per leg from its OUT, OFF, ON and IN messages."""
    warehouse, source = build_temp_warehouse(spark, input_location)
    return replay(LegStatusStream(warehouse), source.feeds)


def stream_flight_consolidation(spark: SparkSession, input_location: str) -> DataFrame:
    """Update each scheduled leg's actual times whenever a higher-priority source or a correction arrives."""
    warehouse, source = build_temp_warehouse(
        spark, input_location, silver.AIRLINE, silver.AIRPORT
    )
    actual_columns = [
        f"actual_{movement}_{suffix}"
        for movement in ("departure", "arrival")
        for suffix in ("ts", "source")
    ]
    legs = replay(ConsolidationStream(warehouse), source.feeds)
    delay = elapsed_minutes("scheduled_departure_ts", "actual_departure_ts")
    return legs.select(
        "flight_id",
        "scheduled_departure_ts",
        *actual_columns,
        delay.alias("delay_minutes"),
    )


def stream_route_performance(spark: SparkSession, input_location: str) -> DataFrame:
    """Daily route performance, maintained by taking back what each revised flight contributed before."""
    warehouse, source = build_temp_warehouse(spark, input_location)
    count_columns = [
        F.col(name).cast("int")
        for name in ("flight_count", "delay_count", "cancel_count")
    ]
    totals = replay(RoutePerformanceStream(warehouse), source.feeds)
    return totals.select(
        "route_id", "date_key", *count_columns, "avg_delay_minutes", "otp_percentage"
    )


def stream_aircraft_versions(spark: SparkSession, input_location: str) -> DataFrame:
    """Build SCD2 aircraft history from the registry stream, inserting late-arriving rows between existing versions."""
    warehouse, source = build_temp_warehouse(spark, input_location, silver.AIRLINE)
    versions = replay(AircraftVersionStream(warehouse), source.feeds)
    return versions.select(
        "tail_number",
        EFFECTIVE_START,
        END,
        CURRENT_FLAG_COL,
        "operator_airline_code",
        *AIRCRAFT_ATTRIBUTES,
    )


def stream_event_bus_traffic(spark: SparkSession, input_location: str) -> DataFrame:
    """Aggregate hourly event bus volume and late deliveries by producer and consumer."""
    warehouse, source = build_temp_warehouse(spark, input_location)
    return replay(BusTrafficStream(warehouse), source.feeds)


def stream_message_bursts(spark: SparkSession, input_location: str) -> DataFrame:
    """Sessionize messages into bursts per routing key to help identify stuck or flooding producers."""
    warehouse, source = build_temp_warehouse(spark, input_location)
    return replay(MessageBurstStream(warehouse), source.feeds, by_arrival=True)
