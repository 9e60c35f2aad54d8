"""The twelve Silver tables, each with one row per business key. Invalid rows are flagged rather than dropped."""

from __future__ import annotations

from skyledger.model.spec import (
    ColumnSpec,
    Period,
    TableSpec,
    flag,
    load_time,
    text,
    time,
)

_AUDIT_COLUMNS = ("created_ts", "updated_ts")
_DQ_AND_AUDIT_COLUMNS = (
    flag("dq_valid_flag", True),
    text("dq_reject_reason", 500),
    *map(load_time, _AUDIT_COLUMNS),
)
_SOURCE_SYSTEM = text("source_system", 100)


def _silver_table(
    name: str,
    *columns: ColumnSpec,
    dated_by: str | None = None,
    period: Period = Period.DAY,
) -> TableSpec:
    """Build a Silver table spec with the first column as its business key."""
    return TableSpec(
        "silver",
        name,
        (*columns, *_DQ_AND_AUDIT_COLUMNS),
        (columns[0].name,),
        stamps=_AUDIT_COLUMNS,
        dated_by=dated_by,
        period=period,
    )


AIRLINE = _silver_table(
    "slv_airline",
    text("airline_code", 10, required=True),
    text("iata_code", 3),
    text("icao_code", 4),
    text("airline_name", 200, required=True),
    text("country", 100),
    text("alliance", 100),
    text("carrier_type", 50),
    flag("active_flag", True),
    _SOURCE_SYSTEM,
)

AIRCRAFT = _silver_table(
    "slv_aircraft",
    text("tail_number", 20, required=True),
    text("aircraft_type", 100),
    text("manufacturer", 100),
    text("serial_number", 50),
    ColumnSpec("delivery_date", "date"),
    ColumnSpec("retirement_date", "date"),
    text("operator_airline_code", 10, parent="slv_airline"),
    text("registry_country", 100),
    _SOURCE_SYSTEM,
)

EVENT_TYPE = _silver_table(
    "slv_event_type",
    text("event_type_code", 20, required=True),
    text("event_type_name", 200, required=True),
    text("event_category", 100),
    text("description", 1000),
    flag("active_flag", True),
    _SOURCE_SYSTEM,
)

AIRPORT = _silver_table(
    "slv_airport",
    text("airport_code", 10, required=True),
    text("iata_code", 3),
    text("icao_code", 4),
    text("airport_name", 200),
    text("city", 100),
    text("country", 100),
    text("region", 100),
    ColumnSpec("latitude", "decimal(9,6)"),
    ColumnSpec("longitude", "decimal(9,6)"),
    text("timezone", 50),
    _SOURCE_SYSTEM,
)

ROUTE = _silver_table(
    "slv_route",
    text("route_id", 30, required=True),
    text("origin_airport_code", 10, required=True, parent="slv_airport"),
    text("destination_airport_code", 10, required=True, parent="slv_airport"),
    ColumnSpec("route_distance_miles", "decimal(10,2)"),
    text("region", 100),
    text("route_type", 50),
    text("domestic_international", 20),
    _SOURCE_SYSTEM,
)

CUSTOMER = _silver_table(
    "slv_customer",
    text("customer_id", 50, required=True),
    text("customer_name", 200, required=True),
    text("customer_type", 50),
    text("country", 100),
    text("segment", 100),
    flag("active_flag", True),
    _SOURCE_SYSTEM,
)

DATA_PRODUCT = _silver_table(
    "slv_data_product",
    text("product_code", 50, required=True),
    text("product_name", 200, required=True),
    text("domain", 100),
    text("delivery_type", 50),
    text("description", 1000),
    flag("active_flag", True),
    _SOURCE_SYSTEM,
)

FLIGHT_OPERATIONS = _silver_table(
    "slv_flight_operations",
    text("flight_id", 60, required=True),
    text("schedule_id", 50),
    text("carrier_code", 10, required=True, parent="slv_airline"),
    text("flight_number", 10),
    text("tail_number", 20, parent="slv_aircraft"),
    text("origin_airport_code", 10, required=True, parent="slv_airport"),
    text("destination_airport_code", 10, required=True, parent="slv_airport"),
    text("route_id", 30, parent="slv_route"),
    ColumnSpec("flight_date", "date", required=True),
    time("scheduled_departure_ts"),
    time("actual_departure_ts"),
    text("actual_departure_source", 30),
    time("scheduled_arrival_ts"),
    time("actual_arrival_ts"),
    text("actual_arrival_source", 30),
    ColumnSpec("delay_minutes", "int"),
    ColumnSpec("taxi_out_minutes", "int"),
    ColumnSpec("taxi_in_minutes", "int"),
    ColumnSpec("flight_distance_miles", "decimal(10,2)"),
    ColumnSpec("block_hours", "decimal(6,2)"),
    flag("cancelled_flag", False),
    flag("diverted_flag", False),
    _SOURCE_SYSTEM,
    dated_by="flight_date",
)

FLIGHT_EVENTS = _silver_table(
    "slv_flight_events",
    text("event_id", 64, required=True),
    text("flight_id", 60, parent="slv_flight_operations"),
    text("event_type_code", 20, parent="slv_event_type"),
    time("event_timestamp", required=True),
    text("producer_system", 100),
    text("consumer_system", 100),
    ColumnSpec("message_size_bytes", "int"),
    ColumnSpec("event_count", "int", required=True, default=1),
    _SOURCE_SYSTEM,
    dated_by="event_timestamp",
)

AIRCRAFT_MAINTENANCE = _silver_table(
    "slv_aircraft_maintenance",
    text("maintenance_id", 50, required=True),
    text("tail_number", 20, required=True, parent="slv_aircraft"),
    text("maintenance_type", 50),
    time("maintenance_start_ts"),
    time("maintenance_end_ts"),
    ColumnSpec("downtime_hours", "decimal(10,2)"),
    ColumnSpec("total_labor_hours", "decimal(10,2)"),
    text("primary_technician_id", 50),
    ColumnSpec("parts_count", "int"),
    ColumnSpec("discrepancy_count", "int"),
    text("station_code", 10),
    _SOURCE_SYSTEM,
    dated_by="maintenance_start_ts",
)

SUBSCRIPTION = _silver_table(
    "slv_subscription",
    text("subscription_id", 50, required=True),
    text("customer_id", 50, required=True, parent="slv_customer"),
    text("product_code", 50, required=True, parent="slv_data_product"),
    ColumnSpec("start_date", "date"),
    ColumnSpec("end_date", "date"),
    text("subscription_tier", 50),
    text("subscription_status", 50),
    _SOURCE_SYSTEM,
)

FLIGHT_HISTORY = _silver_table(
    "slv_flight_history",
    text("history_id", 50, required=True),
    text("carrier_code", 10, parent="slv_airline"),
    text("origin_airport_code", 10, parent="slv_airport"),
    text("destination_airport_code", 10, parent="slv_airport"),
    text("route_id", 30, parent="slv_route"),
    ColumnSpec("flight_date", "date", required=True),
    ColumnSpec("delay_minutes", "int"),
    flag("cancelled_flag", False),
    ColumnSpec("load_factor", "decimal(5,2)"),
    text("data_source", 100),
    dated_by="flight_date",
    period=Period.YEAR,
)

TABLES = (
    AIRLINE,
    AIRCRAFT,
    EVENT_TYPE,
    AIRPORT,
    ROUTE,
    CUSTOMER,
    DATA_PRODUCT,
    FLIGHT_OPERATIONS,
    FLIGHT_EVENTS,
    AIRCRAFT_MAINTENANCE,
    SUBSCRIPTION,
    FLIGHT_HISTORY,
)
