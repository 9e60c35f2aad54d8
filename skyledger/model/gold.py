"""The Gold star schema: eight dimension tables and six fact tables.

Every table stores its business key alongside its surrogate key, because later loads can only match
existing rows on the business key.
"""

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

_AUDIT_COLUMNS = ("dw_created_ts", "dw_updated_ts")
_SOURCE_SYSTEM = text("source_system", 100)
_DATE_KEY = ColumnSpec("date_key", "int", required=True, parent="dim_date")
_FLIGHT_KEY = ColumnSpec("flight_key", "bigint", parent="fact_flight_operations")


def _gold_table(
    name: str, *columns: ColumnSpec, key: tuple[str, ...], period: Period = Period.DAY
) -> TableSpec:
    """Build a Gold table spec with the first column as its surrogate key, partitioned on `date_key` if present."""
    partition_column = _DATE_KEY.name if _DATE_KEY in columns else None
    all_columns = (*columns, *map(load_time, _AUDIT_COLUMNS))
    return TableSpec(
        "gold",
        name,
        all_columns,
        key,
        columns[0].name,
        _AUDIT_COLUMNS,
        partition_column,
        period,
    )


def _foreign_key(dimension: str, name: str) -> ColumnSpec:
    return ColumnSpec(name, "int", parent=dimension)


def _count_column(name: str) -> ColumnSpec:
    return ColumnSpec(name, "int", required=True, default=0)


DIM_DATE = TableSpec(
    "gold",
    "dim_date",
    (
        ColumnSpec("date_key", "int", required=True),
        ColumnSpec("date", "date", required=True),
        *(
            ColumnSpec(date_part, "smallint", required=True)
            for date_part in (
                "day",
                "week",
                "month",
                "quarter",
                "year",
                "fiscal_year",
                "fiscal_quarter",
            )
        ),
        flag("is_weekend_flag"),
        flag("business_day_flag"),
        flag("holiday_flag", False),
    ),
    key=("date_key",),
)

DIM_AIRLINE = _gold_table(
    "dim_airline",
    ColumnSpec("airline_key", "int", required=True),
    text("airline_code", 20, required=True),
    text("airline_name", 200, required=True),
    text("country", 100),
    text("alliance", 100),
    text("carrier_type", 50),
    flag("active_flag", True),
    _SOURCE_SYSTEM,
    key=("airline_code",),
)

DIM_AIRCRAFT = _gold_table(
    "dim_aircraft",
    ColumnSpec("aircraft_key", "int", required=True),
    text("tail_number", 20, required=True),
    text("aircraft_type", 100),
    text("manufacturer", 100),
    ColumnSpec("delivery_year", "smallint"),
    ColumnSpec("retirement_year", "smallint"),
    _foreign_key("dim_airline", "operator_airline_key"),
    ColumnSpec("effective_start_date", "date", required=True),
    ColumnSpec("effective_end_date", "date"),
    flag("is_current_flag", True),
    _SOURCE_SYSTEM,
    key=("tail_number", "effective_start_date"),
)

DIM_EVENT_TYPE = _gold_table(
    "dim_event_type",
    ColumnSpec("event_type_key", "int", required=True),
    text("event_type_name", 200, required=True),
    text("event_category", 100),
    text("description", 1000),
    _SOURCE_SYSTEM,
    text("event_type_code", 20),
    key=("event_type_code",),
)

DIM_AIRPORT = _gold_table(
    "dim_airport",
    ColumnSpec("airport_key", "int", required=True),
    text("airport_code", 20, required=True),
    text("airport_name", 200),
    text("city", 100),
    text("country", 100),
    text("region", 100),
    text("iata_code", 10),
    text("icao_code", 10),
    ColumnSpec("latitude", "decimal(9,6)"),
    ColumnSpec("longitude", "decimal(9,6)"),
    text("timezone", 50),
    _SOURCE_SYSTEM,
    key=("airport_code",),
)

DIM_ROUTE = _gold_table(
    "dim_route",
    ColumnSpec("route_key", "int", required=True),
    _foreign_key("dim_airport", "origin_airport_key"),
    _foreign_key("dim_airport", "destination_airport_key"),
    ColumnSpec("route_distance_miles", "decimal(10,2)"),
    text("region", 100),
    text("route_type", 50),
    text("domestic_international", 20),
    _SOURCE_SYSTEM,
    text("route_id", 30),
    key=("route_id",),
)

DIM_CUSTOMER = _gold_table(
    "dim_customer",
    ColumnSpec("customer_key", "int", required=True),
    text("customer_name", 200, required=True),
    text("customer_type", 50),
    text("country", 100),
    text("segment", 100),
    flag("active_flag", True),
    _SOURCE_SYSTEM,
    text("customer_id", 50),
    key=("customer_id",),
)

DIM_DATA_PRODUCT = _gold_table(
    "dim_data_product",
    ColumnSpec("product_key", "int", required=True),
    text("product_name", 200, required=True),
    text("domain", 100),
    text("delivery_type", 50),
    text("description", 1000),
    flag("active_flag", True),
    _SOURCE_SYSTEM,
    text("product_code", 50),
    key=("product_code",),
)

FACT_FLIGHT_OPERATIONS = _gold_table(
    "fact_flight_operations",
    ColumnSpec("flight_key", "bigint", required=True),
    _DATE_KEY,
    _foreign_key("dim_airline", "airline_key"),
    _foreign_key("dim_aircraft", "aircraft_key"),
    _foreign_key("dim_route", "route_key"),
    _foreign_key("dim_airport", "origin_airport_key"),
    _foreign_key("dim_airport", "destination_airport_key"),
    text("schedule_id", 50),
    time("scheduled_departure_ts"),
    time("actual_departure_ts"),
    time("scheduled_arrival_ts"),
    time("actual_arrival_ts"),
    ColumnSpec("delay_minutes", "int"),
    ColumnSpec("taxi_out_minutes", "int"),
    ColumnSpec("taxi_in_minutes", "int"),
    ColumnSpec("flight_distance_miles", "decimal(10,2)"),
    ColumnSpec("block_hours", "decimal(6,2)"),
    flag("cancelled_flag", False),
    flag("diverted_flag", False),
    _SOURCE_SYSTEM,
    text("flight_id", 60),
    # Source revision of the row, used by streaming loads to detect stale updates.
    time("source_updated_ts"),
    ColumnSpec("source_seq", "bigint"),
    key=("flight_id",),
)

FACT_FLIGHT_EVENTS = _gold_table(
    "fact_flight_events",
    ColumnSpec("event_key", "bigint", required=True),
    _FLIGHT_KEY,
    _foreign_key("dim_event_type", "event_type_key"),
    _DATE_KEY,
    time("event_timestamp"),
    text("producer_system", 100),
    text("consumer_system", 100),
    ColumnSpec("message_size_bytes", "int"),
    ColumnSpec("event_count", "int"),
    _SOURCE_SYSTEM,
    text("event_id", 64),
    text("flight_id", 60),
    key=("event_id",),
)

FACT_AIRCRAFT_UTILIZATION = _gold_table(
    "fact_aircraft_utilization",
    ColumnSpec("utilization_key", "bigint", required=True),
    _DATE_KEY,
    _foreign_key("dim_aircraft", "aircraft_key"),
    _foreign_key("dim_airline", "operator_airline_key"),
    _count_column("flight_count"),
    ColumnSpec("utilization_hours", "decimal(10,2)"),
    ColumnSpec("ground_hours", "decimal(10,2)"),
    ColumnSpec("maintenance_hours", "decimal(10,2)"),
    ColumnSpec("available_hours", "decimal(10,2)"),
    ColumnSpec("total_labor_hours", "decimal(10,2)"),
    ColumnSpec("total_parts_used", "int"),
    ColumnSpec("total_discrepancies", "int"),
    ColumnSpec("average_delay_minutes", "decimal(10,2)"),
    _SOURCE_SYSTEM,
    text("tail_number", 20),
    key=("date_key", "tail_number"),
)

FACT_ROUTE_PERFORMANCE = _gold_table(
    "fact_route_performance",
    ColumnSpec("route_perf_key", "bigint", required=True),
    _DATE_KEY,
    _foreign_key("dim_route", "route_key"),
    _count_column("flight_count"),
    _count_column("delay_count"),
    _count_column("cancel_count"),
    ColumnSpec("avg_delay_minutes", "decimal(10,2)"),
    ColumnSpec("otp_percentage", "decimal(5,2)"),
    _SOURCE_SYSTEM,
    text("route_id", 30),
    key=("date_key", "route_id"),
)

FACT_FLIGHT_HISTORY = _gold_table(
    "fact_flight_history",
    ColumnSpec("history_key", "bigint", required=True),
    _FLIGHT_KEY,
    _foreign_key("dim_airline", "airline_key"),
    _foreign_key("dim_route", "route_key"),
    _DATE_KEY,
    ColumnSpec("delay_minutes", "int"),
    flag("cancelled_flag", False),
    ColumnSpec("load_factor", "decimal(5,2)"),
    text("data_source", 100),
    text("history_id", 50),
    key=("history_id",),
    period=Period.YEAR,
)

FACT_PRODUCT_SUBSCRIPTIONS = _gold_table(
    "fact_product_subscriptions",
    ColumnSpec("subscription_key", "bigint", required=True),
    _foreign_key("dim_customer", "customer_key"),
    _foreign_key("dim_data_product", "product_key"),
    ColumnSpec("start_date", "date"),
    ColumnSpec("end_date", "date"),
    text("subscription_tier", 50),
    text("subscription_status", 50),
    _SOURCE_SYSTEM,
    text("subscription_id", 50),
    key=("subscription_id",),
)

DIMENSIONS = (
    DIM_DATE,
    DIM_AIRLINE,
    DIM_AIRCRAFT,
    DIM_EVENT_TYPE,
    DIM_AIRPORT,
    DIM_ROUTE,
    DIM_CUSTOMER,
    DIM_DATA_PRODUCT,
)

TABLES = (
    *DIMENSIONS,
    FACT_FLIGHT_OPERATIONS,
    FACT_FLIGHT_EVENTS,
    FACT_AIRCRAFT_UTILIZATION,
    FACT_ROUTE_PERFORMANCE,
    FACT_FLIGHT_HISTORY,
    FACT_PRODUCT_SUBSCRIPTIONS,
)
