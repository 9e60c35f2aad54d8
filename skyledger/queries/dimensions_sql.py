"""DuckDB SQL reference for the dimensions after two loads. Each load assigns surrogate keys in business key order."""

from skyledger.queries.shared_sql import FIRST_LOAD, date_key, statement


def _scd1_dimension_sql(
    feed: str, surrogate_key: str, business_key: str, attributes: str
) -> str:
    return statement(f"""
        SELECT (row_number() OVER (ORDER BY dw_created_ts, {business_key}))::INTEGER AS {surrogate_key}, {business_key}, {attributes},
               source_system, dw_created_ts, dw_updated_ts
        FROM merged_{feed}""")


DIM_DATE = statement(
    f"""
    SELECT {date_key("date")} AS date_key, date, day(date)::SMALLINT AS day, week(date)::SMALLINT AS week,
           month(date)::SMALLINT AS month, quarter(date)::SMALLINT AS quarter, year(date)::SMALLINT AS year,
           (year(date) - if(month(date) < 4, 1, 0))::SMALLINT AS fiscal_year,
           [4, 1, 2, 3][quarter(date)]::SMALLINT AS fiscal_quarter, isodow(date) > 5 AS is_weekend_flag,
           isodow(date) <= 5 AND date NOT IN (FROM holidays) AS business_day_flag,
           date IN (FROM holidays) AS holiday_flag
    FROM (SELECT unnest(generate_series(DATE '1990-01-01', DATE '2030-12-31', INTERVAL 1 DAY))::DATE AS date)"""
)

DIM_AIRLINE = _scd1_dimension_sql(
    "airline",
    "airline_key",
    "airline_code",
    "airline_name, country, alliance, carrier_type, active_flag",
)

DIM_AIRPORT = _scd1_dimension_sql(
    "airport",
    "airport_key",
    "airport_code",
    "airport_name, city, country, region, iata_code, icao_code, latitude, longitude, timezone",
)

DIM_ROUTE = _scd1_dimension_sql(
    "route",
    "route_key",
    "route_id",
    "origin_airport_code, destination_airport_code, route_distance_miles, region, route_type, domestic_international",
)

DIM_EVENT_TYPE = _scd1_dimension_sql(
    "event_type",
    "event_type_key",
    "event_type_code",
    "event_type_name, event_category, description",
)

DIM_CUSTOMER = _scd1_dimension_sql(
    "customer",
    "customer_key",
    "customer_id",
    "customer_name, customer_type, country, segment, active_flag",
)

DIM_DATA_PRODUCT = _scd1_dimension_sql(
    "product",
    "product_key",
    "product_code",
    "product_name, domain, delivery_type, description, active_flag",
)

DIM_AIRCRAFT = statement(f"""
    SELECT (row_number() OVER (ORDER BY since >= {FIRST_LOAD}, tail_number, since))::INTEGER AS aircraft_key,
           tail_number, aircraft_type, manufacturer, delivery_year, retirement_year, operator_airline_code,
           effective_start_date, effective_end_date, is_current_flag, source_system
    FROM aircraft_history""")
