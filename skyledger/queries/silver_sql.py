"""DuckDB SQL reference queries for the Silver tables."""

from skyledger.queries.shared_sql import statement

_DQ_COLUMNS = "dq_valid_flag, dq_reject_reason"

SILVER_AIRLINE = statement(f"""
    SELECT airline_code, iata_code, icao_code, airline_name, country, alliance, carrier_type, active_flag,
           source_system, {_DQ_COLUMNS}
    FROM airline_records""")

SILVER_AIRPORT = statement(f"""
    SELECT airport_code, iata_code, icao_code, airport_name, city, country, region, latitude, longitude, timezone,
           source_system, {_DQ_COLUMNS}
    FROM airport_records""")

SILVER_ROUTE = statement(f"""
    SELECT route_id, origin_airport_code, destination_airport_code, route_distance_miles, region, route_type,
           domestic_international, source_system, {_DQ_COLUMNS}
    FROM route_records""")

SILVER_AIRCRAFT = statement(f"""
    SELECT tail_number, aircraft_type, manufacturer, serial_number, delivery_date, retirement_date,
           operator_airline_code, registry_country, source_system, {_DQ_COLUMNS}
    FROM aircraft_records""")

SILVER_EVENT_TYPE = statement(f"""
    SELECT event_type_code, event_type_name, event_category, description, active_flag, source_system, {_DQ_COLUMNS}
    FROM event_type_records""")

SILVER_DATA_PRODUCT = statement(f"""
    SELECT product_code, product_name, domain, delivery_type, description, active_flag, source_system, {_DQ_COLUMNS}
    FROM product_records""")

SILVER_CUSTOMER = statement(f"""
    SELECT customer_id, customer_name, customer_type, country, segment, active_flag, source_system, {_DQ_COLUMNS}
    FROM customer_records""")

SILVER_FLIGHT_OPERATIONS = statement("SELECT * FROM consolidated_flights")

SILVER_FLIGHT_EVENTS = statement(f"""
    SELECT event_id, flight_id, event_type_code, event_timestamp, producer_system, consumer_system,
           message_size_bytes, event_count, source_system, {_DQ_COLUMNS}
    FROM event_records""")

SILVER_AIRCRAFT_MAINTENANCE = statement(f"""
    SELECT maintenance_id, tail_number, maintenance_type, opened AS maintenance_start_ts,
           closed AS maintenance_end_ts, downtime_hours, total_labor_hours, primary_technician_id, parts_count,
           discrepancy_count, station_code, source_system, {_DQ_COLUMNS}
    FROM orders_with_effort""")

SILVER_SUBSCRIPTION = statement(f"""
    SELECT subscription_id, customer_id, product_code, start_date, end_date, subscription_tier,
           subscription_status, source_system, {_DQ_COLUMNS}
    FROM subscription_records""")

SILVER_FLIGHT_HISTORY = statement(f"""
    SELECT history_id, carrier_code, origin_airport_code, destination_airport_code, route_id, flight_date,
           delay_minutes, cancelled_flag, load_factor, data_source, {_DQ_COLUMNS}
    FROM history_records""")
