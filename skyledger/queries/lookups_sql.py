"""DuckDB SQL for the lookup queries."""

from skyledger.queries.shared_sql import statement

DIMENSION_KEY_CTES = {
    "airline_keys": "SELECT *, (row_number() OVER (ORDER BY airline_code))::INTEGER AS airline_key FROM valid_airline",
    "airport_keys": "SELECT *, (row_number() OVER (ORDER BY airport_code))::INTEGER AS airport_key FROM valid_airport",
    "route_keys": "SELECT *, (row_number() OVER (ORDER BY route_id))::INTEGER AS route_key FROM valid_route",
    "aircraft_keys": """
        SELECT *, (row_number() OVER (ORDER BY tail_number, since))::INTEGER AS aircraft_key FROM aircraft_history""",
}

RESOLVE_TRACK_IDENTITY = statement("""
    SELECT ingest_seq, t.flight_date, coalesce(method, 'NONE') AS method, n.carrier_code, n.flight_number, flight_id,
           coalesce(flight_id IN (SELECT flight_id FROM schedule_records), false) AS scheduled
    FROM track_rows t LEFT JOIN track_names n USING (ingest_seq)""")

ROUTE_KEY_VIA_BRIDGE = statement(
    """
    SELECT flight_id, route_id, coalesce(route_id IN (SELECT route_id FROM route_records), false) AS route_in_silver,
           route_key, r.origin_airport_code, r.destination_airport_code, route_distance_miles
    FROM current_flights LEFT JOIN route_keys r USING (route_id)""",
    **DIMENSION_KEY_CTES,
)

UNKNOWN_MEMBER_KEYS = statement(
    """
    SELECT flight_id, coalesce(airline_key, -1) AS airline_key, coalesce(aircraft_key, -1) AS aircraft_key,
           coalesce(route_key, -1) AS route_key, coalesce(o.airport_key, -1) AS origin_airport_key,
           coalesce(d.airport_key, -1) AS destination_airport_key, coalesce(airline_code, 'UNKNOWN') AS airline_code,
           coalesce(a.tail_number, 'UNKNOWN') AS tail_number, coalesce(r.route_id, 'UNKNOWN') AS route_id,
           coalesce(o.airport_code, 'UNKNOWN') AS origin_airport_code,
           coalesce(d.airport_code, 'UNKNOWN') AS destination_airport_code
    FROM current_flights f
    ASOF LEFT JOIN aircraft_keys a ON a.tail_number = f.tail_number AND flight_date >= since
    LEFT JOIN airline_keys ON airline_code = carrier_code
    LEFT JOIN route_keys r ON r.route_id = f.route_id
    LEFT JOIN airport_keys o ON o.airport_code = f.origin_airport_code
    LEFT JOIN airport_keys d ON d.airport_code = f.destination_airport_code""",
    **DIMENSION_KEY_CTES,
)

AIRCRAFT_AS_OF_BACKDATED = statement(
    """
    SELECT flight_id, f.tail_number, flight_date, coalesce(resolution, 'NONE') AS resolution, operator_airline_code,
           aircraft_type, delivery_year
    FROM current_flights f ASOF LEFT JOIN usable_states s ON s.tail_number = f.tail_number AND flight_date >= usable""",
    usable_states="""
        SELECT *, since AS usable, 'AS_OF' AS resolution FROM registry_states
        UNION ALL
        SELECT *, DATE '1990-01-01', 'BACKDATED' FROM registry_states
        QUALIFY since = min(since) OVER (PARTITION BY tail_number) AND since > '1990-01-01'""",
)
