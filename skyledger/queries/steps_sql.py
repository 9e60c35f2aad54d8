"""DuckDB SQL equivalents of the individual load steps."""

from skyledger.queries.lookups_sql import DIMENSION_KEY_CTES
from skyledger.queries.shared_sql import (
    FIRST_LOAD,
    LATEST_REVISION_FIRST,
    MERGED_SOURCES,
    SECOND_LOAD,
    date_key,
    latest,
    punctuality_aggregates,
    statement,
)

FLIGHT_REVISIONS = "SELECT * FROM slv_flight_operations"

VALID_FLIGHT_REVISIONS = statement("SELECT * FROM valid_revisions")

GATE_DECISIONS = statement(
    " UNION ALL ".join(
        f"""SELECT '{name}' AS source, count(*) AS row_count,
                   count(*) FILTER (dq_valid_flag IS NOT TRUE) AS invalid_count,
                   if(invalid_count > 0, 'REFUSED', 'PASSED') AS decision
            FROM {relation}"""
        for name, relation in {
            "all rows": "slv_flight_operations",
            "valid rows": "valid_revisions",
        }.items()
    )
)

LATEST_PER_MERGE_KEY = statement(f"""
    SELECT coalesce(schedule_id, flight_id) AS merge_key, flight_id, updated_ts, ingest_seq
    FROM valid_revisions {latest("merge_key", LATEST_REVISION_FIRST)}""")

STORED_SILVER_FLIGHTS = CONFORMED_FLIGHTS = statement(
    "SELECT * EXCLUDE (ingest_seq) FROM current_flights"
)

_FLIGHT_MERGE = f"""
    SELECT c.*, e.created_ts AS first_created_ts,
           CASE WHEN c.updated_ts < {FIRST_LOAD} THEN 'KEEP' WHEN e.flight_id IS NULL THEN 'INSERT' ELSE 'UPDATE' END
               AS merge_action
    FROM current_flights c LEFT JOIN early_flights e ON e.flight_id = c.flight_id"""

FLIGHT_MERGE_PREVIEW = statement(
    "SELECT flight_id, flight_date, delay_minutes, merge_action FROM flight_merge",
    flight_merge=_FLIGHT_MERGE,
)

FLIGHT_MERGE_TIMES = statement(
    f"""
    SELECT flight_id, merge_action, coalesce(first_created_ts, {SECOND_LOAD}) AS created_ts,
           if(merge_action = 'KEEP', updated_ts, {SECOND_LOAD}) AS updated_ts
    FROM flight_merge""",
    flight_merge=_FLIGHT_MERGE,
)

FLIGHT_MERGE_COUNTS = statement(
    """
    SELECT flight_date, count(*) FILTER (merge_action = 'INSERT') AS rows_inserted,
           count(*) FILTER (merge_action = 'UPDATE') AS rows_updated
    FROM flight_merge GROUP BY flight_date""",
    flight_merge=_FLIGHT_MERGE,
)

_DEDUPLICATE_BY_MERGE_KEY = latest(
    "coalesce(schedule_id, flight_id)", LATEST_REVISION_FIRST
)
SCHEDULE_MERGE_PREVIEW = statement(
    """
    SELECT i.flight_id, i.schedule_id,
           CASE WHEN i.match_key NOT IN (SELECT match_key FROM stored) THEN 'INSERT' WHEN rivals = 0 THEN 'UPDATE'
                ELSE 'CONFLICT' END AS merge_action,
           s.flight_id AS stored_flight_id
    FROM (SELECT *, count(*) OVER (PARTITION BY match_key) - 1 AS rivals FROM incoming) i
    LEFT JOIN stored s ON s.match_key = i.match_key AND rivals = 0""",
    keyed="""
        SELECT *, if(schedule_id IS NOT NULL, json_array(schedule_id),
                     json_array(flight_date, carrier_code, origin_airport_code, destination_airport_code,
                                scheduled_departure_ts))::VARCHAR AS match_key
        FROM valid_revisions""",
    stored=f"FROM keyed WHERE updated_ts < {FIRST_LOAD} {_DEDUPLICATE_BY_MERGE_KEY}",
    incoming=f"FROM keyed {_DEDUPLICATE_BY_MERGE_KEY}",
)

OVERWRITTEN_CUSTOMERS = statement("""
    SELECT customer_id, row_number() OVER (ORDER BY dw_created_ts, customer_id) AS customer_key, customer_name,
           stored_key, stored_name
    FROM merged_customer
    LEFT JOIN (SELECT customer_id, row_number() OVER (ORDER BY customer_id) AS stored_key, customer_name AS stored_name
               FROM early_customer) USING (customer_id)""")

AIRCRAFT_MERGE_PREVIEW = statement(
    f"""
    SELECT tail_number, effective_start_date, effective_end_date, is_current_flag,
           if(since < {FIRST_LOAD}, 'UPDATE', 'INSERT') AS merge_action
    FROM aircraft_history
    WHERE coalesce(effective_end_date + 1 >= {FIRST_LOAD}, true)
      AND tail_number IN (SELECT tail_number FROM registry_states WHERE since >= {FIRST_LOAD})"""
)

REGISTRY_STATE_RANGES = statement("""
    SELECT *, effective_end_date IS NULL AS is_current_flag FROM (
        SELECT tail_number, since AS effective_start_date,
               (SELECT min(since) - 1 FROM registry_states n WHERE n.tail_number = s.tail_number AND n.since > s.since)
                   AS effective_end_date
        FROM registry_states s)""")

APPENDED_EVENTS = statement(f"""
    SELECT event_id, flight_id, event_timestamp, dw_updated_ts AS created_ts
    FROM event_loads {latest("event_id", "dw_updated_ts")}""")

MAPPED_AIRCRAFT = statement("""
    SELECT tail_number, operator_airline_code, aircraft_type, manufacturer, source_system,
           year(delivery_date)::SMALLINT AS delivery_year, year(retirement_date)::SMALLINT AS retirement_year
    FROM valid_aircraft""")

PLANNED_FLIGHTS = statement(f"""
    SELECT flight_id, scheduled_departure_ts, NULL::TIMESTAMP AS actual_departure_ts,
           status IS NOT DISTINCT FROM 'CANCELLED' AS cancelled_flag,
           status IS NOT DISTINCT FROM 'DIVERTED' AS diverted_flag, {SECOND_LOAD} AS created_ts,
           {SECOND_LOAD} AS updated_ts
    FROM schedule_records""")


def _build_validation_query(relation: str, rules: dict[str, str]) -> str:
    reasons = ", ".join(
        f"CASE WHEN {failure_condition} THEN '{label}' END"
        for label, failure_condition in rules.items()
    )
    return statement(
        f"""
        SELECT flight_id, reasons = '' AS dq_valid_flag, nullif(reasons, '') AS dq_reject_reason
        FROM (SELECT flight_id, concat_ws('; ', {reasons}) AS reasons FROM {relation})"""
    )


IMPLAUSIBLE_FLIGHTS = _build_validation_query(
    "current_flights",
    {
        "arrives before it departs": "actual_arrival_ts < actual_departure_ts",
        "cancelled but departed": "cancelled_flag AND actual_departure_ts IS NOT NULL",
        "returns to its origin": "origin_airport_code = destination_airport_code",
    },
)

REVALIDATED_FLIGHTS = _build_validation_query(
    "coded_flights",
    {
        "unlisted carrier_code": "airline_code IS NULL",
        "unlisted origin_airport_code": "origin_airport_code IS NULL",
        "unlisted destination_airport_code": "destination_airport_code IS NULL",
    },
)

FLIGHT_AIRLINE_KEYS = statement(
    """
    SELECT flight_id, carrier_code, airline_key
    FROM current_flights LEFT JOIN airline_keys ON airline_code = carrier_code""",
    **DIMENSION_KEY_CTES,
)

FLIGHT_COUNTRIES = statement("""
    SELECT flight_id, (SELECT country FROM valid_airport WHERE airport_code = origin_airport_code) AS origin_country,
           (SELECT country FROM valid_airport WHERE airport_code = destination_airport_code) AS destination_country
    FROM current_flights""")

FLIGHT_AIRCRAFT_VERSIONS = statement(
    """
    SELECT flight_id, f.tail_number, flight_date, effective_start_date, effective_end_date, operator_airline_code
    FROM current_flights f
    ASOF LEFT JOIN aircraft_history a ON a.tail_number = f.tail_number AND flight_date >= since"""
)

FLIGHTS_ON_KNOWN_ROUTES = statement("""
    SELECT flight_id, route_id, coalesce(route_id IN (SELECT route_id FROM route_records), false) AS route_in_silver
    FROM current_flights""")

_FLIGHT_KEYS = """
    SELECT flight_id, row_number() OVER (ORDER BY flight_date, flight_id) AS flight_key FROM current_flights"""

EVENT_PARENT_FLIGHTS = statement(
    "SELECT event_id, flight_id, flight_key FROM valid_event LEFT JOIN flight_keys USING (flight_id)",
    flight_keys=_FLIGHT_KEYS,
)

HISTORY_FLIGHT_KEYS = statement(
    """
    SELECT history_id, flight_key FROM valid_history
    LEFT JOIN sole_flights USING (carrier_code, route_id, flight_date) LEFT JOIN flight_keys USING (flight_id)""",
    flight_keys=_FLIGHT_KEYS,
)

WINNING_TIME_SOURCES = statement(
    "SELECT flight_id, source_system, actual_departure_source, actual_arrival_source FROM consolidated_flights"
)

LEG_MOVEMENT_TIMES = statement("SELECT * EXCLUDE (flight_id) FROM movement_legs")

WORK_ORDER_EFFORT = statement("""
    SELECT maintenance_id, downtime_hours, total_labor_hours, parts_count, discrepancy_count
    FROM orders_with_effort WHERE dq_valid_flag""")

LEAD_TECHNICIANS = statement("""
    SELECT maintenance_id, technician_id, hours_worked::DECIMAL(18, 2) AS labor_hours
    FROM technician_hours WHERE leads AND maintenance_id IS NOT NULL""")

DAILY_FLIGHT_TOTALS = statement("""
    SELECT tail_number, day AS flight_date, flight_count, utilization_hours, average_delay_minutes
    FROM tail_days WHERE flight_count > 0""")

DAILY_MAINTENANCE_TOTALS = statement("""
    SELECT tail_number, day AS opened_on, maintenance_hours, total_labor_hours, total_parts_used, total_discrepancies
    FROM tail_days WHERE order_count > 0""")

DAILY_GROUND_HOURS = statement(
    "SELECT tail_number, day AS flight_date, ground_hours FROM tail_days WHERE gap_count > 0"
)

DAILY_HOURS_BALANCE = statement(
    "SELECT tail_number, date_key, utilization_hours, maintenance_hours, ground_hours, available_hours FROM tail_days"
)

ROUTE_DAY_COUNTS = statement(f"""
    SELECT * EXCLUDE (otp_percentage)
    FROM (SELECT route_id, {date_key("flight_date")} AS date_key, {punctuality_aggregates("BIGINT")}
          FROM current_flights GROUP BY route_id, flight_date)""")

ROUTE_ON_TIME_SHARES = statement(
    f"""
    SELECT route_id, flight_count, otp_percentage
    FROM (SELECT route_id, {punctuality_aggregates("BIGINT")} FROM current_flights GROUP BY route_id)"""
)

CARRIER_SOURCES = statement(f"""
    SELECT carrier_code, flight_date, {MERGED_SOURCES} AS source_system
    FROM current_flights GROUP BY carrier_code, flight_date""")
