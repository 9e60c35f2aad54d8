"""DuckDB SQL for the fact queries. Each load assigns surrogate keys to new rows by date, then business key."""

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

FLIGHT_COLUMNS = """
    flight_id, date_key, airline_code, tail_number, operator_airline_code, route_id, origin_airport_code,
    destination_airport_code, schedule_id, scheduled_departure_ts, actual_departure_ts, scheduled_arrival_ts,
    actual_arrival_ts, delay_minutes, taxi_out_minutes, taxi_in_minutes, flight_distance_miles, block_hours,
    cancelled_flag, diverted_flag, source_system"""

EVENT_COLUMNS = f"""
    CASE WHEN event_type_code IN (SELECT event_type_code FROM valid_event_type) THEN event_type_code END
        AS event_type_code,
    {date_key("event_timestamp")} AS date_key, event_timestamp, producer_system, consumer_system,
    message_size_bytes, event_count, source_system"""

VALID_ROUTE_ID_EXPR = "CASE WHEN route_id IN (SELECT route_id FROM valid_route) THEN route_id END AS route_id"


def _flight_merge_sql(dedup_template: str, match_key: str) -> str:
    """Build SQL for two loads that each deduplicate the template's `{rows}` and merge on a JSON `match_key`."""
    source_template = (
        f"SELECT *, ({match_key})::VARCHAR AS match_key FROM ({dedup_template})"
    )
    row_number_expr = (
        "row_number() OVER (ORDER BY date_key, flight_id, schedule_id NULLS FIRST)"
    )
    return statement(
        f"""
        SELECT flight_key, {FLIGHT_COLUMNS}, dw_created_ts, dw_updated_ts FROM (
            SELECT *, {FIRST_LOAD} AS dw_created_ts, {FIRST_LOAD} AS dw_updated_ts
            FROM stored WHERE match_key NOT IN (SELECT match_key FROM unrivalled)
            UNION ALL BY NAME
            SELECT unrivalled.*, flight_key, {FIRST_LOAD} AS dw_created_ts, {SECOND_LOAD} AS dw_updated_ts
            FROM unrivalled JOIN stored USING (match_key)
            UNION ALL BY NAME
            SELECT *, (SELECT count(*) FROM stored) + {row_number_expr} AS flight_key,
                   {SECOND_LOAD} AS dw_created_ts, {SECOND_LOAD} AS dw_updated_ts
            FROM incoming WHERE match_key NOT IN (SELECT match_key FROM stored))""",
        first_source=source_template.format(
            rows=f"(FROM coded_revisions WHERE updated_ts < {FIRST_LOAD})"
        ),
        stored=f"SELECT *, {row_number_expr} AS flight_key FROM first_source",
        incoming=source_template.format(rows="coded_revisions"),
        unrivalled="SELECT * FROM incoming QUALIFY count(*) OVER (PARTITION BY match_key) = 1",
    )


_LATEST_PER_FLIGHT = f"FROM {{rows}} {latest('flight_id', LATEST_REVISION_FIRST)}"

FACT_FLIGHT_OPERATIONS = _flight_merge_sql(
    f"FROM {{rows}} {latest('coalesce(schedule_id, flight_id)', LATEST_REVISION_FIRST)}",
    """if(schedule_id IS NOT NULL, json_array(schedule_id),
          json_array(date_key, airline_code, origin_airport_code, destination_airport_code, scheduled_departure_ts))""",
)

FACT_FLIGHT_OPERATIONS_BY_FLIGHT = _flight_merge_sql(_LATEST_PER_FLIGHT, "flight_id")

FACT_FLIGHT_OPERATIONS_BY_SCHEDULE_DATE = _flight_merge_sql(
    f"FROM ({_LATEST_PER_FLIGHT}) WHERE schedule_id IS NOT NULL {latest('schedule_id, date_key', LATEST_REVISION_FIRST)}",
    "json_array(schedule_id, date_key)",
)

FACT_FLIGHT_EVENTS = statement(f"""
    SELECT row_number() OVER (ORDER BY dw_updated_ts, event_timestamp::DATE, event_id) AS event_key,
           event_id, flight_id,
           coalesce(if(dw_updated_ts = {FIRST_LOAD}, flight_id IN (SELECT flight_id FROM early_flights),
                       flight_id IN (SELECT flight_id FROM current_flights)), false) AS flight_linked,
           {EVENT_COLUMNS}, dw_updated_ts AS dw_created_ts, dw_updated_ts
    FROM (FROM event_loads {latest("event_id", "dw_updated_ts")})""")

UTILIZATION_COLUMNS = """
    d.tail_number, date_key, operator_airline_code, flight_count, utilization_hours, ground_hours, maintenance_hours,
    available_hours, total_labor_hours, total_parts_used, total_discrepancies, average_delay_minutes, d.source_system"""

FACT_AIRCRAFT_UTILIZATION = statement(
    f"""
    SELECT {UTILIZATION_COLUMNS}
    FROM tail_days d ASOF LEFT JOIN registry_states s ON s.tail_number = d.tail_number AND day >= since"""
)

FACT_ROUTE_PERFORMANCE = statement(f"""
    SELECT route_id, {date_key("flight_date")} AS date_key,
           coalesce(route_id IN (SELECT route_id FROM valid_route), false) AS route_listed, {punctuality_aggregates()},
           {MERGED_SOURCES} AS source_system
    FROM current_flights GROUP BY route_id, flight_date""")

FACT_FLIGHT_HISTORY = statement(
    f"""
    SELECT row_number() OVER (ORDER BY dw_created_ts, first_date, history_id) AS history_key, history_id, flight_id,
           carrier_code AS airline_code, {VALID_ROUTE_ID_EXPR}, {date_key("flight_date")} AS date_key, delay_minutes,
           cancelled_flag, load_factor, data_source, dw_created_ts, dw_updated_ts
    FROM merged_history JOIN inserted USING (history_id)
    LEFT JOIN sole_flights USING (carrier_code, route_id, flight_date)""",
    inserted="SELECT history_id, arg_min(flight_date, dw_updated_ts) AS first_date FROM history_loads GROUP BY ALL",
)

FACT_PRODUCT_SUBSCRIPTIONS = statement("""
    SELECT row_number() OVER (ORDER BY dw_created_ts, subscription_id) AS subscription_key, subscription_id,
           customer_id, product_code, start_date, end_date, subscription_tier, subscription_status, source_system,
           dw_created_ts, dw_updated_ts
    FROM merged_subscription""")
