"""DuckDB SQL for the streams' final results, computed as a single batch. Micro-batching must not change them.

The two fact streams' surrogate keys depend on batch boundaries, so their SQL omits that column.
"""

from skyledger.queries.facts_sql import EVENT_COLUMNS, FLIGHT_COLUMNS
from skyledger.queries.shared_sql import (
    date_key,
    latest,
    minutes,
    punctuality_aggregates,
    statement,
    text,
)

FIRST_VALID_EVENTS = statement(
    f"""
    SELECT event_id, flight_id, coalesce(flight_id IN (SELECT flight_id FROM current_flights), false) AS flight_linked,
           {EVENT_COLUMNS}
    FROM event_rows WHERE complete AND dq_valid_flag {latest("event_id", "ingested_ts, ingest_seq")}"""
)

LATEST_FLIGHT_FACTS = statement(
    f"SELECT {FLIGHT_COLUMNS}, updated_ts AS source_updated_ts FROM coded_flights"
)

STREAM_OOOI_LEGS = statement(f"""
    SELECT * EXCLUDE (flight_id),
           CASE WHEN in_ts IS NOT NULL THEN 'IN' WHEN on_ts IS NOT NULL THEN 'ON' WHEN off_ts IS NOT NULL THEN 'OFF'
                ELSE 'OUT' END AS phase,
           {minutes("out_ts", "off_ts")} AS taxi_out_minutes, {minutes("on_ts", "in_ts")} AS taxi_in_minutes,
           {minutes("out_ts", "in_ts")} AS block_minutes
    FROM movement_legs""")

STREAM_FLIGHT_CONSOLIDATION = statement(f"""
    SELECT flight_id, scheduled_departure_ts, actual_departure_ts, actual_departure_source, actual_arrival_ts,
           actual_arrival_source, {minutes("scheduled_departure_ts", "actual_departure_ts")} AS delay_minutes
    FROM consolidated_flights""")

STREAM_ROUTE_PERFORMANCE = statement(f"""
    SELECT route_id, {date_key("flight_date")} AS date_key, {punctuality_aggregates()}
    FROM current_flights GROUP BY route_id, flight_date""")

STREAM_AIRCRAFT_VERSIONS = statement("""
    SELECT tail_number, effective_start_date, effective_end_date, is_current_flag, operator_airline_code,
           aircraft_type, manufacturer, delivery_year, retirement_year
    FROM aircraft_history""")

STREAM_EVENT_BUS_TRAFFIC = statement(
    """
    SELECT date_trunc('hour', event_timestamp) AS window_start, producer_system, consumer_system,
           count(*) AS deliveries, sum(event_count)::BIGINT AS event_count,
           coalesce(sum(message_size_bytes), 0)::BIGINT AS total_bytes,
           count(*) FILTER (ingested_ts > event_timestamp + INTERVAL 1 HOUR) AS late_deliveries
    FROM (SELECT DISTINCT * FROM event_rows WHERE complete AND dq_valid_flag) GROUP BY ALL"""
)

STREAM_MESSAGE_BURSTS = statement(
    """
    SELECT message_key, min(ingested_ts) AS burst_start, max(ingested_ts) AS burst_end, count(*) AS message_count
    FROM (SELECT *, count(*) FILTER (paused) OVER (PARTITION BY message_key ORDER BY ingested_ts) AS burst FROM spaced)
    GROUP BY message_key, burst""",
    spaced=f"""
        SELECT *, ingested_ts - INTERVAL 30 MINUTES > lag(ingested_ts) OVER (PARTITION BY message_key
                                                                             ORDER BY ingested_ts) AS paused
        FROM (SELECT DISTINCT ingest_seq, ingested_ts, {text("message_key")} AS message_key FROM brz_flight_events)
        WHERE message_key IS NOT NULL""",
)

LATE_FLIGHT_LINKS = statement(f"""
    SELECT 'fact_flight_events' AS table_name, event_id AS record_id, {date_key("event_timestamp")} AS date_key,
           if(flight_id IN (SELECT flight_id FROM current_flights), flight_id, NULL) AS flight_id
    FROM (FROM event_rows WHERE complete AND dq_valid_flag {latest("event_id", "ingested_ts, ingest_seq")})
    UNION ALL
    SELECT 'fact_flight_history', history_id, {date_key("flight_date")}, flight_id
    FROM (FROM history_rows WHERE complete AND dq_valid_flag {latest("history_id")})
    LEFT JOIN sole_flights USING (carrier_code, route_id, flight_date)""")
