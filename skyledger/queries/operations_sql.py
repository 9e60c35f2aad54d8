"""DuckDB SQL for the expected results of the warehouse operations queries."""

from skyledger.queries.facts_sql import VALID_ROUTE_ID_EXPR, UTILIZATION_COLUMNS
from skyledger.queries.shared_sql import (
    FIRST_LOAD,
    SECOND_LOAD,
    date_key,
    fiscal_period_columns,
    mean,
    punctuality_aggregates,
    statement,
    text,
)

SILVER_ROW_SOURCES = {
    "slv_airline": "airline_records",
    "slv_aircraft": "aircraft_records",
    "slv_event_type": "event_type_records",
    "slv_airport": "airport_records",
    "slv_route": "route_records",
    "slv_customer": "customer_records",
    "slv_data_product": "product_records",
    "slv_flight_operations": "all_flights",
    "slv_flight_events": "event_records",
    "slv_aircraft_maintenance": "orders_with_effort",
    "slv_subscription": "subscription_records",
    "slv_flight_history": "history_records",
}
GOLD_ROW_SOURCES = {
    "dim_date": "calendar_days",
    "dim_airline": "valid_airline",
    "dim_aircraft": "aircraft_history",
    "dim_event_type": "valid_event_type",
    "dim_airport": "valid_airport",
    "dim_route": "valid_route",
    "dim_customer": "valid_customer",
    "dim_data_product": "valid_product",
    "fact_flight_operations": "loaded_flights",
    "fact_flight_events": "valid_event",
    "fact_aircraft_utilization": "aircraft_days",
    "fact_route_performance": """(
        SELECT count(*) FILTER (delay_minutes > 15) AS delay_count FROM loaded_flights
        GROUP BY route_id, flight_date)""",
    "fact_flight_history": "valid_history",
    "fact_product_subscriptions": "valid_subscription",
}
_CALENDAR_DAYS = """
    SELECT unnest(generate_series(least(min(day), DATE '1990-01-01'), greatest(max(day), DATE '2030-12-31'),
                                  INTERVAL 1 DAY)) AS day
    FROM fact_dates"""
WAREHOUSE_CTES = {
    "all_flights": """
        FROM consolidated_flights
        UNION ALL BY NAME FROM current_flights ANTI JOIN consolidated_flights USING (flight_id)""",
    "loaded_flights": "FROM all_flights WHERE dq_valid_flag",
    "aircraft_days": """
        SELECT tail_number, day, try_cast(coalesce(sum(total_labor_hours), 0) AS DECIMAL(10, 2)) AS total_labor_hours,
               try_cast(coalesce(sum(downtime_hours), 0) AS DECIMAL(10, 2)) AS maintenance_hours
        FROM (SELECT tail_number, flight_date AS day FROM loaded_flights
              UNION ALL BY NAME SELECT *, opened::DATE AS day FROM orders_with_effort WHERE dq_valid_flag)
        WHERE tail_number IS NOT NULL AND day IS NOT NULL GROUP BY tail_number, day""",
    "fact_dates": """
        SELECT day FROM aircraft_days UNION SELECT flight_date FROM loaded_flights
        UNION SELECT flight_date FROM valid_history UNION SELECT event_timestamp::DATE FROM valid_event""",
    "calendar_days": _CALENDAR_DAYS,
}
_RESUMED_TABLES = "dim_date dim_airline dim_airport dim_route dim_aircraft fact_flight_operations fact_route_performance"

CREATE_WAREHOUSE_LAYERS = statement(f"""
    SELECT if(table_name LIKE 'slv%', 'silver', 'gold') AS layer, table_name,
           if(table_name = 'slv_flight_operations', (SELECT count(*) FROM current_flights), 0) AS row_count
    FROM (SELECT unnest({[*SILVER_ROW_SOURCES, *GOLD_ROW_SOURCES]}) AS table_name)""")

ASSIGN_SURROGATE_KEYS = f"""
    SELECT event_id, batch, row_number() OVER (ORDER BY batch, event_id) AS event_key
    FROM (SELECT {text("message_id")} AS event_id, if(min(ingested_ts) < {FIRST_LOAD}, 1, 2) AS batch
          FROM brz_flight_events WHERE event_id IS NOT NULL GROUP BY event_id)"""

BRONZE_TO_GOLD = statement(
    " UNION ALL ".join(
        f"""SELECT '{layer}' AS layer, '{table}' AS table_name, count(*) AS row_count, {invalid_count_expr} AS invalid_count
            FROM {relation}"""
        for layer, row_sources, invalid_count_expr in (
            ("silver", SILVER_ROW_SOURCES, "count(*) FILTER (NOT dq_valid_flag)"),
            ("gold", GOLD_ROW_SOURCES, "0"),
        )
        for table, relation in row_sources.items()
    ),
    **WAREHOUSE_CTES,
)

QUERY_GOLD_BY_NAME = statement(
    f"""
    SELECT airline_code, airline_name, {fiscal_period_columns("day")}, count(flight_id) AS flight_count,
           count(*) FILTER (delay_minutes > 15) AS delay_count, coalesce(sum(events), 0)::BIGINT AS event_count,
           coalesce(sum(maintenance_hours), 0)::DECIMAL(20, 2) AS maintenance_hours,
           count(history_id) AS archive_count, {mean("load_factor", 5)} AS avg_load_factor
    FROM (SELECT carrier_code AS airline_code, flight_date AS day, flight_id, delay_minutes,
                 (SELECT sum(event_count) FROM valid_event e WHERE e.flight_id = f.flight_id) AS events
          FROM loaded_flights f WHERE carrier_code IN (SELECT airline_code FROM valid_airline)
          UNION ALL BY NAME
          SELECT flight_date AS day, flight_id, delay_minutes,
                 (SELECT sum(event_count) FROM valid_event e WHERE e.flight_id = f.flight_id) AS events
          FROM loaded_flights f WHERE carrier_code NOT IN (SELECT airline_code FROM valid_airline)
          UNION ALL BY NAME
          SELECT operator_airline_code AS airline_code, day, maintenance_hours
          FROM aircraft_days d ASOF LEFT JOIN registry_states s ON s.tail_number = d.tail_number AND day >= since
          UNION ALL BY NAME
          SELECT carrier_code AS airline_code, flight_date AS day, history_id, load_factor FROM valid_history)
    LEFT JOIN valid_airline USING (airline_code)
    GROUP BY airline_code, airline_name, fiscal_year, fiscal_quarter""",
    **WAREHOUSE_CTES,
)

RESUME_WAREHOUSE_LOAD = statement(
    " UNION ALL ".join(f"""SELECT '{table}' AS table_name, count(*) AS row_count,
                   {int(table == "fact_flight_operations")} AS failed_loads, 1 AS successful_loads
            FROM {GOLD_ROW_SOURCES[table]}""" for table in _RESUMED_TABLES.split()),
    loaded_flights="FROM current_flights",
    fact_dates="SELECT flight_date AS day FROM loaded_flights",
    calendar_days=_CALENDAR_DAYS,
)

AUDITED_DIMENSION_LOADS = statement(
    " UNION ALL ".join(
        f"""SELECT 'gold.dim_{name}' AS target_table, 'SUCCESS' AS status,
                   count(*) FILTER (dq_valid_flag) AS rows_inserted,
                   count(*) FILTER (NOT dq_valid_flag) AS rows_left_out
            FROM {SILVER_ROW_SOURCES[f"slv_{name}"]}
            UNION ALL SELECT 'gold.dim_{name}', 'RUNNING', NULL, NULL"""
        for name in (
            "airline",
            "airport",
            "route",
            "event_type",
            "customer",
            "data_product",
        )
    )
)

# Maps each feed to its CTE name prefix and the columns that must be non-null for a row to be complete.
_REQUIRED_COLUMNS = {
    "brz_reference.airline": ("airline", "airline_code airline_name"),
    "brz_reference.airport": ("airport", "airport_code"),
    "brz_reference.route": ("route", "origin_airport_code destination_airport_code"),
    "brz_reference.event_type": ("event_type", "event_type_code event_type_name"),
    "brz_reference.data_product": ("product", "product_code product_name"),
    "brz_customer": ("customer", "customer_id customer_name"),
    "brz_aircraft_registry": ("aircraft", "tail_number"),
    "brz_flight_events": ("event", "event_id event_timestamp"),
    "brz_subscription": ("subscription", "subscription_id customer_id product_code"),
    "brz_flight_history_archive": ("history", "history_id flight_date"),
    "brz_flight_schedule": (
        "unvalidated_schedule",
        "carrier_code origin_airport_code destination_airport_code scheduled_departure_ts",
    ),
    "brz_oooi_feed": (
        "movement",
        "carrier_code flight_number flight_date message_type message_ts",
    ),
    "brz_flight_tracking": ("report", "provider flight_date"),
    "brz_mro_work_order": ("order", "maintenance_id tail_number"),
    "brz_mro_detail": ("line", "maintenance_id line_type"),
}
# Complete rows rejected as unmatched or conflicting, as (feed, reject reason, FROM clause).
_UNMATCHED_REJECTS = [
    (
        "brz_flight_schedule",
        "displaced by another route",
        "schedule_rows r SEMI JOIN schedule_records k ON k.flight_id = r.flight_id AND k.route_id <> r.route_id",
    ),
    (
        "brz_oooi_feed",
        "no scheduled leg",
        "movement_rows ANTI JOIN schedule_records USING (flight_id)",
    ),
    (
        "brz_flight_tracking",
        "no scheduled leg",
        "report_rows ANTI JOIN (FROM track_names SEMI JOIN schedule_records USING (flight_id)) USING (ingest_seq)",
    ),
    (
        "brz_mro_detail",
        "no work order",
        "line_rows ANTI JOIN order_records USING (maintenance_id)",
    ),
]
QUARANTINE_REASONS = statement(
    " UNION ALL ".join(
        f"""SELECT '{feed}' AS feed,
                   concat_ws('; ', {", ".join(f"if({column} IS NULL, 'missing {column}', NULL)" for column in required_cols.split())},
                             dq_reject_reason) AS reason,
                   count(DISTINCT ingest_seq) AS row_count
            FROM {cte_prefix}_rows WHERE NOT complete GROUP BY reason"""
        for feed, (cte_prefix, required_cols) in _REQUIRED_COLUMNS.items()
    )
    + "".join(
        f" UNION ALL SELECT '{feed}', '{reason}', count(DISTINCT ingest_seq) FROM {relation} WHERE complete GROUP BY 1"
        for feed, reason, relation in _UNMATCHED_REJECTS
    ),
    # Only consolidated legs are validated against master data, so rejected schedule rows have no "unlisted" reasons.
    unvalidated_schedule_rows=r"""
        SELECT * REPLACE (nullif(regexp_replace(dq_reject_reason, '(^|; )unlisted .*', ''), '') AS dq_reject_reason)
        FROM schedule_rows""",
)


def revised_dates(since: str) -> str:
    return f"""
        SELECT DISTINCT flight_date, true AS touched FROM valid_revisions
        QUALIFY max(updated_ts) OVER (PARTITION BY flight_id) >= {since}"""


_REVISED_DATES = revised_dates("'2024-04-08'")

RERUN_AIRCRAFT_DAYS = statement(
    f"""
    SELECT {UTILIZATION_COLUMNS}, if(touched, {SECOND_LOAD}, TIMESTAMP '2024-04-08') AS dw_updated_ts
    FROM tail_days d LEFT JOIN revised_dates ON flight_date = day
    ASOF LEFT JOIN registry_states s ON s.tail_number = d.tail_number AND day >= since""",
    revised_dates=_REVISED_DATES,
)

RERUN_CHANGED_DATES = statement(
    f"""
    SELECT coalesce(first_key, (SELECT count(*) FROM first_run) + row_number() OVER (
               PARTITION BY first_key IS NULL ORDER BY d.flight_date, d.route_id NULLS FIRST)) AS route_perf_key,
           d.route_id, {date_key("d.flight_date")} AS date_key, d.* EXCLUDE (route_id, flight_date),
           if(touched, {SECOND_LOAD}, TIMESTAMP '2024-04-08') AS dw_created_ts, dw_created_ts AS dw_updated_ts
    FROM (SELECT route_id, flight_date, {punctuality_aggregates()} FROM current_flights GROUP BY route_id, flight_date) d
    LEFT JOIN first_run r ON r.route_id IS NOT DISTINCT FROM d.route_id AND r.flight_date = d.flight_date
    LEFT JOIN revised_dates t ON t.flight_date = d.flight_date""",
    first_run="""
        SELECT *, row_number() OVER (ORDER BY flight_date, route_id NULLS FIRST) AS first_key
        FROM (SELECT DISTINCT route_id, flight_date FROM valid_revisions WHERE updated_ts < '2024-04-08'
              QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY updated_ts DESC, ingest_seq DESC) = 1)""",
    revised_dates=_REVISED_DATES,
)

RELINK_LATE_EVENTS = statement(
    f"""
    SELECT event_id, flight_id, event_timestamp,
           coalesce(link_state, if(flight_id IS NULL, 'NO_FLIGHT', 'UNLINKED')) AS link_state, flight_key,
           {FIRST_LOAD} AS dw_updated_ts
    FROM early_event LEFT JOIN flight_keys USING (flight_id)""",
    flight_keys="""
        SELECT flight_id, link_state, row_number() OVER (ORDER BY link_state, flight_date, flight_id) AS flight_key
        FROM (SELECT flight_id, flight_date, 'ON_LOAD' AS link_state FROM early_flights
              UNION ALL
              SELECT flight_id, flight_date, 'RELINKED'
              FROM current_flights ANTI JOIN early_flights USING (flight_id))""",
)

PURGE_AGED_FLIGHTS = statement(
    f"""
    SELECT history_id, if(flight_date < '2024-03-01', NULL, f.flight_id) AS flight_id,
           f.flight_id IS NOT NULL AND flight_date < '2024-03-01' AS link_purged, carrier_code AS airline_code,
           {VALID_ROUTE_ID_EXPR}, {date_key("flight_date")} AS date_key, delay_minutes, load_factor
    FROM valid_history LEFT JOIN sole_flights f USING (carrier_code, route_id, flight_date)"""
)
