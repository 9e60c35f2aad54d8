"""DuckDB SQL for the expected table state after each warehouse maintenance query, recomputed from scratch."""

from skyledger.queries.facts_sql import (
    EVENT_COLUMNS,
    FLIGHT_COLUMNS,
    VALID_ROUTE_ID_EXPR,
    UTILIZATION_COLUMNS,
)
from skyledger.queries.operations_sql import (
    GOLD_ROW_SOURCES,
    SILVER_ROW_SOURCES,
    WAREHOUSE_CTES,
    revised_dates,
)
from skyledger.queries.shared_sql import (
    FIRST_LOAD,
    LATEST_REVISION_FIRST,
    SECOND_LOAD,
    date_key,
    fiscal_period_columns,
    latest,
    statement,
    text,
)

_CUTOFF_TS = "TIMESTAMP '2024-04-22'"
_FEEDS = """
    reference aircraft_registry flight_schedule oooi_feed flight_tracking flight_events mro_work_order mro_detail
    customer subscription flight_history_archive"""


def _build_as_of_subquery(cutoff_ts: str, query: str, **ctes: str) -> str:
    """Build a subquery that runs the query against only the input rows that arrived before the cutoff."""
    ts_column_by_table = {f"brz_{feed}": "ingested_ts" for feed in _FEEDS.split()} | {
        "slv_flight_operations": "updated_ts"
    }
    input_ctes = ", ".join(
        f"{table} AS (FROM {table} WHERE {ts_column} < {cutoff_ts})"
        for table, ts_column in ts_column_by_table.items()
    )
    return f"(WITH {input_ctes} FROM ({statement(query, **ctes)}))"


_MEASURE_BY_TABLE = {
    **dict.fromkeys(
        ["slv_flight_operations", "fact_flight_operations"], "delay_minutes"
    ),
    **dict.fromkeys(["slv_flight_history", "fact_flight_history"], "delay_minutes"),
    **dict.fromkeys(["slv_flight_events", "fact_flight_events"], "message_size_bytes"),
    **dict.fromkeys(
        ["slv_aircraft_maintenance", "fact_aircraft_utilization"], "total_labor_hours"
    ),
    "fact_route_performance": "delay_count",
}
# Merge keys of the Gold tables whose loads never delete rows.
_MERGE_KEY_BY_TABLE = {
    "dim_airline": "airline_code",
    "dim_event_type": "event_type_code",
    "dim_airport": "airport_code",
    "dim_route": "route_id",
    "dim_customer": "customer_id",
    "dim_data_product": "product_code",
    "fact_flight_operations": "flight_id",
    "fact_flight_events": "event_id",
    "fact_flight_history": "history_id",
    "fact_product_subscriptions": "subscription_id",
    "dim_date": "day",
}


def _merge_both_runs(table: str, relation: str) -> str:
    if table not in _MERGE_KEY_BY_TABLE:
        return relation
    first_run = _build_as_of_subquery(_CUTOFF_TS, f"FROM {relation}", **WAREHOUSE_CTES)
    dedup_order = "run" if table == "fact_flight_events" else "run DESC"
    both_runs = f"SELECT *, 1 AS run FROM {first_run} UNION ALL BY NAME SELECT *, 2 AS run FROM {relation}"
    return f"(FROM ({both_runs}) {latest(_MERGE_KEY_BY_TABLE[table], dedup_order)})"


_LINKED_ROW_COUNT = (
    "count(*) FILTER (flight_id IN (SELECT flight_id FROM stored_flights))"
)
INCREMENTAL_WAREHOUSE_LOAD = statement(
    " UNION ALL ".join(
        f"""SELECT '{layer}' AS layer, '{table}' AS table_name, *
            FROM {_build_as_of_subquery(_CUTOFF_TS, f"SELECT count(*) AS first_row_count FROM {relation}", **WAREHOUSE_CTES)},
                 (SELECT count(*) AS row_count, {invalid_count_expr}::BIGINT AS invalid_count,
                         sum({_MEASURE_BY_TABLE.get(table, "NULL")})::DECIMAL(28, 2) AS measure_total,
                         {_LINKED_ROW_COUNT if table == "fact_flight_events" else "NULL"} AS linked_count
                  FROM {_merge_both_runs(table, relation)})"""
        for layer, tables, invalid_count_expr in (
            ("silver", SILVER_ROW_SOURCES, "count(*) FILTER (NOT dq_valid_flag)"),
            ("gold", GOLD_ROW_SOURCES, "0"),
        )
        for table, relation in tables.items()
    ),
    **WAREHOUSE_CTES,
    stored_flights=f"FROM {_merge_both_runs('fact_flight_operations', 'loaded_flights')}",
)

RERUN_CHANGED_AIRCRAFT_DAYS = statement(
    f"""
    SELECT coalesce(first_key, (SELECT count(*) FROM first_run) + row_number() OVER (
               PARTITION BY first_key IS NULL ORDER BY day, d.tail_number)) AS utilization_key,
           {UTILIZATION_COLUMNS},
           if(flight_date IS NULL, {_CUTOFF_TS}, {SECOND_LOAD}) AS dw_created_ts, dw_created_ts AS dw_updated_ts
    FROM tail_days d LEFT JOIN first_run USING (tail_number, day) LEFT JOIN touched_dates ON flight_date = day
    ASOF LEFT JOIN registry_states s ON s.tail_number = d.tail_number AND day >= since""",
    first_run=f"""
        SELECT tail_number, day, row_number() OVER (ORDER BY day, tail_number) AS first_key
        FROM {_build_as_of_subquery(_CUTOFF_TS, "FROM tail_days")}""",
    resent_orders=f"""
        FROM (FROM valid_order UNION ALL FROM {_build_as_of_subquery(_CUTOFF_TS, "FROM valid_order")})
        WHERE maintenance_id IN (
            SELECT maintenance_id FROM order_rows WHERE complete AND ingested_ts >= {_CUTOFF_TS}
            UNION SELECT {text("work_order_id")} FROM brz_mro_detail WHERE ingested_ts >= {_CUTOFF_TS})""",
    flying_days="""
        SELECT tail_number, flight_date, min(actual_departure_ts) AS begins, max(actual_arrival_ts) AS ends
        FROM current_flights WHERE NOT cancelled_flag AND actual_arrival_ts >= actual_departure_ts GROUP BY ALL""",
    touched_dates=f"""
        SELECT flight_date FROM ({revised_dates(_CUTOFF_TS)})
        UNION SELECT opened::DATE FROM resent_orders WHERE opened IS NOT NULL
        UNION SELECT flight_date FROM flying_days JOIN resent_orders USING (tail_number)
              WHERE opened < closed AND greatest(opened, begins) < least(closed, ends)""",
)


def _build_dimension_lookup(column: str, dimension: str, key: str) -> tuple[str, str]:
    """Return SQL for a flight's dimension code (null if unmatched) and a 0/1 flag for a late-arriving match."""
    in_first_load = f"coalesce({column} IN {_build_as_of_subquery(FIRST_LOAD, f'SELECT {key} FROM {dimension}')}, false)"
    in_final_load = f"coalesce({column} IN (SELECT {key} FROM {dimension}), false)"
    return (
        f"if({in_first_load} OR {in_final_load}, {column}, NULL)",
        f"({in_final_load} AND NOT {in_first_load})::INTEGER",
    )


_DIMENSION_LOOKUPS = {
    "airline_code": _build_dimension_lookup(
        "carrier_code", "valid_airline", "airline_code"
    ),
    "route_id": _build_dimension_lookup("f.route_id", "valid_route", "route_id"),
    "origin_airport_code": _build_dimension_lookup(
        "f.origin_airport_code", "valid_airport", "airport_code"
    ),
    "destination_airport_code": _build_dimension_lookup(
        "f.destination_airport_code", "valid_airport", "airport_code"
    ),
}
REKEY_LATE_DIMENSIONS = statement(
    f"""
    SELECT *, if(changed_keys > 0, {SECOND_LOAD}, TIMESTAMP '2024-05-31') AS dw_updated_ts FROM (
        SELECT flight_id, {", ".join(f"{code_expr} AS {name}" for name, (code_expr, _) in _DIMENSION_LOOKUPS.items())},
               v.tail_number, v.effective_start_date, v.operator_airline_code,
               {" + ".join(backfilled_flag for _, backfilled_flag in _DIMENSION_LOOKUPS.values())} + (v.since IS DISTINCT FROM e.since)::INTEGER
                   AS changed_keys
        FROM current_flights f
        ASOF LEFT JOIN aircraft_history v ON v.tail_number = f.tail_number AND flight_date >= v.since
        ASOF LEFT JOIN early_versions e ON e.tail_number = f.tail_number AND flight_date >= e.since)""",
    early_versions=f"FROM {_build_as_of_subquery(FIRST_LOAD, 'FROM aircraft_history')}",
)

EXTEND_CALENDAR = statement(
    f"""
    SELECT *, fact_date NOT BETWEEN '2000-01-01' AND '2024-03-31' AS was_missing, {date_key("fact_date")} AS date_key,
           {fiscal_period_columns("fact_date")},
           isodow(fact_date) < 6 AND fact_date NOT IN (FROM holidays) AS business_day_flag,
           greatest(max(fact_date) OVER (), DATE '2024-03-31') - least(min(fact_date) OVER (), DATE '2000-01-01') + 1
               AS calendar_days
    FROM (SELECT source_table, fact_date, count(*) AS row_count FROM waiting GROUP BY ALL)""",
    waiting="""
        SELECT 'slv_flight_operations' AS source_table, flight_date AS fact_date FROM current_flights
        UNION ALL SELECT 'slv_flight_history', flight_date FROM valid_history
        UNION ALL SELECT 'slv_flight_events', event_timestamp::DATE FROM valid_event
        UNION ALL SELECT 'slv_aircraft_maintenance', opened::DATE FROM valid_order WHERE opened IS NOT NULL""",
)


def _build_mismatch_query(
    table: str,
    key: str,
    select_list: str,
    compare_columns: str,
    actual: str,
    expected: str,
) -> str:
    diff_exprs = ", ".join(
        f"if(s.{name} IS DISTINCT FROM d.{name}, '{name}', NULL)"
        for name in sorted(compare_columns.split())
    )
    return f"""
        FROM (SELECT '{table}' AS table_name, coalesce(s.id, d.id) AS record_id,
                     CASE WHEN s.id IS NULL THEN 'NOT_LOADED' WHEN d.id IS NULL THEN 'NO_LONGER_VALID'
                          ELSE 'DIFFERS' END AS finding,
                     if(finding = 'DIFFERS', concat_ws(',', {diff_exprs}), NULL) AS differing_columns
              FROM (SELECT {key} AS id, {select_list} FROM {actual}) s
              FULL JOIN (SELECT {key} AS id, {select_list} FROM {expected}) d ON s.id = d.id)
        WHERE differing_columns IS DISTINCT FROM ''"""


_SUBSCRIPTION_COLUMNS = "customer_id, product_code, start_date, end_date, subscription_tier, subscription_status, source_system"
_EVENT_COLUMN_NAMES = """
    flight_id event_type_code date_key event_timestamp producer_system consumer_system message_size_bytes event_count
    source_system"""
_HISTORY_COLUMNS = "delay_minutes, cancelled_flag, load_factor, data_source"
RECONCILE_SILVER_GOLD = statement(
    " UNION ALL ".join(
        [
            _build_mismatch_query(
                "fact_flight_operations",
                "flight_id",
                FLIGHT_COLUMNS,
                FLIGHT_COLUMNS.replace(",", " "),
                f"coded_revisions WHERE updated_ts < {FIRST_LOAD} {latest('flight_id', LATEST_REVISION_FIRST)}",
                "coded_flights",
            ),
            _build_mismatch_query(
                "fact_flight_events",
                "event_id",
                f"flight_id, {EVENT_COLUMNS}",
                _EVENT_COLUMN_NAMES,
                "early_event",
                "valid_event",
            ),
            _build_mismatch_query(
                "fact_flight_history",
                "history_id",
                f"carrier_code AS airline_code, {VALID_ROUTE_ID_EXPR}, flight_date AS date_key, {_HISTORY_COLUMNS}",
                f"airline_code route_id date_key {_HISTORY_COLUMNS.replace(',', ' ')}",
                "early_history",
                "valid_history",
            ),
            _build_mismatch_query(
                "fact_product_subscriptions",
                "subscription_id",
                _SUBSCRIPTION_COLUMNS,
                _SUBSCRIPTION_COLUMNS.replace(",", " "),
                "early_subscription",
                "valid_subscription",
            ),
        ]
    )
)
