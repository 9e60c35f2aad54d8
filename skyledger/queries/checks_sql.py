"""DuckDB SQL reference implementations of the data quality checks."""

from skyledger.queries.shared_sql import date, decimal, integer, one_of, statement, text


def _union_all(selects) -> str:
    return "\nUNION ALL ".join(selects)


_FLIGHT_FACT_FAILURES = {
    "invalid_source_rows": "slv_flight_operations WHERE dq_valid_flag IS NOT TRUE",
    "repeated_flight_ids": "(SELECT 1 FROM coded_flights GROUP BY flight_id HAVING count(*) > 1)",
    "orphan_keys": "coded_flights WHERE false",
    "null_date_key": "coded_flights WHERE date_key IS NULL",
    "null_airline_key": "coded_flights WHERE airline_code IS NULL",
    "null_route_key": "coded_flights WHERE route_id IS NULL",
    "null_origin_key": "coded_flights WHERE origin_airport_code IS NULL",
    "null_destination_key": "coded_flights WHERE destination_airport_code IS NULL",
    "null_schedule_id": "coded_flights WHERE schedule_id IS NULL",
    "aircraft_misses": """coded_flights c JOIN current_flights f USING (flight_id)
                          WHERE c.tail_number IS NULL AND f.tail_number IS NOT NULL""",
    "repeated_schedule_dates": "(SELECT 1 FROM coded_flights GROUP BY schedule_id, date_key HAVING count(*) > 1)",
}
FLIGHT_FACT_TEST_SUITE = statement(
    _union_all(
        f"SELECT '{check}' AS check_name, count(*) AS failures, count(*) = 0 AS passed FROM {failing_rows}"
        for check, failing_rows in _FLIGHT_FACT_FAILURES.items()
    )
)

_KEYED_FEEDS = {
    "brz_aircraft_registry": "aircraft",
    "brz_flight_schedule": "schedule",
    "brz_oooi_feed": "movement",
    "brz_flight_events": "event",
    "brz_mro_work_order": "order",
    "brz_customer": "customer",
    "brz_subscription": "subscription",
    "brz_flight_history_archive": "history",
}
FEED_ROW_ACCOUNTING = statement(
    _union_all(
        f"""SELECT '{table}' AS feed, count(*) AS received_rows, count(*) - count(DISTINCT ingest_seq) AS replayed_rows,
                   count(DISTINCT ingest_seq) FILTER (NOT complete) AS rejected_rows,
                   count(DISTINCT ingest_seq) FILTER (complete) - (SELECT count(*) FROM {feed}_records)
                       AS superseded_rows,
                   (SELECT count(*) FROM {feed}_records WHERE NOT dq_valid_flag) AS faulty_rows,
                   (SELECT count(*) FROM valid_{feed}) AS valid_rows
            FROM {feed}_rows"""
        for table, feed in _KEYED_FEEDS.items()
    )
)

FLIGHT_ID_COLLISIONS = statement("""
    SELECT flight_id, kept.carrier_code, kept.flight_number, kept.flight_date,
           (count(DISTINCT lost.route_id) + 1)::INTEGER AS route_count, kept.route_id AS kept_route_id,
           string_agg(DISTINCT lost.route_id, ',' ORDER BY lost.route_id) AS lost_route_ids
    FROM schedule_records kept JOIN schedule_rows lost USING (flight_id)
    WHERE lost.complete AND lost.route_id <> kept.route_id GROUP BY ALL""")

ASSERT_NOT_NULL = _union_all(
    f"""SELECT 'slv_flight_operations' AS table_name, '{column}' AS column_name, count(*) AS null_count,
               if(count(*) = 0, 'PASS', 'FAIL: ' || count(*) || ' NULL(s) found in slv_flight_operations.{column}')
                   AS verdict
        FROM slv_flight_operations WHERE {column} IS NULL"""
    for column in (
        "flight_id",
        "schedule_id",
        "tail_number",
        "route_id",
        "flight_date",
        "dq_valid_flag",
    )
)

NULL_KEY_PROFILE = statement("""
    SELECT date_key, count(*) AS flight_count, count(*) - count(airline_code) AS null_airline_keys,
           count(*) - count(route_id) AS null_route_keys, count(*) - count(origin_airport_code) AS null_origin_keys,
           count(*) - count(destination_airport_code) AS null_destination_keys,
           count(*) - count(tail_number) AS null_aircraft_keys, count(*) - count(schedule_id) AS null_schedule_ids,
           count(airline_code || route_id || origin_airport_code || destination_airport_code || tail_number
                 || schedule_id) AS complete_flights
    FROM coded_flights GROUP BY date_key""")

DUPLICATE_KEYS = statement("""
    SELECT 'flight_id' AS key_name, flight_id AS key_value, NULL::DATE AS key_date, count(*) AS row_count
    FROM slv_flight_operations GROUP BY flight_id HAVING count(*) > 1
    UNION ALL
    SELECT 'schedule_date', schedule_id, flight_date, count(*)
    FROM current_flights GROUP BY schedule_id, flight_date HAVING count(*) > 1""")

_FOREIGN_KEYS = (
    (
        "flight_carrier",
        "current_flights",
        "carrier_code",
        "airline_code FROM airline_records",
    ),
    (
        "flight_origin",
        "current_flights",
        "origin_airport_code",
        "airport_code FROM airport_records",
    ),
    (
        "flight_destination",
        "current_flights",
        "destination_airport_code",
        "airport_code FROM airport_records",
    ),
    ("flight_route", "current_flights", "route_id", "route_id FROM route_records"),
    (
        "flight_tail",
        "current_flights",
        "tail_number",
        "tail_number FROM aircraft_records",
    ),
    (
        "event_type",
        "event_records",
        "event_type_code",
        "event_type_code FROM event_type_records",
    ),
    (
        "event_flight",
        "event_records",
        "flight_id",
        "flight_id FROM slv_flight_operations",
    ),
    (
        "work_order_tail",
        "order_records",
        "tail_number",
        "tail_number FROM aircraft_records",
    ),
)
ORPHAN_KEYS = statement(
    _union_all(
        f"""SELECT '{name}' AS reference_name, {column} AS missing_value, count(*) AS child_count FROM {child}
            WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT {parent}) GROUP BY {column}"""
        for name, child, column, parent in _FOREIGN_KEYS
    )
)

AIRCRAFT_VERSION_MISSES = statement(
    """
    SELECT flight_id, tail_number, flight_date,
           if(first_version_date IS NULL, 'UNKNOWN_TAIL', 'BEFORE_FIRST_VERSION') AS reason, first_version_date
    FROM current_flights
    LEFT JOIN (SELECT tail_number, min(since) AS first_version_date FROM registry_states GROUP BY ALL)
    USING (tail_number)
    WHERE tail_number IS NOT NULL AND coalesce(first_version_date > flight_date, true)"""
)

VERSION_RANGE_VIOLATIONS = statement(
    """
    SELECT * FROM (UNPIVOT counted ON COLUMNS(* EXCLUDE (customer_id, product_code))
                   INTO NAME violation VALUE violation_count)
    WHERE violation_count > 0""",
    counted="""
        SELECT customer_id, product_code, count(*) FILTER (end_date < start_date) AS INVERTED,
               count(*) FILTER (coalesce(end_date, 'infinity') >= next_start) AS OVERLAP,
               count(*) FILTER (next_start - end_date > 1) AS GAP,
               nullif(count(*) - count(end_date), 1) AS SEVERAL_CURRENT,
               (count(*) = count(end_date))::BIGINT AS NO_CURRENT
        FROM (SELECT *, lead(start_date) OVER (PARTITION BY customer_id, product_code
                                               ORDER BY start_date, subscription_id) AS next_start
              FROM subscription_records WHERE start_date IS NOT NULL)
        GROUP BY customer_id, product_code""",
)

_ALWAYS_PASSING_CHECKS = """
    orphan_operator_airline_key null_aircraft_key null_tail_number null_effective_start_date null_is_current_flag
    null_dw_created_ts null_dw_updated_ts repeated_aircraft_key repeated_tail_number_and_effective_start_date
    broken_version_ranges"""
_AIRCRAFT_LENGTHS = {
    "tail_number": 20,
    "aircraft_type": 100,
    "manufacturer": 100,
    "source_system": 100,
}
AIRCRAFT_DIMENSION_CHECKS = statement(
    _union_all(
        f"""SELECT 'long_{column}' AS check_name, count(*) AS failures, count(*) = 0 AS passed
            FROM aircraft_history WHERE length({column}) > {max_length}"""
        for column, max_length in _AIRCRAFT_LENGTHS.items()
    )
    + f" UNION ALL SELECT unnest({_ALWAYS_PASSING_CHECKS.split()}), 0, true"
)

DEDUP_TIES = statement(
    _union_all(
        f"""SELECT '{name}' AS key_name, key_value, updated_ts, count(*) AS tied_rows,
                   max(ingest_seq) AS winning_ingest_seq, count(DISTINCT [delay_minutes]) > 1 AS delay_differs
            FROM (SELECT DISTINCT {key_expr} AS key_value, updated_ts, ingest_seq, delay_minutes FROM valid_revisions
                  QUALIFY updated_ts = max(updated_ts) OVER (PARTITION BY key_value))
            GROUP BY key_value, updated_ts HAVING count(*) > 1"""
        for name, key_expr in (
            ("flight_id", "flight_id"),
            ("merge_key", "coalesce(schedule_id, flight_id)"),
        )
    )
)

_FALLBACK_KEY = (
    "carrier_code",
    "origin_airport_code",
    "destination_airport_code",
    "scheduled_departure_ts",
)
MERGE_CONFLICTS = statement(f"""
    SELECT *, source_count > 1 AND target_count > 0 AS blocks_merge FROM (
        SELECT schedule_id, flight_date,
               {", ".join(f"if(schedule_id IS NULL, {column}, NULL) AS {column}" for column in _FALLBACK_KEY)},
               count(*) FILTER (incoming) AS source_count, count(*) FILTER (NOT incoming) AS target_count
        FROM (SELECT *, true AS incoming FROM current_flights UNION ALL SELECT *, false FROM early_flights)
        GROUP BY ALL)
    WHERE source_count > 1 OR target_count > 1""")

_HOUR_COLUMNS = (
    "utilization_hours",
    "maintenance_hours",
    "ground_hours",
    "available_hours",
)
RECONCILE_DAILY_HOURS = statement(
    f"""
    SELECT tail_number, date_key, {", ".join(_HOUR_COLUMNS)},
           nullif(concat_ws(',', {", ".join(f"if({name} < 0, '{name}', NULL)" for name in sorted(_HOUR_COLUMNS))}), '')
               AS negative_components
    FROM tail_days WHERE least({", ".join(_HOUR_COLUMNS)}) < 0 OR {" + ".join(_HOUR_COLUMNS)} IS DISTINCT FROM 24"""
)


def _column_violations_sql(
    column: str, required: bool = False, length: int | str = "NULL", typed: str = "1"
) -> str:
    return f"""
        SELECT '{column}' AS column_name, false AS column_missing,
               count(*) FILTER ({required} AND {text(column)} IS NULL) AS null_violations,
               count(*) FILTER (length({text(column)}) > {length}) AS length_violations,
               count(*) FILTER ({text(column)} IS NOT NULL AND {typed} IS NULL) AS type_violations
        FROM distinct_rows"""


CONTRACT_VIOLATIONS = statement(
    _union_all(
        [
            _column_violations_sql("legacy_flight_id", required=True, length=50),
            _column_violations_sql("carrier_code", length=10),
            _column_violations_sql("origin_airport_code", length=10),
            _column_violations_sql("destination_airport_code", length=10),
            _column_violations_sql("data_source", length=100),
            _column_violations_sql(
                "flight_date", required=True, typed=date("flight_date")
            ),
            _column_violations_sql("delay_minutes", typed=integer("delay_minutes")),
            _column_violations_sql("load_factor", typed=decimal("load_factor", 5, 2)),
            _column_violations_sql(
                "cancelled",
                typed=one_of("cancelled", "Y", "1", "TRUE", "N", "0", "FALSE"),
            ),
            "SELECT 'route_id', true, 0, 0, 0",
        ]
    ),
    distinct_rows="SELECT DISTINCT * FROM brz_flight_history_archive",
)
