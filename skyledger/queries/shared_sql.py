"""Shared DuckDB SQL for the reference queries: expression builders and CTEs that parse and validate each feed.

The SQL exists to test the Spark jobs, so it favours simplicity over scalability and imports none of their
code. It expects every input table to be registered as a view with the same name.
"""

from __future__ import annotations

import re

FIRST_LOAD = "TIMESTAMP '2024-03-15'"
SECOND_LOAD = "TIMESTAMP '2024-06-01'"
LATEST_INGESTED_FIRST = "ingested_ts DESC, ingest_seq DESC"
LATEST_REVISION_FIRST = "updated_ts DESC, ingest_seq DESC"
MICROSECONDS_PER_HOUR = 3_600_000_000

_HOUR_MINUTE_PATTERN = "([01][0-9]|2[0-3]):[0-5][0-9]"
_DATE_FORMATS = {
    r"\d{4}-\d\d-\d\d": "%Y-%m-%d",
    r"\d{8}": "%Y%m%d",
    r"\d\d/\d\d/\d{4}": "%m/%d/%Y",
}
_TIMESTAMP_FORMATS = {
    rf"\d{{4}}-\d\d-\d\d {_HOUR_MINUTE_PATTERN}:[0-5]\d": "%Y-%m-%d %H:%M:%S",
    rf"\d{{4}}-\d\d-\d\dT{_HOUR_MINUTE_PATTERN}:[0-5]\dZ": "%Y-%m-%dT%H:%M:%SZ",
    rf"\d\d/\d\d/\d{{4}} {_HOUR_MINUTE_PATTERN}": "%m/%d/%Y %H:%M",
}


def text(raw: str) -> str:
    return f"nullif(trim({raw}, ' '), '')"


def code(raw: str) -> str:
    return f"upper({text(raw)})"


def tail(raw: str) -> str:
    return code(f"replace({raw}, '-', '')")


def one_of(raw: str, *allowed: str, **translated: str) -> str:
    cases = {value: f"'{value}'" for value in allowed} | translated
    return (
        f"CASE {code(raw)} "
        + " ".join(
            f"WHEN '{source_value}' THEN {value}"
            for source_value, value in cases.items()
        )
        + " END"
    )


def _parse_temporal(raw: str, formats: dict[str, str], sql_type: str) -> str:
    cases = [
        f"WHEN regexp_full_match({text(raw)}, '{pattern}') THEN try_strptime({text(raw)}, '{fmt}')"
        for pattern, fmt in formats.items()
    ]
    return f"(CASE WHEN regexp_matches({text(raw)}, '(^|/)0000') THEN NULL {' '.join(cases)} END)::{sql_type}"


def date(raw: str) -> str:
    return _parse_temporal(raw, _DATE_FORMATS, "DATE")


def time(raw: str) -> str:
    return _parse_temporal(raw, _TIMESTAMP_FORMATS, "TIMESTAMP")


def integer(raw: str) -> str:
    return f"CASE WHEN regexp_full_match({text(raw)}, '-?[0-9]+') THEN try_cast({text(raw)} AS INTEGER) END"


def decimal(raw: str, precision: int, scale: int) -> str:
    number = f"try_cast({text(raw)} AS DECIMAL(38, {scale}))"
    is_numeric = rf"regexp_full_match({text(raw)}, '-?[0-9]+(\.[0-9]+)?')"
    return f"CASE WHEN {is_numeric} THEN try_cast({number} AS DECIMAL({precision}, {scale})) END"


def divide_half_up(numerator: str, denominator: str | int, precision: int = 10) -> str:
    """Return SQL that divides and rounds half-up to two decimal places.

    Uses integer arithmetic because DuckDB divides decimals as doubles.
    """
    scaled_numerator = f"(({numerator})::DECIMAL(30, 2) * 100)::HUGEINT"
    divisor = f"nullif({denominator}, 0)::HUGEINT"
    rounded = f"sign({scaled_numerator}) * ((2 * abs({scaled_numerator}) + {divisor}) // (2 * {divisor}))"
    return f"try_cast(({rounded})::DECIMAL(30, 0) * 0.01 AS DECIMAL({precision}, 2))"


def mean(values: str, precision: int = 10) -> str:
    return divide_half_up(f"sum({values})", f"count({values})", precision)


def microseconds_between(start: str, end: str) -> str:
    return f"(epoch_us({end}) - epoch_us({start}))"


def minutes(start: str, end: str) -> str:
    return f"({microseconds_between(start, end)} // 60000000)"


def hours(start: str, end: str, precision: int = 10) -> str:
    return divide_half_up(
        microseconds_between(start, end), MICROSECONDS_PER_HOUR, precision
    )


def date_key(date_expr: str) -> str:
    return f"strftime({date_expr}, '%Y%m%d')::INTEGER"


def fiscal_period_columns(date_expr: str) -> str:
    shifted_date = f"{date_expr} - INTERVAL 3 MONTH"
    return f"year({shifted_date})::SMALLINT AS fiscal_year, quarter({shifted_date})::SMALLINT AS fiscal_quarter"


def month(date_expr: str) -> str:
    return f"date_trunc('month', {date_expr})::DATE"


def latest(keys: str, order_by: str = LATEST_INGESTED_FIRST) -> str:
    return f"QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY {order_by}) = 1"


def punctuality_aggregates(count_type: str = "INTEGER", precision: int = 10) -> str:
    delayed_count = "count(*) FILTER (delay_minutes > 15)"
    return f"""
        count(*)::{count_type} AS flight_count, ({delayed_count})::{count_type} AS delay_count,
        (count(*) FILTER (cancelled_flag))::{count_type} AS cancel_count,
        {mean("delay_minutes", precision)} AS avg_delay_minutes,
        {divide_half_up(f"100 * (count(*) - {delayed_count})", "count(*)", 5)} AS otp_percentage"""


MERGED_SOURCES = """nullif(array_to_string(list_sort(list_distinct(list_filter(
    string_split(string_agg(source_system, ','), ','), lambda name: name <> ''))), ','), '')"""
FLIGHT_ID = "md5(carrier_code || ':' || coalesce(flight_number, '') || ':' || flight_date::VARCHAR)"
ROUTE_ID = "origin_airport_code || '-' || destination_airport_code"


def _parse_columns(how, *columns: str, table_alias: str = "raw") -> str:
    return ", ".join(
        f"{how(f'{table_alias}.{column}')} AS {column}" for column in columns
    )


def _build_foreign_key_rule(
    column: str, parent_feed: str, parent_key: str
) -> dict[str, str]:
    return {
        f"unlisted {column}": f"{column} IS NOT NULL AND {column} NOT IN (SELECT {parent_key} FROM valid_{parent_feed})"
    }


def _build_feed_ctes(
    name: str,
    source: str,
    key: str,
    required_columns: str,
    select_exprs: list[str],
    parse_rules: dict[str, tuple[str, str]] | None = None,
    derived_exprs: str = "",
    faults: dict[str, str] | None = None,
) -> dict[str, str]:
    """Build a feed's CTEs: `<name>_rows`, `<name>_records`, `valid_<name>`, and the merged state after two loads.

    `parse_rules` maps each output column to its raw column and the expression that parses it.
    """
    parse_rules = parse_rules or {}
    typed_exprs = [
        f"{expr} AS {column}, {text(f'raw.{raw}')} AS raw_{column}"
        for column, (raw, expr) in parse_rules.items()
    ]
    dq_rules = {
        f"unreadable {raw}": f"raw_{column} IS NOT NULL AND {column} IS NULL"
        for column, (raw, _) in parse_rules.items()
    }
    reject_reasons = ", ".join(
        f"CASE WHEN {condition} THEN '{reason}' END"
        for reason, condition in (dq_rules | (faults or {})).items()
    )
    is_complete = " AND ".join(
        f"{column} IS NOT NULL" for column in required_columns.split()
    )
    return {
        f"{name}_rows": f"""
            SELECT *, dq_reject_reason IS NULL AS dq_valid_flag, {is_complete} AS complete
            FROM (SELECT *, {derived_exprs} nullif(concat_ws('; ', {reject_reasons}), '') AS dq_reject_reason
                  FROM (SELECT ingest_seq, ingested_ts, {", ".join([_parse_columns(text, "source_system"), *select_exprs, *typed_exprs])}
                        FROM {source} AS raw))""",
        f"{name}_records": f"SELECT * FROM {name}_rows WHERE complete {latest(key)}",
        f"valid_{name}": f"SELECT * FROM {name}_records WHERE dq_valid_flag",
        f"early_{name}": f"""
            SELECT * FROM {name}_rows WHERE complete AND ingested_ts < {FIRST_LOAD} {latest(key)} AND dq_valid_flag""",
        f"{name}_loads": f"""
            SELECT *, {FIRST_LOAD} AS dw_updated_ts FROM early_{name}
            UNION ALL SELECT *, {SECOND_LOAD} FROM valid_{name}""",
        f"merged_{name}": f"""
            SELECT *, min(dw_updated_ts) OVER (PARTITION BY {key}) AS dw_created_ts
            FROM {name}_loads {latest(key, "dw_updated_ts DESC")}""",
    }


def _build_reference_subquery(name: str) -> str:
    return f"(SELECT ingest_seq, ingested_ts, source_system, {name}.* FROM brz_reference WHERE {name} IS NOT NULL)"


def _build_parse_rule(how, raw: str, *args, **kwargs) -> tuple[str, str]:
    return raw, how(f"raw.{raw}", *args, **kwargs)


def _build_status_parse_rule(raw: str = "status") -> dict[str, tuple[str, str]]:
    return {
        "is_active": _build_parse_rule(one_of, raw, ACTIVE="true", INACTIVE="false")
    }


_ACTIVE_FLAG_COLUMN = "coalesce(is_active, true) AS active_flag,"
_AIRPORT_COLUMNS = ("origin_airport_code", "destination_airport_code")
_AIRPORT_FK_RULES = _build_foreign_key_rule(
    _AIRPORT_COLUMNS[0], "airport", "airport_code"
) | _build_foreign_key_rule(_AIRPORT_COLUMNS[1], "airport", "airport_code")
_CARRIER_AND_AIRPORT_FK_RULES = (
    _build_foreign_key_rule("carrier_code", "airline", "airline_code")
    | _AIRPORT_FK_RULES
)
_PAYLOAD_FIELDS = (
    "event_timestamp carrier_code event_type_code flight_number producer_system consumer_system flight_date "
    "message_size_bytes event_count"
)
_CANCELLED_FLAG_MAP = {
    "Y": "true",
    "1": "true",
    "TRUE": "true",
    "N": "false",
    "0": "false",
    "FALSE": "false",
}

SHARED_CTES = {
    **_build_feed_ctes(
        "airline",
        _build_reference_subquery("airline"),
        "airline_code",
        "airline_code airline_name",
        [
            _parse_columns(code, "iata_code", "icao_code"),
            _parse_columns(text, "airline_name", "country", "alliance"),
        ],
        {
            "carrier_type": _build_parse_rule(
                one_of, "carrier_type_code", P="'PASSENGER'", C="'CARGO'", H="'CHARTER'"
            ),
            **_build_status_parse_rule("operating_status"),
        },
        f"coalesce(iata_code, icao_code) AS airline_code, {_ACTIVE_FLAG_COLUMN}",
    ),
    **_build_feed_ctes(
        "airport",
        _build_reference_subquery("airport"),
        "airport_code",
        "airport_code",
        [
            _parse_columns(code, "iata_code", "icao_code"),
            _parse_columns(
                text, "airport_name", "city", "country", "region", "timezone"
            ),
        ],
        {
            column: (
                raw,
                f"CASE WHEN abs({decimal(raw, 9, 6)}) <= {limit} THEN {decimal(raw, 9, 6)} END",
            )
            for column, raw, limit in (
                ("latitude", "lat", 90),
                ("longitude", "lon", 180),
            )
        },
        "coalesce(iata_code, icao_code) AS airport_code,",
    ),
    **_build_feed_ctes(
        "route",
        _build_reference_subquery("route"),
        "route_id",
        "route_id",
        [
            _parse_columns(code, *_AIRPORT_COLUMNS),
            _parse_columns(text, "region", "route_type"),
        ],
        {
            "route_distance_miles": _build_parse_rule(decimal, "distance_miles", 10, 2),
            "domestic_international": _build_parse_rule(
                one_of, "dom_intl_flag", D="'DOMESTIC'", I="'INTERNATIONAL'"
            ),
        },
        f"{ROUTE_ID} AS route_id,",
        _AIRPORT_FK_RULES,
    ),
    **_build_feed_ctes(
        "event_type",
        _build_reference_subquery("event_type"),
        "event_type_code",
        "event_type_code event_type_name",
        [
            _parse_columns(code, "event_type_code"),
            _parse_columns(text, "event_type_name", "event_category", "description"),
        ],
        _build_status_parse_rule(),
        _ACTIVE_FLAG_COLUMN,
    ),
    **_build_feed_ctes(
        "product",
        _build_reference_subquery("data_product"),
        "product_code",
        "product_code product_name",
        [
            _parse_columns(code, "product_code"),
            _parse_columns(
                text, "product_name", "domain", "delivery_type", "description"
            ),
        ],
        _build_status_parse_rule(),
        _ACTIVE_FLAG_COLUMN,
    ),
    **_build_feed_ctes(
        "customer",
        "brz_customer",
        "customer_id",
        "customer_id customer_name",
        [
            _parse_columns(
                text,
                "sfdc_account_id",
                "customer_name",
                "customer_type",
                "country",
                "segment",
            )
        ],
        _build_status_parse_rule(),
        f"sfdc_account_id AS customer_id, {_ACTIVE_FLAG_COLUMN}",
    ),
    "icao_owners": "SELECT icao_code, min(airline_code) AS owner FROM valid_airline GROUP BY ALL HAVING count(*) = 1",
    **_build_feed_ctes(
        "aircraft",
        "brz_aircraft_registry",
        "tail_number",
        "tail_number",
        [
            _parse_columns(tail, "tail_number"),
            _parse_columns(code, "operator_code"),
            _parse_columns(
                text,
                "aircraft_type",
                "manufacturer",
                "serial_number",
                "registry_country",
            ),
            f"""coalesce((SELECT airline_code FROM valid_airline WHERE airline_code = {code("raw.operator_code")}),
                         (SELECT owner FROM icao_owners WHERE icao_code = {code("raw.operator_code")}))
                AS operator_airline_code""",
        ],
        {
            "delivery_date": _build_parse_rule(date, "delivery_dt"),
            "retirement_date": _build_parse_rule(date, "retirement_dt"),
        },
        faults={
            "unlisted operator_code": "operator_code IS NOT NULL AND operator_airline_code IS NULL"
        },
    ),
    **_build_feed_ctes(
        "schedule",
        "brz_flight_schedule",
        "flight_id",
        "flight_id route_id",
        [
            _parse_columns(text, "schedule_id", "flight_number"),
            _parse_columns(code, "carrier_code", *_AIRPORT_COLUMNS),
            _parse_columns(tail, "tail_number"),
        ],
        {
            "scheduled_departure_ts": _build_parse_rule(time, "scheduled_departure"),
            "scheduled_arrival_ts": _build_parse_rule(time, "scheduled_arrival"),
            "flight_distance_miles": _build_parse_rule(
                decimal, "distance_miles", 10, 2
            ),
            "status": _build_parse_rule(
                one_of, "status", "SCHEDULED", "CANCELLED", "DIVERTED"
            ),
        },
        f"scheduled_departure_ts::DATE AS flight_date, {FLIGHT_ID} AS flight_id, {ROUTE_ID} AS route_id,",
        _CARRIER_AND_AIRPORT_FK_RULES,
    ),
    **_build_feed_ctes(
        "movement",
        "brz_oooi_feed",
        "carrier_code, flight_number, flight_date, message_type",
        "carrier_code flight_number flight_date message_type message_ts",
        [_parse_columns(code, "carrier_code"), _parse_columns(text, "flight_number")],
        {
            "flight_date": _build_parse_rule(date, "flight_date"),
            "message_type": _build_parse_rule(
                one_of, "message_type", "OUT", "OFF", "ON", "IN"
            ),
            "message_ts": _build_parse_rule(time, "message_ts"),
        },
        f"{FLIGHT_ID} AS flight_id,",
    ),
    "payloads": f"""
        SELECT *, {", ".join(f"(body ->> '$.{name}') AS {name}" for name in _PAYLOAD_FIELDS.split())}
        FROM (SELECT *, CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\\s*[{{]') THEN payload END AS body
              FROM brz_flight_events)""",
    **_build_feed_ctes(
        "event",
        "payloads",
        "event_id",
        "event_id event_timestamp",
        [
            _parse_columns(
                text,
                "message_id",
                "flight_number",
                "producer_system",
                "consumer_system",
            ),
            _parse_columns(code, "carrier_code", "event_type_code"),
        ],
        {
            "event_timestamp": _build_parse_rule(time, "event_timestamp"),
            "flight_date": _build_parse_rule(date, "flight_date"),
            "message_size_bytes": _build_parse_rule(integer, "message_size_bytes"),
            "stated_count": _build_parse_rule(integer, "event_count"),
        },
        f"""message_id AS event_id, coalesce(stated_count, 1) AS event_count,
            CASE WHEN flight_number IS NOT NULL THEN {FLIGHT_ID} END AS flight_id,""",
    ),
    **_build_feed_ctes(
        "order",
        "brz_mro_work_order",
        "maintenance_id",
        "maintenance_id tail_number",
        [
            _parse_columns(text, "work_order_id"),
            _parse_columns(tail, "tail_number"),
            _parse_columns(code, "wo_type_cd", "station_code"),
        ],
        {
            "opened": _build_parse_rule(time, "open_ts"),
            "closed": _build_parse_rule(time, "close_ts"),
        },
        f"""work_order_id AS maintenance_id, wo_type_cd AS maintenance_type,
            {hours("opened", "closed")} AS downtime_hours,""",
        {"closes before it opens": "closed < opened"},
    ),
    **_build_feed_ctes(
        "subscription",
        "brz_subscription",
        "subscription_id",
        "subscription_id customer_id product_code",
        [
            _parse_columns(text, "subscription_id", "customer_id"),
            _parse_columns(code, "product_code", "tier", "status"),
        ],
        {
            "start_date": _build_parse_rule(date, "start_date"),
            "end_date": _build_parse_rule(date, "end_date"),
        },
        "tier AS subscription_tier, status AS subscription_status,",
        _build_foreign_key_rule("customer_id", "customer", "customer_id")
        | _build_foreign_key_rule("product_code", "product", "product_code"),
    ),
    **_build_feed_ctes(
        "history",
        "brz_flight_history_archive",
        "history_id",
        "history_id flight_date",
        [
            _parse_columns(text, "legacy_flight_id", "data_source"),
            _parse_columns(code, "carrier_code", *_AIRPORT_COLUMNS),
        ],
        {
            "flight_date": _build_parse_rule(date, "flight_date"),
            "delay_minutes": _build_parse_rule(integer, "delay_minutes"),
            "is_cancelled": _build_parse_rule(
                one_of, "cancelled", **_CANCELLED_FLAG_MAP
            ),
            "load_factor": _build_parse_rule(decimal, "load_factor", 5, 2),
        },
        f"legacy_flight_id AS history_id, {ROUTE_ID} AS route_id, coalesce(is_cancelled, false) AS cancelled_flag,",
        _CARRIER_AND_AIRPORT_FK_RULES,
    ),
    **_build_feed_ctes(
        "line",
        "brz_mro_detail",
        "ingest_seq",
        "maintenance_id line_type",
        [f"{text('raw.work_order_id')} AS maintenance_id"],
        {
            "line_type": _build_parse_rule(
                one_of, "line_type", "LABOR", "MATERIAL", "DISCREPANCY"
            ),
            "labor_hours": _build_parse_rule(decimal, "labor_hours", 10, 2),
        },
    ),
    **_build_feed_ctes(
        "report",
        "brz_flight_tracking",
        "ingest_seq",
        "provider flight_date",
        [],
        {
            "provider": _build_parse_rule(one_of, "provider", "FLIGHTAWARE", "FR24"),
            "flight_date": _build_parse_rule(date, "flight_date"),
            **{
                name: _build_parse_rule(time, name)
                for name in ("actual_departure", "actual_arrival")
            },
            **{
                name: _build_parse_rule(integer, name)
                for name in ("taxi_out_minutes", "taxi_in_minutes")
            },
        },
    ),
    "work_lines": f"""
        SELECT DISTINCT ingest_seq, {text("work_order_id")} AS maintenance_id, {_parse_columns(code, "line_type")},
               {_parse_columns(text, "technician_id")}, {decimal("raw.labor_hours", 10, 2)} AS labor_hours
        FROM brz_mro_detail AS raw""",
    "technician_hours": """
        SELECT maintenance_id, technician_id, sum(labor_hours) AS hours_worked,
               row_number() OVER (PARTITION BY maintenance_id ORDER BY hours_worked DESC, technician_id) = 1 AS leads
        FROM work_lines WHERE line_type = 'LABOR' AND technician_id IS NOT NULL AND labor_hours IS NOT NULL
        GROUP BY maintenance_id, technician_id""",
    "orders_with_effort": """
        SELECT o.*, labor AS exact_labor, try_cast(labor AS DECIMAL(10, 2)) AS total_labor_hours,
               t.technician_id AS primary_technician_id,
               coalesce(parts, 0)::INTEGER AS parts_count, coalesce(defects, 0)::INTEGER AS discrepancy_count
        FROM order_records o
        LEFT JOIN (SELECT maintenance_id, sum(labor_hours) FILTER (line_type = 'LABOR') AS labor,
                          count(*) FILTER (line_type = 'MATERIAL') AS parts,
                          count(*) FILTER (line_type = 'DISCREPANCY') AS defects
                   FROM work_lines GROUP BY maintenance_id) USING (maintenance_id)
        LEFT JOIN technician_hours t ON t.maintenance_id = o.maintenance_id AND leads""",
    "track_rows": f"""
        SELECT DISTINCT ingest_seq, ingested_ts, {_parse_columns(code, "provider", "carrier_code", "callsign")},
               {_parse_columns(text, "flight_number")}, {_parse_columns(date, "flight_date")}, {_parse_columns(tail, "tail_number")},
               {_parse_columns(time, "actual_departure", "actual_arrival")},
               {_parse_columns(integer, "taxi_out_minutes", "taxi_in_minutes")}
        FROM brz_flight_tracking AS raw""",
    "track_names": f"""
        SELECT *, {FLIGHT_ID} AS flight_id FROM (
            SELECT ingest_seq, flight_date, 1 AS choice, 'EXPLICIT' AS method, carrier_code, flight_number
            FROM track_rows WHERE carrier_code IS NOT NULL AND flight_number IS NOT NULL
            UNION ALL
            SELECT ingest_seq, flight_date, 2, 'CALLSIGN', owner, callsign[4:]
            FROM track_rows JOIN icao_owners ON icao_code = callsign[:3]
            WHERE regexp_full_match(callsign, '[A-Z]{{3}}[0-9]+')
            UNION ALL
            SELECT t.ingest_seq, flight_date, 3, 'TAIL', s.carrier_code, s.flight_number
            FROM track_rows t
            JOIN (FROM schedule_records QUALIFY count(*) OVER (PARTITION BY tail_number, flight_date) = 1) s
            USING (tail_number, flight_date))
        WHERE flight_date IS NOT NULL {latest("ingest_seq", "choice")}""",
    "last_tracks": f"""
        SELECT t.*, flight_id FROM track_rows t JOIN track_names USING (ingest_seq) {latest("flight_id, provider")}""",
    "movement_legs": """
        SELECT flight_id, carrier_code, flight_number, flight_date,
               max(message_ts) FILTER (message_type = 'OUT') AS out_ts,
               max(message_ts) FILTER (message_type = 'OFF') AS off_ts,
               max(message_ts) FILTER (message_type = 'ON') AS on_ts,
               max(message_ts) FILTER (message_type = 'IN') AS in_ts
        FROM movement_records GROUP BY ALL""",
    "consolidated_flights": f"""
        SELECT s.flight_id, schedule_id, s.carrier_code, s.flight_number, s.tail_number, origin_airport_code,
               destination_airport_code, route_id, s.flight_date, scheduled_departure_ts,
               coalesce(out_ts, fa.actual_departure, fr.actual_departure) AS actual_departure_ts,
               CASE WHEN out_ts IS NOT NULL THEN 'OOOOI' WHEN fa.actual_departure IS NOT NULL THEN 'FLIGHTAWARE'
                    WHEN fr.actual_departure IS NOT NULL THEN 'FR24' END AS actual_departure_source,
               scheduled_arrival_ts, coalesce(in_ts, fa.actual_arrival, fr.actual_arrival) AS actual_arrival_ts,
               CASE WHEN in_ts IS NOT NULL THEN 'OOOOI' WHEN fa.actual_arrival IS NOT NULL THEN 'FLIGHTAWARE'
                    WHEN fr.actual_arrival IS NOT NULL THEN 'FR24' END AS actual_arrival_source,
               try_cast({minutes("scheduled_departure_ts", "actual_departure_ts")} AS INTEGER) AS delay_minutes,
               try_cast(coalesce({minutes("out_ts", "off_ts")}, fa.taxi_out_minutes, fr.taxi_out_minutes) AS INTEGER)
                   AS taxi_out_minutes,
               try_cast(coalesce({minutes("on_ts", "in_ts")}, fa.taxi_in_minutes, fr.taxi_in_minutes) AS INTEGER)
                   AS taxi_in_minutes,
               flight_distance_miles, {hours("actual_departure_ts", "actual_arrival_ts", 6)} AS block_hours,
               coalesce(status = 'CANCELLED', false) AS cancelled_flag,
               coalesce(status = 'DIVERTED', false) AS diverted_flag,
               concat_ws(',', fa.provider, fr.provider, if(m.flight_id IS NULL, NULL, 'OOOOI'), 'SCHEDULE')
                   AS source_system,
               dq_valid_flag, dq_reject_reason
        FROM schedule_records s
        LEFT JOIN movement_legs m ON m.flight_id = s.flight_id
        LEFT JOIN last_tracks fa ON fa.flight_id = s.flight_id AND fa.provider = 'FLIGHTAWARE'
        LEFT JOIN last_tracks fr ON fr.flight_id = s.flight_id AND fr.provider = 'FR24'""",
    "registry_states": f"""
        SELECT tail_number, ingested_ts::DATE AS since, aircraft_type, manufacturer,
               year(delivery_date)::SMALLINT AS delivery_year, year(retirement_date)::SMALLINT AS retirement_year,
               operator_airline_code, source_system
        FROM aircraft_rows WHERE complete AND dq_valid_flag {latest("tail_number, since")}""",
    "aircraft_history": """
        SELECT *, since AS effective_start_date,
               lead(since) OVER (PARTITION BY tail_number ORDER BY since) - 1 AS effective_end_date,
               effective_end_date IS NULL AS is_current_flag
        FROM (SELECT *, json_array(operator_airline_code, aircraft_type, manufacturer, delivery_year,
                                   retirement_year)::VARCHAR AS tracked
              FROM registry_states
              QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY tail_number ORDER BY since))""",
    "valid_revisions": "SELECT * FROM slv_flight_operations WHERE dq_valid_flag",
    "current_flights": f"SELECT * FROM valid_revisions {latest('flight_id', LATEST_REVISION_FIRST)}",
    "early_flights": f"""
        SELECT * FROM valid_revisions WHERE updated_ts < {FIRST_LOAD} {latest("flight_id", LATEST_REVISION_FIRST)}""",
    "coded_revisions": f"""
        SELECT f.* EXCLUDE (tail_number, route_id, origin_airport_code, destination_airport_code),
               {date_key("flight_date")} AS date_key, airline_code, s.tail_number, s.since, operator_airline_code,
               r.route_id, o.airport_code AS origin_airport_code, d.airport_code AS destination_airport_code
        FROM valid_revisions f
        ASOF LEFT JOIN registry_states s ON s.tail_number = f.tail_number AND f.flight_date >= s.since
        LEFT JOIN valid_airline ON airline_code = carrier_code
        LEFT JOIN valid_route r ON r.route_id = f.route_id
        LEFT JOIN valid_airport o ON o.airport_code = f.origin_airport_code
        LEFT JOIN valid_airport d ON d.airport_code = f.destination_airport_code""",
    "coded_flights": f"SELECT * FROM coded_revisions {latest('flight_id', LATEST_REVISION_FIRST)}",
    "sole_flights": """
        SELECT carrier_code, route_id, flight_date, min(flight_id) AS flight_id FROM current_flights
        WHERE carrier_code IN (SELECT airline_code FROM valid_airline)
          AND route_id IN (SELECT route_id FROM valid_route)
        GROUP BY ALL HAVING count(*) = 1""",
    "flight_gaps": """
        SELECT flight_id, tail_number, flight_date,
               max(actual_arrival_ts) OVER (PARTITION BY tail_number, flight_date
                   ORDER BY actual_departure_ts, flight_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                   AS gap_start,
               actual_departure_ts AS gap_end
        FROM current_flights
        WHERE NOT cancelled_flag AND tail_number IS NOT NULL AND actual_arrival_ts >= actual_departure_ts
        QUALIFY gap_end > gap_start""",
    "disjoint_downtime": """
        SELECT tail_number, closed AS down_until,
               greatest(opened, max(closed) OVER (PARTITION BY tail_number ORDER BY opened, maintenance_id
                                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS down_from
        FROM valid_order WHERE opened < closed QUALIFY down_from < down_until""",
    "split_gaps": f"""
        SELECT *, {microseconds_between("gap_start", "gap_end")} - covered AS idle FROM (
            SELECT g.*, (
                SELECT coalesce(sum({microseconds_between("greatest(gap_start, down_from)", "least(gap_end, down_until)")}), 0)
                FROM disjoint_downtime d
                WHERE d.tail_number = g.tail_number AND down_from < gap_end AND down_until > gap_start) AS covered
            FROM flight_gaps g)""",
    "tail_days": f"""
        SELECT *, {date_key("day")} AS date_key,
               try_cast(24 - utilization_hours - maintenance_hours - ground_hours AS DECIMAL(10, 2)) AS available_hours
        FROM (SELECT tail_number, day, count(flight_id)::INTEGER AS flight_count,
                     try_cast(coalesce(sum(block_hours), 0) AS DECIMAL(10, 2)) AS utilization_hours,
                     {divide_half_up("coalesce(sum(idle), 0)", MICROSECONDS_PER_HOUR)} AS ground_hours,
                     try_cast(coalesce(sum(downtime_hours), 0) AS DECIMAL(10, 2)) AS maintenance_hours,
                     try_cast(coalesce(sum(total_labor_hours), 0) AS DECIMAL(10, 2)) AS total_labor_hours,
                     coalesce(sum(parts_count), 0)::INTEGER AS total_parts_used,
                     coalesce(sum(discrepancy_count), 0)::INTEGER AS total_discrepancies,
                     {mean("delay_minutes")} AS average_delay_minutes, {MERGED_SOURCES} AS source_system,
                     count(maintenance_id) AS order_count, count(idle) AS gap_count
              FROM (SELECT *, flight_date AS day FROM current_flights
                    UNION ALL BY NAME SELECT *, opened::DATE AS day FROM orders_with_effort WHERE dq_valid_flag
                    UNION ALL BY NAME SELECT tail_number, flight_date AS day, idle FROM split_gaps)
              WHERE tail_number IS NOT NULL AND day IS NOT NULL GROUP BY tail_number, day)""",
    "holidays": "SELECT holiday_date FROM brz_reference WHERE holiday_date IS NOT NULL",
}


def statement(select_sql: str, **extra_ctes: str) -> str:
    """Build a complete SQL statement by prefixing `select_sql` with the shared and extra CTEs it depends on."""
    ctes = SHARED_CTES | extra_ctes
    referenced_names = set(re.findall(r"\w+", select_sql))
    for name in reversed(ctes):
        if name in referenced_names:
            referenced_names.update(re.findall(r"\w+", ctes[name]))
    cte_sql = ",\n".join(
        f"{name} AS ({body})" for name, body in ctes.items() if name in referenced_names
    )
    return f"WITH {cte_sql}\n{select_sql}" if cte_sql else select_sql
