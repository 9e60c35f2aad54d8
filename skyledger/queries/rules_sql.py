"""DuckDB SQL equivalents of the standardization rule queries."""

from skyledger.queries import shared_sql as sql

_FLIGHT_DATES = "SELECT flight_date, count(*) AS row_count FROM current_flights GROUP BY flight_date"


def _build_airport_values_query(raw_columns: str, derived_columns: str = "") -> str:
    return sql.statement(f"""
        SELECT *, (SELECT count(*) FROM current_flights WHERE origin_airport_code = airport_code) AS departures,
               {derived_columns}
        FROM (SELECT DISTINCT coalesce({sql.code("iata_code")}, {sql.code("icao_code")}) AS airport_code, {raw_columns}
              FROM (SELECT airport.* FROM brz_reference WHERE airport IS NOT NULL))""")


def _parse_coordinate(column: str, limit: int) -> str:
    return f"if({sql.decimal(column, 9, 6)} BETWEEN -{limit} AND {limit}, {sql.decimal(column, 9, 6)}, NULL)"


AIRPORT_CODES = _build_airport_values_query("iata_code, icao_code")

AIRPORT_COORDINATES = _build_airport_values_query(
    "lat, lon",
    f"{_parse_coordinate('lat', 90)} AS latitude, {_parse_coordinate('lon', 180)} AS longitude",
)

CANCELLATION_CODES = f"""
    SELECT cancelled, count(*) AS row_count,
           CASE WHEN {sql.code("cancelled")} IN ('Y', '1', 'TRUE') THEN true
                WHEN {sql.code("cancelled")} IN ('N', '0', 'FALSE') THEN false END AS cancelled_flag
    FROM brz_flight_history_archive GROUP BY cancelled"""

TAIL_SPELLINGS = f"""
    SELECT spelling, count(*) AS row_count, {sql.tail("spelling")} AS tail_number
    FROM (SELECT tail_number AS spelling FROM brz_aircraft_registry) GROUP BY spelling"""

MOVEMENT_TIME_TEXTS = f"""
    SELECT flight_date, message_ts, count(*) AS row_count, {sql.date("flight_date")} AS read_date,
           {sql.time("message_ts")} AS read_ts
    FROM brz_oooi_feed GROUP BY flight_date, message_ts"""

SCHEDULED_FLIGHT_IDS = sql.statement("""
    SELECT carrier_code, flight_number, flight_date, count(*) AS row_count, flight_id
    FROM schedule_rows WHERE complete GROUP BY ALL""")

STATED_ROUTE_IDS = sql.statement(
    f"""
    SELECT *, count(*) AS row_count
    FROM (SELECT route_id AS stated_route_id, {sql.ROUTE_ID} AS route_id FROM current_flights) GROUP BY ALL"""
)

BEST_KNOWN_TIMES = sql.statement(
    "SELECT flight_id, "
    + ", ".join(f"""coalesce(actual_{event}_ts, scheduled_{event}_ts) AS {event}_ts,
            CASE WHEN actual_{event}_ts IS NOT NULL THEN 'ACTUAL' WHEN scheduled_{event}_ts IS NOT NULL THEN 'SCHEDULE' END
                AS {event}_basis""" for event in ("departure", "arrival"))
    + " FROM current_flights"
)

RECOMPUTED_DURATIONS = sql.statement(f"""
    SELECT flight_id, delay_minutes,
           {sql.minutes("scheduled_departure_ts", "actual_departure_ts")} AS timed_delay_minutes, block_hours,
           {sql.hours("actual_departure_ts", "actual_arrival_ts")} AS timed_block_hours
    FROM current_flights""")

LEG_TAXI_TIMES = sql.statement(f"""
    SELECT carrier_code, flight_number, flight_date,
           try_cast({sql.minutes("out_ts", "off_ts")} AS INTEGER) AS taxi_out_minutes,
           try_cast({sql.minutes("on_ts", "in_ts")} AS INTEGER) AS taxi_in_minutes
    FROM movement_legs""")

FLIGHT_DATE_KEYS = sql.statement(
    f"SELECT *, {sql.date_key('flight_date')} AS date_key FROM ({_FLIGHT_DATES})"
)

FLIGHT_DATE_PARTS = sql.statement(f"""
    SELECT *, day(flight_date)::SMALLINT AS day, week(flight_date)::SMALLINT AS week,
           month(flight_date)::SMALLINT AS month, quarter(flight_date)::SMALLINT AS quarter,
           year(flight_date)::SMALLINT AS year
    FROM ({_FLIGHT_DATES})""")

FLIGHT_FISCAL_PERIODS = sql.statement(f"""
    SELECT *, (year(flight_date) - if(month(flight_date) < 4, 1, 0))::SMALLINT AS fiscal_year,
           [4, 1, 2, 3][quarter(flight_date)]::SMALLINT AS fiscal_quarter
    FROM ({_FLIGHT_DATES})""")

FLIGHT_BUSINESS_DAYS = sql.statement(f"""
    SELECT *, NOT (holiday_flag OR is_weekend_flag) AS business_day_flag
    FROM (SELECT *, flight_date IN (FROM holidays) AS holiday_flag, isodow(flight_date) > 5 AS is_weekend_flag
          FROM ({_FLIGHT_DATES}))""")

EVENT_PAYLOAD_FIELDS = sql.statement("""
    SELECT * EXCLUDE (message_key, payload, source_system, ingested_ts, body), body IS NOT NULL AS well_formed
    FROM payloads""")
