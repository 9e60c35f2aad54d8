"""DuckDB SQL equivalents of the reports that produce exact results."""

from skyledger.queries.shared_sql import (
    MICROSECONDS_PER_HOUR,
    mean,
    microseconds_between,
    month,
    punctuality_aggregates,
    divide_half_up,
    statement,
    text,
)

_ON_TIME_CONDITION = "coalesce(delay_minutes, 0) <= 15"


def _percentage_sql(condition: str) -> str:
    return divide_half_up(f"100 * count(*) FILTER ({condition})", "count(*)", 5)


ON_TIME_EXCLUDING_CANCELLED = statement(f"""
    SELECT carrier_code, flight_date, count(*) AS flight_count,
           count(*) FILTER ({_ON_TIME_CONDITION} AND NOT cancelled_flag) AS on_time_count,
           {_percentage_sql(f"{_ON_TIME_CONDITION} AND NOT cancelled_flag")} AS otp_percentage,
           {_percentage_sql(_ON_TIME_CONDITION)} AS lenient_otp_percentage
    FROM current_flights GROUP BY carrier_code, flight_date""")

PUNCTUALITY_ROLLUP = statement(f"""
    SELECT CASE grouping(alliance, carrier_code, fiscal_year)
               WHEN 0 THEN 'QUARTER' WHEN 1 THEN 'CARRIER' WHEN 3 THEN 'ALLIANCE' ELSE 'TOTAL' END AS level,
           alliance, carrier_code, fiscal_year, fiscal_quarter, {punctuality_aggregates("BIGINT", 12)}
    FROM (SELECT f.*, alliance, (year(flight_date) - if(month(flight_date) < 4, 1, 0))::SMALLINT AS fiscal_year,
                 [4, 1, 2, 3][quarter(flight_date)]::SMALLINT AS fiscal_quarter
          FROM current_flights f LEFT JOIN valid_airline ON airline_code = carrier_code)
    GROUP BY ROLLUP (alliance, carrier_code, (fiscal_year, fiscal_quarter))""")


def _weekly_on_time_pct_sql(week_filter: str) -> str:
    return divide_half_up(
        f"100 * sum(e.flown - e.delayed) FILTER ({week_filter})",
        f"sum(e.flown) FILTER ({week_filter})",
        5,
    )


_CURRENT_WEEK_CONDITION = "d.flight_date - e.flight_date < 7"
ROUTE_ROLLING_PUNCTUALITY = statement(
    f"""
    SELECT d.route_id, d.flight_date, (sum(e.flown) FILTER ({_CURRENT_WEEK_CONDITION}))::BIGINT AS flights_7d,
           (sum(e.delayed) FILTER ({_CURRENT_WEEK_CONDITION}))::BIGINT AS delays_7d, {_weekly_on_time_pct_sql(_CURRENT_WEEK_CONDITION)} AS otp_7d,
           {_weekly_on_time_pct_sql(f"NOT {_CURRENT_WEEK_CONDITION}")} AS otp_previous_7d,
           (otp_7d - otp_previous_7d)::DECIMAL(5, 2) AS otp_change
    FROM route_days d JOIN route_days e ON e.route_id = d.route_id AND d.flight_date - e.flight_date BETWEEN 0 AND 13
    GROUP BY d.route_id, d.flight_date""",
    route_days="""
        SELECT route_id, flight_date, count(*) AS flown, count(*) FILTER (delay_minutes > 15) AS delayed
        FROM current_flights GROUP BY ALL""",
)

WORST_ROUTES_BY_REGION = statement(f"""
    SELECT region, month, (row_number() OVER (PARTITION BY region, month
               ORDER BY otp_percentage, flight_count DESC, route_id))::INTEGER AS route_rank,
           route_id, flight_count, delay_count, otp_percentage
    FROM (SELECT region, {month("flight_date")} AS month, route_id, {punctuality_aggregates("BIGINT")}
          FROM current_flights JOIN valid_route USING (route_id) GROUP BY region, month, route_id)
    WHERE flight_count >= 5 QUALIFY route_rank <= 10""")

KNOCK_ON_DELAY_CHAINS = statement(
    """
    SELECT flight_id, tail_number, first_value(flight_id) OVER chain AS root_flight_id,
           (row_number() OVER chain)::INTEGER AS chain_position,
           (count(*) OVER (PARTITION BY tail_number, breaks))::INTEGER AS chain_length,
           (sum(delay_minutes) OVER chain)::BIGINT AS chain_delay_minutes
    FROM (SELECT *, count(*) FILTER (continues IS NOT TRUE)
                        OVER (PARTITION BY tail_number ORDER BY actual_departure_ts, flight_id) AS breaks
          FROM rotations WHERE delay_minutes > 15)
    WINDOW chain AS (PARTITION BY tail_number, breaks ORDER BY actual_departure_ts, flight_id)""",
    rotations=f"""
        SELECT *, lag(delay_minutes) OVER legs > 15 AND lag(destination_airport_code) OVER legs = origin_airport_code
                  AND {microseconds_between("lag(actual_arrival_ts) OVER legs", "actual_departure_ts")}
                      BETWEEN 0 AND 3 * {MICROSECONDS_PER_HOUR} AS continues
        FROM current_flights WHERE NOT cancelled_flag AND tail_number IS NOT NULL AND actual_departure_ts IS NOT NULL
        WINDOW legs AS (PARTITION BY tail_number ORDER BY actual_departure_ts, flight_id)""",
)

AIRPORT_DAILY_MOVEMENTS = statement(
    f"""
    SELECT airport_code, movement_date,
           isodow(movement_date) <= 5 AND movement_date NOT IN (FROM holidays) AS business_day_flag,
           count(*) FILTER (departs) AS departures, count(*) FILTER (NOT departs) AS arrivals,
           {mean("taxi_out_minutes", 12)} AS avg_taxi_out_minutes, {mean("taxi_in_minutes", 12)} AS avg_taxi_in_minutes,
           first(hour(moved) ORDER BY in_hour DESC, hour(moved))::INTEGER AS peak_hour, max(in_hour) AS peak_movements
    FROM (SELECT *, moved::DATE AS movement_date,
                 count(*) OVER (PARTITION BY airport_code, date_trunc('hour', moved)) AS in_hour
          FROM gate_movements WHERE moved IS NOT NULL)
    GROUP BY airport_code, movement_date""",
    gate_movements="""
        SELECT origin_airport_code AS airport_code, actual_departure_ts AS moved, true AS departs, taxi_out_minutes,
               NULL AS taxi_in_minutes
        FROM current_flights WHERE NOT cancelled_flag
        UNION ALL
        SELECT destination_airport_code, actual_arrival_ts, false, NULL, taxi_in_minutes
        FROM current_flights WHERE NOT cancelled_flag AND NOT diverted_flag""",
)

FLEET_MONTHLY_UTILIZATION = statement(f"""
    SELECT *, {divide_half_up("block_hours", "aircraft_days", 18)} AS hours_per_aircraft_day FROM (
        SELECT operator_airline_code, aircraft_type, {month("flight_date")} AS month,
               count(DISTINCT f.tail_number) AS aircraft_count,
               count(DISTINCT (f.tail_number, flight_date)) AS aircraft_days, count(*) AS flight_count,
               count(*) FILTER (carrier_code <> operator_airline_code) AS leased_flights,
               coalesce(sum(block_hours), 0)::DECIMAL(18, 2) AS block_hours
        FROM current_flights f ASOF JOIN registry_states s ON s.tail_number = f.tail_number AND flight_date >= since
        WHERE NOT cancelled_flag GROUP BY ALL)""")

TURNAROUND_GAPS = statement("""
    SELECT flight_id, tail_number, flight_date, gap_start, gap_end, (covered // 1000000)::BIGINT AS maintenance_seconds,
           (idle // 1000000)::BIGINT AS idle_seconds
    FROM split_gaps""")


def _hours_within_day_sql(start: str, end: str) -> str:
    day_start = "maintenance_date::TIMESTAMP"
    overlap_micros = microseconds_between(
        f"greatest({start}, {day_start})", f"least({end}, {day_start} + INTERVAL 1 DAY)"
    )
    return divide_half_up(
        f"coalesce(sum(greatest({overlap_micros}, 0)), 0)", MICROSECONDS_PER_HOUR
    )


MAINTENANCE_HOURS_BY_DAY = statement(
    f"""
    SELECT tail_number, maintenance_date, work_order_count, maintenance_hours,
           (SELECT {_hours_within_day_sql("down_from", "down_until")} FROM disjoint_downtime d
            WHERE d.tail_number = summed.tail_number) AS out_of_service_hours, labor AS total_labor_hours
    FROM summed""",
    summed=f"""
        SELECT tail_number, maintenance_date, count(*)::INTEGER AS work_order_count,
               {_hours_within_day_sql("opened", "closed")} AS maintenance_hours,
               coalesce(sum(exact_labor) FILTER (opened::DATE = maintenance_date), 0)::DECIMAL(18, 2) AS labor
        FROM (SELECT *, unnest(generate_series(opened::DATE, closed::DATE, INTERVAL 1 DAY))::DATE AS maintenance_date
              FROM orders_with_effort WHERE dq_valid_flag)
        WHERE maintenance_date = opened::DATE OR maintenance_date < closed GROUP BY tail_number, maintenance_date""",
)

FLIGHTS_DURING_MAINTENANCE = statement(f"""
    SELECT flight_id, maintenance_id, tail_number, greatest(actual_departure_ts, opened) AS overlap_start,
           least(actual_arrival_ts, closed) AS overlap_end,
           {microseconds_between("overlap_start", "overlap_end")} // 1000000 AS overlap_seconds,
           opened <= actual_departure_ts AND closed >= actual_arrival_ts AS whole_flight
    FROM current_flights JOIN valid_order USING (tail_number)
    WHERE NOT cancelled_flag AND actual_departure_ts < actual_arrival_ts AND opened < closed
      AND overlap_start < overlap_end""")

FLYING_BETWEEN_MAINTENANCE = statement(
    """
    SELECT maintenance_id, o.tail_number, maintenance_type, previous_close_ts, count(flight_id) AS flight_count,
           coalesce(sum(block_hours), 0)::DECIMAL(18, 2) AS block_hours
    FROM typed_orders o
    LEFT JOIN (FROM current_flights WHERE NOT cancelled_flag) f ON f.tail_number = o.tail_number
         AND actual_departure_ts >= coalesce(previous_close_ts, '-infinity') AND actual_departure_ts < opened
    GROUP BY ALL""",
    typed_orders="""
        SELECT *, (SELECT max(p.closed) FROM valid_order p
                   WHERE p.tail_number = o.tail_number AND p.maintenance_type = o.maintenance_type
                     AND p.maintenance_id <> o.maintenance_id AND p.opened IS NOT NULL AND p.closed <= o.opened)
               AS previous_close_ts
        FROM valid_order o WHERE opened IS NOT NULL AND maintenance_type IS NOT NULL""",
)

TECHNICIAN_WORKLOAD = statement(
    f"""
    SELECT technician_id, {month("opened")} AS month, sum(hours_worked)::DECIMAL(18, 2) AS labor_hours,
           count(*) AS work_order_count, count(DISTINCT tail_number) AS aircraft_count,
           count(*) FILTER (leads) AS primary_order_count
    FROM technician_hours JOIN valid_order USING (maintenance_id) WHERE opened IS NOT NULL GROUP BY ALL"""
)

PROVIDER_AGREEMENT = statement(f"""
    SELECT carrier_code, message_type, provider, count(*) AS message_count, count(difference) AS compared_count,
           {mean("difference", 18)} AS mean_difference_seconds, max(abs(difference)) AS max_abs_difference_seconds,
           count(*) FILTER (abs(difference) > 300) AS disagreements
    FROM (SELECT m.carrier_code, message_type, provider,
                 {microseconds_between("message_ts", "if(message_type = 'OUT', actual_departure, actual_arrival)")} // 1000000
                     AS difference
          FROM (SELECT *, unnest(['FLIGHTAWARE', 'FR24']) AS provider FROM movement_records) m
          LEFT JOIN last_tracks USING (flight_id, provider) WHERE message_type IN ('OUT', 'IN'))
    GROUP BY carrier_code, message_type, provider""")

FLIGHT_EVENT_TIMELINE = statement(f"""
    SELECT flight_id, count(*) AS message_count, sum(event_count)::BIGINT AS event_count,
           min(event_timestamp) AS first_event_ts,
           first(event_type_code ORDER BY event_timestamp, event_id) AS first_event_type,
           max(event_timestamp) AS last_event_ts,
           last(event_type_code ORDER BY event_timestamp, event_id) AS last_event_type,
           max({microseconds_between("previous", "event_timestamp")}) // 1000000 AS longest_silence_seconds,
           sum((event_timestamp < actual_departure_ts)::INTEGER)::BIGINT AS messages_before_departure
    FROM (SELECT *, lag(event_timestamp) OVER (PARTITION BY flight_id ORDER BY event_timestamp) AS previous
          FROM valid_event WHERE flight_id IS NOT NULL)
    LEFT JOIN current_flights USING (flight_id) GROUP BY flight_id""")

APPROX_NOISY_MESSAGE_KEYS = f"""
    SELECT message_key, count(*) AS approx_messages, (sum(count(*)) OVER ())::BIGINT AS total_messages
    FROM (SELECT {text("message_key")} AS message_key FROM brz_flight_events) WHERE message_key IS NOT NULL
    GROUP BY message_key QUALIFY approx_messages >= 0.002 * total_messages"""

ARCHIVE_YEARLY_TREND = statement(
    """
    SELECT y.*, y.flight_count - p.flight_count AS flight_count_change,
           y.avg_load_factor - p.avg_load_factor AS load_factor_change
    FROM carrier_years y
    LEFT JOIN carrier_years p ON p.carrier_code IS NOT DISTINCT FROM y.carrier_code AND p.year = y.year - 1""",
    carrier_years=f"""
        SELECT carrier_code, year(flight_date)::INTEGER AS year, count(*) AS flight_count,
               count(*) FILTER (cancelled_flag) AS cancel_count, {_percentage_sql(_ON_TIME_CONDITION)} AS otp_percentage,
               {mean("delay_minutes", 12)} AS avg_delay_minutes, {mean("load_factor", 5)} AS avg_load_factor
        FROM valid_history GROUP BY carrier_code, year""",
)

ARCHIVE_LIVE_RECONCILIATION = statement(
    """
    SELECT carrier_code, route_id, flight_date, count(*) FILTER (archived) AS archive_count,
           count(*) FILTER (NOT archived) AS live_count,
           CASE WHEN archive_count = 0 THEN 'LIVE_ONLY' WHEN live_count = 0 THEN 'ARCHIVE_ONLY'
                WHEN count(*) > 2 THEN 'AMBIGUOUS'
                WHEN count(DISTINCT [delay_minutes, cancelled_flag::INTEGER]) = 1 THEN 'AGREES'
                ELSE 'DIFFERS' END AS outcome,
           CASE WHEN outcome IN ('AGREES', 'DIFFERS')
                THEN max(delay_minutes::BIGINT) FILTER (archived) - max(delay_minutes) FILTER (NOT archived) END
               AS delay_difference
    FROM (SELECT *, false AS archived FROM current_flights
          UNION ALL BY NAME
          SELECT *, true AS archived FROM valid_history
          WHERE flight_date BETWEEN (SELECT min(flight_date) FROM current_flights)
                                AND (SELECT max(flight_date) FROM current_flights))
    WHERE carrier_code IS NOT NULL AND route_id IS NOT NULL GROUP BY carrier_code, route_id, flight_date"""
)

_ACTIVE = "last_day(month) BETWEEN start_date AND coalesce(end_date, 'infinity')"
SUBSCRIPTION_MONTHLY_MOVEMENT = statement(
    f"""
    SELECT product_code, month, count(*) FILTER ({month("start_date")} = month) AS started_count,
           count(*) FILTER ({month("end_date")} = month) AS ended_count, count(*) FILTER ({_ACTIVE}) AS active_count,
           count(DISTINCT customer_id) FILTER ({_ACTIVE}) AS active_customers
    FROM (SELECT *, unnest((FROM all_months))::DATE AS month FROM sound_terms) GROUP BY product_code, month""",
    sound_terms="FROM valid_subscription WHERE start_date <= coalesce(end_date, 'infinity')",
    all_months=f"""
        SELECT generate_series({month("min(start_date)")}, {month("max(start_date)")}, INTERVAL 1 MONTH)
        FROM sound_terms""",
)

FLIGHT_IDENTITY_CLUSTERS = statement(
    """
    SELECT flight_id, cluster_id, cluster_flights, cluster_schedule_ids FROM labelled
    JOIN (SELECT cluster_id, count(DISTINCT flight_id) AS cluster_flights,
                 count(DISTINCT schedule_id) AS cluster_schedule_ids
          FROM labelled JOIN uses USING (flight_id) GROUP BY cluster_id) USING (cluster_id)""",
    uses="SELECT DISTINCT flight_id, schedule_id FROM valid_revisions",
    labelled="""
        WITH RECURSIVE spread(flight_id, label) AS (
            SELECT flight_id, flight_id FROM uses
            UNION
            SELECT flight_id, label FROM uses
            JOIN (SELECT schedule_id, min(label) AS label FROM spread JOIN uses USING (flight_id) GROUP BY ALL)
            USING (schedule_id))
        SELECT flight_id, min(label) AS cluster_id FROM spread GROUP BY flight_id""",
)

ALLIANCE_FEWEST_LEGS = statement(
    "SELECT * FROM paths WHERE origin_airport_code <> destination_airport_code",
    links="""
        SELECT DISTINCT alliance, origin_airport_code AS here, destination_airport_code AS there
        FROM current_flights JOIN valid_airline ON airline_code = carrier_code
        WHERE NOT cancelled_flag AND NOT diverted_flag AND alliance IS NOT NULL""",
    paths="""
        WITH RECURSIVE found(alliance, origin_airport_code, destination_airport_code, legs, first_stop)
        USING KEY (alliance, origin_airport_code, destination_airport_code) AS (
            SELECT alliance, here, there, 1, there FROM links
            UNION ALL
            SELECT f.alliance, f.origin_airport_code, there, min(f.legs) + 1, min(f.first_stop)
            FROM found f JOIN links l ON l.alliance = f.alliance AND here = f.destination_airport_code
            ANTI JOIN recurring.found known ON known.alliance = f.alliance
                 AND known.origin_airport_code = f.origin_airport_code AND known.destination_airport_code = there
            GROUP BY ALL)
        FROM found""",
)

EARLIEST_ARRIVAL_FROM_HUB = statement(
    """
    SELECT flight_date, airport_code, (FROM hub) AS hub_code, arrived AS earliest_arrival_ts, legs FROM journeys
    WHERE airport_code <> (FROM hub)
    QUALIFY row_number() OVER (PARTITION BY flight_date, airport_code ORDER BY arrived, legs) = 1""",
    completed="""
        FROM current_flights
        WHERE NOT cancelled_flag AND NOT diverted_flag AND actual_arrival_ts > actual_departure_ts""",
    hub="SELECT origin_airport_code FROM completed GROUP BY ALL ORDER BY count(*) DESC, origin_airport_code LIMIT 1",
    journeys="""
        WITH RECURSIVE reached(flight_date, airport_code, arrived, legs) AS (
            SELECT flight_date, destination_airport_code, actual_arrival_ts, 1 FROM completed
            WHERE origin_airport_code = (FROM hub)
            UNION
            SELECT f.flight_date, destination_airport_code, actual_arrival_ts, legs + 1
            FROM reached r JOIN completed f ON f.flight_date = r.flight_date AND origin_airport_code = airport_code
            WHERE actual_departure_ts >= arrived + INTERVAL 45 MINUTES)
        FROM reached""",
)
