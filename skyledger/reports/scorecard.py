"""Spark SQL query for an airline scorecard across four warehouse fact tables."""

# Facts are pre-aggregated and combined with UNION ALL to avoid double counting from join fan-out.
AIRLINE_SCORECARD = """
WITH flight_events AS (
    SELECT flight_key, sum(event_count) AS events
    FROM gold.fact_flight_events
    WHERE flight_key IS NOT NULL
    GROUP BY flight_key
),
measures (airline_key, date_key, flights, delays, events, maintenance_hours, archived, load_sum, load_count) AS (
    SELECT airline_key, date_key, count(*), count_if(delay_minutes > 15), sum(events), NULL, 0, NULL, 0
    FROM gold.fact_flight_operations LEFT JOIN flight_events USING (flight_key)
    GROUP BY airline_key, date_key
    UNION ALL
    SELECT operator_airline_key, date_key, 0, 0, NULL, sum(maintenance_hours), 0, NULL, 0
    FROM gold.fact_aircraft_utilization
    GROUP BY operator_airline_key, date_key
    UNION ALL
    SELECT airline_key, date_key, 0, 0, NULL, NULL, count(*), sum(load_factor), count(load_factor)
    FROM gold.fact_flight_history
    GROUP BY airline_key, date_key
)
SELECT airline_code, airline_name, fiscal_year, fiscal_quarter,
       sum(flights) AS flight_count,
       sum(delays) AS delay_count,
       coalesce(sum(events), 0) AS event_count,
       CAST(coalesce(sum(maintenance_hours), 0) AS DECIMAL(20, 2)) AS maintenance_hours,
       sum(archived) AS archive_count,
       CAST(try_divide(sum(load_sum), sum(load_count)) AS DECIMAL(5, 2)) AS avg_load_factor
FROM measures
JOIN gold.dim_date USING (date_key)
LEFT JOIN gold.dim_airline USING (airline_key)
GROUP BY airline_code, airline_name, fiscal_year, fiscal_quarter
"""
