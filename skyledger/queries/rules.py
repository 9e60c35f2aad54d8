"""Queries that show the results of applying the standardization rules to feed values.

Most of these list each distinct input with its row count and the rule's output, which helps debug
how a value was parsed or normalized.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions import aviation, temporal
from skyledger.functions.text import clean_code, clean_text, map_domain
from skyledger.plans.gold.calendar import add_business_day_flags
from skyledger.plans.silver import flights
from skyledger.plans.silver.events import extract_event_payload
from skyledger.plans.silver.history import CANCELLED_CODES
from skyledger.plans.silver.layer import SilverLayer
from skyledger.plans.silver.masters import extract_master_feed
from skyledger.queries.steps import leg_movement_times
from skyledger.sources.feeds import (
    ARCHIVE,
    EVENTS,
    REFERENCE_DATA,
    MOVEMENTS,
    REGISTRY,
    SCHEDULE,
    FeedReader,
)


def _count_by(rows: DataFrame, *columns: Column | str) -> DataFrame:
    return rows.groupBy(*columns).agg(F.count("*").alias("row_count"))


def _count_flights_by_date(spark: SparkSession, input_location: str) -> DataFrame:
    return _count_by(SilverLayer(spark, input_location).flights(), "flight_date")


def _get_distinct_airport_values(
    spark: SparkSession, input_location: str, *columns: str
) -> DataFrame:
    """Return distinct raw values from the airport master, with the airport code and current departure count."""
    source = SilverLayer(spark, input_location)
    airports = extract_master_feed(source.feeds.read(REFERENCE_DATA), "airport")
    raw_values = airports.select(
        aviation.preferred_code("iata_code", "icao_code").alias("airport_code"),
        *columns,
    )
    departures = source.flights().groupBy(
        F.col("origin_airport_code").alias("airport_code")
    )
    departures = departures.agg(F.count("*").alias("departures"))
    return (
        raw_values.distinct()
        .join(departures, "airport_code", "left")
        .fillna({"departures": 0})
    )


def airport_codes(spark: SparkSession, input_location: str) -> DataFrame:
    """Return the standardized airport code and departure count for each raw IATA and ICAO pair."""
    return _get_distinct_airport_values(spark, input_location, "iata_code", "icao_code")


def airport_coordinates(spark: SparkSession, input_location: str) -> DataFrame:
    """Parse each raw coordinate pair and include the airport's departure count."""
    return _get_distinct_airport_values(
        spark, input_location, "lat", "lon"
    ).withColumns(
        {
            "latitude": aviation.parse_coordinate(
                clean_text("lat"), aviation.MAX_LATITUDE
            ),
            "longitude": aviation.parse_coordinate(
                clean_text("lon"), aviation.MAX_LONGITUDE
            ),
        }
    )


def cancellation_codes(spark: SparkSession, input_location: str) -> DataFrame:
    """Map each raw cancellation code in the archive to a boolean flag, or null if it is unrecognized."""
    code_counts = _count_by(
        FeedReader(spark, input_location).read(ARCHIVE), "cancelled"
    )
    return code_counts.withColumn(
        "cancelled_flag", map_domain(clean_code("cancelled"), CANCELLED_CODES)
    )


def tail_spellings(spark: SparkSession, input_location: str) -> DataFrame:
    """Normalize each distinct raw tail number in the registry."""
    tail_counts = _count_by(
        FeedReader(spark, input_location).read(REGISTRY),
        F.col("tail_number").alias("spelling"),
    )
    return tail_counts.withColumn("tail_number", aviation.normalize_tail("spelling"))


def movement_time_texts(spark: SparkSession, input_location: str) -> DataFrame:
    """Parse each raw date and timestamp in the movement messages; unparseable values become null."""
    value_counts = _count_by(
        FeedReader(spark, input_location).read(MOVEMENTS), "flight_date", "message_ts"
    )
    parsed_columns = {
        "read_date": temporal.parse_date(clean_text("flight_date")),
        "read_ts": temporal.parse_time(clean_text("message_ts")),
    }
    return value_counts.withColumns(parsed_columns)


def scheduled_flight_ids(spark: SparkSession, input_location: str) -> DataFrame:
    """Derive the flight id for each carrier, flight number and date in the schedule."""
    schedule = flights.read_schedule(
        FeedReader(spark, input_location).read(SCHEDULE)
    ).complete_rows()
    return _count_by(schedule, *flights.LEG_KEY).withColumn(
        "flight_id", aviation.flight_id()
    )


def stated_route_ids(spark: SparkSession, input_location: str) -> DataFrame:
    """Count flights by reported route id and the route id derived from their origin and destination."""
    current_flights = SilverLayer(spark, input_location).flights()
    return _count_by(
        current_flights,
        F.col("route_id").alias("stated_route_id"),
        aviation.route_id().alias("route_id"),
    )


def best_known_times(spark: SparkSession, input_location: str) -> DataFrame:
    """Coalesce each flight's actual and scheduled departure and arrival times, recording the source of each."""
    columns = []
    for event in ("departure", "arrival"):
        candidates = {
            "ACTUAL": F.col(f"actual_{event}_ts"),
            "SCHEDULE": F.col(f"scheduled_{event}_ts"),
        }
        timestamp, basis = aviation.coalesce_with_source(candidates)
        columns += [timestamp.alias(f"{event}_ts"), basis.alias(f"{event}_basis")]
    return SilverLayer(spark, input_location).flights().select("flight_id", *columns)


def recomputed_durations(spark: SparkSession, input_location: str) -> DataFrame:
    """Return each flight's reported delay and block hours alongside values recomputed from its timestamps."""
    current_flights = SilverLayer(spark, input_location).flights()
    return current_flights.select(
        "flight_id",
        "delay_minutes",
        temporal.elapsed_minutes("scheduled_departure_ts", "actual_departure_ts").alias(
            "timed_delay_minutes"
        ),
        "block_hours",
        temporal.elapsed_hours("actual_departure_ts", "actual_arrival_ts").alias(
            "timed_block_hours"
        ),
    )


def leg_taxi_times(spark: SparkSession, input_location: str) -> DataFrame:
    """Compute each leg's taxi times from the airline's movement messages."""
    return leg_movement_times(spark, input_location).select(
        *flights.LEG_KEY,
        aviation.taxi_minutes("out_ts", "off_ts").alias("taxi_out_minutes"),
        aviation.taxi_minutes("on_ts", "in_ts").alias("taxi_in_minutes"),
    )


def flight_date_keys(spark: SparkSession, input_location: str) -> DataFrame:
    """Derive the date key for each distinct flight date."""
    return _count_flights_by_date(spark, input_location).withColumn(
        "date_key", temporal.date_key("flight_date")
    )


def flight_date_parts(spark: SparkSession, input_location: str) -> DataFrame:
    """Extract the day, ISO week, month, quarter and year from each distinct flight date."""
    return _count_flights_by_date(spark, input_location).withColumns(
        temporal.calendar_parts("flight_date")
    )


def flight_fiscal_periods(spark: SparkSession, input_location: str) -> DataFrame:
    """Derive the fiscal year and quarter for each distinct flight date."""
    return _count_flights_by_date(spark, input_location).withColumns(
        temporal.fiscal_period("flight_date")
    )


def flight_business_days(spark: SparkSession, input_location: str) -> DataFrame:
    """Add holiday, weekend and business day flags to each distinct flight date."""
    holidays = SilverLayer(spark, input_location).holidays()
    return add_business_day_flags(
        _count_flights_by_date(spark, input_location), "flight_date", holidays
    )


def event_payload_fields(spark: SparkSession, input_location: str) -> DataFrame:
    """Extract each message's payload fields as raw strings and flag whether it is a single well-formed object."""
    messages = (
        FeedReader(spark, input_location)
        .read(EVENTS)
        .select("ingest_seq", "message_id", "payload")
    )
    return extract_event_payload(messages).drop("payload")
