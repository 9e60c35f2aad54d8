"""Input tables and their explicit schemas. Schemas are never inferred from the files."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.temporal import utc_timestamp_lit

REFERENCE_DATA = "brz_reference"
REGISTRY = "brz_aircraft_registry"
SCHEDULE = "brz_flight_schedule"
MOVEMENTS = "brz_oooi_feed"
TRACKING = "brz_flight_tracking"
EVENTS = "brz_flight_events"
WORK_ORDERS = "brz_mro_work_order"
WORK_LINES = "brz_mro_detail"
CUSTOMERS = "brz_customer"
SUBSCRIPTIONS = "brz_subscription"
ARCHIVE = "brz_flight_history_archive"
FLIGHT_REVISIONS = "slv_flight_operations"

# Ordering columns for raw rows and for flight revisions; greater values are more recent.
INGESTION_ORDER = ("ingested_ts", "ingest_seq")
REVISION_ORDER = ("updated_ts", "ingest_seq")


def _build_string_fields_ddl(field_names: str) -> str:
    return ", ".join(f"{name} string" for name in field_names.split())


def _build_bronze_schema(columns_ddl: str) -> str:
    return f"ingest_seq bigint, {columns_ddl}, source_system string, ingested_ts timestamp_ntz"


_REFERENCE_FIELDS = {
    "airline": "iata_code icao_code airline_name country alliance carrier_type_code operating_status",
    "airport": "iata_code icao_code airport_name city country region lat lon timezone",
    "route": "origin_airport_code destination_airport_code distance_miles region route_type dom_intl_flag",
    "event_type": "event_type_code event_type_name event_category description status",
    "data_product": "product_code product_name domain delivery_type description status",
}

_FEED_FIELDS = {
    REGISTRY: "tail_number aircraft_type manufacturer serial_number delivery_dt retirement_dt operator_code "
    "registry_country",
    SCHEDULE: "schedule_id carrier_code flight_number tail_number origin_airport_code destination_airport_code "
    "scheduled_departure scheduled_arrival distance_miles status",
    MOVEMENTS: "carrier_code flight_number flight_date message_type message_ts",
    TRACKING: "provider carrier_code flight_number flight_date callsign tail_number actual_departure "
    "actual_arrival taxi_out_minutes taxi_in_minutes",
    EVENTS: "message_id message_key payload",
    WORK_ORDERS: "work_order_id tail_number wo_type_cd open_ts close_ts station_code",
    WORK_LINES: "work_order_id line_type technician_id labor_hours material_code quantity discrepancy_code",
    CUSTOMERS: "sfdc_account_id customer_name customer_type country segment status",
    SUBSCRIPTIONS: "subscription_id customer_id product_code start_date end_date tier status",
    ARCHIVE: "legacy_flight_id carrier_code origin_airport_code destination_airport_code flight_date "
    "delay_minutes cancelled load_factor data_source",
}

SCHEMAS = {
    REFERENCE_DATA: _build_bronze_schema(
        ", ".join(
            f"{feed} struct<{_build_string_fields_ddl(field_names)}>"
            for feed, field_names in _REFERENCE_FIELDS.items()
        )
        + ", holiday_date date"
    ),
    **{
        feed: _build_bronze_schema(_build_string_fields_ddl(field_names))
        for feed, field_names in _FEED_FIELDS.items()
    },
    FLIGHT_REVISIONS: """
        ingest_seq bigint, flight_id string, schedule_id string, carrier_code string, flight_number string,
        tail_number string, origin_airport_code string, destination_airport_code string, route_id string,
        flight_date date, scheduled_departure_ts timestamp_ntz, actual_departure_ts timestamp_ntz,
        actual_departure_source string, scheduled_arrival_ts timestamp_ntz, actual_arrival_ts timestamp_ntz,
        actual_arrival_source string, delay_minutes int, taxi_out_minutes int, taxi_in_minutes int,
        flight_distance_miles decimal(10,2), block_hours decimal(6,2), cancelled_flag boolean,
        diverted_flag boolean, source_system string, dq_valid_flag boolean, dq_reject_reason string,
        created_ts timestamp_ntz, updated_ts timestamp_ntz
    """,
}


@dataclass(frozen=True)
class FeedReader:
    """Reader for input tables stored under `location` as `<table_name>.parquet`, either a file or a directory.

    `since` (inclusive) and `before` (exclusive) optionally filter rows by ingestion time.
    """

    spark: SparkSession
    location: str
    since: datetime | None = None
    before: datetime | None = None

    def read(self, table_name: str) -> DataFrame:
        df = self.spark.read.schema(SCHEMAS[table_name]).parquet(
            f"{self.location}/{table_name}.parquet"
        )
        return (
            df.filter(self.has_arrived(get_ingestion_time_column(table_name)))
            if self.since or self.before
            else df
        )

    def has_arrived(self, timestamp_col: str) -> Column:
        since_filter = (
            F.lit(True)
            if self.since is None
            else F.col(timestamp_col) >= utc_timestamp_lit(self.since)
        )
        return (
            since_filter
            if self.before is None
            else since_filter & (F.col(timestamp_col) < utc_timestamp_lit(self.before))
        )


def get_ingestion_time_column(table_name: str) -> str:
    """Return the name of an input table's ingestion timestamp column."""
    return (REVISION_ORDER if table_name == FLIGHT_REVISIONS else INGESTION_ORDER)[0]


def read_feed_stream(
    spark: SparkSession,
    table_name: str,
    location: str,
    max_bytes_per_batch: int | None = None,
) -> DataFrame:
    """Read an input table as a stream of Parquet files, discovered recursively under `location`."""
    reader = spark.readStream.schema(SCHEMAS[table_name]).option(
        "recursiveFileLookup", True
    )
    if max_bytes_per_batch is not None:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
    return reader.parquet(location)
