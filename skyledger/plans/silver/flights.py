"""Consolidate the flight schedule with airline movement messages and reports from two tracking providers."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.aviation import (
    coalesce_with_source,
    flight_id,
    route_id,
    taxi_minutes,
)
from skyledger.functions.temporal import (
    collect_date_keys,
    elapsed_hours,
    elapsed_minutes,
    utc_timestamp_lit,
    date_keys_predicate,
)
from skyledger.functions.text import concat_matching_labels
from skyledger.operators.dedup import dedup_latest, filter_unique_keys
from skyledger.operators.lookups import lookup_join, anti_join, validate_references
from skyledger.operators.placement import with_source_split
from skyledger.operators.quality import filter_valid
from skyledger.operators.sizing import resolve_duplicate_keys, filter_by_keys
from skyledger.plans.quarantine import to_reject_rows
from skyledger.plans.silver.reading import (
    ConsolidatedFeed,
    TypedFeed,
    choice,
    codes,
    day,
    integer_field,
    timestamp_field,
    number,
    read_fields,
    tail,
    text_fields,
)
from skyledger.session import run_in_parallel, write_scratch_table
from skyledger.sources.feeds import (
    INGESTION_ORDER,
    MOVEMENTS,
    REVISION_ORDER,
    SCHEDULE,
    TRACKING,
)

# OOOI movement message types in chronological order: gate departure, takeoff, landing, gate arrival.
MESSAGE_TYPES = ("OUT", "OFF", "ON", "IN")
# Sources of actual times in priority order: airline messages first, then the tracking providers.
AIRLINE_SOURCE = "OOOOI"
PROVIDERS = ("FLIGHTAWARE", "FR24")
SCHEDULE_STATUSES = ("SCHEDULED", "CANCELLED", "DIVERTED")

LEG_KEY = ("carrier_code", "flight_number", "flight_date")
TAIL_DAY_KEY = ("tail_number", "flight_date")
TRACK_VALUE_COLUMNS = (
    "actual_departure",
    "actual_arrival",
    "taxi_out_minutes",
    "taxi_in_minutes",
)

_AIRPORT_COLUMNS = ("origin_airport_code", "destination_airport_code")


def with_revision_order(flights: DataFrame) -> DataFrame:
    """Add a null `ingest_seq` if missing. Flights consolidated here have one row each and no sequence number."""
    return (
        flights
        if "ingest_seq" in flights.columns
        else flights.withColumn("ingest_seq", F.lit(None).cast("bigint"))
    )


def current_flights(revisions: DataFrame) -> DataFrame:
    """Return the latest valid revision of each flight."""
    return dedup_latest(
        filter_valid(with_revision_order(revisions)), ["flight_id"], REVISION_ORDER
    )


def get_latest_unscheduled_flights(
    revisions: DataFrame, scheduled: DataFrame | None = None
) -> DataFrame:
    """Return the latest valid revision of each flight read from files, excluding flight ids in `scheduled`.

    A flight with a single revision and no match in `scheduled` skips the shuffle and keeps its source split.
    """

    def resolve_duplicates(df: DataFrame) -> DataFrame:
        flights = current_flights(df)
        return (
            flights
            if scheduled is None
            else anti_join(flights, scheduled, ["flight_id"])
        )

    return resolve_duplicate_keys(
        filter_valid(with_source_split(revisions)),
        ["flight_id"],
        resolve_duplicates,
        scheduled,
    )


def current_flights_on(revisions: DataFrame, date_keys: Collection[int]) -> DataFrame:
    """Return the current flights on the given dates, deduplicating only flights with a revision on one of them."""
    valid_df = filter_valid(revisions)
    date_filter = date_keys_predicate("flight_date", date_keys)
    return current_flights(
        filter_by_keys(valid_df, valid_df.filter(date_filter), ["flight_id"])
    ).filter(date_filter)


def get_changed_date_keys(revisions: DataFrame, since: datetime) -> set[int]:
    """Return the date keys affected by valid revisions made at or after `since`.

    The dates of all valid revisions of an updated flight are included, because its date may have changed.
    """
    valid_df = filter_valid(revisions)
    updated_df = valid_df.filter(F.col("updated_ts") >= utc_timestamp_lit(since))
    return collect_date_keys(
        filter_by_keys(valid_df, updated_df, ["flight_id"]), "flight_date"
    )


def read_schedule(schedule: DataFrame) -> TypedFeed:
    """Parse scheduled legs, deriving `flight_date` from the scheduled departure."""
    fields = {
        **text_fields("schedule_id", "flight_number"),
        **codes("carrier_code", *_AIRPORT_COLUMNS),
        "tail_number": tail(),
        "scheduled_departure_ts": timestamp_field("scheduled_departure"),
        "scheduled_arrival_ts": timestamp_field("scheduled_arrival"),
        "flight_distance_miles": number("distance_miles", 10, 2),
        "status": choice("status", SCHEDULE_STATUSES),
    }
    df = read_fields(schedule, fields).withColumn(
        "flight_date", F.col("scheduled_departure_ts").cast("date")
    )
    df = df.withColumns({"flight_id": flight_id(), "route_id": route_id()})
    return TypedFeed(
        SCHEDULE,
        df,
        ["flight_id"],
        ["carrier_code", *_AIRPORT_COLUMNS, "scheduled_departure_ts"],
    )


def derive_status_flags() -> dict[str, Column]:
    """Derive the cancelled and diverted flags from `status`. Both are false when it is null."""
    return {
        f"{status.lower()}_flag": F.col("status").eqNullSafe(status)
        for status in ("CANCELLED", "DIVERTED")
    }


def validate_flight_codes(
    df: DataFrame, airlines: DataFrame, airports: DataFrame
) -> DataFrame:
    """Flag rows whose carrier or airport codes do not match a valid Silver master record."""
    airport_references = {
        column: (airports, "airport_code") for column in _AIRPORT_COLUMNS
    }
    return validate_references(
        df, {"carrier_code": (airlines, "airline_code"), **airport_references}
    )


def read_movements(messages: DataFrame) -> TypedFeed:
    """Parse the airlines' OUT, OFF, ON and IN messages."""
    fields = {
        **codes("carrier_code"),
        **text_fields("flight_number"),
        "flight_date": day("flight_date"),
        "message_type": choice("message_type", MESSAGE_TYPES),
        "message_ts": timestamp_field("message_ts"),
    }
    df = read_fields(messages, fields).withColumn("flight_id", flight_id())
    return TypedFeed(
        MOVEMENTS,
        df,
        [*LEG_KEY, "message_type"],
        [*LEG_KEY, "message_type", "message_ts"],
    )


def report_of(kind: str) -> str:
    """Return the name of the pivoted column holding the latest report for a message type or provider."""
    return f"{kind.lower()}_report"


def pivot_latest(
    df: DataFrame,
    keys: Sequence[str],
    kind: str,
    kinds: Sequence[str],
    value_columns: Sequence[str],
) -> DataFrame:
    """Pivot to one row per key, with a struct of the latest `value_columns` for each of `kinds` (null if absent)."""
    report_struct = F.struct(*INGESTION_ORDER, *value_columns)
    latest_reports = [
        F.max(F.when(F.col(kind) == name, report_struct)).alias(report_of(name))
        for name in kinds
    ]
    return df.groupBy(*keys).agg(*latest_reports)


def combine_reports(
    pivoted: DataFrame, keys: Sequence[str], kinds: Sequence[str]
) -> DataFrame:
    """Merge partial `pivot_latest` results. This is equivalent to pivoting the union of their inputs."""
    return pivoted.groupBy(*keys).agg(
        *[F.max(name).alias(name) for name in map(report_of, kinds)]
    )


def pivot_oooi(movements: TypedFeed, keys: Sequence[str] = ("flight_id",)) -> DataFrame:
    """Pivot movements to one row per leg, with the most recently ingested message of each type."""
    return pivot_latest(
        movements.complete_rows(), keys, "message_type", MESSAGE_TYPES, ["message_ts"]
    )


def read_tracks(tracking: DataFrame) -> TypedFeed:
    """Parse tracking provider reports. Their only key is `ingest_seq`, and many do not identify their flight."""
    fields = {
        "provider": choice("provider", PROVIDERS),
        **codes("carrier_code", "callsign"),
        **text_fields("flight_number"),
        "flight_date": day("flight_date"),
        "tail_number": tail(),
        **{
            name: timestamp_field(name)
            for name in ("actual_departure", "actual_arrival")
        },
        **{
            name: integer_field(name)
            for name in ("taxi_out_minutes", "taxi_in_minutes")
        },
    }
    return TypedFeed(
        TRACKING,
        read_fields(tracking, fields),
        ["ingest_seq"],
        ["provider", "flight_date"],
    )


def identify_by_number_or_callsign(tracks: DataFrame, airlines: DataFrame) -> DataFrame:
    """Resolve each track's leg by carrier and flight number (EXPLICIT), falling back to callsign (CALLSIGN).

    A callsign must be the ICAO code of exactly one valid airline followed by the flight number. `method` and
    `flight_id` are null when neither rule matches.
    """
    icao_prefix = F.when(
        F.col("callsign").rlike(r"\A[A-Z]{3}[0-9]+\z"), F.substring("callsign", 1, 3)
    )
    icao_lookup = filter_unique_keys(
        filter_valid(airlines), ["icao_code"], ["airline_code"]
    )
    tracks = tracks.withColumn("_prefix", icao_prefix)
    tracks = lookup_join(
        tracks,
        icao_lookup,
        {"_prefix": "icao_code"},
        {"_owner": "airline_code"},
        hot_keys=True,
    )
    has_explicit_key = F.isnotnull("carrier_code") & F.isnotnull("flight_number")
    match_method = F.when(has_explicit_key, "EXPLICIT").when(
        F.isnotnull("_owner"), "CALLSIGN"
    )
    tracks = tracks.withColumn(
        "method", F.when(F.isnotnull("flight_date"), match_method)
    )

    is_explicit = F.col("method") == "EXPLICIT"
    is_callsign = F.col("method") == "CALLSIGN"
    leg_columns = {
        "carrier_code": F.when(is_explicit, F.col("carrier_code")).when(
            is_callsign, F.col("_owner")
        ),
        "flight_number": F.when(is_explicit, F.col("flight_number")).when(
            is_callsign, F.substr("callsign", F.lit(4))
        ),
    }
    return (
        tracks.withColumns(leg_columns)
        .withColumn("flight_id", flight_id())
        .drop("_prefix", "_owner")
    )


def get_single_leg_tail_days(schedule_records: DataFrame) -> DataFrame:
    """Return the leg for each tail number and date that has exactly one scheduled leg."""
    return filter_unique_keys(
        schedule_records, TAIL_DAY_KEY, ["flight_id", "carrier_code", "flight_number"]
    )


def resolve_flight_identity(
    tracks: DataFrame, airlines: DataFrame, schedule_records: DataFrame
) -> DataFrame:
    """Resolve each track's leg by flight number or callsign, then by its aircraft's only leg that day (TAIL), else NONE."""
    tracks = identify_by_number_or_callsign(tracks, airlines)
    needs_tail_lookup = (
        F.isnull("method") & F.isnotnull("tail_number") & F.isnotnull("flight_date")
    )
    unresolved_df = tracks.filter(needs_tail_lookup).drop(
        "flight_id", "carrier_code", "flight_number"
    )
    tail_joined_df = lookup_join(
        unresolved_df,
        get_single_leg_tail_days(schedule_records),
        TAIL_DAY_KEY,
        hot_keys=True,
    )
    tail_joined_df = tail_joined_df.withColumn(
        "method", F.when(F.isnotnull("flight_id"), "TAIL")
    )
    return (
        tracks.filter(~needs_tail_lookup)
        .unionByName(tail_joined_df)
        .fillna({"method": "NONE"})
    )


def pivot_tracks(tracks: DataFrame, keys: Sequence[str] = ("flight_id",)) -> DataFrame:
    """Pivot tracks to one row per resolved leg, with each provider's most recently ingested report."""
    return pivot_latest(tracks, keys, "provider", PROVIDERS, TRACK_VALUE_COLUMNS)


def join_flight_sources(
    schedule_records: DataFrame, movements: DataFrame, tracks: DataFrame
) -> DataFrame:
    """Enrich each scheduled leg with actual times and durations from the pivoted movements and tracks.

    Departure and arrival are resolved independently, each from the highest-priority source with a value. Minutes
    are truncated toward zero, and a duration that overflows its column type is null.
    """
    legs = schedule_records.join(movements, "flight_id", "left").join(
        tracks, "flight_id", "left"
    )

    def get_provider_columns(field_name: str) -> dict[str, Column]:
        return {
            provider: F.col(report_of(provider))[field_name] for provider in PROVIDERS
        }

    oooi_ts = {
        message_type: F.col(report_of(message_type))["message_ts"]
        for message_type in MESSAGE_TYPES
    }
    departure, departure_source = coalesce_with_source(
        {AIRLINE_SOURCE: oooi_ts["OUT"], **get_provider_columns("actual_departure")}
    )
    arrival, arrival_source = coalesce_with_source(
        {AIRLINE_SOURCE: oooi_ts["IN"], **get_provider_columns("actual_arrival")}
    )
    source_flags = {
        provider: F.isnotnull(report_of(provider)) for provider in PROVIDERS
    }
    source_flags |= {
        AIRLINE_SOURCE: F.coalesce(*map(report_of, MESSAGE_TYPES)).isNotNull(),
        "SCHEDULE": F.lit(True),
    }
    return legs.withColumns(
        {
            "actual_departure_ts": departure,
            "actual_departure_source": departure_source,
            "actual_arrival_ts": arrival,
            "actual_arrival_source": arrival_source,
            "delay_minutes": elapsed_minutes(
                "scheduled_departure_ts", departure
            ).try_cast("int"),
            "taxi_out_minutes": taxi_minutes(
                oooi_ts["OUT"],
                oooi_ts["OFF"],
                [*get_provider_columns("taxi_out_minutes").values()],
            ),
            "taxi_in_minutes": taxi_minutes(
                oooi_ts["ON"],
                oooi_ts["IN"],
                [*get_provider_columns("taxi_in_minutes").values()],
            ),
            "block_hours": elapsed_hours(departure, arrival, 6),
            **derive_status_flags(),
            "source_system": concat_matching_labels(
                dict(sorted(source_flags.items())), ","
            ),
        }
    ).drop(*map(report_of, (*MESSAGE_TYPES, *PROVIDERS)), "status")


def read_flight_feeds(
    schedule: DataFrame, movements: DataFrame, tracking: DataFrame
) -> list[TypedFeed]:
    return [read_schedule(schedule), read_movements(movements), read_tracks(tracking)]


def consolidate_flights(
    schedule: TypedFeed,
    movements: TypedFeed,
    tracking: TypedFeed,
    airlines: DataFrame,
    airports: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Return one row per scheduled leg, plus rejects for displaced legs and actuals with no scheduled leg.

    Two legs with the same carrier, flight number and date share a flight id even if their routes differ; the
    one ingested last displaces the other. A row never affects results outside its own flight date.
    """
    scheduled = write_scratch_table(schedule.records())
    tracks = resolve_flight_identity(tracking.complete_rows(), airlines, scheduled)
    legs = join_flight_sources(scheduled, pivot_oooi(movements), pivot_tracks(tracks))
    rejects = [
        _get_displaced_rejects(schedule, scheduled),
        _get_unscheduled_rejects(MOVEMENTS, movements.complete_rows(), scheduled),
        _get_unscheduled_rejects(TRACKING, tracks, scheduled),
    ]
    return validate_flight_codes(legs, airlines, airports), reduce(
        DataFrame.unionByName, rejects
    )


def slv_flight_operations(
    raw_schedule: DataFrame,
    raw_movements: DataFrame,
    raw_tracking: DataFrame,
    airlines: DataFrame,
    airports: DataFrame,
) -> ConsolidatedFeed:
    """Build consolidated legs from the full feeds. Rows missing required fields are also rejected."""
    feeds = read_flight_feeds(raw_schedule, raw_movements, raw_tracking)

    def build_records_and_rejects() -> tuple[DataFrame, DataFrame]:
        parsed_feeds = run_in_parallel(
            airlines.sparkSession, *[feed.parsed_once for feed in feeds]
        )
        legs, unmatched_df = consolidate_flights(*parsed_feeds, airlines, airports)
        return legs, reduce(
            DataFrame.unionByName,
            [feed.rejects() for feed in parsed_feeds],
            unmatched_df,
        )

    return ConsolidatedFeed(
        lambda: build_records_and_rejects()[0], build_records_and_rejects
    )


def _get_displaced_rejects(schedule: TypedFeed, scheduled: DataFrame) -> DataFrame:
    joined_df = lookup_join(
        schedule.complete_rows(),
        scheduled,
        ["flight_id"],
        {"kept_route_id": "route_id"},
    )
    return to_reject_rows(
        joined_df.filter(F.col("route_id") != F.col("kept_route_id")),
        SCHEDULE,
        "displaced by another route",
    )


def _get_unscheduled_rejects(
    feed_name: str, actuals: DataFrame, scheduled: DataFrame
) -> DataFrame:
    unmatched_df = lookup_join(
        actuals,
        scheduled,
        ["flight_id"],
        [],
        how="left_anti",
        scatter_nulls_by="ingest_seq",
    )
    return to_reject_rows(unmatched_df, feed_name, "no scheduled leg")
