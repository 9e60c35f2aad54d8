"""Lookup queries that resolve a row's flight, route or aircraft, or fall back to an UNKNOWN dimension member."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.model import gold, silver
from skyledger.operators.lookups import (
    add_exists_flag,
    lookup_via_bridge,
    fill_unknown_keys,
)
from skyledger.plans.gold.dimensions import (
    add_unknown_member,
    aircraft_versions,
    with_airport_keys,
)
from skyledger.plans.gold.flights import with_dimension_keys
from skyledger.plans.gold.views import with_codes
from skyledger.plans.silver.flights import (
    read_schedule,
    read_tracks,
    resolve_flight_identity,
)
from skyledger.plans.silver.layer import SilverLayer
from skyledger.queries.loading import (
    FLIGHT_DIMENSIONS,
    ROUTE_DIMENSIONS,
    SECOND_LOAD_TS,
    build_temp_warehouse,
)
from skyledger.reports.fleet import join_aircraft_as_of
from skyledger.session import run_in_parallel, materialize
from skyledger.sources.feeds import SCHEDULE, TRACKING


def resolve_track_identity(spark: SparkSession, input_location: str) -> DataFrame:
    """Resolve each tracking row's flight from its own columns, callsign or tail number, and flag scheduled flights."""
    source = SilverLayer(spark, input_location)
    legs_df = read_schedule(source.feeds.read(SCHEDULE)).records()
    legs_df = materialize(
        legs_df.select(
            "flight_id", "carrier_code", "flight_number", "tail_number", "flight_date"
        )
    )
    tracks_df = read_tracks(source.feeds.read(TRACKING)).rows
    tracks_df = resolve_flight_identity(
        tracks_df, source.records(silver.AIRLINE), legs_df
    )
    resolved_df = tracks_df.select(
        "ingest_seq",
        "flight_date",
        "method",
        "carrier_code",
        "flight_number",
        "flight_id",
    )
    return add_exists_flag(resolved_df.distinct(), legs_df, ["flight_id"], "scheduled")


def route_key_via_bridge(spark: SparkSession, input_location: str) -> DataFrame:
    """Look up each flight's route in a dimension without route IDs, bridging on the Silver route's airport pair."""
    warehouse, source = build_temp_warehouse(spark, input_location, *ROUTE_DIMENSIONS)
    join_keys = ["origin_airport_key", "destination_airport_key"]
    code_cols = ["origin_airport_code", "destination_airport_code"]
    dim_df = with_codes(warehouse, warehouse.read(gold.DIM_ROUTE), code_cols)
    dim_df = dim_df.select(*join_keys, "route_key", *code_cols, "route_distance_miles")
    bridge_df = with_airport_keys(warehouse, source.records(silver.ROUTE))
    bridge_df = bridge_df.select(
        "route_id", *join_keys, F.lit(True).alias("route_in_silver")
    )
    joined_df = lookup_via_bridge(
        source.flights().select("flight_id", "route_id"),
        bridge_df,
        dim_df,
        ["route_id"],
        join_keys,
    )
    return joined_df.drop(*join_keys).fillna({"route_in_silver": False})


def unknown_member_keys(spark: SparkSession, input_location: str) -> DataFrame:
    """Return each flight's dimension keys, with -1 for failed lookups, and the codes those keys resolve to."""
    warehouse, source = build_temp_warehouse(spark, input_location, *FLIGHT_DIMENSIONS)
    run_in_parallel(
        spark,
        *[
            partial(add_unknown_member, warehouse, spec, SECOND_LOAD_TS)
            for spec in FLIGHT_DIMENSIONS
        ],
    )
    key_cols = [
        "airline_key",
        "aircraft_key",
        "route_key",
        "origin_airport_key",
        "destination_airport_key",
    ]
    code_cols = [
        "airline_code",
        "tail_number",
        "route_id",
        "origin_airport_code",
        "destination_airport_code",
    ]
    fact_df = with_dimension_keys(warehouse, source.flights()).select(
        "flight_id", *key_cols
    )
    return with_codes(warehouse, fill_unknown_keys(fact_df, key_cols), code_cols)


def aircraft_as_of_backdated(spark: SparkSession, input_location: str) -> DataFrame:
    """Join each flight to its aircraft version as of the flight date.

    Each aircraft's first version is backdated so that earlier flights also match.
    """
    source = SilverLayer(spark, input_location)
    return join_aircraft_as_of(
        source.flights(), aircraft_versions(source.aircraft_states())
    )
