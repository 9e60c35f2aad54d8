"""Data quality checks for the feeds, Silver flights and fact tables. Failures are reported, never raised."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.temporal import date_key, parse_date
from skyledger.functions.text import map_domain, parse_decimal, parse_int
from skyledger.model import gold, silver
from skyledger.model.spec import TableSpec
from skyledger.operators import assertions
from skyledger.operators.assertions import ColumnRule, ForeignKey
from skyledger.operators.lookups import (
    EFFECTIVE_START,
    lookup_join,
    lookup_as_of,
    lookup_role_playing_keys,
)
from skyledger.operators.quality import filter_valid
from skyledger.plans.acceptance import check_constraints, check_flight_fact
from skyledger.plans.gold import utilization
from skyledger.plans.gold.dimensions import aircraft_versions
from skyledger.plans.gold.flights import merge_key
from skyledger.plans.silver.flights import (
    current_flights,
    read_movements,
    read_schedule,
)
from skyledger.plans.silver.history import CANCELLED_CODES
from skyledger.plans.silver.layer import SilverLayer
from skyledger.plans.silver.maintenance import read_work_orders
from skyledger.plans.silver.subscriptions import read_subscriptions
from skyledger.queries.loading import (
    FIRST_LOAD_TS,
    FLEET_DIMENSIONS,
    FLIGHT_DIMENSIONS,
    updated_before,
    build_temp_warehouse,
)
from skyledger.reports import feeds as feed_reports
from skyledger.sources.feeds import (
    ARCHIVE,
    FLIGHT_REVISIONS,
    MOVEMENTS,
    SCHEDULE,
    SUBSCRIPTIONS,
    WORK_ORDERS,
    FeedReader,
)
from skyledger.sources.warehouse import scan_table

FLIGHT_KEY_COLUMNS = (
    "flight_id",
    "schedule_id",
    "tail_number",
    "route_id",
    "flight_date",
    "dq_valid_flag",
)


def _build_archive_rule(
    column: str, parse: Callable[[Column], Column] | None = None
) -> ColumnRule:
    column_spec = silver.FLIGHT_HISTORY.column(column)
    return ColumnRule(
        column_spec.required and column_spec.default is None, column_spec.length, parse
    )


# Constraints each raw archive column must satisfy to conform to the Silver schema.
ARCHIVE_RULES = {
    "legacy_flight_id": _build_archive_rule("history_id"),
    "carrier_code": _build_archive_rule("carrier_code"),
    "origin_airport_code": _build_archive_rule("origin_airport_code"),
    "destination_airport_code": _build_archive_rule("destination_airport_code"),
    "route_id": _build_archive_rule("route_id"),
    "data_source": _build_archive_rule("data_source"),
    "flight_date": _build_archive_rule("flight_date", parse_date),
    "delay_minutes": _build_archive_rule("delay_minutes", parse_int),
    "load_factor": _build_archive_rule(
        "load_factor", partial(parse_decimal, precision=5, scale=2)
    ),
    "cancelled": _build_archive_rule(
        "cancelled_flag", lambda text: map_domain(F.upper(text), CANCELLED_CODES)
    ),
}


def flight_fact_test_suite(spark: SparkSession, input_location: str) -> DataFrame:
    """Load the current flights, then run the flight fact's eleven acceptance checks on the stored tables."""
    warehouse, _ = build_temp_warehouse(
        spark,
        input_location,
        gold.DIM_DATE,
        *FLIGHT_DIMENSIONS,
        gold.FACT_FLIGHT_OPERATIONS,
    )
    return check_flight_fact(spark, input_location, warehouse.gold)


def feed_row_accounting(spark: SparkSession, input_location: str) -> DataFrame:
    """Reconcile raw row counts with their Silver outcomes for the eight large keyed feeds."""
    silver_layer = SilverLayer(spark, input_location)
    specs = (
        silver.AIRCRAFT,
        silver.FLIGHT_EVENTS,
        silver.CUSTOMER,
        silver.SUBSCRIPTION,
        silver.FLIGHT_HISTORY,
    )
    movements = read_movements(silver_layer.feeds.read(MOVEMENTS))
    orders = read_work_orders(silver_layer.feeds.read(WORK_ORDERS))
    return feed_reports.feed_row_accounting(
        [*map(silver_layer.build, specs), silver_layer.schedule(), movements, orders]
    )


def flight_id_collisions(spark: SparkSession, input_location: str) -> DataFrame:
    """Find scheduled legs that share a flight id but differ in route. Consolidation keeps only one of them."""
    return feed_reports.find_flight_id_collisions(
        read_schedule(FeedReader(spark, input_location).read(SCHEDULE))
    )


def assert_not_null(
    spark: SparkSession,
    input_location: str,
    table: str = FLIGHT_REVISIONS,
    columns: Sequence[str] = FLIGHT_KEY_COLUMNS,
) -> DataFrame:
    """Check `columns` of `table` for nulls and report PASS or FAIL for each."""
    return assertions.assert_not_null(
        scan_table(spark, input_location, table), table, columns
    )


def null_key_profile(spark: SparkSession, input_location: str) -> DataFrame:
    """Count, per flight date, the fact rows that would get a null dimension key or schedule id if loaded now."""
    silver_layer = SilverLayer(spark, input_location)
    airport_roles = {
        "origin": "origin_airport_code",
        "destination": "destination_airport_code",
    }
    airlines_df = silver_layer.valid(silver.AIRLINE)
    routes_df = silver_layer.valid(silver.ROUTE)
    df = lookup_join(
        silver_layer.flights(),
        airlines_df,
        {"carrier_code": "airline_code"},
        ["airline_code"],
        hot_keys=True,
    )
    df = lookup_join(df, routes_df, ["route_id"], {"route": "route_id"}, hot_keys=True)
    df = lookup_role_playing_keys(
        df,
        silver_layer.valid(silver.AIRPORT),
        "airport_code",
        "airport_code",
        airport_roles,
    )
    df = lookup_as_of(
        df,
        aircraft_versions(silver_layer.aircraft_states()),
        ["tail_number"],
        "flight_date",
        [EFFECTIVE_START],
    )
    null_count_cols = {
        "null_airline_keys": "airline_code",
        "null_route_keys": "route",
        "null_origin_keys": "origin",
        "null_destination_keys": "destination",
        "null_aircraft_keys": EFFECTIVE_START,
        "null_schedule_ids": "schedule_id",
    }
    profile_df = assertions.profile_null_keys(
        df.withColumn("date_key", date_key("flight_date")),
        ["date_key"],
        null_count_cols,
    )
    return profile_df.withColumnsRenamed(
        {"row_count": "flight_count", "complete_rows": "complete_flights"}
    )


def duplicate_keys(spark: SparkSession, input_location: str) -> DataFrame:
    """Find flight ids stored more than once, and schedule ids shared by several flights on the same date."""
    silver_layer = SilverLayer(spark, input_location)
    flight_keys_df = silver_layer.revisions().select(
        "flight_id", F.lit(None).cast("date")
    )
    schedule_keys_df = silver_layer.flights().select("schedule_id", "flight_date")

    def find_duplicates(key_name: str, keys_df: DataFrame) -> DataFrame:
        keys_df = keys_df.toDF("key_value", "key_date")
        return assertions.find_duplicate_keys(keys_df, keys_df.columns).select(
            F.lit(key_name).alias("key_name"), "*"
        )

    return find_duplicates("flight_id", flight_keys_df).unionByName(
        find_duplicates("schedule_date", schedule_keys_df)
    )


def orphan_keys(spark: SparkSession, input_location: str) -> DataFrame:
    """Find foreign keys in flights, events and work orders that match no Silver parent row, valid or invalid."""
    silver_layer = SilverLayer(spark, input_location)

    def build_foreign_key(column: str, parent: TableSpec) -> ForeignKey:
        return ForeignKey(
            column, silver_layer.build(parent).complete_rows(), parent.key[0]
        )

    tail_fk = build_foreign_key("tail_number", silver.AIRCRAFT)
    flight_fks = {
        "flight_carrier": build_foreign_key("carrier_code", silver.AIRLINE),
        "flight_origin": build_foreign_key("origin_airport_code", silver.AIRPORT),
        "flight_destination": build_foreign_key(
            "destination_airport_code", silver.AIRPORT
        ),
        "flight_route": build_foreign_key("route_id", silver.ROUTE),
        "flight_tail": tail_fk,
    }
    event_fks = {
        "event_type": build_foreign_key("event_type_code", silver.EVENT_TYPE),
        "event_flight": ForeignKey("flight_id", silver_layer.revisions(), "flight_id"),
    }
    orders_df = read_work_orders(silver_layer.feeds.read(WORK_ORDERS)).records()
    return (
        assertions.orphan_keys(silver_layer.flights(), flight_fks)
        .unionByName(
            assertions.orphan_keys(
                silver_layer.records(silver.FLIGHT_EVENTS), event_fks
            )
        )
        .unionByName(assertions.orphan_keys(orders_df, {"work_order_tail": tail_fk}))
    )


def aircraft_version_misses(spark: SparkSession, input_location: str) -> DataFrame:
    """Find flights with no aircraft version on their date, because the tail is unknown or was registered later."""
    silver_layer = SilverLayer(spark, input_location)
    versions_df = aircraft_versions(silver_layer.aircraft_states())
    misses_df = assertions.find_as_of_misses(
        silver_layer.flights(), versions_df, "tail_number", "flight_date"
    )
    columns = [
        "flight_id",
        "tail_number",
        "flight_date",
        "reason",
        "first_version_date",
    ]
    return misses_df.select(*columns).replace("UNKNOWN_KEY", "UNKNOWN_TAIL", ["reason"])


def version_range_violations(spark: SparkSession, input_location: str) -> DataFrame:
    """Count overlaps, gaps, inverted ranges and missing or multiple open-ended terms per customer and product."""
    terms_df = (
        read_subscriptions(FeedReader(spark, input_location).read(SUBSCRIPTIONS))
        .records()
        .dropna(subset=["start_date"])
    )
    key_cols = ["customer_id", "product_code"]
    return assertions.count_version_violations(
        terms_df, key_cols, "subscription_id", start="start_date", end="end_date"
    )


def aircraft_dimension_checks(spark: SparkSession, input_location: str) -> DataFrame:
    """Load the aircraft dimension and check its version ranges, keys, nulls and lengths."""
    warehouse, _ = build_temp_warehouse(spark, input_location, *FLEET_DIMENSIONS)
    return check_constraints(warehouse, gold.DIM_AIRCRAFT).drop("table_name")


def dedup_ties(spark: SparkSession, input_location: str) -> DataFrame:
    """Find flight ids and merge keys with several revisions tied on the latest update timestamp."""
    key_map = F.create_map(
        F.lit("flight_id"), "flight_id", F.lit("merge_key"), merge_key()
    )
    valid_df = filter_valid(FeedReader(spark, input_location).read(FLIGHT_REVISIONS))
    keyed_df = valid_df.select("*", F.explode(key_map).alias("key_name", "key_value"))
    ties_df = assertions.find_dedup_ties(
        keyed_df, ["key_name", "key_value"], "updated_ts", "ingest_seq", "delay_minutes"
    )
    return ties_df.withColumnsRenamed(
        {"winner": "winning_ingest_seq", "differs": "delay_differs"}
    )


def merge_conflicts(spark: SparkSession, input_location: str) -> DataFrame:
    """Find merge keys that are duplicated in the source or the target of the second flight load."""
    revisions_df = FeedReader(spark, input_location).read(FLIGHT_REVISIONS)
    fallback_cols = [
        "carrier_code",
        "origin_airport_code",
        "destination_airport_code",
        "scheduled_departure_ts",
    ]
    fallback_exprs = {
        name: F.when(F.isnull("schedule_id"), F.col(name)) for name in fallback_cols
    }
    target_df = current_flights(
        revisions_df.filter(updated_before(FIRST_LOAD_TS))
    ).withColumns(fallback_exprs)
    source_df = current_flights(revisions_df).withColumns(fallback_exprs)
    return assertions.find_merge_conflicts(
        target_df, source_df, ["schedule_id", "flight_date", *fallback_cols]
    )


def reconcile_daily_hours(spark: SparkSession, input_location: str) -> DataFrame:
    """Find aircraft days whose four hour components include a negative value or do not sum to 24."""
    silver_layer = SilverLayer(spark, input_location)
    flights_df = silver_layer.reusable(
        silver_layer.flights(), utilization.FLIGHT_COLUMNS
    )
    aircraft_days_df = utilization.aircraft_days(
        flights_df, silver_layer.work_orders(), with_effort=False
    )
    return utilization.reconcile_daily_hours(aircraft_days_df)


def contract_violations(spark: SparkSession, input_location: str) -> DataFrame:
    """Count, per archive column, the raw values that violate its null, length or type constraint."""
    archive_df = (
        FeedReader(spark, input_location)
        .read(ARCHIVE)
        .drop("source_system", "ingested_ts")
    )
    return assertions.count_contract_violations(archive_df.distinct(), ARCHIVE_RULES)
