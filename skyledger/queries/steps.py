"""Individual load steps exposed as standalone queries, for previewing merges and tracing metrics to their inputs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.measures import concat_sources, otp_percentage
from skyledger.model import gold, silver
from skyledger.operators import merge
from skyledger.operators.conform import apply_defaults, apply_mapping, conform_types
from skyledger.operators.dedup import dedup_latest, top_contributor
from skyledger.operators.lookups import (
    END,
    EFFECTIVE_START,
    add_exists_flag,
    lookup_as_of,
    lookup_surrogate_key,
    lookup_role_playing_keys,
)
from skyledger.operators.quality import (
    REJECT_REASON_COL,
    VALID_FLAG_COL,
    ValidationError,
    apply_dq_rules,
    dq_gate,
    filter_valid,
    is_invalid,
)
from skyledger.operators.versions import (
    CURRENT_FLAG_COL,
    add_effective_ranges,
    classify_scd2_changes,
)
from skyledger.plans.gold import utilization
from skyledger.plans.gold.dimensions import AIRCRAFT_ATTRIBUTES, aircraft_versions
from skyledger.plans.gold.events import resolve_parent_flight
from skyledger.plans.gold.flights import merge_key
from skyledger.plans.gold.history import with_history_keys
from skyledger.plans.gold.route_performance import aggregate_route_daily_counts
from skyledger.plans.loads import append_new, clustered, upsert
from skyledger.plans.silver import flights, maintenance
from skyledger.plans.silver.layer import SilverLayer
from skyledger.plans.silver.masters import aircraft_column_mapping
from skyledger.queries.loading import (
    FIRST_LOAD_TS,
    ROUTE_DIMENSIONS,
    SECOND_LOAD_TS,
    iter_load_batches,
    updated_before,
    build_temp_warehouse,
)
from skyledger.session import materialize
from skyledger.sources.feeds import (
    FLIGHT_REVISIONS,
    MOVEMENTS,
    REVISION_ORDER,
    WORK_LINES,
    FeedReader,
)
from skyledger.sources.warehouse import scan_table

_ENDS = ("origin_airport_code", "destination_airport_code")


def flight_revisions(spark: SparkSession, input_location: str) -> DataFrame:
    """Read all stored flight revisions by table name from a layer chosen at runtime."""
    return scan_table(spark, input_location, FLIGHT_REVISIONS)


def valid_flight_revisions(spark: SparkSession, input_location: str) -> DataFrame:
    """Return the revisions eligible for Gold, excluding those whose validity flag is false or null."""
    return filter_valid(flight_revisions(spark, input_location))


def gate_decisions(spark: SparkSession, input_location: str) -> DataFrame:
    """Return the DQ gate result for all flight rows and for valid rows only. A single invalid row fails the gate."""
    revisions = flight_revisions(spark, input_location)
    decisions = []
    for name, df in {
        "all rows": revisions,
        "valid rows": filter_valid(revisions),
    }.items():
        try:
            dq_gate(df, FLIGHT_REVISIONS)
            decision = "PASSED"
        except ValidationError:
            decision = "REFUSED"
        counts = F.count("*").alias("row_count"), F.count_if(is_invalid()).alias(
            "invalid_count"
        )
        decisions.append(
            df.agg(
                F.lit(name).alias("source"), *counts, F.lit(decision).alias("decision")
            )
        )
    return reduce(DataFrame.union, decisions)


def latest_per_merge_key(spark: SparkSession, input_location: str) -> DataFrame:
    """Return the latest valid revision per merge key (schedule ID, falling back to flight ID)."""
    keyed_df = valid_flight_revisions(spark, input_location).withColumn(
        "merge_key", merge_key()
    )
    return dedup_latest(keyed_df, ["merge_key"], REVISION_ORDER).select(
        "merge_key", "flight_id", *REVISION_ORDER
    )


def stored_silver_flights(spark: SparkSession, input_location: str) -> DataFrame:
    """Write the first load's flights to Silver, overwrite them with all flights, and return the table."""
    warehouse, source = build_temp_warehouse(spark, input_location)
    table = warehouse.table(silver.FLIGHT_OPERATIONS)
    table.write(
        clustered(
            table,
            flights.current_flights(
                source.revisions().filter(updated_before(FIRST_LOAD_TS))
            ),
        )
    )
    table.overwrite(clustered(table, source.flights()))
    return table.read()


def _build_flight_merge(spark: SparkSession, input_location: str) -> DataFrame:
    revisions = flight_revisions(spark, input_location)
    columns = ["flight_id", "flight_date", "delay_minutes"]
    target_df = flights.current_flights(revisions.filter(updated_before(FIRST_LOAD_TS)))
    updates_df = flights.current_flights(
        revisions.filter(~updated_before(FIRST_LOAD_TS))
    )
    target_df = target_df.select(*columns, *silver.FLIGHT_OPERATIONS.stamps)
    return merge.merge_upsert(
        target_df, updates_df.select(*columns), ["flight_id"], carry=["created_ts"]
    )


def flight_merge_preview(spark: SparkSession, input_location: str) -> DataFrame:
    """Preview the upsert of flights revised since the first load, with each row's merge action."""
    return _build_flight_merge(spark, input_location).drop(
        *silver.FLIGHT_OPERATIONS.stamps
    )


def flight_merge_times(spark: SparkSession, input_location: str) -> DataFrame:
    """Return the created and updated timestamps each flight would have after the previewed upsert."""
    audit_columns = silver.FLIGHT_OPERATIONS.stamps
    audited_df = merge.stamp_audit_columns(
        _build_flight_merge(spark, input_location), SECOND_LOAD_TS, *audit_columns
    )
    return audited_df.select("flight_id", merge.MERGE_ACTION_COL, *audit_columns)


def flight_merge_counts(spark: SparkSession, input_location: str) -> DataFrame:
    """Count the flights that the previewed upsert would insert and update per flight date."""
    return (
        _build_flight_merge(spark, input_location)
        .groupBy("flight_date")
        .agg(*merge.merge_count_aggregates())
    )


def schedule_merge_preview(spark: SparkSession, input_location: str) -> DataFrame:
    """Return each flight's merge action and matched target row when merging on schedule ID or the fallback key."""
    valid_df = valid_flight_revisions(spark, input_location)
    fallback_keys = ["flight_date", "carrier_code", *_ENDS, "scheduled_departure_ts"]

    def deduplicate(revisions: DataFrame) -> DataFrame:
        latest_df = dedup_latest(revisions, [merge_key()], REVISION_ORDER)
        return materialize(latest_df.select("flight_id", "schedule_id", *fallback_keys))

    target_df = deduplicate(
        valid_df.filter(updated_before(FIRST_LOAD_TS))
    ).withColumnRenamed("flight_id", "stored_flight_id")
    changes_df = merge.classify_changes_with_fallback(
        target_df,
        deduplicate(valid_df),
        "schedule_id",
        fallback_keys,
        ["stored_flight_id"],
    )
    return changes_df.select(
        "flight_id", "schedule_id", merge.MERGE_ACTION_COL, "stored_flight_id"
    )


def overwritten_customers(spark: SparkSession, input_location: str) -> DataFrame:
    """Return each customer's surrogate key and name after the second load, alongside the first load's values."""
    warehouse, source = build_temp_warehouse(spark, input_location)
    table = warehouse.table(gold.DIM_CUSTOMER)
    snapshots = []
    for batch_df, load_ts in iter_load_batches(source, silver.CUSTOMER):
        upsert(table, filter_valid(batch_df), load_ts)
        snapshots.append(
            materialize(
                table.read().select("customer_id", "customer_key", "customer_name")
            )
        )
    return snapshots[1].join(
        snapshots[0].toDF("customer_id", "stored_key", "stored_name"),
        "customer_id",
        "left",
    )


def aircraft_merge_preview(spark: SparkSession, input_location: str) -> DataFrame:
    """The aircraft versions that the second load would insert, expire or confirm."""
    states = materialize(SilverLayer(spark, input_location).aircraft_states())
    in_first_load = F.col(EFFECTIVE_START) < FIRST_LOAD_TS.date()
    tracked_columns = ["operator_airline_code", *AIRCRAFT_ATTRIBUTES]
    target_df = aircraft_versions(states.filter(in_first_load))
    changes_df = classify_scd2_changes(
        target_df,
        states.filter(~in_first_load),
        "tail_number",
        tracked_columns,
        carry=[],
    )
    return changes_df.select(
        "tail_number", EFFECTIVE_START, END, CURRENT_FLAG_COL, merge.MERGE_ACTION_COL
    )


def registry_state_ranges(spark: SparkSession, input_location: str) -> DataFrame:
    """Return the effective date range of each daily registry state per tail number, including unchanged states."""
    ranges = add_effective_ranges(
        SilverLayer(spark, input_location).aircraft_states(), "tail_number"
    )
    return ranges.select("tail_number", EFFECTIVE_START, END, CURRENT_FLAG_COL)


def appended_events(spark: SparkSession, input_location: str) -> DataFrame:
    """Return the append-only event table after two loads of valid events, keeping the first-loaded row per ID."""
    warehouse, source = build_temp_warehouse(spark, input_location)
    table = warehouse.table(silver.FLIGHT_EVENTS)
    for batch_df, load_ts in iter_load_batches(source, silver.FLIGHT_EVENTS):
        append_new(table, filter_valid(batch_df), load_ts)
    return table.read().select("event_id", "flight_id", "event_timestamp", "created_ts")


def mapped_aircraft(spark: SparkSession, input_location: str) -> DataFrame:
    """Map valid Silver aircraft to the aircraft dimension's columns."""
    return apply_mapping(
        SilverLayer(spark, input_location).valid(silver.AIRCRAFT),
        aircraft_column_mapping(),
    )


def conformed_flights(spark: SparkSession, input_location: str) -> DataFrame:
    """Conform the upstream flights to the Silver table's schema: columns, column order and types."""
    return conform_types(
        SilverLayer(spark, input_location).flights(), silver.FLIGHT_OPERATIONS
    )


def planned_flights(spark: SparkSession, input_location: str) -> DataFrame:
    """Build Silver flights from the schedule alone, filling missing columns with their defaults."""
    spec = silver.FLIGHT_OPERATIONS
    planned_df = (
        SilverLayer(spark, input_location)
        .schedule()
        .records()
        .withColumns(flights.derive_status_flags())
    )
    columns = [
        "scheduled_departure_ts",
        "actual_departure_ts",
        "cancelled_flag",
        "diverted_flag",
        *spec.stamps,
    ]
    return apply_defaults(planned_df, spec, SECOND_LOAD_TS).select(
        "flight_id", *columns
    )


def implausible_flights(spark: SparkSession, input_location: str) -> DataFrame:
    """Return the current flights, flagging those with inconsistent times, airports or status."""
    rules = {
        "arrives before it departs": F.col("actual_arrival_ts")
        < F.col("actual_departure_ts"),
        "cancelled but departed": F.col("cancelled_flag")
        & F.isnotnull("actual_departure_ts"),
        "returns to its origin": F.col(_ENDS[0]) == F.col(_ENDS[1]),
    }
    return apply_dq_rules(
        SilverLayer(spark, input_location).flights().drop(REJECT_REASON_COL), rules
    ).select("flight_id", VALID_FLAG_COL, REJECT_REASON_COL)


def revalidated_flights(spark: SparkSession, input_location: str) -> DataFrame:
    """Return the current flights, flagging those whose carrier or airports are missing from the latest master data."""
    source = SilverLayer(spark, input_location)
    master_dfs = map(source.records, (silver.AIRLINE, silver.AIRPORT))
    return flights.validate_flight_codes(
        source.flights().drop(REJECT_REASON_COL), *master_dfs
    ).select("flight_id", VALID_FLAG_COL, REJECT_REASON_COL)


def flight_airline_keys(spark: SparkSession, input_location: str) -> DataFrame:
    """Look up each flight's airline surrogate key, which is null if the carrier is not in the dimension."""
    warehouse, source = build_temp_warehouse(spark, input_location, gold.DIM_AIRLINE)
    flights_df = source.flights().select("flight_id", "carrier_code")
    return lookup_surrogate_key(
        flights_df,
        warehouse.members(gold.DIM_AIRLINE),
        {"carrier_code": "airline_code"},
        "airline_key",
    )


def flight_countries(spark: SparkSession, input_location: str) -> DataFrame:
    """Look up each flight's origin and destination countries, using airports as a role-playing dimension."""
    source = SilverLayer(spark, input_location)
    roles = dict(zip(("origin_country", "destination_country"), _ENDS))
    enriched_df = lookup_role_playing_keys(
        source.flights(), source.valid(silver.AIRPORT), "airport_code", "country", roles
    )
    return enriched_df.select("flight_id", *roles)


def flight_aircraft_versions(spark: SparkSession, input_location: str) -> DataFrame:
    """Look up the effective date range and operator of each flight's aircraft version as of the flight date."""
    source = SilverLayer(spark, input_location)
    flights_df = source.flights().select("flight_id", "tail_number", "flight_date")
    versions = aircraft_versions(source.aircraft_states())
    return lookup_as_of(
        flights_df,
        versions,
        ["tail_number"],
        "flight_date",
        [EFFECTIVE_START, END, "operator_airline_code"],
    )


def flights_on_known_routes(spark: SparkSession, input_location: str) -> DataFrame:
    """Flag whether each flight's route exists in Silver, regardless of the route's validity."""
    source = SilverLayer(spark, input_location)
    flights_df = source.flights().select("flight_id", "route_id")
    return add_exists_flag(
        flights_df, source.records(silver.ROUTE), ["route_id"], "route_in_silver"
    )


def event_parent_flights(spark: SparkSession, input_location: str) -> DataFrame:
    """Look up each valid event's key in the flight fact table, which is null until the flight is loaded."""
    warehouse, source = build_temp_warehouse(
        spark, input_location, gold.FACT_FLIGHT_OPERATIONS
    )
    events = source.reusable(
        source.valid(silver.FLIGHT_EVENTS), ["event_id", "flight_id"]
    )
    return resolve_parent_flight(events, warehouse.read(gold.FACT_FLIGHT_OPERATIONS))


def history_flight_keys(spark: SparkSession, input_location: str) -> DataFrame:
    """Look up each valid archive record's key in the flight fact table, which is null unless the match is unique."""
    tables = (gold.DIM_AIRLINE, *ROUTE_DIMENSIONS, gold.FACT_FLIGHT_OPERATIONS)
    warehouse, source = build_temp_warehouse(spark, input_location, *tables)
    return with_history_keys(warehouse, source.valid(silver.FLIGHT_HISTORY)).select(
        "history_id", "flight_key"
    )


def winning_time_sources(spark: SparkSession, input_location: str) -> DataFrame:
    """Return the feeds that reported each scheduled leg and the feeds selected for its actual times."""
    legs = SilverLayer(spark, input_location).records(silver.FLIGHT_OPERATIONS)
    return legs.select(
        "flight_id", "source_system", "actual_departure_source", "actual_arrival_source"
    )


def leg_movement_times(spark: SparkSession, input_location: str) -> DataFrame:
    """Pivot the last received OUT, OFF, ON and IN times into one row per leg, including unscheduled legs."""
    legs = flights.pivot_oooi(
        flights.read_movements(FeedReader(spark, input_location).read(MOVEMENTS)),
        flights.LEG_KEY,
    )
    time_columns = [
        F.col(flights.report_of(message_type))["message_ts"].alias(
            f"{message_type.lower()}_ts"
        )
        for message_type in flights.MESSAGE_TYPES
    ]
    return legs.select(*flights.LEG_KEY, *time_columns)


def work_order_effort(spark: SparkSession, input_location: str) -> DataFrame:
    """Return the downtime, labor hours, parts count and discrepancy count of each valid work order."""
    source = SilverLayer(spark, input_location)
    lines = maintenance.read_work_lines(source.feeds.read(WORK_LINES))
    orders = source.work_orders().select("maintenance_id", "downtime_hours")
    return maintenance.rollup_work_orders(orders, lines).drop("primary_technician_id")


def lead_technicians(spark: SparkSession, input_location: str) -> DataFrame:
    """Return the technician with the most hours on each work order that has labor lines."""
    lines = maintenance.read_work_lines(
        FeedReader(spark, input_location).read(WORK_LINES)
    )
    effort_by_order = (
        maintenance.aggregate_effort_by_technician(lines)
        .dropna()
        .groupBy("maintenance_id")
    )
    lead_technician = top_contributor("technician_id", "labor_hours")
    return effort_by_order.agg(
        lead_technician.alias("technician_id"),
        F.max("labor_hours").cast("decimal(18,2)").alias("labor_hours"),
    )


def daily_flight_totals(spark: SparkSession, input_location: str) -> DataFrame:
    """Aggregate flight count, block hours and average delay by tail number and flight date."""
    flights_df = (
        SilverLayer(spark, input_location).flights().dropna(subset=["tail_number"])
    )
    return flights_df.groupBy("tail_number", "flight_date").agg(
        *utilization.flight_aggregates()
    )


def daily_maintenance_totals(spark: SparkSession, input_location: str) -> DataFrame:
    """Aggregate downtime, labor hours, parts and discrepancies by tail number and work order open date."""
    orders = SilverLayer(spark, input_location).valid(silver.AIRCRAFT_MAINTENANCE)
    dated_orders = orders.withColumn(
        "opened_on", F.col("maintenance_start_ts").cast("date")
    ).dropna(subset=["opened_on"])
    return dated_orders.groupBy("tail_number", "opened_on").agg(
        *utilization.maintenance_aggregates().values()
    )


def daily_ground_hours(spark: SparkSession, input_location: str) -> DataFrame:
    """Sum idle hours between flights by tail number and flight date, for dates with at least one turnaround."""
    source = SilverLayer(spark, input_location)
    turnarounds = utilization.compute_turnarounds(
        source.flights(), source.work_orders()
    )
    return turnarounds.groupBy("tail_number", "flight_date").agg(
        utilization.ground_hours()
    )


def daily_hours_balance(spark: SparkSession, input_location: str) -> DataFrame:
    """Return the 24-hour breakdown for each aircraft and date, before surrogate key lookups."""
    source = SilverLayer(spark, input_location)
    flights_df = source.reusable(source.flights(), utilization.FLIGHT_COLUMNS)
    daily_df = utilization.aircraft_days(
        flights_df, source.work_orders(), with_effort=False
    )
    return daily_df.select("tail_number", "date_key", *utilization.HOUR_COLUMNS)


def route_day_counts(spark: SparkSession, input_location: str) -> DataFrame:
    """Aggregate flights, delays, cancellations and average delay by route and date, before surrogate key lookups."""
    daily_df = aggregate_route_daily_counts(
        SilverLayer(spark, input_location).flights()
    )
    return daily_df.select(
        "route_id",
        "date_key",
        "flight_count",
        "delay_count",
        "cancel_count",
        "avg_delay_minutes",
    )


def route_on_time_shares(spark: SparkSession, input_location: str) -> DataFrame:
    """Compute each route's on-time percentage across all of its flights."""
    flights_by_route = SilverLayer(spark, input_location).flights().groupBy("route_id")
    return flights_by_route.agg(
        F.count("*").alias("flight_count"), otp_percentage().alias("otp_percentage")
    )


def carrier_sources(spark: SparkSession, input_location: str) -> DataFrame:
    """Return the source systems that contributed to each carrier's flights on each date."""
    flights_by_carrier_date = (
        SilverLayer(spark, input_location)
        .flights()
        .groupBy("carrier_code", "flight_date")
    )
    return flights_by_carrier_date.agg(concat_sources().alias("source_system"))
