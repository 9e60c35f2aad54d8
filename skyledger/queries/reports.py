"""Reports on punctuality, airports, the fleet, the event bus, the archive, subscriptions and networks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.model import silver
from skyledger.plans.gold.dimensions import aircraft_versions
from skyledger.plans.silver.flights import (
    read_movements,
    read_schedule,
    read_tracks,
    resolve_flight_identity,
)
from skyledger.plans.silver.layer import SilverLayer
from skyledger.plans.silver.maintenance import read_work_lines, rollup_work_orders
from skyledger.queries.loading import build_temp_warehouse
from skyledger.reports import (
    airports,
    archive,
    event_bus,
    feeds,
    fleet,
    networks,
    punctuality,
    subscriptions,
)
from skyledger.sources.feeds import (
    EVENTS,
    MOVEMENTS,
    SCHEDULE,
    TRACKING,
    WORK_LINES,
    FeedReader,
)


def on_time_excluding_cancelled(spark: SparkSession, input_location: str) -> DataFrame:
    """Compute daily on-time percentages per carrier, with and without allowing cancellations to count as on time."""
    return punctuality.carrier_on_time_performance(
        SilverLayer(spark, input_location).flights()
    )


def punctuality_rollup(spark: SparkSession, input_location: str) -> DataFrame:
    """Roll up punctuality by alliance, carrier and fiscal quarter, with subtotals and a grand total."""
    source = SilverLayer(spark, input_location)
    return punctuality.punctuality_rollup(
        source.flights(), source.valid(silver.AIRLINE)
    )


def route_rolling_punctuality(spark: SparkSession, input_location: str) -> DataFrame:
    """Compute each route's rolling 7-day on-time percentage and compare it with the previous 7 days."""
    return punctuality.route_rolling_punctuality(
        SilverLayer(spark, input_location).flights()
    )


def worst_routes_by_region(spark: SparkSession, input_location: str) -> DataFrame:
    """Rank the ten least punctual routes per region and month, among those with at least five flights."""
    source = SilverLayer(spark, input_location)
    return punctuality.rank_worst_routes(source.flights(), source.valid(silver.ROUTE))


def knock_on_delay_chains(spark: SparkSession, input_location: str) -> DataFrame:
    """Return each delayed flight's position in its aircraft's delay chain, and the chain's root flight."""
    return punctuality.trace_delay_propagation(
        SilverLayer(spark, input_location).flights()
    )


def airport_daily_movements(spark: SparkSession, input_location: str) -> DataFrame:
    """Compute daily departures, arrivals, average taxi times and the peak hour per airport."""
    source = SilverLayer(spark, input_location)
    return airports.airport_daily_movements(source.flights(), source.holidays())


def approx_distinct_aircraft(spark: SparkSession, input_location: str) -> DataFrame:
    """Estimate distinct departing aircraft per airport, monthly and overall, from persisted daily sketches."""
    warehouse, source = build_temp_warehouse(spark, input_location)
    sketch_table = warehouse.table(airports.AIRCRAFT_SKETCHES)
    sketch_table.overwrite(airports.daily_aircraft_sketches(source.flights()))
    return airports.estimate_distinct_aircraft(sketch_table.read())


def fleet_monthly_utilization(spark: SparkSession, input_location: str) -> DataFrame:
    """Compute monthly utilization per operator and aircraft type, using the operator as of the flight date."""
    source = SilverLayer(spark, input_location)
    return fleet.fleet_monthly_utilization(
        source.flights(), aircraft_versions(source.aircraft_states())
    )


def turnaround_gaps(spark: SparkSession, input_location: str) -> DataFrame:
    """Split each gap between an aircraft's same-day flights into maintenance and idle time."""
    source = SilverLayer(spark, input_location)
    return fleet.turnaround_gaps(source.flights(), source.work_orders())


def maintenance_hours_by_day(spark: SparkSession, input_location: str) -> DataFrame:
    """Compute daily downtime per aircraft, splitting multi-day work orders across calendar days."""
    source = SilverLayer(spark, input_location)
    work_lines = read_work_lines(source.feeds.read(WORK_LINES))
    return fleet.maintenance_hours_by_day(
        rollup_work_orders(source.work_orders(), work_lines, precision=18)
    )


def flights_during_maintenance(spark: SparkSession, input_location: str) -> DataFrame:
    """Find flights that overlap a work order for the same aircraft, with the overlapping interval."""
    source = SilverLayer(spark, input_location)
    return fleet.find_flights_during_maintenance(source.flights(), source.work_orders())


def flying_between_maintenance(spark: SparkSession, input_location: str) -> DataFrame:
    """For each work order, compute the aircraft's utilization since its previous maintenance of the same type."""
    source = SilverLayer(spark, input_location)
    return fleet.utilization_between_maintenance(source.flights(), source.work_orders())


def technician_workload(spark: SparkSession, input_location: str) -> DataFrame:
    """Aggregate labor hours, work orders, aircraft and orders as primary technician per technician and month."""
    source = SilverLayer(spark, input_location)
    return fleet.technician_workload(
        source.work_orders(), read_work_lines(source.feeds.read(WORK_LINES))
    )


def provider_agreement(spark: SparkSession, input_location: str) -> DataFrame:
    """Measure each tracking provider's coverage and accuracy against airline-reported gate times."""
    source = SilverLayer(spark, input_location)
    legs = read_schedule(source.feeds.read(SCHEDULE)).records()
    tracks = read_tracks(source.feeds.read(TRACKING)).rows
    tracks = resolve_flight_identity(tracks, source.records(silver.AIRLINE), legs)
    return feeds.provider_agreement(
        read_movements(source.feeds.read(MOVEMENTS)), tracks
    )


def flight_event_timeline(spark: SparkSession, input_location: str) -> DataFrame:
    """Return each flight's first and last event, longest gap between events and pre-departure message count."""
    source = SilverLayer(spark, input_location)
    return event_bus.flight_event_timeline(
        source.valid(silver.FLIGHT_EVENTS), source.flights()
    )


def approx_noisy_message_keys(spark: SparkSession, input_location: str) -> DataFrame:
    """Find heavy-hitter routing keys that account for at least 0.2% of event bus messages."""
    return event_bus.find_heavy_hitter_keys(
        FeedReader(spark, input_location).read(EVENTS)
    )


def archive_yearly_trend(spark: SparkSession, input_location: str) -> DataFrame:
    """Compute yearly traffic, punctuality and load factor per carrier, with year-over-year changes."""
    return archive.yearly_trend(
        SilverLayer(spark, input_location).valid(silver.FLIGHT_HISTORY)
    )


def approx_delay_percentiles(spark: SparkSession, input_location: str) -> DataFrame:
    """Estimate the median and upper percentiles of delay per carrier and decade."""
    return archive.delay_percentiles(
        SilverLayer(spark, input_location).valid(silver.FLIGHT_HISTORY)
    )


def archive_live_reconciliation(spark: SparkSession, input_location: str) -> DataFrame:
    """Reconcile the archive with live flights. Review the result before purging live rows."""
    source = SilverLayer(spark, input_location)
    return archive.reconcile_with_live_flights(
        source.valid(silver.FLIGHT_HISTORY), source.flights()
    )


def subscription_monthly_movement(
    spark: SparkSession, input_location: str
) -> DataFrame:
    """Count started, ended and active subscriptions and active customers per product and month."""
    return subscriptions.monthly_movement(
        SilverLayer(spark, input_location).valid(silver.SUBSCRIPTION)
    )


def flight_identity_clusters(spark: SparkSession, input_location: str) -> DataFrame:
    """Group flights into connected components linked by reused or changed schedule ids."""
    return networks.flight_identity_clusters(
        SilverLayer(spark, input_location).revisions()
    )


def alliance_fewest_legs(spark: SparkSession, input_location: str) -> DataFrame:
    """Find the shortest path, in legs, between each pair of airports in each alliance's operated network."""
    source = SilverLayer(spark, input_location)
    return networks.alliance_fewest_legs(source.flights(), source.valid(silver.AIRLINE))


def earliest_arrival_from_hub(spark: SparkSession, input_location: str) -> DataFrame:
    """Find the earliest possible arrival at each airport from the busiest hub, per day."""
    return networks.earliest_arrival_from_hub(
        SilverLayer(spark, input_location).flights()
    )
