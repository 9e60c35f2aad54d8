"""Graph reports on flights: identity clusters, alliance shortest paths and earliest arrivals from the hub."""

from __future__ import annotations

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.graph import connected_components, shortest_paths
from skyledger.operators.lookups import lookup_join
from skyledger.operators.quality import filter_valid
from skyledger.operators.sizing import salted_lookup
from skyledger.session import materialize, write_scratch_table


def _filter_completed_flights(flights: DataFrame) -> DataFrame:
    return flights.filter(~F.col("cancelled_flag") & ~F.col("diverted_flag"))


def flight_identity_clusters(revisions: DataFrame) -> DataFrame:
    """Cluster flights connected by shared schedule IDs, which a merge on schedule ID could conflate.

    Each flight is linked only to the minimum flight ID (the anchor) of each of its schedule IDs, so an ID
    shared by n flights produces n edges rather than all pairs. The cluster ID is the cluster's minimum flight ID.
    """
    edges = materialize(
        filter_valid(revisions).select("flight_id", "schedule_id").distinct()
    )
    anchors = edges.groupBy("schedule_id").agg(F.min("flight_id").alias("anchor"))
    edges = materialize(
        salted_lookup(edges, anchors, "schedule_id", "flight_id").select(
            "flight_id", "anchor"
        )
    )
    components = connected_components(edges.toDF("a", "b"))

    # Every schedule ID has exactly one anchor, so counting IDs on their anchor flight avoids double counting.
    flights = edges.groupBy("flight_id").agg(
        F.count_if(F.col("anchor") == F.col("flight_id")).alias("anchored")
    )
    flights = lookup_join(flights, components, {"flight_id": "node"})
    flights = materialize(
        flights.withColumn("component", F.coalesce("component", "flight_id"))
    )
    clusters = flights.groupBy("component").agg(
        F.min("flight_id").alias("cluster_id"),
        F.count("*").alias("cluster_flights"),
        F.sum("anchored").alias("cluster_schedule_ids"),
    )
    return salted_lookup(flights, clusters, "component", "flight_id").drop(
        "component", "anchored"
    )


def alliance_fewest_legs(flights: DataFrame, airlines: DataFrame) -> DataFrame:
    """Find the minimum leg count and first stop between airports in each alliance's network of completed flights."""
    alliance_members = airlines.filter(F.isnotnull("alliance"))
    join_keys = {"carrier_code": "airline_code"}
    alliance_flights = lookup_join(
        _filter_completed_flights(flights),
        alliance_members,
        join_keys,
        ["alliance"],
        how="inner",
        hot_keys=True,
    )
    edge_cols = {"source": "origin_airport_code", "target": "destination_airport_code"}
    paths = shortest_paths(
        alliance_flights.select("alliance", *edge_cols.values()).toDF(
            "alliance", *edge_cols
        ),
        ["alliance"],
    )
    return paths.select("alliance", *edge_cols, "hops", "first_hop").toDF(
        "alliance", *edge_cols.values(), "legs", "first_stop"
    )


def earliest_arrival_from_hub(
    flights: DataFrame, min_connection: timedelta = timedelta(minutes=45)
) -> DataFrame:
    """Find the earliest arrival at each airport from the busiest origin per flight date, using actual flight times.

    Iteration k takes the flights that connect to the earliest arrivals of iteration k - 1. Each flight joins
    to at most one row per iteration, which avoids a self-join of all flights at an airport. Reusing a flight
    with more legs cannot improve the result, so the candidate set shrinks with every iteration, and the loop
    ends when no remaining flight connects.
    """
    departure_ts = F.col("actual_departure_ts")
    arrival_ts = F.col("actual_arrival_ts")
    completed_flights = _filter_completed_flights(flights).filter(
        arrival_ts > departure_ts
    )
    origin = F.col("origin_airport_code")
    destination = F.col("destination_airport_code").alias("airport_code")
    completed_flights = materialize(
        completed_flights.select(
            "flight_date", origin, destination, departure_ts, arrival_ts
        )
    )
    busiest_origin = (
        completed_flights.groupBy(origin)
        .count()
        .orderBy(F.desc("count"), origin)
        .first()
    )
    hub = F.lit(busiest_origin and busiest_origin[0]).cast("string")

    group_cols = ["flight_date", "airport_code"]
    join_keys = {"flight_date": "flight_date", "origin_airport_code": "airport_code"}
    is_valid_connection = F.coalesce(
        departure_ts - F.col("ready") >= F.lit(min_connection), F.lit(False)
    )
    candidates = completed_flights.filter(F.col("airport_code") != hub).withColumn(
        "boards", origin == hub
    )
    arrival_dfs: list[DataFrame] = []
    while not arrival_dfs or not candidates.filter("boards").isEmpty():
        frontier = (
            candidates.filter("boards")
            .groupBy(*group_cols)
            .agg(F.min(arrival_ts).alias("earliest_arrival_ts"))
        )
        arrival_dfs.append(frontier.withColumn("legs", F.lit(len(arrival_dfs) + 1)))
        remaining_df = lookup_join(
            candidates.filter(~F.col("boards")),
            frontier,
            join_keys,
            {"ready": "earliest_arrival_ts"},
        )
        candidates = write_scratch_table(
            remaining_df.withColumn("boards", is_valid_connection).drop("ready")
        )

    earliest_arrivals = reduce(DataFrame.unionByName, arrival_dfs).groupBy(*group_cols)
    earliest_arrivals = earliest_arrivals.agg(
        F.min(F.struct("earliest_arrival_ts", "legs")).alias("best")
    )
    return earliest_arrivals.select(*group_cols, hub.alias("hub_code"), "best.*")
