"""Data quality reports for the raw feeds: row accounting, ID collisions and provider agreement."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.measures import mean, alias_columns, total
from skyledger.functions.temporal import elapsed_seconds
from skyledger.operators.quality import VALID_FLAG_COL
from skyledger.plans.silver.flights import (
    LEG_KEY,
    PROVIDERS,
    pivot_oooi,
    pivot_tracks,
    report_of,
)
from skyledger.plans.silver.reading import TypedFeed
from skyledger.sources.feeds import INGESTION_ORDER

# Maps each airline gate message type to the provider timestamp column it is compared with.
_GATE_TIME_COLUMNS = {"OUT": "actual_departure", "IN": "actual_arrival"}


def _summarize_feed_counts(feed: TypedFeed) -> DataFrame:
    record_key = F.when(feed.is_complete(), F.struct(*feed.key)).alias("identity")
    deduplicated_df = feed.rows.groupBy(
        record_key, *INGESTION_ORDER, VALID_FLAG_COL
    ).agg(F.count("*").alias("copies"))
    key_counts = deduplicated_df.groupBy("identity").agg(
        F.sum("copies").alias("copies"),
        F.count("*").alias("distinct_rows"),
        F.max(F.struct(*INGESTION_ORDER, VALID_FLAG_COL))[VALID_FLAG_COL].alias(
            VALID_FLAG_COL
        ),
    )
    is_complete = F.isnotnull("identity")
    distinct_rows = F.col("distinct_rows")
    return key_counts.agg(
        F.lit(feed.name).alias("feed"),
        total("copies").alias("received_rows"),
        total(F.col("copies") - distinct_rows).alias("replayed_rows"),
        total(F.when(~is_complete, distinct_rows)).alias("rejected_rows"),
        total(F.when(is_complete, distinct_rows - 1)).alias("superseded_rows"),
        F.count_if(is_complete & ~F.col(VALID_FLAG_COL)).alias("faulty_rows"),
        F.count_if(is_complete & F.col(VALID_FLAG_COL)).alias("valid_rows"),
    )


def feed_row_accounting(feeds: Sequence[TypedFeed]) -> DataFrame:
    """Break down each feed's received rows into replayed, rejected, superseded, faulty and valid counts."""
    return reduce(DataFrame.unionByName, map(_summarize_feed_counts, feeds))


def find_flight_id_collisions(schedule: TypedFeed) -> DataFrame:
    """Return flight IDs that the schedule used for multiple routes, with the retained and discarded routes."""
    flight_routes = schedule.complete_rows().groupBy("flight_id", "route_id")
    flight_routes = flight_routes.agg(
        F.max(F.struct(*INGESTION_ORDER, *LEG_KEY, "route_id")).alias("latest")
    )
    legs = flight_routes.groupBy("flight_id").agg(
        F.max("latest").alias("kept"), F.collect_list("route_id").alias("routes")
    )
    latest_route_id = F.col("kept.route_id")
    return legs.filter(F.size("routes") > 1).select(
        "flight_id",
        *[f"kept.{name}" for name in LEG_KEY],
        F.size("routes").alias("route_count"),
        latest_route_id.alias("kept_route_id"),
        F.array_join(
            F.sort_array(F.array_remove("routes", latest_route_id)), ","
        ).alias("lost_route_ids"),
    )


def provider_agreement(
    movements: TypedFeed, tracks: DataFrame, tolerance_seconds: int = 300
) -> DataFrame:
    """Measure the coverage and accuracy of each provider's latest report per leg against the airline's gate times.

    `tracks` must already have flight IDs assigned. A positive difference means the provider's timestamp is later.
    """
    legs = pivot_oooi(movements, ["flight_id", "carrier_code"]).join(
        pivot_tracks(tracks), "flight_id", "left"
    )
    comparison_structs = [
        F.struct(
            F.lit(message_type).alias("message_type"),
            F.lit(provider).alias("provider"),
            F.col(report_of(message_type))["message_ts"].alias("stated"),
            F.col(report_of(provider))[provider_ts_col].alias("tracked"),
        )
        for message_type, provider_ts_col in _GATE_TIME_COLUMNS.items()
        for provider in PROVIDERS
    ]
    comparisons_df = legs.select(
        "carrier_code", F.inline(F.array(*comparison_structs))
    ).filter(F.isnotnull("stated"))
    difference_seconds = elapsed_seconds("stated", "tracked")
    measures = {
        "message_count": F.count("*"),
        "compared_count": F.count(difference_seconds),
        "mean_difference_seconds": mean(difference_seconds, 18),
        "max_abs_difference_seconds": F.max(F.abs(difference_seconds)),
        "disagreements": F.count_if(F.abs(difference_seconds) > tolerance_seconds),
    }
    return comparisons_df.groupBy("carrier_code", "message_type", "provider").agg(
        *alias_columns(measures)
    )
