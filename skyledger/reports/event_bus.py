"""Event bus reports: per-flight event timelines and heavy-hitter routing keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.temporal import elapsed_seconds
from skyledger.functions.text import clean_text
from skyledger.operators.ordered import add_running_aggregates
from skyledger.session import materialize


def flight_event_timeline(events: DataFrame, flights: DataFrame) -> DataFrame:
    """Summarize each flight's first and last event, longest gap between events and pre-departure message count.

    A stuck gateway can heavily skew events toward one flight, so its events are sorted in separate ranges.
    The flight row is unioned in and sorts first, and its departure time is forward-filled onto the events,
    which avoids a skewed join.
    """
    event_ts = F.col("event_timestamp")
    order_cols = ["event_timestamp", "event_id"]
    flight_events = events.filter(F.isnotnull("flight_id")).select(
        "flight_id", *order_cols, "event_type_code", "event_count"
    )
    unioned_df = flight_events.unionByName(
        flights.select("flight_id", "actual_departure_ts"), allowMissingColumns=True
    )
    running_df = add_running_aggregates(
        unioned_df,
        ["flight_id"],
        order_cols,
        maxima={"previous": event_ts, "departure": F.col("actual_departure_ts")},
    )
    events_by_flight = running_df.filter(event_ts.isNotNull()).groupBy("flight_id")
    event_struct = F.struct(*order_cols, "event_type_code")
    return events_by_flight.agg(
        F.count("*").alias("message_count"),
        F.sum("event_count").alias("event_count"),
        F.min(event_ts).alias("first_event_ts"),
        F.min(event_struct)["event_type_code"].alias("first_event_type"),
        F.max(event_ts).alias("last_event_ts"),
        F.max(event_struct)["event_type_code"].alias("last_event_type"),
        F.max(elapsed_seconds("previous", event_ts)).alias("longest_silence_seconds"),
        F.sum((event_ts < F.col("departure")).cast("int")).alias(
            "messages_before_departure"
        ),
    )


def find_heavy_hitter_keys(
    messages: DataFrame, inverse_support: int = 500
) -> DataFrame:
    """Return the routing keys that account for at least 1 / `inverse_support` of keyed messages, including replays.

    A Misra-Gries summary finds all candidate keys, and a second scan counts only those. The key has high
    cardinality (one per flight), and neither scan shuffles the full key set.
    """
    keys_df = messages.select(clean_text("message_key").alias("message_key")).dropna()
    frequent_items = keys_df.freqItems(["message_key"], 0.5 / inverse_support).toDF(
        "keys"
    )
    # The summary has 2 * inverse_support counters, which bounds the broadcast size.
    candidates = F.broadcast(
        frequent_items.select(F.explode("keys").alias("candidate"))
    )
    joined_df = keys_df.join(
        candidates, F.col("message_key") == F.col("candidate"), "left"
    )
    counts_df = materialize(
        joined_df.groupBy("candidate").agg(F.count("*").alias("approx_messages"))
    )
    with_total_df = counts_df.withColumn(
        "total_messages", counts_df.agg(F.sum("approx_messages")).scalar()
    )
    is_heavy_hitter = F.col("approx_messages") * inverse_support >= F.col(
        "total_messages"
    )
    return with_total_df.filter(
        F.isnotnull("candidate") & is_heavy_hitter
    ).withColumnRenamed("candidate", "message_key")
