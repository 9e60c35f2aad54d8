"""Record linkage between archive records and live flights when carrier, route and date match several candidates."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.dedup import dedup_earliest
from skyledger.operators.lookups import lookup_join
from skyledger.operators.ordered import add_running_aggregates
from skyledger.reports.archive import RECONCILIATION_KEY, filter_to_live_date_range
from skyledger.session import materialize

_GROUP_COLUMNS = (*RECONCILIATION_KEY, "candidate_count")
_MATCH_COLUMNS = ("cancelled_flag", "delay_minutes")
_ENTRY_COLUMNS = ("id", *_MATCH_COLUMNS)


def match_ambiguous_history(history_df: DataFrame, flights_df: DataFrame) -> DataFrame:
    """Return one row per archive record that has several candidate flights, with its most likely match.

    Each flight matches at most one record. Passes run from strictest to loosest and are reported in `match_basis`:
    EXACT for equal cancellation flag and delay, NEAREST for the closest delay, CANCELLATION when only that flag
    is known to agree, and REMAINING for the rest. Records with no flight left to match get NONE.
    Matching uses ranks and ordered scans instead of a pairwise join, so it scales to any number of candidates per key.
    """
    matchers = {
        "EXACT": partial(_match_by_rank, equal=_MATCH_COLUMNS),
        "NEAREST": _match_by_nearest_delay,
        "CANCELLATION": partial(_match_by_rank, equal=["cancelled_flag"]),
    }
    entries = _find_ambiguous_entries(history_df, flights_df)
    match_dfs = []
    for basis, matcher in matchers.items():
        pairs_df = materialize(matcher(entries).dropna(subset=["record", "flight"]))
        match_dfs.append(_format_matches(pairs_df, basis))
        entries = materialize(_filter_unmatched(entries, pairs_df))
    match_dfs.append(
        _format_matches(
            _match_by_rank(entries, equal=[]).dropna(subset=["record"]), "REMAINING"
        )
    )
    return reduce(DataFrame.unionByName, match_dfs)


def _format_matches(pairs_df: DataFrame, basis: str) -> DataFrame:
    return pairs_df.select(
        F.col("record.id").alias("history_id"),
        F.col("flight.id").alias("flight_id"),
        *_GROUP_COLUMNS,
        F.when(F.isnull("flight"), "NONE").otherwise(basis).alias("match_basis"),
        (
            F.col("record.delay_minutes").cast("bigint") - F.col("flight.delay_minutes")
        ).alias("delay_difference"),
        (F.col("record.cancelled_flag") == F.col("flight.cancelled_flag")).alias(
            "cancellation_agrees"
        ),
    )


def _find_ambiguous_entries(history_df: DataFrame, flights_df: DataFrame) -> DataFrame:
    """Union the archive records and flights of reconciliation keys with at least one record and several flights."""

    def to_entries(df: DataFrame, id_col: str, is_flight: bool) -> DataFrame:
        return df.select(
            *RECONCILIATION_KEY,
            *_MATCH_COLUMNS,
            F.col(id_col).alias("id"),
            F.lit(is_flight).alias("is_flight"),
        )

    live_df = materialize(to_entries(flights_df, "flight_id", True))
    archived_df = materialize(
        to_entries(filter_to_live_date_range(history_df, live_df), "history_id", False)
    )
    entries = live_df.unionByName(archived_df)
    candidate_count = F.col("candidate_count")
    key_groups = entries.groupBy(*RECONCILIATION_KEY)
    key_groups = key_groups.agg(
        F.count_if("is_flight").alias("candidate_count"), F.count("*").alias("entries")
    )
    ambiguous_keys_df = key_groups.filter(
        (candidate_count > 1) & (F.col("entries") > candidate_count)
    )
    return materialize(
        lookup_join(
            entries,
            ambiguous_keys_df,
            RECONCILIATION_KEY,
            ["candidate_count"],
            how="inner",
            hot_keys=True,
        )
    )


def _match_by_rank(entries: DataFrame, equal: Sequence[str]) -> DataFrame:
    """Pair each `record` with the `flight` of the same delay rank, per reconciliation key and `equal` columns.

    The shorter side is padded with nulls.
    """
    group_cols = [*_GROUP_COLUMNS, *equal]
    ranked_df = add_running_aggregates(
        entries,
        [*group_cols, "is_flight"],
        ["delay_minutes", "id"],
        sums={"rank": F.lit(1)},
    )
    entry = F.struct(*_ENTRY_COLUMNS)
    is_flight = F.col("is_flight")
    return ranked_df.groupBy(*group_cols, "rank").agg(
        F.max(F.when(~is_flight, entry)).alias("record"),
        F.max(F.when(is_flight, entry)).alias("flight"),
    )


def _match_by_nearest_delay(entries: DataFrame) -> DataFrame:
    """Match each record to the flight with the closest delay, then keep only the closest record per flight.

    Entries are scanned in ascending and descending delay order to find a record's nearest neighbor on each side.
    """
    bidirectional_df = entries.filter(F.isnotnull("delay_minutes")).withColumn(
        "direction", F.explode(F.lit([1, -1]))
    )
    bidirectional_df = bidirectional_df.withColumn(
        "position", F.col("direction") * F.col("delay_minutes").cast("bigint")
    )
    flight = F.when(
        F.col("is_flight"),
        F.struct("position", F.struct(*_ENTRY_COLUMNS).alias("flight")),
    )
    neighbors_df = add_running_aggregates(
        bidirectional_df,
        [*_GROUP_COLUMNS, "cancelled_flag", "direction"],
        ["position", "id"],
        maxima={"passed": flight},
    )
    candidates_df = neighbors_df.filter(
        ~F.col("is_flight") & F.isnotnull("passed")
    ).select(
        *_GROUP_COLUMNS,
        F.struct(*_ENTRY_COLUMNS).alias("record"),
        "passed.flight",
        (F.col("position") - F.col("passed.position")).alias("distance"),
    )
    return dedup_earliest(
        dedup_earliest(candidates_df, ["record"], ["distance", "flight"]),
        ["flight"],
        ["distance", "record"],
    )


def _filter_unmatched(entries: DataFrame, pairs_df: DataFrame) -> DataFrame:
    matched_ids_df = pairs_df.select(
        F.posexplode(F.array("record.id", "flight.id")).alias("side", "id")
    )
    return lookup_join(
        entries,
        matched_ids_df.withColumn("is_flight", F.col("side") == 1),
        ["id", "is_flight"],
        [],
        how="left_anti",
    )
