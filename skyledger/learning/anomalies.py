"""Anomaly detection for daily aircraft activity, relative to other days of the same aircraft type."""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.measures import alias_columns
from skyledger.operators.lookups import lookup_join, lookup_as_of
from skyledger.session import materialize

MEASURES = (
    "utilization_hours",
    "ground_hours",
    "maintenance_hours",
    "total_discrepancies",
)

# Weight of the fleet-wide prior, in days. Smoothing toward it gives rare aircraft types usable statistics.
_FLEET_DAYS = 30
# Added to every variance so that a change in an otherwise constant measure does not produce an infinite score.
_MIN_VARIANCE = 0.05

_MEASURE_INDICES = range(len(MEASURES))
_MEASURE_INDEX_PAIRS = list(combinations_with_replacement(_MEASURE_INDICES, 2))


def _log_scale_measure(index: int) -> Column:
    """Apply a signed log transform so that extreme values, such as a week of maintenance, do not dominate."""
    value = F.zeroifnull(MEASURES[index]).cast("double")
    return F.signum(value) * F.log1p(F.abs(value))


def _compute_aircraft_type_stats(aircraft_days_df: DataFrame) -> DataFrame:
    """Compute the measures' means, standard deviations and covariance Cholesky factor per aircraft type."""
    sum_exprs = {f"sum_{i}": F.sum(_log_scale_measure(i)) for i in _MEASURE_INDICES}
    sum_exprs |= {
        f"sum_{i}_{j}": F.sum(_log_scale_measure(i) * _log_scale_measure(j))
        for i, j in _MEASURE_INDEX_PAIRS
    }
    stats_df = materialize(
        aircraft_days_df.groupBy("aircraft_type").agg(
            F.count("*").alias("type_days"), *alias_columns(sum_exprs)
        )
    )
    fleet_moments = stats_df.agg(
        *[(F.sum(name) / F.sum("type_days")).alias(name) for name in sum_exprs]
    ).first()

    def smoothed_moment(name: str) -> Column:
        return (F.col(name) + _FLEET_DAYS * (fleet_moments[name] or 0.0)) / (
            F.col("type_days") + _FLEET_DAYS
        )

    def covariance(i: int, j: int) -> Column:
        return (
            smoothed_moment(f"sum_{i}_{j}")
            - smoothed_moment(f"sum_{i}") * smoothed_moment(f"sum_{j}")
            + (_MIN_VARIANCE if i == j else 0)
        )

    stats_df = stats_df.withColumns(
        {f"mean_{i}": smoothed_moment(f"sum_{i}") for i in _MEASURE_INDICES}
    )
    stats_df = stats_df.withColumns(
        {f"spread_{i}": F.sqrt(covariance(i, i)) for i in _MEASURE_INDICES}
    )
    for i, j in _MEASURE_INDEX_PAIRS:
        residual = covariance(i, j) - sum(
            F.col(f"factor_{i}_{k}") * F.col(f"factor_{j}_{k}") for k in range(i)
        )
        stats_df = stats_df.withColumn(
            f"factor_{j}_{i}",
            F.sqrt(residual) if i == j else residual / F.col(f"factor_{i}_{i}"),
        )
    return stats_df.drop(*sum_exprs)


def score_aircraft_days(
    aircraft_days_df: DataFrame, versions_df: DataFrame, threshold: float = 5.0
) -> DataFrame:
    """Score each aircraft day by its Mahalanobis distance within the aircraft's type as of that day.

    The distance accounts for correlations between measures, so a full day of flying during a long repair scores
    high even though each is common on its own. Days above `threshold` are flagged `is_unusual`, and `main_reason`
    names their most extreme measure. Tail numbers with no matching aircraft version are scored as one group.
    """
    enriched_df = lookup_as_of(
        aircraft_days_df, versions_df, ["tail_number"], "day", ["aircraft_type"]
    )
    enriched_df = materialize(
        enriched_df.select(
            "tail_number", "date_key", "aircraft_type", "flight_count", *MEASURES
        )
    )
    scored_df = lookup_join(
        enriched_df,
        _compute_aircraft_type_stats(enriched_df),
        ["aircraft_type"],
        nulls_match=True,
        hot_keys=True,
    )
    scored_df = scored_df.withColumns(
        {
            f"offset_{i}": _log_scale_measure(i) - F.col(f"mean_{i}")
            for i in _MEASURE_INDICES
        }
    )
    for i in _MEASURE_INDICES:
        explained = sum(
            F.col(f"factor_{i}_{k}") * F.col(f"surprise_{k}") for k in range(i)
        )
        scored_df = scored_df.withColumn(
            f"surprise_{i}",
            (F.col(f"offset_{i}") - explained) / F.col(f"factor_{i}_{i}"),
        )

    def labeled_z_score(index: int) -> Column:
        z_score = F.col(f"offset_{index}") / F.col(f"spread_{index}")
        label = F.when(z_score > 0, f"high {MEASURES[index]}").otherwise(
            f"low {MEASURES[index]}"
        )
        return F.struct(F.abs(z_score).alias("size"), label.alias("label"))

    distance = F.round(
        F.sqrt(sum(F.col(f"surprise_{i}") ** 2 for i in _MEASURE_INDICES)), 3
    )
    main_reason = F.greatest(*map(labeled_z_score, _MEASURE_INDICES))["label"]
    scored_df = scored_df.select(
        *enriched_df.columns,
        distance.alias("anomaly_score"),
        main_reason.alias("main_reason"),
    )
    is_unusual = F.col("anomaly_score") > threshold
    return scored_df.withColumns(
        {
            "is_unusual": is_unusual,
            "main_reason": F.when(is_unusual, F.col("main_reason")),
        }
    )
