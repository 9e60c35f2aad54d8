"""Test queries with no reference SQL: sketches against exact results, and models against holdout data."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date, timedelta
from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyledger.learning import anomalies, flights, linkage, renewals
from skyledger.queries import estimates, reports
from skyledger.queries.catalog import QUERIES
from skyledger.queries.shared_sql import month, statement
from skyledger.session import run_in_parallel
from tests.helpers import (
    collect_multiset,
    collect_by_key,
    frame,
    revisions,
    run_duckdb_sql,
    run_cases_in_parallel,
)


@pytest.fixture(scope="module")
def large_inputs(data_root) -> str:
    return str(data_root / "sf0.1")


def compute_roc_auc(predictions) -> float:
    negative_scores = sorted(score for label, score in predictions if not label)
    ranks = [
        (bisect_left(negative_scores, score) + bisect_right(negative_scores, score)) / 2
        for label, score in predictions
        if label
    ]
    return sum(ranks) / len(ranks) / len(negative_scores)


def collect_holdout_predictions(scored_df, target_col: str) -> np.ndarray:
    holdout_df = scored_df.filter("role = 'HELD_OUT'").select(
        F.col(target_col).cast("double"), f"estimated_{target_col}"
    )
    return np.array(holdout_df.collect()).T


def compute_training_mean(input_dir: str, query: str) -> float:
    [(mean,)] = run_duckdb_sql(input_dir, statement(query))[1]
    return mean


SCORE_BOUNDS = {
    "predict_departure_delay": (0, 1),
    "predict_subscription_renewal": (0, 1),
    "estimate_block_hours": (0.1, 24),
    "estimate_load_factor": (0, 100),
}


@pytest.fixture(scope="module")
def scored(spark, large_inputs):
    tasks = [partial(QUERIES[name], spark, large_inputs) for name in SCORE_BOUNDS]
    return dict(zip(SCORE_BOUNDS, run_in_parallel(spark, *tasks)))


@pytest.fixture(scope="module")
def oddly_scored(request, spark, odd_inputs):
    return run_cases_in_parallel(request, lambda name: QUERIES[name](spark, odd_inputs))


def test_delay_predictions_meet_auc_and_calibration_thresholds(scored):
    predictions = (
        scored["predict_departure_delay"]
        .select("delayed", "delay_probability")
        .collect()
    )
    assert compute_roc_auc(predictions) >= 0.65
    assert abs(np.mean([score - label for label, score in predictions])) < 0.03


def test_block_hour_estimates_beat_mean_baseline(scored, large_inputs):
    actual, predicted = collect_holdout_predictions(
        scored["estimate_block_hours"], "block_hours"
    )
    mean = compute_training_mean(
        large_inputs,
        "SELECT avg(block_hours) FROM current_flights WHERE flight_date < '2024-04-01'",
    )
    assert np.abs(predicted - actual).mean() <= 0.2 * np.abs(mean - actual).mean()


def test_load_factor_estimates_beat_mean_baseline(scored, large_inputs):
    actual, predicted = collect_holdout_predictions(
        scored["estimate_load_factor"], "load_factor"
    )
    mean = compute_training_mean(
        large_inputs,
        "SELECT avg(load_factor) FROM valid_history WHERE day(flight_date) <= 24",
    )
    assert np.linalg.norm(predicted - actual) <= 0.7 * np.linalg.norm(mean - actual)


def test_renewal_predictions_meet_auc_threshold(scored):
    predictions = (
        scored["predict_subscription_renewal"]
        .select("renewed", "renewal_probability")
        .dropna()
        .collect()
    )
    assert compute_roc_auc(predictions) >= 0.67


@pytest.mark.parametrize("name", SCORE_BOUNDS)
def test_edge_case_scores_are_within_bounds(oddly_scored, name):
    scored_df, (lower_bound, upper_bound) = (
        oddly_scored[name].result(),
        SCORE_BOUNDS[name],
    )
    scores = collect_by_key(
        scored_df, scored_df.columns[0], scored_df.columns[-1]
    ).values()
    assert scores and all(lower_bound <= score <= upper_bound for score in scores)


def test_model_without_training_data_scores_without_label_leakage(spark, tmp_path):
    flights_df = revisions(spark, {"delay_minutes": 0}, {"delay_minutes": 90})
    scored_df = flights.predict_departure_delay(
        flights_df, date(2000, 1, 1), str(tmp_path / "model")
    )
    assert collect_by_key(scored_df, "delayed", "delay_probability") == {
        False: 0.5,
        True: 0.5,
    }


def test_renewal_labels_match_brute_force(spark):
    rng, subscriptions = random.Random(1), []
    for subscription_id in range(150):
        start = date(2022, 1, 1) + timedelta(
            days=rng.choice([0, 1, 45, 46, 90, 91, 135, 136, 300])
        )
        end = start + timedelta(days=rng.choice([-1, 0, 44, 45, 90]))
        subscriptions.append(
            (
                subscription_id,
                str(rng.randrange(12)),
                rng.choice("PQ"),
                start,
                rng.choice([end, end, None]),
            )
        )
    ddl = "id int, customer_id string, product_code string, start_date date, end_date date"

    def get_start_dates(*key):
        return [
            start
            for _, customer, product, start, _ in subscriptions
            if (customer, product) == key
        ]

    assert collect_by_key(
        renewals.label_renewals(frame(spark, ddl, *subscriptions)), "id", "renewed"
    ) == {
        subscription_id: any(
            other > start and abs((other - end).days) <= 45
            for other in get_start_dates(customer, product)
        )
        for subscription_id, customer, product, start, end in subscriptions
        if end is not None and end >= start
    }


def test_linkage_applies_match_rules_in_priority_order(spark, many_partitions):
    def build_flights(route, **delays):
        return [
            {"flight_id": flight_id, "route_id": route, "delay_minutes": delay}
            for flight_id, delay in delays.items()
        ]

    live_rows = [
        *build_flights("A-B", f1=0, f2=10, f3=50, f4=90, f5=99),
        *build_flights("C-D", only=1),
        *build_flights("E-F", x=1, y=2),
    ]
    archive_rows = [
        *build_flights("A-B", exact=10, near=11, nearest=49, unknown=None),
        *build_flights("C-D", certain=1),
    ]
    archive_rows += [
        {**row, "cancelled_flag": True}
        for row in build_flights("A-B", called_off=None, surplus=None)
    ]
    archive_df = revisions(spark, *archive_rows).withColumnRenamed(
        "flight_id", "history_id"
    )
    matched_df = linkage.match_ambiguous_history(
        archive_df, revisions(spark, *live_rows)
    )
    assert collect_by_key(
        matched_df, "history_id", "flight_id", "match_basis", "delay_difference"
    ) == {
        "exact": ("f2", "EXACT", 0),
        "near": ("f1", "NEAREST", 11),
        "nearest": ("f3", "NEAREST", -1),
        "unknown": ("f4", "CANCELLATION", None),
        "called_off": ("f5", "REMAINING", None),
        "surplus": (None, "NONE", None),
    }


def test_linkage_matches_noisy_archive_records_to_source_flights(
    spark, many_partitions
):
    rng = random.Random(2)
    live_rows = [
        {"route_id": f"R{n // 4}", "delay_minutes": rng.randrange(-10, 120)}
        for n in range(400)
    ]
    noisy_rows = [
        {**row, "delay_minutes": row["delay_minutes"] + rng.choice([0, 0, 0, -3, 2])}
        for row in live_rows
    ]
    archive_df = (
        revisions(spark, *noisy_rows)
        .withColumnRenamed("flight_id", "history_id")
        .filter("ingest_seq % 5 > 0")
    )
    matches = collect_by_key(
        linkage.match_ambiguous_history(archive_df, revisions(spark, *live_rows)),
        "history_id",
        "flight_id",
    )
    assert len(set(matches.values())) == len(matches) == 320
    assert (
        sum(history_id == flight_id for history_id, flight_id in matches.items())
        >= 0.9 * 320
    )


def test_linkage_returns_one_row_per_ambiguous_record(spark, odd_inputs):
    matched_df = estimates.match_ambiguous_history(spark, odd_inputs)
    ambiguous_sql = statement("""
        SELECT history_id, count(*) FROM valid_history JOIN current_flights USING (carrier_code, route_id, flight_date)
        GROUP BY history_id HAVING count(*) > 1""")
    assert (
        collect_multiset(matched_df, "history_id", "candidate_count")
        == run_duckdb_sql(odd_inputs, ambiguous_sql)[1]
    )


def test_anomalies_are_scored_per_aircraft_type(spark):
    rng, day = random.Random(3), date(2024, 3, 1)
    days = [
        ("jet", rng.uniform(11, 14), rng.uniform(3, 5), 0.0, 0) for _ in range(2000)
    ]
    days += [("prop", rng.uniform(1, 1.4), 0.0, 0.0, 0) for _ in range(2000)]
    days += [("prop", 12.0, 4.0, 0.0, 0), ("jet", 12.0, 4.0, 20.0, 1)]
    ddl = "tail_number string, utilization_hours double, ground_hours double, maintenance_hours double"
    days = frame(
        spark,
        f"date_key int, {ddl}, total_discrepancies int",
        *[(n, *row) for n, row in enumerate(days)],
    )
    versions_df = frame(
        spark,
        "tail_number string, aircraft_type string, effective_start_date date, effective_end_date date",
        *[
            (aircraft_type, aircraft_type, day, None)
            for aircraft_type in ("jet", "prop")
        ],
    )
    scored_df = anomalies.score_aircraft_days(
        days.withColumns({"day": F.lit(day), "flight_count": F.lit(1)}), versions_df
    )
    assert collect_by_key(
        scored_df.filter("is_unusual"), "date_key", "main_reason"
    ) == {
        4000: "high utilization_hours",
        4001: "high maintenance_hours",
    }


def test_all_edge_case_aircraft_days_get_finite_scores(spark, odd_inputs):
    scored_df = estimates.unusual_aircraft_days(spark, odd_inputs)
    assert all(math.isfinite(row.anomaly_score) for row in scored_df.collect())
    aircraft_days_sql = statement("SELECT tail_number, date_key FROM tail_days")
    assert (
        collect_multiset(scored_df, "tail_number", "date_key")
        == run_duckdb_sql(odd_inputs, aircraft_days_sql)[1]
    )


@pytest.mark.parametrize("inputs", ["odd_inputs", "large_inputs"])
def test_approx_delay_percentiles_are_within_rank_tolerance(spark, request, inputs):
    inputs = request.getfixturevalue(inputs)
    delays_by_group = defaultdict(list)
    delays_sql = statement("""
        SELECT carrier_code, year(flight_date) // 10 * 10, delay_minutes FROM valid_history
        WHERE NOT cancelled_flag AND delay_minutes IS NOT NULL""")
    for carrier, decade, delay in run_duckdb_sql(inputs, delays_sql)[1].elements():
        delays_by_group[carrier, decade].append(delay)
    for carrier, decade, size, *percentiles in reports.approx_delay_percentiles(
        spark, inputs
    ).collect():
        values = sorted(delays_by_group.pop((carrier, decade)))
        assert size == len(values)
        for quantile, value in zip((0.5, 0.9, 0.99), percentiles):
            tolerance = 0.005 * size + 1
            assert value in values
            assert (
                bisect_left(values, value) + 1 - tolerance
                <= quantile * size
                <= bisect_right(values, value) + tolerance
            )
    assert not delays_by_group


@pytest.mark.parametrize("inputs", ["odd_inputs", "large_inputs"])
def test_approx_distinct_aircraft_counts_are_within_tolerance(spark, request, inputs):
    inputs = request.getfixturevalue(inputs)
    exact_counts_sql = statement(f"""
        SELECT origin_airport_code, {month("flight_date")} AS month, count(*), count(DISTINCT tail_number)
        FROM current_flights WHERE NOT cancelled_flag AND tail_number IS NOT NULL
        GROUP BY origin_airport_code, ROLLUP (month)""")
    exact = {row[:3]: row[3] for row in run_duckdb_sql(inputs, exact_counts_sql)[1]}
    estimated = {
        row[:3]: row[3]
        for row in collect_multiset(reports.approx_distinct_aircraft(spark, inputs))
    }
    assert estimated == pytest.approx(exact, rel=0.05, abs=2)
    assert min(estimated.values()) >= 1
