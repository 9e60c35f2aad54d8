"""Test the operators that avoid all-pairs joins against brute-force pairwise reference implementations."""

import random
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from skyledger.operators import graph, intervals
from skyledger.operators.ordered import add_running_aggregates
from skyledger.reports.networks import earliest_arrival_from_hub
from tests.helpers import collect_multiset, collect_by_key, frame, revisions

pytestmark = pytest.mark.usefixtures("many_partitions")

PERIODS_SCHEMA = "id int, tail string, start timestamp_ntz, end timestamp_ntz"


def hour(offset: int) -> datetime:
    return datetime(2024, 3, 9) + timedelta(hours=offset)


def generate_random_periods(seed: int, count: int) -> list[tuple[int, str, int, int]]:
    """Generate whole-hour periods over ten days, skewed to one tail number; some are zero-length or span days."""
    rng = random.Random(seed)
    starts = [
        rng.choice([24 * rng.randrange(10), rng.randrange(240)]) for _ in range(count)
    ]
    durations = [rng.choice([0, 1, 1, 2, 3, 24, 30]) for _ in range(count)]
    return [
        (i, rng.choice("HHHHab"), starts[i], starts[i] + durations[i])
        for i in range(count)
    ]


def create_periods_df(spark, periods):
    return frame(
        spark,
        PERIODS_SCHEMA,
        *[(i, tail, hour(start), hour(end)) for i, tail, start, end in periods],
    )


def count_hourly_coverage(periods) -> Counter:
    return Counter(
        (tail, offset)
        for _, tail, start, end in periods
        for offset in range(start, end)
    )


def test_running_aggregates_carry_across_partitions(spark):
    rng = random.Random(1)
    keys = ["hot"] * 6 + ["a", "z", None, None]
    rows = [(i, rng.choice(keys), rng.choice([None, -2, 5, 9])) for i in range(300)]
    input_df = frame(spark, "n int, key string, value int", *rows)
    value_col = F.col("value")
    result_df = add_running_aggregates(
        input_df, ["key"], ["n"], sums={"total": value_col}, maxima={"most": value_col}
    )
    preceding_values = {
        i: [v for j, k, v in rows if k == key and j < i and v is not None]
        for i, key, _ in rows
    }
    expected = {
        i: (sum(values), max(values, default=None))
        for i, values in preceding_values.items()
    }
    assert collect_by_key(result_df, "n", "total", "most") == expected


def test_daily_coverage(spark):
    periods = generate_random_periods(2, 40)
    hourly_coverage = count_hourly_coverage(periods)
    periods_per_day = Counter(
        (tail, day)
        for _, tail, start, end in periods
        for day in {offset // 24 for offset in (start, *range(start, end))}
    )

    def build_expected_row(tail, day):
        hourly_counts = [
            hourly_coverage[tail, offset] for offset in range(24 * day, 24 * day + 24)
        ]
        return (
            tail,
            hour(24 * day).date(),
            periods_per_day[tail, day],
            3600 * sum(hourly_counts),
            3600 * sum(map(bool, hourly_counts)),
        )

    daily_df = intervals.daily_coverage(create_periods_df(spark, periods), ["tail"])
    assert collect_multiset(daily_df) == Counter(
        build_expected_row(*key) for key in periods_per_day
    )


def test_covered_seconds(spark):
    periods = generate_random_periods(3, 60)
    covering_periods = generate_random_periods(4, 25)
    hourly_coverage = count_hourly_coverage(covering_periods)
    result_df = intervals.covered_seconds(
        create_periods_df(spark, periods),
        create_periods_df(spark, covering_periods),
        ["tail"],
    )
    expected = {
        i: 3600 * sum((tail, offset) in hourly_coverage for offset in range(start, end))
        for i, tail, start, end in periods
    }
    assert collect_by_key(result_df, "id", "covered_seconds") == expected


def test_open_ended_intervals_do_not_cause_row_explosion(spark):
    periods_df = create_periods_df(
        spark, [(0, "H", 1, 3), (1, "H", 47, 74), (2, "a", 1, 3)]
    )
    open_ended_df = frame(
        spark,
        PERIODS_SCHEMA,
        *[(i, "H", hour(2), datetime(9999, 12, 31)) for i in range(500)],
    )
    coverage_df = intervals.covered_seconds(periods_df, open_ended_df, ["tail"])
    assert collect_by_key(coverage_df, "id", "covered_seconds") == {
        0: 3600,
        1: 27 * 3600,
        2: 0,
    }
    overlaps_df = intervals.overlap_join(periods_df, open_ended_df.drop("id"), ["tail"])
    assert collect_multiset(overlaps_df, "id", "overlap_start") == {
        (0, hour(2)): 500,
        (1, hour(47)): 500,
    }


def test_find_gaps(spark):
    periods = generate_random_periods(5, 40)
    expected = {}
    for i, tail, start, _ in periods:
        prior_ends = [
            end
            for j, other_tail, other_start, end in periods
            if other_tail == tail and (other_start, j) < (start, i)
        ]
        if prior_ends and max(prior_ends) < start:
            expected[i] = (hour(max(prior_ends)), hour(start))
    assert (
        collect_by_key(
            intervals.find_gaps(create_periods_df(spark, periods), ["tail"], "id"),
            "id",
            "start",
            "end",
        )
        == expected
    )


@pytest.mark.parametrize("slot", [timedelta(minutes=50), timedelta(days=2)])
def test_overlap_join_finds_each_pair_once(spark, slot):
    left = generate_random_periods(6, 50)
    right = generate_random_periods(7, 50)
    right_df = create_periods_df(spark, right).withColumnRenamed("id", "other")
    overlaps_df = intervals.overlap_join(
        create_periods_df(spark, left), right_df, ["tail"], slot
    )
    assert collect_multiset(
        overlaps_df, "id", "other", "overlap_start", "overlap_end"
    ) == Counter(
        (
            left_id,
            right_id,
            hour(max(left_start, right_start)),
            hour(min(left_end, right_end)),
        )
        for left_id, left_tail, left_start, left_end in left
        for right_id, right_tail, right_start, right_end in right
        if left_tail == right_tail
        and max(left_start, right_start) < min(left_end, right_end)
    )


def test_sum_within_intervals_includes_start_and_excludes_end(spark):
    periods = generate_random_periods(8, 40)
    points = generate_random_periods(9, 200)
    open_start_df = create_periods_df(spark, periods).withColumn(
        "start", F.when(F.col("id") > 4, F.col("start"))
    )
    amounts_df = create_periods_df(spark, points).select(
        "tail", F.col("start").alias("at"), F.col("id").alias("amount")
    )
    assert collect_by_key(
        intervals.sum_within_intervals(open_start_df, amounts_df, ["tail"], ["amount"]),
        "id",
        "amount",
    ) == {
        i: sum(
            amount
            for amount, point_tail, offset, _ in points
            if point_tail == tail and (i <= 4 or start <= offset) and offset < end
        )
        for i, tail, start, end in periods
    }


def test_connected_components_of_long_chain_star_and_cycle(spark):
    chain = random.Random(10).sample(range(-20_000, 0), 20_000)
    edges = [
        *zip(chain, chain[1:]),
        *[(1000, n) for n in range(1001, 1100)],
        (2000, 2001),
        (2001, 2002),
        (2002, 2000),
    ]
    labels_df = graph.connected_components(
        frame(spark, "a int, b int", *edges, *edges[:5], (3000, 3000), (3001, None))
    )
    components = (
        labels_df.groupBy("component")
        .agg(F.sort_array(F.collect_list("node")))
        .collect()
    )
    assert sorted(nodes for _, nodes in components) == [
        sorted(chain),
        list(range(1000, 1100)),
        [2000, 2001, 2002],
    ]


def test_shortest_paths(spark):
    rng = random.Random(11)
    edges = [
        (network, rng.randrange(12), rng.randrange(12))
        for network in "xy"
        for _ in range(22)
    ]
    expected = {
        (network, src, dst): (1, dst) for network, src, dst in edges if src != dst
    }
    for _ in range(12):
        for (network, src, dst), (hops, first_hop) in list(expected.items()):
            for path_key in [
                (network, src, edge_dst)
                for edge_network, edge_src, edge_dst in edges
                if (edge_network, edge_src) == (network, dst) and edge_dst != src
            ]:
                expected[path_key] = min(
                    expected.get(path_key, (99, 0)), (hops + 1, first_hop)
                )
    paths_df = graph.shortest_paths(
        frame(spark, "network string, source int, target int", *edges), ["network"]
    )
    assert collect_multiset(
        paths_df, "network", "source", "target", "hops", "first_hop"
    ) == Counter(k + v for k, v in expected.items())


def test_earliest_arrival_allows_any_number_of_legs(spark):
    def make_leg(origin, destination, departure_ts, arrival_ts):
        airports = {
            "origin_airport_code": f"A{origin:02}",
            "destination_airport_code": f"A{destination:02}",
        }
        return {
            **airports,
            "actual_departure_ts": departure_ts,
            "actual_arrival_ts": arrival_ts,
        }

    leg_duration = timedelta(minutes=15)
    connecting_legs = [
        make_leg(n, n + 1, hour(n), hour(n) + leg_duration) for n in range(26)
    ]
    slow_nonstop = make_leg(0, 26, hour(0), hour(30))
    missed_connection = make_leg(1, 99, hour(1) - timedelta(seconds=1), hour(2))
    arrivals_df = earliest_arrival_from_hub(
        revisions(spark, *connecting_legs, slow_nonstop, missed_connection)
    )
    expected = {f"A{n + 1:02}": (hour(n) + leg_duration, n + 1) for n in range(26)}
    assert (
        collect_by_key(arrivals_df, "airport_code", "earliest_arrival_ts", "legs")
        == expected
    )
