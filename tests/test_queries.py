"""Compare every exact (non-approximate) query with its reference SQL."""

from collections import Counter
from functools import partial
from importlib import import_module
from typing import NamedTuple

import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from skyledger.queries import operations, streams, streams_sql
from skyledger.queries.catalog import QUERIES
from skyledger.queries.shared_sql import statement
from skyledger.session import run_in_parallel
from tests.helpers import (
    assert_matches_sql,
    collect_multiset,
    get_query_plan,
    run_duckdb_sql,
    settings,
    run_cases_in_parallel,
)


def get_reference_sql(name: str) -> str | None:
    module = QUERIES[name].__module__
    return (
        None
        if module.endswith("estimates")
        else getattr(import_module(f"{module}_sql"), name.upper(), None)
    )


FORBIDDEN_PLAN_OPERATORS = ("CartesianProduct", "NestedLoopJoin", "EvalPython")
EXACT = [name for name in QUERIES if get_reference_sql(name)]
MAIN_LOADS = [
    "silver_flight_operations",
    "silver_flight_events",
    "fact_flight_operations",
    "fact_aircraft_utilization",
]
# Queries that are iterative, or that depend on an aggregate that is null for empty input.
EMPTY_INPUT_QUERIES = [
    "dim_aircraft",
    "fact_flight_operations",
    "fact_flight_events",
    "resume_warehouse_load",
    "rerun_changed_dates",
    "feed_row_accounting",
    "punctuality_rollup",
    "archive_live_reconciliation",
    "subscription_monthly_movement",
    "approx_noisy_message_keys",
    "flight_identity_clusters",
    "alliance_fewest_legs",
    "earliest_arrival_from_hub",
    "stream_message_bursts",
]


class QueryResult(NamedTuple):
    table: tuple[list[str], Counter]
    plan: str


def run_query(spark: SparkSession, inputs: str, name: str) -> QueryResult:
    df = QUERIES[name](spark, inputs)
    return QueryResult((df.columns, collect_multiset(df)), get_query_plan(df))


@pytest.fixture(scope="module")
def odd_results(request, spark, odd_inputs):
    return run_cases_in_parallel(
        request, partial(run_query, spark, odd_inputs), wait=False
    )


@pytest.fixture(scope="module")
def delivered_results(request, spark, small_inputs):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        return run_cases_in_parallel(request, partial(run_query, spark, small_inputs))


@pytest.fixture(scope="module")
def empty_results(request, spark, empty_inputs):
    return run_cases_in_parallel(request, partial(run_query, spark, empty_inputs))


@pytest.mark.parametrize("name", EXACT)
def test_matches_sql_on_edge_case_inputs(odd_inputs, odd_results, name):
    result = odd_results[name].result()
    assert result.table == run_duckdb_sql(odd_inputs, get_reference_sql(name))
    assert not [
        operator for operator in FORBIDDEN_PLAN_OPERATORS if operator in result.plan
    ]


@pytest.mark.parametrize("name", MAIN_LOADS)
def test_matches_sql_on_small_inputs_without_partition_coalescing(
    small_inputs, delivered_results, name
):
    assert delivered_results[name].result().table == run_duckdb_sql(
        small_inputs, get_reference_sql(name)
    )


@pytest.mark.parametrize("name", EMPTY_INPUT_QUERIES)
def test_matches_sql_on_empty_inputs(empty_inputs, empty_results, name):
    assert empty_results[name].result().table == run_duckdb_sql(
        empty_inputs, get_reference_sql(name)
    )


@pytest.mark.parametrize(
    ("query", "key", "expected"),
    [
        (streams.stream_flight_events, "event_key", streams_sql.FIRST_VALID_EVENTS),
        (
            streams.stream_flight_operations,
            "flight_key",
            streams_sql.LATEST_FLIGHT_FACTS,
        ),
    ],
    ids=["events", "flights"],
)
def test_streamed_facts_have_dense_keys(spark, odd_inputs, query, key, expected):
    facts = query(spark, odd_inputs)
    assert_matches_sql(facts.drop(key), odd_inputs, expected)
    assert sorted(collect_multiset(facts, key).elements()) == [
        (i + 1,) for i in range(facts.count())
    ]


def test_streamed_flight_links_match_batch_result(spark, odd_inputs):
    links = streams.stream_late_flight_links(spark, odd_inputs)
    assert_matches_sql(
        links.drop("flight_key"), odd_inputs, streams_sql.LATE_FLIGHT_LINKS
    )
    assert (
        len(collect_multiset(links, "flight_key", "flight_id"))
        == len(collect_multiset(links, "flight_key"))
        == len(collect_multiset(links, "flight_id"))
    )


def test_load_plans_have_no_cartesian_products_nested_loops_or_python_udfs(
    spark, odd_inputs, monkeypatch
):
    plans, dataframe_cls = [], type(spark.range(1))
    original_checkpoint = dataframe_cls.checkpoint
    original_write = dataframe_cls.write.fget

    def capture_plan(original):
        def wrapper(df, *args):
            plans.append(df._jdf.queryExecution().executedPlan().toString())
            return original(df, *args)

        return wrapper

    monkeypatch.setattr(dataframe_cls, "checkpoint", capture_plan(original_checkpoint))
    monkeypatch.setattr(dataframe_cls, "write", property(capture_plan(original_write)))
    run_in_parallel(
        spark,
        *[
            partial(QUERIES[name], spark, odd_inputs)
            for name in (*MAIN_LOADS, "stream_oooi_legs")
        ],
    )
    assert sum("Join" in plan for plan in plans) > 5
    assert not [
        operator
        for operator in FORBIDDEN_PLAN_OPERATORS
        for plan in plans
        if operator in plan
    ]


def test_audit_log_records_flight_load_status_and_row_counts(spark, odd_inputs):
    counts_sql = statement(
        "SELECT (SELECT count(*) FROM early_flights), (SELECT count(*) FROM current_flights)"
    )
    [(early_count, current_count)] = run_duckdb_sql(odd_inputs, counts_sql)[1]
    audit_log = operations.audited_flight_load(spark, odd_inputs)
    failed_validation = F.col("error_message").contains("Validation failed")
    has_ended = F.col("end_ts") >= F.col("start_ts")
    assert collect_multiset(
        audit_log,
        "call_number",
        "status",
        "rows_inserted",
        "rows_updated",
        failed_validation,
        has_ended,
    ) == {
        **{
            (call_number, "RUNNING", None, None, None, None): 1
            for call_number in (1, 2, 3)
        },
        (1, "SUCCESS", early_count, 0, None, True): 1,
        (2, "FAILED", None, None, True, True): 1,
        (3, "SUCCESS", current_count - early_count, early_count, None, True): 1,
    }
    assert list(
        collect_multiset(audit_log, "call_number", "start_ts", "target_table").values()
    ) == [2, 2, 2]
