"""End-to-end tests of the warehouse pipeline, run through the CLI."""

import shutil
from datetime import date, datetime
from functools import reduce

import pytest
from pyspark.sql import DataFrame

from skyledger.cli import main
from skyledger.model import gold, silver
from skyledger.operators.lookups import EFFECTIVE_START
from skyledger.plans.acceptance import check_constraints
from skyledger.plans.gold.flights import LINEAGE_COLUMNS
from skyledger.plans.gold.views import with_codes
from skyledger.queries import operations_sql, streams_sql
from skyledger.sources import feeds
from skyledger.sources.names import register_catalog_views
from skyledger.sources.warehouse import TABLES, Warehouse
from skyledger.streaming.legs import LegStatusStream
from tests.helpers import (
    assert_matches_sql,
    collect_multiset,
    list_partition_files,
    get_query_plan,
    revisions,
)

SILVER_TABLE_NAMES = [spec.name for spec in silver.TABLES]


def load(inputs, root, load_time, *extra_args):
    assert (
        main(
            [
                "load",
                "--input",
                str(inputs),
                "--warehouse",
                str(root),
                "--load-time",
                load_time,
                *extra_args,
            ]
        )
        == 0
    )


@pytest.fixture(scope="module")
def loaded_root(spark, odd_inputs, tmp_path_factory) -> str:
    root = str(tmp_path_factory.mktemp("loaded"))
    load(odd_inputs, root, "2024-06-01")
    return root


def get_failed_key_checks(warehouse):
    checks = reduce(
        DataFrame.union, [check_constraints(warehouse, spec) for spec in gold.TABLES]
    ).collect()
    return [
        check
        for check in checks
        if not check.passed and not check.check_name.startswith("long_")
    ]


def test_gold_tables_satisfy_unique_and_foreign_key_constraints(spark, loaded_root):
    assert get_failed_key_checks(Warehouse.under(spark, loaded_root)) == []


def test_rerun_preserves_row_counts_and_keys(spark, odd_inputs, loaded_root):
    warehouse = Warehouse.under(spark, loaded_root)

    def collect_keys():
        keyed_specs = [spec for spec in gold.TABLES if spec.surrogate]
        return {
            spec.name: collect_multiset(warehouse.read(spec), spec.surrogate, *spec.key)
            for spec in keyed_specs
        }

    keys_before = collect_keys()
    load(odd_inputs, loaded_root, "2024-06-02")
    assert collect_keys() == keys_before
    assert_matches_sql(warehouse.inventory(), odd_inputs, operations_sql.BRONZE_TO_GOLD)


def test_check_command_reports_overlong_text(loaded_root, capsys):
    assert main(["check", "--warehouse", loaded_root, "--tables", "dim_date"]) == 0
    assert (
        main(["check", "--warehouse", loaded_root, "--tables", "fact_flight_events"])
        == 1
    )
    assert "FAIL fact_flight_events: long_producer_system" in capsys.readouterr().out


def collect_business_rows(warehouse, spec):
    """Collect a table's rows without load timestamps, using natural keys in place of surrogate keys."""
    natural_key_columns = {
        gold.DIM_AIRCRAFT: ["operator_airline_code"],
        gold.FACT_AIRCRAFT_UTILIZATION: ["operator_airline_code", EFFECTIVE_START],
        gold.FACT_FLIGHT_OPERATIONS: ["tail_number", EFFECTIVE_START],
    }.get(spec, [])
    attribute_columns = [
        name
        for name in spec.attributes
        if name == "date_key" or not name.endswith("_key")
    ]
    return collect_multiset(
        with_codes(warehouse, warehouse.read(spec), natural_key_columns),
        *set(attribute_columns) - set(LINEAGE_COLUMNS),
        *natural_key_columns,
    )


def test_incremental_loads_match_full_load(spark, odd_inputs, loaded_root, tmp_path):
    cutoffs = ["2024-03-10", "2024-04-20"]
    load(odd_inputs, tmp_path, "2024-06-01", "--before", cutoffs[0])
    # This run loads only Silver, so the next run must propagate both runs' changes to Gold.
    load(
        odd_inputs,
        tmp_path,
        "2024-06-02",
        "--since",
        cutoffs[0],
        "--before",
        cutoffs[1],
        "--tables",
        *SILVER_TABLE_NAMES,
    )
    load(odd_inputs, tmp_path, "2024-06-03", "--since", cutoffs[1])
    incremental = Warehouse.under(spark, str(tmp_path))
    full_load = Warehouse.under(spark, loaded_root)

    for spec in (
        *silver.TABLES,
        gold.DIM_AIRCRAFT,
        gold.FACT_ROUTE_PERFORMANCE,
        gold.FACT_AIRCRAFT_UTILIZATION,
    ):
        assert collect_business_rows(incremental, spec) == collect_business_rows(
            full_load, spec
        ), spec.name
    for spec in (
        gold.DIM_DATE,
        gold.FACT_FLIGHT_OPERATIONS,
        gold.FACT_FLIGHT_HISTORY,
        gold.FACT_PRODUCT_SUBSCRIPTIONS,
    ):
        assert collect_business_rows(incremental, spec) >= collect_business_rows(
            full_load, spec
        ), spec.name
    assert get_failed_key_checks(incremental) == []

    def list_table_files():
        return {
            name: list_partition_files(incremental.table(spec))
            for name, spec in TABLES.items()
        }

    files_before = list_table_files()
    load(odd_inputs, tmp_path, "2024-06-04", "--since", cutoffs[1])
    assert list_table_files() == files_before


def test_daily_load_rewrites_only_affected_partitions(
    spark, odd_inputs, loaded_root, tmp_path
):
    inputs = shutil.copytree(odd_inputs, tmp_path / "inputs")
    root = shutil.copytree(loaded_root, tmp_path / "root")
    warehouse = Warehouse.under(spark, str(root))
    updated_ts = datetime(2031, 7, 1)
    (inputs / f"{feeds.FLIGHT_REVISIONS}.parquet").unlink()
    flight = {
        "flight_id": "new",
        "tail_number": "N0",
        "flight_date": date(2024, 3, 1),
        "updated_ts": updated_ts,
    }
    revisions(spark, flight).write.parquet(f"{inputs}/{feeds.FLIGHT_REVISIONS}.parquet")
    register_catalog_views(warehouse, "day_silver", "day_gold")
    files_before = {
        spec: list_partition_files(warehouse.table(spec)) for spec in TABLES.values()
    }
    load(inputs, root, "2031-07-02", "--since", updated_ts.isoformat())

    files_after = {
        spec: list_partition_files(warehouse.table(spec)) for spec in TABLES.values()
    }
    assert {
        (spec, partition)
        for spec in files_after
        for partition in files_after[spec]
        if files_after[spec][partition] != files_before[spec].get(partition)
    } == {
        (silver.FLIGHT_OPERATIONS, "flight_date=2024-03-01"),
        (gold.FACT_FLIGHT_OPERATIONS, "date_key=20240301"),
        (gold.FACT_ROUTE_PERFORMANCE, "date_key=20240301"),
        (gold.FACT_AIRCRAFT_UTILIZATION, "date_key=20240301"),
    }
    assert (
        spark.sql(
            "SELECT * FROM day_gold.fact_flight_operations WHERE flight_id = 'new'"
        ).count()
        == 1
    )
    assert "GreaterThanOrEqual(ingested_ts" in get_query_plan(
        feeds.FeedReader(spark, odd_inputs, updated_ts).read(feeds.EVENTS)
    )


def test_empty_tables_are_queryable_by_qualified_name(
    spark, warehouse, tmp_path, capsys
):
    warehouse.create_layers()
    statement = "SELECT count(*) + 41 FROM gold.fact_flight_events"
    assert main(["sql", "--warehouse", f"{tmp_path}/warehouse", statement]) == 0
    assert "|41 " in capsys.readouterr().out
    for spec in TABLES.values():
        assert spark.table(spec.qualified_name).dtypes == [
            (column.name, column.type) for column in spec.columns
        ]


def test_stream_command_processes_available_landing_files(spark, odd_inputs, tmp_path):
    (tmp_path / feeds.MOVEMENTS).mkdir()
    shutil.copy(f"{odd_inputs}/{feeds.MOVEMENTS}.parquet", tmp_path / feeds.MOVEMENTS)
    path_args = [
        "--landing",
        str(tmp_path),
        "--warehouse",
        str(tmp_path),
        "--checkpoint",
        str(tmp_path / "progress"),
    ]
    assert main(["stream", "leg-status", "--period", "month", *path_args]) == 0
    legs = LegStatusStream(Warehouse.under(spark, str(tmp_path))).read()
    assert_matches_sql(legs, odd_inputs, streams_sql.STREAM_OOOI_LEGS)


def test_flight_load_command_rejects_invalid_rows(odd_inputs, star, capsys):
    assert (
        main(
            ["load-flights", "--source-layer", odd_inputs, "--target-layer", star.gold]
        )
        == 1
    )
    assert "are not flagged valid" in capsys.readouterr().err


def test_query_commands(spark, small_inputs, tmp_path, capsys):
    assert main(["queries"]) == 0
    assert "assert_not_null: PASS or FAIL" in capsys.readouterr().out
    assert (
        main(
            [
                "query",
                "assert_not_null",
                "--input",
                small_inputs,
                "--output",
                str(tmp_path / "verdicts"),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "verdicts")).count() == 6
