import re
from contextlib import suppress
from dataclasses import replace
from functools import partial
from itertools import count

import pytest
from pyspark.errors import PySparkException

from skyledger.model import gold, silver
from skyledger.model.spec import ColumnSpec, Period, TableSpec, load_time, text
from skyledger.plans import loads
from skyledger.plans.changes import ChangeSet
from skyledger.plans.quarantine import get_quarantine_spec
from skyledger.plans.result import LoadResult
from skyledger.session import run_in_parallel
from skyledger.sources.files import StorageDirectory
from skyledger.sources.warehouse import TABLES, Warehouse, scan_table
from tests.helpers import (
    T1,
    T2,
    T3,
    collect_multiset,
    collect_by_key,
    list_partition_files,
    frame,
    get_query_plan,
    settings,
)

SALES_TABLE_SPEC = TableSpec(
    "gold",
    "sales",
    (
        ColumnSpec("key", "bigint"),
        text("id", required=True),
        ColumnSpec("date_key", "int"),
        ColumnSpec("amount", "int", default=1),
        load_time("created"),
        load_time("updated"),
    ),
    key=("id",),
    surrogate="key",
    stamps=("created", "updated"),
    dated_by="date_key",
)
JANUARY = 20240105
FEBRUARY = 20240205
MARCH = 20240305


@pytest.fixture
def sales(spark):
    return partial(frame, spark, "id string, date_key int, amount int")


@pytest.fixture
def table(warehouse, sales):
    table = warehouse.table(SALES_TABLE_SPEC)
    loads.upsert(
        table,
        sales(
            ("a", JANUARY, 1), ("b", FEBRUARY, 2), ("c", MARCH, 3), ("d", MARCH + 1, 4)
        ),
        T1,
    )
    return table


def test_create_layers_applies_schemas_and_truncates_only_on_request(spark, warehouse):
    warehouse.create_layers()
    for spec in TABLES.values():
        stored_df = scan_table(spark, getattr(warehouse, spec.layer), spec.name.upper())
        assert stored_df.dtypes == [
            (column.name, column.type) for column in spec.columns
        ]
    airlines_df = frame(spark, "airline_code string, airline_name string", ("AA", "A"))
    warehouse.table(silver.AIRLINE).write(airlines_df)
    warehouse.create_layers()
    assert warehouse.read(silver.AIRLINE).count() == 1
    warehouse.create_layers(replace_existing=True)
    assert warehouse.read(silver.AIRLINE).count() == 0


def test_foreign_key_types_match_parent_primary_keys():
    assert (len(silver.TABLES), len(gold.TABLES)) == (12, 14)
    for column in (
        column for spec in TABLES.values() for column in spec.columns if column.parent
    ):
        parent = TABLES[column.parent]
        assert [parent.column(name).type for name in parent.primary_key] == [
            column.type
        ]


def test_missing_tables_and_layers_raise_errors(spark, warehouse):
    with pytest.raises(FileNotFoundError):
        scan_table(spark, warehouse.silver, "slv_flight_operations")
    with pytest.raises(ValueError, match="gold layer"):
        Warehouse(spark, warehouse.silver, " ")


def test_omitted_columns_use_defaults_and_explicit_nulls_are_preserved(
    warehouse, sales
):
    table = warehouse.table(SALES_TABLE_SPEC)
    table.write(sales(("omitted", None, None)).drop("amount"), T1)
    table.write(sales(("explicit", JANUARY, None)), T2)
    assert collect_by_key(table.read(), "id", "amount", "created") == {
        "omitted": (1, T1),
        "explicit": (None, T2),
    }


def test_upsert_rewrites_only_changed_partitions(table, sales):
    files_before = list_partition_files(table)
    result = loads.upsert(table, sales(("a", FEBRUARY, None), ("e", MARCH, 5)), T2)
    assert result == LoadResult(rows_inserted=1, rows_updated=1)
    assert collect_by_key(
        table.read(), "id", "key", "date_key", "amount", "created", "updated"
    ) == {
        "a": (1, FEBRUARY, None, T1, T2),
        "b": (2, FEBRUARY, 2, T1, T1),
        "c": (3, MARCH, 3, T1, T1),
        "d": (4, MARCH + 1, 4, T1, T1),
        "e": (5, MARCH, 5, T2, T2),
    }
    files_after = list_partition_files(table)
    assert set(files_after) == {
        f"date_key={key}" for key in (FEBRUARY, MARCH, MARCH + 1)
    }
    assert all(
        files_before[partition] <= files for partition, files in files_after.items()
    )


def test_direct_parquet_read_returns_exactly_the_current_rows(spark, table, sales):
    def read_parquet_rows():
        return collect_multiset(
            spark.read.parquet(table.location), *SALES_TABLE_SPEC.names
        )

    loads.upsert(table, sales(("a", FEBRUARY, 7), ("e", MARCH, 5)), T2)
    assert (
        read_parquet_rows() == collect_multiset(table.read())
        and len(read_parquet_rows()) == 5
    )
    loads.purge_expired_rows(table, MARCH + 2)
    assert not read_parquet_rows()
    loads.upsert(table, sales(("f", MARCH + 2, 6)), T3)
    assert read_parquet_rows() == collect_multiset(table.read()) and table.periods == {
        str(MARCH + 2)
    }


@pytest.mark.parametrize("period", Period)
def test_date_filter_prunes_partitions(spark, warehouse, sales, period):
    table = warehouse.table(replace(SALES_TABLE_SPEC, period=period))
    table.write(sales(("a", 20230105, 1), ("c", MARCH, 3)))
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        march_df = scan_table(spark, warehouse.gold, "sales").filter(
            f"date_key = {MARCH}"
        )
        assert re.search(
            rf"PartitionFilters: \[[^]]*\b{MARCH // period}\b", get_query_plan(march_df)
        )
    assert collect_by_key(march_df, "id", "amount") == {"c": 3}


def test_append_skips_existing_keys_and_unchanged_upsert_is_noop(table, sales):
    assert loads.append_new(
        table, sales(("a", MARCH, 9), ("e", MARCH, 5)), T2
    ) == LoadResult(rows_inserted=1)
    files_before = list_partition_files(table)
    assert loads.append_new(table, sales(("e", MARCH, 6)), T3) == LoadResult()
    assert (
        loads.upsert_changed(table, sales(("a", JANUARY, 1), ("e", MARCH, 5)), T3)
        == LoadResult()
    )
    assert list_partition_files(table) == files_before


def test_change_set_returns_before_and_after_images_since_any_load(
    warehouse, table, sales
):
    merge = partial(loads.upsert_changed, table, keep_former=True)
    merge(sales(("a", MARCH, 1), ("b", FEBRUARY, 2), ("e", MARCH, 5)), T2)
    latest_df = sales(("a", MARCH, 8), ("e", MARCH, 6))
    assert merge(latest_df, T3, {str(MARCH)}, delete_others=True) == LoadResult(
        rows_updated=2, rows_deleted=1
    )
    assert collect_by_key(
        ChangeSet(warehouse, T3).former(SALES_TABLE_SPEC), "id", "amount"
    ) == {"a": 1, "c": 3, "e": 5}
    assert collect_by_key(
        ChangeSet(warehouse, T2).former(SALES_TABLE_SPEC), "id", "date_key"
    ) == {"a": JANUARY, "c": MARCH}
    expected_differences = {("a", JANUARY), ("a", MARCH), ("c", MARCH), ("e", MARCH)}
    assert (
        set(
            collect_multiset(
                ChangeSet(warehouse, T2).differences(SALES_TABLE_SPEC, "id", "date_key")
            )
        )
        == expected_differences
    )


def test_overwrite_dates_preserves_surrogate_keys_and_other_dates(table, sales):
    result = loads.overwrite_dates(
        table, sales(("c", MARCH, 30), ("e", MARCH, 50)), T2, [FEBRUARY, MARCH]
    )
    assert result == LoadResult(rows_inserted=1, rows_updated=1, rows_deleted=1)
    assert collect_by_key(table.read(), "id", "key", "amount", "created") == {
        "a": (1, 1, T1),
        "c": (3, 30, T2),
        "d": (4, 4, T1),
        "e": (5, 50, T2),
    }


def test_purged_rows_are_quarantined_on_reload_and_surrogate_keys_are_not_reused(
    warehouse, table, sales
):
    assert loads.purge_expired_rows(table, MARCH + 2) == LoadResult(rows_deleted=4)
    result = loads.upsert(table, sales(("d", MARCH + 1, 4), ("e", MARCH + 2, 5)), T2)
    assert result == LoadResult(rows_inserted=1, rows_left_out=1)
    assert collect_by_key(table.read(), "id", "key") == {"e": 5}
    assert collect_multiset(
        warehouse.read(get_quarantine_spec(SALES_TABLE_SPEC)), "reason"
    ) == {("dated before the purge horizon",): 1}


def test_purge_sets_retention_cutoff_even_if_no_rows_expire(warehouse, table, sales):
    assert loads.purge_expired_rows(table, JANUARY) == LoadResult()
    assert loads.upsert(
        warehouse.table(SALES_TABLE_SPEC), sales(("z", JANUARY - 1, 1)), T2
    ) == LoadResult(rows_left_out=1)


def test_table_resolves_by_name_and_rejects_schema_mismatch(spark, warehouse, table):
    assert collect_multiset(
        scan_table(spark, warehouse.gold, "sales")
    ) == collect_multiset(table.read())
    mismatched_table = warehouse.table(
        replace(SALES_TABLE_SPEC, columns=SALES_TABLE_SPEC.columns[:3])
    )
    with pytest.raises(ValueError, match="other columns"):
        mismatched_table.read()
    mismatched_table.create(replace_existing=True)
    assert mismatched_table.read().columns == ["key", "id", "date_key"]


def test_failed_write_is_not_visible_to_readers(spark, warehouse, table, sales):
    rows_before = collect_multiset(table.read())
    with pytest.raises(PySparkException, match="sales.id must not be null"):
        table.overwrite(sales(("x", JANUARY, 1), (None, MARCH, 1)).repartition(2))
    assert (
        collect_multiset(warehouse.read(SALES_TABLE_SPEC))
        == collect_multiset(spark.read.parquet(table.location), *SALES_TABLE_SPEC.names)
        == rows_before
    )


def test_write_crashing_at_any_rename_is_rolled_back_or_completed_by_next_load(
    warehouse, sales, monkeypatch
):
    original_rename = StorageDirectory.rename
    outcomes = []
    for crash_index in count():
        spec, rename_counter = (
            replace(SALES_TABLE_SPEC, name=f"sales_{crash_index}"),
            count(),
        )
        table = warehouse.table(spec)
        table.write(sales(("a", JANUARY, 1), ("b", FEBRUARY, 2), ("c", MARCH, 3)))
        with monkeypatch.context() as patch, suppress(ZeroDivisionError):
            patch.setattr(
                StorageDirectory,
                "rename",
                lambda *args: (
                    original_rename(*args)
                    if next(rename_counter) < crash_index
                    else 1 / 0
                ),
            )
            partitions_to_replace = table.periods_of_dates([JANUARY, FEBRUARY])
            table.write(
                sales(("x", FEBRUARY, 1), ("y", MARCH, 1)),
                replacing=partitions_to_replace,
                last_batch="new",
            )
            break
        table = warehouse.table(spec)
        outcomes.append(
            (
                "".join(sorted(collect_by_key(table.read(), "id", "amount"))),
                table.properties.last_batch,
            )
        )
    assert len(outcomes) > 5 and set(outcomes) == {("abc", None), ("cxy", "new")}


def test_concurrent_appends_all_commit_and_can_be_compacted(spark, warehouse, sales):
    warehouse.table(SALES_TABLE_SPEC).create()
    run_in_parallel(
        spark,
        *[
            partial(warehouse.table(SALES_TABLE_SPEC).write, sales((str(n), MARCH, n)))
            for n in range(11)
        ],
    )
    table = warehouse.table(SALES_TABLE_SPEC)
    rows_before = collect_multiset(table.read())
    loads.compact_partitions(table)
    assert len(rows_before) == 11 and collect_multiset(table.read()) == rows_before
    assert len(table.read().inputFiles()) == 1


def test_multi_day_load_writes_one_file_per_partition(spark, warehouse):
    table = warehouse.table(
        replace(SALES_TABLE_SPEC, surrogate=None, period=Period.DAY)
    )
    loads.upsert(
        table,
        spark.range(400, numPartitions=8).selectExpr(
            "id", f"{MARCH} + id % 5 AS date_key"
        ),
        T1,
    )
    assert len(table.read().inputFiles()) == 5


def test_table_persists_partition_granularity(warehouse, sales):
    replace(warehouse, period=Period.MONTH).table(SALES_TABLE_SPEC).create()
    table = warehouse.table(SALES_TABLE_SPEC)
    loads.upsert(
        table, sales(("b", FEBRUARY, 2), ("c", MARCH, 3), ("d", MARCH + 1, 4)), T1
    )
    assert collect_by_key(
        table.read(table.periods_of_dates([MARCH])), "id", "amount"
    ) == {"c": 3, "d": 4}
