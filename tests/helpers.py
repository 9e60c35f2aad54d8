from __future__ import annotations

import io
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from datetime import date, datetime
from pathlib import PurePosixPath

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger.sources.feeds import FLIGHT_REVISIONS, SCHEMAS
from skyledger.sources.tables import Table

T1 = datetime(2024, 5, 1)
T2 = datetime(2024, 5, 2)
T3 = datetime(2024, 5, 3)


def frame(spark: SparkSession, ddl: str, *rows: tuple | dict) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns omitted from a dict are null."""
    schema = StructType.fromDDL(ddl)
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def feed(spark: SparkSession, name: str, *rows: dict) -> DataFrame:
    """Create raw rows for an input table, ingested in the given order unless they override the ingestion metadata."""
    records = [
        {"ingest_seq": n, "ingested_ts": T1, "source_system": "test", **row}
        for n, row in enumerate(rows)
    ]
    return frame(spark, SCHEMAS[name], *records)


def revisions(spark: SparkSession, *rows: dict) -> DataFrame:
    """Create valid Silver flight rows, using defaults for the fields a test does not specify."""
    defaults = {
        "carrier_code": "AA",
        "origin_airport_code": "AAA",
        "destination_airport_code": "BBB",
        "route_id": "AAA-BBB",
        "flight_date": date(2024, 3, 1),
        "cancelled_flag": False,
        "diverted_flag": False,
        "dq_valid_flag": True,
        "created_ts": T1,
        "updated_ts": T1,
    }
    return feed(
        spark,
        FLIGHT_REVISIONS,
        *[{"flight_id": f"F{n}", **defaults, **row} for n, row in enumerate(rows)],
    )


def collect_multiset(df: DataFrame, *columns) -> Counter:
    """Collect the rows as a multiset of tuples."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def collect_by_key(df: DataFrame, key: str, *values: str) -> dict:
    """Collect a dict mapping each key to one column value or a tuple of several. Assert that keys are unique."""
    rows = df.select(key, *values).collect()
    values_by_key = {
        row[0]: row[1] if len(values) == 1 else tuple(row[1:]) for row in rows
    }
    assert len(values_by_key) == len(rows), f"{key} is not unique"
    return values_by_key


def run_duckdb_sql(input_dir: str, query: str) -> tuple[list[str], Counter]:
    """Run a DuckDB query over the tables in `input_dir` and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{input_dir}/{name}.parquet'"
            )
        result = connection.sql(query)
        return list(result.columns), Counter(result.fetchall())


def assert_matches_sql(df: DataFrame, input_dir: str, query: str) -> None:
    columns, expected = run_duckdb_sql(input_dir, query)
    assert df.columns == columns
    assert collect_multiset(df) == expected


def list_partition_files(table: Table) -> dict[str, set[str]]:
    """Return the table's data file names, grouped by partition directory."""
    files = defaultdict(set)
    for path in map(PurePosixPath, table.read().inputFiles()):
        files[path.parent.name].add(path.name)
    return dict(files)


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def run_cases_in_parallel(
    request: pytest.FixtureRequest,
    run_case: Callable[[str], object],
    *,
    wait: bool = True,
) -> dict[str, Future]:
    """Call `run_case` concurrently with the `name` of each selected test that uses the requesting fixture.

    A single job on such small data leaves most cores idle. Each test gets its result or error from its own future.
    With `wait=False`, a test finishes as soon as its own call does, and an aborted run cancels any queued calls.
    """
    names = [
        test.callspec.params["name"]
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    request.addfinalizer(lambda: pool.shutdown(cancel_futures=True))
    futures = {name: pool.submit(run_case, name) for name in names}
    pool.shutdown(wait=wait)
    return futures


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_values = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)
