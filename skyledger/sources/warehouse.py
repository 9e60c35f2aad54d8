"""Access to the warehouse layers, each stored as a directory of tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.model import gold, silver
from skyledger.model.calendar import Calendar
from skyledger.model.spec import Period, TableSpec
from skyledger.operators.lookups import UNKNOWN_KEY
from skyledger.operators.quality import VALID_FLAG_COL, is_invalid
from skyledger.session import run_in_parallel, create_scratch_dir
from skyledger.sources.feeds import SCHEMAS, FeedReader
from skyledger.sources.files import StorageDirectory
from skyledger.sources.tables import PublishCheck, Table

TABLES = {spec.name: spec for spec in (*silver.TABLES, *gold.TABLES)}
LAYERS = ("silver", "gold")


@dataclass(frozen=True)
class Warehouse:
    """The Silver and Gold layer locations and the calendar configuration for a run.

    A load rewrites every partition it changes. Partitions are daily (yearly for the archives). If that produces
    small files at your data volume, set `period` to `Period.MONTH` before the tables are first written.
    """

    spark: SparkSession
    silver: str
    gold: str
    period: Period | None = None
    calendar: Calendar = Calendar()
    before_publish: PublishCheck | None = None

    def __post_init__(self) -> None:
        for layer in LAYERS:
            if not (getattr(self, layer) or "").strip():
                raise ValueError(f"The {layer} layer needs a location")

    @classmethod
    def under(
        cls, spark: SparkSession, root: str, granularity: Period | None = None
    ) -> Warehouse:
        return cls(spark, f"{root}/silver", f"{root}/gold", granularity)

    @classmethod
    def temporary(
        cls, spark: SparkSession, granularity: Period | None = None
    ) -> Warehouse:
        """Create an empty warehouse in shared scratch storage that is deleted when the application exits."""
        return cls.under(spark, create_scratch_dir(spark, "warehouse"), granularity)

    def table(self, spec: TableSpec, *checks: PublishCheck) -> Table:
        """Open a table for writing. `checks` validate each write's rows before they become visible to readers."""
        return self._open(
            spec, [*filter(None, [self.before_publish]), *checks]
        ).recovered()

    def for_reading(self, spec: TableSpec) -> Table:
        """Open a table for reading, skipping commit recovery because another application may be writing to it."""
        return self._open(spec, [])

    def read(self, spec: TableSpec) -> DataFrame:
        return self.for_reading(spec).read()

    def _open(self, spec: TableSpec, checks: list[PublishCheck]) -> Table:
        if self.period is not None and spec.dated_by and spec.period is Period.DAY:
            spec = replace(spec, period=self.period)
        return Table(self.spark, getattr(self, spec.layer), spec, checks)

    def members(self, dimension: TableSpec) -> DataFrame:
        """Read a dimension excluding its UNKNOWN row, which must never match a business key."""
        return self.read(dimension).filter(F.col(dimension.surrogate) != UNKNOWN_KEY)

    def create_layers(
        self,
        replace_existing: bool = False,
        tables: Iterable[TableSpec] = TABLES.values(),
    ) -> None:
        """Create the given tables (all 26 by default). Existing tables are truncated only if `replace_existing` is set."""
        run_in_parallel(
            self.spark,
            *[partial(self.table(spec).create, replace_existing) for spec in tables],
        )

    def stored_tables(self) -> list[Table]:
        """List every table in both layers, including the audit log, quarantine tables and streaming tables."""
        layers = dict.fromkeys((self.silver, self.gold))
        candidates = [
            Table.find(self.spark, layer, name)
            for layer in layers
            for name in StorageDirectory(self.spark, layer).names()
        ]
        return [table for table in candidates if table]

    def inventory(
        self, extra_metrics: Callable[[TableSpec], list[Column]] = lambda _: []
    ) -> DataFrame:
        """Compute the row count, invalid row count and any `extra_metrics` for each existing table from storage."""
        tables = [
            table for table in map(self.for_reading, TABLES.values()) if table.exists
        ]
        if not tables:
            raise FileNotFoundError(
                f"No table is stored in {self.silver} or {self.gold}"
            )
        return reduce(
            DataFrame.unionByName,
            [_counted(table, extra_metrics(table.spec)) for table in tables],
        )


def _counted(table: Table, extra_metrics: list[Column]) -> DataFrame:
    invalid_count = (
        F.count_if(is_invalid())
        if VALID_FLAG_COL in table.spec.names
        else F.lit(0).cast("bigint")
    )
    return table.read().agg(
        F.lit(table.spec.layer).alias("layer"),
        F.lit(table.spec.name).alias("table_name"),
        F.count("*").alias("row_count"),
        invalid_count.alias("invalid_count"),
        *extra_metrics,
    )


def scan_table(spark: SparkSession, layer: str, name: str) -> DataFrame:
    """Read a table by name from a directory chosen at runtime, either a warehouse layer or an input directory."""
    name = name.lower()
    if table := Table.find(spark, layer, name):
        return table.read()
    if name in SCHEMAS and StorageDirectory(spark, layer).has(f"{name}.parquet"):
        return FeedReader(spark, layer).read(name)
    raise FileNotFoundError(f"There is no table {name} in {layer}")
