"""Tables stored as plain Parquet directories with Hive-style partitioning, readable by any Spark job.

Spark cannot overwrite a directory it is reading from, and a failed overwrite leaves a partial table. Writes are
therefore staged in a hidden subdirectory and then moved into place. Replaced data is moved to `_replaced`, not deleted.
Only one application may write to a table at a time.
"""

from __future__ import annotations

import json
import threading
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.temporal import date_key, date_of_key, utc_now, integer_divide
from skyledger.model.spec import ColumnSpec, Period, TableSpec
from skyledger.operators.conform import apply_defaults, conform_types, create_empty_df
from skyledger.session import PARQUET_CODEC
from skyledger.sources.files import StorageDirectory

# Validates staged rows before they become visible to readers; raising an exception aborts the write.
PublishCheck = Callable[[TableSpec, DataFrame], None]

REPLACED_MARKER = "_replaced"

_PROPERTIES_FILE = "_properties.json"
_PENDING_DIR = "_pending"
_PARTITION_COLUMN = "period"
# Spark's partition name for null values. Also used as the single logical partition of an unpartitioned table.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_TARGET_FILE_BYTES = 64 << 20
_LOCKS: dict[str, threading.RLock] = defaultdict(threading.RLock)


@dataclass(frozen=True)
class TableProperties:
    """A table's schema, partitioning and incremental load state.

    The load state consists of the highest surrogate key assigned, the last committed micro-batch, the date key of
    the retention cutoff (the first date retained), the time of the last run that brought the table up to date, and
    the partitions changed by the last write.
    """

    columns: dict[str, str]
    dated_by: str | None
    period: int
    buckets: int | None
    last_key: int = 0
    last_batch: str | None = None
    kept_from: int | None = None
    loaded_at: str | None = None
    last_periods: Sequence[str] = ()

    @classmethod
    def of(cls, spec: TableSpec) -> TableProperties:
        return cls(
            {column.name: column.type for column in spec.columns},
            spec.dated_by,
            int(spec.period),
            spec.buckets,
        )


class Table:
    """A Parquet-backed table. A DataFrame read from it remains valid until a write replaces one of its partitions."""

    def __init__(
        self,
        spark: SparkSession,
        layer: str,
        spec: TableSpec,
        checks: Sequence[PublishCheck] = (),
    ):
        self.spark = spark
        self.spec = spec
        self.location = f"{layer}/{spec.name}"
        self._layer, self._checks = layer, checks
        self._folder, self.lock = (
            StorageDirectory(spark, self.location),
            _LOCKS[self.location],
        )
        self._look()

    @classmethod
    def find(cls, spark: SparkSession, layer: str, name: str) -> Table | None:
        """Open a table by name using its stored schema and partitioning, or return None if it does not exist."""
        table = cls(spark, layer, TableSpec(layer, name, ()))
        columns = tuple(
            ColumnSpec(*column) for column in table.properties.columns.items()
        )
        table.spec = TableSpec(layer, name, columns, dated_by=table.properties.dated_by)
        return table if table.exists else None

    def beside(self, spec: TableSpec) -> Table:
        """Open another table in the same layer for writing."""
        return Table(self.spark, self._layer, spec).recovered()

    def recovered(self) -> Table:
        """Complete any interrupted commit and return this table."""
        with self.lock:
            if self._folder.has(_PENDING_DIR):
                self._move_into_place()
        return self

    @property
    def partition_name(self) -> str | None:
        """The partition column name. Daily tables use their own date column, so any filter on it prunes partitions."""
        properties = self.properties
        if properties.dated_by is None:
            return _PARTITION_COLUMN if properties.buckets else None
        is_daily = properties.period == Period.DAY and properties.columns[
            properties.dated_by
        ] in ("int", "date")
        return properties.dated_by if is_daily else _PARTITION_COLUMN

    def date_column(self) -> Column:
        """Return the partitioning date as a yyyyMMdd key expression."""
        date_col = self.spec.dated_by
        return (
            F.col(date_col)
            if self.spec.column(date_col).type == "int"
            else date_key(date_col)
        )

    def period_column(self) -> Column:
        """Return each row's partition value. Dates and buckets keep the cardinality low enough to collect."""
        return F.coalesce(
            self._partition_value().cast("string"), F.lit(_NULL_PARTITION)
        )

    def periods_of_dates(self, date_keys: Collection[int]) -> set[str]:
        if self.properties.columns.get(self.partition_name) == "date":
            return {date_of_key(key).isoformat() for key in date_keys}
        return {str(key // self.properties.period) for key in date_keys}

    def periods_of(self, df: DataFrame) -> set[str]:
        return set(df.agg(F.collect_set(self.period_column())).first()[0])

    def fragmented_periods(self) -> set[str]:
        """Return the partitions that need compaction because they have too many files for their size."""
        partition_dirs = {
            partition: self._entry(partition) if self.partition_name else ""
            for partition in self.periods
        }
        file_sizes = {
            partition: self._folder.data_file_sizes(name)
            for partition, name in partition_dirs.items()
        }
        return {
            partition
            for partition, sizes in file_sizes.items()
            if len(sizes) > 1 + sum(sizes) // _TARGET_FILE_BYTES
        }

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the given partitions, or all by default. A table that was never written reads as empty."""
        self._require_declared_columns()
        selected = (
            self.periods
            if partitions is None
            else self.periods.intersection(partitions)
        )
        if not selected:
            return create_empty_df(self.spark, self.spec)
        return self._scan(
            self.location,
            [] if selected == self.periods else sorted(map(self._entry, selected)),
        )

    def create(self, replace_existing: bool = False) -> None:
        """Create an empty table. An existing table keeps its rows unless `replace_existing` is set."""
        if replace_existing or not self.exists:
            self.properties, staging_dir = (
                TableProperties.of(self.spec),
                self._staging_folder(),
            )
            self._publish(staging_dir, self._entries(), self.properties)

    def write(
        self,
        df: DataFrame,
        load_ts: datetime | None = None,
        *,
        replacing: Collection[str] = (),
        **property_updates: object,
    ) -> None:
        """Write `df`, overwriting the partitions in `replacing` and appending to others, and apply `property_updates`.

        Missing columns are filled with their defaults. Threads within one application may append concurrently.
        """
        self._require_declared_columns()
        df = conform_types(
            apply_defaults(df, self.spec, load_ts or utc_now()), self.spec
        )
        if self.partition_name == _PARTITION_COLUMN:
            df = df.withColumn(_PARTITION_COLUMN, self._partition_value())
        staging_dir = self._staging_folder()
        df.write.parquet(
            f"{self.location}/{staging_dir}",
            partitionBy=self.partition_name,
            compression=PARQUET_CODEC,
        )
        staged_partitions = set(map(self._period, self._entries(staging_dir)))
        if self._checks:
            staged_df = (
                self._scan(f"{self.location}/{staging_dir}")
                if staged_partitions
                else create_empty_df(self.spark, self.spec)
            )
            for check in self._checks:
                check(self.spec, staged_df)
        with self.lock:
            self._look()
            replaced_entries = [
                name
                for name in self._entries()
                if self._period(name) in replacing or not self.periods
            ]
            property_updates["last_periods"] = sorted({*staged_partitions, *replacing})
            self._publish(
                staging_dir,
                replaced_entries,
                replace(self.properties, **property_updates),
            )

    def overwrite(self, df: DataFrame, load_ts: datetime | None = None) -> None:
        self.write(df, load_ts, replacing=self.periods)

    def mark(self, **property_updates: object) -> None:
        """Update table properties without modifying any data."""
        self._publish(
            self._staging_folder(), [], replace(self.properties, **property_updates)
        )

    def _look(self) -> None:
        with self.lock:
            self.exists = self._folder.has(_PROPERTIES_FILE)
            stored_properties = self.exists and TableProperties(
                **json.loads(self._folder.read_text(_PROPERTIES_FILE))
            )
            self.properties = stored_properties or TableProperties.of(self.spec)
            is_empty = not self.exists or self._folder.has(self._empty_file())
            self.periods = (
                set() if is_empty else set(map(self._period, self._entries()))
            )

    def _require_declared_columns(self) -> None:
        if self.properties.columns != TableProperties.of(self.spec).columns:
            raise ValueError(
                f"{self.spec.qualified_name} is stored with other columns than are declared for it"
            )

    def _partition_value(self) -> Column:
        if self.partition_name != _PARTITION_COLUMN:
            return F.col(self.partition_name) if self.partition_name else F.lit(None)
        if self.properties.buckets:
            return F.pmod(
                F.xxhash64(self.spec.names[0]), F.lit(self.properties.buckets)
            )
        return integer_divide(self.date_column(), self.properties.period)

    def _entries(self, subdir: str = "") -> list[str]:
        """List the partition directories, or the data files of an unpartitioned table."""
        return [
            name
            for name in self._folder.names(subdir)
            if not name.startswith(("_", "."))
        ]

    def _entry(self, partition: str) -> str:
        return f"{self.partition_name}={partition}"

    def _period(self, entry: str) -> str:
        return entry.partition("=")[2] or _NULL_PARTITION

    def _empty_file(self) -> str:
        """Return the path of the placeholder file that lets readers infer an empty table's schema."""
        return (
            f"{self._entry(_NULL_PARTITION)}/empty.parquet"
            if self.partition_name
            else "empty.parquet"
        )

    def _staging_folder(self) -> str:
        return f"_staged/{uuid.uuid4().hex}"

    def _scan(self, root: str, entries: Sequence[str] = ()) -> DataFrame:
        is_derived = self.partition_name == _PARTITION_COLUMN
        reader = self.spark.read.schema(
            self.spec.ddl + f", {_PARTITION_COLUMN} bigint" * is_derived
        ).option("basePath", root)
        df = reader.parquet(*[f"{root}/{name}" for name in entries] or [root])
        if is_derived and self.properties.period != Period.DAY:
            # This redundant predicate lets the optimizer infer a partition filter from a filter on a single date.
            df = df.filter(F.col(_PARTITION_COLUMN).eqNullSafe(self._partition_value()))
        return df.selectExpr(*[f"`{name}`" for name in self.spec.names])

    def _publish(
        self, staging_dir: str, replaced_entries: list[str], properties: TableProperties
    ) -> None:
        with self.lock:
            if not self._entries(staging_dir) and replaced_entries == self._entries():
                empty_df = create_empty_df(self.spark, self.spec).drop(
                    self.partition_name or _PARTITION_COLUMN
                )
                empty_df.write.parquet(f"{self.location}/{staging_dir}/_empty")
                (name,) = self._entries(f"{staging_dir}/_empty")
                self._folder.move(
                    f"{staging_dir}/_empty/{name}",
                    f"{staging_dir}/{self._empty_file()}",
                )
            self._folder.create_text(
                f"{staging_dir}/{_PROPERTIES_FILE}", json.dumps(asdict(properties))
            )
            self._folder.create_text(
                f"{staging_dir}/_outgoing.json",
                json.dumps(replaced_entries + [_PROPERTIES_FILE] * self.exists),
            )
            self._folder.rename(staging_dir, _PENDING_DIR)
            self._move_into_place()

    def _move_into_place(self) -> None:
        """Commit the write in `_pending`. Every step is idempotent, so an interrupted commit can always be completed."""
        table_dir = self._folder
        backup_dir = f"{_PENDING_DIR}/_old"
        replaced_entries = json.loads(
            table_dir.read_text(f"{_PENDING_DIR}/_outgoing.json")
        )
        table_dir.move_all(
            "", backup_dir, set(replaced_entries) - set(table_dir.names(backup_dir))
        )
        pending_entries = set(self._entries(_PENDING_DIR))
        existing_entries = set(self._entries())
        table_dir.move_all(_PENDING_DIR, "", pending_entries - existing_entries)
        for name in pending_entries & existing_entries:
            table_dir.move_all(
                f"{_PENDING_DIR}/{name}", name, self._entries(f"{_PENDING_DIR}/{name}")
            )
        if table_dir.has(f"{_PENDING_DIR}/{_PROPERTIES_FILE}"):
            table_dir.rename(f"{_PENDING_DIR}/{_PROPERTIES_FILE}", _PROPERTIES_FILE)
        table_dir.move(
            _PENDING_DIR,
            f"{REPLACED_MARKER}/{utc_now():%Y%m%dT%H%M%S}-{uuid.uuid4().hex}",
        )
        self._look()
