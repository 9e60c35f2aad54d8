"""Change data capture for stored tables, so that downstream tables can be refreshed incrementally."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.temporal import utc_timestamp_lit
from skyledger.model.spec import TableSpec, load_time
from skyledger.operators.merge import count_rows_per_key
from skyledger.operators.quality import VALID_FLAG_COL, filter_valid
from skyledger.sources.warehouse import Warehouse

_REPLACED_TS = "replaced_ts"


def get_before_image_spec(spec: TableSpec) -> TableSpec:
    """Return the spec of the companion table that stores before-images of rows updated or deleted in `spec`."""
    return TableSpec(
        spec.layer,
        f"{spec.name}_former",
        (*spec.columns, load_time(_REPLACED_TS)),
        dated_by=_REPLACED_TS,
    )


@dataclass(frozen=True)
class ChangeSet:
    """Changes made by loads with a timestamp at or after `since`."""

    warehouse: Warehouse
    since: datetime

    @classmethod
    def awaiting(
        cls, warehouse: Warehouse, target: TableSpec, load_ts: datetime
    ) -> ChangeSet | None:
        """Return the changes pending for `target`, including those from failed runs, or None if it was never loaded."""
        loaded_at = warehouse.table(target).properties.loaded_at
        return loaded_at and cls(
            warehouse,
            min(datetime.fromisoformat(loaded_at) + timedelta.resolution, load_ts),
        )

    def current(self, spec: TableSpec) -> DataFrame:
        """Return the inserted and updated rows."""
        return self.warehouse.read(spec).filter(self._is_recent(spec.stamps[1]))

    def added(self, spec: TableSpec) -> DataFrame:
        return self.warehouse.read(spec).filter(self._is_recent(spec.stamps[0]))

    def former(self, spec: TableSpec) -> DataFrame:
        """Return the before-images of updated and deleted rows."""
        before_images = self.warehouse.read(get_before_image_spec(spec))
        return before_images.filter(
            self._is_recent(_REPLACED_TS) & ~self._is_recent(spec.stamps[1])
        ).drop(_REPLACED_TS)

    def before_and_after(self, spec: TableSpec) -> DataFrame:
        return self.former(spec).unionByName(self.current(spec))

    def differences(self, spec: TableSpec, *columns: str) -> DataFrame:
        """Return the symmetric difference of `columns` values between the valid before- and after-images."""
        images = self.former(spec), self.current(spec)
        if VALID_FLAG_COL in spec.names:
            images = map(filter_valid, images)
        return (
            count_rows_per_key(*images, columns)
            .filter("source_count = 0 OR target_count = 0")
            .select(*columns)
        )

    def _is_recent(self, timestamp_col: str) -> Column:
        return F.col(timestamp_col) >= utc_timestamp_lit(self.since)
