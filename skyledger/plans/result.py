"""Row count metrics returned by table loads."""

from __future__ import annotations

from dataclasses import astuple, dataclass
from operator import add


@dataclass(frozen=True)
class LoadResult:
    """Row counts for a load. `rows_left_out` counts source rows that were skipped or rejected."""

    rows_inserted: int = 0
    rows_updated: int = 0
    rows_deleted: int = 0
    rows_left_out: int = 0

    @property
    def rows_affected(self) -> int:
        return self.rows_inserted + self.rows_updated + self.rows_deleted

    def __str__(self) -> str:
        return "{} inserted, {} updated, {} deleted, {} left out".format(*astuple(self))

    def __add__(self, other: LoadResult) -> LoadResult:
        return LoadResult(*map(add, astuple(self), astuple(other)))
