"""Declarative table and column specifications."""

from __future__ import annotations

from dataclasses import dataclass
from enum import Enum, IntEnum


class RuntimeDefault(Enum):
    """Column defaults that are resolved at load time."""

    LOAD_TIME = "load time"


class Period(IntEnum):
    """The time span of a partition. Each value is the divisor that truncates a yyyyMMdd key to that granularity."""

    DAY = 1
    MONTH = 100
    YEAR = 10000


@dataclass(frozen=True)
class ColumnSpec:
    """A column definition. For a foreign key, `parent` names the table whose primary key it references."""

    name: str
    type: str
    length: int | None = None
    required: bool = False
    default: bool | int | RuntimeDefault | None = None
    parent: str | None = None


def text(
    name: str,
    length: int | None = None,
    required: bool = False,
    parent: str | None = None,
) -> ColumnSpec:
    return ColumnSpec(name, "string", length, required, parent=parent)


def flag(name: str, default: bool | None = None) -> ColumnSpec:
    return ColumnSpec(name, "boolean", required=True, default=default)


def time(name: str, required: bool = False) -> ColumnSpec:
    return ColumnSpec(name, "timestamp_ntz", required=required)


def load_time(name: str) -> ColumnSpec:
    return ColumnSpec(
        name, "timestamp_ntz", required=True, default=RuntimeDefault.LOAD_TIME
    )


@dataclass(frozen=True)
class TableSpec:
    """A table definition.

    `key` is the business key and `surrogate` is the optional surrogate key. `stamps` names the created and
    updated audit timestamp columns. If `dated_by` is set, the table is partitioned on that column at `period`
    granularity. If `buckets` is set, it is hash-partitioned on its first column.
    """

    layer: str
    name: str
    columns: tuple[ColumnSpec, ...]
    key: tuple[str, ...] = ()
    surrogate: str | None = None
    stamps: tuple[str, str] | None = None
    dated_by: str | None = None
    period: Period = Period.DAY
    buckets: int | None = None

    @property
    def qualified_name(self) -> str:
        return f"{self.layer}.{self.name}"

    @property
    def names(self) -> list[str]:
        return [column.name for column in self.columns]

    @property
    def attributes(self) -> list[str]:
        """The columns supplied by the source: all except the surrogate key and audit timestamps."""
        return [
            name
            for name in self.names
            if name != self.surrogate and name not in (self.stamps or ())
        ]

    @property
    def measures(self) -> list[str]:
        """The attributes that are neither part of the business key nor a foreign key."""
        return [
            name
            for name in self.attributes
            if name not in self.key and not self.column(name).parent
        ]

    @property
    def primary_key(self) -> tuple[str, ...]:
        return (self.surrogate,) if self.surrogate else self.key

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{column.name}` {column.type}" for column in self.columns)

    def column(self, name: str) -> ColumnSpec:
        return self.columns[self.names.index(name)]
