"""Parse raw text into typed rows with data quality flags. All Silver jobs share these terms.

A value that is present but fails to parse is *unreadable*: it becomes null and marks its row *invalid*.
A row is *complete* if its key and required columns are non-null after parsing. A key's *record* is its latest
complete row, valid or not; an invalid record never falls back to an older row.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.aviation import normalize_tail
from skyledger.functions.temporal import parse_date, parse_time
from skyledger.functions.text import (
    clean_code,
    clean_text,
    concat_matching_labels,
    map_domain,
    parse_decimal,
    parse_int,
)
from skyledger.operators.dedup import dedup_latest
from skyledger.operators.placement import with_source_split
from skyledger.operators.quality import (
    REJECT_REASON_COL,
    VALID_FLAG_COL,
    apply_dq_rules,
)
from skyledger.operators.sizing import resolve_duplicate_keys
from skyledger.plans.quarantine import to_reject_rows
from skyledger.session import write_scratch_table
from skyledger.sources.feeds import INGESTION_ORDER

_RAW_ROW_COL = "raw_row"


@dataclass(frozen=True)
class Field:
    """A raw source column, the function that cleans its text and an optional parser for non-string types."""

    source: str
    clean: Callable[[str], Column] = clean_text
    parse: Callable[[Column], Column] | None = None


def text_fields(*source_cols: str) -> dict[str, Field]:
    return {source_col: Field(source_col) for source_col in source_cols}


def code(source_col: str) -> Field:
    return Field(source_col, clean_code)


def codes(*source_cols: str) -> dict[str, Field]:
    return {source_col: code(source_col) for source_col in source_cols}


def tail(source_col: str = "tail_number") -> Field:
    return Field(source_col, normalize_tail)


def choice(
    source_col: str, allowed_values: Mapping[str, object] | Sequence[str]
) -> Field:
    """Return a code field restricted to `allowed_values`. A mapping also translates each code to its value."""
    mapping = (
        allowed_values
        if isinstance(allowed_values, Mapping)
        else {value: value for value in allowed_values}
    )
    return Field(source_col, clean_code, partial(map_domain, mapping=mapping))


def day(source_col: str) -> Field:
    return Field(source_col, parse=parse_date)


def timestamp_field(source_col: str) -> Field:
    return Field(source_col, parse=parse_time)


def integer_field(source_col: str) -> Field:
    return Field(source_col, parse=parse_int)


def number(source_col: str, precision: int, scale: int) -> Field:
    return Field(
        source_col, parse=partial(parse_decimal, precision=precision, scale=scale)
    )


def read_fields(
    raw_df: DataFrame,
    fields: Mapping[str, Field],
    raw_columns: Sequence[str] | None = None,
) -> DataFrame:
    """Parse `fields` and flag unreadable values, retaining the ingestion order, source system and raw row."""
    fields = {**fields, **text_fields("source_system")}
    parsers = {name: field.parse for name, field in fields.items() if field.parse}
    cleaned_df = raw_df.select(
        *INGESTION_ORDER,
        F.struct(*(raw_columns or raw_df.columns)).alias(_RAW_ROW_COL),
        *[
            field.clean(field.source).alias(f"_{name}" if name in parsers else name)
            for name, field in fields.items()
        ],
    )
    typed_df = cleaned_df.withColumns(
        {name: parse(F.col(f"_{name}")) for name, parse in parsers.items()}
    )
    rules = {
        f"unreadable {fields[name].source}": F.isnull(name) & F.isnotnull(f"_{name}")
        for name in parsers
    }
    return apply_dq_rules(typed_df, rules).drop(*[f"_{name}" for name in parsers])


@dataclass(frozen=True)
class TypedFeed:
    """All rows of a feed, typed and quality-flagged, along with its key and required columns."""

    name: str
    rows: DataFrame
    key: Sequence[str]
    required: Sequence[str]
    is_stored: bool = False

    def is_complete(self) -> Column:
        return reduce(and_, map(F.isnotnull, self.required))

    def complete_rows(self) -> DataFrame:
        return self._where(self.is_complete()).drop(_RAW_ROW_COL)

    def valid_rows(self) -> DataFrame:
        return self._where(self._is_usable()).drop(_RAW_ROW_COL)

    def records(self) -> DataFrame:
        """Return the latest complete row for each key."""
        return dedup_latest(self.complete_rows(), self.key, INGESTION_ORDER)

    def rejects(self, with_faulty: bool = False) -> DataFrame:
        """Return incomplete rows in raw form. `with_faulty` adds invalid rows, for loads that cannot store them."""
        rejected_df = self._where(
            ~self._is_usable() if with_faulty else ~self.is_complete()
        )
        null_reasons = concat_matching_labels(
            {f"missing {name}": F.isnull(name) for name in self.required}, "; "
        )
        return to_reject_rows(
            rejected_df,
            self.name,
            F.concat_ws("; ", null_reasons, REJECT_REASON_COL),
            F.col(_RAW_ROW_COL),
        )

    def parsed_once(self) -> TypedFeed:
        """Materialize the feed to scratch storage for jobs that read it twice, since parsing dominates load cost."""
        pruned_df = self.rows.withColumn(
            _RAW_ROW_COL, F.when(~self._is_usable(), F.col(_RAW_ROW_COL))
        )
        return replace(self, rows=write_scratch_table(pruned_df), is_stored=True)

    def records_and_rejects(self) -> tuple[DataFrame, DataFrame]:
        """Return the records to load and the rows to quarantine. Unshuffled records retain their source split."""
        parsed_feed = self.parsed_once()
        deduplicate = partial(dedup_latest, keys=self.key, order_by=INGESTION_ORDER)
        return (
            resolve_duplicate_keys(
                with_source_split(parsed_feed.complete_rows()), self.key, deduplicate
            ),
            parsed_feed.rejects(),
        )

    def _is_usable(self) -> Column:
        return self.is_complete() & F.col(VALID_FLAG_COL)

    def _where(self, condition: Column) -> DataFrame:
        """Filter rows. Unless stored, use a generator to block predicate pushdown, which would repeat the parsing."""
        if self.is_stored:
            return self.rows.filter(condition)
        return (
            self.rows.withColumn("_keep", F.explode(F.array(condition)))
            .filter("_keep")
            .drop("_keep")
        )


@dataclass(frozen=True)
class ConsolidatedFeed:
    """A Silver table built from several feeds. Exposes the part of the `TypedFeed` interface that loads use."""

    records: Callable[[], DataFrame]
    records_and_rejects: Callable[[], tuple[DataFrame, DataFrame]]
