"""Cleaning and strict parsing of raw text. Unparseable input returns null instead of raising an error."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def clean_text(raw: Column | str) -> Column:
    """Trim leading and trailing spaces and convert empty strings to null."""
    trimmed = F.trim(raw)
    return F.when(trimmed != "", trimmed)


def clean_code(raw: Column | str) -> Column:
    """Clean and uppercase a case-insensitive code."""
    return F.upper(clean_text(raw))


def parse_int(text: Column, sql_type: str = "int") -> Column:
    """Parse digits with an optional minus sign. A plain cast would also accept `+1` or a trailing tab."""
    return F.when(text.rlike(r"\A-?[0-9]+\z"), text.try_cast(sql_type))


def parse_decimal(text: Column, precision: int, scale: int) -> Column:
    """Parse a plain decimal number, rounding half-up to `scale`; null if the rounded value overflows."""
    return F.when(
        text.rlike(r"\A-?[0-9]+(\.[0-9]+)?\z"),
        text.try_cast(f"decimal({precision},{scale})"),
    )


def map_domain(code: Column, mapping: Mapping[str, object]) -> Column:
    """Map a code to its standard value; null for unknown codes."""
    return F.coalesce(
        *[F.when(code == source_code, value) for source_code, value in mapping.items()]
    )


def concat_matching_labels(conditions: Mapping[str, Column], separator: str) -> Column:
    """Concatenate the labels whose condition is true, in the given order; null if none match."""
    labels = F.concat_ws(
        separator,
        *[F.when(condition, label) for label, condition in conditions.items()],
    )
    return F.when(labels != "", labels)
