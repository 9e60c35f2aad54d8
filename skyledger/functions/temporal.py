"""Date, time and duration helpers. Timestamps are timezone-naive UTC, so the session time zone has no effect."""

from __future__ import annotations

import re
from collections.abc import Collection, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.model.calendar import FISCAL_START_MONTH

# Date and timestamp formats used by the feeds. T and Z are literal characters.
DATE_FORMATS = ("yyyy-MM-dd", "yyyyMMdd", "MM/dd/yyyy")
TIMESTAMP_FORMATS = ("yyyy-MM-dd HH:mm:ss", "yyyy-MM-ddTHH:mm:ssZ", "MM/dd/yyyy HH:mm")

_ISO_FORMAT = "yyyy-MM-dd HH:mm:ss"
_CASTABLE_FORMATS = ("yyyy-MM-dd", _ISO_FORMAT, "yyyy-MM-ddTHH:mm:ssZ")
_FORMAT_TOKEN = re.compile("yyyy|MM|dd|HH|mm|ss")


def _token_to_regex(part: re.Match) -> str:
    year_zero_guard = "(?!0000)" if part[0] == "yyyy" else ""
    return f"{year_zero_guard}(?<{part[0]}>[0-9]{{{len(part[0])}}})"


def _to_iso_string(text: Column, fmt: str) -> Column:
    """Convert `text` to an ISO-formatted string; null unless it matches `fmt` exactly."""
    pattern = rf"\A{_FORMAT_TOKEN.sub(_token_to_regex, re.escape(fmt))}\z"
    if fmt in _CASTABLE_FORMATS:
        return F.when(text.rlike(pattern), text)
    replacement = _FORMAT_TOKEN.sub(
        lambda part: f"${{{part[0]}}}" if part[0] in fmt else "00", _ISO_FORMAT
    )
    return F.when(text.rlike(pattern), F.regexp_replace(text, pattern, replacement))


def parse_temporal(text: Column, formats: Sequence[str], sql_type: str) -> Column:
    """Parse text in any of the given fixed-width formats; null for other text and invalid dates."""
    return F.coalesce(*[_to_iso_string(text, fmt) for fmt in formats]).try_cast(
        sql_type
    )


def parse_date(text: Column) -> Column:
    return parse_temporal(text, DATE_FORMATS, "date")


def parse_time(text: Column) -> Column:
    return parse_temporal(text, TIMESTAMP_FORMATS, "timestamp_ntz")


def utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


def utc_timestamp_lit(value: datetime | None) -> Column:
    """Create a UTC timestamp literal. A plain `lit` would shift it by the system time zone."""
    if value is not None and value.tzinfo is not None:
        value = value.astimezone(UTC).replace(tzinfo=None)
    return F.lit(value and value.isoformat()).cast("timestamp_ntz")


def calendar_day(value: date | None) -> Column:
    """Create a date literal. A plain `lit` fails on years before 1000, which can occur in bad data."""
    return F.lit(value and value.isoformat()).cast("date")


def integer_divide(dividend: Column, divisor: int) -> Column:
    """Perform integer division, truncating toward zero."""
    return F.call_function("div", dividend, F.lit(divisor))


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def elapsed_fractional_seconds(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from `start` to `end`, including the fractional part."""
    return (_to_column(end) - _to_column(start)).cast("decimal(18,6)")


def elapsed_seconds(start: Column | str, end: Column | str) -> Column:
    """Return the whole seconds from `start` to `end`, truncated toward zero."""
    return (_to_column(end) - _to_column(start)).cast("bigint")


def elapsed_minutes(start: Column | str, end: Column | str) -> Column:
    """Return the whole minutes from `start` to `end`, truncated toward zero."""
    return integer_divide(elapsed_seconds(start, end), 60)


def seconds_to_hours(seconds: Column, precision: int = 10) -> Column:
    """Convert exact seconds to hours, rounded half-up to two decimal places; null on overflow."""
    return (seconds / 3600).try_cast(f"decimal({precision},2)")


def elapsed_hours(
    start: Column | str, end: Column | str, precision: int = 10
) -> Column:
    return seconds_to_hours(elapsed_fractional_seconds(start, end), precision)


def time_bucket(timestamp: Column | str, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width bucket containing the timestamp. Indexes increase with time."""
    return integer_divide(
        elapsed_seconds(utc_timestamp_lit(datetime.min), timestamp), bucket_seconds
    )


def start_of_hour(timestamp: Column | str) -> Column:
    midnight = _to_column(timestamp).cast("date").cast("timestamp_ntz")
    return midnight + F.make_dt_interval(hours=F.hour(timestamp))


def date_key(value: Column | str) -> Column:
    """Convert a date or timestamp to the yyyyMMdd integer key of the calendar dimension."""
    date_col = _to_column(value).cast("date")
    return F.year(date_col) * 10000 + F.month(date_col) * 100 + F.dayofmonth(date_col)


def date_of_key(key: int) -> date:
    return date(key // 10000, key // 100 % 100, key % 100)


def date_from_key(key: str) -> Column:
    """Convert a yyyyMMdd key column to a date."""
    return F.expr(f"make_date({key} DIV 10000, {key} DIV 100 % 100, {key} % 100)")


def collect_date_keys(df: DataFrame, date_col: str | None = None) -> set[int]:
    """Collect the distinct date keys of `date_col`, or of `date_key` by default. The calendar bounds the set's size."""
    return set(
        df.agg(F.collect_set(date_key(date_col) if date_col else "date_key")).first()[0]
    )


def date_keys_predicate(date_col: str, date_keys: Collection[int]) -> Column:
    """Build a filter matching a date or timestamp column to `date_keys`, in a form that allows predicate pushdown."""
    date_literals = ", ".join(
        f"DATE '{date_of_key(key).isoformat()}'" for key in sorted(date_keys)
    )
    return F.expr(
        f"CAST({date_col} AS DATE) IN ({date_literals})" if date_literals else "false"
    )


def calendar_parts(date_col: Column | str) -> dict[str, Column]:
    """Extract the day of the month, ISO week, month, quarter and year."""
    extractors = {
        "day": F.dayofmonth,
        "week": F.weekofyear,
        "month": F.month,
        "quarter": F.quarter,
        "year": F.year,
    }
    return {
        name: extract(date_col).cast("smallint") for name, extract in extractors.items()
    }


def fiscal_period(
    date_col: Column | str, start_month: int = FISCAL_START_MONTH
) -> dict[str, Column]:
    """Return the fiscal year and quarter. A fiscal year is labeled with the calendar year in which it starts."""
    if not 1 <= start_month <= 12:
        raise ValueError(f"A fiscal year starts in month 1 to 12, not {start_month}")
    shifted_date = F.add_months(date_col, 1 - start_month)
    return {
        "fiscal_year": F.year(shifted_date).cast("smallint"),
        "fiscal_quarter": F.quarter(shifted_date).cast("smallint"),
    }


def is_weekend(date_col: Column | str) -> Column:
    return F.weekday(date_col) >= 5
