"""Build and load the date dimension."""

from __future__ import annotations

import threading
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.temporal import (
    calendar_day,
    calendar_parts,
    date_key,
    date_of_key,
    fiscal_period,
    is_weekend,
)
from skyledger.model import gold
from skyledger.model.calendar import Calendar
from skyledger.model.spec import ColumnSpec, TableSpec
from skyledger.operators.lookups import add_exists_flag
from skyledger.operators.merge import filter_new_rows
from skyledger.plans.loads import upsert_changed
from skyledger.plans.result import LoadResult
from skyledger.sources.warehouse import Warehouse

# Holiday and fiscal settings used to build the date dimension, persisted so that dates added later are consistent.
CALENDAR_RULES = TableSpec(
    "gold",
    "calendar_rules",
    (ColumnSpec("holiday_date", "date"), ColumnSpec("fiscal_start_month", "int")),
)

_CALENDAR_LOCK = threading.Lock()


def add_business_day_flags(
    df: DataFrame, date_col: str, holidays: DataFrame | None
) -> DataFrame:
    """Flag weekends, holidays (from `holidays.holiday_date`) and business days, which are neither."""
    if holidays is None:
        df = df.withColumn("holiday_flag", F.lit(False))
    else:
        df = add_exists_flag(df, holidays, {date_col: "holiday_date"}, "holiday_flag")
    weekend = is_weekend(date_col)
    return df.withColumns(
        {
            "is_weekend_flag": weekend,
            "business_day_flag": ~weekend & ~F.col("holiday_flag"),
        }
    )


def calendar_days(
    spark: SparkSession, calendar: Calendar, holidays: DataFrame | None = None
) -> DataFrame:
    """Generate one date dimension row per day in the calendar's range."""
    offsets = spark.range(
        (calendar.last_day - calendar.first_day).days + 1, numPartitions=1
    )
    days = offsets.select(
        F.date_add(calendar_day(calendar.first_day), F.col("id").cast("int")).alias(
            "date"
        )
    )
    date_parts = calendar_parts("date") | fiscal_period(
        "date", calendar.fiscal_start_month
    )
    days = days.withColumns({"date_key": date_key("date"), **date_parts})
    return add_business_day_flags(days, "date", holidays).select(*gold.DIM_DATE.names)


def load_dim_date(
    warehouse: Warehouse, calendar: Calendar, holidays: DataFrame, load_ts: datetime
) -> LoadResult:
    """Upsert the date dimension. Existing dates and holidays are retained, since facts may reference them."""
    table = warehouse.table(gold.DIM_DATE)
    rules = warehouse.table(CALENDAR_RULES)
    all_holidays = (
        rules.read()
        .select("holiday_date")
        .union(holidays)
        .agg(F.collect_set("holiday_date").alias("dates"))
    )
    fiscal_start = F.lit(calendar.fiscal_start_month).alias("fiscal_start_month")
    rules.overwrite(
        all_holidays.select(
            F.explode_outer("dates").alias("holiday_date"), fiscal_start
        )
    )
    if table.periods:
        calendar = _widen_date_range(
            calendar, *table.read().agg(F.min("date_key"), F.max("date_key")).first()
        )
    return upsert_changed(
        table,
        calendar_days(warehouse.spark, calendar, rules.read()),
        load_ts,
        table.periods,
    )


def extend_calendar(warehouse: Warehouse, df: DataFrame) -> LoadResult:
    """Append only the missing dates that the date dimension needs to cover every `date_key` in `df` without gaps."""
    required_range = df.agg(F.min("date_key"), F.max("date_key")).first()
    # Facts are loaded concurrently, and each load must see the dates added by the others.
    with _CALENDAR_LOCK:
        table = warehouse.table(gold.DIM_DATE)
        *existing_range, existing_count = (
            table.read().agg(F.min("date_key"), F.max("date_key"), F.count("*")).first()
        )
        bounds = [date_of_key(key) for key in (*required_range, *existing_range) if key]
        if not bounds or (max(bounds) - min(bounds)).days + 1 == existing_count:
            return LoadResult()
        rules = warehouse.read(CALENDAR_RULES)
        calendar = Calendar(
            min(bounds),
            max(bounds),
            (rules.first() or warehouse.calendar).fiscal_start_month,
        )
        table.write(
            filter_new_rows(
                table.read(),
                calendar_days(warehouse.spark, calendar, rules),
                ["date_key"],
            )
        )
        return LoadResult(
            rows_inserted=(max(bounds) - min(bounds)).days + 1 - existing_count
        )


def _widen_date_range(calendar: Calendar, *date_keys: int | None) -> Calendar:
    bounds = [
        calendar.first_day,
        calendar.last_day,
        *map(date_of_key, filter(None, date_keys)),
    ]
    return replace(calendar, first_day=min(bounds), last_day=max(bounds))
