"""Consolidate maintenance work order headers with their labor, material and discrepancy lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.temporal import elapsed_hours
from skyledger.operators.dedup import top_contributor
from skyledger.operators.lookups import anti_join
from skyledger.operators.quality import apply_dq_rules
from skyledger.plans.quarantine import to_reject_rows
from skyledger.plans.silver.reading import (
    ConsolidatedFeed,
    Field,
    TypedFeed,
    choice,
    code,
    codes,
    timestamp_field,
    number,
    read_fields,
    tail,
    text_fields,
)
from skyledger.session import run_in_parallel
from skyledger.sources.feeds import WORK_LINES, WORK_ORDERS

LINE_TYPES = ("LABOR", "MATERIAL", "DISCREPANCY")


def read_work_orders(headers: DataFrame) -> TypedFeed:
    """Parse work order headers and compute downtime. Orders that close before they open are flagged as invalid."""
    fields = {
        "maintenance_id": Field("work_order_id"),
        "tail_number": tail(),
        "maintenance_type": code("wo_type_cd"),
        "maintenance_start_ts": timestamp_field("open_ts"),
        "maintenance_end_ts": timestamp_field("close_ts"),
        **codes("station_code"),
    }
    start_ts = F.col("maintenance_start_ts")
    end_ts = F.col("maintenance_end_ts")
    df = apply_dq_rules(
        read_fields(headers, fields), {"closes before it opens": end_ts < start_ts}
    )
    df = df.withColumn("downtime_hours", elapsed_hours(start_ts, end_ts))
    return TypedFeed(
        WORK_ORDERS, df, ["maintenance_id"], ["maintenance_id", "tail_number"]
    )


def read_work_lines(lines: DataFrame) -> TypedFeed:
    """Parse labor, material and discrepancy lines. They are never updated, so they are keyed by `ingest_seq`."""
    fields = {
        "maintenance_id": Field("work_order_id"),
        "line_type": choice("line_type", LINE_TYPES),
        **text_fields("technician_id"),
        "labor_hours": number("labor_hours", 10, 2),
    }
    return TypedFeed(
        WORK_LINES,
        read_fields(lines, fields),
        ["ingest_seq"],
        ["maintenance_id", "line_type"],
    )


def aggregate_effort_by_technician(lines: TypedFeed) -> DataFrame:
    """Aggregate labor hours and line counts per work order and technician, deduplicating replayed lines."""
    value_columns = ["maintenance_id", "line_type", "technician_id", "labor_hours"]
    deduped_df = lines.complete_rows().select(*lines.key, *value_columns).distinct()
    line_type = F.col("line_type")
    return deduped_df.groupBy("maintenance_id", "technician_id").agg(
        F.sum(F.when(line_type == "LABOR", F.col("labor_hours"))).alias("labor_hours"),
        F.count_if(line_type == "MATERIAL").alias("parts_count"),
        F.count_if(line_type == "DISCREPANCY").alias("discrepancy_count"),
    )


def rollup_work_orders(
    orders: DataFrame, lines: TypedFeed, precision: int = 10
) -> DataFrame:
    """Add line item aggregates to each work order. Total labor hours are null if they overflow `precision` digits.

    Technicians work concurrently, so labor hours can exceed the downtime.
    """
    count_columns = ["parts_count", "discrepancy_count"]
    effort = aggregate_effort_by_technician(lines).groupBy("maintenance_id")
    effort = effort.agg(
        F.sum("labor_hours")
        .try_cast(f"decimal({precision},2)")
        .alias("total_labor_hours"),
        top_contributor("technician_id", "labor_hours").alias("primary_technician_id"),
        *[F.sum(name).cast("int").alias(name) for name in count_columns],
    )
    return orders.join(effort, "maintenance_id", "left").fillna(0, subset=count_columns)


def get_work_order_rejects(
    headers: TypedFeed, lines: TypedFeed, orders: DataFrame
) -> DataFrame:
    """Return rejects for incomplete headers and lines, and for orphan lines with no match in `orders`."""
    orphan_lines = anti_join(lines.complete_rows(), orders, ["maintenance_id"])
    return (
        headers.rejects()
        .union(lines.rejects())
        .union(to_reject_rows(orphan_lines, WORK_LINES, "no work order"))
    )


def slv_aircraft_maintenance(
    raw_headers: DataFrame, raw_lines: DataFrame
) -> ConsolidatedFeed:
    """Build one row per work order. Lines with no matching order are rejected."""
    headers = read_work_orders(raw_headers)
    lines = read_work_lines(raw_lines)

    def build_records_and_rejects() -> tuple[DataFrame, DataFrame]:
        orders, line_items = run_in_parallel(
            raw_headers.sparkSession, headers.parsed_once, lines.parsed_once
        )
        return rollup_work_orders(orders.records(), line_items), get_work_order_rejects(
            orders, line_items, orders.complete_rows()
        )

    return ConsolidatedFeed(
        lambda: rollup_work_orders(headers.records(), lines), build_records_and_rejects
    )
