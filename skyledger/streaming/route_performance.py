"""Daily route performance, kept current as flights are revised."""

from __future__ import annotations

from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.measures import (
    ADDITIVE_MEASURES,
    additive_flight_measures,
    punctuality_metrics,
)
from skyledger.functions.temporal import date_key, utc_now
from skyledger.model.spec import ColumnSpec, TableSpec, flag, text, time
from skyledger.operators.merge import classify_newer_changes
from skyledger.plans.loads import merge_with_combiner, read_merge_target, write_changes
from skyledger.plans.silver.flights import current_flights
from skyledger.session import materialize
from skyledger.sources.feeds import FLIGHT_REVISIONS, REVISION_ORDER
from skyledger.sources.warehouse import Warehouse

_ROUTE_DAY_COLUMNS = (text("route_id"), ColumnSpec("date_key", "int", required=True))

ROUTE_TOTALS = TableSpec(
    "gold",
    "live_route_performance",
    (
        *_ROUTE_DAY_COLUMNS,
        *(ColumnSpec(name, "bigint", required=True) for name in ADDITIVE_MEASURES),
        ColumnSpec("avg_delay_minutes", "decimal(10,2)"),
        ColumnSpec("otp_percentage", "decimal(5,2)"),
    ),
    key=("route_id", "date_key"),
    dated_by="date_key",
)

FLIGHT_CONTRIBUTIONS = TableSpec(
    "gold",
    "live_route_performance_flights",
    (
        text("flight_id", required=True),
        *_ROUTE_DAY_COLUMNS,
        ColumnSpec("delay_minutes", "int"),
        flag("cancelled_flag"),
        time("updated_ts"),
        ColumnSpec("ingest_seq", "bigint"),
    ),
    key=("flight_id",),
    dated_by="date_key",
)


def _build_signed_delta(sign: int) -> Column:
    return F.struct(
        *ROUTE_TOTALS.key, "delay_minutes", "cancelled_flag", F.lit(sign).alias("sign")
    )


def _aggregate_route_totals(measures_df: DataFrame) -> DataFrame:
    totals_df = measures_df.groupBy(*ROUTE_TOTALS.key).agg(
        *[F.sum(name).alias(name) for name in ADDITIVE_MEASURES]
    )
    return totals_df.withColumns(punctuality_metrics())


@dataclass(frozen=True)
class RoutePerformanceStream:
    """Updates route totals by adding each newer revision and retracting the flight's previous contribution.

    The totals are written before the per-flight contributions. If the job fails between the two writes, the
    retried batch produces the same changes, and the idempotent totals merge skips the already applied batch.
    """

    feeds: ClassVar = (FLIGHT_REVISIONS,)
    warehouse: Warehouse

    def apply(self, batch_key: str, revisions_df: DataFrame) -> None:
        contributions_table = self.warehouse.table(FLIGHT_CONTRIBUTIONS)
        latest_df = current_flights(revisions_df).withColumn(
            "date_key", date_key("flight_date")
        )
        latest_df = materialize(latest_df.select(*FLIGHT_CONTRIBUTIONS.names))
        target_df, carry_columns = read_merge_target(
            contributions_table, batch=latest_df
        )
        target_df = target_df.withColumn("retracted", _build_signed_delta(-1))
        changes_df = materialize(
            classify_newer_changes(
                target_df,
                latest_df,
                ["flight_id"],
                REVISION_ORDER,
                [*carry_columns, "retracted"],
            )
        )
        signed_df = changes_df.select(
            F.inline(F.array(_build_signed_delta(1), "retracted"))
        ).filter(F.isnotnull("sign"))
        deltas_df = _aggregate_route_totals(
            signed_df.withColumns(
                {
                    name: value * F.col("sign")
                    for name, value in additive_flight_measures().items()
                }
            )
        )

        totals_table = self.warehouse.table(ROUTE_TOTALS)
        merge_with_combiner(
            totals_table,
            deltas_df,
            lambda df: _aggregate_route_totals(df).filter(F.col("flight_count") > 0),
            batch_key,
        )
        write_changes(contributions_table, changes_df, utc_now())

    def read(self) -> DataFrame:
        return self.warehouse.read(ROUTE_TOTALS)
