"""Streaming jobs that track flight leg status and consolidate schedule, movement and tracking data."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.temporal import date_key, elapsed_minutes, utc_now
from skyledger.model import silver
from skyledger.model.spec import ColumnSpec, TableSpec, text, time
from skyledger.operators.dedup import dedup_latest
from skyledger.operators.lookups import lookup_join
from skyledger.plans.loads import merge_with_combiner, upsert_changed
from skyledger.plans.silver import flights
from skyledger.plans.silver.flights import (
    LEG_KEY,
    MESSAGE_TYPES,
    PROVIDERS,
    TAIL_DAY_KEY,
    combine_reports,
    report_of,
)
from skyledger.session import run_in_parallel
from skyledger.sources.feeds import INGESTION_ORDER, MOVEMENTS, SCHEDULE, TRACKING
from skyledger.sources.warehouse import Warehouse

_INGESTION_FIELDS_DDL = "ingested_ts timestamp_ntz, ingest_seq bigint"
_TRACKING_FIELDS_DDL = "actual_departure timestamp_ntz, actual_arrival timestamp_ntz, taxi_out_minutes int, taxi_in_minutes int"
_MOVEMENT_COLUMNS = [
    ColumnSpec(
        report_of(msg_type),
        f"struct<{_INGESTION_FIELDS_DDL}, message_ts timestamp_ntz>",
    )
    for msg_type in MESSAGE_TYPES
]
_TRACKING_COLUMNS = [
    ColumnSpec(
        report_of(provider), f"struct<{_INGESTION_FIELDS_DDL}, {_TRACKING_FIELDS_DDL}>"
    )
    for provider in PROVIDERS
]
_DURATION_BOUNDS = {
    "taxi_out_minutes": ("OUT", "OFF"),
    "taxi_in_minutes": ("ON", "IN"),
    "block_minutes": ("OUT", "IN"),
}
_SCHEDULE_COLUMNS = (
    "schedule_id carrier_code flight_number tail_number origin_airport_code destination_airport_code route_id "
    "scheduled_departure_ts scheduled_arrival_ts flight_distance_miles dq_valid_flag dq_reject_reason"
)


def _build_date_partitioned_spec(
    table_name: str, key: tuple[str, ...], *columns: ColumnSpec
) -> TableSpec:
    key_columns = [
        ColumnSpec(name, silver.FLIGHT_OPERATIONS.column(name).type) for name in key
    ]
    return TableSpec(
        "silver", table_name, (*key_columns, *columns), key, dated_by="flight_date"
    )


LEG_STATUS = _build_date_partitioned_spec(
    "live_leg_status",
    LEG_KEY,
    *(time(f"{msg_type.lower()}_ts") for msg_type in MESSAGE_TYPES),
    text("phase"),
    *(ColumnSpec(name, "bigint") for name in _DURATION_BOUNDS),
    *_MOVEMENT_COLUMNS,
)
SCHEDULE_STATE = _build_date_partitioned_spec(
    "live_schedule",
    ("flight_date", "flight_id"),
    *map(silver.FLIGHT_OPERATIONS.column, _SCHEDULE_COLUMNS.split()),
    text("status"),
    time("ingested_ts"),
    ColumnSpec("ingest_seq", "bigint"),
)
MOVEMENT_STATE = _build_date_partitioned_spec(
    "live_movements", ("flight_date", "flight_id"), *_MOVEMENT_COLUMNS
)
# A tracking report is keyed by flight id if it identifies its leg directly, otherwise by tail number.
TRACKING_STATE = _build_date_partitioned_spec(
    "live_tracks", ("flight_date", "flight_id", "tail_number"), *_TRACKING_COLUMNS
)


def _with_leg_status(legs_df: DataFrame) -> DataFrame:
    timestamps = {
        msg_type: F.col(report_of(msg_type))["message_ts"] for msg_type in MESSAGE_TYPES
    }
    return legs_df.withColumns(
        {
            **{f"{msg_type.lower()}_ts": ts for msg_type, ts in timestamps.items()},
            "phase": F.coalesce(
                *[
                    F.when(ts.isNotNull(), msg_type)
                    for msg_type, ts in reversed(timestamps.items())
                ]
            ),
            **{
                name: elapsed_minutes(timestamps[start], timestamps[end])
                for name, (start, end) in _DURATION_BOUNDS.items()
            },
        }
    )


@dataclass(frozen=True)
class LegStatusStream:
    """Maintains one row per leg with its most recently received OUT, OFF, ON and IN times and its current phase."""

    feeds: ClassVar = (MOVEMENTS,)
    warehouse: Warehouse

    def apply(self, batch_id: str, messages: DataFrame) -> None:
        incoming_df = _with_leg_status(
            flights.pivot_oooi(flights.read_movements(messages), LEG_KEY)
        )
        table = self.warehouse.table(LEG_STATUS)
        merge_with_combiner(
            table,
            incoming_df,
            lambda df: _with_leg_status(combine_reports(df, LEG_KEY, MESSAGE_TYPES)),
        )

    def read(self) -> DataFrame:
        return self.warehouse.read(LEG_STATUS).drop(*map(report_of, MESSAGE_TYPES))


@dataclass(frozen=True)
class ConsolidationStream:
    """Consolidates schedule, movement and tracking records, arriving in any order, into the Silver flights table.

    State tables hold the latest record from each source, so actuals are buffered until their schedule row arrives.
    A track identified only by tail number stays keyed by it, because a later schedule row can change or remove its
    leg match. These effects never cross flight dates, so each batch reconsolidates its affected dates and upserts
    the legs that changed. Codes are validated against the Silver airline and airport tables.
    """

    feeds: ClassVar = (SCHEDULE, MOVEMENTS, TRACKING)
    warehouse: Warehouse

    def apply(
        self,
        batch_id: str,
        schedule: DataFrame,
        messages: DataFrame,
        tracking: DataFrame,
    ) -> None:
        date_keys_per_feed = run_in_parallel(
            self.warehouse.spark,
            lambda: self._hold_schedule(schedule),
            lambda: self._hold_movements(messages),
            lambda: self._hold_tracks(tracking),
        )
        if date_keys := set().union(*date_keys_per_feed):
            table = self.warehouse.table(silver.FLIGHT_OPERATIONS)
            upsert_changed(
                table,
                self._consolidate(date_keys),
                utc_now(),
                table.periods_of_dates(date_keys),
            )

    def read(self) -> DataFrame:
        return self.warehouse.read(silver.FLIGHT_OPERATIONS)

    def _hold_schedule(self, schedule: DataFrame) -> set[int]:
        keep_latest = partial(
            dedup_latest, keys=SCHEDULE_STATE.key, order_by=INGESTION_ORDER
        )
        return merge_with_combiner(
            self.warehouse.table(SCHEDULE_STATE),
            flights.read_schedule(schedule).records(),
            keep_latest,
        )

    def _hold_movements(self, messages: DataFrame) -> set[int]:
        incoming_df = flights.pivot_oooi(
            flights.read_movements(messages), MOVEMENT_STATE.key
        )
        keep_latest = partial(
            combine_reports, keys=MOVEMENT_STATE.key, kinds=MESSAGE_TYPES
        )
        return merge_with_combiner(
            self.warehouse.table(MOVEMENT_STATE), incoming_df, keep_latest
        )

    def _hold_tracks(self, tracking: DataFrame) -> set[int]:
        tracks_df = flights.read_tracks(tracking).complete_rows()
        tracks_df = flights.identify_by_number_or_callsign(
            tracks_df, self.warehouse.read(silver.AIRLINE)
        )
        tracks_df = tracks_df.withColumn(
            "tail_number", F.when(F.isnull("flight_id"), F.col("tail_number"))
        )
        keep_latest = partial(combine_reports, keys=TRACKING_STATE.key, kinds=PROVIDERS)
        return merge_with_combiner(
            self.warehouse.table(TRACKING_STATE),
            flights.pivot_tracks(tracks_df, TRACKING_STATE.key),
            keep_latest,
        )

    def _consolidate(self, date_keys: set[int]) -> DataFrame:
        def read_state(spec: TableSpec) -> DataFrame:
            table = self.warehouse.table(spec)
            return table.read(table.periods_of_dates(date_keys)).filter(
                date_key("flight_date").isin(sorted(date_keys))
            )

        schedule_df = read_state(SCHEDULE_STATE)
        tracks_df = lookup_join(
            read_state(TRACKING_STATE),
            flights.get_single_leg_tail_days(schedule_df),
            TAIL_DAY_KEY,
            {"_only_leg": "flight_id"},
        )
        tracks_df = tracks_df.withColumn(
            "flight_id", F.coalesce("flight_id", "_only_leg")
        )
        movements_df = read_state(MOVEMENT_STATE).drop("flight_date")
        legs_df = flights.join_flight_sources(
            schedule_df,
            movements_df,
            combine_reports(tracks_df, ["flight_id"], PROVIDERS),
        )
        return flights.validate_flight_codes(
            legs_df, *map(self.warehouse.read, (silver.AIRLINE, silver.AIRPORT))
        )
