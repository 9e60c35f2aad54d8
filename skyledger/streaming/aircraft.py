"""Maintain SCD Type 2 aircraft history from a registry stream whose rows may arrive out of order."""

from __future__ import annotations

from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame

from skyledger.model import gold, silver
from skyledger.model.spec import ColumnSpec, TableSpec, text, time
from skyledger.operators.dedup import dedup_latest
from skyledger.operators.lookups import END, EFFECTIVE_START, semi_join, anti_join
from skyledger.operators.versions import CURRENT_FLAG_COL
from skyledger.plans.gold.dimensions import AIRCRAFT_ATTRIBUTES, aircraft_versions
from skyledger.plans.loads import clustered
from skyledger.plans.silver.masters import aircraft_states, slv_aircraft
from skyledger.session import materialize
from skyledger.sources.feeds import INGESTION_ORDER, REGISTRY
from skyledger.sources.warehouse import Warehouse

_VERSION_KEY = ("tail_number", EFFECTIVE_START)
_STATE_COLUMNS = (
    *map(
        gold.DIM_AIRCRAFT.column, (*_VERSION_KEY, *AIRCRAFT_ATTRIBUTES, "source_system")
    ),
    text("operator_airline_code"),
)
_INGESTION_COLUMNS = (time("ingested_ts"), ColumnSpec("ingest_seq", "bigint"))
_VALIDITY_COLUMNS = tuple(map(gold.DIM_AIRCRAFT.column, (END, CURRENT_FLAG_COL)))
_TAIL_BUCKETS = 32

REGISTRY_STATES = TableSpec(
    "silver",
    "live_aircraft_states",
    (*_STATE_COLUMNS, *_INGESTION_COLUMNS),
    _VERSION_KEY,
    buckets=_TAIL_BUCKETS,
)
AIRCRAFT_HISTORY = TableSpec(
    "gold",
    "live_aircraft_versions",
    (*_STATE_COLUMNS, *_VALIDITY_COLUMNS),
    _VERSION_KEY,
    buckets=_TAIL_BUCKETS,
)


@dataclass(frozen=True)
class AircraftVersionStream:
    """Rebuilds the versions of each tail number in a micro-batch from its full history of daily states.

    Unchanged states are also retained, because a late-arriving earlier row can turn one into the start of a version.
    Operators are resolved against the Silver airline table. Only the affected buckets are read and written.
    """

    feeds: ClassVar = (REGISTRY,)
    warehouse: Warehouse

    def apply(self, batch_id: str, registry: DataFrame) -> None:
        state_table = self.warehouse.table(REGISTRY_STATES)
        history_table = self.warehouse.table(AIRCRAFT_HISTORY)
        incoming_df = materialize(
            aircraft_states(slv_aircraft(registry, self.warehouse.read(silver.AIRLINE)))
        )
        if state_table.properties.last_batch != batch_id:
            state_table.write(clustered(state_table, incoming_df), last_batch=batch_id)
        buckets = state_table.periods_of(incoming_df)
        states_df = dedup_latest(
            semi_join(state_table.read(buckets), incoming_df, ["tail_number"]),
            _VERSION_KEY,
            INGESTION_ORDER,
        )
        rebuilt_df = aircraft_versions(states_df).select(*AIRCRAFT_HISTORY.names)
        unaffected_df = anti_join(
            history_table.read(buckets), incoming_df, ["tail_number"]
        )
        history_table.write(
            clustered(history_table, unaffected_df.unionByName(rebuilt_df)),
            replacing=buckets,
        )

    def read(self) -> DataFrame:
        return self.warehouse.read(AIRCRAFT_HISTORY)
