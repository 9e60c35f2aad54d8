"""Load the six SCD Type 1 dimensions and the SCD Type 2 aircraft dimension."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.measures import alias_columns
from skyledger.model import gold, silver
from skyledger.model.calendar import FIRST_DAY
from skyledger.model.spec import TableSpec
from skyledger.operators.lookups import (
    EFFECTIVE_START,
    UNKNOWN_KEY,
    lookup_join,
    lookup_role_playing_keys,
)
from skyledger.operators.quality import ValidationError
from skyledger.operators.versions import (
    CURRENT_FLAG_COL,
    classify_scd2_changes,
    build_scd2_history,
)
from skyledger.plans.loads import (
    load_valid_records,
    read_merge_target,
    write_changes,
    upsert,
    upsert_changed,
)
from skyledger.plans.result import LoadResult
from skyledger.session import materialize
from skyledger.sources.warehouse import Warehouse

UNKNOWN = "UNKNOWN"

# Silver source table for each SCD Type 1 dimension.
DIMENSION_SOURCES = {
    gold.DIM_AIRLINE: silver.AIRLINE,
    gold.DIM_AIRPORT: silver.AIRPORT,
    gold.DIM_ROUTE: silver.ROUTE,
    gold.DIM_EVENT_TYPE: silver.EVENT_TYPE,
    gold.DIM_CUSTOMER: silver.CUSTOMER,
    gold.DIM_DATA_PRODUCT: silver.DATA_PRODUCT,
}

# A change to any of these attributes, or to the operator, creates a new aircraft version.
AIRCRAFT_ATTRIBUTES = (
    "aircraft_type",
    "manufacturer",
    "delivery_year",
    "retirement_year",
)
_SCD2_TRACKED_COLUMNS = ("operator_airline_key", *AIRCRAFT_ATTRIBUTES)


def with_airport_keys(warehouse: Warehouse, df: DataFrame) -> DataFrame:
    roles = {
        f"{role}_airport_key": f"{role}_airport_code"
        for role in ("origin", "destination")
    }
    return lookup_role_playing_keys(
        df, warehouse.members(gold.DIM_AIRPORT), "airport_code", "airport_key", roles
    )


def load_dimension(
    warehouse: Warehouse, dimension: TableSpec, records: DataFrame, load_ts: datetime
) -> LoadResult:
    """Upsert valid Silver records into an SCD Type 1 dimension. A key whose record became invalid keeps its old row."""

    def upsert_valid(valid_df: DataFrame) -> LoadResult:
        rows = (
            with_airport_keys(warehouse, valid_df)
            if dimension is gold.DIM_ROUTE
            else valid_df
        )
        return upsert(warehouse.table(dimension), rows, load_ts)

    return load_valid_records(dimension, records, upsert_valid)


def aircraft_versions(snapshots: DataFrame) -> DataFrame:
    """Build the full SCD Type 2 history from registry snapshots, identifying operators by airline code."""
    return build_scd2_history(
        snapshots, "tail_number", ["operator_airline_code", *AIRCRAFT_ATTRIBUTES]
    )


def load_dim_aircraft(
    warehouse: Warehouse, snapshots: DataFrame, load_ts: datetime
) -> LoadResult:
    """Merge daily registry snapshots into the aircraft history. A batch may span any number of days.

    A snapshot that predates its aircraft's current version fails the load, as facts already reference those versions.
    """
    table = warehouse.table(gold.DIM_AIRCRAFT)
    snapshots = _with_operator_keys(warehouse, snapshots)
    target, carry = read_merge_target(table)
    if table.periods:
        snapshots = materialize(snapshots)
        matched = lookup_join(
            snapshots,
            target.filter(CURRENT_FLAG_COL),
            ["tail_number"],
            {"stored_start": EFFECTIVE_START},
            how="inner",
        )
        if late_row := matched.filter(
            F.col(EFFECTIVE_START) < F.col("stored_start")
        ).first():
            message_prefix = (
                f"The state of {late_row.tail_number} on {late_row[EFFECTIVE_START]}"
            )
            raise ValidationError(
                f"{message_prefix} is older than its version of {late_row.stored_start}"
            )
    return write_changes(
        table,
        classify_scd2_changes(
            target, snapshots, "tail_number", _SCD2_TRACKED_COLUMNS, carry
        ),
        load_ts,
    )


def rebuild_dim_aircraft(
    warehouse: Warehouse, snapshots: DataFrame, load_ts: datetime
) -> LoadResult:
    """Rebuild the aircraft history, including past versions, from the full set of registry snapshots.

    A late-arriving airline can make old registry rows valid, and a delisted one invalidates them. Versions match on
    tail number and start date, and matches keep their surrogate key. Facts referencing the others must be rekeyed.
    """
    versions = build_scd2_history(
        _with_operator_keys(warehouse, snapshots), "tail_number", _SCD2_TRACKED_COLUMNS
    )
    return upsert_changed(
        warehouse.table(gold.DIM_AIRCRAFT),
        versions,
        load_ts,
        keep_former=True,
        delete_others=True,
    )


def _with_operator_keys(warehouse: Warehouse, snapshots: DataFrame) -> DataFrame:
    roles = {"operator_airline_key": "operator_airline_code"}
    snapshots = lookup_role_playing_keys(
        snapshots,
        warehouse.members(gold.DIM_AIRLINE),
        "airline_code",
        "airline_key",
        roles,
    )
    return snapshots.select(
        "tail_number", EFFECTIVE_START, *_SCD2_TRACKED_COLUMNS, "source_system"
    )


def add_unknown_member(
    warehouse: Warehouse, dimension: TableSpec, load_ts: datetime
) -> LoadResult:
    """Insert the UNKNOWN member if it is missing, so that inner joins do not drop facts whose lookup failed."""
    table = warehouse.table(dimension)
    if not table.read().filter(F.col(dimension.surrogate) == UNKNOWN_KEY).isEmpty():
        return LoadResult()
    placeholders = {"string": UNKNOWN, "date": FIRST_DAY}
    values = {
        column.name: F.lit(placeholders[column.type])
        for column in dimension.columns
        if column.type in placeholders
        and (column.required or column.name in dimension.key)
    }
    values[dimension.surrogate] = F.lit(UNKNOWN_KEY)
    table.write(
        warehouse.spark.range(1, numPartitions=1).select(*alias_columns(values)),
        load_ts,
    )
    return LoadResult(rows_inserted=1)
