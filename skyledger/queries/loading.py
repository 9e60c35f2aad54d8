"""Helpers for the load sequence that the dimension and fact queries replay: an initial load, then a merge."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.temporal import utc_timestamp_lit
from skyledger.model import gold
from skyledger.model.spec import TableSpec
from skyledger.plans.gold.preflight import get_referenced_dimensions
from skyledger.plans.run import load_tables
from skyledger.plans.silver.layer import SilverLayer
from skyledger.session import run_in_parallel
from skyledger.sources.warehouse import Warehouse

# The first load reads only rows ingested before its timestamp; the second has no cutoff.
FIRST_LOAD_TS = datetime(2024, 3, 15)
SECOND_LOAD_TS = datetime(2024, 6, 1)
LOAD_CUTOFFS = {FIRST_LOAD_TS: FIRST_LOAD_TS, SECOND_LOAD_TS: None}

ROUTE_DIMENSIONS = (gold.DIM_AIRPORT, gold.DIM_ROUTE)
FLEET_DIMENSIONS = (gold.DIM_AIRLINE, gold.DIM_AIRCRAFT)
FLIGHT_DIMENSIONS = (*FLEET_DIMENSIONS, *ROUTE_DIMENSIONS)


def build_temp_warehouse(
    spark: SparkSession,
    input_location: str,
    *tables: TableSpec,
    ready_for: Sequence[TableSpec] = (),
) -> tuple[Warehouse, SilverLayer]:
    """Create a temporary warehouse with `tables` fully loaded, and return it with its Silver source.

    Any other dimensions referenced by the Gold tables in `tables` or the facts in `ready_for` are created empty.
    """
    warehouse = Warehouse.temporary(spark)
    source = SilverLayer(spark, input_location)
    required_dims = {
        dim
        for spec in (*tables, *ready_for)
        if spec in gold.TABLES
        for dim in get_referenced_dimensions(spec)
    }
    warehouse.create_layers(tables=required_dims - set(tables))
    load_tables(warehouse, source, tables, FIRST_LOAD_TS)
    return warehouse, source


def records_as_of(
    source: SilverLayer, spec: TableSpec, cut_off: datetime | None
) -> DataFrame:
    """Build a Silver table snapshot from the rows ingested before `cut_off`."""
    return source.reusable(source.build(spec, cut_off).records(), spec.attributes)


def iter_load_batches(
    source: SilverLayer, spec: TableSpec
) -> Iterator[tuple[DataFrame, datetime]]:
    """Return a (Silver table snapshot, load timestamp) pair for each of the two loads."""
    snapshot_tasks = [
        partial(records_as_of, source, spec, cut_off)
        for cut_off in LOAD_CUTOFFS.values()
    ]
    return zip(run_in_parallel(source.feeds.spark, *snapshot_tasks), LOAD_CUTOFFS)


def updated_before(cut_off: datetime | None) -> Column:
    return (
        F.lit(True)
        if cut_off is None
        else F.col("updated_ts") < utc_timestamp_lit(cut_off)
    )
