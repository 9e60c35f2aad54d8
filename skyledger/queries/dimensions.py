"""The eight dimension loads. Foreign keys to other dimensions are returned as their business codes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.model import gold
from skyledger.model.calendar import Calendar
from skyledger.model.spec import TableSpec
from skyledger.operators.lookups import EFFECTIVE_START
from skyledger.plans.gold.calendar import load_dim_date
from skyledger.plans.gold.dimensions import (
    DIMENSION_SOURCES,
    load_dim_aircraft,
    load_dimension,
)
from skyledger.plans.gold.views import with_codes
from skyledger.queries.loading import (
    FIRST_LOAD_TS,
    SECOND_LOAD_TS,
    iter_load_batches,
    build_temp_warehouse,
)
from skyledger.session import materialize
from skyledger.sources.warehouse import TABLES, Warehouse


def _build_dimension_view(warehouse: Warehouse, dimension: TableSpec) -> DataFrame:
    """Return a dimension with its surrogate and business keys first, and foreign keys replaced by their codes."""
    code_cols = {
        column.name: column.name.replace("_key", "_code")
        for column in dimension.columns
        if column.parent
    }
    columns = dict.fromkeys([dimension.surrogate, dimension.key[0], *dimension.names])
    dimension_df = with_codes(
        warehouse, warehouse.read(dimension), list(code_cols.values())
    )
    return dimension_df.select(*[code_cols.get(name, name) for name in columns])


def _load_dimension_in_two_batches(
    spark: SparkSession, input_location: str, dimension: TableSpec
) -> DataFrame:
    parents = [TABLES[column.parent] for column in dimension.columns if column.parent]
    warehouse, silver_layer = build_temp_warehouse(spark, input_location, *parents)
    for batch_df, load_ts in iter_load_batches(
        silver_layer, DIMENSION_SOURCES[dimension]
    ):
        load_dimension(warehouse, dimension, batch_df, load_ts)
    return _build_dimension_view(warehouse, dimension)


def dim_date(
    spark: SparkSession, input_location: str, calendar: Calendar = Calendar()
) -> DataFrame:
    """Load the date dimension (1990 to 2030 by default) with ISO weeks, fiscal periods, holidays and business days."""
    warehouse, silver_layer = build_temp_warehouse(spark, input_location)
    load_dim_date(warehouse, calendar, silver_layer.holidays(), FIRST_LOAD_TS)
    return warehouse.read(gold.DIM_DATE)


def dim_airline(spark: SparkSession, input_location: str) -> DataFrame:
    """Load airlines in two batches as SCD Type 1, preserving surrogate keys and created timestamps."""
    return _load_dimension_in_two_batches(spark, input_location, gold.DIM_AIRLINE)


def dim_airport(spark: SparkSession, input_location: str) -> DataFrame:
    """Load airports in two batches as SCD Type 1, preserving surrogate keys and created timestamps."""
    return _load_dimension_in_two_batches(spark, input_location, gold.DIM_AIRPORT)


def dim_route(spark: SparkSession, input_location: str) -> DataFrame:
    """Load routes in two batches, storing origin and destination as foreign keys to the airport dimension."""
    return _load_dimension_in_two_batches(spark, input_location, gold.DIM_ROUTE)


def dim_event_type(spark: SparkSession, input_location: str) -> DataFrame:
    """Load event types in two batches, including inactive ones."""
    return _load_dimension_in_two_batches(spark, input_location, gold.DIM_EVENT_TYPE)


def dim_customer(spark: SparkSession, input_location: str) -> DataFrame:
    """Load customers in two batches. A customer whose latest record is invalid keeps its existing row."""
    return _load_dimension_in_two_batches(spark, input_location, gold.DIM_CUSTOMER)


def dim_data_product(spark: SparkSession, input_location: str) -> DataFrame:
    """Load data products in two batches as SCD Type 1, preserving surrogate keys and created timestamps."""
    return _load_dimension_in_two_batches(spark, input_location, gold.DIM_DATA_PRODUCT)


def dim_aircraft(spark: SparkSession, input_location: str) -> DataFrame:
    """Load aircraft in two batches as SCD Type 2, versioning changes to operator, type, manufacturer or years."""
    warehouse, silver_layer = build_temp_warehouse(
        spark, input_location, gold.DIM_AIRLINE
    )
    states_df = materialize(silver_layer.aircraft_states())
    in_first_batch = F.col(EFFECTIVE_START) < FIRST_LOAD_TS.date()
    load_dim_aircraft(warehouse, states_df.filter(in_first_batch), FIRST_LOAD_TS)
    load_dim_aircraft(warehouse, states_df.filter(~in_first_batch), SECOND_LOAD_TS)
    return _build_dimension_view(warehouse, gold.DIM_AIRCRAFT).drop(
        *gold.DIM_AIRCRAFT.stamps
    )
