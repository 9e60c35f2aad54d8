"""Human-readable views of Gold tables, with surrogate keys resolved to business codes."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.model import gold
from skyledger.operators.lookups import EFFECTIVE_START, lookup_join
from skyledger.sources.warehouse import Warehouse

# Output column -> (foreign key, referenced table, column in the referenced table).
_CODE_LOOKUPS = {
    "airline_code": ("airline_key", gold.DIM_AIRLINE, "airline_code"),
    "operator_airline_key": ("aircraft_key", gold.DIM_AIRCRAFT, "operator_airline_key"),
    "operator_airline_code": ("operator_airline_key", gold.DIM_AIRLINE, "airline_code"),
    "tail_number": ("aircraft_key", gold.DIM_AIRCRAFT, "tail_number"),
    EFFECTIVE_START: ("aircraft_key", gold.DIM_AIRCRAFT, EFFECTIVE_START),
    "route_id": ("route_key", gold.DIM_ROUTE, "route_id"),
    "origin_airport_code": ("origin_airport_key", gold.DIM_AIRPORT, "airport_code"),
    "destination_airport_code": (
        "destination_airport_key",
        gold.DIM_AIRPORT,
        "airport_code",
    ),
    "event_type_code": ("event_type_key", gold.DIM_EVENT_TYPE, "event_type_code"),
    "customer_id": ("customer_key", gold.DIM_CUSTOMER, "customer_id"),
    "product_code": ("product_key", gold.DIM_DATA_PRODUCT, "product_code"),
    "flight_id": ("flight_key", gold.FACT_FLIGHT_OPERATIONS, "flight_id"),
}
FLIGHT_CODES = (
    "airline_code",
    "tail_number",
    "operator_airline_code",
    "route_id",
    "origin_airport_code",
    "destination_airport_code",
)


def with_codes(
    warehouse: Warehouse,
    rows: DataFrame,
    codes: Sequence[str],
    salt_column: str | None = None,
) -> DataFrame:
    """Add each column in `codes` by joining on its foreign key. A null key yields a null code.

    To avoid skew, rows with a null key are distributed across tasks by `salt_column` (the first column by default).
    If `rows` has no `operator_airline_key` column, the aircraft's operator is used.
    """
    if "operator_airline_code" in codes and "operator_airline_key" not in rows.columns:
        codes = ["operator_airline_key", *codes]
    columns_by_join = defaultdict(dict)
    for name in codes:
        foreign_key, parent, column = _CODE_LOOKUPS[name]
        columns_by_join[foreign_key, parent][name] = column
    lookup_tables = {
        parent: warehouse.read(parent)
        for parent in {parent for _, parent in columns_by_join}
    }
    for (foreign_key, parent), column_mapping in columns_by_join.items():
        rows = lookup_join(
            rows,
            lookup_tables[parent],
            {foreign_key: parent.surrogate},
            column_mapping,
            scatter_nulls_by=salt_column or rows.columns[0],
        )
    return rows


def build_flights_view(warehouse: Warehouse) -> DataFrame:
    """Return the flight fact with its airline, aircraft, operator, route and airport codes."""
    fact = gold.FACT_FLIGHT_OPERATIONS
    rows = with_codes(warehouse, warehouse.read(fact), FLIGHT_CODES)
    id_columns = ["flight_key", "flight_id", "date_key"]
    return rows.select(*id_columns, *FLIGHT_CODES, *fact.measures, *fact.stamps).drop(
        "source_seq"
    )


def build_events_view(warehouse: Warehouse) -> DataFrame:
    """Return the event fact with its event type code and a flag for whether it is linked to a flight."""
    fact = gold.FACT_FLIGHT_EVENTS
    rows = with_codes(warehouse, warehouse.read(fact), ["event_type_code"])
    leading_columns = [
        "event_key",
        "event_id",
        "flight_id",
        "flight_linked",
        "event_type_code",
        "date_key",
    ]
    flagged = rows.withColumn("flight_linked", F.isnotnull("flight_key"))
    return flagged.select(
        *dict.fromkeys([*leading_columns, *fact.measures, *fact.stamps])
    )
