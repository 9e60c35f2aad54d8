"""Daily incremental load of the aircraft fact directly from the feeds, for warehouses without a persisted Silver layer."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from skyledger.model import silver
from skyledger.operators.sizing import filter_by_keys
from skyledger.plans.gold.utilization import (
    FLIGHT_COLUMNS,
    get_dates_affected_by_orders,
    load_aircraft_utilization,
)
from skyledger.plans.result import LoadResult
from skyledger.plans.silver.flights import get_changed_date_keys, current_flights_on
from skyledger.plans.silver.layer import SilverLayer
from skyledger.plans.silver.maintenance import read_work_lines, read_work_orders
from skyledger.session import materialize
from skyledger.sources.feeds import WORK_LINES, WORK_ORDERS, FeedReader
from skyledger.sources.warehouse import Warehouse


def rerun_aircraft_fact(
    warehouse: Warehouse, input_location: str, since: datetime, load_ts: datetime
) -> LoadResult:
    """Overwrite only the dates affected by flights, order headers or order lines received from `since` onward.

    An order's dates may have changed, so both its version before `since` and its current version are considered.
    """
    spark, key = warehouse.spark, ["maintenance_id"]
    previous_silver = SilverLayer(spark, input_location, before=since)
    current_silver = SilverLayer(spark, input_location)
    incremental_reader = FeedReader(spark, input_location, since=since)
    headers = read_work_orders(incremental_reader.read(WORK_ORDERS)).complete_rows()
    lines = read_work_lines(incremental_reader.read(WORK_LINES)).rows
    changed_order_ids = materialize(
        headers.select(key).union(lines.select(key)).distinct()
    )
    changed_orders = materialize(
        filter_by_keys(
            previous_silver.work_orders().union(current_silver.work_orders()),
            changed_order_ids,
            key,
        )
    )

    revisions = current_silver.revisions()
    get_flights = partial(current_flights_on, revisions)
    date_keys = get_changed_date_keys(revisions, since) | get_dates_affected_by_orders(
        changed_orders, revisions, get_flights
    )
    flights = current_silver.reusable(get_flights(date_keys), FLIGHT_COLUMNS)
    all_orders = current_silver.reusable(
        current_silver.valid(silver.AIRCRAFT_MAINTENANCE)
    )
    return load_aircraft_utilization(warehouse, flights, all_orders, load_ts, date_keys)
