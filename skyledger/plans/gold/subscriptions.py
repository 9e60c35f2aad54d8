"""Load the subscription fact."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from skyledger.model import gold
from skyledger.operators.lookups import lookup_surrogate_key
from skyledger.plans.gold.preflight import open_fact
from skyledger.plans.loads import load_valid_records, upsert
from skyledger.plans.result import LoadResult
from skyledger.sources.warehouse import Warehouse

FACT = gold.FACT_PRODUCT_SUBSCRIPTIONS


def with_subscription_keys(warehouse: Warehouse, records: DataFrame) -> DataFrame:
    rows = lookup_surrogate_key(
        records, warehouse.members(gold.DIM_CUSTOMER), ["customer_id"], "customer_key"
    )
    return lookup_surrogate_key(
        rows, warehouse.members(gold.DIM_DATA_PRODUCT), ["product_code"], "product_key"
    )


def load_subscription_fact(
    warehouse: Warehouse, records: DataFrame, load_ts: datetime
) -> LoadResult:
    """Upsert the valid Silver subscriptions and report the number of invalid records skipped."""
    table = open_fact(warehouse, FACT)
    return load_valid_records(
        FACT,
        records,
        lambda valid_records: upsert(
            table, with_subscription_keys(warehouse, valid_records), load_ts
        ),
    )
