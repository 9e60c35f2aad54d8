"""Silver transformations for customer subscriptions to data products."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from skyledger.operators.lookups import validate_references
from skyledger.plans.silver.reading import (
    TypedFeed,
    code,
    codes,
    day,
    read_fields,
    text_fields,
)
from skyledger.sources.feeds import SUBSCRIPTIONS


def read_subscriptions(raw: DataFrame) -> TypedFeed:
    """Parse subscription terms. Both dates are inclusive, and a null end date means the term is open-ended."""
    fields = {
        **text_fields("subscription_id", "customer_id"),
        **codes("product_code"),
        "start_date": day("start_date"),
        "end_date": day("end_date"),
        "subscription_tier": code("tier"),
        "subscription_status": code("status"),
    }
    required_cols = ["subscription_id", "customer_id", "product_code"]
    return TypedFeed(
        SUBSCRIPTIONS, read_fields(raw, fields), ["subscription_id"], required_cols
    )


def slv_subscription(
    raw: DataFrame, customers: DataFrame, products: DataFrame
) -> TypedFeed:
    """Parse subscriptions and check that each references a valid Silver customer and product, active or not."""
    feed = read_subscriptions(raw)
    references = {
        "customer_id": (customers, "customer_id"),
        "product_code": (products, "product_code"),
    }
    return replace(feed, rows=validate_references(feed.rows, references))
