"""Subscription renewal labeling and prediction."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.learning.linear import LinearModel, categorical_features
from skyledger.operators.lookups import lookup_join
from skyledger.session import materialize

# A subscription term counts as a renewal if it starts within this many days of an earlier term's end date.
RENEWAL_DAYS = 45

_CUSTOMER_PRODUCT_KEYS = ("customer_id", "product_code")
_CUSTOMER_FEATURES = ("customer_type", "segment", "country")


def _renewal_features() -> dict[str, Column]:
    term_months = F.round(F.datediff("end_date", "start_date") / 30.4)
    return categorical_features(
        "product_code", *_CUSTOMER_FEATURES, "subscription_tier", months=term_months
    )


RENEWAL_MODEL = LinearModel(_renewal_features, shrinkage=8, individual="customer_id")


def label_renewals(subscriptions_df: DataFrame) -> DataFrame:
    """Return terms with a valid date range, flagged `renewed` if renewed by the same customer for the same product.

    Only the latest start date up to the renewal deadline needs checking: if any start qualifies, that one does.
    A running max over distinct dates per customer and product finds it, avoiding a self-join of a reseller's terms.
    """
    terms_df = subscriptions_df.filter(F.col("start_date") <= F.col("end_date"))
    terms_df = terms_df.withColumn("day", F.date_add("end_date", RENEWAL_DAYS))
    start_dates_df = subscriptions_df.select(
        *_CUSTOMER_PRODUCT_KEYS, F.col("start_date").alias("day"), "start_date"
    )
    timeline_df = start_dates_df.unionByName(
        terms_df.select(*_CUSTOMER_PRODUCT_KEYS, "day"), allowMissingColumns=True
    )
    timeline_df = timeline_df.groupBy(*_CUSTOMER_PRODUCT_KEYS, "day").agg(
        F.max("start_date").alias("start")
    )
    timeline_df = timeline_df.withColumn(
        "last_start",
        F.max("start").over(Window.partitionBy(*_CUSTOMER_PRODUCT_KEYS).orderBy("day")),
    )

    last_start = F.col("last_start")
    is_renewed = (last_start > F.col("start_date")) & (
        last_start >= F.date_sub("end_date", RENEWAL_DAYS)
    )
    terms_df = lookup_join(
        terms_df,
        timeline_df,
        [*_CUSTOMER_PRODUCT_KEYS, "day"],
        ["last_start"],
        hot_keys=True,
    )
    return terms_df.withColumn("renewed", is_renewed).drop("day", "last_start")


def predict_renewals(
    subscriptions_df: DataFrame,
    customers_df: DataFrame,
    train_before: date,
    censored_from: date,
    model_location: str,
) -> DataFrame:
    """Train on terms that ended before `train_before` and predict the renewal probability of each later term.

    `renewed` is null for terms ending on or after `censored_from`, since they may still be renewed.
    """
    projected_df = materialize(
        subscriptions_df.select(
            "subscription_id",
            *_CUSTOMER_PRODUCT_KEYS,
            "start_date",
            "end_date",
            "subscription_tier",
        )
    )
    terms_df = materialize(
        lookup_join(
            label_renewals(projected_df),
            customers_df,
            ["customer_id"],
            _CUSTOMER_FEATURES,
            hot_keys=True,
        )
    )
    is_training = F.col("end_date") < train_before
    RENEWAL_MODEL.train(terms_df.filter(is_training), F.col("renewed"), model_location)
    scored_df = RENEWAL_MODEL.score(
        terms_df.filter(~is_training), model_location, "renewal_probability"
    )
    outcome = F.when(F.col("end_date") < censored_from, F.col("renewed"))
    return scored_df.select(
        "subscription_id", outcome.alias("renewed"), "renewal_probability"
    )
