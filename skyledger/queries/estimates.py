"""Prediction, imputation, record linkage and anomaly detection queries.

These have no SQL reference implementation; their tests evaluate them on held-out rows.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from skyledger.learning import anomalies, flights, linkage, renewals
from skyledger.model import silver
from skyledger.plans.gold.dimensions import aircraft_versions
from skyledger.plans.gold.utilization import FLIGHT_COLUMNS, aircraft_days
from skyledger.plans.silver.layer import SilverLayer
from skyledger.session import create_scratch_dir

FLIGHTS_SCORED_FROM = date(2024, 4, 1)
TERMS_SCORED_FROM = date(2023, 1, 1)
TERMS_UNDECIDED_FROM = date(2024, 3, 1)


def _model_location(spark: SparkSession) -> str:
    return f"{create_scratch_dir(spark, 'learning')}/model"


def predict_departure_delay(spark: SparkSession, input_location: str) -> DataFrame:
    """Predict each recent flight's probability of departing over 15 minutes late, training on earlier flights."""
    flights_df = SilverLayer(spark, input_location).flights()
    return flights.predict_departure_delay(
        flights_df, FLIGHTS_SCORED_FROM, _model_location(spark)
    )


def estimate_block_hours(spark: SparkSession, input_location: str) -> DataFrame:
    """Estimate block (gate-to-gate) hours for flights without actual times and for held-out flights."""
    flights_df = SilverLayer(spark, input_location).flights()
    return flights.estimate_block_hours(
        flights_df, FLIGHTS_SCORED_FROM, _model_location(spark)
    )


def estimate_load_factor(spark: SparkSession, input_location: str) -> DataFrame:
    """Estimate the load factor for archive records that lack one and for held-out records."""
    history_df = SilverLayer(spark, input_location).valid(silver.FLIGHT_HISTORY)
    return flights.estimate_load_factor(history_df, _model_location(spark))


def predict_subscription_renewal(spark: SparkSession, input_location: str) -> DataFrame:
    """Predict each recent subscription's probability of renewal at expiry, training on earlier subscriptions."""
    silver_layer = SilverLayer(spark, input_location)
    terms_df = silver_layer.valid(silver.SUBSCRIPTION)
    customers_df = silver_layer.valid(silver.CUSTOMER)
    return renewals.predict_renewals(
        terms_df,
        customers_df,
        TERMS_SCORED_FROM,
        TERMS_UNDECIDED_FROM,
        _model_location(spark),
    )


def match_ambiguous_history(spark: SparkSession, input_location: str) -> DataFrame:
    """Link each archive record that matches several live flights on carrier, route and date to the most likely one."""
    silver_layer = SilverLayer(spark, input_location)
    return linkage.match_ambiguous_history(
        silver_layer.valid(silver.FLIGHT_HISTORY), silver_layer.flights()
    )


def unusual_aircraft_days(spark: SparkSession, input_location: str) -> DataFrame:
    """Score every aircraft day and flag outliers for its type on flight time, ground time, maintenance and defects."""
    silver_layer = SilverLayer(spark, input_location)
    aircraft_days_df = aircraft_days(
        silver_layer.reusable(silver_layer.flights(), FLIGHT_COLUMNS),
        silver_layer.valid(silver.AIRCRAFT_MAINTENANCE),
    )
    return anomalies.score_aircraft_days(
        aircraft_days_df, aircraft_versions(silver_layer.aircraft_states())
    )
