"""Flight-level prediction models. All features are available at scheduling time."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.aviation import route_id
from skyledger.functions.measures import is_delayed
from skyledger.functions.temporal import elapsed_seconds
from skyledger.learning.linear import LinearModel, categorical_features

# Valid duration and distance limits for a scheduled flight; out-of-range values are data errors.
MIN_BLOCK_HOURS = 0.1
MAX_BLOCK_HOURS = 24.0
MAX_DISTANCE_MILES = 12500

_CODE_COLUMNS = ("carrier_code", "origin_airport_code", "destination_airport_code")


def _delay_features() -> dict[str, Column]:
    return categorical_features(
        *_CODE_COLUMNS,
        hour=F.hour("scheduled_departure_ts"),
        weekday=F.weekday("flight_date"),
    )


def _block_features() -> dict[str, Column]:
    """Build block-hour features from scheduled duration, the strongest predictor, with distance as a fallback."""
    planned_hours = (
        elapsed_seconds("scheduled_departure_ts", "scheduled_arrival_ts") / 3600
    )
    miles = F.col("flight_distance_miles").cast("double")
    basis = (
        F.when(planned_hours.between(MIN_BLOCK_HOURS, MAX_BLOCK_HOURS), "schedule")
        .when(miles.between(1, MAX_DISTANCE_MILES), "distance")
        .otherwise("neither")
    )
    return {
        "planned_hours": F.when(basis == "schedule", planned_hours),
        "miles": F.when(basis == "distance", miles),
        **categorical_features("carrier_code", basis=basis),
    }


def _load_factor_features() -> dict[str, Column]:
    return categorical_features(
        *_CODE_COLUMNS,
        route=route_id(),
        year=F.year("flight_date"),
        month=F.month("flight_date"),
    )


DELAY_MODEL = LinearModel(_delay_features, shrinkage=20, individual="tail_number")
BLOCK_HOURS_MODEL = LinearModel(
    _block_features, shrinkage=0.1, bounds=(MIN_BLOCK_HOURS, MAX_BLOCK_HOURS)
)
LOAD_FACTOR_MODEL = LinearModel(
    _load_factor_features, shrinkage=50, bounds=(0.0, 100.0)
)


def _prediction_role(has_label: Column) -> Column:
    return F.when(has_label, "HELD_OUT").otherwise("MISSING").alias("role")


def predict_departure_delay(
    flights_df: DataFrame, train_before: date, model_location: str
) -> DataFrame:
    """Train on flights before `train_before` and return each later flight's delay probability and actual outcome."""
    labeled_df = flights_df.filter(
        ~F.col("cancelled_flag") & F.isnotnull("delay_minutes")
    )
    is_training = F.col("flight_date") < train_before
    DELAY_MODEL.train(labeled_df.filter(is_training), is_delayed(), model_location)
    scored_df = DELAY_MODEL.score(
        labeled_df.filter(~is_training), model_location, "delay_probability"
    )
    return scored_df.select(
        "flight_id", is_delayed().alias("delayed"), "delay_probability"
    )


def estimate_block_hours(
    flights_df: DataFrame, train_before: date, model_location: str
) -> DataFrame:
    """Estimate gate-to-gate hours for flights that lack them (MISSING) and later validation flights (HELD_OUT)."""
    completed_df = flights_df.filter(~F.col("cancelled_flag") & ~F.col("diverted_flag"))
    has_label = F.coalesce(F.col("block_hours") > 0, F.lit(False))
    is_training = has_label & (F.col("flight_date") < train_before)
    BLOCK_HOURS_MODEL.train(
        completed_df.filter(is_training), F.col("block_hours"), model_location
    )
    scored_df = BLOCK_HOURS_MODEL.score(
        completed_df.filter(~is_training), model_location, "estimated_block_hours"
    )
    return scored_df.select(
        "flight_id", _prediction_role(has_label), "block_hours", "estimated_block_hours"
    )


def estimate_load_factor(
    history_df: DataFrame, model_location: str, last_training_day: int = 24
) -> DataFrame:
    """Estimate the load factor for archive records where it is null or out of range (MISSING).

    The last days of every month form the validation set (HELD_OUT), so training covers all years and seasons.
    """
    operated_df = history_df.filter(~F.col("cancelled_flag"))
    has_label = F.coalesce(F.col("load_factor").between(0, 100), F.lit(False))
    is_training = has_label & (F.dayofmonth("flight_date") <= last_training_day)
    LOAD_FACTOR_MODEL.train(
        operated_df.filter(is_training), F.col("load_factor"), model_location
    )
    scored_df = LOAD_FACTOR_MODEL.score(
        operated_df.filter(~is_training), model_location, "estimated_load_factor"
    )
    return scored_df.select(
        "history_id",
        _prediction_role(has_label),
        "load_factor",
        "estimated_load_factor",
    )
