"""Linear models over hashed features, trained with Spark ML and saved for later scoring.

Low-cardinality features, such as carrier and hour, are hashed into a fixed-size vector. A high-cardinality ID,
such as tail number or customer, is not hashed: its per-entity effects are stored in a separate table that is
joined at scoring time. Unseen or null IDs have no row in that table and get an effect of zero.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.measures import alias_columns
from skyledger.operators.lookups import lookup_join
from skyledger.session import materialize

_NUM_HASH_FEATURES = 1 << 16


@dataclass(frozen=True)
class LinearModel:
    """A linear or logistic regression model. String features are categorical and double features are numeric.

    `bounds` clip a regression's predictions; without them the label is boolean and the score is a probability.
    `shrinkage` is the ridge penalty as a number of examples, so rare categories shrink toward the mean while
    frequent ones are barely affected. A classifier may set `individual` to an ID column to fit per-entity effects.
    """

    features: Callable[[], dict[str, Column]]
    shrinkage: float
    bounds: tuple[float, float] | None = None
    individual: str | None = None

    def train(self, examples_df: DataFrame, label: Column, location: str) -> None:
        """Fit the model on all examples and save it to `location`, which must not already exist."""
        feature_cols = self._inputs()
        entity_cols = filter(None, [self.individual])
        train_df = materialize(
            examples_df.select(
                *alias_columns(feature_cols),
                *entity_cols,
                label.cast("double").alias("label"),
            )
        )
        row_count, min_label, max_label = train_df.agg(
            F.count("*"), F.min("label"), F.max("label")
        ).first()
        if min_label == max_label:
            # Fitting needs at least two distinct labels, so add a synthetic row with null features for each bound.
            boundary_labels = F.explode(F.lit(list(self.bounds or (0.0, 1.0)))).alias(
                "label"
            )
            train_df = train_df.unionByName(
                train_df.sparkSession.range(1).select(boundary_labels),
                allowMissingColumns=True,
            )
        params = {
            "regParam": self.shrinkage / max(row_count, 1),
            "standardization": False,
            "maxIter": 50,
            "tol": 1e-4,
        }
        estimator = (
            LinearRegression(solver="l-bfgs", **params)
            if self.bounds
            else LogisticRegression(**params)
        )
        hasher = FeatureHasher(
            numFeatures=_NUM_HASH_FEATURES,
            inputCols=list(feature_cols),
            outputCol="features",
        )
        model = Pipeline(stages=[hasher, estimator]).fit(train_df)
        model.save(location)
        if self.individual:
            # Estimate each entity's log-odds offset with one Newton step from the base model's predictions.
            probability = vector_to_array("probability")[1]
            effect = F.sum(F.col("label") - probability) / (
                F.sum(probability * (1 - probability)) + self.shrinkage
            )
            predictions_by_entity = model.transform(
                train_df.dropna(subset=[self.individual])
            ).groupBy(self.individual)
            predictions_by_entity.agg(effect.alias("_effect")).write.parquet(
                f"{location}/effects"
            )

    def score(self, df: DataFrame, location: str, output_col: str) -> DataFrame:
        """Score `df` with the saved model and append the result as `output_col`."""
        scored_df = PipelineModel.load(location).transform(
            df.withColumns(self._inputs())
        )
        if self.bounds:
            clipped_prediction = F.least(
                F.greatest("prediction", F.lit(self.bounds[0])), F.lit(self.bounds[1])
            )
            return scored_df.select(*df.columns, clipped_prediction.alias(output_col))
        log_odds = vector_to_array("rawPrediction")[1]
        if self.individual:
            effects_df = df.sparkSession.read.parquet(f"{location}/effects")
            scored_df = lookup_join(
                scored_df, effects_df, [self.individual], scatter_nulls_by=df.columns[0]
            )
            log_odds += F.zeroifnull("_effect")
        return scored_df.select(
            *df.columns, (1 / (1 + F.exp(-log_odds))).alias(output_col)
        )

    def _inputs(self) -> dict[str, Column]:
        return {f"feature_{name}": value for name, value in self.features().items()}


def categorical_features(*columns: str, **derived: Column) -> dict[str, Column]:
    """Cast columns and derived expressions to strings so that they are treated as categorical features."""
    features = {name: F.col(name) for name in columns} | derived
    return {name: value.cast("string") for name, value in features.items()}
