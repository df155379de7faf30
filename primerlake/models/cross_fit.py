"""Cross-fitted linear models that produce out-of-fold predictions for each municipality.

Every labelled row is held out from the model that scores it, so metrics are out-of-sample.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from primerlake.session import run_in_parallel, materialize

FOLDS = 5
SEED = 7

# Ridge penalty in equivalent training rows, so regularization weakens as the data grows.
PENALTY = 1.0

# Round predictions because floating-point sums across partitions vary slightly between runs.
DECIMALS = 6


@dataclass(frozen=True)
class Model:
    """Specification of a generalized linear model. Only `label` may be null, meaning unknown.

    `fallback` is the prediction for rows whose fold model has no training data.
    """

    family: str
    label: Column
    features: Sequence[Column]
    fallback: Column
    weight: Column | float = 1.0
    offset: Column | float = 0.0


class Forecast(NamedTuple):
    """Predictions for every row, and evaluation metrics on the held-out rows."""

    scores: DataFrame
    quality: dict[str, float | None]


def cross_fit(
    df: DataFrame,
    spec: Model,
    prediction_col: str,
    num_folds: int = FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Add out-of-fold predictions as `prediction_col`.

    Folds are assigned by hashing the municipality id, so they do not depend on row order.
    """
    design_df = df.withColumns(
        {
            "_fold": F.pmod(F.xxhash64("id_municipio", F.lit(seed)), F.lit(num_folds)),
            "_features": F.array(*spec.features).cast("array<double>"),
            "_label": spec.label.cast("double"),
            "_weight": F.lit(spec.weight).cast("double"),
            "_offset": F.lit(spec.offset).cast("double"),
        }
    )
    features_df = materialize(design_df).withColumn(
        "_features", array_to_vector(F.col("_features"))
    )
    labelled_df = features_df.filter("_label IS NOT NULL")
    fold_weights = dict(labelled_df.groupBy("_fold").sum("_weight").collect())

    def fit_excluding_fold(fold: int) -> GeneralizedLinearRegressionModel:
        train_weight = sum(
            weight for other_fold, weight in fold_weights.items() if other_fold != fold
        )
        estimator = GeneralizedLinearRegression(
            family=spec.family,
            featuresCol="_features",
            labelCol="_label",
            weightCol="_weight",
            offsetCol="_offset",
            predictionCol=f"_prediction_{fold}",
            regParam=PENALTY / train_weight,
            tol=1e-4,
        )
        return estimator.fit(labelled_df.filter(F.col("_fold") != fold))

    trainable_folds = [
        fold for fold in range(num_folds) if fold_weights.keys() - {fold}
    ]
    fold_models = run_in_parallel(
        df.sparkSession, [partial(fit_excluding_fold, fold) for fold in trainable_folds]
    )
    fold_predictions = []
    for fold, fold_model in zip(trainable_folds, fold_models, strict=True):
        features_df = fold_model.transform(features_df)
        fold_predictions.append(
            F.when(F.col("_fold") == fold, F.col(f"_prediction_{fold}"))
        )
    rounded_predictions = [
        F.round(fold_prediction, DECIMALS) for fold_prediction in fold_predictions
    ]
    return features_df.select(
        *df.columns,
        F.coalesce(*rounded_predictions, spec.fallback).alias(prediction_col),
    )


def rmse(prediction_col: str, actual_col: str) -> Column:
    """Return a root mean squared error aggregate over rows where both columns are non-null."""
    return F.sqrt(F.avg((F.col(prediction_col) - F.col(actual_col)) ** 2))
