"""Predict the probability that a municipality misses its next target, to direct support early."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from primerlake.models.cross_fit import SEED, Forecast, Model, cross_fit
from primerlake.models.features import (
    sampling_noise_fraction,
    scale_rate_difference,
    clamp_rate,
    standardise,
    add_regional_features,
)
from primerlake.session import materialize

logger = logging.getLogger(__name__)


def forecast_missed_targets(
    features_df: DataFrame, outside: Sequence[str] = (), seed: int = SEED
) -> Forecast:
    """Score the output of `risk_features` with logistic regression.

    `outside` lists additional numeric feature columns, such as those added by `enrich`.
    """
    features_df = materialize(features_df)
    previous_rate = clamp_rate("previous_taxa")
    model_spec = Model(
        family="binomial",
        label=F.col("missed"),
        features=[
            scale_rate_difference(F.col("meta_taxa") - previous_rate),
            scale_rate_difference(previous_rate),
            scale_rate_difference(F.col("previous_change")),
            F.col("previous_change").isNull().cast("double"),
            scale_rate_difference(100 - F.col("previous_participation")),
            sampling_noise_fraction("previous_present"),
            F.col("state_lead"),
            F.col("state_lead") * sampling_noise_fraction("previous_present"),
            F.col("region_lead"),
            *standardise(features_df, [F.col(name) for name in outside]),
        ],
        fallback=F.lit(0.5),
    )
    input_df = add_regional_features(features_df, "previous_taxa")
    predictions_df = cross_fit(input_df, model_spec, "risk", seed=seed)
    scores_df = predictions_df.select(
        "id_municipio", "ano", "meta_taxa", "missed", "risk"
    )
    metrics = _compute_holdout_metrics(scores_df)
    logger.info("Risk of a missed target, on held-out municipalities: %s", metrics)
    return Forecast(scores_df, metrics)


def _compute_holdout_metrics(scores_df: DataFrame) -> dict[str, float | None]:
    eval_df = scores_df.filter("missed IS NOT NULL").selectExpr(
        "risk", "double(missed) AS missed"
    )
    summary = eval_df.agg(
        F.count("*").alias("held_out_rows"),
        F.avg("missed").alias("missed_share"),
        F.avg("risk").alias("mean_risk"),
    ).first()
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="risk", labelCol="missed"
    )
    has_both_classes = summary.missed_share not in (None, 0.0, 1.0)
    auc = evaluator.evaluate(eval_df) if has_both_classes else None
    return {**summary.asDict(), "area_under_roc": auc}
