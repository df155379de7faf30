"""Forecast the illiteracy risk of public-school children in a municipality's next assessment."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from primerlake.domain import LITERACY_THRESHOLD, MUNICIPALITY_YEAR_KEY
from primerlake.functions.conditions import is_flag_set
from primerlake.functions.measures import clamp, total
from primerlake.models.cross_fit import SEED, Forecast, Model, cross_fit, rmse
from primerlake.models.features import (
    sampling_noise_fraction,
    scale_rate_difference,
    clamp_rate,
    add_regional_features,
)
from primerlake.plans.networks import filter_public_schools
from primerlake.plans.places import with_location
from primerlake.plans.results import official_points
from primerlake.session import materialize

logger = logging.getLogger(__name__)

# Assumed intraclass correlation between children in the same municipality. Their outcomes are
# not independent, so the effective sample size is smaller than the number tested.
WITHIN_MUNICIPALITY_CORRELATION = 0.02


def observed_illiteracy(students_df: DataFrame) -> DataFrame:
    """Return the number `tested` and the weighted illiteracy share per municipality and year."""
    weight = F.col("peso_aluno")
    illiterate_share = total(F.when(~is_flag_set("alfabetizado"), weight)) / F.sum(
        weight
    )
    return (
        filter_public_schools(students_df)
        .filter("presente AND proficiencia IS NOT NULL AND peso_aluno > 0")
        .groupBy(*MUNICIPALITY_YEAR_KEY)
        .agg(
            F.count("*").alias("tested"),
            clamp(illiterate_share, 0.0, 1.0).alias("observed_share"),
        )
    )


def forecast_illiteracy(
    results_df: DataFrame,
    students_df: DataFrame,
    directory_df: DataFrame,
    seed: int = SEED,
) -> Forecast:
    """Forecast next-year risk from each published public-network rate using logistic regression.

    All children in a municipality have the same features, so training on the aggregated share and
    count fits the student-level outcomes while scanning the microdata only once.
    """
    outcomes_df = materialize(observed_illiteracy(students_df))
    sample_sizes_df = outcomes_df.select(
        *MUNICIPALITY_YEAR_KEY, F.col("tested").alias("previous_tested")
    )
    published_df = official_points(results_df, "media_portugues").filter(
        "taxa IS NOT NULL"
    )
    lagged_df = (
        add_regional_features(
            with_location(published_df, directory_df, "sigla_uf", "nome_regiao"), "taxa"
        )
        .join(sample_sizes_df, MUNICIPALITY_YEAR_KEY, "left")
        .withColumn("ano", F.col("ano") + 1)
        .join(outcomes_df, MUNICIPALITY_YEAR_KEY, "left")
    )

    centered_rate = scale_rate_difference(clamp_rate("taxa") - 50)
    noise_fraction = sampling_noise_fraction("previous_tested")
    num_tested = F.col("tested")
    mean_score = F.col("media_portugues")
    spec = Model(
        family="binomial",
        label=F.col("observed_share"),
        weight=num_tested / (1 + WITHIN_MUNICIPALITY_CORRELATION * (num_tested - 1)),
        features=[
            centered_rate,
            centered_rate * noise_fraction,
            noise_fraction,
            scale_rate_difference(mean_score - LITERACY_THRESHOLD),
            F.when(mean_score.isNull(), centered_rate).otherwise(0.0),
            F.col("state_lead"),
            F.col("state_lead") * noise_fraction,
            F.col("region_lead"),
        ],
        fallback=1 - clamp_rate("taxa") / 100,
    )
    predictions_df = cross_fit(lagged_df, spec, "risk", seed=seed)
    scores_df = predictions_df.select("id_municipio", "ano", "observed_share", "risk")
    metrics = scores_df.agg(
        F.count("observed_share").alias("held_out_rows"),
        rmse("risk", "observed_share").alias("rmse"),
        F.stddev_pop("observed_share").alias("standard_deviation"),
    ).first()
    logger.info("Risk of illiteracy, on held-out municipalities: %s", metrics.asDict())
    return Forecast(scores_df, metrics.asDict())
