"""Nowcast this year's official rate by combining event-based estimates with historical rates."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from primerlake.domain import ESTIMATE_YEAR
from primerlake.functions.measures import clamp
from primerlake.models.cross_fit import SEED, Forecast, Model, cross_fit, rmse
from primerlake.models.features import (
    sampling_noise_fraction,
    scale_rate_difference,
    clamp_rate,
    add_regional_features,
)
from primerlake.plans.indicator import official_rates
from primerlake.plans.places import with_location
from primerlake.session import materialize

logger = logging.getLogger(__name__)


def nowcast_rates(
    estimates_df: DataFrame,
    series_df: DataFrame,
    directory_df: DataFrame,
    year: int = ESTIMATE_YEAR,
    seed: int = SEED,
) -> Forecast:
    """Predict the rate in `year` for municipalities with an estimate and a prior-year rate.

    The model uses last year's rate as a baseline and trains on municipalities with published
    results. It learns how far to adjust towards the estimate when there are many events, and
    towards the rate from two years ago and the state mean when there are few.
    """
    years = (year - 2, year - 1, year)
    lag2_col, lag1_col, actual_col = (f"taxa_{rate_year}" for rate_year in years)
    rate_aggs = [
        F.max(F.when(F.col("ano") == rate_year, F.col("taxa"))) for rate_year in years
    ]
    rates_df = official_rates(series_df).groupBy("id_municipio").agg(*rate_aggs)
    rates_df = rates_df.toDF("id_municipio", lag2_col, lag1_col, actual_col)
    eligible_df = estimates_df.join(rates_df, "id_municipio").dropna(
        subset=["taxa_estimada", lag1_col]
    )
    with_location_df = materialize(
        with_location(eligible_df, directory_df, "sigla_uf", "nome_regiao")
    )

    baseline = clamp_rate(lag1_col)
    noise_fraction = sampling_noise_fraction("alunos_no_fluxo")
    spec = Model(
        family="gaussian",
        label=clamp_rate(actual_col),
        offset=baseline,
        features=[
            (1 - noise_fraction)
            * scale_rate_difference(F.col("taxa_estimada") - baseline),
            noise_fraction * scale_rate_difference(clamp_rate(lag2_col) - baseline),
            noise_fraction * F.col("state_lead"),
        ],
        fallback=F.col("taxa_estimada"),
    )
    scores_df = cross_fit(
        add_regional_features(with_location_df, lag1_col), spec, "nowcast", seed=seed
    ).select(
        "id_municipio",
        "alunos_no_fluxo",
        "taxa_estimada",
        lag1_col,
        actual_col,
        clamp(F.col("nowcast"), 0.0, 100.0).alias("nowcast"),
    )
    metrics = scores_df.agg(
        F.count(actual_col).alias("held_out_rows"),
        rmse("nowcast", actual_col).alias("rmse"),
        rmse("taxa_estimada", actual_col).alias("rmse_of_estimate"),
        rmse(lag1_col, actual_col).alias("rmse_of_last_year"),
    ).first()
    logger.info("Nowcast, on held-out municipalities: %s", metrics.asDict())
    return Forecast(scores_df, metrics.asDict())
