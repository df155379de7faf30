"""Municipality features built from data available before a year's results are published."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from primerlake.functions.measures import clamp
from primerlake.operators.joins import join_lookup
from primerlake.plans.indicator import official_rates, with_measures
from primerlake.plans.places import with_location
from primerlake.plans.targets import with_target
from primerlake.session import materialize

# Sample size, in children, at which a rate is assumed to be half signal and half noise.
HALF_RELIABLE_SIZE = 30

# Rates are scaled to units of ten percentage points so that one penalty suits all features.
POINTS_PER_UNIT = 10


def risk_features(
    series_df: DataFrame,
    measures_df: DataFrame,
    targets_df: DataFrame,
    directory_df: DataFrame,
) -> DataFrame:
    """Build features for each municipality and year with a target and a prior-year official rate.

    `missed` is the label and is null until the result is published. To avoid leakage, no other
    column uses results from that year or later.
    """
    year_window = Window.partitionBy("id_municipio").orderBy("ano")

    def get_rate_at(year_offset: int) -> Column:
        return F.max("taxa").over(year_window.rangeBetween(year_offset, year_offset))

    history_df = official_rates(series_df).withColumns(
        {"previous_change": F.col("taxa") - get_rate_at(-1), "outcome": get_rate_at(1)}
    )
    lagged_df = with_measures(history_df, measures_df).withColumn(
        "ano", F.col("ano") + 1
    )
    with_target_df = with_target(lagged_df, targets_df).filter("meta_taxa IS NOT NULL")
    return with_location(with_target_df, directory_df).selectExpr(
        "id_municipio",
        "ano",
        "sigla_uf",
        "nome_regiao",
        "taxa AS previous_taxa",
        "previous_change",
        "alunos_presentes AS previous_present",
        "percentual_participacao AS previous_participation",
        "meta_taxa",
        "outcome < meta_taxa AS missed",
    )


def add_regional_features(df: DataFrame, rate_col: str) -> DataFrame:
    """Add `state_lead` and `region_lead`: the state or region mean minus the row's rate, scaled.

    These features encode state and region for the models. They capture mean reversion: a
    municipality that deviates from its area's mean in one year tends to move back in the next.
    """
    rate = clamp_rate(rate_col)
    state_key = F.struct("ano", "nome_regiao", "sigla_uf").alias("_state")
    region_window = Window.partitionBy("_state.ano", "_state.nome_regiao")
    means_df = (
        df.groupBy(state_key)
        .agg(F.sum(rate).alias("points"), F.count(rate).alias("places"))
        .select(
            "_state",
            F.expr("points / places").alias("_state_mean"),
            (
                F.sum("points").over(region_window)
                / F.sum("places").over(region_window)
            ).alias("_region_mean"),
        )
    )
    return join_lookup(
        df.select("*", state_key), materialize(means_df), "_state"
    ).select(
        *df.columns,
        scale_rate_difference(F.col("_state_mean") - rate).alias("state_lead"),
        scale_rate_difference(F.col("_region_mean") - rate).alias("region_lead"),
    )


def standardise(df: DataFrame, columns: Sequence[Column]) -> list[Column]:
    """Scale `columns` to zero mean and unit variance over `df`. Constants and nulls become 0."""
    if not columns:
        return []
    moments = df.agg(
        *[F.array(F.avg(column), F.stddev_pop(column)) for column in columns]
    ).first()
    return [
        (
            F.coalesce((column - mean) / stddev, F.lit(0.0))
            if (stddev or 0) > 1e-12
            else F.lit(0.0)
        )
        for column, (mean, stddev) in zip(columns, moments, strict=True)
    ]


def clamp_rate(rate_col: str) -> Column:
    """Clamp a published rate to [0, 100] so that a single bad value cannot distort a model."""
    return clamp(F.col(rate_col), 0.0, 100.0)


def scale_rate_difference(difference: Column) -> Column:
    """Clamp and scale a percentage-point difference for use as a feature. Nulls become 0."""
    return F.coalesce(clamp(difference, -100.0, 100.0) / POINTS_PER_UNIT, F.lit(0.0))


def sampling_noise_fraction(sample_size_col: str) -> Column:
    """Estimate the fraction of a rate that is sampling noise (0 to 1) from its sample size."""
    return HALF_RELIABLE_SIZE / (
        HALF_RELIABLE_SIZE + F.coalesce(sample_size_col, F.lit(0))
    )
