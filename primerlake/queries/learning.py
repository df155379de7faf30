"""Machine learning queries: features, forecasts and vulnerability profiles."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from primerlake.domain import (
    DICTIONARY,
    DIRECTORY,
    EVENTS,
    MUNICIPAL_TARGETS,
    RESULTS,
    STUDENTS,
)
from primerlake.models import profiles
from primerlake.models.cross_fit import Forecast
from primerlake.models.features import risk_features
from primerlake.models.illiteracy import forecast_illiteracy
from primerlake.models.nowcast import nowcast_rates
from primerlake.models.target_risk import forecast_missed_targets
from primerlake.plans.curated import Curated
from primerlake.plans.indicator import with_measures
from primerlake.queries import blocks
from primerlake.session import run_in_parallel, create_local_df


def risk_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build prior-year features and a missed-target label per municipality and target year."""
    table_names = (RESULTS, MUNICIPAL_TARGETS, DIRECTORY, STUDENTS, DICTIONARY)
    curated = Curated.from_folder(spark, data_dir, *table_names)
    return risk_features(
        curated.official, curated.measures, curated.targets, curated.directory
    )


RISK_FEATURES_SQL = f"""
WITH rates AS (FROM {blocks.OFFICIAL_POINTS} WHERE taxa IS NOT NULL)
SELECT t.id_municipio, t.ano, sigla_uf, nome_regiao, previous.taxa AS previous_taxa,
       previous.taxa - older.taxa AS previous_change, alunos_presentes AS previous_present,
       percentual_participacao AS previous_participation, meta_taxa,
       actual.taxa < meta_taxa AS missed
FROM {blocks.CURRENT_TARGETS} t
JOIN rates previous ON previous.id_municipio = t.id_municipio AND previous.ano = t.ano - 1
LEFT JOIN rates older ON older.id_municipio = t.id_municipio AND older.ano = t.ano - 2
LEFT JOIN rates actual ON actual.id_municipio = t.id_municipio AND actual.ano = t.ano
LEFT JOIN {blocks.MEASURES} m ON m.id_municipio = t.id_municipio AND m.ano = t.ano - 1
LEFT JOIN diretorio_municipio d ON d.id_municipio = t.id_municipio
WHERE meta_taxa IS NOT NULL"""


def _run_missed_target_forecast(spark: SparkSession, data_dir: str) -> Forecast:
    return forecast_missed_targets(risk_feature_table(spark, data_dir))


def _run_illiteracy_forecast(spark: SparkSession, data_dir: str) -> Forecast:
    curated = Curated.from_folder(
        spark, data_dir, STUDENTS, DICTIONARY, RESULTS, DIRECTORY
    )
    return forecast_illiteracy(
        curated.raw[RESULTS], curated.students.approved, curated.directory
    )


def _run_nowcast(spark: SparkSession, data_dir: str) -> Forecast:
    curated = Curated.from_folder(
        spark, data_dir, EVENTS, DICTIONARY, RESULTS, DIRECTORY
    )
    return nowcast_rates(curated.estimates, curated.official, curated.directory)


def _build_profiles(spark: SparkSession, data_dir: str) -> profiles.Profiles:
    curated = Curated.from_folder(spark, data_dir, RESULTS, STUDENTS, DICTIONARY)
    return profiles.build_vulnerability_profiles(
        with_measures(curated.official, curated.measures)
    )


def target_miss_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each municipality misses its next target."""
    return _run_missed_target_forecast(spark, data_dir).scores


def illiteracy_risk_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the risk that a public-school student is not literate at the next assessment."""
    return _run_illiteracy_forecast(spark, data_dir).scores


def small_sample_nowcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each municipality's next official rate from its events and historical rates."""
    return _run_nowcast(spark, data_dir).scores


def model_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return evaluation metrics for the three forecast models on held-out municipalities."""
    models = {
        "target_miss_risk": _run_missed_target_forecast,
        "illiteracy_risk_forecast": _run_illiteracy_forecast,
        "small_sample_nowcast": _run_nowcast,
    }
    forecasts = run_in_parallel(
        spark, [partial(fit, spark, data_dir) for fit in models.values()]
    )
    rows = [
        (model, metric, None if value is None else float(value))
        for model, forecast in zip(models, forecasts, strict=True)
        for metric, value in forecast.quality.items()
    ]
    return create_local_df(spark, rows, "model string, measure string, value double")


def vulnerability_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment municipalities into four vulnerability profiles by rate, participation and size."""
    return _build_profiles(spark, data_dir).members


def vulnerability_profile_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and feature means of each vulnerability profile."""
    return _build_profiles(spark, data_dir).summary
