"""Queries on the sample size, history and accuracy of provisional estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from primerlake.domain import DICTIONARY, DIRECTORY, EVENTS, RESULTS, STUDENTS
from primerlake.plans.curated import Curated
from primerlake.queries import blocks
from primerlake.queries.inputs import read_tables
from primerlake.reports import estimates


def _read_public_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return Curated.from_folder(spark, data_dir, EVENTS, DICTIONARY).public_events


def busiest_municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the estimates for the top five municipalities by event count."""
    return estimates.top_municipalities_by_events(_read_public_events(spark, data_dir))


BUSIEST_MUNICIPALITIES_SQL = f"""
SELECT row_number() OVER (ORDER BY alunos_no_fluxo DESC, id_municipio) AS rank_no,
       id_municipio, alunos_no_fluxo, soma_pesos, taxa_estimada
FROM {blocks.ESTIMATES} QUALIFY rank_no <= 5"""


def estimate_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each municipality's cumulative estimate after each consumer run."""
    return estimates.estimate_history(_read_public_events(spark, data_dir))


ESTIMATE_HISTORY_SQL = f"SELECT * FROM {blocks.RUNNING_ESTIMATES}"


def estimate_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute estimate error against official rates, grouped by whether there are enough events."""
    tables = Curated.from_folder(spark, data_dir, EVENTS, DICTIONARY, RESULTS)
    return estimates.estimate_accuracy(tables.estimates, tables.official)


ESTIMATE_ACCURACY_SQL = f"""
SELECT alunos_no_fluxo >= 20 AS enough_events, count(*) AS municipalities,
       avg(taxa_estimada - taxa) AS mean_error, avg(abs(taxa_estimada - taxa)) AS mean_abs_error,
       max(abs(taxa_estimada - taxa)) AS max_abs_error
FROM {blocks.ESTIMATES} JOIN {blocks.OFFICIAL_POINTS} USING (ano, id_municipio)
WHERE taxa_estimada IS NOT NULL AND taxa IS NOT NULL GROUP BY enough_events"""


def estimate_margin_of_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% confidence interval for each municipality's estimate."""
    return estimates.margin_of_error(_read_public_events(spark, data_dir))


MARGIN_OF_ERROR_SQL = f"""
SELECT id_municipio, event_count, 100 * p AS taxa_estimada, n AS effective_n,
       round(100 * (2 * n * p + z * z - reach) / (2 * (n + z * z)), 6) + 0 AS lower_taxa,
       round(100 * (2 * n * p + z * z + reach) / (2 * (n + z * z)), 6) AS upper_taxa
FROM (
    SELECT id_municipio, count(*) AS event_count, {blocks.EVENT_RATE} / 100 AS p,
           sum(peso_aluno) ** 2 / sum(peso_aluno ** 2) AS n, 1.96::DOUBLE AS z,
           z * sqrt(z * z + 4 * n * p * (1 - p)) AS reach
    FROM {blocks.PUBLIC_EVENTS} WHERE id_municipio IS NOT NULL AND peso_aluno > 0
    GROUP BY id_municipio)"""


def calibrated_state_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct state estimates for uneven reporting by raking to last year's enrolment."""
    events_df, students_df, directory_df = read_tables(
        spark, data_dir, EVENTS, STUDENTS, DIRECTORY
    ).values()
    return estimates.calibrated_state_estimates(events_df, students_df, directory_df)
