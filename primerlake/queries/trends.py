"""Time series and geographic queries on the literacy indicator."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from primerlake.domain import (
    DICTIONARY,
    DIRECTORY,
    EVENTS,
    MUNICIPAL_TARGETS,
    RESULTS,
    STATE_RESULTS,
    STUDENTS,
)
from primerlake.plans.curated import Curated
from primerlake.plans.places import with_location
from primerlake.plans.targets import with_target
from primerlake.queries import blocks
from primerlake.queries.inputs import read_table, read_tables
from primerlake.reports import territory, trends


def municipality_trajectory(
    spark: SparkSession, data_dir: str, municipalities: Sequence[str] | None = None
) -> DataFrame:
    """Return official and estimated rates in year order for `municipalities` (default: all)."""
    table_names = (RESULTS, EVENTS, DICTIONARY, DIRECTORY, MUNICIPAL_TARGETS)
    curated = Curated.from_folder(spark, data_dir, *table_names)
    series = with_location(
        with_target(curated.series, curated.targets), curated.directory, "nome"
    )
    return trends.trajectory(series, municipalities)


TRAJECTORY_SQL = f"""
SELECT id_municipio, row_number() OVER (PARTITION BY id_municipio ORDER BY ano) AS point_no,
       ano, nome, taxa, origem, alunos_no_fluxo, meta_taxa
FROM {blocks.SERIES} LEFT JOIN diretorio_municipio USING (id_municipio)
LEFT JOIN {blocks.CURRENT_TARGETS} USING (ano, id_municipio)"""


def official_to_estimate_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each municipality's latest official rate, followed by its provisional estimate."""
    curated = Curated.from_folder(spark, data_dir, RESULTS, EVENTS, DICTIONARY)
    return trends.official_to_estimate(curated.series)


OFFICIAL_TO_ESTIMATE_SQL = f"""
WITH estimated AS (FROM {blocks.SERIES} WHERE origem = 'estimativa_streaming'),
last_official AS (
    FROM {blocks.OFFICIAL_POINTS} WHERE ano < 2025
    QUALIFY ano = max(ano) OVER (PARTITION BY id_municipio))
SELECT id_municipio, 1::BIGINT AS point_no, ano, taxa, origem
FROM last_official SEMI JOIN estimated USING (id_municipio)
UNION ALL
SELECT id_municipio, 2, ano, taxa, origem
FROM estimated SEMI JOIN last_official USING (id_municipio)"""


def rate_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank municipalities by annualized change in their official rate, lowest first."""
    return trends.rate_change(Curated.from_folder(spark, data_dir, RESULTS).official)


RATE_CHANGE_SQL = f"""
SELECT *, rank() OVER (PARTITION BY ano ORDER BY change_per_year) AS slowest_rank
FROM (
    SELECT id_municipio, ano, taxa, lag(ano) OVER by_year AS previous_ano,
           lag(taxa) OVER by_year AS previous_taxa,
           round((taxa - previous_taxa) / (ano - previous_ano), 6) AS change_per_year
    FROM {blocks.OFFICIAL_POINTS} WHERE taxa IS NOT NULL
    WINDOW by_year AS (PARTITION BY id_municipio ORDER BY ano))
WHERE previous_ano IS NOT NULL"""


def top_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five states with the highest public-network rate last year."""
    return territory.top_states(read_table(spark, data_dir, STATE_RESULTS))


TOP_STATES_SQL = """
SELECT row_number() OVER (ORDER BY taxa_alfabetizacao DESC, sigla_uf) AS rank_no,
       sigla_uf, taxa_alfabetizacao
FROM uf WHERE ano = 2024 AND rede = '5' AND NOT isnan(taxa_alfabetizacao) QUALIFY rank_no <= 5"""


def regional_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the public-network rate and participation to state, region and country level."""
    curated = Curated.from_folder(spark, data_dir, STUDENTS, DICTIONARY, DIRECTORY)
    return territory.regional_rates(curated.measures, curated.directory)


REGIONAL_RATES_SQL = blocks.union_sql(
    f"""SELECT ano, '{grain}' AS grain, coalesce({region}, 'unknown') AS nome_regiao,
               coalesce({state}, 'unknown') AS sigla_uf, count(*) AS alunos_total,
               100 * count(*) FILTER (presente) / count(*) AS percentual_participacao,
               {blocks.STUDENT_RATE} AS taxa
        FROM {blocks.PUBLIC_STUDENTS} LEFT JOIN diretorio_municipio d USING (id_municipio)
        GROUP BY 1, 2, 3, 4"""
    for grain, region, state in [
        ("uf", "d.nome_regiao", "d.sigla_uf"),
        ("regiao", "d.nome_regiao", "'all'"),
        ("pais", "'all'", "'all'"),
    ]
)


def territorial_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the distribution of municipal rates by year, state and network."""
    tables = read_tables(spark, data_dir, RESULTS, DIRECTORY)
    return territory.territorial_spread(tables[RESULTS], tables[DIRECTORY])


TERRITORIAL_SPREAD_SQL = """
SELECT ano, sigla_uf, rede, count(*) AS municipalities, min(taxa_alfabetizacao) AS min_taxa,
       quantile_cont(taxa_alfabetizacao, 0.1) AS p10_taxa,
       quantile_cont(taxa_alfabetizacao, 0.5) AS median_taxa,
       quantile_cont(taxa_alfabetizacao, 0.9) AS p90_taxa, max(taxa_alfabetizacao) AS max_taxa
FROM municipio JOIN diretorio_municipio USING (id_municipio)
WHERE taxa_alfabetizacao BETWEEN 0 AND 100 AND NOT isnan(taxa_alfabetizacao)
    AND sigla_uf IS NOT NULL
GROUP BY ano, sigla_uf, rede"""


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of student scores by state and year."""
    tables = read_tables(spark, data_dir, STUDENTS, DIRECTORY)
    return territory.score_quantiles(tables[STUDENTS], tables[DIRECTORY])
