"""State and regional aggregates and distributions of the indicator."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from primerlake.domain import MUNICIPALITY_YEAR_KEY, RESULT_YEAR
from primerlake.functions.measures import rate_from_sums, sum_columns
from primerlake.operators.joins import join_lookup
from primerlake.operators.ranking import exact_quantiles, top_k
from primerlake.operators.reshape import nans_as_nulls
from primerlake.plans.networks import filter_public_totals
from primerlake.plans.places import with_location, filter_known_states
from primerlake.plans.students import STUDENT_TOTALS, flag_presence, participation

RATE_QUANTILES = {
    "min_taxa": 0.0,
    "p10_taxa": 0.1,
    "median_taxa": 0.5,
    "p90_taxa": 0.9,
    "max_taxa": 1.0,
}
RATE_BUCKET_WIDTH = 0.1

SCORE_QUANTILES = {"p10": 0.1, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9}
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def top_states(
    state_results: DataFrame, year: int = RESULT_YEAR, k: int = 5
) -> DataFrame:
    """Return the `k` states with the highest published public-network rate in `year`."""
    year_results = filter_public_totals(state_results).filter(F.col("ano") == year)
    rates = year_results.select("sigla_uf", "taxa_alfabetizacao").dropna(
        subset=["taxa_alfabetizacao"]
    )
    return top_k(rates, k, F.desc("taxa_alfabetizacao"), "sigla_uf")


def regional_rates(measures: DataFrame, directory: DataFrame) -> DataFrame:
    """Compute the yearly rate and participation at state, region and country grain.

    Rolls up municipal sums rather than rates. Students of a municipality with no known location
    are grouped under 'unknown', so totals reconcile across grains.
    """
    levels = ["nome_regiao", "sigla_uf"]
    grain = (
        F.when(F.col("sigla_uf").isNotNull(), "uf")
        .when(F.col("nome_regiao").isNotNull(), "regiao")
        .otherwise("pais")
    )
    return (
        with_location(measures, directory, *levels)
        .fillna("unknown", levels)
        .groupingSets(
            [["ano", *levels], ["ano", "nome_regiao"], ["ano"]], "ano", *levels
        )
        .agg(*sum_columns(STUDENT_TOTALS))
        .select(
            "ano",
            grain.alias("grain"),
            *levels,
            "alunos_total",
            participation().alias("percentual_participacao"),
            rate_from_sums().alias("taxa"),
        )
        .fillna("all", levels)
    )


def territorial_spread(results: DataFrame, directory: DataFrame) -> DataFrame:
    """Compute exact quantiles of valid (0-100) municipal rates per year, state and network."""
    valid_df = nans_as_nulls(results).filter(
        F.col("taxa_alfabetizacao").between(0, 100)
    )
    quantiles = exact_quantiles(
        filter_known_states(
            valid_df.select(*MUNICIPALITY_YEAR_KEY, "rede", "taxa_alfabetizacao"),
            directory,
        ),
        ["ano", "sigla_uf", "rede"],
        "taxa_alfabetizacao",
        RATE_QUANTILES,
        RATE_BUCKET_WIDTH,
    )
    return quantiles.withColumnRenamed("group_size", "municipalities")


def score_quantiles(students: DataFrame, directory: DataFrame) -> DataFrame:
    """Compute approximate score quantiles for present students, per year and state.

    Each task partially aggregates its scores per state, so only the quantile sketches are shuffled.
    """
    scored_students = flag_presence(students).filter(
        "presente AND proficiencia IS NOT NULL"
    )
    scores = scored_students.select(*MUNICIPALITY_YEAR_KEY, "proficiencia")
    quantiles = F.percentile_approx(
        "proficiencia", list(SCORE_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        join_lookup(
            scores, directory.select("id_municipio", "sigla_uf"), "id_municipio"
        )
        .filter("sigla_uf IS NOT NULL")
        .groupBy("ano", "sigla_uf")
        .agg(
            F.count("*").alias("scored_rows"),
            *[
                quantiles[index].alias(name)
                for index, name in enumerate(SCORE_QUANTILES)
            ],
        )
    )
