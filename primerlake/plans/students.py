"""Curation, data quality rules and aggregations for student microdata."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from primerlake.domain import (
    NETWORK_TOTALS,
    NETWORKS,
    MUNICIPALITY_YEAR_KEY,
    PUBLIC_LABELS,
    RESULT_KEY,
)
from primerlake.functions.conditions import is_flag_set
from primerlake.functions.measures import (
    WEIGHT_SUMS,
    percentage,
    rate_from_sums,
    sum_columns,
    weight_sums,
)
from primerlake.operators.codes import Codebook
from primerlake.operators.reshape import nans_as_nulls
from primerlake.operators.rules import Rules, ValidationResult, screen
from primerlake.plans.networks import filter_public_schools, with_network_name

QUARANTINE_REASON_COLUMN = "motivo_quarentena"

# An absent student without a score is valid; these rules catch the two inconsistent combinations.
QUALITY_RULES: Rules = {
    "presente_sem_nota": "presente AND proficiencia IS NULL",
    "ausente_com_nota": "NOT presente AND proficiencia IS NOT NULL",
}

STUDENT_TOTALS = ("alunos_total", "alunos_presentes", *WEIGHT_SUMS)


def flag_presence(raw: DataFrame) -> DataFrame:
    """Select the columns needed for the indicator and add a non-null `presente` flag."""
    selected_df = raw.select(
        "ano",
        "id_municipio",
        "id_aluno",
        "rede",
        "presenca",
        "alfabetizado",
        "proficiencia",
        "peso_aluno",
        is_flag_set("presenca").alias("presente"),
    )
    return nans_as_nulls(selected_df)


def curate_students(
    raw: DataFrame, network_codebook: Codebook, rules: Rules = QUALITY_RULES
) -> ValidationResult:
    """Split the microdata into Silver rows and quarantined rows, without a shuffle."""
    return screen(
        with_network_name(flag_presence(raw), network_codebook),
        rules,
        QUARANTINE_REASON_COLUMN,
    )


def scored_students(raw: DataFrame, year: int) -> DataFrame:
    """Return the students in `year` who have both a score and a weight."""
    selected_df = raw.select(
        "ano", "id_municipio", "id_aluno", "rede", "proficiencia", "peso_aluno"
    )
    year_df = nans_as_nulls(selected_df.filter(F.col("ano") == year))
    return year_df.dropna(subset=["proficiencia", "peso_aluno"])


def student_totals() -> list[Column]:
    """Return the `STUDENT_TOTALS` aggregates, using the source's literacy flag `alfabetizado`."""
    return [
        F.count("*").alias("alunos_total"),
        F.count_if("presente").alias("alunos_presentes"),
        *weight_sums(is_flag_set("alfabetizado")),
    ]


def participation() -> Column:
    """Return the unweighted percentage of students present, from the `student_totals` columns."""
    return percentage("alunos_presentes", "alunos_total")


def municipal_measures(
    students: DataFrame, *extra_keys: str, with_rest: bool = False
) -> DataFrame:
    """Compute public network literacy and participation rates per year and municipality.

    `taxa_ajustada` is a lower bound on the literacy rate, assuming no absent student is literate.
    If `with_rest` is true, all other students are grouped under a null municipality, so
    `alunos_total` sums to the full student count for each year.
    """
    if with_rest:
        is_public = F.col("rede_nome").isin(*PUBLIC_LABELS)
        df = students.withColumn(
            "id_municipio", F.when(is_public, F.col("id_municipio"))
        )
    else:
        df = filter_public_schools(students).filter("id_municipio IS NOT NULL")
    return (
        df.groupBy(*MUNICIPALITY_YEAR_KEY, *extra_keys)
        .agg(*student_totals())
        .withColumn("percentual_participacao", participation())
        .withColumn("taxa_oficial_calculada", rate_from_sums())
        .withColumn(
            "taxa_ajustada",
            F.expr("taxa_oficial_calculada * (percentual_participacao / 100)"),
        )
    )


def results_from_microdata(students: DataFrame) -> DataFrame:
    """Aggregate microdata into municipal results for each network and network total.

    Students are aggregated once per network; totals are rolled up from that much smaller result.
    """
    score = F.col("proficiencia")
    weight = F.col("peso_aluno")
    per_network_df = (
        students.filter(
            F.col("id_municipio").isNotNull() & F.col("rede").isin(*NETWORKS)
        )
        .groupBy(*RESULT_KEY)
        .agg(
            *student_totals(),
            F.sum(score * weight).alias("weighted_score"),
            F.sum(F.when(score.isNotNull(), weight)).alias("scored_weight"),
        )
    )
    rollup_codes = [
        F.when(F.col("rede").isin(*members), code)
        for code, members in NETWORK_TOTALS.items()
    ]
    return (
        per_network_df.withColumn("rede", F.explode(F.array("rede", *rollup_codes)))
        .filter("rede IS NOT NULL")
        .groupBy(*RESULT_KEY)
        .agg(*sum_columns([*STUDENT_TOTALS, "weighted_score", "scored_weight"]))
        .select(
            *RESULT_KEY,
            "alunos_total",
            "alunos_presentes",
            rate_from_sums().alias("taxa"),
            F.try_divide("weighted_score", "scored_weight").alias("media"),
        )
    )
