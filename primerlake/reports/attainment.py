"""Target attainment reports. `indicator` is the Gold table or any subset of it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from primerlake.domain import MIN_EVENTS, OFFICIAL, RESULT_YEAR
from primerlake.functions.conditions import meets_threshold
from primerlake.functions.measures import percentage
from primerlake.operators.ranking import top_k
from primerlake.operators.reshape import nans_as_nulls
from primerlake.plans.indicator import with_measures
from primerlake.plans.students import municipal_measures
from primerlake.plans.targets import unpivot_targets, with_target, with_attainment
from primerlake.session import create_local_df

MIN_RELIABLE_PARTICIPATION = 80.0


def furthest_from_target(
    indicator: DataFrame, year: int = RESULT_YEAR, k: int = 10
) -> DataFrame:
    """Return the `k` rows for `year` with the most negative gap to target, in rank order."""
    candidates = indicator.filter(
        (F.col("ano") == year) & F.col("distancia_meta").isNotNull()
    )
    return top_k(candidates, k, "distancia_meta", "id_municipio")


def largest_gaps_with_measures(
    series: DataFrame, students: DataFrame, year: int = RESULT_YEAR, k: int = 10
) -> DataFrame:
    """Compute `furthest_from_target` without a Gold table, adding measures from the microdata.

    The ranking does not need the microdata, so it is collected first. Its `k` ids are pushed down
    as a filter on the student scan, which enables data skipping and limits the aggregation to
    those municipalities.
    """
    ranked_df = furthest_from_target(series, year, k)
    top_rows = ranked_df.collect()
    in_top_k = F.col("id_municipio").isin([row.id_municipio for row in top_rows])
    measures = municipal_measures(students.filter((F.col("ano") == year) & in_top_k))
    top_k_df = create_local_df(series.sparkSession, top_rows, ranked_df.schema)
    return with_measures(top_k_df, measures).orderBy("rank_no").limit(k)


def attainment_summary(indicator: DataFrame) -> DataFrame:
    """Summarize target coverage and attainment of official results by year."""
    return (
        indicator.filter(F.col("origem") == OFFICIAL)
        .groupBy("ano")
        .agg(
            F.count("*").alias("municipalities"),
            F.count("meta_taxa").alias("with_target"),
            F.count_if("atingiu_meta").alias("met"),
            F.count_if(~F.col("atingiu_meta")).alias("missed"),
        )
        .withColumn("coverage_pct", percentage("with_target", "municipalities"))
        .withColumn("met_pct", percentage("met", "with_target"))
    )


def target_coverage(df: DataFrame, *keys: str) -> DataFrame:
    """Count total rows and rows with a target for each group."""
    return df.groupBy(*keys).agg(
        F.count("*").alias("row_count"), F.count("meta_taxa").alias("with_target")
    )


def verdict_breakdown(indicator: DataFrame) -> DataFrame:
    """Count rows by year, source and attainment status. A null status forms its own group."""
    return target_coverage(indicator, "ano", "origem", "atingiu_meta")


def gap_triage(
    indicator: DataFrame,
    year: int = RESULT_YEAR,
    sound_participation: float = MIN_RELIABLE_PARTICIPATION,
) -> DataFrame:
    """Classify each below-target municipality's gap as a learning or measurement problem.

    With high participation, the gap reflects learning outcomes. With low participation, the rate
    itself is uncertain by roughly the difference between it and its lower bound, `taxa_ajustada`.
    """
    participation = F.col("percentual_participacao")
    problem_type = (
        F.when(participation >= sound_participation, "learning")
        .when(participation.isNotNull(), "measurement")
        .otherwise("unknown")
    )
    return indicator.filter(
        (F.col("ano") == year) & (F.col("distancia_meta") < 0)
    ).select(
        "id_municipio",
        "taxa",
        "distancia_meta",
        "percentual_participacao",
        "taxa_ajustada",
        F.round(F.expr("taxa - taxa_ajustada"), 6).alias("uncertainty"),
        problem_type.alias("problem"),
    )


def on_track(estimates: DataFrame, min_events: int = MIN_EVENTS) -> DataFrame:
    """Return Silver estimates with a target and enough events; `no_rumo` flags those on track."""
    is_eligible = (F.col("alunos_no_fluxo") >= min_events) & F.col(
        "meta_taxa"
    ).isNotNull()
    return estimates.filter(is_eligible).select(
        "id_municipio",
        "nome",
        "sigla_uf",
        "alunos_no_fluxo",
        "taxa_estimada",
        "meta_taxa",
        meets_threshold("taxa_estimada", F.col("meta_taxa")).alias("no_rumo"),
    )


def on_track_summary(flagged_df: DataFrame) -> DataFrame:
    """Count eligible and on-track municipalities in the output of `on_track`."""
    counts = flagged_df.agg(
        F.count("*").alias("qualifying"), F.count_if("no_rumo").alias("on_track")
    )
    return counts.withColumn("on_track_pct", percentage("on_track", "qualifying"))


def compare_observed_to_targets(
    wide_targets: DataFrame, location_keys: Sequence[str]
) -> DataFrame:
    """Compare the observed rate in each vintage of a target table with the current target."""
    rate = F.col("taxa_alfabetizacao").alias("taxa")
    observed_df = nans_as_nulls(
        wide_targets.select(*location_keys, "ano", rate, "percentual_participacao")
    )
    return with_attainment(
        with_target(
            observed_df, unpivot_targets(wide_targets, location_keys), location_keys
        )
    )
