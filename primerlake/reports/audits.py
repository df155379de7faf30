"""Audits of the assumptions behind the data quality rules. Findings never fail a job."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from primerlake.domain import (
    BATCH_SOURCES,
    FIRST_TARGET_YEAR,
    FIRST_YEAR_WITH_LEVELS,
    LITERACY_THRESHOLD,
    PUBLIC_TOTAL,
    STUDENTS,
)
from primerlake.functions.conditions import any_of, is_flag_set
from primerlake.functions.measures import percentage, sum_columns
from primerlake.operators.checks import Expectation, expectation_report
from primerlake.operators.codes import Codebook
from primerlake.operators.copies import find_duplicate_candidates
from primerlake.operators.profiling import group_counts
from primerlake.operators.reshape import nans_as_nulls, union_with_label, union_all
from primerlake.plans.networks import DICTIONARY_TABLE, with_network_name
from primerlake.plans.students import flag_presence
from primerlake.session import create_local_df

LEVEL_PREFIX = "proporcao_aluno_nivel_"


def repeated_students(raw: DataFrame) -> DataFrame:
    """Find students with duplicate rows in a year and count their distinct `versions`."""
    key_columns = BATCH_SOURCES[STUDENTS]
    versions = group_counts(
        nans_as_nulls(find_duplicate_candidates(raw, key_columns)), *raw.columns
    )
    return (
        versions.groupBy(*key_columns)
        .agg(
            *sum_columns(["row_count"]),
            F.count("*").alias("versions"),
            (F.count("*") > 1).alias("conflicting"),
            F.min("proficiencia").alias("min_score"),
            F.max("proficiencia").alias("max_score"),
        )
        .filter("row_count > 1")
    )


def code_labels(
    tables: Mapping[str, DataFrame],
    coded_columns: Mapping[str, Sequence[str]],
    dictionary: DataFrame,
) -> DataFrame:
    """Count rows per code in each table's `coded_columns` and join the dictionary label, if any.

    Each table is scanned once and aggregated by code combination; only the counts are unpivoted.
    """
    counts = {
        name: group_counts(tables[name], *columns)
        .unpivot(["row_count"], list(columns), "nome_coluna", "chave")
        .withColumn("id_tabela", F.lit(DICTIONARY_TABLE[name]))
        for name, columns in coded_columns.items()
    }
    join_keys = ["id_tabela", "nome_coluna", "chave"]
    return (
        union_with_label("table_name", counts)
        .groupBy("table_name", *join_keys)
        .agg(*sum_columns(["row_count"]))
        .join(dictionary.select(*join_keys, "valor").distinct(), join_keys, "left")
        .selectExpr(
            "table_name",
            "nome_coluna AS column_name",
            "chave AS code",
            "valor AS label",
            "row_count",
            "valor IS NOT NULL AS translated",
        )
    )


def presence_against_score(raw: DataFrame) -> DataFrame:
    """Cross-tabulate attendance and score availability, and count score/weight null mismatches."""
    is_present = F.col("presente")
    has_score = F.col("proficiencia").isNotNull()
    conditions = {
        "present_scored": is_present & has_score,
        "present_unscored": is_present & ~has_score,
        "absent_scored": ~is_present & has_score,
        "absent_unscored": ~is_present & ~has_score,
        "weight_score_mismatch": has_score != F.col("peso_aluno").isNotNull(),
    }
    return _count_by_condition(flag_presence(raw), conditions)


def anomaly_profile(
    raw: DataFrame, networks: Codebook, condition: Column | str
) -> DataFrame:
    """Count students matching an anomaly `condition` overall, by year and network, and by outcome."""
    keys = ["ano", "rede_nome", "alfabetizado"]
    anomalies = with_network_name(flag_presence(raw), networks).filter(condition)
    # Grouping sets emit no grand total for empty input, so always add a zero-count placeholder row.
    placeholder_df = create_local_df(raw.sparkSession, [(0,)], "row_count bigint")
    breakdown = (
        F.when(F.grouping("ano") == 0, "year_network")
        .when(F.grouping("alfabetizado") == 0, "outcome")
        .otherwise("total")
    )
    share = percentage("row_count", raw.agg(F.count("*")).scalar()).alias("share_pct")
    return (
        union_all([anomalies.withColumn("row_count", F.lit(1)), placeholder_df])
        .groupingSets([[], ["ano", "rede_nome"], ["alfabetizado"]], *keys)
        .agg(
            breakdown.alias("breakdown"),
            *sum_columns(["row_count"]),
            F.count_distinct("id_municipio").alias("municipalities"),
        )
        .filter("row_count > 0 OR breakdown = 'total'")
        .select("breakdown", *keys, "row_count", share, "municipalities")
    )


def has_non_public_target() -> Column:
    """Match curated results with a target outside `PUBLIC_TOTAL`, the network targets apply to."""
    return ~F.col("rede").eqNullSafe(PUBLIC_TOTAL) & F.col("meta_taxa").isNotNull()


def explained_nulls(
    students: DataFrame, results: DataFrame, estimates: DataFrame
) -> DataFrame:
    """Count expected nulls in Silver by cause, plus any targets joined to the wrong network."""
    is_public = F.col("rede") == PUBLIC_TOTAL
    has_target = F.col("meta_taxa").isNotNull()
    in_target_period = F.col("ano") >= FIRST_TARGET_YEAR
    result_causes = {
        "before_targets": is_public & ~in_target_period,
        "not_in_vintage": is_public & in_target_period & ~has_target,
        "outside_public": ~is_public,
        "leaked_target": has_non_public_target(),
    }
    counts = [
        _count_by_condition(
            students,
            {"absent_student": F.expr("NOT presente AND proficiencia IS NULL")},
        ),
        _count_by_condition(results, result_causes),
        _count_by_condition(estimates, {"estimate_without_target": ~has_target}),
    ]
    return union_all(df.unpivot([], None, "cause", "row_count") for df in counts)


def threshold_audit(raw: DataFrame, cut: float = LITERACY_THRESHOLD) -> DataFrame:
    """Summarize scores by outcome code and check their consistency with the `cut` threshold."""
    score = F.col("proficiencia")
    is_literate = is_flag_set("alfabetizado")
    mismatch_count = F.when(is_literate, F.col("below_cut")).otherwise(
        F.col("at_or_above_cut")
    )
    return (
        nans_as_nulls(raw)
        .groupBy("alfabetizado")
        .agg(
            F.count("*").alias("row_count"),
            F.min(score).alias("min_score"),
            F.max(score).alias("max_score"),
            F.count_if(score < cut).alias("below_cut"),
            F.count_if(score >= cut).alias("at_or_above_cut"),
        )
        .withColumn("consistent", mismatch_count == 0)
    )


def range_and_completeness(results: DataFrame) -> DataFrame:
    """Check that published rates are non-null and within 0-100, and level shares are complete."""
    rate = F.col("taxa_alfabetizacao")
    has_levels = F.col("ano") >= FIRST_YEAR_WITH_LEVELS
    null_checks = [
        F.col(name).isNull()
        for name in results.columns
        if name.startswith(LEVEL_PREFIX)
    ]
    expectations = {
        "rate_present": Expectation(applies=F.lit(True), broken=rate.isNull()),
        "rate_in_range": Expectation(
            applies=rate.isNotNull(), broken=~rate.between(0, 100)
        ),
        "levels_complete": Expectation(applies=has_levels, broken=any_of(null_checks)),
    }
    return expectation_report(nans_as_nulls(results), expectations)


def _count_by_condition(df: DataFrame, conditions: Mapping[str, Column]) -> DataFrame:
    """Return a single row with a count for each named condition, or 0 if no rows match it."""
    return df.agg(
        *[F.count_if(condition).alias(name) for name, condition in conditions.items()]
    )
