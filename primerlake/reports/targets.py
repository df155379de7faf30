"""Reports on current, missing and revised targets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from primerlake.domain import RESULT_YEAR
from primerlake.operators.profiling import value_counts
from primerlake.operators.revisions import (
    filter_latest_version,
    latest_version_subquery,
)
from primerlake.plans.places import with_location
from primerlake.plans.targets import MUNICIPALITY_KEY, VINTAGE_COLUMN


def vintage_summary(
    targets: DataFrame, place: Sequence[str] = MUNICIPALITY_KEY
) -> DataFrame:
    """Summarise the latest vintage's coverage. The result is empty if there are no targets."""
    location_count = F.count_distinct(*place) if place else F.lit(1).cast("bigint")
    return (
        filter_latest_version(targets, VINTAGE_COLUMN)
        .groupBy(F.col(VINTAGE_COLUMN).alias("vintage"))
        .agg(
            location_count.alias("places"),
            F.count("*").alias("target_rows"),
            F.count("meta_taxa").alias("filled_targets"),
            F.min("ano_meta").alias("first_target_year"),
            F.max("ano_meta").alias("last_target_year"),
        )
    )


def missing_targets(
    official_df: DataFrame,
    targets: DataFrame,
    directory: DataFrame,
    year: int = RESULT_YEAR,
) -> DataFrame:
    """Return municipalities with an official result but no current target for `year`.

    `cause` is 'dropped' if the municipality appears in any vintage, else 'never_agreed'.
    """
    is_current = (
        F.col(VINTAGE_COLUMN) == latest_version_subquery(targets, VINTAGE_COLUMN)
    ) & (F.col("ano_meta") == year)
    target_coverage = (
        targets.withColumn("covers", is_current & F.col("meta_taxa").isNotNull())
        .groupBy("id_municipio")
        .agg(F.bool_or("covers").alias("covered"))
    )
    missing_df = (
        official_df.filter(F.col("ano") == year)
        .join(target_coverage, "id_municipio", "left")
        .filter("covered IS NOT TRUE")
    )
    return with_location(missing_df, directory).select(
        "id_municipio",
        "nome",
        "sigla_uf",
        F.col("taxa").alias("taxa_alfabetizacao"),
        F.when(F.col("covered").isNull(), "never_agreed")
        .otherwise("dropped")
        .alias("cause"),
    )


def top_states_by_municipality_count(
    municipalities: DataFrame, k: int = 8
) -> DataFrame:
    """Return the `k` states with the most rows in `municipalities`."""
    return value_counts(municipalities, "sigla_uf", k, count="municipalities")


def target_revisions(
    targets: DataFrame, place: Sequence[str] = MUNICIPALITY_KEY
) -> DataFrame:
    """Return targets that differ between the two latest vintages; empty if there is only one."""
    vintage = F.col(VINTAGE_COLUMN)
    target = F.col("meta_taxa")
    latest_vintage = latest_version_subquery(targets, VINTAGE_COLUMN)
    previous_vintage = latest_version_subquery(
        targets.filter(vintage < latest_vintage), VINTAGE_COLUMN
    )
    is_old = F.col("is_old")
    revision_type = (
        F.when(F.col("old_target").isNull(), "added")
        .when(F.col("new_target").isNull(), "removed")
        .when(F.expr("new_target > old_target"), "raised")
        .otherwise("lowered")
    )
    return (
        targets.filter(vintage >= previous_vintage)
        .withColumn("is_old", vintage == previous_vintage)
        .groupBy(*place, "ano_meta")
        .agg(
            F.max(F.when(is_old, target)).alias("old_target"),
            F.max(F.when(~is_old, target)).alias("new_target"),
        )
        .filter("old_target IS DISTINCT FROM new_target")
        .withColumns(
            {
                "revision": revision_type,
                "change_points": F.expr("new_target - old_target"),
            }
        )
    )
