"""The Gold indicator: a time series of official and estimated rates, compared with targets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from primerlake.domain import ESTIMATED, OFFICIAL, MUNICIPALITY_YEAR_KEY
from primerlake.operators.reshape import union_all
from primerlake.operators.revisions import join_versions
from primerlake.plans.estimates import estimates_to_points
from primerlake.plans.results import official_points
from primerlake.plans.targets import with_target, with_attainment

INDICATOR_COLUMNS = (
    "ano",
    "id_municipio",
    "nome",
    "sigla_uf",
    "taxa",
    "percentual_participacao",
    "taxa_ajustada",
    "alunos_presentes",
    "origem",
    "alunos_no_fluxo",
    "meta_taxa",
    "distancia_meta",
    "atingiu_meta",
)


def official_rates(series_df: DataFrame) -> DataFrame:
    """Return the official rates in a time series, excluding estimates and nulls."""
    has_official_rate = (F.col("origem") == OFFICIAL) & F.col("taxa").isNotNull()
    return series_df.filter(has_official_rate).select(*MUNICIPALITY_YEAR_KEY, "taxa")


def with_measures(points_df: DataFrame, measures: DataFrame) -> DataFrame:
    """Left join the microdata measures to each data point, leaving the published `taxa` as is."""
    return points_df.join(measures, MUNICIPALITY_YEAR_KEY, "left")


def build_series(
    official_df: DataFrame, estimated_df: DataFrame, measures: DataFrame | None = None
) -> DataFrame:
    """Union official data points, with optional `measures`, and estimates not yet superseded."""
    enriched_df = (
        official_df if measures is None else with_measures(official_df, measures)
    )
    return union_all(
        [
            enriched_df,
            estimated_df.join(official_df, MUNICIPALITY_YEAR_KEY, "left_anti"),
        ]
    )


def compare_to_targets(series_df: DataFrame, targets: DataFrame) -> DataFrame:
    """Add the target, gap to target and attainment flag. Estimates get a gap but a null flag."""
    return with_attainment(
        with_target(series_df, targets), final=F.col("origem") == OFFICIAL
    )


def build_indicator(
    results: DataFrame, measures: DataFrame, estimates: DataFrame, targets: DataFrame
) -> DataFrame:
    """Build the Gold table from student measures and the Silver results, estimates and targets."""
    official_df = official_points(results, "nome", "sigla_uf")
    series_df = build_series(
        official_df, estimates_to_points(estimates, "nome", "sigla_uf"), measures
    )
    return compare_to_targets(series_df, targets).select(*INDICATOR_COLUMNS)


def merge_publication(series_df: DataFrame, published_df: DataFrame) -> DataFrame:
    """Merge a full snapshot of official rates into a stored series and classify each change.

    `taxa` and `origem` hold the merged values and are both null for withdrawn rows. `outcome` is
    'inserted', 'superseded', 'corrected', 'withdrawn' or 'unchanged'.
    """
    was_estimate = F.col("old.origem") == ESTIMATED
    is_published = F.col("new").isNotNull()
    merged = F.coalesce("new", F.when(was_estimate, F.col("old")))
    outcome = (
        F.when(F.col("old").isNull(), "inserted")
        .when(merged.isNull(), "withdrawn")
        .when(is_published & was_estimate, "superseded")
        .when(is_published & F.expr("old.taxa IS DISTINCT FROM new.taxa"), "corrected")
        .otherwise("unchanged")
    )
    return join_versions(
        series_df, published_df, MUNICIPALITY_YEAR_KEY, ["taxa", "origem"]
    ).select(
        *MUNICIPALITY_YEAR_KEY,
        F.col("old.taxa").alias("old_taxa"),
        merged["taxa"].alias("taxa"),
        merged["origem"].alias("origem"),
        outcome.alias("outcome"),
    )
