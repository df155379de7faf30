"""Transformations for the officially published municipal results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from primerlake.domain import OFFICIAL, MUNICIPALITY_YEAR_KEY, PUBLIC_TOTAL
from primerlake.operators.codes import Codebook
from primerlake.operators.reshape import nans_as_nulls
from primerlake.plans.networks import filter_public_totals, with_network_name
from primerlake.plans.places import with_location
from primerlake.plans.targets import with_target


def with_public_target(results_df: DataFrame, targets_df: DataFrame) -> DataFrame:
    """Add `meta_taxa` to public network totals. Targets do not apply to other networks."""
    public_target = F.when(F.col("rede") == PUBLIC_TOTAL, F.col("meta_taxa"))
    return with_target(results_df, targets_df).withColumn("meta_taxa", public_target)


def curate_results(
    raw_df: DataFrame,
    network_codebook: Codebook,
    directory_df: DataFrame,
    targets_df: DataFrame,
) -> DataFrame:
    """Enrich published results with network labels, locations and public network targets."""
    labelled_df = with_network_name(nans_as_nulls(raw_df), network_codebook)
    return with_public_target(with_location(labelled_df, directory_df), targets_df)


def official_points(results_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the official public network rate per year and municipality as time series points."""
    return filter_public_totals(nans_as_nulls(results_df)).select(
        *MUNICIPALITY_YEAR_KEY,
        *extra_columns,
        F.col("taxa_alfabetizacao").alias("taxa"),
        F.lit(OFFICIAL).alias("origem"),
    )
