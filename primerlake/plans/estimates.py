"""Estimate provisional rates from result events for a year that has no official figures yet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from primerlake.domain import (
    ESTIMATE_YEAR,
    ESTIMATED,
    LITERACY_THRESHOLD,
    MUNICIPALITY_YEAR_KEY,
    PROCESSED_AT,
)
from primerlake.functions.conditions import meets_threshold
from primerlake.functions.measures import WEIGHT_SUMS, rate_from_sums, weight_sums
from primerlake.operators.codes import Codebook
from primerlake.operators.reshape import nans_as_nulls
from primerlake.plans.networks import filter_public_schools, with_network_name

EVENT_TOTALS = ("alunos_no_fluxo", *WEIGHT_SUMS)
EVENT_TOTALS_SCHEMA = (
    "alunos_no_fluxo bigint, soma_pesos double, soma_pesos_alfabetizados double"
)


def classify_events(
    events_df: DataFrame, threshold: float = LITERACY_THRESHOLD
) -> DataFrame:
    """Add the `literate` flag by applying `threshold`, since events have a score but no outcome."""
    return nans_as_nulls(events_df).withColumn(
        "literate", meets_threshold("proficiencia", threshold)
    )


def public_events(
    events_df: DataFrame, networks: Codebook, threshold: float = LITERACY_THRESHOLD
) -> DataFrame:
    """Return classified events for public schools. Supports batch and streaming input."""
    return filter_public_schools(
        with_network_name(classify_events(events_df, threshold), networks)
    )


def event_totals() -> list[Column]:
    """Return the aggregate expressions that compute `EVENT_TOTALS` from classified events."""
    return [F.count("*").alias("alunos_no_fluxo"), *weight_sums(F.col("literate"))]


def municipal_totals(events_df: DataFrame, *extra_keys: Column | str) -> DataFrame:
    """Aggregate `EVENT_TOTALS` by municipality and `extra_keys`, excluding null municipalities."""
    valid_df = events_df.filter("id_municipio IS NOT NULL")
    return valid_df.groupBy("id_municipio", *extra_keys).agg(*event_totals())


def with_estimate(totals_df: DataFrame) -> DataFrame:
    """Add `taxa_estimada`, computed from the `EVENT_TOTALS` columns."""
    return totals_df.withColumn("taxa_estimada", rate_from_sums())


def provisional_estimates(events_df: DataFrame, year: int = ESTIMATE_YEAR) -> DataFrame:
    """Compute each municipality's rate from all events, including late ones, marked as estimated."""
    return with_estimate(municipal_totals(events_df)).select(
        F.lit(year).cast("bigint").alias("ano"),
        "id_municipio",
        "taxa_estimada",
        "alunos_no_fluxo",
        F.lit(ESTIMATED).alias("origem"),
    )


def estimates_to_points(estimates_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Convert provisional estimates to the time series schema, keeping `extra_cols`."""
    rate = F.col("taxa_estimada").alias("taxa")
    return estimates_df.select(
        *MUNICIPALITY_YEAR_KEY, *extra_cols, rate, "origem", "alunos_no_fluxo"
    )


def running_totals(events_df: DataFrame) -> DataFrame:
    """Return each municipality's cumulative `EVENT_TOTALS` after each consumer run that updated it.

    Events are aggregated first, so the window processes only one row per municipality and run.
    """
    cumulative_window = Window.partitionBy("id_municipio").orderBy("processed_at")
    return municipal_totals(
        events_df, F.col(PROCESSED_AT).alias("processed_at")
    ).select(
        "id_municipio",
        "processed_at",
        F.col("alunos_no_fluxo").alias("new_events"),
        *[F.sum(name).over(cumulative_window).alias(name) for name in EVENT_TOTALS],
    )


def add_previous_totals(totals_df: DataFrame, previous_df: DataFrame) -> DataFrame:
    """Add each municipality's previous totals, if any, to its rows in `totals_df`."""
    baseline_df = previous_df.select(
        "id_municipio", F.struct(*EVENT_TOTALS).alias("earlier")
    )
    sums = {
        name: F.expr(f"{name} + coalesce(earlier.{name}, 0)") for name in EVENT_TOTALS
    }
    return (
        totals_df.join(baseline_df, "id_municipio", "left")
        .withColumns(sums)
        .drop("earlier")
    )
