"""Educational vulnerability profiles from k-means clustering on rate, participation and size."""

from __future__ import annotations

import logging
import math
from functools import partial
from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from primerlake.domain import RESULT_YEAR
from primerlake.models.cross_fit import SEED
from primerlake.models.features import standardise
from primerlake.session import run_in_parallel, materialize, create_local_df

logger = logging.getLogger(__name__)

PROFILE_COUNT = 4
RESTARTS = 3
POINTS_PER_TASK = 25_000
MAX_TASKS = 4096
CLUSTERING_COLUMNS = ("taxa", "percentual_participacao", "alunos_presentes")
SUMMARY_SCHEMA = (
    "profile bigint, municipalities bigint, mean_taxa double, mean_participation double, "
    "mean_present double"
)


class Profiles(NamedTuple):
    """The `profile` assigned to each municipality, and each profile's size and feature means."""

    members: DataFrame
    summary: DataFrame


class _Clustering(NamedTuple):
    members: DataFrame
    clusters: list[Row]
    cost: float


def build_vulnerability_profiles(
    indicator_df: DataFrame,
    year: int = RESULT_YEAR,
    count: int = PROFILE_COUNT,
    seed: int = SEED,
) -> Profiles:
    """Cluster the municipalities measured in `year`; profile 1 has the lowest mean rate.

    Runs several restarts and keeps the one with the most non-empty clusters, then the lowest cost.
    """
    spark = indicator_df.sparkSession
    measured_df = (
        indicator_df.filter(F.col("ano") == year)
        .select("id_municipio", *CLUSTERING_COLUMNS)
        .dropna()
    )
    points_df = materialize(measured_df)
    num_points = points_df.count()
    if not num_points:
        empty_df = points_df.withColumn("profile", F.lit(None).cast("bigint"))
        return Profiles(empty_df, create_local_df(spark, [], SUMMARY_SCHEMA))

    # K-means initialization samples rows by position, so partition and sort deterministically.
    partitioned_df = points_df.repartition(
        min(math.ceil(num_points / POINTS_PER_TASK), MAX_TASKS), "id_municipio"
    )
    scaled_df = _with_features(
        materialize(partitioned_df.sortWithinPartitions("id_municipio"))
    )
    fit_tasks = [
        partial(_fit_kmeans, scaled_df, count, seed + restart)
        for restart in range(RESTARTS)
    ]
    best = min(
        run_in_parallel(spark, fit_tasks),
        key=lambda result: (-len(result.clusters), result.cost),
    )

    ranked_clusters = list(enumerate(best.clusters, start=1))
    profile = F.coalesce(
        *[
            F.when(F.col("cluster") == row.cluster, rank)
            for rank, row in ranked_clusters
        ]
    )
    summary = [(rank, *row[1:]) for rank, row in ranked_clusters]
    logger.info("Vulnerability profiles (%s): %s", SUMMARY_SCHEMA, summary)
    return Profiles(
        best.members.select(
            *points_df.columns, profile.cast("bigint").alias("profile")
        ),
        create_local_df(spark, summary, SUMMARY_SCHEMA),
    )


def _with_features(points_df: DataFrame) -> DataFrame:
    """Add standardised `features`, log-scaling size so large cities do not form their own cluster."""
    feature_cols = [
        F.col("taxa"),
        F.col("percentual_participacao"),
        F.log1p("alunos_presentes"),
    ]
    return points_df.withColumn(
        "features", array_to_vector(F.array(*standardise(points_df, feature_cols)))
    )


def _fit_kmeans(scaled: DataFrame, count: int, seed: int) -> _Clustering:
    # The block solver fails when there are fewer distinct points than clusters.
    kmeans = KMeans(
        k=count, seed=seed, solver="row", initSteps=4, maxIter=100, tol=5e-3
    )
    model = kmeans.setPredictionCol("cluster").fit(scaled)
    assignments_df = model.transform(scaled)
    mean_aggs = [F.avg(name).alias(name) for name in CLUSTERING_COLUMNS]
    clusters = assignments_df.groupBy("cluster").agg(F.count("*"), *mean_aggs).collect()
    clusters.sort(key=lambda row: [row[name] for name in CLUSTERING_COLUMNS])
    return _Clustering(assignments_df, clusters, model.summary.trainingCost)
