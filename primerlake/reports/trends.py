"""Trend reports. Windows partitioned by municipality stay small: each has one row per year."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from primerlake.domain import ESTIMATED, INGESTED_AT, OFFICIAL, RESULT_KEY, SOURCE
from primerlake.operators.ranking import with_rank
from primerlake.operators.reshape import nans_as_nulls
from primerlake.operators.revisions import diff_versions
from primerlake.plans.indicator import official_rates
from primerlake.session import materialize
from primerlake.sources.layout import INGESTION_DAY

# Changes have six decimals, so a bucket this wide holds at most 100,000 distinct values.
CHANGE_BUCKET_WIDTH = 0.1


def trajectory(
    indicator: DataFrame, municipalities: Sequence[str] | None = None
) -> DataFrame:
    """Return the time series of `municipalities` (default: all), numbering rows in year order."""
    if municipalities is not None:
        indicator = indicator.filter(F.col("id_municipio").isin(list(municipalities)))
    point_no = F.row_number().over(Window.partitionBy("id_municipio").orderBy("ano"))
    return indicator.select(
        "id_municipio",
        point_no.cast("bigint").alias("point_no"),
        "ano",
        "nome",
        "taxa",
        "origem",
        "alunos_no_fluxo",
        "meta_taxa",
    )


def official_to_estimate(series: DataFrame) -> DataFrame:
    """Pair each estimate (point 2) with the official result directly preceding it (point 1)."""
    point = F.struct("ano", "taxa", "origem")
    previous_point = F.lag(point).over(
        Window.partitionBy("id_municipio").orderBy("ano")
    )
    return (
        series.select("id_municipio", previous_point.alias("start"), point.alias("end"))
        .filter(
            (F.col("start.origem") == OFFICIAL) & (F.col("end.origem") == ESTIMATED)
        )
        .select(
            "id_municipio",
            F.posexplode(F.array("start", "end")).alias("index", "point"),
        )
        .selectExpr("id_municipio", "index + 1L AS point_no", "point.*")
    )


def rate_change(series: DataFrame) -> DataFrame:
    """Rank municipalities by annual percentage-point change since their previous rate, lowest first."""
    window = Window.partitionBy("id_municipio").orderBy("ano")
    annual_change = F.round(
        F.try_divide(F.expr("taxa - previous_taxa"), F.expr("ano - previous_ano")), 6
    )
    changes = (
        official_rates(series)
        .select(
            "id_municipio",
            "ano",
            "taxa",
            F.lag("ano").over(window).alias("previous_ano"),
            F.lag("taxa").over(window).alias("previous_taxa"),
        )
        .filter("previous_ano IS NOT NULL")
        .withColumn("change_per_year", annual_change)
    )
    # Ranking reads its input several times.
    changes = materialize(changes)
    return with_rank(
        changes, ["ano"], "change_per_year", "slowest_rank", CHANGE_BUCKET_WIDTH
    )


def snapshot_revisions(history: DataFrame, days: Sequence[date]) -> DataFrame:
    """Diff the published results between consecutive snapshot days.

    `history` holds the snapshots of `days`, as returned by `SnapshotTable.history`. The days are
    passed separately because an empty snapshot has no rows to infer its day from. All pairs of
    days are compared in one join.
    """
    day_pairs = F.lit([[str(day) for day in pair] for pair in pairwise(sorted(days))])
    day_pairs = day_pairs.cast("array<array<date>>")
    value_columns = history.drop(
        INGESTION_DAY, *RESULT_KEY, INGESTED_AT, SOURCE
    ).columns
    normalized_df = nans_as_nulls(history)

    def select_snapshots(pair_index: int) -> DataFrame:
        day_pair = F.explode(
            F.filter(day_pairs, lambda pair: pair[pair_index] == F.col(INGESTION_DAY))
        )
        paired_df = normalized_df.withColumn("_step", day_pair)
        return paired_df.selectExpr("*", "_step[0] AS previous_day", "_step[1] AS day")

    join_keys = ["day", "previous_day", *RESULT_KEY]
    return diff_versions(
        select_snapshots(0), select_snapshots(1), join_keys, value_columns
    ).select(
        F.col("day").alias(INGESTION_DAY),
        "previous_day",
        *RESULT_KEY,
        "change_kind",
        F.col("old.taxa_alfabetizacao").alias("old_taxa"),
        F.col("new.taxa_alfabetizacao").alias("new_taxa"),
    )
