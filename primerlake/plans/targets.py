"""Agreed literacy targets and target attainment.

Each target has a vintage, or publication year (`ano_referencia`), and a target year (`ano_meta`).
Only the latest vintage across the whole table applies. A location that left the agreement has
no target and must not fall back to an older vintage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from primerlake.functions.conditions import meets_threshold
from primerlake.operators.reshape import nans_as_nulls, unpivot_years
from primerlake.operators.revisions import filter_latest_version

TARGET_PREFIX = "meta_alfabetizacao_"
VINTAGE_COLUMN = "ano_referencia"
MUNICIPALITY_KEY = ("id_municipio",)


def unpivot_targets(
    wide_df: DataFrame, geo_keys: Sequence[str] = MUNICIPALITY_KEY
) -> DataFrame:
    """Unpivot to one row per source row and target year, keeping all vintages and null targets."""
    renamed_df = wide_df.withColumnRenamed("ano", VINTAGE_COLUMN)
    keys = [VINTAGE_COLUMN, *geo_keys, "rede"]
    return nans_as_nulls(
        unpivot_years(renamed_df, keys, TARGET_PREFIX, "ano_meta", "meta_taxa")
    )


def current_targets(
    targets_df: DataFrame, geo_keys: Sequence[str] = MUNICIPALITY_KEY
) -> DataFrame:
    """Return `meta_taxa` from the table's latest vintage, keyed by location and `ano`."""
    current_df = filter_latest_version(targets_df, VINTAGE_COLUMN)
    return current_df.select(*geo_keys, F.col("ano_meta").alias("ano"), "meta_taxa")


def with_target(
    df: DataFrame, targets_df: DataFrame, geo_keys: Sequence[str] = MUNICIPALITY_KEY
) -> DataFrame:
    """Left join the current `meta_taxa` on location and `ano`. Unmatched rows get null."""
    joined_df = df.join(
        current_targets(targets_df, geo_keys), ["ano", *geo_keys], "left"
    )
    return joined_df.select(*df.columns, "meta_taxa")


def with_attainment(df: DataFrame, final: Column | None = None) -> DataFrame:
    """Add the gap between `taxa` and `meta_taxa`, and a flag for whether the target was met.

    The flag is null unless the row has a target and satisfies the `final` condition, if given.
    A null final rate counts as a missed target.
    """
    is_eligible = F.col("meta_taxa").isNotNull()
    is_eligible = is_eligible if final is None else is_eligible & final
    return df.withColumns(
        {
            "distancia_meta": F.expr("taxa - meta_taxa"),
            "atingiu_meta": F.when(
                is_eligible, meets_threshold("taxa", F.col("meta_taxa"))
            ),
        }
    )


def location_label(grain: str, geo_keys: Sequence[str]) -> Column:
    """Return a `place` column for unioning grains. The country has no key, so it uses `grain`."""
    return (F.col(geo_keys[0]) if geo_keys else F.lit(grain)).alias("place")
