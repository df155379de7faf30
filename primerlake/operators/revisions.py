"""Select and compare versions of tables that are published as full snapshots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_version_subquery(df: DataFrame, version_col: str) -> Column:
    """Return the table-wide maximum version as a scalar subquery that reads only `version_col`."""
    return df.agg(F.max(version_col)).scalar()


def filter_latest_version(df: DataFrame, version_col: str) -> DataFrame:
    """Return the rows of the latest version. Missing keys do not fall back to older versions."""
    return df.filter(F.col(version_col) == latest_version_subquery(df, version_col))


def join_versions(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Full outer join two versions on `keys`, with `value_cols` in the structs `old` and `new`.

    A null struct means the key is missing from that version, unlike a struct of null fields.
    """
    left_df = old_df.select(*keys, F.struct(*value_cols).alias("old"))
    right_df = new_df.select(*keys, F.struct(*value_cols).alias("new"))
    return left_df.join(right_df, list(keys), "full")


def diff_versions(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Return a null-safe diff by key, with `change_kind` set to 'added', 'removed' or 'changed'."""
    change_kind = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .otherwise("changed")
    )
    joined_df = join_versions(old_df, new_df, keys, value_cols)
    return joined_df.filter("old IS DISTINCT FROM new").withColumn(
        "change_kind", change_kind
    )
