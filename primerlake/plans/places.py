"""Joins against the municipality directory.

The directory grows with the data, so it has no broadcast hint: Spark broadcasts it only while
its size is under the threshold. Students and events are aggregated to one row per municipality
before the join, so a very large municipality cannot cause skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

LOCATION_COLUMNS = ("nome", "sigla_uf", "nome_uf", "nome_regiao")


def with_location(df: DataFrame, directory_df: DataFrame, *columns: str) -> DataFrame:
    """Left join the given location columns (all by default). Unmatched municipalities get nulls."""
    columns = columns or LOCATION_COLUMNS
    locations_df = directory_df.select("id_municipio", *columns)
    return df.join(locations_df, "id_municipio", "left").select(*df.columns, *columns)


def filter_known_states(df: DataFrame, directory_df: DataFrame) -> DataFrame:
    """Add `sigla_uf` and drop rows whose municipality has no known state."""
    return with_location(df, directory_df, "sigla_uf").filter("sigla_uf IS NOT NULL")
