"""Shared query inputs: source table readers and a fixed run timestamp."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from primerlake.jobs.silver import build_silver, get_input_tables
from primerlake.sources.lake import Lake
from primerlake.sources.tables import read_sources, parquet_manifest, parquet_source

# Use a fixed run timestamp (UTC) so query results are reproducible.
RUN_TIME = datetime(2025, 12, 8, 6, 0)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return parquet_source(data_dir, table).read(spark)


def read_tables(
    spark: SparkSession, data_dir: str, *tables: str
) -> dict[str, DataFrame]:
    return read_sources(spark, parquet_manifest(data_dir, tables))


def stream_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return parquet_source(data_dir, table).stream(spark)


def build_silver_lake(spark: SparkSession, data_dir: str, *parts: str) -> Lake:
    """Create a scratch lake and build the given Silver parts directly from the source tables."""
    lake = Lake.scratch(spark)
    build_silver(
        lake,
        RUN_TIME,
        parts=parts,
        raw=read_tables(spark, data_dir, *get_input_tables(parts)),
    )
    return lake
