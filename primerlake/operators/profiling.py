"""Profile a table's size, grain, schema, nulls and value ranges, in one scan per profile."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from primerlake.functions.measures import total
from primerlake.functions.text import csv_width
from primerlake.operators.ranking import top_k
from primerlake.operators.reshape import (
    float_columns,
    nans_as_nulls,
    union_with_label,
    with_columns_once,
)
from primerlake.session import create_local_df

DESCRIPTION_LENGTH = 90

# 2**14 HyperLogLog registers give a 0.8% standard error and use at most 16 kB per sketch.
HLL_PRECISION = 14


def group_counts(df: DataFrame, *keys: str) -> DataFrame:
    """Return the `row_count` for each distinct combination of `keys`, including nulls."""
    return df.groupBy(*keys).agg(F.count("*").alias("row_count"))


def value_counts(
    df: DataFrame, column: str, k: int, count: str = "row_count"
) -> DataFrame:
    """Rank the `k` most frequent non-null values of `column`, breaking ties by ascending value."""
    counts_df = (
        df.dropna(subset=[column]).groupBy(column).agg(F.count("*").alias(count))
    )
    return top_k(counts_df, k, F.desc(count), column)


def key_profile(df: DataFrame, keys: Sequence[str], period: str) -> DataFrame:
    """Return one row with the table size, the year range of `period` and key uniqueness."""
    year = F.col(period) if period in df.columns else F.lit(None)
    key_stats_df = df.groupBy(*keys).agg(
        F.count("*").alias("copies"),
        F.min(year).alias("earliest"),
        F.max(year).alias("latest"),
    )
    return (
        key_stats_df.agg(
            total("copies").alias("row_count"),
            F.lit(len(df.columns)).cast("bigint").alias("column_count"),
            F.min("earliest").cast("bigint").alias("first_year"),
            F.max("latest").cast("bigint").alias("last_year"),
            F.count("*").alias("distinct_keys"),
        )
        .withColumn("surplus_rows", F.expr("row_count - distinct_keys"))
        .withColumn("key_is_unique", F.expr("surplus_rows = 0"))
    )


def key_profiles(
    tables: Mapping[str, DataFrame], keys: Mapping[str, Sequence[str]], period: str
) -> DataFrame:
    """Return the `key_profile` of each table. Duplicate keys are reported without raising."""
    profiles = {
        name: key_profile(df, keys[name], period) for name, df in tables.items()
    }
    return union_with_label("table_name", profiles)


def schema_catalog(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """List each column in `tables` with its position, type and comment, without reading rows."""
    entries = [
        (
            table_name,
            field.name,
            ordinal,
            field.dataType.simpleString(),
            field.metadata.get("comment", "")[:DESCRIPTION_LENGTH],
        )
        for table_name, df in tables.items()
        for ordinal, field in enumerate(df.schema, start=1)
    ]
    schema = (
        "table_name string, column_name string, ordinal bigint, data_type string, "
        "description string"
    )
    return create_local_df(spark, entries, schema)


def column_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return row count, null count, min and max for numeric `columns` (default: floating-point)."""
    profiles = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count(name).alias("filled"),
            F.min(name).cast("double").alias("min_value"),
            F.max(name).cast("double").alias("max_value"),
        )
        for name in columns or float_columns(df)
    ]
    return (
        nans_as_nulls(df)
        .agg(F.count("*").alias("row_count"), F.array(*profiles).alias("profiles"))
        .select("row_count", F.inline("profiles"))
        .selectExpr(
            "column_name",
            "row_count",
            "row_count - filled AS null_count",
            "min_value",
            "max_value",
        )
    )


def null_profile(
    df: DataFrame, keys: Sequence[str], column: str, alias: str
) -> DataFrame:
    """Return each group's `row_count` and its null or NaN count for `column`, named `alias`."""
    null_count = F.count_if(F.col(column).isNull()).alias(alias)
    return (
        nans_as_nulls(df)
        .groupBy(*keys)
        .agg(F.count("*").alias("row_count"), null_count)
    )


def approx_distinct(
    df: DataFrame, keys: Sequence[str], columns: Mapping[str, str]
) -> DataFrame:
    """Return the exact `row_count` and approximate distinct counts for each group.

    `columns` maps output aliases to input columns. Values are hashed first because the sketch
    ignores empty strings.
    """
    hashes = {
        alias: F.when(F.col(column).isNotNull(), F.xxhash64(column))
        for alias, column in columns.items()
    }
    sketches = {alias: F.hll_sketch_agg(alias, HLL_PRECISION) for alias in columns}
    estimates = [
        F.hll_sketch_estimate(sketch).alias(alias) for alias, sketch in sketches.items()
    ]
    grouped = with_columns_once(df, hashes).groupBy(*keys)
    return grouped.agg(F.count("*").alias("row_count"), *estimates)


def compression_ratio(df: DataFrame, stored_bytes: int) -> DataFrame:
    """Compute the ratio of the CSV size of `df` to `stored_bytes`, without writing any CSV."""
    header_bytes = len(",".join(df.columns).encode()) + 1
    separator_bytes = F.lit(len(df.columns))
    row_bytes = sum(
        (csv_width(F.col(f.name), f.dataType) for f in df.schema), separator_bytes
    )
    return df.agg(
        F.count("*").alias("row_count"),
        F.lit(stored_bytes).cast("bigint").alias("parquet_bytes"),
        (total(row_bytes) + header_bytes).alias("csv_bytes"),
    ).withColumn("ratio", F.try_divide("csv_bytes", "parquet_bytes"))
