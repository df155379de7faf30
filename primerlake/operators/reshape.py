"""Row-level transformations, unions and reshaping."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from primerlake.errors import CheckFailed

MAX_SPREAD = 8


def float_columns(df: DataFrame) -> list[str]:
    """Return the names of the floating-point columns."""
    return [name for name, dtype in df.dtypes if dtype in ("double", "float")]


def nans_as_nulls(df: DataFrame) -> DataFrame:
    """Replace NaN with null. Spark sorts NaN above every number and propagates it through sums."""
    null_value = F.lit(None)
    return df.withColumns(
        {name: F.nanvl(name, null_value) for name in float_columns(df)}
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(label_col: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union `tables`, prepending a `label_col` column with each row's source table name."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in tables.items()
    )


def unpivot_years(
    wide_df: DataFrame, keys: Sequence[str], prefix: str, year_col: str, value_col: str
) -> DataFrame:
    """Unpivot the `<prefix><year>` columns, keeping nulls and dropping other non-key columns.

    Columns are matched by name, so a source can add a year without a code change.
    """
    pattern = re.compile(re.escape(prefix) + r"(\d{4})")
    matches = [match for match in map(pattern.fullmatch, wide_df.columns) if match]
    if not matches:
        raise CheckFailed(f"No column is named {prefix}<year> among {wide_df.columns}.")
    values = [F.col(match[0]).cast("double").alias(match[1]) for match in matches]
    long_df = wide_df.unpivot(list(keys), values, year_col, value_col)
    return long_df.withColumn(year_col, F.col(year_col).cast("bigint"))


def with_columns_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add expensive columns so each is evaluated once per row, however often it is referenced.

    Predicate pushdown inlines a projected expression at every reference in the filter.
    Emitting the columns from a generator prevents this.
    """
    values = F.struct(*[expr.alias(name) for name, expr in columns.items()])
    return df.select("*", F.inline(F.array(values)))


def repartition_if_needed(df: DataFrame) -> DataFrame:
    """Increase the partition count if at least half the cores would otherwise be idle.

    Call this after a read and before expensive row-level work. Large inputs already have a
    partition per core and are returned unchanged.
    """
    num_partitions = max(df.rdd.getNumPartitions(), 1)
    target_count = min(
        df.sparkSession.sparkContext.defaultParallelism, num_partitions * MAX_SPREAD
    )
    return df.repartition(target_count) if target_count >= 2 * num_partitions else df
