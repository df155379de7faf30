"""Compute exact ranks and quantiles without sorting an entire group in one task.

A window partitioned by year or state would send each group to a single task. Instead, rows are
split into range buckets: a window within each bucket computes local positions, and a window
over the small table of bucket sizes computes each bucket's offset.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from primerlake.operators.joins import join_lookup
from primerlake.session import materialize


def top_k(df: DataFrame, k: int, *order_by: Column | str) -> DataFrame:
    """Return the top `k` rows by `order_by`, with `rank_no`. Each task keeps only its top `k`."""
    rank_no = F.row_number().over(Window.orderBy(*order_by)).cast("bigint")
    return df.orderBy(*order_by).limit(k).select(rank_no.alias("rank_no"), "*")


def cumulative_value_counts(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], bucket: Column
) -> DataFrame:
    """Return the count and sort offset of each distinct `order_by` value within its group.

    `run_length` counts the rows with that value, `rows_before` the rows that sort before it, and
    `group_size` all rows in the group. `bucket` must be non-decreasing in `order_by`.
    """
    counts_df = (
        df.groupBy(*group_by, *order_by)
        .agg(F.count("*").alias("run_length"))
        .withColumn("_bucket", F.struct(*group_by, bucket.alias("_start")))
    )
    window = Window.partitionBy(*[f"_bucket.{name}" for name in group_by])
    offsets_df = (
        counts_df.groupBy("_bucket")
        .agg(F.sum("run_length").alias("_size"))
        .select(
            "_bucket",
            (
                F.sum("_size").over(window.orderBy("_bucket._start")) - F.col("_size")
            ).alias("_skip"),
            F.sum("_size").over(window).alias("group_size"),
        )
    )
    running_count = F.sum("run_length").over(
        Window.partitionBy("_bucket").orderBy(*order_by)
    )
    return (
        counts_df.join(offsets_df, "_bucket")
        .withColumn("rows_before", F.col("_skip") + running_count - F.col("run_length"))
        .drop("_bucket", "_skip")
    )


def with_rank(
    df: DataFrame,
    group_by: Sequence[str],
    value_col: str,
    rank_col: str,
    bucket_width: float,
) -> DataFrame:
    """Add the ascending rank of `value_col` per group. Ties share a rank; nulls are unranked."""
    join_key = F.struct(*group_by, value_col).alias("_run")
    bucket = F.rint(F.col(value_col) / bucket_width)
    counts_df = cumulative_value_counts(
        df.dropna(subset=[value_col]), group_by, [value_col], bucket
    )
    ranks_df = materialize(
        counts_df.select(join_key, (F.col("rows_before") + 1).alias(rank_col))
    )
    return join_lookup(df.select("*", join_key), ranks_df, "_run").select(
        *df.columns, rank_col
    )


def with_row_number(df: DataFrame, number_col: str, bucket: Column) -> DataFrame:
    """Add a 1-based row number, ordering by all columns from left to right."""
    counts_df = cumulative_value_counts(df, [], df.columns, bucket)
    row_numbers = F.expr("sequence(rows_before + 1, rows_before + run_length)")
    return counts_df.select(F.explode(row_numbers).alias(number_col), *df.columns)


def exact_quantiles(
    df: DataFrame,
    group_by: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
    bucket_width: float,
) -> DataFrame:
    """Return each group's `group_size` and named quantiles, using linear interpolation."""
    bucket = F.rint(F.col(value_col) / bucket_width)
    counts_df = cumulative_value_counts(
        df.dropna(subset=[value_col]), group_by, [value_col], bucket
    )

    def get_value_at(position: Column) -> Column:
        return F.max(F.when(F.col("rows_before") <= position, F.col(value_col)))

    def compute_quantile(probability: float) -> Column:
        position = (F.col("group_size") - 1) * probability
        lower = get_value_at(F.floor(position))
        upper = get_value_at(F.ceil(position))
        return lower + (upper - lower) * (position - F.floor(position))

    return counts_df.groupBy(*group_by, "group_size").agg(
        *[
            compute_quantile(probability).alias(name)
            for name, probability in probabilities.items()
        ]
    )
