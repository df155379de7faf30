"""Uniform random sampling with an exact sample size."""

from __future__ import annotations

import random
from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from primerlake.session import create_local_df

BUCKETS_PER_DRAW = 64
MAX_BUCKETS = 65_536


def sample_exact(df: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample exactly `size` rows uniformly without replacement, or all rows if there are fewer.

    Duplicates count as separate rows. The sample depends only on the seed and the data, not on
    row order or file layout. Rows are hashed into buckets, and positions are sampled using the
    bucket counts. Only the few buckets containing a sampled position are shuffled and sorted
    to retrieve the rows.
    """
    columns = df.columns
    num_buckets = min(max(size, 1) * BUCKETS_PER_DRAW, MAX_BUCKETS)
    bucketed_df = df.withColumn(
        "_bucket", F.pmod(F.xxhash64(*columns), F.lit(num_buckets))
    )
    samples = _draw_positions(
        sorted(bucketed_df.groupBy("_bucket").count().collect()), size, seed
    )

    sampled_buckets = sorted({bucket for bucket, _ in samples})
    counts_df = (
        bucketed_df.filter(F.col("_bucket").isin(sampled_buckets))
        .groupBy("_bucket", *columns)
        .agg(F.count("*").alias("_copies"))
        .withColumn(
            "_end",
            F.sum("_copies").over(Window.partitionBy("_bucket").orderBy(*columns)),
        )
    )
    positions_df = create_local_df(
        df.sparkSession, samples, "_bucket bigint, _position bigint"
    )
    return (
        counts_df.join(positions_df, "_bucket")
        .filter("_position >= _end - _copies AND _position < _end")
        .select(*columns)
    )


def _draw_positions(
    counts: list[tuple[int, int]], size: int, seed: int
) -> list[tuple[int, int]]:
    """Sample distinct (bucket, position in bucket) pairs given (bucket, row count) pairs."""
    offsets = [0, *accumulate(count for _, count in counts)]
    total_rows = offsets[-1]
    samples = []
    for position in random.Random(seed).sample(
        range(total_rows), min(size, total_rows)
    ):
        index = bisect_right(offsets, position) - 1
        samples.append((counts[index][0], position - offsets[index]))
    return samples
