"""Skew-aware lookup joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from primerlake.functions.measures import total
from primerlake.operators import copies

HOT_KEYS_PER_TASK = 4


def join_lookup(df: DataFrame, lookup_df: DataFrame, join_key: str) -> DataFrame:
    """Left join `df` to `lookup_df`, broadcasting the lookup if its measured size allows.

    Otherwise, hot keys are salted and their lookup rows are replicated for each salt value.
    Streaming input cannot be counted in advance, so it falls back to an unsalted join.
    """
    entry_bytes = F.octet_length(F.to_json(F.struct("*"))) + copies.BYTES_PER_HASH_ENTRY
    if lookup_df.agg(total(entry_bytes)).first()[0] <= copies.MAX_BROADCAST_BYTES:
        return df.join(F.broadcast(lookup_df), join_key, "left")
    if df.isStreaming:
        return df.join(lookup_df, join_key, "left")

    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts_df = df.groupBy(F.xxhash64(join_key).alias("hash")).count()
    skew_threshold = counts_df.agg(
        F.sum("count") / (HOT_KEYS_PER_TASK * num_partitions)
    ).scalar()
    hot_hashes = [
        row.hash for row in counts_df.filter(F.col("count") > skew_threshold).collect()
    ]
    num_salts = F.when(F.xxhash64(join_key).isin(hot_hashes), num_partitions).otherwise(
        1
    )
    salted_df = df.withColumn("_salt", F.pmod(F.hash(*df.columns), num_salts))
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [join_key, "_salt"], "left").drop("_salt")
