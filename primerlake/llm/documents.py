"""Helpers for normalising document columns and joining operator results back to the source rows.

Operators work on narrow rows (ids, hashes, positions) and only join back to the texts at the
end. Each row is keyed by its id and a content hash, so results join to the correct text even
when ids are null or duplicated.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from primerlake.operators.copies import build_bloom_filter
from primerlake.session import stored

ROW_KEY_COLUMNS = ("doc_id", "row_key")
ROW_SCHEMA = "doc_id long, row_key long"

# A hash table of ids and row keys takes about 60 MB at this row count.
MAX_BROADCAST_ROWS = 500_000
# Above this many keys, the Bloom filter passes most rows and is not worth the second scan.
MAX_FILTERED_ROWS = 32_000_000


def text_column(column: Column | str = "text") -> Column:
    """Normalise a text column: null becomes an empty string and invalid UTF-8 becomes U+FFFD."""
    text = F.col(column) if isinstance(column, str) else column
    return F.make_valid_utf8(F.coalesce(text.cast("string"), F.lit("")))


def doc_id_column() -> Column:
    """Return `doc_id` cast to a 64-bit integer."""
    return F.col("doc_id").cast("long").alias("doc_id")


def select_texts(docs: DataFrame, text_type: str = "string") -> DataFrame:
    """Select `doc_id`, `row_key` and `text`, casting the text to "string" or UTF-8 "binary"."""
    return docs.select(
        doc_id_column(),
        _row_key(docs).alias("row_key"),
        text_column().cast(text_type).alias("text"),
    )


def join_annotations(
    docs: DataFrame, annotations_df: DataFrame, how: str = "left"
) -> tuple[DataFrame, Column]:
    """Join annotations, unique on `ROW_KEY_COLUMNS`, to `docs` with a "left" or "inner" join.

    Returns the joined DataFrame and the annotation struct column, which is null for unmatched
    rows. A bounded-size Bloom filter lets unannotated documents bypass the shuffle.
    """
    column_name = f"note_{uuid.uuid4().hex}"
    annotation = F.col(column_name)
    annotations_df = stored(annotations_df)
    id_matches = docs["doc_id"].cast("long").eqNullSafe(annotation["doc_id"])
    join_condition = id_matches & (_row_key(docs) == annotation["row_key"])
    # Annotations contain arrays, so their on-disk size does not bound their broadcast size. A
    # shuffle hash join also avoids sorting the texts.
    annotation_lookup = annotations_df.select(F.struct("*").alias(column_name)).hint(
        "shuffle_hash"
    )
    if annotations_df.count() > MAX_FILTERED_ROWS:
        return docs.join(annotation_lookup, join_condition, how), annotation
    bloom_join_args = build_bloom_filter(
        annotations_df.select("row_key"), _row_key(docs)
    )
    joined = docs.join(*bloom_join_args, "left_semi").join(
        annotation_lookup, join_condition, how
    )
    if how == "left":
        joined = joined.unionByName(
            docs.join(*bloom_join_args, "left_anti"), allowMissingColumns=True
        )
    return joined, annotation


def exclude_rows(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join `docs` with `rejected` on `ROW_KEY_COLUMNS`; small key sets avoid a shuffle."""
    keys = stored(rejected.select(*ROW_KEY_COLUMNS))
    if keys.count() > MAX_BROADCAST_ROWS:
        joined, annotation = join_annotations(docs, keys.distinct())
        return joined.filter(annotation.isNull()).drop(annotation)
    id_matches = docs["doc_id"].cast("long").eqNullSafe(keys["doc_id"])
    return docs.join(
        F.broadcast(keys), id_matches & (_row_key(docs) == keys["row_key"]), "left_anti"
    )


def _row_key(docs: DataFrame) -> Column:
    return F.xxhash64(docs["doc_id"].cast("long"), docs["text"].cast("string"))
