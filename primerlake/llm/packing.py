"""Bin packing of tokenised documents into a near-minimal number of training sequences.

Only documents longer than a sequence are split. Chunks are randomly partitioned into shards of
bounded size, each a representative sample of chunk lengths, and each shard is packed
independently. Shards of tens of thousands of chunks need about 0.04% more sequences than packing
the whole dataset at once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from primerlake.llm.batches import map_rows
from primerlake.llm.bin_completion import pack_bins
from primerlake.llm.documents import doc_id_column, text_column
from primerlake.llm.token_ids import broadcast_encoder
from primerlake.session import stored

MIN_STEPS = 10_000
# Spark cannot track millions of partitions, so above this limit tasks pack multiple shards.
MAX_TASKS = 50_000


def chunk_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int, eos_token_id: int
) -> DataFrame:
    """Tokenise documents and split them into chunks of at most `capacity` tokens.

    Returns one row per chunk: `doc_id`, `piece` (zero-based chunk index), `start`, `length` and
    `ids` (little-endian uint32).

    `eos_token_id` is appended to every document, so a null or empty text yields one token. Only a
    document's first chunk may be shorter than `capacity`. Each row is treated as a separate
    document, even if its id is duplicated or null.
    """
    if capacity < 1:
        raise ValueError("A sequence holds at least one token.")
    encode = broadcast_encoder(docs.sparkSession, tokenizer_path)

    def chunk_document(doc_id: int, text: str) -> Iterator[tuple]:
        token_ids = np.append(encode(text), np.array(eos_token_id, "<u4"))
        chunk_ends = range(
            (len(token_ids) - 1) % capacity + 1, len(token_ids) + 1, capacity
        )
        for chunk_idx, (start, end) in enumerate(pairwise([0, *chunk_ends])):
            yield doc_id, chunk_idx, start, end - start, token_ids[start:end].tobytes()

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_rows(docs.select(doc_id_column(), text_column()), chunk_document, schema)


def pack_chunks(
    chunks: DataFrame,
    capacity: int,
    shard_pieces: int = 32_768,
    steps_per_chunk: float = 1.0,
) -> DataFrame:
    """Assign each chunk a `sequence_id` and an `offset`, placing chunks contiguously from 0.

    Every `length` must be between 1 and `capacity`. Any existing `sequence_id` and `offset` are
    replaced; other columns pass through. Each shard has a search budget of `steps_per_chunk` bin
    completions per chunk and uses the best packing found, which is never worse than best-fit
    decreasing.
    """
    chunks = chunks.drop("sequence_id", "offset")
    # Materialize the row ids before use so a retried task assigns its rows to the same shards.
    row_id = F.monotonically_increasing_id().alias("serial")
    indexed_chunks = stored(chunks.select(F.struct("*").alias("piece"), row_id))
    num_shards = max(1, math.ceil(indexed_chunks.count() / shard_pieces))

    def pack_shard(shard: pa.Table) -> pa.Table:
        lengths = shard["length"].fill_null(0).to_numpy()
        if lengths.min() < 1 or lengths.max() > capacity:
            raise ValueError(f"Every piece needs a length from 1 to {capacity}.")
        max_steps = max(MIN_STEPS, int(steps_per_chunk * len(lengths)))
        slots = sorted(
            (size, bin_id, offset)
            for bin_id, sizes in enumerate(
                pack_bins(lengths.tolist(), capacity, max_steps)
            )
            for size, offset in zip(sizes, accumulate(sizes, initial=0))
        )
        _, bin_ids, offsets = np.array(slots).T
        sorted_chunks = shard["piece"].take(
            np.lexsort((shard["serial"].to_numpy(), lengths))
        )
        sequence_ids = bin_ids * num_shards + shard["shard"][0].as_py()
        return pa.table(
            {"piece": sorted_chunks, "sequence_id": sequence_ids, "offset": offsets}
        )

    sharded = indexed_chunks.select(
        "*", "piece.length", F.pmod(F.hash("serial"), F.lit(num_shards)).alias("shard")
    )
    schema = (
        StructType([indexed_chunks.schema["piece"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    by_shard = sharded.repartitionById(min(num_shards, MAX_TASKS), "shard").groupBy(
        "shard"
    )
    return by_shard.applyInArrow(pack_shard, schema).select(
        "piece.*", "sequence_id", "offset"
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Concatenate chunks into one row per sequence: `sequence_id`, `ids`, `doc_ids`, `offsets`."""
    sorted_chunks = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    grouped = packed_chunks.groupBy("sequence_id").agg(sorted_chunks.alias("pieces"))
    return grouped.select(
        "sequence_id",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )
