"""Detect benchmark items in documents, even when numbers, names and units have been changed.

Items and documents each get two representations: the literal tokens, and a template in which
numbers, names and units are typed placeholders (slots). Sliding windows over both are hashed and
joined on the hash. A run of matching windows counts only if its slot substitutions are consistent:
a value repeated in the item maps to the same value throughout, and distinct names stay distinct.

Document windows are prefiltered during the scan with a Bloom filter of the item windows, so tasks
emit little more than the true matches.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from primerlake.llm.batches import map_slices
from primerlake.llm.bloom import (
    broadcast_filter,
    might_contain,
    places,
    bloom_size_in_words,
)
from primerlake.llm.documents import (
    ROW_KEY_COLUMNS,
    ROW_SCHEMA,
    select_texts,
    exclude_rows,
)
from primerlake.llm.hashing import SpanHasher
from primerlake.llm.words import WordBatch, split_words
from primerlake.operators.joins import join_lookup
from primerlake.session import stored

WORD, NUMBER, NAME, UNIT = range(4)

# Spelled-out English numbers.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen"""
# Units of length, mass, volume, time, money and a few other measures.
UNIT_WORDS = """
    mm cm km meter meters metre metres centimeter centimeters kilometer kilometers kilometre
    kilometres inch inches foot feet ft yard yards mile miles mg kg gram grams kilogram kilograms
    ton tons ounce ounces oz pound pounds lb lbs ml liter liters litre litres gallon gallons cup
    cups second seconds minute minutes hour hours day days week weeks month months year years cent
    cents dollar dollars euro euros yen rupees percent degree degrees celsius fahrenheit kelvin mph
    kph watt watts volt volts joule joules newton newtons kb mb gb"""
# Letters treated as units only when they directly follow a number.
UNIT_LETTERS = "m g l s h"
# Words that often start an English sentence, and so are capitalised without being names.
SENTENCE_OPENERS = """
    after all also an and are as assume at because before but by calculate can compute consider
    determine did do does during each every explain find first for from given he her his how if in
    is it its let my no now of on our she since so solve some suppose that the their then there
    these they this to was we what when where which while who why with write you your"""

MAX_BROADCAST_WINDOWS = 100_000
# Oversize the Bloom filter by this factor to keep false positives rare across billions of probes.
FILTER_SLACK = 16
WINDOW_SCHEMA = (
    f"{ROW_SCHEMA}, n_tokens long, start long, width long, hash long,"
    " kinds array<tinyint>, slots array<long>"
)


@dataclass(frozen=True)
class MatchRule:
    """Thresholds for deciding that a document contains a benchmark item.

    Consistent windows of `window` tokens must cover at least `min_matched` tokens of the item, or
    a `min_coverage` fraction of it. Items shorter than a window must appear verbatim and in full,
    and items under `min_item_tokens` are too short to match reliably. `min_consistency` is the
    fraction of slot substitutions that must agree, which tolerates values that are equal by chance.
    """

    window: int = 8
    min_matched: int = 13
    min_coverage: float = 0.7
    min_item_tokens: int = 5
    min_consistency: float = 0.8


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Return one row per matching pair of document and `benchmark` item (`item_id`, `text`).

    Output columns are `doc_id`, `row_key`, `item_id`, `matched_tokens`, `coverage` and
    `reparameterised`. Matching ignores case, whitespace and punctuation. Null and empty texts on
    either side never match, duplicate rows count once, and null ids are passed through.
    """
    items = select_texts(
        benchmark.select(F.col("item_id").alias("doc_id"), "text")
    ).distinct()
    min_width = max(1, min(rule.min_item_tokens, rule.window))
    item_windows = _extract_windows(
        items, range(min_width, rule.window + 1), rule.window
    )
    item_windows = stored(
        item_windows.filter(F.col("width") == F.least("n_tokens", F.lit(rule.window)))
    )
    counts_by_width = dict(item_windows.groupBy("width").count().collect())

    bloom_size = bloom_size_in_words(FILTER_SLACK * sum(counts_by_width.values()))
    item_hashes = item_windows.select("hash")
    bloom_bits = map_slices(
        item_hashes,
        lambda batch: places(batch.to_numpy(), bloom_size),
        "word long, bits long",
    )
    bloom_filter = broadcast_filter(bloom_bits, bloom_size)
    doc_windows = _extract_windows(
        select_texts(docs),
        list(counts_by_width),
        rule.window,
        lambda hashes: might_contain(bloom_filter.value, hashes),
    )

    item_lookup = item_windows.select("hash", F.struct("*").alias("item"))
    if sum(counts_by_width.values()) <= MAX_BROADCAST_WINDOWS:
        return _verify_matches(doc_windows.join(F.broadcast(item_lookup), "hash"), rule)
    return _verify_matches(
        join_lookup(stored(doc_windows), item_lookup, "hash").filter(
            "item IS NOT NULL"
        ),
        rule,
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Return `doc_id`, `contaminated`, `item_ids`, max `coverage` and `reparameterised` per row."""
    matches_by_row = find_contamination(docs, benchmark, rule).groupBy(
        F.struct(*ROW_KEY_COLUMNS).alias("row")
    )
    contaminated_rows = matches_by_row.agg(
        F.array_sort(F.collect_set("item_id")).alias("item_ids"),
        F.max("coverage").alias("coverage"),
        F.bool_or("reparameterised").alias("reparameterised"),
    )
    row_keys = select_texts(docs).select(F.struct(*ROW_KEY_COLUMNS).alias("row"))
    return row_keys.join(contaminated_rows, "row", "left").select(
        "row.doc_id",
        F.col("item_ids").isNotNull().alias("contaminated"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.coalesce("coverage", F.lit(0.0)).alias("coverage"),
        F.coalesce("reparameterised", F.lit(False)).alias("reparameterised"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Drop rows that contain an item. Each row is checked on its own text, even with a null id."""
    return exclude_rows(docs, find_contamination(docs, benchmark, rule))


def classify_slots(words: WordBatch) -> np.ndarray:
    """Return each word's template slot type, or `WORD` if it is not a slot."""
    word_lists = split_words([NUMBER_WORDS, UNIT_WORDS, UNIT_LETTERS, SENTENCE_OPENERS])
    entry_indices = pc.index_in(words.hashes, pa.array(word_lists.hashes)).fill_null(
        len(word_lists.hashes)
    )
    list_indices = word_lists.owners(np.arange(len(word_lists.hashes) + 1))[
        entry_indices.to_numpy()
    ]
    is_number_word, is_unit, is_unit_letter, is_opener = (
        list_indices == i for i in range(4)
    )

    kinds = np.full(len(words.hashes), WORD, np.int8)
    kinds[words.capitalised & ~is_opener] = NAME
    kinds[is_unit | is_unit_letter & np.roll(words.numeric, 1)] = UNIT
    kinds[words.numeric | is_number_word] = NUMBER
    return kinds


def _extract_windows(
    texts: DataFrame,
    widths: Sequence[int],
    template_width: int,
    keep: Callable = np.ones_like,
) -> DataFrame:
    """Extract the literal and template windows whose hashes pass the `keep` predicate.

    A template window must contain a slot, and at least a third of its tokens must be plain words.
    """

    def extract_batch(
        doc_ids: pa.Array, row_keys: pa.Array, batch_texts: pa.Array
    ) -> list:
        words = split_words(batch_texts.to_pylist())
        kinds = classify_slots(words)
        literal_hasher = SpanHasher(words.hashes)
        template_hasher = SpanHasher(
            np.where(kinds == WORD, words.hashes, kinds.astype(np.uint64))
        )
        chunks = []
        for hasher, width in [
            (template_hasher, template_width),
            *((literal_hasher, w) for w in widths),
        ]:
            hashes = hasher.windows(width)
            starts = words.within_one_text(np.flatnonzero(keep(hashes)), width)
            token_indices = starts[:, None] + np.arange(width)
            is_slot = (kinds[token_indices] != WORD) & (hasher is template_hasher)
            if hasher is template_hasher:
                is_valid = is_slot.any(axis=1) & (3 * is_slot.sum(axis=1) <= 2 * width)
                starts = starts[is_valid]
                token_indices = token_indices[is_valid]
                is_slot = is_slot[is_valid]
            text_indices = words.owners(starts)
            slot_indices = token_indices[is_slot]
            offsets = np.append(0, is_slot.sum(axis=1).cumsum())
            chunks.append(
                (
                    doc_ids.take(text_indices),
                    row_keys.take(text_indices),
                    pa.array(np.diff(words.bounds)[text_indices]),
                    pa.array(starts - words.bounds[text_indices]),
                    pa.array(np.full(len(starts), width)),
                    pa.array(hashes.view(np.int64)[starts]),
                    pa.ListArray.from_arrays(offsets, kinds[slot_indices]),
                    pa.ListArray.from_arrays(
                        offsets, words.hashes.view(np.int64)[slot_indices]
                    ),
                )
            )
        return [pa.concat_arrays(column) for column in zip(*chunks)]

    return map_slices(texts, extract_batch, WINDOW_SCHEMA)


def _verify_matches(candidates: DataFrame, rule: MatchRule) -> DataFrame:
    """Group matched windows by alignment, then apply the consistency and coverage thresholds."""

    def collect_union(arrays: Column | str) -> Column:
        return F.array_distinct(F.flatten(F.collect_set(arrays)))

    item = F.struct("item.doc_id", "item.row_key", "item.n_tokens").alias("item")
    item_slots = F.col("item.slots").alias("old")
    doc_slots = F.col("slots").alias("new")
    covered_tokens = F.sequence("item.start", F.col("item.start") + F.col("width") - 1)
    alignments = candidates.groupBy(
        *ROW_KEY_COLUMNS, item, F.col("start") - F.col("item.start")
    ).agg(
        collect_union(covered_tokens).alias("tokens"),
        collect_union(F.arrays_zip("kinds", item_slots, doc_slots)).alias("slots"),
    )
    name_slots = F.filter("slots", lambda slot: slot["kinds"] == NAME)
    n_value_conflicts = F.size("slots") - F.size(F.array_distinct("slots.old"))
    n_name_collisions = F.size(name_slots) - F.size(F.array_distinct(name_slots["new"]))
    n_consistent = F.size("slots") - n_value_conflicts - n_name_collisions
    consistent_alignments = alignments.filter(
        n_consistent >= rule.min_consistency * F.size("slots")
    )

    matches = consistent_alignments.groupBy(*ROW_KEY_COLUMNS, "item").agg(
        F.size(collect_union("tokens")).cast("long").alias("matched_tokens"),
        F.bool_or(F.col("slots.old") != F.col("slots.new")).alias("reparameterised"),
    )
    coverage = F.col("matched_tokens") / F.col("item.n_tokens")
    meets_threshold = (F.col("matched_tokens") >= rule.min_matched) | (
        coverage >= rule.min_coverage
    )
    return matches.filter(meets_threshold).select(
        *ROW_KEY_COLUMNS,
        F.col("item.doc_id").alias("item_id"),
        "matched_tokens",
        coverage.alias("coverage"),
        "reparameterised",
    )
