"""Detect benchmark contamination in training documents, tolerating a few word substitutions.

A spaced seed hashes the words at the 1 positions of a mask and skips the 0 positions. Documents and
benchmark items are joined on seed, and each candidate is verified against the surrounding words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerweave.llm.arrays import GOLDEN_RATIO_64, to_lists
from ledgerweave.llm.frames import (
    DOCUMENT_KEY_COLUMNS,
    Columns,
    flat_map,
    select_keyed_texts,
    sanitize_text,
    iter_slices,
    join_results,
)
from ledgerweave.llm.texts import TextBuffer
from ledgerweave.plans.sessions import bind_to_session
from ledgerweave.plans.storage import store_and_count, store_with_cleanup

PADDING_HASH = 0

# The Bloom filter is capped at 32 MiB. Extra false positives only add input to the exact join.
BITS_PER_SEED = 64
MOST_FILTER_BITS = 1 << 28
PROBES = 4


class SpacedSeeds(NamedTuple):
    """Defines an overlap as ``window`` consecutive words with at most ``substitutions`` mismatches.

    For any two mismatches in thirteen words, at least one default mask avoids both, so there are
    no false negatives. Other settings require masks with the same guarantee.
    """

    masks: tuple[str, ...] = ("1111111", "111010111", "111010000111")
    window: int = 13
    substitutions: int = 2

    @property
    def surroundings(self) -> range:
        """Word offsets, relative to a seed's start, covered by the windows containing the seed."""
        return range(min(map(len, self.masks)) - self.window, self.window)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    seeds: SpacedSeeds = SpacedSeeds(),
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add ``contaminated``, ``item_ids`` and ``overlaps`` by matching against a benchmark.

    ``benchmark`` has columns ``item_id, text``. Matching ignores case, punctuation and whitespace.
    For each ``item_id``, ``overlaps`` gives the zero-based ``first_word`` and ``last_word`` of the
    match in the document. Items shorter than the window must match exactly and in full. Items
    shorter than every mask provide too little evidence and never match, nor does null or empty
    text on either side. Both tables may have null or duplicate ids: each row is evaluated on its
    own text, and duplicate items are listed once.
    """
    if len(seeds.surroundings) > 62 or max(map(len, seeds.masks)) > seeds.window:
        raise ValueError(
            "masks must fit the window, and all windows around a seed fit 62 words"
        )
    texts = select_keyed_texts(documents, id_column, text)
    items = bind_to_session(
        texts.sparkSession, benchmark.select("item_id", sanitize_text("text"))
    )
    matches = store_with_cleanup(
        documents.sparkSession, lambda: _find_overlaps(texts, items, seeds)
    )
    overlaps = F.coalesce("overlaps", F.array())
    new_columns = {
        "contaminated": F.isnotnull("overlaps"),
        "item_ids": F.array_distinct(overlaps["item_id"]),
        "overlaps": overlaps,
    }
    return join_results(documents, matches, id_column, text, new_columns)


def _find_overlaps(texts: DataFrame, items: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    item_seeds = _extract_seeds(items, seeds).selectExpr(
        "item_id", "seed", "words AS theirs", "length"
    )
    item_seeds, seed_count = store_and_count(item_seeds.distinct())
    doc_seeds = _extract_seeds(
        texts, seeds, _build_bloom_filter(item_seeds, seed_count)
    ).drop("length")
    candidates = doc_seeds.join(item_seeds, "seed").select(
        *DOCUMENT_KEY_COLUMNS, "item_id", "position", *_build_comparison_masks(seeds)
    )
    candidates = candidates.select(
        *DOCUMENT_KEY_COLUMNS,
        "item_id",
        "position",
        _verified_match_mask(seeds).alias("verified"),
    )

    # Drop non-matches after aggregating; a pushed-down filter would repeat the check in the join.
    base_offset = F.when(
        F.col("verified") != 0, F.col("position") + seeds.surroundings.start - 1
    )
    spans = candidates.groupBy(*DOCUMENT_KEY_COLUMNS, "item_id").agg(
        F.min(base_offset + F.length(F.bin(F.expr("verified & -verified")))).alias(
            "first_word"
        ),
        F.max(base_offset + F.length(F.bin("verified"))).alias("last_word"),
    )
    spans = spans.dropna(subset="first_word")
    overlap = F.struct("item_id", "first_word", "last_word")
    return spans.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
        F.sort_array(F.collect_list(overlap)).alias("overlaps")
    )


def _extract_seeds(
    texts: DataFrame, seeds: SpacedSeeds, bloom_filter: Broadcast | None = None
) -> DataFrame:
    """Explode each text into one row per seed, with its ``position`` and context ``words``."""
    key_fields = [(name, dtype) for name, dtype in texts.dtypes if name != "text"]

    def extract_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        for row_slice in iter_slices(batch["text"]):
            normalized = TextBuffer.folded(batch["text"][row_slice])
            words = normalized.terms()
            hashes = normalized.hashes(words)
            remaining = words.remaining
            for mask in seeds.masks:
                seed_hashes = _compute_masked_hashes(hashes, mask)
                starts = (
                    _probe_bloom_filter(bloom_filter.value, seed_hashes)
                    if bloom_filter
                    else np.arange(len(seed_hashes))
                )
                starts = starts[remaining[starts] >= len(mask)]
                row_indices = np.searchsorted(words.offsets, starts, side="right") - 1
                row_starts = words.offsets[row_indices]
                row_ends = words.offsets[row_indices + 1]
                positions = starts[:, None] + seeds.surroundings
                in_bounds = (positions >= row_starts[:, None]) & (
                    positions < row_ends[:, None]
                )
                context = hashes.take(positions, mode="clip").astype(np.int32) | 1
                context = np.where(in_bounds, context, PADDING_HASH)
                context_lists = to_lists(
                    context.ravel(), context.shape[1] * np.arange(len(starts) + 1)
                )
                keys = [
                    batch[name][row_slice].take(row_indices) for name, _ in key_fields
                ]
                yield *keys, seed_hashes[
                    starts
                ], starts - row_starts, row_ends - row_starts, context_lists

    fields = [f"{name} {dtype}" for name, dtype in key_fields]
    schema = ", ".join(
        [*fields, "seed long, position long, length long, words array<int>"]
    )
    return flat_map(texts, schema, extract_batch)


def _compute_masked_hashes(hashes: np.ndarray, mask: str) -> np.ndarray:
    seed_hashes = np.full(max(len(hashes) - len(mask) + 1, 0), int(mask, 2), np.uint64)
    for offset, bit in enumerate(mask):
        if bit == "1":
            seed_hashes *= GOLDEN_RATIO_64
            seed_hashes += hashes[offset : offset + len(seed_hashes)]
    return seed_hashes.view(np.int64)


def _build_bloom_filter(seeds: DataFrame, count: int) -> Broadcast:
    """Broadcast a Bloom filter of the seeds. Aggregating first caps collected data at its size."""
    num_words = min(BITS_PER_SEED << count.bit_length(), MOST_FILTER_BITS) // 64

    def set_bits(batch: pa.RecordBatch) -> Iterator[Columns]:
        for probe in range(PROBES):
            bits = _bloom_bit_positions(batch["seed"].to_numpy(), probe, num_words)
            yield bits >> 6, 1 << (bits & 63)

    bits_df = flat_map(seeds.select("seed"), "word long, bits long", set_bits)
    indices, values = bits_df.groupBy("word").agg(F.bit_or("bits")).toArrow()
    words = np.zeros(num_words, np.int64)
    words[indices.to_numpy()] = values.to_numpy()
    return seeds.sparkSession.sparkContext.broadcast(words)


def _bloom_bit_positions(seeds: np.ndarray, probe: int, words: int) -> np.ndarray:
    return ((seeds >> 32) + probe * seeds) & (64 * words - 1)


def _probe_bloom_filter(words: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Return the indices of the seeds that may be in the Bloom filter."""
    indices = np.arange(len(seeds))
    for probe in range(PROBES):
        bits = _bloom_bit_positions(seeds, probe, len(words))
        hits = np.flatnonzero((words[bits >> 6] >> (bits & 63) & 1).astype(bool))
        indices, seeds = indices[hits], seeds[hits]
    return indices


def _build_comparison_masks(seeds: SpacedSeeds) -> list[Column | str]:
    """Build bitmasks of the context positions where both sides have a word and where they match."""

    def build_bitmask(predicate: str) -> Column:
        positions = range(len(seeds.surroundings))
        return reduce(
            add,
            (F.expr(f"if({predicate.format(i)}, {1 << i}L, 0L)") for i in positions),
        )

    present = f"words[{{0}}] != {PADDING_HASH} AND theirs[{{0}}] != {PADDING_HASH}"
    equal = f"words[{{0}}] != {PADDING_HASH} AND theirs[{{0}}] = words[{{0}}]"
    return [
        build_bitmask(present).alias("present"),
        build_bitmask(equal).alias("equal"),
        "length",
    ]


def _verified_match_mask(seeds: SpacedSeeds) -> Column:
    """Return a bitmask of the matching words in windows within tolerance or a full-item match."""
    equal = F.col("equal")
    verified = F.when(F.bit_count(equal) == F.col("length"), equal).otherwise(0)
    for shift in range(len(seeds.surroundings) - seeds.window + 1):
        window_mask = F.lit((1 << seeds.window) - 1 << shift).cast("long")
        is_complete = F.col("present").bitwiseAND(window_mask) == window_mask
        is_match = (
            F.bit_count(equal.bitwiseAND(window_mask))
            >= seeds.window - seeds.substitutions
        )
        verified = verified.bitwiseOR(
            F.when(is_complete & is_match, window_mask).otherwise(0)
        )
    return verified.bitwiseAND(equal)
