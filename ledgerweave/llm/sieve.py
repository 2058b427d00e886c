"""Bloom filters that drop non-matching rows before a join, so most texts are never shuffled."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerweave.llm.arrays import to_lists

# The false positive rate is about 1% until the filter reaches its 32 MiB size limit.
KEYS_PER_WORD, MOST_WORDS = 4, 1 << 22
BIT_SHIFTS, WORD_SHIFT = (0, 6, 12), 18


def build_bloom_predicate(keys_df: DataFrame) -> Column:
    """Build a membership predicate on the column names of ``keys_df``, with no false negatives.

    Uses a size-bounded Bloom filter that sets three bits of one word per key. An undersized filter
    only adds false positives. ``keys_df`` is scanned twice, so it should be materialised.
    """
    hash_expr = f"xxhash64({', '.join(keys_df.columns)})"
    words = build_bloom_filter(keys_df, hash_expr, keys_df.count())
    word_index, bit_mask = _bloom_index_and_mask(hash_expr, len(words))
    bloom_df = keys_df.sparkSession.createDataFrame(
        pa.table({"words": to_lists(words, [0, len(words)])})
    )
    return F.get(bloom_df.scalar(), word_index).bitwiseAND(bit_mask) == bit_mask


def build_bloom_filter(keys_df: DataFrame, hash_expr: str, count: int) -> np.ndarray:
    """Build a Bloom filter for ``count`` rows, using the 64-bit SQL hash expression ``hash_expr``."""
    words = np.zeros(min(count // KEYS_PER_WORD + 1, MOST_WORDS), np.int64)
    if count:
        word_index, bit_mask = _bloom_index_and_mask(hash_expr, len(words))
        indices, values = keys_df.groupBy(word_index).agg(F.bit_or(bit_mask)).toArrow()
        words[indices.to_numpy()] = values.to_numpy()
    return words


def bloom_might_contain(words: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Test signed hashes against the result of ``build_bloom_filter`` inside a task."""
    bit_masks = np.bitwise_or.reduce(
        [1 << (hashes >> shift & 63) for shift in BIT_SHIFTS]
    )
    return words[(hashes >> WORD_SHIFT) % len(words)] & bit_masks == bit_masks


def _bloom_index_and_mask(hash_expr: str, size: int) -> tuple[Column, Column]:
    mask_expr = " | ".join(
        f"(1L << int(({hash_expr} >> {shift}) & 63))" for shift in BIT_SHIFTS
    )
    return F.expr(f"int(pmod({hash_expr} >> {WORD_SHIFT}, {size}))"), F.expr(mask_expr)
