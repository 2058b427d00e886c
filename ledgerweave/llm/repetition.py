"""Repetition-based quality filters: the fraction of a text covered by duplicate n-grams and lines."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerweave.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    sizes_to_offsets,
    offsets_to_segment_ids,
    segment_sums,
)
from ledgerweave.llm.frames import Columns, annotate, sanitize_text
from ledgerweave.llm.texts import Spans, TextBuffer

# Maximum fraction of characters in duplicate n-grams of each length, and in duplicate lines, as
# published in Rae et al., "Scaling Language Models" (2021), table A1.
NGRAM_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
LINE_LIMIT = 0.20

SYMBOLS = b"#*$%&|<>"


def measure_repetition(
    documents: DataFrame,
    lengths: Iterable[int] = tuple(NGRAM_LIMITS),
    text: str = "text",
) -> DataFrame:
    """Add repetition metrics for each text in a single scan, without a shuffle.

    Words are split on ASCII whitespace and compared exactly. Character counts include only the
    code points within words. The added columns are:

    - ``n_words``, ``word_chars`` and ``n_symbols``: counts of words, characters and ``SYMBOLS``.
    - ``n_dup_lines`` and ``dup_line_chars``: counts for non-blank lines that match an earlier line.
    - ``repeated_words_<n>``: words covered by any occurrence of a repeated n-gram.
    - ``duplicate_chars_<n>``: characters covered by those occurrences, excluding the first.

    Words in overlapping occurrences are counted once. All counts are 0 for a null or empty text.
    Rows are processed independently, so duplicate rows get identical counts.
    """
    lengths = sorted(set(lengths))
    if not lengths or lengths[0] < 1:
        raise ValueError("n-gram lengths must be positive")
    metric_names = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "dup_line_chars",
    ]
    metric_names += [
        f"{name}_{n}" for n in lengths for name in ("repeated_words", "duplicate_chars")
    ]

    def compute_metrics(strings: pa.Array) -> Columns:
        texts = TextBuffer(strings)
        words = texts.words()
        char_offsets = sizes_to_offsets(texts.characters(words.starts, words.ends))
        return [
            np.diff(words.offsets),
            np.diff(char_offsets[words.offsets]),
            texts.count(SYMBOLS),
            *_compute_line_coverage(texts, words, char_offsets),
            *_compute_ngram_coverage(texts, words, char_offsets, lengths),
        ]

    schema = ", ".join(f"{name} long" for name in metric_names)
    return annotate(documents, sanitize_text(text), schema, compute_metrics)


def is_repetitive(
    ngram_limits: Mapping[int, float] = NGRAM_LIMITS, line_limit: float = LINE_LIMIT
) -> Column:
    """Return a predicate for ``measure_repetition`` rows that strictly exceed any limit."""
    exceeds_limit = F.col("dup_line_chars") > line_limit * F.col("word_chars")
    for length, limit in ngram_limits.items():
        exceeds_limit |= F.col(f"duplicate_chars_{length}") > limit * F.col(
            "word_chars"
        )
    return exceeds_limit


def _compute_line_coverage(
    texts: TextBuffer, words: Spans, char_offsets: np.ndarray
) -> Columns:
    lines = texts.lines()
    line_chars = np.diff(
        char_offsets[np.searchsorted(words.starts, lines.ends)], prepend=0
    )
    _, seen_before = _flag_duplicates(texts.hashes(lines) + _text_seeds(lines))
    is_duplicate = seen_before & (line_chars > 0)
    return segment_sums(is_duplicate, lines.offsets), segment_sums(
        is_duplicate * line_chars, lines.offsets
    )


def _compute_ngram_coverage(
    texts: TextBuffer, words: Spans, char_offsets: np.ndarray, lengths: list[int]
) -> Iterator[np.ndarray]:
    """Compute coverage with a rolling hash, pruning unique n-grams as they can't start a repeat."""
    word_hashes = texts.hashes(words)
    remaining_words = words.remaining
    starts = np.arange(len(word_hashes))
    rolling_hashes = _text_seeds(words)
    cumulative_words = np.arange(len(word_hashes) + 1)
    for length in range(1, lengths[-1] + 1):
        rolling_hashes = rolling_hashes * GOLDEN_RATIO_64 + word_hashes.take(
            starts + length - 1, mode="clip"
        )
        if length in lengths:
            in_bounds = remaining_words[starts] >= length
            starts = starts[in_bounds]
            rolling_hashes = rolling_hashes[in_bounds]
            is_repeated, seen_before = _flag_duplicates(rolling_hashes)
            yield _sum_covered_weights(
                starts[is_repeated], length, cumulative_words, words.offsets
            )
            yield _sum_covered_weights(
                starts[seen_before], length, char_offsets, words.offsets
            )
            starts = starts[is_repeated]
            rolling_hashes = rolling_hashes[is_repeated]


def _text_seeds(spans: Spans) -> np.ndarray:
    """Return each span's per-text seed, so identical spans in different texts hash differently."""
    return mix64(offsets_to_segment_ids(spans.offsets).view(np.uint64))


def _flag_duplicates(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: all occurrences of repeated hashes, and occurrences after the first."""
    codes, _ = pd.factorize(hashes)
    is_first = np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
    return np.bincount(codes)[codes] > 1, ~is_first


def _sum_covered_weights(
    starts: np.ndarray, length: int, cumulative_weights: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Sum word weights per text over the union of windows. ``starts`` must be ascending."""
    ends = starts + length
    ends[:-1] = np.minimum(ends[:-1], starts[1:])
    weights = cumulative_weights[ends] - cumulative_weights[starts]
    return segment_sums(weights, np.searchsorted(starts, offsets))
