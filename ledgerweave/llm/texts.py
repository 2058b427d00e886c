"""Vectorised splitting and hashing of words and lines over batches of UTF-8 text."""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerweave.llm.arrays import (
    GOLDEN_RATIO_64,
    MIX_MULTIPLIERS,
    from_binaries,
    mix64,
    sizes_to_offsets,
    concat_ranges,
    segment_sums,
)

WHITESPACE_BYTES = b" \t\n\x0b\x0c\r"
PUNCTUATION = string.punctuation.encode()
CONTINUATION_BYTES = bytes(range(0x80, 0xC0))

# Non-ASCII punctuation and spaces: Latin-1, general, CJK and full-width.
UNICODE_PUNCTUATION_PATTERN = (
    r"[\xA0¡«»¿\x{2000}-\x{206F}\x{3000}-\x{3003}\x{FF01}\x{FF0C}\x{FF1F}]"
)

_LOW_BYTES = np.array([256**size - 1 for size in range(9)], np.uint64)


class Spans(NamedTuple):
    """Byte ranges in text order. The spans of text ``i`` are at ``offsets[i]:offsets[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def remaining(self) -> np.ndarray:
        """The number of spans from each span to the end of its text, inclusive."""
        return np.repeat(self.offsets[1:], np.diff(self.offsets)) - np.arange(
            len(self.starts)
        )


class TextBuffer:
    """A buffer of texts, each newline-terminated so that no word or line crosses a text boundary."""

    def __init__(self, strings: pa.Array):
        data, offsets = from_binaries(strings)
        self.data: bytes = np.insert(data, offsets[1:], ord("\n")).tobytes()
        self.offsets: np.ndarray = offsets + np.arange(len(offsets))

    @classmethod
    def folded(cls, strings: pa.Array) -> TextBuffer:
        """Lowercase and replace non-ASCII punctuation with spaces, preserving character positions."""
        return cls(
            pc.replace_substring_regex(
                pc.utf8_lower(strings), UNICODE_PUNCTUATION_PATTERN, " "
            )
        )

    def among(self, byte_values: bytes) -> np.ndarray:
        """Return a mask of the buffer's bytes that are in ``byte_values``."""
        lookup_table = bytes(value in byte_values for value in range(256))
        return np.frombuffer(self.data.translate(lookup_table), bool)

    def count(self, byte_values: bytes) -> np.ndarray:
        """Count the bytes of each text that are in ``byte_values``."""
        return np.diff(
            np.searchsorted(np.flatnonzero(self.among(byte_values)), self.offsets)
        )

    def words(self, separators: bytes = WHITESPACE_BYTES) -> Spans:
        """Return the maximal runs of non-separator bytes."""
        boundaries = np.flatnonzero(np.diff(self.among(separators), prepend=True))
        return self._spans(boundaries[::2].copy(), boundaries[1::2].copy())

    def terms(self) -> Spans:
        """Return word spans, splitting on both whitespace and punctuation."""
        return self.words(WHITESPACE_BYTES + PUNCTUATION)

    def lines(self) -> Spans:
        return self.split_at(self.among(b"\n"))

    def split_at(self, delimiter_mask: np.ndarray) -> Spans:
        """Return the spans between delimiters. ``delimiter_mask`` must include every newline."""
        ends = np.flatnonzero(delimiter_mask)
        return self._spans(np.concatenate([[0], ends + 1])[:-1], ends)

    def characters(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Count the code points in each byte range."""
        continuation_counts = np.zeros(len(self.data) + 1, np.uint32)
        np.cumsum(
            self.among(CONTINUATION_BYTES), dtype=np.uint32, out=continuation_counts[1:]
        )
        return ends - starts - (continuation_counts[ends] - continuation_counts[starts])

    def hashes(self, spans: Spans) -> np.ndarray:
        """Compute a 64-bit hash of each span's full content, read in 8-byte chunks."""
        uint64_view = np.ndarray(len(self.data), "<u8", self.data + bytes(8), strides=1)

        def read_chunks(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
            return uint64_view[starts] & _LOW_BYTES[np.minimum(sizes, 8)]

        sizes = spans.ends - spans.starts
        hashes = mix64(
            read_chunks(spans.starts, sizes) + sizes.view(np.uint64) * GOLDEN_RATIO_64
        )
        long_span_ids = np.flatnonzero(sizes > 8)
        tail_counts = (sizes[long_span_ids] - 1) // 8
        span_ids = np.repeat(long_span_ids, tail_counts)
        byte_offsets = 8 * concat_ranges(1, tail_counts)
        tail_chunks = read_chunks(
            spans.starts[span_ids] + byte_offsets, sizes[span_ids] - byte_offsets
        )
        tail_hashes = mix64(
            tail_chunks + byte_offsets.view(np.uint64) * MIX_MULTIPLIERS[0]
        )
        hashes[long_span_ids] += segment_sums(
            tail_hashes, sizes_to_offsets(tail_counts)
        )
        return hashes

    def _spans(self, starts: np.ndarray, ends: np.ndarray) -> Spans:
        return Spans(starts, ends, np.searchsorted(starts, self.offsets))
