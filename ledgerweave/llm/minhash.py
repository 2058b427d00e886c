"""Shingling, MinHash signatures, and exact and approximate Jaccard similarity checks."""

from __future__ import annotations

import math
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from ledgerweave.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    offsets_to_segment_ids,
    segment_sums,
    to_binaries,
    to_lists,
)
from ledgerweave.llm.frames import Columns
from ledgerweave.llm.texts import TextBuffer

SIGNATURE_SCHEMA = (
    "n_shingles long, fingerprint binary, signature binary, buckets array<long>"
)

# Signatures store each minimum hash in one byte, modulo the largest prime that fits.
BYTE_PRIME = 251
STANDARD_ERRORS = 4.5


class MinHash(NamedTuple):
    """Texts are near duplicates if the Jaccard similarity of their shingles reaches ``threshold``.

    With the defaults, the false negative rate for a pair exactly at the threshold is 5e-6 for LSH
    banding and about 1e-5 for the signature check. Both rates drop quickly above the threshold.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 40
    band_size: int = 6

    @property
    def hashes(self) -> int:
        return self.bands * self.band_size

    @property
    def least_agreement(self) -> int:
        """Minimum number of matching signature positions to qualify for an exact comparison."""
        std_dev = math.sqrt(self.hashes * self.threshold * (1 - self.threshold))
        return math.floor(self.hashes * self.threshold - STANDARD_ERRORS * std_dev)

    def reached_by(self, intersection_size, size_a, size_b):
        """Check whether exact Jaccard similarity meets the threshold. Accepts columns or arrays."""
        ratio = Fraction(self.threshold).limit_denominator(1_000_000)
        return ratio.denominator * intersection_size >= ratio.numerator * (
            size_a + size_b - intersection_size
        )

    def shingle_sets(self, strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of each text's distinct shingles and the per-text offsets."""
        texts = TextBuffer(pc.ascii_lower(strings))
        words = texts.words()
        word_hashes = texts.hashes(words)
        remaining = words.remaining
        rolling_hashes = word_hashes
        for step in range(1, self.shingle_words):
            rolling_hashes = rolling_hashes * GOLDEN_RATIO_64 + np.roll(
                word_hashes, -step
            ) * (remaining > step)
        doc_indices = offsets_to_segment_ids(words.offsets)
        is_shingle_start = (remaining >= self.shingle_words) | (
            np.diff(doc_indices, prepend=-1) > 0
        )
        starts = np.flatnonzero(
            is_shingle_start
            & ~pd.Index(rolling_hashes ^ doc_indices.view(np.uint64)).duplicated()
        )
        return mix64(rolling_hashes[starts]), np.searchsorted(starts, words.offsets)

    def sign(self, strings: pa.Array) -> Columns:
        """Compute the ``SIGNATURE_SCHEMA`` columns. The 128-bit fingerprint identifies a shingle set."""
        shingles, offsets = self.shingle_sets(strings)
        fingerprint_parts = [
            segment_sums(values, offsets) for values in (shingles, mix64(shingles))
        ]
        min_hashes = self._minima(shingles, offsets)
        buckets = mix64(np.arange(self.bands, dtype=np.uint64))
        for band_row in range(self.band_size):
            buckets = mix64(buckets + min_hashes[:, band_row :: self.band_size])
        row_indices = np.arange(len(offsets))
        return [
            np.diff(offsets),
            to_binaries(
                np.stack(fingerprint_parts, axis=1),
                len(fingerprint_parts) * row_indices,
            ),
            to_binaries(
                (min_hashes % BYTE_PRIME).astype(np.uint8), self.hashes * row_indices
            ),
            to_lists(buckets.ravel().view(np.int64), self.bands * row_indices),
        ]

    def _minima(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute each set's minimum under each universal hash function ``a * x + b mod 2^32``."""
        coefficients = mix64(
            GOLDEN_RATIO_64 * np.arange(1, self.hashes + 1, dtype=np.uint64)
        )
        keys = shingles.astype(np.uint32)
        is_nonempty = np.diff(offsets) > 0
        starts = offsets[:-1][is_nonempty]
        hashed = np.empty_like(keys)
        minima_by_hash = []
        for multiplier, addend in coefficients.view(np.uint32).reshape(-1, 2):
            np.multiply(keys, multiplier | 1, out=hashed)
            hashed += addend
            minima_by_hash.append(np.minimum.reduceat(hashed, starts))
        min_hashes = np.zeros((len(is_nonempty), self.hashes), np.uint32)
        min_hashes[is_nonempty] = np.transpose(minima_by_hash)
        return min_hashes
