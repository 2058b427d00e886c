"""Succinct integer sequences that support vectorized lookups without decompression.

Each structure is serialized as sections of 64-bit words and read back through zero-copy views.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

Sections = Iterator[np.ndarray]

# Select lookup table: row b lists the positions of the set bits in byte b, then the unset bits.
_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)
_SET_BITS = np.argsort(1 - _BITS, axis=1, kind="stable")
_EACH_BYTE = np.uint64(0x0101010101010101)


def serialize_sections(sections: Iterable[np.ndarray]) -> bytes:
    """Concatenate the sections into one buffer, prefixing each with its length."""
    return b"".join(
        len(words).to_bytes(8, "little") + words.tobytes() for words in sections
    )


def deserialize_sections(buffer) -> Sections:
    """Yield zero-copy views of the sections in any buffer, such as a memory map."""
    words = np.frombuffer(buffer, np.uint64)
    while len(words):
        section, words = np.split(words[1:], [int(words[0])])
        yield section


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    """Pack bits into words, adding a padding word so that 8-byte reads stay in bounds."""
    packed = np.packbits(bits, bitorder="little")
    return np.pad(packed, (0, 8 + -len(packed) % 8)).view(np.uint64)


class PackedIntegers:
    """Frame-of-reference encoding: offsets from the minimum, bit-packed at the narrowest width."""

    def __init__(self, sections: Sections):
        self._least, self._width = next(sections).view(np.int64).tolist()
        words = next(sections)
        self._from_each_byte = np.ndarray(words.nbytes - 7, np.int64, words, strides=1)

    @staticmethod
    def encode(values: np.ndarray) -> Sections:
        """Bit-pack the values, which must lie within 2^56 of each other."""
        min_value = int(values.min()) if len(values) else 0
        offsets = values.astype(np.int64) - min_value
        bit_width = int(offsets.max(initial=0)).bit_length()
        yield np.array([min_value, bit_width], np.int64)
        offset_bytes = offsets.view(np.uint8).reshape(-1, 8)
        yield _pack_bits(
            np.unpackbits(offset_bytes, axis=1, count=bit_width, bitorder="little")
        )

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        bit = indices * self._width
        return (
            self._from_each_byte[bit >> 3] >> (bit & 7) & (1 << self._width) - 1
        ) + self._least


class BitVector:
    """A bit vector that stores the counts of zeros and ones before each word for select queries."""

    def __init__(self, sections: Sections):
        self._words = next(sections)
        self._before = next(sections).view(np.int32).reshape(2, -1)

    @staticmethod
    def encode(bits: np.ndarray) -> Sections:
        words = _pack_bits(bits)
        counts = np.bitwise_count(np.stack([~words, words]))
        yield words
        yield (np.cumsum(counts, axis=1, dtype=np.int32) - counts).ravel().view(
            np.uint64
        )

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th ``bit`` (zero-based) for each k in ``ranks``."""
        word_index = (
            np.searchsorted(self._before[bit], ranks.astype(np.int32), side="right") - 1
        )
        ranks = (ranks - self._before[bit][word_index]).view(np.uint64)
        words = self._words[word_index] if bit else ~self._words[word_index]
        # Byte k of this product is the number of set bits in bytes 0 to k of the word.
        prefix_counts = (
            np.bitwise_count(words.view(np.uint8)).view(np.uint64) * _EACH_BYTE
        )
        skipped_bytes = prefix_counts.view(np.uint8) <= (ranks * _EACH_BYTE).view(
            np.uint8
        )
        shift = 8 * np.bitwise_count(skipped_bytes.view(np.uint64))
        ranks -= prefix_counts << 8 >> shift & 0xFF
        bit_offset = _SET_BITS.take(
            ((words >> shift & 0xFF) << 3 | ranks).view(np.int64)
        )
        return 64 * word_index + shift + bit_offset


class EliasFano:
    """A non-decreasing sequence of n integers up to u in about ``2 + log2(u / n)`` bits each.

    The low bits of each value are bit-packed. The high bits are unary-coded: value ``i`` sets bit
    ``high + i``, so each run of ones is a bucket of values with the same high bits.
    """

    def __init__(self, sections: Sections):
        self._low_bits, self._last_bucket = next(sections).tolist()
        self._low = PackedIntegers(sections)
        self._high = BitVector(sections)

    @staticmethod
    def encode(values: np.ndarray) -> Sections:
        max_value = int(values.max(initial=0))
        low_bits = max((max_value // max(len(values), 1)).bit_length() - 1, 0)
        sentinel_bucket = (max_value >> low_bits) + 1
        high = np.zeros(len(values) + sentinel_bucket + 1, bool)
        high[(values >> low_bits) + np.arange(len(values))] = True
        yield np.array([low_bits, sentinel_bucket], np.int64)
        yield from PackedIntegers.encode(values & (1 << low_bits) - 1)
        yield from BitVector.encode(high)

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        return (
            self._high.select(1, indices) - indices << self._low_bits
            | self._low[indices]
        )

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target, and whether it is an exact match."""
        bucket = np.minimum(targets >> self._low_bits, self._last_bucket)
        low = targets & (1 << self._low_bits) - 1
        prev_bucket = np.maximum(bucket - 1, 0)
        index = np.where(bucket > 0, self._high.select(0, prev_bucket) - prev_bucket, 0)
        bucket_end = self._high.select(0, bucket) - bucket
        limit = bucket_end.copy()
        active = np.flatnonzero(index < bucket_end)
        while len(active):
            middle = (index[active] + limit[active]) >> 1
            below = self._low[middle] < low[active]
            index[active[below]], limit[active[~below]] = (
                middle[below] + 1,
                middle[~below],
            )
            active = active[index[active] < limit[active]]
        return index, (index < bucket_end) & (self._low[index] == low)
