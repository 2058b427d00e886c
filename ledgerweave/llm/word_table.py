"""Word-level caching, so that a task tokenizes each distinct word only once."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerweave.llm.arrays import (
    from_binaries,
    from_lists,
    sizes_to_offsets,
    to_binaries,
    to_lists,
)
from ledgerweave.llm.piece_model import SPACE_MARKER

MAX_CACHE_BYTES = 48 << 20
WORDS_PER_CALL = 5_000

# Every lookup rehashes the cached words, so text slices should be comparable to them in size.
TEXT_BYTES = 2 << 20


def split_words(
    strings: pa.Array, add_prefix_space: bool, split_on_spaces: bool
) -> pa.ListArray:
    """Split each text losslessly into a list of words that keep their leading spaces.

    If ``add_prefix_space`` is set, a space is first prepended to each non-empty text. If
    ``split_on_spaces`` is false, each text is treated as a single word.
    """
    data, offsets = from_binaries(strings)
    if add_prefix_space:
        non_empty = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][non_empty], ord(" "))
        offsets = offsets + sizes_to_offsets(non_empty)
    is_boundary = np.zeros(len(data) + 1, bool)
    if split_on_spaces:
        # A literal space marker counts as a space, and a run of spaces may be a single piece.
        is_space = data == ord(" ")
        is_boundary[1:-1] = (
            is_space[1:] & ~is_space[:-1] & (data[:-1] != SPACE_MARKER.encode()[-1])
        )
    is_boundary[offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    words = to_binaries(data, word_offsets).view(pa.large_string())
    return to_lists(words, np.searchsorted(word_offsets, offsets))


class WordCache:
    """Cache of the integers that ``encode_fn`` returns for each word, cleared when full."""

    def __init__(self, encode_fn: Callable[[list[str]], list[Sequence[int]]]):
        self._work_out = encode_fn
        self._forget()

    def look_up(self, texts: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated encodings of all words and their per-text offsets."""
        if self._words.nbytes + self._numbers.nbytes > MAX_CACHE_BYTES:
            self._forget()
        num_cached = len(self._words)
        dict_array = pa.concat_arrays([self._words, texts.values]).dictionary_encode()
        self._words = dict_array.dictionary
        self._numbers = pa.concat_arrays(
            [self._numbers, self._learn(self._words[num_cached:])]
        )
        values, word_offsets = from_lists(
            self._numbers.take(dict_array.indices[num_cached:])
        )
        # Every lookup reallocates the cache, and Arrow would otherwise retain the old buffers.
        pa.default_memory_pool().release_unused()
        return values, word_offsets[texts.offsets.to_numpy()]

    def _learn(self, words: pa.Array) -> pa.ListArray:
        """Encode uncached words, processing them in sorted order so neighbours share prefixes."""
        order = pc.sort_indices(words)
        chunks = [self._numbers[:0]]
        for start in range(0, len(words), WORDS_PER_CALL):
            encodings = self._work_out(
                words.take(order[start : start + WORDS_PER_CALL]).to_pylist()
            )
            values = np.fromiter(chain.from_iterable(encodings), np.int32)
            chunks.append(to_lists(values, sizes_to_offsets(list(map(len, encodings)))))
        return pa.concat_arrays(chunks).take(pc.sort_indices(order))

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_string())
        self._numbers = pa.array([], pa.list_(pa.int32()))
