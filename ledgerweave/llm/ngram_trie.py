"""A bigram and trigram trie with Elias-Fano encoded levels.

The layout follows Pibiri and Venturini, "Efficient Data Structures for Massive N-Gram Datasets"
(2017). The trigram ``u v w`` is stored under the path ``v``, ``w``, ``u``, so a single traversal
finds both the bigram and the trigram that predict ``w``. A pair of word ids is packed into one
integer, and a trigram is a packed pair plus a third id.
"""

from __future__ import annotations

import mmap
from itertools import chain
from typing import NamedTuple

import numpy as np

from ledgerweave.llm.arrays import sizes_to_offsets, run_offsets
from ledgerweave.llm.elias_fano import (
    EliasFano,
    PackedIntegers,
    Sections,
    deserialize_sections,
    serialize_sections,
)

ID_BITS = 31
ID_MASK = (1 << ID_BITS) - 1
MISSING = -1

# Log10 values are quantized to integer multiples of this step, so sums are exact in any order.
QUANTIZATION_STEP = 1 / 64


def quantise(probabilities: np.ndarray) -> np.ndarray:
    return np.rint(np.log10(probabilities) / QUANTIZATION_STEP).astype(np.int64)


def argsort_trigrams(pairs: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Return indices that sort by pair, then word. Uses one sort if three ids fit in an int64."""
    first, second = pairs >> ID_BITS, pairs & ID_MASK
    bit_width = int((first | second | words).max(initial=0)).bit_length()
    if 3 * bit_width > 63:
        return np.lexsort((words, pairs))
    return np.argsort((first << bit_width | second) << bit_width | words)


class TrieLevel:
    """One trie level, holding the children of all nodes in the previous level.

    ``pointers`` holds the start offset of each parent's children. Word ids are sorted within a
    parent and offset by the previous parent's last value, which makes the whole level monotonic.
    """

    def __init__(self, sections: Sections):
        self._pointers = EliasFano(sections)
        self._labels = EliasFano(sections)

    @staticmethod
    def encode(parents: np.ndarray, keys: np.ndarray) -> Sections:
        """Encode a level. Both arrays must be sorted, with each key prefixed by one of ``parents``."""
        run_starts = run_offsets(keys >> ID_BITS)[:-1]
        deltas = np.diff(keys, prepend=0)
        deltas[run_starts] = (keys[run_starts] & ID_MASK) + 1
        pointers = np.append(np.searchsorted(keys >> ID_BITS, parents), len(keys))
        return chain(
            EliasFano.encode(pointers), EliasFano.encode(sizes_to_offsets(deltas))
        )

    def children(self, parents: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return the child node for each parent and word, or ``MISSING`` if there is none.

        Consecutive duplicate queries are looked up only once.
        """
        query_offsets = run_offsets(parents << ID_BITS | words)
        has_parent = parents[query_offsets[:-1]] != MISSING
        parents = parents[query_offsets[:-1][has_parent]]
        words = words[query_offsets[:-1][has_parent]]
        parent_offsets = run_offsets(parents)
        run_parents = parents[parent_offsets[:-1]]
        run_lengths = np.diff(parent_offsets)
        base = np.repeat(self._labels[self._pointers[run_parents]], run_lengths)
        end = np.repeat(self._pointers[run_parents + 1], run_lengths)
        index, is_match = self._labels.successor(base + words + 1)
        nodes = np.full(len(has_parent), MISSING)
        nodes[has_parent] = np.where(is_match & (index <= end), index - 1, MISSING)
        return np.repeat(nodes, np.diff(query_offsets))


class Matches(NamedTuple):
    """Indices of queries with a stored bigram, their longest-match values and bigram backoffs."""

    found: np.ndarray
    probability: np.ndarray
    backoff: np.ndarray


class NgramTrie:
    """A zero-copy view of a binary image produced by ``encode``. Nothing is unpacked on load."""

    def __init__(self, image: mmap.mmap | bytes):
        sections = deserialize_sections(image)
        self._levels = [TrieLevel(sections) for _ in range(3)]
        self._bigram, self._backoff, self._trigram = (
            PackedIntegers(sections) for _ in range(3)
        )

    @classmethod
    def mapped(cls, image) -> NgramTrie:
        """Load an image into an anonymous memory map so that it outlives the task's input rows."""
        buffer = mmap.mmap(-1, len(image))
        buffer.write(image)
        return cls(buffer)

    @classmethod
    def from_file(cls, path: str) -> NgramTrie:
        """Memory-map a saved image so that all processes on a host share its pages."""
        with open(path, "rb") as file:
            return cls(mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ))

    @staticmethod
    def encode(
        bigrams: np.ndarray,
        bigram_probabilities: np.ndarray,
        backoffs: np.ndarray,
        trigrams: tuple[np.ndarray, np.ndarray],
        trigram_probabilities: np.ndarray,
    ) -> bytes:
        """Serialize sorted n-grams to a binary image. Each trigram's pair must be in ``bigrams``."""
        pairs, preceding_words = trigrams
        contexts = np.unique(bigrams >> ID_BITS)
        parents = np.zeros(1, np.int64), contexts, np.arange(len(bigrams))
        keys = (
            contexts,
            bigrams,
            np.searchsorted(bigrams, pairs) << ID_BITS | preceding_words,
        )
        values = map(quantise, (bigram_probabilities, backoffs, trigram_probabilities))
        levels = map(TrieLevel.encode, parents, keys)
        return serialize_sections(chain(*levels, *map(PackedIntegers.encode, values)))

    def match(self, pairs: np.ndarray, preceding_words: np.ndarray) -> Matches:
        """Look up pairs ``v w`` with their preceding words ``u``. Fastest on sorted input."""
        context_level, bigram_level, trigram_level = self._levels
        contexts = context_level.children(np.zeros_like(pairs), pairs >> ID_BITS)
        bigrams = bigram_level.children(contexts, pairs & ID_MASK)
        found = np.flatnonzero(bigrams != MISSING)
        trigrams = trigram_level.children(bigrams[found], preceding_words[found])
        probability = self._bigram[bigrams[found]]
        probability[trigrams != MISSING] = self._trigram[trigrams[trigrams != MISSING]]
        return Matches(found, probability, self._backoff[bigrams[found]])
