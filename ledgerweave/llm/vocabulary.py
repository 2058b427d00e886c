"""Corpus-wide word counts and dense id assignment for words that meet a minimum count."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerweave.llm import arrays, sieve
from ledgerweave.llm.arrays import sizes_to_offsets
from ledgerweave.llm.frames import Columns, annotate, flat_map, iter_slices
from ledgerweave.llm.ngram_trie import ID_BITS, ID_MASK
from ledgerweave.llm.texts import TextBuffer
from ledgerweave.plans.storage import measured, store

# The end-of-text token doubles as the start context of the next text. No word hashes to its value.
BOUNDARY, BOUNDARY_HASH = 0, 0
RARE_ID = 1
FIRST_WORD_ID = 2

# Placeholder for a word that may be in the tail, until a join resolves its id.
PENDING_ID = -1

COUNT_BUFFER_BYTES = 32 << 20
TEXT_BYTES, ID_BYTES = 12 << 20, 8 << 20
BANDS_PER_DOUBLING = 16
ID_ASSIGNMENT_BATCH_SIZE = 1 << 18
HEAD_SCHEMA = "ids binary, pending array<long>, rare array<long>"
FREQUENCY_SORT_KEYS = [("count", "descending"), ("word", "ascending")]

# Maps the ids of whole texts to three adjacent ids per token, padding each text with ``BOUNDARY``.
WindowExtractor = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]
WindowMapper = Callable[..., Columns]


class Unigrams(NamedTuple):
    """Unigram counts and add-one smoothed probabilities; ``RARE_ID`` also covers one unseen word.

    The first ``head`` ids have one entry each. The remaining ids are sorted by count, so ids with
    the same count share an entry. ``starts`` holds the first id of each shared entry.
    """

    head: int
    starts: np.ndarray
    counts: np.ndarray
    probabilities: np.ndarray

    def entries(self, ids: np.ndarray) -> np.ndarray:
        indices, in_tail = ids.copy(), ids >= self.head
        indices[in_tail] = (
            self.head - 1 + np.searchsorted(self.starts, ids[in_tail], side="right")
        )
        return indices


class Vocabulary(NamedTuple):
    """Word-to-id mapping in which all words below the minimum count share ``RARE_ID``.

    ``frequent`` is an index of the hashes of the most frequent words. ``tail`` holds
    ``word, count, id`` for the other words with their own id, and ``rare`` holds the same columns
    for the rest. ``tail_filter`` is a size-bounded Bloom filter containing every tail word.
    """

    frequent: Broadcast
    tail_filter: Broadcast
    unigrams: Unigrams
    tail: DataFrame
    rare: DataFrame
    tokens: int
    distinct: int

    @property
    def counts(self) -> np.ndarray:
        """The occurrence count of each head id."""
        return self.unigrams.counts[: self.unigrams.head]

    @property
    def has_tail(self) -> bool:
        return len(self.unigrams.starts) > 0


def hash_tokens(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return hashes of the ASCII-lowercased words, with a boundary after each text, and offsets."""
    hashes, sizes = [], []
    for chunk in iter_slices(strings):
        texts = TextBuffer(pc.ascii_lower(strings[chunk]))
        words = texts.words()
        hashes.append(np.insert(texts.hashes(words), words.offsets[1:], BOUNDARY_HASH))
        sizes.append(np.diff(words.offsets) + 1)
    return np.concatenate(hashes).view(np.int64), sizes_to_offsets(
        np.concatenate(sizes)
    )


def tokens_to_ids(tokens: np.ndarray, frequent_index: pd.Index) -> np.ndarray:
    positions = frequent_index.get_indexer(tokens)
    fallback_ids = np.where(tokens == BOUNDARY_HASH, BOUNDARY, RARE_ID)
    return np.where(positions >= 0, FIRST_WORD_ID + positions, fallback_ids)


def collect_tail_ids() -> Column:
    """Aggregate each tail word's ``id``, bit-packed with its ``pos`` in a text's pending words."""
    packed = F.shiftleft(F.col("pos").cast("long"), ID_BITS) + F.col("id")
    return F.collect_list(F.when(F.col("id") != RARE_ID, packed)).alias("tail")


def map_token_ids(
    texts: DataFrame,
    vocabulary: Vocabulary,
    window_fn: WindowExtractor,
    schema: str,
    map_fn: WindowMapper,
) -> DataFrame:
    """Encode texts as word ids and apply ``map_fn`` to batches of windows from ``window_fn``."""
    frequent_bc = vocabulary.frequent
    tail_filter_bc = vocabulary.tail_filter

    def map_text_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        for chunk in iter_slices(batch["text"], TEXT_BYTES):
            yield map_fn(
                *window_fn(
                    tokens_to_ids(
                        hash_tokens(batch["text"][chunk])[0], frequent_bc.value
                    )
                )
            )

    if not vocabulary.has_tail:
        return flat_map(texts, schema, map_text_batch)

    def encode(strings: pa.Array) -> Columns:
        tokens, offsets = hash_tokens(strings)
        return build_head_columns(
            tokens,
            tokens_to_ids(tokens, frequent_bc.value),
            offsets,
            tail_filter_bc.value,
        )

    encoded = annotate(texts, F.col("text"), HEAD_SCHEMA, encode, without=["text"])
    encoded = store(
        encoded.select("ids", "pending", F.monotonically_increasing_id().alias("row"))
    )
    pending_words = encoded.select("row", F.posexplode("pending").alias("pos", "word"))
    tail_ids = (
        pending_words.join(vocabulary.tail, "word")
        .groupBy("row")
        .agg(collect_tail_ids())
    )
    return map_windows(
        encoded, tail_ids, window_fn, schema, lambda _, *ids: map_fn(*ids)
    )


def map_windows(
    encoded: DataFrame,
    tail_ids: DataFrame | None,
    window_fn: WindowExtractor,
    schema: str,
    map_fn: WindowMapper,
) -> DataFrame:
    """Call ``map_fn`` in batches with the row id and the three word ids of each token's window.

    ``encoded`` has ``row, ids``. If the vocabulary has a tail, ``tail_ids`` has ``row`` and the
    output of ``collect_tail_ids``. Windows without a pending word need no shuffle. Only the context
    around pending words is shuffled for the join that resolves their ids.
    """

    def apply_mapper(df: DataFrame) -> DataFrame:
        def map_id_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
            for chunk in iter_slices(batch["ids"], ID_BYTES):
                yield map_fn(*_complete_windows(batch[chunk], window_fn))

        return flat_map(df, schema, map_id_batch)

    sequences = encoded.select("row", "ids")
    if tail_ids is None:
        return apply_mapper(sequences)
    contexts = annotate(
        sequences, F.col("ids"), "ids binary", _extract_pending_context, ID_BYTES
    )
    return apply_mapper(sequences).union(
        apply_mapper(contexts.join(tail_ids.select("row", "tail"), "row", "left"))
    )


def _extract_pending_context(texts: pa.Array) -> Columns:
    """Keep only each text's boundary and the ids that can share a window with a pending word."""
    ids, offsets = arrays.from_binaries(texts, np.int32)
    near_pending = np.any(
        [np.roll(ids == PENDING_ID, shift) for shift in range(-2, 3)], axis=0
    )
    indices = np.flatnonzero(near_pending | (ids == BOUNDARY))
    return [arrays.to_binaries(ids[indices], np.searchsorted(indices, offsets))]


def _complete_windows(batch: pa.RecordBatch, window_fn: WindowExtractor) -> Columns:
    """Return the row ids and word ids of the windows that contain no pending word.

    If the batch has a ``tail`` column, resolve pending words and return their windows instead.
    """
    ids, offsets = arrays.from_binaries(batch["ids"], np.int32)
    mask = np.all([column != PENDING_ID for column in window_fn(ids)], axis=0)
    if "tail" in batch.schema.names:
        packed, tail_offsets = arrays.from_lists(batch["tail"])
        pending_idx = np.flatnonzero(ids == PENDING_ID)
        pending_starts = np.searchsorted(pending_idx, offsets)[
            arrays.offsets_to_segment_ids(tail_offsets)
        ]
        ids, mask = np.where(ids == PENDING_ID, RARE_ID, ids), ~mask
        ids[pending_idx[pending_starts + (packed >> ID_BITS)]] = packed & ID_MASK
    row_ids = np.repeat(batch["row"].to_numpy(), np.diff(offsets))
    return [
        row_ids[mask],
        *(column[mask].astype(np.int64) for column in window_fn(ids)),
    ]


def build_head_columns(
    tokens: np.ndarray, ids: np.ndarray, offsets: np.ndarray, tail_filter: np.ndarray
) -> Columns:
    """Build the ``HEAD_SCHEMA`` columns: each text's ``tokens_to_ids`` output and unmatched words.

    An unmatched word is ``pending`` if the tail's Bloom filter might contain it, else ``rare``.
    """
    unmatched_idx = np.flatnonzero(ids == RARE_ID)
    ids = ids.astype(np.int32)
    maybe_in_tail = sieve.bloom_might_contain(tail_filter, tokens[unmatched_idx])
    pending_idx = unmatched_idx[maybe_in_tail]
    rare_idx = unmatched_idx[~maybe_in_tail]
    ids[pending_idx] = PENDING_ID
    word_lists = (
        arrays.to_lists(tokens[idx], np.searchsorted(idx, offsets))
        for idx in (pending_idx, rare_idx)
    )
    return [arrays.to_binaries(ids, offsets), *word_lists]


def build_vocabulary(
    texts: DataFrame, max_broadcast_words: int, min_count: int
) -> Vocabulary:
    """Count all tokens and assign an id to every word that occurs at least ``min_count`` times.

    At most ``max_broadcast_words`` words are broadcast. Words with nearly equal counts are included
    or excluded together, so no tie-breaking is needed.
    """

    def count_tokens(batch: pa.RecordBatch) -> Iterator[Columns]:
        for chunk in iter_slices(batch["text"], COUNT_BUFFER_BYTES):
            yield np.unique(hash_tokens(batch["text"][chunk])[0], return_counts=True)

    partial_counts = flat_map(texts, "word long, count long", count_tokens)
    is_boundary = F.col("word") == BOUNDARY_HASH
    token_counts, totals = measured(
        store,
        partial_counts.groupBy("word").agg(F.sum("count").alias("count")),
        tokens=F.zeroifnull(F.sum("count")),
        distinct=F.count("*"),
        ends=F.zeroifnull(F.sum(F.when(is_boundary, F.col("count")))),
    )
    word_counts = token_counts.where(~is_boundary)
    is_frequent = F.col("count") >= max(
        min_count, _find_count_threshold(word_counts, max_broadcast_words)
    )
    frequent = word_counts.where(is_frequent).toArrow().sort_by(FREQUENCY_SORT_KEYS)

    # The histogram is safe to collect: there are fewer than sqrt(2 * tokens) distinct counts.
    tail = word_counts.where(~is_frequent & (F.col("count") >= min_count))
    histogram = (
        tail.groupBy("count")
        .agg(F.count("*"))
        .toArrow()
        .sort_by(FREQUENCY_SORT_KEYS[:1])
    )
    tail_counts, words_per_count = (column.to_numpy() for column in histogram)
    frequent_counts = frequent["count"].to_numpy()
    tail_size = int(words_per_count.sum())
    head_size = FIRST_WORD_ID + len(frequent_counts)
    if head_size + tail_size > ID_MASK:
        raise ValueError(f"{head_size + tail_size} word ids don't fit {ID_BITS} bits")

    rare_count = (
        totals["tokens"]
        - totals["ends"]
        - frequent_counts.sum()
        - tail_counts @ words_per_count
    )
    counts = np.concatenate(
        [[totals["ends"], rare_count], frequent_counts, tail_counts]
    )
    smoothed = counts + 1
    denominator = totals["tokens"] + totals["distinct"] + 1
    smoothed[RARE_ID] += max(
        denominator
        - smoothed[:head_size].sum()
        - smoothed[head_size:] @ words_per_count,
        0,
    )
    rare = word_counts.where(F.col("count") < min_count).withColumn(
        "id", F.lit(RARE_ID).cast("long")
    )
    return Vocabulary(
        texts.sparkSession.sparkContext.broadcast(
            pd.Index(frequent["word"].to_numpy())
        ),
        texts.sparkSession.sparkContext.broadcast(
            sieve.build_bloom_filter(tail, "word", tail_size)
        ),
        Unigrams(
            head_size,
            head_size + sizes_to_offsets(words_per_count)[:-1],
            counts,
            smoothed / denominator,
        ),
        (
            store(_assign_word_ids(tail, head_size, tail_size))
            if tail_size
            else rare.limit(0)
        ),
        rare,
        totals["tokens"],
        totals["distinct"],
    )


def _assign_word_ids(
    word_counts: DataFrame, first_id: int, num_words: int
) -> DataFrame:
    """Assign dense ids from ``first_id`` by descending count, salting each count to limit skew."""
    salted = word_counts.withColumn(
        "lane", F.pmod("word", F.lit(num_words // ID_ASSIGNMENT_BATCH_SIZE + 1))
    )
    bucket_sizes = salted.groupBy("count", "lane").agg(F.count("*").alias("members"))
    bucket_offset = F.sum("members").over(
        Window.orderBy(F.desc("count"), "lane")
    ) - F.col("members")
    position = (
        F.row_number().over(Window.partitionBy("count", "lane").orderBy("word")) - 1
    )
    with_offsets = salted.join(
        bucket_sizes.withColumn("before", bucket_offset), ["count", "lane"]
    )
    return with_offsets.select(
        "word", "count", (F.col("before") + first_id + position).alias("id")
    )


def _find_count_threshold(word_counts: DataFrame, capacity: int) -> int:
    """Return a count threshold that at most ``capacity`` words meet.

    Collects a log-scale histogram of the counts, which has at most about 1,000 rows.
    """
    bins = word_counts.groupBy(F.floor(BANDS_PER_DOUBLING * F.log2("count")))
    for _, max_count, num_words in sorted(
        bins.agg(F.max("count"), F.count("*")).collect()
    )[::-1]:
        capacity -= num_words
        if capacity < 0:
            return max_count + 1
    return 1
