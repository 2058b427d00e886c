"""Train a trigram language model and store it as sharded Elias-Fano tries.

The smoothing is interpolated absolute discounting::

    P(w | u v) = (count(u v w) - discount) / count(u v) + backoff(u v) * P(w | v)
    P(w | v)   = (count(v w) - discount) / count(v)     + backoff(v) * P(w)

N-grams seen fewer than ``min_count`` times are pruned, and all their mass goes to the backoff.
The shard key is always a word pair rather than a single word. A pair has at most one n-gram per
word id, which bounds shard skew regardless of how frequent a word or phrase is.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerweave.llm import blocks
from ledgerweave.llm.arrays import (
    offsets_to_segment_ids,
    run_offsets,
    segment_sums,
    sum_by_key,
)
from ledgerweave.llm.frames import (
    Columns,
    flat_map,
    map_groups,
    sanitize_text,
    iter_slices,
    create_work_session,
)
from ledgerweave.llm.ngram_trie import (
    ID_BITS,
    ID_MASK,
    QUANTIZATION_STEP,
    NgramTrie,
    quantise,
    argsort_trigrams,
)
from ledgerweave.llm.vocabulary import (
    BOUNDARY,
    Vocabulary,
    build_vocabulary,
    map_token_ids,
)
from ledgerweave.plans.sessions import bind_to_session
from ledgerweave.plans.storage import discard, store, store_with_cleanup

# Sentinel in the tokens column that marks a block of tail word ids and their backoff weights.
TAIL_BLOCK = -1

# Log probabilities are quantized to integer multiples of this step before they are shuffled.
LOG_UNIT = 2.0**-10


class NgramModel(NamedTuple):
    """A trained trigram language model.

    ``tries`` has columns ``shard, image, share``, where ``share`` is the shard's fraction of all
    training tokens. ``backoffs`` holds the unigram backoff weight of each context word id. Weights
    for the vocabulary's tail are in the ``tail`` DataFrame, with ``word, count, id, backoff``.
    """

    vocabulary: Vocabulary
    backoffs: np.ndarray
    tail: DataFrame
    tries: DataFrame
    route: blocks.BlockPartitioner


def train_ngram_model(
    documents: DataFrame,
    vocabulary_size: int = 1_000_000,
    min_count: int = 2,
    discount: float = 1.5,
    tokens_per_shard: int = 2_000_000,
    text_column: str = "text",
) -> NgramModel:
    """Train a trigram model from the unigram, bigram and trigram counts of all documents.

    Each text is split on ASCII whitespace, has A to Z lowercased and gets one end-of-text token.
    Every word seen at least ``min_count`` times has its own n-grams: the ``vocabulary_size`` most
    frequent are broadcast and the rest are looked up with a join. Rarer words share one class,
    within which each keeps its exact count. A null text yields only the end-of-text token, and
    duplicate rows are all counted. Scores do not depend on partitioning, ``vocabulary_size`` or
    ``tokens_per_shard``.
    """
    if not 0 < discount < min_count:
        raise ValueError("the discount must lie between 0 and min_count")
    session = create_work_session(documents.sparkSession)
    texts = bind_to_session(session, documents.select(sanitize_text(text_column)))
    vocabulary = build_vocabulary(texts, vocabulary_size, min_count)
    partitioner = blocks.BlockPartitioner.to(
        max(1, math.ceil(vocabulary.tokens / tokens_per_shard))
    )

    def compute_estimates() -> DataFrame:
        return _discount_trigrams(
            _count_trigrams(texts, vocabulary, partitioner),
            partitioner,
            min_count,
            discount,
        )

    estimates = store_with_cleanup(session, compute_estimates)
    retained_mass = _sum_retained_bigram_mass(estimates, discount)
    backoffs, tail = _compute_backoffs(retained_mass, vocabulary)

    def build_shards() -> DataFrame:
        unigrams_broadcast = session.sparkContext.broadcast(
            (vocabulary.unigrams, backoffs)
        )
        trigrams = partitioner.deliver(estimates.filter("tokens = 0")).withColumn(
            "tokens", F.lit(0)
        )
        shard_blocks = estimates.filter("tokens > 0").unionByName(
            trigrams.drop("sender")
        )
        if vocabulary.has_tail:
            tail_contexts = retained_mass.filter(F.col("id") >= len(backoffs))
            shard_blocks = shard_blocks.unionByName(
                _build_tail_blocks(tail_contexts, tail)
            )
        return _build_tries(
            shard_blocks, unigrams_broadcast, discount, vocabulary.tokens
        )

    tries = store_with_cleanup(session, build_shards)
    discard(estimates)
    return NgramModel(vocabulary, backoffs, tail, tries, partitioner)


def _count_trigrams(
    texts: DataFrame, vocabulary: Vocabulary, partitioner: blocks.BlockPartitioner
) -> DataFrame:
    """Return blocks of ``(u v, w, count)``, sharded by ``u v``. Each token is ``v`` exactly once."""

    def build_windows(ids: np.ndarray) -> tuple[np.ndarray, ...]:
        return (
            np.roll(ids, 1),
            ids,
            np.where(ids == BOUNDARY, BOUNDARY, np.roll(ids, -1)),
        )

    def count_batch(
        prev_ids: np.ndarray, ids: np.ndarray, next_ids: np.ndarray
    ) -> Columns:
        return partitioner.deal(
            *_sum_by_trigram(prev_ids << ID_BITS | ids, next_ids, np.ones_like(ids))
        )

    return partitioner.deliver(
        map_token_ids(
            texts, vocabulary, build_windows, blocks.ROUTED_BLOCK_SCHEMA, count_batch
        )
    )


def _sum_by_trigram(
    pairs: np.ndarray, words: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the distinct trigrams in ascending order with the sum of ``values`` for each."""
    order = argsort_trigrams(pairs, words)
    pairs, words = pairs[order], words[order]
    is_boundary = np.ones(len(pairs) + 1, bool)
    is_boundary[1:-1] = (pairs[1:] != pairs[:-1]) | (words[1:] != words[:-1])
    offsets = np.flatnonzero(is_boundary)
    return (
        pairs[offsets[:-1]],
        words[offsets[:-1]],
        segment_sums(values[order], offsets),
    )


def _discount_trigrams(
    partial_counts: DataFrame,
    partitioner: blocks.BlockPartitioner,
    min_count: int,
    discount: float,
) -> DataFrame:
    """Aggregate and discount the trigram counts, then assign each trigram to its ``v w`` shard.

    Each shard emits one row with its ``tokens`` count and a block of ``(u v, count, backoff)``. The
    other rows have ``tokens = 0`` and blocks of ``(v w, u, discounted probability / backoff)``.
    """

    def discount_shard(
        shard: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[Columns]:
        totals = np.empty((3, 0), np.int64)
        for chunk in blocks.gather(batches):
            totals = _sum_by_trigram(*np.concatenate([totals, chunk], axis=1))
        contexts, words, counts = totals
        offsets = run_offsets(contexts)
        pairs = contexts[offsets[:-1]]
        pair_counts = segment_sums(counts, offsets)
        retained = (counts >= min_count) & (contexts & ID_MASK != BOUNDARY)
        backoff_mass = pair_counts - segment_sums(
            retained * (counts - discount), offsets
        )

        bigrams = np.stack(
            [pairs, pair_counts, _quantize_log(backoff_mass / pair_counts)]
        )
        yield [shard], [blocks.pack(*bigrams[:, pair_counts >= min_count])], [
            counts.sum()
        ]

        suffixes = (contexts[retained] & ID_MASK) << ID_BITS | words[retained]
        log_ratios = _quantize_log(
            (counts[retained] - discount)
            / backoff_mass[offsets_to_segment_ids(offsets)[retained]]
        )
        targets, routed_blocks = partitioner.deal(
            *_sum_by_trigram(suffixes, contexts[retained] >> ID_BITS, log_ratios)
        )
        yield targets, routed_blocks, np.zeros_like(targets)

    return map_groups(
        partial_counts,
        "target",
        f"{blocks.ROUTED_BLOCK_SCHEMA}, tokens long",
        discount_shard,
    )


def _quantize_log(values: np.ndarray) -> np.ndarray:
    return np.rint(np.log(values) / LOG_UNIT).astype(np.int64)


def _sum_retained_bigram_mass(estimates: DataFrame, discount: float) -> DataFrame:
    """Sum discounted counts of stored bigrams by shard and context word, as ``target, id, kept``."""

    def sum_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        for shard, block in zip(batch["target"], batch["block"]):
            pairs, counts, _ = blocks.unpack(block.as_py())
            ids, mass = sum_by_key(pairs >> ID_BITS, counts - discount)
            yield np.full_like(ids, shard.as_py()), ids, mass

    return flat_map(
        estimates.filter("tokens > 0"), "target long, id long, kept double", sum_batch
    )


def _compute_backoffs(
    retained_mass: DataFrame, vocabulary: Vocabulary
) -> tuple[np.ndarray, DataFrame]:
    """Return the backoff weights of the head ids, and the tail with a ``backoff`` column added."""
    backoffs = np.ones(len(vocabulary.counts))
    totals = retained_mass.groupBy("id").agg(F.sum("kept").alias("kept"))
    in_head = F.col("id") < len(backoffs)
    contexts, mass = (column.to_numpy() for column in totals.filter(in_head).toArrow())
    backoffs[contexts] -= mass / vocabulary.counts[contexts]
    if not vocabulary.has_tail:
        return backoffs, vocabulary.tail.withColumn("backoff", F.lit(1.0))
    tail = vocabulary.tail.join(totals.filter(~in_head), "id", "left")
    backoff = 1 - F.zeroifnull("kept") / F.col("count")
    return backoffs, store(tail.select("word", "count", "id", backoff.alias("backoff")))


def _build_tail_blocks(tail_contexts: DataFrame, tail: DataFrame) -> DataFrame:
    """Build one block per shard with the ids and backoffs of tail words that start its bigrams."""

    def pack_shard(shard: int, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        table = pa.Table.from_batches(batches).sort_by("id")
        block = blocks.pack(
            table["id"].to_numpy(), table["backoff"].to_numpy().view(np.int64)
        )
        yield [shard], [block], [TAIL_BLOCK]

    tail_backoffs = tail_contexts.join(tail, "id").select("target", "id", "backoff")
    return map_groups(
        tail_backoffs,
        "target",
        f"{blocks.ROUTED_BLOCK_SCHEMA}, tokens long",
        pack_shard,
    )


def _build_tries(
    shard_blocks: DataFrame,
    unigrams_broadcast: Broadcast,
    discount: float,
    total_tokens: int,
) -> DataFrame:
    """Build one serialized trie per shard.

    Stored probabilities are divided by the backoff weights that scoring applies in advance; see
    ``ngram_scoring``.
    """

    def build_trie(shard: int, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        unigrams, backoffs = unigrams_broadcast.value
        table = pa.Table.from_batches(batches).sort_by("tokens")
        *received_blocks, (pairs, counts, log_backoffs) = map(
            blocks.unpack, table["block"].to_pylist()
        )
        context_ids = pairs >> ID_BITS
        word_ids = pairs & ID_MASK
        context_backoffs = backoffs.take(context_ids, mode="clip")
        in_tail = context_ids >= unigrams.head
        if in_tail.any():
            (tail_ids, tail_backoffs), table = received_blocks.pop(0), table[1:]
            context_backoffs[in_tail] = tail_backoffs.view(np.float64)[
                np.searchsorted(tail_ids, context_ids[in_tail])
            ]

        *trigrams, log_ratios = _sum_by_trigram(
            *np.concatenate([np.empty((3, 0), np.int64), *received_blocks], axis=1)
        )
        bigram_probs = (counts - discount) / unigrams.counts[
            unigrams.entries(context_ids)
        ]
        bigram_probs += (
            context_backoffs * unigrams.probabilities[unigrams.entries(word_ids)]
        )
        parents = np.searchsorted(pairs, trigrams[0])
        applied_backoffs = 10 ** (QUANTIZATION_STEP * quantise(context_backoffs))
        pair_backoffs = np.exp(log_backoffs * LOG_UNIT)
        trigram_probs = (
            np.exp(log_ratios * LOG_UNIT) + bigram_probs[parents]
        ) / applied_backoffs[parents]
        image = NgramTrie.encode(
            pairs,
            bigram_probs / applied_backoffs,
            pair_backoffs,
            trigrams,
            trigram_probs,
        )
        yield [shard], [image], [pc.sum(table["tokens"]).as_py() / total_tokens]

    return map_groups(
        shard_blocks, "target", "shard long, image binary, share double", build_trie
    )
