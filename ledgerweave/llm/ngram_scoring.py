"""Score texts with a sharded trigram model that is too large to broadcast.

Every token first gets the baseline score ``backoff(v) * P(w)``, as if no n-gram matched. Trigrams
are then shuffled to the shards, which return only a score correction for each match. A shard that
contains ``v w`` also applies the next token's ``backoff(v w)`` in advance. Stored trigram
probabilities are divided by that weight, so each token needs exactly one shard lookup. All stored
probabilities are also divided by ``backoff(v)``, so shards do not need the unigram backoffs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerweave.llm import arrays, blocks
from ledgerweave.llm.frames import (
    Columns,
    annotate,
    map_groups,
    map_partitions,
    sanitize_text,
    alias_passthrough_columns,
    create_work_session,
)
from ledgerweave.llm.ngram_training import NgramModel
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
    HEAD_SCHEMA,
    RARE_ID,
    Vocabulary,
    build_head_columns,
    tokens_to_ids,
    map_windows,
    collect_tail_ids,
    hash_tokens,
)
from ledgerweave.plans.lookup import Lookup
from ledgerweave.plans.sessions import bind_to_session
from ledgerweave.plans.storage import measured, store, store_with_cleanup

SCORE_COLUMNS = ["n_tokens", "n_known", "base_score", "score"]


def score_texts(
    documents: DataFrame,
    model: NgramModel,
    tokens_per_task: int = 4_000_000,
    text: str = "text",
) -> DataFrame:
    """Replace the text column with ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

    ``score`` is the model's log10 probability of the text, including its end token. ``base_score``
    is the same under a unigram model with add-one smoothing. ``n_known`` counts the tokens seen in
    training. A null or empty text is a single end token. Rows are scored independently, so ids may
    be null or duplicated. A model trained on no rows scores 0. The result is eagerly materialized
    to a scratch table.
    """
    session = create_work_session(documents.sparkSession)
    vocabulary = model.vocabulary
    rows, passthrough = alias_passthrough_columns(
        documents, [sanitize_text(text)], [text, *SCORE_COLUMNS]
    )
    unigrams = vocabulary.unigrams
    backoffs = quantise(model.backoffs)
    unigram_broadcast = session.sparkContext.broadcast(
        (unigrams, quantise(unigrams.probabilities), backoffs)
    )
    infrequent_words = model.tail.unionByName(vocabulary.rare, allowMissingColumns=True)

    def compute_scores() -> DataFrame:
        encoded = _encode(bind_to_session(session, rows), vocabulary, unigram_broadcast)
        encoded, metrics = measured(
            store, encoded, tokens=F.zeroifnull(F.sum("n_tokens"))
        )
        num_tasks = max(1, math.ceil(metrics["tokens"] / tokens_per_task))
        rare_scores = store(
            _sum_rare_word_scores(
                encoded,
                bind_to_session(session, infrequent_words),
                int(backoffs[RARE_ID]),
            )
        )
        trigrams = _build_trigram_blocks(
            encoded, rare_scores if vocabulary.has_tail else None, model.route
        )
        tries = bind_to_session(session, model.tries)
        gains = store(
            _compute_ngram_gains(
                trigrams, tries, model.route, unigram_broadcast, num_tasks
            )
        )

        joined = encoded.join(rare_scores, "row", "left").join(gains, "row", "left")
        log_normalizer = F.col("n_tokens") * math.log10(
            vocabulary.tokens + vocabulary.distinct + 1
        )
        base_score = (
            F.col("log_counts") + F.zeroifnull("rare_log_counts") - log_normalizer
        )
        n_known = F.col("known") + F.zeroifnull("rare_known")
        total_backoff = F.col("backoffs") + F.zeroifnull("tail_backoffs")
        score = base_score + QUANTIZATION_STEP * (total_backoff + F.zeroifnull("gain"))
        return joined.select(*passthrough, "n_tokens", n_known, base_score, score).toDF(
            *passthrough, *SCORE_COLUMNS
        )

    return store_with_cleanup(documents.sparkSession, compute_scores).toDF(
        *passthrough.values(), *SCORE_COLUMNS
    )


def _encode(
    rows: DataFrame, vocabulary: Vocabulary, unigram_broadcast: Broadcast
) -> DataFrame:
    """Encode texts as word ids and sum the score terms that need no shard lookup.

    Row ids are stable only once the result is materialized.
    """
    frequent_words = vocabulary.frequent
    tail_filter = vocabulary.tail_filter

    def encode_batch(strings: pa.Array) -> Columns:
        unigrams, _, backoffs = unigram_broadcast.value
        tokens, offsets = hash_tokens(strings)
        ids = tokens_to_ids(tokens, frequent_words.value)
        counts = np.where(ids == RARE_ID, 0, unigrams.counts[ids])
        summands = counts > 0, np.log10(counts + 1), backoffs[np.roll(ids, 1)]
        return [
            np.diff(offsets),
            *build_head_columns(tokens, ids, offsets, tail_filter.value),
            *(arrays.segment_sums(values, offsets) for values in summands),
        ]

    sums_schema = "known long, log_counts double, backoffs long"
    schema = f"n_tokens long, {HEAD_SCHEMA}, {sums_schema}"
    encoded = annotate(rows, F.col("text"), schema, encode_batch, without=["text"])
    return encoded.withColumn("row", F.monotonically_increasing_id())


def _sum_rare_word_scores(
    encoded: DataFrame, infrequent_words: DataFrame, default_backoff: int
) -> DataFrame:
    """Sum each row's score terms for words missing from the broadcast vocabulary.

    A tail word's own backoff replaces the ``default_backoff`` already applied for it.
    """
    unresolved_words = F.posexplode(F.concat("pending", "rare")).alias("pos", "word")
    matched = encoded.select("row", unresolved_words).join(infrequent_words, "word")
    backoff = F.rint(F.log10("backoff") / QUANTIZATION_STEP).cast("long")
    return matched.groupBy("row").agg(
        F.count("*").alias("rare_known"),
        F.sum(F.log10(F.col("count") + 1)).alias("rare_log_counts"),
        F.sum(backoff - default_backoff).alias("tail_backoffs"),
        collect_tail_ids(),
    )


def _compute_ngram_gains(
    trigrams: DataFrame,
    tries: DataFrame,
    partitioner: blocks.BlockPartitioner,
    unigram_broadcast: Broadcast,
    num_tasks: int,
) -> DataFrame:
    """Return the score correction ``gain`` per ``row``, replicating shards by their token share."""
    num_replicas = F.ceil(F.col("share") * num_tasks).alias("lanes")
    replica_id = F.explode(F.sequence(F.lit(0), F.col("lanes") - 1)).alias("lane")
    replicas = tries.select("shard", "image", num_replicas).select(
        "shard", "image", replica_id
    )
    replica_counts = Lookup(tries.select("shard", num_replicas), "shard")
    queries = trigrams.join(replica_counts.plain, "shard")
    queries = queries.select("shard", "block", F.pmod("sender", "lanes").alias("lane"))
    shard_inputs = replicas.unionByName(queries, allowMissingColumns=True)
    # Explicit partition ids give each replica a task; hash partitioning would cause skew.
    stride = math.ceil(num_tasks / partitioner.targets)
    result_partitioner = blocks.BlockPartitioner.to(num_tasks)
    partition_id = (F.col("shard") * stride + F.col("lane")).cast("int")
    shard_inputs = shard_inputs.repartitionById(
        partitioner.targets * stride, partition_id
    )
    sorted_inputs = shard_inputs.sortWithinPartitions("shard", F.isnull("image"))

    def query_tries(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        unigrams, probabilities, _ = unigram_broadcast.value
        for trie, query_batches in _group_batches_by_trie(batches):
            for bigrams, prefix_ids, row_ids in blocks.gather(query_batches):
                order = argsort_trigrams(bigrams, prefix_ids)
                matches = trie.match(bigrams[order], prefix_ids[order])
                bigrams = bigrams[order[matches.found]]
                row_ids = row_ids[order[matches.found]]
                unigram_scores = probabilities[unigrams.entries(bigrams & ID_MASK)]
                gains = matches.probability + matches.backoff - unigram_scores
                yield result_partitioner.deal(*arrays.sum_by_key(row_ids, gains))

    def sum_gains(_: int, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        yield blocks.totals(batches)

    partial_gains = result_partitioner.deliver(
        map_partitions(sorted_inputs, blocks.ROUTED_BLOCK_SCHEMA, query_tries)
    )
    return map_groups(partial_gains, "target", "row long, gain long", sum_gains)


def _build_trigram_blocks(
    encoded: DataFrame, tail_ids: DataFrame | None, partitioner: blocks.BlockPartitioner
) -> DataFrame:
    """Build per-shard blocks of the bigram ``v w``, prefix ``u`` and row id of every token ``w``."""

    def build_trigrams(ids: np.ndarray) -> tuple[np.ndarray, ...]:
        previous_ids = np.roll(ids, 1)
        return (
            np.where(previous_ids == BOUNDARY, BOUNDARY, np.roll(ids, 2)),
            previous_ids,
            ids,
        )

    def partition_trigrams(
        row_ids: np.ndarray,
        prefix_ids: np.ndarray,
        previous_ids: np.ndarray,
        ids: np.ndarray,
    ) -> Columns:
        bigrams = previous_ids << ID_BITS | ids
        order = argsort_trigrams(bigrams, prefix_ids)
        return partitioner.deal(bigrams[order], prefix_ids[order], row_ids[order])

    routed_blocks = map_windows(
        encoded,
        tail_ids,
        build_trigrams,
        blocks.ROUTED_BLOCK_SCHEMA,
        partition_trigrams,
    )
    return partitioner.deliver(routed_blocks).withColumnRenamed("target", "shard")


def _group_batches_by_trie(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[NgramTrie, Iterator]]:
    """Yield each trie with the query batches that follow it. Rows must be sorted by shard."""

    def split_into_runs(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        offsets = arrays.run_offsets(np.asarray(batch["image"].is_valid()))
        return (batch[start:end] for start, end in pairwise(offsets))

    runs = chain.from_iterable(map(split_into_runs, batches))
    for has_tries, group in groupby(runs, lambda run: run["image"][0].is_valid):
        if has_tries:
            *_, last_run = group
            trie = NgramTrie.mapped(last_run["image"][-1].as_buffer())
        else:
            yield trie, group
