import math
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerweave.llm import blocks, vocabulary
from ledgerweave.llm.elias_fano import (
    EliasFano,
    deserialize_sections,
    serialize_sections,
)
from ledgerweave.llm.ngram_scoring import score_texts
from ledgerweave.llm.ngram_training import train_ngram_model
from ledgerweave.llm.ngram_trie import (
    ID_BITS,
    QUANTIZATION_STEP,
    NgramTrie,
    quantise,
    argsort_trigrams,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    WORDS,
    make_documents,
    collect_sorted,
    tokenize_words,
)

END, RARE = " end", " rare"


class ReferenceNgramModel:
    """Dictionary-based reference model with the same smoothing as the Spark implementation."""

    def __init__(self, texts, least_count, discount=1.5):
        self.counts = Counter(token for text in texts for token in self.tokens(text))
        self.whole = sum(self.counts.values()) + len(self.counts) + 1
        self.least_count = least_count
        self.discount = discount
        self.successors = {}
        self.rare = 1 + sum(
            n + 1 for word, n in self.counts.items() if self.name(word) == RARE
        )
        for text in texts:
            for contexts, word in self.events(text):
                for context in contexts:
                    self.successors.setdefault(context, Counter())[word] += 1

    def tokens(self, text):
        return [*tokenize_words(text, lower=True), END]

    def name(self, word):
        return word if word == END or self.counts[word] >= self.least_count else RARE

    def events(self, text):
        tokens = (END, *map(self.name, self.tokens(text)))
        for i in range(1, len(tokens)):
            yield [tokens[i - length : i] for length in (1, 2) if length <= i], tokens[
                i
            ]

    def base_score(self, text):
        return sum(
            math.log10((self.counts[token] + 1) / self.whole)
            for token in self.tokens(text)
        )

    def score(self, text):
        total = self.base_score(text)
        for contexts, word in self.events(text):
            prob = unigram_prob = (
                self.rare if word == RARE else self.counts[word] + 1
            ) / self.whole
            for counts in filter(None, map(self.successors.get, contexts)):
                discounted = {
                    w: (n - self.discount) / counts.total()
                    for w, n in counts.items()
                    if n > 1
                }
                prob = discounted.get(word, 0) + (1 - sum(discounted.values())) * prob
            total += math.log10(prob / unigram_prob)
        return total


def generate_markov_text(rng: random.Random) -> str:
    """Generate text from a Markov chain in which each word strongly predicts the next."""
    word_ids = [rng.randrange(30)]
    for _ in range(rng.randrange(25)):
        likely_id = (word_ids[-1] * 7 + rng.randrange(2)) % 30
        word_ids.append(likely_id if rng.random() < 0.9 else rng.randrange(len(WORDS)))
    return " ".join(WORDS[word_id] for word_id in word_ids).capitalize()


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 50) | st.integers(0, 2**45), min_size=1, max_size=300))
def test_elias_fano_matches_sorted_array(numbers):
    values = np.sort(numbers)
    sequence = EliasFano(
        deserialize_sections(serialize_sections(EliasFano.encode(values)))
    )
    assert sequence[np.arange(len(values))].tolist() == values.tolist()
    targets = np.concatenate([values, values + 1, values // 2, [0, 2**50]])
    indices, is_match = sequence.successor(targets)
    assert indices.tolist() == np.searchsorted(values, targets).tolist()
    assert is_match.tolist() == np.isin(targets, values).tolist()


def test_memory_mapped_trie_is_compact_and_matches_exactly_the_stored_ngrams(tmp_path):
    rng = np.random.default_rng(1)
    v, w, u = rng.integers(0, [[300], [300], [8]], (3, 60_000))
    bigram_keys = v << ID_BITS | w
    queries = 8 * bigram_keys + u
    bigrams = np.unique(bigram_keys[:30_000])
    trigrams = np.unique(queries[:20_000])
    (bigram_probs, backoff), trigram_probs = rng.uniform(
        1e-6, 1, (2, len(bigrams))
    ), rng.random(len(trigrams))
    path = tmp_path / "shard"
    path.write_bytes(
        NgramTrie.encode(
            bigrams, bigram_probs, backoff, divmod(trigrams, 8), trigram_probs
        )
    )
    assert path.stat().st_size < 3.5 * (len(bigrams) + len(trigrams))

    matches = NgramTrie.from_file(path).match(bigram_keys, u)
    known_queries = queries[np.isin(bigram_keys, bigrams)]
    parents = np.searchsorted(bigrams, known_queries // 8)
    prob_by_trigram = dict(zip(trigrams, trigram_probs))
    expected = [
        prob_by_trigram.get(key, bigram_probs[parent])
        for key, parent in zip(known_queries, parents)
    ]
    assert queries[matches.found].tolist() == known_queries.tolist()
    assert matches.probability.tolist() == quantise(np.array(expected)).tolist()
    assert matches.backoff.tolist() == quantise(backoff[parents]).tolist()


def test_trie_handles_large_word_ids_without_collisions():
    v, w, u = np.random.default_rng(4).integers(2**31 - 20, 2**31, (3, 500))
    v, w, u = np.unique([v, w, u], axis=1)[:, ::-1]
    bigram_keys = v << ID_BITS | w
    probs = np.linspace(0.01, 0.9, len(u))
    order = argsort_trigrams(bigram_keys, u)
    bigrams = np.unique(bigram_keys)
    ones = np.ones(len(bigrams))
    encoded = NgramTrie.encode(
        bigrams, ones, ones, (bigram_keys[order], u[order]), probs[order]
    )
    assert (
        NgramTrie(encoded).match(bigram_keys, u).probability.tolist()
        == quantise(probs).tolist()
    )
    assert not NgramTrie(encoded).match(bigram_keys, u % 2**21).probability.any()


@pytest.mark.parametrize("size", [0, 1, 500])
def test_blocks_round_trip(size):
    columns = np.random.default_rng(2).integers(-(2**63), 2**63 - 1, (3, size))
    assert blocks.unpack(blocks.pack(*columns)).tolist() == columns.tolist()


def test_packed_trigram_size_is_stable_across_shard_counts():
    rng = np.random.default_rng(5)
    v, w, u = (100_000 ** rng.random((3, 1_000_000))).astype(np.int64)
    bigram_keys = v << ID_BITS | w
    row_ids = np.arange(len(u)) // 300
    records = np.stack([bigram_keys, u, row_ids])[:, argsort_trigrams(bigram_keys, u)]
    few_shards, many_shards = (
        blocks.BlockPartitioner.to(num_shards).deal(*records)[1]
        for num_shards in (4, 256)
    )
    assert sum(map(len, many_shards)) < 1.25 * sum(map(len, few_shards))
    unpacked = np.concatenate([blocks.unpack(block) for block in many_shards], axis=1)
    assert np.array_equal(unpacked[:, np.argsort(unpacked[0], kind="stable")], records)


@pytest.mark.parametrize(
    "vocabulary_size, tokens_per_shard", [(1_000, 10**6), (35, 700)]
)
def test_scores_match_reference_model(
    large_data_spark, monkeypatch, vocabulary_size, tokens_per_shard
):
    monkeypatch.setattr(blocks, "FAN_OUT", 3)
    rng = random.Random(3)
    training = (
        [generate_markov_text(rng) for _ in range(300)]
        + EDGE_CASE_TEXTS
        + ["flood " * 2_000]
    )
    unseen = [generate_markov_text(rng) for _ in range(60)]
    texts = unseen + training + ["never met before"]
    model = train_ngram_model(
        make_documents(large_data_spark, training),
        vocabulary_size,
        tokens_per_shard=tokens_per_shard,
    )
    scored_df = score_texts(
        make_documents(large_data_spark, texts), model, tokens_per_shard // 2
    )
    rows = collect_sorted(scored_df)
    word_counts = model.vocabulary.counts[2:]
    reference = ReferenceNgramModel(training, least_count=2)

    assert 30 <= len(word_counts) <= vocabulary_size
    for row, text in zip(rows, texts, strict=True):
        tokens = reference.tokens(text)
        assert (row.n_tokens, row.n_known) == (
            len(tokens),
            sum(t in reference.counts for t in tokens),
        )
        assert row.base_score == pytest.approx(reference.base_score(text))
        assert row.score == pytest.approx(
            reference.score(text), abs=1.5 * QUANTIZATION_STEP * len(tokens)
        )
    held_out = rows[: len(unseen)]
    assert sum(row.score for row in held_out) > 0.7 * sum(
        row.base_score for row in held_out
    )


def test_learns_phrase_with_joined_or_broadcast_vocabulary(spark):
    training_df = make_documents(spark, ["the " * 50, "once", *["red green blue"] * 4])
    docs_df = make_documents(
        spark, ["red green blue", "blue green red", "once the new red", None]
    )
    join_scores, broadcast_scores = (
        [
            row.score
            for row in collect_sorted(
                score_texts(docs_df, train_ngram_model(training_df, size))
            )
        ]
        for size in (1, 100)
    )
    assert join_scores[0] > join_scores[1] + 1
    assert join_scores == pytest.approx(broadcast_scores)


def test_shuffles_only_context_of_non_broadcast_words(spark, monkeypatch):
    filler = "the " * 200
    texts = [f"{filler} once{n} {filler} red green {filler}" for n in range(4)]
    docs_df = make_documents(spark, [*texts, "green", None, "red the red"])
    expected = [
        row.score
        for row in collect_sorted(score_texts(docs_df, train_ngram_model(docs_df)))
    ]
    original_join = type(docs_df).join
    max_token_counts = []

    def spy_on_join(left, right, *args):
        if "ids" in left.columns and right.columns == ["row", "tail"]:
            id_arrays = (
                np.frombuffer(row.ids, np.int32) for row in left.select("ids").collect()
            )
            max_token_counts.append(
                max(np.count_nonzero(ids != vocabulary.BOUNDARY) for ids in id_arrays)
            )
        return original_join(left, right, *args)

    monkeypatch.setattr(type(docs_df), "join", spy_on_join)
    rows = collect_sorted(
        score_texts(docs_df, train_ngram_model(docs_df, vocabulary_size=1))
    )
    assert [row.score for row in rows] == pytest.approx(expected)
    assert len(max_token_counts) == 2 and max(max_token_counts) < 20


def test_model_trained_on_empty_input_returns_zero_scores(spark):
    model = train_ngram_model(make_documents(spark, []))
    rows = collect_sorted(score_texts(make_documents(spark, ["a b", None]), model))
    assert [tuple(row) for row in rows] == [(0, 3, 0, 0.0, 0.0), (1, 1, 0, 0.0, 0.0)]
