"""A fastText-style quality classifier based on averaged subword embeddings.

The model follows Joulin et al., "Bag of Tricks for Efficient Text Classification" (2017). Words,
word bigrams and character n-grams are hashed to rows of an embedding table. A document is
represented by the mean of its embeddings, which a softmax layer maps to class probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerweave.llm.arrays import mix64, sizes_to_offsets, segment_sums
from ledgerweave.llm.frames import annotate, sanitize_text
from ledgerweave.llm.labelled import collect_labelled_sample
from ledgerweave.llm.texts import WHITESPACE_BYTES, TextBuffer

BUCKET_BITS = 18
CHARACTER_NGRAMS = (2, 3, 4)
CHARACTER_MULTIPLIER = np.uint32(0x9E3779B1)
MIN_TRAINING_STEPS = 5_000
TEXTS_PER_BATCH = 32
OUTPUT_LR_SCALE = 0.1

_TO_SPACES = bytes.maketrans(WHITESPACE_BYTES, b" " * len(WHITESPACE_BYTES))


class QualityModel(NamedTuple):
    """Trained classifier weights.

    ``embeddings`` has one row per hash bucket; ``output`` and ``bias`` have one column per label.
    """

    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    max_examples: int = 6_000,
    max_bytes: int = 32 << 20,
    embedding_dim: int = 8,
    epochs: int = 4,
    learning_rate: float = 0.5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> QualityModel:
    """Fit the model by stochastic gradient descent on a bounded sample of labelled documents.

    ``max_examples`` and ``max_bytes`` limit the sample size; see ``collect_labelled_sample`` for
    how null, duplicate and conflicting labels are handled. Training is deterministic for a given
    set of rows. With no training examples, every text scores 0.5.
    """
    strings, targets = collect_labelled_sample(
        documents, labels, label_column, max_examples, max_bytes, id_column, text_column
    )
    return _fit_sgd(strings, targets, embedding_dim, epochs, learning_rate)


def score_quality(
    documents: DataFrame, model: QualityModel, text_column: str = "text"
) -> DataFrame:
    """Add ``score``, the probability of label 1 for the whole text, without a shuffle.

    A null or blank text has no features and is scored by the bias alone.
    """
    # The output layer is linear, so it can be applied to each embedding before averaging.
    margins = model.embeddings @ (model.output[:, 1] - model.output[:, 0])
    margins_broadcast = documents.sparkSession.sparkContext.broadcast(margins)
    bias = float(model.bias[1] - model.bias[0])

    def score_batch(strings: pa.Array) -> list[np.ndarray]:
        margin_sums, feature_counts = np.zeros((2, len(strings)))
        for buckets, offsets in _extract_features(strings):
            margin_sums += segment_sums(margins_broadcast.value.take(buckets), offsets)
            feature_counts += np.diff(offsets)
        return [
            0.5
            + 0.5 * np.tanh((margin_sums / np.maximum(feature_counts, 1) + bias) / 2)
        ]

    return annotate(documents, sanitize_text(text_column), "score double", score_batch)


def _extract_features(strings: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each feature type, yield the hash buckets of all occurrences and their per-text offsets."""
    texts = TextBuffer(strings)
    words = texts.words()
    hashes = texts.hashes(words)
    yield (hashes >> 64 - BUCKET_BITS).astype(np.uint32), words.offsets

    # Hash the difference of the word hashes so that all repeated-word bigrams share one embedding.
    bigram_starts = np.flatnonzero(words.remaining > 1)
    bigram_hashes = mix64(hashes[bigram_starts + 1] - hashes[bigram_starts])
    yield (bigram_hashes >> 64 - BUCKET_BITS).astype(np.uint32), np.searchsorted(
        bigram_starts, words.offsets
    )
    yield from _extract_character_ngrams(texts)


def _extract_character_ngrams(
    texts: TextBuffer,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield hashed character n-grams within each word, including a leading and trailing space."""
    padded_text = " " + texts.data.translate(_TO_SPACES).decode()
    code_points = np.frombuffer(padded_text.encode("utf-32-le"), np.uint32)
    text_offsets = sizes_to_offsets(
        texts.characters(texts.offsets[:-1], texts.offsets[1:])
    )
    is_word_char = code_points != ord(" ")
    rolling_hashes = code_points * CHARACTER_MULTIPLIER
    within_word = is_word_char[1:] | is_word_char[:-1]
    for length in range(2, max(CHARACTER_NGRAMS) + 1):
        rolling_hashes = (
            rolling_hashes[:-1] + code_points[length - 1 :]
        ) * CHARACTER_MULTIPLIER
        if length > 2:
            within_word = within_word[:-1] & is_word_char[length - 2 : -1]
        if length in CHARACTER_NGRAMS:
            starts = np.flatnonzero(within_word)
            yield rolling_hashes[starts] >> 32 - BUCKET_BITS, np.searchsorted(
                starts, text_offsets
            )


def _build_feature_bags(strings: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's distinct feature buckets and their relative frequencies."""
    features = list(_extract_features(strings))
    for row in range(len(strings)):
        row_buckets = np.concatenate(
            [buckets[offsets[row] : offsets[row + 1]] for buckets, offsets in features]
        )
        unique_buckets, counts = np.unique(row_buckets, return_counts=True)
        yield unique_buckets, (counts / max(len(row_buckets), 1)).astype(np.float32)


def _fit_sgd(
    strings: pa.Array,
    targets: np.ndarray,
    embedding_dim: int,
    epochs: int,
    learning_rate: float,
) -> QualityModel:
    """Minimize cross-entropy with per-example SGD, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(0)
    embeddings = np.zeros((1 << BUCKET_BITS, embedding_dim), np.float32)
    output = rng.normal(0, embedding_dim**-0.5, (embedding_dim, 2)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    effective_epochs = max(epochs, MIN_TRAINING_STEPS // max(len(strings), 1))
    order = np.concatenate(
        [rng.permutation(len(strings)) for _ in range(effective_epochs)]
    )
    # Features take six times the memory of their texts, so they are recomputed for every step.
    batches = (
        order[start : start + TEXTS_PER_BATCH]
        for start in range(0, len(order), TEXTS_PER_BATCH)
    )
    bags = (
        bag for batch in batches for bag in _build_feature_bags(strings.take(batch))
    )
    for step, (example, (buckets, weights)) in enumerate(zip(order, bags)):
        vectors = embeddings.take(buckets, axis=0)
        mean = weights @ vectors
        logits = mean @ output + bias
        error = np.exp(logits - np.logaddexp(*logits))
        error[targets[example]] -= 1
        error *= learning_rate * (1 - step / len(order))
        # Divide by the squared norm so the update to the mean is independent of text length.
        embeddings[buckets] = vectors - np.outer(
            weights / (weights @ weights), output @ error
        )
        output -= OUTPUT_LR_SCALE * np.outer(mean, error)
        bias -= OUTPUT_LR_SCALE * error
    return QualityModel(embeddings, output, bias)
