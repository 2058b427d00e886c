"""Toxicity by multiple-instance learning: labels on documents, scores on sentences.

A sentence is toxic with probability ``sigmoid(BIAS + weights of its distinct terms)``. A document
is clean only if all of its sentences are, which is the noisy-or. A small leak stands for causes
that no sentence shows; without it, unexplained labels would make long texts look toxic.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerweave.llm.arrays import (
    from_lists,
    sizes_to_offsets,
    offsets_to_segment_ids,
    segment_sums,
    to_lists,
)
from ledgerweave.llm.frames import Columns, annotate, sanitize_text, iter_slices
from ledgerweave.llm.labelled import collect_labelled_sample
from ledgerweave.llm.minhash import MinHash
from ledgerweave.llm.texts import WHITESPACE_BYTES, Spans, TextBuffer

SENTENCE_TERMINATORS = b".!?"
RESULT_SCHEMA = (
    "score double, offending array<struct<start long, end long, score double>>"
)

# A term is a candidate if its likelihood-ratio statistic reaches this: p = 0.0001 by chi-square.
SIGNIFICANCE_THRESHOLD = 15.14
MAX_TERMS = 100_000

# The log-odds of a sentence without any candidate. If it were fitted, it would rise to offset the
# priors of many terms, and with it the score of every long text.
BIAS = -11.0

# Log-odds before any evidence: of a sentence with one candidate, and of the leak.
PRIOR_TERM, PRIOR_LEAK = -1.0, -4.0

# Examples that share one of these bands are taken for copies of each other.
DEDUP_MINHASH = MinHash(shingle_words=3, bands=12, band_size=4)

# A value's step grows while its slope keeps its sign, and shrinks when the sign turns.
FIRST_STEP = 0.1
LONGEST_STEP = 1.0
STEP_GROWTH = 1.2
STEP_CUT = 0.5


class ToxicityModel(NamedTuple):
    """Term hashes with their weights, and the log-odds of the leak."""

    terms: np.ndarray
    weights: np.ndarray
    leak: float


class _TermBags(NamedTuple):
    """Which sentence holds which of a model's terms, and the documents' sentence offsets."""

    sentences: np.ndarray
    terms: np.ndarray
    offsets: np.ndarray


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    max_examples: int = 20_000,
    max_bytes: int = 64 << 20,
    steps: int = 150,
    shrinkage: float = 0.1,
    id_column: str = "doc_id",
    text: str = "text",
) -> ToxicityModel:
    """Fit the sentence model to document labels, on a bounded sample of labelled documents.

    ``max_examples`` and ``max_bytes`` bound the sample; see ``labelled_sample`` for null, repeated
    and conflicting labels. Near copies with the same label count once. ``shrinkage`` pulls all
    values towards their priors. Weights are never negative, so kind words can't hide an insult.
    Without toxic examples, scores are close to 0.
    """
    strings, targets = collect_labelled_sample(
        documents, labels, label, max_examples, max_bytes, id_column, text
    )
    return _fit(strings, targets, steps, shrinkage)


def score_toxicity(
    documents: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.3,
    text: str = "text",
) -> DataFrame:
    """Add ``score`` and the ``offending`` sentences, those that reach ``threshold`` on their own.

    Each has its ``score`` and its code points from ``start`` (0-based) up to ``end``. A null or
    empty text has none and scores little more than the leak. Nothing is shuffled.
    """
    context = documents.sparkSession.sparkContext
    shared = context.broadcast((pd.Index(model.terms), model.weights))
    leak = model.leak

    def score(strings: pa.Array) -> Columns:
        terms, weights = shared.value
        texts = TextBuffer.folded(strings)
        sentences = _split_sentences(texts)
        logits, hazards = _noisy_or(
            _build_term_bags(texts, sentences, terms), weights, leak
        )
        return -np.expm1(-hazards), _locate_toxic_spans(
            texts, sentences, _sigmoid(logits), threshold
        )

    return annotate(documents, sanitize_text(text), RESULT_SCHEMA, score)


def _split_sentences(texts: TextBuffer) -> Spans:
    after_mark = np.roll(texts.among(SENTENCE_TERMINATORS), 1)
    return texts.split_at(
        texts.among(b"\n") | (after_mark & texts.among(WHITESPACE_BYTES))
    )


def _build_term_bags(texts: TextBuffer, sentences: Spans, known: pd.Index) -> _TermBags:
    words = texts.terms()
    terms = known.get_indexer(texts.hashes(words))
    holders = np.searchsorted(sentences.ends, words.starts[terms >= 0])
    distinct = np.unique(holders << 32 | terms[terms >= 0])
    return _TermBags(distinct >> 32, distinct & 0xFFFFFFFF, sentences.offsets)


def _noisy_or(
    bags: _TermBags, weights: np.ndarray, leak: float
) -> tuple[np.ndarray, np.ndarray]:
    """Each sentence's log-odds, and each document's ``-log P(clean)``."""
    logits = BIAS + np.bincount(bags.sentences, weights[bags.terms], bags.offsets[-1])
    return logits, np.logaddexp(0, leak) + segment_sums(
        np.logaddexp(0, logits), bags.offsets
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-logits))


def _locate_toxic_spans(
    texts: TextBuffer, sentences: Spans, scores: np.ndarray, threshold: float
) -> pa.Array:
    found = np.flatnonzero((scores >= threshold) & (sentences.ends > sentences.starts))
    origins = texts.offsets[offsets_to_segment_ids(sentences.offsets)[found]]
    bounds = texts.characters(
        origins, np.stack([sentences.starts[found], sentences.ends[found]])
    )
    spans = pa.StructArray.from_arrays(
        [*bounds, scores[found]], ["start", "end", "score"]
    )
    return to_lists(spans, np.searchsorted(found, sentences.offsets))


def _fit(
    strings: pa.Array, targets: np.ndarray, steps: int, shrinkage: float
) -> ToxicityModel:
    """Maximise the penalised likelihood of the document labels by resilient propagation.

    Slopes fall by orders of magnitude as clean sentences are cleared, so only their signs are used.
    """
    originals = _near_dedup_mask(strings, targets)
    strings = strings.filter(originals)
    targets = targets[originals]
    terms = _select_candidate_terms(strings, targets)
    priors = np.append(np.full(len(terms), PRIOR_TERM - BIAS), PRIOR_LEAK)
    bags = _build_training_bags(strings, pd.Index(terms))
    owners = offsets_to_segment_ids(bags.offsets)
    values = priors.copy()
    stride = FIRST_STEP
    direction = 0
    for _ in range(steps):
        logits, hazards = _noisy_or(bags, values[:-1], values[-1])
        by_hazard = np.where(targets, np.exp(-hazards) / np.expm1(-hazards), 1)
        by_logit = by_hazard[owners] * _sigmoid(logits)
        by_term = np.bincount(bags.terms, by_logit[bags.sentences], len(terms))
        by_leak = by_hazard.sum() * _sigmoid(values[-1])
        slope = np.append(by_term, by_leak) + shrinkage * (values - priors)
        kept = slope * direction > 0
        turned = slope * direction < 0
        stride = np.minimum(stride * STEP_GROWTH**kept * STEP_CUT**turned, LONGEST_STEP)
        direction = np.where(turned, 0, np.sign(slope))
        values -= stride * direction
        values[:-1] = np.maximum(values[:-1], 0)
    return ToxicityModel(terms, values[:-1], float(values[-1]))


def _near_dedup_mask(strings: pa.Array, targets: np.ndarray) -> np.ndarray:
    """Which texts are no near copy of an earlier one with the same label.

    Copies are no further evidence. Counted, they would make every word of a toxic text look toxic.
    """
    buckets = [np.empty(0, np.int64)]
    buckets += [
        from_lists(DEDUP_MINHASH.sign(strings[part])[-1])[0]
        for part in iter_slices(strings)
    ]
    labelled = np.concatenate(buckets) ^ np.repeat(targets, DEDUP_MINHASH.bands)
    return ~pd.Index(labelled).duplicated().reshape(-1, DEDUP_MINHASH.bands).any(axis=1)


def _build_training_bags(strings: pa.Array, known: pd.Index) -> _TermBags:
    columns, before = [np.empty((3, 0), np.int64)], 0
    for part in iter_slices(strings):
        texts = TextBuffer.folded(strings[part])
        bags = _build_term_bags(texts, _split_sentences(texts), known)
        columns.append((bags.sentences + before, bags.terms, np.diff(bags.offsets)))
        before += bags.offsets[-1]
    sentences, terms, sizes = map(np.concatenate, zip(*columns))
    return _TermBags(sentences, terms, sizes_to_offsets(sizes))


def _select_candidate_terms(strings: pa.Array, targets: np.ndarray) -> np.ndarray:
    """The terms that toxic documents hold significantly more often than clean ones."""
    toxic, clean = (
        _compute_document_frequencies(strings.filter(targets == value))
        for value in (1, 0)
    )
    with_term = np.stack([toxic, clean.reindex(toxic.index, fill_value=0)])
    sizes = np.array([[targets.sum()], [len(targets) - targets.sum()]])
    observed = np.stack([with_term, sizes - with_term])
    expected = observed.sum(axis=1, keepdims=True) * sizes / max(len(targets), 1)
    ratios = np.divide(
        observed, expected, out=np.ones(observed.shape), where=observed > 0
    )
    evidence = 2 * (observed * np.log(ratios)).sum(axis=(0, 1)) * (ratios[0, 0] > 1)
    best = np.argsort(-evidence, kind="stable")[:MAX_TERMS]
    return toxic.index.to_numpy()[best[evidence[best] >= SIGNIFICANCE_THRESHOLD]]


def _compute_document_frequencies(strings: pa.Array) -> pd.Series:
    """In how many of the texts each term occurs, by hash."""
    found = [np.empty(0, np.uint64)]
    for part in iter_slices(strings):
        texts = TextBuffer.folded(strings[part])
        words = texts.terms()
        hashes = texts.hashes(words)
        found.append(
            hashes[
                ~pd.Index(
                    hashes ^ offsets_to_segment_ids(words.offsets).view("u8")
                ).duplicated()
            ]
        )
    terms, counts = np.unique(np.concatenate(found), return_counts=True)
    return pd.Series(counts, terms)
