"""Test every operator on nulls, duplicates, long texts, column name collisions and empty input."""

import random
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from ledgerweave.llm.decontamination import find_contamination
from ledgerweave.llm.extraction import infer_templates, extract_main_text
from ledgerweave.llm.line_dedup import remove_shared_blocks
from ledgerweave.llm.near_duplicates import near_duplicate_groups
from ledgerweave.llm.ngram_scoring import score_texts
from ledgerweave.llm.ngram_training import train_ngram_model
from ledgerweave.llm.pieces import encode_pieces
from ledgerweave.llm.quality import score_quality, train_quality_model
from ledgerweave.llm.repetition import measure_repetition
from ledgerweave.llm.tables import load_default_piece_model
from ledgerweave.llm.token_counts import count_tokens
from ledgerweave.llm.toxicity import score_toxicity, train_toxicity_model
from tests.llm.corpora import EDGE_CASE_TEXTS, prose, table

INTERNAL_COLUMN_NAMES = (
    "id version source row node host page blocks first _shard carried_0 a.b".split()
)


def make_labels(docs):
    return docs.selectExpr(
        "doc_id", "int(doc_id % 2) AS quality", "int(doc_id % 2) AS toxic"
    )


def extract(docs):
    pages_df = docs.withColumns({"html": F.col("text"), "url": F.lit("//example.org")})
    return extract_main_text(pages_df, infer_templates(pages_df))


# Operators under test, each keyed by one of the columns it adds.
OPERATORS = {
    "n_known": lambda docs: score_texts(docs, train_ngram_model(docs)),
    "n_words": measure_repetition,
    "removed_chars": remove_shared_blocks,
    "url": extract,
    "score": lambda docs: score_quality(
        docs, train_quality_model(docs, make_labels(docs))
    ),
    "ids": lambda docs: encode_pieces(docs, load_default_piece_model()),
    "offending": lambda docs: score_toxicity(
        docs, train_toxicity_model(docs, make_labels(docs))
    ),
    "n_tokens": lambda docs: count_tokens(docs, load_default_piece_model()),
    "n_shingles": near_duplicate_groups,
    "overlaps": lambda docs: find_contamination(
        docs, docs.withColumnRenamed("doc_id", "item_id")
    ),
}

LONG_TEXT = prose(random.Random(1), 90_000)
ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (20, LONG_TEXT),
    (20, "same id"),
    (None, "no id"),
    (None, None),
] * 2


@pytest.fixture(scope="module")
def results(spark):
    def run_operator(added, rows):
        extra_cols = [
            F.lit(name).alias(name) for name in [*INTERNAL_COLUMN_NAMES, added.upper()]
        ]
        docs = table(spark, rows).select(
            "*", *extra_cols, F.lit(None).cast("int").alias("lang")
        )
        result_df = OPERATORS[added](docs)
        return result_df.dtypes, result_df.collect()

    with ThreadPoolExecutor(5) as pool:
        return {
            added: [pool.submit(run_operator, added, rows) for rows in (ROWS, [])]
            for added in OPERATORS
        }


@pytest.mark.parametrize("added", OPERATORS)
def test_returns_one_row_per_input_row_and_preserves_columns(results, added):
    dtypes, rows = results[added][0].result()
    assert [name for name, _ in dtypes if name.lower() == added] == [added]
    assert Counter(row.doc_id for row in rows) == Counter(doc_id for doc_id, _ in ROWS)
    assert set(Counter(map(repr, rows)).values()) == {2}
    for row in rows:
        assert [row[name] for name in INTERNAL_COLUMN_NAMES] == INTERNAL_COLUMN_NAMES
        assert row.lang is None and row[added] is not None


@pytest.mark.parametrize("added", OPERATORS)
def test_empty_input_returns_empty_output_with_same_schema(results, added):
    (dtypes, _), empty_result = (future.result() for future in results[added])
    assert empty_result == (dtypes, [])
