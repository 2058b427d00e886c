"""Validate the named queries on the sample corpus against SQL, brute force and held-out labels."""

import html
import re
import zlib
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

from ledgerweave.llm import queries
from ledgerweave.llm.__main__ import main
from ledgerweave.llm.tables import load_default_piece_model
from tests.comparing import assert_rows, collect_rows
from tests.llm.test_near_duplicates import reference_duplicate_groups

QUERIES = [
    queries.near_duplicates,
    queries.language_model_scores,
    queries.repetition_rules,
    queries.deduplicated_lines,
    queries.page_texts,
    queries.quality_scores,
    queries.piece_encodings,
    queries.toxicity_scores,
    queries.token_counts,
    queries.benchmark_overlaps,
]


@pytest.fixture(scope="module")
def result(spark, medium_ledger):
    def run_and_sort(query):
        table = query(spark, medium_ledger).toArrow()
        return table.sort_by(table.column_names[0])

    with ThreadPoolExecutor(5) as pool:
        futures = {query: pool.submit(run_and_sort, query) for query in QUERIES}
    return lambda query: futures[query].result()


@pytest.fixture(scope="module")
def given(medium_ledger):
    def read_sorted_table(name):
        table = pq.read_table(f"{medium_ledger}/{name}.parquet")
        return table.sort_by(table.column_names[0])

    return read_sorted_table


@pytest.fixture
def texts(given) -> list[str]:
    return given("documents")["text"].to_pylist()


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.language_model_scores, queries.UNIGRAM_SCORES_SQL),
        (queries.repetition_rules, queries.REPETITION_COUNTS_SQL),
    ],
    ids=["unigrams", "repetition"],
)
def test_counts_match_reference_sql(result, given, query, sql):
    expected = pa.table(
        duckdb.connect().register("documents", given("documents")).sql(sql)
    )
    actual = result(query).select(expected.column_names)
    assert actual.schema.types == expected.schema.types
    assert_rows(collect_rows(actual), collect_rows(expected))


def test_trigrams_predict_held_out_texts_better_than_unigrams(result):
    held_out = result(queries.language_model_scores).to_pandas().query("held_out")
    assert (held_out.score > held_out.base_score).mean() > 0.85


@pytest.mark.parametrize(
    "query, label, fold, accuracy",
    [
        (queries.quality_scores, "quality", queries.QUALITY_FOLD, 0.98),
        (queries.toxicity_scores, "toxic", queries.TOXICITY_FOLD, 0.92),
    ],
)
def test_classifiers_meet_accuracy_threshold_on_held_out_labels(
    result, given, query, label, fold, accuracy
):
    scores, (fold_index, num_folds) = result(query).to_pandas(), fold
    in_fold = [
        zlib.crc32(str(id_).encode()) % num_folds == fold_index for id_ in scores.doc_id
    ]
    assert scores.held_out.tolist() == in_fold
    held_out = scores[in_fold].merge(given("labels").to_pandas())
    assert (held_out.predicted == held_out[label]).mean() >= accuracy


def test_tokens_match_sentencepiece(result, texts):
    expected = SentencePieceProcessor(
        model_proto=load_default_piece_model().serialised
    ).encode(texts)
    assert result(queries.piece_encodings)["ids"].to_pylist() == expected
    assert [row[1:4] for row in collect_rows(result(queries.token_counts))] == [
        (len(text.encode()), len(ids), len(ids) > 4096)
        for text, ids in zip(texts, expected)
    ]


def test_near_duplicates_match_all_pairs_comparison(result, texts):
    expected = [
        (i, *group, i == group[1])
        for i, group in enumerate(reference_duplicate_groups(texts, 4))
    ]
    assert collect_rows(result(queries.near_duplicates)) == expected


def test_line_dedup_keeps_first_occurrences_and_removes_long_duplicates(result, texts):
    deduplicated = result(queries.deduplicated_lines)["text"].to_pylist()
    seen = set()
    for before, after in zip(texts, deduplicated, strict=True):
        input_lines, output_lines = (
            {line.strip() for line in text.split("\n")} for text in (before, after)
        )
        assert input_lines - output_lines <= seen and all(
            len(line) < 80 for line in output_lines & seen
        )
        seen |= input_lines


def test_page_texts_match_article_content(result, given):
    def extract_article(page):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    pages = [
        (id_, url, extract_article(page))
        for id_, url, page in collect_rows(given("pages"))
    ]
    assert collect_rows(result(queries.page_texts)) == [
        (*page, len(page[2])) for page in pages
    ]


def test_benchmark_overlaps_match_quoted_items(result, given, texts):
    items = [
        (id_, " ".join(text.split())) for id_, text in collect_rows(given("benchmark"))
    ]
    normalised_texts = (" ".join(text.split()) for text in texts)
    expected = [
        [id_ for id_, item in items if item in text] for text in normalised_texts
    ]
    assert result(queries.benchmark_overlaps)["item_ids"].to_pylist() == expected


def test_query_runs_from_command_line(spark, result, medium_ledger, tmp_path):
    main(["repetition_rules", medium_ledger, f"{tmp_path}/out"])
    assert_rows(
        spark.read.parquet(f"{tmp_path}/out"),
        collect_rows(result(queries.repetition_rules)),
    )
