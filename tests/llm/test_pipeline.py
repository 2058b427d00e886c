import random

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from ledgerweave.llm.tables import load_default_piece_model
from tests.llm.corpora import EDGE_CASE_TEXTS, prose, table
from tests.runs import check_concurrently

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, n_chars long, score string, contaminated string"


def make_document_row(doc_id: int | None, text: str | None) -> tuple:
    return doc_id, text, None, None if text is None else len(text), "mine", "mine too"


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Write a corpus with one defect per stage and return its directory and the expected texts."""
    rng = random.Random(1)
    clean_texts = {n: f"{prose(rng, 60)}\n{prose(rng, 40)}" for n in range(60)}
    benchmark_item = prose(rng, 25)
    unique_line = prose(rng, 50)
    low_quality_texts = {
        n: prose(rng, 60).upper().replace(" ", "### ") for n in range(60, 90)
    }
    defective_texts = {
        90: clean_texts[0],
        91: f"{unique_line}\n{clean_texts[1].splitlines()[0]}",
        92: f"new {clean_texts[2]} new",
        93: f"{prose(rng, 30)} {benchmark_item} {prose(rng, 30)}",
    }
    rows = [
        make_document_row(*document)
        for document in (clean_texts | low_quality_texts | defective_texts).items()
    ]
    tables = {
        "documents": table(spark, rows + rows[3:4] * 40, DOCUMENT_SCHEMA),
        "labels": table(
            spark, [(n, int(n < 60)) for n in range(80)], "doc_id long, quality int"
        ),
        "benchmark": table(spark, [(0, benchmark_item)], "item_id long, text string"),
    }
    data_dir = tmp_path_factory.mktemp("corpus")
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir), clean_texts | {91: unique_line}


def test_pipeline_removes_defects_and_encodes_remaining_documents(spark, corpus):
    data_dir, expected = corpus
    tokenizer = SentencePieceProcessor(
        model_proto=load_default_piece_model().serialised
    )
    rows = corpus_pipeline.run(spark, data_dir).collect()
    assert sorted(
        (row.doc_id, tokenizer.decode(row.ids), row.n_chars) for row in rows
    ) == [(doc_id, text, len(text)) for doc_id, text in expected.items()]
    assert {(row.score, row.contaminated) for row in rows} == {("mine", "mine too")}


def test_stages_handle_edge_cases_and_empty_input_and_preserve_schema(spark, corpus):
    data_dir, clean_texts = corpus
    texts = [*EDGE_CASE_TEXTS, prose(random.Random(2), 90_000)]
    edge_case_rows = [
        make_document_row(*pair)
        for pair in [*enumerate(texts, 100), (None, None), *clean_texts.items()]
    ] * 2

    def check_stage(case):
        stage, rows = case
        docs_df = table(spark, rows, DOCUMENT_SCHEMA)
        result_df = stage(spark, docs_df, data_dir)
        assert stage is corpus_pipeline.encode or result_df.dtypes == docs_df.dtypes
        output_ids = {row.doc_id for row in result_df.collect()}
        assert output_ids >= clean_texts.keys() if rows else not output_ids

    cases = [
        (stage, rows)
        for _, stage in corpus_pipeline.STAGES
        for rows in (edge_case_rows, [])
    ]
    check_concurrently(spark, check_stage, cases)
