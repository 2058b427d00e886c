"""Convert raw documents to token ids: filter by quality, deduplicate, decontaminate, encode.

Each stage takes ``(spark, docs, sf_dir)``, processes the full output of the previous stage, and
reads labels and the benchmark from the ``sf_dir`` directory. All stages but the last preserve the
input columns. Every column is nullable, null text is treated as empty, and empty input produces
empty output.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerweave.llm.decontamination import find_contamination
from ledgerweave.llm.frames import alias_passthrough_columns
from ledgerweave.llm.line_dedup import remove_shared_blocks
from ledgerweave.llm.near_duplicates import drop_near_duplicates
from ledgerweave.llm.pieces import encode_pieces
from ledgerweave.llm.quality import score_quality, train_quality_model
from ledgerweave.llm.queries import QUALITY_FOLD, QUALITY_THRESHOLD
from ledgerweave.llm.tables import load_default_piece_model, in_fold, read_corpus_table
from ledgerweave.plans.storage import discard, scratch_scope, store_with_cleanup
from ledgerweave.session import build_session


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the classifier scores below the quality threshold.

    Duplicate rows are kept or dropped together. If there are no labels, all rows are kept.
    """
    labels = read_corpus_table(spark, sf_dir, "labels").filter(~in_fold(*QUALITY_FOLD))
    model = train_quality_model(docs, labels)
    return _filter_by_operator(
        docs, lambda df: score_quality(df, model), F.col("score") >= QUALITY_THRESHOLD
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove blocks that appear in earlier documents, and drop documents left blank as a result.

    ``n_chars`` is updated for modified documents. Duplicate rows and rows whose text was already
    null or blank are kept.
    """

    def deduplicate_blocks(df: DataFrame) -> DataFrame:
        df = remove_shared_blocks(df)
        if "n_chars" not in df.columns:
            return df
        length = F.length("text").cast(df.schema["n_chars"].dataType)
        return df.withColumn(
            "n_chars", F.when(is_unchanged, F.col("n_chars")).otherwise(length)
        )

    is_unchanged = F.size("removed_blocks") == 0
    return _filter_by_operator(
        docs, deduplicate_blocks, is_unchanged | F.col("text").rlike(r"\S")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, the one with the smallest id, from each group of exact or near duplicates."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. An empty benchmark drops nothing."""
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    return _filter_by_operator(
        docs, lambda df: find_contamination(df, benchmark), ~F.col("contaminated")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with SentencePiece ``ids``, ``n_tokens`` and both validation results."""
    return encode_pieces(docs, load_default_piece_model()).drop("text")


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", remove_repeated_lines),
    ("minhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, materializing each result as Parquet on shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = store_with_cleanup(spark, partial(stage, spark, docs, sf_dir))
        discard(previous_docs)
    return docs


def _filter_by_operator(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame], condition: Column
) -> DataFrame:
    """Filter on an operator's output columns, whose names may collide with columns of ``docs``."""
    input_cols = [
        name for name in ("doc_id", "text", "n_chars") if name in docs.columns
    ]
    df, aliases = alias_passthrough_columns(
        docs, [F.col(name) for name in input_cols], without=input_cols
    )
    alias_iter = iter(aliases)
    output_cols = [
        name if name in input_cols else next(alias_iter) for name in docs.columns
    ]
    return operator(df).filter(condition).select(*output_cols).toDF(*docs.columns)


def main() -> None:
    parser = argparse.ArgumentParser(description="Turn raw documents into token ids.")
    parser.add_argument("corpus", help="folder of Parquet tables")
    parser.add_argument("output", help="a new folder for the result, as Parquet")
    args, spark = parser.parse_args(), build_session()
    with scratch_scope(spark):
        run(spark, args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
