"""Helpers for reading corpus tables, assigning holdout folds and loading the tokenizer model."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerweave.llm.piece_model import PieceModel, read_piece_model
from ledgerweave.sources.tables import table_path

PIECE_MODEL_FILE = "piece_bpe_32k.model"


def read_corpus_table(
    spark: SparkSession, corpus_dir: str, table_name: str
) -> DataFrame:
    """Read all columns of the ``documents``, ``labels``, ``pages`` or ``benchmark`` table."""
    return spark.read.parquet(table_path(corpus_dir, table_name))


def in_fold(fold: int, num_folds: int) -> Column:
    """Return a predicate for fold membership by CRC32 of ``doc_id``. Null IDs match no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def load_default_piece_model(tokenizer_dir: str | None = None) -> PieceModel:
    """Load the tokenizer from ``tokenizer_dir``, falling back to ``$TOKENIZER_DIR``."""
    model_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return read_piece_model(os.path.join(model_dir, PIECE_MODEL_FILE))
