"""Queries that run each text operator with its production settings, given ``(spark, folder)``.

Model training excludes one fold of the documents, which the results flag as ``held_out``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerweave.llm.decontamination import find_contamination
from ledgerweave.llm.extraction import infer_templates, extract_main_text
from ledgerweave.llm.line_dedup import remove_shared_blocks
from ledgerweave.llm.minhash import MinHash
from ledgerweave.llm.near_duplicates import near_duplicate_groups
from ledgerweave.llm.ngram_scoring import score_texts
from ledgerweave.llm.ngram_training import train_ngram_model
from ledgerweave.llm.pieces import encode_pieces
from ledgerweave.llm.quality import score_quality, train_quality_model
from ledgerweave.llm.repetition import is_repetitive, measure_repetition
from ledgerweave.llm.tables import load_default_piece_model, in_fold, read_corpus_table
from ledgerweave.llm.token_counts import count_tokens, longest_prefix_within
from ledgerweave.llm.toxicity import score_toxicity, train_toxicity_model

# Each pair is (held-out fold, number of folds).
LANGUAGE_FOLD = (2, 7)
QUALITY_FOLD = (1, 3)
TOXICITY_FOLD = (2, 4)

QUALITY_THRESHOLD, TOXICITY_THRESHOLD = 0.5, 0.3
FEWEST_WORDS, MOST_REPEATED_PERCENT = 20, 30
TOKEN_LIMIT = 4096


def _texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_corpus_table(spark, folder, "documents").select("doc_id", "text")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under trigram and add-one unigram models."""
    documents = _texts(spark, folder).withColumn("held_out", in_fold(*LANGUAGE_FOLD))
    model = train_ngram_model(documents.filter("NOT held_out"))
    return score_texts(documents, model).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(model.vocabulary.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        F.pow(10, -F.col("score") / F.col("n_tokens")).alias("perplexity"),
    )


UNIGRAM_SCORES_SQL = r"""
WITH checksums AS (
    SELECT *, xor(4294967295, list_reduce(
        flatten([[ascii(digit)::BIGINT >> bit FOR bit IN range(8)]
                 FOR digit IN string_split(doc_id::VARCHAR, '')]),
        lambda crc, next: xor(crc >> 1, (xor(crc, next) & 1) * 3988292384), 4294967295)) AS crc32
    FROM documents
), tokens AS (
    SELECT doc_id, crc32 % 7 = 2 AS held_out,
           unnest(list_append(regexp_extract_all(
               translate(coalesce(text, ''),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+'), ' ')) AS token
    FROM checksums
), counts AS (SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known,
       (SELECT sum(seen)::BIGINT FROM counts) AS train_tokens,
       sum(log10((coalesce(seen, 0) + 1) / (SELECT sum(seen) + count(*) + 1 FROM counts)))
           AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY doc_id, held_out
"""


def repetition_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes length and repetition filters."""
    metrics = measure_repetition(_texts(spark, folder))
    n_words = F.col("n_words")
    n_repeated = F.col("repeated_words_8")
    base_failed = (n_words < FEWEST_WORDS) | (
        100 * n_repeated > MOST_REPEATED_PERCENT * n_words
    )
    return metrics.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        n_repeated.alias("n_repeat_words"),
        base_failed.alias("base_failed"),
        (~base_failed & ~is_repetitive()).alias("kept"),
        "dup_line_chars",
        metrics.colRegex("`duplicate_chars_.*`"),
    )


REPETITION_COUNTS_SQL = r"""
WITH parts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
           len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
           list_filter(string_split(coalesce(text, ''), chr(10)),
                       lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), windows AS (
    SELECT doc_id, start, count(*) OVER (PARTITION BY doc_id, words[start:start + 7]) AS seen
    FROM parts, unnest(range(1, len(words) - 6)) AS starts(start)
), covered AS (
    SELECT doc_id, count(DISTINCT start + step) AS repeated
    FROM windows, range(8) AS steps(step) WHERE seen > 1 GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
       coalesce(length(array_to_string(words, '')), 0) AS word_chars, n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(repeated, 0) AS n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM parts LEFT JOIN covered USING (doc_id)
"""


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove blocks of lines that appear in earlier documents, and report what was removed."""
    return remove_shared_blocks(_texts(spark, folder))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    pages = read_corpus_table(spark, folder, "pages").select("page_id", "url", "html")
    extracted = extract_main_text(pages, infer_templates(pages))
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being high quality and its predicted label."""
    documents = _texts(spark, folder)
    held_out = in_fold(*QUALITY_FOLD)
    labels = read_corpus_table(spark, folder, "labels").filter(~held_out)
    scored = score_quality(documents, train_quality_model(documents, labels))
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def piece_encodings(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's piece ids with the sentencepiece parity and round-trip check results."""
    return encode_pieces(
        _texts(spark, folder), load_default_piece_model(tokenizer_dir)
    ).drop("text")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label and flagged sentences."""
    documents = _texts(spark, folder)
    held_out = in_fold(*TOXICITY_FOLD)
    labels = read_corpus_table(spark, folder, "labels").filter(~held_out)
    scored = score_toxicity(
        documents, train_toxicity_model(documents, labels), TOXICITY_THRESHOLD
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "offending"
    )


def token_counts(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and how many characters fit the token limit."""
    return count_tokens(
        _texts(spark, folder), load_default_piece_model(tokenizer_dir)
    ).select(
        "doc_id",
        F.zeroifnull(F.octet_length("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
        longest_prefix_within(TOKEN_LIMIT).alias("chars_within_limit"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicates by four-word shingles and flag each group's canonical document."""
    groups = near_duplicate_groups(_texts(spark, folder), MinHash(shingle_words=4))
    is_canonical = F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")
    return groups.select("doc_id", "n_shingles", "component_id", is_canonical)


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Check each document for benchmark contamination, reporting matched passages and positions."""
    benchmark = read_corpus_table(spark, folder, "benchmark")
    return find_contamination(_texts(spark, folder), benchmark).drop("text")
