"""Small test corpora. All words, insults and web pages are synthetic."""

from __future__ import annotations

import random
import re
import string

DOCUMENT_SCHEMA = "doc_id long, text string"

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = "ba co de fi gu ha jo ki lu me no pa ré si tö vu".split()
WORDS = [
    a + b + c
    for a in _SYLLABLES
    for b in _SYLLABLES
    for c in ("", "n", "st", "lighting")
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "one",
    " \t\x0b\x0c\r\n padded  words\r\n",
    "nul\x00byte and no-break\xa0space Ünïcödé 漢字 🙂🙂",
    "x" * 3_000,
    "same " * 50,
]


def tokenize_words(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_TO_LOWER if lower else {})
    )


def prose(rng: random.Random, num_words: int) -> str:
    return " ".join(rng.choices(WORDS, k=num_words))


def table(spark, rows, schema: str = DOCUMENT_SCHEMA, parts: int = 3):
    return spark.createDataFrame(list(rows), schema).coalesce(parts)


def make_documents(spark, texts, parts: int = 3):
    return table(spark, enumerate(texts), parts=parts)


def collect_sorted(df, key: str = "doc_id") -> list:
    return sorted(df.collect(), key=lambda row: (row[key] is None, row[key], str(row)))
