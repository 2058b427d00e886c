"""SentencePiece encoding and decoding.

Encoding uses the tokenizers library and is validated against the sentencepiece library.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerweave.llm import piece_model
from ledgerweave.llm.arrays import from_binaries, from_lists, segment_sums, to_lists
from ledgerweave.llm.frames import Columns, annotate, sanitize_text
from ledgerweave.llm.piece_model import (
    BYTE,
    CONTROL,
    SPACE_MARKER,
    NORMAL,
    Piece,
    PieceModel,
)
from ledgerweave.llm.word_table import TEXT_BYTES, WordCache, split_words

ENCODED_SCHEMA = "ids array<int>, n_tokens long, parity boolean, round_trip boolean"


def encode_pieces(
    documents: DataFrame,
    model: PieceModel,
    num_threads: int = 2,
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each text in full and add ``ids`` (without BOS or EOS tokens) and ``n_tokens``.

    Each task batch-encodes uncached words on ``num_threads`` threads and validates them against
    the sentencepiece library. ``parity`` is true if both libraries agree on every word in the text.
    ``round_trip`` is true if decoding the ids reproduces the normalized text, which fails only for
    unknown characters and for the space marker itself. Names of special pieces are treated as
    ordinary text. A null or empty text has no ids and passes both checks. No shuffle is required.
    """
    encoders = piece_model.build_word_tokenizer(
        model
    ), piece_model.build_word_processor(model)
    encoders_broadcast = documents.sparkSession.sparkContext.broadcast(encoders)
    normalizer = piece_model.build_text_normaliser(model)
    decoder = _Decoder(model)
    add_prefix = model.dummy_prefix
    can_split_words = model.keeps_words_apart
    mismatched_words = set()

    def encode_words(words: list[str]) -> list[list[int]]:
        os.environ.update(
            TOKENIZERS_PARALLELISM="true", RAYON_NUM_THREADS=str(num_threads)
        )
        tokenizer, reference = encoders_broadcast.value
        ids = [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(words, add_special_tokens=False)
        ]
        if ids != (expected := reference.encode(words, num_threads=1)):
            mismatched_words.update(
                word for word, a, b in zip(words, ids, expected) if a != b
            )
        return ids

    cache = WordCache(encode_words)

    def encode_batch(strings: pa.Array) -> Columns:
        if normalizer is not None:
            strings = pa.array(
                map(normalizer.normalize_str, strings.to_pylist()), pa.string()
            )
        words = split_words(strings, add_prefix, can_split_words)
        ids, offsets = cache.look_up(words)
        is_mismatch = pc.is_in(
            words.values, pa.array(mismatched_words, words.values.type)
        )
        parity = segment_sums(np.asarray(is_mismatch), words.offsets.to_numpy()) == 0
        round_trip = pc.equal(decoder.decode(ids, offsets), strings)
        return to_lists(ids, offsets), np.diff(offsets), parity, round_trip

    return annotate(
        documents, sanitize_text(text_column), ENCODED_SCHEMA, encode_batch, TEXT_BYTES
    )


def decode_pieces(
    df: DataFrame,
    model: PieceModel,
    ids_column: str = "ids",
    output_column: str = "decoded",
) -> DataFrame:
    """Decode each array of piece ids into a new text column, matching the sentencepiece library.

    A null or empty array decodes to an empty string. Control pieces are skipped, each invalid
    UTF-8 byte becomes U+FFFD, and a null or out-of-range id is decoded as the unknown piece.
    """
    decoder = _Decoder(model)

    def decode_batch(id_lists: pa.ListArray) -> Columns:
        _, offsets = from_lists(id_lists)
        return [decoder.decode(id_lists.flatten().fill_null(-1).to_numpy(), offsets)]

    return annotate(
        df,
        F.col(ids_column).cast("array<long>"),
        f"`{output_column}` string",
        decode_batch,
    )


class _Decoder:
    """Decodes piece ids using a byte lookup table whose second half holds start-of-text variants."""

    def __init__(self, model: PieceModel):
        strip_leading_space = model.dummy_prefix or model.squeezes_spaces
        stripped_pieces = [
            piece._replace(text=piece.text.removeprefix(SPACE_MARKER))
            for piece in model.pieces
        ]
        pieces = model.pieces + (
            stripped_pieces if strip_leading_space else model.pieces
        )
        self._surfaces = pa.array(
            [_piece_to_bytes(piece, model) for piece in pieces], pa.large_binary()
        )
        self._size = len(model.pieces)
        self._unknown = model.unknown_id
        self._begins_text = np.array(
            [
                kind != CONTROL and not (model.squeezes_spaces and text == SPACE_MARKER)
                for text, _, kind in model.pieces
            ]
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        ids = np.where((ids >= 0) & (ids < self._size), ids, self._unknown)
        self._mark_openings(ids, offsets)
        data, piece_offsets = from_binaries(self._surfaces.take(ids))
        return pa.array(
            map(_decode_utf8, np.split(data, piece_offsets[offsets[1:-1]])), pa.string()
        )

    def _mark_openings(self, ids: np.ndarray, offsets: np.ndarray) -> None:
        positions, ends = offsets[:-1], offsets[1:]
        while len(positions):
            positions, ends = positions[positions < ends], ends[positions < ends]
            pending = ~self._begins_text[ids[positions]]
            ids[positions] += self._size
            positions = positions[pending] + 1
            ends = ends[pending]


def _piece_to_bytes(piece: Piece, model: PieceModel) -> bytes:
    if piece.kind == NORMAL:
        return piece.text.replace(SPACE_MARKER, " ").encode()
    if piece.kind == BYTE:
        return bytes([int(piece.text.strip("<>"), 16)])
    return b"" if piece.kind == CONTROL else model.unknown_surface.encode()


def _decode_utf8(data: np.ndarray) -> str:
    try:
        return str(data, "utf-8")
    except UnicodeDecodeError:
        return re.sub("[\udc80-\udcff]", "�", str(data, "utf-8", "surrogateescape"))
