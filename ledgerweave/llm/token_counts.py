"""Exact BPE token counts for every prefix of a text, computed by dynamic programming.

Splitting a BPE encoding at a token boundary gives the encodings of both parts. A prefix therefore
encodes as a shorter prefix plus one token, and exactly one candidate for that token is valid: the
one that keeps its boundary with the shorter prefix's last token when the pair is encoded in
isolation. Storing the last token and count of each prefix is thus enough to compute the next.
"""

from __future__ import annotations

from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerweave.llm.arrays import sizes_to_offsets, segment_sums, to_lists
from ledgerweave.llm.frames import Columns, annotate, sanitize_text
from ledgerweave.llm.piece_model import (
    BPE,
    SPACE_MARKER,
    NORMAL,
    PieceModel,
    build_word_processor,
)
from ledgerweave.llm.word_table import TEXT_BYTES, WordCache, split_words

PREFIX_COUNTS_COLUMN = "prefix_tokens"
PAIR_CACHE_SIZE = 1_000_000

# Sentinel for the previous token at the start of a word or after a byte-fallback character.
NO_TOKEN = ""


def count_tokens(
    documents: DataFrame, model: PieceModel, text: str = "text"
) -> DataFrame:
    """Add ``n_tokens`` and ``prefix_tokens``, an array of token counts by prefix length in code points.

    Each count equals that of encoding the prefix alone, without BOS or EOS tokens. A null or empty
    text has 0 tokens and the array ``[0]``. No shuffle is required. Raises ``ValueError`` unless
    the model is BPE with byte fallback and does not normalise text.
    """
    vocab = {
        piece.replace(SPACE_MARKER, " ")
        for piece, _, piece_type in model.pieces
        if piece_type == NORMAL
    }
    if (
        model.model_type != BPE
        or not model.byte_fallback
        or not set("".join(vocab)) <= vocab
    ):
        raise ValueError("prefix counts need a BPE model with byte fallback")
    if model.character_map or model.squeezes_spaces:
        raise ValueError("prefix counts need a model that does not normalise texts")
    tokenizer_broadcast = documents.sparkSession.sparkContext.broadcast(
        (vocab, build_word_processor(model))
    )
    word_cache = WordCache(
        _PrefixCounter(tokenizer_broadcast, max(map(len, vocab))).steps
    )
    dummy_prefix = model.dummy_prefix
    split_by_whitespace = model.keeps_words_apart

    def count_batch(strings: pa.Array) -> Columns:
        deltas, offsets = word_cache.look_up(
            split_words(strings, dummy_prefix, split_by_whitespace)
        )
        # Use the dummy prefix's entry for the empty prefix, or insert a placeholder if there is none.
        needs_padding = (np.diff(offsets) == 0) | (not dummy_prefix)
        deltas = np.insert(deltas, offsets[:-1][needs_padding], 0)
        offsets = offsets + sizes_to_offsets(needs_padding)
        totals = segment_sums(deltas, offsets)
        deltas[offsets[1:-1]] -= totals[:-1]
        prefix_counts = np.cumsum(deltas, dtype=np.int32)
        prefix_counts[offsets[:-1]] = 0
        return totals, to_lists(prefix_counts, offsets)

    schema = f"n_tokens long, {PREFIX_COUNTS_COLUMN} array<int>"
    return annotate(documents, sanitize_text(text), schema, count_batch, TEXT_BYTES)


def tokens_in_prefix(
    prefix_length: Column | int, counts_column: str = PREFIX_COUNTS_COLUMN
) -> Column:
    """Return the token count of the first ``prefix_length`` code points, clamped to the text length."""
    return F.get(
        counts_column,
        F.greatest(F.least(F.lit(prefix_length), F.size(counts_column) - 1), F.lit(0)),
    )


def longest_prefix_within(
    budget: Column | int, counts_column: str = PREFIX_COUNTS_COLUMN
) -> Column:
    """Return the length in code points of the longest prefix with at most ``budget`` tokens.

    A longer prefix can have fewer tokens, so the array is searched from the end.
    """
    within_budget = F.transform(counts_column, lambda count: count <= budget)
    last_valid_index = F.size(counts_column) - F.array_position(
        F.reverse(within_budget), True
    )
    full_text_case = F.when(
        F.element_at(counts_column, -1) <= budget, F.size(counts_column) - 1
    )
    return full_text_case.when(F.lit(budget) < 0, 0).otherwise(last_valid_index)


def truncate_to_token_budget(
    budget: Column | int, text: str = "text", counts_column: str = PREFIX_COUNTS_COLUMN
) -> Column:
    """Return the longest prefix of the text that encodes to at most ``budget`` tokens."""
    return F.left(text, longest_prefix_within(budget, counts_column).cast("int"))


class _PrefixCounter:
    def __init__(self, tokenizer_broadcast: Broadcast, max_piece_length: int):
        self._shared = tokenizer_broadcast
        self._longest_piece = max_piece_length
        self._stays_apart: dict[tuple[str, str], bool] = {}

    def steps(self, words: list[str]) -> list[list[int]]:
        """Return per-character token count deltas, reusing prefixes shared by consecutive words."""
        vocab, _ = self._shared.value
        pair_cache = self._stays_apart
        max_piece_length = self._longest_piece
        last_tokens = [NO_TOKEN]
        counts = [0]
        deltas = [0]
        previous_word = ""
        result = []
        for word in words:
            word = word.replace(SPACE_MARKER, " ")
            num_reused = len(commonprefix((previous_word, word))) + 1
            del last_tokens[num_reused:], counts[num_reused:], deltas[num_reused:]
            for end in range(num_reused, len(word) + 1):
                for start in range(
                    end - 1,
                    end - max_piece_length - 1 if end > max_piece_length else -1,
                    -1,
                ):
                    token = word[start:end]
                    if token in vocab:
                        is_valid = pair_cache.get((last_tokens[start], token))
                        if is_valid or (
                            is_valid is None
                            and self._try_pair(last_tokens[start], token)
                        ):
                            count = counts[start] + 1
                            break
                else:
                    token = NO_TOKEN
                    count = counts[-1] + len(word[end - 1].encode())
                deltas.append(count - counts[-1])
                counts.append(count)
                last_tokens.append(token)
            result.append(deltas[1:])
            previous_word = word
        return result

    def _try_pair(self, left: str, right: str) -> bool:
        if len(self._stays_apart) >= PAIR_CACHE_SIZE:
            self._stays_apart.clear()
        _, processor = self._shared.value
        *leading_tokens, last_token = processor.encode(left + right, out_type=str)
        is_valid = len(leading_tokens) == bool(left) and len(last_token) == len(right)
        self._stays_apart[left, right] = is_valid
        return is_valid
