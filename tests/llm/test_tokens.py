import random
import struct

import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from ledgerweave.llm import piece_model as spec
from ledgerweave.llm.pieces import decode_pieces, encode_pieces
from ledgerweave.llm.tables import load_default_piece_model
from ledgerweave.llm.token_counts import (
    count_tokens,
    tokens_in_prefix,
    truncate_to_token_budget,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    collect_sorted,
    prose,
    table,
)


@pytest.fixture(scope="module")
def model():
    return load_default_piece_model()


@pytest.fixture(scope="module")
def original(model):
    return SentencePieceProcessor(model_proto=model.serialised)


def make_edge_case_texts() -> list[str | None]:
    rng = random.Random(1)
    fragments = [
        *"ab e\n\t.=é漢🙂ꙮ1ﬁ",
        "  ",
        " " * 13,
        "the",
        "<s>",
        "<0x41>",
        "<unk>",
        ");\r",
    ]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(300)
    ]
    whitespace_texts = [
        f"{prefix}{' ' * count}x" for prefix in ("", "a") for count in range(50)
    ]
    return (
        [text for text in EDGE_CASE_TEXTS if len(text or "") < 300]
        + random_texts
        + whitespace_texts
    )


def field(field_number: int, value: int | float | bytes) -> bytes:
    def encode_varint(n):
        return bytes([n]) if n < 128 else bytes([n & 127 | 128]) + encode_varint(n >> 7)

    if isinstance(value, float):
        return encode_varint(field_number << 3 | spec.FIXED_32) + struct.pack(
            "<f", value
        )
    if isinstance(value, bytes):
        return (
            encode_varint(field_number << 3 | spec.DELIMITED)
            + encode_varint(len(value))
            + value
        )
    return encode_varint(field_number << 3) + encode_varint(value)


def build_serialized_unigram_model(byte_fallback: bool) -> bytes:
    """Build a serialized unigram model with synthetic scores and NFKC normalization."""
    rng = random.Random(2)
    pieces = [
        ("<unk>", 0.0, spec.UNKNOWN),
        ("<s>", 0.0, spec.CONTROL),
        ("</s>", 0.0, spec.CONTROL),
    ]
    pieces += [
        (f"<0x{byte:02X}>", 0.0, spec.BYTE) for byte in range(256 * byte_fallback)
    ]
    vocabulary = [
        *"▁abethfi.<>sunk0x41",
        "▁a",
        "ab",
        "ba",
        "▁the",
        "he",
        "▁t",
        "fi",
        "e.",
    ]
    pieces += [(text, rng.uniform(-9, -2), spec.NORMAL) for text in vocabulary]
    serialized_pieces = (
        field(spec.TEXT, text.encode())
        + field(spec.SCORE, score)
        + field(spec.KIND, kind)
        for text, score, kind in pieces
    )
    trainer_spec = field(spec.MODEL_TYPE, spec.UNIGRAM) + field(
        spec.BYTE_FALLBACK, int(byte_fallback)
    )
    normalizer_options = dict(
        add_dummy_prefix=True, escape_whitespaces=True, remove_extra_whitespaces=True
    )
    normalizer = SentencePieceNormalizer(rule_name="nmt_nfkc", **normalizer_options)
    return (
        b"".join(field(spec.PIECES, piece) for piece in serialized_pieces)
        + field(spec.TRAINER, trainer_spec)
        + field(spec.NORMALISER, normalizer.serialized_normalizer_spec())
    )


def test_encoding_matches_sentencepiece_and_round_trips(spark, model, original):
    texts = [*make_edge_case_texts(), prose(random.Random(3), 700_000), "ab" * 30_000]
    rows = collect_sorted(
        decode_pieces(encode_pieces(make_documents(spark, texts), model), model)
    )
    assert [row.ids for row in rows] == original.encode([text or "" for text in texts])
    assert [row.decoded for row in rows] == [text or "" for text in texts]
    assert all(
        row.parity and row.round_trip and row.n_tokens == len(row.ids) for row in rows
    )


def test_whitespace_marker_encodes_as_space_and_flags_failed_round_trip(
    spark, model, original
):
    [row] = encode_pieces(make_documents(spark, ["a▁ b▁▁c"]), model).collect()
    assert (row.ids, row.parity, row.round_trip) == (
        original.encode(row.text),
        True,
        False,
    )


def test_parity_check_detects_tokenizer_mismatch(spark, model):
    pieces = [
        p._replace(kind=spec.CONTROL) if p.text == "▁the" else p for p in model.pieces
    ]
    corpus_df = make_documents(spark, ["in the end", "at last"])
    encoded_df = encode_pieces(corpus_df, model._replace(pieces=pieces))
    assert [row.parity for row in collect_sorted(encoded_df)] == [False, True]


@pytest.mark.parametrize("byte_fallback", [True, False])
def test_rebuilds_unigram_model_and_normalizer(spark, byte_fallback):
    model = spec.parse_piece_model(build_serialized_unigram_model(byte_fallback))
    texts = make_edge_case_texts()
    original = SentencePieceProcessor(model_proto=model.serialised)
    expected = original.encode([text or "" for text in texts])
    rows = collect_sorted(
        decode_pieces(encode_pieces(make_documents(spark, texts), model), model)
    )
    assert [row.ids for row in rows] == expected
    assert [row.decoded for row in rows] == [original.decode(ids) for ids in expected]
    with pytest.raises(ValueError, match="BPE"):
        count_tokens(make_documents(spark, texts), model)


def test_exported_tokenizer_matches_sentencepiece_on_full_texts(model, original):
    tokenizer = spec.build_tokenizer(model)
    for text in filter(None, make_edge_case_texts()):
        assert tokenizer.encode(text).ids == original.encode(text)
        assert tokenizer.decode(original.encode(text)) == text


def test_decodes_special_null_and_out_of_range_ids(spark, model, original):
    lead_byte_id = original.piece_to_id("<0xE2>")
    word_id = original.piece_to_id("▁the")
    valid_ids = [
        [1, word_id, word_id, 2],
        [lead_byte_id, lead_byte_id, word_id],
        [0, word_id],
        [],
    ]
    ids_df = table(
        spark,
        enumerate([*valid_ids, None, [None], [-5], [10**6]]),
        "n int, ids array<int>",
    )
    decoded = [row.decoded for row in collect_sorted(decode_pieces(ids_df, model), "n")]
    assert decoded == [
        *map(original.decode, valid_ids),
        "",
        *[original.decode([0])] * 3,
    ]


@pytest.mark.parametrize("content", [b"", b"\x0a\x7f", b"\xff"])
def test_rejects_invalid_model_files(content):
    with pytest.raises(ValueError):
        spec.parse_piece_model(content)


def test_prefix_token_counts_match_independent_encoding(spark, model, original):
    texts = [
        *make_edge_case_texts(),
        "a▁ b▁▁c",
        prose(random.Random(4), 150),
        "internationalisation" * 9,
    ]
    counts_df = count_tokens(make_documents(spark, texts), model).withColumns(
        {"cut": truncate_to_token_budget(6), "first_ten": tokens_in_prefix(10)}
    )
    for row in counts_df.collect():
        text = row.text or ""
        expected = [len(original.encode(text[:end])) for end in range(len(text) + 1)]
        max_prefix_length = max(end for end, count in enumerate(expected) if count <= 6)
        assert (row.prefix_tokens, row.n_tokens) == (expected, expected[-1])
        assert (row.cut or "", row.first_ten) == (
            text[:max_prefix_length],
            expected[:11][-1],
        )


def test_counts_long_texts_and_words_without_truncation(spark, model, original):
    texts = [prose(random.Random(5), 700_000), "ab" * 30_000]
    rows = collect_sorted(
        count_tokens(make_documents(spark, texts, 1), model).select(
            "doc_id", "n_tokens"
        )
    )
    assert [row.n_tokens for row in rows] == [
        len(ids) for ids in original.encode(texts)
    ]
