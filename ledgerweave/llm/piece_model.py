"""Parse a SentencePiece model file and convert it for the tokenizers library."""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

from sentencepiece import SentencePieceProcessor
from tokenizers import Regex, Tokenizer, decoders, models, normalizers

SPACE_MARKER = "▁"

# Model type and piece type enums from the published SentencePiece protobuf schema.
UNIGRAM, BPE = 1, 2
NORMAL = 1
UNKNOWN = 2
CONTROL = 3
USER_DEFINED = 4
UNUSED = 5
BYTE = 6

# Field numbers of ModelProto, SentencePiece, TrainerSpec and NormalizerSpec, respectively.
PIECES, TRAINER, NORMALISER = 1, 2, 3
TEXT, SCORE, KIND = 1, 2, 3
MODEL_TYPE = 3
MARKER_AS_SUFFIX = 24
BYTE_FALLBACK = 35
UNKNOWN_SURFACE = 44
CHARACTER_MAP = 2
DUMMY_PREFIX = 3
SQUEEZE_SPACES = 4
ESCAPE_SPACES = 5

# Protobuf wire types.
VARINT, FIXED_64, DELIMITED, FIXED_32 = 0, 1, 2, 5


class Piece(NamedTuple):
    text: str
    score: float
    kind: int


class PieceModel(NamedTuple):
    """A parsed SentencePiece model. A piece's id is its index in ``pieces``."""

    serialised: bytes
    pieces: list[Piece]
    model_type: int
    byte_fallback: bool
    unknown_surface: str
    character_map: bytes
    dummy_prefix: bool
    squeezes_spaces: bool

    @property
    def unknown_id(self) -> int:
        return [piece.kind for piece in self.pieces].index(UNKNOWN)

    @property
    def keeps_words_apart(self) -> bool:
        """True if no piece spans a word boundary."""
        return not any(
            re.search(f"[^{SPACE_MARKER}]{SPACE_MARKER}", piece.text)
            for piece in self.pieces
        )


def read_piece_model(path: str | Path) -> PieceModel:
    """Parse a local ``.model`` file. The model is shipped to the executors with the job."""
    return parse_piece_model(Path(path).read_bytes())


def parse_piece_model(model_proto: bytes) -> PieceModel:
    """Parse a unigram or BPE model, raising ``ValueError`` if it can't be converted exactly."""
    pieces, specs = [], {TRAINER: {}, NORMALISER: {}}
    for field_number, message in _fields(model_proto):
        if field_number == PIECES:
            piece = dict(_fields(message))
            [score] = struct.unpack("<f", piece.get(SCORE, bytes(4)))
            pieces.append(Piece(piece[TEXT].decode(), score, piece.get(KIND, NORMAL)))
        elif field_number in specs:
            specs[field_number].update(_fields(message))
    trainer_spec = specs[TRAINER]
    normalizer_spec = specs[NORMALISER]
    if not pieces or trainer_spec.get(MODEL_TYPE, UNIGRAM) not in (UNIGRAM, BPE):
        raise ValueError("expected a unigram or BPE model")
    if trainer_spec.get(MARKER_AS_SUFFIX) or not normalizer_spec.get(
        ESCAPE_SPACES, True
    ):
        raise ValueError(
            "only models that mark spaces at the start of words are supported"
        )
    if any(piece.kind in (USER_DEFINED, UNUSED) for piece in pieces):
        raise ValueError("user-defined and unused pieces are not supported")
    return PieceModel(
        model_proto,
        pieces,
        model_type=trainer_spec.get(MODEL_TYPE, UNIGRAM),
        byte_fallback=bool(trainer_spec.get(BYTE_FALLBACK)),
        unknown_surface=trainer_spec.get(UNKNOWN_SURFACE, " ⁇ ".encode()).decode(),
        character_map=normalizer_spec.get(CHARACTER_MAP, b""),
        dummy_prefix=bool(normalizer_spec.get(DUMMY_PREFIX, True)),
        squeezes_spaces=bool(normalizer_spec.get(SQUEEZE_SPACES, True)),
    )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    position = 0
    while position < len(message):
        tag, position = _read_varint(message, position)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == VARINT:
            value, position = _read_varint(message, position)
        else:
            size = {FIXED_32: 4, FIXED_64: 8}.get(wire_type)
            if wire_type == DELIMITED:
                size, position = _read_varint(message, position)
            if size is None or position + size > len(message):
                raise ValueError("not a SentencePiece model")
            value = message[position : position + size]
            position = position + size
        yield field_number, value


def _read_varint(message: bytes, position: int) -> tuple[int, int]:
    value = 0
    for i, byte in enumerate(message[position : position + 10]):
        value |= (byte & 0x7F) << 7 * i
        if byte < 0x80:
            return value, position + i + 1
    raise ValueError("not a SentencePiece model")


def build_text_normaliser(model: PieceModel) -> normalizers.Normalizer | None:
    """Build the normalizer applied before spaces are escaped, or return ``None`` if it is a no-op."""
    steps = (
        [normalizers.Precompiled(model.character_map)] if model.character_map else []
    )
    if model.squeezes_spaces:
        steps.append(normalizers.Replace(Regex(" {2,}"), " "))
        steps.append(normalizers.Replace(Regex(rf"\A |[ {SPACE_MARKER}]+\z"), ""))
    return normalizers.Sequence(steps) if steps else None


def build_word_tokenizer(model: PieceModel) -> Tokenizer:
    """Build a tokenizer for fragments of a text that is already normalized and dummy-prefixed."""
    tokenizer = Tokenizer(
        _build_unigram_model(model)
        if model.model_type == UNIGRAM
        else _build_bpe_model(model)
    )
    tokenizer.normalizer = normalizers.Replace(" ", SPACE_MARKER)
    return tokenizer


def build_tokenizer(model: PieceModel) -> Tokenizer:
    """Build a complete ``Tokenizer`` that can be saved for tools that don't read ``.model`` files."""
    tokenizer = build_word_tokenizer(model)
    text_normalizer = build_text_normaliser(model)
    normalizer_steps = [] if text_normalizer is None else [text_normalizer]
    decoder_steps = [
        decoders.Replace(SPACE_MARKER, " "),
        decoders.ByteFallback(),
        decoders.Fuse(),
    ]
    if model.dummy_prefix:
        normalizer_steps.append(normalizers.Prepend(" "))
        decoder_steps.append(decoders.Strip(" ", left=1))
    tokenizer.normalizer = normalizers.Sequence(
        [*normalizer_steps, tokenizer.normalizer]
    )
    tokenizer.decoder = decoders.Sequence(decoder_steps)
    return tokenizer


def build_word_processor(model: PieceModel) -> SentencePieceProcessor:
    """Build the sentencepiece library's equivalent of ``build_word_tokenizer``."""
    # Protobuf merges duplicate messages field by field, so appending these disables normalization.
    disabled_fields = [
        CHARACTER_MAP << 3 | DELIMITED,
        0,
        DUMMY_PREFIX << 3,
        0,
        SQUEEZE_SPACES << 3,
        0,
    ]
    override = bytes(
        [NORMALISER << 3 | DELIMITED, len(disabled_fields), *disabled_fields]
    )
    return SentencePieceProcessor(model_proto=model.serialised + override)


def _build_unigram_model(model: PieceModel) -> models.Model:
    """Build a unigram model, penalizing special pieces so that literal text never matches them."""
    max_length = max(len(piece.text) for piece in model.pieces)
    penalty_score = max_length * (min(piece.score for piece in model.pieces) - 1)
    vocab = [
        (text, score if kind == NORMAL else penalty_score)
        for text, score, kind in model.pieces
    ]
    return models.Unigram(vocab, model.unknown_id, model.byte_fallback)


def _build_bpe_model(model: PieceModel) -> models.Model:
    """Build a BPE model, deriving the merges from the vocabulary since the file lists none.

    Any two pieces that form another piece can merge, ranked by that piece's score. SentencePiece
    breaks ties by merging leftmost first. Ranking longer left pieces higher has the same effect on
    runs of a single character, which is where trained models have such ties.
    """
    scores = {piece.text: piece.score for piece in model.pieces if piece.kind == NORMAL}
    splits = ((text[:i], text[i:]) for text in scores for i in range(1, len(text)))
    merges = [
        (left, right) for left, right in splits if left in scores and right in scores
    ]
    merges.sort(key=lambda pair: (-scores["".join(pair)], -len(pair[0])))
    return models.BPE(
        {piece.text: piece_id for piece_id, piece in enumerate(model.pieces)},
        merges,
        unk_token=model.pieces[model.unknown_id].text,
        fuse_unk=True,
        byte_fallback=model.byte_fallback,
    )
