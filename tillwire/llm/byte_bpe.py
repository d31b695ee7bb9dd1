"""Byte-level BPE tokenization, using a sentencepiece model built directly from a ranks file.

sentencepiece merges characters rather than bytes, so each byte is mapped to a unique character. It always merges the
pair whose result scores highest, so a piece's score is its negated rank. With normalization disabled, the token ids
match those of any byte-level BPE with the same ranks. Encoding and decoding are column functions and need no shuffle.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Callable, Mapping
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from sentencepiece import SentencePieceProcessor
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from tillwire.llm.texts import (
    WHITESPACE,
    chunked_udf,
    concat_ranges,
    pack,
    unpack,
    sanitize_text,
)
from tillwire.llm.word_cache import TOKEN_ID_DTYPE, WordCache

# Matches contractions, letters, numbers, other symbols and whitespace. Tokens never span two matches.
PRE_TOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Map byte b to U+0100 + b, so that no piece contains whitespace or a control character.
_BYTE_TO_UNICODE = {byte: 0x100 + byte for byte in range(256)}
_UNICODE_TO_BYTE = {code_point: byte for byte, code_point in _BYTE_TO_UNICODE.items()}

# Lookup tables: whether a byte is ASCII whitespace, and whether it never occurs in the UTF-8 encoding of any
# whitespace character (the highest is U+3000).
_IS_WHITESPACE = np.isin(range(256), list(WHITESPACE.encode()))
_IS_NON_WHITESPACE = ~np.isin(
    range(256), list("".join(filter(str.isspace, map(chr, range(0x3001)))).encode())
)

# Field numbers and enum values of sentencepiece_model.proto.
_PIECES, _TRAINER_SPEC, _NORMALIZER_SPEC = 1, 2, 3
_PIECE_TEXT = 1
_PIECE_SCORE = 2
_PIECE_TYPE = 3
_UNKNOWN_PIECE = 2
_MODEL_TYPE, _BPE_MODEL = 3, 2
_NORMALIZER_NAME = 1
_ADD_DUMMY_PREFIX = 3
_REMOVE_EXTRA_WHITESPACES = 4
_ESCAPE_WHITESPACES = 5


def _encode_varint(number: int) -> bytes:
    return (
        bytes([number])
        if number < 0x80
        else bytes([number & 0x7F | 0x80]) + _encode_varint(number >> 7)
    )


def _encode_protobuf_field(field_number: int, value: int | float | bytes) -> bytes:
    """Encode a single field in the protobuf wire format."""
    if isinstance(value, bytes):
        return (
            _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value
        )
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3) + _encode_varint(value)


def _token_to_unicode(token: bytes) -> str:
    return token.decode("latin-1").translate(_BYTE_TO_UNICODE)


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a vocabulary from a file with one base64-encoded token and its rank per line."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}


def serialize_model(ranks: Mapping[bytes, int]) -> bytes:
    """Serialize a vocabulary as a sentencepiece model whose token ids equal the ranks.

    Every multi-byte token must be a merge of two other tokens.

    Raises:
        ValueError: if the ranks are not contiguous from 0 or any single-byte token is missing.
    """
    if sorted(ranks.values()) != list(range(len(ranks))) or any(
        bytes([byte]) not in ranks for byte in range(256)
    ):
        raise ValueError(
            "ranks must count from 0 without gaps and include all 256 single bytes"
        )
    pieces = [
        _encode_protobuf_field(_PIECE_TEXT, _token_to_unicode(token).encode())
        + _encode_protobuf_field(_PIECE_SCORE, -float(rank))
        for rank, token in enumerate(sorted(ranks, key=ranks.get))
    ]
    # The format requires an unknown piece, although no input can produce it.
    pieces.append(
        _encode_protobuf_field(_PIECE_TEXT, b"<unk>")
        + _encode_protobuf_field(_PIECE_TYPE, _UNKNOWN_PIECE)
    )
    flags = (_ADD_DUMMY_PREFIX, _REMOVE_EXTRA_WHITESPACES, _ESCAPE_WHITESPACES)
    normalizer = _encode_protobuf_field(_NORMALIZER_NAME, b"identity") + b"".join(
        _encode_protobuf_field(flag, 0) for flag in flags
    )
    settings = _encode_protobuf_field(
        _TRAINER_SPEC, _encode_protobuf_field(_MODEL_TYPE, _BPE_MODEL)
    ) + _encode_protobuf_field(_NORMALIZER_SPEC, normalizer)
    return (
        b"".join(_encode_protobuf_field(_PIECES, piece) for piece in pieces) + settings
    )


def encode(model: bytes, text: Column | str = "text") -> Column:
    """Encode the full text as packed token ids (empty for null or empty text). Special tokens count as plain text."""
    return chunked_udf(lambda: _make_encoder(model), "binary")(sanitize_text(text))


def decode(model: bytes, ids: Column | str) -> Column:
    """Decode packed token ids to bytes (empty for null). An out-of-vocabulary id fails the job."""
    return chunked_udf(lambda: _make_decoder(model), "binary")(ids)


def round_trip(model: bytes, text: Column | str = "text") -> Column:
    """Encode and decode text in a single Python worker, returning a struct of ``ids`` and ``decoded`` bytes."""

    def make_round_trip_fn() -> Callable[[pa.Array], pa.Array]:
        encoder = _make_encoder(model)
        decoder = _make_decoder(model)
        return lambda texts: pa.StructArray.from_arrays(
            [ids := encoder(texts), decoder(ids)], ["ids", "decoded"]
        )

    return chunked_udf(make_round_trip_fn, "ids binary, decoded binary")(
        sanitize_text(text)
    )


def _find_word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of guaranteed pre-token starts: ASCII whitespace adjacent to non-whitespace in the same text."""
    is_non_whitespace = np.pad(_IS_NON_WHITESPACE[data], 1)
    # Trailing whitespace is a single pre-token, regardless of how the next text begins.
    is_non_whitespace[offsets + 1] = False
    return _IS_WHITESPACE[data] & (is_non_whitespace[:-2] | is_non_whitespace[2:])


def _make_encoder(model: bytes) -> Callable[[pa.Array], pa.Array]:
    processor = SentencePieceProcessor(model_proto=model)
    # The letter and number classes depend on the regex engine's Unicode version. This engine's matches tiktoken's.
    pre_tokenize = Split(Regex(PRE_TOKEN_PATTERN), "isolated").pre_tokenize_str

    def encode_words(words: list[str]) -> list[bytes]:
        pre_tokens = list(map(pre_tokenize, words))
        unicode_tokens = [
            _token_to_unicode(pre_token.encode())
            for pre_token, _ in chain.from_iterable(pre_tokens)
        ]
        ids = processor.encode(unicode_tokens, num_threads=1) if unicode_tokens else []
        word_offsets = np.cumsum([0, *map(len, ids)])[
            np.cumsum([0, *map(len, pre_tokens)])
        ]
        packed = pack(
            np.fromiter(chain.from_iterable(ids), TOKEN_ID_DTYPE),
            word_offsets * TOKEN_ID_DTYPE.itemsize,
        )
        return packed.to_numpy(zero_copy_only=False).tolist()

    cache = WordCache(encode_words)

    def encode_chunk(texts: pa.Array) -> pa.Array:
        data, offsets = unpack(texts)
        return cache.encode(data, offsets, _find_word_starts(data, offsets))

    return encode_chunk


def _make_decoder(model: bytes) -> Callable[[pa.Array], pa.Array]:
    processor = SentencePieceProcessor(model_proto=model)
    pieces = processor.id_to_piece(list(range(processor.unk_id())))
    tokens = pa.array(
        [piece.translate(_UNICODE_TO_BYTE).encode("latin-1") for piece in pieces],
        pa.binary(),
    )

    def decode_chunk(packed: pa.Array) -> pa.Array:
        data, offsets = unpack(packed)
        return concat_ranges(
            tokens.take(data.view(TOKEN_ID_DTYPE)), offsets // TOKEN_ID_DTYPE.itemsize
        )

    return decode_chunk
