"""Byte-level BPE encoding and decoding, using a SentencePiece model serialised directly from a rank file.

Each byte maps to one character, each token becomes a piece scored by its negative rank, and normalisation is
disabled. SentencePiece then merges the best-ranked pair first, matching byte-level BPE. No shuffle is required.
"""

from __future__ import annotations

import base64
import os
import re
import struct
import sys
from array import array
from dataclasses import dataclass
from functools import cache
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaitway.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    concat_ranges,
    text_bytes,
)
from gaitway.llm.frames import Columns, with_computed_columns

# Pre-tokenization pattern used by the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Byte b maps to the character U+0100 + b. These are all letters, so SentencePiece gives them no special handling.
_BYTE_TO_PIECE = {byte: 0x100 + byte for byte in range(256)}
_PIECE_TO_BYTE = {code_point: byte for byte, code_point in _BYTE_TO_PIECE.items()}
# Scores are 32-bit floats, which represent ranks exactly up to this limit. It also bounds the model sent to executors.
_MAX_RANK = 1 << 24
_PRE_TOKEN_CACHE_SIZE = 1 << 18
_MAX_CACHED_LENGTH = 64


@dataclass(frozen=True)
class Vocabulary:
    """A serialised SentencePiece model whose piece ids equal the token ranks, and its pre-tokenization pattern."""

    model: bytes
    pattern: str = SPLIT_PATTERN

    @classmethod
    def from_ranks(
        cls, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> Vocabulary:
        if sorted(ranks.values()) != list(range(len(ranks))) or len(ranks) > _MAX_RANK:
            raise ValueError(
                f"ranks must count from 0 without gaps, up to at most {_MAX_RANK}"
            )
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        return cls(_serialize_model(sorted(ranks, key=ranks.get)), pattern)

    @classmethod
    def from_file(
        cls, path: str | None = None, pattern: str = SPLIT_PATTERN
    ) -> Vocabulary:
        """Load one base64 token and rank per line. Defaults to ``$TOKENIZER_DIR/byte_bpe_50k.tiktoken``."""
        rank_file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
        )
        entries = (
            line.split() for line in rank_file.read_bytes().splitlines() if line.strip()
        )
        return cls.from_ranks(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )


def encode(
    docs_df: DataFrame, vocabulary: Vocabulary, packed: bool = False
) -> DataFrame:
    """Tokenize each row's full ``text``, without special tokens, and add ``token_ids`` and ``n_tokens``.

    Ids are returned as an array or, if ``packed``, as the little-endian uint32 bytes used in training shards.
    Null or empty text produces no tokens. Rows are processed independently, so null ids and duplicates pass through.
    Existing columns are preserved unless an output column has the same name.
    """
    encoder = _Encoder(vocabulary, _new_unicode_chars_pattern())

    def encode_slice(batch: pa.RecordBatch) -> Columns:
        ids = encoder.encode(batch["text"].to_pylist())
        return ids.as_binary() if packed else ids.as_lists(), ids.lengths

    return with_computed_columns(
        docs_df,
        encode_slice,
        f"token_ids {'binary' if packed else 'array<int>'}, n_tokens long",
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's ``token_ids`` (array or packed) into a binary ``decoded`` column.

    A null ``token_ids`` value decodes to empty bytes. A null or out-of-vocabulary id decodes to U+FFFD.
    """
    decoder = _Decoder(vocabulary)
    return with_computed_columns(
        df,
        lambda batch: [decoder.decode(batch["text"])],
        "decoded binary",
        F.col("token_ids"),
    )


class _Encoder(dict):
    """Encodes text using a bounded cache from pre-token to packed ids. Each task loads its own model."""

    def __init__(self, vocabulary: Vocabulary, new_chars_pattern: re.Pattern) -> None:
        super().__init__()
        self.vocabulary, self.processor = vocabulary, None
        self.pattern = regex.compile(vocabulary.pattern)
        self.too_new = new_chars_pattern

    def __missing__(self, pre_token: str) -> bytes:
        piece = _piece(pre_token.encode())
        ids = self.processor.encode(piece)
        # A pre-token found in the vocabulary encodes to that single token, even if no merge sequence produces it.
        if (
            len(ids) > 1
            and (piece_id := self.processor.piece_to_id(piece)) != self.unknown
        ):
            ids = [piece_id]
        packed = array("I", ids).tobytes()
        if len(self) >= _PRE_TOKEN_CACHE_SIZE:
            self.clear()
        if len(pre_token) <= _MAX_CACHED_LENGTH:
            self[pre_token] = packed
        return packed

    def encode(self, texts: list[str]) -> RaggedArray:
        if self.processor is None:
            self.processor = sentencepiece.SentencePieceProcessor(
                model_proto=self.vocabulary.model
            )
            self.unknown = self.processor.unk_id()
        packed_rows = [
            b"".join(map(self.__getitem__, self._split(text))) for text in texts
        ]
        ids = np.frombuffer(b"".join(packed_rows), np.uint32).astype("<u4", copy=False)
        return RaggedArray(
            ids, lengths_to_offsets([len(row) // 4 for row in packed_rows])
        )

    def _split(self, text: str) -> list[str]:
        masked_text, n_masked = self.too_new.subn("\uffff", text)
        if not n_masked:
            return self.pattern.findall(text)
        return [
            text[match.start() : match.end()]
            for match in self.pattern.finditer(masked_text)
        ]


class _Decoder:
    """Maps the model's pieces back to bytes."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        processor = sentencepiece.SentencePieceProcessor(model_proto=vocabulary.model)
        self.unknown = processor.unk_id()
        pieces = map(processor.id_to_piece, range(self.unknown))
        tokens = [
            piece.translate(_PIECE_TO_BYTE).encode("latin-1") for piece in pieces
        ] + ["�".encode()]
        self.tokens = text_bytes(pa.array(tokens))

    def decode(self, column: pa.Array) -> pa.Array:
        if pa.types.is_list(column.type):
            ids = column.flatten().fill_null(-1).to_numpy()
            offsets = lengths_to_offsets(column.value_lengths().fill_null(0).to_numpy())
        else:
            packed = text_bytes(column)
            if (packed.offsets % 4).any():
                raise ValueError("packed token ids must be four bytes each")
            ids = packed.values.view("<u4")
            offsets = packed.offsets // 4
        ids = np.where((ids >= 0) & (ids < self.unknown), ids, self.unknown).astype(
            np.intp
        )
        lengths = self.tokens.lengths[ids]
        data = self.tokens.values[concat_ranges(self.tokens.offsets[ids], lengths)]
        return RaggedArray(data, lengths_to_offsets(lengths)[offsets]).as_binary()


@cache
def _new_unicode_chars_pattern() -> re.Pattern:
    """Build a pattern for characters that only the regex package classifies as letters or numbers.

    The regex package adopts new Unicode versions well before Arrow and tiktoken, which treat these as symbols.
    """
    all_chars = "".join(map(chr, range(sys.maxunicode + 1)))
    alnum_chars = pa.array(regex.findall(r"[\p{L}\p{N}]", all_chars))
    new_chars = (
        "".join(
            alnum_chars.filter(pc.invert(pc.utf8_is_alnum(alnum_chars))).to_pylist()
        )
        or "\uffff"
    )
    runs = (
        [char for _, char in run]
        for _, run in groupby(enumerate(new_chars), lambda pair: ord(pair[1]) - pair[0])
    )
    char_ranges = "".join(f"{run[0]}-{run[-1]}" for run in runs)
    # Check a single range first to reject ordinary text quickly, before testing the full character class.
    return re.compile(f"[{new_chars[0]}-{new_chars[-1]}](?<=[{char_ranges}])")


def _piece(token: bytes) -> str:
    return token.decode("latin-1").translate(_BYTE_TO_PIECE)


def _serialize_model(tokens: list[bytes]) -> bytes:
    """Serialise rank-ordered tokens as a SentencePiece ``ModelProto``, with the unknown piece last."""
    # Field numbers and enum values from the SentencePiece protobuf schema.
    pieces, trainer_spec, normalizer_spec = 1, 2, 3
    text, score, piece_type, unknown_type = 1, 2, 3, 2
    model_type, bpe = 3, 2
    name = 1
    add_dummy_prefix = 3
    remove_extra_whitespaces = 4
    escape_whitespaces = 5

    entries = [
        _encode_field(text, _piece(token)) + _encode_field(score, -float(rank))
        for rank, token in enumerate(tokens)
    ]
    entries.append(
        _encode_field(text, "<unk>") + _encode_field(piece_type, unknown_type)
    )
    disabled_options = (
        _encode_field(option, 0)
        for option in (add_dummy_prefix, remove_extra_whitespaces, escape_whitespaces)
    )
    return (
        b"".join(_encode_field(pieces, entry) for entry in entries)
        + _encode_field(trainer_spec, _encode_field(model_type, bpe))
        + _encode_field(
            normalizer_spec,
            _encode_field(name, "identity") + b"".join(disabled_options),
        )
    )


def _encode_field(field_number: int, value: int | float | str | bytes) -> bytes:
    """Encode one field in the protobuf wire format."""
    if isinstance(value, int):
        return _encode_varint(field_number << 3) + _encode_varint(value)
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    payload = value.encode() if isinstance(value, str) else value
    return (
        _encode_varint(field_number << 3 | 2) + _encode_varint(len(payload)) + payload
    )


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )
