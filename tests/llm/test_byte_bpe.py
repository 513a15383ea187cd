"""Test byte-level BPE encoding against tiktoken, and decoding by round trip."""

from __future__ import annotations

import base64
import os
import random
import struct
from hashlib import sha256
from pathlib import Path

import pytest
import tiktoken

from gaitway.llm import queries
from gaitway.llm.byte_bpe import SPLIT_PATTERN, Vocabulary, decode, encode
from tests.comparison import assert_rows
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    edge_case_rows,
    documents,
    stored_texts,
)

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def rank_file(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], f"{name}.tiktoken")


def load_ranks(name: str) -> dict[bytes, int]:
    lines = map(bytes.split, rank_file(name).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def reference_encoder(ranks: dict[bytes, int]):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.mark.parametrize("name", ["byte_bpe_50k", "byte_bpe_multi_50k"])
def test_token_ids_match_tiktoken_and_round_trip(spark, name):
    rng = random.Random(1)
    reference_encode = reference_encoder(load_ranks(name))
    fragments = [
        *"aae  \n\t\r1'.-=é▁世🏃\x00\x1c\x85\xa0 ́",
        "'s",
        "'LL",
        "<unk>",
        "<|endoftext|>",
        " the",
    ]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(300)] + [
        "a" * 20_001,
        " " * 999 + "x",
        "=" * 777,
    ]
    texts.append(
        "".join(
            f"{chr(code_point)}'s "
            for code_point in [*range(0x1000), *range(0x10000, 0x40000, 23)]
        )
    )
    rows = edge_case_rows() + list(enumerate(texts, 100))
    vocabulary = Vocabulary.from_file(str(rank_file(name)))
    decoded_df = decode(encode(documents(spark, rows), vocabulary), vocabulary)
    assert_rows(
        decoded_df.select("doc_id", "text", "token_ids", "n_tokens", "decoded"),
        [
            (
                doc_id,
                text,
                ids := reference_encode(text or ""),
                len(ids),
                (text or "").encode(),
            )
            for doc_id, text in rows
        ],
    )
    assert_extra_columns_preserved(decoded_df)


def test_query_matches_reference_on_sample_corpus(spark, small_data):
    expected = []
    reference_encode = reference_encoder(load_ranks("byte_bpe_50k"))
    for doc_id, text in stored_texts(small_data).items():
        ids = reference_encode(text)
        digests = (
            sha256(data).hexdigest()
            for data in (struct.pack(f"<{len(ids)}I", *ids), text.encode())
        )
        expected.append((doc_id, len(ids), *digests))
    assert_rows(queries.byte_bpe(spark, small_data), expected)


def test_lowest_rank_merges_first_and_whole_tokens_skip_merging(spark):
    vocabulary = Vocabulary.from_ranks(
        BYTE_RANKS | {b"bc": 256, b"ab": 257, b"aa": 258, b"xyz": 259}
    )
    encoded_df = encode(
        documents(spark, enumerate(["abc", "aaa", "xyz", "xyzx"])), vocabulary
    )
    assert_rows(
        encoded_df.select("token_ids"),
        [([97, 256],), ([258, 97],), ([259],), (list(b"xyzx"),)],
    )


def test_handles_invalid_token_ids_and_empty_input(spark):
    vocabulary = Vocabulary.from_ranks(BYTE_RANKS)
    tokens_df = spark.createDataFrame(
        [(None,), ([104, 256, None, -1],)], "token_ids array<int>"
    )
    assert_rows(
        decode(tokens_df, vocabulary).select("decoded"), [(b"",), ("h���".encode(),)]
    )
    assert decode(encode(documents(spark, []), vocabulary), vocabulary).count() == 0


@pytest.mark.parametrize("ranks", [BYTE_RANKS | {b"ab": 300}, {b"a": 0}])
def test_rejects_vocabulary_with_missing_ranks_or_bytes(ranks):
    with pytest.raises(ValueError):
        Vocabulary.from_ranks(ranks)
