"""Tests comparing word- and byte-level substring deduplication with a brute-force count of every window."""

from __future__ import annotations

import random
from hashlib import sha256
from itertools import compress

import pytest
from pyspark.sql import functions as F

from gaitway.llm import queries
from gaitway.llm.substring_dedup import (
    find_path_endpoints,
    remove_repeated_words,
    find_repeated_edges,
)
from gaitway.llm.suffix_dedup import remove_repeated_bytes
from gaitway.sources.tables import literal_table
from tests.comparison import assert_rows, sort_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    edge_case_rows,
    documents,
    random_words,
    random_sentence,
    stored_texts,
)


def overlapping_repeat_rows(
    symbols: list[str], separator: str, length: int
) -> list[tuple[int, str]]:
    """Generate mutated slices of a small-alphabet text, so repeats often branch and overlap, plus periodic texts."""
    rng = random.Random(length)
    base = rng.choices(symbols, k=length)
    parts = (
        base[rng.randrange(length // 2) : rng.randrange(length // 2, length + 1)]
        for _ in range(40)
    )
    texts = [
        [rng.choice(symbols) if rng.random() < 0.08 else symbol for symbol in part]
        for part in parts
    ]
    return list(
        enumerate(
            map(separator.join, [*texts, ["x"] * 70, ["y", "z"] * 13 + base[:30]])
        )
    )


def expected_word_results(rows, window: int) -> list[tuple]:
    tokenized = [tuple(brute_force.words(text)) for _, text in rows]
    return [
        (
            doc_id,
            len(words),
            sum(mask),
            brute_force.runs(mask),
            list(compress(words, (not repeated for repeated in mask))),
        )
        for (doc_id, _), words, mask in zip(
            rows, tokenized, brute_force.covered_by_repeats(tokenized, window)
        )
    ]


def expected_byte_results(rows, window: int) -> list[tuple]:
    encoded = [(text or "").encode() for _, text in rows]
    return [
        (
            doc_id,
            len(data),
            sum(mask),
            brute_force.runs(mask),
            bytes(compress(data, (not repeated for repeated in mask))),
        )
        for (doc_id, _), data, mask in zip(
            rows, encoded, brute_force.covered_by_repeats(encoded, window)
        )
    ]


def check_words(spark, rows, window: int = 35, **options):
    result = remove_repeated_words(documents(spark, rows), window, **options)
    actual = (
        (
            row.doc_id,
            row.n_words,
            row.n_removed,
            list(map(tuple, row.removed_spans)),
            brute_force.words(row.text),
        )
        for row in result.collect()
    )
    assert sort_rows(actual) == sort_rows(expected_word_results(rows, window))
    return result


def check_bytes(spark, rows, window: int = 400, **options):
    result = remove_repeated_bytes(documents(spark, rows), window, **options)
    actual = (
        (
            row.doc_id,
            row.n_bytes,
            row.n_removed,
            list(map(tuple, row.removed_spans)),
            bytes(row.kept_bytes),
        )
        for row in result.collect()
    )
    assert sort_rows(actual) == sort_rows(expected_byte_results(rows, window))
    return result


@pytest.mark.parametrize(("window", "hash_bits"), [(1, 64), (12, 64), (12, 7)])
def test_overlapping_word_dedup_is_exact_despite_hash_collisions(
    spark, window, hash_bits
):
    check_words(
        spark,
        overlapping_repeat_rows(["a", "A", "é"], " \n", 90),
        window,
        hash_bits=hash_bits,
    )


@pytest.mark.parametrize(("window", "bucket_pieces"), [(1, 1024), (24, 1024), (24, 2)])
def test_overlapping_byte_dedup_is_exact_regardless_of_bucket_splits(
    spark, window, bucket_pieces
):
    check_bytes(
        spark,
        overlapping_repeat_rows(["a", "b", "é"], "", 160),
        window,
        bucket_pieces=bucket_pieces,
    )


def test_removal_requires_full_window_in_one_document_and_preserves_spacing(spark):
    full = random_sentence("full", 35)
    short = random_sentence("short", 34)
    split_words = random_words("halves", 40)
    texts = [f"one\n\n{full} two  three", f"{full}\t{short}", f"four {short}"]
    texts += [
        " ".join(part) for part in (split_words[:20], split_words[20:], split_words)
    ]
    result = check_words(spark, list(enumerate(texts)))
    assert_rows(
        result.where("n_removed > 0").select("text"), [("one\n\ntwo  three",), (short,)]
    )


def test_partially_removed_multibyte_character_is_dropped_from_text(spark):
    result = check_bytes(
        spark, [(0, "1sharedé2"), (1, "3sharedè4"), (2, "share")], window=6
    )
    assert_rows(
        result.select("text", "kept_bytes"),
        [("12", b"1\xa92"), ("34", b"3\xa84"), ("share", b"share")],
    )


@pytest.mark.parametrize("check", [check_words, check_bytes])
def test_edge_case_rows_and_heavily_duplicated_passage(spark, check):
    passage = random_sentence("passage", 80)
    passage_rows = [
        (
            100 + n,
            f"{random_sentence(n, n % 70)} {passage} {random_sentence(-n, n % 50)}",
        )
        for n in range(1300)
    ]
    assert_extra_columns_preserved(
        check(spark, edge_case_rows() + passage_rows), "n_removed"
    )


@pytest.mark.parametrize("check", [check_words, check_bytes])
def test_empty_input(spark, check):
    check(spark, [])


def test_returns_only_endpoints_of_nonbranching_paths(spark):
    walks = [[9, 1, 2, 3, 4, 5, 6], [1, 2, 3, 4, 5, 6, 8], [4, 5, 7]]
    edge_pairs = [
        (edge, (walk + walk[-1:])[i + 1])
        for walk in walks
        for i, edge in enumerate(walk)
    ]
    endpoints = find_path_endpoints(
        find_repeated_edges(
            literal_table(spark, edge_pairs, "edge long, following long")
        )
    )
    assert_rows(
        endpoints,
        [
            (1, True, False),
            (3, False, True),
            (4, True, False),
            (5, False, True),
            (6, True, True),
        ],
    )


def test_dedup_queries_on_sample_corpus(spark, small_data):
    rows = list(stored_texts(small_data).items())
    expected_words = [
        (*fields, sha256(" ".join(kept_words).encode()).hexdigest())
        for *fields, _, kept_words in expected_word_results(rows, 35)
    ]
    assert_rows(queries.substring_dedup(spark, small_data), expected_words)
    result = queries.suffix_dedup(spark, small_data)
    expected_bytes = [
        (*fields, len(spans), sha256(kept_bytes).hexdigest())
        for *fields, spans, kept_bytes in expected_byte_results(rows, 400)
    ]
    assert_rows(result, expected_bytes)
    assert not result.where(F.col("n_spans") > 0).isEmpty()
