"""Test fuzzy line deduplication against hand-computed results and a brute-force all-pairs comparison."""

from __future__ import annotations

import random
import re
from collections import Counter
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from gaitway.llm import line_dedup, queries
from gaitway.llm.arrays import word_hashes
from gaitway.llm.line_dedup import SimilarityConfig, dedup_lines
from gaitway.llm.lines import (
    GRADE_REACH,
    build_frequency_tables,
    hash_line_words,
    length_buckets,
    blocking_keys,
    normalize_lines,
)
from gaitway.session import settings
from tests.comparison import assert_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    edge_case_rows,
    documents,
    replace_words,
    random_words,
    random_sentence,
    stored_texts,
)


def normalize_line(line: str) -> tuple[str, ...]:
    return tuple(re.findall(r"[^\W_]+", re.sub("[0-9]", "0", line.lower())))


def apply_random_edits(words: list[str], n_edits: int, rng: random.Random) -> str:
    """Apply random word substitutions, insertions and deletions, and return the joined text."""
    words = list(words)
    for _ in range(n_edits):
        pos, (n_deleted, n_inserted) = rng.randrange(len(words)), rng.choice(
            [(1, 1), (0, 1), (1, 0)]
        )
        words[pos : pos + n_deleted] = random_words(rng.random(), n_inserted)
    return " ".join(words)


def expected_rows(
    texts: dict[int, str], likeness: SimilarityConfig = SimilarityConfig()
) -> list[tuple]:
    first_seen = {}
    for doc_id in sorted(texts):
        for line_no, line in enumerate(texts[doc_id].split("\n")):
            if normalize_line(line):
                first_seen.setdefault(normalize_line(line), (doc_id, line_no))
    bags = {
        words: {
            (word, n) for word, count in Counter(words).items() for n in range(count)
        }
        for words in first_seen
    }
    edges = []
    max_edit_percent = round(100 * (1 - likeness.similarity))
    for (a, bag_a), (b, bag_b) in combinations(bags.items(), 2):
        max_length = max(len(a), len(b))
        max_edits = max_length * max_edit_percent // 100
        # Cheap lower bound: each word of the longer line that is missing from the other costs one edit.
        if (
            max_length - len(bag_a & bag_b) <= max_edits
            and brute_force.edit_distance(a, b) <= max_edits
        ):
            edges.append((first_seen[a], first_seen[b]))
    representatives = set(
        brute_force.least_connected(first_seen.values(), edges).values()
    )
    rows = []
    for doc_id, text in texts.items():
        lines = text.split("\n")
        retained_lines = [
            line
            for line_no, line in enumerate(lines)
            if not normalize_line(line) or (doc_id, line_no) in representatives
        ]
        rows.append(
            (
                doc_id,
                "\n".join(retained_lines),
                sum(bool(normalize_line(line)) for line in lines),
                len(lines) - len(retained_lines),
            )
        )
    return rows


def test_query_matches_reference_on_sample_corpus(spark, small_data):
    assert_rows(
        queries.line_dedup(spark, small_data), expected_rows(stored_texts(small_data))
    )


def test_keeps_first_occurrence_of_near_duplicate_lines(spark):
    long_line = random_words("long", 120)
    shuffled_line = random_words("shuffled", 20)
    rows = [
        (
            2,
            f"PAGE 31 of 99!\n\n---\n{replace_words(long_line, 7)}\n{' '.join(shuffled_line[::-1])}\nlast\nLast.\n",
        ),
        (1, f"Page  12 of 40\n---\n{' '.join(long_line)}\n{' '.join(shuffled_line)}"),
    ]
    assert_rows(
        dedup_lines(documents(spark, rows)).select(
            "doc_id", "text", "n_lines", "n_removed"
        ),
        [
            (1, rows[1][1], 3, 0),
            (2, f"\n---\n{' '.join(shuffled_line[::-1])}\nlast\n", 5, 3),
        ],
    )


@pytest.mark.parametrize("batch_rows", [10_000, 7])
def test_pivots_preserve_recall_in_large_buckets(spark, batch_rows):
    rng = random.Random(3)
    base_words = random_words("base", 15)
    config = SimilarityConfig()
    lines = [
        replace_words(base_words, *rng.sample(range(15), rng.randint(1, 5)), mark=n % 2)
        for n in range(150)
    ]
    lines += [" ".join(rng.sample(base_words, 15)) for _ in range(20)]
    texts = dict(enumerate(rng.sample(lines, len(lines))))
    with settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows)}
    ):
        deduped_df = dedup_lines(documents(spark, texts.items()), config)
    expected = expected_rows(texts, config)
    assert_rows(deduped_df.select("doc_id", "text", "n_lines", "n_removed"), expected)
    assert 100 < sum(n_removed for *_, n_removed in expected) < 150


def test_large_cluster_not_connected_by_pivots_avoids_all_pairs_comparison(
    spark, monkeypatch
):
    pair_counts = []
    original_verify = line_dedup._verified

    def verify_spy(pairs, **kwargs):
        pair_counts.append(pairs.count())
        return original_verify(pairs, **kwargs)

    monkeypatch.setattr(line_dedup, "_verified", verify_spy)
    rows = [
        (n, replace_words(random_words("crowd", 100), n % 100, mark=n))
        for n in range(400)
    ]
    # Pivots are chosen per batch, so single-row batches leave every line in its own group.
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        assert_rows(
            dedup_lines(documents(spark, rows)).where("n_removed = 0").select("doc_id"),
            [(0,)],
        )
    assert len(pair_counts) > 2 and sum(pair_counts) < 15 * len(rows)


def capture_final_join_pairs(
    spark, monkeypatch, texts: dict[int, str]
) -> list[frozenset]:
    """Check the deduplication result and return the candidate pairs from joining unmatched lines to their buckets."""
    candidate_pairs = []
    original_pairs = line_dedup._pairs

    def pairs_spy(df, other_col):
        candidate_pairs[:] = map(frozenset, df.select("id", other_col).collect())
        return original_pairs(df, other_col)

    monkeypatch.setattr(line_dedup, "_pairs", pairs_spy)
    deduped_df = dedup_lines(documents(spark, texts.items()))
    assert_rows(
        deduped_df.select("doc_id", "text", "n_lines", "n_removed"),
        expected_rows(texts),
    )
    return candidate_pairs


def test_lines_sharing_a_passage_are_paired_once(spark, monkeypatch):
    texts = {
        n: " ".join(random_words("passage", 60) + random_words(n, 14 + n % 4))
        for n in range(60)
    }
    candidate_pairs = capture_final_join_pairs(spark, monkeypatch, texts)
    assert 0 < len(candidate_pairs) == len(set(candidate_pairs))


def test_lines_with_same_words_but_different_frequencies_are_not_paired(
    spark, monkeypatch
):
    words = ["ant", "bee", "cow", "dog", "eel", "fox"]
    lines = (
        "".join(f"{word} " * (50 if word in frequent_words else 4) for word in words)
        for frequent_words in combinations(words, 2)
    )
    assert capture_final_join_pairs(spark, monkeypatch, dict(enumerate(lines))) == []


def test_lines_sharing_only_a_phrase_are_pruned_before_final_join(spark, monkeypatch):
    line_counts = []
    original_open_pairs = line_dedup._open_pairs

    def open_pairs_spy(buckets_df, *args):
        line_counts.append(buckets_df.select("id").distinct().count())
        return original_open_pairs(buckets_df, *args)

    monkeypatch.setattr(line_dedup, "_open_pairs", open_pairs_spy)
    lines = [
        random_words(("phrase", n % 8), 12) + random_words(n, 12) for n in range(800)
    ]
    texts = dict(
        enumerate(
            [
                *map(" ".join, lines),
                *(replace_words(words, 13, 16, 19, 22) for words in lines[:16]),
            ]
        )
    )
    with settings(
        spark,
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": "250",
            "spark.sql.shuffle.partitions": "1",
        },
    ):
        deduped_df = dedup_lines(documents(spark, texts.items()))
    assert_rows(
        deduped_df.select("doc_id", "text", "n_lines", "n_removed"),
        expected_rows(texts),
    )
    # Only the near-duplicates remain, plus the partition's first and last buckets, which may span partitions.
    assert max(line_counts) <= 2 * 16 + 2 * 100


@pytest.mark.parametrize("searched", [80, 4096])
def test_finds_near_duplicate_anywhere_in_large_bucket(spark, monkeypatch, searched):
    monkeypatch.setattr(
        line_dedup, "_pivots", partial(line_dedup._pivots, searched=searched)
    )
    lines = [
        random_words(("phrase", n % 4), 16) + random_words(n, 9 + n % 3)
        for n in range(300)
    ]
    texts = {
        n: f"{' '.join(words)}\n{replace_words(words, *range(len(words) - 1, 15, -3))}"
        for n, words in enumerate(lines)
    }
    deduped_df = dedup_lines(documents(spark, texts.items()))
    assert_rows(
        deduped_df.select("doc_id", "text"), list(enumerate(map(" ".join, lines)))
    )


def test_word_hashes_match_iff_words_match_at_any_length():
    words = [
        "a" * prefix_len + char + "a" * suffix_len
        for prefix_len in range(20)
        for char in "abé"
        for suffix_len in range(20)
    ]
    words += [
        "".join(letter * 8 for letter in order)
        for order in ("abc", "acb", "bac", "cba")
    ]
    hashes = hash_line_words(normalize_lines(pa.array([*words, "", " ".join(words)])))
    assert hashes.lengths.tolist() == [1] * len(words) + [0, len(words)]
    assert (
        len(set(words))
        == len(set(hashes.values))
        == len(set(zip(words * 2, hashes.values)))
    )


@pytest.mark.parametrize("percent", [30, 50, 80, 95, 100])
def test_similar_lines_fall_in_nearby_length_buckets(percent):
    lengths = np.arange(1, 100_000)
    edit_ratio = SimilarityConfig(percent / 100).share
    min_lengths = lengths - lengths * (100 - percent) // 100
    assert (
        length_buckets(lengths, edit_ratio) - length_buckets(min_lengths, edit_ratio)
        <= GRADE_REACH
    ).all()


def all_share_key_with_first(*lines: str) -> bool:
    hashes = word_hashes(normalize_lines(pa.array(lines)))
    keys = blocking_keys(
        hashes, SimilarityConfig().share, build_frequency_tables(hashes.values)
    )
    return all(set(keys.row(0)) & set(keys.row(i)) for i in range(len(lines)))


@pytest.mark.parametrize("length", [5, 9, 10, 11, 37, 700])
def test_word_substitution_preserves_a_blocking_key(length):
    words = random.Random(length).choices(random_words("repeating", length), k=length)
    assert all_share_key_with_first(
        " ".join(words), *(replace_words(words, i) for i in range(length))
    )


@pytest.mark.parametrize("length", [5, 9, 10, 11, 18, 20, 37, 700])
def test_word_deletion_preserves_a_blocking_key(length):
    words = random.Random(length).choices(random_words("repeating", length), k=length)
    shortened_lines = (" ".join(words[:i] + words[i + 1 :]) for i in range(length))
    assert all_share_key_with_first(" ".join(words), *shortened_lines)


def test_removes_only_lines_with_single_word_substitution_at_any_length(spark):
    lines = [random_words(n, (6, 8, 10, 20, 60)[n % 5]) for n in range(500)]
    rows = [
        (n, f"{' '.join(words)}\n{replace_words(words, n // 5 % len(words))}")
        for n, words in enumerate(lines)
    ]
    deduped_texts = dict(
        dedup_lines(documents(spark, rows)).select("doc_id", "text").collect()
    )
    assert all(deduped_texts[n] in (text, " ".join(lines[n])) for n, text in rows)
    assert all(deduped_texts[n] != text for n, text in rows)


@pytest.mark.parametrize("similarity", [0.8, 0.6])
def test_removes_lines_within_edit_distance_threshold(spark, similarity):
    rng, texts = random.Random(5), {}
    for n in range(300):
        words = random_words(n, 4 + n % 60)
        evenly_edited = replace_words(words, *range(4, len(words), 5))
        randomly_edited = apply_random_edits(
            words, round(len(words) * (1 - similarity)) + n % 2, rng
        )
        texts[n] = f"{' '.join(words)}\n{evenly_edited}\n{randomly_edited}"
    deduped_df = dedup_lines(
        documents(spark, texts.items()), SimilarityConfig(similarity)
    )
    assert_rows(
        deduped_df.select("doc_id", "text", "n_lines", "n_removed"),
        expected_rows(texts, SimilarityConfig(similarity)),
    )


def test_oversized_partitions_and_missing_pivots_preserve_recall(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "_WORDS_PER_PART", 100)
    monkeypatch.setattr(line_dedup, "_sieve", partial(line_dedup._sieve, at_once=60))
    lines = [random_words("shared", 18) + random_words(n, 12) for n in range(150)]
    texts = {
        n: f"{' '.join(words)}\n{replace_words(words, *range(18, 30, 2))}"
        for n, words in enumerate(lines)
    }
    deduped_df = dedup_lines(documents(spark, texts.items()))
    assert_rows(
        deduped_df.select("doc_id", "text", "n_lines", "n_removed"),
        expected_rows(texts),
    )


@pytest.mark.parametrize("similarity", [-1, 0, 1.1])
def test_rejects_out_of_range_similarity(similarity):
    with pytest.raises(ValueError, match="similarity"):
        SimilarityConfig(similarity)


def test_handles_edge_case_rows(spark):
    rows = edge_case_rows(long_words=300_000)
    deduped_df = dedup_lines(documents(spark, [*rows, (8, "start " + rows[3][1])]))
    assert_rows(
        deduped_df.select("doc_id", "text", "n_removed"),
        [*((doc_id, text or "", 0) for doc_id, text in rows), (8, "", 1)],
    )
    assert_extra_columns_preserved(deduped_df, "n_removed")


def test_handles_empty_input_and_texts_without_words(spark):
    assert dedup_lines(documents(spark, [])).count() == 0
    assert_rows(
        dedup_lines(documents(spark, [(1, "\n!")])).select("text", "n_lines"),
        [("\n!", 0)],
    )
