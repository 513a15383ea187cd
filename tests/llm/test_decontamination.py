"""Test benchmark decontamination. All benchmark items and contaminated documents are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from gaitway.llm import queries
from gaitway.llm.decontamination import (
    HashIndex,
    SearchConfig,
    drop_contaminated,
    find_benchmark_matches,
    flag_contaminated,
)
from gaitway.sources.tables import empty_table, literal_table
from tests.comparison import assert_rows
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    edge_case_rows,
    documents,
    replace_words,
    random_words,
    random_sentence,
    stored_texts,
)

ITEMS = "item_id long, text string"


def similarity(item: list[str], passage: list[str]) -> float:
    item_counts, passage_counts = (
        Counter(map(" ".join, zip(words, words[1:], words[2:])))
        for words in (item, passage)
    )
    intersection_bytes, union_bytes = (
        len("".join(shingles.elements()).encode())
        for shingles in (item_counts & passage_counts, item_counts | passage_counts)
    )
    return intersection_bytes / union_bytes


def test_hash_index_returns_all_matches():
    rng = np.random.default_rng(0)
    hashes = rng.integers(0, 1 << 64, 80, np.uint64)
    indexed = rng.choice(hashes, 50)
    probes = rng.choice(np.append(hashes, hashes ^ 1), 3000)
    assert sorted(zip(*HashIndex(indexed).equal(probes))) == list(
        zip(*np.nonzero(probes[:, None] == indexed))
    )


def test_query_flags_exactly_the_contaminated_documents_in_sample_corpus(
    spark, medium_data
):
    def normalize_text(text: str) -> str:
        return " ".join(["", *re.findall(r"[^\W_]+", text.lower()), ""])

    items = [
        normalize_text(row.text)
        for row in queries.read_corpus_table(spark, medium_data, "benchmark").collect()
    ]
    texts = {
        doc_id: normalize_text(text)
        for doc_id, text in stored_texts(medium_data).items()
    }
    match_counts = {
        doc_id: sum(item in text for item in items) for doc_id, text in texts.items()
    }
    flagged_df = queries.decontamination(spark, medium_data).select(
        "doc_id", "contaminated", "n_items"
    )
    assert_rows(
        flagged_df,
        [(doc_id, count > 0, count) for doc_id, count in match_counts.items()],
    )
    assert any(match_counts.values())


@pytest.mark.parametrize("shard_size", [1 << 20, 200])
def test_matches_items_regardless_of_length_position_or_case(spark, shard_size):
    lengths = [2, 13, 37, 59, 700]
    rows = [
        (
            n,
            f"{random_sentence(-n, 9000 + n)} “{random_sentence(n, n).upper().replace(' ', ', ')}”",
        )
        for n in lengths
    ]
    rows += [
        (1, random_sentence(37, 37) + " " + random_sentence(37, 37)),
        (3, " ".join(sorted(random_words(37, 37)))),
    ]
    rows += [
        (4, " ".join(random_words(59, 59)[:25])),
        (5, " ".join(random_words(59, 59)[25:])),
    ]
    benchmark_df = literal_table(
        spark, [(n, random_sentence(n, n)) for n in lengths], ITEMS
    )
    matches_df = find_benchmark_matches(
        documents(spark, rows).coalesce(1),
        benchmark_df,
        SearchConfig(shard_size=shard_size),
    )
    split_item = random_words(59, 59)
    partial_matches = [
        (4, 59, similarity(split_item, split_item[:25]), 0),
        (5, 59, similarity(split_item, split_item[25:]), 0),
    ]
    assert_rows(
        matches_df,
        [*((n, n, 1.0, 9000 + n) for n in lengths), (1, 37, 1.0, 0), *partial_matches],
    )


def test_matches_item_ngrams_and_lines_but_not_shorter_fragments(spark):
    words = random_words("item", 300)
    item = "\n".join(
        " ".join(line)
        for line in (words[:8], words[8:150], words[150:293], words[293:])
    )
    matching_fragments = [
        words[:180],
        words[120:],
        words[:8],
        *(words[i : i + 13] for i in range(288)),
    ]
    fragments = [*matching_fragments, words[20:32], words[293:], words[1:9]]
    rows = [
        (
            n,
            f"{random_sentence(n, 200)} {' '.join(fragment)} {random_sentence(-n, 200)}",
        )
        for n, fragment in enumerate(fragments)
    ]
    rows += [(1000, " ".join(words[40:50])), (1001, " ".join(words[50:60]))]
    matches_df = find_benchmark_matches(
        documents(spark, rows).coalesce(1), literal_table(spark, [(1, item)], ITEMS)
    )
    assert_rows(
        matches_df.select("doc_id"), [(n,) for n in range(len(matching_fragments))]
    )


def test_matches_all_passages_meeting_similarity_threshold(spark):
    rng = random.Random(1)
    items = {n: random_words(n, 15 + n % 45) for n in range(1, 201)}
    rows = []
    expected = []
    for n, item in items.items():
        edited_item = replace_words(item, *rng.sample(range(len(item)), n % 7)).split()
        del edited_item[rng.randrange(len(edited_item))]
        words = (
            random_words(-n, n % 4 * 5) + edited_item + random_words((n,), n % 3 * 5)
        )
        rows.append((n, " ".join(words)))
        spans = [
            (max(end - len(item), 0), end) for end in range(1, len(words) + len(item))
        ]
        best_similarity, negated_start = max(
            (similarity(item, words[start:end]), -start) for start, end in spans
        )
        if best_similarity >= 0.5:
            expected.append((n, n, best_similarity, -negated_start))
    benchmark_df = literal_table(
        spark, [(n, " ".join(item)) for n, item in items.items()], ITEMS
    )
    assert_rows(
        find_benchmark_matches(documents(spark, rows), benchmark_df).where(
            "similarity >= 0.5"
        ),
        expected,
    )
    assert 100 < len(expected) < 200


def test_similarity_weights_shingles_by_byte_length(spark):
    words = random_words("item", 59)
    weights = [len(" ".join(words[i : i + 3]).encode()) for i in range(57)]
    matches_df = find_benchmark_matches(
        documents(spark, [(1, " ".join(words[2:]))]),
        literal_table(spark, [(9, " ".join(words))], ITEMS),
    )
    assert_rows(matches_df, [(1, 9, sum(weights[2:]) / sum(weights), 0)])


def test_matches_most_items_with_single_word_substitution(spark):
    rows = [
        (
            n,
            f"{random_sentence(-n, 30)} {replace_words(random_words(n, 20 + n % 40), 10)} more",
        )
        for n in range(1, 101)
    ]
    benchmark_df = literal_table(
        spark, [(n, random_sentence(n, 20 + n % 40)) for n in range(1, 101)], ITEMS
    )
    matches = find_benchmark_matches(documents(spark, rows), benchmark_df).collect()
    assert len(matches) >= 85 and all(row.doc_id == row.item_id for row in matches)


def test_handles_edge_case_rows_and_items(spark):
    rows = edge_case_rows()
    leaked_text = " ".join(random_words("long", 60_000)[-40:])
    items = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (None, random_sentence("no id", 20)),
        (5, leaked_text),
        (5, leaked_text),
        (4, leaked_text),
    ]
    items = literal_table(
        spark,
        [
            *items,
            (6, random_sentence("reused id", 30)),
            (7, random_sentence("repeated", 30)),
        ],
        ITEMS,
    )
    flagged_df = flag_contaminated(documents(spark, rows), items).select(
        "doc_id", "n_items", "item_id"
    )
    clean_rows = [(doc_id, 0, None) for doc_id in (1, 2, 3, None, -5, 6)]
    assert_rows(
        flagged_df,
        [*clean_rows, (4, 2, 4), (None, 1, None), (6, 1, 6), (7, 1, 7), (7, 1, 7)],
    )
    clean_df = drop_contaminated(documents(spark, rows), items)
    assert_rows(
        clean_df.select("doc_id", "text"), [rows[i] for i in (0, 1, 2, 5, 6, 8)]
    )
    assert_extra_columns_preserved(clean_df)


def test_handles_empty_benchmark_and_empty_corpus(spark):
    assert (
        drop_contaminated(
            documents(spark, [(1, "text")]), empty_table(spark, ITEMS)
        ).count()
        == 1
    )
    assert (
        flag_contaminated(
            documents(spark, []), literal_table(spark, [(1, "text")], ITEMS)
        ).count()
        == 0
    )
