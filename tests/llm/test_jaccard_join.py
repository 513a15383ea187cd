"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

import random

import numpy as np
import pytest

from gaitway.llm import queries
from gaitway.llm.arrays import (
    RaggedArray,
    mix_hashes,
    lengths_to_offsets,
    concat_ranges,
)
from gaitway.llm.jaccard_join import drop_near_duplicates, similarity_classes
from gaitway.llm.minhash import LSHForest, common_prefix_depth
from tests.comparison import assert_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    edge_case_rows,
    documents,
    replace_words,
    random_words,
    stored_texts,
)


def test_query_matches_reference_on_sample_corpus(spark, small_data):
    expected = brute_force.similarity_classes(stored_texts(small_data))
    assert_rows(queries.jaccard_join(spark, small_data), expected)
    assert any(degree for _, _, degree, _ in expected)


def test_handles_multi_cell_cluster_transitive_chain_and_threshold_pairs(spark):
    rng = random.Random(2)
    base_words = random_words("crowd", 150)
    chain_words = random_words("chain", 200)
    boundary_words = random_words("limit", 54)
    texts = [
        replace_words(base_words, *rng.sample(range(150), rng.randrange(4)), mark=n)
        for n in range(120)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 100, 8)]
    texts += [
        " ".join(boundary_words),
        " ".join(boundary_words[:44]),
        " ".join(boundary_words[11:]),
        "Two words",
        "two\nWORDS",
        "two words more",
    ]
    texts = dict(zip(rng.sample(range(1000), len(texts)), texts))
    clusters_df = similarity_classes(documents(spark, texts.items()), cell_texts=10)
    assert_rows(clusters_df, brute_force.similarity_classes(texts))


def test_shortens_prefixes_to_find_low_similarity_pairs(spark):
    forest, texts = LSHForest(threshold=0.5), {}
    for i in range(40):
        words = random_words(i, 84)
        texts |= {2 * i: " ".join(words), 2 * i + 1: " ".join(words[: 44 + i])}
    assert forest.recall_at(0.5, 8) < 0.2
    clusters_df = similarity_classes(documents(spark, texts.items()), forest)
    assert_rows(clusters_df, brute_force.similarity_classes(texts, threshold=0.5))


def test_label_prefix_collision_rate_matches_recall_model():
    forest, n_pairs = LSHForest(), 50_000

    def compute_labels(set_size: int) -> np.ndarray:
        lengths = np.full(n_pairs, set_size)
        return forest.labels(
            RaggedArray(
                mix_hashes(
                    concat_ranges(np.arange(n_pairs) * 50, lengths).astype(np.uint64)
                ),
                lengths_to_offsets(lengths),
            )
        )

    depths = common_prefix_depth(compute_labels(50) ^ compute_labels(40))
    assert [(depths >= depth).mean() for depth in (1, 6, 8)] == pytest.approx(
        [0.8, 0.8**6, 0.8**8], abs=0.01
    )
    for depth in (8, forest.depth_for(0.8)):
        expected_misses = n_pairs * (1 - forest.recall_at(0.8, depth))
        assert (
            depths.max(axis=1) < depth
        ).sum() <= expected_misses + 3 * expected_misses**0.5


def test_rejects_unreachable_recall_target():
    with pytest.raises(ValueError, match="cannot reach"):
        LSHForest(threshold=0.1, trees=4)


def test_handles_edge_case_rows(spark):
    rows = edge_case_rows()
    rows += [(8, rows[3][1] + " and more"), (9, rows[4][1])]
    singleton_rows = [(doc_id, doc_id, 0, True) for doc_id in (1, 2, 3, None, -5, 6, 6)]
    clustered_rows = [
        (4, 4, 1, True),
        (8, 4, 1, False),
        (9, 9, 1, True),
        (None, 9, 1, False),
        (7, 7, 1, True),
        (7, 7, 1, True),
    ]
    assert_rows(
        similarity_classes(documents(spark, rows)), singleton_rows + clustered_rows
    )
    deduped_df = drop_near_duplicates(documents(spark, rows))
    assert_rows(
        deduped_df.select("doc_id"),
        [(doc_id,) for doc_id in (1, 2, 3, None, -5, 6, 6, 4, 9, 7)],
    )
    assert_extra_columns_preserved(deduped_df)


def test_handles_empty_input(spark):
    assert similarity_classes(documents(spark, [])).count() == 0
