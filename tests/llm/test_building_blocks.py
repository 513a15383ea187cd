"""Test hashing, anchors, suffix sorting, edit distance and connected components against reference implementations."""

from __future__ import annotations

import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as search_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gaitway.llm.anchors import find_anchored_runs
from gaitway.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    normalize_bytes,
    shingle_hashes,
    text_bytes,
    word_hashes,
)
from gaitway.llm.components import connected_components
from gaitway.llm.edit_distance import edit_distance, is_within_edit_distance
from gaitway.llm.frames import aggregate_by_key, iter_group_slices
from gaitway.llm.lines import compute_sketches
from gaitway.llm.staging import workspace
from gaitway.llm.suffix_sort import PRIME, sort_suffixes
from gaitway.session import settings
from gaitway.sources.files import shared_folder
from tests.comparison import assert_rows
from tests.llm import brute_force

deterministic_settings = search_settings(
    derandomize=True, database=None, deadline=None, max_examples=150
)


@deterministic_settings
@given(st.lists(st.none() | st.text("ab\x00é \n\x0b\x1c", max_size=12), max_size=6))
def test_word_and_shingle_hashes_match_iff_inputs_match(texts):
    words = [tuple(brute_force.words(text)) for text in texts]
    shingles = [
        [tokens[i : i + 2] for i in range(max(len(tokens) - 1, bool(tokens)))]
        for tokens in words
    ]
    hashed_words = word_hashes(
        text_bytes(pa.array(["sliced off", *texts], pa.string())[1:])
    )
    for rows, hashes in (
        (words, hashed_words),
        (shingles, shingle_hashes(hashed_words, 2)),
    ):
        assert hashes.lengths.tolist() == list(map(len, rows))
        items = [item for row in rows for item in row]
        assert (
            len(set(items))
            == len(set(hashes.values))
            == len(set(zip(items, hashes.values)))
        )


def test_normalize_bytes_lowercases_and_strips_punctuation():
    normalized = (
        normalize_bytes(pa.array(["«Été» — l’AN 2, ok。é"])).values.tobytes().decode()
    )
    assert normalized.split() == ["été", "l", "an", "2", "ok", "é"]


@deterministic_settings
@given(
    st.lists(st.text("ab", max_size=30), max_size=4),
    st.integers(1, 4),
    st.integers(0, 5),
)
def test_each_window_has_one_content_defined_anchor(texts, anchor_size, max_offset):
    data = text_bytes(pa.array(texts, pa.string()))
    window = anchor_size + max_offset
    runs = find_anchored_runs(data, window, anchor_size)
    anchors = {}
    n_windows = 0
    for start, end, anchor, key in zip(runs.starts, runs.ends, runs.anchors, runs.keys):
        for i in range(start, end):
            n_windows += 1
            assert 0 <= anchor - i <= max_offset
            assert anchors.setdefault(
                data.values[i : i + window].tobytes(), (anchor - i, key)
            ) == (anchor - i, key)
    assert n_windows == sum(max(len(text) - window + 1, 0) for text in texts)


@deterministic_settings
@given(
    st.text("ab\x00", min_size=1, max_size=70),
    st.integers(1, 70),
    st.sampled_from([PRIME, 2, 5, 101]),
)
def test_suffix_sort_handles_hash_collisions(text, bucket_size, modulus):
    data, starts = text.encode(), np.arange(len(text))
    ends = np.minimum(starts + 20, len(text))
    buckets = starts // bucket_size
    order, lcp = sort_suffixes(
        np.frombuffer(data, np.uint8), starts, ends, buckets, modulus
    )
    suffixes = [(buckets[i], data[i : ends[i]]) for i in order]
    assert suffixes == sorted(suffixes) and sorted(order) == starts.tolist()
    pairs = zip([(-1, b""), *suffixes], suffixes)
    assert lcp.tolist() == [
        len(os.path.commonprefix([a, b])) if x == y else -1 for (x, a), (y, b) in pairs
    ]


@deterministic_settings
@given(
    st.text("abc", max_size=80),
    st.text("abc", max_size=80),
    st.sampled_from([1, 3, 16, 100]),
)
def test_bit_parallel_edit_distance_matches_reference_for_any_block_size(
    source, target, block_size
):
    distance = brute_force.edit_distance(source, target)
    assert edit_distance(source, target, block_size) == distance
    assert is_within_edit_distance(
        source, target, distance, block_size
    ) and not is_within_edit_distance(source, target, distance - 1, block_size)


def test_line_sketch_is_bitwise_or_of_word_sketches():
    lengths = [1, 2, 255, 256, 1000]
    words = RaggedArray(
        np.random.default_rng(0).integers(0, 1 << 64, sum(lengths), np.uint64),
        lengths_to_offsets(lengths),
    )
    word_sketches = compute_sketches(
        RaggedArray(words.values, np.arange(sum(lengths) + 1))
    )
    assert (np.bitwise_count(word_sketches).sum(axis=1) == 1).all()
    assert (
        compute_sketches(words)
        == np.bitwise_or.reduceat(word_sketches, words.offsets[:-1])
    ).all()


def test_groups_are_not_split_at_batch_or_slice_boundaries():
    keys = sorted(random.Random(1).choices(range(40), k=500))
    batches = pa.table({"key": keys, "text": ["abc"] * 500}).to_batches(7)
    chunks = [
        chunk["key"].to_pylist()
        for chunk in iter_group_slices(batches, "key", "text", size=30)
    ]
    assert [key for chunk in chunks for key in chunk] == keys
    assert sum(len(set(chunk)) for chunk in chunks) == 40


def test_join_with_aggregate_uses_aqe_skew_join_for_hot_key(spark, capsys):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    }
    skewed_df = spark.range(100_000, numPartitions=8).withColumn(
        "key", F.least("id", F.lit(20_000))
    )
    with settings(spark, skew_join_conf):
        joined_df = skewed_df.join(
            aggregate_by_key(skewed_df, "key", F.count("*").alias("n")), "key"
        )
        assert joined_df.toArrow().num_rows == 100_000
        joined_df.explain()
    assert "skew=true" in capsys.readouterr().out


@pytest.mark.parametrize(
    "shape", ["path", "random", "star on its greatest node", "none"]
)
@pytest.mark.parametrize("links_at_once", [5, 1000])
def test_connected_components_match_reference(spark, shape, links_at_once):
    rng = random.Random(5)
    edges = {
        "path": [(node, node + 1) for node in range(100)],
        "random": [
            (rng.randrange(-150, 150), rng.randrange(-150, 150)) for _ in range(170)
        ],
        "star on its greatest node": [(node, 500) for node in range(501)] * 2,
        "none": [],
    }[shape]
    roots = brute_force.least_connected(
        {node for edge in edges for node in edge}, edges
    )
    edge_table = pa.table(
        {
            name: pa.array([edge[i] for edge in edges], pa.int64())
            for i, name in enumerate("ab")
        }
    )
    with settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}
    ), workspace(spark, "links") as stage:
        components_df = connected_components(
            spark.createDataFrame(edge_table), stage, links_at_once
        )
        assert_rows(
            components_df,
            [(node, root) for node, root in roots.items() if node != root],
        )
    assert not list(Path(shared_folder(spark)).glob("links-*"))
