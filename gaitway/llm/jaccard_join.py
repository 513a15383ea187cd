"""Document self-join on the Jaccard similarity of word shingles, using a MinHash LSH forest.

Exact duplicates are collapsed first. The labels of the distinct texts are sorted, which lays out each tree's trie
and gives the longest prefix that each text shares with a neighbour. The search starts with full labels and shortens
the prefix until the lowest-similarity link found so far would be detected with the target recall.
Candidate pairs are verified exactly in ``tiles``.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaitway.llm.arrays import text_bytes
from gaitway.llm.components import connected_components
from gaitway.llm.frames import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    Batches,
    Columns,
    map_batches,
    map_slices,
    aggregate_by_key,
    row_key,
    filter_by_row_keys,
    sanitized_text,
)
from gaitway.llm.minhash import (
    DEPTH,
    LEVEL_BITS,
    LSHForest,
    lowercase_word_hashes,
    common_prefix_depth,
)
from gaitway.llm.staging import Stage, materialize, workspace
from gaitway.llm.tiles import assign_tiles, verify_tiles

# Texts with more shingles than this count proportionally more towards a cell's capacity.
_TYPICAL_SHINGLE_COUNT = 1000
_SIGNATURE_SCHEMA = f"{ROW_KEY_SCHEMA}, digest binary, room double, labels binary"
_LEAF_SCHEMA = "tree int, label long, id long"


def similarity_classes(
    docs: DataFrame, forest: LSHForest = LSHForest(), cell_texts: int = 128
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``n_links`` and ``is_representative`` for each row of ``docs``.

    Two rows are linked if the Jaccard similarity of their lower-cased word shingles reaches the threshold. A class is
    a connected component. Its representative is the row with the smallest id (nulls last, ties broken by text hash),
    and that id is the ``class_id``. ``n_links`` counts the other rows linked to a row, including exact duplicates.

    A text shorter than a shingle is treated as one shingle. Null texts and texts without words have no links. Repeated
    rows are exact duplicates of each other and get the same result. Other columns are ignored.
    """
    return _compute_similarity_classes(docs, forest, cell_texts).drop(*ROW_KEY)


def drop_near_duplicates(
    docs: DataFrame, forest: LSHForest = LSHForest(), cell_texts: int = 128
) -> DataFrame:
    """Return one unchanged representative row for each of the ``similarity_classes``, even if that row is repeated."""
    return filter_by_row_keys(
        docs,
        _compute_similarity_classes(docs, forest, cell_texts).where(
            ~F.col("is_representative")
        ),
        "left_anti",
        True,
    )


def _compute_similarity_classes(
    docs: DataFrame, forest: LSHForest, cell_texts: int
) -> DataFrame:
    texts = docs.select(*row_key(), sanitized_text())
    first_key = F.col("first")
    with workspace(docs.sparkSession, "jaccard-join") as stage:
        signatures = stage(
            map_slices(texts, partial(_compute_signatures, forest), _SIGNATURE_SCHEMA)
        )
        distinct_texts = stage(
            signatures.groupBy("digest", "room", "labels")
            .agg(F.min(F.struct(ROW_KEY)).alias("first"), F.count("*").alias("copies"))
            .withColumn("id", F.monotonically_increasing_id())
        )
        classes = stage(
            _assign_classes(
                distinct_texts,
                _search_forest(distinct_texts, texts, forest, cell_texts, stage),
                stage,
            )
        )
        assignments = (
            signatures.join(classes, "digest")
            .select(*ROW_KEY, "first", "n_links")
            .distinct()
        )
        rows = docs.select(*row_key(), F.col("doc_id").cast("long")).join(
            assignments, ROW_KEY, "left"
        )
        result = rows.select(
            *ROW_KEY,
            "doc_id",
            F.when(first_key["row_id"] < F.col("row_id"), first_key["row_id"])
            .otherwise(F.col("doc_id"))
            .alias("class_id"),
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            F.coalesce(first_key == F.struct(ROW_KEY), F.lit(True)).alias(
                "is_representative"
            ),
        )
        return materialize(result, "similarity-classes")


def _search_forest(
    distinct_texts: DataFrame,
    texts: DataFrame,
    forest: LSHForest,
    cell_texts: int,
    stage: Stage,
) -> DataFrame:
    """Search successively shorter prefixes until the target recall is met, and return the results of all tiles."""
    tries = stage(_build_sorted_tries(distinct_texts, forest))
    candidates = distinct_texts.join(tries.select("id").distinct(), "id").select(
        "id", "room", "copies", "first.*"
    )
    candidates = stage(candidates.join(texts, ROW_KEY).dropDuplicates(ROW_KEY))

    results = None
    prev_depth = DEPTH + 1
    depth = DEPTH
    while depth < prev_depth:
        node = F.xxhash64(
            "tree", F.shiftrightunsigned("label", LEVEL_BITS * (DEPTH - depth))
        ).alias("node")
        tiles = assign_tiles(
            tries.where(F.col("reach") >= depth).select(node, "id"),
            candidates,
            cell_texts,
            stage,
        )
        depth_results = stage(
            verify_tiles(tiles, candidates, forest, range(depth, prev_depth))
        )
        results = depth_results if results is None else results.union(depth_results)
        min_similarity = results.agg(F.min("weakest")).first()[0]
        prev_depth = depth
        depth = forest.depth_for(min_similarity or forest.threshold)
    return results


def _build_sorted_tries(distinct_texts: DataFrame, forest: LSHForest) -> DataFrame:
    """Return the sorted candidate leaves of all tries, each with its longest shared prefix length as ``reach``."""
    leaves = map_slices(
        distinct_texts.select("id", "labels"),
        _explode_leaves,
        _LEAF_SCHEMA,
        by="labels",
    )
    # Unlike hash partitioning, range partitioning keeps trie neighbours together and splits a skewed leaf across tasks.
    sorted_leaves = leaves.repartitionByRange(
        "tree", "label", "id"
    ).sortWithinPartitions("tree", "label")
    return map_batches(
        sorted_leaves,
        partial(_shared_prefix_lengths, forest.depth_for(forest.threshold)),
        f"{_LEAF_SCHEMA}, reach int",
    )


def _assign_classes(
    distinct_texts: DataFrame, tile_results: DataFrame, stage: Stage
) -> DataFrame:
    """Map each distinct text's ``digest`` to its ``n_links`` and the ``first`` row of its class."""
    roots = connected_components(tile_results.select("id", "root"), stage).toDF(
        "id", "root"
    )
    link_counts = (
        tile_results.groupBy("id")
        .agg(F.sum("links").alias("links"))
        .join(roots, "id", "left")
    )
    n_links = (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")
    root = F.coalesce("root", "id").alias("root")
    members = stage(
        distinct_texts.join(link_counts, "id", "left").select(
            "digest", "first", root, n_links
        )
    )
    return members.drop("first").join(
        aggregate_by_key(members, "root", F.min("first").alias("first")), "root"
    )


def _compute_signatures(forest: LSHForest, batch: pa.RecordBatch) -> Columns:
    """Compute the exact-deduplication digest, size weight and LSH labels of each text that has words."""
    words = lowercase_word_hashes(batch["text"])
    nonempty_rows, words = np.flatnonzero(words.lengths), words.without_empty_rows()
    labels = forest.labels(forest.shingles(words))
    return (
        *batch.select(ROW_KEY).take(nonempty_rows).columns,
        [xxhash.xxh3_128_digest(words.row(row)) for row in range(len(words))],
        np.maximum(words.lengths / _TYPICAL_SHINGLE_COUNT, 1),
        [row.tobytes() for row in labels],
    )


def _explode_leaves(batch: pa.RecordBatch) -> Columns:
    labels = text_bytes(batch["labels"]).values.view(np.uint64)
    n_trees = len(labels) // len(batch)
    return (
        np.tile(np.arange(n_trees), len(batch)),
        labels,
        np.repeat(batch["id"].to_numpy(), n_trees),
    )


def _shared_prefix_lengths(shortest: int, batches: Batches) -> Iterator[Columns]:
    """Add each sorted leaf's longest common prefix length with a neighbour, dropping leaves below ``shortest``.

    A leaf at a batch boundary has an unseen neighbour, so it is assumed to share its full label.
    """
    for batch in filter(len, batches):
        trees = batch["tree"].to_numpy()
        labels = batch["label"].to_numpy().view(np.uint64)
        prefix_lengths = np.pad(
            common_prefix_depth(labels[1:] ^ labels[:-1]) * (trees[1:] == trees[:-1]),
            1,
            constant_values=DEPTH,
        )
        longest = np.maximum(prefix_lengths[1:], prefix_lengths[:-1])
        yield *batch.filter(longest >= shortest).columns, longest[longest >= shortest]
