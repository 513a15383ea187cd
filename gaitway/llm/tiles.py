"""Verify similarity join candidates without materialising a row per pair.

Similar texts are hash-partitioned into cells of bounded size. A tile pairs two cells that share a trie node, or a cell
with itself. One task verifies a tile exactly and returns only link counts and a spanning forest. This spreads a large
near-duplicate cluster across many tasks and checks each pair once, no matter how many trees it collides in.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaitway.llm.arrays import run_starts
from gaitway.llm.frames import (
    Batches,
    Columns,
    map_batches,
    aggregate_by_key,
    iter_group_slices,
)
from gaitway.llm.minhash import LSHForest, lowercase_word_hashes, common_prefix_depth
from gaitway.llm.staging import Stage

_CELL_GROWTH, _MATRIX_COLUMNS = 8, 4096


def assign_tiles(
    node_members: DataFrame, texts: DataFrame, texts_per_cell: int, stage: Stage
) -> DataFrame:
    """Assign texts to tiles from their trie ``node`` memberships, returning ``tile``, source ``cell`` and text ``id``.

    Texts are grouped by the minimum id across their nodes, and each group gets enough cells for its total ``room``.
    A text is replicated for every cell in its group, so very large groups use cells a few times ``texts_per_cell``.
    """
    nodes = aggregate_by_key(
        node_members, "node", F.min("id").alias("leader"), F.count("*").alias("n")
    ).where("n > 1")
    text_groups = node_members.join(nodes, "node").groupBy("id")
    text_groups = text_groups.agg(
        F.min("leader").alias("leader"), F.collect_list("node").alias("nodes")
    )
    text_groups = stage(text_groups.join(texts.select("id", "room"), "id"))

    capacity = F.least(
        F.greatest(2 * F.sqrt(F.sum("room")), F.lit(texts_per_cell)),
        F.lit(_CELL_GROWTH * texts_per_cell),
    )
    cell_counts = aggregate_by_key(
        text_groups, "leader", F.ceil(F.sum("room") / capacity).alias("cells")
    )
    cell = F.xxhash64("leader", F.pmod(F.xxhash64("id"), F.col("cells"))).alias("cell")
    node_cells = text_groups.join(cell_counts, "leader").select(
        F.explode("nodes").alias("node"), cell, "id"
    )
    node_cells = stage(
        node_cells.groupBy("node", "cell").agg(F.collect_list("id").alias("ids"))
    )

    cell_pairs = node_cells.join(
        node_cells.select("node", F.col("cell").alias("other")), "node"
    ).groupBy("cell", "other")
    cell_pairs = cell_pairs.agg(
        F.array_distinct(F.flatten(F.collect_list("ids"))).alias("ids")
    )
    tile = F.xxhash64(F.least("cell", "other"), F.greatest("cell", "other")).alias(
        "tile"
    )
    return cell_pairs.select(tile, "cell", F.explode("ids").alias("id"))


def verify_tiles(
    tiles: DataFrame, texts: DataFrame, forest: LSHForest, depths: range
) -> DataFrame:
    """Verify the candidate pairs whose longest common prefix length is in ``depths``.

    Returns one row per tile and linked text: the minimum id in its connected component within the tile (``root``),
    its number of ``links`` to copies of other texts, and its lowest link similarity (``weakest``).
    """
    tile_texts = (
        tiles.join(texts.select("id", "copies", "text"), "id")
        .repartition("tile")
        .sortWithinPartitions("tile")
    )
    return map_batches(
        tile_texts,
        partial(_verify_batches, forest, depths),
        "id long, root long, links long, weakest double",
    )


def _verify_batches(
    forest: LSHForest, depths: range, batches: Batches
) -> Iterator[Columns]:
    for batch in iter_group_slices(batches, "tile", "text"):
        shingles = forest.shingles(lowercase_word_hashes(batch["text"]))
        columns, outputs = [
            forest.labels(shingles),
            *(batch[name].to_numpy() for name in ("id", "cell", "copies")),
        ], []
        for start, end in pairwise([*run_starts(batch["tile"].to_numpy()), len(batch)]):
            labels, ids, cells, copies = (column[start:end] for column in columns)
            if (candidates := _candidate_pairs(labels, cells, depths)).any():
                similarity = _pairwise_jaccard(
                    [np.unique(shingles.row(row)) for row in range(start, end)]
                )
                links = candidates & (similarity >= forest.threshold)
                results = (
                    ids,
                    _find_component_roots(ids, links),
                    links @ copies,
                    np.where(links, similarity, 1).min(axis=1),
                )
                outputs.append([result[links.any(axis=1)] for result in results])
        if outputs:
            yield [np.concatenate(column) for column in zip(*outputs)]


def _candidate_pairs(
    labels: np.ndarray, cells: np.ndarray, depths: range
) -> np.ndarray:
    """Return a mask of the pairs this tile verifies. Same-cell pairs belong only to that cell's tile with itself."""
    depth = common_prefix_depth(
        np.array([(labels ^ label).min(axis=1) for label in labels])
    )
    is_cross_cell = cells[:, None] != cells
    in_tile = is_cross_cell if is_cross_cell.any() else ~np.eye(len(cells), dtype=bool)
    return in_tile & (depth >= depths.start) & (depth < depths.stop)


def _pairwise_jaccard(sets: list[np.ndarray]) -> np.ndarray:
    """Compute exact Jaccard similarities by multiplying the incidence matrix of shared elements by its transpose."""
    sizes = np.array([len(elements) for elements in sets])
    _, element_ids, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = counts[element_ids] > 1
    rows = np.repeat(np.arange(len(sets)), sizes)[is_shared]
    columns = (np.cumsum(counts > 1) - 1)[element_ids[is_shared]]
    intersection = np.zeros((len(sets), len(sets)))
    n_columns = np.count_nonzero(counts > 1)
    for start in range(0, n_columns, _MATRIX_COLUMNS):
        in_chunk = (columns >= start) & (columns < start + _MATRIX_COLUMNS)
        incidence = np.zeros(
            (len(sets), min(n_columns - start, _MATRIX_COLUMNS)), np.float32
        )
        incidence[rows[in_chunk], columns[in_chunk] - start] = 1
        intersection += incidence @ incidence.T
    return intersection / (sizes[:, None] + sizes - intersection)


def _find_component_roots(ids: np.ndarray, links: np.ndarray) -> np.ndarray:
    """Return the minimum id in each text's connected component within the tile."""
    while (
        (min_neighbour_ids := np.where(links, ids, ids[:, None]).min(axis=1)) < ids
    ).any():
        ids = min_neighbour_ids
    return ids
