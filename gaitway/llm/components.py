"""Connected components using task-local contraction and small-star/large-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaitway.llm.frames import Batches, Columns, map_batches, aggregate_by_key
from gaitway.llm.staging import Stage


def connected_components(
    edges_df: DataFrame, stage: Stage, links_at_once: int = 1 << 17
) -> DataFrame:
    """Map each non-root ``node`` in a two-column edge list to its ``root``, the smallest node in its component.

    In each iteration, tasks contract about ``links_at_once`` edges at a time into stars, and joins merge overlapping
    stars. Each edge is joined to a single aggregated row, so adjacency lists are never collected. The number of
    iterations is logarithmic in the component size.
    """
    while True:
        edges_df = stage(edges_df)
        coalesced_df = edges_df.coalesce(edges_df.count() // links_at_once + 1)
        stars_df = stage(
            map_batches(
                coalesced_df,
                partial(_contract_edges, links_at_once),
                "node long, root long",
            )
        )
        if _are_stars_disjoint(stars_df):
            return stars_df
        edges_df = _large_star(_small_star(stars_df))


def _contract_edges(links_at_once: int, batches: Batches) -> Iterator[Columns]:
    edge_buffer = []
    for batch in batches:
        edge_buffer.append(
            np.column_stack([column.to_numpy() for column in batch.columns])
        )
        if sum(map(len, edge_buffer)) >= links_at_once:
            yield _build_stars(np.concatenate(edge_buffer))
            edge_buffer = []
    if edge_buffer:
        yield _build_stars(np.concatenate(edge_buffer))


def _build_stars(edges: np.ndarray) -> Columns:
    """Run union-find: attach each edge's larger root to the smaller and compress paths until no edge spans trees."""
    nodes, endpoints = np.unique(edges.ravel(), return_inverse=True)
    roots = np.arange(len(nodes))
    endpoints = endpoints.reshape(-1, 2)
    while len(endpoints := endpoints[endpoints[:, 0] != endpoints[:, 1]]):
        np.minimum.at(roots, endpoints.max(axis=1), endpoints.min(axis=1))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    non_root_mask = nodes[roots] != nodes
    return nodes[non_root_mask], nodes[roots[non_root_mask]]


def _are_stars_disjoint(edges_df: DataFrame) -> bool:
    """Check that no stars overlap: every node with a root has exactly one and is not itself a root."""
    endpoints_df = edges_df.select("node", F.lit(1).alias("roots")).union(
        edges_df.select("root", F.lit(0))
    )
    return (
        endpoints_df.groupBy("node")
        .agg(((F.max("roots") == 1) & (F.count("*") > 1)).alias("open"))
        .where("open")
        .isEmpty()
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    child_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return (
        edges_df.join(_min_neighbours(edges_df), "node")
        .select(child_node, "least")
        .toDF("node", "root")
        .distinct()
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    joined_df = edges_df.join(
        _min_neighbours(edges_df).toDF("root", "least"), "root", "left"
    )
    return joined_df.select(
        "node", F.coalesce("least", "root").alias("root")
    ).distinct()


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    return aggregate_by_key(edges_df, "node", F.min("root").alias("least"))
