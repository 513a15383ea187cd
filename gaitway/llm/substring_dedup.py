"""Word-level substring deduplication using a compacted De Bruijn graph.

Every window of k words is an edge from its first k - 1 words to its last k - 1. Two repeated edges are merged if
the first is always followed by the second and the second occurs nowhere else. Merged edges form non-branching
paths, each represented by its first and last edge. Joining these endpoints to their source positions locates every
occurrence of every path. Occurrences are verified against the text, so hash collisions never cause false removals.

The graph is built only over the segments that the ``anchors`` prefilter cannot prove unique. Edges are counted with
map-side aggregation, and the occurrences of a path are never collected into one group.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaitway.llm.anchors import find_candidate_windows
from gaitway.llm.arrays import (
    RaggedArray,
    concat_ranges,
    shingle_hashes,
    text_bytes,
    word_hashes,
    word_spans,
)
from gaitway.llm.frames import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    Columns,
    map_slices,
    row_key,
    sanitized_text,
    with_computed_columns,
)
from gaitway.llm.spans import SPANS_TYPE, spans_by_row, subtract_spans
from gaitway.llm.staging import Stage, materialize, workspace

_SEGMENT_SCHEMA = f"{ROW_KEY_SCHEMA}, start int, words binary"
_OCCURRENCE_SCHEMA = "edge long, following long, stretch long, at int"
_RESULT_SCHEMA = (
    f"text string, n_words long, n_removed long, removed_spans {SPANS_TYPE}"
)


def remove_repeated_words(
    docs: DataFrame, window: int = 35, hash_bits: int = 64
) -> DataFrame:
    """Remove all words covered by a sequence of ``window`` words that occurs more than once in the corpus.

    Words are split on ASCII whitespace and compared exactly. Every occurrence is removed, including repeats within
    one text; the rest of ``text`` keeps its spacing. Adds ``n_words``, ``n_removed`` and ``removed_spans`` (word
    offsets into the input). ``hash_bits`` is the width of the edge hash and affects only performance.

    Null text becomes an empty string. Null ids are treated as ordinary values, and duplicate rows count as repeats.
    Other columns are preserved unless an output column replaces them.
    """
    texts = docs.select(*row_key(), sanitized_text())
    with workspace(docs.sparkSession, "substring-dedup") as stage:
        candidates = find_candidate_windows(
            texts, _hash_words, window, core=-(-window // 3), stage=stage
        )
        segments = map_slices(
            texts.join(candidates, ROW_KEY),
            partial(_extract_candidate_segments, window),
            _SEGMENT_SCHEMA,
        )
        segments = stage(
            segments.withColumn("stretch", F.monotonically_increasing_id())
        )
        occurrences = map_slices(
            segments,
            partial(_extract_edges, window, hash_bits),
            _OCCURRENCE_SCHEMA,
            by="words",
        )
        endpoints = stage(find_path_endpoints(stage(find_repeated_edges(occurrences))))
        segments_with_endpoints = segments.join(
            stage(_endpoints_by_segment(occurrences, endpoints)), "stretch"
        )
        paths = stage(
            map_slices(
                segments_with_endpoints,
                partial(_extract_path_text, window),
                f"{_SEGMENT_SCHEMA}, end int, path long",
                by="words",
            )
        )
        spans = _verified(paths, window, stage).groupBy(ROW_KEY)
        spans = materialize(
            spans.agg(F.collect_list(F.struct("start", "end")).alias("spans")),
            "repeated-words",
        )
    return with_computed_columns(docs, _remove_spans, _RESULT_SCHEMA, facts=spans)


def find_repeated_edges(occurrences: DataFrame) -> DataFrame:
    """Return repeated edges with their occurrence count (``uses``) and unique successor (``next``), if any."""
    min_successor = F.min("following")
    unique_successor = F.when(
        (min_successor == F.max("following")) & (min_successor != F.col("edge")),
        min_successor,
    )
    return (
        occurrences.groupBy("edge")
        .agg(F.count("*").alias("uses"), unique_successor.alias("next"))
        .where("uses > 1")
    )


def find_path_endpoints(edges: DataFrame) -> DataFrame:
    """Compact the graph into non-branching paths and return the edges that start or end a path."""
    predecessors = edges.select(
        F.col("edge").alias("previous"), F.col("next").alias("edge"), "uses"
    ).dropna()
    links = predecessors.join(
        edges.withColumn("known", F.lit(True)), ["edge", "uses"], "full"
    )
    heads = links.where("known and previous is null").select(
        "edge", F.lit(True).alias("opens")
    )
    tails = (
        links.where("known is null")
        .select("previous")
        .union(edges.where("next is null").select("edge"))
    )
    endpoints = heads.union(tails.withColumn("opens", F.lit(False)))
    return endpoints.groupBy("edge").agg(
        F.bool_or("opens").alias("opens"), F.bool_or(~F.col("opens")).alias("closes")
    )


def _endpoints_by_segment(occurrences: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Collect the positions in each segment where paths start (``heads``) and end (``tails``)."""
    heads = F.sort_array(F.collect_list(F.when(F.col("opens"), F.struct("at", "edge"))))
    tails = F.sort_array(F.collect_list(F.when(F.col("closes"), F.col("at"))))
    return (
        occurrences.join(endpoints, "edge")
        .groupBy("stretch")
        .agg(heads.alias("heads"), tails.alias("tails"))
    )


def _verified(paths: DataFrame, window: int, stage: Stage) -> DataFrame:
    """Return the spans of paths whose occurrences all match. On a hash collision, compare each window exactly."""
    variant_counts = paths.select("path", "words").distinct().groupBy("path").count()
    collisions = stage(variant_counts.where("count > 1").select("path"))
    if collisions.isEmpty():
        return paths
    offset = F.col("at")
    start = F.col("start") + F.col("at")
    windows = (
        paths.join(collisions, "path")
        .withColumn("words", F.split(F.col("words").cast("string"), " "))
        .withColumn(
            "at", F.explode(F.sequence(F.lit(0), F.array_size("words") - window))
        )
        .withColumns(
            {
                "start": start,
                "end": start + window,
                "words": F.slice("words", offset + 1, window),
            }
        )
    )
    repeated = windows.join(
        stage(windows.groupBy("words").count().where("count > 1")), "words"
    )
    span_cols = *ROW_KEY, "start", "end"
    return (
        paths.join(collisions, "path", "left_anti")
        .select(*span_cols)
        .union(repeated.select(*span_cols))
    )


def _hash_words(texts: pa.Array) -> RaggedArray:
    return word_hashes(text_bytes(texts))


def _extract_candidate_segments(window: int, batch: pa.RecordBatch) -> Columns:
    """Extract the words of each maximal run of candidate windows, joined by single spaces."""
    row_indices, starts, segments = [], [], []
    texts = batch["text"].cast(pa.binary()).to_pylist()
    for row_index, (text, candidates) in enumerate(
        zip(texts, spans_by_row(batch["suspects"]))
    ):
        words = text.split()
        for start, end in candidates:
            row_indices.append(row_index)
            starts.append(start)
            segments.append(b" ".join(words[start : end + window - 1]))
    return *batch.select(ROW_KEY).take(row_indices).columns, starts, segments


def _extract_edges(window: int, hash_bits: int, batch: pa.RecordBatch) -> Columns:
    """Extract each segment's edges and their successors. The last edge gets a self-link, which is never merged."""
    window_hashes = shingle_hashes(_hash_words(batch["words"]), window)
    edges = window_hashes.values >> (64 - hash_bits)
    successors = np.roll(edges, -1)
    last_indices = window_hashes.offsets[1:] - 1
    successors[last_indices] = edges[last_indices]
    positions = concat_ranges(
        np.zeros(len(window_hashes), np.int64), window_hashes.lengths
    )
    return (
        edges,
        successors,
        np.repeat(batch["stretch"].to_numpy(), window_hashes.lengths),
        positions,
    )


def _extract_path_text(window: int, batch: pa.RecordBatch) -> Columns:
    """Extract the text of each path occurrence. Heads and tails alternate within a segment, so they pair by index."""
    text = text_bytes(batch["words"])
    heads = batch["heads"].flatten()
    row_indices, (starts, ends) = pc.list_parent_indices(
        batch["heads"]
    ).to_numpy(), word_spans(text)
    path_starts = heads.field("at").to_numpy()
    path_ends = batch["tails"].flatten().to_numpy() + window
    data = text.values.tobytes()
    row_offsets = starts.offsets[row_indices]
    segment_starts = batch["start"].to_numpy()[row_indices]
    path_texts = [
        data[a:b]
        for a, b in zip(
            starts.values[row_offsets + path_starts].tolist(),
            ends[row_offsets + path_ends - 1].tolist(),
        )
    ]
    return (
        *batch.select(ROW_KEY).take(row_indices).columns,
        segment_starts + path_starts,
        path_texts,
        segment_starts + path_ends,
        heads.field("edge"),
    )


def _remove_spans(batch: pa.RecordBatch) -> Columns:
    """Remove each span, from its first word up to the next retained word."""
    texts = text_bytes(batch["text"])
    removed_spans = spans_by_row(batch["spans"])
    starts, _ = word_spans(texts)
    cleaned_texts = []
    for row_index, spans in enumerate(removed_spans):
        boundaries = (
            np.append(starts.row(row_index), texts.offsets[row_index + 1])
            if spans
            else ()
        )
        retained_spans = subtract_spans(
            [texts.offsets[row_index : row_index + 2]],
            [(boundaries[start], boundaries[end]) for start, end in spans],
        )
        cleaned_texts.append(
            b"".join(texts.values[start:end] for start, end in retained_spans)
        )
    return (
        cleaned_texts,
        starts.lengths,
        [sum(end - start for start, end in spans) for spans in removed_spans],
        removed_spans,
    )
