"""Byte-level substring deduplication using suffix arrays sorted with hash comparisons.

Consecutive windows that share an anchor (see ``anchors``) form a piece of text, and identical windows can only
occur in pieces with the same anchor. Pieces are therefore partitioned into buckets by anchor, and two suffix arrays
are built per bucket. The first, over the text read backward from the anchors, finds where matches between pieces
start. The second, over the suffixes at those positions, gives each repeat's length from the longest common prefix
(LCP) of adjacent suffixes.

Identical pieces are deduplicated before the shuffle. Buckets that are still oversized are split without losing
matches: their pieces are divided into runs of fewer windows, which share a longer substring (the core), and are
rebucketed by that core.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaitway.llm.anchors import find_anchored_runs, find_candidate_windows
from gaitway.llm.arrays import RaggedArray, concat_ranges, run_starts, text_bytes
from gaitway.llm.frames import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    Batches,
    Columns,
    map_batches,
    map_slices,
    row_key,
    iter_group_slices,
    sanitized_text,
    with_computed_columns,
)
from gaitway.llm.spans import SPANS_TYPE, merge_spans, spans_by_row, subtract_spans
from gaitway.llm.staging import Stage, materialize, workspace
from gaitway.llm.suffix_sort import sort_suffixes

_SPLIT_FANOUT = 4


def remove_repeated_bytes(
    docs: DataFrame, window: int = 400, bucket_pieces: int = 512
) -> DataFrame:
    """Remove all UTF-8 bytes covered by a substring of ``window`` bytes that occurs more than once in the corpus.

    Every occurrence is removed, including overlapping ones within a text, and matches never span texts. Adds
    ``n_bytes``, ``n_removed``, ``removed_spans`` (merged byte ranges of the input) and ``kept_bytes``. ``text``
    retains only complete characters. Buckets with more than ``bucket_pieces`` pieces are split, which affects only
    performance.

    Null text becomes an empty string. Null ids are treated as ordinary values, and duplicate rows count as repeats.
    Other columns are preserved unless an output column replaces them.
    """
    texts = docs.select(*row_key(), sanitized_text())
    core = window - window * 5 // 8
    with workspace(docs.sparkSession, "suffix-dedup") as stage:
        candidates = stage(
            find_candidate_windows(texts, text_bytes, window, core, stage)
        )
        schema = f"{ROW_KEY_SCHEMA}, bucket long, lead int, piece binary, start int, uses long"
        pieces = map_slices(
            texts.join(candidates, ROW_KEY),
            partial(_extract_pieces, window, core),
            schema,
        )
        pieces = reduce(
            DataFrame.unionByName,
            _split_oversized_buckets(pieces, window, core, bucket_pieces, stage),
        )
        partitioned = pieces.repartition("bucket").sortWithinPartitions("bucket")
        unique_windows = map_batches(
            partitioned,
            partial(_find_unique_windows, window),
            f"{ROW_KEY_SCHEMA}, start int, end int",
        )
        unique_spans = unique_windows.groupBy(ROW_KEY).agg(
            F.collect_list(F.struct("start", "end")).alias("cleared")
        )
        spans = materialize(
            candidates.join(unique_spans, ROW_KEY, "left"), "repeated-bytes"
        )
    schema = f"text string, n_bytes long, n_removed long, removed_spans {SPANS_TYPE}, kept_bytes binary"
    return with_computed_columns(
        docs, partial(_remove_spans, window), schema, facts=spans
    )


def _split_oversized_buckets(
    pieces: DataFrame, window: int, core: int, max_bucket_size: int, stage: Stage
) -> Iterator[DataFrame]:
    """Yield DataFrames of distinct pieces, bucketed within the size limit, that together cover every window once.

    ``lead`` is the byte offset of the core within a piece. A piece's source location (row key and ``start``) is
    only valid if the piece occurs once.
    """
    windows_per_piece = window - core + 1
    while True:
        location_aggs = (F.min(name).alias(name) for name in (*ROW_KEY, "start"))
        pieces = stage(
            pieces.groupBy("bucket", "lead", "piece").agg(
                F.sum("uses").alias("uses"), *location_aggs
            )
        )
        oversized_buckets = stage(
            pieces.groupBy("bucket")
            .count()
            .where(F.col("count") > max_bucket_size)
            .select("bucket")
        )
        if windows_per_piece == 1 or oversized_buckets.isEmpty():
            yield pieces
            return
        yield pieces.join(oversized_buckets, "bucket", "left_anti")
        windows_per_piece = -(-windows_per_piece // _SPLIT_FANOUT)
        pieces = _split(
            pieces.join(oversized_buckets, "bucket"), window, windows_per_piece
        )


def _split(pieces: DataFrame, window: int, windows_per_piece: int) -> DataFrame:
    """Split pieces into shorter runs of windows, counting back from the core so identical windows share a bucket."""
    core_offset = F.explode(
        F.sequence("lead", F.lit(0), F.lit(-windows_per_piece))
    ).alias("core_at")
    first_start = F.greatest(F.col("core_at") - windows_per_piece + 1, F.lit(0))
    last_start = F.least("core_at", F.length("piece") - window)
    return (
        pieces.select("*", core_offset)
        .where(first_start <= last_start)
        .withColumns(
            {
                "bucket": F.xxhash64(
                    F.substring(
                        "piece", F.col("core_at") + 1, window - windows_per_piece + 1
                    )
                ),
                "lead": F.col("core_at") - first_start,
                "piece": F.substring(
                    "piece", first_start + 1, last_start - first_start + window
                ),
                "start": F.col("start") + first_start,
            }
        )
    )


def _extract_pieces(window: int, core: int, batch: pa.RecordBatch) -> Columns:
    """Extract the distinct pieces, with occurrence counts, from a batch's candidate segments."""
    texts = batch["text"].cast(pa.binary()).to_pylist()
    candidates = [
        (row_index, *span)
        for row_index, spans in enumerate(spans_by_row(batch["suspects"]))
        for span in spans
    ]
    segments = text_bytes(
        pa.array(
            [
                texts[row_index][start : end + window - 1]
                for row_index, start, end in candidates
            ]
        )
    )
    runs = find_anchored_runs(segments, window, core)
    data = segments.values.tobytes()
    distinct_pieces: dict[bytes, list[int]] = {}
    for run_index, (start, end) in enumerate(
        zip(runs.starts.tolist(), runs.ends.tolist())
    ):
        distinct_pieces.setdefault(data[start : end + window - 1], [run_index, 0])[
            1
        ] += 1
    first_runs, occurrence_counts = np.array(list(distinct_pieces.values())).T
    segment_indices = runs.rows[first_runs]
    row_indices, segment_starts, _ = np.array(candidates)[segment_indices].T
    starts = (
        segment_starts + runs.starts[first_runs] - segments.offsets[segment_indices]
    )
    core_offsets = runs.anchors[first_runs] - runs.starts[first_runs]
    return (
        *batch.select(ROW_KEY).take(row_indices).columns,
        runs.keys[first_runs],
        core_offsets,
        list(distinct_pieces),
        starts,
        occurrence_counts,
    )


def _find_unique_windows(window: int, batches: Batches) -> Iterator[Columns]:
    """Yield start-offset ranges of unique windows. Their pieces occur only once, so the source location is valid."""
    for batch in iter_group_slices(batches, "bucket", "piece", size=1 << 20):
        pieces = text_bytes(batch["piece"])
        buckets, core_offsets, starts, occurrence_counts = (
            batch[name].to_numpy() for name in ("bucket", "lead", "start", "uses")
        )
        piece_indices, repeat_starts = _find_repeat_starts(
            pieces, pieces.offsets[:-1] + core_offsets, buckets
        )
        order, lcp = sort_suffixes(
            pieces.values,
            repeat_starts,
            pieces.offsets[piece_indices + 1],
            buckets[piece_indices],
        )
        repeat_lengths = np.maximum(lcp, np.roll(lcp, -1))
        repeat_ends = np.zeros(len(pieces.values), np.int64)
        repeat_ends[repeat_starts[order]] = repeat_starts[order] + repeat_lengths
        window_counts = np.where(occurrence_counts > 1, 0, pieces.lengths - window + 1)
        row_indices = np.repeat(np.arange(len(pieces)), window_counts)
        window_starts = concat_ranges(pieces.offsets[:-1], window_counts)
        is_unique = (
            np.maximum.accumulate(repeat_ends)[window_starts] < window_starts + window
        )
        row_indices = row_indices[is_unique]
        unique_starts = window_starts[is_unique]
        bounds = np.append(
            run_starts(row_indices, unique_starts - np.arange(len(unique_starts))),
            len(unique_starts),
        )
        row_indices = row_indices[bounds[:-1]]
        span_starts = (
            starts[row_indices]
            + unique_starts[bounds[:-1]]
            - pieces.offsets[row_indices]
        )
        yield *batch.select(ROW_KEY).take(
            row_indices
        ).columns, span_starts, span_starts + np.diff(bounds)


def _find_repeat_starts(
    pieces: RaggedArray, core_starts: np.ndarray, buckets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the piece indices and sorted positions where a match with another piece in the same bucket starts.

    With pieces sorted by their text read backward from the core, the match length of any two is the minimum LCP
    between them. A length therefore applies to every piece in a run whose minimum LCP equals that length.
    """
    size = len(pieces.values)
    order, lcp = sort_suffixes(
        pieces.values[::-1], size - core_starts, size - pieces.offsets[:-1], buckets
    )
    start_arrays = [np.zeros(0, np.int64)]
    for length in np.unique(lcp[lcp >= 0]):
        run_ids = np.cumsum(lcp < length)
        is_branching = np.zeros(len(run_ids) + 1, bool)
        is_branching[run_ids[lcp == length]] = True
        start_arrays.append(core_starts[order[is_branching[run_ids]]] - length)
    repeat_starts = np.sort(np.concatenate(start_arrays))
    return pieces.owner_of(repeat_starts), repeat_starts


def _remove_spans(window: int, batch: pa.RecordBatch) -> Columns:
    texts = batch["text"].cast(pa.binary()).to_pylist()
    rows = []
    for text, candidates, unique_spans in zip(
        texts, spans_by_row(batch["suspects"]), spans_by_row(batch["cleared"])
    ):
        removed_spans = merge_spans(
            (start, end + window - 1)
            for start, end in subtract_spans(candidates, unique_spans)
        )
        parts = [
            text[start:end]
            for start, end in subtract_spans([(0, len(text))], removed_spans)
        ]
        retained_bytes = b"".join(parts)
        cleaned_text = (
            "".join(part.decode(errors="ignore") for part in parts)
            if removed_spans
            else retained_bytes
        )
        rows.append(
            (
                cleaned_text,
                len(text),
                len(text) - len(retained_bytes),
                removed_spans,
                retained_bytes,
            )
        )
    return [list(column) for column in zip(*rows)]
