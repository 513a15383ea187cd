"""A minimizer-based prefilter for duplicate windows, with no false negatives.

A window's anchor is its minimizer: the k-gram (of length ``core``) with the smallest hash, leftmost on ties. Identical
windows have the same anchor at the same offset, so a window whose anchor is unique in the corpus cannot be a duplicate.
Adjacent windows share anchors, so only a small fraction of positions needs to be shuffled.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaitway.llm.arrays import RaggedArray, run_starts, window_hashes
from gaitway.llm.frames import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    Columns,
    map_slices,
    aggregate_by_key,
)
from gaitway.llm.staging import Stage

_POSITION_MASK = (1 << 32) - 1


@dataclass(frozen=True)
class AnchoredRuns:
    """Runs of windows sharing an anchor: row index, half-open range of window starts, anchor position and hash."""

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    anchors: np.ndarray
    keys: np.ndarray


def find_anchored_runs(
    symbols: RaggedArray, window_size: int, core: int
) -> AnchoredRuns:
    """Group each row's windows into runs that share an anchor. Positions index into the flattened values."""
    hashes = window_hashes(symbols.values, core)
    minimizers = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    num_kgrams = window_size - core + 1
    while covered < num_kgrams:
        step = min(covered, num_kgrams - covered)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        covered = covered + step
    start_limits = np.maximum(
        symbols.offsets[1:] - window_size + 1, symbols.offsets[:-1]
    )
    boundaries = np.unique(
        np.concatenate([run_starts(minimizers), symbols.offsets, start_limits])
    )
    starts, ends = boundaries[:-1], boundaries[1:]
    rows = symbols.owner_of(starts)
    in_bounds = starts < start_limits[rows]
    anchors = (minimizers[starts[in_bounds]] & _POSITION_MASK).astype(np.int64)
    return AnchoredRuns(
        rows[in_bounds], starts[in_bounds], ends[in_bounds], anchors, hashes[anchors]
    )


def find_candidate_windows(
    texts: DataFrame,
    to_symbols: Callable[[pa.Array], RaggedArray],
    window_size: int,
    core: int,
    stage: Stage,
) -> DataFrame:
    """Collect, as ``suspects`` per row key, the start position ranges of windows whose anchor is not unique."""

    def find_runs(batch: pa.RecordBatch) -> Columns:
        symbols = to_symbols(batch["text"])
        runs = find_anchored_runs(symbols, window_size, core)
        # Periodic text repeats the same anchor, so merge those consecutive runs and emit the anchor once.
        boundaries = np.append(run_starts(runs.rows, runs.keys), len(runs.rows))
        first, last = boundaries[:-1], boundaries[1:] - 1
        row_offsets = symbols.offsets[runs.rows[first]]
        row_keys = batch.select(ROW_KEY).take(runs.rows[first]).columns
        return (
            *row_keys,
            runs.keys[first],
            np.diff(boundaries),
            runs.starts[first] - row_offsets,
            runs.ends[last] - row_offsets,
        )

    runs = stage(
        map_slices(
            texts,
            find_runs,
            f"{ROW_KEY_SCHEMA}, anchor long, uses int, start int, end int",
        )
    )
    duplicate_anchors = (
        aggregate_by_key(runs, "anchor", F.sum("uses").alias("uses"))
        .where("uses > 1")
        .select("anchor")
    )
    return (
        runs.join(duplicate_anchors, "anchor")
        .groupBy(ROW_KEY)
        .agg(F.collect_list(F.struct("start", "end")).alias("suspects"))
    )
