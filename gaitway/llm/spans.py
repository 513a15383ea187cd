"""Utilities for half-open intervals (spans) within a text."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import pyarrow as pa

from gaitway.llm.arrays import lengths_to_offsets

Span = tuple[int, int]
SPANS_TYPE = "array<struct<start: int, end: int>>"


def spans_by_row(column: pa.Array) -> list[list[Span]]:
    """Return the merged spans for each row of a ``SPANS_TYPE`` column. A null row yields an empty list."""
    flat = column.flatten()
    spans = list(
        zip(
            flat.field("start").to_numpy().tolist(),
            flat.field("end").to_numpy().tolist(),
        )
    )
    offsets = lengths_to_offsets(column.value_lengths().fill_null(0).to_numpy())
    return [merge_spans(spans[start:end]) for start, end in pairwise(offsets.tolist())]


def merge_spans(spans: Iterable[Span]) -> list[Span]:
    """Merge overlapping or adjacent spans and return them in sorted order."""
    merged: list[Span] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def subtract_spans(spans: Iterable[Span], exclusions: Iterable[Span]) -> Iterator[Span]:
    """Subtract disjoint ``exclusions`` from disjoint ``spans``. Each exclusion must lie within a single span."""
    boundaries = sorted(boundary for span in (*spans, *exclusions) for boundary in span)
    return (
        (start, end)
        for start, end in zip(boundaries[::2], boundaries[1::2])
        if start < end
    )
