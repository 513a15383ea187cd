"""Join windows to marks, the time intervals that wearers have labelled with an activity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaitway.config import SESSION_KEY, DEFAULT_WINDOW_SPEC, WindowSpec
from gaitway.functions.numbers import floor_div
from gaitway.functions.times import MICROS_PER_SECOND, period_index


def attach_marks(
    windows: DataFrame,
    marks: DataFrame,
    spec: WindowSpec = DEFAULT_WINDOW_SPEC,
    fan_out: int = 1024,
) -> DataFrame:
    """Add ``marked_activity``, the label of the marks enclosing each window, or null if none exist or they conflict.

    A range join would compare every window in a session with every mark. Instead, windows are indexed by end time
    and marks are exploded to the indices they cover, giving a one-to-one equi-join. A long mark emits only
    ``fan_out`` indices at each end and covers its middle on coarser grids, each ``fan_out`` times wider than the last.
    """
    slide_us = spec.slide_seconds * MICROS_PER_SECOND
    size_us = spec.size_seconds * MICROS_PER_SECOND
    spans = marks.dropna(subset=[*SESSION_KEY, "ended_at", "marked_activity"]).select(
        *SESSION_KEY,
        "marked_activity",
        (floor_div(F.unix_micros("started_at") + size_us - 1, slide_us) + 1).alias(
            "start"
        ),
        (period_index("ended_at", spec.slide_seconds) + 1).alias("stop"),
    )
    max_span_length = spans.agg(F.max(F.col("stop") - F.col("start"))).first()[0] or 0
    widths = [1]
    while widths[-1] * fan_out < max_span_length:
        widths.append(widths[-1] * fan_out)

    marked = windows
    for width in widths:
        cell = period_index("event_timestamp", spec.slide_seconds * width)
        marked = marked.withColumn("cell", cell).join(
            _aggregate_span_cells(spans, width, fan_out), ["cell", *SESSION_KEY], "left"
        )
    labels = [
        F.col(f"{bound}_{width}") for width in widths for bound in ("least", "greatest")
    ]
    consensus_label = F.when(F.least(*labels) == F.greatest(*labels), F.least(*labels))
    return marked.select(*windows.columns, consensus_label.alias("marked_activity"))


def _aggregate_span_cells(spans: DataFrame, width: int, fan_out: int) -> DataFrame:
    """Return the min and max label per cell of ``width`` windows, for fully covered cells near either end of a span."""
    first = floor_div(F.col("start") - 1, width) + 1
    last = floor_div(F.col("stop"), width) - 1
    boundary_cells = F.array_union(
        F.sequence(first, F.least(last, first + fan_out - 1)),
        F.sequence(F.greatest(first, last - fan_out + 1), last),
    )
    return (
        spans.withColumn("cell", F.explode(F.when(first <= last, boundary_cells)))
        .groupBy("cell", *SESSION_KEY)
        .agg(
            F.min("marked_activity").alias(f"least_{width}"),
            F.max("marked_activity").alias(f"greatest_{width}"),
        )
    )
