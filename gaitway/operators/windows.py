"""Sliding event-time window aggregations over sensor samples, for batch and streaming."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaitway.config import DEFAULT_WINDOW_SPEC, WindowSpec
from gaitway.functions.numbers import floor_div
from gaitway.functions.times import period_index, add_seconds
from gaitway.operators.blocks import BLOCK, split_into_blocks

# Large enough to move the earliest 64-bit nanosecond timestamp past the epoch.
_EPOCH_SHIFT_SECONDS = 10**10


def event_time_shift(spec: WindowSpec) -> int:
    """Return the seconds added to event time during streaming aggregation, rounded up to a multiple of the slide.

    Spark's watermark starts at the epoch, so without this shift any pre-epoch reading would be treated as late.
    """
    return -(-_EPOCH_SHIFT_SECONDS // spec.slide_seconds) * spec.slide_seconds


def with_watermark(samples: DataFrame, spec: WindowSpec) -> DataFrame:
    """Shift a stream's event time and watermark it with the allowed delay, for use with :func:`aggregate_windows`."""
    if not samples.isStreaming:
        return samples
    shifted = samples.withColumn(
        "event_time", add_seconds("event_time", event_time_shift(spec))
    )
    return shifted.withWatermark("event_time", f"{spec.delay_seconds} seconds")


def aggregate_windows(
    samples: DataFrame, spec: WindowSpec, *aggregates: Column
) -> DataFrame:
    """Return one row per non-empty window with ``event_timestamp`` (the unshifted window end), keys and aggregates."""
    # Spark aligns window starts with the slide; the offset aligns window ends instead.
    offset = -spec.size_seconds % spec.slide_seconds
    window = F.window(
        "event_time",
        *(f"{n} seconds" for n in (spec.size_seconds, spec.slide_seconds, offset)),
    )
    end = (
        add_seconds("window.end", -event_time_shift(spec))
        if samples.isStreaming
        else F.col("window.end")
    )
    return (
        samples.groupBy(window, *spec.keys)
        .agg(*aggregates)
        .select(end.alias("event_timestamp"), "*")
        .drop("window")
    )


def pane_start(spec: WindowSpec) -> Column:
    """Return the start of a sample's pane in epoch seconds. All samples in a pane belong to the same windows."""
    return (period_index("event_time", spec.pane_seconds) * spec.pane_seconds).alias(
        "pane_start"
    )


def window_ends(spec: WindowSpec) -> Column:
    """Return the end times of the windows containing the pane at ``pane_start``, as ascending epoch seconds."""
    start = F.col("pane_start")
    slide = spec.slide_seconds
    return F.sequence(
        (floor_div(start, slide) + 1) * slide,
        start + spec.size_seconds,
        F.lit(slide).cast("long"),
    )


def explode_to_windows(panes: DataFrame, spec: WindowSpec) -> DataFrame:
    """Explode each pane into one row per containing window, adding the window's index (``place``) and end time."""
    exploded = panes.select(
        "*", F.posexplode(window_ends(spec)).alias("place", "event_timestamp")
    )
    return exploded.withColumn(
        "event_timestamp", F.timestamp_seconds("event_timestamp")
    )


def colocate_panes(
    panes: DataFrame, spec: WindowSpec, keys: Sequence[str]
) -> DataFrame:
    """Repartition panes by time block and keys to avoid a shuffle after exploding them into overlapping windows.

    Each block has all panes of every window that ends in the block or contains one of the block's own panes.
    """
    blocks = split_into_blocks(
        panes,
        F.col("pane_start"),
        _block_seconds(spec),
        spec.size_seconds,
        spec.size_seconds,
    )
    return blocks.repartition(BLOCK, *keys)


def merge_panes(
    panes: DataFrame, spec: WindowSpec, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate panes into one row per non-empty window, with ``event_timestamp``, keys and aggregates."""
    ends_in_block = period_index("event_timestamp", _block_seconds(spec)) == F.col(
        BLOCK
    )
    return (
        explode_to_windows(colocate_panes(panes, spec, keys), spec)
        .where(ends_in_block)
        .groupBy("event_timestamp", *keys, BLOCK)
        .agg(*aggregates)
        .drop(BLOCK)
    )


def magnitude_totals() -> list[Column]:
    """Return the partial aggregates that :func:`mean_of_totals` uses to compute the mean magnitude."""
    return [
        F.count("*").alias("reading_count"),
        F.count("magnitude").alias("magnitude_count"),
        F.sum("magnitude").alias("magnitude_sum"),
    ]


def merged_totals() -> list[Column]:
    """Return expressions that merge the partial aggregates from :func:`magnitude_totals`."""
    return [
        F.sum(name).alias(name)
        for name in ("reading_count", "magnitude_count", "magnitude_sum")
    ]


def mean_of_totals() -> Column:
    """Return the mean magnitude from a row of totals, or null if none of its readings had all three axes."""
    return F.try_divide("magnitude_sum", "magnitude_count")


def window_totals(samples: DataFrame, spec: WindowSpec, *extra_keys: str) -> DataFrame:
    """Compute magnitude totals and the latest event time (``newest``) per window and ``extra_keys``, in batch.

    Samples are pre-aggregated into panes so that only the panes are replicated across overlapping windows.
    """
    keys = (*spec.keys, *extra_keys)
    panes = samples.groupBy(pane_start(spec), *keys).agg(
        *magnitude_totals(), F.max("event_time").alias("newest")
    )
    return merge_panes(
        panes, spec, keys, *merged_totals(), F.max("newest").alias("newest")
    )


def window_means(
    samples: DataFrame, spec: WindowSpec = DEFAULT_WINDOW_SPEC
) -> DataFrame:
    """Compute ``avg_magnitude`` per non-empty window. Readings with a null axis are skipped, and NaN propagates."""
    if samples.isStreaming:
        # Skip pane pre-aggregation: a pane would close before its last window, dropping late but still valid readings.
        return aggregate_windows(
            with_watermark(samples, spec),
            spec,
            F.avg("magnitude").alias("avg_magnitude"),
        )
    return window_totals(samples, spec).select(
        "event_timestamp", *spec.keys, mean_of_totals().alias("avg_magnitude")
    )


def _block_seconds(spec: WindowSpec) -> int:
    """Return a block duration that keeps pane replication across block boundaries well under one percent."""
    return 360 * spec.size_seconds
