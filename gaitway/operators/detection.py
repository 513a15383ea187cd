"""Activity detection: label sliding windows of accelerometer readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaitway.config import (
    SESSION_KEY,
    DEFAULT_BANDS,
    DEFAULT_WINDOW_SPEC,
    Bands,
    WindowSpec,
)
from gaitway.functions.motion import (
    AXES,
    activity_confidence,
    activity_label,
    has_finite_axes,
    magnitude,
    norm,
)
from gaitway.functions.times import event_time, period_index, add_seconds
from gaitway.operators.blocks import BLOCK, OWNED
from gaitway.operators.joins import join_with_nulls
from gaitway.operators.samples import (
    with_time_and_magnitude,
    drop_local_duplicates,
    timed_acceleration,
    with_canonical_axes,
)
from gaitway.operators.windows import (
    aggregate_windows,
    colocate_panes,
    merge_panes,
    pane_start,
    explode_to_windows,
    event_time_shift,
    with_watermark,
    window_means,
)

# Thresholds for the standard deviation of magnitude, which is undefined for a single-sample window.
STDDEV_BANDS = Bands(0.5, 2.5, 7.0, unknown_label="unknown")

_WINDOWS_PER_BLOCK = 12


def label_windows(windows: DataFrame, bands: Bands = DEFAULT_BANDS) -> DataFrame:
    """Derive ``activity`` and ``confidence`` from ``avg_magnitude`` and insert them before that column."""
    avg_magnitude = F.col("avg_magnitude")
    insert_index = windows.columns.index("avg_magnitude")
    return windows.select(
        *windows.columns[:insert_index],
        activity_label(avg_magnitude, bands).alias("activity"),
        activity_confidence(avg_magnitude, bands).alias("confidence"),
        *windows.columns[insert_index:],
    )


def detect_activity(
    readings: DataFrame,
    spec: WindowSpec = DEFAULT_WINDOW_SPEC,
    bands: Bands = DEFAULT_BANDS,
) -> DataFrame:
    """Label windows by mean magnitude. Batch input returns all windows; streaming input emits each as it closes."""
    return label_windows(window_means(timed_acceleration(readings), spec), bands)


def detect_deduplicated(
    readings: DataFrame,
    spec: WindowSpec = DEFAULT_WINDOW_SPEC,
    bands: Bands = DEFAULT_BANDS,
) -> DataFrame:
    """Deduplicate readings, label windows as in :func:`detect_activity` and add each window's ``reading_count``."""
    dedup_keys = ["time_ns", *SESSION_KEY, *AXES]
    samples = with_canonical_axes(timed_acceleration(readings)).select(*dedup_keys)
    if samples.isStreaming:
        shifted_time = add_seconds(event_time(F.col("time_ns")), event_time_shift(spec))
        # A reading is needed until its last window ends, so late-data filtering and state eviction use that expiry.
        # Adding the same offset to the delay keeps the watermark equal to detect_activity's, so event_time can reuse it.
        watermarked = (
            drop_local_duplicates(samples)
            .withColumn("expires_at", add_seconds(shifted_time, spec.size_seconds))
            .withWatermark(
                "expires_at", f"{spec.size_seconds + spec.delay_seconds} seconds"
            )
        )
        # Deduplication spreads a window's readings across partitions, so every task would emit partial aggregates for
        # that window. Repartitioning shuffles each reading once instead of once per window.
        deduplicated = (
            watermarked.dropDuplicates([*dedup_keys, "expires_at"])
            .select(
                *spec.keys,
                shifted_time.alias("event_time"),
                magnitude().alias("magnitude"),
            )
            .repartition(
                period_index("event_time", _WINDOWS_PER_BLOCK * spec.size_seconds),
                *spec.keys,
            )
            .withMetadata("event_time", watermarked.schema["expires_at"].metadata)
        )
    else:
        deduplicated = with_time_and_magnitude(samples.distinct())
    aggregates = (
        F.avg("magnitude").alias("avg_magnitude"),
        F.count("*").alias("reading_count"),
    )
    return label_windows(aggregate_windows(deduplicated, spec, *aggregates), bands)


def detect_by_stddev(
    readings: DataFrame,
    spec: WindowSpec = DEFAULT_WINDOW_SPEC,
    bands: Bands = STDDEV_BANDS,
) -> DataFrame:
    """Label each window by the sample standard deviation of its magnitudes. Supports batch and streaming input."""
    stddev = F.when(F.count("magnitude") > 1, F.stddev_samp("magnitude"))
    windows = aggregate_windows(
        with_watermark(timed_acceleration(readings), spec),
        spec,
        F.count("magnitude").alias("sample_count"),
        stddev.alias("std_magnitude"),
    )
    return windows.withColumn("activity", activity_label(F.col("std_magnitude"), bands))


def detect_without_gravity(
    readings: DataFrame,
    spec: WindowSpec = DEFAULT_WINDOW_SPEC,
    bands: Bands = DEFAULT_BANDS,
) -> DataFrame:
    """Label each window by the mean distance of its readings from their mean vector, which cancels gravity.

    Mean vectors are computed from pane sums and pivoted to one row per pane. Each distinct reading, weighted by its
    occurrence count, is then joined once and compared with the mean of every window that contains it.
    """
    samples = (
        timed_acceleration(readings)
        .where(has_finite_axes())
        .select(pane_start(spec), *spec.keys, *AXES)
    )
    samples = samples.groupBy(samples.columns).agg(F.count("*").alias("copies"))
    weight = F.col("copies")
    pane_key = ("pane_start", *spec.keys)
    window_indices = range(spec.windows_per_pane)
    distances = (
        F.sum(weight * norm(*(F.col(axis) - F.col(f"{axis}_{i}") for axis in AXES)))
        for i in window_indices
    )
    panes = (
        join_with_nulls(samples, _mean_vectors(samples, spec), pane_key)
        .groupBy(*pane_key)
        .agg(F.sum(weight).alias("n"), F.array(*distances).alias("distances"))
    )
    dynamic_magnitude = (F.sum(F.col("distances")[F.col("place")]) / F.sum("n")).alias(
        "dynamic_magnitude"
    )
    windows = merge_panes(
        panes, spec, spec.keys, F.sum("n").alias("reading_count"), dynamic_magnitude
    )
    return windows.withColumn(
        "activity", activity_label(F.col("dynamic_magnitude"), bands)
    )


def _mean_vectors(samples: DataFrame, spec: WindowSpec) -> DataFrame:
    """Return one row per pane, with the mean vector of each containing window in ``<axis>_<place>`` columns."""
    axis_sums = (F.sum(F.col("copies") * F.col(axis)).alias(axis) for axis in AXES)
    panes = samples.groupBy("pane_start", *spec.keys).agg(
        F.sum("copies").alias("n"), *axis_sums
    )
    per_window = Window.partitionBy("event_timestamp", BLOCK, *spec.keys)
    pivoted_means = (
        F.max(F.when(F.col("place") == window_index, F.col(axis))).alias(
            f"{axis}_{window_index}"
        )
        for window_index in range(spec.windows_per_pane)
        for axis in AXES
    )
    return (
        explode_to_windows(colocate_panes(panes, spec, spec.keys), spec)
        .withColumns(
            {
                axis: F.sum(axis).over(per_window) / F.sum("n").over(per_window)
                for axis in AXES
            }
        )
        .where(OWNED)
        .groupBy("pane_start", *spec.keys, BLOCK)
        .agg(*pivoted_means)
        .drop(BLOCK)
    )
