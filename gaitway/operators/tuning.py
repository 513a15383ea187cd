"""Analyses for tuning classification thresholds and window settings."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaitway.config import (
    ACTIVITIES,
    SESSION_KEY,
    DEFAULT_BANDS,
    DEFAULT_WINDOW_SPEC,
    Bands,
    WindowSpec,
)
from gaitway.functions.motion import activity_label
from gaitway.functions.numbers import is_finite, log_bucket
from gaitway.functions.times import SECONDS_PER_HOUR
from gaitway.operators.blocks import BLOCK, OFFSET, split_into_blocks
from gaitway.operators.dashboard import share_within_group
from gaitway.operators.detection import detect_activity
from gaitway.operators.marks import attach_marks
from gaitway.operators.samples import timed_acceleration
from gaitway.operators.windows import (
    magnitude_totals,
    mean_of_totals,
    merged_totals,
    pane_start,
    window_ends,
)

CANDIDATE_WINDOWS = (
    WindowSpec(4, 2),
    WindowSpec(10, 2),
    WindowSpec(10, 10),
    WindowSpec(30, 10),
)


def magnitude_histogram(
    windows: DataFrame, bin_width: float = 0.5, bin_count: int = 81
) -> DataFrame:
    """Return bin counts and cumulative shares of the finite, non-negative window means. The last bin is unbounded."""
    mean = F.col("avg_magnitude")
    bin_index = F.floor(F.least(mean / bin_width, F.lit(bin_count - 1)))
    binned = windows.where(is_finite(mean) & (mean >= 0)).select(
        bin_index.alias("id"), F.lit(1).alias("weight")
    )
    empty_bins = windows.sparkSession.range(bin_count, numPartitions=1).withColumn(
        "weight", F.lit(0)
    )
    running = Window.orderBy("bin_index")
    overall = running.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (
        binned.union(empty_bins)
        .groupBy(F.col("id").cast("int").alias("bin_index"))
        .agg(F.sum("weight").alias("window_count"))
        .select(
            "bin_index",
            (F.col("bin_index") * float(bin_width)).alias("bin_from"),
            "window_count",
            F.try_divide(
                *(F.sum("window_count").over(w) for w in (running, overall))
            ).alias("cumulative_share"),
        )
    )


def threshold_sweep(windows: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return the window count, share and number of relabelled windows for each profile and label.

    To avoid labelling every window once per profile, windows are counted once between adjacent thresholds across all
    profiles. A band's count is the difference between the cumulative counts at its upper and lower thresholds.
    """
    thresholds = [
        F.col(name) for name in ("stationary_below", "walking_below", "running_below")
    ]
    # The first matching condition sets the label, so a threshold below an earlier one leaves its band empty.
    effective_thresholds = F.array(
        thresholds[0], F.greatest(*thresholds[:2]), F.greatest(*thresholds)
    )
    band_edges = profiles.select(
        "profile_id", F.posexplode(effective_thresholds).alias("level", "limit")
    )
    cumulative_counts = _counts_below(windows, band_edges.select("limit").distinct())

    def count_below(level: int, column: str) -> Column:
        if level == len(thresholds):
            return F.max(f"all_{column}")
        return (
            F.max(F.when(F.col("level") == level, F.col(column)))
            if level >= 0
            else F.lit(0)
        )

    band_stats = []
    for level, activity in enumerate(ACTIVITIES):
        count, unchanged_count = (
            count_below(level, c) - count_below(level - 1, c)
            for c in ("windows", activity)
        )
        band_stats.append(
            F.struct(
                F.lit(activity).alias("activity"),
                count.alias("window_count"),
                F.try_divide(count, F.max("all_windows")).alias("share"),
                (count - unchanged_count).alias("changed_count"),
            )
        )
    stats = (
        band_edges.join(cumulative_counts, "limit")
        .groupBy("profile_id")
        .agg(F.array(*band_stats).alias("bands"))
    )
    return stats.select("profile_id", F.inline("bands"))


def _counts_below(windows: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Count windows with a mean below each threshold, in total and per stored label, alongside the overall counts.

    Each window is compared only with the thresholds in its own bucket, so the cumulative sum runs over one row per
    bucket or threshold, regardless of the number of windows.
    """
    mean = F.col("avg_magnitude")
    bucketed_thresholds = thresholds.withColumn("bucket", log_bucket(F.col("limit")))
    weights = {"windows": F.lit(1)} | {
        name: (F.col("activity") == name).cast("int") for name in ACTIVITIES
    }
    thresholds_met = F.filter(
        "limits", lambda threshold: ~F.coalesce(mean < threshold, F.lit(False))
    )
    interval_counts = (
        windows.withColumn("bucket", log_bucket(F.coalesce(mean, F.lit(math.nan))))
        .join(
            bucketed_thresholds.groupBy("bucket").agg(
                F.collect_list("limit").alias("limits")
            ),
            "bucket",
            "left",
        )
        .select(
            "bucket",
            F.array_max(thresholds_met).alias("limit"),
            *(w.alias(name) for name, w in weights.items()),
        )
        .unionByName(bucketed_thresholds.withColumns(dict.fromkeys(weights, F.lit(0))))
        .groupBy("bucket", "limit")
        .agg(*(F.sum(name).alias(name) for name in weights))
    )
    running = Window.orderBy("bucket", "limit")
    overall = running.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return interval_counts.select(
        "limit",
        *((F.sum(name).over(running) - F.col(name)).alias(name) for name in weights),
        *(F.sum(name).over(overall).alias(f"all_{name}") for name in weights),
    )


def window_spec_sweep(
    readings: DataFrame,
    specs: Sequence[WindowSpec] = CANDIDATE_WINDOWS,
    bands: Bands = DEFAULT_BANDS,
    block_seconds: int = SECONDS_PER_HOUR,
) -> DataFrame:
    """Count windows and label changes from the session's previous window, per window spec and label.

    The readings are scanned once and pre-aggregated into panes shared by all specs.
    """
    pane_seconds = math.gcd(*(spec.pane_seconds for spec in specs))
    lookback_seconds = max(spec.size_seconds + spec.slide_seconds for spec in specs)
    block_seconds = max(block_seconds, lookback_seconds)
    panes = (
        timed_acceleration(readings)
        .groupBy(pane_start(WindowSpec(pane_seconds, pane_seconds)), *SESSION_KEY)
        .agg(*magnitude_totals())
    )
    spec_structs = (
        F.struct(
            F.lit(spec.size_seconds).alias("size_seconds"),
            F.lit(spec.slide_seconds).alias("slide_seconds"),
            window_ends(spec).alias("ends"),
        )
        for spec in dict.fromkeys(specs)
    )
    spec_columns = ("size_seconds", "slide_seconds")
    window_end = F.col("end")
    series_window = Window.partitionBy(BLOCK, *SESSION_KEY, *spec_columns).orderBy(
        window_end
    )
    is_consecutive = window_end - F.lag(window_end).over(series_window) == F.col(
        "slide_seconds"
    )
    return (
        split_into_blocks(
            panes, F.col("pane_start"), block_seconds, look_back=lookback_seconds
        )
        .repartition(BLOCK, *SESSION_KEY)
        .select("*", F.inline(F.array(*spec_structs)))
        .withColumn("end", F.explode("ends"))
        .groupBy(
            BLOCK,
            *SESSION_KEY,
            *spec_columns,
            (window_end - F.col("pane_start") + F.col(OFFSET)).alias("end"),
        )
        .agg(*merged_totals())
        .withColumn("activity", activity_label(mean_of_totals(), bands))
        .withColumn(
            "switches",
            is_consecutive
            & (F.lag("activity").over(series_window) != F.col("activity")),
        )
        .where(window_end.between(0, block_seconds - 1))
        .groupBy(*spec_columns, "activity")
        .agg(
            F.count("*").alias("window_count"),
            F.count_if("switches").alias("switch_count"),
        )
    )


def label_confusion(
    readings: DataFrame,
    marks: DataFrame,
    spec: WindowSpec = DEFAULT_WINDOW_SPEC,
    bands: Bands = DEFAULT_BANDS,
) -> DataFrame:
    """Compute the confusion matrix of threshold-based labels against wearer annotations."""
    return (
        attach_marks(detect_activity(readings, spec, bands), marks, spec)
        .where(F.col("marked_activity").isNotNull())
        .groupBy("marked_activity", "activity")
        .agg(F.count("*").alias("window_count"))
        .withColumn("share", share_within_group("marked_activity"))
    )
