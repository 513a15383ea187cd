"""Activity reports: session summaries, daily totals, workouts, peak efforts and fleet-wide counts.

All reports expect ``windows`` to be deduplicated, and count each window as one slide interval.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaitway.config import ACTIVITIES, MOVING, SESSION_KEY, DEFAULT_WINDOW_SPEC
from gaitway.functions.motion import activity_level
from gaitway.functions.numbers import finite_or_null, is_finite
from gaitway.functions.times import (
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    SECONDS_PER_MINUTE,
    period_start,
    utc_date,
)
from gaitway.operators.blocks import (
    OFFSET,
    OWNED,
    find_runs,
    split_into_blocks,
    block_window,
)
from gaitway.operators.dashboard import share_within_group

_SLIDE = DEFAULT_WINDOW_SPEC.slide_seconds


def session_summary(windows: DataFrame, slide_seconds: int = _SLIDE) -> DataFrame:
    """Summarise each session's time range, time per activity, intensity and main activity (earliest on a tie)."""
    mean = finite_or_null(F.col("avg_magnitude"))
    count = F.col("window_count")
    durations = (
        F.sum(F.when(F.col("activity") == name, count * slide_seconds).otherwise(0))
        for name in ACTIVITIES
    )
    return (
        windows.groupBy(*SESSION_KEY, "activity")
        .agg(
            F.min("event_timestamp").alias("first_seen"),
            F.max("event_timestamp").alias("last_seen"),
            F.count("*").alias("window_count"),
            F.count(mean).alias("finite_count"),
            F.sum(mean).alias("magnitude_sum"),
            F.max(mean).alias("max_magnitude"),
        )
        .groupBy(*SESSION_KEY)
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.sum(count).alias("window_count"),
            *(
                duration.alias(f"{name}_seconds")
                for name, duration in zip(ACTIVITIES, durations)
            ),
            F.try_divide(F.sum("magnitude_sum"), F.sum("finite_count")).alias(
                "mean_magnitude"
            ),
            F.max("max_magnitude").alias("max_magnitude"),
            F.min_by("activity", F.struct(-count, "first_seen")).alias("main_activity"),
        )
    )


def daily_totals(windows: DataFrame, slide_seconds: int = _SLIDE) -> DataFrame:
    """Compute each device's daily time per activity, rolling 7-day active time and streak of active days.

    Where sessions overlap, each timestamp is counted once, under its most intense activity.
    """
    daily_df = (
        windows.withColumn("level", activity_level(F.col("activity")))
        .where(is_finite("avg_magnitude") & F.col("level").isNotNull())
        .groupBy("event_timestamp", "device_id")
        .agg(F.max("level").alias("level"))
        .groupBy("device_id", utc_date("event_timestamp").alias("event_date"))
        .agg(
            *(
                (F.count_if(F.col("level") == level) * slide_seconds).alias(
                    f"{name}_seconds"
                )
                for level, name in enumerate(ACTIVITIES)
            )
        )
    )
    day = F.col("day")
    active_seconds = sum(F.col(f"{name}_seconds") for name in MOVING)
    device_window = Window.partitionBy("device_id").orderBy(day)
    extends_streak = (
        F.lag(F.when(active_seconds > 0, day)).over(device_window).eqNullSafe(day - 1)
    )
    return (
        daily_df.withColumn("day", F.unix_date("event_date"))
        .withColumn("streak_start", F.when(~extends_streak, day))
        .select(
            *daily_df.columns,
            F.sum(active_seconds)
            .over(device_window.rangeBetween(-6, 0))
            .alias("week_active_seconds"),
            F.when(
                active_seconds > 0, day - F.max("streak_start").over(device_window) + 1
            )
            .otherwise(0)
            .alias("streak_days"),
        )
    )


def daily_leaderboard(
    windows: DataFrame, top_n: int = 10, slide_seconds: int = _SLIDE
) -> DataFrame:
    """Return the ``top_n`` most active devices per day. Spark applies the limit per task before the final ranking."""
    rank_window = Window.partitionBy("event_date").orderBy(
        F.desc("active_seconds"), "device_id"
    )
    return (
        _active_timestamps(windows.where(F.col("device_id").isNotNull()))
        .groupBy(utc_date("event_timestamp").alias("event_date"), "device_id")
        .agg((F.count("*") * slide_seconds).alias("active_seconds"))
        .select(
            "event_date",
            F.row_number().over(rank_window).alias("place"),
            "device_id",
            "active_seconds",
        )
        .where(F.col("place") <= top_n)
    )


def transitions(
    windows: DataFrame,
    slide_seconds: int = _SLIDE,
    block_seconds: int = SECONDS_PER_HOUR,
) -> DataFrame:
    """Compute activity transition counts and probabilities between windows exactly one slide apart."""
    slide_us = slide_seconds * MICROS_PER_SECOND
    previous_slide_window = block_window(SESSION_KEY).rangeBetween(-slide_us, -slide_us)
    return (
        split_into_blocks(
            windows,
            F.unix_micros("event_timestamp"),
            block_seconds * MICROS_PER_SECOND,
            slide_us,
        )
        .withColumn("from_activity", F.first("activity").over(previous_slide_window))
        .where(F.col(OWNED) & F.col("from_activity").isNotNull())
        .groupBy("from_activity", F.col("activity").alias("to_activity"))
        .agg(
            F.count("*").alias("transition_count"),
            F.count_distinct("device_id").alias("device_count"),
        )
        .withColumn(
            "probability", share_within_group("from_activity", count="transition_count")
        )
    )


def workout_episodes(
    windows: DataFrame,
    max_rest_seconds: int = 30,
    min_moments: int = 30,
    slide_seconds: int = _SLIDE,
    block_seconds: int = SECONDS_PER_HOUR,
) -> DataFrame:
    """Find each device's episodes of sustained movement, which may span short rests and multiple sessions."""
    intensity = F.col("intensity")
    episodes_df = find_runs(
        _active_timestamps(windows),
        ["device_id"],
        F.unix_micros("event_timestamp"),
        block_seconds * MICROS_PER_SECOND,
        max_gap=max_rest_seconds * MICROS_PER_SECOND,
        min_length=min_moments,
        measures={
            "intensity_sum": (F.sum, intensity),
            "peak_intensity": (F.max, intensity),
        },
    )
    return episodes_df.select(
        "device_id",
        F.timestamp_micros("first_position").alias("started_at"),
        F.timestamp_micros("last_position").alias("ended_at"),
        (F.col("run_length") * slide_seconds).alias("active_seconds"),
        (F.col("intensity_sum") / F.col("run_length")).alias("mean_intensity"),
        "peak_intensity",
    )


def peak_effort(
    windows: DataFrame,
    spans_seconds: Sequence[int] = (30, 60, 300),
    slide_seconds: int = _SLIDE,
    block_seconds: int = SECONDS_PER_HOUR,
) -> DataFrame:
    """Compute the maximum rolling mean intensity over contiguous windows, per device and span.

    Each rolling sum uses only the windows in its span, so outside values cannot cause precision loss. It is built
    from partial sums over chunks whose length is the greatest common divisor of the span lengths.
    """
    slide_us = slide_seconds * MICROS_PER_SECOND
    mean = F.col("avg_magnitude")
    time_window = block_window(SESSION_KEY)
    chunk_size = math.gcd(*(span // slide_seconds for span in spans_seconds))
    running_frame = (Window.unboundedPreceding, Window.currentRow)
    is_new_stretch = ~(F.col(OFFSET) - F.lag(OFFSET).over(time_window)).eqNullSafe(
        slide_us
    )

    def compute_effort(span: int) -> Column:
        length = span // slide_seconds
        total = sum(
            F.lag("piece_sum", offset).over(time_window)
            for offset in range(0, length, chunk_size)
        )
        is_contiguous = F.lag("stretch", length - 1).over(time_window) == F.col(
            "stretch"
        )
        return F.struct(
            F.lit(span).alias("span_seconds"),
            F.when(is_contiguous, total / length).alias("effort"),
        )

    return (
        split_into_blocks(
            windows.where(is_finite(mean)),
            F.unix_micros("event_timestamp"),
            block_seconds * MICROS_PER_SECOND,
            look_back=max(spans_seconds) * MICROS_PER_SECOND,
        )
        .withColumn(
            "stretch",
            F.sum(is_new_stretch.cast("int")).over(
                time_window.rowsBetween(*running_frame)
            ),
        )
        .withColumn(
            "piece_sum", F.sum(mean).over(time_window.rowsBetween(1 - chunk_size, 0))
        )
        .withColumn("efforts", F.array(*map(compute_effort, spans_seconds)))
        .where(OWNED)
        .select("device_id", F.inline("efforts"))
        .where(F.col("effort").isNotNull())
        .groupBy("device_id", "span_seconds")
        .agg(F.count("*").alias("stretch_count"), F.max("effort").alias("best_effort"))
    )


def fleet_by_minute(windows: DataFrame) -> DataFrame:
    """Count reporting devices per minute, in total and by each device's most frequent activity."""
    return (
        windows.groupBy(
            period_start("event_timestamp", SECONDS_PER_MINUTE).alias("minute_start"),
            "device_id",
            "activity",
        )
        .count()
        .groupBy("minute_start", "device_id")
        .agg(F.min(F.struct(-F.col("count"), "activity"))["activity"].alias("state"))
        .groupBy("minute_start")
        .agg(
            F.count("*").alias("device_count"),
            *(
                F.count_if(F.col("state") == name).alias(f"{name}_devices")
                for name in ACTIVITIES
            ),
        )
    )


def _active_timestamps(windows: DataFrame) -> DataFrame:
    """Return the timestamps at which each device is moving in any session, with the maximum ``intensity`` at each."""
    return (
        windows.where(is_finite("avg_magnitude") & F.col("activity").isin(*MOVING))
        .groupBy("event_timestamp", "device_id")
        .agg(F.max("avg_magnitude").alias("intensity"))
    )
