"""Queries for the dashboard panels.

Functions that take ``windows`` expect the output of :func:`~gaitway.operators.samples.deduplicate_windows`.
Those that take ``activities`` read the stored rows directly and avoid most of the deduplication shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaitway.config import SESSION_KEY, DEFAULT_WINDOW_SPEC
from gaitway.functions.numbers import is_finite
from gaitway.functions.times import (
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    SECONDS_PER_MINUTE,
    period_start,
)
from gaitway.operators.blocks import find_runs
from gaitway.operators.samples import deduplicate_windows
from gaitway.schemas import ACTIVITY_COLUMNS


def latest_per_device(activities: DataFrame) -> DataFrame:
    """Return the latest row per device, breaking ties by highest ``session_id``, then highest ``log_offset``."""
    row = F.struct(
        "event_timestamp",
        "session_id",
        "log_offset",
        "activity",
        "confidence",
        "avg_magnitude",
    )
    return (
        activities.groupBy("device_id")
        .agg(F.max(row).alias("newest"))
        .select("device_id", "newest.*")
    )


def current_activity(activities: DataFrame) -> DataFrame:
    """Return the latest window per device for the current-state panel."""
    return latest_per_device(activities).drop("log_offset")


def confidence_gauge(current: DataFrame) -> DataFrame:
    """Select the confidence gauge columns from the output of :func:`current_activity`."""
    return current.select("device_id", "event_timestamp", "confidence")


def magnitude_trend(
    windows: DataFrame, bucket_seconds: int = SECONDS_PER_MINUTE
) -> DataFrame:
    """Compute the count, mean, min and max of finite ``avg_magnitude`` values per device and time bucket."""
    return (
        windows.where(is_finite("avg_magnitude"))
        .groupBy(
            "device_id",
            period_start("event_timestamp", bucket_seconds).alias("bucket_start"),
        )
        .agg(
            F.count("*").alias("window_count"),
            F.avg("avg_magnitude").alias("mean_magnitude"),
            F.min("avg_magnitude").alias("min_magnitude"),
            F.max("avg_magnitude").alias("max_magnitude"),
        )
    )


def activity_timeline(
    windows: DataFrame,
    slide_seconds: int = DEFAULT_WINDOW_SPEC.slide_seconds,
    block_seconds: int = SECONDS_PER_HOUR,
) -> DataFrame:
    """Find consecutive runs of the same activity per session. Windows overlap, so each adds one slide of duration."""
    runs = find_runs(
        windows,
        SESSION_KEY,
        F.unix_micros("event_timestamp"),
        block_seconds * MICROS_PER_SECOND,
        same=["activity"],
        max_gap=slide_seconds * MICROS_PER_SECOND,
    )
    return runs.select(
        *SESSION_KEY,
        F.timestamp_micros("first_position").alias("run_start"),
        F.timestamp_micros("last_position").alias("run_end"),
        "activity",
        F.col("run_length").alias("window_count"),
        (F.col("run_length") * slide_seconds).alias("duration_seconds"),
    )


def share_within_group(*keys: str, count: str = "window_count") -> Column:
    """Return ``count`` as a fraction of its total over ``keys``. Intended for rows already aggregated per label."""
    return F.try_divide(count, F.sum(count).over(Window.partitionBy(*keys)))


def activity_distribution(windows: DataFrame) -> DataFrame:
    """Compute the window count and share per activity at ``device`` and ``fleet`` scope for the pie chart."""
    return (
        windows.groupBy("device_id", "activity")
        .count()
        .withColumn("scope", F.explode(F.lit(["fleet", "device"])))
        .groupBy(
            "scope",
            F.when(F.col("scope") == "device", F.col("device_id")).alias("device_id"),
            "activity",
        )
        .agg(F.sum("count").alias("window_count"))
        .withColumn("share", share_within_group("scope", "device_id"))
    )


def recent_activities(activities: DataFrame, count: int = 100) -> DataFrame:
    """Return the latest ``count`` windows, ranked by ``recency``.

    They all end at one of the latest ``count`` distinct timestamps. The earliest of those is collected first and
    pushed down to the scan as a filter, so older rows are never shuffled.
    """
    latest_times = (
        activities.select("event_timestamp")
        .distinct()
        .orderBy(F.desc("event_timestamp"))
        .limit(count)
    )
    cutoff = latest_times.agg(F.min(F.unix_micros("event_timestamp"))).first()[0]
    sort_order = (F.desc("event_timestamp"), "device_id", "session_id")
    return (
        deduplicate_windows(
            activities.where(
                F.col("event_timestamp")
                >= F.timestamp_micros(F.lit(cutoff).cast("long"))
            )
        )
        .orderBy(*sort_order)
        .limit(count)
        .select(
            F.row_number().over(Window.orderBy(*sort_order)).alias("recency"),
            *ACTIVITY_COLUMNS,
        )
    )


def device_overview(windows: DataFrame) -> DataFrame:
    """Compute each activity's share of windows per device and flag the device's current activity."""
    latest = F.col("newest")
    return (
        windows.groupBy("device_id", "activity")
        .agg(
            F.count("*").alias("window_count"),
            F.max(F.struct("event_timestamp", "session_id")).alias("newest"),
        )
        .select(
            "device_id",
            "activity",
            "window_count",
            share_within_group("device_id").alias("share"),
            latest["event_timestamp"].alias("last_seen"),
            (latest == F.max(latest).over(Window.partitionBy("device_id"))).alias(
                "is_current"
            ),
        )
    )


def device_kpis(
    current: DataFrame, trend: DataFrame, timeline: DataFrame, distribution: DataFrame
) -> DataFrame:
    """Compute per-device KPIs from the panel outputs, so that KPIs and panels stay consistent."""
    panels = (
        current.select(
            "device_id",
            "event_timestamp",
            F.col("activity").alias("current_activity"),
            "confidence",
        ),
        trend.select(
            "device_id", F.col("window_count").alias("finite_count"), "mean_magnitude"
        ),
        timeline.select("device_id", "run_start"),
        distribution.where(F.col("scope") == "device").select(
            "device_id", "activity", "window_count", "share"
        ),
    )
    combined = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), panels
    )
    frequency_order = F.when(
        F.col("activity").isNotNull(), F.struct(-F.col("window_count"), "activity")
    )
    return combined.groupBy("device_id").agg(
        F.max("event_timestamp").alias("last_seen"),
        F.max("current_activity").alias("current_activity"),
        F.max("confidence").alias("current_confidence"),
        F.sum("window_count").alias("window_count"),
        (
            F.sum(F.col("mean_magnitude") * F.col("finite_count"))
            / F.sum("finite_count")
        ).alias("mean_magnitude"),
        F.count("run_start").alias("run_count"),
        F.min_by("activity", frequency_order).alias("top_activity"),
        F.max("share").alias("top_share"),
    )
