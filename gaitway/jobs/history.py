"""Batch jobs that reprocess a full table into another: backfill, relabel, compact, repair and downsample."""

from __future__ import annotations

import calendar
import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaitway import schemas
from gaitway.config import (
    SESSION_KEY,
    DEFAULT_BANDS,
    DEFAULT_WINDOW_SPEC,
    WINDOW_KEY,
    Bands,
    WindowSpec,
)
from gaitway.functions.times import (
    SECONDS_PER_DAY,
    NANOS_PER_SECOND,
    event_time,
    utc_date,
)
from gaitway.operators import signals
from gaitway.operators.clocks import correct_timestamps
from gaitway.operators.detection import detect_activity, label_windows
from gaitway.operators.floods import compute_flood_stats
from gaitway.operators.samples import deduplicate_windows
from gaitway.sources.files import require_disjoint_paths
from gaitway.sources.tables import (
    cached,
    read_dates,
    read_table,
    replace_partitions,
    replace_table,
)

log = logging.getLogger(__name__)


def backfill(
    spark: SparkSession,
    source: str,
    target: str,
    spec: WindowSpec = DEFAULT_WINDOW_SPEC,
    bands: Bands = DEFAULT_BANDS,
    dates: tuple[date, date] | None = None,
) -> DataFrame:
    """Label every window of a raw table, overwrite the affected date partitions in ``target``, and return that table.

    ``dates`` restricts the job to windows that end within an inclusive date range. Only the readings for those
    windows are read, including a lookback before midnight on the start date.
    """
    require_disjoint_paths(spark, source, target)
    readings = read_table(spark, source, schemas.READINGS)
    date_filter = F.lit(True)
    if dates is not None:
        first_day_epoch, last_day_epoch = (
            calendar.timegm(day.timetuple()) for day in dates
        )
        bounds_ns = (
            seconds * NANOS_PER_SECOND
            for seconds in (
                first_day_epoch - spec.size_seconds - 1,
                last_day_epoch + SECONDS_PER_DAY,
            )
        )
        lookback_date = dates[0] - timedelta(spec.size_seconds // SECONDS_PER_DAY + 1)
        readings = read_dates(spark, source, schemas.READINGS, lookback_date, dates[1])
        readings = readings.where(F.col("time_ns").between(*bounds_ns))
        date_filter = F.col("event_date").between(*dates)
    labelled_df = detect_activity(readings, spec, bands).withColumn(
        "event_date", utc_date("event_timestamp")
    )
    return replace_partitions(labelled_df.where(date_filter), target, "event_date")


def relabel(
    spark: SparkSession, source: str, profiles_path: str, target: str
) -> DataFrame:
    """Write and return an activity table relabelled with the latest threshold profile. The source is not modified.

    If no profile exists, write nothing and return an empty DataFrame.
    """
    require_disjoint_paths(spark, source, target)
    activities = read_table(spark, source, schemas.ACTIVITIES)
    latest_profile = (
        read_table(spark, profiles_path, schemas.BAND_PROFILES)
        .orderBy(F.desc("profile_id"))
        .first()
    )
    if latest_profile is None:
        log.warning(
            "%s has no profile to take limits from; %s is left as it is",
            profiles_path,
            target,
        )
        return _relabel_windows(activities.limit(0), None, DEFAULT_BANDS)
    bands = Bands(
        latest_profile.stationary_below,
        latest_profile.walking_below,
        latest_profile.running_below,
    )
    return replace_table(
        _relabel_windows(activities, latest_profile.profile_id, bands),
        target,
        "event_date",
    )


def _relabel_windows(
    activities: DataFrame, profile_id: int | None, bands: Bands
) -> DataFrame:
    windows = deduplicate_windows(activities).select(
        *WINDOW_KEY,
        "avg_magnitude",
        F.col("activity").alias("old_activity"),
        F.lit(profile_id).cast("long").alias("profile_id"),
        "log_offset",
        utc_date("event_timestamp").alias("event_date"),
    )
    return label_windows(windows, bands)


def compact(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Write and return a deduplicated raw table with each reading's earliest arrival time and occurrence count.

    Readings without a timestamp go to the null date partition. If the counts do not reconcile with the source row
    count, raise an error without overwriting ``target``.
    """
    require_disjoint_paths(spark, source, target)
    readings = read_table(spark, source, schemas.READINGS)
    dated_df = readings.withColumn("event_date", utc_date(event_time(F.col("time_ns"))))
    flood_stats = compute_flood_stats(readings)
    # A single shuffle both co-locates duplicates and determines the output file layout.
    range_keys = ("event_date", *SESSION_KEY, "time_ns")
    num_partitions = max(flood_stats.tasks, spark.sparkContext.defaultParallelism)
    non_skewed_df = _deduplicate_readings(
        dated_df.where(~flood_stats.flooded).repartitionByRange(
            num_partitions, *range_keys
        )
    )
    deduped_df = non_skewed_df.union(
        _deduplicate_readings(dated_df.where(flood_stats.flooded)).hint(
            "rebalance", "event_date"
        )
    )
    with cached(deduped_df):
        expected_count = readings.count()
        actual_count = deduped_df.agg(F.sum("copy_count")).first()[0] or 0
        if actual_count != expected_count:
            raise RuntimeError(
                f"compaction accounts for {actual_count} of the {expected_count} readings of {source}"
            )
        return replace_table(deduped_df, target, "event_date", laid_out=True)


def _deduplicate_readings(dated_df: DataFrame) -> DataFrame:
    grouped = dated_df.groupBy(*schemas.READING_COLUMNS, "event_date")
    return grouped.agg(
        F.min("received_at").alias("received_at"), F.count("*").alias("copy_count")
    ).select(*schemas.READING_COLUMNS, "received_at", "copy_count", "event_date")


def repair_times(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Write and return a raw table with timestamp units and device clock skew fixed, partitioned by corrected date."""
    require_disjoint_paths(spark, source, target)
    repaired_df = correct_timestamps(read_table(spark, source, schemas.READINGS))
    dated_df = repaired_df.withColumn(
        "event_date", utc_date(event_time(F.col("time_ns")))
    )
    return replace_table(dated_df, target, "event_date")


def downsample(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Aggregate a raw table per second, overwrite the affected date partitions in ``target``, and return that table."""
    require_disjoint_paths(spark, source, target)
    summaries = signals.downsample(read_table(spark, source, schemas.READINGS))
    return replace_partitions(
        summaries.withColumn("event_date", utc_date("second_start")),
        target,
        "event_date",
    )
