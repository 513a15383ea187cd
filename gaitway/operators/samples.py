"""Shared filtering and deduplication steps for readings and stored windows."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaitway.config import ACCELEROMETER, SESSION_KEY, WINDOW_KEY
from gaitway.functions.motion import AXES, magnitude
from gaitway.functions.numbers import canonicalize_float, is_finite
from gaitway.functions.times import event_time


def filter_sensor(readings: DataFrame, sensor: str = ACCELEROMETER) -> DataFrame:
    """Return the readings whose ``sensor_type`` exactly matches ``sensor``."""
    return readings.where(F.col("sensor_type") == sensor)


def with_time_and_magnitude(readings: DataFrame) -> DataFrame:
    """Add each reading's ``event_time`` and ``magnitude``."""
    return readings.withColumns(
        {"event_time": event_time(F.col("time_ns")), "magnitude": magnitude()}
    )


def with_canonical_axes(readings: DataFrame) -> DataFrame:
    """Canonicalize axes so that numerically equal values are bitwise equal for streaming deduplication."""
    return readings.withColumns(
        {axis: canonicalize_float(F.col(axis)) for axis in AXES}
    )


def drop_local_duplicates(df: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch, without a shuffle.

    Streaming ``dropDuplicates`` shuffles every row, so a flood of duplicates would otherwise all go to one task.
    """

    def deduplicate_batches(batches):
        for batch in batches:
            table = (
                pa.table(batch)
                .group_by(batch.schema.names, use_threads=False)
                .aggregate([])
            )
            yield from table.cast(batch.schema).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema)


def timed_acceleration(readings: DataFrame) -> DataFrame:
    """What detection works on: the accelerometer readings that have a time, measured, repeats included."""
    return with_time_and_magnitude(
        filter_sensor(readings).where(F.col("time_ns").isNotNull())
    )


def acceleration_signal(readings: DataFrame) -> DataFrame:
    """Build each session's acceleration time series, keeping the maximum finite ``magnitude`` per ``time_ns``."""
    return (
        timed_acceleration(readings)
        .where(is_finite("magnitude"))
        .groupBy("time_ns", *SESSION_KEY)
        .agg(F.max("magnitude").alias("magnitude"))
    )


def deduplicate_windows(activities: DataFrame) -> DataFrame:
    """Return the latest record per window by ``log_offset``. Backfilled rows have no offset and rank lowest."""
    offset = F.coalesce("log_offset", F.lit(-1))
    latest_values = (
        F.max_by(name, offset).alias(name)
        for name in ("activity", "confidence", "avg_magnitude")
    )
    return activities.groupBy(*WINDOW_KEY).agg(
        *latest_values, F.max("log_offset").alias("log_offset")
    )
