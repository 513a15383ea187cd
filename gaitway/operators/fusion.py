"""Pairing of accelerometer and gyroscope readings that were taken at nearly the same instant."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaitway.config import (
    ACCELEROMETER,
    GYROSCOPE,
    SESSION_KEY,
    DEFAULT_WINDOW_SPEC,
    WindowSpec,
)
from gaitway.functions.motion import AXES, magnitude, norm
from gaitway.functions.numbers import is_finite
from gaitway.functions.times import NANOS_PER_MILLI
from gaitway.operators.blocks import BLOCK, OWNED, split_into_blocks
from gaitway.operators.samples import with_canonical_axes
from gaitway.operators.windows import event_time_shift


def fuse_motion(
    readings: DataFrame, tolerance_ms: int = 50, spec: WindowSpec = DEFAULT_WINDOW_SPEC
) -> DataFrame:
    """Return all distinct accelerometer-gyroscope pairs in the same session that are at most ``tolerance_ms`` apart.

    A single aggregation collects distinct readings per session and time block (four times the tolerance), with
    map-side deduplication before the shuffle. Streaming queries must use update mode, where each micro-batch emits
    the pairs it completes. A block accepts late data until its start exceeds the lateness allowed by ``spec``.
    """
    tolerance = tolerance_ms * NANOS_PER_MILLI
    block_ms = max(4 * tolerance_ms, 1)
    sensor = F.col("sensor_type")
    sensors = (ACCELEROMETER, GYROSCOPE)
    valid = readings.dropna(subset=[*SESSION_KEY, "time_ns"]).where(
        sensor.isin(*sensors) & is_finite(magnitude())
    )
    arrival = F.struct(F.struct("time_ns", *AXES).alias("reading"), "batch")
    blocks = (
        split_into_blocks(
            with_canonical_axes(valid),
            F.col("time_ns"),
            block_ms * NANOS_PER_MILLI,
            tolerance,
            tolerance,
        )
        .where(F.col(OWNED) | (sensor == GYROSCOPE))
        # In streaming, current_timestamp() is the micro-batch timestamp and is stable across retries.
        .withColumn("batch", F.current_timestamp())
        .withColumn(
            "block_start",
            F.timestamp_millis(F.col(BLOCK) * block_ms + event_time_shift(spec) * 1000),
        )
        .withWatermark("block_start", f"{spec.delay_seconds} seconds")
        .groupBy("block_start", *SESSION_KEY)
        .agg(
            *(
                F.sort_array(F.collect_set(F.when(sensor == name, arrival))).alias(name)
                for name in sensors
            )
        )
        .withColumn("this_batch", F.current_timestamp())
    )

    def is_new_match(gyro: Column) -> Column:
        within_tolerance = (
            F.abs(gyro["reading"]["time_ns"] - F.col("accel.reading.time_ns"))
            <= tolerance
        )
        return within_tolerance & (gyro["is_new"] | F.col("accel.is_new"))

    return (
        blocks.select(
            *SESSION_KEY,
            *(_deduplicate_arrivals(F.col(name)).alias(name) for name in sensors),
        )
        .select(*SESSION_KEY, GYROSCOPE, F.explode(ACCELEROMETER).alias("accel"))
        .select(
            *SESSION_KEY,
            "accel",
            F.explode(F.filter(GYROSCOPE, is_new_match)).alias("gyro"),
        )
        .select(
            *SESSION_KEY,
            F.col("accel.reading.time_ns").alias("accel_time_ns"),
            F.col("gyro.reading.time_ns").alias("gyro_time_ns"),
            norm(*(F.col("accel.reading")[axis] for axis in AXES)).alias(
                "acceleration"
            ),
            norm(*(F.col("gyro.reading")[axis] for axis in AXES)).alias("rotation"),
        )
    )


def _deduplicate_arrivals(arrivals: Column) -> Column:
    """Deduplicate sorted arrivals by reading, setting ``is_new`` for readings seen only in the current batch."""

    def keep_first_arrival(arrival: Column, index: Column) -> Column:
        equals_prev, equals_next = (
            arrival["reading"].eqNullSafe(F.get(arrivals, index + step)["reading"])
            for step in (-1, 1)
        )
        is_new = (arrival["batch"] == F.col("this_batch")) & ~equals_next
        return F.when(
            ~equals_prev,
            F.struct(arrival["reading"].alias("reading"), is_new.alias("is_new")),
        )

    return F.array_compact(F.transform(arrivals, keep_first_arrival))
