"""Sensor data quality audits: sampling rates, stuck values, gravity bias and invalid readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaitway.config import SESSION_KEY
from gaitway.functions.motion import AXES, has_finite_axes, magnitude, norm
from gaitway.functions.numbers import floor_div
from gaitway.functions.times import NANOS_PER_SECOND, utc_date
from gaitway.operators.blocks import find_runs, add_preceding_aggregates
from gaitway.operators.samples import filter_sensor
from gaitway.operators.signals import BLOCK_SECONDS

SENSOR_KEY = (*SESSION_KEY, "sensor_type")
GRAVITY = 9.81


def sampling_rates(
    readings: DataFrame, dropout_factor: int = 3, block_seconds: int = BLOCK_SECONDS
) -> DataFrame:
    """Compute the median and maximum sampling interval and the dropout count per session and sensor.

    The median comes from a histogram of intervals. This stays small for any series, since ``d`` distinct
    intervals span at least ``d * (d - 1) / 2`` microseconds, so a year of data has fewer than eight million.
    """
    time_ns = F.col("time_ns")
    previous = F.col("previous")
    interval = F.col("interval_us")
    weight = F.col("weight")
    timestamps = (
        readings.where(time_ns.isNotNull()).select(time_ns, *SENSOR_KEY).distinct()
    )
    block = floor_div(time_ns, block_seconds * NANOS_PER_SECOND)
    # Subtract whole microseconds and nanosecond remainders separately to avoid overflow.
    borrow = (F.pmod(time_ns, F.lit(1000)) < F.pmod(previous, F.lit(1000))).cast("long")
    histogram = (
        add_preceding_aggregates(
            timestamps, SENSOR_KEY, time_ns, block, {"previous": (F.max, time_ns)}
        )
        .groupBy(
            *SENSOR_KEY,
            (floor_div(time_ns, 1000) - floor_div(previous, 1000) - borrow).alias(
                "interval_us"
            ),
        )
        .agg(F.count(previous).alias("weight"))
    )

    cumulative_window = Window.partitionBy(*SENSOR_KEY).orderBy(interval)
    group_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        histogram.withColumn(
            "in_upper_half",
            2 * F.sum(weight).over(cumulative_window)
            >= F.sum(weight).over(group_window),
        )
        .withColumn(
            "median", F.min(F.when(F.col("in_upper_half"), interval)).over(group_window)
        )
        .groupBy(*SENSOR_KEY)
        .agg(
            (F.sum(weight) + 1).alias("sample_count"),
            F.max("median").alias("median_interval_us"),
            F.max(interval).alias("max_interval_us"),
            F.sum(
                F.when(interval > dropout_factor * F.col("median"), weight).otherwise(0)
            ).alias("dropout_count"),
        )
    )


def stuck_runs(
    readings: DataFrame, min_samples: int = 10, block_seconds: int = BLOCK_SECONDS
) -> DataFrame:
    """Find runs of at least ``min_samples`` consecutive samples in which none of a sensor's three axes changes."""
    samples = (
        readings.where(F.col("time_ns").isNotNull() & has_finite_axes())
        .groupBy("time_ns", *SENSOR_KEY)
        .agg(F.max(F.struct(*AXES)).alias("vector"))
        .select("time_ns", *SENSOR_KEY, "vector.*")
    )
    runs = find_runs(
        samples,
        SENSOR_KEY,
        F.col("time_ns"),
        block_seconds * NANOS_PER_SECOND,
        same=AXES,
        min_length=min_samples,
    )
    return runs.select(
        *SENSOR_KEY,
        F.col("first_position").alias("first_ns"),
        F.col("last_position").alias("last_ns"),
        F.col("run_length").alias("sample_count"),
        *AXES,
    )


def gravity_bias(
    readings: DataFrame, min_readings: int = 20, tolerance: float = 1.5
) -> DataFrame:
    """Compute the norm of the mean acceleration vector per session. Averaging cancels movement but not gravity."""
    is_near_gravity = F.abs(F.col("bias") - GRAVITY) <= tolerance
    return (
        filter_sensor(readings)
        .where(has_finite_axes())
        .groupBy(*SESSION_KEY)
        .agg(
            F.count("*").alias("reading_count"),
            norm(*map(F.avg, AXES)).alias("bias"),
            F.avg(magnitude()).alias("mean_magnitude"),
        )
        .withColumn(
            "has_gravity", (F.col("reading_count") >= min_readings) & is_near_gravity
        )
    )


def quality_rollup(readings: DataFrame) -> DataFrame:
    """Roll up reading and fault counts by date, sensor and accuracy; ``depth`` is the number of grouping columns.

    Readings are pre-aggregated per device, so only those counts are expanded across the four rollup levels.
    """
    dimensions = ("received_date", "sensor_type", "accuracy")
    faults = {
        "untimed_count": F.col("time_ns").isNull(),
        "bad_axis_count": ~F.coalesce(has_finite_axes(), F.lit(False)),
        "anonymous_count": F.col("session_id").isNull() | F.col("device_id").isNull(),
    }
    return (
        readings.withColumn("received_date", utc_date("received_at"))
        .groupBy(*dimensions, "device_id")
        .agg(
            F.count("*").alias("reading_count"),
            *(F.count_if(fault).alias(name) for name, fault in faults.items()),
        )
        .rollup(*dimensions)
        .agg(
            (len(dimensions) - F.bit_count(F.grouping_id())).alias("depth"),
            F.sum("reading_count").alias("reading_count"),
            F.count_distinct("device_id").alias("device_count"),
            *(F.sum(name).alias(name) for name in faults),
        )
        .select("depth", *dimensions, "reading_count", "device_count", *faults)
    )
