"""Streaming jobs over raw readings that run alongside detection: device presence and six-axis sensor fusion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gaitway.config import ACCELEROMETER, DEFAULT_WINDOW_SPEC
from gaitway.functions.times import SECONDS_PER_DAY, MICROS_PER_SECOND
from gaitway.operators.fusion import fuse_motion
from gaitway.sources.sinks import RevisionSink, TableSink
from gaitway.sources.tables import read_table
from gaitway.streaming.running import start

CONTACT_PERIODS = "device_id string, first_seen timestamp, last_seen timestamp, reading_count bigint, accelerometer_count bigint"
_FUSED_PAIRS = (
    "session_id string, device_id string, accel_time_ns bigint, gyro_time_ns bigint, "
    "acceleration double, rotation double"
)

# Watermarks are tracked in milliseconds since 1970. Moving the epoch back a century and scaling time by 1000 gives
# them microsecond precision, up to the year 2120.
_TIME_SCALE_FACTOR = 1000
_CENTURY_MICROS = 36_525 * SECONDS_PER_DAY * MICROS_PER_SECOND
_MAX_TICK = _CENTURY_MICROS * 5 // 2


def contact_periods(
    readings: DataFrame,
    silence_seconds: int = 30,
    delay_seconds: int = DEFAULT_WINDOW_SPEC.delay_seconds,
) -> DataFrame:
    """Sessionize each device's readings by server receive time. A gap over ``silence_seconds`` ends a period."""
    shifted_micros = F.least(
        F.greatest(F.unix_micros("received_at") + _CENTURY_MICROS, F.lit(1)),
        F.lit(_MAX_TICK),
    )
    return (
        readings.withColumn(
            "clock", F.timestamp_micros(shifted_micros * _TIME_SCALE_FACTOR)
        )
        .withWatermark("clock", f"{delay_seconds * _TIME_SCALE_FACTOR} seconds")
        .groupBy(
            "device_id",
            F.session_window(
                "clock", f"{silence_seconds * _TIME_SCALE_FACTOR} seconds"
            ),
        )
        .agg(
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
            F.count("*").alias("reading_count"),
            F.count_if(F.col("sensor_type") == ACCELEROMETER).alias(
                "accelerometer_count"
            ),
        )
        .drop("session_window")
    )


def start_presence(
    readings: DataFrame,
    table: str,
    checkpoint: str,
    silence_seconds: int = 30,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that appends each contact period once its session window closes."""
    periods = contact_periods(readings, silence_seconds)
    return start(
        periods,
        TableSink(table),
        checkpoint,
        interval,
        f"silence-of-{silence_seconds}s",
    )


def start_fusion(
    readings: DataFrame,
    table: str,
    checkpoint: str,
    tolerance_ms: int = 50,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each pair of nearly simultaneous accelerometer and gyroscope readings as soon as both have arrived."""
    pairs = fuse_motion(readings, tolerance_ms)
    return start(
        pairs,
        RevisionSink(table),
        checkpoint,
        interval,
        f"pairs-within-{tolerance_ms}ms",
    )


def read_fused_pairs(spark: SparkSession, table: str) -> DataFrame:
    """Read the pairs written by :func:`start_fusion`."""
    return read_table(spark, table, _FUSED_PAIRS).drop("batch_id")
