"""Raw-signal features that window means do not capture."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gaitway.operators import signals
from gaitway.plans.inputs import table


def window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute additional motion features per sliding window, to compare with the mean as classification inputs."""
    return signals.window_features(table(spark, data_dir, "readings"))


def align_gyroscope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six-axis samples: each accelerometer reading with its session's latest gyroscope reading."""
    return signals.align_gyroscope(table(spark, data_dir, "readings"))


def resample_accelerometer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each session's magnitude to 10 Hz so that phones with different sampling rates can be compared."""
    return signals.resample(table(spark, data_dir, "readings"))


def step_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count steps per session and minute by detecting acceleration peaks."""
    return signals.step_counts(table(spark, data_dir, "readings"))


def dominant_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate cadence from the dominant frequency in each 10-second window of movement."""
    return signals.dominant_frequency(table(spark, data_dir, "readings"))


def impact_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect possible falls: an acceleration spike followed by inactivity."""
    return signals.impact_events(table(spark, data_dir, "readings"))
