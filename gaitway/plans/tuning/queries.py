"""Queries that compare candidate settings on historical data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gaitway.operators import bouts, lateness, tuning
from gaitway.operators.detection import detect_activity
from gaitway.plans.inputs import stored_windows, table


def magnitude_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of the window means, for choosing classification thresholds."""
    return tuning.magnitude_histogram(stored_windows(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each threshold profile's label distribution on the stored windows and how many labels it would change."""
    return tuning.threshold_sweep(
        stored_windows(spark, data_dir), table(spark, data_dir, "band_profiles")
    )


def window_spec_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare window sizes and slides by label distribution and number of label changes."""
    return tuning.window_spec_sweep(table(spark, data_dir, "readings"))


def label_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of fixed-threshold labels against wearer annotations."""
    return tuning.label_confusion(
        table(spark, data_dir, "readings"), table(spark, data_dir, "activity_marks")
    )


def bout_recognition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each annotated bout was detected, the detection delay, and whether the label stayed stable."""
    windows = detect_activity(table(spark, data_dir, "readings"))
    return bouts.bout_recognition(windows, table(spark, data_dir, "activity_marks"))


def watermark_delay_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of late readings for each candidate delay, with global and per-device watermarks."""
    return lateness.delay_sweep(table(spark, data_dir, "readings"))


def late_data_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find windows that streaming detection computes incorrectly or never emits because of late-arriving readings."""
    return lateness.late_data_impact(table(spark, data_dir, "readings"))
