"""Queries for individual dashboard panels and the full dashboard refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gaitway.jobs.panels import refresh_panels
from gaitway.operators import dashboard
from gaitway.plans.inputs import posted, stored_windows, table
from gaitway.sources.files import create_run_folder
from gaitway.sources.tables import table_path


def current_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest labelled window for each device."""
    return dashboard.current_activity(table(spark, data_dir, "activities"))


def current_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the confidence of each device's latest window, for the confidence gauge."""
    return dashboard.confidence_gauge(current_activity(spark, data_dir))


def magnitude_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and range of window magnitudes per device and minute."""
    return dashboard.magnitude_trend(stored_windows(spark, data_dir))


def activity_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge consecutive windows with the same label into runs, per session."""
    return dashboard.activity_timeline(stored_windows(spark, data_dir))


def activity_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and share of windows per label, fleet-wide and per device."""
    return dashboard.activity_distribution(stored_windows(spark, data_dir))


def recent_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most recent labelled windows."""
    return dashboard.recent_activities(table(spark, data_dir, "activities"))


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all six panels and return summary metrics for each device."""
    return refresh_panels(
        spark, table_path(data_dir, "activities"), create_run_folder(spark, "panels")
    )
