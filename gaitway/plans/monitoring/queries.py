"""Streaming monitors. Each processes the available data in a data directory and returns its published output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gaitway.plans.inputs import activity_topic, stream
from gaitway.sources.files import create_run_folder
from gaitway.sources.tables import read_table
from gaitway.streaming import devices, live_tables
from gaitway.streaming.carried_state import Tracker, read_output, start_tracker
from gaitway.streaming.running import await_queries
from gaitway.streaming.session_events import ActivityChanges, InactivityAlerts


def stream_current_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of each device's current activity from the activity log."""
    run_dir = create_run_folder(spark, "current")
    log = activity_topic(data_dir).read_stream(spark)
    await_queries(
        live_tables.start_current_activity(
            log, f"{run_dir}/current", f"{run_dir}/checkpoint"
        )
    )
    return live_tables.read_current_activity(spark, f"{run_dir}/current")


def stream_hourly_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the pie chart's hourly counts, correcting them when a window is resent with a different label."""
    run_dir = create_run_folder(spark, "hourly")
    activities = stream(spark, data_dir, "activities")
    await_queries(
        live_tables.start_hourly_distribution(
            activities, f"{run_dir}/hourly", f"{run_dir}/checkpoint"
        )
    )
    return live_tables.read_hourly_distribution(spark, f"{run_dir}/hourly")


def stream_activity_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish an event only when a session's activity changes, instead of a record every two seconds."""
    return _track_activities(spark, data_dir, ActivityChanges())


def stream_inactivity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit a single alert whenever a session has been continuously stationary for a minute."""
    return _track_activities(spark, data_dir, InactivityAlerts())


def stream_device_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each device that stops sending readings, with the contact period that just ended."""
    run_dir = create_run_folder(spark, "presence")
    await_queries(
        devices.start_presence(
            stream(spark, data_dir, "readings"),
            f"{run_dir}/periods",
            f"{run_dir}/checkpoint",
        )
    )
    return read_table(spark, f"{run_dir}/periods", devices.CONTACT_PERIODS)


def stream_motion_fusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair live accelerometer and gyroscope readings that were taken at nearly the same instant."""
    run_dir = create_run_folder(spark, "fusion")
    await_queries(
        devices.start_fusion(
            stream(spark, data_dir, "readings"),
            f"{run_dir}/pairs",
            f"{run_dir}/checkpoint",
        )
    )
    return devices.read_fused_pairs(spark, f"{run_dir}/pairs")


def _track_activities(
    spark: SparkSession, data_dir: str, tracker: Tracker
) -> DataFrame:
    run_dir = create_run_folder(spark, tracker.name)
    await_queries(
        start_tracker(
            tracker,
            stream(spark, data_dir, "activities"),
            f"{run_dir}/events",
            f"{run_dir}/checkpoint",
        )
    )
    return read_output(spark, tracker, f"{run_dir}/events")
