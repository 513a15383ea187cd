"""Jobs that populate and maintain the stored tables. Each returns its resulting table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaitway import schemas
from gaitway.config import ACTIVITY_TOPIC, PLACEHOLDER_DEVICE, READING_TOPIC
from gaitway.functions.times import utc_date
from gaitway.jobs import erasure, history
from gaitway.jobs.late_readings import merge_loads
from gaitway.jobs.upsert import upsert
from gaitway.plans.inputs import activity_topic, posted, sensor_topic
from gaitway.sources.files import create_run_folder
from gaitway.sources.tables import read_table, table_path
from gaitway.sources.topics import FolderTopic
from gaitway.sources.warehouse import Warehouse
from gaitway.streaming.running import await_queries


def backfill_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill an activity table by labelling all stored readings in one batch."""
    return history.backfill(
        spark, table_path(data_dir, "readings"), create_run_folder(spark, "backfill")
    ).drop("event_date")


def merge_late_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an activity table from daily loads of readings, updating the windows affected by late-arriving data."""
    merged = merge_loads(
        spark, table_path(data_dir, "readings"), create_run_folder(spark, "merge-loads")
    )
    return merged.drop("magnitude_count", "magnitude_sum", "event_date")


def upsert_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert pending activity records into a copy of the activity table, keeping one row per window."""
    run_dir = create_run_folder(spark, "upsert")
    source_path = table_path(data_dir, "activities")
    merged = upsert(
        spark,
        source_path,
        activity_topic(data_dir),
        f"{run_dir}/activities",
        f"{run_dir}/quarantine",
    )
    return merged.drop("event_date")


def relabel_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relabel the stored windows with the latest thresholds, without reprocessing the raw readings."""
    source_path = table_path(data_dir, "activities")
    profiles_path = table_path(data_dir, "band_profiles")
    return history.relabel(
        spark, source_path, profiles_path, create_run_folder(spark, "relabel")
    ).drop("log_offset", "event_date")


def compact_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the raw table, deduplicating readings that were resent or written twice."""
    return history.compact(
        spark, table_path(data_dir, "readings"), create_run_folder(spark, "compact")
    ).drop("event_date")


def downsample_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one summary per sensor and second, for long-term storage and raw-signal charts."""
    target_path = create_run_folder(spark, "downsample")
    return history.downsample(
        spark, table_path(data_dir, "readings"), target_path
    ).drop("event_date")


def repair_reading_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the raw table, converting millisecond timestamps to nanoseconds and correcting device clock skew."""
    target_path = create_run_folder(spark, "repair-times")
    return history.repair_times(
        spark, table_path(data_dir, "readings"), target_path
    ).drop("event_date")


def erase_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy every table and log, excluding the placeholder device's data, and count the removed rows."""
    table_paths = {
        name: table_path(data_dir, name) for name in erasure.PERSONAL_DATA_TABLES
    }
    return erasure.erase_devices(
        spark, table_paths, create_run_folder(spark, "erasure"), [PLACEHOLDER_DEVICE]
    )
