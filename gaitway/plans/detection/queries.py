"""Activity detection over a data directory. Streaming variants process all available data, then stop."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gaitway import schemas
from gaitway.config import WindowSpec
from gaitway.operators import detection
from gaitway.operators.records import decode_activities, header
from gaitway.operators.samples import timed_acceleration
from gaitway.plans.inputs import sensor_topic, stream, table
from gaitway.sources.deliveries import DailyReplay
from gaitway.sources.files import make_folder, create_run_folder
from gaitway.sources.tables import read_table, stream_table
from gaitway.sources.topics import FolderTopic
from gaitway.streaming.carried_state import read_output, start_tracker
from gaitway.streaming.own_clock import DeviceWatermarkDetection
from gaitway.streaming.running import await_queries
from gaitway.streaming.taps import STAGES, start_tap, tap_totals

PER_DEVICE_WINDOWS = WindowSpec(size_seconds=30, slide_seconds=10, keys=("device_id",))


def acceleration_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """What detection sees of the raw table: each timed accelerometer reading's event time and magnitude."""
    samples = timed_acceleration(table(spark, data_dir, "readings"))
    return samples.select(
        "message_id",
        "session_id",
        "device_id",
        "event_time",
        "x",
        "y",
        "z",
        "magnitude",
    )


def activity_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each session's activity in 10-second windows over the raw table."""
    return detection.detect_activity(table(spark, data_dir, "readings"))


def detect_activity_stddev(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label windows by the standard deviation of their magnitudes instead of the mean."""
    return detection.detect_by_stddev(table(spark, data_dir, "readings"))


def detect_activity_without_gravity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label windows after removing their constant component, so that gravity is not misclassified as running."""
    return detection.detect_without_gravity(table(spark, data_dir, "readings"))


def stream_stage_taps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows at all four stages of streaming detection to show where rows are dropped."""
    run_dir = create_run_folder(spark, "taps")
    log = sensor_topic(data_dir).read_stream(spark)
    await_queries(
        [
            start_tap(log, stage, f"{run_dir}/taps", f"{run_dir}/checkpoints")
            for stage in STAGES
        ]
    )
    return tap_totals(spark, f"{run_dir}/taps")


def stream_detect_own_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run streaming detection once per arrival date, using per-device watermarks."""
    run_dir = create_run_folder(spark, "detect-own-clock")
    tracker = DeviceWatermarkDetection()
    make_folder(spark, f"{run_dir}/windows")
    replay = DailyReplay(table(spark, data_dir, "readings"), "received_at")
    for _ in replay:
        readings = stream_table(spark, replay.inbox, schemas.READINGS)
        await_queries(
            start_tracker(
                tracker, readings, f"{run_dir}/windows", f"{run_dir}/checkpoint"
            )
        )
    return read_output(spark, tracker, f"{run_dir}/windows")
