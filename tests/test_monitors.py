"""Tests that streaming monitor results are unaffected by micro-batch boundaries, restarts and retries."""

from __future__ import annotations

from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from gaitway import schemas
from gaitway.plans.sql_text import read_sql
from gaitway.sources.tables import read_table, stream_dated_table, stream_table
from gaitway.sources.topics import FolderTopic
from gaitway.streaming import devices, live_tables
from gaitway.streaming.carried_state import read_output, start_tracker
from gaitway.streaming.own_clock import DeviceWatermarkDetection
from gaitway.streaming.running import IncompatibleCheckpoint, await_queries
from gaitway.streaming.session_events import ActivityChanges, InactivityAlerts
from tests.builders import Inbox, at, log_rows, nanos, reading, window, window_json
from tests.comparison import assert_rows, assert_same_table, run_sql
from tests.restarts import deliver_in_parts, drop_last_commit

IDLE_DEVICES = 100_000


@pytest.mark.parametrize(
    ("tracker", "statement"),
    [
        (ActivityChanges(block_seconds=20), "monitoring/stream_activity_changes"),
        (InactivityAlerts(block_seconds=20), "monitoring/stream_inactivity_alerts"),
    ],
)
def test_session_events_are_independent_of_batch_boundaries(
    spark, tmp_path, odd_data, tracker, statement
):
    def start_query(source: str, checkpoint: str):
        return start_tracker(
            tracker,
            stream_table(spark, source, schemas.ACTIVITIES),
            f"{tmp_path}/out",
            checkpoint,
        )

    deliver_in_parts(tmp_path, "activities", start_query)
    assert_same_table(
        read_output(spark, tracker, f"{tmp_path}/out"),
        run_sql(read_sql(statement), odd_data),
    )


def test_inactivity_spanning_multiple_batches_emits_one_alert(spark, tmp_path):
    inbox = Inbox(tmp_path, "activities")
    tracker = InactivityAlerts(rest_windows=3)
    activities = stream_table(spark, inbox.path, schemas.ACTIVITIES)
    query = start_tracker(
        tracker,
        activities,
        f"{tmp_path}/out",
        f"{tmp_path}/checkpoint",
        interval="0 seconds",
    )
    try:
        for offset in range(4):
            inbox.add([window(offset, 2 * offset, "stationary")])
            query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(
        read_output(spark, tracker, f"{tmp_path}/out"), [("s", "d", at(0), at(4), 2)]
    )
    with pytest.raises(IncompatibleCheckpoint):
        start_tracker(
            InactivityAlerts(), activities, f"{tmp_path}/out", f"{tmp_path}/checkpoint"
        )


def test_per_device_watermark_isolates_clock_skew_and_retries_are_idempotent(
    spark, tmp_path
):
    inbox = Inbox(tmp_path, "readings")
    tracker = DeviceWatermarkDetection()
    batches = [
        [reading(1, 1.0), reading(3600, device_id="fast")],
        [reading(1.5, 3.0), reading(22, 9.0), reading(1, device_id="fast")],
    ]
    for rows in batches:
        readings = stream_table(spark, inbox.add(rows).path, schemas.READINGS)
        await_queries(
            start_tracker(
                tracker, readings, f"{tmp_path}/out", f"{tmp_path}/checkpoint"
            )
        )
        drop_last_commit(tmp_path / "checkpoint")
        await_queries(
            start_tracker(
                tracker, readings, f"{tmp_path}/out", f"{tmp_path}/checkpoint"
            )
        )
    expected = [(at(end), "s", "d", "walking", 0.85, 2.0) for end in (2, 4, 6, 8, 10)]
    assert_rows(read_output(spark, tracker, f"{tmp_path}/out"), expected)


def test_current_activity_is_independent_of_batch_boundaries(spark, tmp_path, odd_data):
    def start_query(source: str, checkpoint: str):
        return live_tables.start_current_activity(
            FolderTopic(source).read_stream(spark), f"{tmp_path}/out", checkpoint
        )

    deliver_in_parts(tmp_path, "activity_topic", start_query)
    expected = run_sql(read_sql("monitoring/stream_current_activity"), odd_data)
    assert_same_table(
        live_tables.read_current_activity(spark, f"{tmp_path}/out"), expected
    )


def test_hourly_counts_are_independent_of_batch_boundaries(spark, tmp_path, odd_data):
    def start_query(source: str, checkpoint: str):
        activities = stream_table(spark, source, schemas.ACTIVITIES)
        return live_tables.start_hourly_distribution(
            activities, f"{tmp_path}/out", checkpoint
        )

    deliver_in_parts(tmp_path, "activities", start_query)
    expected = run_sql(read_sql("monitoring/stream_hourly_distribution"), odd_data)
    assert_same_table(
        live_tables.read_hourly_distribution(spark, f"{tmp_path}/out"), expected
    )


def test_hourly_count_is_removed_when_it_drops_to_zero(spark, tmp_path):
    inbox = Inbox(tmp_path, "activities")
    for rows in (
        [window(0, 2, "walking"), window(1, 3602, "walking")],
        [window(2, 2, "running")],
    ):
        activities = stream_table(spark, inbox.add(rows).path, schemas.ACTIVITIES)
        await_queries(
            live_tables.start_hourly_distribution(
                activities, f"{tmp_path}/out", f"{tmp_path}/checkpoint"
            )
        )
    counts = live_tables.read_hourly_distribution(spark, f"{tmp_path}/out")
    assert_rows(counts, [(at(0), "running", 1, 1.0), (at(3600), "walking", 1, 1.0)])


def test_contact_period_closes_after_gap_over_thirty_seconds(spark, tmp_path):
    inbox, snapshots = Inbox(tmp_path, "readings"), []
    for arrivals in ([0], [30, 60.001], [69.999], [70]):
        readings = stream_table(
            spark,
            inbox.add([reading(seconds) for seconds in arrivals]).path,
            schemas.READINGS,
        )
        await_queries(
            devices.start_presence(
                readings, f"{tmp_path}/out", f"{tmp_path}/checkpoint"
            )
        )
        snapshots.append(
            read_table(spark, f"{tmp_path}/out", devices.CONTACT_PERIODS).toArrow()
        )
    assert [periods.num_rows for periods in snapshots] == [0, 0, 0, 1]
    assert_rows(snapshots[-1], [("d", at(0), at(30), 2, 2)])


def test_fusion_joins_readings_only_within_allowed_lateness(spark, tmp_path):
    inbox = Inbox(tmp_path, "readings")
    gyro_rows = [
        reading(seconds, sensor_type="gyroscope")
        for seconds in (1, 24.949, 24.95, 25.05, 25.051, 30)
    ]
    for rows in ([reading(1), reading(25), reading(30)], gyro_rows, gyro_rows):
        readings = stream_table(spark, inbox.add(rows).path, schemas.READINGS)
        await_queries(
            devices.start_fusion(readings, f"{tmp_path}/out", f"{tmp_path}/checkpoint")
        )
        drop_last_commit(tmp_path / "checkpoint")
    pairs = devices.read_fused_pairs(spark, f"{tmp_path}/out").select(
        "accel_time_ns", "gyro_time_ns"
    )
    assert_rows(
        pairs,
        [(nanos(30), nanos(30)), (nanos(25), nanos(24.95)), (nanos(25), nanos(25.05))],
    )


def test_presence_has_microsecond_precision(spark, tmp_path):
    rows = [
        reading(0.0005),
        reading(0.000701, device_id="too recent"),
        reading(40.0007, device_id="newest"),
    ]
    readings = stream_table(
        spark, Inbox(tmp_path, "readings").add(rows).path, schemas.READINGS
    )
    await_queries(
        devices.start_presence(readings, f"{tmp_path}/out", f"{tmp_path}/checkpoint")
    )
    assert_rows(
        read_table(spark, f"{tmp_path}/out", devices.CONTACT_PERIODS),
        [("d", at(0.0005), at(0.0005), 1, 1)],
    )


def test_monitor_can_start_before_any_date_partition_exists(spark, tmp_path):
    table_dir = tmp_path / "table"
    staged = Inbox(tmp_path, "readings").add([reading(0), reading(100)])
    table_dir.mkdir()
    readings = stream_dated_table(spark, str(table_dir), schemas.READINGS)
    query = devices.start_presence(
        readings, f"{tmp_path}/out", f"{tmp_path}/checkpoint", interval="0 seconds"
    )
    try:
        query.processAllAvailable()
        Path(staged.path).rename(table_dir / "event_date=2024-01-01")
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(
        read_table(spark, f"{tmp_path}/out", devices.CONTACT_PERIODS),
        [("d", at(0), at(0), 1, 1)],
    )


def labelled(number: int, device: int) -> dict:
    return window(number, 2 * (number // IDLE_DEVICES), device_id=str(device))


def logged(number: int, device: int) -> dict:
    return log_rows(window_json(labelled(number, device)), first=number)[0]


def sensed(number: int, device: int) -> dict:
    return reading(1, device_id=str(device))


@pytest.mark.parametrize(
    ("start", "source", "make_row", "rows_written"),
    [
        (partial(start_tracker, ActivityChanges()), "activities", labelled, 1),
        (partial(start_tracker, InactivityAlerts()), "activities", labelled, 1),
        (partial(start_tracker, DeviceWatermarkDetection()), "readings", sensed, 5),
        (live_tables.start_current_activity, "activity_topic", logged, 1),
        (live_tables.start_hourly_distribution, "activities", labelled, 2),
    ],
)
def test_single_row_batch_writes_state_only_for_affected_keys(
    spark, tmp_path, start, source, make_row, rows_written
):
    inbox = Inbox(tmp_path, source)
    root = tmp_path / "work"
    snapshots = []
    for rows in (
        [make_row(i, i) for i in range(IDLE_DEVICES)],
        [make_row(IDLE_DEVICES, 7)],
    ):
        schema = schemas.TABLES.get(source, schemas.LOG_RECORDS)
        await_queries(
            start(
                stream_table(spark, inbox.add(rows).path, schema),
                f"{root}/out",
                f"{root}/checkpoint",
            )
        )
        snapshots.append(
            {(path, path.stat().st_mtime_ns) for path in root.rglob("*.parquet")}
        )
    assert (
        sum(pq.read_metadata(path).num_rows for path, _ in snapshots[1] - snapshots[0])
        == rows_written
    )
