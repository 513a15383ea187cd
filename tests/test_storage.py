"""Tests for table writes, merges and overwrites: persisted state after reruns, restarts and failures."""

from __future__ import annotations

import math
import shutil
from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from gaitway import Bands
from gaitway.jobs import history, late_readings
from gaitway.jobs.erasure import erase_devices
from gaitway.jobs.panels import refresh_panels
from gaitway.jobs.upsert import upsert
from gaitway.operators.records import decode_readings, valid_activities
from gaitway.plans.inputs import activity_topic, sensor_topic
from gaitway.sources import files
from gaitway.sources.tables import merge_into, read_table, replace_table, table_path
from gaitway.sources.topics import FolderTopic
from gaitway.sources.warehouse import Warehouse
from tests.builders import (
    Inbox,
    arrow,
    at,
    make_df,
    log_rows,
    reading,
    window,
    window_json,
)
from tests.comparison import assert_rows, collect_rows

SECONDS_PER_DAY = 86_400


def partitions(table) -> list[str]:
    return sorted(
        path.name.partition("=")[2] for path in Path(table).glob("event_date=*")
    )


def list_partition_files(table, day: str) -> list[Path]:
    return sorted(Path(table).glob(f"event_date={day}/*.parquet"))


def test_long_strings_are_stored_untruncated_or_rejected(spark, tmp_path):
    warehouse = Warehouse.embedded(spark, str(tmp_path))

    def write_activity(offset: int, id_length: int) -> None:
        topic_df = make_df(
            spark,
            "sensor_topic",
            log_rows(
                window_json(window(0, 2, device_id="d" * id_length)), first=offset
            ),
        )
        warehouse.deliver(valid_activities(topic_df), "labels")

    write_activity(0, 32_000)
    with pytest.raises(ValueError, match="device_id of 40000 bytes"):
        write_activity(1, 40_000)
    assert_rows(warehouse.read(spark, "labels").select("device_id"), [("d" * 32_000,)])


def test_jobs_prune_partitions_outside_date_range(spark, tmp_path):
    date_range = (date(2024, 1, 1), date(2024, 1, 1))
    for name, row in (("readings", reading(100)), ("activities", window(0, 100))):
        for day in ("2023-12-30", "2024-01-01", "2024-01-02"):
            (tmp_path / name / f"event_date={day}").mkdir(parents=True)
            # Deliberately invalid Parquet file, so any attempt to read it fails.
            (tmp_path / name / f"event_date={day}" / "0.parquet").write_text(
                "not a table"
            )
        pq.write_table(
            arrow(name, [row]), tmp_path / name / "event_date=2024-01-01" / "0.parquet"
        )
    assert (
        history.backfill(
            spark, f"{tmp_path}/readings", f"{tmp_path}/out", dates=date_range
        ).count()
        == 5
    )
    assert (
        refresh_panels(
            spark, f"{tmp_path}/activities", f"{tmp_path}/panels", date_range
        )
        .first()
        .window_count
        == 1
    )


def test_erasure_cascades_to_sessions_and_matches_ids_in_malformed_or_escaped_records(
    spark, tmp_path
):
    readings = [
        reading(1, 1.0, device_id="gone"),
        reading(1, 2.0, device_id=None),
        reading(1, 3.0),
    ]
    readings += [
        reading(1, 4.0, device_id=device_id, session_id="t")
        for device_id in (None, "Gone", "gone ", "Gone")
    ]
    # The malformed records are synthetic test data.
    erased_payloads = [
        b'{"deviceId": "gon\\u0065"}',
        b'{"deviceId":"\\ud83c\\udfc3"}',
        b'\xff{"sessionId": "gone',
        '"🏃"',
    ]
    retained_payloads = [
        None,
        b"",
        b'{"sessionId": "gon\\u0065"}',
        b'{"deviceId": "gon\\u0065"',
        b"\xff",
    ]
    rows_by_table = dict(
        readings=readings,
        activities=[window(0, 2, device_id=None)],
        sensor_topic=log_rows(*erased_payloads, *retained_payloads),
    )
    table_paths = {
        name: Inbox(tmp_path, name).add(rows).path
        for name, rows in rows_by_table.items()
    }
    device_ids = ["gone", "🏃", "gone", *(f"x{i}" for i in range(5000))]
    for _ in range(2):
        report_df = erase_devices(spark, table_paths, f"{tmp_path}/clean", device_ids)
    assert_rows(
        report_df,
        [("readings", 7, 2, 5), ("activities", 1, 1, 0), ("sensor_topic", 9, 4, 5)],
    )
    clean_dfs = {
        name: spark.read.parquet(table_path(f"{tmp_path}/clean", name))
        for name in table_paths
    }
    assert_rows(clean_dfs["readings"], collect_rows(arrow("readings", readings[2:])))
    assert_rows(
        clean_dfs["sensor_topic"].select("log_offset", "record_value"),
        enumerate(retained_payloads, len(erased_payloads)),
    )
    assert_rows(
        erase_devices(spark, table_paths, f"{tmp_path}/same", []).select(
            "erased_count"
        ),
        [(0,)] * 3,
    )


def test_backfill_overwrites_only_affected_date_partitions(spark, tmp_path):
    (tmp_path / "again").mkdir()
    both_days = Inbox(tmp_path, "readings").add(
        [reading(100, 1.0), reading(SECONDS_PER_DAY + 100, 1.0)]
    )
    second_day = Inbox(tmp_path / "again", "readings").add(
        [reading(SECONDS_PER_DAY + 500, 1.0)]
    )
    history.backfill(spark, both_days.path, f"{tmp_path}/out")
    for _ in range(2):
        backfilled_df = history.backfill(
            spark, second_day.path, f"{tmp_path}/out", bands=Bands(0.5, 8, 20)
        )
    counts_df = backfilled_df.groupBy("event_date", "activity").count()
    assert_rows(
        counts_df,
        [(date(2024, 1, 1), "stationary", 5), (date(2024, 1, 2), "walking", 5)],
    )
    summary = refresh_panels(spark, f"{tmp_path}/out", f"{tmp_path}/panels").first()
    assert (summary.current_activity, summary.window_count, summary.run_count) == (
        "walking",
        10,
        2,
    )


def test_single_date_backfill_includes_readings_from_before_midnight(spark, tmp_path):
    source = (
        Inbox(tmp_path, "readings")
        .add([reading(-9, 1.0), reading(-1, 3.0), reading(SECONDS_PER_DAY - 3, 9.0)])
        .path
    )
    backfilled_df = history.backfill(
        spark, source, f"{tmp_path}/out", dates=(date(2024, 1, 1), date(2024, 1, 1))
    )
    expected = [
        (at(0), 2.0),
        *((at(window_end), 3.0) for window_end in (2, 4, 6, 8)),
        (at(SECONDS_PER_DAY - 2), 9.0),
    ]
    assert_rows(backfilled_df.select("event_timestamp", "avg_magnitude"), expected)


def test_refresh_overwrites_all_six_panels(spark, tmp_path):
    inbox = Inbox(tmp_path, "activities")
    for row in (window(0, 2, "walking"), window(1, 2, "running")):
        refresh_panels(spark, inbox.add([row]).path, f"{tmp_path}/panels")
    panels = {
        path.name: spark.read.parquet(str(path)).collect()
        for path in (tmp_path / "panels").iterdir()
    }
    assert [row.activity for row in panels.pop("activity_distribution")] == [
        "running",
        "running",
    ]
    assert [len(rows) for rows in panels.values()] == [1] * 5
    assert (
        panels["activity_timeline"][0].activity
        == panels["recent_activities"][0].activity
        == "running"
    )


def test_compaction_keeps_null_timestamp_readings_and_is_idempotent(spark, tmp_path):
    rows = [
        reading(1),
        reading(1, received_at=at(9)),
        reading(1, device_id="other"),
        reading(1, time_ns=None),
    ]
    source = Inbox(tmp_path, "readings").add(rows).path
    for _ in range(2):
        compacted_df = history.compact(spark, source, f"{tmp_path}/out")
    event_date = date(2024, 1, 1)
    assert_rows(
        compacted_df.select("device_id", "event_date", "received_at", "copy_count"),
        [
            ("d", event_date, at(1), 2),
            ("other", event_date, at(1), 1),
            ("d", None, at(1), 1),
        ],
    )


def test_jobs_refuse_to_overwrite_input_or_unrelated_files(spark, tmp_path):
    source = Inbox(tmp_path, "readings").add([reading(1)]).path
    for target in (source, f"{source}/inside", f"file:{tmp_path}/"):
        with pytest.raises(ValueError, match="overlaps"):
            history.compact(spark, source, target)
    with pytest.raises(ValueError, match="not an earlier version"):
        replace_table(spark.range(1), str(tmp_path))
    assert spark.read.parquet(source).count() == 1


def test_incremental_loads_are_resumable_and_idempotent(spark, tmp_path):
    rows = [
        reading(101, 1.0),
        reading(SECONDS_PER_DAY + 101, 1.0),
        reading(101.5, 5.0, received_at=at(2 * SECONDS_PER_DAY)),
    ]
    source = Inbox(tmp_path, "readings").add(rows).path
    target = f"{tmp_path}/out"
    late_readings.merge_loads(spark, source, target, through=date(2024, 1, 2))
    original_files = list_partition_files(target, "2024-01-02")

    late_readings.merge_loads(spark, source, target)
    Path(target, "_loads", "2024-01-03").rmdir()
    merged_df = late_readings.merge_loads(spark, source, target)
    assert_rows(
        merged_df.select(
            "activity", "avg_magnitude", "reading_count", "first_load", "last_load"
        ),
        [("walking", 3.0, 2, date(2024, 1, 1), date(2024, 1, 3))] * 5
        + [("stationary", 1.0, 1, date(2024, 1, 2), date(2024, 1, 2))] * 5,
    )
    assert list_partition_files(target, "2024-01-02") == original_files != []


def test_repeated_upsert_leaves_values_and_quarantine_unchanged(
    spark, tmp_path, odd_data
):
    inbox = Inbox(tmp_path, "activity_topic").add(
        log_rows(window_json(window(0, 2, device_id="new")), "{")
    )
    upsert_args = (
        table_path(odd_data, "activities"),
        FolderTopic(inbox.path),
        f"{tmp_path}/out",
        f"{tmp_path}/rejected",
    )
    first_run_rows = collect_rows(upsert(spark, *upsert_args).drop("merge_action"))
    assert_rows(upsert(spark, *upsert_args).drop("merge_action"), first_run_rows)
    assert_rows(
        spark.read.parquet(f"{tmp_path}/rejected").select("log_offset", "record_value"),
        [(1, b"{")],
    )


def test_merge_interrupted_during_partition_overwrite_loses_no_data(
    spark, tmp_path, monkeypatch
):
    def merge_rows(*rows):
        changes_df = spark.createDataFrame(rows, "value int, part int")
        merge_into(
            changes_df,
            str(tmp_path),
            "part",
            lambda existing_df, incoming_df: existing_df.union(incoming_df).distinct(),
        )

    def simulate_crash(*_):
        shutil.rmtree(tmp_path / "part=0")
        raise KeyboardInterrupt

    merge_rows((1, 0), (2, 1))
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(files, "touch", simulate_crash)
        merge_rows((3, 0))
    merge_rows((4, 0))
    merge_rows((5, 1))
    assert_rows(
        spark.read.parquet(str(tmp_path)), [(1, 0), (2, 1), (3, 0), (4, 0), (5, 1)]
    )
