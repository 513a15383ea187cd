"""Tests for shuffle volume and per-task data size, measured from the Spark event log."""

from __future__ import annotations

import json
from pathlib import Path

import pytest
from gaitway.sources.tables import read_table
from tests.builders import at, nanos, reading
from tests.comparison import assert_rows

SECONDS = range(3000)


def task_metrics(log_dir: Path) -> list[dict]:
    events = map(json.loads, (log_dir / "events").read_text().splitlines())
    return [
        event["Task Metrics"]
        for event in events
        if event["Event"] == "SparkListenerTaskEnd"
    ]


def count_shuffle_records(log_dir: Path) -> int:
    return sum(
        task["Shuffle Write Metrics"]["Shuffle Records Written"]
        for task in task_metrics(log_dir)
    )


def test_gyroscope_alignment_matches_readings_across_burst_boundaries(answer):
    rows = [reading(119.5, sensor_type="gyroscope"), *[reading(120)] * 2000]
    rows += [*[reading(599.5, sensor_type="gyroscope")] * 2000, reading(600)]
    aligned = answer("align_gyroscope", readings=rows).select("time_ns", "gyro_time_ns")
    assert_rows(
        aligned, [*[(nanos(120), nanos(119.5))] * 2000, (nanos(600), nanos(599.5))]
    )
