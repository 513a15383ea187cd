"""Tests for batch windowing and for streaming detection across micro-batches, late data, restarts and redeployments."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from gaitway import WindowSpec
from gaitway.operators.detection import (
    detect_activity,
    detect_deduplicated,
    detect_without_gravity,
)
from gaitway.operators.records import decode_activities
from gaitway.operators.samples import timed_acceleration
from gaitway.operators.windows import aggregate_windows, window_means
from gaitway.plans.inputs import table
from gaitway.sources.tables import read_table
from gaitway.sources.topics import FolderTopic
from gaitway.streaming import taps
from gaitway.streaming.running import await_queries
from tests.builders import Inbox, at, make_df, log_rows, reading, reading_json
from tests.comparison import assert_rows, collect_rows

# Each step pairs an input batch of (time, magnitude) with the windows it finalizes, as {window end: mean}.
STEPS = [
    ([(1, 1.0), (3, 5.0)], {}),
    ([(16, 10.0)], {2: 1.0, 4: 3.0, 6: 3.0}),
    ([(3, 30.0), (-20, 99.0)], {}),
    ([], {}),
    (
        [(60, 0.0)],
        {8: 12.0, 10: 12.0, 12: 17.5} | dict.fromkeys((18, 20, 22, 24, 26), 10.0),
    ),
]


def records(samples) -> list[dict]:
    return log_rows(*(reading_json(reading(*sample)) for sample in samples))


def expected_mean_rows(finalized_windows: dict) -> list[tuple]:
    return [(at(end), mean) for end, mean in finalized_windows.items()]


def test_boundary_reading_is_assigned_to_five_windows_ending_after_it(spark):
    labelled = detect_activity(make_df(spark, "readings", [reading(2, 3.0, y=4.0)]))
    assert_rows(
        labelled,
        [(at(end), "s", "d", "walking", 0.85, 5.0) for end in (4, 6, 8, 10, 12)],
    )


@pytest.mark.parametrize(
    "spec", [WindowSpec(10, 4), WindowSpec(7, 7), WindowSpec(9, 2, keys=("device_id",))]
)
def test_pane_based_means_match_sliding_window_means(spark, odd_data, spec):
    samples = timed_acceleration(table(spark, odd_data, "readings"))
    assert_rows(
        window_means(samples, spec),
        collect_rows(aggregate_windows(samples, spec, F.avg("magnitude"))),
    )


def test_constant_offset_does_not_change_gravity_free_labels(spark, small_data):
    readings = table(spark, small_data, "readings")
    spec = WindowSpec(10, 4)
    offset_readings = readings.withColumns({"x": F.col("x") + 3, "z": F.col("z") + 9.3})
    assert_rows(
        detect_without_gravity(offset_readings, spec),
        collect_rows(detect_without_gravity(readings, spec)),
    )


def test_deduplicated_detection_supports_batch_input(spark):
    readings = make_df(
        spark,
        "readings",
        [reading(1, 1.0), reading(1, 1.0, message_id=5), reading(1, 7.0)],
    )
    assert_rows(
        detect_deduplicated(readings).select("avg_magnitude", "reading_count"),
        [(4.0, 2)] * 5,
    )


def test_taps_can_be_started_independently(spark, tmp_path):
    values = [
        reading_json(reading(1)),
        reading_json(reading(1, None)),
        reading_json(reading(1, sensor_type="light")),
    ]
    stream = FolderTopic(
        Inbox(tmp_path, "sensor_topic").add(log_rows(*values)).path
    ).read_stream(spark)
    await_queries(
        taps.start_tap(
            stream, "magnitude", f"{tmp_path}/taps", f"{tmp_path}/checkpoints"
        )
    )
    await_queries(
        preview_query := taps.start_preview(
            stream, "filtered", 1, f"{tmp_path}/checkpoints"
        )
    )
    assert [path.name for path in (tmp_path / "taps").iterdir()] == ["magnitude"]
    assert_rows(
        taps.tap_totals(spark, f"{tmp_path}/taps", ("magnitude",)),
        [("magnitude", 2, 1)],
    )
    assert preview_query.lastProgress.sink.numOutputRows == 2
