"""Tests that block-partitioned operators give the same results as processing each series in a single partition."""

from __future__ import annotations

import math
import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from gaitway.functions.numbers import floor_div
from gaitway.learning.forecast import forecast_examples
from gaitway.operators import dashboard, sensor_audits, signals, summaries, tuning
from gaitway.operators.blocks import find_runs, add_preceding_aggregates, with_totals
from gaitway.operators.detection import detect_activity
from gaitway.operators.marks import attach_marks
from gaitway.operators.percentiles import exact_percentiles
from gaitway.plans.inputs import stored_windows, table
from tests.comparison import assert_rows, collect_rows


@pytest.fixture(scope="module")
def series() -> dict[str | None, list[tuple[int, int]]]:
    rng = random.Random(3)
    sizes = {"long": 300, None: 40, "single": 1}
    return {
        key: [
            (position, rng.choice([-4, 1, 1, 1, 9]))
            for position in sorted(rng.sample(range(-200, 200), size))
        ]
        for key, size in sizes.items()
    }


@pytest.fixture(scope="module")
def rows(spark, series):
    records = [(key, *point) for key, points in series.items() for point in points]
    return spark.createDataFrame(
        records, "key string, position long, value long"
    ).cache()


@pytest.mark.parametrize("descending", [False, True])
def test_add_preceding_aggregates_sums_all_preceding_rows(rows, series, descending):
    expected = []
    for key, points in series.items():
        positions, values = zip(*sorted(points, reverse=descending))
        expected += [
            (key, *row) for row in zip(positions, values, [None, *accumulate(values)])
        ]
    block = floor_div(rows.position, 7)
    aggregates = {"total": (F.sum, rows.value)}
    assert_rows(
        add_preceding_aggregates(
            rows, ["key"], rows.position, block, aggregates, descending
        ),
        expected,
    )


def test_with_totals_aggregates_over_entire_series(rows, series):
    expected = [
        (key, *point, sum(v for _, v in points))
        for key, points in series.items()
        for point in points
    ]
    assert_rows(
        with_totals(rows, ["key"], rows.position % 5, {"total": (F.sum, rows.value)}),
        expected,
    )


@pytest.mark.parametrize("block_size", [1, 6, 1000])
def test_runs_are_merged_across_block_boundaries(rows, series, block_size):
    runs = []
    for key, points in series.items():
        for position, value in points:
            if runs and runs[-1][:2] == [key, value] and position - runs[-1][3] <= 2:
                runs[-1][3:] = [position, runs[-1][4] + 1]
            else:
                runs.append([key, value, position, position, 1])
    actual = find_runs(
        rows,
        ["key"],
        rows.position,
        block_size,
        same=["value"],
        max_gap=2,
        min_length=2,
    )
    assert_rows(actual, [run for run in runs if run[4] >= 2])


@pytest.mark.parametrize("column", ["position", "value"])
def test_percentiles_are_exact(rows, series, column):
    percentiles = {"p1": 1, "p50": 50, "p95": 95, "p100": 100}
    expected = []
    for key, points in series.items():
        values = sorted(point[column == "value"] for point in points)
        percentile_values = (
            values[math.ceil(len(values) * percent / 100) - 1]
            for percent in percentiles.values()
        )
        expected.append((key, len(values), values[0], values[-1], *percentile_values))
    assert_rows(
        exact_percentiles(
            rows, ["key"], column, floor_div(F.col(column), 16), percentiles
        ),
        expected,
    )


@pytest.mark.parametrize(
    "operator",
    [
        signals.align_gyroscope,
        signals.resample,
        signals.impact_events,
        sensor_audits.sampling_rates,
        sensor_audits.stuck_runs,
        tuning.window_spec_sweep,
    ],
)
def test_block_size_does_not_change_results_on_readings(spark, odd_data, operator):
    readings = table(spark, odd_data, "readings")
    assert_rows(
        operator(readings, block_seconds=1),
        collect_rows(operator(readings, block_seconds=10**7)),
    )


@pytest.mark.parametrize(
    "operator",
    [
        dashboard.activity_timeline,
        summaries.transitions,
        summaries.workout_episodes,
        summaries.peak_effort,
        forecast_examples,
    ],
)
def test_block_size_does_not_change_results_on_windows(spark, odd_data, operator):
    windows = stored_windows(spark, odd_data)
    assert_rows(
        operator(windows, block_seconds=7),
        collect_rows(operator(windows, block_seconds=10**7)),
    )


def test_grid_fan_out_does_not_change_windows_matched_by_long_marks(spark, odd_data):
    windows = detect_activity(table(spark, odd_data, "readings"))
    marks = table(spark, odd_data, "activity_marks").where(F.year("ended_at") < 2100)
    assert_rows(
        attach_marks(windows, marks, fan_out=3),
        collect_rows(attach_marks(windows, marks)),
    )
