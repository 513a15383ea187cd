"""Tests that validate reports without reference SQL against brute-force implementations."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from datetime import timedelta
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from gaitway import ACTIVITIES
from gaitway.operators import similarity, traffic
from gaitway.operators.smoothing import smooth_labels
from gaitway.plans.inputs import stored_windows, table
from gaitway.plans.reports import queries
from tests.builders import START, make_df, reading, window
from tests.comparison import assert_rows, collect_rows


def cost(stored, assigned) -> int:
    return sum(a != b for a, b in zip(stored, assigned)) + 2 * sum(
        a != b for a, b in pairwise(assigned)
    )


def least_cost_by_trying_all(stored) -> int:
    return min(
        cost(stored, candidate) for candidate in product(ACTIVITIES, repeat=len(stored))
    )


def least_cost_window_by_window(stored) -> int:
    costs = dict.fromkeys(ACTIVITIES, 0)
    for label in stored:
        costs = {
            curr: (curr != label)
            + min(c + 2 * (prev != curr) for prev, c in costs.items())
            for curr in costs
        }
    return min(costs.values())


def check_smoothing(windows, smoothed, min_cost_fn) -> None:
    columns = ("event_timestamp", "session_id", "device_id", "activity")
    assert_rows(smoothed.select(*columns), collect_rows(windows.select(*columns)))
    segments_by_session = defaultdict(list)
    for timestamp, session, device, *values in sorted(
        collect_rows(smoothed), key=lambda row: row[0]
    ):
        segments = segments_by_session[session, device]
        if not segments or timestamp - segments[-1][-1][0] > timedelta(seconds=2):
            segments.append([])
        segments[-1].append((timestamp, *values))
    for segment in (
        segment for segments in segments_by_session.values() for segment in segments
    ):
        timestamps, stored, starts, costs, assigned = zip(*segment)
        assert set(starts) == {timestamps[0]} and set(assigned) <= set(ACTIVITIES)
        assert set(costs) == {cost(stored, assigned)} == {min_cost_fn(stored)}


def test_smoothing_finds_minimum_cost_label_sequence(spark):
    rng = random.Random(5)
    rows = [
        window(
            0,
            session + 2 * step,
            rng.choice([*ACTIVITIES[:3], "other"]),
            session_id=str(session),
        )
        for session in range(60)
        for step in range(rng.randint(1, 6))
    ]
    windows = make_df(spark, "activities", rows)
    check_smoothing(
        windows, smooth_labels(windows, block_seconds=4), least_cost_by_trying_all
    )


@pytest.mark.parametrize("block_seconds", [1, 14, 3600])
def test_smoothing_is_exact_across_blocks(spark, odd_data, block_seconds):
    windows = stored_windows(spark, odd_data)
    check_smoothing(
        windows,
        smooth_labels(windows, block_seconds=block_seconds),
        least_cost_window_by_window,
    )


def check_neighbours(profiles: dict, neighbours_df) -> None:
    neighbours_by_session = defaultdict(list)
    for (
        session,
        device,
        rank,
        other_session,
        other_device,
        distance,
    ) in neighbours_df.collect():
        neighbours_by_session[session, device].append(
            (rank, distance, (other_session, other_device))
        )
    for key, profile in profiles.items():
        distances = {
            other: math.dist(profile, candidate)
            for other, candidate in profiles.items()
            if other != key
        }
        actual = sorted(neighbours_by_session.pop(key, []))
        assert [distance for _, distance, _ in actual] == pytest.approx(
            sorted(distances.values())[:5]
        )
        assert [distance for _, distance, _ in actual] == pytest.approx(
            [distances[other] for *_, other in actual]
        )
        assert [rank for rank, *_ in actual] == list(
            range(1, len({other for *_, other in actual}) + 1)
        )
    assert not neighbours_by_session


@pytest.mark.parametrize("count", [1, 4, 500])
def test_nearest_sessions_are_exact_with_many_duplicate_profiles(spark, count):
    rng = np.random.default_rng(count)
    points = rng.lognormal(1, 1, (count, 5))
    points[: count // 3] = points[0]
    points[-1] = [-5, 0, 0, 1e6, 1e9]
    profiles = {(str(i), "d"): point for i, point in enumerate(points.tolist())}
    rows = [(*key, *point) for key, point in profiles.items()]
    profiles_df = spark.createDataFrame(
        rows, ["session_id", "device_id", *similarity.PROFILE_PERCENTILES]
    )
    check_neighbours(
        profiles, similarity.nearest_sessions(profiles_df, leaf_size=8, fan_out=4)
    )


def test_session_similarity_uses_five_magnitude_percentiles(spark, odd_data):
    means_by_session = defaultdict(list)
    for row in (
        stored_windows(spark, odd_data)
        .dropna(subset=["session_id", "device_id", "avg_magnitude"])
        .collect()
    ):
        if math.isfinite(row.avg_magnitude):
            means_by_session[row.session_id, row.device_id].append(row.avg_magnitude)
    profiles = {
        key: [
            sorted(values)[math.ceil(len(values) * percentile / 100) - 1]
            for percentile in (10, 30, 50, 70, 90)
        ]
        for key, values in means_by_session.items()
        if len(values) >= 30
    }
    assert len(profiles) > 2
    check_neighbours(profiles, queries.approx_similar_sessions(spark, odd_data))


@pytest.mark.parametrize("data", ["odd_data", "medium_data"])
def test_approx_quantile_rank_error_is_within_half_a_percent(spark, request, data):
    data_dir = request.getfixturevalue(data)
    groups = defaultdict(list)
    readings = table(spark, data_dir, "readings").dropna(subset=["x", "y", "z"])
    for received_at, sensor, x, y, z in collect_rows(
        readings.select("received_at", "sensor_type", "x", "y", "z")
    ):
        if math.isfinite(norm := math.sqrt(x * x + y * y + z * z)):
            groups[received_at.date(), sensor].append(norm)
    estimates = collect_rows(queries.approx_magnitude_quantiles(spark, data_dir))
    assert len(estimates) == 6 * len(groups)
    for day, sensor, percentile, count, estimate in estimates:
        norms = np.array(groups[day, sensor])
        assert count == len(norms)
        assert (norms < estimate).sum() <= (percentile + 0.5) / 100 * count + 1
        assert (norms <= estimate).sum() >= (percentile - 0.5) / 100 * count - 1


def test_active_device_counts_are_exact_at_low_cardinality(spark, odd_data):
    rows = collect_rows(
        table(spark, odd_data, "readings").select(
            "received_at", "session_id", "device_id"
        )
    )
    expected = []
    for day, span in product({row[0].date() for row in rows}, (1, 7)):
        ids = [row[1:] for row in rows if 0 <= (day - row[0].date()).days < span]
        devices = {device for _, device in ids} - {None}
        sessions = {pair for pair in ids if None not in pair}
        expected.append((day, span, len(ids), len(devices), len(sessions)))
    assert_rows(queries.approx_active_devices(spark, odd_data), expected)


def test_active_device_counts_exclude_null_ids(spark):
    readings = make_df(
        spark,
        "readings",
        [reading(1, device_id=None), reading(86_400, session_id=None, device_id="")],
    )
    counts = traffic.active_devices(readings, spans_days=[1]).select(
        "device_count", "session_count"
    )
    assert_rows(counts, [(0, 0), (1, 0)])


def test_high_cardinality_device_estimates_are_within_tolerance_and_ignore_duplicates(
    spark,
):
    row_id, per_day = F.col("id"), 40_000
    readings = spark.range(9 * per_day).select(
        F.timestamp_seconds(1_704_067_200 + row_id % 9 * 86_400).alias("received_at"),
        row_id.cast("string").alias("device_id"),
        F.lit("s").alias("session_id"),
    )
    estimates = collect_rows(traffic.active_devices(readings).drop("reading_count"))
    assert len(estimates) == 18
    for day, span, *counts in estimates:
        assert counts == pytest.approx(
            [min(span, (day - START.date()).days + 1) * per_day] * 2, rel=0.05
        )
    assert_rows(
        traffic.active_devices(readings.union(readings).repartition(3)).drop(
            "reading_count"
        ),
        estimates,
    )
