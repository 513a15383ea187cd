"""Tuning report tests with hand-calculated expected results, covering ties and inclusive boundaries."""

from __future__ import annotations

import math

from tests.builders import at, reading, window
from tests.comparison import assert_rows


def mark(
    mark_id: int, start: float, end: float | None, label: str | None, session: str = "s"
) -> dict:
    times = {"started_at": at(start), "ended_at": None if end is None else at(end)}
    return {
        "mark_id": mark_id,
        "session_id": session,
        "device_id": "d",
        "marked_activity": label,
    } | times


def test_histogram(answer):
    rows = [
        window(n, 2 * n, mean=mean)
        for n, mean in enumerate([0.0, 0.5, 40.0, 99.0, -1.0, math.nan, None])
    ]
    bins = answer("magnitude_histogram", activities=[window(-1, 0, mean=9.0), *rows])
    empty_bins = [(index, index / 2, 0, 0.5) for index in range(2, 80)]
    assert_rows(
        bins, [(0, 0.0, 1, 0.25), (1, 0.5, 1, 0.5), *empty_bins, (80, 40.0, 2, 1.0)]
    )


def test_threshold_sweep(answer):
    profile = {
        "profile_id": 3,
        "stationary_below": 1.0,
        "walking_below": 5.0,
        "running_below": 9.0,
    }
    rows = [
        window(n, 2 * n, "walking", mean)
        for n, mean in enumerate([1.0, 4.9, 5.0, None])
    ]
    expected = [
        ("stationary", 0, 0.0, 0),
        ("walking", 2, 0.5, 0),
        ("running", 1, 0.25, 1),
        ("sprinting", 1, 0.25, 1),
    ]
    assert_rows(
        answer("threshold_sweep", activities=rows, band_profiles=[profile]),
        [(3, *row) for row in expected],
    )


def test_window_sweep(answer):
    assert_rows(
        answer("window_spec_sweep", readings=[reading(9, 1.0), reading(10, 9.0)]),
        [
            *[
                (4, 2, "stationary", 1, 0),
                (4, 2, "walking", 1, 1),
                (4, 2, "running", 1, 1),
            ],
            *[
                (10, 2, "stationary", 1, 0),
                (10, 2, "walking", 4, 1),
                (10, 2, "running", 1, 1),
            ],
            *[(10, 10, "stationary", 1, 0), (10, 10, "running", 1, 1)],
            *[
                (30, 10, "stationary", 1, 0),
                (30, 10, "walking", 2, 1),
                (30, 10, "running", 1, 1),
            ],
        ],
    )


def test_delay_sweep(answer):
    rows = [
        reading(100),
        reading(0, received_at=at(100)),
        reading(90, received_at=at(101)),
    ]
    rows.append(reading(40, device_id="other", received_at=at(101)))
    late_counts = {"fleet": (2, 2, 1, 1, 0, 0, 0), "device": (1, 1, 0, 0, 0, 0, 0)}
    expected = [
        (scope, d, n, n / 4)
        for scope in late_counts
        for d, n in zip((0, 2, 10, 30, 60, 600, 3600), late_counts[scope])
    ]
    assert_rows(answer("watermark_delay_sweep", readings=rows), expected)


def test_late_data_impact(answer):
    rows = [
        reading(3, 1.0),
        reading(14, device_id="other"),
        reading(1, 9.0, received_at=at(15)),
    ]
    expected = [
        (at(2), "s", "d", 1, 1, "running", None),
        (at(4), "s", "d", 2, 1, "walking", "stationary"),
    ]
    assert_rows(answer("late_data_impact", readings=rows), expected)


def test_confusion_matrix_and_learned_thresholds(answer):
    rows = [reading(1, 3.0), reading(101, 5.0)]
    marks = [
        mark(1, -8, 6, "stationary"),
        mark(2, -4, 6, "running"),
        mark(3, 92, 104, "walking"),
    ]
    marks.append(mark(4, 0, 200, None))
    confusion_matrix = answer("label_confusion", readings=rows, activity_marks=marks)
    assert_rows(
        confusion_matrix,
        [("stationary", "walking", 2, 1.0), ("walking", "walking", 2, 1.0)],
    )
    assert_rows(
        answer("learn_thresholds", readings=rows, activity_marks=marks),
        [(3.25, 5.25, 5.5, 4, 4, 2)],
    )


def test_bout_recognition(answer):
    # Walking windows end at seconds -4 to 4 (spanning midnight) and 22 to 30. Running windows end at 42 to 50.
    rows = [reading(-5, 3.0), reading(21, 3.0), reading(41, 9.0)]
    marks = [
        mark(1, -2, 42, "walking"),
        mark(2, 30.0005, 10**9, "running"),
        mark(3, 0, 9, "walking", "other"),
    ]
    marks += [
        mark(4, 0, 50, "sprinting"),
        mark(5, 0, None, "walking"),
        mark(6, 5, 5, "walking"),
        mark(7, 0, 9, None),
    ]
    bouts = answer("bout_recognition", readings=rows, activity_marks=marks).drop(
        "session_id", "device_id"
    )
    expected = [(1, "walking", 9, 8, 2, 2000), (2, "running", 5, 5, 1, 11_999)]
    assert_rows(
        bouts,
        [*expected, (3, "walking", 0, 0, 0, None), (4, "sprinting", 12, 0, 0, None)],
    )
