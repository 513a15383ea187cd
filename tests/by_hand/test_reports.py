"""Dashboard and report tests with hand-calculated expected results, covering ties and inclusive boundaries."""

from __future__ import annotations

import math
from datetime import date

from tests.builders import at, window
from tests.comparison import assert_rows

DAY = 86_400


def with_log_offsets(*windows: dict) -> list[dict]:
    return [row | {"log_offset": offset} for offset, row in enumerate(windows)]


def test_magnitude_trend_deduplicates_before_filtering(answer):
    rows = [
        window(0, 0, mean=1.0),
        window(0, 0, mean=4.0, session_id=None),
        window(0, 58, mean=99.0),
    ]
    rows += [
        window(0, 58, mean=math.nan),
        window(0, 60, mean=math.inf),
        window(0, 60, mean=7.0),
    ]
    expected = [("d", at(0), 2, 2.5, 1.0, 4.0), ("d", at(60), 1, 7.0, 7.0, 7.0)]
    assert_rows(answer("magnitude_trend", activities=with_log_offsets(*rows)), expected)


def test_dashboard_tie_breaking(answer):
    records = [
        ("running", "a"),
        ("sprinting", "a"),
        ("walking", "B"),
        ("walking", None),
    ]
    rows = with_log_offsets(
        *(window(0, 2, label, session_id=session) for label, session in records)
    )
    assert_rows(
        answer("current_activity", activities=rows),
        [("d", at(2), "a", "sprinting", 0.85, 5.0)],
    )
    recent = answer("recent_activities", activities=rows).select(
        "recency", "session_id"
    )
    assert_rows(recent, [(1, None), (2, "B"), (3, "a")])
    shares = [("walking", 2, 2 / 3), ("sprinting", 1, 1 / 3)]
    expected = [
        (*scope, *share)
        for scope in (("fleet", None), ("device", "d"))
        for share in shares
    ]
    assert_rows(answer("activity_distribution", activities=rows), expected)


def test_single_session_timeline_transitions_and_summary(answer):
    labels = {
        -2: "walking",
        0: "walking",
        2: "running",
        4: "running",
        8: "running",
        10: "walking",
    }
    rows = with_log_offsets(
        *(
            window(0, t, label, math.nan if t < 0 else float(t))
            for t, label in labels.items()
        )
    )
    runs = [
        (-2, 0, "walking", 2),
        (2, 4, "running", 2),
        (8, 8, "running", 1),
        (10, 10, "walking", 1),
    ]
    timeline = [
        ("s", "d", at(start), at(end), label, count, 2 * count)
        for start, end, label, count in runs
    ]
    assert_rows(answer("activity_timeline", activities=rows), timeline)
    transitions = [
        (before, after, 1, 1, 0.5)
        for before in ("walking", "running")
        for after in ("walking", "running")
    ]
    assert_rows(answer("activity_transitions", activities=rows), transitions)
    summary = ("s", "d", at(-2), at(10), 6, 0, 6, 6, 0, 4.8, 10.0, "walking")
    assert_rows(answer("session_summary", activities=rows), [summary])


def test_daily_totals(answer):
    labels = {
        0: "walking",
        1: "walking",
        2: "stationary",
        6: "walking",
        7: "walking",
        9: "Walking",
    }
    overlapping = window(0, 0, "running", session_id="t")
    rows = with_log_offsets(
        overlapping, *(window(0, n * DAY, label) for n, label in labels.items())
    )
    totals = {1: (0, 0, 2, 0, 2, 1), 2: (0, 2, 0, 0, 4, 2), 3: (2, 0, 0, 0, 4, 0)}
    totals |= {7: (0, 2, 0, 0, 6, 1), 8: (0, 2, 0, 0, 6, 2)}
    expected = [("d", date(2024, 1, day), *row) for day, row in totals.items()]
    assert_rows(answer("daily_activity_totals", activities=rows), expected)


def test_leaderboard(answer):
    rows = [window(0, 2, device_id=device) for device in [*"abcdefghijZz", None]]
    rows += [
        window(0, 4, device_id="z"),
        window(0, 2, device_id="j", session_id="overlap"),
    ]
    expected = [
        (rank, device, 4 if device == "z" else 2)
        for rank, device in enumerate("zZabcdefgh", 1)
    ]
    assert_rows(
        answer("daily_leaderboard", activities=with_log_offsets(*rows)).drop(
            "event_date"
        ),
        expected,
    )


def test_workout_allows_gaps_up_to_thirty_seconds(answer):
    rows = [window(0, 2 * n, mean=4.0) for n in range(29)] + [
        window(0, 86, mean=34.0, session_id="next")
    ]
    rows += [window(0, 86, mean=3.0), *(window(0, 118 + 2 * n) for n in range(29))]
    assert_rows(
        answer("workout_episodes", activities=with_log_offsets(*rows)),
        [("d", at(0), at(86), 60, 5.0, 34.0)],
    )


def test_outlier_only_affects_effort_intervals_containing_it(answer):
    rows = [
        window(0, 0, mean=-1e18),
        *(window(0, 2 * n, mean=5.0) for n in range(1, 40)),
    ]
    rows += [window(0, 82 + 2 * n, mean=50.0) for n in range(14)]
    assert_rows(
        answer("peak_effort", activities=with_log_offsets(*rows)),
        [("d", 30, 26, 5.0), ("d", 60, 11, 5.0)],
    )


def test_fleet_by_minute(answer):
    rows = [
        window(0, 0, "walking"),
        window(0, 58, "running"),
        window(0, 2, "cycling", device_id=None),
        window(0, 60),
    ]
    expected = [(at(0), 2, 0, 0, 1, 0), (at(60), 1, 0, 1, 0, 0)]
    assert_rows(
        answer("fleet_activity_by_minute", activities=with_log_offsets(*rows)), expected
    )
