"""Raw signal query tests with hand-calculated expected results, covering ties and inclusive boundaries."""

from __future__ import annotations

import math

from tests.builders import START_NS, at, nanos, reading
from tests.comparison import assert_rows

WINDOW_ENDS = (2, 4, 6, 8, 10)


def gyro(seconds: float, x: float, **overrides) -> dict:
    return reading(seconds, x, sensor_type="gyroscope", **overrides)


def test_labels_by_standard_deviation(answer):
    magnitudes = {
        "on the limit": (1.0, -3.5, 6.0, None),
        "single": (1.0,),
        "infinite": (1.0, math.inf),
    }
    rows = [
        reading(1, x, session_id=session)
        for session, values in magnitudes.items()
        for x in values
    ]
    labels = [
        ("on the limit", "d", 3, 2.5, "running"),
        ("single", "d", 1, None, "unknown"),
    ]
    labels.append(("infinite", "d", 2, math.nan, "unknown"))
    assert_rows(
        answer("detect_activity_stddev", readings=rows),
        [(at(end), *row) for end in WINDOW_ENDS for row in labels],
    )


def test_window_features(answer):
    rows = [
        reading(0, 1.0),
        reading(0.5, 0.5),
        reading(0.5, 7.0),
        reading(0.7, math.nan),
        reading(2.5, 1.0),
    ]
    partial_stats = (2, 4.0, math.sqrt(18), 1.0, 7.0, 5.0, 12.0)
    full_stats = (3, 3.0, math.sqrt(12), 1.0, 7.0, 17**0.5, 7.5)
    features = {
        2: partial_stats,
        12: (1, 1.0, None, 1.0, 1.0, 1.0, None),
    } | dict.fromkeys(WINDOW_ENDS[1:], full_stats)
    assert_rows(
        answer("window_features", readings=rows),
        [(at(end), "s", "d", *row) for end, row in features.items()],
    )


def test_gyroscope_alignment(answer):
    rows = [
        gyro(0, 0.1),
        gyro(0, 0.2),
        gyro(0.5, math.nan),
        gyro(0, 9.0, device_id=None),
    ]
    rows += [
        reading(-0.001),
        reading(0),
        *[reading(1)] * 2500,
        reading(1.001),
        reading(0, device_id=None),
    ]
    unmatched = [(nanos(seconds), None, None) for seconds in (-0.001, 1.001, 0)]
    aligned = answer("align_gyroscope", readings=rows).select(
        "time_ns", "gyro_time_ns", "gyro_x"
    )
    assert_rows(
        aligned,
        [*unmatched, (nanos(0), nanos(0), 0.2), *[(nanos(1), nanos(0), 0.2)] * 2500],
    )


def test_alignment_preserves_signed_zero(answer):
    aligned = answer(
        "align_gyroscope", readings=[reading(0, x) for x in (0.0, -0.0, -0.0)]
    )
    assert sorted(math.copysign(1, row.x) for row in aligned.collect()) == [-1, -1, 1]


def test_resampling_interpolates_gaps_up_to_two_seconds(answer):
    rows = [
        reading(0.05, 1.0),
        reading(2.05, 21.0),
        reading(4.051, 3.0),
        reading(4.1, 5.0),
    ]
    expected = [(nanos(tenth / 10), tenth + 0.5, True) for tenth in range(1, 21)] + [
        (nanos(4.1), 5.0, False)
    ]
    assert_rows(
        answer("resample_accelerometer", readings=rows),
        [("s", "d", *row) for row in expected],
    )


def test_step_counts(answer):
    # Steps occur at 52 (on the threshold), 54 (start of a plateau) and 60.1, which suppresses the peak 250 ms earlier.
    signal = {
        50: 9,
        51: 0,
        52: 2,
        53: 0,
        54: 5,
        54.1: 5,
        55: 0,
        56: 1.9,
        57: 0,
        59.85: 4,
        60: 0,
        60.1: 6,
        61: 0,
        62: 9,
    }
    counts = answer(
        "step_counts",
        readings=[reading(seconds, float(x)) for seconds, x in signal.items()],
    )
    assert_rows(counts, [("s", "d", at(0), 10, 2), ("s", "d", at(60), 4, 1)])


def test_dominant_frequency_requires_eighty_samples_and_nonzero_variance(answer):
    def wave(seconds: float) -> float:
        return (
            9
            + 3 * math.sin(2 * math.pi * 1.7 * seconds)
            + math.cos(2 * math.pi * 0.5 * seconds)
        )

    rows = [reading(n / 8, wave(n / 8)) for n in range(159)] + [
        reading(20 + n / 8, 5.0) for n in range(80)
    ]
    assert_rows(
        answer("dominant_frequency", readings=rows), [("s", "d", at(10), 80, 1.7, 3.0)]
    )


def test_impacts(answer):
    signals = {
        "fall": {0: 30, 1: 9, 2: 0.5, 4: 1, 7: 1.5, 7.001: 9},
        "moves": {0: 30, 2: 0, 4: 0, 7: 2},
        "bounces": {0: 40, 1: 35, 3: 0, 4: 0, 5: 0},
        "two samples": {0: 40, 3: 0, 4: 0},
    }
    rows = [
        reading(t, float(x), session_id=name)
        for name, signal in signals.items()
        for t, x in signal.items()
    ]
    expected = [
        ("fall", "d", START_NS, 30.0, 3, 1.0),
        ("bounces", "d", START_NS, 40.0, 3, 0.0),
    ]
    assert_rows(answer("impact_events", readings=rows), expected)


def test_downsampling_uses_exact_second_boundaries(answer):
    rows = [
        reading(0, -3.0),
        reading(0, 5.0, time_ns=nanos(1) - 1),
        reading(1, 2.0),
        reading(1, math.inf),
    ]
    expected = [
        (at(0), 2, 1.0, 0.0, 0.0, 4.0, 5.0),
        (at(1), 1, 2.0, 0.0, 0.0, 2.0, 2.0),
    ]
    assert_rows(
        answer("downsample_readings", readings=rows),
        [("s", "d", "accelerometer", *row) for row in expected],
    )


def test_time_repair(answer):
    lags = {
        "ok": (-10, 500),
        "ahead": (-10.001, 0),
        "behind": (60, 70, 900, 900),
        "backlog": (60, 70.001, 900),
    }
    shifts = {"ok": 0, "ahead": -10.001, "behind": 60, "backlog": 0}
    rows = [
        reading(0, session_id=clock, received_at=at(lag))
        for clock, values in lags.items()
        for lag in values
    ]
    rows += [
        reading(0, session_id="ahead", time_ns=None),
        reading(1, session_id=None, time_ns=START_NS // 10**6),
    ]
    expected = [
        (clock, round(1000 * s), nanos(s), START_NS)
        for clock, s in shifts.items()
        for _ in lags[clock]
    ]
    expected += [("ahead", -10_001, None, None), ("ok", 0, START_NS, START_NS // 10**6)]
    repaired = answer("repair_reading_times", readings=rows)
    assert_rows(
        repaired.select("clock", "shift_ms", "time_ns", "original_ns"), expected
    )
