"""Audit tests with hand-calculated expected results. The malformed bodies and records are synthetic."""

from __future__ import annotations

import math
from datetime import date

from tests.builders import (
    at,
    body,
    payload_element,
    envelope_rows,
    log_rows,
    nanos,
    reading,
    window,
    window_json,
)
from tests.comparison import assert_rows

DAY = date(2024, 1, 1)
ACCELEROMETER = ("s", "d", "accelerometer")


def test_ingest_loss(answer):
    valid = payload_element()
    bodies = [
        body([valid, valid]),
        body([valid, {}, valid]),
        body([valid], without="sessionId"),
        "{",
    ]
    report = answer("ingest_loss_report", envelopes=envelope_rows(*bodies))
    assert_rows(report, [(DAY, "d", 3, 2, 6, 3, 3), (DAY, None, 1, 1, 0, 0, 0)])


def test_payload_shapes(answer):
    light = {"name": "light", "values": {"lux": 1, "Z": None}}
    reordered = {"values": {"Z": 2, "lux": 3}, "name": "light"}
    bodies = [
        body([light, reordered, 5]),
        body([light, {"name": 7, "values": [1]}], without="deviceId"),
    ]
    assert_rows(
        answer("payload_shape_profile", envelopes=envelope_rows(*bodies)),
        [
            ("light", "name,values", "Z,lux", 3, 2, at(0), at(1)),
            (None, "name,values", None, 1, 1, at(1), at(1)),
        ],
    )


def test_decode_audit(answer):
    record = '{"messageId": 1.0, "accuracy": 2147483648, "x": NaN, "y": "1", "z": null, "deviceId": 7, "sessionId": "",'
    statuses = dict.fromkeys(("messageId", "accuracy", "y", "deviceId"), "mistyped") | {
        "x": "ok",
        "sessionId": "ok",
    }
    statuses |= {"z": "null", "timestamp": "absent", "sensorType": "absent"}
    audit = answer(
        "topic_decode_audit",
        sensor_topic=log_rows(record + '"Timestamp": 1}', record, None),
    )
    expected = [(DAY, field, status, 1) for field, status in statuses.items()]
    assert_rows(audit, expected + [(DAY, field, "unreadable", 2) for field in statuses])


def test_offset_gaps(answer):
    rows = [row for row in log_rows(*[None] * 9) if row["log_offset"] in (2, 3, 5, 8)]
    gaps = answer(
        "topic_offset_gaps",
        sensor_topic=[*rows, rows[0] | {"partition_id": 1, "log_offset": 4}],
    )
    assert_rows(gaps, [(0, 4, 4, 1, at(3), at(5)), (0, 6, 7, 2, at(5), at(8))])


def test_key_collisions(answer):
    records = [(b"k\xff", '{"deviceId":"a"}')] * 2 + [
        (b"k\xff", '{"deviceId": "a"}'),
        (b"k\xff", '{"deviceId":"A"}'),
    ]
    records += [(b"own", '{"deviceId":"a"}')] * 2 + [
        (b"own", '{"deviceId":1}'),
        (None, '{"deviceId":"b"}'),
    ]
    rows = [
        row | {"record_key": key}
        for row, (key, _) in zip(log_rows(*(value for _, value in records)), records)
    ]
    assert_rows(answer("record_key_collisions", sensor_topic=rows), [("k�", 4, 2, 3)])


def test_message_sequences(answer):
    messages = [(1, 10), (1, 10), (2, 30), (2, 99), (5, 20), (7, 20), (None, 0)]
    rows = [reading(seconds, message_id=message_id) for message_id, seconds in messages]
    assert_rows(
        answer("message_sequence_gaps", readings=rows),
        [("s", "d", 1, 7, 4, 3, 2, 1, 1)],
    )


def test_sampling_rates(answer):
    rows = [reading(seconds) for seconds in (0, 0, 1, 2, 3, 5, 8, 11.001)] + [
        reading(0, None, sensor_type=None)
    ]
    expected = [
        (*ACCELEROMETER, 7, 1_000_000, 3_001_000, 1),
        ("s", "d", None, 1, None, None, 0),
    ]
    assert_rows(answer("sampling_rate_profile", readings=rows), expected)


def test_clock_skew(answer):
    lags = {"ok": (-10, 1, 2, 3), "ahead": (-10.001,), "behind": (10.001,), None: (10,)}
    rows = [
        reading(0, device_id=device, received_at=at(lag))
        for device in lags
        for lag in lags[device]
    ]
    expected = [("ok", 4, -10_000, 1000, 3000, "ok"), (None, 1, *[10_000] * 3, "ok")]
    expected += [
        ("ahead", 1, *[-10_001] * 3, "ahead"),
        ("behind", 1, *[10_001] * 3, "behind"),
    ]
    assert_rows(answer("device_clock_skew", readings=rows), expected)


def test_stuck_sensors(answer):
    rows = [reading(seconds, 4.0) for seconds in (*range(9), 5000)] + [
        reading(3, 1.0),
        reading(4.5, math.nan),
    ]
    rows += [reading(5001 + n, 2.0) for n in range(9)]
    runs = answer("stuck_sensor_runs", readings=rows)
    assert_rows(runs, [(*ACCELEROMETER, nanos(0), nanos(5000), 10, 4.0, 0.0, 0.0)])


def test_quality_rollup(answer):
    rows = [
        reading(0),
        reading(0, math.inf, accuracy=None, time_ns=None, device_id=None),
    ]
    totals = (2, 1, 1, 1, 1)
    group_key = (DAY, "accelerometer")
    expected = [
        (0, None, None, None, *totals),
        (1, DAY, None, None, *totals),
        (2, *group_key, None, *totals),
    ]
    expected += [
        (3, *group_key, 3, 1, 1, 0, 0, 0),
        (3, *group_key, None, 1, 0, 1, 1, 1),
    ]
    assert_rows(answer("sensor_quality_rollup", readings=rows), expected)


def test_gravity_bias(answer):
    sessions = {
        "tilted": [8.0, 10.0] * 10,
        "short": [9.0] * 19,
        "shaken": [9.0, -9.0] * 10,
    }
    rows = [
        reading(0, x, session_id=session)
        for session, values in sessions.items()
        for x in values
    ]
    expected = [
        ("tilted", 20, 9.0, 9.0, True),
        ("short", 19, 9.0, 9.0, False),
        ("shaken", 20, 0.0, 9.0, False),
    ]
    assert_rows(answer("gravity_bias_audit", readings=rows).drop("device_id"), expected)


def test_latency(answer):
    records = log_rows(*[window_json(window(0, 2))] * 20, "{}")
    assert_rows(
        answer("detection_latency", activity_topic=records),
        [(at(0), 20, 7000, 16_000, 17_000, 17_000)],
    )
