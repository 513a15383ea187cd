"""Builders for a small edge-case dataset. All IDs, request bodies and corrupt records are synthetic.

Sessions span midnight, so they cross a time block boundary for every block size. Values are drawn from short lists,
so ties and exact threshold values are common.
"""

from __future__ import annotations

import json
import math
import random
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq

from tests.builders import (
    SCHEMAS,
    arrow,
    at,
    body,
    payload_element,
    envelope_rows,
    log_rows,
    nanos,
    reading,
    reading_json,
    window,
    window_json,
)

DAY = 86_400
MAX_LONG = 2**63 - 1
SESSIONS = [
    ("s", "d"),
    ("S", "d"),
    ("s", "D"),
    (None, "d"),
    ("s", None),
    (None, None),
    ('é "q" \\ 🏃', "￮"),
    ("", "🏃"),
]
LABELS = ["stationary", "walking", "running", "sprinting"]
BAD_NUMBERS = [None, math.nan, math.inf, -math.inf]
NON_OBJECT_JSON = [
    None,
    "",
    " ",
    "null",
    "7",
    '"text"',
    "[]",
    "[{}]",
    "{",
    "{} trailing",
    "{}{}",
    "{'x': 1}",
]
NON_OBJECT_JSON += ["{},{}", '{},"x":1', '{"payload": [{"x": 3.']
NON_OBJECT_JSON += [
    '{}],"a":[1',
    '{}],"whole":true} junk',
    "{},{}]} junk",
    '{}],"documents":[{},{}',
]
MISTYPED_VALUES = [
    None,
    "12",
    "NaN",
    "",
    1.5,
    2.0,
    1e3,
    True,
    [1, 2],
    {"a": 1},
    2**31,
    2**63,
    math.nan,
]


def build_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    readings = _readings(rng)
    activities = _activities(rng)
    return {
        "envelopes": _envelopes(),
        "positional_envelopes": _positional_envelopes(),
        "sensor_topic": _sensor_topic(rng, readings),
        "readings": readings,
        "activity_marks": _marks(rng),
        "activity_topic": _activity_topic(rng, activities),
        "activities": activities,
        "band_profiles": _profiles(),
    }


def write_folder(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    for name in SCHEMAS:
        pq.write_table(
            arrow(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def _readings(rng: random.Random) -> list[dict]:
    rows = []
    for i, (session, device) in enumerate(SESSIONS):
        seconds, ids = (i % 3) * DAY - 70.0, {
            "session_id": session,
            "device_id": device,
        }
        for message_id in range(24):
            step = rng.choice([0.05, 0.1, 0.25, 1.0])
            amplitude = rng.choice([0.5, 0.5, 4.0, 13.0, 33.0])
            is_stuck = rng.random() < 0.2
            received_at = at(round(seconds) + rng.choice([1, 1, 1, 2, 30, 45, DAY]))
            metadata = ids | {
                "message_id": rng.choice(
                    [message_id] * 8 + [None, message_id + 70_000]
                ),
                "received_at": received_at,
            }
            for _ in range(rng.choice([1, 8, 110 if step <= 0.1 else 12])):
                seconds += step
                x = (
                    amplitude
                    if is_stuck
                    else amplitude * rng.choice([0.37, 0.81, 1.0, -1.0, 1.43])
                )
                rows.append(
                    reading(
                        seconds,
                        x if rng.random() > 0.01 else rng.choice(BAD_NUMBERS),
                        **metadata,
                    )
                )
                if rng.random() < 0.3:
                    gyro_seconds = seconds + rng.choice([0, 0, 0.05, 0.051, -1])
                    rows.append(
                        reading(
                            gyro_seconds,
                            rng.choice([0.1, 0.2, math.nan]),
                            sensor_type="gyroscope",
                            **metadata,
                        )
                    )
            seconds += rng.choice([0, 0, 0, 1.95, 2, 7, 130])

    for row in rng.sample(rows, 150):
        overrides = rng.choice(
            [
                {},
                {"received_at": at(3 * DAY)},
                {"y": 1.5},
                {"time_ns": None},
                {"time_ns": row["time_ns"] // 10**6},
                {"time_ns": row["time_ns"] - rng.choice([1, 128, 129, 1001])},
                {"sensor_type": rng.choice([None, "Accelerometer", "accelerometer "])},
                {"accuracy": None, "z": -0.0},
            ]
        )
        rows.append(row | overrides)
    fall_session = {"session_id": "fall"}
    rows += [
        reading(seconds, 31.0, **fall_session) for seconds in (-3.5, -1.5, 0.5, 119.0)
    ]
    rows += [
        reading(seconds, 0.25, **fall_session)
        for seconds in (2.5, 3, 4, 5.5, 7.5, 121, 123, 126)
    ]
    rows += [
        reading(1, message_id=message_id, session_id="extremes")
        for message_id in (-MAX_LONG - 1, MAX_LONG)
    ]
    rows += [
        reading(1, time_ns=time, sensor_type="magnetometer")
        for time in (-MAX_LONG - 1, -1, 0, MAX_LONG)
    ]
    rows += [
        reading(500, None, session_id="no axes"),
        reading(500, math.nan, session_id="one nan"),
    ]
    unset_clock = {"session_id": "unset clock"}
    rows += [
        reading(1, time_ns=time, **unset_clock) for time in (-(10**18), -5 * 10**9, 0)
    ]
    rows += [
        reading(1, time_ns=time, sensor_type="gyroscope", **unset_clock)
        for time in (-1, 0)
    ]
    rng.shuffle(rows)
    return rows


def _activities(rng: random.Random) -> list[dict]:
    rows = []
    for session, device in SESSIONS:
        for day in rng.sample([0, 1, 2, 3, 8, 9], 3):
            seconds = day * DAY - rng.choice([20, 58, 200])
            for _ in range(rng.choice([2, 12])):
                label = rng.choice([*LABELS, "stationary", "Walking", ""])
                for _ in range(
                    rng.choice(
                        [1, 1, 2, 3, 29, 30, 31, 160 if label == "running" else 5]
                    )
                ):
                    seconds += 2
                    mean = rng.choice(
                        [0.0, 0.5, 2.0, 7.25, 8.0, 20.0, 40.0, 55.5, rng.uniform(0, 30)]
                    )
                    mean = (
                        mean
                        if rng.random() > 0.004
                        else rng.choice([*BAD_NUMBERS, -1.0])
                    )
                    rows.append(
                        window(
                            0,
                            seconds,
                            label,
                            mean,
                            session_id=session,
                            device_id=device,
                        )
                    )
                seconds += rng.choice([0] * 8 + [-1, -0.5, 2, 28, 30, 4000])
    rows.sort(key=lambda row: row["event_timestamp"])
    for row in rng.sample(rows, 60):
        redelivered = row | rng.choice(
            [{}, {"activity": "sprinting", "avg_magnitude": None, "confidence": None}]
        )
        rows.insert(max(rows.index(row) + rng.choice([-5, 3, 900]), 0), redelivered)
    rows = [row | {"log_offset": 3 * i - 50} for i, row in enumerate(rows)]
    rows += rng.sample(rows, 40)
    rng.shuffle(rows)
    return rows


def _marks(rng: random.Random) -> list[dict]:
    intervals = [(("S", "d"), datetime(1999, 1, 1), datetime(2999, 1, 1), "walking")]
    for i, ids in enumerate(SESSIONS):
        for _ in range(12):
            start = (i % 3) * DAY + rng.randrange(-80, 400) + rng.choice([0, 0.001])
            end = rng.choice(
                [None, at(start - 5), at(start + 10), at(start + 30), at(start + 90.5)]
            )
            intervals.append(
                (ids, at(start), end, rng.choice([*LABELS, None, "cycling"]))
            )
    columns = ("session_id", "device_id", "started_at", "ended_at", "marked_activity")
    return [
        {"mark_id": n} | dict(zip(columns, (*ids, *rest)))
        for n, (ids, *rest) in enumerate(intervals + intervals[:9])
    ]


def _envelopes() -> list[dict]:
    valid = [payload_element(seconds, seconds % 25) for seconds in range(-30, 60, 3)]
    malformed = [5, None, "text", [], {}, json.dumps(payload_element())]
    malformed += [
        payload_element(without=key) for key in ("name", "time", "accuracy", "values")
    ]
    malformed += [
        payload_element(values=v)
        for v in (
            None,
            [1, 2, 3],
            "x",
            {},
            {"x": 1},
            {"x": 1, "y": 2},
            {"X": 1, "y": 2},
        )
    ]
    bodies = [
        *NON_OBJECT_JSON,
        "{}",
        body(valid),
        body(valid),
        body(valid)[:-1],
        body(valid).replace(", ", ",\n "),
    ]
    bodies += [
        body(valid[:2], without=key)
        for key in ("messageId", "sessionId", "deviceId", "payload")
    ]
    bodies += [
        body(payload)
        for payload in ([], None, {}, payload_element(), "", json.dumps(valid[:1]), 3)
    ]
    bodies += [
        body([valid[0], element, valid[1], payload_element(without="accuracy")])
        for element in malformed
    ]
    bodies += [
        body([payload_element(x=v, accuracy=v), payload_element(time=v)], messageId=v)
        for v in MISTYPED_VALUES
    ]
    bodies += [body([payload_element(x=v)], sessionId="bad axes") for v in BAD_NUMBERS]
    bodies += [
        body([payload_element(name=v)], sessionId=v, deviceId=v)
        for v in (None, 17, True, [1, "a"], {"a": None})
    ]
    bodies += [
        body(valid, sessionId=session, deviceId=device, extra={"payload": 1})
        for session, device in SESSIONS
    ]
    positional = [
        {"name": "accelerometer", "timestamp": 17 * 10**11, "values": v}
        for v in ([1, 2.5, 3], [1], None)
    ]
    bodies += [
        body(None, without="payload", sensorReadings=positional, messageId=message_id)
        for message_id in (4, "fourth")
    ]
    return envelope_rows(*bodies)


def _positional_envelopes() -> list[dict]:
    def make_element(seconds: float, axes: list | None, **overrides) -> dict:
        return {
            "sensor_name": "accelerometer",
            "time_ms": nanos(seconds) // 10**6,
            "axes": axes,
        } | overrides

    elements = [
        make_element(1.999, [3.0, 4.0, 0.0]),
        None,
        make_element(2, [1.0, 2.0]),
        make_element(30, None),
        make_element(4, [9.0, 1.0, 2.0, 3.0]),
    ]
    elements += [
        make_element(60, [math.nan, None, 1.0]),
        make_element(1, [], sensor_name=None),
    ]
    elements += [
        make_element(0, [1.0, 1.0, 1.0], time_ms=time)
        for time in (None, -1, MAX_LONG // 10**6, MAX_LONG // 10**6 + 1)
    ]
    message_ids = [
        None,
        "7",
        " 007 ",
        "+7",
        "-7",
        "7.0",
        "\t7",
        "7\n",
        "٧",
        "",
        "name",
        str(MAX_LONG),
        str(MAX_LONG + 1),
    ]
    payloads = [elements, elements, None, []]
    return [
        {
            "message_id": message_id,
            "session_id": session,
            "device_id": device,
            "sensor_readings": readings,
        }
        for message_id in message_ids
        for (session, device), readings in zip(SESSIONS[2:], payloads)
    ]


def _sensor_topic(rng: random.Random, readings: list[dict]) -> list[dict]:
    sampled = rng.sample(readings, 900)
    record = json.loads(reading_json(reading(5)))
    values = (
        [reading_json(row) for row in sampled]
        + NON_OBJECT_JSON
        + [b"\xff\xfe", b'{"deviceId": "\xff"}']
    )
    values += [
        json.dumps(record | {key: v})
        for key in ("messageId", "x", "accuracy", "timestamp")
        for v in MISTYPED_VALUES
    ]
    values += [
        json.dumps(record | {"deviceId": v})
        for v in (None, 17, True, [1, "a"], {"b": 1, "a": 2})
    ]
    values += [
        json.dumps(
            {k.lower() if k == key else k: v for k, v in record.items() if k != "y"}
        )
        for key in record
    ]
    values += [
        json.dumps([record]),
        json.dumps(record)[:-1],
        json.dumps(record | {"meta": {"x": "NaN"}}),
    ]

    rows = log_rows(*values)
    offsets = {0: 65_500, 1: -3, 2: 0}
    for i, row in enumerate(rows):
        partition = rng.choice(list(offsets))
        offsets[partition] += rng.choice([1] * 40 + [2, 200_000])
        key = rng.choice(
            [None, b"", b"fallback_key", f"key-{rng.randrange(400)}".encode()]
        )
        row |= {
            "partition_id": partition,
            "log_offset": offsets[partition],
            "record_key": key,
        }
        row["log_time"] = sampled[i]["received_at"] if i < len(sampled) else at(-60)
    return rows


def _activity_topic(rng: random.Random, activities: list[dict]) -> list[dict]:
    updates = [row | {"activity": "running"} for row in rng.sample(activities, 40)]
    inserts = [
        window(0, 2 * (n % 30), rng.choice(LABELS), session_id=None, device_id="new")
        for n in range(50)
    ]
    record = json.loads(window_json(window(0, 7200)))
    timestamps = [
        "2024-02-30 00:00:00",
        "2024-1-1 00:00:00",
        "2024-01-01T00:00:00",
        "2024-01-01 24:00:00",
        "",
        None,
        5,
    ]
    timestamps += [
        "2024-01-01 00:00:60",
        "2024-01-01 00:00:00 ",
        "2024-01-01 00:00:00\n",
        "2024-03-10 02:30:00",
    ]
    timestamps += ["0001-01-01 00:00:00", "1969-12-31 23:59:59", "9999-12-31 23:59:59"]
    values = [window_json(row) for row in updates + inserts] + NON_OBJECT_JSON
    values += [
        json.dumps(record | {"timestamp": timestamp}) for timestamp in timestamps
    ]
    values += [
        json.dumps(record | {"activity": label})
        for label in (None, 3, ["walking"], "", "walking ")
    ]
    values += [
        json.dumps(record | {"avg_magnitude": v})
        for v in (*MISTYPED_VALUES, "Infinity", "-Infinity", "+INF", "nan")
    ]
    values += [
        json.dumps(record | {"deviceId": device}) for device in (17, {"b": 1, "a": 2})
    ]
    return [
        row | {"log_time": at(97.0005 * row["log_offset"])} for row in log_rows(*values)
    ]


def _profiles() -> list[dict]:
    thresholds = [
        (2.0, 8.0, 20.0),
        (2.0, 8.0, 20.0),
        (8.0, 2.0, 20.0),
        (-1.0, 0.0, math.inf),
        (2.001, 2.002, 1.0),
    ]
    thresholds += [(0.5, 7.25, 40.0)]
    columns = ("stationary_below", "walking_below", "running_below")
    return [
        {"profile_id": i, "profile_name": None} | dict(zip(columns, row))
        for i, row in enumerate(thresholds)
    ]
