"""Test data builders. Times are given in seconds after ``START``."""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

START = datetime(2024, 1, 1)
START_NS = 1_704_067_200 * 10**9

_TIME = pa.timestamp("us", "UTC")
_TEXT = pa.string()
_LONG = pa.int64()
_DOUBLE = pa.float64()
_IDS = [("session_id", _TEXT), ("device_id", _TEXT)]
_POSITIONAL_ITEM = pa.struct(
    [("sensor_name", _TEXT), ("time_ms", _LONG), ("axes", pa.list_(_DOUBLE))]
)

SCHEMAS = {
    "envelopes": [("request_id", _LONG), ("received_at", _TIME), ("body", _TEXT)],
    "positional_envelopes": [
        ("message_id", _TEXT),
        *_IDS,
        ("sensor_readings", pa.list_(_POSITIONAL_ITEM)),
    ],
    "sensor_topic": [
        ("log_offset", _LONG),
        ("partition_id", _LONG),
        ("topic", _TEXT),
        ("record_key", pa.binary()),
        ("record_value", pa.binary()),
        ("log_time", _TIME),
        ("time_type", pa.int32()),
    ],
    "readings": [
        ("message_id", _LONG),
        *_IDS,
        ("sensor_type", _TEXT),
        *((axis, _DOUBLE) for axis in "xyz"),
        ("accuracy", pa.int32()),
        ("time_ns", _LONG),
        ("received_at", _TIME),
    ],
    "activity_marks": [
        ("mark_id", _LONG),
        *_IDS,
        ("started_at", _TIME),
        ("ended_at", _TIME),
        ("marked_activity", _TEXT),
    ],
    "activity_topic": [
        ("log_offset", _LONG),
        ("log_time", _TIME),
        ("record_value", _TEXT),
    ],
    "activities": [
        ("log_offset", _LONG),
        ("event_timestamp", _TIME),
        *_IDS,
        ("activity", _TEXT),
        ("confidence", _DOUBLE),
        ("avg_magnitude", _DOUBLE),
    ],
    "band_profiles": [
        ("profile_id", _LONG),
        ("profile_name", _TEXT),
        *((f"{name}_below", _DOUBLE) for name in ("stationary", "walking", "running")),
    ],
    "trial_reports": [
        ("report_id", _LONG),
        *_IDS,
        ("reported_at", _TIME),
        ("finding", _TEXT),
    ],
}
SCHEMAS["trial_readings"] = SCHEMAS["readings"]


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def nanos(seconds: float) -> int:
    return START_NS + round(seconds * 1000) * 10**6


def reading(seconds: float, x: float | None = 1.0, **overrides) -> dict:
    """An accelerometer reading whose magnitude is ``x``, unless other fields say otherwise."""
    defaults = {
        "message_id": 0,
        "session_id": "s",
        "device_id": "d",
        "sensor_type": "accelerometer",
        "accuracy": 3,
    }
    return {
        **defaults,
        "x": x,
        "y": 0.0,
        "z": 0.0,
        "time_ns": nanos(seconds),
        "received_at": at(seconds),
        **overrides,
    }


def window(
    offset: int,
    seconds: float,
    activity: str = "walking",
    mean: float | None = 5.0,
    **overrides,
) -> dict:
    """Build a row of the activity table."""
    values = {"activity": activity, "confidence": 0.85, "avg_magnitude": mean}
    return (
        {
            "log_offset": offset,
            "event_timestamp": at(seconds),
            "session_id": "s",
            "device_id": "d",
        }
        | values
        | overrides
    )


def reading_json(row: dict) -> str:
    columns = (
        "message_id",
        "session_id",
        "device_id",
        "sensor_type",
        "x",
        "y",
        "z",
        "accuracy",
        "time_ns",
    )
    fields = (
        "messageId",
        "sessionId",
        "deviceId",
        "sensorType",
        "x",
        "y",
        "z",
        "accuracy",
        "timestamp",
    )
    return json.dumps({field: row[name] for field, name in zip(fields, columns)})


def window_json(row: dict) -> str:
    ids = {
        "timestamp": f"{row['event_timestamp']:%F %T}",
        "sessionId": row["session_id"],
        "deviceId": row["device_id"],
    }
    return json.dumps(
        ids | {name: row[name] for name in ("activity", "confidence", "avg_magnitude")}
    )


def payload_element(
    seconds: float = 1, x: object = 3.0, without: str | None = None, **overrides
) -> dict:
    """Build an element of an envelope's payload."""
    defaults = {
        "name": "accelerometer",
        "time": nanos(seconds),
        "accuracy": 3,
        "values": {"x": x, "y": 0.0, "z": 0.0},
    }
    return {
        key: value for key, value in (defaults | overrides).items() if key != without
    }


def body(payload: object, without: str | None = None, **overrides) -> str:
    defaults = {"messageId": 1, "sessionId": "s", "deviceId": "d", "payload": payload}
    return json.dumps(
        {key: value for key, value in (defaults | overrides).items() if key != without}
    )


def envelope_rows(*bodies: str | None, first: int = 0) -> list[dict]:
    return [
        {"request_id": n, "received_at": at(n), "body": text}
        for n, text in enumerate(bodies, first)
    ]


def log_rows(*values: str | bytes | None, first: int = 0) -> list[dict]:
    """Build sensor or activity topic records in a single partition."""
    metadata = {"partition_id": 0, "topic": "test", "time_type": 0}
    return [
        metadata | {"log_offset": n, "log_time": at(n), "record_value": v}
        for n, v in enumerate(values, first)
    ]


def arrow(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, pa.schema(SCHEMAS[name]))


def make_df(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(arrow(name, rows))


class Inbox:
    """A source table directory to which each ``add`` call writes one Parquet file."""

    def __init__(self, parent: Path, name: str) -> None:
        self.name = name
        self.path = str(parent / name)
        self._numbers = count()
        Path(self.path).mkdir()

    def add(self, rows: list[dict]) -> Inbox:
        temp_path = Path(self.path, f".{next(self._numbers)}.parquet")
        pq.write_table(arrow(self.name, rows), temp_path)
        temp_path.rename(temp_path.with_name(temp_path.name[1:]))
        return self
