"""Tests for ingest envelopes, receipts and derived records. The malformed bodies and bytes are synthetic."""

from __future__ import annotations

import json
import math

import pytest

from gaitway.jobs.publishing import publish_readings
from gaitway.operators import records
from gaitway.operators.transport_audits import decode_audit
from gaitway.plans.ingest import queries
from gaitway.plans.inputs import stored_windows, table
from gaitway.schemas import ACTIVITY_COLUMNS, READING_COLUMNS
from gaitway.sources.topics import FolderTopic
from tests.builders import (
    body,
    payload_element,
    envelope_rows,
    make_df,
    log_rows,
    reading,
    reading_json,
    window,
)
from tests.comparison import assert_rows, collect_rows

VALID_ELEMENT = payload_element()

# Each case: (request body, published readings, salvaged readings, receipt count or None on error, missing key).
CASES = [
    (
        body([VALID_ELEMENT, payload_element(name="gyroscope"), VALID_ELEMENT]),
        3,
        0,
        3,
        None,
    ),
    (body([]), 0, 0, 0, None),
    (
        body(
            [payload_element(accuracy=None, x=None, name=None, time=None)],
            deviceId=None,
        ),
        1,
        0,
        1,
        None,
    ),
    (body([payload_element(battery=0.5)], note="extra"), 1, 0, 1, None),
    (
        body([VALID_ELEMENT, payload_element(without="accuracy"), VALID_ELEMENT]),
        1,
        2,
        None,
        "accuracy",
    ),
    (
        body([payload_element(values={"lux": 5}, without="accuracy"), VALID_ELEMENT]),
        0,
        1,
        None,
        "x",
    ),
    (body([payload_element(values=[1, 2, 3], without="time")]), 0, 0, None, None),
    (body([5, None, VALID_ELEMENT]), 0, 1, None, None),
    (body([VALID_ELEMENT], without="deviceId"), 0, 0, None, "deviceId"),
    (body(None, without="payload", sensorReadings=[]), 0, 0, None, "payload"),
    (body(None), 0, 0, None, None),
    (body([VALID_ELEMENT]) + "}", 0, 0, None, None),
    (body([VALID_ELEMENT]) + '],"a":[1', 0, 0, None, None),
    (body([VALID_ELEMENT]) + '],"whole":true} junk', 0, 0, None, None),
    (body([VALID_ELEMENT]) + ',{"_seal":0}]} junk', 0, 0, None, None),
    (body([VALID_ELEMENT], _seal="a key like any other"), 1, 0, 1, None),
    (None, 0, 0, None, None),
]


@pytest.fixture
def requests(spark):
    return make_df(spark, "envelopes", envelope_rows(*(case[0] for case in CASES)))


def corrupted_variants(text: str) -> list[str]:
    """Return variants of the text with a truncation, character deletion or character insertion at each position."""
    positions = range(len(text) + 1)
    variants = [text[:pos] for pos in positions] + [
        text[:pos] + text[pos + 1 :] for pos in positions
    ]
    return variants + [
        text[:pos] + char + text[pos:] for pos in positions for char in '"{}[],:\\x0\n'
    ]


def is_json_object(text: str) -> bool:
    try:
        return isinstance(json.loads(text), dict)
    except ValueError:
        return False


def test_readings_round_trip_through_plain_json(spark):
    rows = [
        reading(1, x)
        for x in (0.1 + 0.2, 1e-320, 1.7e308, None, math.nan, math.inf, -math.inf)
    ]
    rows += [
        reading(1, math.nan, session_id='"x":"NaN" \\ é 🏃\n'),
        dict.fromkeys(reading(1)),
    ]
    readings = make_df(spark, "readings", rows)
    encoded = records.encode_readings(readings)
    assert sorted(
        json.dumps(json.loads(r.record_value)) for r in encoded.collect()
    ) == sorted(map(reading_json, rows))
    assert_rows(
        records.decode_readings(encoded).select(*READING_COLUMNS),
        collect_rows(readings.select(*READING_COLUMNS)),
    )


def test_activity_records_have_no_key_and_omit_null_fields(spark):
    activities = make_df(
        spark, "activities", [window(0, 2), window(1, 4, mean=None, session_id=None)]
    )
    first, second = (
        records.encode_activities(activities).orderBy("record_value").collect()
    )
    common = '"deviceId":"d","activity":"walking","confidence":0.85'
    assert (
        first.record_value
        == f'{{"timestamp":"2024-01-01 00:00:02","sessionId":"s",{common},"avg_magnitude":5.0}}'
    )
    assert second.record_value == f'{{"timestamp":"2024-01-01 00:00:04",{common}}}'
    assert first.record_key is None


def test_tables_round_trip_through_encoding_and_decoding(spark, odd_data):
    readings = records.decode_readings(queries.encode_readings(spark, odd_data))
    assert_rows(
        readings.select(*READING_COLUMNS, "log_time"),
        collect_rows(table(spark, odd_data, "readings")),
    )
    windows = records.decode_activities(queries.encode_activities(spark, odd_data))
    # Activity records serialize timestamps with whole-second precision.
    stored_rows = collect_rows(stored_windows(spark, odd_data).drop("log_offset"))
    assert_rows(
        windows.select(*ACTIVITY_COLUMNS),
        [(ts.replace(microsecond=0), *rest) for ts, *rest in stored_rows],
    )


def test_inspect_records_decodes_arbitrary_bytes_without_truncation(spark):
    values = [None, b"", " é\\n 🏃 ".encode() * 500]
    values += [b"a\xffb", b"\xe2\x82", b"\xed\xa0\x80", b"\xc0\xaf", b"\xf0\x9f\x8fx"]
    log = make_df(
        spark,
        "sensor_topic",
        [row | {"record_key": row["record_value"]} for row in log_rows(*values)],
    )
    texts = [
        None if value is None else value.decode(errors="replace") for value in values
    ]
    actual = records.inspect_records(log).select("log_offset", "key_text", "value_text")
    assert_rows(actual, [(offset, text, text) for offset, text in enumerate(texts)])


def test_decode_audit_handles_duplicate_json_keys_in_unconfigured_session(spark):
    spark.conf.unset("spark.sql.variant.allowDuplicateKeys")
    log = make_df(spark, "sensor_topic", log_rows('{"deviceId":{"a":1,"a":2}}'))
    assert_rows(
        decode_audit(log).where("field_name = 'deviceId'").select("verdict"),
        [("mistyped",)],
    )


def test_publish_readings_raises_on_write_failure(requests, tmp_path):
    (tmp_path / "file").write_text("a file where the topic's folder should be")
    with pytest.raises(Exception, match="not a directory|Mkdirs failed"):
        publish_readings(requests, FolderTopic(str(tmp_path / "file" / "topic")))
