"""Encode, decode and inspect the JSON records on the reading and activity topics."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaitway.config import ACTIVITIES
from gaitway.functions.json_values import (
    NON_FINITE_NAMES,
    as_double,
    as_double_or_name,
    as_string,
    reparse_field,
    with_json_object,
)
from gaitway.functions.keys import record_key
from gaitway.functions.motion import AXES, has_finite_axes
from gaitway.functions.numbers import is_finite
from gaitway.functions.times import event_time, format_utc, parse_utc, utc_date
from gaitway.schemas import ACTIVITY_COLUMNS, READING_COLUMNS, READING_FIELDS

# Lineage headers that identify a published reading's source request and its index within it.
ORIGIN_HEADERS = ("request_id", "item_index")

_READING_RECORD = ", ".join(
    f"{field}: {data_type}" for _, field, data_type in READING_FIELDS
)
_ACTIVITY_RECORD = (
    "timestamp: string, sessionId: string, deviceId: string, "
    "activity: string, confidence: double, avg_magnitude: double"
)
_QUOTED_AXIS = f'("[xyz]":)"({"|".join(NON_FINITE_NAMES)})"'


def encode_readings(readings: DataFrame, headers: Sequence[str] = ()) -> DataFrame:
    """Serialize each reading as a keyed JSON record, with explicit nulls and unquoted NaN and Infinity.

    Columns listed in ``headers`` are written as record headers; use :func:`header` to read them back.
    """
    fields = F.struct(
        *(F.col(column).alias(field) for column, field, _ in READING_FIELDS)
    )
    text = F.to_json(fields, {"ignoreNullFields": "false"})
    return readings.select(
        record_key(F.col("time_ns"), F.col("sensor_type")).alias("record_key"),
        F.when(has_finite_axes(), text)
        .otherwise(F.regexp_replace(text, _QUOTED_AXIS, "$1$2"))
        .alias("record_value"),
        F.col("received_at").alias("log_time"),
        _encode_headers(headers),
    )


def decode_readings(records: DataFrame) -> DataFrame:
    """Add ``readable`` and the typed reading columns. A missing or wrongly typed field nulls only its own column."""
    document = F.col("document")
    columns = {column: document[field] for column, field, _ in READING_FIELDS}
    columns |= {axis: _parse_double(axis, as_double) for axis in AXES}
    return (
        with_json_object(records, "record_value", _READING_RECORD)
        .withColumns({"readable": document.isNotNull(), **columns})
        .drop("document")
    )


def raw_table_rows(records: DataFrame) -> DataFrame:
    """Convert reading log records to raw table rows. Unparseable records keep their bytes in ``raw_value``."""
    return decode_readings(records).select(
        "partition_id",
        "log_offset",
        "readable",
        *READING_COLUMNS,
        F.col("log_time").alias("received_at"),
        F.when(~F.col("readable"), F.col("record_value")).alias("raw_value"),
        utc_date(event_time(F.col("time_ns"))).alias("event_date"),
    )


def encode_activities(activities: DataFrame, headers: Sequence[str] = ()) -> DataFrame:
    """Serialize each labelled window as an unkeyed JSON record, with a ``sequence`` that defines publish order.

    Null fields and IDs that are not grouping keys of the windows are omitted.
    """
    json_names = {"session_id": "sessionId", "device_id": "deviceId"}
    id_cols = [column for column in json_names if column in activities.columns]
    fields = F.struct(
        format_utc("event_timestamp").alias("timestamp"),
        *(F.col(column).alias(json_names[column]) for column in id_cols),
        "activity",
        "confidence",
        "avg_magnitude",
    )
    return activities.select(
        F.lit(None).cast("string").alias("record_key"),
        F.to_json(fields).alias("record_value"),
        _encode_headers(headers),
        F.struct(
            F.col("event_timestamp").alias("time"), F.xxhash64(*id_cols).alias("series")
        ).alias("sequence"),
    )


def decode_activities(records: DataFrame) -> DataFrame:
    """Add the typed activity columns and ``valid``, true if the record has a label and a parseable timestamp."""
    document = F.col("document")
    # The typed parser coerces any value to a string, so reparse unknown labels to verify they were JSON strings.
    known_label = F.when(document["activity"].isin(*ACTIVITIES), document["activity"])
    return (
        with_json_object(records, "record_value", _ACTIVITY_RECORD)
        .withColumns(
            {
                "event_timestamp": parse_utc(document["timestamp"]),
                "session_id": document["sessionId"],
                "device_id": document["deviceId"],
                "activity": known_label.otherwise(
                    as_string(reparse_field(F.col("record_value"), "activity"))
                ),
                "confidence": _parse_double("confidence", as_double_or_name),
                "avg_magnitude": _parse_double("avg_magnitude", as_double_or_name),
            }
        )
        .withColumn(
            "valid",
            F.col("event_timestamp").isNotNull() & F.col("activity").isNotNull(),
        )
        .drop("document")
    )


def valid_activities(records: DataFrame) -> DataFrame:
    """Return the valid activity log records as typed rows with their partition and offset."""
    return (
        decode_activities(records)
        .where("valid")
        .select("partition_id", "log_offset", *ACTIVITY_COLUMNS)
    )


def rejected_activities(records: DataFrame) -> DataFrame:
    """Return the records rejected by :func:`valid_activities`, unchanged, for quarantine."""
    rejected = decode_activities(records).where(~F.col("valid"))
    return rejected.select("partition_id", "log_offset", "log_time", "record_value")


def inspect_records(records: DataFrame) -> DataFrame:
    """Return keys and values as untruncated text with their log metadata, replacing invalid UTF-8 with U+FFFD."""
    return records.select(
        "partition_id",
        "log_offset",
        "topic",
        "log_time",
        "time_type",
        F.make_valid_utf8(F.col("record_key").cast("string")).alias("key_text"),
        F.make_valid_utf8(F.col("record_value").cast("string")).alias("value_text"),
    )


def header(name: str, data_type: str) -> Column:
    """Extract a record header as column ``name``; null if it is missing or cannot be cast to ``data_type``."""
    matches = F.filter("headers", lambda entry: entry["key"] == name)
    return F.get(matches, 0)["value"].cast("string").try_cast(data_type).alias(name)


def _parse_double(field: str, strict_parser: Callable[[Column], Column]) -> Column:
    """Parse a double field. Non-finite values are reparsed, as the typed parser reads some strings as NaN or infinity."""
    value = F.col("document")[field]
    return F.when(
        ~is_finite(value), strict_parser(reparse_field(F.col("record_value"), field))
    ).otherwise(value)


def _encode_headers(columns: Sequence[str]) -> Column:
    entries = (F.struct(F.lit(name), F.col(name).cast("string")) for name in columns)
    return (
        F.array(*entries)
        .cast("array<struct<key: string, value: binary>>")
        .alias("headers")
    )
