"""Schemas for the stored tables and JSON records. Schemas are never inferred from data."""

ENVELOPES = "request_id bigint, received_at timestamp, body string"

POSITIONAL_ENVELOPES = (
    "message_id string, session_id string, device_id string, "
    "sensor_readings array<struct<sensor_name: string, time_ms: bigint, axes: array<double>>>"
)

RECEIPTS = "request_id bigint, status string, processed_readings int, missing_key string, message string"

# Reading fields as (column name, JSON field name, data type).
READING_FIELDS = (
    ("message_id", "messageId", "bigint"),
    ("session_id", "sessionId", "string"),
    ("device_id", "deviceId", "string"),
    ("sensor_type", "sensorType", "string"),
    ("x", "x", "double"),
    ("y", "y", "double"),
    ("z", "z", "double"),
    ("accuracy", "accuracy", "int"),
    ("time_ns", "timestamp", "bigint"),
)
READING_COLUMNS = tuple(column for column, _, _ in READING_FIELDS)
READINGS = (
    ", ".join(f"{column} {data_type}" for column, _, data_type in READING_FIELDS)
    + ", received_at timestamp"
)

LANDED_READINGS = f"partition_id bigint, log_offset bigint, readable boolean, {READINGS}, raw_value binary, event_date date"

ACTIVITY_COLUMNS = (
    "event_timestamp",
    "session_id",
    "device_id",
    "activity",
    "confidence",
    "avg_magnitude",
)
LABELLED_WINDOWS = (
    "event_timestamp timestamp, session_id string, device_id string, "
    "activity string, confidence double, avg_magnitude double"
)
ACTIVITIES = f"log_offset bigint, {LABELLED_WINDOWS}"
LANDED_ACTIVITIES = f"{ACTIVITIES}, event_date date"

QUARANTINE = (
    "partition_id bigint, log_offset bigint, log_time timestamp, record_value binary"
)

ACTIVITY_MARKS = (
    "mark_id bigint, session_id string, device_id string, "
    "started_at timestamp, ended_at timestamp, marked_activity string"
)

TRIAL_REPORTS = "report_id bigint, session_id string, device_id string, reported_at timestamp, finding string"

BAND_PROFILES = "profile_id bigint, profile_name string, stationary_below double, walking_below double, running_below double"

LOG_RECORDS = (
    "partition_id bigint, log_offset bigint, topic string, log_time timestamp, time_type int, "
    "record_key binary, record_value binary, headers array<struct<key: string, value: binary>>"
)

# Schemas of the tables in a data directory, keyed by table name.
TABLES = {
    "envelopes": ENVELOPES,
    "positional_envelopes": POSITIONAL_ENVELOPES,
    "readings": READINGS,
    "activities": ACTIVITIES,
    "activity_marks": ACTIVITY_MARKS,
    "band_profiles": BAND_PROFILES,
    "trial_readings": READINGS,
    "trial_reports": TRIAL_REPORTS,
}
