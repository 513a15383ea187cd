"""Audits of the ingestion path from phone to raw table: failed uploads, schema drift and log integrity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaitway.config import SESSION_KEY
from gaitway.functions.json_values import (
    as_double,
    as_integer,
    as_string,
    get_field,
    object_keys,
    with_json_object,
)
from gaitway.functions.numbers import floor_div
from gaitway.functions.times import utc_date
from gaitway.operators.blocks import add_preceding_aggregates
from gaitway.operators.envelopes import parse_envelopes, validate_envelopes
from gaitway.schemas import READING_FIELDS

# Number of consecutive offsets or message IDs sorted together in one task.
NUMBERS_PER_BLOCK = 1 << 16


def ingest_loss(envelopes: DataFrame) -> DataFrame:
    """Count total and failed requests, and sent, published and lost readings, per day and device."""
    return (
        validate_envelopes(envelopes)
        .groupBy(utc_date("received_at").alias("received_date"), "device_id")
        .agg(
            F.count("*").alias("request_count"),
            F.count_if(~F.col("succeeded")).alias("failed_count"),
            F.sum("sent_count").alias("sent_count"),
            F.sum("published_count").alias("published_count"),
        )
        .withColumn("lost_count", F.col("sent_count") - F.col("published_count"))
    )


def payload_shapes(envelopes: DataFrame) -> DataFrame:
    """Return each distinct combination of sensor and payload schema, with counts and first and last seen times."""
    item = F.col("item")
    return (
        parse_envelopes(envelopes)
        .select(
            "request_id",
            "received_at",
            F.explode(F.col("payload").try_cast("array<variant>")).alias("item"),
        )
        .groupBy(
            as_string(get_field(item, "name")).alias("sensor_name"),
            F.array_join(object_keys(item), ",").alias("item_keys"),
            F.array_join(object_keys(get_field(item, "values")), ",").alias(
                "value_keys"
            ),
        )
        .agg(
            F.count("*").alias("item_count"),
            F.count_distinct("request_id").alias("request_count"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
        .where(F.col("item_keys").isNotNull())
    )


def decode_audit(records: DataFrame) -> DataFrame:
    """Count log records per day, reading field and decode status (ok, null, mistyped, absent or unreadable)."""
    field_types = {field: data_type for _, field, data_type in READING_FIELDS}
    status_cols = (
        _field_status(F.col("document"), field, data_type).alias(field)
        for field, data_type in field_types.items()
    )
    return (
        with_json_object(
            records,
            "record_value",
            ", ".join(f"{field}: variant" for field in field_types),
        )
        .groupBy(utc_date("log_time").alias("log_date"), *status_cols)
        .count()
        .unpivot(["log_date", "count"], list(field_types), "field_name", "verdict")
        .groupBy("log_date", "field_name", "verdict")
        .agg(F.sum("count").alias("record_count"))
    )


def offset_gaps(records: DataFrame, block_size: int = NUMBERS_PER_BLOCK) -> DataFrame:
    """Find the missing offset ranges between consecutive records in each log partition."""
    offset = F.col("log_offset")
    prev_offset = F.col("previous.log_offset")
    aggregates = {"previous": (F.max, F.struct("log_offset", "log_time"))}
    return (
        add_preceding_aggregates(
            records, ["partition_id"], offset, floor_div(offset, block_size), aggregates
        )
        .where(prev_offset + 1 < offset)
        .select(
            "partition_id",
            (prev_offset + 1).alias("first_missing"),
            (offset - 1).alias("last_missing"),
            F.try_subtract(offset - 1, prev_offset).alias("missing_count"),
            F.col("previous.log_time").alias("time_before"),
            F.col("log_time").alias("time_after"),
        )
    )


def key_collisions(records: DataFrame) -> DataFrame:
    """Find record keys shared by multiple devices, for which log compaction would lose readings."""
    return (
        with_json_object(
            records.where(F.col("record_key").isNotNull()),
            "record_value",
            "deviceId: variant",
        )
        .select(
            F.make_valid_utf8(F.col("record_key").cast("string")).alias("key_text"),
            as_string(F.col("document.deviceId")).alias("device_id"),
            F.unhex(F.sha2("record_value", 256)).alias("value_digest"),
        )
        .where(F.col("device_id").isNotNull())
        .groupBy("key_text", "device_id")
        .agg(
            F.count("*").alias("record_count"),
            F.count_distinct("value_digest").alias("value_count"),
        )
        .groupBy("key_text")
        .agg(
            F.sum("record_count").alias("record_count"),
            F.count("*").alias("device_count"),
            F.sum("value_count").alias("value_count"),
        )
        .where(F.col("device_count") > 1)
    )


def message_sequences(
    readings: DataFrame, block_size: int = NUMBERS_PER_BLOCK
) -> DataFrame:
    """Count each session's missing, resent and out-of-order uploads, based on their sequential message IDs."""
    message_id = F.col("message_id")
    arrived_at = F.col("arrived")
    messages_df = (
        readings.where(message_id.isNotNull())
        .groupBy(message_id, *SESSION_KEY)
        .agg(
            F.min("received_at").alias("arrived"),
            F.max("received_at").alias("last_arrived"),
        )
    )
    higher_id_aggs = {
        "next_number": (F.min, message_id),
        "first_of_greater": (F.min, arrived_at),
    }
    expected_count = F.max(message_id).cast("decimal(20)") - F.min(message_id) + 1
    return (
        add_preceding_aggregates(
            messages_df,
            SESSION_KEY,
            message_id,
            floor_div(message_id, block_size),
            higher_id_aggs,
            descending=True,
        )
        .groupBy(*SESSION_KEY)
        .agg(
            F.min(message_id).alias("first_message"),
            F.max(message_id).alias("last_message"),
            F.count("*").alias("message_count"),
            (expected_count - F.count("*")).try_cast("bigint").alias("missing_count"),
            F.count_if(F.col("next_number") - 1 > message_id).alias("gap_count"),
            F.count_if(F.col("last_arrived") > arrived_at).alias("resent_count"),
            F.count_if(F.col("first_of_greater") < arrived_at).alias("overtaken_count"),
        )
    )


def _field_status(document: Column, field: str, data_type: str) -> Column:
    value = document[field]
    if data_type == "string":
        typed_value = as_string(value)
    else:
        typed_value = (
            as_double(value) if data_type == "double" else as_integer(value, data_type)
        )
    return (
        F.when(document.isNull(), "unreadable")
        .when(value.isNull(), "absent")
        .when(F.is_variant_null(value), "null")
        .when(typed_value.isNull(), "mistyped")
        .otherwise("ok")
    )
