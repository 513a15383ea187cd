"""Ingestion queries that turn posted envelopes into published reading records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gaitway.jobs import publishing
from gaitway.operators import records
from gaitway.plans.inputs import posted, sensor_topic, stored_windows, table
from gaitway.schemas import READING_COLUMNS
from gaitway.sources.files import create_run_folder
from gaitway.sources.topics import FolderTopic, Topic


def ingest_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and flatten the envelopes, publish each reading as a keyed record, and read the records back."""
    target_topic = FolderTopic(create_run_folder(spark, "ingest"))
    publishing.publish_readings(posted(spark, data_dir), target_topic)
    return _published_readings(spark, target_topic)


def ingest_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a receipt for each request, with the reading count on success or the first error on failure."""
    return publishing.write_receipts(
        posted(spark, data_dir), create_run_folder(spark, "receipts")
    )


def salvage_dropped_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish valid readings that were dropped when ingestion stopped at an invalid element in their envelope."""
    target_topic = FolderTopic(create_run_folder(spark, "salvage"))
    publishing.publish_salvaged(posted(spark, data_dir), target_topic)
    return _published_readings(spark, target_topic).drop("record_key")


def encode_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize the raw table to keyed JSON records, for replaying history into a reading topic."""
    return records.encode_readings(table(spark, data_dir, "readings")).drop("headers")


def decode_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deserialize the reading log into typed readings, for inspection without loading it into a table."""
    decoded = records.decode_readings(sensor_topic(data_dir).read(spark))
    return decoded.select("partition_id", "log_offset", "readable", *READING_COLUMNS)


def encode_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize the deduplicated stored windows to JSON records, for backfilling a new activity topic consumer."""
    return records.encode_activities(stored_windows(spark, data_dir)).select(
        "record_value"
    )


def inspect_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reading log's keys and values as text with their log positions, for troubleshooting."""
    return records.inspect_records(sensor_topic(data_dir).read(spark))


def _published_readings(spark: SparkSession, topic: Topic) -> DataFrame:
    decoded = records.decode_readings(topic.read(spark))
    lineage_columns = (
        records.header("request_id", "bigint"),
        records.header("item_index", "int"),
    )
    return decoded.select(
        *lineage_columns, decoded.record_key.cast("string"), *READING_COLUMNS
    )
