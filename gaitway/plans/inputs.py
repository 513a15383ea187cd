"""Helpers for reading query inputs from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gaitway.operators.samples import deduplicate_windows
from gaitway.schemas import TABLES
from gaitway.sources.envelopes import read_envelopes, stream_envelopes
from gaitway.sources.tables import read_table, stream_table, table_path
from gaitway.sources.topics import FolderTopic


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table registered in ``TABLES`` as a batch DataFrame."""
    return read_table(spark, table_path(data_dir, name), TABLES[name])


def stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table registered in ``TABLES`` as a streaming DataFrame."""
    return stream_table(spark, table_path(data_dir, name), TABLES[name])


def posted(spark: SparkSession, data_dir: str, streaming: bool = False) -> DataFrame:
    """Read the raw posted envelopes in batch or streaming mode."""
    return (stream_envelopes if streaming else read_envelopes)(
        spark, table_path(data_dir, "envelopes")
    )


def sensor_topic(data_dir: str) -> FolderTopic:
    """Return the topic of published readings."""
    return FolderTopic(table_path(data_dir, "sensor_topic"))


def activity_topic(data_dir: str) -> FolderTopic:
    """Return the topic of published labelled windows."""
    return FolderTopic(table_path(data_dir, "activity_topic"))


def stored_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the activity table, deduplicated to one row per window."""
    return deduplicate_windows(table(spark, data_dir, "activities"))
