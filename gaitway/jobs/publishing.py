"""Batch ingestion of stored envelopes. Topics are append-only, so publish each set of envelopes only once."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gaitway.operators.envelopes import flatten_readings, receipts, salvage_readings
from gaitway.operators.records import ORIGIN_HEADERS, encode_readings
from gaitway.sources.tables import replace_table
from gaitway.sources.topics import Topic


def publish_readings(envelopes: DataFrame, topic: Topic) -> None:
    """Publish one keyed record for each reading that precedes the first error in its envelope."""
    topic.append(encode_readings(flatten_readings(envelopes), ORIGIN_HEADERS))


def publish_salvaged(envelopes: DataFrame, topic: Topic) -> None:
    """Publish the recoverable readings that :func:`publish_readings` skips, in the same record format."""
    topic.append(encode_readings(salvage_readings(envelopes), ORIGIN_HEADERS))


def write_receipts(envelopes: DataFrame, table: str) -> DataFrame:
    """Overwrite and return the receipts table, with one row per request."""
    return replace_table(receipts(envelopes), table)
