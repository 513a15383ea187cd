"""Upsert pending records into a deduplicated activity table with one row per window."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaitway import schemas
from gaitway.config import WINDOW_KEY
from gaitway.functions.times import utc_date
from gaitway.operators.records import rejected_activities, valid_activities
from gaitway.operators.samples import deduplicate_windows
from gaitway.sources.files import require_disjoint_paths
from gaitway.sources.tables import (
    cached,
    is_complete,
    merge_into,
    read_table,
    replace_table,
)
from gaitway.sources.topics import Topic

_VALUE_COLUMNS = ("activity", "confidence", "avg_magnitude", "log_offset")


def upsert(
    spark: SparkSession, source: str, topic: Topic, target: str, quarantine: str
) -> DataFrame:
    """Merge a topic's valid records into ``target``, quarantine the invalid ones, and return the merged table.

    The first run initialises ``target`` from the activity table ``source`` and merges in the same write. Later runs
    rewrite only the affected date partitions. Incoming records take precedence over stored rows, and ``merge_action``
    holds each row's last change: ``inserted``, ``updated``, or ``kept`` if it has never changed.
    """
    for output_path in (target, quarantine):
        require_disjoint_paths(spark, source, output_path)

    records = topic.read(spark)
    with cached(
        rejected_activities(records).withColumn("log_date", utc_date("log_time"))
    ) as rejected:
        merge_into(
            rejected,
            quarantine,
            "log_date",
            lambda stored, incoming: stored.unionByName(incoming).distinct(),
        )
    with cached(_rows(valid_activities(records), "inserted")) as changes:
        if is_complete(spark, target):
            merge_into(changes, target, "event_date", _merge_changes)
        else:
            source_rows = _rows(read_table(spark, source, schemas.ACTIVITIES), "kept")
            replace_table(_merge_changes(source_rows, changes), target, "event_date")
    return read_table(spark, target, changes.schema)


def _rows(activities: DataFrame, merge_action: str) -> DataFrame:
    return deduplicate_windows(activities).withColumns(
        {"merge_action": F.lit(merge_action), "event_date": utc_date("event_timestamp")}
    )


def _merge_changes(stored: DataFrame, changes: DataFrame) -> DataFrame:
    combined = stored.withColumn("priority", F.lit(0)).unionByName(
        changes.withColumn("priority", F.lit(1))
    )
    return combined.groupBy(*WINDOW_KEY, "event_date").agg(
        *(F.max_by(name, "priority").alias(name) for name in _VALUE_COLUMNS),
        F.when(F.count("*") > 1, "updated")
        .otherwise(F.max("merge_action"))
        .alias("merge_action"),
    )
