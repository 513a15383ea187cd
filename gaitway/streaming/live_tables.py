"""Incrementally maintained dashboard tables, whose update cost scales with batch size rather than table history.

Updates are idempotent: replaying a batch leaves the tables unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gaitway.config import WINDOW_KEY
from gaitway.functions.times import SECONDS_PER_HOUR, period_start
from gaitway.operators.dashboard import latest_per_device, share_within_group
from gaitway.operators.records import valid_activities
from gaitway.operators.samples import deduplicate_windows
from gaitway.schemas import ACTIVITIES
from gaitway.sources.keyed_table import KeyedTable
from gaitway.sources.sinks import BatchSink
from gaitway.sources.tables import cached
from gaitway.streaming.running import start

_CURRENT = (
    "device_id string, event_timestamp timestamp, session_id string, log_offset bigint, "
    "activity string, confidence double, avg_magnitude double"
)
_HOURLY = "hour_start timestamp, activity string, window_count bigint, share double"


def start_current_activity(
    records: DataFrame, table: str, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that upserts each device's latest valid activity record into ``table``."""
    target = _current_activity_table(table)

    def upsert(batch_df: DataFrame, batch_id: int) -> None:
        with cached(latest_per_device(batch_df)) as updates_df:
            target.write(
                latest_per_device(
                    updates_df.unionByName(target.lookup(updates_df, batch_id))
                ),
                batch_id,
            )

    return start(
        valid_activities(records),
        BatchSink(upsert, table),
        checkpoint,
        interval,
        "current-activity",
    )


def read_current_activity(spark: SparkSession, table: str) -> DataFrame:
    """Read the table maintained by :func:`start_current_activity`."""
    return _current_activity_table(table).read(spark).drop("log_offset")


def start_hourly_distribution(
    activities: DataFrame, table: str, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that maintains window counts and shares per hour and label, correcting for resent windows.

    A window can be resent at any time, so a watermark cannot bound the state. Instead, a ledger table in the
    checkpoint directory stores the counted version of every window. Each batch looks up its windows in the ledger,
    retracts them from the counts, and adds their latest versions.
    """
    target = _hourly_distribution_table(table)
    ledger = KeyedTable(
        f"{checkpoint}/ledger", ACTIVITIES, WINDOW_KEY, "event_timestamp"
    )

    def to_deltas(windows_df: DataFrame, sign: int) -> DataFrame:
        hour = period_start("event_timestamp", SECONDS_PER_HOUR).alias("hour_start")
        return windows_df.select(
            hour, "activity", F.lit(sign).cast("long").alias("window_count")
        )

    def merge_counts(left: DataFrame, right: DataFrame) -> DataFrame:
        return (
            left.union(right)
            .groupBy("hour_start", "activity")
            .agg(F.sum("window_count").alias("window_count"))
        )

    def update_counts(batch_df: DataFrame, batch_id: int) -> None:
        with (
            cached(deduplicate_windows(batch_df)) as updates_df,
            cached(ledger.lookup(updates_df, batch_id)) as existing_df,
            cached(
                deduplicate_windows(updates_df.unionByName(existing_df))
            ) as latest_df,
            cached(
                merge_counts(to_deltas(latest_df, +1), to_deltas(existing_df, -1))
            ) as deltas,
        ):
            counts = merge_counts(
                deltas, target.lookup(deltas, batch_id).drop("share")
            ).where("window_count > 0")
            target.write(
                counts.withColumn("share", share_within_group("hour_start")), batch_id
            )
            ledger.write(latest_df, batch_id)

    return start(
        activities,
        BatchSink(update_counts, table),
        checkpoint,
        interval,
        "hourly-distribution",
    )


def read_hourly_distribution(spark: SparkSession, table: str) -> DataFrame:
    """The table that :func:`start_hourly_distribution` keeps."""
    return _hourly_distribution_table(table).read(spark)


def _current_activity_table(path: str) -> KeyedTable:
    return KeyedTable(path, _CURRENT, ["device_id"])


def _hourly_distribution_table(path: str) -> KeyedTable:
    return KeyedTable(path, _HOURLY, ["hour_start"], "hour_start")
