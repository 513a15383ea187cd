"""Stateful streams backed by a state table that each micro-batch updates with ordinary batch operators.

Spark's per-key stateful operators send all of a key's rows to a single task, unordered. That is a poor fit for logic
that needs a session's rows in order, or one clock across all of a device's sessions, when keys can be heavily skewed.
Here both the batch and the state are DataFrames, so the work for a hot key is distributed across the cluster.

The state table is stored in the checkpoint directory. Each batch looks up and writes only the keys it affects,
before Spark commits the batch. A retried batch restarts from the previous batch's state and overwrites its own
output, which gives exactly-once semantics.
"""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gaitway.sources.keyed_table import KeyedTable
from gaitway.sources.sinks import BatchSink, write_batch
from gaitway.sources.tables import cached, read_table
from gaitway.streaming.running import start


class Tracker(Protocol):
    """The processing logic of a stream with table-backed state."""

    state_schema: str
    state_keys: tuple[str, ...]
    output_schema: str

    @property
    def name(self) -> str:
        """A folder name that must differ between trackers with incompatible state."""

    def summarise(self, batch_df: DataFrame) -> DataFrame:
        """Aggregate a micro-batch into the tracker's input. The result is cached, so it is computed only once."""

    def advance(self, summary_df: DataFrame, state_df: DataFrame) -> DataFrame:
        """Apply the summary to the affected keys' state. Both the output and the next state derive from the result."""

    def output(self, updated_df: DataFrame) -> DataFrame:
        """Return the rows to emit for this batch."""

    def next_state(self, updated_df: DataFrame, state_df: DataFrame) -> DataFrame:
        """Return the new state of the keys affected by this batch, with at least one row per key."""


def start_tracker(
    tracker: Tracker,
    rows: DataFrame,
    folder: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start or resume a tracker on a stream, appending its output to ``folder``."""
    state_table = KeyedTable(
        f"{checkpoint}/carried", tracker.state_schema, tracker.state_keys
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with (
            cached(tracker.summarise(batch_df)) as summary_df,
            cached(state_table.lookup(summary_df, batch_id)) as state_df,
            cached(tracker.advance(summary_df, state_df)) as updated_df,
        ):
            write_batch(tracker.output(updated_df), folder, batch_id)
            state_table.write(tracker.next_state(updated_df, state_df), batch_id)

    return start(
        rows, BatchSink(process_batch, folder), checkpoint, interval, tracker.name
    )


def read_output(spark: SparkSession, tracker: Tracker, folder: str) -> DataFrame:
    """Read all output that a tracker has written to ``folder``."""
    return read_table(spark, folder, tracker.output_schema).drop("batch_id")
