"""Utilities for starting streaming queries, validating their checkpoints and awaiting termination."""

from __future__ import annotations

import time
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gaitway.session import get_unset_defaults, settings
from gaitway.sources import files
from gaitway.sources.sinks import Sink

# Defaults for stateful queries, applied unless already set on the Spark session.
STATE_SETTINGS = {
    # Store state on disk instead of the heap, and upload only the changelog for each batch.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Merge session windows within each partition first, so a hot key is not shuffled row by row.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_POLL_SECONDS = 0.05
# Increment whenever the semantics of stored state change, so older checkpoints are rejected rather than misread.
_STATE_VERSION = 2


class IncompatibleCheckpoint(ValueError):
    """Raised when a checkpoint does not match the query's settings or target."""


def start(
    df: DataFrame,
    sink: Sink,
    checkpoint: str,
    interval: str | None = None,
    state_name: str | None = None,
) -> StreamingQuery:
    """Start a query that triggers every ``interval``, or uses the ``availableNow`` trigger if none is given.

    ``state_name`` encodes the settings that the query's state depends on. The checkpoint cannot be resumed with a
    different name.
    """
    spark = df.sparkSession
    if sink.path is not None:
        claim_target(spark, checkpoint, sink.path)
    if state_name is not None:
        _check_state_compatibility(spark, checkpoint, f"{state_name}-v{_STATE_VERSION}")
    overrides = get_unset_defaults(spark, STATE_SETTINGS) | {
        _SHUFFLE_PARTITIONS_KEY: str(state_partitions(spark))
    }
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with settings(spark, overrides):
        return (
            sink.stream_writer(df)
            .option("checkpointLocation", checkpoint)
            .trigger(**trigger)
            .start()
        )


def state_partitions(spark: SparkSession) -> int:
    """Return the number of state partitions for a new query, which is fixed for the lifetime of its checkpoint.

    Each partition requires a commit per batch, so local mode caps the number at the core count. A cluster uses
    ``spark.sql.shuffle.partitions``, or the core count if that is higher and the setting was left at its default.
    """
    cores = spark.sparkContext.defaultParallelism
    configured = int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY))
    if files.is_local(spark):
        return min(cores, configured)
    return (
        configured
        if spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None)
        else max(cores, configured)
    )


def await_queries(queries: StreamingQuery | Iterable[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    running = [queries] if isinstance(queries, StreamingQuery) else list(queries)
    try:
        while running:
            time.sleep(_POLL_SECONDS)
            for query in [query for query in running if not query.isActive]:
                running.remove(query)
                query.awaitTermination()
    finally:
        for query in running:
            query.stop()


def claim_target(spark: SparkSession, checkpoint: str, target: str) -> None:
    """Create the target directory, rejecting a non-empty target if the checkpoint is new.

    A new checkpoint starts batch IDs at zero, so its batches would be skipped or would overwrite existing output.
    """
    if files.contains_files(spark, target) and not files.contains_files(
        spark, f"{checkpoint}/offsets"
    ):
        raise IncompatibleCheckpoint(
            f"{target} was not written from {checkpoint}; resume its own or use a new target"
        )
    files.make_folder(spark, target)


def _check_state_compatibility(spark: SparkSession, checkpoint: str, name: str) -> None:
    """Record the state name in the checkpoint, raising if a different one is already stored.

    Spark detects changed grouping columns, but would silently mix windows of different lengths.
    """
    stored_names = files.list_names(spark, f"{checkpoint}/settings")
    if stored_names and stored_names != [name]:
        raise IncompatibleCheckpoint(
            f"{checkpoint} holds state for {stored_names[0]}; use a fresh checkpoint and target to replay with {name}"
        )
    files.make_folder(spark, f"{checkpoint}/settings/{name}")
