"""Topics of JSON records, backed by Kafka or by a folder.

Both backends are read as :data:`~gaitway.schemas.LOG_RECORDS` and accept rows of ``record_key``, ``record_value`` and
``headers``, so jobs are independent of the backend. Rows may also have a ``sequence`` struct of ``time`` and
``series``, in which case the records of each series are published in time order.
"""

from __future__ import annotations

from collections.abc import Mapping
from contextlib import ExitStack
from dataclasses import dataclass, field
from itertools import accumulate
from typing import Protocol
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from gaitway.schemas import LOG_RECORDS
from gaitway.sources import files
from gaitway.sources.sinks import Sink
from gaitway.sources.tables import (
    cached,
    mark_streamed,
    require_batch_table,
    stream_files,
)

_BATCH, _NEXT_OFFSET = "batch=", "_next_offset"
# `monotonically_increasing_id` stores the row index within a partition in its lower 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1


class Topic(Sink, Protocol):
    """An append-only log of records."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all records currently in the topic."""

    def read_stream(self, spark: SparkSession) -> DataFrame:
        """Stream the topic from the earliest offset, skipping records that are no longer available."""

    def append(self, records: DataFrame) -> None:
        """Publish a batch of records, raising if the write fails."""

    def publish(self, records: DataFrame, batch_id: int) -> None:
        """Like :meth:`append`, for the micro-batches of a single stream, identified by batch ID."""


@dataclass(frozen=True)
class FolderTopic:
    """A single-writer topic backed by Parquet files. Streaming writes are exactly-once.

    Published records are stored with consecutive offsets in partition 0. Each batch is a folder committed atomically.
    """

    path: str
    max_batch_bytes: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        return (
            spark.read.schema(LOG_RECORDS)
            .parquet(self.path, recursiveFileLookup=True)
            .fillna({"partition_id": 0})
        )

    def read_stream(self, spark: SparkSession) -> DataFrame:
        records = stream_files(
            spark,
            self.path,
            "parquet",
            LOG_RECORDS,
            self.max_batch_bytes,
            recursiveFileLookup=True,
        )
        return records.fillna({"partition_id": 0})

    def append(self, records: DataFrame) -> None:
        require_batch_table(records.sparkSession, self.path)
        batch_dirs = (
            name
            for name in files.list_names(records.sparkSession, self.path)
            if name.startswith(_BATCH)
        )
        self._write(
            records,
            max((int(name.removeprefix(_BATCH)) + 1 for name in batch_dirs), default=0),
        )

    def publish(self, records: DataFrame, batch_id: int) -> None:
        mark_streamed(records.sparkSession, self.path)
        if files.exists(records.sparkSession, f"{self.path}/{_BATCH}{batch_id}"):
            # This retried batch is already published, but a stateful query must still compute it to update its state.
            records.write.save(format="noop", mode="overwrite")
        else:
            self._write(records, batch_id)

    def stream_writer(self, df: DataFrame) -> DataStreamWriter:
        return df.writeStream.foreachBatch(self.publish)

    def _write(self, records: DataFrame, batch_id: int) -> None:
        spark = records.sparkSession
        staging = files.ScratchFolder(spark, self.path, "_unfinished")
        with ExitStack() as stack:
            records = stack.enter_context(cached(records))
            if "sequence" in records.columns:
                records = stack.enter_context(
                    cached(records.orderBy("sequence").drop("sequence"))
                )
            if "log_time" not in records.columns:
                records = records.withColumn("log_time", F.current_timestamp())
            records_with_offsets, next_offset = _assign_offsets(
                records, self._first_offset(spark, batch_id)
            )
            records_with_offsets.write.parquet(staging.path, mode="append")
        files.make_folder(spark, f"{staging.path}/{_NEXT_OFFSET}/{next_offset}")
        files.move(spark, staging.path, f"{self.path}/{_BATCH}{batch_id}")

    def _first_offset(self, spark: SparkSession, batch_id: int) -> int:
        """Get the start offset from the previous batch's marker, or from the records if absent (e.g. imported logs)."""
        for marker in files.list_names(
            spark, f"{self.path}/{_BATCH}{batch_id - 1}/{_NEXT_OFFSET}"
        ):
            return int(marker)
        if not files.contains_files(spark, self.path):
            return 0
        return (
            self.read(spark)
            .agg(F.coalesce(F.max("log_offset") + 1, F.lit(0)))
            .first()[0]
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic with at-least-once writes. Requires Spark's Kafka connector.

    ``options`` are passed through to the connector, for example ``maxOffsetsPerTrigger`` or security settings.
    """

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    path = None

    @property
    def read_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "failOnDataLoss": "false",
            "includeHeaders": "true",
            **self.options,
        }

    @property
    def write_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }

    def read(self, spark: SparkSession) -> DataFrame:
        return self._load(spark, spark.read)

    def read_stream(self, spark: SparkSession) -> DataFrame:
        return self._load(spark, spark.readStream)

    def append(self, records: DataFrame) -> None:
        self.to_connector(records).write.save(
            format="kafka", mode="append", **self.write_options
        )

    def publish(self, records: DataFrame, batch_id: int) -> None:
        self.append(records)

    def stream_writer(self, df: DataFrame) -> DataStreamWriter:
        return df.writeStream.foreachBatch(self.publish)

    def _load(
        self, spark: SparkSession, reader: DataFrameReader | DataStreamReader
    ) -> DataFrame:
        # Read with one task per core, even if the topic has few partitions or a skewed one.
        parallel_reader = reader.option(
            "minPartitions", spark.sparkContext.defaultParallelism
        )
        return self.from_connector(
            parallel_reader.load(format="kafka", **self.read_options)
        )

    @staticmethod
    def from_connector(kafka_df: DataFrame) -> DataFrame:
        """Map the Kafka connector's columns to the log record schema."""
        return kafka_df.select(
            F.col("partition").cast("long").alias("partition_id"),
            F.col("offset").alias("log_offset"),
            "topic",
            F.col("timestamp").alias("log_time"),
            F.col("timestampType").alias("time_type"),
            F.col("key").alias("record_key"),
            F.col("value").alias("record_value"),
            "headers",
        )

    @staticmethod
    def to_connector(records: DataFrame) -> DataFrame:
        """Map records to the connector's columns. Each series goes to one task, as Kafka only orders per producer."""
        if "sequence" in records.columns:
            records = records.repartition("sequence.series").sortWithinPartitions(
                "sequence"
            )
        return records.select(
            F.col("record_key").alias("key"),
            F.col("record_value").alias("value"),
            "headers",
        )


def open_topic(
    address: str, max_batch_bytes: int | None = None, default_name: str = ""
) -> Topic:
    """Open a Kafka topic at ``kafka://host:port[,host:port]/name[?option=value]``, or a folder topic at any other path.

    ``max_batch_bytes`` rate-limits streaming reads from a folder, as ``maxOffsetsPerTrigger`` does for Kafka.
    """
    url = urlsplit(address)
    if url.scheme != "kafka":
        return FolderTopic(address, max_batch_bytes)
    topic_name = url.path.strip("/") or default_name
    if not url.netloc or not topic_name:
        raise ValueError(
            "a Kafka address needs servers and a topic name: kafka://host:port/name"
        )
    return KafkaTopic(url.netloc, topic_name, dict(parse_qsl(url.query)))


def _assign_offsets(records: DataFrame, start_offset: int) -> tuple[DataFrame, int]:
    """Add consecutive offsets to cached records in row order, without a shuffle. Return them and the next offset."""
    row_counts = dict(records.groupBy(F.spark_partition_id()).count().collect())
    base_offsets = list(
        accumulate(
            (row_counts.get(i, 0) for i in range(max(row_counts, default=0) + 1)),
            initial=start_offset,
        )
    )
    offset = F.lit(base_offsets)[
        F.spark_partition_id()
    ] + F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
    return (
        records.withColumns(
            {"partition_id": F.lit(0).cast("long"), "log_offset": offset}
        ),
        base_offsets[-1],
    )
