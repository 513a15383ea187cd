"""Sinks for streaming queries. Topics also implement the sink protocol."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from gaitway.sources.tables import read_table


class Sink(Protocol):
    """The destination of one streaming query."""

    @property
    def path(self) -> str | None:
        """The output path, if any, whose contents are tied to the batch IDs of a single checkpoint."""

    def stream_writer(self, df: DataFrame) -> DataStreamWriter:
        """Return a configured stream writer without starting it."""


@dataclass(frozen=True)
class TableSink:
    """Appends to a Parquet table with exactly-once semantics."""

    path: str
    partitions: Sequence[str] = ()

    def stream_writer(self, df: DataFrame) -> DataStreamWriter:
        return (
            df.writeStream.format("parquet")
            .option("path", self.path)
            .partitionBy(*self.partitions)
        )


@dataclass(frozen=True)
class RevisionSink:
    """Writes every revision of an aggregate's rows in update mode, partitioned by batch ID."""

    path: str

    def stream_writer(self, df: DataFrame) -> DataStreamWriter:
        return df.writeStream.outputMode("update").foreachBatch(
            lambda batch_df, batch_id: write_batch(batch_df, self.path, batch_id)
        )

    def last_revisions(
        self, spark: SparkSession, schema: str, keys: Sequence[str]
    ) -> DataFrame:
        """Return the latest revision for each key."""
        columns = StructType.fromDDL(schema).names
        latest_values = (
            F.max_by(name, "batch_id").alias(name)
            for name in columns
            if name not in keys
        )
        return (
            read_table(spark, self.path, f"{schema}, batch_id bigint")
            .groupBy(*keys)
            .agg(*latest_values)
            .select(*columns)
        )


@dataclass(frozen=True)
class BatchSink:
    """Calls a function with each micro-batch and its ID. The function must be idempotent, as batches can be retried."""

    apply: Callable[[DataFrame, int], None]
    path: str | None = None

    def stream_writer(self, df: DataFrame) -> DataStreamWriter:
        return df.writeStream.foreachBatch(self.apply)


@dataclass(frozen=True)
class PreviewSink:
    """Prints the first ``rows`` rows of each batch to the console, without truncating values."""

    rows: int
    path = None

    def stream_writer(self, df: DataFrame) -> DataStreamWriter:
        return (
            df.writeStream.format("console")
            .options(numRows=self.rows, truncate=False)
            .outputMode("update")
        )


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write a micro-batch by overwriting its own ``batch_id`` partition, so retries are idempotent."""
    df.write.parquet(f"{path}/batch_id={batch_id}", mode="overwrite")
