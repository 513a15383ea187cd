"""A merge-on-read Parquet table with append-based streaming upserts and periodic compaction."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaitway.functions.times import SECONDS_PER_HOUR, period_index
from gaitway.operators.joins import join_with_nulls
from gaitway.sources import files
from gaitway.sources.tables import empty_table

_HASH_CLUSTERS = 1024
_BATCH_MARKER_PREFIX = "_batch-"


@dataclass(frozen=True)
class KeyedTable:
    """A table in which each key's current rows come from the latest batch that wrote that key.

    Every batch writes one part. Every ``fan_in``-th part also compacts the parts written since the previous compaction,
    and likewise at each power of ``fan_in``. This keeps both write and read amplification logarithmic. Part folders
    are reused round-robin, long after they become obsolete, so restarts and retries leave no orphaned copies.

    Parts are sorted by a cluster ID, which lets a lookup skip most row groups. The ID is the hour of the ``time`` key
    column if one is set, and otherwise a hash of the keys.
    """

    path: str
    schema: str
    keys: Sequence[str]
    time: str | None = None
    fan_in: int = 8

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table as of the latest fully written batch."""
        listings = (
            files.list_names(spark, f"{self.path}/{part}")
            for part in files.list_names(spark, self.path)
        )
        batch_ids = (
            int(name.removeprefix(_BATCH_MARKER_PREFIX))
            for names in listings
            for name in names
            if name.startswith(_BATCH_MARKER_PREFIX)
        )
        return self._newest(
            self._scan(spark, self._parts(max(batch_ids, default=-1) + 1))
        )

    def lookup(self, keys_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the latest rows written before ``batch_id`` for the keys in ``keys_df``, which should be cached."""
        if batch_id == 0:
            return empty_table(keys_df.sparkSession, self.schema)
        clusters = keys_df.agg(F.collect_set(self._cluster())).first()[0]
        pruned_df = self._scan(keys_df.sparkSession, self._parts(batch_id)).where(
            F.col("cluster").isin(clusters)
        )
        return self._newest(
            join_with_nulls(
                pruned_df, keys_df.select(*self.keys).distinct(), self.keys, "left_semi"
            )
        )

    def write(self, changes_df: DataFrame, batch_id: int) -> None:
        """Upsert a batch, replacing all rows of each changed key. Must be called for every batch; safe to retry."""
        spark, (output_part, *retained_parts) = changes_df.sparkSession, self._parts(
            batch_id + 1
        )
        if parts_to_compact := [
            part for part in self._parts(batch_id) if part not in retained_parts
        ]:
            changes_df = self._newest(
                self._scan(spark, parts_to_compact).unionByName(
                    self._stamped(changes_df, batch_id)
                )
            )
        self._stamped(changes_df, batch_id).sortWithinPartitions(
            "cluster"
        ).write.parquet(output_part, mode="overwrite")
        files.touch(spark, f"{output_part}/{_BATCH_MARKER_PREFIX}{batch_id}")

    def _parts(self, num_batches: int) -> list[str]:
        """Return the paths of the parts that cover the first ``num_batches`` batches, newest first."""
        parts, span = [], 1
        while num_batches:
            while num_batches % (span * self.fan_in) == 0:
                span *= self.fan_in
            parts.append(
                f"{self.path}/part-{span}-{num_batches // span % (2 * self.fan_in)}"
            )
            num_batches -= span
        return parts

    def _scan(self, spark: SparkSession, parts: list[str]) -> DataFrame:
        schema = f"{self.schema}, cluster bigint, batch_id bigint"
        return (
            spark.read.schema(schema).parquet(*parts)
            if parts
            else empty_table(spark, schema)
        )

    def _cluster(self) -> Column:
        return (
            period_index(self.time, SECONDS_PER_HOUR)
            if self.time
            else F.pmod(F.xxhash64(*self.keys), F.lit(_HASH_CLUSTERS))
        )

    def _stamped(self, df: DataFrame, batch_id: int) -> DataFrame:
        return df.withColumns(
            {"cluster": self._cluster(), "batch_id": F.lit(batch_id).cast("long")}
        )

    def _newest(self, versions_df: DataFrame) -> DataFrame:
        version_rank = F.rank().over(
            Window.partitionBy(*self.keys).orderBy(F.desc("batch_id"))
        )
        return (
            versions_df.withColumn("age", version_rank)
            .where("age = 1")
            .drop("age", "cluster", "batch_id")
        )
