"""Staging tables in the cluster's shared folder, used to truncate lineage and survive executor loss."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from gaitway.session import settings
from gaitway.sources.files import ScratchFolder, create_run_folder, shared_folder

Stage = Callable[[DataFrame], DataFrame]

_STAGING_SPARK_CONF = {
    # Shuffle files are not read again once a table is written, so clean them up to limit disk usage to one step.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Split skewed partitions in every join, even if the next operator then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


@contextmanager
def workspace(spark: SparkSession, job: str) -> Iterator[Stage]:
    """Yield a function that materializes a DataFrame as a staging table. The tables are deleted on exit."""
    folder = ScratchFolder(spark, shared_folder(spark), job)
    try:
        yield lambda df: _write_and_reload(df, f"{folder.path}/{uuid.uuid4().hex}")
    finally:
        folder.discard()


def materialize(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a persistent table in the shared folder and return a DataFrame that reads from it."""
    return _write_and_reload(df, f"{create_run_folder(df.sparkSession, job)}/rows")


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    with settings(df.sparkSession, _STAGING_SPARK_CONF):
        # These tables are mostly hashes, which do not benefit from dictionary encoding.
        df.write.option("parquet.enable.dictionary", "false").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
