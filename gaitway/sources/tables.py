"""Batch reads, streaming reads and idempotent writes for Parquet tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gaitway.session import get_unset_defaults, settings
from gaitway.sources import files

_SUCCESS_MARKER = "_SUCCESS"
_PUBLISHED = "_PUBLISHED"
_PENDING = "_pending"
_STREAMED_MARKER = "_streamed"
_ADAPTIVE_CACHE_SETTINGS = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in ``data_dir``, which may be a single Parquet file or a folder of them."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """Read a Parquet table with an explicit schema."""
    return spark.read.schema(schema).parquet(path)


def read_dates(
    spark: SparkSession, path: str, schema: str, start_date: date, end_date: date
) -> DataFrame:
    """Read the ``event_date`` partitions in an inclusive range. A table without dates is read in full."""
    event_date = F.col("event_date")
    df = read_table(spark, path, f"{schema}, event_date date")
    return df.where(
        event_date.between(start_date, end_date) | event_date.isNull()
    ).drop("event_date")


def read_partitions(
    spark: SparkSession,
    path: str,
    schema: StructType,
    partition_col: str,
    values: Sequence[object],
) -> DataFrame | None:
    """Read the given date or integer partitions without listing the others. Return ``None`` if none of them exist."""
    partition_paths = [f"{path}/{partition_col}={value}" for value in values]
    existing_paths = [
        folder for folder in partition_paths if files.contains_files(spark, folder)
    ]
    return (
        spark.read.schema(schema).option("basePath", path).parquet(*existing_paths)
        if existing_paths
        else None
    )


def empty_table(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Create an empty DataFrame. ``limit(0)`` tells the optimizer it is empty, so no tasks are planned for it.

    Avoids ``createDataFrame``, which would make its session (such as a micro-batch's private one) active process-wide.
    """
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(0)
        .select(
            *(F.lit(None).cast(field.dataType).alias(field.name) for field in fields)
        )
        .limit(0)
    )


def literal_table(
    spark: SparkSession, rows: Sequence[Sequence[object]], schema: str
) -> DataFrame:
    """Build a small DataFrame, such as model parameters, from literals so that no Python worker is needed."""
    structs = (
        F.struct(*map(F.lit, row)).cast(StructType.fromDDL(schema)) for row in rows
    )
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*structs)))


def stream_table(
    spark: SparkSession, path: str, schema: str, max_batch_bytes: int | None = None
) -> DataFrame:
    """Stream a table's existing and new files. A batch reads all new files unless ``max_batch_bytes`` is set."""
    return stream_files(spark, path, "parquet", schema, max_batch_bytes)


def stream_dated_table(
    spark: SparkSession, path: str, schema: str, max_batch_bytes: int | None = None
) -> DataFrame:
    """Like :func:`stream_table`, for a table partitioned by ``event_date``, even if it is still empty."""
    return stream_table(
        spark, path, f"{schema}, event_date date", max_batch_bytes
    ).drop("event_date")


def stream_files(
    spark: SparkSession,
    path: str,
    file_format: str,
    schema: str,
    max_batch_bytes: int | None,
    **options: object,
) -> DataFrame:
    """Like :func:`stream_table`, for any file format that Spark supports."""
    reader = spark.readStream.format(file_format).schema(schema).options(**options)
    if max_batch_bytes is not None:
        reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
    if files.is_file(spark, path):
        # The file source accepts a directory or a glob pattern, but not a plain file path.
        parent, separator, filename = path.rpartition("/")
        path = f"{parent}{separator}{{{filename}}}"
    return reader.load(path)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the path has the success marker of a completed batch write."""
    return files.exists(spark, f"{path}/{_SUCCESS_MARKER}")


def mark_complete(spark: SparkSession, path: str) -> None:
    """Write the success marker that :func:`is_complete` checks, since some output committers do not create one."""
    files.touch(spark, f"{path}/{_SUCCESS_MARKER}")


def mark_streamed(spark: SparkSession, path: str) -> None:
    """Mark streaming output that bypasses Spark's file sink, so that :func:`require_batch_table` rejects it."""
    files.make_folder(spark, f"{path}/{_STREAMED_MARKER}")


def require_batch_table(spark: SparkSession, path: str) -> None:
    """Raise if a stream writes to the table, since the stream or its readers would ignore rows from other writers."""
    if files.exists(spark, f"{path}/_spark_metadata") or files.exists(
        spark, f"{path}/{_STREAMED_MARKER}"
    ):
        raise ValueError(
            f"{path} is written by a stream, so a batch job needs a target of its own"
        )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame within the context. Lineage is preserved, so blocks lost with an executor are recomputed."""
    with settings(
        rows.sparkSession,
        get_unset_defaults(rows.sparkSession, _ADAPTIVE_CACHE_SETTINGS),
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def replace_table(
    rows: DataFrame, path: str, partition_col: str | None = None, laid_out: bool = False
) -> DataFrame:
    """Overwrite a table and read it back. Raise if the path contains anything but a previous version of the table.

    Set ``laid_out`` to skip the shuffle when the rows are already distributed by the partition column.
    """
    require_batch_table(rows.sparkSession, path)
    allowed_prefixes = ("_", ".", f"{partition_col}=" if partition_col else "part-")
    unexpected = [
        name
        for name in files.list_names(rows.sparkSession, path)
        if not name.startswith(allowed_prefixes)
    ]
    if unexpected:
        raise ValueError(
            f"{path} is not an earlier version of this table: it holds {unexpected[0]}"
        )
    writer = (
        _partitioned_writer(rows, partition_col)
        if partition_col and not laid_out
        else rows.write
    )
    writer.option("partitionOverwriteMode", "static").parquet(
        path, mode="overwrite", partitionBy=partition_col
    )
    mark_complete(rows.sparkSession, path)
    return read_table(rows.sparkSession, path, rows.schema)


def replace_partitions(rows: DataFrame, path: str, partition_col: str) -> DataFrame:
    """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite) and return the full table."""
    require_batch_table(rows.sparkSession, path)
    _partitioned_writer(rows, partition_col).option(
        "partitionOverwriteMode", "dynamic"
    ).parquet(path, mode="overwrite")
    return read_table(rows.sparkSession, path, rows.schema)


def merge_into(
    changes_df: DataFrame,
    path: str,
    partition_col: str,
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    affected_partitions: Sequence[object] | None = None,
) -> None:
    """Rewrite the affected partitions as ``merge_fn(existing_df, changes_df)``. Not safe for concurrent writers.

    The new partitions are fully staged before any existing one is overwritten. If a run fails during the overwrite,
    the next merge first completes it from the staged copy, so no rows are lost. ``merge_fn`` must be idempotent when
    the same changes are applied twice. Partition values must be non-null dates or integers; pass
    ``affected_partitions`` if they are already known.
    """
    spark = changes_df.sparkSession
    schema = changes_df.schema
    require_batch_table(spark, path)
    pending_dir = f"{path}/{_PENDING}"

    def publish(staging_path: str) -> None:
        writer = read_table(spark, staging_path, schema).write.partitionBy(
            partition_col
        )
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            path, mode="overwrite"
        )
        files.touch(spark, f"{staging_path}/{_PUBLISHED}")

    for name in files.list_names(spark, pending_dir):
        if is_complete(spark, f"{pending_dir}/{name}") and not files.exists(
            spark, f"{pending_dir}/{name}/{_PUBLISHED}"
        ):
            publish(f"{pending_dir}/{name}")

    if affected_partitions is None:
        affected_partitions = changes_df.agg(F.collect_set(partition_col)).first()[0]
    existing_df = read_partitions(
        spark, path, schema, partition_col, affected_partitions
    )
    if existing_df is None:
        # No existing data is overwritten, so a failure cannot lose rows and staging is unnecessary.
        replace_partitions(
            merge_fn(empty_table(spark, schema), changes_df), path, partition_col
        )
        return
    staging = files.ScratchFolder(spark, pending_dir, "merge")
    _partitioned_writer(merge_fn(existing_df, changes_df), partition_col).parquet(
        staging.path, mode="append"
    )
    mark_complete(spark, staging.path)
    publish(staging.path)
    staging.discard()


def _partitioned_writer(rows: DataFrame, partition_col: str) -> DataFrameWriter:
    """Return a partitioned writer. Rebalancing splits large partitions across tasks and writes one file per small one."""
    return rows.hint("rebalance", partition_col).write.partitionBy(partition_col)
