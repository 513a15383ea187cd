"""Handle deletion requests by copying all stored tables and logs without the specified devices' data."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaitway.operators.erasure import (
    ERASED,
    flag_records,
    flag_typed_rows,
    find_device_sessions,
)
from gaitway.sources import files
from gaitway.sources.tables import cached, replace_table, literal_table, table_path

# Tables in a data directory that may contain device data.
PERSONAL_DATA_TABLES = (
    "envelopes",
    "positional_envelopes",
    "sensor_topic",
    "readings",
    "activity_marks",
    "activity_topic",
    "activities",
    "trial_readings",
    "trial_reports",
)

# Columns that store raw payloads.
_RAW_COLUMNS = ("body", "record_value", "raw_value")
_REPORT_SCHEMA = (
    "table_name string, row_count bigint, erased_count bigint, kept_count bigint"
)


def erase_devices(
    spark: SparkSession,
    table_paths: Mapping[str, str],
    target: str,
    device_ids: Iterable[str],
) -> DataFrame:
    """Copy each table (name -> path) to the ``target`` directory without the devices' data, and return row counts.

    Typed rows are removed if they belong to a listed device, or have no device id but belong to a session that any
    of the tables links to one. Raw records are removed if they contain a listed id, even in a malformed payload.
    All other rows are unchanged. Each copy is verified before it is published, and the counts are saved to the
    ``erasure_report`` table. The sources are not modified, so an interrupted run is safe to retry.
    """
    ids_to_erase = frozenset(device_ids)
    if "" in ids_to_erase:
        raise ValueError("an empty device id would match every record")
    for path in table_paths.values():
        files.require_disjoint_paths(spark, path, target)
    source_dfs = {name: spark.read.parquet(path) for name, path in table_paths.items()}
    devices = spark.createDataFrame(
        pa.table({"device_id": pa.array(sorted(ids_to_erase), pa.string())})
    )
    typed_dfs = [df for df in source_dfs.values() if "device_id" in df.columns]
    sessions = (
        files.checkpointed(find_device_sessions(typed_dfs, devices))
        if typed_dfs
        else None
    )
    broadcast_ids = spark.sparkContext.broadcast(ids_to_erase)

    def drop_device_rows(df: DataFrame) -> DataFrame:
        for column in set(_RAW_COLUMNS) & set(df.columns):
            df = (
                flag_records(df, column, broadcast_ids)
                .where(~F.col(ERASED))
                .drop(ERASED)
            )
        if "device_id" in df.columns:
            df = (
                flag_typed_rows(df, devices, sessions)
                .where(~F.col(ERASED))
                .drop(ERASED)
            )
        return df

    report_rows = []
    for name, df in source_dfs.items():
        with cached(drop_device_rows(df)) as cleaned_df:
            source_count, kept_count = df.count(), cleaned_df.count()
            if missed_count := kept_count - drop_device_rows(cleaned_df).count():
                raise RuntimeError(
                    f"{missed_count} rows to erase remain in the copy of {name}; it is not published"
                )
            replace_table(
                cleaned_df,
                table_path(target, name),
                "event_date" if "event_date" in cleaned_df.columns else None,
            )
        report_rows.append((name, source_count, source_count - kept_count, kept_count))
    return replace_table(
        literal_table(spark, report_rows, _REPORT_SCHEMA),
        table_path(target, "erasure_report"),
    )
