"""Incrementally update an activity table from daily loads, handling late-arriving readings of any age."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaitway import schemas
from gaitway.config import DEFAULT_BANDS, DEFAULT_WINDOW_SPEC, WINDOW_KEY, Bands
from gaitway.functions.times import end_of_day, utc_date
from gaitway.operators.detection import label_windows
from gaitway.operators.samples import timed_acceleration
from gaitway.operators.windows import mean_of_totals, window_totals
from gaitway.sources import files
from gaitway.sources.tables import merge_into, read_table, replace_table

_TOTAL_COLUMNS = ("reading_count", "magnitude_count", "magnitude_sum")
_TABLE_SCHEMA = (
    f"{schemas.LABELLED_WINDOWS}, reading_count bigint, first_load date, last_load date, "
    "magnitude_count bigint, magnitude_sum double, event_date date"
)


def merge_loads(
    spark: SparkSession,
    source: str,
    target: str,
    bands: Bands = DEFAULT_BANDS,
    through: date | None = None,
) -> DataFrame:
    """Merge the raw table's pending loads into ``target``, oldest first, and return the table.

    A load contains the readings for one UTC arrival date and must be complete before it is applied; ``through`` is
    the last load date to include. Windows store running totals, so a load updates them without rereading earlier
    loads, and only the affected date partitions are rewritten. An interrupted run resumes from the unfinished load.
    """
    files.require_disjoint_paths(spark, source, target)
    marker_dir = f"{target}/_loads"
    files.make_folder(spark, marker_dir)
    completed_loads = files.list_names(spark, marker_dir)

    readings = read_table(spark, source, schemas.READINGS)
    if completed_loads:
        readings = readings.where(
            F.col("received_at") >= end_of_day(date.fromisoformat(completed_loads[-1]))
        )
    if through is not None:
        readings = readings.where(F.col("received_at") < end_of_day(through))
    samples = timed_acceleration(readings).withColumn("load", utc_date("received_at"))
    totals = window_totals(samples, DEFAULT_WINDOW_SPEC, "load").drop("newest")

    # Stage the totals so that all pending loads share a single source scan.
    staging_dir = files.ScratchFolder(spark, files.shared_folder(spark), "loads")
    staged_df = replace_table(
        totals.withColumn("event_date", utc_date("event_timestamp")),
        staging_dir.path,
        "load",
    )
    for load_date, affected_dates in sorted(
        staged_df.groupBy("load").agg(F.collect_set("event_date")).collect()
    ):
        apply_load(
            staged_df.where(F.col("load") == load_date),
            load_date,
            target,
            bands,
            affected_dates,
        )
        files.make_folder(spark, f"{marker_dir}/{load_date.isoformat()}")
    staging_dir.discard()
    return read_table(spark, target, _TABLE_SCHEMA)


def apply_load(
    totals: DataFrame,
    load_date: date,
    target: str,
    bands: Bands = DEFAULT_BANDS,
    affected_dates: list[date] | None = None,
) -> None:
    """Idempotently merge one load's window totals into the table. Windows that already include it are unchanged."""

    def label_totals(df: DataFrame) -> DataFrame:
        means = df.select(
            *WINDOW_KEY,
            mean_of_totals().alias("avg_magnitude"),
            *_TOTAL_COLUMNS,
            "first_load",
            "last_load",
            utc_date("event_timestamp").alias("event_date"),
        )
        return label_windows(means, bands)

    def merge_total(column: str) -> Column:
        existing_total = F.sum(F.when(F.col("has_load"), F.col(column)))
        return (
            F.when(F.max("has_load"), existing_total)
            .otherwise(F.sum(column))
            .alias(column)
        )

    def merge_windows(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return label_totals(
            existing_df.withColumn("has_load", F.col("last_load") >= load_date)
            .unionByName(updates_df, allowMissingColumns=True)
            .groupBy(*WINDOW_KEY)
            .agg(
                *map(merge_total, _TOTAL_COLUMNS),
                F.min("first_load").alias("first_load"),
                F.max("last_load").alias("last_load"),
            )
        )

    updates_df = label_totals(
        totals.withColumns(
            {"first_load": F.lit(load_date), "last_load": F.lit(load_date)}
        )
    )
    merge_into(updates_df, target, "event_date", merge_windows, affected_dates)
