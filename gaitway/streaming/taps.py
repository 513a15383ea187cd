"""Debug taps that expose the intermediate stages of streaming detection.

Each tap is a separate query with its own checkpoint, so it can be started and stopped while detection runs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gaitway.config import DEFAULT_WINDOW_SPEC, WindowSpec
from gaitway.operators.records import decode_readings, inspect_records
from gaitway.operators.samples import filter_sensor, with_time_and_magnitude
from gaitway.schemas import READING_COLUMNS
from gaitway.sources.sinks import PreviewSink, RevisionSink, Sink, TableSink
from gaitway.sources.tables import read_table
from gaitway.streaming.detection import read_running_means, running_means
from gaitway.streaming.running import start

# Pipeline stages in order, each mapped to the output column that the next stage requires.
STAGES = {
    "raw": "value_text",
    "filtered": "time_ns",
    "magnitude": "magnitude",
    "windowed": "avg_magnitude",
}


def stage_rows(
    records: DataFrame, stage: str, spec: WindowSpec = DEFAULT_WINDOW_SPEC
) -> DataFrame:
    """Return the detection pipeline's intermediate output at one of the :data:`STAGES`."""
    if stage not in STAGES:
        raise ValueError(f"unknown stage {stage!r}; choose from {', '.join(STAGES)}")
    if stage == "raw":
        return inspect_records(records)
    filtered_df = filter_sensor(decode_readings(records)).select(
        "partition_id", "log_offset", *READING_COLUMNS
    )
    if stage == "filtered":
        return filtered_df
    return (
        with_time_and_magnitude(filtered_df)
        if stage == "magnitude"
        else running_means(filtered_df, spec)
    )


def start_tap(
    records: DataFrame,
    stage: str,
    folder: str,
    checkpoint: str,
    spec: WindowSpec = DEFAULT_WINDOW_SPEC,
    interval: str | None = None,
) -> StreamingQuery:
    """Write a stage's full, untruncated output to ``folder/<stage>``."""
    sink = (RevisionSink if stage == "windowed" else TableSink)(f"{folder}/{stage}")
    return _start_tap(records, stage, sink, f"{checkpoint}/{stage}", spec, interval)


def start_preview(
    records: DataFrame,
    stage: str,
    rows: int,
    checkpoint: str,
    spec: WindowSpec = DEFAULT_WINDOW_SPEC,
    interval: str | None = None,
) -> StreamingQuery:
    """Print the first rows of each batch of a stage, using a separate checkpoint so tap offsets are unaffected."""
    return _start_tap(
        records,
        stage,
        PreviewSink(rows),
        f"{checkpoint}/{stage}-preview",
        spec,
        interval,
    )


def tap_totals(
    spark: SparkSession, folder: str, stages: tuple[str, ...] = tuple(STAGES)
) -> DataFrame:
    """Return each tapped stage's row count and the non-null count of the column that the next stage requires."""

    def count_stage_rows(stage: str) -> DataFrame:
        if stage == "windowed":
            df = read_running_means(spark, f"{folder}/{stage}")
        else:
            df = read_table(
                spark,
                f"{folder}/{stage}",
                "value_text string, time_ns bigint, magnitude double",
            )
        counts = (
            F.count("*").alias("row_count"),
            F.count(STAGES[stage]).alias("valued_count"),
        )
        return df.agg(F.lit(stage).alias("stage"), *counts)

    return reduce(lambda left, right: left.union(right), map(count_stage_rows, stages))


def _start_tap(
    records: DataFrame,
    stage: str,
    sink: Sink,
    checkpoint: str,
    spec: WindowSpec,
    interval: str | None,
) -> StreamingQuery:
    state_name = spec.name if stage == "windowed" else None
    return start(
        stage_rows(records, stage, spec), sink, checkpoint, interval, state_name
    )
