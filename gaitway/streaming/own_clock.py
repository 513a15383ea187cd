"""Streaming activity detection with per-device watermarks.

Spark keeps one watermark per query, so a single device whose clock runs ahead makes every other device's readings
late. This module stores the open windows as state and derives each device's watermark from its latest reading.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaitway.config import (
    SESSION_KEY,
    DEFAULT_BANDS,
    DEFAULT_WINDOW_SPEC,
    WINDOW_KEY,
    Bands,
    WindowSpec,
)
from gaitway.functions.times import SECONDS_PER_HOUR, period_index, add_seconds
from gaitway.operators.blocks import with_totals
from gaitway.operators.detection import label_windows
from gaitway.operators.samples import timed_acceleration
from gaitway.operators.windows import mean_of_totals, merged_totals, window_totals
from gaitway.schemas import LABELLED_WINDOWS


@dataclass(frozen=True)
class DeviceWatermarkDetection:
    """Emits a window once its device's maximum event time reaches the window end plus the allowed delay."""

    spec: WindowSpec = DEFAULT_WINDOW_SPEC
    bands: Bands = DEFAULT_BANDS

    state_schema = (
        "event_timestamp timestamp, session_id string, device_id string, "
        "reading_count bigint, magnitude_count bigint, magnitude_sum double, newest timestamp"
    )
    state_keys = ("device_id",)
    output_schema = LABELLED_WINDOWS

    def __post_init__(self) -> None:
        if self.spec.keys != SESSION_KEY:
            raise ValueError(
                "detection by each device's clock keeps windows per session and device"
            )

    @property
    def name(self) -> str:
        return f"own-clock-{self.spec.name}-after-{self.spec.delay_seconds}s"

    def summarise(self, batch_df: DataFrame) -> DataFrame:
        return window_totals(timed_acceleration(batch_df), self.spec)

    def advance(self, summary_df: DataFrame, state_df: DataFrame) -> DataFrame:
        """Merge the batch into the open windows, dropping late data and flagging windows that are now ``closed``.

        A device's latest reading always falls in an open window, so the state holds its maximum event time.
        """
        df = summary_df.withColumn("carried", F.lit(False)).unionByName(
            state_df.withColumn("carried", F.lit(True))
        )
        latest_time = F.col("newest")
        max_event_times = {
            "before": (F.max, F.when(F.col("carried"), latest_time)),
            "after": (F.max, latest_time),
        }
        return (
            with_totals(
                df,
                ["device_id"],
                period_index("event_timestamp", SECONDS_PER_HOUR),
                max_event_times,
            )
            .where(F.col("carried") | ~self._closed_by("before"))
            .groupBy(*WINDOW_KEY)
            .agg(
                *merged_totals(),
                F.max("newest").alias("newest"),
                F.max(self._closed_by("after")).alias("closed"),
            )
        )

    def output(self, updated_df: DataFrame) -> DataFrame:
        means_df = updated_df.where("closed").select(
            *WINDOW_KEY, mean_of_totals().alias("avg_magnitude")
        )
        return label_windows(means_df, self.bands)

    def next_state(self, updated_df: DataFrame, state_df: DataFrame) -> DataFrame:
        return updated_df.where(~F.col("closed")).select(*state_df.columns)

    def _closed_by(self, max_time_col: str) -> Column:
        return F.coalesce(
            F.col(max_time_col)
            >= add_seconds("event_timestamp", self.spec.delay_seconds),
            F.lit(False),
        )
