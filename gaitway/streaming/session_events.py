"""Activity change events and inactivity alerts derived from a stream of labelled windows.

Both expect batches in ``log_offset`` order. A row is accepted only if its event time is later than that of every
preceding row in its session, which drops duplicate, replayed and out-of-order rows. The state is one row per session.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaitway.config import SESSION_KEY, DEFAULT_WINDOW_SPEC, STATIONARY, WINDOW_KEY
from gaitway.functions.times import SECONDS_PER_HOUR, MICROS_PER_SECOND, period_index
from gaitway.operators.blocks import (
    OFFSET,
    OWNED,
    find_runs,
    add_preceding_aggregates,
    split_into_blocks,
    block_window,
)

_LAST_ACCEPTED = (
    "event_timestamp timestamp, session_id string, device_id string, activity string"
)
_MIN_OFFSET = -(1 << 63)


class _SessionTracker:
    state_keys = SESSION_KEY

    def summarise(self, batch_df: DataFrame) -> DataFrame:
        """Deduplicate windows by keeping the lowest offset, since later duplicates can never be accepted."""
        agg_exprs = (
            F.min("log_offset").alias("log_offset"),
            F.min_by("activity", "log_offset").alias("activity"),
        )
        return batch_df.groupBy(*WINDOW_KEY).agg(*agg_exprs)


@dataclass(frozen=True)
class ActivityChanges(_SessionTracker):
    """Emits a session's first window and each window whose label differs from the previous one."""

    block_seconds: int = SECONDS_PER_HOUR

    name = "activity-changes"
    state_schema = f"{_LAST_ACCEPTED}, since timestamp"
    output_schema = (
        "session_id string, device_id string, event_timestamp timestamp, activity string, "
        "previous_activity string, previous_since timestamp"
    )

    def advance(self, summary_df: DataFrame, state_df: DataFrame) -> DataFrame:
        """Group consecutive windows with the same label into runs. A session's first run may continue from state."""
        run_start = F.coalesce("since", "event_timestamp")
        return find_runs(
            _filter_accepted_rows(summary_df, state_df, self.block_seconds),
            SESSION_KEY,
            F.unix_micros("event_timestamp"),
            self.block_seconds * MICROS_PER_SECOND,
            same=["activity"],
            measures={
                "since": (F.min, run_start),
                "carried": (F.max, F.col("carried")),
            },
        )

    def output(self, updated_df: DataFrame) -> DataFrame:
        aggs = {"previous": (F.max, F.struct("since", "activity"))}
        return (
            add_preceding_aggregates(
                updated_df,
                SESSION_KEY,
                F.col("since"),
                period_index("since", self.block_seconds),
                aggs,
            )
            .where(~F.col("carried"))
            .select(
                *SESSION_KEY,
                F.col("since").alias("event_timestamp"),
                "activity",
                F.col("previous.activity").alias("previous_activity"),
                F.col("previous.since").alias("previous_since"),
            )
        )

    def next_state(self, updated_df: DataFrame, state_df: DataFrame) -> DataFrame:
        return _latest_per_session(
            updated_df.withColumn(
                "event_timestamp", F.timestamp_micros("last_position")
            ),
            state_df,
        )


@dataclass(frozen=True)
class InactivityAlerts(_SessionTracker):
    """Emits one alert when a session has been stationary for ``rest_windows`` consecutive windows."""

    rest_windows: int = 30
    slide_seconds: int = DEFAULT_WINDOW_SPEC.slide_seconds
    block_seconds: int = SECONDS_PER_HOUR

    state_schema = f"{_LAST_ACCEPTED}, rest_start timestamp, rest_length bigint"
    output_schema = "session_id string, device_id string, rest_start timestamp, alert_at timestamp, log_offset bigint"

    @property
    def name(self) -> str:
        return f"rests-of-{self.rest_windows}-every-{self.slide_seconds}s"

    def advance(self, summary_df: DataFrame, state_df: DataFrame) -> DataFrame:
        """Return the accepted rows with the start time and cumulative length of their rest period.

        Each block's lookback is just long enough to detect a rest reaching the alert threshold. Longer rests may be
        undercounted, but their count always stays above the threshold.
        """
        slide = self.slide_seconds * MICROS_PER_SECOND
        is_resting = F.col("activity") == STATIONARY
        frame = (Window.unboundedPreceding, Window.currentRow)
        block_spec = block_window(SESSION_KEY)
        rest_spec = block_window([*SESSION_KEY, "rest"]).rowsBetween(*frame)
        continues_rest = (
            is_resting
            & F.lag(is_resting).over(block_spec)
            & (F.col(OFFSET) - F.lag(OFFSET).over(block_spec) <= slide)
        )
        return (
            split_into_blocks(
                _filter_accepted_rows(summary_df, state_df, self.block_seconds),
                F.unix_micros("event_timestamp"),
                self.block_seconds * MICROS_PER_SECOND,
                look_back=self.rest_windows * slide,
            )
            .withColumn(
                "rest",
                F.sum(F.when(continues_rest, 0).otherwise(1)).over(
                    block_spec.rowsBetween(*frame)
                ),
            )
            .withColumns(
                {
                    "rest_start": F.min(
                        F.coalesce("rest_start", "event_timestamp")
                    ).over(rest_spec),
                    "rest_length": F.sum(
                        F.coalesce("rest_length", is_resting.cast("long"))
                    ).over(rest_spec),
                }
            )
            .where(OWNED)
            .select(*state_df.columns, "log_offset", "carried")
        )

    def output(self, updated_df: DataFrame) -> DataFrame:
        alerts_df = updated_df.where(
            (F.col("rest_length") == self.rest_windows) & ~F.col("carried")
        )
        return alerts_df.select(
            *SESSION_KEY,
            "rest_start",
            F.col("event_timestamp").alias("alert_at"),
            "log_offset",
        )

    def next_state(self, updated_df: DataFrame, state_df: DataFrame) -> DataFrame:
        return _latest_per_session(updated_df, state_df)


def _filter_accepted_rows(
    batch_df: DataFrame, state_df: DataFrame, block_seconds: int
) -> DataFrame:
    """Return the batch's accepted rows plus the preceding state rows (``carried``) of the affected sessions.

    A row is newer than all lower-offset rows if and only if its offset is lower than that of every other row with an
    equal or later event time. The second form can be checked in a single scan in descending event-time order.
    """
    offset = F.col("log_offset")
    carried_df = state_df.withColumns(
        {"log_offset": F.lit(_MIN_OFFSET), "carried": F.lit(True)}
    )
    candidates_df = add_preceding_aggregates(
        batch_df.withColumn("carried", F.lit(False)).unionByName(
            carried_df, allowMissingColumns=True
        ),
        SESSION_KEY,
        F.struct("event_timestamp", "carried"),
        period_index("event_timestamp", block_seconds),
        {"first_of_newer": (F.min, offset)},
        descending=True,
    )
    return candidates_df.where(
        F.col("carried") | F.coalesce(offset < F.col("first_of_newer"), F.lit(True))
    )


def _latest_per_session(df: DataFrame, state_df: DataFrame) -> DataFrame:
    value_cols = [name for name in state_df.columns if name not in SESSION_KEY]
    return (
        df.groupBy(*SESSION_KEY)
        .agg(F.max(F.struct(*value_cols)).alias("newest"))
        .select(*SESSION_KEY, "newest.*")
    )
