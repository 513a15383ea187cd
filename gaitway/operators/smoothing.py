"""Smoothing of noisy activity labels by exact minimum-cost relabelling.

This is a block-parallel Viterbi algorithm. Each stretch (a contiguous sequence of windows) is split into segments of
at most one time block. A segment is solved once for each possible preceding label, giving a 4 x 4 cost matrix. Only
these matrices are chained along the stretch; the optimal boundary labels then select each segment's solution.

An optimal sequence never needs to switch within a run of identical input labels, so segments are solved run by run.
A path is encoded as a string with one digit, the activity level, per step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaitway.config import ACTIVITIES, SESSION_KEY, DEFAULT_WINDOW_SPEC
from gaitway.functions.motion import activity_from_level, activity_level
from gaitway.functions.times import SECONDS_PER_HOUR, MICROS_PER_SECOND, period_index
from gaitway.operators.joins import join_with_nulls
from gaitway.sources.files import checkpointed

_LEVELS = range(len(ACTIVITIES))
_INFINITE_COST = 1 << 60


def smooth_labels(
    windows: DataFrame,
    switch_cost: int = 2,
    slide_seconds: int = DEFAULT_WINDOW_SPEC.slide_seconds,
    block_seconds: int = SECONDS_PER_HOUR,
) -> DataFrame:
    """Relabel each contiguous stretch of windows at minimum cost: 1 per changed label, ``switch_cost`` per switch.

    Returns each window with its ``stretch_start``, the stretch's ``least_cost`` and its ``smoothed_activity``.
    """
    slide_us = slide_seconds * MICROS_PER_SECOND
    solutions = F.transform(
        F.lit(list(_LEVELS)),
        lambda level: _solve_segment(F.col("runs"), level, switch_cost),
    )
    segments_df = checkpointed(
        _split_into_segments(windows, slide_us, block_seconds).withColumn(
            "solutions", solutions
        )
    )
    path = F.col("solutions")[F.col("entry")][F.col("exit")]["path"]
    return (
        join_with_nulls(
            segments_df,
            _chain_segments(segments_df, slide_us),
            ["piece_start", *SESSION_KEY],
        )
        .select(*SESSION_KEY, "stretch_start", "least_cost", "runs", path.alias("path"))
        .select(
            *SESSION_KEY,
            "stretch_start",
            "least_cost",
            "path",
            F.posexplode("runs").alias("place", "run"),
        )
        .select(
            F.explode("run.times").alias("event_timestamp"),
            *SESSION_KEY,
            "run.activity",
            F.timestamp_micros("stretch_start").alias("stretch_start"),
            "least_cost",
            activity_from_level(_level_at(F.col("path"), F.col("place"))).alias(
                "smoothed_activity"
            ),
        )
    )


def _split_into_segments(
    windows: DataFrame, slide_us: int, block_seconds: int
) -> DataFrame:
    """Split stretches at block boundaries into one row per segment, with time-ordered ``runs`` of identical labels."""
    time_us = F.col("time")
    time_window = Window.partitionBy("block", *SESSION_KEY).orderBy(time_us)
    is_contiguous = time_us - F.lag(time_us).over(time_window) <= slide_us
    is_same_label = F.col("activity") == F.lag("activity").over(time_window)
    running_window = time_window.rowsBetween(Window.unboundedPreceding, 0)
    return (
        windows.withColumns(
            {
                "time": F.unix_micros("event_timestamp"),
                "block": period_index("event_timestamp", block_seconds),
            }
        )
        .withColumns(
            {
                "piece_start": F.max(
                    F.when(is_contiguous, None).otherwise(time_us)
                ).over(running_window),
                "run_start": F.max(
                    F.when(is_contiguous & is_same_label, None).otherwise(time_us)
                ).over(running_window),
                "at_edge": F.lag(time_us).over(time_window).isNull()
                | F.lead(time_us).over(time_window).isNull(),
            }
        )
        .groupBy("block", *SESSION_KEY, "piece_start", "run_start", "activity")
        .agg(
            F.collect_list("event_timestamp").alias("times"),
            F.max(time_us).alias("piece_end"),
            F.max("at_edge").alias("at_edge"),
        )
        .groupBy("block", *SESSION_KEY, "piece_start")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("run_start", "activity", "times"))
            ).alias("runs"),
            F.max("piece_end").alias("piece_end"),
            F.max("at_edge").alias("at_edge"),
        )
    )


def _solve_segment(runs: Column, entry_level: Column, switch_cost: int) -> Column:
    """Return the minimum ``(cost, path)`` through ``runs`` for each final label, starting from ``entry_level``."""

    def viterbi_step(states: Column, run: Column) -> Column:
        best_state = F.array_min(states)
        observed_level = activity_level(run["activity"])
        switch_state = _path_struct(
            best_state["cost"] + switch_cost, best_state["path"]
        )
        return F.transform(
            F.transform(states, lambda state: F.least(state, switch_state)),
            lambda state, level: _extend_path(
                state,
                F.when(observed_level == level, 0).otherwise(F.size(run["times"])),
                level,
            ),
        )

    initial_states = F.array(
        *(
            _path_struct(
                F.when(entry_level == level, 0).otherwise(_INFINITE_COST), F.lit("")
            )
            for level in _LEVELS
        )
    )
    return F.aggregate(runs, initial_states, viterbi_step)


def _chain_segments(segments: DataFrame, slide_us: int) -> DataFrame:
    """Return each segment's optimal entry and exit labels, with the start and minimum cost of its stretch.

    Segments in the interior of a block are complete stretches, so only boundary segments need a session-wide sort.
    """

    def viterbi_step(states: Column, segment: Column) -> Column:
        def best_path_to(_: Column, level: Column) -> Column:
            return F.array_min(
                F.zip_with(
                    states,
                    segment["costs"],
                    lambda state, costs: _extend_path(state, costs[level], level),
                )
            )

        return F.transform(states, best_path_to)

    segment_start = F.col("piece_start")
    index = F.col("place")
    segment_window = Window.partitionBy(*SESSION_KEY, "inside_block").orderBy(
        segment_start
    )
    is_contiguous = segment_start - F.lag("piece_end").over(segment_window) <= slide_us
    initial_states = F.array(
        *(_path_struct(F.lit(0), F.lit(str(level))) for level in _LEVELS)
    )
    return (
        segments.withColumns(
            {
                "inside_block": F.when(~F.col("at_edge"), F.col("block")),
                "costs": F.transform("solutions", lambda states: states["cost"]),
            }
        )
        .withColumn(
            "stretch_start",
            F.max(F.when(is_contiguous, None).otherwise(segment_start)).over(
                segment_window
            ),
        )
        .groupBy(*SESSION_KEY, "inside_block", "stretch_start")
        .agg(
            F.sort_array(F.collect_list(F.struct(segment_start, "costs"))).alias(
                "chain"
            )
        )
        .withColumn(
            "best", F.array_min(F.aggregate("chain", initial_states, viterbi_step))
        )
        .select(
            *SESSION_KEY,
            "stretch_start",
            "best",
            F.posexplode("chain.piece_start").alias("place", "piece_start"),
        )
        .select(
            *SESSION_KEY,
            segment_start,
            "stretch_start",
            F.col("best.cost").alias("least_cost"),
            _level_at(F.col("best.path"), index).alias("entry"),
            _level_at(F.col("best.path"), index + 1).alias("exit"),
        )
    )


def _path_struct(cost: Column, path: Column) -> Column:
    return F.struct(cost.cast("long").alias("cost"), path.alias("path"))


def _extend_path(state: Column, cost: Column, level: Column) -> Column:
    return _path_struct(
        state["cost"] + cost, F.concat(state["path"], level.cast("string"))
    )


def _level_at(path: Column, index: Column) -> Column:
    return F.substring(path, index + 1, 1).cast("int")
