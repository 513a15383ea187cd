"""Evaluate activity detection against the bouts that wearers have marked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaitway.config import SESSION_KEY, DEFAULT_WINDOW_SPEC
from gaitway.functions.numbers import floor_div
from gaitway.functions.times import MICROS_PER_SECOND, SECONDS_PER_MINUTE
from gaitway.operators.blocks import (
    BLOCK,
    OFFSET,
    OWNED,
    split_into_blocks,
    block_window,
)

_BOUT_KEY = ("mark_id", *SESSION_KEY, "marked_activity")


def bout_recognition(
    windows: DataFrame,
    marks: DataFrame,
    slide_seconds: int = DEFAULT_WINDOW_SPEC.slide_seconds,
    block_seconds: int = 10 * SECONDS_PER_MINUTE,
    blocks_per_period: int = 144,
) -> DataFrame:
    """Return the window, hit and fragment counts and the time to the first hit for each complete mark.

    A bout covers the windows in its session that end in ``(started_at, ended_at]``. A hit is a window with the marked
    label, and a fragment is a run of consecutive hits. Windows are collected into one row per time block, and each
    bout is exploded into the periods (groups of blocks) that it overlaps. The range join therefore compares a bout
    only with nearby blocks, regardless of session length, and stays cheap even for a mark left open for years.
    """
    slide_us = slide_seconds * MICROS_PER_SECOND
    block_us = block_seconds * MICROS_PER_SECOND
    window_end_us = F.unix_micros("event_timestamp")
    activity = F.col("activity")
    previous = F.lag(F.struct(OFFSET, activity)).over(block_window(SESSION_KEY))
    continues_run = (
        (previous[OFFSET] == F.col(OFFSET) - slide_us)
        & (previous["activity"] == activity)
    ).eqNullSafe(True)
    blocks = (
        split_into_blocks(windows, window_end_us, block_us, look_back=slide_us)
        .withColumn(
            "window",
            F.struct(
                window_end_us.alias("end"), activity, continues_run.alias("repeats")
            ),
        )
        .where(OWNED)
        .groupBy(BLOCK, *SESSION_KEY)
        .agg(F.collect_list("window").alias("windows"))
        .withColumn("period", floor_div(F.col(BLOCK), blocks_per_period))
    )

    start_us = F.unix_micros("started_at")
    end_us = F.unix_micros("ended_at")
    first_block = floor_div(start_us, block_us)
    last_block = floor_div(end_us, block_us)
    periods = F.explode(
        F.sequence(
            floor_div(first_block, blocks_per_period),
            floor_div(last_block, blocks_per_period),
        )
    )
    bouts = (
        marks.dropna(subset=list(_BOUT_KEY))
        .where(end_us > start_us)
        .withColumn("period", periods)
        .alias("bout")
    )
    join_conditions = [
        F.col(f"bout.{key}") == F.col(f"block.{key}")
        for key in ("period", *SESSION_KEY)
    ]
    fragment_starts = F.filter(
        "hits", lambda hit: ~hit["repeats"] | (hit["end"] - slide_us <= start_us)
    )
    arrays_to_count = {
        "window_count": F.col("inside"),
        "hit_count": F.col("hits"),
        "fragment_count": fragment_starts,
    }
    return (
        bouts.join(
            blocks.alias("block"),
            [*join_conditions, F.col(BLOCK).between(first_block, last_block)],
            "left",
        )
        .select(
            "bout.*",
            F.filter(
                "windows", lambda window: window["end"].between(start_us + 1, end_us)
            ).alias("inside"),
        )
        .withColumn(
            "hits",
            F.filter(
                "inside", lambda window: window["activity"] == F.col("marked_activity")
            ),
        )
        .groupBy(*_BOUT_KEY)
        .agg(
            *(
                F.coalesce(F.sum(F.array_size(array)), F.lit(0)).alias(name)
                for name, array in arrays_to_count.items()
            ),
            floor_div(F.min(F.array_min("hits.end") - start_us), 1000).alias(
                "onset_ms"
            ),
        )
    )
