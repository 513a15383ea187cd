"""Detect floods: bursts of readings at an abnormally high rate.

Grouping by every column combines duplicates map-side before the shuffle, which floods require. However, it also
spreads each session across all partitions, making every downstream shuffle and file several times larger. Normal
traffic is cheaper to shuffle once, keeping adjacent readings colocated.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaitway.config import SESSION_KEY
from gaitway.functions.numbers import floor_div
from gaitway.functions.times import SECONDS_PER_MINUTE, NANOS_PER_SECOND

_BLOCK_NS = 2 * SECONDS_PER_MINUTE * NANOS_PER_SECOND
_FLOOD_ROWS_PER_SECOND = 1024
_SLOTS = 4096
_ROWS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class FloodStats:
    """The ``flooded`` row predicate and the number of ``tasks`` needed to sort all readings in memory."""

    flooded: Column
    tasks: int


def compute_flood_stats(readings: DataFrame, block: Column | None = None) -> FloodStats:
    """Count a table's readings per session and time ``block`` (two minutes by default) in one pass.

    A block is flooded if its row rate far exceeds a phone's sampling rate; null timestamps count as simultaneous.
    Blocks are hashed into a fixed number of buckets to bound the collected list, so hash collisions with a flooded
    block cause false positives. Duplicate readings are always classified the same way.
    """
    block = floor_div(F.col("time_ns"), _BLOCK_NS) if block is None else block
    bucket = F.pmod(F.xxhash64(block, *SESSION_KEY), F.lit(_SLOTS))
    duration_seconds = (
        F.coalesce(F.max("time_ns") - F.min("time_ns"), F.lit(0)) / NANOS_PER_SECOND + 1
    )
    block_stats = readings.groupBy(bucket.alias("slot"), block, *SESSION_KEY).agg(
        F.count("*").alias("rows"),
        (F.count("*") > _FLOOD_ROWS_PER_SECOND * duration_seconds).alias("dense"),
    )
    row_count, hot_buckets = block_stats.agg(
        F.sum("rows"), F.collect_set(F.when(F.col("dense"), F.col("slot")))
    ).first()
    return FloodStats(
        bucket.isin(hot_buckets) if hot_buckets else F.lit(False),
        (row_count or 0) // _ROWS_PER_TASK + 1,
    )
