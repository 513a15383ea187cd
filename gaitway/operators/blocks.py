"""Skew-resistant ordered computations over series of any length.

``Window.partitionBy(session)`` sorts a whole session in one task, and one session can make up a large part of a table.
These operators split each series into ordered blocks and process the blocks in parallel. Cross-block context comes
either from rows replicated from adjacent blocks or from a summary of one or two rows per block.
Results never depend on the block size.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gaitway.functions.numbers import floor_div
from gaitway.operators.joins import join_with_nulls

# Columns added by `split_into_blocks`.
BLOCK = "_block"
OFFSET = "_offset"
OWNED = "_owned"

# Output name -> (aggregate, input). The aggregate must be able to merge its own partial results, like sum, min and max.
Measures = Mapping[str, tuple[Callable[[Column | str], Column], Column]]


def split_into_blocks(
    df: DataFrame,
    position: Column,
    block_size: int,
    look_back: int = 0,
    look_ahead: int = 0,
) -> DataFrame:
    """Assign rows to blocks by integer ``position``, replicating rows near a boundary into the adjacent block.

    Each row's block then contains all rows up to ``look_back`` before it and ``look_ahead`` after it.
    ``OFFSET`` is the position relative to the block start, and ``OWNED`` is false for replicated rows.
    """
    block_size = max(block_size, look_back, look_ahead)
    offset = F.pmod(position, F.lit(block_size))
    shifts = F.array(
        F.lit(0),
        F.when(offset >= block_size - look_back, 1),
        F.when(offset < look_ahead, -1),
    )
    shift = F.col("_shift").cast("long")
    return (
        df.withColumn("_shift", F.explode(shifts))
        .where(shift.isNotNull())
        .withColumns(
            {
                BLOCK: floor_div(position, block_size) + shift,
                OFFSET: offset - shift * block_size,
                OWNED: shift == 0,
            }
        )
        .drop("_shift")
    )


def block_window(keys: Sequence[str], *tie_breakers: Column | str) -> WindowSpec:
    """Return an ordered window over each block produced by :func:`split_into_blocks`."""
    return Window.partitionBy(BLOCK, *keys).orderBy(OFFSET, *tie_breakers)


def add_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Column,
    block: Column,
    measures: Measures,
    descending: bool = False,
) -> DataFrame:
    """Add the ``measures`` aggregated over all preceding rows in each row's series; null for the first row.

    ``order`` must be unique within a series, and ``block`` must be non-decreasing in ``order``. Each block gets an
    extra leading row that holds the aggregates of all preceding blocks.
    """
    direction = F.desc if descending else F.asc
    inputs = {name: value for name, (_, value) in measures.items()}
    blocked_df = df.withColumns(
        {BLOCK: block, OFFSET: order, OWNED: F.lit(True), **inputs}
    )

    def aggregate_preceding(window: WindowSpec) -> dict[str, Column]:
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        return {
            name: agg_fn(name).over(preceding_window)
            for name, (agg_fn, _) in measures.items()
        }

    prefix_aggregates = (
        blocked_df.groupBy(BLOCK, *keys)
        .agg(*_merge_aggregates(measures))
        .withColumns(
            {
                OWNED: F.lit(False),
                **aggregate_preceding(
                    Window.partitionBy(*keys).orderBy(direction(BLOCK))
                ),
            }
        )
    )
    return (
        blocked_df.unionByName(prefix_aggregates, allowMissingColumns=True)
        .withColumns(
            aggregate_preceding(
                Window.partitionBy(BLOCK, *keys).orderBy(OWNED, direction(OFFSET))
            )
        )
        .where(OWNED)
        .drop(BLOCK, OFFSET, OWNED)
    )


def with_totals(
    df: DataFrame, keys: Sequence[str], block: Column, measures: Measures
) -> DataFrame:
    """Add the ``measures`` aggregated over each row's whole series. ``block`` is any expression that splits a series.

    The block is part of the join key, so joining the totals back does not shuffle a whole series to one task either.
    """
    blocked_df = df.withColumn(BLOCK, block)
    totals = (
        blocked_df.groupBy(BLOCK, *keys)
        .agg(*(agg_fn(value).alias(name) for name, (agg_fn, value) in measures.items()))
        .withColumns(
            {
                name: agg_fn(name).over(Window.partitionBy(*keys))
                for name, (agg_fn, _) in measures.items()
            }
        )
    )
    return join_with_nulls(blocked_df, totals, [BLOCK, *keys]).drop(BLOCK)


def find_runs(
    df: DataFrame,
    keys: Sequence[str],
    position: Column,
    block_size: int,
    same: Sequence[str] = (),
    max_gap: int | None = None,
    min_length: int = 1,
    measures: Measures | None = None,
) -> DataFrame:
    """Group consecutive rows that match on the ``same`` columns and are at most ``max_gap`` apart (gaps and islands).

    ``position`` is an integer that is unique within a series. Returns one row per run of at least ``min_length``
    rows: the keys, the ``same`` columns, ``first_position``, ``last_position``, ``run_length`` and the measures.
    Runs are computed per block; only each block's first and last partial runs are then merged across blocks.
    """
    measures = {
        "first_position": (F.min, position),
        "last_position": (F.max, position),
        "run_length": (F.sum, F.lit(1)),
        **(measures or {}),
    }

    def continues_run(window: WindowSpec) -> Column:
        previous_end = F.lag("last_position").over(window)
        conditions = [
            previous_end.isNotNull(),
            *(F.col(name).eqNullSafe(F.lag(name).over(window)) for name in same),
        ]
        if max_gap is not None:
            conditions.append(F.try_subtract("first_position", previous_end) <= max_gap)
        return reduce(and_, conditions)

    def assign_run_id(window: WindowSpec, is_continuation: Column) -> Column:
        return F.sum(F.when(is_continuation, 0).otherwise(1)).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )

    per_block_window = Window.partitionBy(BLOCK, *keys).orderBy("first_position")
    is_block_start = F.col("_opens")
    is_block_end = F.col("_closes")
    inputs = {name: value for name, (_, value) in measures.items()}
    blocked_df = df.withColumns(
        {BLOCK: floor_div(position, block_size), **inputs}
    ).withColumns(
        {
            "_opens": F.lag(BLOCK).over(per_block_window).isNull(),
            "_closes": F.lead(BLOCK).over(per_block_window).isNull(),
            "_continues": continues_run(per_block_window),
            "_repeated": reduce(
                and_,
                (F.col(n).eqNullSafe(F.lead(n).over(per_block_window)) for n in same),
                F.lit(True),
            ),
        }
    )
    if min_length > 1:
        # When most rows differ from both neighbours, filtering them out early avoids nearly all of the aggregation.
        blocked_df = blocked_df.where(
            is_block_start | is_block_end | F.col("_continues") | F.col("_repeated")
        )
    partial_runs = (
        blocked_df.withColumn(
            "_piece", assign_run_id(per_block_window, F.col("_continues"))
        )
        .groupBy(BLOCK, *keys, "_piece", *same)
        .agg(
            F.max(is_block_start).alias("_opens"),
            F.max(is_block_end).alias("_closes"),
            *_merge_aggregates(measures),
        )
    )

    per_series_window = Window.partitionBy(*keys, "_inside_block").orderBy(
        "first_position"
    )
    meets_min_length = F.col("run_length") >= min_length
    return (
        partial_runs.where(is_block_start | is_block_end | meets_min_length)
        .withColumn(
            "_inside_block", F.when(~(is_block_start | is_block_end), F.col(BLOCK))
        )
        .withColumn(
            "_run",
            assign_run_id(
                per_series_window, is_block_start & continues_run(per_series_window)
            ),
        )
        .groupBy(*keys, "_inside_block", "_run", *same)
        .agg(*_merge_aggregates(measures))
        .where(meets_min_length)
        .drop("_inside_block", "_run")
    )


def _merge_aggregates(measures: Measures) -> list[Column]:
    return [agg_fn(name).alias(name) for name, (agg_fn, _) in measures.items()]
