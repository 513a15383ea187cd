"""Exact k-nearest-neighbour search for sessions with similar intensity distributions, without a cross join.

Profiles are sorted along a space-filling curve and split into fixed-size leaves, so dense regions and duplicate
profiles only add more leaves. Leaves are grouped into a bounding-box tree. A session's own leaf gives the initial
search radius; the search then descends the tree, one equi-join per level, pruning boxes that cannot improve on it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaitway.config import SESSION_KEY
from gaitway.functions.numbers import floor_div, is_finite, log_bucket
from gaitway.operators.blocks import add_preceding_aggregates
from gaitway.operators.percentiles import exact_percentiles
from gaitway.sources.files import checkpointed

# Maps each profile column to the percentile of the session's window means that it holds.
PROFILE_PERCENTILES = {"p10": 10, "p30": 30, "p50": 50, "p70": 70, "p90": 90}

_MEMBER_COLUMNS = ("number", *SESSION_KEY, *PROFILE_PERCENTILES)
_Z_ORDER_BITS = 12


def intensity_profiles(windows: DataFrame, min_windows: int = 30) -> DataFrame:
    """Compute :data:`PROFILE_PERCENTILES` for sessions with non-null keys and at least ``min_windows`` finite means."""
    valid_df = windows.dropna(subset=list(SESSION_KEY)).where(
        is_finite("avg_magnitude")
    )
    return (
        exact_percentiles(
            valid_df,
            SESSION_KEY,
            "avg_magnitude",
            log_bucket(F.col("avg_magnitude"), 64),
            PROFILE_PERCENTILES,
        )
        .where(F.col("value_count") >= min_windows)
        .select(*SESSION_KEY, *PROFILE_PERCENTILES)
    )


def nearest_sessions(
    profiles: DataFrame, k: int = 5, leaf_size: int = 32, fan_out: int = 64
) -> DataFrame:
    """Return each session's ``k`` nearest neighbours by profile, with their rank (``place``) and distance."""
    leaves_df, leaf_count = _build_leaves(profiles, max(leaf_size, k + 1))
    levels = _build_upper_levels(leaves_df, leaf_count, fan_out)
    child, other = F.col("child"), F.col("other")

    def distance_bound(node: Column, height: int) -> Column:
        """Return an exclusive bound, so duplicates are pruned; the query's own leaf and its ancestors are unbounded."""
        return F.when(
            node == floor_div(F.col("home"), fan_out**height), math.inf
        ).otherwise(F.col("radius"))

    # A session is its own nearest neighbour in its leaf, so the radius must cover k + 1 members.
    radius = F.array_max(
        F.slice(F.sort_array(F.transform("members", _distance_to)), 1, k + 1)
    )
    queries_df = leaves_df.select("node", "members", F.inline("members"))
    queries_df = queries_df.select(
        *_MEMBER_COLUMNS, F.col("node").alias("home"), radius.alias("radius")
    )
    for height, level_df in reversed(list(enumerate(levels))):
        if level_df is levels[-1]:
            # Every search starts at the root, which is a single row with at most `fan_out` bounding boxes.
            expanded_df = queries_df.withColumn(
                "children", level_df.select("children").scalar()
            )
        else:
            expanded_df = queries_df.join(level_df, "node")
        queries_df = (
            expanded_df.withColumn("child", F.explode("children"))
            .where(_distance_to_box(child) < distance_bound(child["node"], height))
            .select(*_MEMBER_COLUMNS, "home", "radius", "child.node")
        )

    return (
        queries_df.join(leaves_df.select("node", "members"), "node")
        .withColumn("other", F.explode("members"))
        .withColumn("distance", _distance_to(other))
        .where(
            (F.col("distance") < distance_bound(F.col("node"), 0))
            & (other["number"] != F.col("number"))
        )
        .select(
            *SESSION_KEY,
            F.row_number()
            .over(Window.partitionBy("number").orderBy("distance", other["number"]))
            .alias("place"),
            *(other[key].alias(f"other_{key}") for key in SESSION_KEY),
            "distance",
        )
        .where(F.col("place") <= k)
    )


def _build_leaves(profiles: DataFrame, leaf_size: int) -> tuple[DataFrame, int]:
    """Return numbered leaves of Z-ordered sessions and the leaf count. The last leaf also holds the remainder."""
    sort_cols = ("curve", *PROFILE_PERCENTILES, *SESSION_KEY)
    sorted_df = checkpointed(
        profiles.withColumn("curve", _z_order_value())
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumns(
            {"part": F.spark_partition_id(), "id": F.monotonically_increasing_id()}
        )
    )
    leaf_count = max(sorted_df.count() // leaf_size, 1)
    point = F.struct(*PROFILE_PERCENTILES)
    leaves_df = (
        add_preceding_aggregates(
            sorted_df, [], F.col("id"), F.col("part"), {"number": (F.sum, F.lit(1))}
        )
        .fillna({"number": 0})
        .groupBy(
            F.least(floor_div(F.col("number"), leaf_size), F.lit(leaf_count - 1)).alias(
                "node"
            )
        )
        .agg(
            F.collect_list(F.struct(*_MEMBER_COLUMNS)).alias("members"),
            *_bounding_box(point, point),
        )
    )
    return checkpointed(leaves_df), leaf_count


def _build_upper_levels(
    leaves: DataFrame, leaf_count: int, fan_out: int
) -> list[DataFrame]:
    """Build the internal tree levels bottom-up. Each node holds the bounding boxes of its ``children``."""
    levels = []
    nodes_df = leaves
    node_count = leaf_count
    while node_count > 1 or not levels:
        nodes_df = nodes_df.groupBy(
            floor_div(F.col("node"), fan_out).alias("node")
        ).agg(
            F.collect_list(F.struct("node", "low", "high")).alias("children"),
            *_bounding_box(F.col("low"), F.col("high")),
        )
        levels.append(nodes_df.select("node", "children"))
        node_count = math.ceil(node_count / fan_out)
    return levels


def _bounding_box(low: Column, high: Column) -> tuple[Column, Column]:
    return (
        F.struct(*(F.min(low[name]).alias(name) for name in PROFILE_PERCENTILES)).alias(
            "low"
        ),
        F.struct(
            *(F.max(high[name]).alias(name) for name in PROFILE_PERCENTILES)
        ).alias("high"),
    )


def _distance_to(member: Column) -> Column:
    return F.sqrt(
        sum((F.col(name) - member[name]) ** 2 for name in PROFILE_PERCENTILES)
    )


def _distance_to_box(box: Column) -> Column:
    nearest = {
        name: F.greatest(box["low"][name], F.least(F.col(name), box["high"][name]))
        for name in PROFILE_PERCENTILES
    }
    return F.sqrt(
        sum((F.col(name) - nearest[name]) ** 2 for name in PROFILE_PERCENTILES)
    )


def _z_order_value() -> Column:
    """Compute a profile's Z-order value by interleaving the bits of its coordinates. This only affects performance."""
    max_bucket = F.lit((1 << _Z_ORDER_BITS) - 1)
    buckets = (
        F.greatest(F.least(log_bucket(F.col(name), 1024), max_bucket), F.lit(0))
        for name in PROFILE_PERCENTILES
    )
    # Parsing binary digits as base 32 inserts four zero bits between them, leaving room for the other coordinates.
    spread_bits = (
        F.conv(F.bin(bucket), 1 << len(PROFILE_PERCENTILES), 10).cast("long")
        for bucket in buckets
    )
    return sum(
        F.shiftleft(bits, dimension) for dimension, bits in enumerate(spread_bits)
    )
