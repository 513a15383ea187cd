"""Exact percentiles for groups that are too large to fit in a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaitway.operators.joins import join_with_nulls


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    bucket: Column,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Compute exact percentiles per group using the nearest-rank method.

    ``bucket`` must be a coarse, order-preserving function of the non-null ``value_col``. Bucket counts locate each
    target rank, so only the distinct values in those buckets are sorted. Returns the keys, ``value_count``,
    ``min_value``, ``max_value`` and one column per entry of ``percentiles``.
    """
    histogram = (
        df.groupBy(*keys, value_col)
        .agg(F.count("*").alias("_weight"))
        .withColumn("_bucket", bucket)
    )

    def reaches_rank(cumulative_count: Column, percentile: int) -> Column:
        return cumulative_count * 100 >= F.col("value_count") * percentile

    cumulative_window = Window.partitionBy(*keys).orderBy("_bucket")
    group_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    count_below = F.col("_below")
    weight = F.col("_weight")
    contains_rank = F.array(
        *(
            reaches_rank(count_below + weight, p) & ~reaches_rank(count_below, p)
            for p in percentiles.values()
        )
    )
    target_buckets = (
        histogram.groupBy(*keys, "_bucket")
        .agg(
            F.sum(weight).alias("_weight"),
            F.min(value_col).alias("min_value"),
            F.max(value_col).alias("max_value"),
        )
        .withColumns(
            {
                "_below": F.sum(weight).over(cumulative_window) - weight,
                "value_count": F.sum(weight).over(group_window),
                "min_value": F.min("min_value").over(group_window),
                "max_value": F.max("max_value").over(group_window),
            }
        )
        .where(F.array_contains(contains_rank, True))
        .drop("_weight")
    )
    return (
        join_with_nulls(histogram, target_buckets, [*keys, "_bucket"])
        .withColumn(
            "_rank",
            count_below
            + F.sum(weight).over(
                Window.partitionBy("_bucket", *keys).orderBy(value_col)
            ),
        )
        .groupBy(*keys, "value_count", "min_value", "max_value")
        .agg(
            *(
                F.min(F.when(reaches_rank(F.col("_rank"), p), F.col(value_col))).alias(
                    name
                )
                for name, p in percentiles.items()
            )
        )
    )
