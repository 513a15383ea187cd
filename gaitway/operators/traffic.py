"""Lightweight fleet-wide metrics on the raw table, for monitoring volume and drift."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaitway.functions.motion import magnitude
from gaitway.functions.numbers import is_finite
from gaitway.functions.times import utc_date

# Sketches are exact up to 2 ** 14 distinct values, with a standard error of 0.8 percent beyond that.
_SKETCH_BITS = 14
# Each day's per-task sketches are first merged into this many groups, so that no single task has to merge them all.
_MERGE_GROUPS = 256


def magnitude_quantiles(
    readings: DataFrame,
    percentiles: Sequence[int] = (5, 25, 50, 75, 95, 99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Compute approximate percentiles of the finite magnitudes per received date and sensor."""
    estimates = F.percentile_approx(
        "magnitude", [percent / 100 for percent in percentiles], int(1 / rank_error)
    )
    return (
        readings.withColumn("magnitude", magnitude())
        .where(is_finite("magnitude"))
        .groupBy(utc_date("received_at").alias("received_date"), "sensor_type")
        .agg(
            F.count("*").alias("reading_count"),
            F.map_from_arrays(F.lit(list(percentiles)), estimates).alias("all"),
        )
        .select("*", F.explode("all").alias("percentile", "magnitude"))
        .select(
            "received_date", "sensor_type", "percentile", "reading_count", "magnitude"
        )
    )


def active_devices(
    readings: DataFrame, spans_days: Sequence[int] = (1, 7)
) -> DataFrame:
    """Estimate distinct device and session counts over the trailing spans ending on each received date.

    The table is scanned once to build daily theta sketches, which are then unioned. A theta sketch depends only on
    the set of values, so duplicates and row order do not affect the estimates.
    """
    device_id = F.col("device_id")
    session_id = F.col("session_id")
    id_hashes = {
        "device_count": F.when(device_id.isNotNull(), F.xxhash64(device_id)),
        "session_count": F.when(
            device_id.isNotNull() & session_id.isNotNull(),
            F.xxhash64(session_id, device_id),
        ),
    }
    return (
        readings.select(
            "received_at", *(value.alias(name) for name, value in id_hashes.items())
        )
        .withColumn("merge_group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy(utc_date("received_at").alias("day"), "merge_group")
        .agg(
            F.count("*").alias("reading_count"),
            *(F.theta_sketch_agg(name, _SKETCH_BITS).alias(name) for name in id_hashes),
        )
        .withColumn("span_days", F.explode(F.lit(list(spans_days))))
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.col("span_days") - 1)))
        .groupBy(F.date_add("day", "age").alias("received_date"), "span_days")
        .agg(
            F.min("age").alias("newest_age"),
            F.sum("reading_count").alias("reading_count"),
            *(
                F.theta_sketch_estimate(F.theta_union_agg(name, _SKETCH_BITS)).alias(
                    name
                )
                for name in id_hashes
            ),
        )
        .where(F.col("newest_age") == 0)
        .drop("newest_age")
    )


def heavy_devices(readings: DataFrame, min_percent: float = 1.0) -> DataFrame:
    """Return the devices that send at least ``min_percent`` of all readings with a non-null device ID.

    The counts are exact: after partial aggregation in each task, they cost no more to merge than sketches would.
    """
    counts_df = (
        readings.where(F.col("device_id").isNotNull()).groupBy("device_id").count()
    )
    total = counts_df.agg(F.sum("count")).scalar()
    return counts_df.select(
        "device_id", F.col("count").alias("estimated_count"), total.alias("total_count")
    ).where(F.col("estimated_count") * 100 >= F.col("total_count") * min_percent)
