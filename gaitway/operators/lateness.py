"""Late-data analysis: clock skew, watermark delay tuning, incomplete windows and publishing latency."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaitway.config import DEFAULT_BANDS, DEFAULT_WINDOW_SPEC, Bands, WindowSpec
from gaitway.functions.motion import activity_label
from gaitway.functions.numbers import floor_div
from gaitway.functions.times import (
    SECONDS_PER_HOUR,
    SECONDS_PER_MINUTE,
    NANOS_PER_MILLI,
    NANOS_PER_SECOND,
    period_index,
    period_start,
    add_seconds,
)
from gaitway.operators.blocks import add_preceding_aggregates
from gaitway.operators.joins import join_with_nulls
from gaitway.operators.percentiles import exact_percentiles
from gaitway.operators.records import decode_activities
from gaitway.operators.samples import timed_acceleration
from gaitway.operators.windows import (
    magnitude_totals,
    mean_of_totals,
    merged_totals,
    pane_start,
    explode_to_windows,
)

CANDIDATE_DELAYS_SECONDS = (0, 2, 10, 30, 60, 600, 3600)

_MILLIS_PER_BUCKET = 4096


def clock_skew(
    readings: DataFrame, tolerance_seconds: int = DEFAULT_WINDOW_SPEC.delay_seconds
) -> DataFrame:
    """Summarize the lag from event time to arrival per device, and classify its clock as ahead, behind or ok."""
    lag = F.unix_millis("received_at") - floor_div(F.col("time_ns"), NANOS_PER_MILLI)
    lags = readings.where(F.col("time_ns").isNotNull()).withColumn("lag_ms", lag)
    bucket = floor_div(F.col("lag_ms"), _MILLIS_PER_BUCKET)
    min_lag = F.col("min_value")
    tolerance_ms = tolerance_seconds * 1000
    return exact_percentiles(
        lags, ["device_id"], "lag_ms", bucket, {"median_lag_ms": 50}
    ).select(
        "device_id",
        F.col("value_count").alias("reading_count"),
        min_lag.alias("min_lag_ms"),
        "median_lag_ms",
        F.col("max_value").alias("max_lag_ms"),
        F.when(min_lag < -tolerance_ms, "ahead")
        .when(min_lag > tolerance_ms, "behind")
        .otherwise("ok")
        .alias("verdict"),
    )


def add_prior_max_time(
    df: DataFrame, keys: Sequence[str], time_col: str, output_col: str
) -> DataFrame:
    """Compute ``output_col`` per ``keys`` and ``received_at``: the max ``time_col`` over strictly earlier arrivals."""
    arrivals = df.groupBy("received_at", *keys).agg(F.max(time_col).alias(output_col))
    block = period_index("received_at", SECONDS_PER_MINUTE)
    return add_preceding_aggregates(
        arrivals,
        keys,
        F.col("received_at"),
        block,
        {output_col: (F.max, F.col(output_col))},
    )


def delay_sweep(
    readings: DataFrame, delays_seconds: Sequence[int] = CANDIDATE_DELAYS_SECONDS
) -> DataFrame:
    """Count late readings for each candidate delay, using both ``fleet``-wide and per-``device`` watermarks."""
    counts = (
        timed_acceleration(readings)
        .groupBy("device_id", "received_at", "time_ns")
        .agg(F.count("*").alias("copies"))
    )
    uploads = counts.groupBy("received_at", "device_id").agg(
        F.max("time_ns").alias("newest")
    )
    prior_max_times = add_prior_max_time(
        uploads, ["device_id"], "newest", "device"
    ).join(add_prior_max_time(uploads, [], "newest", "fleet"), "received_at")

    def count_late(scope: str, delay: int) -> Column:
        is_late = F.try_subtract(scope, F.lit(delay * NANOS_PER_SECOND)) > F.col(
            "time_ns"
        )
        return F.coalesce(F.sum(F.when(is_late, F.col("copies"))), F.lit(0)).alias(
            "late_count"
        )

    outcomes = [
        F.struct(
            F.lit(scope).alias("scope"),
            F.lit(delay).alias("delay_seconds"),
            count_late(scope, delay),
        )
        for scope in ("fleet", "device")
        for delay in delays_seconds
    ]
    return (
        join_with_nulls(counts, prior_max_times, ["received_at", "device_id"])
        .agg(F.sum("copies").alias("total"), F.array(*outcomes).alias("outcomes"))
        .select("total", F.inline("outcomes"))
        .select(
            "scope",
            "delay_seconds",
            "late_count",
            F.try_divide("late_count", "total").alias("late_share"),
        )
    )


def late_data_impact(
    readings: DataFrame,
    spec: WindowSpec = DEFAULT_WINDOW_SPEC,
    bands: Bands = DEFAULT_BANDS,
) -> DataFrame:
    """Return windows that closed before all their readings arrived, labelled with and without the late data."""
    samples = timed_acceleration(readings)
    panes = samples.groupBy("received_at", pane_start(spec), *spec.keys).agg(
        *magnitude_totals()
    )
    panes_with_max_time = panes.join(
        add_prior_max_time(samples, [], "event_time", "clock"), "received_at"
    )
    is_late = F.coalesce(
        F.col("clock") >= add_seconds("event_timestamp", spec.delay_seconds),
        F.lit(False),
    )
    on_time_sum, on_time_count = (
        F.sum(F.when(~is_late, F.col(name)))
        for name in ("magnitude_sum", "magnitude_count")
    )
    has_on_time_readings = F.col("missed_count") < F.col("reading_count")
    return (
        explode_to_windows(panes_with_max_time, spec)
        .groupBy("event_timestamp", *spec.keys)
        .agg(
            *merged_totals(),
            F.sum(F.when(is_late, F.col("reading_count"))).alias("missed_count"),
            F.try_divide(on_time_sum, on_time_count).alias("live_mean"),
        )
        .where(F.col("missed_count") > 0)
        .select(
            "event_timestamp",
            *spec.keys,
            "reading_count",
            "missed_count",
            activity_label(mean_of_totals(), bands).alias("full_activity"),
            F.when(
                has_on_time_readings, activity_label(F.col("live_mean"), bands)
            ).alias("live_activity"),
        )
    )


def publishing_latency(activity_records: DataFrame) -> DataFrame:
    """Compute exact percentiles of the latency from window end to publication, grouped by publication hour."""
    latency = floor_div(
        F.unix_micros("log_time") - F.unix_micros("event_timestamp"), 1000
    )
    latencies = (
        decode_activities(activity_records)
        .where("valid")
        .select(
            period_start("log_time", SECONDS_PER_HOUR).alias("hour_start"),
            latency.alias("latency_ms"),
        )
    )
    percentiles = {"p50_ms": 50, "p95_ms": 95, "p99_ms": 99}
    bucket = floor_div(F.col("latency_ms"), _MILLIS_PER_BUCKET)
    return exact_percentiles(
        latencies, ["hour_start"], "latency_ms", bucket, percentiles
    ).select(
        "hour_start",
        F.col("value_count").alias("record_count"),
        *percentiles,
        F.col("max_value").alias("max_ms"),
    )
