"""Signal processing on raw readings: aggregation, alignment, resampling, and step, cadence and impact detection.

Operators that need neighbouring samples partition by short time blocks, so a very long session is distributed across
as many tasks as it has blocks.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaitway.config import (
    ACCELEROMETER,
    GYROSCOPE,
    SESSION_KEY,
    DEFAULT_WINDOW_SPEC,
    WINDOW_KEY,
    WindowSpec,
)
from gaitway.functions.motion import AXES, has_finite_axes
from gaitway.functions.numbers import floor_div, is_finite
from gaitway.functions.times import (
    SECONDS_PER_MINUTE,
    NANOS_PER_MILLI,
    NANOS_PER_SECOND,
    event_time,
    period_start_from_nanos,
)
from gaitway.operators.blocks import (
    BLOCK,
    OFFSET,
    OWNED,
    split_into_blocks,
    block_window,
)
from gaitway.operators.floods import compute_flood_stats
from gaitway.operators.samples import acceleration_signal, with_time_and_magnitude
from gaitway.operators.windows import merge_panes, pane_start

BLOCK_SECONDS = 2 * SECONDS_PER_MINUTE
_COPIES_PER_CHUNK = 1024

# Candidate cadence frequencies for human movement, in hertz.
CADENCES_HZ = tuple(tenths / 10 for tenths in range(5, 41))


def downsample(readings: DataFrame) -> DataFrame:
    """Aggregate finite readings to one row per session, sensor and second."""
    return (
        with_time_and_magnitude(readings)
        .where(F.col("time_ns").isNotNull() & is_finite("magnitude"))
        .groupBy(
            *SESSION_KEY,
            "sensor_type",
            period_start_from_nanos(F.col("time_ns"), 1).alias("second_start"),
        )
        .agg(
            F.count("*").alias("reading_count"),
            *(F.avg(axis).alias(f"mean_{axis}") for axis in AXES),
            F.avg("magnitude").alias("mean_magnitude"),
            F.max("magnitude").alias("max_magnitude"),
        )
    )


def window_features(
    readings: DataFrame, spec: WindowSpec = DEFAULT_WINDOW_SPEC
) -> DataFrame:
    """Compute the count, mean, standard deviation, median, maximum, RMS and mean jerk per session and window.

    Samples are pre-aggregated once per pane, and each window merges the partial aggregates of its few panes. Only the
    median needs the raw magnitudes, so a collected array never holds more than one window of one signal.
    """
    pane_window = Window.partitionBy("pane_start", *SESSION_KEY).orderBy("time_ns")
    pane_stats = F.struct(
        F.min("time_ns").alias("first_ns"),
        F.min_by("magnitude", "time_ns").alias("first_magnitude"),
        F.max("time_ns").alias("time_ns"),
        F.max_by("magnitude", "time_ns").alias("magnitude"),
        F.count("*").alias("n"),
        F.avg("magnitude").alias("mean"),
        F.var_pop("magnitude").alias("variance"),
    )
    panes_df = (
        acceleration_signal(readings)
        .withColumn("event_time", event_time(F.col("time_ns")))
        .withColumn("pane_start", pane_start(spec))
        .withColumn(
            "previous", F.lag(F.struct("time_ns", "magnitude")).over(pane_window)
        )
        .groupBy("pane_start", *SESSION_KEY)
        .agg(
            pane_stats.alias("pane"),
            F.sum(_jerk(F.col("previous"), F.col("time_ns"), F.col("magnitude"))).alias(
                "jerk"
            ),
            F.collect_list("magnitude").alias("magnitudes"),
        )
    )
    windows_df = merge_panes(
        panes_df,
        spec,
        SESSION_KEY,
        F.sum("pane.n").alias("sample_count"),
        (F.sum(F.col("pane.n") * F.col("pane.mean")) / F.sum("pane.n")).alias(
            "mean_magnitude"
        ),
        F.sum("jerk").alias("jerk"),
        F.sort_array(F.collect_list("pane")).alias("panes"),
        F.sort_array(F.flatten(F.collect_list("magnitudes"))).alias("magnitudes"),
    )

    n = F.col("sample_count")
    mean = F.col("mean_magnitude")
    panes = F.col("panes")
    sum_sq_dev = _array_sum(
        F.transform(panes, lambda p: p["n"] * (p["variance"] + (p["mean"] - mean) ** 2))
    )
    boundary_jerks = F.transform(
        panes,
        lambda p, i: _jerk(F.get(panes, i - 1), p["first_ns"], p["first_magnitude"]),
    )
    return windows_df.withColumn("squares", sum_sq_dev).select(
        *WINDOW_KEY,
        n,
        mean,
        F.sqrt(F.try_divide("squares", n - 1)).alias("std_magnitude"),
        F.get("magnitudes", floor_div(n - 1, 2).cast("int")).alias("median_magnitude"),
        F.element_at("magnitudes", -1).alias("max_magnitude"),
        F.sqrt(mean * mean + F.col("squares") / n).alias("rms_magnitude"),
        F.try_divide(
            _array_sum(F.array_append(boundary_jerks, F.col("jerk"))), n - 1
        ).alias("mean_jerk"),
    )


def align_gyroscope(
    readings: DataFrame,
    tolerance_ns: int = NANOS_PER_SECOND,
    block_seconds: int = BLOCK_SECONDS,
) -> DataFrame:
    """Give each accelerometer reading its session's latest finite gyroscope reading, if that is recent enough.

    This is an as-of join done by sorting both sensors together and carrying the gyroscope forward, in one shuffle.
    The call itself counts the readings to find floods. There, copies of a reading are counted first, matched once,
    and restored in chunks that spread over all tasks. Readings with a null id can have no partner, and are not
    shuffled at all.
    """
    sensor = F.col("sensor_type")
    time_ns = F.col("time_ns")
    copies = F.col("copies")
    accel_cols = (*SESSION_KEY, "time_ns", *AXES)
    has_ids = F.col("session_id").isNotNull() & F.col("device_id").isNotNull()
    timestamped_df = readings.where(time_ns.isNotNull()).withColumn(
        "is_accelerometer", sensor == ACCELEROMETER
    )
    valid_df = timestamped_df.where(
        has_ids
        & ((sensor == ACCELEROMETER) | ((sensor == GYROSCOPE) & has_finite_axes()))
    )
    # Flood detection includes each block's look-back rows, so that matches are found across a flood boundary.
    blocks_df = split_into_blocks(
        valid_df, time_ns, block_seconds * NANOS_PER_SECOND, look_back=tolerance_ns
    )
    flood_stats = compute_flood_stats(blocks_df, F.col(BLOCK))

    running_window = block_window(SESSION_KEY, "is_accelerometer", *AXES).rowsBetween(
        Window.unboundedPreceding, 0
    )
    latest_gyro = F.last(
        F.when(~F.col("is_accelerometer"), F.struct(time_ns, *AXES)), ignorenulls=True
    ).over(running_window)
    matched_gyro = F.when(
        time_ns - F.col("latest.time_ns") <= tolerance_ns, F.col("latest")
    )
    output_cols = (
        *accel_cols,
        *(matched_gyro[name].alias(f"gyro_{name}") for name in ("time_ns", *AXES)),
    )

    def forward_fill_gyro(df: DataFrame) -> DataFrame:
        if flood_stats.tasks > int(
            readings.sparkSession.conf.get("spark.sql.shuffle.partitions")
        ):
            df = df.repartition(flood_stats.tasks, BLOCK, *SESSION_KEY)
        return df.withColumn("latest", latest_gyro).where(
            F.col(OWNED) & F.col("is_accelerometer")
        )

    # groupBy normalises -0.0 to 0.0, so add the sign of zero to the grouping key and recover the axes as aggregates.
    zero_signs = (F.when(F.col(axis) == 0, F.pow(axis, -1.0) < 0) for axis in AXES)
    group_cols = (*SESSION_KEY, time_ns, BLOCK, OFFSET, OWNED)
    duplicate_groups = blocks_df.where(flood_stats.flooded).groupBy(
        *group_cols, "is_accelerometer", F.struct(*AXES, *zero_signs)
    )
    flooded_df = (
        forward_fill_gyro(
            duplicate_groups.agg(
                F.count("*").alias("copies"),
                *(F.first(axis).alias(axis) for axis in AXES),
            )
        )
        .withColumn(
            "chunk", F.explode(F.sequence(F.lit(1), copies, F.lit(_COPIES_PER_CHUNK)))
        )
        .repartition("chunk", time_ns, *SESSION_KEY)
        .withColumn(
            "copy",
            F.explode(
                F.sequence(
                    "chunk", F.least(copies, F.col("chunk") + _COPIES_PER_CHUNK - 1)
                )
            ),
        )
        .select(*output_cols)
    )
    regular_df = forward_fill_gyro(blocks_df.where(~flood_stats.flooded)).select(
        *output_cols
    )
    unmatched_df = timestamped_df.where(~has_ids & (sensor == ACCELEROMETER)).select(
        *accel_cols
    )
    return regular_df.union(flooded_df).unionByName(
        unmatched_df, allowMissingColumns=True
    )


def resample(
    readings: DataFrame,
    step_ns: int = NANOS_PER_SECOND // 10,
    max_gap_ns: int = 2 * NANOS_PER_SECOND,
    block_seconds: int = BLOCK_SECONDS,
) -> DataFrame:
    """Resample each session's magnitude to an epoch-aligned ``step_ns`` grid, interpolating gaps up to ``max_gap_ns``."""
    time_ns = F.col("time_ns")
    magnitude = F.col("magnitude")
    gap = F.col("gap")
    grid_offset = F.col("lead")
    sample_window = block_window(SESSION_KEY)
    first_offset = F.pmod(-(time_ns % step_ns), F.lit(step_ns))
    max_offset = F.when(gap <= max_gap_ns, gap - 1).otherwise(0)
    grid_offsets = F.when(
        first_offset <= max_offset,
        F.sequence(first_offset, max_offset, F.lit(step_ns).cast("long")),
    )
    interpolated = magnitude + (F.col("next_magnitude") - magnitude) * (
        grid_offset / gap
    )
    return (
        split_into_blocks(
            acceleration_signal(readings),
            time_ns,
            block_seconds * NANOS_PER_SECOND,
            0,
            max_gap_ns,
        )
        .withColumns(
            {
                "gap": F.lead(time_ns).over(sample_window) - time_ns,
                "next_magnitude": F.lead(magnitude).over(sample_window),
            }
        )
        .where(OWNED)
        .withColumn("lead", F.explode(grid_offsets))
        .select(
            *SESSION_KEY,
            (time_ns + grid_offset).alias("grid_ns"),
            F.when(grid_offset > 0, interpolated)
            .otherwise(magnitude)
            .alias("magnitude"),
            (grid_offset > 0).alias("interpolated"),
        )
    )


def step_counts(
    readings: DataFrame, min_magnitude: float = 2.0, peak_radius_ms: int = 250
) -> DataFrame:
    """Count steps per session and minute using peak detection.

    A peak is a maximum over both adjacent samples and all samples within ``peak_radius_ms``. It must strictly exceed
    the preceding ones, so a plateau counts as one step. Minutes are processed independently; only peaks on a minute's
    first or last sample are then checked against the session's adjacent minutes.
    """
    if not 0 < peak_radius_ms <= SECONDS_PER_MINUTE * 1000:
        raise ValueError("the reach must be positive and at most a minute")
    radius_ns = peak_radius_ms * NANOS_PER_MILLI
    magnitude = F.col("magnitude")
    is_peak = F.col("peak")

    sample_window = block_window(SESSION_KEY)
    is_first, is_last = (
        ~shift(OWNED, 1, False).over(sample_window) for shift in (F.lag, F.lead)
    )
    max_before = F.greatest(
        F.lag(magnitude).over(sample_window),
        F.max(magnitude).over(sample_window.rangeBetween(-radius_ns, -1)),
    )
    max_after = F.greatest(
        F.lead(magnitude).over(sample_window),
        F.max(magnitude).over(sample_window.rangeBetween(1, radius_ns)),
    )
    is_suppressed = F.coalesce(
        (max_before >= magnitude) | (max_after > magnitude), F.lit(False)
    )
    minutes_df = (
        split_into_blocks(
            acceleration_signal(readings),
            F.col("time_ns"),
            SECONDS_PER_MINUTE * NANOS_PER_SECOND,
            radius_ns,
            radius_ns,
        )
        .withColumns(
            {
                "peak": (magnitude >= min_magnitude) & ~is_suppressed,
                "opens": is_first,
                "closes": is_last,
            }
        )
        .where(OWNED)
        .groupBy(BLOCK, *SESSION_KEY)
        .agg(
            F.count("*").alias("sample_count"),
            F.count_if(is_peak & ~F.col("opens") & ~F.col("closes")).alias(
                "inner_steps"
            ),
            F.min_by(magnitude, OFFSET).alias("first"),
            F.max_by(magnitude, OFFSET).alias("last"),
            F.max(is_peak & F.col("opens")).alias("first_is_peak"),
            F.max(is_peak & F.col("closes")).alias("last_is_peak"),
        )
    )

    session_window = Window.partitionBy(*SESSION_KEY).orderBy(BLOCK)
    first_is_step = F.col("first_is_peak") & (
        F.col("first") > F.lag("last", 1, math.inf).over(session_window)
    )
    last_is_step = F.col("last_is_peak") & (
        F.col("last") >= F.lead("first", 1, math.inf).over(session_window)
    )
    boundary_steps = F.when(
        F.col("sample_count") == 1, (first_is_step & last_is_step).cast("int")
    ).otherwise(first_is_step.cast("int") + last_is_step.cast("int"))
    return minutes_df.select(
        *SESSION_KEY,
        F.timestamp_seconds(F.col(BLOCK) * SECONDS_PER_MINUTE).alias("minute_start"),
        "sample_count",
        (F.col("inner_steps") + boundary_steps).alias("step_count"),
    )


def dominant_frequency(
    readings: DataFrame,
    block_seconds: int = 10,
    min_samples: int = 80,
    min_range: float = 0.01,
    frequencies: tuple[float, ...] = CADENCES_HZ,
) -> DataFrame:
    """Find the strongest of ``frequencies`` per session and block, using a non-uniform DFT of the magnitude."""
    block_ns = block_seconds * NANOS_PER_SECOND
    magnitude = F.col("magnitude")
    full_block_window = Window.partitionBy("block", *SESSION_KEY)
    exceeds_min_range = (
        F.max(magnitude).over(full_block_window)
        - F.min(magnitude).over(full_block_window)
        > min_range
    )
    centred_df = (
        acceleration_signal(readings)
        .withColumn("block", floor_div(F.col("time_ns"), block_ns))
        .withColumns(
            {
                "seconds": F.pmod("time_ns", F.lit(block_ns)) / NANOS_PER_SECOND,
                "swing": magnitude - F.avg(magnitude).over(full_block_window),
                "usable": (F.count("*").over(full_block_window) >= min_samples)
                & exceeds_min_range,
            }
        )
        .where("usable")
    )

    def dft_magnitude(frequency: float) -> Column:
        angle = F.col("seconds") * (2 * math.pi * frequency)
        return F.hypot(
            F.sum(F.col("swing") * F.cos(angle)), F.sum(F.col("swing") * F.sin(angle))
        )

    sorted_freqs = sorted(frequencies)
    spectral_peak = F.array_max("spectrum")
    return (
        centred_df.groupBy("block", *SESSION_KEY)
        .agg(
            F.count("*").alias("sample_count"),
            F.array(*map(dft_magnitude, sorted_freqs)).alias("spectrum"),
        )
        .select(
            *SESSION_KEY,
            F.timestamp_seconds((F.col("block") + 1) * block_seconds).alias(
                "block_end"
            ),
            "sample_count",
            F.element_at(
                F.lit(sorted_freqs),
                F.array_position("spectrum", spectral_peak).cast("int"),
            ).alias("frequency_hz"),
            (2 * spectral_peak / F.col("sample_count")).alias("amplitude"),
        )
    )


@dataclass(frozen=True)
class ImpactRule:
    """Thresholds for a possible fall: an acceleration spike followed by an interval in which every sample is still."""

    jolt_from: float = 30.0
    still_below: float = 2.0
    aftermath_seconds: tuple[int, int] = (2, 7)
    min_still_samples: int = 3
    quiet_before_seconds: int = 2


DEFAULT_IMPACT_RULE = ImpactRule()


def impact_events(
    readings: DataFrame,
    rule: ImpactRule = DEFAULT_IMPACT_RULE,
    block_seconds: int = BLOCK_SECONDS,
) -> DataFrame:
    """Return the samples that match ``rule``, debounced to drop any that closely follow another match."""
    start_ns, end_ns = (
        seconds * NANOS_PER_SECOND for seconds in rule.aftermath_seconds
    )
    debounce_ns = rule.quiet_before_seconds * NANOS_PER_SECOND
    magnitude = F.col("magnitude")
    sample_window = block_window(SESSION_KEY)
    is_still = magnitude < rule.still_below

    def sum_after_impact(value: Column) -> Column:
        """Sum over the post-impact interval by subtracting running sums, so per-row cost is the same at any rate."""
        up_to_end, before_start = (
            sample_window.rangeBetween(Window.unboundedPreceding, bound)
            for bound in (end_ns, start_ns - 1)
        )
        return F.sum(value).over(up_to_end) - F.coalesce(
            F.sum(value).over(before_start), F.lit(0)
        )

    return (
        split_into_blocks(
            acceleration_signal(readings),
            F.col("time_ns"),
            block_seconds * NANOS_PER_SECOND,
            debounce_ns,
            end_ns,
        )
        .withColumns(
            {
                "still_count": sum_after_impact(is_still.cast("long")),
                "moving_count": sum_after_impact((~is_still).cast("long")),
                "still_sum": sum_after_impact(
                    F.when(is_still, magnitude).otherwise(0.0)
                ),
            }
        )
        .where(
            (magnitude >= rule.jolt_from)
            & (F.col("still_count") >= rule.min_still_samples)
            & (F.col("moving_count") == 0)
        )
        .withColumn("since_previous", F.col(OFFSET) - F.lag(OFFSET).over(sample_window))
        .where(
            F.col(OWNED)
            & F.coalesce(F.col("since_previous") > debounce_ns, F.lit(True))
        )
        .select(
            *SESSION_KEY,
            "time_ns",
            magnitude,
            "still_count",
            F.try_divide("still_sum", "still_count").alias("still_magnitude"),
        )
    )


def _jerk(previous: Column, time_ns: Column, magnitude: Column) -> Column:
    """Return the absolute change in magnitude per second since the ``previous`` sample."""
    return F.abs(magnitude - previous["magnitude"]) / (
        (time_ns - previous["time_ns"]) / NANOS_PER_SECOND
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(
        values, F.lit(0.0), lambda acc, x: acc + F.coalesce(x, F.lit(0.0))
    )
