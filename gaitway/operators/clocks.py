"""Correct reading timestamps that were sent in the wrong unit or affected by phone clock skew."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaitway.config import SESSION_KEY, DEFAULT_WINDOW_SPEC
from gaitway.functions.numbers import floor_div
from gaitway.functions.times import SECONDS_PER_HOUR, NANOS_PER_MILLI, period_index
from gaitway.operators.joins import join_with_nulls
from gaitway.operators.percentiles import exact_percentiles
from gaitway.schemas import READING_COLUMNS

# This range spans the years 2001 to 2255 as epoch milliseconds, but only the first hours of 1970 as nanoseconds.
_EPOCH_MILLIS_RANGE = (10**12, 9 * 10**12)
_MILLIS_PER_BUCKET = 4096


def correct_timestamps(
    readings: DataFrame,
    tolerance_seconds: int = DEFAULT_WINDOW_SPEC.delay_seconds,
    salt_buckets: int = 1024,
) -> DataFrame:
    """Return each reading with its corrected ``time_ns``, ``original_ns``, and session ``clock`` and ``shift_ms``.

    A session's clock skew is estimated from its minimum phone-to-server lag. The clock is ``ahead`` if any reading
    arrived more than the tolerance before its timestamp. If all readings arrived later than the tolerance allows, the
    clock is ``behind`` when the median lag is within the tolerance of the minimum; otherwise the session is a
    ``backlog`` of late data with valid timestamps. Only skewed clocks are shifted. A timestamp that overflows 64 bits
    becomes null.

    The join of session statuses back to readings is salted by arrival hour, using up to ``salt_buckets`` values.
    """
    original_ns = F.col("time_ns")
    tolerance_ms = tolerance_seconds * 1000
    scaled_ns = F.when(
        original_ns.between(*_EPOCH_MILLIS_RANGE), original_ns * NANOS_PER_MILLI
    ).otherwise(original_ns)
    lags = readings.withColumn(
        "lag_ms", F.unix_millis("received_at") - floor_div(scaled_ns, NANOS_PER_MILLI)
    )
    bucket = floor_div(F.col("lag_ms"), _MILLIS_PER_BUCKET)
    min_lag = F.col("min_value")
    sessions = exact_percentiles(
        lags.where(original_ns.isNotNull()),
        SESSION_KEY,
        "lag_ms",
        bucket,
        {"median": 50},
    )
    late_status = F.when(F.col("median") - min_lag <= tolerance_ms, "behind").otherwise(
        "backlog"
    )
    clock_statuses = sessions.where(F.abs(min_lag) > tolerance_ms).select(
        *SESSION_KEY,
        F.when(min_lag < 0, "ahead").otherwise(late_status).alias("clock"),
        min_lag,
    )

    salted_df = readings.withColumn(
        "share",
        F.pmod(period_index("received_at", SECONDS_PER_HOUR), F.lit(salt_buckets)),
    )
    clock_statuses = join_with_nulls(
        salted_df.select("share", *SESSION_KEY).distinct(), clock_statuses, SESSION_KEY
    )
    shift_ms = F.when(F.col("clock").isin("ahead", "behind"), min_lag).otherwise(0)
    corrected_ns = (
        scaled_ns + shift_ms.cast("decimal(20)") * NANOS_PER_MILLI
    ).try_cast("bigint")
    return join_with_nulls(
        salted_df, clock_statuses, ["share", *SESSION_KEY], "left"
    ).select(
        *(
            corrected_ns.alias(name) if name == "time_ns" else name
            for name in READING_COLUMNS
        ),
        "received_at",
        original_ns.alias("original_ns"),
        F.coalesce("clock", F.lit("ok")).alias("clock"),
        shift_ms.alias("shift_ms"),
    )
