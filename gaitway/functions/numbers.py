"""Numeric helpers that preserve precision and handle dirty values without raising errors."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: Column | str) -> Column:
    """Return true for finite numbers, false for NaN and infinities (Spark orders NaN above both), and null for null."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    """Replace non-finite values with null so that aggregates skip them."""
    return F.when(is_finite(value), value)


def canonicalize_float(value: Column) -> Column:
    """Normalize zero and NaN to one bit pattern each, because streaming state compares keys bitwise."""
    return F.nanvl(value + 0.0, F.lit(math.nan))


def floor_div(value: Column, divisor: int) -> Column:
    """Perform integer floor division, exact over the full 64-bit range."""
    return F.call_function("div", value, F.lit(divisor)) - (value % divisor < 0).cast(
        "long"
    )


def log_bucket(value: Column, resolution: int = 256) -> Column:
    """Map any double to an order-preserving logarithmic bucket; NaN shares the top bucket with infinity.

    Buckets are ``1 / resolution`` wide near zero and widen in proportion to magnitude, so their count is bounded.
    """
    scaled_log = F.least(F.log1p(F.abs(value)), F.lit(1000.0)) * resolution
    return F.floor(F.when(value < 0, -scaled_log).when(value.isNotNull(), scaled_log))
