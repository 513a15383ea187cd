"""Motion metrics for three-axis readings, and the activity labels derived from them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from gaitway.config import ACTIVITIES, CONFIDENCES, DEFAULT_BANDS, Bands
from gaitway.functions.numbers import is_finite

AXES = ("x", "y", "z")


def norm(x: Column, y: Column, z: Column) -> Column:
    """Return the Euclidean norm of a vector, or null if any component is null."""
    return F.sqrt(x * x + y * y + z * z)


def magnitude() -> Column:
    """Return the norm of the ``x``, ``y`` and ``z`` columns."""
    return norm(*map(F.col, AXES))


def has_finite_axes() -> Column:
    """Check whether ``x``, ``y`` and ``z`` are all finite."""
    return is_finite("x") & is_finite("y") & is_finite("z")


def activity_label(metric: Column, bands: Bands = DEFAULT_BANDS) -> Column:
    """Return the first activity whose upper threshold exceeds the metric."""
    return _map_by_band(metric, bands, ACTIVITIES, bands.unknown_label)


def activity_confidence(metric: Column, bands: Bands = DEFAULT_BANDS) -> Column:
    """Return the fixed confidence for the metric's band, or null if the metric gets the unknown label."""
    return _map_by_band(metric, bands, CONFIDENCES, None)


def activity_level(activity: Column) -> Column:
    """Return an activity's zero-based intensity level, or null for an unrecognised label."""
    return F.coalesce(
        *(F.when(activity == name, level) for level, name in enumerate(ACTIVITIES))
    )


def activity_from_level(level: Column) -> Column:
    """Return the activity label for an intensity level; the inverse of :func:`activity_level`."""
    return F.get(F.lit(list(ACTIVITIES)), level.cast("int"))


def _map_by_band(
    metric: Column, bands: Bands, band_values: Sequence[object], unknown_value: object
) -> Column:
    cases = [
        (metric < threshold, value)
        for threshold, value in zip(bands.limits, band_values)
    ]
    if bands.unknown_label is not None:
        cases.insert(0, (metric.isNull() | F.isnan(metric), unknown_value))
    case_expr = F.when(*cases[0])
    for case in cases[1:]:
        case_expr = case_expr.when(*case)
    return case_expr.otherwise(band_values[-1])
