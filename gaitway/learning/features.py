"""Per-window features shared by the models, and the training/held-out split by day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaitway.config import DEFAULT_WINDOW_SPEC, WindowSpec
from gaitway.functions.motion import AXES, has_finite_axes, norm
from gaitway.functions.times import utc_date
from gaitway.operators.samples import timed_acceleration
from gaitway.operators.windows import aggregate_windows, with_watermark

FEATURES = (
    "reading_count",
    "mean_magnitude",
    "std_magnitude",
    "min_magnitude",
    "max_magnitude",
    "bias",
    "swing",
)


def feature_aggregates() -> list[Column]:
    """Return aggregate expressions that compute :data:`FEATURES` over a window's readings with finite axes.

    ``bias`` is the norm of the mean vector and captures gravity. ``swing`` is the RMS distance from that vector and
    captures movement whether or not gravity is included. All are plain aggregates, so they also work on streams.
    """
    magnitude, x, y, z = (
        F.when(has_finite_axes(), F.col(name)) for name in ("magnitude", *AXES)
    )
    aggregates = (
        F.count(magnitude),
        F.avg(magnitude),
        F.stddev_samp(magnitude),
        F.min(magnitude),
        F.max(magnitude),
        norm(F.avg(x), F.avg(y), F.avg(z)),
        F.sqrt(F.var_pop(x) + F.var_pop(y) + F.var_pop(z)),
    )
    return [
        aggregate.alias(name)
        for aggregate, name in zip(aggregates, FEATURES, strict=True)
    ]


def motion_features(
    readings: DataFrame, spec: WindowSpec = DEFAULT_WINDOW_SPEC
) -> DataFrame:
    """The features of every window of a table or stream that has an accelerometer reading with finite axes."""
    samples = timed_acceleration(readings).where(has_finite_axes())
    return aggregate_windows(with_watermark(samples, spec), spec, *feature_aggregates())


def is_training_day() -> Column:
    """Check whether a window ends on an odd day of the month. Splitting by day keeps overlapping windows together."""
    return F.dayofmonth(utc_date("event_timestamp")) % 2 == 1
