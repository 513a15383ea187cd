"""Short-term activity forecasts per session, to compensate for detection latency on the dashboard.

The model is a table of outcome probabilities per state, estimated on the training days. A state combines the current
label, an intensity bucket and the intensity trend. There are a few hundred states, regardless of data volume.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaitway.config import ACTIVITIES, SESSION_KEY, WINDOW_KEY
from gaitway.functions.motion import activity_level
from gaitway.functions.numbers import finite_or_null, log_bucket
from gaitway.functions.times import SECONDS_PER_HOUR, MICROS_PER_SECOND
from gaitway.learning.features import is_training_day
from gaitway.operators.blocks import OWNED, split_into_blocks, block_window
from gaitway.sources.files import checkpointed

# Approximate latency between a window's readings and its label reaching the dashboard.
HORIZON_SECONDS = 20

# State space dimensions: labels (including one for unknown values), intensity buckets and trends.
_STATE_SHAPE = (len(ACTIVITIES) + 1, 16, 3)
_TREND_SECONDS = 6
_TREND_THRESHOLD = 0.08
# Pseudo-count of the prior, which shrinks rare states towards the pooled estimate.
_PRIOR_STRENGTH = 50.0


def forecast_activity(
    windows: DataFrame, horizon_seconds: int = HORIZON_SECONDS
) -> DataFrame:
    """Return the actual future label and forecast probabilities for held-out windows whose future label is known."""
    examples = checkpointed(forecast_examples(windows, horizon_seconds))
    probability_table = estimate_outcome_probabilities(
        examples.where(is_training_day())
    )
    probabilities = F.from_json(
        F.lit(str(probability_table.tolist())), "array<array<double>>"
    )[F.col("situation")]
    return examples.where(~is_training_day()).select(
        *WINDOW_KEY,
        "later_activity",
        *(
            probabilities[level].alias(f"p_{name}")
            for level, name in enumerate(ACTIVITIES)
        ),
    )


def forecast_examples(
    windows: DataFrame,
    horizon_seconds: int = HORIZON_SECONDS,
    block_seconds: int = SECONDS_PER_HOUR,
) -> DataFrame:
    """Pair each window's state (``situation``), computed without lookahead, with its target ``later_activity``."""
    lookback = _TREND_SECONDS * MICROS_PER_SECOND
    lookahead = horizon_seconds * MICROS_PER_SECOND
    window_spec = block_window(SESSION_KEY)
    intensity = F.log1p(finite_or_null(F.col("avg_magnitude")))
    change = intensity - F.avg(intensity).over(window_spec.rangeBetween(-lookback, -1))
    later_activity = F.first("activity").over(
        window_spec.rangeBetween(lookahead, lookahead)
    )
    return (
        split_into_blocks(
            windows,
            F.unix_micros("event_timestamp"),
            block_seconds * MICROS_PER_SECOND,
            lookback,
            lookahead,
        )
        .withColumns({"change": change, "later_activity": later_activity})
        .where(F.col(OWNED) & F.col("later_activity").isin(*ACTIVITIES))
        .select(*WINDOW_KEY, _state_index().alias("situation"), "later_activity")
    )


def estimate_outcome_probabilities(examples: DataFrame) -> np.ndarray:
    """Estimate future activity probabilities per state, smoothed towards the per-label and global distributions."""
    counts = np.zeros((np.prod(_STATE_SHAPE), len(ACTIVITIES)))
    for state, later_activity, count in (
        examples.groupBy("situation", "later_activity").count().collect()
    ):
        counts[state, ACTIVITIES.index(later_activity)] = count
    counts = counts.reshape(*_STATE_SHAPE, len(ACTIVITIES))

    estimate = np.full(len(ACTIVITIES), 1 / len(ACTIVITIES))
    for pooled_axes in ((0, 1, 2), (1, 2), (1,), ()):
        smoothed_counts = (
            counts.sum(axis=pooled_axes, keepdims=True) + _PRIOR_STRENGTH * estimate
        )
        estimate = smoothed_counts / smoothed_counts.sum(axis=-1, keepdims=True)
    return estimate.reshape(-1, len(ACTIVITIES))


def _state_index() -> Column:
    num_labels, num_buckets, num_trends = _STATE_SHAPE
    label = F.coalesce(activity_level(F.col("activity")), F.lit(num_labels - 1))
    intensity = F.least(
        F.greatest(log_bucket(F.col("avg_magnitude"), 4), F.lit(0)),
        F.lit(num_buckets - 1),
    )
    trend = (
        F.when(F.col("change") < -_TREND_THRESHOLD, 0)
        .when(F.col("change") > _TREND_THRESHOLD, 2)
        .otherwise(1)
    )
    return ((label * num_buckets + intensity) * num_trends + trend).cast("int")
