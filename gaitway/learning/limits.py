"""Learn activity thresholds and intensity classes from data instead of tuning them by hand.

The iterative fits cache a single column of window means. Each iteration runs one aggregation over it and collects
only a few values to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaitway.config import ACTIVITIES, DEFAULT_BANDS
from gaitway.functions.motion import activity_label, has_finite_axes
from gaitway.functions.numbers import is_finite
from gaitway.operators.marks import attach_marks
from gaitway.operators.samples import timed_acceleration
from gaitway.operators.windows import window_means
from gaitway.sources.tables import cached, literal_table

# Typical window means of the four activities, used to initialise the fits.
DEFAULT_INITIAL_MEANS = (1.0, 5.0, 14.0, 26.0)


def cluster_means(
    windows: DataFrame,
    initial_means: Sequence[float] = DEFAULT_INITIAL_MEANS,
    tolerance: float = 0.01,
    max_iterations: int = 30,
) -> DataFrame:
    """Cluster finite window means into four intensity levels by k-means, with thresholds midway between centroids."""
    value = F.col("avg_magnitude")
    centroids = sorted(map(float, initial_means))
    with cached(windows.where(is_finite(value)).select(value)) as values:
        for iteration in range(1, max_iterations + 1):
            cluster_index = sum(
                (value - low > high - value).cast("int")
                for low, high in pairwise(centroids)
            )
            clusters = (
                values.groupBy(cluster_index).agg(F.count("*"), F.avg(value)).collect()
            )
            stats = {level: (count, mean) for level, count, mean in clusters}
            counts, new_centroids = zip(
                *(
                    stats.get(level, (0, centroid))
                    for level, centroid in enumerate(centroids)
                )
            )
            max_shift, centroids = (
                max(abs(new - old) for new, old in zip(new_centroids, centroids)),
                new_centroids,
            )
            if max_shift <= tolerance:
                break
    thresholds = [(low + high) / 2 for low, high in pairwise(centroids)]
    return literal_table(
        windows.sparkSession,
        [
            (*row, iteration)
            for row in zip(
                ACTIVITIES, centroids, counts, [*thresholds, None], strict=True
            )
        ],
        "activity string, centre double, window_count bigint, upper_limit double, round_count int",
    )


class _GaussianComponent(NamedTuple):
    weight: float
    mean: float
    variance: float

    @property
    def log_scale(self) -> float:
        return (
            math.log(self.weight) - math.log(self.variance) / 2
            if self.weight
            else -math.inf
        )

    def refitted(
        self,
        weight: float | None,
        first_moment: float,
        second_moment: float,
        min_variance: float,
    ) -> _GaussianComponent:
        """Apply the M-step, given this component's mean responsibility and its moments about the previous mean."""
        if not weight:
            return self if weight is None else self._replace(weight=0.0)
        shift = first_moment / weight
        return _GaussianComponent(
            weight,
            self.mean + shift,
            max(second_moment / weight - shift**2, min_variance),
        )


def fit_mixture(
    windows: DataFrame,
    initial_means: Sequence[float] = DEFAULT_INITIAL_MEANS,
    iterations: int = 15,
    min_variance: float = 1e-4,
) -> DataFrame:
    """Fit a four-component Gaussian mixture to the log window means by expectation maximisation (EM)."""
    mean = F.col("avg_magnitude")
    value = F.col("value")
    components = {
        name: _GaussianComponent(0.25, math.log(initial), 0.25)
        for name, initial in zip(ACTIVITIES, initial_means, strict=True)
    }

    # The E-step reads its parameters from columns, so the same expressions can be reused in every iteration.
    deviations = {name: value - F.col(f"{name}_mean") for name in ACTIVITIES}
    log_densities = {
        n: F.col(f"{n}_log_scale") - d * d / (2 * F.col(f"{n}_variance"))
        for n, d in deviations.items()
    }
    densities = {
        name: F.exp(F.col(name) - F.greatest(*ACTIVITIES)) for name in ACTIVITIES
    }
    responsibilities = {
        name: F.col(name) / sum(map(F.col, ACTIVITIES)) for name in ACTIVITIES
    }
    moments = [
        F.array(F.avg(n), F.avg(F.col(n) * d), F.avg(F.col(n) * d * d)).alias(n)
        for n, d in deviations.items()
    ]

    with cached(
        windows.where(is_finite(mean) & (mean > 0)).select(F.log(mean).alias("value"))
    ) as values:
        for _ in range(iterations):
            parameters = {
                f"{name}_{field}": F.lit(getattr(component, field))
                for name, component in components.items()
                for field in ("mean", "variance", "log_scale")
            }
            with_densities = (
                values.withColumns(parameters)
                .withColumns(log_densities)
                .withColumns(densities)
            )
            stats = with_densities.withColumns(responsibilities).agg(*moments).first()
            components = {
                name: component.refitted(*stats[name], min_variance)
                for name, component in components.items()
            }
    return literal_table(
        windows.sparkSession,
        [
            (name, c.weight, math.exp(c.mean), math.sqrt(c.variance))
            for name, c in components.items()
        ],
        "activity string, weight double, typical_magnitude double, log_spread double",
    )


def learn_limits(
    readings: DataFrame,
    marks: DataFrame,
    step: float = 0.25,
    max_threshold: float = 40.0,
) -> DataFrame:
    """Return the three thresholds that classify the most marked windows correctly, with accuracy counts.

    Thresholds are strictly increasing multiples of ``step``. Ties are broken in favour of the lowest values.
    """
    windows = attach_marks(
        window_means(timed_acceleration(readings).where(has_finite_axes())), marks
    )
    return find_best_thresholds(
        windows.where(F.col("marked_activity").isNotNull()), step, max_threshold
    )


def find_best_thresholds(
    labelled: DataFrame, step: float, max_threshold: float
) -> DataFrame:
    """Run the :func:`learn_limits` search on rows of ``avg_magnitude`` and ``marked_activity``.

    Each window below a threshold adds one to its gain if marked with the lower adjacent activity, and subtracts one
    if marked with the upper. The gains are independent, so after one count per candidate, dynamic programming finds
    the best triple with three running maxima instead of an exhaustive search.
    """
    num_candidates = int(max_threshold / step)
    mean = F.col("avg_magnitude")
    true_label = F.col("marked_activity")
    conditions = {name: true_label == name for name in ACTIVITIES}
    conditions |= {
        "window_count": true_label.isNotNull(),
        "standard_correct_count": true_label == activity_label(mean, DEFAULT_BANDS),
    }
    bucket_id = (F.floor(F.least(mean / step, F.lit(num_candidates))) + 1).alias("id")
    counts = (
        labelled.select(bucket_id, mean, true_label)
        .unionByName(
            labelled.sparkSession.range(1, num_candidates + 1, numPartitions=1),
            allowMissingColumns=True,
        )
        .groupBy("id")
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            )
        )
    )

    window_spec = Window.orderBy("id")
    preceding_rows, all_rows = (
        window_spec.rowsBetween(Window.unboundedPreceding, end)
        for end in (-1, Window.unboundedFollowing)
    )
    candidates = counts.select(
        "id",
        *(
            F.sum(F.col(lower) - F.col(upper)).over(window_spec).alias(lower)
            for lower, upper in pairwise(ACTIVITIES)
        ),
        *(
            F.sum(name).over(all_rows).alias(name)
            for name in ("window_count", "standard_correct_count")
        ),
        _candidate_solution(
            -F.sum(ACTIVITIES[-1]).over(all_rows), F.array().cast("array<double>")
        ).alias("best"),
    ).where(F.col("id") <= num_candidates)
    for level, activity in enumerate(ACTIVITIES[:-1]):
        previous_best = F.min("best").over(preceding_rows) if level else F.col("best")
        thresholds = F.array_append(previous_best["limits"], F.col("id") * float(step))
        extended = _candidate_solution(
            previous_best["loss"] - F.col(activity), thresholds
        )
        candidates = candidates.withColumn(
            "best", F.when(previous_best.isNotNull(), extended)
        )

    best = F.min("best")
    return candidates.agg(
        *(
            best["limits"][level].alias(f"{activity}_below")
            for level, activity in enumerate(ACTIVITIES[:-1])
        ),
        F.max("window_count").alias("window_count"),
        (-best["loss"]).alias("correct_count"),
        F.max("standard_correct_count").alias("standard_correct_count"),
    )


def _candidate_solution(loss: Column, thresholds: Column) -> Column:
    """Build a partial solution struct that sorts best first: most correct labels, then lowest thresholds."""
    return F.struct(loss.alias("loss"), thresholds.alias("limits"))
