"""An activity classifier trained on wearer annotations (marks), with probabilities as confidence scores."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaitway.config import (
    ACTIVITIES,
    DEFAULT_BANDS,
    DEFAULT_WINDOW_SPEC,
    WINDOW_KEY,
    Bands,
)
from gaitway.functions.motion import (
    activity_from_level,
    activity_confidence,
    activity_label,
    activity_level,
)
from gaitway.functions.numbers import finite_or_null
from gaitway.learning.features import (
    feature_aggregates,
    motion_features,
    is_training_day,
)
from gaitway.operators.marks import attach_marks
from gaitway.operators.samples import timed_acceleration
from gaitway.operators.windows import aggregate_windows
from gaitway.sources import files
from gaitway.sources.tables import cached

log = logging.getLogger(__name__)

_INPUT_COLUMNS = (
    "mean_magnitude",
    "std_magnitude",
    "min_magnitude",
    "max_magnitude",
    "bias",
    "swing",
)


@dataclass(frozen=True)
class ActivityClassifier:
    """A random forest over the motion features. Falls back to fixed thresholds when there is no training data."""

    forest: RandomForestClassificationModel | None

    @classmethod
    def fit(
        cls, windows: DataFrame, num_trees: int = 20, max_depth: int = 5, seed: int = 1
    ) -> ActivityClassifier:
        """Fit on the features of windows whose ``marked_activity`` is a known activity."""
        examples = windows.select(
            _feature_vector().alias("features"),
            activity_level(F.col("marked_activity")).alias("label"),
        )
        with cached(examples.where(F.col("label").isNotNull())) as labelled:
            if labelled.isEmpty():
                log.warning(
                    "no marked windows to learn from; the classifier will apply the fixed limits"
                )
                return cls(None)
            # Adjacent windows are near-duplicates, so each leaf must span several marks to avoid overfitting.
            estimator = RandomForestClassifier(
                numTrees=num_trees,
                maxDepth=max_depth,
                minInstancesPerNode=20,
                seed=seed,
            )
            return cls(estimator.fit(labelled))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ActivityClassifier:
        """Load a classifier written to ``path`` by :meth:`save`."""
        if files.exists(spark, f"{path}/fixed-limits"):
            return cls(None)
        return cls(RandomForestClassificationModel.load(f"{path}/forest"))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save to a new path. Existing models are never overwritten because a stream may be using them."""
        if files.exists(spark, path):
            raise FileExistsError(
                f"{path} exists already; save each model under a path of its own"
            )
        if self.forest is None:
            files.make_folder(spark, f"{path}/fixed-limits")
        else:
            self.forest.save(f"{path}/forest")

    def predict(self, windows: DataFrame) -> DataFrame:
        """Add ``probabilities`` indexed by activity level, the top ``predicted_activity`` and its ``confidence``."""
        if self.forest is None:
            scored = windows.withColumn(
                "probabilities", _rule_based_probabilities(F.col("mean_magnitude"))
            )
        else:
            predictions = self.forest.transform(
                windows.withColumn("features", _feature_vector())
            )
            scored = predictions.select(
                *windows.columns,
                vector_to_array(F.col("probability")).alias("probabilities"),
            )
        max_probability = F.array_max("probabilities")
        predicted_activity = activity_from_level(
            F.array_position("probabilities", max_probability) - 1
        )
        return scored.withColumns(
            {"predicted_activity": predicted_activity, "confidence": max_probability}
        )


def build_labelled_features(readings: DataFrame, marks: DataFrame) -> DataFrame:
    """Compute motion features for each window and attach its ``marked_activity``, if any."""
    return attach_marks(motion_features(readings), marks)


def train_classifier(windows: DataFrame) -> ActivityClassifier:
    """Fit a classifier on the training-day rows of :func:`build_labelled_features`."""
    return ActivityClassifier.fit(windows.where(is_training_day()))


def predict_held_out(classifier: ActivityClassifier, windows: DataFrame) -> DataFrame:
    """Return the marked, predicted and threshold-based labels for held-out rows of :func:`build_labelled_features`."""
    windows = windows.where(~is_training_day())
    baseline_label = activity_label(F.col("mean_magnitude")).alias("limits_activity")
    return classifier.predict(windows).select(
        *WINDOW_KEY, "marked_activity", "predicted_activity", baseline_label
    )


def accuracy_report(predictions: DataFrame) -> DataFrame:
    """Summarise :func:`predict_held_out` in one row: marked window count, model accuracy and threshold accuracy."""
    true_label = F.col("marked_activity")
    return predictions.agg(
        F.count(true_label).alias("marked_count"),
        F.avg((true_label == F.col("predicted_activity")).cast("double")).alias(
            "model_accuracy"
        ),
        F.avg((true_label == F.col("limits_activity")).cast("double")).alias(
            "limits_accuracy"
        ),
    )


def calibrated_windows(
    readings: DataFrame, marks: DataFrame, bands: Bands = DEFAULT_BANDS
) -> DataFrame:
    """Label held-out windows by threshold, using the classifier's probability for that label as the confidence."""
    aggregates = (F.avg("magnitude").alias("avg_magnitude"), *feature_aggregates())
    windows = aggregate_windows(
        timed_acceleration(readings), DEFAULT_WINDOW_SPEC, *aggregates
    )
    windows = files.checkpointed(attach_marks(windows, marks))
    classifier = ActivityClassifier.fit(windows.where(is_training_day()))
    label_probability = F.get("probabilities", activity_level(F.col("activity")))
    return (
        classifier.predict(windows.where(~is_training_day()))
        .withColumn("activity", activity_label(F.col("avg_magnitude"), bands))
        .withColumn("confidence", F.coalesce(label_probability, F.lit(0.0)))
        .select(
            *WINDOW_KEY, "avg_magnitude", "activity", "marked_activity", "confidence"
        )
    )


def _feature_vector() -> Column:
    # Round off floating-point error that depends on summation order, so batch and streaming take the same tree branches.
    quantised = (
        F.coalesce(finite_or_null(F.rint(F.col(name) * 1e6)), F.lit(0.0))
        for name in _INPUT_COLUMNS
    )
    return array_to_vector(F.array(*quantised))


def _rule_based_probabilities(mean_magnitude: Column) -> Column:
    label = activity_label(mean_magnitude)
    confidence = activity_confidence(mean_magnitude)
    other_probability = (1 - confidence) / (len(ACTIVITIES) - 1)
    return F.array(
        *(
            F.when(label == name, confidence).otherwise(other_probability)
            for name in ACTIVITIES
        )
    )
