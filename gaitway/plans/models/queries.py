"""Model training and scoring queries. Supervised models are trained on odd days and evaluated on even days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gaitway.jobs.training import train_and_evaluate
from gaitway.learning import classifier, forecast, limits, patterns
from gaitway.plans.inputs import stored_windows, stream, table
from gaitway.sources.files import create_run_folder
from gaitway.sources.tables import read_table
from gaitway.streaming.running import await_queries
from gaitway.streaming.scoring import SCORED_WINDOWS, start_scoring


def fit_bands_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose classification thresholds from unlabelled history by clustering the window means into four levels."""
    return limits.cluster_means(stored_windows(spark, data_dir))


def fit_magnitude_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a mixture model with four intensity components to the window means."""
    return limits.fit_mixture(stored_windows(spark, data_dir))


def learn_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three thresholds that best match wearer annotations."""
    return limits.learn_limits(*_readings_and_marks(spark, data_dir))


def train_activity_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a classifier, and return its predictions for the held-out days."""
    model_path = f"{create_run_folder(spark, 'training')}/model"
    return train_and_evaluate(*_readings_and_marks(spark, data_dir), model_path).drop(
        "limits_activity"
    )


def stream_score_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a classifier, then run streaming detection with the saved model instead of fixed thresholds."""
    run_dir = create_run_folder(spark, "scoring")
    labelled_features = classifier.build_labelled_features(
        *_readings_and_marks(spark, data_dir)
    )
    classifier.train_classifier(labelled_features).save(spark, f"{run_dir}/model")
    await_queries(
        start_scoring(
            stream(spark, data_dir, "readings"),
            f"{run_dir}/model",
            f"{run_dir}/scored",
            f"{run_dir}/checkpoint",
        )
    )
    return read_table(spark, f"{run_dir}/scored", SCORED_WINDOWS)


def calibrate_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labelled windows with confidence calibrated to the probability that the label is correct."""
    return classifier.calibrated_windows(*_readings_and_marks(spark, data_dir))


def forecast_next_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each session's activity probabilities 20 seconds ahead."""
    return forecast.forecast_activity(stored_windows(spark, data_dir))


def discover_motion_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster unlabelled windows into motion patterns to reveal movement types that the bands cannot distinguish."""
    return patterns.cluster_motion_patterns(table(spark, data_dir, "readings"))


def _readings_and_marks(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return table(spark, data_dir, "readings"), table(spark, data_dir, "activity_marks")
