"""Train the activity classifier and evaluate it on held-out days."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from gaitway.learning.classifier import (
    accuracy_report,
    predict_held_out,
    build_labelled_features,
    train_classifier,
)
from gaitway.sources.tables import cached, replace_table

log = logging.getLogger(__name__)


def train_and_evaluate(
    readings: DataFrame, marks: DataFrame, model_path: str
) -> DataFrame:
    """Train a classifier, save it with its ``held_out`` and ``accuracy`` tables, and return the held-out predictions."""
    with cached(build_labelled_features(readings, marks)) as windows:
        classifier = train_classifier(windows)
        classifier.save(readings.sparkSession, model_path)
        predictions = replace_table(
            predict_held_out(classifier, windows), f"{model_path}/held_out"
        )
    report = replace_table(accuracy_report(predictions), f"{model_path}/accuracy")
    log.info(
        "held-out accuracy on %s marked windows: model %s, fixed limits %s",
        *report.first(),
    )
    return predictions
