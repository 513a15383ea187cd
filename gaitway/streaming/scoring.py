"""Streaming activity detection using a trained model instead of fixed thresholds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from gaitway.config import DEFAULT_WINDOW_SPEC, WindowSpec
from gaitway.learning.classifier import ActivityClassifier
from gaitway.learning.features import motion_features
from gaitway.sources.sinks import TableSink
from gaitway.streaming.running import start

SCORED_WINDOWS = "event_timestamp timestamp, session_id string, device_id string, predicted_activity string, confidence double"


def start_scoring(
    readings: DataFrame,
    model_path: str,
    table: str,
    checkpoint: str,
    spec: WindowSpec = DEFAULT_WINDOW_SPEC,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each finalised window once, with the label and probability predicted by the model at ``model_path``."""
    scored_df = ActivityClassifier.load(readings.sparkSession, model_path).predict(
        motion_features(readings, spec)
    )
    output_df = scored_df.select(
        "event_timestamp", *spec.keys, "predicted_activity", "confidence"
    )
    return start(
        output_df, TableSink(table), checkpoint, interval, f"features-{spec.name}"
    )
