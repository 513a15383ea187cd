"""Tests that validate the ML models against NumPy reference implementations and on held-out days."""

from __future__ import annotations

import math
import random

import numpy as np
import pandas as pd
import pytest

from gaitway import ACTIVITIES, schemas
from gaitway.config import CONFIDENCES, WINDOW_KEY
from gaitway.jobs.training import train_and_evaluate
from gaitway.learning import limits
from gaitway.learning.classifier import (
    ActivityClassifier,
    build_labelled_features,
    train_classifier,
)
from gaitway.learning.features import motion_features
from gaitway.learning.forecast import forecast_examples
from gaitway.learning.patterns import cluster_motion_patterns
from gaitway.plans.inputs import stored_windows, stream, table
from gaitway.plans.models import queries
from gaitway.plans.sql_text import read_sql
from gaitway.sources.tables import read_table, stream_table
from gaitway.streaming.running import await_queries
from gaitway.streaming.scoring import SCORED_WINDOWS, start_scoring
from tests.builders import Inbox, at, make_df, reading, window
from tests.comparison import assert_rows, collect_rows, run_sql

FINITE_READINGS = (
    "(SELECT * FROM readings WHERE isfinite(x) AND isfinite(y) AND isfinite(z))"
)


def finite_means(spark, data_dir) -> np.ndarray:
    means = stored_windows(spark, data_dir).toArrow()["avg_magnitude"].to_numpy()
    return means[np.isfinite(means)]


def band_index(means) -> np.ndarray:
    return np.searchsorted([2, 8, 20], means, side="right")


def held_out_windows(data_dir: str, readings_relation: str, columns: str):
    statement = f"""
        WITH detected AS ({read_sql("shared_sql/detected", readings_relation)}),
             judged AS ({read_sql("shared_sql/marked", "detected")})
        SELECT event_timestamp, session_id, device_id, {columns}
        FROM detected LEFT JOIN judged USING (event_timestamp, session_id, device_id)
        WHERE day(event_timestamp) % 2 = 0"""
    return collect_rows(run_sql(statement, data_dir))


@pytest.mark.parametrize("data", ["odd_data", "medium_data"])
def test_kmeans_matches_lloyds_algorithm(spark, request, data):
    data_dir = request.getfixturevalue(data)
    values = finite_means(spark, data_dir)
    centroids = np.array([1.0, 5, 14, 26])
    for iteration in range(1, 31):
        assignments, prev_centroids = (
            np.abs(values[:, None] - centroids).argmin(axis=1),
            centroids,
        )
        centroids = np.array(
            [values[assignments == cluster].mean() for cluster in range(4)]
        )
        if np.abs(centroids - prev_centroids).max() <= 0.01:
            break
    upper_bounds = [*((centroids[:-1] + centroids[1:]) / 2).tolist(), None]
    expected = zip(
        ACTIVITIES,
        centroids.tolist(),
        np.bincount(assignments).tolist(),
        upper_bounds,
        [iteration] * 4,
    )
    assert_rows(queries.fit_bands_kmeans(spark, data_dir), expected)


def test_kmeans_assigns_ties_to_lower_centroid_and_leaves_empty_clusters_unchanged(
    spark,
):
    fitted = limits.cluster_means(
        make_df(
            spark, "activities", [window(0, 2, mean=3.0), window(1, 4, mean=math.nan)]
        )
    )
    assert_rows(
        fitted,
        zip(
            ACTIVITIES,
            [3.0, 5.0, 14.0, 26.0],
            [1, 0, 0, 0],
            [4.0, 9.5, 20.0, None],
            [2] * 4,
        ),
    )


def test_mixture_matches_expectation_maximisation(spark, odd_data):
    means = finite_means(spark, odd_data)
    values = np.log(means[means > 0])[:, None]
    weight = np.full(4, 0.25)
    mean = np.log([1, 5, 14, 26])
    variance = np.full(4, 0.25)
    for _ in range(15):
        density = (
            weight
            * np.exp(-((values - mean) ** 2) / (2 * variance))
            / np.sqrt(variance)
        )
        posterior = density / density.sum(axis=1, keepdims=True)
        weight = posterior.mean(axis=0)
        mean = (posterior * values).sum(axis=0) / posterior.sum(axis=0)
        variance = np.maximum(
            (posterior * (values - mean) ** 2).sum(axis=0) / posterior.sum(axis=0), 1e-4
        )
    expected = zip(
        ACTIVITIES, weight.tolist(), np.exp(mean).tolist(), np.sqrt(variance).tolist()
    )
    assert_rows(queries.fit_magnitude_mixture(spark, odd_data), expected)


def test_empty_mixture_component_keeps_initial_mean_and_variance(spark):
    fitted = limits.fit_mixture(
        make_df(spark, "activities", [window(0, 2, mean=1e-200)]), iterations=2
    )
    assert_rows(
        fitted,
        zip(
            ACTIVITIES,
            [1.0, 0.0, 0.0, 0.0],
            [1e-200, 5.0, 14.0, 26.0],
            [0.01, 0.5, 0.5, 0.5],
        ),
    )


@pytest.fixture(scope="module")
def trained(spark, medium_data, tmp_path_factory):
    model_path = f"{tmp_path_factory.mktemp('models')}/first"
    inputs = table(spark, medium_data, "readings"), table(
        spark, medium_data, "activity_marks"
    )
    return model_path, train_and_evaluate(*inputs, model_path)


def test_classifier_outperforms_fixed_thresholds_on_held_out_days(spark, trained):
    model_path, predictions = trained
    labelled = predictions.dropna(subset="marked_activity").toArrow().to_pandas()
    accuracies = [
        (labelled.marked_activity == labelled[c]).mean()
        for c in ("predicted_activity", "limits_activity")
    ]
    assert len(labelled) > 400 and accuracies[0] > accuracies[1] + 0.05
    assert_rows(
        spark.read.parquet(f"{model_path}/accuracy"),
        [(len(labelled), *map(float, accuracies))],
    )
    with pytest.raises(FileExistsError):
        ActivityClassifier(None).save(spark, model_path)


def test_saved_classifier_streaming_predictions_match_batch(
    spark, medium_data, trained, tmp_path
):
    readings = stream(spark, medium_data, "readings")
    await_queries(
        start_scoring(readings, trained[0], f"{tmp_path}/out", f"{tmp_path}/checkpoint")
    )
    streamed = read_table(spark, f"{tmp_path}/out", SCORED_WINDOWS)
    batch = ActivityClassifier.load(spark, trained[0]).predict(
        motion_features(table(spark, medium_data, "readings"))
    )
    closed_windows = run_sql(
        read_sql("shared_sql/finished", FINITE_READINGS), medium_data
    )
    last_closed_ts = max(row[0] for row in collect_rows(closed_windows))
    assert_rows(
        streamed,
        [
            row
            for row in collect_rows(batch.select(*streamed.columns))
            if row[0] <= last_closed_ts
        ],
    )


def test_classifier_falls_back_to_thresholds_when_all_labels_are_held_out(
    spark, tmp_path
):
    day_two = 86_400
    label = {
        "mark_id": 0,
        "session_id": "s",
        "device_id": "d",
        "marked_activity": "sprinting",
    }
    labels = make_df(
        spark,
        "activity_marks",
        [label | {"started_at": at(day_two), "ended_at": at(day_two + 100)}],
    )
    features = build_labelled_features(
        make_df(spark, "readings", [reading(day_two + 50)]), labels
    )
    train_classifier(features).save(spark, f"{tmp_path}/model")

    inbox = Inbox(tmp_path, "readings")
    for row in (reading(1, 1.0), reading(1.5, 5.0), reading(100)):
        readings = stream_table(spark, inbox.add([row]).path, schemas.READINGS)
        await_queries(
            start_scoring(
                readings,
                f"{tmp_path}/model",
                f"{tmp_path}/out",
                f"{tmp_path}/checkpoint",
            )
        )
    scored = read_table(spark, f"{tmp_path}/out", SCORED_WINDOWS)
    assert_rows(
        scored, [(at(end), "s", "d", "walking", 0.85) for end in (2, 4, 6, 8, 10)]
    )


def test_models_handle_single_class_and_constant_features(spark):
    readings = make_df(
        spark, "readings", [reading(second, 9.0) for second in range(60)]
    )
    label = {
        "mark_id": 0,
        "session_id": "s",
        "device_id": "d",
        "marked_activity": "stationary",
    }
    labels = make_df(
        spark, "activity_marks", [label | {"started_at": at(0), "ended_at": at(60)}]
    )
    scored = train_classifier(build_labelled_features(readings, labels)).predict(
        motion_features(readings)
    )
    assert_rows(
        scored.select("predicted_activity", "confidence").distinct(),
        [("stationary", 1.0)],
    )
    assert_rows(cluster_motion_patterns(readings).select("pattern").distinct(), [(0,)])


def test_every_edge_case_window_gets_a_prediction(spark, odd_data):
    predictions = queries.train_activity_classifier(spark, odd_data)
    assert_rows(
        predictions.drop("predicted_activity"),
        held_out_windows(odd_data, FINITE_READINGS, "marked_activity"),
    )
    assert {row.predicted_activity for row in predictions.collect()} <= set(ACTIVITIES)

    scored = queries.stream_score_classifier(spark, odd_data)
    closed_windows = run_sql(
        read_sql("shared_sql/finished", FINITE_READINGS), odd_data
    ).select(list(WINDOW_KEY))
    assert_rows(scored.select(*WINDOW_KEY), collect_rows(closed_windows))
    assert all(
        row.predicted_activity in ACTIVITIES and 0.25 <= row.confidence <= 1
        for row in scored.collect()
    )


def test_every_edge_case_window_gets_a_calibrated_confidence(spark, odd_data):
    calibrated = queries.calibrate_confidence(spark, odd_data)
    expected = held_out_windows(
        odd_data, "readings", "detected.avg_magnitude, activity, marked_activity"
    )
    assert_rows(calibrated.drop("confidence"), expected)
    assert all(0 <= row.confidence <= 1 for row in calibrated.collect())


def test_calibrated_confidences_outperform_fixed_confidences(spark, medium_data):
    pdf = (
        queries.calibrate_confidence(spark, medium_data)
        .dropna(subset="marked_activity")
        .toArrow()
        .to_pandas()
    )
    is_correct = pdf.activity == pdf.marked_activity
    baseline = pdf.activity.map(dict(zip(ACTIVITIES, CONFIDENCES)))
    assert len(pdf) > 400
    assert ((pdf.confidence - is_correct) ** 2).mean() < 0.8 * (
        (baseline - is_correct) ** 2
    ).mean()


def future_labels(data_dir: str) -> pd.DataFrame:
    statement = f"""
        WITH kept AS ({read_sql("shared_sql/stored_windows")})
        SELECT a.event_timestamp, a.session_id, a.device_id, b.activity AS later,
               day(a.event_timestamp) % 2 = 1 AS training
        FROM kept AS a JOIN kept AS b
          ON a.session_id IS NOT DISTINCT FROM b.session_id AND a.device_id IS NOT DISTINCT FROM b.device_id
         AND b.event_timestamp = a.event_timestamp + INTERVAL 20 SECOND AND b.activity IN {ACTIVITIES}"""
    return run_sql(statement, data_dir).to_pandas(timestamp_as_object=True)


@pytest.mark.parametrize("data", ["odd_data", "medium_data"])
def test_forecast_outperforms_base_rates_on_held_out_days(spark, request, data):
    data_dir = request.getfixturevalue(data)
    forecast = queries.forecast_next_activity(spark, data_dir)
    labels = future_labels(data_dir)
    assert_rows(
        forecast.select(*WINDOW_KEY, "later_activity"),
        labels[~labels.training].iloc[:, :4].to_numpy(),
    )

    pdf = forecast.toArrow().to_pandas()
    probabilities = pdf[[f"p_{name}" for name in ACTIVITIES]].to_numpy()
    outcomes = pdf.later_activity.to_numpy()[:, None] == np.array(ACTIVITIES)
    base_rates = np.array(
        [(labels[labels.training].later == name).mean() for name in ACTIVITIES]
    )
    assert (probabilities >= 0).all() and np.allclose(probabilities.sum(axis=1), 1)
    assert ((probabilities - outcomes) ** 2).sum() < 0.85 * (
        (base_rates - outcomes) ** 2
    ).sum()


def test_forecast_features_do_not_leak_future_windows(spark):
    def build_examples(future_mean: float) -> list[tuple]:
        rows = [
            window(n, 2 * n, mean=n / 2 if n < 10 else future_mean) for n in range(20)
        ]
        return collect_rows(forecast_examples(make_df(spark, "activities", rows)))

    assert build_examples(0.1) == build_examples(50.0) != []


@pytest.mark.parametrize("data", ["odd_data", "medium_data"])
def test_motion_clusters_have_lower_inertia_than_fixed_bands(spark, request, data):
    data_dir = request.getfixturevalue(data)
    clustered = queries.discover_motion_patterns(spark, data_dir)
    features_sql = f"""
        SELECT event_timestamp, session_id, device_id, avg(magnitude), stddev_samp(magnitude),
               sqrt(avg(x) ^ 2 + avg(y) ^ 2 + avg(z) ^ 2)
        FROM ({read_sql("shared_sql/in_windows", FINITE_READINGS)}) GROUP BY ALL HAVING count(*) >= 10"""
    assert_rows(
        clustered.drop("pattern"), collect_rows(run_sql(features_sql, data_dir))
    )

    pdf = clustered.toArrow().to_pandas()
    points = np.log1p(pdf[["mean_magnitude", "std_magnitude", "bias"]])

    def compute_inertia(groups) -> float:
        return (
            ((points - points.groupby(groups).transform("mean")) ** 2).to_numpy().sum()
        )

    assert set(pdf.pattern) <= set(range(6))
    assert compute_inertia(pdf.pattern) < 0.85 * compute_inertia(
        band_index(pdf.mean_magnitude)
    )
