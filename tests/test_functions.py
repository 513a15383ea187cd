"""Edge case tests for column functions."""

from __future__ import annotations

import hashlib
import math
from datetime import date

import pytest
from pyspark.sql import Column
from pyspark.sql import functions as F

from gaitway import Bands, WindowSpec
from gaitway.functions.motion import activity_confidence, activity_label, magnitude
from gaitway.functions.numbers import floor_div, log_bucket
from gaitway.functions.times import event_time, format_utc, parse_utc, utc_date
from tests.builders import START_NS, at, nanos
from tests.comparison import assert_rows, collect_rows


def value() -> Column:
    return F.col("value")


def evaluate(spark, data_type, values, *expressions) -> list[tuple]:
    df = spark.createDataFrame(list(enumerate(values)), f"place int, value {data_type}")
    return [row[1:] for row in sorted(collect_rows(df.select("place", *expressions)))]


def test_mean_equal_to_threshold_falls_in_upper_band(spark):
    means = [0.0, 1.999, 2.0, 7.999, 8.0, 19.999, 20.0, None, math.nan]
    labels = evaluate(
        spark, "double", means, activity_label(value()), activity_confidence(value())
    )
    lower_band_labels = (
        [("stationary", 0.95)] * 2 + [("walking", 0.85)] * 2 + [("running", 0.75)] * 2
    )
    assert labels == lower_band_labels + [("sprinting", 0.70)] * 3


def test_null_and_nan_use_configured_unknown_label(spark):
    bands = Bands(1, 2, 3, unknown_label="unknown")
    values = [None, math.nan, math.inf, 1.5]
    labels = evaluate(
        spark,
        "double",
        values,
        activity_label(value(), bands),
        activity_confidence(value(), bands),
    )
    assert labels == [
        ("unknown", None),
        ("unknown", None),
        ("sprinting", 0.70),
        ("walking", 0.85),
    ]


def test_magnitude_ignores_signs_and_propagates_nulls(spark):
    axes = spark.createDataFrame(
        [(2.0, 3.0, 6.0), (-2.0, 3.0, -6.0), (None, 1.0, 1.0)],
        "x double, y double, z double",
    )
    assert_rows(axes.select(magnitude()), [(7.0,), (7.0,), (None,)])


def test_event_time_has_floating_point_seconds_precision(spark):
    times = evaluate(
        spark,
        "long",
        [nanos(2), nanos(2) - 128, nanos(2) - 129, None],
        event_time(value()),
    )
    assert times == [(at(2),), (at(2),), (at(1.999999),), (None,)]


def test_utc_date_and_format_ignore_session_time_zone(spark):
    timestamp = event_time(value())
    actual = evaluate(
        spark, "long", [START_NS, nanos(-1)], utc_date(timestamp), format_utc(timestamp)
    )
    assert actual == [
        (date(2024, 1, 1), "2024-01-01 00:00:00"),
        (date(2023, 12, 31), "2023-12-31 23:59:59"),
    ]


def test_timestamp_strings_round_trip_across_dst_transitions(spark):
    texts = [
        "2024-03-10 02:30:00",
        "2024-11-03 01:30:00",
        "2024-11-03 04:00:00",
        "2024-11-03 05:00:00",
    ]
    assert evaluate(spark, "string", texts, format_utc(parse_utc(value()))) == [
        (text,) for text in texts
    ]


def test_floor_div_is_exact_over_full_long_range(spark):
    values = [-(2**63), -1001, -1000, -1, 0, 999, 2**53 + 1, 2**63 - 1]
    assert evaluate(spark, "long", values, floor_div(value(), 1000)) == [
        (number // 1000,) for number in values
    ]


def test_log_bucket_preserves_sort_order(spark):
    sorted_values = [
        -math.inf,
        -1e308,
        -3.0,
        -1e-300,
        0.0,
        1e-300,
        0.5,
        20.0,
        1e308,
        math.inf,
        math.nan,
    ]
    buckets = evaluate(spark, "double", sorted_values, log_bucket(value()))
    assert buckets == sorted(buckets)


@pytest.mark.parametrize(
    "settings",
    [(10, 0), (2, 10), (10, 2, -1), (10, 2, 10, ()), (10, 2, 10, ("sensor_type",))],
)
def test_window_spec_rejects_invalid_settings(settings):
    with pytest.raises(ValueError):
        WindowSpec(*settings)
