"""SparkSession setup for the command-line jobs, and temporary per-query config overrides."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Defaults for jobs over large tables. Values set by the cluster or `spark-submit` take precedence.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default timestamp encoding, this one has statistics, so time filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# Settings that can only be applied when the session is created.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs that build a plan per batch or iteration would otherwise capture a Python stack trace for every expression,
    # and every stream would recompile its generated code for its own class loader.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
}


def get_or_create_session(app_name: str) -> SparkSession:
    """Return the active session or create one, applying any recommended settings that are not already set."""
    spark = SparkSession.getActiveSession()
    if spark is None:
        spark = (
            SparkSession.builder.appName(app_name)
            .config(map=STARTUP_SETTINGS)
            .getOrCreate()
        )
    for key, value in get_unset_defaults(spark, RECOMMENDED_SETTINGS).items():
        spark.conf.set(key, value)
    return spark


def get_unset_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> dict[str, str]:
    """Return the entries of ``defaults`` that are not explicitly set in the session."""
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings. A stream started inside the block keeps them for its lifetime."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    changed_keys = [key for key in values if previous_values[key] != values[key]]
    for key in changed_keys:
        spark.conf.set(key, values[key])
    try:
        yield
    finally:
        for key in changed_keys:
            if previous_values[key] is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, previous_values[key])
