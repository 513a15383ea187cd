"""Reports on wearer activity and device traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gaitway.operators import similarity, smoothing, summaries, traffic
from gaitway.plans.inputs import stored_windows, table


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each recording session's time range, time per activity, intensity and dominant activity."""
    return summaries.session_summary(stored_windows(spark, data_dir))


def daily_activity_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily time per activity, weekly active time and streak per device, counting session overlaps once."""
    return summaries.daily_totals(stored_windows(spark, data_dir))


def daily_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most active devices per day."""
    return summaries.daily_leaderboard(stored_windows(spark, data_dir))


def activity_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transition counts and probabilities between activities."""
    return summaries.transitions(stored_windows(spark, data_dir))


def workout_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each device's workouts: periods of sustained movement that may span short rests and multiple sessions."""
    return summaries.workout_episodes(stored_windows(spark, data_dir))


def peak_effort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each device's peak sustained intensity over 30 seconds, one minute and five minutes."""
    return summaries.peak_effort(stored_windows(spark, data_dir))


def fleet_activity_by_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of reporting devices and their dominant activities per minute."""
    return summaries.fleet_by_minute(stored_windows(spark, data_dir))


def smooth_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth the activity timeline by balancing agreement with the stored labels against a switching penalty."""
    return smoothing.smooth_labels(stored_windows(spark, data_dir))


def approx_similar_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each session's five nearest neighbours by intensity distribution."""
    return similarity.nearest_sessions(
        similarity.intensity_profiles(stored_windows(spark, data_dir))
    )


def approx_magnitude_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily quantiles of raw magnitude per sensor, for drift monitoring."""
    return traffic.magnitude_quantiles(table(spark, data_dir, "readings"))


def approx_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and trailing-week distinct counts of the devices and sessions that send readings."""
    return traffic.active_devices(table(spark, data_dir, "readings"))


def approx_heavy_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter devices by reading volume."""
    return traffic.heavy_devices(table(spark, data_dir, "readings"))
