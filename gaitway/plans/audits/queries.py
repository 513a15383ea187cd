"""Data-quality reports on the envelopes, the reading log and the raw table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gaitway.operators import lateness, sensor_audits, transport_audits
from gaitway.plans.inputs import activity_topic, posted, sensor_topic, table


def ingest_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed uploads and readings dropped during ingestion, per day and device."""
    return transport_audits.ingest_loss(posted(spark, data_dir))


def payload_shape_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the sensors and payload schemas that phones send, including when each was first seen."""
    return transport_audits.payload_shapes(posted(spark, data_dir))


def topic_decode_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema violations in the reading log that permissive decoding hides, per day and field."""
    return transport_audits.decode_audit(sensor_topic(data_dir).read(spark))


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset ranges missing from the reading log, which streaming detection silently skips."""
    return transport_audits.offset_gaps(sensor_topic(data_dir).read(spark))


def record_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find record keys shared by multiple devices."""
    return transport_audits.key_collisions(sensor_topic(data_dir).read(spark))


def message_sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, resent and out-of-order uploads per session."""
    return transport_audits.message_sequences(table(spark, data_dir, "readings"))


def sampling_rate_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the observed sampling interval and dropouts per sensor and session."""
    return sensor_audits.sampling_rates(table(spark, data_dir, "readings"))


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs where a sensor is stuck at one value, which detection misclassifies as steady activity."""
    return sensor_audits.stuck_runs(table(spark, data_dir, "readings"))


def gravity_bias_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which sessions' accelerometers still include gravity, so that a phone at rest is labelled running."""
    return sensor_audits.gravity_bias(table(spark, data_dir, "readings"))


def sensor_quality_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up raw reading counts and quality issues by day, sensor and accuracy level, with subtotals."""
    return sensor_audits.quality_rollup(table(spark, data_dir, "readings"))


def device_clock_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify devices whose fast clocks make other devices' readings late, or whose own readings are always late."""
    return lateness.clock_skew(table(spark, data_dir, "readings"))


def detection_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the latency from window end to label publication, per hour."""
    return lateness.publishing_latency(activity_topic(data_dir).read(spark))
