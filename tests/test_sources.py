"""Tests for source URIs, configuration and working directories. Host names and credentials are fictitious."""

from __future__ import annotations

import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest

from gaitway import schemas
from gaitway.operators.records import (
    ORIGIN_HEADERS,
    decode_activities,
    decode_readings,
    encode_activities,
    encode_readings,
)
from gaitway.session import get_unset_defaults, settings
from gaitway.sources import files
from gaitway.sources.keyed_table import KeyedTable
from gaitway.sources.tables import empty_table, literal_table
from gaitway.sources.topics import FolderTopic, KafkaTopic, open_topic
from gaitway.sources.warehouse import Warehouse
from gaitway.streaming.running import state_partitions
from tests.builders import Inbox, at, make_df, log_rows, reading, reading_json, window
from tests.comparison import assert_rows

CLUSTER_WITHOUT_SHARED_STORAGE = SimpleNamespace(
    conf={},
    sparkContext=SimpleNamespace(
        master="spark://head:7077", getCheckpointDir=lambda: None
    ),
)


def test_kafka_topic_reads_from_earliest_offset_and_tolerates_data_loss():
    topic = open_topic("kafka://one:9092,two:9092/readings?maxOffsetsPerTrigger=500")
    assert topic.read_options == {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "subscribe": "readings",
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
        "includeHeaders": "true",
        "maxOffsetsPerTrigger": "500",
    }
    assert topic.write_options["topic"] == "readings"
    assert open_topic("hdfs://head/topics/readings") == FolderTopic(
        "hdfs://head/topics/readings"
    )
    with pytest.raises(ValueError):
        open_topic("kafka://one:9092")


def test_connector_rows_map_to_log_records_and_back(spark):
    schema = (
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, "
        "timestampType int, headers array<struct<key: string, value: binary>>"
    )
    row = (
        b"k",
        reading_json(reading(1, 2.5)).encode(),
        "readings",
        3,
        17,
        at(0),
        0,
        [(ORIGIN_HEADERS[0], b"1")],
    )
    records = KafkaTopic.from_connector(spark.createDataFrame([row], schema))
    assert records.dtypes == empty_table(spark, schemas.LOG_RECORDS).dtypes
    assert_rows(
        decode_readings(records).select("partition_id", "log_offset", "x"),
        [(3, 17, 2.5)],
    )
    assert KafkaTopic.to_connector(records).columns == ["key", "value", "headers"]


def test_folder_topic_offsets_are_consecutive_and_preserved_on_copy(spark, tmp_path):
    topic = FolderTopic(f"{tmp_path}/log")
    for values in (range(20), [], range(20, 25)):
        topic.append(
            encode_readings(make_df(spark, "readings", [reading(1, x) for x in values]))
        )
    shutil.copytree(topic.path, tmp_path / "copy", copy_function=shutil.copyfile)
    for path in (topic.path, f"{tmp_path}/copy"):
        offsets = decode_readings(FolderTopic(path).read(spark)).select(
            "partition_id", "log_offset", "x"
        )
        assert_rows(offsets, [(0, offset, float(offset)) for offset in range(25)])


def test_append_to_externally_written_log_continues_after_last_offset(spark, tmp_path):
    topic = FolderTopic(
        Inbox(tmp_path, "sensor_topic").add(log_rows("{}", first=41)).path
    )
    topic.append(encode_readings(make_df(spark, "readings", [reading(1)])))
    assert_rows(topic.read(spark).select("log_offset"), [(41,), (42,)])


def test_activities_are_published_in_event_time_order(spark, tmp_path):
    times = [(7 * i) % 50 for i in range(50)]
    records = encode_activities(
        make_df(spark, "activities", [window(0, seconds) for seconds in times])
    )
    FolderTopic(str(tmp_path)).append(records)
    published = decode_activities(FolderTopic(str(tmp_path)).read(spark)).select(
        "log_offset", "event_timestamp"
    )
    assert_rows(published, [(seconds, at(seconds)) for seconds in times])
    kafka_values = [row.value for row in KafkaTopic.to_connector(records).collect()]
    assert kafka_values == sorted(kafka_values) and len(kafka_values) == 50


def test_keyed_table_stays_compacted_across_reopens_and_batch_retries(spark, tmp_path):
    expected, schema = {}, "key int, value int"
    for batch_id in range(14):
        table = KeyedTable(str(tmp_path), schema, ["key"], fan_in=2)
        key = [None, 1, 2, batch_id][batch_id % 4]
        changes = literal_table(spark, [(key, batch_id), (key, -1)], schema)
        for _ in range(2 if batch_id in (3, 7, 8) else 1):
            assert_rows(table.lookup(changes, batch_id), expected.get(key, []))
            table.write(changes, batch_id)
        expected[key] = [(key, batch_id), (key, -1)]
    assert_rows(table.read(spark), [row for rows in expected.values() for row in rows])
    assert len(list(tmp_path.iterdir())) == 7


def test_warehouse_loads_from_settings_and_omits_credentials_from_repr(spark):
    session = spark.newSession()
    assert Warehouse.from_settings(session) is None
    options = {
        "url": "jdbc:example://host/db",
        "activity_table": "labels",
        "connections": "3",
        "password": "made-up",
    }
    for key, value in options.items():
        session.conf.set(f"spark.gaitway.warehouse.{key}", value)
    warehouse = Warehouse.from_settings(session)
    assert warehouse == Warehouse(
        "jdbc:example://host/db", {"password": "made-up"}, "labels", connections=3
    )
    assert "made-up" not in repr(warehouse)


def test_temporary_settings_are_reverted_and_defaults_do_not_override_session_conf(
    spark,
):
    session = spark.newSession()
    set_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxPartitionBytes"
    overrides = {set_key: "3", unset_key: "1024"}
    with settings(session, overrides):
        assert {key: session.conf.get(key) for key in overrides} == overrides
    assert session.conf.get(set_key) == "8"
    assert get_unset_defaults(session, overrides) == {unset_key: "1024"}


def test_state_partitions_are_capped_at_core_count_in_local_mode(spark):
    session = spark.newSession()
    for configured, expected in ((1, 1), (5000, spark.sparkContext.defaultParallelism)):
        session.conf.set("spark.sql.shuffle.partitions", configured)
        assert state_partitions(session) == expected


def test_run_folders_are_unique_and_created_under_shared_folder(spark):
    first = files.create_run_folder(spark, "job")
    second = files.create_run_folder(spark, "job")
    assert first != second
    assert Path(first).parent == Path(files.shared_folder(spark))


def test_cluster_does_not_fall_back_to_local_storage():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        files.shared_folder(CLUSTER_WITHOUT_SHARED_STORAGE)
    with pytest.raises(ValueError, match="embedded"):
        Warehouse.embedded(CLUSTER_WITHOUT_SHARED_STORAGE, "anywhere")
