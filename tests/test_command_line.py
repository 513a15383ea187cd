"""End-to-end tests for CLI commands, chained as they would be in a deployment."""

from __future__ import annotations

import time

import pytest

from gaitway import cli, schemas
from gaitway.session import RECOMMENDED_SETTINGS, settings
from gaitway.sources.tables import table_path
from gaitway.sources.topics import FolderTopic
from gaitway.sources.warehouse import Warehouse
from tests.builders import Inbox, at, body, payload_element, envelope_rows
from tests.comparison import assert_rows
from tests.restarts import drop_last_commit

WALKING_BODY = body([payload_element(1, 3.0), payload_element(30, 9.0)])
LATER_BODY = body([payload_element(100, 1.0), payload_element(without="time")])


@pytest.fixture
def run(spark):
    """Yield a CLI runner. Restore the Spark config afterwards so the CLI's recommended settings do not leak."""
    with settings(spark, RECOMMENDED_SETTINGS):
        yield lambda command: cli.main(command.split())


def test_pipeline_stages_run_as_separate_commands(spark, run, tmp_path):
    input_path = (
        Inbox(tmp_path, "envelopes").add(envelope_rows(WALKING_BODY, LATER_BODY)).path
    )
    root = tmp_path
    run(f"ingest {input_path} {root}/log --receipts {root}/receipts")
    run(f"land-readings {root}/log {root}/raw {root}/c1")
    run(
        f"detect {root}/log {root}/labels {root}/c2 --size 20 --slide 20 --keys device_id --limits 4 10 30"
    )
    run(f"land-activities {root}/labels {root}/live {root}/c3")
    run(
        f"backfill {root}/raw {root}/batch --size 20 --slide 20 --keys device_id --limits 4 10 30"
    )
    warehouse = Warehouse.embedded(spark, str(root))
    with settings(spark, {"spark.gaitway.warehouse.url": warehouse.url}):
        run(f"export activities {root}/labels {root}/c4")
        run(f"export readings {root}/log {root}/c5")

    finalized_windows = [("stationary", 3.0), ("walking", 9.0)]
    for actual, expected in [
        (spark.read.parquet(f"{root}/live"), finalized_windows),
        (warehouse.read(spark, "activities"), finalized_windows),
        (
            spark.read.parquet(f"{root}/batch"),
            [*finalized_windows, ("stationary", 1.0)],
        ),
    ]:
        assert_rows(actual.select("activity", "avg_magnitude"), expected)
    assert_rows(warehouse.read(spark, "readings").select("x"), [(3.0,), (9.0,), (1.0,)])
    assert_rows(
        spark.read.parquet(f"{root}/receipts").select("status"),
        [("success",), ("error",)],
    )


@pytest.mark.parametrize(
    ("line", "written"),
    [
        ("ingest-live {envelopes} {out}/log {out}/receipts {out}/c", "log"),
        ("salvage {envelopes} {out}/log", "log"),
        ("tap {sensor_topic} {out}/c --stages raw --folder {out}", "raw"),
        ("dashboard {activities} {out}", "confidence_gauge"),
        ("merge-loads {readings} {out}/table 2023-12-31", "table"),
        ("upsert {activities} {activity_topic} {out}/table {out}/rejected", "rejected"),
        ("relabel {activities} {band_profiles} {out}/table", "table"),
        ("compact {readings} {out}/table", "table"),
        ("repair-times {readings} {out}/table", "table"),
        (
            "dashboard {activities} {out} --dates 2024-01-01 2024-01-02",
            "magnitude_trend",
        ),
        ("ingest {envelopes} {out}/log --spread 3", "log"),
        ("downsample {readings} {out}/table", "table"),
        (
            "train {readings} {activity_marks} {out}/m; score {readings} {out}/m {out}/table {out}/c",
            "table",
        ),
        ("monitor changes {activities} {out}/events {out}/c", "events"),
        ("monitor presence {readings} {out}/periods {out}/c", "periods"),
    ],
)
def test_other_commands_write_output(spark, run, odd_data, tmp_path, line, written):
    table_paths = {
        name: table_path(odd_data, name)
        for name in [*schemas.TABLES, "sensor_topic", "activity_topic"]
    }
    for command in line.format(out=tmp_path, **table_paths).split(";"):
        run(command)
    assert not spark.read.parquet(f"{tmp_path}/{written}").isEmpty()


def test_max_batch_bytes_splits_backlog_into_micro_batches(spark, run, tmp_path):
    input_path = (
        Inbox(tmp_path, "envelopes")
        .add(envelope_rows(WALKING_BODY))
        .add(envelope_rows(LATER_BODY, first=1))
        .path
    )
    run(
        f"ingest-live {input_path} {tmp_path}/log {tmp_path}/receipts {tmp_path}/c --max-batch-bytes 1"
    )
    assert sorted(path.name for path in tmp_path.glob("c/commits/[0-9]")) == ["0", "1"]
    assert spark.read.parquet(f"{tmp_path}/log").count() == 3


def test_export_requires_warehouse_url(run, tmp_path):
    with pytest.raises(SystemExit, match="warehouse.url"):
        run(f"export activities {tmp_path} {tmp_path}/c")


def test_tap_writes_all_rows_unless_preview_is_set(spark, run, odd_data, tmp_path):
    topic_path = table_path(odd_data, "sensor_topic")
    run(f"tap {topic_path} {tmp_path}/c --stages raw --preview 1")
    assert not (tmp_path / "c-rows").exists()
    run(f"tap {topic_path} {tmp_path}/c --stages raw")
    assert (
        spark.read.parquet(f"{tmp_path}/c-rows/raw").count()
        == spark.read.parquet(topic_path).count()
        > 20
    )


def test_flow_with_topics_and_warehouse_is_idempotent_on_retry(spark, run, tmp_path):
    inbox = Inbox(tmp_path, "envelopes").add(envelope_rows(WALKING_BODY))
    warehouse = Warehouse.embedded(spark, str(tmp_path))
    topic_args = f"--reading-topic {tmp_path}/in --activity-topic {tmp_path}/out"
    with settings(spark, {"spark.gaitway.warehouse.url": warehouse.url}):
        for _ in range(2):
            run(f"flow {inbox.path} {tmp_path}/root {topic_args} --store warehouse")
            drop_last_commit(tmp_path / "root")
    assert [
        warehouse.read(spark, table).count() for table in ("readings", "activities")
    ] == [2, 5]
    assert [
        FolderTopic(f"{tmp_path}/{name}").read(spark).count() for name in ("in", "out")
    ] == [2, 5]
    assert sorted(path.name for path in (tmp_path / "root").iterdir()) == [
        "checkpoints",
        "receipts.parquet",
    ]


def test_erase_reads_device_ids_from_file(spark, run, odd_data, tmp_path):
    (tmp_path / "devices.txt").write_text("d\n🏃\n", encoding="utf-8")
    run(f"erase {odd_data} {tmp_path}/clean {tmp_path}/devices.txt --tables activities")
    remaining = (
        spark.read.parquet(f"{tmp_path}/clean/activities.parquet")
        .select("session_id", "device_id")
        .distinct()
    )
    assert_rows(remaining, [("s", "D"), (None, None), ('é "q" \\ 🏃', "￮")])
