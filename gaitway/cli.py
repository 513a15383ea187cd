"""Command-line interface with one subcommand per job.

A topic is a directory or a URL like kafka://host:port/name. Streaming commands process the available data and exit,
unless --interval is set to keep them running. On failure, the command exits with the underlying error.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from gaitway import schemas
from gaitway.config import (
    ACTIVITY_TOPIC,
    READING_TOPIC,
    SESSION_KEY,
    DEFAULT_BANDS,
    DEFAULT_WINDOW_SPEC,
    Bands,
    WindowSpec,
)
from gaitway.jobs import (
    erasure,
    history,
    late_readings,
    panels,
    publishing,
    training,
    upsert,
)
from gaitway.plans.catalog import all_queries
from gaitway.session import get_or_create_session
from gaitway.sources.envelopes import read_envelopes, stream_envelopes
from gaitway.sources.tables import read_table, stream_dated_table, table_path
from gaitway.sources.topics import open_topic
from gaitway.sources.warehouse import SETTINGS_PREFIX, Warehouse
from gaitway.streaming import (
    detection,
    devices,
    export,
    ingest,
    landing,
    live_tables,
    scoring,
    taps,
)
from gaitway.streaming.carried_state import start_tracker
from gaitway.streaming.flow import Flow
from gaitway.streaming.own_clock import DeviceWatermarkDetection
from gaitway.streaming.running import await_queries
from gaitway.streaming.session_events import ActivityChanges, InactivityAlerts

Handler = Callable[[SparkSession, Namespace], None]

# Shared option groups: flag -> keyword arguments for `add_argument`.
STREAMING_OPTIONS = {
    "--interval": {
        "help": "keep running, with one batch per interval, such as '10 seconds'"
    },
    "--max-batch-bytes": {
        "type": int,
        "help": "take a folder's backlog in batches of this size, oldest files first",
    },
}
DATE_OPTIONS = {
    "--dates": {
        "type": date.fromisoformat,
        "nargs": 2,
        "help": "only from the first through the last date",
    }
}
ENVELOPE_OPTIONS = {
    "--lines": {
        "action": "store_true",
        "help": "the source is text with one body per line, not Parquet",
    },
    "--spread": {
        "type": int,
        "help": "shuffle the bodies to this many tasks first, if they come in too few files",
    },
}
THRESHOLD_OPTIONS = {
    "--limits": {
        "type": float,
        "nargs": 3,
        "default": DEFAULT_BANDS.limits,
        "help": "the three upper limits",
    }
}
WINDOW_OPTIONS = {
    "--size": {
        "type": int,
        "default": DEFAULT_WINDOW_SPEC.size_seconds,
        "help": "window length in seconds",
    },
    "--slide": {
        "type": int,
        "default": DEFAULT_WINDOW_SPEC.slide_seconds,
        "help": "seconds between window ends",
    },
    "--delay": {
        "type": int,
        "default": DEFAULT_WINDOW_SPEC.delay_seconds,
        "help": "seconds to wait for late readings",
    },
    "--keys": {
        "nargs": "+",
        "choices": SESSION_KEY,
        "default": SESSION_KEY,
        "help": "what windows are kept apart by",
    },
}

_COMMANDS: dict[str, tuple[Handler, dict[str, dict]]] = {}


def command(
    usage: str, *option_groups: dict[str, dict]
) -> Callable[[Handler], Handler]:
    """Register a subcommand handler. ``usage`` is the command name followed by its positional arguments."""
    name, *positionals = usage.split()
    arguments = {positional: {} for positional in positionals}
    for group in option_groups:
        arguments |= group

    def register(handler: Handler) -> Handler:
        _COMMANDS[name] = (handler, arguments)
        return handler

    return register


@command(
    "flow source root",
    ENVELOPE_OPTIONS,
    STREAMING_OPTIONS,
    WINDOW_OPTIONS,
    THRESHOLD_OPTIONS,
    {
        "--reading-topic": {
            "help": f"default: a folder in the root; on a broker, {READING_TOPIC}"
        },
        "--activity-topic": {
            "help": f"default: a folder in the root; on a broker, {ACTIVITY_TOPIC}"
        },
        "--store": {
            "nargs": "+",
            "choices": ["tables", "warehouse"],
            "default": ["tables"],
        },
    },
)
def _flow(spark: SparkSession, args: Namespace) -> None:
    """Run ingestion, detection and storage end to end, from envelopes to a data directory, a warehouse or both."""
    addresses = (
        (args.reading_topic, READING_TOPIC),
        (args.activity_topic, ACTIVITY_TOPIC),
    )
    topics = (
        open_topic(address, default_name=name) if address else None
        for address, name in addresses
    )
    warehouse = _get_warehouse(spark) if "warehouse" in args.store else None
    flow = Flow(
        args.root,
        _build_window_spec(args),
        Bands(*args.limits),
        *topics,
        warehouse,
        land="tables" in args.store,
    )
    flow.run(_read_envelope_stream(spark, args), interval=args.interval)


@command(
    "ingest source target",
    ENVELOPE_OPTIONS,
    {"--receipts": {"help": "also write the receipts, to this table"}},
)
def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Publish readings from stored envelopes to a topic."""
    envelopes = _read_envelope_batch(spark, args)
    publishing.publish_readings(envelopes, open_topic(args.target))
    if args.receipts:
        publishing.write_receipts(envelopes, args.receipts)


@command(
    "ingest-live source target receipts checkpoint", ENVELOPE_OPTIONS, STREAMING_OPTIONS
)
def _ingest_live(spark: SparkSession, args: Namespace) -> None:
    """Publish readings from an envelope stream to a topic, and append the receipts to a table."""
    envelopes = _read_envelope_stream(spark, args)
    target = open_topic(args.target)
    await_queries(
        ingest.start_ingest(
            envelopes, target, args.receipts, args.checkpoint, args.interval
        )
    )


@command("salvage source target", ENVELOPE_OPTIONS)
def _salvage(spark: SparkSession, args: Namespace) -> None:
    """Recover and publish the usable readings that ingestion skips in invalid envelopes."""
    publishing.publish_salvaged(
        _read_envelope_batch(spark, args), open_topic(args.target)
    )


@command(
    "detect source target checkpoint",
    STREAMING_OPTIONS,
    WINDOW_OPTIONS,
    THRESHOLD_OPTIONS,
)
def _detect(spark: SparkSession, args: Namespace) -> None:
    """Label the windows of a reading topic and publish them to an activity topic."""
    topic_df = _read_topic_stream(spark, args)
    target = open_topic(args.target)
    bands = Bands(*args.limits)
    await_queries(
        detection.start_detection(
            topic_df,
            target,
            args.checkpoint,
            _build_window_spec(args),
            bands,
            args.interval,
        )
    )


@command(
    "tap source checkpoint",
    STREAMING_OPTIONS,
    WINDOW_OPTIONS,
    {
        "--stages": {
            "nargs": "+",
            "choices": list(taps.STAGES),
            "default": list(taps.STAGES),
        },
        "--folder": {
            "help": "where the stages are written; default: <checkpoint>-rows"
        },
        "--preview": {
            "type": int,
            "metavar": "ROWS",
            "help": "write nothing, but print so many rows of each batch",
        },
    },
)
def _tap(spark: SparkSession, args: Namespace) -> None:
    """Write the output of intermediate detection stages for a reading topic."""
    if args.preview is None:
        start_query, output = (
            taps.start_tap,
            args.folder or f"{args.checkpoint.rstrip('/')}-rows",
        )
    else:
        start_query, output = taps.start_preview, args.preview
    topic_df = _read_topic_stream(spark, args)
    spec = _build_window_spec(args)
    await_queries(
        [
            start_query(topic_df, stage, output, args.checkpoint, spec, args.interval)
            for stage in args.stages
        ]
    )


@command("land-readings source table checkpoint", STREAMING_OPTIONS)
def _land_readings(spark: SparkSession, args: Namespace) -> None:
    """Append a reading topic to the raw table."""
    await_queries(
        landing.start_reading_landing(
            _read_topic_stream(spark, args), args.table, args.checkpoint, args.interval
        )
    )


@command(
    "land-activities source table checkpoint",
    STREAMING_OPTIONS,
    {"--quarantine": {"help": "default: <table>-quarantine"}},
)
def _land_activities(spark: SparkSession, args: Namespace) -> None:
    """Append an activity topic to the activity table and quarantine invalid records."""
    topic_df = _read_topic_stream(spark, args)
    quarantine_path = args.quarantine or f"{args.table.rstrip('/')}-quarantine"
    landing_query = landing.start_activity_landing(
        topic_df, args.table, f"{args.checkpoint}/table", args.interval
    )
    await_queries(
        [
            landing_query,
            landing.start_quarantine(
                topic_df,
                quarantine_path,
                f"{args.checkpoint}/quarantine",
                args.interval,
            ),
        ]
    )


@command(
    "export kind source checkpoint",
    STREAMING_OPTIONS,
    {"kind": {"choices": ["readings", "activities"]}},
)
def _export(spark: SparkSession, args: Namespace) -> None:
    """Deliver a topic to the warehouse that the spark.gaitway.warehouse.* settings name."""
    start_query = (
        export.start_reading_export
        if args.kind == "readings"
        else export.start_activity_export
    )
    await_queries(
        start_query(
            _read_topic_stream(spark, args),
            _get_warehouse(spark),
            args.checkpoint,
            args.interval,
        )
    )


@command("dashboard table target", DATE_OPTIONS)
def _dashboard(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the six dashboard panels from the activity table."""
    panels.refresh_panels(spark, args.table, args.target, args.dates)


@command("backfill source target", WINDOW_OPTIONS, THRESHOLD_OPTIONS, DATE_OPTIONS)
def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill the activity table from a raw table, optionally for a date range."""
    history.backfill(
        spark,
        args.source,
        args.target,
        _build_window_spec(args),
        Bands(*args.limits),
        args.dates,
    )


@command(
    "merge-loads source target through",
    THRESHOLD_OPTIONS,
    {"through": {"type": date.fromisoformat}},
)
def _merge_loads(spark: SparkSession, args: Namespace) -> None:
    """Merge a raw table's daily loads into an activity table, through the last complete arrival date."""
    late_readings.merge_loads(
        spark, args.source, args.target, Bands(*args.limits), args.through
    )


@command("upsert table topic target quarantine")
def _upsert(spark: SparkSession, args: Namespace) -> None:
    """Upsert an activity topic into a copy of the activity table with one row per window."""
    upsert.upsert(
        spark, args.table, open_topic(args.topic), args.target, args.quarantine
    )


@command("relabel source profiles target")
def _relabel(spark: SparkSession, args: Namespace) -> None:
    """Relabel the activity table using the latest threshold profile."""
    history.relabel(spark, args.source, args.profiles, args.target)


@command("compact source target")
def _compact(spark: SparkSession, args: Namespace) -> None:
    """Rewrite the raw table without duplicates."""
    history.compact(spark, args.source, args.target)


@command("repair-times source target")
def _repair_times(spark: SparkSession, args: Namespace) -> None:
    """Rewrite the raw table, correcting timestamp units and device clock skew."""
    history.repair_times(spark, args.source, args.target)


@command(
    "erase data_dir target devices",
    {
        "devices": {"help": "a text file with one device id per line"},
        "--tables": {
            "nargs": "+",
            "default": erasure.PERSONAL_DATA_TABLES,
            "help": "default: %(default)s",
        },
    },
)
def _erase(spark: SparkSession, args: Namespace) -> None:
    """Copy a data directory's tables and logs, excluding data from the given devices."""
    device_ids = filter(
        None, Path(args.devices).read_text(encoding="utf-8").split("\n")
    )
    table_paths = {name: table_path(args.data_dir, name) for name in args.tables}
    erasure.erase_devices(spark, table_paths, args.target, device_ids).show(
        len(table_paths), truncate=False
    )


@command("downsample source target")
def _downsample(spark: SparkSession, args: Namespace) -> None:
    """Downsample the raw table to per-second aggregates."""
    history.downsample(spark, args.source, args.target)


@command("train readings marks model")
def _train(spark: SparkSession, args: Namespace) -> None:
    """Train a classifier on user annotations, save it, and report its held-out accuracy."""
    annotations_df = read_table(spark, args.marks, schemas.ACTIVITY_MARKS)
    training.train_and_evaluate(
        read_table(spark, args.readings, schemas.READINGS), annotations_df, args.model
    )


@command("score source model table checkpoint", STREAMING_OPTIONS)
def _score(spark: SparkSession, args: Namespace) -> None:
    """Stream a raw table and label its windows with a saved classifier."""
    readings = _read_readings_stream(spark, args)
    await_queries(
        scoring.start_scoring(
            readings, args.model, args.table, args.checkpoint, interval=args.interval
        )
    )


def _read_envelope_batch(spark: SparkSession, args: Namespace) -> DataFrame:
    return _repartition_envelopes(read_envelopes(spark, args.source, args.lines), args)


def _read_envelope_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    return _repartition_envelopes(
        stream_envelopes(spark, args.source, args.lines, args.max_batch_bytes), args
    )


def _repartition_envelopes(envelopes: DataFrame, args: Namespace) -> DataFrame:
    return (
        envelopes.repartition(args.spread, "request_id") if args.spread else envelopes
    )


def _get_warehouse(spark: SparkSession) -> Warehouse:
    warehouse = Warehouse.from_settings(spark)
    if warehouse is None:
        raise SystemExit(f"set {SETTINGS_PREFIX}url to the warehouse's JDBC address")
    return warehouse


def _read_topic_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    return open_topic(args.source, args.max_batch_bytes).read_stream(spark)


def _read_readings_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    return stream_dated_table(
        spark, args.source, schemas.READINGS, args.max_batch_bytes
    )


def _read_activities_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    return stream_dated_table(
        spark, args.source, schemas.ACTIVITIES, args.max_batch_bytes
    )


def _build_window_spec(args: Namespace) -> WindowSpec:
    return WindowSpec(args.size, args.slide, args.delay, tuple(args.keys))


# Monitor name -> (source reader, function that starts the query).
_MONITORS = {
    "current-activity": (_read_topic_stream, live_tables.start_current_activity),
    "hourly-distribution": (
        _read_activities_stream,
        live_tables.start_hourly_distribution,
    ),
    "changes": (_read_activities_stream, partial(start_tracker, ActivityChanges())),
    "inactivity": (_read_activities_stream, partial(start_tracker, InactivityAlerts())),
    "running-means": (_read_readings_stream, detection.start_running_means),
    "deduplicated": (_read_readings_stream, detection.start_deduplicated_detection),
    "own-clock": (
        _read_readings_stream,
        partial(start_tracker, DeviceWatermarkDetection()),
    ),
    "presence": (_read_readings_stream, devices.start_presence),
    "fusion": (_read_readings_stream, devices.start_fusion),
}


@command(
    "monitor kind source target checkpoint",
    STREAMING_OPTIONS,
    {"kind": {"choices": list(_MONITORS)}},
)
def _monitor(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming monitor on an activity topic, the activity table or the raw table."""
    read_stream, start_query = _MONITORS[args.kind]
    await_queries(
        start_query(
            read_stream(spark, args),
            args.target,
            args.checkpoint,
            interval=args.interval,
        )
    )


@command(
    "query name data_dir",
    {
        "name": {
            "choices": list(all_queries()),
            "metavar": "name",
            "help": "one of: %(choices)s",
        },
        "--output": {
            "help": "write the result to this new Parquet table instead of showing its first rows"
        },
    },
)
def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on a data directory."""
    result = all_queries()[args.name](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="gaitway", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (handler, arguments) in _COMMANDS.items():
        summary = inspect.getdoc(handler)
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(handler=handler)
        for argument, kwargs in arguments.items():
            subparser.add_argument(argument, **kwargs)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("gaitway").setLevel(logging.INFO)
    args.handler(get_or_create_session(f"gaitway {args.command}"), args)
