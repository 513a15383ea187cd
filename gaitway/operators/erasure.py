"""Flag rows for erasure by device ID, in typed tables and in raw records that may be malformed."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import ahocorasick
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaitway.functions.json_values import as_string, with_json_object

ERASED = "_erased"


def find_device_sessions(tables: Iterable[DataFrame], devices: DataFrame) -> DataFrame:
    """Return the distinct ``session_id`` values associated with the given devices in any of the tables."""
    pairs = (
        reduce(
            DataFrame.union,
            (table.select("session_id", "device_id") for table in tables),
        )
        .dropna()
        .distinct()
    )
    return pairs.join(devices, "device_id", "left_semi").select("session_id").distinct()


def flag_typed_rows(
    table: DataFrame, devices: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Add ``ERASED``, matching on ``devices``, or on ``sessions`` if ``device_id`` is null. Both must be distinct."""
    erasure_keys = devices.select(F.lit(False), "device_id").union(
        sessions.select(F.lit(True), "session_id")
    )
    condition = [
        F.col("_unnamed") == F.isnull("device_id"),
        F.col("_id") == F.coalesce("device_id", "session_id"),
    ]
    joined = table.join(erasure_keys.toDF("_unnamed", "_id"), condition, "left")
    return joined.select(*table.columns, F.isnotnull("_id").alias(ERASED))


def flag_records(
    records: DataFrame, column: str, device_ids: Broadcast[frozenset[str]]
) -> DataFrame:
    """Add ``ERASED``, true if a record's bytes contain one of ``device_ids`` or its JSON ``deviceId`` decodes to one.

    An Aho-Corasick automaton matches all IDs in one pass, so the cost per record does not grow with the number of
    IDs. Only escape sequences can encode an ID as different bytes, so only records containing a backslash are parsed.
    """

    @F.arrow_udf("boolean")
    def matches_device(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        target_ids = device_ids.value
        automaton = ahocorasick.Automaton()
        for device_id in target_ids:
            automaton.add_word(device_id.encode().decode("latin-1"), True)
        automaton.make_automaton()

        def contains_id(payload: bytes | None) -> bool:
            return bool(
                target_ids
                and payload
                and any(automaton.iter(payload.decode("latin-1")))
            )

        for payloads, parsed_ids in batches:
            pairs = zip(payloads.to_pylist(), parsed_ids.to_pylist())
            yield pa.array(
                [
                    device_id in target_ids or contains_id(payload)
                    for payload, device_id in pairs
                ],
                pa.bool_(),
            )

    payload = F.col(column).cast("binary")
    escaped = records.withColumn(
        "_escaped", F.when(F.contains(payload, F.lit(b"\\")), payload)
    )
    parsed = with_json_object(escaped, "_escaped", "deviceId: variant")
    return parsed.select(
        *records.columns,
        matches_device(payload, as_string(F.col("document.deviceId"))).alias(ERASED),
    )
