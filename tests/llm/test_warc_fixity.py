"""Tests for WARC round trips and replica fixity audits. All pages and corruption are synthetic."""

from __future__ import annotations

import gzip
import random
import re
import shutil
from datetime import datetime, timezone
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest

from gaitway.llm.fixity import (
    TreeShape,
    audit,
    find_differing_leaves,
    build_merkle_tree,
)
from gaitway.llm.staging import workspace
from gaitway.llm.warc import read_records, write_archives
from tests.comparison import assert_rows
from tests.llm.corpus import random_sentence

NOON = datetime(2024, 1, 1, 12, tzinfo=timezone.utc)
SMALL_TREE = TreeShape(leaf_bytes=2048, fan_out=4)
PAGES = [
    (n, f"https://example.org/{n}", f"<p>{random_sentence(n, 40 + n)}</p>")
    for n in range(60)
]


def round_trip_pages(spark, output_dir: Path, pages=PAGES, **options) -> list:
    schema = pa.schema(
        [
            ("page_id", pa.int64()),
            ("url", pa.string()),
            ("html", pa.string()),
            ("archive", pa.int32()),
        ]
    )
    pages_df = spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, page)) for page in pages], schema)
    )
    write_archives(pages_df.coalesce(1), str(output_dir), NOON, **options)
    return sorted(read_records(spark, str(output_dir)).collect())


@pytest.mark.parametrize("compression", [1, None])
def test_edge_case_pages_round_trip_and_records_cover_every_byte(
    spark, tmp_path, compression
):
    pages = [
        (None, None, None),
        (1, "http://example.org/é \r\nInjected: x", ""),
        (2, "u", "\r\n\r\nWARC/1.1\r\n\r\n"),
    ]
    pages += [(3, "long", random_sentence("long", 400_000)), *[(4, "twice", "🏃")] * 2]
    records = round_trip_pages(
        spark, tmp_path, pages, archive_bytes=100_000, compression=compression
    )
    contents = {path.name: path.read_bytes() for path in tmp_path.iterdir()}
    raw_records = [
        contents[row.archive][row.offset : row.offset + row.length] for row in records
    ]
    assert len(contents) == 2 and b"".join(raw_records) == b"".join(
        contents[name] for name in sorted(contents)
    )
    assert [row.digest for row in records] == [
        sha256(data).digest() for data in raw_records
    ]
    for data, (_, _, html) in zip(raw_records, pages, strict=True):
        header, _, block = (
            data if compression is None else gzip.decompress(data)
        ).partition(b"\r\n\r\n")
        assert (
            header.startswith(b"WARC/1.1\r\n")
            and b"WARC-Date: 2024-01-01T12:00:00Z" in header
        )
        assert block == (html or "").encode() + b"\r\n\r\n"
        assert int(re.search(rb"Content-Length: (\d+)", header)[1]) == len(block) - 4
    assert [row.target_uri for row in records[:2]] == [
        "about:blank",
        "http://example.org/é%20%0D%0AInjected:%20x",
    ]
    assert all(row.readable for row in records)
    with pytest.raises(FileExistsError):
        round_trip_pages(spark, tmp_path)


@pytest.mark.parametrize("compression", [1, None])
def test_audit_reports_exactly_the_records_with_bit_flips(spark, tmp_path, compression):
    records = round_trip_pages(spark, tmp_path / "a", compression=compression)
    rng = random.Random(1)
    replica = Path(shutil.copytree(tmp_path / "a", tmp_path / "b"), records[0].archive)
    data = bytearray(replica.read_bytes())
    corrupted = records[::7]
    for row, position in zip(
        corrupted, [0, -1, *(rng.randrange(400, 450) for _ in corrupted)]
    ):
        data[row.offset + position % row.length] ^= 4
    replica.write_bytes(data)
    faults = audit(spark, f"{tmp_path}/a", f"file://{tmp_path}/b", SMALL_TREE)
    assert_rows(
        faults.select("offset", "length", "target_uri"),
        [(r.offset, r.length, r.target_uri) for r in corrupted],
    )
    assert {row.fault for row in faults.collect()} == (
        {"unreadable"} if compression else {"unreadable", "altered"}
    )


def test_audit_detects_truncated_extended_missing_and_unexpected_archives(
    spark, tmp_path
):
    records = round_trip_pages(spark, tmp_path / "a", archive_bytes=9000)
    truncated, extended, missing, *_ = sorted(
        Path(shutil.copytree(tmp_path / "a", tmp_path / "b")).iterdir()
    )
    *_, partial_record, last_record = (
        row for row in records if row.archive == truncated.name
    )
    expected = [
        (truncated.name, partial_record.offset, "unreadable"),
        (truncated.name, last_record.offset, "missing"),
    ]
    expected += [
        (extended.name, extended.stat().st_size, "unexpected"),
        ("not an archive.warc", 0, "unexpected"),
    ]
    expected += [
        (missing.name, row.offset, "missing")
        for row in records
        if row.archive == missing.name
    ]
    truncated.write_bytes(truncated.read_bytes()[: partial_record.offset + 50])
    extended.write_bytes(extended.read_bytes() + b"\x1f\x8b\x08 trailing")
    missing.unlink()
    (tmp_path / "b" / "not an archive.warc").write_text("WARC/1.1")
    faults = audit(spark, f"{tmp_path}/a", f"{tmp_path}/b", SMALL_TREE)
    assert_rows(faults.select("archive", "offset", "fault"), expected)


def test_audit_distinguishes_missing_record_from_moved_records(spark, tmp_path):
    records = round_trip_pages(spark, tmp_path / "a", PAGES[:20] + PAGES[10:11])
    replica = Path(shutil.copytree(tmp_path / "a", tmp_path / "b"), records[0].archive)
    data = replica.read_bytes()
    replica.write_bytes(data[: records[5].offset] + data[records[6].offset :])
    faults = audit(spark, f"{tmp_path}/a", f"{tmp_path}/b", SMALL_TREE).select(
        "offset", "fault"
    )
    assert_rows(
        faults,
        [
            (records[5].offset, "missing"),
            *((row.offset, "moved") for row in records[6:]),
        ],
    )


def test_merkle_diff_skips_subtrees_with_matching_digests(spark, tmp_path):
    round_trip_pages(spark, tmp_path)
    with workspace(spark, "trees") as stage:
        tree = build_merkle_tree(
            read_records(spark, str(tmp_path)), SMALL_TREE, 3, stage
        )
        assert tree[-1].count() == 1 < tree[1].count() < tree[0].count()
        assert find_differing_leaves(
            tree, [tree[0].limit(0), *tree[1:]], SMALL_TREE, stage
        ).isEmpty()


def test_identical_and_empty_directories_have_no_faults(spark, tmp_path):
    for name, pages in (("full", PAGES), ("empty", [])):
        round_trip_pages(spark, tmp_path / name, pages)
        assert audit(spark, f"{tmp_path}/{name}", f"{tmp_path}/{name}").count() == 0
