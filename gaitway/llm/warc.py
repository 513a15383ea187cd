"""Write WARC archives, and read them record by record while accounting for every stored byte.

Archives are uncompressed or gzipped per record. Tasks stream them through Arrow's file systems, so the folder may be
on any shared storage that Arrow supports, and memory use does not depend on archive size.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial
from itertools import chain, count, islice

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaitway.llm.frames import Batches, Columns, map_batches, iter_slices
from gaitway.llm.staging import materialize
from gaitway.sources.files import contains_files, make_folder

RECORD_SCHEMA = "archive string, offset long, length long, digest binary, readable boolean, record_id string, target_uri string"

# Constants of the WARC and gzip formats.
_VERSION = b"WARC/1."
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 31

_BLOCK = 1 << 13
_LONGEST_HEADER = 1 << 20
_RECORDS_AT_ONCE = 4096


@dataclass(frozen=True)
class Segment:
    """A byte range in an archive: a record with its header fields, or corrupt data with ``fields`` set to None."""

    offset: int
    length: int
    fields: dict[str, str] | None


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    archive_bytes: int = 1 << 30,
    compression: int | None = 1,
) -> DataFrame:
    """Write each row of ``page_id``, ``url`` and ``html`` as a resource record, and return the archive sizes.

    Each partition writes its own archives, rolling over to a new file after ``archive_bytes``. ``compression`` is the
    gzip level, or None for uncompressed files. An archive is renamed to its final path only when complete, so a
    retried task overwrites it. Null html becomes an empty body, a null URL becomes ``about:blank``, and duplicate rows
    produce duplicate records. Other columns are ignored. The folder must not already contain files.
    """
    if contains_files(pages.sparkSession, folder):
        raise FileExistsError(f"{folder} is not empty")
    make_folder(pages.sparkSession, folder)
    date = captured_at.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(
        "page_id", F.make_valid_utf8("url").alias("url"), F.col("html").cast("binary")
    )
    write_partition = partial(
        _write_warc_partition, folder, date, archive_bytes, compression
    )
    return materialize(
        map_batches(rows, write_partition, "archive string, records long, length long"),
        "archive-list",
    )


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return the location, SHA-256 of the stored bytes, and identifiers of every record in a folder's archives.

    Each corrupt byte range, up to the next valid record, produces one row with ``readable`` set to false. An empty
    file produces no rows.
    """
    listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(folder)
    )
    names = listing.select(F.substring_index("path", "/", -1))
    return map_batches(names, partial(_read_archives, folder), RECORD_SCHEMA)


def _iter_segments(file: _ReadAheadBuffer, compressed: bool) -> Iterator[Segment]:
    """Yield an archive's valid records and the corrupt byte ranges around them."""
    parse, marker = (
        (_read_gzipped_record, _GZIP_MAGIC)
        if compressed
        else (_read_plain_record, _VERSION)
    )
    size, last_record_end, offset = file.size(), 0, 0
    while offset < size:
        if record := parse(file, offset):
            if offset > last_record_end:
                yield Segment(last_record_end, offset - last_record_end, None)
            yield record
            last_record_end = offset = offset + record.length
        else:
            offset = _find_marker(file, marker, offset + 1)
    if size > last_record_end:
        yield Segment(last_record_end, size - last_record_end, None)


def resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system for a folder and the folder's path within it."""
    scheme, _, path = folder.partition(":")
    if scheme == "file" or "://" not in folder:
        return fs.LocalFileSystem(), (
            "/" + path.lstrip("/") if scheme == "file" else folder
        )
    return fs.FileSystem.from_uri(folder)


def _serialize_record(
    page_id: object, url: str | None, html: bytes | None, date: str
) -> bytes:
    body = html or b""
    target_uri = re.sub(
        r"[\x00-\x20]", lambda match: f"%{ord(match[0]):02X}", url or "about:blank"
    )
    digest = base64.b32encode(hashlib.sha1(body).digest()).decode()
    header = (
        "WARC/1.1",
        "WARC-Type: resource",
        f"WARC-Record-ID: <{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {target_uri} {digest}').urn}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {target_uri}",
        f"WARC-Block-Digest: sha1:{digest}",
        "Content-Type: text/html; charset=utf-8",
        f"Content-Length: {len(body)}",
    )
    return "\r\n".join(header).encode() + _BLANK_LINE + body + _BLANK_LINE


def _write_warc_partition(
    folder: str, date: str, limit: int, compression: int | None, batches: Batches
) -> Iterator[Columns]:
    (filesystem, path), task = resolve_filesystem(folder), TaskContext.get()
    records = (
        _serialize_record(*page.values(), date)
        for batch in iter_slices(batches, "html")
        for page in batch.to_pylist()
    )
    if compression is not None:
        records = (gzip.compress(record, compression, mtime=0) for record in records)
    for file_index, first_record in zip(count(), records):
        name = f"pages-{task.partitionId():05d}-{file_index:04d}.warc" + (
            "" if compression is None else ".gz"
        )
        temp_path = f"{path}/_{name}.{task.taskAttemptId()}"
        n_records = 0
        with filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as out:
            for n_records, record in enumerate(chain([first_record], records), 1):
                out.write(record)
                if (length := out.tell()) >= limit:
                    break
        filesystem.move(temp_path, f"{path}/{name}")
        yield [name], [n_records], [length]


def _read_archives(folder: str, batches: Batches) -> Iterator[Columns]:
    filesystem, path = resolve_filesystem(folder)
    for name in (name for batch in batches for name in batch[0].to_pylist()):
        with filesystem.open_input_file(f"{path}/{name}") as stream:
            file = _ReadAheadBuffer(stream)
            rows = (
                _build_segment_row(file, name, segment)
                for segment in _iter_segments(file, name.endswith(".gz"))
            )
            while chunk := list(islice(rows, _RECORDS_AT_ONCE)):
                yield [list(column) for column in zip(*chunk)]


class _ReadAheadBuffer:
    """Serves small reads from one large buffered read, since remote storage has a per-request cost."""

    def __init__(self, file: pa.NativeFile, size: int = 1 << 22) -> None:
        self.file = file
        self.size = file.size
        self.ahead = size
        self.start = 0
        self.data = b""

    def read_at(self, length: int, offset: int) -> bytes:
        end = min(offset + length, self.size())
        if offset < end and not self.start <= offset <= end <= self.start + len(
            self.data
        ):
            self.start, self.data = offset, self.file.read_at(
                max(length, self.ahead), offset
            )
        return (
            self.data[offset - self.start : end - self.start] if offset < end else b""
        )


def _build_segment_row(file: _ReadAheadBuffer, archive: str, segment: Segment) -> tuple:
    digest = hashlib.sha256()
    end = segment.offset + segment.length
    fields = segment.fields or {}
    for offset in range(segment.offset, end, _LONGEST_HEADER):
        digest.update(file.read_at(min(_LONGEST_HEADER, end - offset), offset))
    identifiers = fields.get("warc-record-id"), fields.get("warc-target-uri")
    return (
        archive,
        segment.offset,
        segment.length,
        digest.digest(),
        bool(fields),
        *identifiers,
    )


def _parse_header(prefix: bytes) -> tuple[dict[str, str], int] | None:
    """Parse a record's leading bytes into its header fields and expected total length, or None if invalid."""
    header, blank_line, _ = prefix.partition(_BLANK_LINE)
    lines = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    fields = {name.lower(): value.strip() for name, _, value in lines}
    content_length = fields.get("content-length", "")
    if not (
        blank_line
        and header.startswith(_VERSION)
        and re.fullmatch("[0-9]{1,18}", content_length)
    ):
        return None
    return fields, len(header) + int(content_length) + 2 * len(_BLANK_LINE)


def _read_plain_record(file: _ReadAheadBuffer, offset: int) -> Segment | None:
    prefix = file.read_at(_BLOCK, offset)
    fields, length = _parse_header(
        prefix if _BLANK_LINE in prefix else file.read_at(_LONGEST_HEADER, offset)
    ) or (None, 0)
    is_complete = (
        fields
        and file.read_at(len(_BLANK_LINE), offset + length - len(_BLANK_LINE))
        == _BLANK_LINE
    )
    return Segment(offset, length, fields) if is_complete else None


def _read_gzipped_record(file: _ReadAheadBuffer, offset: int) -> Segment | None:
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    end = offset
    prefix = b""
    decompressed_size = 0
    while not decompressor.eof:
        if not (block := file.read_at(_BLOCK, end)):
            return None
        try:
            data = decompressor.decompress(block)
        except zlib.error:
            return None
        end = end + len(block)
        decompressed_size = decompressed_size + len(data)
        if len(prefix) < _LONGEST_HEADER and _BLANK_LINE not in prefix:
            prefix += data
    fields, length = _parse_header(prefix) or (None, -1)
    return (
        Segment(offset, end - len(decompressor.unused_data) - offset, fields)
        if length == decompressed_size
        else None
    )


def _find_marker(file: _ReadAheadBuffer, marker: bytes, offset: int) -> int:
    """Return the offset of the next occurrence of ``marker``, or the file size if there is none."""
    while len(block := file.read_at(_BLOCK + len(marker), offset)) >= len(marker):
        if (index := block.find(marker)) >= 0:
            return offset + index
        offset += _BLOCK
    return file.size()
