"""Read records from uncompressed or gzipped WARC files (ISO 28500)."""

import gzip
import io
import re
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, raise_error, when, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stardelta.llm.support.kernels import limit_arrow_batches

RECORD_SCHEMA = (
    "record_id string, record_type string, url string, fetched_at timestamp, profile string, refers_to string, "
    "truncated string, status int, headers map<string, string>, payload binary"
)
DAMAGED = "damaged"
GZIP_MAGIC = b"\x1f\x8b"
BLANK_LINE = "\r\n\r\n"
BATCH_BYTES, BATCH_RECORDS = 4 << 20, 4_096
STATUS_LINE = re.compile(rb"HTTP/[\d.]+ +(\d{3})\b")
CONTENT_LENGTH = re.compile(r"[0-9]{1,9}")


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read WARC records from a path or glob. Loads whole files into memory; use ``read_crawl`` for large ones."""
    return parse_archives(spark.read.format("binaryFile").load(path))


def read_crawl(spark: SparkSession, path: str) -> DataFrame:
    """Like ``read_warc``, but stream ``.gz`` files of any size, holding only a few records in memory per task.

    Spark decompresses each file in a single task and emits chunks delimited by blank lines. The read fails on
    any other file type, because Spark might split it mid-record, and on corrupt gzip data.
    """
    limit_arrow_batches(spark)
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))
    file_path = col("_metadata.file_path")
    file_id = when(file_path.endswith(".gz"), xxhash64(file_path)).otherwise(
        raise_error(concat(file_path, lit(" is no .gz")))
    )

    def parse_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(batch[0].to_pylist(), batch[1].to_pylist())
        )
        streams = (
            _ConcatenatedStream(map(itemgetter(1), file_rows))
            for _, file_rows in groupby(rows, itemgetter(0))
        )
        return _to_record_batches(
            (
                record
                for stream in streams
                for record in _read_records(io.BufferedReader(stream))
            ),
            schema,
        )

    chunks = spark.read.text(path, lineSep=BLANK_LINE).select(
        file_id.alias("file"), col("value").cast("binary")
    )
    return chunks.mapInArrow(parse_batches, RECORD_SCHEMA)


def parse_archives(archives: DataFrame, content_col: str = "content") -> DataFrame:
    """Parse a binary column of whole WARC files into one ``RECORD_SCHEMA`` row per record.

    If a record contains an HTTP response, ``status``, ``headers`` (with lower-case keys) and ``payload`` come
    from it; otherwise ``payload`` is the entire content block. Unparseable dates become null. Incomplete records
    are marked ``truncated``. Each malformed section produces one row of type 'damaged', and parsing
    resumes at the next record. Null or empty files produce no rows.
    """
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def parse_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = (file.as_py() for batch in batches for file in batch[0].drop_null())
        return _to_record_batches(
            (record for file in files for record in _read_file(file)), schema
        )

    return archives.select(content_col).mapInArrow(parse_batches, RECORD_SCHEMA)


class _ConcatenatedStream(io.RawIOBase):
    """A stream that concatenates a file's chunks and restores the blank-line delimiters between them."""

    def __init__(self, chunks: Iterator[bytes]):
        self._pieces = chunks
        self._current = io.BytesIO(next(chunks))

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        while (
            not (n_bytes := self._current.readinto(buffer))
            and (chunk := next(self._pieces, None)) is not None
        ):
            self._current = io.BytesIO(BLANK_LINE.encode() + chunk)
        return n_bytes


def _to_record_batches(
    records: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    batch, n_bytes = [], 0
    for record in records:
        batch.append(record)
        n_bytes += len(record.get("payload", b""))
        if n_bytes >= BATCH_BYTES or len(batch) >= BATCH_RECORDS:
            yield pa.RecordBatch.from_pylist(batch, schema)
            batch, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(batch, schema)


def _read_file(content: bytes) -> Iterator[dict]:
    stream = io.BytesIO(content)
    try:
        yield from _read_records(
            gzip.GzipFile(fileobj=stream) if content.startswith(GZIP_MAGIC) else stream
        )
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield {"record_type": DAMAGED}


def _read_records(stream: BinaryIO) -> Iterator[dict]:
    in_malformed_section = False
    while line := stream.readline():
        fields = _read_fields(stream) if line.startswith(b"WARC/") else {}
        if fields and CONTENT_LENGTH.fullmatch(fields.get("content-length", "")):
            content_length = int(fields["content-length"])
            yield _to_record(fields, stream.read(content_length), content_length)
            in_malformed_section = False
        elif line.strip() and not in_malformed_section:
            yield {"record_type": DAMAGED}
            in_malformed_section = True


def _read_fields(stream: BinaryIO) -> dict[str, str]:
    """Read header fields up to a blank line, unfolding continuation lines and joining the values of repeated fields."""
    fields, name = {}, None
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and name is not None:
            fields[name] += " " + line.strip()
        elif ":" in line:
            name, value = line.split(":", 1)
            name, value = name.strip().lower(), value.strip()
            # Set-Cookie values can contain commas, so they need a different separator.
            separator = "\n" if name == "set-cookie" else ", "
            fields[name] = fields[name] + separator + value if name in fields else value
    return fields


def _to_record(fields: dict[str, str], block: bytes, content_length: int) -> dict:
    record = {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type", "").lower() or None,
        "url": fields.get("warc-target-uri", "").strip("<>") or None,
        "fetched_at": _parse_timestamp(fields.get("warc-date", "")),
        "profile": fields.get("warc-profile", "").strip("<>") or None,
        "refers_to": fields.get("warc-refers-to"),
        "truncated": fields.get(
            "warc-truncated", "unspecified" if len(block) < content_length else None
        ),
        "payload": block,
    }
    if record["record_type"] in ("response", "revisit") and (
        status_match := STATUS_LINE.match(block)
    ):
        message = io.BytesIO(block)
        message.readline()
        record.update(
            status=int(status_match[1]),
            headers=_read_fields(message),
            payload=message.read(),
        )
    return record


def _parse_timestamp(value: str) -> datetime | None:
    try:
        timestamp = datetime.fromisoformat(value)
    except ValueError:
        return None
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
