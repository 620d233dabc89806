"""Read web archives (WARC, ISO 28500) into a DataFrame with one row per record."""

from __future__ import annotations

import gzip
import io
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import btrim, col, lit, lower
from pyspark.sql.pandas.types import from_arrow_schema

GZIP_MAGIC = b"\x1f\x8b"
BATCH_BYTES = 8 << 20
PARSED_RECORD_SCHEMA = pa.schema(
    {
        "fields": pa.map_(pa.string(), pa.string()),
        "http_status": pa.int32(),
        "http_headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)
HEAD_END = re.compile(rb"\n\r?\n|\Z")
STATUS_LINE = re.compile(rb"HTTP/\S+ +(\d{3})")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files from `path`. Each task loads a whole file into memory."""
    return parse_archives(spark.read.format("binaryFile").load(path))


def parse_archives(archives_df: DataFrame) -> DataFrame:
    """Parse WARC records from the binary `content` column.

    Returns `record_id`, `record_type`, `target_uri`, `warc_date`, `profile`, `payload_digest`,
    `http_status`, `http_headers` (with lowercase names), `payload` and `error`. If an archive is
    corrupt or truncated, its remainder is reported as a single row with only `error` set. Null or
    empty archives produce no rows.
    """
    parsed_df = archives_df.select("content").mapInArrow(
        _parse_batches, from_arrow_schema(PARSED_RECORD_SCHEMA)
    )
    fields = col("fields")
    return parsed_df.select(
        fields["warc-record-id"].alias("record_id"),
        lower(fields["warc-type"]).alias("record_type"),
        btrim(fields["warc-target-uri"], lit("<>")).alias("target_uri"),
        fields["warc-date"].try_cast("timestamp").alias("warc_date"),
        fields["warc-profile"].alias("profile"),
        fields["warc-payload-digest"].alias("payload_digest"),
        *PARSED_RECORD_SCHEMA.names[1:],
    )


def _parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    records, buffered_bytes = [], 0
    for content in (content for batch in batches for content in batch["content"]):
        for record in _records(content.as_py() or b""):
            records.append(record)
            buffered_bytes += len(record.get("payload", b"")) + 2048
            if buffered_bytes >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(records, PARSED_RECORD_SCHEMA)
                records, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, PARSED_RECORD_SCHEMA)


def _records(content: bytes) -> Iterator[dict]:
    stream = io.BytesIO(content)
    if content.startswith(GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream)
    try:
        for version_line in filter(bytes.strip, stream):
            if not version_line.startswith(b"WARC/"):
                raise ValueError("a record does not begin with its version")
            header_lines = []
            while (line := stream.readline()).strip():
                header_lines.append(line)
            fields = _parse_headers(b"".join(header_lines))
            length = int(fields.get("content-length", ""))
            if length < 0 or len(block := stream.read(length)) < length:
                raise ValueError("a record is not as long as it says")
            is_http = (
                fields.get("content-type", "").lower().startswith("application/http")
            )
            yield {
                "fields": fields,
                **(_parse_http(block) if is_http else {"payload": block}),
            }
    except (ValueError, OverflowError, EOFError, OSError, zlib.error) as error:
        yield {"error": str(error)}


def _parse_http(block: bytes) -> dict:
    header_end = HEAD_END.search(block)
    first_line, _, headers = block[: header_end.start()].partition(b"\n")
    status_match = STATUS_LINE.match(first_line)
    return {
        "http_status": int(status_match[1]) if status_match else None,
        "http_headers": _parse_headers(headers),
        "payload": block[header_end.end() :],
    }


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    """Parse headers by lowercase name. Join folded lines with spaces and duplicates with commas."""
    headers, name = {}, None
    for line in raw_headers.decode(errors="replace").split("\n"):
        if name is not None and line.startswith((" ", "\t")):
            headers[name] += " " + line.strip()
        elif ":" in line:
            name, _, value = line.partition(":")
            name, value = name.strip().lower(), value.strip()
            headers[name] = f"{headers[name]}, {value}" if name in headers else value
    return headers
