"""Write pages to WARC archives and read them back, with one task per archive."""

from __future__ import annotations

import hashlib
import io
import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from stoplag.llm.texts import text_or_empty
from stoplag.llm.warc_records import (
    OK,
    WarcRecord,
    compress_member,
    compute_labelled_digest,
    read_records,
    serialize_record,
)
from stoplag.operators.joins import lookup_join
from stoplag.sources.storage import SharedPath
from stoplag.sources.tables import materialize

MIN_REVISIT_BYTES = 1000
RECORDS_PER_ARCHIVE = 20_000
# Spark loads archives up to this size fully into memory. Larger ones are streamed through pyarrow.
MAX_IN_MEMORY_ARCHIVE_BYTES = 64 * 2**20

RECORD_SCHEMA = (
    "archive string, offset long, status string, record_type string, record_id string,"
    "url string, date string, page_id long, refers_to_record string, stated_digest string,"
    "payload_bytes long, payload_digest string, payload binary"
)

_ARCHIVE_SUFFIX = ".warc.gz"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_PLACEHOLDER_URL = "about:blank"
_INVALID_URL_CHAR_PATTERN = re.compile(r"[\x00-\x20\x7f]")
_INTEGER_PATTERN = re.compile(r"-?[0-9]{1,19}")
_BATCH_ROWS = 1024
_BATCH_BYTES = 8 * 2**20


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    records_per_archive: int = RECORDS_PER_ARCHIVE,
) -> None:
    """Write each row's ``page_id``, ``url`` and ``html`` as a WARC record under a new directory.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the highest ID is
    written as a response record and the rest as revisit records. Rows tied for that ID are all
    responses, and null IDs rank lowest. Null HTML becomes an empty payload, a null URL becomes
    ``about:blank``, and spaces and control characters in URLs are percent-encoded. Other columns
    are ignored, and empty input produces no records.

    Output goes through Spark's text writer, so any file system is supported and failed or retried
    tasks leave no partial files. That writer appends a separator to every row, so the trailing
    zero byte of each gzip member is used as the separator.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _BATCH_ROWS):
                rows = batch.slice(start, _BATCH_ROWS).to_pylist()
                members = [
                    _strip_trailing_zero(_serialize_page(date, **row)) for row in rows
                ]
                yield pa.record_batch({"member": pa.array(members, pa.binary())})

    members = _with_original_page_id(pages, min_revisit_bytes).mapInArrow(
        serialize_batches, "member binary"
    )
    writer = members.select(F.col("member").cast("string")).write
    writer.option("maxRecordsPerFile", records_per_archive).text(
        output_dir, "none", lineSep="\0"
    )
    output_path = SharedPath(pages.sparkSession, output_dir)
    for name in output_path.names():
        (output_path / name).move_to(
            output_path / (name.removesuffix(".txt") + _ARCHIVE_SUFFIX)
        )


def read_archives(
    spark: SparkSession,
    input_dir: str,
    payloads: bool = True,
    max_in_memory_bytes: int = MAX_IN_MEMORY_ARCHIVE_BYTES,
) -> DataFrame:
    """Read ``.warc.gz`` files recursively, returning one ``RECORD_SCHEMA`` row per record.

    ``payload_digest`` is the hex SHA-1 of the payload as read, and ``status`` is "ok" or the type
    of corruption; no record is silently dropped. Revisit records have no payload until
    :func:`resolve_revisits` fills it in. If ``payloads`` is false, payloads are still validated and
    measured, but not returned.
    """
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                with _open_archive(path, content) as archive:
                    yield from (
                        _row(path, record, payloads) for record in read_records(archive)
                    )

    files = spark.read.load(
        input_dir,
        "binaryFile",
        pathGlobFilter=f"*{_ARCHIVE_SUFFIX}",
        recursiveFileLookup=True,
    )
    small_files = files.where(F.col("length") <= max_in_memory_bytes).select(
        "path", "content"
    )
    large_files = files.where(F.col("length") > max_in_memory_bytes).select("path")
    archives = small_files.unionByName(large_files, allowMissingColumns=True)
    return archives.mapInArrow(
        lambda batches: _iter_record_batches(iter_rows(batches), schema), RECORD_SCHEMA
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Join revisit records to their responses to fill in the payload and ``refers_to`` page ID.

    Both remain null if no valid response matches the revisit's referenced record ID and digest.
    """
    materialized = materialize(records)
    payload_columns = ("payload_bytes", "payload_digest", "payload")
    payload_aggs = (F.first(name).alias(name) for name in payload_columns)
    responses = (
        materialized.where(
            (F.col("record_type") == "response") & (F.col("status") == OK)
        )
        .groupBy(F.col("record_id").alias("refers_to_record"), "stated_digest")
        .agg(F.max("page_id").alias("refers_to"), *payload_aggs)
    )
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    revisits = materialized.where(is_revisit).drop(*payload_columns)
    resolved = lookup_join(
        revisits, responses, ["refers_to_record", "stated_digest"], "left"
    )
    return materialized.where(~is_revisit).unionByName(
        resolved, allowMissingColumns=True
    )


def _with_original_page_id(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    payload = text_or_empty("html").cast("binary")
    hashed_pages = pages.select(
        "page_id",
        text_or_empty("url").alias("url"),
        payload.alias("payload"),
        F.unhex(F.sha2(payload, 256)).alias("content"),
    )
    duplicates = (
        hashed_pages.where(F.octet_length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
    )
    joined = hashed_pages.join(
        materialize(duplicates.drop("copies")), "content", "left"
    )
    return joined.drop("content").withColumn(
        "original", F.nullif("original", "page_id")
    )


def _serialize_page(
    date: str, page_id: int | None, url: str, payload: bytes, original: int | None
) -> bytes:
    digest = compute_labelled_digest(payload)
    is_revisit = original is not None
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _make_record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _INVALID_URL_CHAR_PATTERN.sub(
            lambda match: quote(match[0]), url
        )
        or _PLACEHOLDER_URL,
        "WARC-Page-ID": page_id,
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": _make_record_id(original, digest) if is_revisit else None,
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http;msgtype=response",
    }
    return serialize_record(
        headers, _HTTP_HEADER_TEMPLATE % len(payload) + (b"" if is_revisit else payload)
    )


def _make_record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest}').urn}>"


def _strip_trailing_zero(member: bytes) -> bytes:
    """Strip a gzip member's trailing zero byte, which the writer restores as the row separator.

    The last byte is the high byte of the uncompressed size. At 16 MiB and above it is nonzero, so
    an empty member is appended first.
    """
    return (member + compress_member(b"") if member[-1] else member)[:-1]


def _open_archive(path: str, content: pa.BinaryScalar) -> BinaryIO:
    if content.is_valid:
        return pa.BufferReader(content.as_buffer())
    file_system, fs_path = FileSystem.from_uri(
        quote(re.sub("^s3a:", "s3:", path), "/:@")
    )
    return io.BufferedReader(file_system.open_input_file(fs_path), _BATCH_BYTES)


def _row(path: str, record: WarcRecord, include_payload: bool) -> dict:
    get_header = record.headers.get
    payload = record.payload
    page_id = get_header("warc-page-id", "")
    is_int64 = _INTEGER_PATTERN.fullmatch(page_id) and -(2**63) <= int(page_id) < 2**63
    return {
        "archive": path,
        "offset": record.offset,
        "status": record.status,
        "record_type": get_header("warc-type"),
        "record_id": get_header("warc-record-id"),
        "url": get_header("warc-target-uri"),
        "date": get_header("warc-date"),
        "page_id": int(page_id) if is_int64 else None,
        "refers_to_record": get_header("warc-refers-to"),
        "stated_digest": get_header("warc-payload-digest"),
        "payload_bytes": None if payload is None else len(payload),
        "payload_digest": (
            None if payload is None else hashlib.sha1(payload).hexdigest()
        ),
        "payload": payload if include_payload else None,
    }


def _iter_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, n_bytes = [], 0
    for row in rows:
        buffer.append(row)
        n_bytes += len(row["payload"] or b"")
        if len(buffer) == _BATCH_ROWS or n_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)
