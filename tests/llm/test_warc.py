"""Tests for writing and reading WARC archives, including deliberately corrupted ones."""

from __future__ import annotations

import gzip
import hashlib
import io
import random
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest

from stoplag.llm.queries import warc_round_trip
from stoplag.llm.queries_sql import WARC_ROUND_TRIP
from stoplag.llm.warc import read_archives, resolve_revisits, write_archives
from stoplag.llm.warc_records import read_records
from tests.llm.corpora import to_multiset, with_conflicting_columns, write_corpus

PAGES = [
    (1, "http://example.org/1", "é" * 500),
    (2, "http://example.org/\r\nWARC-Type: revisit\r\n\r\n", "é" * 500),
    (None, None, "é" * 500),
    *[(page_id, "http://example.org/small", "x" * 999) for page_id in (3, 4)],
    *[(page_id, "http://example.org/tie", "y" * 1000) for page_id in (-5, -5, 6, 6)],
    *[(None, "", "z" * 1000)] * 2,
    (7, None, None),
    (8, "http://example.org/😀", ""),
    (
        9,
        "http://example.org/9",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\x00\x1f\r\n\r\n",
    ),
    (2**63 - 1, "http://example.org/noise", random.Random(0).randbytes(100_000).hex()),
]
SCHEMA = "page_id long, url string, html string"


@pytest.fixture(scope="module")
def awkward_pages(tmp_path_factory) -> str:
    pages = [*PAGES, (10, "http://example.org/huge", "long " * 2**22)]
    return write_corpus(tmp_path_factory.mktemp("pages"), pages=pages)


def resource(
    block: bytes, length: int | str | None = None, digest: bytes | None = None
) -> bytes:
    declared_digest = hashlib.sha256(digest or block).hexdigest()
    header = (
        f"WARC/1.0\r\nwarc-type:\r\n resource\r\nWARC-Block-Digest: sha256:{declared_digest}\r\n"
        f"CONTENT-LENGTH: {length or len(block)}\r\n\r\n"
    )
    return header.encode() + block + b"\r\n\r\n"


@pytest.mark.parametrize(
    "tables", ["recorded", "awkward_pages", "empty_corpus", "null_corpus"]
)
def test_round_trip_matches_reference_sql(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    connection = duckdb.connect().register(
        "pages", pq.read_table(f"{data_dir}/pages.parquet")
    )
    assert to_multiset(warc_round_trip(spark, data_dir)) == to_multiset(
        connection.sql(WARC_ROUND_TRIP).fetchall()
    )


@pytest.mark.parametrize("whole_archive_bytes", [0, 2**20])
def test_payloads_round_trip_through_standard_gzip_files(
    spark, folder, whole_archive_bytes
):
    pages_df = with_conflicting_columns(spark.createDataFrame(PAGES, SCHEMA))
    path = folder("my crawl")
    write_archives(
        pages_df, path, datetime(2024, 3, 14, tzinfo=UTC), records_per_archive=2
    )
    records = resolve_revisits(
        read_archives(spark, path, True, whole_archive_bytes)
    ).collect()
    assert to_multiset(
        (row.page_id, row.payload.decode(), row.status, row.date) for row in records
    ) == to_multiset(
        (page_id, html or "", "ok", "2024-03-14T00:00:00Z")
        for page_id, _, html in PAGES
    )
    for row in records:
        archive_bytes = Path(path, row.archive.rpartition("/")[2]).read_bytes()
        expected_prefix = f"WARC/1.1\r\nWARC-Type: {row.record_type}\r\nWARC-Record-ID: {row.record_id}"
        assert gzip.decompress(archive_bytes[row.offset :]).startswith(
            expected_prefix.encode()
        )


@pytest.mark.parametrize(
    ("member", "status"),
    [
        (gzip.compress(resource(b"middle")), "ok"),
        (gzip.compress(resource(b"middle", digest=b"other")), "bad_digest"),
        (gzip.compress(resource(b"middle", length=5)), "bad_length"),
        (gzip.compress(resource(b"middle", length=500)), "bad_length"),
        (gzip.compress(resource(b"middle", length="six")), "bad_header"),
        (gzip.compress(b"no record\r\n\r\n"), "bad_header"),
        (gzip.compress(resource(b"middle"))[:-8] + bytes(8), "bad_gzip"),
        (gzip.compress(resource(b"middle"))[:40], "bad_gzip"),
        (b"junk" * 10_000, "bad_gzip"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_reader_reports_corrupt_records_and_continues(member, status):
    first = gzip.compress(resource(b"first"))
    last = gzip.compress(resource(b"a") + resource(b"b"))
    records = list(read_records(io.BytesIO(first + member + last + first[:-1])))
    assert [record.status for record in records] == [
        "ok",
        status,
        "ok",
        "ok",
        "bad_gzip",
    ]
    assert [record.offset for record in records[:3]] == [
        0,
        len(first),
        len(first + member),
    ]
    assert (records[3].payload, records[3].headers["warc-type"]) == (b"b", "resource")


def test_revisit_without_matching_response_is_unresolved(spark, folder):
    write_archives(spark.createDataFrame(PAGES[:2], SCHEMA), folder("crawl"))
    revisits_df = read_archives(spark, folder("crawl")).filter(
        "record_type = 'revisit'"
    )
    assert to_multiset(resolve_revisits(revisits_df), "refers_to", "payload") == {
        (None, None): 1
    }
