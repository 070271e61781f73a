"""Serialize and parse WARC records (ISO 28500), with one gzip member per record."""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

OK = "ok"
BAD_GZIP = "bad_gzip"
BAD_HEADER = "bad_header"
BAD_LENGTH = "bad_length"
BAD_DIGEST = "bad_digest"

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
_COMPRESSION_LEVEL = 4
_CHUNK_BYTES = 2**14
_BLANK_LINE = b"\r\n\r\n"
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


class WarcRecord(NamedTuple):
    """A record parsed at ``offset`` in an archive. Keys in ``headers`` are lowercase."""

    offset: int
    status: str
    headers: dict[str, str]
    payload: bytes | None = None


def compute_labelled_digest(content: bytes) -> str:
    """Return the SHA-1 of ``content`` in WARC digest header format (``sha1:<base32>``)."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def compress_member(content: bytes) -> bytes:
    """Compress ``content`` as a standalone gzip member that can be appended to any archive."""
    return zlib.compress(content, _COMPRESSION_LEVEL, _GZIP_WBITS)


def serialize_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize and gzip a record, adding its length and block digest and omitting None headers."""
    block_headers = {
        "WARC-Block-Digest": compute_labelled_digest(block),
        "Content-Length": len(block),
    }
    fields = {**headers, **block_headers}.items()
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields if value is not None),
    ]
    return compress_member(
        "\r\n".join(lines).encode() + _BLANK_LINE + block + _BLANK_LINE
    )


def read_records(archive: BinaryIO) -> Iterator[WarcRecord]:
    """Stream records from an archive, keeping one gzip member in memory at a time.

    Corruption is reported in the record's status, and reading resumes at the next member.
    """
    for offset, content in _iter_gzip_members(archive):
        if content is None:
            yield WarcRecord(offset, BAD_GZIP, {})
        pos = 0
        while content and pos < len(content):
            record, pos = _parse_record(content, pos, offset)
            yield record


def _iter_gzip_members(archive: BinaryIO) -> Iterator[tuple[int, bytes | None]]:
    offset, buffer = 0, b""
    while buffer := buffer or archive.read(_CHUNK_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        chunks = []
        try:
            while buffer:
                chunks.append(decompressor.decompress(buffer))
                buffer = b"" if decompressor.eof else archive.read(_CHUNK_BYTES)
        except zlib.error:
            pass
        if decompressor.eof:
            yield offset, b"".join(chunks)
            buffer = decompressor.unused_data
        else:
            yield offset, None
            buffer = _seek_next_member(archive, offset + 1)
        offset = archive.tell() - len(buffer)


def _seek_next_member(archive: BinaryIO, start: int) -> bytes:
    archive.seek(start)
    window = b""
    while chunk := archive.read(_CHUNK_BYTES):
        window = window[1 - len(_GZIP_MAGIC) :] + chunk
        if (magic_pos := window.find(_GZIP_MAGIC)) >= 0:
            return window[magic_pos:]
    return b""


def _parse_record(content: bytes, pos: int, offset: int) -> tuple[WarcRecord, int]:
    """Parse the record at ``pos`` in a member and return it with the next record's position."""
    header_end = content.find(_BLANK_LINE, pos)
    if header_end < 0 or not content.startswith(b"WARC/", pos):
        return WarcRecord(offset, BAD_HEADER, {}), len(content)
    headers = _parse_headers(content[pos:header_end])
    length = headers.get("content-length", "")
    if not length.isdecimal() or len(length) > 18:
        return WarcRecord(offset, BAD_HEADER, headers), len(content)
    start = header_end + len(_BLANK_LINE)
    end = start + int(length)
    if not content.startswith(_BLANK_LINE, end):
        return WarcRecord(offset, BAD_LENGTH, headers), len(content)

    block = payload = content[start:end]
    if headers.get("content-type", "").startswith("application/http"):
        payload = block.partition(_BLANK_LINE)[2]
    is_valid = _digest_matches(block, headers.get("warc-block-digest", ""))
    if headers.get("warc-type") == "revisit":
        payload = None
    else:
        is_valid = is_valid and _digest_matches(
            payload, headers.get("warc-payload-digest", "")
        )
    return WarcRecord(
        offset, OK if is_valid else BAD_DIGEST, headers, payload
    ), end + len(_BLANK_LINE)


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    unfolded = (
        raw_headers.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    fields = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.lower(): value.strip(" \t") for name, _, value in fields}


def _digest_matches(content: bytes, expected_digest: str) -> bool:
    """Verify a base32 or hex digest. Missing digests and unsupported algorithms pass the check."""
    algorithm, _, value = expected_digest.lower().partition(":")
    if algorithm not in _DIGEST_ALGORITHMS:
        return True
    digest = hashlib.new(algorithm, content).digest()
    base32_digest = base64.b32encode(digest).decode().lower().rstrip("=")
    return value.rstrip("=") in (base32_digest, digest.hex())
