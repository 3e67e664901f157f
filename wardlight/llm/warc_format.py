"""Serialise and parse WARC 1.1 records (ISO 28500) in streams with one gzip member per record."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import BinaryIO

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
_READ_BYTES = 2**14
_BLANK_LINE = b"\r\n\r\n"


@dataclass
class Record:
    """A WARC record and its gzip member's location. Header names are lower-case. `error` is set if it is invalid."""

    offset: int
    length: int
    headers: dict[str, str] = field(default_factory=dict)
    http_headers: dict[str, str] = field(default_factory=dict)
    payload: bytes = b""
    error: str | None = None


def digest(content: bytes) -> str:
    """Return the SHA-256 digest in the `algorithm:value` format used by WARC headers."""
    return "sha256:" + hashlib.sha256(content).hexdigest()


def build_compressed_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """Serialise a record as one gzip member, adding the content length and block digest headers."""
    fields = {
        **headers,
        "WARC-Block-Digest": digest(block),
        "Content-Length": len(block),
    }
    head = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return zlib.compress(
        head.encode() + _BLANK_LINE + block + _BLANK_LINE, wbits=_GZIP_WBITS
    )


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield records from a seekable stream in order, keeping one in memory at a time.

    A member that can't be decompressed yields a record with only an `error`, and reading resumes at the next one.
    """
    offset, buffer, corrupt_record = 0, b"", None
    while buffer := buffer or stream.read(_READ_BYTES):
        try:
            content, length, buffer = _inflate_member(buffer, stream)
        except (zlib.error, EOFError) as error:
            corrupt_record = corrupt_record or Record(
                offset, 0, error=f"damaged gzip member: {error}"
            )
            offset, buffer = _seek_member(stream, offset + 1), b""
            corrupt_record.length = offset - corrupt_record.offset
            continue
        if corrupt_record:
            yield corrupt_record
        yield from _parse_member_records(content, offset, length)
        offset, corrupt_record = offset + length, None
    if corrupt_record:
        yield corrupt_record


def _inflate_member(buffer: bytes, stream: BinaryIO) -> tuple[bytes, int, bytes]:
    """Decompress one gzip member and return its content, its compressed length and any bytes read past its end."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    parts = [decompressor.decompress(buffer)]
    bytes_read = len(buffer)
    while not decompressor.eof:
        if not (chunk := stream.read(_READ_BYTES)):
            raise EOFError("the file ends inside it")
        parts.append(decompressor.decompress(chunk))
        bytes_read += len(chunk)
    return (
        b"".join(parts),
        bytes_read - len(decompressor.unused_data),
        decompressor.unused_data,
    )


def _seek_member(stream: BinaryIO, offset: int) -> int:
    """Seek to the first gzip magic number at or after `offset`, or to EOF, and return the new position."""
    while True:
        stream.seek(offset)
        chunk = stream.read(_READ_BYTES)
        if _GZIP_MAGIC in chunk or len(chunk) < _READ_BYTES:
            offset += chunk.index(_GZIP_MAGIC) if _GZIP_MAGIC in chunk else len(chunk)
            stream.seek(offset)
            return offset
        offset += len(chunk) - len(_GZIP_MAGIC) + 1


def _parse_member_records(content: bytes, offset: int, length: int) -> Iterator[Record]:
    """Parse a member's records, framing by Content-Length only so that payloads can contain arbitrary bytes."""
    position = 0
    while position < len(content):
        head_end = content.find(_BLANK_LINE, position)
        if head_end < 0 or not content.startswith(b"WARC/", position):
            yield Record(offset, length, error="no WARC header")
            return
        record = Record(offset, length, _fields(content[position:head_end]))
        block_size = record.headers.get("content-length", "")
        start = head_end + len(_BLANK_LINE)
        if not re.fullmatch("[0-9]{1,18}", block_size) or not content.startswith(
            _BLANK_LINE, start + int(block_size)
        ):
            record.error = "wrong content length"
            yield record
            return
        yield _verified(record, content[start : start + int(block_size)])
        position = start + int(block_size) + len(_BLANK_LINE)


def _verified(record: Record, block: bytes) -> Record:
    headers, record.payload = record.headers, block
    if headers.get("content-type", "").startswith("application/http"):
        http_head, _, record.payload = block.partition(_BLANK_LINE)
        record.http_headers = _fields(http_head)
    # Revisit and truncated records declare the digest of a payload that they don't fully contain.
    has_full_payload = (
        headers.get("warc-type") != "revisit" and "warc-truncated" not in headers
    )
    if not _digest_matches(block, headers.get("warc-block-digest")):
        record.error = "wrong block digest"
    elif has_full_payload and not _digest_matches(
        record.payload, headers.get("warc-payload-digest")
    ):
        record.error = "wrong payload digest"
    return record


def _fields(head: bytes) -> dict[str, str]:
    """Parse the header fields after the start line, unfolding continuation lines."""
    lines = re.sub(r"\r\n[ \t]+", " ", head.decode(errors="replace")).split("\r\n")[1:]
    return {
        name.strip().lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }


def _digest_matches(content: bytes, expected: str | None) -> bool:
    """Check `content` against a hex or base32 digest. A missing digest counts as a match."""
    if expected is None:
        return True
    algorithm, _, value = expected.lower().replace("-", "").partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return False
    actual = hashlib.new(algorithm, content).digest()
    return value == actual.hex() or value.rstrip("=") == base64.b32encode(
        actual
    ).decode().lower().rstrip("=")
