"""Serialize and parse individual WARC records (ISO 28500)."""

import base64
import gzip
import hashlib
import io
from collections.abc import Iterable, Iterator
from typing import Any, BinaryIO

GZIP_LEVEL = 3

Fields = list[tuple[str, str]]

_MAX_HEADER_LINE_BYTES = 1 << 24


def sha1_base32(content: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest used to identify content in WARC files."""
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def serialize_fields(fields: Iterable[tuple[str, object]]) -> bytes:
    """Serialize fields as ``name: value`` lines, skipping None values."""
    return "".join(
        f"{name}: {value}\r\n" for name, value in fields if value is not None
    ).encode()


def build_gzip_record(headers: Fields, block: bytes) -> bytes:
    """Return a record as a separate gzip member, as random-access readers expect."""
    header_bytes = serialize_fields([*headers, ("Content-Length", len(block))])
    return gzip.compress(
        b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header_bytes, block), GZIP_LEVEL, mtime=0
    )


def parse_records(raw_stream: BinaryIO) -> Iterator[dict[str, Any]]:
    """Yield the records of an uncompressed or gzipped WARC stream."""
    stream = io.BufferedReader(raw_stream, 1 << 20)
    if stream.peek(2).startswith(b"\x1f\x8b"):
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream), 1 << 20)
    while version := stream.readline(_MAX_HEADER_LINE_BYTES):
        if version.isspace():
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError(f"A record begins with {version[:20]!r}.")
        header_lines = []
        while (line := stream.readline(_MAX_HEADER_LINE_BYTES)).rstrip(b"\r\n"):
            header_lines.append(line)
        headers = _fields(b"".join(header_lines))
        length = int(headers.get("content-length", -1))
        if length < 0 or len(block := stream.read(length)) < length:
            raise ValueError("A record is cut short.")
        yield _parse_record(headers, block)


def _parse_record(headers: dict[str, str], block: bytes) -> dict[str, Any]:
    """Parse a record into a dict. For HTTP messages, the payload is the raw, undecoded body."""
    content_type = headers.get("content-type", "")
    start_line, fields, payload = None, {}, block
    if content_type.startswith("application/http"):
        message = io.BytesIO(block)
        start_line = message.readline().decode(errors="replace").strip()
        fields = _fields(
            b"\n".join(iter(lambda: message.readline().rstrip(b"\r\n"), b""))
        )
        payload = message.read()
    elif content_type.startswith("application/warc-fields"):
        fields, payload = _fields(block), b""
    return {
        "record_id": headers.get("warc-record-id"),
        "record_type": headers.get("warc-type"),
        "date": headers.get("warc-date"),
        "target_uri": headers.get("warc-target-uri"),
        "concurrent_to": list(
            filter(None, headers.get("warc-concurrent-to", "").split(", "))
        ),
        "refers_to": headers.get("warc-refers-to"),
        "declared_digest": headers.get("warc-payload-digest"),
        "start_line": start_line,
        "fields": list(fields.items()),
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_digest": sha1_base32(payload),
    }


def _fields(raw_fields: bytes) -> dict[str, str]:
    """Parse fields, lowercasing names, unfolding lines and comma-joining repeated fields."""
    fields: dict[str, str] = {}
    name = None
    for line in raw_fields.decode(errors="replace").split("\n"):
        if name and line.startswith((" ", "\t")):
            fields[name] = f"{fields[name]} {line.strip()}".strip()
        elif ":" in line:
            name, value = line.split(":", 1)
            name = name.strip().lower()
            fields[name] = (
                f"{fields[name]}, {value.strip()}" if name in fields else value.strip()
            )
    return fields
