"""Serialize and parse individual WARC records (ISO 28500)."""

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_URI_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="
_HOST_AND_TARGET_PATTERN = r"(?:.*?://([^/?#]*)/?)?([^#]*)"
_GZIP_LEVEL = 4
_MAX_LINE_BYTES = 1 << 24
_READ_CHUNK_BYTES = 1 << 20


class CorruptArchiveError(ValueError):
    """Raised when an archive is truncated or contains a malformed record."""


def format_warcinfo(filename: str, date: str) -> bytes:
    """Serialize the ``warcinfo`` record that starts an archive."""
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        "WARC-Date": date,
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    return _format_record(
        fields, b"software: airtide\r\nformat: WARC File Format 1.1\r\n"
    )


def format_capture(page: dict, date: str) -> bytes:
    """Serialize a page's response (a revisit if it has an ``original``), request and metadata."""
    uri = _target_uri(page["url"])
    payload = page["payload"]
    original = page["original"]

    def build_record(
        index: int,
        record_type: str,
        content_type: str,
        block: bytes,
        extra_fields: dict,
    ) -> bytes:
        fields = {
            "WARC-Type": record_type,
            "WARC-Record-ID": _record_id(page["capture"], index),
            "WARC-Date": date,
            "WARC-Target-URI": uri,
            "Content-Type": content_type,
        }
        return _format_record(fields | extra_fields, block)

    http_header = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode()
    response_fields = {
        "WARC-Payload-Digest": f"sha1:{_base32(hashlib.sha1(payload).digest())}"
    }
    if original:
        response_fields |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _record_id(original["capture"], 0),
            "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
        }
    record_type, block = (
        ("revisit", http_header) if original else ("response", http_header + payload)
    )
    host, target = re.match(_HOST_AND_TARGET_PATTERN, uri).groups("")
    request = f"GET /{target} HTTP/1.1\r\nHost: {host}\r\n\r\n".encode()
    metadata = (
        b"" if page["page_id"] is None else f"page-id: {page['page_id']}\r\n".encode()
    )
    concurrent_to = {"WARC-Concurrent-To": _record_id(page["capture"], 0)}
    return (
        build_record(
            0, record_type, "application/http; msgtype=response", block, response_fields
        )
        + build_record(
            1, "request", "application/http; msgtype=request", request, concurrent_to
        )
        + build_record(
            2, "metadata", "application/warc-fields", metadata, concurrent_to
        )
    )


def parse_records(stream: BinaryIO, keep_payloads: bool) -> Iterator[dict]:
    """Yield the records of an uncompressed archive.

    The payload of an HTTP message is its body as transferred; for any other record it is the
    content block. If ``keep_payloads`` is false, size and digest are computed without loading
    the whole payload into memory.
    """
    while line := stream.readline(_MAX_LINE_BYTES):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise CorruptArchiveError("expected the start of a record")
        pairs, _ = _read_fields(stream, 4 * _MAX_LINE_BYTES)
        fields = dict(pairs)
        if not fields.get("content-length", "").isdecimal():
            raise CorruptArchiveError("a record has no length")
        record = {
            "record_id": fields.get("warc-record-id"),
            "record_type": fields.get("warc-type"),
            "target_uri": fields.get("warc-target-uri"),
            "date": fields.get("warc-date"),
            "concurrent_to": [
                value for name, value in pairs if name == "warc-concurrent-to"
            ],
            "refers_to": fields.get("warc-refers-to"),
            "declared_digest": fields.get("warc-payload-digest"),
        }
        remaining = int(fields["content-length"])
        content_type = fields.get("content-type", "").lower()
        if content_type.startswith("application/http"):
            start_line = stream.readline(min(remaining, _MAX_LINE_BYTES))
            record["start_line"] = start_line.decode(errors="replace").strip()
            remaining -= len(start_line)
        if content_type.startswith(("application/http", "application/warc-fields")):
            pairs, bytes_read = _read_fields(stream, remaining)
            record["fields"], remaining = (
                list(dict(pairs).items()),
                remaining - bytes_read,
            )
        yield record | _read_payload(stream, remaining, keep_payloads)


def _format_record(fields: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a record as a separate gzip member."""
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    header = f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n"
    return zlib.compress(header.encode() + block + b"\r\n\r\n", _GZIP_LEVEL, wbits=31)


def _record_id(md5: str, index: int) -> str:
    """Derive a name-based UUID from the capture's MD5 and the record's index in the capture."""
    groups = (md5[:8], md5[8:12], f"3{md5[13:16]}", f"{8 + index:x}{md5[17:20]}")
    return f"<urn:uuid:{'-'.join(groups)}-{md5[20:]}>"


def _target_uri(url: bytes) -> str:
    return quote(url, _URI_SAFE_CHARS) or "about:blank"


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def _read_fields(stream: BinaryIO, max_bytes: int) -> tuple[list[tuple[str, str]], int]:
    """Read headers up to a blank line; return (lowercase name, value) pairs and the bytes read."""
    pairs, bytes_read = [], 0
    while line := stream.readline(min(max_bytes - bytes_read, _MAX_LINE_BYTES)):
        bytes_read += len(line)
        if not (text := line.decode(errors="replace").strip(" \t\r\n")):
            break
        if line[:1] in b" \t" and pairs:
            pairs[-1] = (pairs[-1][0], f"{pairs[-1][1]} {text}".lstrip(" "))
        else:
            name, _, value = text.partition(":")
            pairs.append((name.lower(), value.lstrip(" \t")))
    return pairs, bytes_read


def _read_payload(stream: BinaryIO, size: int, keep_payload: bool) -> dict:
    digest = hashlib.sha1()
    chunks = []
    remaining = size
    while remaining:
        if not (chunk := stream.read(min(remaining, _READ_CHUNK_BYTES))):
            raise CorruptArchiveError("the archive ends within a record")
        digest.update(chunk)
        remaining -= len(chunk)
        if keep_payload:
            chunks.append(chunk)
    payload = b"".join(chunks) if keep_payload else None
    return {
        "payload_bytes": size,
        "payload_digest": _base32(digest.digest()),
        "payload": payload,
    }
