"""Encode and decode individual WARC 1.1 records."""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from dataclasses import dataclass
from datetime import datetime

from tablewright.llm.zip_directory import ArchiveError

# Constants defined by the WARC and gzip formats.
_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_WINDOW = 16 + zlib.MAX_WBITS
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


@dataclass(frozen=True)
class Record:
    """A decoded WARC record. A revisit has no payload but reports the original's size and SHA-1."""

    page_id: int | None
    url: str | None
    record_type: str | None
    refers_to: int | None
    payload_bytes: int | None
    payload_digest: str | None
    payload: bytes | None


def encode_record(
    page_id: int | None,
    url: str,
    payload: bytes,
    refers_to: int | None,
    captured_at: datetime,
) -> bytes:
    """Encode a response record, or a revisit of page ``refers_to``, as a standalone gzip member."""
    digest = "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _encode_header("HTTP/1.1 200 OK", http_headers) + (
        payload if refers_to is None else b""
    )
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _make_record_id(page_id, digest),
        "WARC-Date": f"{captured_at:%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI": url,
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if refers_to is not None:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = _make_record_id(refers_to, digest)
        fields["WARC-Refers-To-Page-ID"] = refers_to
    record = _encode_header("WARC/1.1", fields) + block + _BLANK_LINE
    return zlib.compress(record, zlib.Z_BEST_SPEED, _GZIP_WINDOW)


def decode_record(data: bytes) -> Record:
    """Decode one plain or gzipped record. The payload is the raw HTTP body as captured."""
    if data.startswith(_GZIP_MAGIC):
        data = zlib.decompress(data, _GZIP_WINDOW)
    if not data.startswith(b"WARC/"):
        raise ArchiveError("an index entry points at no record")
    fields, body = _split_header(data)
    length = _parse_int(fields.get("content-length"))
    if length is None or len(body) < length:
        raise ArchiveError("a record is shorter than it says")
    is_http = fields.get("content-type", "").startswith("application/http")
    http_headers, payload = (
        _split_header(body[:length]) if is_http else ({}, body[:length])
    )
    is_revisit = fields.get("warc-type") == "revisit"
    return Record(
        page_id=_parse_int(fields.get("warc-page-id")),
        url=fields.get("warc-target-uri"),
        record_type=fields.get("warc-type"),
        refers_to=_parse_int(fields.get("warc-refers-to-page-id")),
        payload_bytes=(
            _parse_int(http_headers.get("content-length"))
            if is_revisit
            else len(payload)
        ),
        payload_digest=_sha1_hex(fields.get("warc-payload-digest", "")),
        payload=None if is_revisit else payload,
    )


def _make_record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest}').urn}>"


def _encode_header(start_line: str, fields: dict[str, object]) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([start_line, *lines]).encode() + _BLANK_LINE


def _split_header(data: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = data.partition(_BLANK_LINE)
    lines = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in lines}, body


def _parse_int(text: str | None) -> int | None:
    return int(text) if text and text.removeprefix("-").isdecimal() else None


def _sha1_hex(labelled_digest: str) -> str | None:
    algorithm, _, value = labelled_digest.lower().partition(":")
    if algorithm != "sha1":
        return None
    return base64.b32decode(value, casefold=True).hex() if len(value) == 32 else value
