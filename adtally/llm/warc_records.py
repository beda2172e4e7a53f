"""Build and parse WARC 1.1 records (ISO 28500), each compressed as a separate gzip member."""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

from adtally.errors import AdtallyError

_VERSION_LINE = b"WARC/1.1\r\n"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WINDOW = 16 + zlib.MAX_WBITS
_NO_URL = "about:blank"
# The punctuation that RFC 3986 allows in a URI.
_URI_SAFE_CHARS = ":/?#[]@!$&'()*+,;=%"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class ArchiveError(AdtallyError):
    """Raised when an archive already exists, is incomplete or is corrupt."""


def build_warcinfo_record(file_name: str, date: str) -> bytes:
    """Build the warcinfo record written at the start of each file."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(date, file_name),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        headers, b"software: adtally\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(page: Mapping, date: str, occurrence: int) -> bytes:
    """Build a response record, or a revisit if the page has an ``original``. Headers are synthetic.

    ``occurrence`` counts earlier pages with the same id and payload, keeping record ids unique.
    """
    payload = page["payload"]
    original = page["original"]
    digest = _digest(payload)
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(date, page["id"], digest, occurrence),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(page["url"]),
        "WARC-Page-ID": page["id"],
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode()
    if not original:
        return _serialize_record(headers, http_headers + payload)
    revisit_headers = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(date, original["id"], digest, 0),
        "WARC-Refers-To-Target-URI": _encode_target_uri(original["url"]),
        "WARC-Refers-To-Date": date,
        "WARC-Refers-To-Page-ID": original["id"],
    }
    return _serialize_record(headers | revisit_headers, http_headers)


def compress(record: bytes, level: int) -> bytes:
    """Compress a record into a gzip member, omitting the filename and timestamp for determinism."""
    return zlib.compress(record, level, _GZIP_WINDOW)


def read_pages(stream: BinaryIO) -> Iterator[dict]:
    """Yield responses and revisits from an uncompressed stream, validating lengths and digests."""
    while line := stream.readline():
        if line != _VERSION_LINE:
            raise ArchiveError(f"a record starts with {line[:20]!r}")
        headers = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.decode().partition(": ")
            headers[name] = value
        block = stream.read(int(headers["Content-Length"]))
        if (
            stream.read(4) != _BLANK_LINE
            or _digest(block) != headers["WARC-Block-Digest"]
        ):
            raise ArchiveError(f"the block of {headers['WARC-Record-ID']} is damaged")
        if headers["WARC-Type"] in ("response", "revisit"):
            yield _parse_page(headers, block)


def _parse_page(headers: Mapping[str, str], block: bytes) -> dict:
    http_headers, _, payload = block.partition(_BLANK_LINE)
    is_response = headers["WARC-Type"] == "response"
    if is_response and _digest(payload) != headers["WARC-Payload-Digest"]:
        raise ArchiveError(f"the payload of {headers['WARC-Record-ID']} is damaged")
    page_id, refers_to = (
        headers.get(name) for name in ("WARC-Page-ID", "WARC-Refers-To-Page-ID")
    )
    return {
        "page_id": page_id and int(page_id),
        "url": (
            None
            if headers["WARC-Target-URI"] == _NO_URL
            else headers["WARC-Target-URI"]
        ),
        "record_id": headers["WARC-Record-ID"],
        "record_type": headers["WARC-Type"],
        "refers_to": refers_to and int(refers_to),
        "payload_bytes": (
            len(payload) if is_response else int(http_headers.rpartition(b" ")[2])
        ),
        "payload_digest": headers["WARC-Payload-Digest"].removeprefix("sha256:"),
        "payload": payload if is_response else None,
    }


def _serialize_record(headers: Mapping[str, object], block: bytes) -> bytes:
    all_headers = {
        **headers,
        "WARC-Block-Digest": _digest(block),
        "Content-Length": len(block),
    }
    lines = "\r\n".join(
        f"{name}: {value}" for name, value in all_headers.items() if value is not None
    )
    return b"".join([_VERSION_LINE, lines.encode(), _BLANK_LINE, block, _BLANK_LINE])


def _record_id(*parts: object) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, repr(parts))}>"


def _digest(content: bytes) -> str:
    return f"sha256:{hashlib.sha256(content).hexdigest()}"


def _encode_target_uri(url: str | None) -> str:
    return quote(url, safe=_URI_SAFE_CHARS) if url else _NO_URL
