"""Serialization and streaming parsing of individual WARC 1.1 records (ISO 28500)."""

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import datetime
from typing import NamedTuple
from urllib.parse import quote

from creditloom.errors import CreditloomError

BLANK_LINE = b"\r\n\r\n"
NO_URI = "about:blank"

_VERSION = "WARC/1.1"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x20\x7f]")


class DamagedArchiveError(CreditloomError):
    """Raised when an archive does not match its declared lengths, digests or manifest."""


class Capture(NamedTuple):
    """Identifies a record among those with the same payload. `date` is an ISO 8601 string in UTC."""

    page_id: int | None
    url: str | None
    date: str

    @property
    def uri(self) -> str:
        return _UNSAFE_IN_HEADER.sub(lambda match: quote(match[0]), self.url or NO_URI)

    def record_id(self, payload_digest: str, duplicate_index: int = 0) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ascii((*self, payload_digest, duplicate_index))).urn}>"


def digest(content: bytes) -> str:
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def _serialize_header(first_line: str, fields: dict) -> bytes:
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + BLANK_LINE


def _serialize_record(fields: dict, block: bytes) -> bytes:
    all_fields = fields | {
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Length": len(block),
    }
    return _serialize_header(_VERSION, all_fields) + block + BLANK_LINE


def build_warcinfo_record(file_name: str, first_capture: Capture) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": first_capture.record_id(file_name),
        "WARC-Date": first_capture.date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        fields, b"software: creditloom\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(
    capture: Capture, payload: bytes, original: Capture | None, duplicate_index: int
) -> bytes:
    """Build a response record, or a revisit of `original` holding only the HTTP header with the payload length."""
    payload_digest = digest(payload)
    http_header = _serialize_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": capture.record_id(payload_digest, duplicate_index),
        "WARC-Date": capture.date,
        "WARC-Target-URI": capture.uri,
        "WARC-Payload-Digest": f"sha1:{payload_digest}",
        "Page-ID": capture.page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    if not original:
        return _serialize_record(fields, http_header + payload)
    revisit_fields = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Truncated": "length",
        "WARC-Refers-To": original.record_id(payload_digest),
        "WARC-Refers-To-Target-URI": original.uri,
        "WARC-Refers-To-Date": original.date,
        "Refers-To-Page-ID": original.page_id,
    }
    return _serialize_record(fields | revisit_fields, http_header)


def _fields(header: bytes) -> dict[str, str]:
    pairs = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in pairs}


def _verify_digest(content: bytes, expected: str | None) -> str:
    actual = digest(content)
    if expected and expected.startswith("sha1:") and expected != f"sha1:{actual}":
        raise DamagedArchiveError(
            f"content with digest {actual} is recorded as {expected}"
        )
    return actual


def _parse_int(text: str | None) -> int | None:
    return int(text) if text and text.lstrip("-").isdecimal() else None


def _parse_page(fields: dict[str, str], block: bytes) -> dict:
    http_header, _, payload = block.partition(BLANK_LINE)
    uri = fields.get("warc-target-uri", NO_URI)
    expected_digest = fields.get("warc-payload-digest")
    page = {
        "page_id": _parse_int(fields.get("page-id")),
        "url": None if uri == NO_URI else uri,
        "fetched_at": datetime.fromisoformat(fields["warc-date"]),
        "record_id": fields["warc-record-id"],
        "record_type": fields["warc-type"],
    }
    if page["record_type"] == "response":
        actual_digest = _verify_digest(payload, expected_digest)
        return page | {
            "payload": payload,
            "payload_bytes": len(payload),
            "payload_digest": actual_digest,
        }
    return page | {
        "payload_bytes": _parse_int(_fields(http_header).get("content-length")),
        "payload_digest": expected_digest and expected_digest.removeprefix("sha1:"),
        "refers_to": _parse_int(fields.get("refers-to-page-id")),
        "refers_to_record": fields.get("warc-refers-to"),
    }


def read_pages(chunks: Iterator[bytes]) -> Iterator[dict]:
    """Parse the response and revisit records of one file from a stream of arbitrarily sized chunks.

    Blocks are delimited by Content-Length, so they may contain any bytes, even another archive.
    """
    buffer = bytearray()
    fields = None
    content_length = 0
    for chunk in chunks:
        buffer += chunk
        while True:
            if fields is None:
                header, separator, remainder = buffer.lstrip(b"\r\n").partition(
                    BLANK_LINE
                )
                if not separator:
                    break
                buffer, fields = remainder, _fields(header)
                content_length = _parse_int(fields.get("content-length"))
                if not header.startswith(b"WARC/") or content_length is None:
                    raise DamagedArchiveError(
                        f"no record starts with {bytes(header[:40])!r}"
                    )
            if len(buffer) < content_length:
                break
            block = bytes(buffer[:content_length])
            buffer = buffer[content_length:]
            _verify_digest(block, fields.get("warc-block-digest"))
            if fields.get("warc-type") in ("response", "revisit"):
                yield _parse_page(fields, block)
            fields = None
    if fields is not None or buffer.strip(b"\r\n"):
        raise DamagedArchiveError("the file ends inside a record")
