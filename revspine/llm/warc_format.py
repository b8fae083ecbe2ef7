"""Serialize and parse WARC 1.1 records (ISO 28500). Headers and digests are derived from the content, never copied."""

import base64
import hashlib
import string
import uuid
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

_VERSION = b"WARC/1.1\r\n"
_BLANK_LINE = b"\r\n\r\n"


def build_warcinfo_record(file_name: str, date: str) -> bytes:
    """Build the ``warcinfo`` record written at the start of each file."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _build_record_id(date, file_name),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        headers,
        _serialize_fields({"software": "revspine", "format": "WARC File Format 1.1"}),
    )


def build_page_record(
    page_id: int, url: str | None, payload: bytes, original: dict | None, date: str
) -> bytes:
    """Build a response record, or a revisit record with no payload if ``original`` (``page_id``, ``url``) is given."""
    payload_digest = _sha1_digest(payload)
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _build_record_id(date, page_id, payload_digest),
        "WARC-Date": date,
        "WARC-Target-URI": _build_target_uri(page_id, url),
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": payload_digest,
        "Content-Type": "application/http;msgtype=response",
    }
    if original:
        headers |= {
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": _build_record_id(
                date, original["page_id"], payload_digest
            ),
            "WARC-Refers-To-Target-URI": _build_target_uri(**original),
            "WARC-Refers-To-Date": date,
            "WARC-Refers-To-Page-ID": original["page_id"],
        }
    http_headers = _serialize_fields(
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)}
    )
    return _serialize_record(
        headers,
        b"HTTP/1.1 200 OK\r\n%s\r\n%s" % (http_headers, b"" if original else payload),
    )


def read_pages(stream: BinaryIO) -> Iterator[dict]:
    """Yield response and revisit records from an uncompressed stream. Raise ``ValueError`` on a corrupt record."""
    while first_line := stream.readline():
        if first_line != _VERSION:
            raise ValueError(f"A WARC record cannot start with {first_line[:20]!r}.")
        header_lines = []
        while line := stream.readline().rstrip(b"\r\n"):
            header_lines.append(line)
        headers = _parse_fields(header_lines)
        block = stream.read(int(headers.get("Content-Length", 0)))
        if stream.read(len(_BLANK_LINE)) != _BLANK_LINE or _sha1_digest(
            block
        ) != headers.get("WARC-Block-Digest"):
            raise ValueError(
                f"The WARC record {headers.get('WARC-Record-ID')} is damaged."
            )
        if headers["WARC-Type"] != "warcinfo":
            yield _parse_page(headers, block)


def _parse_page(headers: dict[str, str], block: bytes) -> dict:
    http_headers, _, payload = block.partition(_BLANK_LINE)
    is_revisit = headers["WARC-Type"] == "revisit"
    return {
        "page_id": int(headers["WARC-Page-ID"]),
        "url": headers["WARC-Target-URI"],
        "record_type": headers["WARC-Type"],
        "refers_to": int(headers["WARC-Refers-To-Page-ID"]) if is_revisit else None,
        "payload": None if is_revisit else payload,
        "payload_bytes": (
            int(_parse_fields(http_headers.splitlines()[1:])["Content-Length"])
            if is_revisit
            else len(payload)
        ),
        "payload_digest": (
            headers["WARC-Payload-Digest"] if is_revisit else _sha1_digest(payload)
        ).removeprefix("sha1:"),
    }


def _serialize_record(headers: dict, block: bytes) -> bytes:
    all_headers = {
        **headers,
        "WARC-Block-Digest": _sha1_digest(block),
        "Content-Length": len(block),
    }
    return b"".join(
        (_VERSION, _serialize_fields(all_headers), b"\r\n", block, _BLANK_LINE)
    )


def _serialize_fields(fields: dict) -> bytes:
    return "".join(f"{name}: {value}\r\n" for name, value in fields.items()).encode()


def _parse_fields(lines: list[bytes]) -> dict[str, str]:
    return dict(line.decode().split(": ", 1) for line in lines)


def _sha1_digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def _build_record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, '/'.join(map(str, key_parts))).urn}>"


def _build_target_uri(page_id: int, url: str | None) -> str:
    """Percent-encode the URL, since a header must be a single ASCII line. Fall back to ``urn:page:<id>``."""
    return quote(url, safe=string.punctuation) if url else f"urn:page:{page_id}"
