"""Serialize and parse individual WARC 1.1 records (ISO 28500) for web pages."""

import hashlib
import string
import uuid
from urllib.parse import quote

# The standard profile URI for a revisit whose payload is identical to that of an earlier record.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_VERSION = "WARC/1.1"
_BLANK_LINE = b"\r\n\r\n"


def record_id(page_id: int | None, digest: str) -> str:
    """Return a deterministic record id, so a revisit can reference a record without reading it."""
    return uuid.uuid5(uuid.NAMESPACE_URL, f"page:{page_id}:sha256:{digest}").urn


def build_info_record(bundle: str, date: str) -> bytes:
    """Build the ``warcinfo`` record that starts a bundle."""
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, bundle).urn}>",
        "WARC-Date": date,
        "WARC-Filename": bundle,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        fields, b"software: awardlens\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: str,
    refers_to: int | None,
    date: str,
) -> tuple[str, bytes]:
    """Return the id and bytes of a response or revisit record. A revisit stores the HTTP headers but no payload."""
    identifier = record_id(page_id, digest)
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{identifier}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    if refers_to is not None:
        fields["WARC-Profile"] = REVISIT_PROFILE
        fields["WARC-Refers-To"] = f"<{record_id(refers_to, digest)}>"
        fields["Refers-To-Page-ID"] = refers_to
    http_headers = _serialize_headers(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    return identifier, _serialize_record(
        fields, http_headers + payload if refers_to is None else http_headers
    )


def parse_page_record(record: bytes) -> dict:
    """Parse a record from :func:`build_page_record`. Raise ``ValueError`` if it is inconsistent with its headers."""
    version, fields, body = _parse_message(record)
    length = int(fields["Content-Length"])
    if version != _VERSION or body[length:] != _BLANK_LINE:
        raise ValueError("Not a whole WARC record")
    _, http_headers, payload = _parse_message(body[:length])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    is_response = fields["WARC-Type"] == "response"
    if is_response and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(
            f"The payload of {fields['WARC-Record-ID']} does not match its digest"
        )
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    return {
        "page_id": page_id,
        "url": fields["WARC-Target-URI"],
        "record_id": fields["WARC-Record-ID"].strip("<>"),
        "record_type": fields["WARC-Type"],
        "refers_to": refers_to,
        "payload_digest": digest,
        "payload_bytes": (
            len(payload) if is_response else int(http_headers["Content-Length"])
        ),
        "payload": payload if is_response else None,
    }


def _serialize_record(fields: dict, block: bytes) -> bytes:
    return (
        _serialize_headers(_VERSION, fields | {"Content-Length": len(block)})
        + block
        + _BLANK_LINE
    )


def _serialize_headers(first_line: str, fields: dict) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def _parse_message(message: bytes) -> tuple[str, dict[str, str], bytes]:
    head, _, body = message.partition(_BLANK_LINE)
    first_line, *lines = head.decode().split("\r\n")
    return first_line, dict(line.split(": ", 1) for line in lines), body
