"""Serialise and parse WARC 1.1 records (ISO 28500), each an independently readable gzip member."""

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_PLACEHOLDER_URL = "about:blank"
_URI_SAFE_CHARS = "%:/?#[]@!$&'()*+,;="
_BLANK_LINE = b"\r\n\r\n"
_GZIP_LEVEL = 3
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_READ_BYTES = 64 << 10
_SHA1_PATTERN = re.compile("sha-?1:(?:([a-z2-7]{32})|([0-9a-f]{40}))")


class DamagedRecordError(ValueError):
    """Raised when a WARC record is truncated, malformed or fails digest verification."""


@dataclass(frozen=True)
class Capture:
    """Identifies a fetched page. ``digest`` is the hex-encoded SHA-1 of its payload."""

    page_id: int | None
    url: str | None
    digest: str

    @property
    def record_id(self) -> str:
        """A deterministic record id, so a revisit can reference it without a lookup."""
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{self.page_id} {self.digest} {self.url}').urn}>"

    @property
    def uri(self) -> str:
        """The URL, percent-encoded for safe use in a header."""
        return quote(self.url or _PLACEHOLDER_URL, safe=_URI_SAFE_CHARS)


@dataclass(frozen=True)
class WarcRecord:
    """A parsed WARC record. Revisits have a payload size and digest, but no payload."""

    page_id: int | None
    url: str | None
    record_type: str
    payload_bytes: int | None
    payload_digest: str
    refers_to: int | None
    payload: bytes | None
    http_fields: dict[str, str]


def serialise_record(
    page: Capture, payload: bytes, date: str, original: Capture | None
) -> bytes:
    """Serialise a page as a gzipped response, or as a revisit if ``original`` stores the payload."""
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _format_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if original else payload
    )
    headers = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": page.record_id,
        "WARC-Date": date,
        "WARC-Target-URI": page.uri,
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(page.digest)).decode()}",
        "Page-ID": page.page_id,
    }
    if original:
        headers |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": original.record_id,
            "WARC-Refers-To-Target-URI": original.uri,
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original.page_id,
        }
    headers |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return gzip.compress(
        _format_headers("WARC/1.1", headers) + block + _BLANK_LINE, _GZIP_LEVEL, mtime=0
    )


def deserialise_record(member: bytes) -> WarcRecord:
    """Parse one gzipped record and verify its payload digest."""
    try:
        return _parse_record(gzip.decompress(member))
    except (OSError, EOFError, zlib.error) as error:
        raise DamagedRecordError(f"Not a whole gzip member: {error!r}") from error


def scan(file: BinaryIO) -> Iterator[tuple[WarcRecord, int, int]]:
    """Yield each record in a file with its offset and length, keeping one in memory at a time."""
    offset, pending = 0, b""
    while pending := pending or file.read(_READ_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        content = bytearray()
        length = 0
        while not decompressor.eof:
            if not (chunk := pending or file.read(_READ_BYTES)):
                raise DamagedRecordError(
                    f"The file ends inside the record at byte {offset}"
                )
            try:
                content += decompressor.decompress(chunk)
            except zlib.error as error:
                raise DamagedRecordError(
                    f"No gzip member at byte {offset}: {error}"
                ) from error
            pending = decompressor.unused_data
            length += len(chunk) - len(pending)
        yield _parse_record(bytes(content)), offset, length
        offset += length


def _parse_record(content: bytes) -> WarcRecord:
    """Parse a decompressed record. The payload is the raw HTTP body, or the whole block if not HTTP.

    The digest is taken from the header and converted to hex if it is SHA-1. If the header is
    missing, the computed SHA-1 of the payload is used.
    """
    headers, body = _split_headers_and_body(content)
    record_type = headers.get("warc-type")
    url = headers.get("warc-target-uri", "").strip("<>") or None
    n_bytes = _parse_int_header(headers, "content-length")
    if (
        not record_type
        or n_bytes is None
        or len(body) < n_bytes
        or body[n_bytes:].strip()
    ):
        raise DamagedRecordError(
            f"The gzip member of {url} is not one whole WARC record"
        )
    is_http = headers.get("content-type", "").startswith("application/http")
    http_headers, payload = (
        _split_headers_and_body(body[:n_bytes]) if is_http else ({}, body[:n_bytes])
    )

    declared_digest = headers.get("warc-payload-digest", "")
    actual_sha1 = hashlib.sha1(payload).hexdigest()
    expected_sha1 = _sha1_to_hex(declared_digest)
    page_id = _parse_int_header(headers, "page-id")
    digest = expected_sha1 or declared_digest or actual_sha1
    if record_type == REVISIT:
        size = _parse_int_header(http_headers, "content-length")
        refers_to = _parse_int_header(headers, "refers-to-page-id")
        return WarcRecord(
            page_id, url, record_type, size, digest, refers_to, None, http_headers
        )
    # Skip verification for chunked or truncated payloads, as crawlers differ in which bytes they hash.
    is_verifiable = (
        "transfer-encoding" not in http_headers and "warc-truncated" not in headers
    )
    if expected_sha1 and is_verifiable and expected_sha1 != actual_sha1:
        raise DamagedRecordError(f"The payload of {url} does not match its digest")
    return WarcRecord(
        page_id, url, record_type, len(payload), digest, None, payload, http_headers
    )


def _sha1_to_hex(digest: str) -> str | None:
    if not (match := _SHA1_PATTERN.fullmatch(digest.lower())):
        return None
    return match[2] or base64.b32decode(match[1], casefold=True).hex()


def _parse_int_header(headers: dict[str, str], name: str) -> int | None:
    try:
        return int(headers[name])
    except (KeyError, ValueError):
        return None


def _format_headers(start_line: str, headers: dict[str, object]) -> bytes:
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return "\r\n".join([start_line, *lines]).encode() + _BLANK_LINE


def _split_headers_and_body(message: bytes) -> tuple[dict[str, str], bytes]:
    head, _, body = message.partition(_BLANK_LINE)
    headers = (
        line.partition(":") for line in head.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in headers}, body
