"""Decode raw HTTP bodies from web archives, handling chunking, compression and charsets."""

import codecs
import re
from collections.abc import Iterator, Mapping
from contextlib import suppress

import pyarrow as pa

MAX_INFLATED_BYTES = 64 << 20

# Maps HTTP encodings to Arrow codecs. The gzip codec also reads zlib streams.
_CODECS = {
    "gzip": "gzip",
    "x-gzip": "gzip",
    "deflate": "gzip",
    "br": "brotli",
    "zstd": "zstd",
}
_BOM_ENCODINGS = {
    codecs.BOM_UTF8: "utf-8",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}
_CHUNK_HEADER_PATTERN = re.compile(
    rb"(?:\r?\n)?([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r?\n"
)
_MARKUP_PATTERN = re.compile(rb"(?:\xef\xbb\xbf)?\s*<")
_CHARSET_PATTERN = r"""charset\s*=\s*["']?([\w.:-]+)"""
# HTML requires a page's charset declaration to appear within this many bytes of the start.
_CHARSET_SNIFF_BYTES = 1024


def decode_body(
    body: bytes,
    headers: Mapping[str, str],
    max_inflated_bytes: int = MAX_INFLATED_BYTES,
) -> str | None:
    """Decode a complete HTTP body to text. Header names must be lowercase.

    Return None if an encoding is unsupported, or the data is corrupt, truncated or decompresses to
    more than ``max_inflated_bytes``. Some crawlers decode a body but keep its encoding header, so a
    body that already starts with markup is used as is. Bytes invalid in the charset become U+FFFD.
    """
    encodings = (
        f"{headers.get('content-encoding', '')},{headers.get('transfer-encoding', '')}"
    )
    for encoding in reversed(encodings.lower().replace(",", " ").split()):
        if (
            decoded := _decode_http_encoding(encoding, body, max_inflated_bytes)
        ) is not None:
            body = decoded
        elif body and not _MARKUP_PATTERN.match(body):
            return None
    for charset in _iter_candidate_charsets(body, headers):
        with suppress(LookupError, UnicodeError):
            # Some charsets can decode to lone surrogates, which cannot be stored in a table.
            return body.decode(charset, "replace").encode(errors="replace").decode()
    return body.decode(errors="replace")


def _decode_http_encoding(
    encoding: str, body: bytes, max_inflated_bytes: int
) -> bytes | None:
    if encoding == "chunked":
        return _decode_chunked(body)
    if encoding not in _CODECS:
        return body if encoding == "identity" else None
    try:
        with pa.CompressedInputStream(
            pa.BufferReader(body), _CODECS[encoding]
        ) as stream:
            inflated = stream.read(max_inflated_bytes + 1)
    except OSError:
        return None
    return inflated if len(inflated) <= max_inflated_bytes else None


def _decode_chunked(body: bytes) -> bytes | None:
    chunks, offset = [], 0
    while offset < len(body) and (header := _CHUNK_HEADER_PATTERN.match(body, offset)):
        if not (size := int(header[1], 16)):
            return b"".join(chunks)
        offset = header.end() + size
        chunks.append(body[header.end() : offset])
    return None


def _iter_candidate_charsets(body: bytes, headers: Mapping[str, str]) -> Iterator[str]:
    """Yield charsets in browser precedence order: BOM, Content-Type header, then meta tags."""
    yield from (
        charset for bom, charset in _BOM_ENCODINGS.items() if body.startswith(bom)
    )
    yield from re.findall(
        _CHARSET_PATTERN, headers.get("content-type", ""), re.IGNORECASE
    )
    prefix = body[:_CHARSET_SNIFF_BYTES].decode("ascii", "replace")
    yield from re.findall(f"<meta[^>]*?{_CHARSET_PATTERN}", prefix, re.IGNORECASE)
