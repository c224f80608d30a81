"""Tests that HTTP body decoding returns the complete text or None. All pages are synthetic."""

import gzip
import zlib

import pyarrow as pa
import pytest

from labscreen.llm.http_body import decode_body

PAGE = "<p>Привет, мир\r\n0\r\n\r\n" * 50
PAGE_BYTES = PAGE.encode()
ENCODED_BODIES = {
    "identity": PAGE_BYTES,
    "GZIP": gzip.compress(PAGE_BYTES),
    "deflate": zlib.compress(PAGE_BYTES),
    "br": pa.compress(PAGE_BYTES, "brotli", asbytes=True),
    "zstd": pa.compress(PAGE_BYTES, "zstd", asbytes=True),
    "deflate, gzip": gzip.compress(zlib.compress(PAGE_BYTES)),
}


def encode_chunked(body):
    chunks = [body[offset : offset + 27] for offset in range(0, len(body), 27)]
    return b"".join(
        b"%x;note\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""]
    )


@pytest.mark.parametrize("coding", ENCODED_BODIES)
def test_handles_encoded_and_already_decoded_bodies(coding):
    headers = {"content-encoding": coding, "transfer-encoding": "chunked"}
    assert decode_body(encode_chunked(ENCODED_BODIES[coding]), headers) == PAGE
    assert decode_body(PAGE_BYTES, headers) == PAGE
    assert decode_body(b"", headers) == ""


def test_returns_none_when_body_cannot_be_fully_decoded():
    compressed = ENCODED_BODIES["GZIP"]
    headers = {"content-encoding": "gzip"}
    assert decode_body(compressed, headers, len(PAGE_BYTES)) == PAGE
    assert decode_body(compressed, headers, len(PAGE_BYTES) - 1) is None
    assert decode_body(compressed, {"content-encoding": "unheard-of"}) is None
    # Deliberately corrupt input: truncated bodies and an out-of-range chunk size.
    for coding in ("GZIP", "deflate", "br", "zstd"):
        assert (
            decode_body(ENCODED_BODIES[coding][:-9], {"content-encoding": coding})
            is None
        )
    for body in (encode_chunked(PAGE_BYTES)[:-40], b"f" * 40 + b"\r\nx"):
        assert decode_body(body, {"transfer-encoding": "chunked"}) is None


@pytest.mark.parametrize(
    "stated, declared, used",
    [
        ("windows-1251", "koi8-r", "cp1251"),
        ("", "koi8-r", "koi8-r"),
        ("koi8-r", "koi8-r", "utf-16"),
        ("unheard-of", "base64", "utf-8"),
        ("idna", "", "utf-8"),
    ],
)
def test_charset_precedence_is_bom_then_header_then_meta_tag(stated, declared, used):
    page = f'<META Charset="{declared}">{PAGE}'
    assert (
        decode_body(page.encode(used), {"content-type": f"text/html; charset={stated}"})
        == page
    )


def test_replaces_lone_surrogates():
    assert decode_body(b"a+2AA-", {"content-type": "text/html; charset=utf-7"}) == "a?"
