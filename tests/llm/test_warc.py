"""Tests for WARC archives: format validity, round trips and index-based range reads."""

import gzip
import hashlib
import io
import random
from datetime import datetime, timezone
from email import message_from_bytes
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from labscreen.llm.warc import WarcArchive, coalesce_ranges
from labscreen.llm.warc_format import DamagedRecordError, scan
from tests.llm.corpus import generate_text, table
from tests.support.compare import assert_rows
from tests.support.sessions import (
    CLUSTER_LIKE_CONF,
    MANY_PARTITIONS_CONF,
    create_isolated_session,
)

PAGES_SCHEMA = "page_id long, url string, html string"
AT_LIMIT, BELOW_LIMIT = "é" * 500, "x" * 999
# Synthetic pages, including a body that looks like a WARC record and a URL with a line break.
ROWS = [
    *((n, f"http://a.example/{n}", AT_LIMIT) for n in (1, 3, 3, 2, None)),
    *((n, f"http://b.example/{n}", BELOW_LIMIT) for n in (4, 5)),
    (6, None, None),
    (
        7,
        "http://c.example/ü \r\nWARC-Type: x",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 9\r\n\r\n\0",
    ),
    (8, "http://d.example/", generate_text("long", 600_000)),
]


@pytest.fixture
def archive(cluster, tmp_path):
    warc_archive = WarcArchive(cluster, str(tmp_path / "web archive"))
    fetched_at = datetime(2025, 1, 2, tzinfo=timezone.utc)
    warc_archive.write(table(cluster, ROWS, PAGES_SCHEMA), fetched_at, file_bytes=1500)
    return warc_archive


def get_records_folder(archive):
    return Path(archive.path.removeprefix("file:")) / "records"


def test_large_duplicates_become_revisits_and_all_pages_round_trip(archive):
    assert_rows(
        archive.records().select(
            "page_id", "record_type", "refers_to", "payload_bytes"
        ),
        [(n, "revisit", 3, 1000) for n in (1, 2, None)]
        + [
            (n, "response", None, len((html or "").encode()))
            for n, _, html in ROWS
            if n and n > 2
        ],
    )
    assert_rows(
        archive.pages(), [(page_id, url, html or "") for page_id, url, html in ROWS]
    )
    assert_rows(archive.pages(archive.index().filter("page_id = 1")), [ROWS[0]])


def test_revisits_of_one_payload_are_resolved_without_partition_skew(spark, tmp_path):
    session = create_isolated_session(spark, CLUSTER_LIKE_CONF | MANY_PARTITIONS_CONF)
    duplicates_df = session.range(0, 2000, numPartitions=8).select(
        col("id").alias("page_id"), lit(None).alias("url"), lit(AT_LIMIT).alias("html")
    )
    archive = WarcArchive(session, str(tmp_path))
    archive.write(duplicates_df)
    pages_df = archive.pages(archive.index().repartition(16, "page_id"))
    partition_sizes = [
        row["count"] for row in pages_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 2000 and max(partition_sizes) < 1000


def test_records_are_readable_without_the_index(archive):
    records = []
    for file in get_records_folder(archive).iterdir():
        remaining = gzip.decompress(file.read_bytes())
        while remaining:
            assert remaining.startswith(b"WARC/1.1\r\n")
            headers, remaining = remaining.removeprefix(b"WARC/1.1\r\n").split(
                b"\r\n\r\n", 1
            )
            records.append(message_from_bytes(headers))
            size = int(records[-1]["Content-Length"])
            assert (
                remaining.startswith(b"HTTP/1.1 200")
                and remaining[size : size + 4] == b"\r\n\r\n"
            )
            remaining = remaining[size + 4 :]
    responses = {
        r["WARC-Record-ID"]: r
        for r in records
        if r.get_all("WARC-Type") == ["response"]
    }
    revisits = [r for r in records if r["WARC-Type"] == "revisit"]
    assert (len(records), len(responses), len(revisits)) == (10, 6, 3)
    assert {record["WARC-Date"] for record in records} == {"2025-01-02T00:00:00Z"}
    for revisit in revisits:
        original = responses[revisit["WARC-Refers-To"]]
        assert original["WARC-Payload-Digest"] == revisit["WARC-Payload-Digest"]


def test_corrupt_record_fails_only_reads_that_include_it(archive):
    entry = archive.index().filter("page_id = 4").first()
    # Deliberately corrupt the record.
    with open(get_records_folder(archive) / entry.file, "r+b") as file:
        file.seek(entry.offset + entry.length // 2)
        file.write(b"spoilt")
    assert len(archive.records(archive.index().filter("page_id <> 4")).collect()) == 8
    with pytest.raises(Exception, match="DamagedRecordError"):
        archive.records().collect()


def make_warc_record(record_type, block, *extra_headers):
    """Build a synthetic WARC record as a third-party tool might write it."""
    content_type = (
        ["Content-Type: application/http"] if b"HTTP/1.1" in block[:20] else []
    )
    headers = [
        "WARC/1.0",
        f"WARC-Type: {record_type}",
        *extra_headers,
        *content_type,
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def test_scanning_files_rebuilds_the_original_index(archive, cluster, tmp_path):
    reindexed = WarcArchive(cluster, str(tmp_path / "scanned"), archive.records_path)
    reindexed.index_files()
    assert_rows(
        reindexed.index().drop("url"), map(tuple, archive.index().drop("url").collect())
    )
    record_urls_df = archive.records().select("page_id", "url")
    assert_rows(
        reindexed.index().select("page_id", "url"), map(tuple, record_urls_df.collect())
    )


def test_indexes_and_reads_external_crawler_files(spark, tmp_path):
    ok_headers = b"HTTP/1.1 200 OK\r\nServer: \xe9\r\n\r\n"
    random_bytes = random.Random(0).randbytes(200_000)
    digest = "WARC-Payload-Digest: sha1:" + hashlib.sha1(b"caf\xe9").hexdigest()
    records = [
        make_warc_record("warcinfo", b"software: none"),
        make_warc_record(
            "request", b"GET / HTTP/1.1\r\n\r\n", "WARC-Target-URI: http://a.example/"
        ),
        make_warc_record("resource", random_bytes, "WARC-Target-URI: file:noise"),
        make_warc_record(
            "response", ok_headers + b"caf\xe9", "WARC-Target-URI: <http://a.example/>"
        ),
        make_warc_record(
            "revisit", ok_headers, "WARC-Target-URI: http://b.example/", digest
        ),
        make_warc_record(
            "revisit",
            ok_headers,
            "WARC-Target-URI: http://c.example/",
            "WARC-Payload-Digest: md5:0",
        ),
    ]
    (folder := tmp_path / "crawl" / "day 1").mkdir(parents=True)
    (folder / "0.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    (folder / "1.warc.gz").touch()
    archive = WarcArchive(spark, str(tmp_path / "archive"), str(folder.parent))
    archive.index_files()

    assert archive.index().count() == len(records)
    assert (
        archive.records(archive.index().filter("url = 'file:noise'")).first().payload
        == random_bytes
    )
    assert_rows(
        archive.pages().select("url", "html"),
        [(f"http://{host}.example/", "caf\ufffd") for host in "ab"]
        + [("http://c.example/", None)],
    )


def test_crawled_pages_are_decompressed_and_decoded_with_declared_charset(
    spark, tmp_path
):
    headers = b"HTTP/1.1 200 OK\r\nContent-Encoding: gzip\r\nContent-Type: text/html; charset=koi8-r"
    pages = {"short": "<p>Привет", "long": "<p>Привет" * 100}
    compressed = {
        url: gzip.compress(html.encode("koi8-r")) for url, html in pages.items()
    }
    records = [
        make_warc_record(
            "response", headers + b"\r\n\r\n" + body, f"WARC-Target-URI: {url}"
        )
        for url, body in compressed.items()
    ]
    (tmp_path / "records").mkdir()
    (tmp_path / "records" / "0.warc.gz").write_bytes(
        b"".join(map(gzip.compress, records))
    )
    archive = WarcArchive(spark, str(tmp_path))
    archive.index_files()

    pages_df = archive.pages(max_inflated_bytes=500).select("url", "html")
    assert_rows(pages_df, [("short", pages["short"]), ("long", None)])
    assert {row.url: row.payload for row in archive.records().collect()} == compressed


def test_scan_raises_on_corrupt_records():
    record = make_warc_record("resource", b"text")
    member = gzip.compress(record)
    bad_digest = f"WARC-Payload-Digest: sha1:{'0' * 40}"
    # Deliberately corrupt: truncated, uncompressed, two records in one gzip member, bad digest.
    corrupt_members = [member[:-3], record, gzip.compress(record * 2)]
    for corrupt_member in [
        *corrupt_members,
        gzip.compress(make_warc_record("resource", b"text", bad_digest)),
    ]:
        with pytest.raises(DamagedRecordError):
            list(scan(io.BytesIO(member + corrupt_member)))


def test_coalesces_ranges_within_gap_and_size_limits():
    ranges = [(0, 10), (10, 10), (25, 10), (41, 10), (51, 200), (251, 5)]
    groups = list(coalesce_ranges(ranges, max_gap=5, max_bytes=100))
    assert groups == [ranges[:3], [(41, 10)], [(51, 200)], [(251, 5)]]
    assert not list(coalesce_ranges([], max_gap=5))
