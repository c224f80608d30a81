"""Indexed WARC archives, where a query reads only the byte ranges it needs.

An archive is a directory with ``records/*.warc.gz`` and a Parquet ``index`` of the file, offset,
length, URL and digest of every record. Readers filter the index like any table. Matching entries
are sorted by file and offset, nearby records are coalesced into byte ranges, and each range is
fetched with a single read.

Tasks write the files and Spark commits the index, so a record is visible only once it is indexed.
File names are content hashes, so a retried task overwrites its own output. Files written by a
crawler are indexed in a single scan and then read in the same way.
"""

import hashlib
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import replace
from datetime import datetime, timezone
from functools import partial
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, sha1, struct
from pyspark.sql.pandas.types import from_arrow_schema

from labscreen.llm import warc_format
from labscreen.llm.arrays import split_batches
from labscreen.llm.frames import text_or_empty
from labscreen.llm.http_body import MAX_INFLATED_BYTES, decode_body
from labscreen.llm.warc_format import (
    RESPONSE,
    REVISIT,
    Capture,
    DamagedRecordError,
    WarcRecord,
)
from labscreen.operators.groups import n_rows
from labscreen.operators.skew import lookup_join
from labscreen.sources import files, folders
from labscreen.sources.scratch import materialize

MIN_REVISIT_BYTES = 1000
FILE_BYTES = 1 << 30
MAX_GAP_BYTES = 64 << 10

_RANGE_BYTES = 4 << 20
_TASK_BYTES = 64 << 20
_ENTRY_BATCH_SIZE = 10_000
_INDEX_SCHEMA = pa.schema(
    [
        ("page_id", pa.int64()),
        ("url", pa.string()),
        ("record_type", pa.string()),
        ("payload_digest", pa.string()),
        ("offset", pa.int64()),
        ("length", pa.int64()),
        ("file", pa.string()),
    ]
)
_RECORDS_SCHEMA = pa.schema(
    [
        ("page_id", pa.int64()),
        ("url", pa.string()),
        ("record_type", pa.string()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
        ("refers_to", pa.int64()),
        ("payload", pa.binary()),
    ]
)
_TEXTS_SCHEMA = pa.schema([("payload_digest", pa.string()), ("html", pa.string())])
# Bounds memory use: a file's index entries are buffered until its final name is known.
_RECORDS_PER_FILE = 200_000

_ToBatches = Callable[[list[WarcRecord]], Iterator[pa.RecordBatch]]


class WarcArchive:
    """A WARC archive in a directory that executors access through Arrow filesystems.

    Set ``records_path`` if the WARC files are stored separately from the index.
    """

    def __init__(self, spark: SparkSession, path: str, records_path: str | None = None):
        self._spark = spark
        self.path = files.qualify_path(spark, path)
        self.records_path = files.qualify_path(
            spark, records_path or f"{self.path}/records"
        )

    def write(
        self,
        pages: DataFrame,
        fetched_at: datetime | None = None,
        min_revisit_bytes: int = MIN_REVISIT_BYTES,
        file_bytes: int = FILE_BYTES,
    ) -> None:
        """Write a new archive with one record per row of ``page_id``, ``url`` and ``html``.

        Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the
        largest (id, URL) is written as the response and the others as revisits. Rows tied for
        largest are all responses. Null ids sort first, null html becomes an empty payload, and a
        null URL stays null in the index but is written as 'about:blank' in the record.
        """
        payload = text_or_empty("html").cast("binary")
        rows = pages.select(
            col("page_id").cast("long").alias("page_id"),
            col("url").cast("string").alias("url"),
            payload.alias("payload"),
            sha1(payload).alias("digest"),
        )
        originals = (
            rows.where(F.length("payload") >= min_revisit_bytes)
            .groupBy("digest")
            .agg(F.max(struct("page_id", "url")).alias("original"), n_rows())
            .where(col("n_rows") > 1)
            .drop("n_rows")
        )
        timestamp = (fetched_at or datetime.now()).astimezone(timezone.utc)
        write_partition = partial(
            _write_warc_files,
            self.records_path,
            f"{timestamp:%Y-%m-%dT%H:%M:%SZ}",
            file_bytes,
        )
        joined = lookup_join(rows, materialize(originals), "digest", "left")
        joined.mapInArrow(
            write_partition, from_arrow_schema(_INDEX_SCHEMA)
        ).write.parquet(f"{self.path}/index")

    def index_files(self) -> None:
        """Build the index of a new archive from all ``.warc.gz`` files under ``records_path``.

        Records of every type are indexed, with the page id and escaped URL from their headers, or
        null if absent. Each record must be a separate gzip member, as in standard crawler output;
        otherwise the job fails.
        """
        listing = folders.list_files(self._spark, self.records_path, r"\.warc\.gz$")
        file_names = listing.entries.repartition(
            max(1, min(listing.n_files, self._n_tasks(listing.n_bytes)))
        )
        entries = file_names.mapInArrow(
            partial(_scan_warc_files, self.records_path),
            from_arrow_schema(_INDEX_SCHEMA),
        )
        entries.write.parquet(f"{self.path}/index")

    def index(self) -> DataFrame:
        """Return the index, with one row per record."""
        return self._spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
            f"{self.path}/index"
        )

    def records(
        self, selection: DataFrame | None = None, max_gap_bytes: int = MAX_GAP_BYTES
    ) -> DataFrame:
        """Read the records for the selected index rows, or all records by default.

        Reads separated by at most ``max_gap_bytes`` are coalesced to save a request. A corrupt
        record fails the job.
        """
        entries = self.index() if selection is None else selection
        return self._fetch(entries, max_gap_bytes, _to_record_batches, _RECORDS_SCHEMA)

    def pages(
        self,
        selection: DataFrame | None = None,
        max_inflated_bytes: int = MAX_INFLATED_BYTES,
    ) -> DataFrame:
        """Return ``page_id``, ``url`` and ``html`` for the selected responses and revisits.

        Bodies are dechunked, decompressed and decoded using their declared charset, defaulting to
        UTF-8. A revisit resolves to the html of its response. The html is null if the response is
        missing or the body cannot be fully decoded within ``max_inflated_bytes``; use ``records``
        to get the raw bytes.
        """
        entries = self.index() if selection is None else selection
        page_entries = entries.where(col("record_type").isin(RESPONSE, REVISIT))
        responses = (
            self.index()
            .where(col("record_type") == RESPONSE)
            .groupBy("payload_digest")
            .agg(F.min(struct("file", "offset", "length")).alias("place"))
            .join(page_entries.select("payload_digest").distinct(), "payload_digest")
        )
        locations = materialize(responses.select("place.*"))
        to_batches = partial(_to_text_batches, max_inflated_bytes)
        payloads = self._fetch(locations, MAX_GAP_BYTES, to_batches, _TEXTS_SCHEMA)
        # Materialize first, or the planner estimates the payloads' size from the much smaller index.
        joined = lookup_join(
            page_entries, materialize(payloads), "payload_digest", "left"
        )
        return joined.select("page_id", "url", "html")

    def _fetch(
        self,
        entries: DataFrame,
        max_gap: int,
        to_batches: _ToBatches,
        schema: pa.Schema,
    ) -> DataFrame:
        locations = entries.select("file", "offset", "length")
        # The index is much smaller than the records, so size tasks by the bytes to be read.
        n_tasks = self._n_tasks(locations.agg(F.sum("length")).first()[0] or 0)
        read_partition = partial(_read, self.records_path, max_gap, to_batches)
        return (
            locations.repartition(n_tasks, "file", floor(col("offset") / _RANGE_BYTES))
            .sortWithinPartitions("file", "offset")
            .mapInArrow(read_partition, from_arrow_schema(schema))
        )

    def _n_tasks(self, n_bytes: int) -> int:
        return max(self._spark.sparkContext.defaultParallelism, n_bytes // _TASK_BYTES)


def coalesce_ranges(
    ranges: Iterable[tuple[int, int]], max_gap: int, max_bytes: int = _RANGE_BYTES
) -> Iterator[list[tuple[int, int]]]:
    """Group sorted (offset, length) ranges so that each group can be fetched in a single read."""
    group: list[tuple[int, int]] = []
    for offset, length in ranges:
        exceeds_gap = group and offset - sum(group[-1]) > max_gap
        if exceeds_gap or (group and offset + length - group[0][0] > max_bytes):
            yield group
            group = []
        group.append((offset, length))
    if group:
        yield group


def _write_warc_files(
    folder: str, date: str, file_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = files.resolve_arrow_path(folder)
    rows = (
        row for chunk in split_batches(batches, "payload") for row in chunk.to_pylist()
    )
    for first_row in rows:
        fs.create_dir(root)
        temp_path = f"{root}/.{uuid.uuid4().hex}.draft"
        content_hash = hashlib.sha1()
        entries, offset = [], 0
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as stream:
            for row in chain([first_row], rows):
                page = Capture(row["page_id"], row["url"], row["digest"])
                original = replace(page, **row["original"] or {})
                refers_to = None if original == page else original
                member = warc_format.serialise_record(
                    page, row["payload"], date, refers_to
                )
                stream.write(member)
                content_hash.update(member)
                record_type = REVISIT if refers_to else RESPONSE
                entries.append(
                    (
                        page.page_id,
                        page.url,
                        record_type,
                        page.digest,
                        offset,
                        len(member),
                    )
                )
                offset += len(member)
                if offset >= file_bytes or len(entries) == _RECORDS_PER_FILE:
                    break
        name = f"{content_hash.hexdigest()}.warc.gz"
        fs.move(temp_path, f"{root}/{name}")
        yield pa.record_batch(
            [*zip(*entries, strict=True), [name] * len(entries)], schema=_INDEX_SCHEMA
        )


def _scan_warc_files(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = files.resolve_arrow_path(folder)
    for name in (name for batch in batches for name in batch["name"].to_pylist()):
        with fs.open_input_stream(
            root + name, compression=None, buffer_size=1 << 20
        ) as file:
            entries = (
                (
                    record.page_id,
                    record.url,
                    record.record_type,
                    record.payload_digest,
                    *byte_range,
                    name[1:],
                )
                for record, *byte_range in warc_format.scan(file)
            )
            try:
                while entry_batch := list(islice(entries, _ENTRY_BATCH_SIZE)):
                    yield pa.record_batch(
                        list(zip(*entry_batch, strict=True)), schema=_INDEX_SCHEMA
                    )
            except DamagedRecordError as error:
                raise DamagedRecordError(f"{folder}{name}: {error}") from error


def _read(
    folder: str, max_gap: int, to_batches: _ToBatches, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = files.resolve_arrow_path(folder)
    rows = (row for batch in batches for row in batch.to_pylist())
    for name, file_rows in groupby(rows, itemgetter("file")):
        with fs.open_input_file(f"{root}/{name}") as file:
            for group in coalesce_ranges(
                map(itemgetter("offset", "length"), file_rows), max_gap
            ):
                start = group[0][0]
                buffer = file.read_at(sum(group[-1]) - start, start)
                members = (
                    buffer[offset - start : offset - start + length]
                    for offset, length in group
                )
                yield from to_batches(
                    [warc_format.deserialise_record(member) for member in members]
                )


def _to_record_batches(records: list[WarcRecord]) -> Iterator[pa.RecordBatch]:
    yield pa.RecordBatch.from_pylist(
        [vars(record) for record in records], _RECORDS_SCHEMA
    )


def _to_text_batches(
    max_inflated_bytes: int, records: list[WarcRecord]
) -> Iterator[pa.RecordBatch]:
    """Decode payloads and batch them by decoded size, which can far exceed the compressed size."""
    buffer, buffered_chars = [], 0
    for record in records:
        html = decode_body(record.payload, record.http_fields, max_inflated_bytes)
        buffer.append({"payload_digest": record.payload_digest, "html": html})
        buffered_chars += len(html or "")
        if buffered_chars >= _RANGE_BYTES or record is records[-1]:
            yield pa.RecordBatch.from_pylist(buffer, _TEXTS_SCHEMA)
            buffer, buffered_chars = [], 0
