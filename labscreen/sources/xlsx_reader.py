"""Read one sheet from many xlsx files as rows of strings.

Files are listed on the executors, and each task reads and parses its own files. A workbook is not
splittable, but the sheet limit of about a million rows bounds the work per file.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import replace
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    isnotnull,
    isnull,
    raise_error,
    when,
)
from pyspark.sql.types import StructType

from labscreen.functions.cells import nullify_tokens
from labscreen.operators.columns import named
from labscreen.sources.folders import FILE_CONTENT_SCHEMA, FileListing, list_files
from labscreen.sources.xlsx_format import WorkbookError, iterate_sheet, rows_to_batch
from labscreen.vocabulary import MISSING_MARKERS, RESULT_HEADERS, RESULT_SHEET

HeaderAliases = Mapping[str, Sequence[str]]

_XLSX_PATTERN = r"(?i)\.xlsx$"
_LISTING_OPTIONS = {
    "pathGlobFilter": "*.[xX][lL][sS][xX]",
    "recursiveFileLookup": "true",
}
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
# Spark does not treat names that look like partition or metadata folders as hidden.
_HIDDEN_PATH_PATTERN = r"/(\.|_[^/=]*$|_(?!metadata|common_metadata)[^/=]*/)"
_FILE_NAME_ENCODING = "UTF-8"
# Maximum number of rows and chunks per batch when combining small sheets.
_BATCH_ROWS, _PIECES = 10_000, 500


def list_workbooks(spark: SparkSession, path: str) -> FileListing:
    """List a single xlsx file or all xlsx files under a folder, including hidden ones."""
    return list_files(spark, path, _XLSX_PATTERN)


def read_workbook_files(spark: SparkSession, path: str) -> DataFrame:
    """Return ``source_file`` and ``content`` for each xlsx file at a path, including hidden ones."""
    return list_workbooks(spark, path).contents()


def stream_workbook_files(
    spark: SparkSession, folder: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Streaming version of ``read_workbook_files`` that skips the ``overlooked_workbooks``.

    Files must be moved into the folder atomically.
    """
    reader = (
        spark.readStream.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .options(**_LISTING_OPTIONS)
    )
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    # Moved files keep their modification time, and by default Spark skips files older than a week.
    stream_df = reader.option("maxFileAge", "36500d").load(folder)
    return stream_df.selectExpr("path AS source_file", "content")


def overlooked_workbooks(spark: SparkSession, folder: str) -> FileListing:
    """List the xlsx files that a file stream silently skips: empty files and those named _* or .*

    Outside a UTF-8 locale, Java also misses local files with Cyrillic names. These raise an error,
    because a later run might discover them and load them a second time.
    """
    listing = list_workbooks(spark, folder)
    encoding = spark._jvm.System.getProperty("sun.jnu.encoding")
    if listing.root.startswith("file:") and encoding != _FILE_NAME_ENCODING:
        if non_ascii_file := listing.entries.filter(
            col("name").rlike(r"\P{ASCII}")
        ).first():
            path = listing.root + non_ascii_file.name
            raise OSError(f"Spark cannot see {path}; start it with LC_ALL=C.UTF-8")
    is_skipped = (col("size") == 0) | col("name").rlike(_HIDDEN_PATH_PATTERN)
    return replace(listing, entries=listing.entries.filter(is_skipped))


def scan_workbooks(
    workbooks: DataFrame | FileListing,
    sheet: str = RESULT_SHEET,
    columns: HeaderAliases = RESULT_HEADERS,
    missing: Sequence[str] = MISSING_MARKERS,
    keep_blank_rows: bool = False,
) -> DataFrame:
    """Parse the ``content`` of each workbook without failing on corrupt files.

    ``columns`` maps each output column to its accepted headers in row 1; the leftmost match is
    used. Absent cells, error cells and the ``missing`` tokens become null.

    Each workbook produces a status row with a null ``sheet_row``, followed by its data rows. The
    status row's ``fault`` and ``detail`` describe the read error, or are null on success. The other
    input columns are passed through to every row.

    Given a ``FileListing``, each file is parsed by the worker that reads it, which avoids a copy.
    """
    is_listing = isinstance(workbooks, FileListing)
    input_schema = FILE_CONTENT_SCHEMA if is_listing else workbooks.schema
    schema = StructType([field for field in input_schema if field.name != "content"])
    schema.add("fault", "string").add("detail", "string").add("sheet_row", "integer")
    for name in columns:
        schema.add(name, "string")
    parse = partial(_parse_workbooks, sheet=sheet, columns=dict(columns))
    scan_df = (
        workbooks.map_contents(parse, schema)
        if is_listing
        else workbooks.mapInArrow(parse, schema)
    )

    cell_cols = {name: named(name) for name in columns}
    if missing:
        scan_df = scan_df.withColumns(
            {name: nullify_tokens(cell, missing) for name, cell in cell_cols.items()}
        )
    if keep_blank_rows:
        return scan_df
    return scan_df.filter(
        isnull("sheet_row") | isnotnull(coalesce(*cell_cols.values()))
    )


def get_readable_rows(scan_df: DataFrame) -> DataFrame:
    """Return the data rows of the workbooks that were parsed successfully."""
    return scan_df.filter(isnotnull("sheet_row")).drop("fault", "detail")


def get_rows_or_fail(scan_df: DataFrame) -> DataFrame:
    """Return all data rows, failing the job with the file name if a workbook is unreadable."""
    failure = raise_error(concat_ws(": ", "source_file", "detail"))
    sheet_row_or_error = when(isnull("fault"), col("sheet_row")).otherwise(failure)
    return get_readable_rows(scan_df.withColumn("sheet_row", sheet_row_or_error))


def get_failed_workbooks(scan_df: DataFrame) -> DataFrame:
    """Return ``source_file``, ``status`` and ``detail`` for each unreadable workbook."""
    failed_df = scan_df.filter(isnotnull("fault"))
    return failed_df.select("source_file", col("fault").alias("status"), "detail")


def read_xlsx(
    spark: SparkSession,
    path: str,
    sheet: str = RESULT_SHEET,
    columns: HeaderAliases = RESULT_HEADERS,
    missing: Sequence[str] = MISSING_MARKERS,
    keep_blank_rows: bool = False,
) -> DataFrame:
    """Read every workbook at a path into ``source_file``, ``sheet_row`` and the cell columns.

    An unreadable file fails the job with its file name. To skip such files instead, use
    ``scan_workbooks``, which also documents the parameters.
    """
    listing = list_workbooks(spark, path)
    return get_rows_or_fail(
        scan_workbooks(listing, sheet, columns, missing, keep_blank_rows)
    )


def _parse_workbooks(
    batches: Iterator[pa.RecordBatch], sheet: str, columns: HeaderAliases
) -> Iterator[pa.RecordBatch]:
    null_row = rows_to_batch([[None] * (1 + len(columns))], columns)
    for batch in batches:
        passthrough = batch.drop_columns("content")
        pending = []
        n_pending = 0
        for file_index, content in enumerate(batch["content"]):
            for error_status, detail, rows in _parse_workbook(
                content.as_buffer(), sheet, columns, null_row
            ):
                if pending and (
                    n_pending + len(rows) > _BATCH_ROWS or len(pending) == _PIECES
                ):
                    yield _build_scan_batch(passthrough, pending)
                    pending, n_pending = [], 0
                pending.append((file_index, error_status, detail, rows))
                n_pending += len(rows)
        if pending:
            yield _build_scan_batch(passthrough, pending)


def _parse_workbook(
    content: pa.Buffer | None,
    sheet: str,
    columns: HeaderAliases,
    null_row: pa.RecordBatch,
) -> Iterable[tuple]:
    try:
        batches = chain([null_row], iterate_sheet(content, sheet, columns))
    except WorkbookError as error:
        return [(error.status, str(error), null_row)]
    return ((None, None, rows) for rows in batches)


def _build_scan_batch(
    passthrough: pa.RecordBatch, chunks: list[tuple]
) -> pa.RecordBatch:
    """Concatenate chunks into one batch, adding each workbook's passthrough and error columns."""
    file_indices, error_statuses, details, rows = zip(*chunks, strict=True)
    batch = passthrough.take(pa.array(file_indices))
    for name, column in (("fault", error_statuses), ("detail", details)):
        batch = batch.append_column(name, pa.array(column, pa.string()))
    batch = batch.take(np.repeat(np.arange(len(rows)), list(map(len, rows))))
    cells = pa.Table.from_batches(rows)
    for name, column in zip(cells.column_names, cells.columns, strict=True):
        batch = batch.append_column(name, column.combine_chunks())
    return batch
