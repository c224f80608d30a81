"""Export a DataFrame as xlsx workbooks written on the executors.

Each task attempt writes uniquely named temporary files. Only files from attempts that Spark
accepted are committed to the export, so losing an executor neither drops nor duplicates rows.
"""

import hashlib
import math
import re
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    lit,
    monotonically_increasing_id,
    substr,
    substring_index,
)
from pyspark.sql.types import (
    AtomicType,
    BooleanType,
    DoubleType,
    IntegralType,
    StringType,
    StructType,
)
from pyspark.sql.pandas.types import from_arrow_schema

from labscreen.operators.columns import create_literal_df
from labscreen.operators.skew import lookup_join
from labscreen.sources import files
from labscreen.sources.export_place import ExportPlace
from labscreen.sources.files import resolve_arrow_path
from labscreen.sources.scratch import ManagedFolder, materialize_with_count
from labscreen.sources.xlsx_format import SheetWriter
from labscreen.sources.xlsx_reader import get_rows_or_fail, scan_workbooks
from labscreen.vocabulary import REPORT_SHEET

# Excel's row limit per sheet, excluding the header.
MAX_SHEET_ROWS = 1_048_575
# Keeps workbooks small enough to open quickly and send by email.
DEFAULT_MAX_ROWS = 50_000

_SHEET_NAME_PATTERN = re.compile(r"[^\\/?*:\[\]]{1,31}")
_CELL_TYPES = (StringType, IntegralType, DoubleType, BooleanType)
_MANIFEST_SCHEMA = pa.schema(
    dict.fromkeys(("draft", "number", "subfolder", "value"), pa.string())
    | {"n": pa.int64()}
)
_POSITION_COLUMN = "_position"
# Range partitions are only roughly equal in size. Leave headroom so most fit in one workbook.
_FILL_FACTOR = 0.8


@dataclass(frozen=True)
class ExportResult:
    """Output folder, exported rows and row count of a completed export."""

    folder: str
    rows: DataFrame
    n_rows: int


def write_xlsx(
    df: DataFrame,
    path: str,
    sheet: str = REPORT_SHEET,
    max_rows: int = MAX_SHEET_ROWS,
    order_by: Sequence[str] = (),
    folder_by: str | None = None,
    any_order: bool = False,
) -> ExportResult:
    """Write a DataFrame as xlsx workbooks, replacing the previous export at ``path``.

    Each workbook has one sheet with a header row, no index column and at most ``max_rows`` data
    rows. Data that fits one sheet produces one workbook, and empty input a header-only workbook.
    Rows are sorted by ``order_by`` and otherwise keep their input order, also across workbooks.

    With ``any_order``, each task writes its own partition, which avoids materializing or shuffling
    the data. With ``folder_by``, the output is partitioned into one folder per value of that column.

    ``path`` is a folder, or the first workbook itself if it ends in .xlsx. Existing workbooks are
    replaced only after all new ones are written, so a failed export leaves them intact.
    """
    if not 0 < max_rows <= MAX_SHEET_ROWS:
        raise ValueError(f"max_rows must be between 1 and {MAX_SHEET_ROWS}")
    if not _SHEET_NAME_PATTERN.fullmatch(sheet):
        raise ValueError(f"'{sheet}' cannot be the name of a sheet")
    spark, names = df.sparkSession, df.columns
    destination = ExportPlace(spark, path)
    previous = destination.versions.current()

    # Headers can be arbitrary or duplicated, so use positional column names from here on.
    output_df = df.toDF(*map(_positional_column_name, range(len(names))))
    folder_column = (
        _positional_column_name(names.index(folder_by)) if folder_by else None
    )
    sort_cols = [
        _positional_column_name(names.index(name))
        for name in (folder_by, *order_by)
        if name
    ]
    if not any_order:
        indexed_df = output_df.withColumn(
            _POSITION_COLUMN, monotonically_increasing_id()
        )
        stored_df, n_rows = materialize_with_count(indexed_df)
        n_tasks = (
            1 if n_rows <= max_rows else math.ceil(n_rows / (_FILL_FACTOR * max_rows))
        )
        df = stored_df.drop(_POSITION_COLUMN).toDF(*names)
        output_df = _range_partition(stored_df, n_tasks, sort_cols)
    elif sort_cols:
        output_df = output_df.sortWithinPartitions(*sort_cols)

    temp_dir = ManagedFolder(spark, destination.versions.root, "drafts")
    version_dir = ManagedFolder(
        spark, destination.versions.root, f"export-{previous.get('version', 0) + 1:06d}"
    )
    headers = _build_header_map(names, folder_by)
    writer = _TempWorkbookWriter(
        temp_dir.path, sheet, headers, max_rows, folder_column, folder_by
    )
    try:
        files.make_folder(spark, temp_dir.path)
        n_rows = _write_and_commit(
            _cast_to_cell_types(output_df, folder_column),
            writer,
            destination,
            version_dir.path,
        )
    finally:
        temp_dir.discard()
    metadata = {
        "record": version_dir.name,
        "sheet": sheet,
        "schema": df.schema.jsonValue(),
    }
    destination.versions.publish({**metadata, "folder_by": folder_by}, after=previous)
    return ExportResult(destination.folder, df, n_rows)


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read the current export with its original column types, plus ``workbook`` and ``sheet_row``.

    Arrays, maps and structs are returned as the strings they were serialized to.
    """
    export = ExportPlace(spark, path)
    metadata = export.versions.current()
    if not metadata:
        raise FileNotFoundError(f"There is no export at {path}")
    schema = StructType.fromJson(metadata["schema"])
    folder_by = metadata["folder_by"]
    if len(set(schema.names)) < len(schema):
        raise ValueError(
            f"The columns of the export at {path} cannot be told apart by header"
        )
    columns = {
        column: [header]
        for column, header in _build_header_map(schema.names, folder_by).items()
    }
    listing = export.workbooks()
    scan_df = scan_workbooks(
        listing, metadata["sheet"], columns, missing=(), keep_blank_rows=True
    )
    relative_path = substr("source_file", lit(len(export.folder) + 2))
    cells_df = get_rows_or_fail(scan_df).withColumn("workbook", relative_path)
    if folder_by:
        manifest_df = _read_manifest(
            spark, f"{export.versions.root}/{metadata['record']}"
        )
        partition_value = col("value").alias(
            _positional_column_name(schema.names.index(folder_by))
        )
        partitions_df = manifest_df.select("subfolder", partition_value).distinct()
        with_subfolder_df = cells_df.withColumn(
            "subfolder", substring_index("workbook", "/", 1)
        )
        cells_df = lookup_join(
            with_subfolder_df,
            partitions_df,
            "subfolder",
            "left",
            bounded_by=manifest_df,
        )
    typed_cols = [
        col(_positional_column_name(index))
        .cast(field.dataType if isinstance(field.dataType, AtomicType) else "string")
        .alias(field.name)
        for index, field in enumerate(schema)
    ]
    return cells_df.select(
        *typed_cols, *(c for c in ("workbook", "sheet_row") if c not in schema.names)
    )


@dataclass(frozen=True)
class _TempWorkbookWriter:
    """Writes one task's rows to temporary workbooks."""

    folder: str
    sheet: str
    headers: dict[str, str]
    max_rows: int
    folder_column: str | None
    folder_by: str | None

    def draft_all(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Write the workbooks and yield a manifest row for each. File numbers sort in row order."""
        partition_id = TaskContext.get().partitionId()
        keyed_chunks = self._by_workbook(batches)
        for index, ((value, _), chunks) in enumerate(
            groupby(keyed_chunks, key=itemgetter(0))
        ):
            temp_file, n_rows = self.draft(chunk for _, chunk in chunks)
            file_number = (
                f"{partition_id:06d}_{index:06d}" if index else f"{partition_id:06d}"
            )
            subfolder = (
                _partition_folder_name(self.folder_by, value)
                if self.folder_by
                else None
            )
            entry = [[temp_file], [file_number], [subfolder], [value], [n_rows]]
            yield pa.record_batch(entry, schema=_MANIFEST_SCHEMA)

    def draft(self, chunks: Iterable[pa.RecordBatch]) -> tuple[str, int]:
        """Write one temporary workbook and return its name within the folder and its row count."""
        name, n_rows = f"/{uuid.uuid4().hex}.draft", 0
        filesystem, file_path = resolve_arrow_path(self.folder + name)
        with (
            filesystem.open_output_stream(file_path) as sink,
            SheetWriter(sink, self.sheet, list(self.headers.values())) as writer,
        ):
            for chunk in chunks:
                writer.append([chunk[column] for column in self.headers])
                n_rows += len(chunk)
        return name, n_rows

    def _by_workbook(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """Yield batch slices keyed by partition value and workbook index within that partition."""
        row_counts = Counter()
        for batch in batches:
            for value, run in self._runs(batch):
                while len(run):
                    workbook_index, offset = divmod(row_counts[value], self.max_rows)
                    chunk = run[: self.max_rows - offset]
                    run = run[self.max_rows - offset :]
                    row_counts[value] += len(chunk)
                    yield (value, workbook_index), chunk

    def _runs(
        self, batch: pa.RecordBatch
    ) -> Iterator[tuple[str | None, pa.RecordBatch]]:
        if not self.folder_column:
            yield None, batch
            return
        runs = pc.run_end_encode(batch[self.folder_column])
        start = 0
        for value, end in zip(
            runs.values.to_pylist(), runs.run_ends.to_pylist(), strict=True
        ):
            yield value, batch[start:end]
            start = end


def _positional_column_name(place: int) -> str:
    return f"column_{place}"


def _build_header_map(names: Sequence[str], folder_by: str | None) -> dict[str, str]:
    return {
        _positional_column_name(index): name
        for index, name in enumerate(names)
        if name != folder_by
    }


def _range_partition(
    df: DataFrame, n_tasks: int, sort_cols: Sequence[str]
) -> DataFrame:
    """Range-partition the rows and sort within each partition.

    The key includes the row position, so large folders and runs of equal rows are split too.
    """
    range_key = [*sort_cols, _POSITION_COLUMN]
    partitioned_df = (
        df.coalesce(1) if n_tasks == 1 else df.repartitionByRange(n_tasks, *range_key)
    )
    return partitioned_df.sortWithinPartitions(*range_key).drop(_POSITION_COLUMN)


def _cast_to_cell_types(df: DataFrame, folder_column: str | None) -> DataFrame:
    """Cast the folder column and unsupported types, such as dates, decimals and arrays, to string."""
    cols_to_cast = [
        field.name
        for field in df.schema
        if field.name == folder_column or not isinstance(field.dataType, _CELL_TYPES)
    ]
    return df.withColumns({name: col(name).cast("string") for name in cols_to_cast})


def _write_and_commit(
    df: DataFrame, writer: _TempWorkbookWriter, place: ExportPlace, version_dir: str
) -> int:
    """Write temporary workbooks, commit those from accepted attempts and return the row count."""
    spark = df.sparkSession
    observation = Observation()
    written_df = df.mapInArrow(writer.draft_all, from_arrow_schema(_MANIFEST_SCHEMA))
    metrics = F.min("number").alias("first"), F.sum("n").alias("n")
    written_df.observe(observation, *metrics).write.parquet(f"{version_dir}/manifest")
    manifest_df = _read_manifest(spark, version_dir)
    first_number = observation.get["first"]
    if first_number is None:
        (header_only_file, _), first_number = writer.draft([]), "0"
        manifest_df = create_literal_df(
            spark, [(header_only_file, first_number, None, None, 0)], manifest_df.schema
        )
    target_name = concat_ws(
        "/", lit(""), "subfolder", place.file_name(col("number"), first_number)
    )
    moves_df = manifest_df.select("draft", target_name.alias("name"))
    place.take_over(moves_df, writer.folder, attic=f"{version_dir}/replaced")
    return observation.get["n"] or 0


def _read_manifest(spark: SparkSession, version_dir: str) -> DataFrame:
    return spark.read.schema(from_arrow_schema(_MANIFEST_SCHEMA)).parquet(
        f"{version_dir}/manifest"
    )


def _partition_folder_name(column: str, value: str | None) -> str:
    """Return a name like 'lab_code=L07'. Null and overlong values get collision-free names."""
    if value is None:
        return f"{quote(column)}-missing"
    name = f"{quote(column)}={quote(value, safe='')}"
    if len(name) > 200:
        return f"{quote(column)}-{hashlib.sha256(value.encode()).hexdigest()}"
    return name
