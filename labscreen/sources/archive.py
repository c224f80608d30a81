"""Helpers for unpacking workbooks from an archive table into a directory of xlsx files."""

import posixpath
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, concat_ws, lit, substring_index

from labscreen.session import temporary_settings
from labscreen.sources import files
from labscreen.sources.files import resolve_arrow_path

# Cap the Arrow batch size: each row holds a whole file, and the default batch is 10,000 rows.
_SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"}


def unpack_workbooks(
    workbooks_df: DataFrame, output_dir: str, subdir: Column | None = None
) -> None:
    """Write each row's ``file_bytes`` to ``<workbook_id>.xlsx`` from the executors.

    Files are named by ID because the original names are not unique. Null content produces an
    empty file. Each write is atomic, and task retries are idempotent.
    """
    spark = workbooks_df.sparkSession
    files.make_folder(spark, output_dir)
    dir_parts = [
        lit(files.qualify_path(spark, output_dir)),
        *([] if subdir is None else [subdir]),
    ]
    path = concat_ws("/", *dir_parts, concat("workbook_id", lit(".xlsx")))
    written_df = workbooks_df.select(path.alias("path"), "file_bytes").mapInArrow(
        _write_files, "path string"
    )
    with temporary_settings(spark, _SMALL_ARROW_BATCH_CONF):
        written_df.write.format("noop").mode("append").save()


def with_workbook_id(df: DataFrame) -> DataFrame:
    """Replace ``source_file`` with ``workbook_id`` in rows read from unpacked workbooks."""
    workbook_id = substring_index(substring_index("source_file", "/", -1), ".", 1).cast(
        "long"
    )
    return df.select(workbook_id.alias("workbook_id"), "*").drop("source_file")


def _write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    resolved_dirs = {}
    for batch in batches:
        for path, content in zip(
            batch["path"].to_pylist(), batch["file_bytes"], strict=True
        ):
            dir_uri, file_name = posixpath.split(path)
            if dir_uri not in resolved_dirs:
                fs, dir_path = resolved_dirs[dir_uri] = resolve_arrow_path(dir_uri)
                fs.create_dir(dir_path)
            fs, dir_path = resolved_dirs[dir_uri]
            temp_path = f"{dir_path}/.{uuid.uuid4().hex}"
            with fs.open_output_stream(temp_path) as sink:
                sink.write(content.as_py() or b"")
            fs.move(temp_path, f"{dir_path}/{file_name}")
        yield batch.select(["path"])
