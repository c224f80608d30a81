"""A test spy that records a job's Parquet writes."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from unittest import mock

from pyspark.sql import DataFrameWriter


@dataclass(frozen=True)
class RecordedWrite:
    """A write's output path and the concurrent file writers allowed per task before it sorts."""

    path: str
    open_files: int


@contextmanager
def recorded_writes() -> Iterator[list[RecordedWrite]]:
    """Record every Parquet write made within the context, from any session or thread."""
    writes = []
    original_parquet = DataFrameWriter.parquet

    def record_write(writer: DataFrameWriter, path: str) -> None:
        max_writers = writer._spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
        writes.append(RecordedWrite(path, int(max_writers)))
        original_parquet(writer, path)

    with mock.patch.object(DataFrameWriter, "parquet", record_write):
        yield writes
