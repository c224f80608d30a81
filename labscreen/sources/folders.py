"""Distributed file listing, reading and moving. All per-file work runs on the executors."""

import math
import os
import posixpath
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import islice

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count_if, isnull, lit, when
from pyspark.sql.types import BinaryType, StringType, StructType

from labscreen.sources import files
from labscreen.sources.files import resolve_arrow_path
from labscreen.sources.scratch import materialize

FILE_CONTENT_SCHEMA = (
    StructType().add("source_file", StringType()).add("content", BinaryType())
)

_LISTING_BATCH_SIZE = 10_000
_FOLDERS_PER_TASK = 100
_MAX_BATCH_BYTES = 4 << 20
_BYTES_PER_TASK = 32 << 20
# Estimated cost of opening a file, as the number of bytes that could be read in the same time.
_OPEN_COST_BYTES = 16 << 10

_ArrowMapFunc = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


@dataclass(frozen=True)
class FileListing:
    """Files under ``root``, each with a ``name`` (relative path, leading slash) and ``size``."""

    root: str
    entries: DataFrame
    n_files: int
    n_bytes: int

    def contents(self) -> DataFrame:
        """Return each file's ``source_file`` and ``content``, in similarly sized partitions."""
        return self.map_contents(iter, FILE_CONTENT_SCHEMA)

    def map_contents(self, func: _ArrowMapFunc, schema: StructType) -> DataFrame:
        """Apply ``func`` to the Arrow batches of ``contents`` in the worker that reads them."""
        read_files = partial(_read, self.root)
        n_cores = self.entries.sparkSession.sparkContext.defaultParallelism
        n_tasks = math.ceil(
            (self.n_bytes + self.n_files * _OPEN_COST_BYTES) / _BYTES_PER_TASK
        )
        partitioned_df = self.entries.repartition(
            max(1, min(self.n_files, max(n_cores, n_tasks)))
        )
        return partitioned_df.mapInArrow(
            lambda batches: func(read_files(batches)), schema
        )


def list_files(spark: SparkSession, path: str, pattern: str) -> FileListing:
    """Recursively list files at or under ``path`` whose full path contains a ``pattern`` match.

    Unlike Spark's file sources, this includes empty files and names that start with a dot or an
    underscore. Runs one Spark job per directory level.
    """
    root = files.qualify_path(spark, path)
    fs, base_path = resolve_arrow_path(root)
    if fs.get_file_info(base_path).type == FileType.NotFound:
        raise FileNotFoundError(path)
    is_folder = isnull("size")
    is_matching_file = ~is_folder & concat(lit(root), "name").rlike(pattern)
    metrics = (
        count_if(is_folder).alias("n_folders"),
        count_if(is_matching_file).alias("n_files"),
        F.sum(when(is_matching_file, col("size"))).alias("n_bytes"),
    )
    dirs_df = spark.range(0, 1, 1, 1).selectExpr("'' AS name")
    file_dfs = []
    n_files = 0
    n_bytes = 0
    while True:
        listed_df = dirs_df.mapInArrow(
            partial(_list_entry_batches, root), "name string, size long"
        )
        level_df = materialize(listed_df.observe(obs := Observation(), *metrics))
        file_dfs.append(level_df.filter(is_matching_file))
        n_files = n_files + obs.get["n_files"]
        n_bytes = n_bytes + (obs.get["n_bytes"] or 0)
        if not (n_folders := obs.get["n_folders"]):
            return FileListing(
                root, reduce(DataFrame.union, file_dfs), n_files, n_bytes
            )
        n_tasks = max(
            spark.sparkContext.defaultParallelism, n_folders // _FOLDERS_PER_TASK
        )
        dirs_df = level_df.filter(is_folder).repartition(min(n_folders, n_tasks))


def move_files(moves: DataFrame, source: str, target: str) -> None:
    """Move files between qualified folders, given (old, new) relative paths with leading slashes.

    Existing files are never overwritten, and already completed moves are skipped.
    """
    moved_df = moves.toDF("old", "new").mapInArrow(
        partial(_move_files, source, target), "new string"
    )
    moved_df.write.format("noop").mode("append").save()


def _list_entry_batches(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, base_path = resolve_arrow_path(root)
    for name in (name for batch in batches for name in batch["name"].to_pylist()):
        entries = _iter_entries(fs, base_path + name)
        while chunk := list(islice(entries, _LISTING_BATCH_SIZE)):
            chunk = [
                entry
                for entry in chunk
                if entry.type in (FileType.File, FileType.Directory)
            ]
            names = pa.array(
                [entry.path.removeprefix(base_path) for entry in chunk], pa.string()
            )
            sizes = pa.array(
                [entry.size if entry.is_file else None for entry in chunk], pa.int64()
            )
            yield pa.record_batch({"name": names, "size": sizes})


def _iter_entries(fs: FileSystem, path: str) -> Iterator[FileInfo]:
    """Yield info for a file, or for each entry of a folder. Arrow cannot stream remote listings."""
    path_info = fs.get_file_info(path)
    if path_info.is_file:
        yield path_info
    elif isinstance(fs, LocalFileSystem):
        with os.scandir(path_info.path.encode()) as entries:
            yield from (fs.get_file_info(entry.path.decode()) for entry in entries)
    else:
        yield from fs.get_file_info(FileSelector(path_info.path))


def _read(root: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    fs, base_path = resolve_arrow_path(root)
    for batch in batches:
        paths, contents, n_bytes = [], [], 0
        for n_files_read, name in enumerate(batch["name"].to_pylist(), start=1):
            with fs.open_input_file(base_path + name) as file:
                contents.append(file.read())
            paths.append(root + name)
            n_bytes += len(contents[-1])
            if n_bytes >= _MAX_BATCH_BYTES or n_files_read == len(batch):
                output_batch = pa.record_batch(
                    {"source_file": paths, "content": contents}
                )
                paths, contents, n_bytes = [], [], 0
                yield output_batch


def _move_files(
    source: str, target: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    (fs, src_root), (_, dst_root) = resolve_arrow_path(source), resolve_arrow_path(
        target
    )
    for batch in batches:
        for move in batch.to_pylist():
            src_info, dst_info = fs.get_file_info(
                [src_root + move["old"], dst_root + move["new"]]
            )
            if dst_info.type == FileType.NotFound:
                fs.create_dir(posixpath.dirname(dst_info.path))
                fs.move(src_info.path, dst_info.path)
            elif src_info.type != FileType.NotFound:
                raise FileExistsError(dst_info.path)
        yield batch.select(["new"])
