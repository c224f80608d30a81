"""Shared scratch storage for intermediate results that must survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from labscreen.session import temporary_settings
from labscreen.sources import files

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


class ManagedFolder:
    """A new, uniquely named folder. This library only ever deletes managed folders."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self._spark = spark
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        self.path = f"{parent}/{self.name}"

    def discard(self) -> None:
        """Delete the folder recursively."""
        fs, hadoop_path = files.resolve_hadoop_path(self._spark, self.path)
        fs.delete(hadoop_path, True)


class RowCounter:
    """Counts rows during a single write to avoid a second pass over the data."""

    def __init__(self):
        self._observation = Observation()

    def watch(self, rows: DataFrame) -> DataFrame:
        """Attach a row count observation and return the DataFrame to write."""
        return rows.observe(self._observation, expr("count(1) AS n_rows"))

    @property
    def value(self) -> int:
        """The row count, available once the write has finished."""
        return self._observation.get["n_rows"]


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """A new path under ``spark.checkpoint.dir``. It stays unless made in a ``scratch_scope``."""
    return _create_managed_scratch_folder(spark, prefix).path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders created in this scope, invalidating their DataFrames."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def materialize(rows: DataFrame) -> DataFrame:
    """Write the rows to a scratch Parquet table and return a DataFrame that reads from it.

    Unlike a cache, the table survives executor loss, truncates the lineage and gives the planner
    accurate size statistics.
    """
    spark = rows.sparkSession
    path = scratch_folder(spark, "step")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and return it with the row count observed during the write."""
    counter = RowCounter()
    return materialize(counter.watch(rows)), counter.value


class IntermediateTable:
    """The result of one loop iteration, materialized as ``rows`` and retained only while needed.

    Its shuffle files are cleaned up as soon as it is written, so a long loop's disk usage is
    bounded by its largest iteration.
    """

    def __init__(self, rows: DataFrame):
        spark = rows.sparkSession
        self._folder = _create_managed_scratch_folder(spark, "step")
        with temporary_settings(spark, _SHUFFLE_CLEANUP_CONF):
            rows.write.parquet(self._folder.path)
        self.rows = spark.read.schema(rows.schema).parquet(self._folder.path)

    def discard(self) -> None:
        """Delete the table, invalidating ``rows``."""
        self._folder.discard()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse across actions and unpersist it on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _create_managed_scratch_folder(spark: SparkSession, prefix: str) -> ManagedFolder:
    folder = ManagedFolder(spark, _get_checkpoint_dir(spark), prefix)
    if (scope := _scope.get()) is not None:
        scope.callback(folder.discard)
    return folder


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="labscreen-"))
    return sc.getCheckpointDir()
