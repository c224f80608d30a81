"""Target tables for jobs, backed by Parquet folders or the session catalog.

All tables resolve columns by name, preserve their schema across loads and report exact row counts.
If computing the new rows fails, the existing data is left unchanged.
"""

import logging
import uuid
from collections.abc import Collection
from dataclasses import dataclass
from typing import Protocol
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from labscreen.operators.columns import conform_to_schema, create_empty_df
from labscreen.session import CONCURRENT_WRITERS_CONF, temporary_settings
from labscreen.sources import files
from labscreen.sources.scratch import RowCounter, materialize_with_count
from labscreen.sources.versions import VersionStore

_log = logging.getLogger(__name__)

_PART_COLUMN = "table_part"


@dataclass(frozen=True)
class LoadResult:
    """Deleted and inserted row counts for a single table load."""

    table: str
    deleted: int
    inserted: int


def log_load_result(table: str, deleted: int, inserted: int) -> LoadResult:
    """Log and return the row counts of a completed load."""
    _log.info("%s: %d rows deleted, %d inserted", table, deleted, inserted)
    return LoadResult(table, deleted, inserted)


class Table(Protocol):
    """Interface for a job's target table."""

    def read(self) -> DataFrame:
        """Read the table as a DataFrame."""

    def replace(self, df: DataFrame) -> LoadResult:
        """Overwrite the table with ``df``."""

    def append(self, df: DataFrame) -> LoadResult:
        """Append ``df`` to the table."""


class ParquetTable:
    """A path-based table with atomic loads that does not require a metastore.

    Data is stored in named partitions, each a plain Parquet folder. Reloading a partition
    overwrites it, so retried or resumed loads are idempotent. Replaced folders stay on disk so that
    existing DataFrames remain readable; ``unused_folders`` lists them for retention cleanup.

    ``schema`` applies only to a new table. An existing table keeps its stored schema.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | None = None
    ):
        self._spark = spark
        self._versions = VersionStore(spark, path)
        self._first_schema = schema
        self.path = self._versions.root

    def parts(self) -> set[str]:
        """Return the table's partition names."""
        return set(self._versions.current().get("parts", {}))

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to the given partitions."""
        return self._read(self._versions.current(), partitions)

    def properties(self) -> dict:
        """Return the properties set by the last ``rewrite``, such as the partitioning scheme."""
        return self._versions.current().get("properties", {})

    def replace(self, df: DataFrame) -> LoadResult:
        """Overwrite the table with ``df``."""
        manifest = self._versions.current()
        return self._load(
            manifest, self._schema(manifest), df, "all", manifest.get("parts", {})
        )

    def redefine(self, df: DataFrame) -> LoadResult:
        """Overwrite both the table's data and its schema with those of ``df``."""
        manifest = self._versions.current()
        return self._load(manifest, df.schema, df, "all", manifest.get("parts", {}))

    def append(self, df: DataFrame, partition: str | None = None) -> LoadResult:
        """Append ``df`` as a separate partition, overwriting any partition with the same name."""
        manifest = self._versions.current()
        partition = partition or uuid.uuid4().hex
        return self._load(manifest, self._schema(manifest), df, partition, [partition])

    def rewrite(
        self,
        stale: Collection[str],
        df: DataFrame,
        partition: Column,
        properties: dict | None = None,
    ) -> None:
        """Replace the ``stale`` partitions with ``df``, partitioned by the ``partition`` column."""
        manifest = self._versions.current()
        schema = self._schema(manifest)
        write_schema = StructType(list(schema)).add(_PART_COLUMN, "string")
        with self._versions.new_folder("data") as folder:
            writer = conform_to_schema(
                df.withColumn(_PART_COLUMN, partition), write_schema
            ).write
            with temporary_settings(df.sparkSession, CONCURRENT_WRITERS_CONF):
                writer.partitionBy(_PART_COLUMN).parquet(folder.path)
        written = {
            unquote(name.removeprefix(f"{_PART_COLUMN}=")): f"{folder.name}/{name}"
            for name in files.list_names(self._spark, folder.path)
            if name.startswith(f"{_PART_COLUMN}=")
        }
        self._publish(
            manifest | {"properties": properties or {}}, schema, written, stale
        )

    def unused_folders(self) -> list[str]:
        """List unreferenced data folders left by overwritten or aborted loads."""
        used = {
            path.split("/")[0]
            for path in self._versions.current().get("parts", {}).values()
        }
        names = files.list_names(self._spark, self.path)
        return [
            f"{self.path}/{n}" for n in names if n.startswith("data-") and n not in used
        ]

    def _schema(self, manifest: dict) -> StructType:
        if manifest:
            return StructType.fromJson(manifest["schema"])
        if self._first_schema is None:
            raise FileNotFoundError(f"There is no table at {self.path}")
        return self._first_schema

    def _folders(self, manifest: dict, partitions: Collection[str] | None) -> list[str]:
        paths = manifest.get("parts", {})
        return [
            f"{self.path}/{paths[p]}"
            for p in paths
            if partitions is None or p in partitions
        ]

    def _read(self, manifest: dict, partitions: Collection[str] | None) -> DataFrame:
        schema = self._schema(manifest)
        folders = self._folders(manifest, partitions)
        if not folders:
            return create_empty_df(self._spark, schema)
        return self._spark.read.schema(schema).parquet(*folders)

    def _load(
        self,
        manifest: dict,
        schema: StructType,
        df: DataFrame,
        partition: str,
        stale: Collection[str],
    ) -> LoadResult:
        insert_counter = RowCounter()
        with self._versions.new_folder("data") as folder:
            insert_counter.watch(conform_to_schema(df, schema)).write.parquet(
                folder.path
            )
        deleted = (
            self._read(manifest, stale).count() if self._folders(manifest, stale) else 0
        )
        self._publish(manifest, schema, {partition: folder.name}, stale)
        return log_load_result(self.path, deleted, insert_counter.value)

    def _publish(
        self,
        manifest: dict,
        schema: StructType,
        written: dict[str, str],
        stale: Collection[str],
    ) -> None:
        retained = {
            p: path for p, path in manifest.get("parts", {}).items() if p not in stale
        }
        changes = {"schema": schema.jsonValue(), "parts": retained | written}
        self._versions.publish(manifest | changes, after=manifest)


class CatalogTable:
    """An existing table in the session catalog, in any format.

    Overwriting a plain file-based table truncates it first, so new rows are staged in scratch
    storage beforehand. Whether the final write is atomic depends on the table format.
    """

    def __init__(self, spark: SparkSession, name: str):
        self._spark = spark
        self.name = name

    def read(self) -> DataFrame:
        """Read the table as a DataFrame."""
        return self._spark.table(self.name)

    def replace(self, df: DataFrame) -> LoadResult:
        """Overwrite the table with ``df``."""
        mode = self._spark.conf.get("spark.sql.sources.partitionOverwriteMode")
        if mode.lower() != "static":
            raise ValueError(
                "A full refresh needs spark.sql.sources.partitionOverwriteMode=static"
            )
        existing_df = self.read()
        staged_df, inserted = materialize_with_count(
            conform_to_schema(df, existing_df.schema)
        )
        deleted = existing_df.count()
        staged_df.write.insertInto(self.name, overwrite=True)
        return log_load_result(self.name, deleted, inserted)

    def append(self, df: DataFrame) -> LoadResult:
        """Append ``df`` to the table."""
        insert_counter = RowCounter()
        insert_counter.watch(
            conform_to_schema(df, self.read().schema)
        ).write.insertInto(self.name)
        return log_load_result(self.name, 0, insert_counter.value)
