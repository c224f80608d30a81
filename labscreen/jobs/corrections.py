"""Tables that merge laboratory corrections at a cost proportional to the number of corrections."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import StructType

from labscreen import schemas
from labscreen.operators import corrections as rules
from labscreen.operators.cleaning import (
    get_accepted_rows,
    validate_results,
    get_rejected_rows,
)
from labscreen.operators.columns import conform_to_schema
from labscreen.sources.scratch import RowCounter
from labscreen.sources.tables import LoadResult, ParquetTable, Table, log_load_result
from labscreen.vocabulary import DEFAULT_VOCABULARY, Vocabulary

MAX_SMALL_PARTS = 16

_DELTA_PREFIX = "delta-"


class VersionedRows:
    """A merge-on-read table keyed by ``row_id``, with corrections stored as deltas.

    Each version records the correction that produced it, and a withdrawn row leaves a tombstone.
    A late-arriving correction therefore cannot override a newer one, and a correction may arrive
    before its base row.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self._schema = schema
        self.table = ParquetTable(spark, path, schema)

    def read(self) -> DataFrame:
        """Return the latest version of each row, excluding withdrawn rows."""
        return self._winners().filter(~col("withdrawn"))

    def add(self, df: DataFrame, part: str, apart: Column | None = None) -> LoadResult:
        """Add base rows, overwriting any previously added under the same part name.

        Rows matching ``apart`` are written to separate files, so queries on them can skip the rest.
        """
        versions_df = rules.to_initial_versions(df, self._schema)
        if apart is None:
            return self.table.append(versions_df, part)
        split_part = f"{part}-apart"
        insert_counter = RowCounter()
        stale_parts = self.table.parts() & {part, split_part}
        n_deleted = self.table.read(stale_parts).count() if stale_parts else 0
        target_part = when(apart, split_part).otherwise(part)
        self.table.rewrite(stale_parts, insert_counter.watch(versions_df), target_part)
        return log_load_result(self.table.path, n_deleted, insert_counter.value)

    def correct(self, versions_df: DataFrame) -> LoadResult:
        """Append each row's latest incoming version as a delta. No stored row is read or rewritten."""
        latest_df = rules.get_latest_versions(
            conform_to_schema(versions_df, self._schema)
        )
        return self.table.append(latest_df, f"{_DELTA_PREFIX}{uuid.uuid4().hex}")

    def tidy(self, max_deltas: int = MAX_SMALL_PARTS, max_share: float = 0.25) -> None:
        """Compact the deltas once there are more than ``max_deltas``.

        Deltas holding more than ``max_share`` of all stored rows are merged into the base;
        otherwise they are combined into a single delta.
        """
        delta_parts = self._deltas()
        if len(delta_parts) <= max_deltas:
            return
        deltas_df = self.table.read(delta_parts)
        if deltas_df.count() > max_share * self.table.read().count():
            self.table.replace(self._winners())
        else:
            self.table.rewrite(
                delta_parts, rules.get_latest_versions(deltas_df), lit(min(delta_parts))
            )

    def _deltas(self) -> set[str]:
        return {part for part in self.table.parts() if part.startswith(_DELTA_PREFIX)}

    def _winners(self) -> DataFrame:
        delta_parts = self._deltas()
        base_df = self.table.read(self.table.parts() - delta_parts)
        return rules.apply_corrections(base_df, self.table.read(delta_parts))


class CorrectableTable:
    """A staging table that applies corrections as upserts and deletes, quarantining invalid ones."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        vocabulary: Vocabulary = DEFAULT_VOCABULARY,
    ):
        self._spelling = vocabulary
        self.versions = VersionedRows(spark, f"{path}/rows", schemas.RESULT_VERSIONS)
        self.quarantine = ParquetTable(
            spark, f"{path}/invalid", schemas.INVALID_CORRECTIONS
        )

    def read(self) -> DataFrame:
        """Return the current rows, each with its latest ``correction_id`` (null if uncorrected)."""
        return self.versions.read().select(*schemas.STAGED_CORRECTED.names)

    def replace(self, staged: DataFrame) -> LoadResult:
        """Overwrite all existing rows and corrections with new base rows."""
        return self.versions.table.replace(rules.to_initial_versions(staged))

    def append(self, staged: DataFrame) -> LoadResult:
        """Append rows with new ids. Corrections that arrived before them still apply."""
        return self.versions.add(staged, uuid.uuid4().hex)

    def merge(self, corrections_df: DataFrame) -> None:
        """Apply updates, inserts and deletes atomically. The merge is idempotent."""
        validated_df = validate_results(corrections_df, self._spelling)
        invalid_df = rules.get_invalid_corrections(validated_df)
        self.quarantine.append(
            invalid_df.join(self.quarantine.read(), "correction_id", "anti")
        )
        self.versions.correct(rules.get_valid_corrections(validated_df))
        self.versions.tidy()
        if len(self.quarantine.parts()) > MAX_SMALL_PARTS:
            self.quarantine.replace(self.quarantine.read())


def refresh_history(
    raw_df: DataFrame,
    corrections_df: DataFrame,
    history: Table,
    result_quarantine: Table,
    correction_quarantine: Table,
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
) -> LoadResult:
    """Overwrite the full result version history and both quarantine tables."""
    results_df = validate_results(raw_df, vocabulary)
    changes_df = validate_results(corrections_df, vocabulary)
    result_quarantine.replace(get_rejected_rows(results_df))
    correction_quarantine.replace(rules.get_invalid_corrections(changes_df))
    valid_changes_df = rules.get_valid_corrections(changes_df)
    return history.replace(
        rules.build_result_history(get_accepted_rows(results_df), valid_changes_df)
    )
