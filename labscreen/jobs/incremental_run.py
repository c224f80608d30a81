"""Incremental screening job that cleans and classifies each input row only once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit

from labscreen import schemas
from labscreen.functions.verdicts import is_abnormal
from labscreen.jobs.corrections import VersionedRows
from labscreen.jobs.publishing import REPORT_ORDER
from labscreen.operators import screening
from labscreen.operators.cleaning import (
    get_accepted_rows,
    validate_results,
    get_rejected_rows,
)
from labscreen.operators.corrections import (
    get_invalid_corrections,
    get_valid_corrections,
)
from labscreen.operators.repeats import rows_with_new_ids
from labscreen.sources.scratch import materialize, scratch_scope
from labscreen.sources.tables import ParquetTable
from labscreen.sources.xlsx_writer import write_xlsx
from labscreen.vocabulary import REPORT_FILE, DEFAULT_VOCABULARY, Vocabulary


class IncrementalScreening:
    """Maintains the staging table, decoded table, report and processed-id ledger in one directory.

    A run processes only results and corrections whose ids are not in the ledger, so the input may
    be a full snapshot or an increment. The ledger is committed last, so a retry of an interrupted
    run reuses its run number and overwrites its partial output.
    """

    def __init__(
        self, spark: SparkSession, root: str, spelling: Vocabulary = DEFAULT_VOCABULARY
    ):
        self._spelling = spelling
        self._ledger = ParquetTable(spark, f"{root}/taken", schemas.PROCESSED_IDS)
        self.staged = VersionedRows(spark, f"{root}/staged", schemas.RESULT_VERSIONS)
        self.decoded = VersionedRows(spark, f"{root}/decoded", schemas.DECODED_VERSIONS)
        self.lines = ParquetTable(spark, f"{root}/lines", schemas.REPORT_LINES)
        self.quarantine = ParquetTable(
            spark, f"{root}/quarantine", schemas.REJECTED_ROWS
        )
        self.invalid = ParquetTable(
            spark, f"{root}/invalid", schemas.INVALID_CORRECTIONS
        )
        self.report_path = f"{root}/report/{REPORT_FILE}"

    def run(
        self,
        raw_df: DataFrame,
        corrections_df: DataFrame,
        catalog: DataFrame,
        patients: DataFrame,
    ) -> None:
        """Update all tables and the exported report. Reruns are idempotent."""
        part = f"run-{len(self._ledger.parts()) + 1}"
        with scratch_scope():
            results_df = self._new(raw_df, "row_id")
            changes_df = self._new(corrections_df, "correction_id")
            self.quarantine.append(get_rejected_rows(results_df), part)
            self.invalid.append(get_invalid_corrections(changes_df), part)

            staged_df = get_accepted_rows(results_df)
            valid_changes_df = get_valid_corrections(changes_df)
            self.staged.add(staged_df, part)
            self.staged.correct(valid_changes_df)
            # Every later report rereads the abnormal rows, so store them separately for file skipping.
            self.decoded.add(
                screening.decode_results(staged_df, catalog), part, apart=is_abnormal()
            )
            self.decoded.correct(_decode_corrections(valid_changes_df, catalog))
            self._report(patients)

            id_dfs = results_df.select("row_id"), changes_df.select("correction_id")
            self._ledger.append(
                DataFrame.unionByName(*id_dfs, allowMissingColumns=True), part
            )
        self.staged.tidy()
        self.decoded.tidy()

    def _new(self, input_df: DataFrame, key: str) -> DataFrame:
        # Unlike dropna, this predicate is pushed down to Parquet, skipping the ledger's other id type.
        has_id = isnotnull(key)
        if self._ledger.parts():
            new_df = rows_with_new_ids(
                input_df, self._ledger.read().select(key).filter(has_id), key
            )
        else:
            new_df = input_df.filter(has_id)
        return materialize(validate_results(new_df, self._spelling))

    def _report(self, patients: DataFrame) -> None:
        """Rebuild the report from all stored verdicts, as a new result can add or remove older ones."""
        abnormal_df = screening.findings(self.decoded.read(), "row_id")
        self.lines.replace(screening.build_report_lines(abnormal_df, patients))
        report_df = screening.select_report_columns(self.lines.read())
        write_xlsx(report_df, self.report_path, order_by=REPORT_ORDER)


def _decode_corrections(corrections_df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Classify valid corrections. One that references an unknown test deletes the decoded row."""
    joined_df = screening.join_test_catalog(
        corrections_df, catalog.withColumn("known", lit(True)), "left"
    )
    is_withdrawn = col("withdrawn") | isnull("known")
    return screening.classify_results(joined_df).withColumn("withdrawn", is_withdrawn)
