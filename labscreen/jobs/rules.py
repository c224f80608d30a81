"""Screening rule implementations: built-in logic, Spark SQL, or database-native SQL."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame

from labscreen.jobs.publishing import export_report, persist_decoded
from labscreen.operators.screening import MIN_ABNORMAL
from labscreen.sources.jdbc import DatabaseTable, read_jdbc
from labscreen.sources.sql_files import run_query
from labscreen.sources.tables import LoadResult, Table
from labscreen.sources.xlsx_writer import ExportResult, write_xlsx


class Rules(Protocol):
    """Interface for deriving the report and the decoded table from the staging table."""

    def export_report(self, staging: Table, path: str, sheet: str) -> ExportResult:
        """Export the report, replacing the previous one."""

    def refresh_decoded(self, staging: Table, decoded: Table) -> LoadResult:
        """Overwrite the decoded table."""


@dataclass(frozen=True)
class StandardRules:
    """Classify by catalog reference ranges and report known patients with enough abnormal results."""

    catalog: DataFrame
    patients: DataFrame
    min_abnormal: int = MIN_ABNORMAL
    distinct_tests: bool = False

    def export_report(self, staging: Table, path: str, sheet: str) -> ExportResult:
        """Export the abnormal results report."""
        options = {
            "min_abnormal": self.min_abnormal,
            "distinct_tests": self.distinct_tests,
        }
        return export_report(
            staging.read(), self.catalog, self.patients, path, sheet, **options
        )

    def refresh_decoded(self, staging: Table, decoded: Table) -> LoadResult:
        """Store every result of a known test with its verdict."""
        return persist_decoded(staging.read(), self.catalog, decoded)


@dataclass(frozen=True)
class SparkSqlRules:
    """Rules defined by two Spark SQL queries over staged_results, test_catalog and patients."""

    catalog: DataFrame
    patients: DataFrame
    report_query: str
    decoded_query: str

    def export_report(self, staging: Table, path: str, sheet: str) -> ExportResult:
        """Export the result of ``report_query``, preserving its row order."""
        return write_xlsx(self._run(self.report_query, staging), path, sheet)

    def refresh_decoded(self, staging: Table, decoded: Table) -> LoadResult:
        """Overwrite the decoded table with the result of ``decoded_query``."""
        return decoded.replace(self._run(self.decoded_query, staging))

    def _run(self, query: str, staging: Table) -> DataFrame:
        staged_df = staging.read()
        views = {
            "staged_results": staged_df,
            "test_catalog": self.catalog,
            "patients": self.patients,
        }
        return run_query(staged_df.sparkSession, query, views)


@dataclass(frozen=True)
class DatabaseSqlRules:
    """Rules defined by a query and an INSERT statement in the database's own SQL dialect.

    Both run in the database that hosts the two tables, so only the report rows leave it.
    ``split_report_by`` names the report column used to partition the JDBC read; see ``read_jdbc``.
    """

    report_query: str
    insert_statement: str
    split_report_by: str | None = None

    def export_report(
        self, staging: DatabaseTable, path: str, sheet: str
    ) -> ExportResult:
        """Export the result of ``report_query``."""
        report_df = read_jdbc(
            staging.spark, staging.database, self.report_query, self.split_report_by
        )
        return write_xlsx(report_df, path, sheet)

    def refresh_decoded(
        self, staging: DatabaseTable, decoded: DatabaseTable
    ) -> LoadResult:
        """Delete all decoded rows and run ``insert_statement`` in a single transaction."""
        return decoded.insert_by(self.insert_statement, replace=True)
