"""Input tables and output locations for the predefined queries."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from labscreen import schemas
from labscreen.jobs.rules import Rules
from labscreen.jobs.screening_run import ScreeningRun
from labscreen.operators.cleaning import get_accepted_rows, validate_results
from labscreen.operators.columns import conform_to_schema
from labscreen.operators.screening import filter_abnormal, decode_results
from labscreen.sources.archive import unpack_workbooks
from labscreen.sources.scratch import scratch_folder
from labscreen.sources.tables import ParquetTable
from labscreen.vocabulary import REPORT_FILE


class Inputs:
    """The ``<name>.parquet`` tables in a data directory and the DataFrames derived from them."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._data_dir = data_dir

    def _read(self, name: str, schema: StructType) -> DataFrame:
        return conform_to_schema(
            self._spark.read.parquet(f"{self._data_dir}/{name}.parquet"), schema
        )

    @cached_property
    def raw(self) -> DataFrame:
        """Raw rows from the result sheets, with cell values as strings."""
        return self._read("raw_results", schemas.RAW_RESULTS)

    @cached_property
    def workbooks(self) -> DataFrame:
        """The archive of delivered xlsx files."""
        return self._read("workbooks", schemas.WORKBOOKS)

    @cached_property
    def catalog(self) -> DataFrame:
        """The test catalog, including reference ranges."""
        return self._read("test_catalog", schemas.TEST_CATALOG)

    @cached_property
    def patients(self) -> DataFrame:
        """The patient directory."""
        return self._read("patients", schemas.PATIENTS)

    @cached_property
    def prior_staged(self) -> DataFrame:
        """A snapshot of the staging table from a previous run."""
        return self._read("prior_staged", schemas.STAGED)

    @cached_property
    def corrections(self) -> DataFrame:
        """Result corrections issued by the laboratories."""
        return self._read("result_corrections", schemas.RESULT_CORRECTIONS)

    @cached_property
    def revisions(self) -> DataFrame:
        """Reference range revisions."""
        return self._read("norm_revisions", schemas.NORM_REVISIONS)

    @cached_property
    def links(self) -> DataFrame:
        """Registry links between patient records that belong to the same person."""
        return self._read("patient_links", schemas.PATIENT_LINKS)

    @cached_property
    def checked(self) -> DataFrame:
        """All raw rows with their typed results and validation errors."""
        return validate_results(self.raw)

    @cached_property
    def staged(self) -> DataFrame:
        """Typed results for the rows that passed validation."""
        return get_accepted_rows(self.checked)

    @cached_property
    def decoded(self) -> DataFrame:
        """Staged rows that match a catalog test, with their verdicts."""
        return decode_results(self.staged, self.catalog)

    @cached_property
    def abnormal(self) -> DataFrame:
        """Decoded rows with a non-null verdict."""
        return filter_abnormal(self.decoded)

    def unpacked_workbooks(self) -> str:
        """Extract the archived xlsx files to a new scratch directory and return its path."""
        folder = scratch_folder(self._spark, "workbooks")
        unpack_workbooks(self.workbooks, folder)
        return folder


class Workspace:
    """The output directory for a job's tables and exports. Defaults to a new scratch directory."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self._spark = spark
        self.root = root or scratch_folder(spark, "workspace")

    def path(self, name: str) -> str:
        """Return the path of ``name`` under the workspace root."""
        return f"{self.root}/{name}"

    def report_file(self, folder: str = "report") -> str:
        """Return the report file path, which is the same for every run."""
        return self.path(f"{folder}/{REPORT_FILE}")

    def table(self, name: str, schema: StructType | None = None) -> ParquetTable:
        """Return the named Parquet table in the workspace."""
        return ParquetTable(self._spark, self.path(name), schema)

    def quarantine(self) -> ParquetTable:
        """Return the quarantine table for rows that fail validation."""
        return self.table("quarantine", schemas.REJECTED_ROWS)

    def refusals(self) -> ParquetTable:
        """Return the table for rejected workbooks."""
        return self.table("refused_workbooks", schemas.REJECTED_WORKBOOKS)

    def untimely(self) -> ParquetTable:
        """Return the table for late-arriving, undated or future-dated streaming rows."""
        return self.table("untimely", schemas.DECODED_FULL)

    def screening_run(self, rules: Rules) -> ScreeningRun:
        """Create an end-to-end screening job that writes its tables and report to the workspace."""
        staging_table = self.table("staged", schemas.STAGED)
        decoded_table = self.table("decoded", schemas.DECODED)
        return ScreeningRun(
            self._spark, rules, staging_table, decoded_table, self.report_file()
        )
