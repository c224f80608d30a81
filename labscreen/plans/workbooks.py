"""Jobs that read, validate, load and export xlsx files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from labscreen import schemas
from labscreen.jobs import staging
from labscreen.jobs.rules import StandardRules
from labscreen.operators.cleaning import validate_results
from labscreen.operators.skew import lookup_join
from labscreen.operators.workbooks import audit_workbooks
from labscreen.plans.context import Inputs, Workspace
from labscreen.sources import xlsx_reader
from labscreen.sources.archive import with_workbook_id
from labscreen.sources.scratch import materialize
from labscreen.sources.xlsx_writer import DEFAULT_MAX_ROWS, read_export, write_xlsx
from labscreen.vocabulary import MISSING_MARKERS, RESULT_HEADERS


def xlsx_scan(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    missing: Sequence[str] = MISSING_MARKERS,
) -> DataFrame:
    """Read each workbook's result sheet as strings, recording unreadable files separately."""
    data = Inputs(spark, data_dir)
    files_df = xlsx_reader.list_workbooks(spark, data.unpacked_workbooks())
    scan_df = materialize(xlsx_reader.scan_workbooks(files_df, missing=missing))
    Workspace(spark, output).refusals().replace(
        xlsx_reader.get_failed_workbooks(scan_df)
    )
    readable_df = with_workbook_id(xlsx_reader.get_readable_rows(scan_df))
    file_names_df = data.workbooks.select("workbook_id", "file_name")
    joined_df = lookup_join(readable_df, file_names_df, "workbook_id")
    return joined_df.select("workbook_id", "file_name", "sheet_row", *RESULT_HEADERS)


def xlsx_scan_keep_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``xlsx_scan`` but preserve missing-value markers such as NA, which is also a test code."""
    return xlsx_scan(spark, data_dir, missing=("",))


def workbook_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each archived workbook's status, row count and rejected row count in a dry run."""
    key_columns = ["workbook_id", "file_name"]
    archive_df = Inputs(spark, data_dir).workbooks.select(
        *key_columns, col("file_bytes").alias("content")
    )
    return audit_workbooks(
        validate_results(xlsx_reader.scan_workbooks(archive_df)), *key_columns
    ).drop("detail")


def stage_workbooks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Overwrite the staging table with rows from valid workbooks, and record rejected workbooks.

    The archive is first unpacked into a directory to match how laboratories deliver files.
    """
    input_dir = Inputs(spark, data_dir).unpacked_workbooks()
    workspace = Workspace(spark, output)
    table = workspace.table("staged_workbooks", schemas.STAGED_BY_LOCATION)
    staging.stage_workbooks(spark, input_dir, table, workspace.refusals())
    return with_workbook_id(table.read())


def screening_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the full pipeline: load both tables from xlsx, export the report and read it back."""
    data = Inputs(spark, data_dir)
    workspace = Workspace(spark, output)
    run = workspace.screening_run(StandardRules(data.catalog, data.patients))
    run.from_workbooks(data.unpacked_workbooks(), workspace.refusals())
    return read_export(spark, run.report_path).select(*schemas.REPORT.names)


def xlsx_export_split(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_rows: int = DEFAULT_MAX_ROWS,
) -> DataFrame:
    """Export all decoded results to workbooks of at most ``max_rows`` rows, and read them back."""
    data = Inputs(spark, data_dir)
    path = Workspace(spark, output).path("decoded_workbooks")
    decoded_df = data.decoded.select(*schemas.DECODED_BY_ID.names)
    write_xlsx(decoded_df, path, max_rows=max_rows, any_order=True)
    return read_export(spark, path)
