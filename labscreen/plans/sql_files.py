"""Jobs defined by the editable SQL files under ``statements``."""

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from labscreen import schemas
from labscreen.jobs.publishing import persist_decoded
from labscreen.jobs.rules import SparkSqlRules
from labscreen.plans.context import Inputs, Workspace
from labscreen.sources import sql_files
from labscreen.sources.xlsx_writer import read_export

_STATEMENTS_DIR = f"file:{Path(__file__).resolve().parent.as_posix()}/statements"
REPORT_FILE = f"{_STATEMENTS_DIR}/abnormal_report.sql"
DECODE_FILE = f"{_STATEMENTS_DIR}/decoded_results.sql"


def sql_file_query(
    spark: SparkSession, data_dir: str, path: str = REPORT_FILE
) -> DataFrame:
    """Run a SQL file (the abnormal report by default) against the prior load and lookup tables."""
    data = Inputs(spark, data_dir)
    return sql_files.run_sql_file(
        spark, path, {**_get_input_views(data), "patients": data.patients}
    )


def insert_from_query(
    spark: SparkSession, data_dir: str, path: str = DECODE_FILE
) -> DataFrame:
    """Populate the decoded table, then append the result of a SQL file.

    The default query decodes the prior load.
    """
    query = sql_files.read_statement(spark, path)
    data = Inputs(spark, data_dir)
    table = Workspace(spark).table("decoded", schemas.DECODED)
    persist_decoded(data.staged, data.catalog, table)
    sql_files.insert_from_query(spark, table, query, _get_input_views(data))
    return table.read()


def screening_run_sql_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the full pipeline using SQL files for both outputs, and read back the exported report."""
    data = Inputs(spark, data_dir)
    workspace = Workspace(spark, output)
    queries = (
        sql_files.read_statement(spark, path) for path in (REPORT_FILE, DECODE_FILE)
    )
    run = workspace.screening_run(SparkSqlRules(data.catalog, data.patients, *queries))
    run.from_rows(data.raw, workspace.quarantine())
    return read_export(spark, run.report_path).select(*schemas.REPORT.names)


def _get_input_views(data: Inputs) -> dict[str, DataFrame]:
    return {"staged_results": data.prior_staged, "test_catalog": data.catalog}
