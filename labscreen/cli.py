"""Command-line interface. Run ``labscreen --help``, or spark-submit ``labscreen/__main__.py``."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from dataclasses import asdict, replace
from functools import partial

from pyspark.sql import SparkSession

from labscreen import schemas
from labscreen.jobs.rules import DatabaseSqlRules, SparkSqlRules, StandardRules
from labscreen.jobs.screening_run import ScreeningRun
from labscreen.operators.screening import MIN_ABNORMAL
from labscreen.plans.context import Workspace
from labscreen.plans.index import discover_queries
from labscreen.session import build_session
from labscreen.sources import files
from labscreen.sources.jdbc import Database, DatabaseTable
from labscreen.sources.scratch import scratch_scope
from labscreen.sources.sql_files import SQL_FILE_ENCODING, read_statement
from labscreen.sources.xlsx_writer import write_xlsx
from labscreen.streaming.batches import StreamSettings, await_termination
from labscreen.streaming.loading import stage_workbook_stream
from labscreen.vocabulary import REPORT_SHEET, RESULT_SHEET


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand. Exceptions propagate, so a failure exits with a non-zero status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("labscreen").setLevel(logging.INFO)
    with scratch_scope():
        options.command(options)


def _run(options: argparse.Namespace) -> None:
    """Stage xlsx files, export the report and replace the decoded table, all in one folder."""
    spark = build_session()
    lookup_dfs = spark.read.parquet(options.catalog), spark.read.parquet(
        options.patients
    )
    if options.sql_files:
        rules = SparkSqlRules(*lookup_dfs, *_read_sql_statements(spark, options))
    else:
        rules = StandardRules(*lookup_dfs, options.min_abnormal, options.distinct_tests)
    _run_and_print_summary(
        Workspace(spark, options.output).screening_run(rules), options
    )


def _run_database(options: argparse.Namespace) -> None:
    """The same job with both tables in a SQL database, which also runs the two SQL files."""
    spark = build_session()
    database = Database(**json.loads(files.read_bytes(spark, options.connection)))
    run = ScreeningRun(
        spark,
        DatabaseSqlRules(
            *_read_sql_statements(spark, options), options.split_report_by
        ),
        staging=DatabaseTable(spark, database, options.staging_table),
        decoded=DatabaseTable(spark, database, options.decoded_table),
        report_path=Workspace(spark, options.output).report_file(),
    )
    _run_and_print_summary(run, options)


def _watch(options: argparse.Namespace) -> None:
    """Add each xlsx file that arrives in a folder to a staging table, exactly once."""
    spark = build_session()
    workspace = Workspace(spark, options.output)
    tables = workspace.table("staged", schemas.STAGED_BY_LOCATION), workspace.refusals()
    settings = StreamSettings(workspace.path("checkpoint"), options.interval)
    await_termination(
        stage_workbook_stream(
            spark, options.workbooks, *tables, settings, options.sheet
        )
    )


def _query(options: argparse.Namespace) -> None:
    """Run a ready-made query over a folder of tables, and show or save its result."""
    query = discover_queries()[options.name]
    if options.output:
        if "output" not in inspect.signature(query).parameters:
            raise SystemExit(
                f"{options.name} has no outputs to keep; use --parquet or --xlsx"
            )
        query = partial(query, output=options.output)
    result_df = query(build_session(), options.data)
    if options.parquet:
        result_df.write.parquet(options.parquet)
    elif options.xlsx:
        print(write_xlsx(result_df, options.xlsx).folder)
    else:
        result_df.show()


def _list(options: argparse.Namespace) -> None:
    """List the ready-made queries."""
    for name, query in discover_queries().items():
        print(f"{name:32}{query.__doc__.splitlines()[0]}")


def _read_sql_statements(spark: SparkSession, options: argparse.Namespace) -> list[str]:
    return [
        read_statement(spark, path, options.sql_encoding) for path in options.sql_files
    ]


def _run_and_print_summary(run: ScreeningRun, options: argparse.Namespace) -> None:
    run = replace(run, report_sheet=options.report_sheet, journal_path=options.journal)
    rejections = Workspace(run.spark, options.output).refusals()
    summary = run.from_workbooks(
        options.workbooks, rejections, options.sheet, options.strict
    )
    print(json.dumps(asdict(summary)))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "labscreen", description="Screening of laboratory results."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        help_text = handler.__doc__
        subparser = subparsers.add_parser(
            name, help=help_text, description=help_text, parents=parents
        )
        subparser.set_defaults(command=handler)
        return subparser

    run_parser = add_command("run", _run, _build_run_parser())
    run_parser.add_argument(
        "--catalog", required=True, help="Parquet table of tests and their norms"
    )
    run_parser.add_argument(
        "--patients", required=True, help="Parquet table of names and phones"
    )
    run_parser.add_argument(
        "--min-abnormal", type=int, default=MIN_ABNORMAL, help="results that flag one"
    )
    run_parser.add_argument(
        "--distinct-tests", action="store_true", help="count tests and not results"
    )
    run_parser.add_argument(
        "--sql-files",
        nargs=2,
        metavar=("REPORT", "DECODED"),
        help="queries to use instead",
    )

    db_parser = add_command("run-database", _run_database, _build_run_parser())
    db_parser.add_argument(
        "--connection", required=True, help="JSON file with url and properties"
    )
    db_parser.add_argument("--staging-table", required=True)
    db_parser.add_argument("--decoded-table", required=True)
    db_parser.add_argument(
        "--sql-files", required=True, nargs=2, metavar=("SELECT", "INSERT")
    )
    db_parser.add_argument(
        "--split-report-by", help="a column by which to read it in parallel"
    )

    watch_parser = add_command("watch", _watch, _build_workbook_parser())
    watch_parser.add_argument(
        "--interval", help="such as '5 minutes'; by default, catch up and stop"
    )

    query_parser = add_command("query", _query)
    query_parser.add_argument("name", choices=discover_queries(), metavar="name")
    query_parser.add_argument("--data", required=True, help="folder of <table>.parquet")
    query_parser.add_argument(
        "--output", help="folder for the tables and exports that it writes"
    )
    destination_group = query_parser.add_mutually_exclusive_group()
    destination_group.add_argument("--parquet", help="new folder to save the result in")
    destination_group.add_argument(
        "--xlsx", help="workbook or folder to export the result to"
    )

    add_command("list", _list)
    return parser


def _build_workbook_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument("workbooks", help="where the xlsx files are")
    parser.add_argument(
        "--sheet", default=RESULT_SHEET, help="the sheet that holds the results"
    )
    parser.add_argument("--output", required=True, help="folder for tables and exports")
    return parser


def _build_run_parser() -> argparse.ArgumentParser:
    parser = _build_workbook_parser()
    parser.add_argument(
        "--strict", action="store_true", help="fail if any file is refused"
    )
    parser.add_argument(
        "--journal", help="a folder for this run, from which it can be resumed"
    )
    parser.add_argument("--report-sheet", default=REPORT_SHEET)
    parser.add_argument("--sql-encoding", default=SQL_FILE_ENCODING)
    return parser
