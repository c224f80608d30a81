"""End-to-end tests for the screening job: phase order, error handling and restarts."""

from dataclasses import replace

import pytest
from pyspark.errors import AnalysisException

from labscreen import schemas
from labscreen.jobs.rules import SparkSqlRules, StandardRules
from labscreen.sources.xlsx_writer import read_export
from tests.support import clinic
from tests.support.compare import assert_rows
from tests.support.failures import stopped_at
from tests.support.workbooks import write_workbooks, build_workbook


@pytest.fixture
def run(spark, out):
    return out.screening_run(
        StandardRules(clinic.catalog(spark), clinic.patients(spark))
    )


def assert_outputs_match_clinic(run):
    report_df = read_export(run.spark, run.report_path)
    assert_rows(report_df.select(*schemas.REPORT.names), clinic.REPORT)
    for table, build_expected in (
        (run.staging, clinic.staged),
        (run.decoded, clinic.decoded),
    ):
        assert_rows(
            table.read(),
            build_expected(run.spark).select(*table.read().columns).collect(),
        )


def test_rerun_is_idempotent(run, out, tmp_path):
    inbox = write_workbooks(
        tmp_path / "in",
        a=build_workbook(*clinic.SHEET[:1]),
        b=build_workbook(*clinic.SHEET[1:]),
    )
    first, second = (run.from_workbooks(inbox, out.refusals()) for _ in range(2))
    assert (first.staged.deleted, first.staged.inserted, first.decoded.inserted) == (
        0,
        24,
        23,
    )
    assert (second.staged.deleted, second.decoded.deleted, second.report_rows) == (
        24,
        23,
        8,
    )
    assert_outputs_match_clinic(run)


def test_failed_phase_aborts_run_before_downstream_writes(spark, run, out):
    lookups = clinic.catalog(spark), clinic.patients(spark)
    failing_run = replace(
        run, rules=SparkSqlRules(*lookups, "SELECT fone FROM patients", "SELECT 1")
    )
    with pytest.raises(AnalysisException, match="fone"):
        failing_run.from_rows(clinic.raw(spark), out.quarantine())
    assert run.staging.parts() and not run.decoded.parts()


def test_missing_input_directory_does_not_truncate_tables(spark, run, out):
    run.staging.replace(clinic.staged(spark))
    with pytest.raises(FileNotFoundError, match="mistyped"):
        run.from_workbooks(out.path("mistyped"), out.refusals())
    assert run.staging.read().count() == 24


@pytest.mark.parametrize("published", [False, True], ids=["before", "after"])
def test_run_resumes_after_failure_at_each_output(spark, run, out, published):
    run = replace(run, journal_path=out.path("journal"))
    raw_df = clinic.raw(spark)
    for output in ("staged", "report", "decoded"):
        with stopped_at(output, published):
            run.from_rows(raw_df, out.quarantine())
    # The journal already marks staging as complete, so the input is not read again.
    summary = run.from_rows(raw_df.limit(0), out.quarantine())
    assert (summary.staged.inserted, summary.report_rows, summary.decoded.inserted) == (
        24,
        8,
        23,
    )
    assert_outputs_match_clinic(run)
