"""Tests for incremental screening runs."""

from unittest import mock

import pytest

from labscreen import schemas
from labscreen.jobs import incremental_run
from labscreen.jobs.incremental_run import IncrementalScreening
from labscreen.operators.columns import create_literal_df
from labscreen.operators.repeats import rows_with_new_ids
from labscreen.sources.xlsx_writer import read_export
from tests.support import clinic
from tests.support.clinic import NEW_YEAR, line
from tests.support.compare import assert_rows
from tests.support.failures import stopped_at
from tests.support.sessions import physical_plan

FIRST_LINES = [
    *(
        line(row_id, patient, "HGB", "1")
        for row_id, patient in ((1, "1"), (2, "1"), (3, "2"))
    ),
    line(4, "3", "HGB", "?"),
]


@pytest.fixture
def job(spark, out):
    return IncrementalScreening(spark, out.root)


@pytest.fixture
def run(spark, job):
    def run_job(rows, messages):
        corrections = [(*message, NEW_YEAR) for message in messages]
        corrections_df = create_literal_df(
            spark, corrections, schemas.RESULT_CORRECTIONS
        )
        job.run(
            clinic.raw(spark, rows),
            corrections_df,
            clinic.catalog(spark),
            clinic.patients(spark),
        )
        return sorted((row.row_id, row.pat_code) for row in job.lines.read().collect())

    return run_job


def test_corrections_add_and_remove_report_rows_after_interrupted_run(spark, job, run):
    early = (1, 5, "set", "3", "XXX", "1")
    invalid = (2, 1, "erase", None, None, None)
    assert run(FIRST_LINES, [early, invalid]) == [(1, 1), (2, 1)]
    initial_files = set(job.decoded.table.read().inputFiles())

    rows = [*FIRST_LINES, line(5, "3", "HGB", "1"), line(6, "3", "HGB", "1")]
    messages = [early, invalid, *[(3, 2, "set", "2", "GLU", "1")] * 2]
    with stopped_at("taken", published=False):
        run(rows[:-1], messages)
    for _ in range(2):
        assert run(rows, messages) == [(2, 2), (3, 2)]

    assert initial_files <= set(job.decoded.table.read().inputFiles())
    assert_rows(job.staged.read().select("row_id"), zip([1, 2, 3, 5, 6]))
    assert_rows(job.decoded.read().select("row_id"), zip([1, 2, 3, 6]))
    assert (job.quarantine.read().count(), job.invalid.read().count()) == (1, 1)
    exported_df = read_export(spark, job.report_path).select("workbook", "test_name")
    assert_rows(
        exported_df, [("report.xlsx", "Glucose"), ("report.xlsx", "Haemoglobin")]
    )


def test_id_lookup_skips_empty_ledger_and_pushes_down_key_filter(run):
    rows = [*FIRST_LINES, FIRST_LINES[0], (None, *FIRST_LINES[2][1:])]
    with mock.patch.object(
        incremental_run, "rows_with_new_ids", wraps=rows_with_new_ids
    ) as lookup_spy:
        assert run(rows, []) == [(1, 1), (1, 1), (2, 1)]
        lookup_spy.assert_not_called()
        assert run(rows, []) == [(1, 1), (1, 1), (2, 1)]
    assert lookup_spy.call_count == 2
    for _, existing_df, key in (call.args for call in lookup_spy.call_args_list):
        assert f"PushedFilters: [IsNotNull({key})]" in physical_plan(existing_df)


def test_abnormal_results_use_separate_files_replaced_on_restart(job, run):
    normal_rows = [line(5, "1", "HGB", "130"), line(6, "1", "HGB", None)]
    with stopped_at("decoded", published=True):
        run([*FIRST_LINES, *normal_rows], [])
    assert run([], []) == [] and job.decoded.read().isEmpty()

    mixed_rows = [line(n, "1", "HGB", ("1", "130", None)[n % 3]) for n in range(24)]
    assert run(mixed_rows, []) == [(n, 1) for n in range(0, 24, 3)]
    stored_df = job.decoded.table.read().selectExpr(
        "input_file_name() AS file", "isnull(verdict)"
    )
    assert stored_df.count() == len(mixed_rows)
    assert stored_df.distinct().count() == stored_df.select("file").distinct().count()


def test_finds_interleaved_new_ids_and_skips_unchanged_blocks(cluster):
    def make_ids_df(*values):
        return create_literal_df(cluster, zip(values), "id long")

    base_df = cluster.range(0, 400_000, 2)
    existing_df = base_df.union(make_ids_df(-(2**63), 131_073))
    incoming_df = base_df.union(make_ids_df(131_075, 2**63 - 1))
    new_df = rows_with_new_ids(incoming_df, existing_df, "id")
    assert_rows(new_df, [(131_075,), (2**63 - 1,)])
    assert ">= 131072" in physical_plan(new_df)
    assert_rows(rows_with_new_ids(make_ids_df(-1, 4, 4), existing_df, "id"), [(-1,)])
    assert rows_with_new_ids(base_df, base_df, "id").isEmpty()
