"""Compare queries over archived workbooks with a sequential reference implementation."""

import sys
from functools import partial

import pytest

from labscreen.plans import loads_sql, reports_sql, streams, workbooks
from labscreen.vocabulary import MISSING_MARKERS
from tests.support import brute_force, clinic
from tests.support.compare import assert_matches_sql, assert_rows, rows_of
from tests.support.odd_tables import read_table, write_tables


def read_archive(data, missing_markers=MISSING_MARKERS):
    """Return the ID, file name, status and rows of each archived workbook."""
    return [
        (workbook_id, file_name, *brute_force.read_sheet_rows(content, missing_markers))
        for workbook_id, file_name, _, content in read_table(data.folder, "workbooks")
    ]


@pytest.fixture(scope="module")
def loadable(data):
    """Map (workbook ID, row number) to cell values for every row of the valid workbooks."""
    valid_workbooks = [
        (workbook_id, rows)
        for workbook_id, _, status, rows in read_archive(data)
        if status == "ok"
    ]
    return {
        (workbook_id, row_number): cells
        for workbook_id, rows in valid_workbooks
        for row_number, cells in rows.items()
    }


@pytest.fixture(scope="module")
def as_raw_results(data, loadable, tmp_path_factory):
    """Create a data directory for the reference SQL, with the loadable rows as `raw_results`."""
    tables = {
        name: read_table(data.folder, name) for name in ("test_catalog", "patients")
    }
    tables["raw_results"] = [
        clinic.line(row_id, *cells) for row_id, cells in enumerate(loadable.values())
    ]
    return write_tables(tmp_path_factory.mktemp("loadable"), tables)


@pytest.mark.parametrize(
    ("query", "missing"),
    [(workbooks.xlsx_scan, MISSING_MARKERS), (workbooks.xlsx_scan_keep_markers, [""])],
)
def test_scan_matches_reference(data, query, missing):
    expected = [
        (workbook_id, file_name, row_number, *cells)
        for workbook_id, file_name, _, rows in read_archive(data, missing)
        for row_number, cells in rows.items()
    ]
    assert_rows(data.run(query), expected)


def test_audit_matches_reference(data):
    expected = [
        (
            workbook_id,
            file_name,
            status,
            len(rows),
            sum(not brute_force.parse_result(*cells) for cells in rows.values()),
        )
        for workbook_id, file_name, status, rows in read_archive(data)
    ]
    assert_rows(data.run(workbooks.workbook_audit), expected)


@pytest.mark.parametrize(
    "query", [workbooks.stage_workbooks, streams.stream_stage_workbooks]
)
def test_staging_matches_reference(data, loadable, query):
    expected = [
        (*row_key, *brute_force.parse_result(*cells))
        for row_key, cells in loadable.items()
    ]
    assert_rows(data.run(query), expected)


def test_end_to_end_screening_matches_sql(data, as_raw_results):
    report_df = data.run(workbooks.screening_run)
    assert_matches_sql(report_df, reports_sql.ABNORMAL_REPORT, as_raw_results)


def test_split_export_preserves_rows_and_respects_row_limit(data):
    exported_df = data.run(partial(workbooks.xlsx_export_split, max_rows=20_000))
    rows = rows_of(exported_df)
    row_numbers_by_file = {}
    assert_rows([row[:-2] for row in rows], data.sql(loads_sql.DECODED_RESULTS))
    for *_, file_name, sheet_row in rows:
        row_numbers_by_file.setdefault(file_name, []).append(sheet_row)
    for row_numbers in row_numbers_by_file.values():
        assert len(row_numbers) <= 20_000 and sorted(row_numbers) == list(
            range(2, len(row_numbers) + 2)
        )
