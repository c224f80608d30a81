"""Tests for staging table loads and monthly partitions. Malformed cells and files are synthetic."""

import pytest

from labscreen import schemas
from labscreen.errors import (
    MissingColumnError,
    RejectedWorkbookError,
    RejectedCellError,
)
from labscreen.jobs import staging
from tests.support import clinic
from tests.support.clinic import line
from tests.support.compare import assert_rows
from tests.support.failures import stopped_at
from tests.support.workbooks import write_workbooks, build_workbook

MONDAY = [
    line(1, "1", "HGB", "170", file="mon"),
    line(2, " 2", "NA", "1,5", file="mon"),
]
TUESDAY = [
    line(3, "3", "HBS", "+", file="tue"),
    line(4, None, "HGB", "1", file="all bad"),
]
EXISTING_ROWS = [(9, "GLU", 1.0, None)]


@pytest.fixture
def table(spark, out):
    seeded_table = out.table("staged", schemas.STAGED)
    seeded_table.replace(clinic.staged(spark, [line(9, "9", "GLU", "1")]))
    return seeded_table


@pytest.fixture
def inbox(tmp_path):
    return write_workbooks(
        tmp_path / "inbox",
        sound=build_workbook((1, "HGB", 170), ("2.5", "HBS", "Отр")),
        spoilt=build_workbook((3, "HGB", 170), (4, "HGB", "<5"), (None, "HGB", 1)),
        broken=b"PK",
    )


def test_rejected_rows_are_quarantined_unchanged(spark, out, table):
    for _ in range(2):
        load_result = staging.stage_results(
            clinic.raw(spark, MONDAY), table, out.quarantine()
        )
        assert (load_result.deleted, load_result.inserted) == (1, 1)
    assert_rows(table.read(), [(1, "HGB", 170.0, None)])
    assert_rows(out.quarantine().read(), [(*MONDAY[1], None, "not_a_number")])


def test_missing_column_aborts_load_before_any_write(spark, out, table):
    with pytest.raises(MissingColumnError, match="an_code"):
        staging.stage_results(
            clinic.raw(spark).drop("an_code"), table, out.quarantine()
        )
    assert_rows(table.read(), EXISTING_ROWS)
    assert not out.quarantine().parts()


def test_strict_load_reports_invalid_cell_and_preserves_existing_rows(spark, table):
    with pytest.raises(
        RejectedCellError, match="val '1,5' .* source_file mon, sheet_row 3"
    ):
        staging.stage_strictly(clinic.raw(spark, MONDAY), table)
    assert_rows(table.read(), EXISTING_ROWS)


def test_invalid_workbook_is_rejected_entirely_with_reason(spark, out, table, inbox):
    load_result = staging.stage_workbooks(spark, inbox, table, out.refusals())
    assert (load_result.deleted, load_result.inserted) == (1, 2)
    assert_rows(table.read(), [(1, "HGB", 170.0, None), (2, "HBS", None, "N")])
    assert_rows(
        out.refusals().read(),
        [
            (
                f"file:{inbox}/spoilt.xlsx",
                "bad_cells",
                "Row 3: val '<5' is not_a_number",
            ),
            (
                f"file:{inbox}/broken.xlsx",
                "unreadable",
                "BadZipFile: File is not a zip file",
            ),
        ],
    )


def test_strict_load_fails_on_rejected_or_missing_workbooks(spark, out, table, inbox):
    with pytest.raises(RejectedWorkbookError, match="2 refused"):
        staging.stage_workbooks(spark, inbox, table, out.refusals(), strict=True)
    with pytest.raises(FileNotFoundError, match="no xlsx file"):
        staging.stage_workbooks(spark, out.root, table, out.refusals(), strict=True)
    assert_rows(table.read(), EXISTING_ROWS)


@pytest.mark.parametrize("stopped_after", ["quarantine", "incremental"])
def test_interrupted_incremental_load_does_not_duplicate_rows(
    spark, out, stopped_after
):
    table = out.table("incremental", schemas.STAGED_BY_LOAD)
    ledger = out.table("ledger", schemas.LOADED_FILES)

    def load(rows):
        return staging.stage_new_files(
            clinic.raw(spark, rows), table, out.quarantine(), ledger
        )

    load(MONDAY)
    initial_files = set(table.read().inputFiles())
    with stopped_at(stopped_after, published=True):
        load(MONDAY + TUESDAY)
    assert load(MONDAY + TUESDAY).inserted == 1
    assert load(MONDAY + TUESDAY).inserted == 0

    assert_rows(table.read().select("row_id", "load_no"), [(1, 1), (3, 2)])
    assert_rows(out.quarantine().read().select("row_id"), [(2,), (4,)])
    assert_rows(ledger.read(), [("mon", 1), ("tue", 2), ("all bad", 2)])
    assert initial_files <= set(table.read().inputFiles())

    ledger.replace(ledger.read())
    load([line(5, "5", "HGB", "1", file="wed")])
    assert_rows(table.read().select("row_id"), [(1,), (3,), (5,)])
