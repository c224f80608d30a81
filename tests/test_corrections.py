"""Tests for merging corrections into the stored staging table."""

from datetime import datetime

import pytest

from labscreen import schemas
from labscreen.jobs.corrections import CorrectableTable
from labscreen.operators.columns import create_literal_df
from tests.support import clinic
from tests.support.compare import assert_rows
from tests.support.failures import stopped_at

UNCHANGED_ROWS = {row_id: (row_id, 1.0, None) for row_id in range(1, 7)}


def make_correction(correction_id, row_id, kind, val=None, day=1):
    cells = (None, None, None) if kind == "withdraw" else ("1", "HGB", val)
    return correction_id, row_id, kind, *cells, datetime(2025, 1, day)


@pytest.fixture
def table(spark, tmp_path):
    table = CorrectableTable(spark, str(tmp_path))
    rows = [clinic.line(row_id, "1", "HGB", "1") for row_id in UNCHANGED_ROWS]
    table.replace(clinic.staged(spark, rows))
    return table


@pytest.fixture
def merge(spark, table):
    return lambda *corrections: table.merge(
        create_literal_df(spark, corrections, schemas.RESULT_CORRECTIONS)
    )


def assert_changed(table, changes):
    expected = filter(None, (UNCHANGED_ROWS | changes).values())
    assert_rows(table.read().select("row_id", "val", "correction_id"), expected)


def test_merge_upserts_deletes_and_quarantines_idempotently(table, merge):
    corrections = [
        *(
            make_correction(1, 1, "set", "5"),
            make_correction(2, 1, "set", None),
            make_correction(3, 99, "set", "7"),
        ),
        *(make_correction(4, 2, "withdraw"), make_correction(5, -99, "withdraw")),
        *(make_correction(6, 1, "set", "1,5", day=9), make_correction(7, 3, "Set", "5"))
        * 2,
    ]
    merge(*corrections)
    merge(*corrections)
    assert_changed(table, {1: (1, None, 2), 2: None, 99: (99, 7.0, 3)})
    assert_rows(
        table.quarantine.read().select("correction_id", "val", "reason"),
        [(6, "1,5", "val_not_a_number"), (7, "5", "unknown_kind")],
    )


def test_merge_ignores_stale_corrections_and_applies_newer_ones(table, merge):
    merge(
        make_correction(1, 1, "withdraw", day=5),
        make_correction(2, 2, "withdraw", day=5),
    )
    merge(
        make_correction(3, 1, "set", "8", day=4),
        make_correction(4, 2, "set", "9", day=6),
    )
    assert_changed(table, {1: None, 2: (2, 9.0, 4)})


def test_merge_writes_only_deltas_without_rewriting_files(table, merge):
    backing_table = table.versions.table
    files = set(backing_table.read().inputFiles())
    parts = backing_table.parts()
    merge(*(make_correction(n, n % 50, "set", "5") for n in range(100)))
    assert files < set(backing_table.read().inputFiles())
    assert backing_table.read(backing_table.parts() - parts).count() == 50


@pytest.mark.parametrize("max_share, n_parts", [(0.9, 2), (0.1, 1)])
def test_compaction_preserves_rows_and_tombstones(table, merge, max_share, n_parts):
    merge(make_correction(1, 1, "withdraw", day=5), make_correction(2, 2, "set", "7"))
    merge(make_correction(3, 2, "set", "8", day=5))
    table.versions.tidy(max_deltas=1, max_share=max_share)
    assert len(table.versions.table.parts()) == n_parts
    merge(
        make_correction(4, 1, "set", "9", day=4),
        make_correction(5, 2, "withdraw", day=4),
    )
    assert_changed(table, {1: None, 2: (2, 8.0, 3)})


def test_compacted_correction_applies_to_late_arriving_row(spark, table, merge):
    merge(make_correction(1, 9, "withdraw"))
    table.versions.tidy(max_deltas=0, max_share=0)
    table.append(clinic.staged(spark, [clinic.line(9, "1", "HGB", "1")]))
    assert_changed(table, {})


def test_failed_merge_leaves_table_unchanged(table, merge):
    with stopped_at("rows", published=False):
        merge(make_correction(1, 1, "withdraw"), make_correction(2, 6, "withdraw"))
    assert_changed(table, {})
