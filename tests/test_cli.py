"""Tests for the CLI commands, run in the shared test Spark session."""

import json
from pathlib import Path

import pytest
from labscreen.cli import main
from labscreen.plans.index import discover_queries
from tests.support import clinic
from tests.support.odd_tables import write_tables
from tests.support.workbooks import write_workbooks, exported_rows, build_workbook


@pytest.fixture
def inbox(tmp_path):
    return write_workbooks(tmp_path / "inbox", results=build_workbook(*clinic.SHEET))


def read_printed_report(capsys, sheet="report"):
    summary = json.loads(capsys.readouterr().out)
    [path] = Path(summary["report_folder"].removeprefix("file:")).glob("*.xlsx")
    return exported_rows(path, sheet)


def test_watch(out, inbox):
    for _ in range(2):
        main(["watch", inbox, f"--output={out.root}"])
    assert out.table("staged").read().count() == len(clinic.SHEET)


def test_query(spark, odd_dir, tmp_path):
    main(
        [
            "query",
            "screening_funnel",
            f"--data={odd_dir}",
            f"--parquet={tmp_path}/funnel",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/funnel").count() == 6


@pytest.mark.parametrize(
    ("name", "table"),
    [("stage_results", "staged_results"), ("stage_new_files", "staged_by_load")],
)
def test_query_rerun_does_not_duplicate_output(out, tmp_path, name, table):
    rows = [
        clinic.line(n, *cells, file=f"{n // 3}.xlsx")
        for n, cells in enumerate(clinic.SHEET)
    ]
    for input_rows in (rows[:3], rows):
        data_dir = write_tables(tmp_path, {"raw_results": input_rows})
        main(["query", name, f"--data={data_dir}", f"--output={out.root}"])
        assert out.table(table).read().count() == len(input_rows)


def test_read_only_query_rejects_output_option(odd_dir, out):
    with pytest.raises(SystemExit, match="no outputs"):
        main(["query", "flagged_patients", f"--data={odd_dir}", f"--output={out.root}"])


def test_list_prints_one_line_description_per_query(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(discover_queries())
    assert all(line.endswith(".") for line in lines)
