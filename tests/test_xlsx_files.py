"""Tests for reading and exporting workbook directories. The corrupt files are synthetic."""

from datetime import datetime
from decimal import Decimal
from math import inf
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, desc, substring_index

from labscreen.operators.columns import create_literal_df
from labscreen.sources import folders, xlsx_reader, xlsx_writer
from labscreen.sources.xlsx_reader import read_xlsx
from labscreen.sources.xlsx_writer import ExportResult, read_export, write_xlsx
from tests.support.compare import assert_rows
from tests.support.failures import INJECTED_FAILURE_MESSAGE, inject_task_failure
from tests.support.workbooks import write_workbooks, exported_rows, build_workbook


def with_source_basename(df):
    return df.withColumn("source_file", substring_index("source_file", "/", -1))


def list_exported_workbooks(export: ExportResult) -> list[Path]:
    return sorted(Path(export.folder.removeprefix("file:")).rglob("*.xlsx"))


def test_reads_workbooks_recursively_and_aligns_columns_by_header(spark, tmp_path):
    write_workbooks(
        tmp_path,
        a=build_workbook((1, "HGB", 2), (), ("NA", "null", ""), (3, "NA", None)),
    )
    write_workbooks(
        tmp_path / "май 2025",
        b=build_workbook((5, 4, "GLU"), header=("VAL", "PAT_CODE", "AN_CODE")),
    )
    (tmp_path / "notes.txt").write_text("not a workbook")
    assert_rows(
        with_source_basename(read_xlsx(spark, str(tmp_path))),
        [
            ("a.xlsx", 2, "1", "HGB", "2"),
            ("a.xlsx", 5, "3", None, None),
            ("b.xlsx", 2, "4", "GLU", "5"),
        ],
    )


def test_sheet_columns_and_missing_markers_are_configurable(spark, tmp_path):
    write_workbooks(
        tmp_path, a=build_workbook(("NA", "?"), header=("Test", "No."), sheet="easy")
    )
    columns = {"test": ["Test"], "no.": ["No."]}
    df = read_xlsx(spark, f"{tmp_path}/a.xlsx", "easy", columns, missing=["?"])
    assert_rows(with_source_basename(df), [("a.xlsx", 2, "NA", None)])


def test_scan_reports_failed_files_and_reads_valid_files(spark, tmp_path):
    folder = write_workbooks(
        tmp_path,
        good=build_workbook((1, "A", 2)),
        empty=b"",
        other=build_workbook(sheet="easy"),
    )
    scan_df = xlsx_reader.scan_workbooks(xlsx_reader.read_workbook_files(spark, folder))
    assert xlsx_reader.get_readable_rows(scan_df).count() == 1
    assert_rows(
        with_source_basename(xlsx_reader.get_failed_workbooks(scan_df)).drop("detail"),
        [("empty.xlsx", "unreadable"), ("other.xlsx", "no_sheet")],
    )


def test_read_xlsx_raises_on_missing_sheet(spark, tmp_path):
    folder = write_workbooks(tmp_path, other=build_workbook(sheet="easy"))
    with pytest.raises(Exception, match="other.xlsx: No sheet is named 'hard'"):
        read_xlsx(spark, folder).select("val").count()


def test_reads_hidden_files_and_names_with_glob_characters(spark, tmp_path):
    codes_by_name = {"a": 1, "_lab7": 2, ".late": 3, "[x]*": 4}
    write_workbooks(
        tmp_path,
        **{
            name: build_workbook((code, "A", 1)) for name, code in codes_by_name.items()
        },
    )
    write_workbooks(tmp_path / "_old" / ".older", a=build_workbook((5, "A", 1)))
    assert_rows(read_xlsx(spark, str(tmp_path)).select("pat_code"), zip("12345"))


def test_stream_listing_raises_on_unsupported_file_name_encoding(
    spark, tmp_path, monkeypatch
):
    folder = write_workbooks(tmp_path, **{"выгрузка": build_workbook((1, "A", 1))})
    monkeypatch.setattr(xlsx_reader, "_FILE_NAME_ENCODING", "another")
    assert read_xlsx(spark, folder).count() == 1
    with pytest.raises(OSError, match="выгрузка.xlsx; start it with LC_ALL"):
        xlsx_reader.overlooked_workbooks(spark, folder)


def test_round_trip_preserves_values_and_types(spark, tmp_path):
    schema = "`a.b` string, fault long, x double, ok boolean, day date, t timestamp_ntz, d decimal(9,2)"
    timestamp = datetime(2025, 3, 9, 2, 30)
    rows = [
        ("NA", 2**53 + 1, inf, True, timestamp.date(), timestamp, Decimal("0.10")),
        ("", -1, 0.1, False, None, None, None),
        (None,) * 7,
    ]
    df = create_literal_df(spark, rows, schema)
    assert write_xlsx(df, str(tmp_path)).n_rows == 3
    exported_df = read_export(spark, str(tmp_path)).drop("workbook", "sheet_row")
    assert exported_df.dtypes == df.dtypes
    assert_rows(exported_df, rows)


def test_export_within_row_limit_writes_one_ordered_workbook(spark, tmp_path):
    df = spark.range(0, 50, 1, 4).orderBy(desc("id"))
    [path] = list_exported_workbooks(
        write_xlsx(df, str(tmp_path), sheet='a & "b"', max_rows=50)
    )
    assert exported_rows(path, 'a & "b"') == [
        ("id",),
        *((str(n),) for n in reversed(range(50))),
    ]


def test_export_over_row_limit_splits_into_ordered_workbooks(spark, tmp_path):
    df = spark.range(23).select((col("id") * 7 % 23).alias("n"))
    export = write_xlsx(df, str(tmp_path), max_rows=5, order_by=["n"])
    sheets = [exported_rows(path) for path in list_exported_workbooks(export)]
    assert all(sheet[0] == ("n",) and len(sheet) <= 6 for sheet in sheets)
    assert [int(n) for sheet in sheets for (n,) in sheet[1:]] == list(range(23))


def test_export_allows_duplicate_column_names(spark, tmp_path):
    [path] = list_exported_workbooks(
        write_xlsx(spark.sql("SELECT 'a' AS name, 'b' AS name"), str(tmp_path))
    )
    assert exported_rows(path) == [("name", "name"), ("a", "b")]


def test_empty_export_writes_header_only(spark, tmp_path):
    [path] = list_exported_workbooks(write_xlsx(spark.range(0), str(tmp_path)))
    assert exported_rows(path) == [("id",)]


def test_partitioned_export_separates_keys_and_splits_large_partitions(spark, tmp_path):
    labs = [*["L1"] * 12, "l1", None, "", "../x", "missing", "я" * 300]
    rows = [(lab, repr(lab)) for lab in labs]
    df = create_literal_df(spark, rows, "lab string, text string")
    paths = list_exported_workbooks(
        write_xlsx(df, str(tmp_path), max_rows=5, folder_by="lab")
    )
    assert len({path.parent for path in paths}) == len(set(labs))
    assert all(
        len(set(sheet)) == 2 and len(sheet) <= 6 for sheet in map(exported_rows, paths)
    )
    assert_rows(read_export(spark, str(tmp_path)).select("lab", "text"), rows)


def test_export_overwrites_previous_output(spark, tmp_path):
    write_xlsx(spark.range(5), str(tmp_path), max_rows=2)
    write_xlsx(spark.range(7, 8), str(tmp_path))
    assert_rows(read_export(spark, str(tmp_path)), [(7, "part-000000.xlsx", 2)])
    assert [exported_rows(path) for path in tmp_path.rglob("*")] == [[("id",), ("7",)]]


def test_overwrite_removes_workbooks_from_stale_partitions(spark, tmp_path):
    for labs_df in (spark.range(3), spark.range(1, 2)):
        write_xlsx(
            labs_df.selectExpr("id AS lab", "id"), str(tmp_path), folder_by="lab"
        )
    [path] = tmp_path.rglob("*.xlsx")
    assert (path.parent.name, exported_rows(path)) == ("lab=1", [("id",), ("1",)])


def test_export_to_file_uses_exact_path_and_preserves_unrelated_files(spark, tmp_path):
    folder = write_workbooks(
        tmp_path / "public", **{"calls-2024": b"mine", "part-000001": b"mine"}
    )
    path = Path(folder, "calls.xlsx")
    unrelated_files = set(Path(folder).iterdir())
    write_xlsx(spark.range(5), str(path), max_rows=2)
    assert (
        exported_rows(path)[1] == ("0",)
        and len(list(Path(folder).glob("calls.part-*"))) >= 2
    )
    write_xlsx(spark.range(0), str(path))
    assert exported_rows(path) == [("id",)]
    assert (
        set(tmp_path.rglob("*.xlsx"))
        == set(Path(folder).iterdir())
        == unrelated_files | {path}
    )
    assert all(file.read_bytes() == b"mine" for file in unrelated_files)


def test_unordered_export_preserves_input_partitioning(spark, tmp_path):
    export = write_xlsx(
        spark.range(0, 12, 1, 2), str(tmp_path), max_rows=4, any_order=True
    )
    sheets = [
        [int(n) for (n,) in exported_rows(path)[1:]]
        for path in list_exported_workbooks(export)
    ]
    assert (export.n_rows, sheets) == (
        12,
        [[0, 1, 2, 3], [4, 5], [6, 7, 8, 9], [10, 11]],
    )


def test_failed_export_rolls_back_to_previous_output(spark, tmp_path, monkeypatch):
    write_xlsx(spark.range(1), str(tmp_path))
    files_before = {path: path.read_bytes() for path in tmp_path.rglob("*")}
    for any_order in (False, True):
        with pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE):
            write_xlsx(
                inject_task_failure(spark.range(9)), str(tmp_path), any_order=any_order
            )

    def fail_after_partial_commit(
        moves, source, target, original_move_files=folders.move_files
    ):
        original_move_files(
            moves.limit(1) if "drafts" in source else moves, source, target
        )
        if "drafts" in source:
            raise OSError(INJECTED_FAILURE_MESSAGE)

    monkeypatch.setattr(folders, "move_files", fail_after_partial_commit)
    with pytest.raises(OSError, match=INJECTED_FAILURE_MESSAGE):
        write_xlsx(spark.range(9), str(tmp_path), max_rows=3)
    assert {path: path.read_bytes() for path in tmp_path.rglob("*")} == files_before


def test_workbooks_from_failed_task_attempts_are_discarded(
    spark, tmp_path, monkeypatch
):
    def draft_all(
        writer, batches, original_draft_all=xlsx_writer._TempWorkbookWriter.draft_all
    ):
        yield from original_draft_all(writer, batches)
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError(INJECTED_FAILURE_MESSAGE)

    monkeypatch.setattr(xlsx_writer._TempWorkbookWriter, "draft_all", draft_all)
    write_xlsx(spark.range(20), f"{tmp_path}/out", max_rows=10)
    assert_rows(
        read_export(spark, f"{tmp_path}/out").select("id"), [(n,) for n in range(20)]
    )
    assert not list(tmp_path.rglob("*.draft"))


@pytest.mark.parametrize(
    "options", [{"max_rows": 0}, {"max_rows": 2**20}, {"sheet": "a/b"}]
)
def test_export_rejects_invalid_row_limit_or_sheet_name(spark, tmp_path, options):
    with pytest.raises(ValueError):
        write_xlsx(spark.range(1), str(tmp_path), **options)
