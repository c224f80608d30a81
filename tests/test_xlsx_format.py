"""Tests for the xlsx format using hand-written XML. The corrupt files are synthetic."""

import io
import zipfile
from unittest import mock

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from labscreen.sources import xlsx_format
from labscreen.sources.xlsx_format import SheetWriter, WorkbookError, read_sheet
from labscreen.vocabulary import RESULT_HEADERS
from tests.support.workbooks import (
    HEADER,
    MAIN_NS,
    build_xlsx_package,
    read_workbook,
    build_rows_xml,
    build_sheet_xml,
    build_workbook,
)

deterministic_settings = settings(
    deadline=None, derandomize=True, database=None, max_examples=300
)


def read(content):
    return read_sheet(content, "hard", RESULT_HEADERS)


def build_workbook_with_header(rows_xml: str, shared_strings=None) -> bytes:
    return build_xlsx_package(
        {"hard": build_sheet_xml(build_rows_xml([HEADER]) + rows_xml)}, shared_strings
    )


def write_workbook_bytes(**columns) -> bytes:
    buffer = io.BytesIO()
    with SheetWriter(buffer, "report", list(columns)) as writer:
        writer.append(list(columns.values()))
    return buffer.getvalue()


@pytest.mark.parametrize(
    ("cell", "text"),
    [
        ("<c><v>1.50E+3</v></c>", "1.50E+3"),
        ('<c t="n" s="4"><v>9007199254740993</v></c>', "9007199254740993"),
        ('<c t="s"><v>1</v></c>', " a &b "),
        ('<c t="s"><v>2</v></c>', "rich"),
        ('<c t="s"><v>0</v></c>', ""),
        (
            '<c t="inlineStr"><is><r><rPr><b/></rPr><t>1</t></r><r><t>.5</t></r></is></c>',
            "1.5",
        ),
        ('<c t="inlineStr"><is><t><![CDATA[<5]]></t></is></c>', "<5"),
        (
            '<c t="inlineStr"><is><t>a_x000D__x005F_x0041__xD83D__xDE00_</t></is></c>',
            "a\r_x0041_😀",
        ),
        ('<c t="b"><v>1</v></c>', "TRUE"),
        ('<c t="b"><v>0</v></c>', "FALSE"),
        ("<c><f>2*3</f><v>6</v></c>", "6"),
        ('<c t="str"><f>TRIM(A1)</f><v>text</v></c>', "text"),
        ("<c><f>2*3</f></c>", None),
        ('<c t="e"><v>#DIV/0!</v></c>', None),
        ('<c s="3"/>', None),
    ],
)
def test_parses_each_cell_type(cell, text):
    shared_strings = (
        '<si><t/></si><si><t xml:space="preserve"> a &amp;b </t></si>'
        "<si><r><t>ri</t></r><r><t>ch</t></r><rPh><t>hint</t></rPh></si>"
    )
    assert read(build_workbook_with_header(f"<row>{cell}</row>", shared_strings)) == [
        [2, text, None, None]
    ]


def test_sparse_rows_and_cells_keep_their_positions():
    rows_xml = '<row r="5"><c r="B5"><v>1</v></c><c><v>2</v></c><c r="AA5"><v>3</v></c></row><row/>'
    assert read(build_workbook_with_header(rows_xml)) == [
        [5, None, "1", "2"],
        [6, None, None, None],
    ]


def test_selects_sheet_by_name_and_columns_by_leftmost_matching_header():
    target_rows = [
        ("note", "VAL", "Анализ", "Значение", "PAT_CODE"),
        ("x", 5, "GLU", 6, 7),
    ]
    sheets = {"easy": [HEADER, (1, "HGB", 2)], "hard": target_rows}
    content = build_xlsx_package(
        {name: build_sheet_xml(build_rows_xml(rows)) for name, rows in sheets.items()}
    )
    assert read(content) == [[2, "7", "GLU", "5"]]


def test_parses_xml_with_namespace_prefixes_and_indentation():
    cells_xml = "".join(f'\n <x:c t="str"><x:v>{title}</x:v></x:c>' for title in HEADER)
    rows_xml = (
        f"<x:row>{cells_xml}</x:row><!-- note --><x:row><x:c><x:v>4</x:v></x:c></x:row>"
    )
    sheet_xml = f'<x:worksheet xmlns:x="{MAIN_NS}"><x:sheetData>{rows_xml}</x:sheetData></x:worksheet>'
    assert read(build_xlsx_package({"hard": sheet_xml})) == [[2, "4", None, None]]


def test_reads_all_rows_of_large_sheet():
    rows = [(number, "HGB", f"text {number}") for number in range(5000)]
    assert read(build_workbook(*rows)) == [
        [n + 2, str(n), an_code, text] for n, an_code, text in rows
    ]


@pytest.mark.parametrize(
    ("content", "status"),
    [
        (None, "unreadable"),
        (b"pat_code;an_code;val", "unreadable"),
        (build_workbook((1, "HGB", 2))[:-10], "unreadable"),
        (build_workbook_with_header("<row><c><v>1</v></row>"), "unreadable"),
        (
            build_workbook_with_header('<row><c t="s"><v>3</v></c></row>', "<si/>"),
            "unreadable",
        ),
        (build_workbook_with_header('<row r="99999999999"/>'), "unreadable"),
        (build_workbook(sheet="Hard"), "no_sheet"),
        (
            build_workbook(header=("Код пациента", "Анализ", "Значение ")),
            "missing_header",
        ),
        (build_workbook(HEADER, header=()), "missing_header"),
        (build_xlsx_package({"hard": build_sheet_xml("")}), "missing_header"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_invalid_workbook_raises_with_expected_status(content, status):
    with pytest.raises(WorkbookError) as exc_info:
        read(content)
    assert exc_info.value.status == status


@deterministic_settings
@given(st.data())
def test_corrupt_file_returns_original_rows_or_raises_unreadable(data):
    content = bytearray(build_workbook((1, "HGB", 2)))
    for offset in data.draw(
        st.lists(st.integers(0, len(content) - 1), min_size=1, max_size=3)
    ):
        content[offset] = data.draw(st.integers(0, 255))
    try:
        assert read(bytes(content)) == [[2, "1", "HGB", "2"]]
    except WorkbookError as error:
        assert error.status == "unreadable"


def test_written_cells_are_readable_by_independent_reader():
    content = write_workbook_bytes(
        text=pa.array(["=1+1", "", None, "<&> \r\n\x01_x0041_"]),
        code=pa.array([12, 2**63 - 1, -(2**63), None]),
        value=pa.array([0.1, float("-inf"), None, 1e300]),
        flag=pa.array([True, False, None, None]),
    )
    assert read_workbook(content) == {
        "report": {
            1: {"A": "text", "B": "code", "C": "value", "D": "flag"},
            2: {"A": "=1+1", "B": "12", "C": "0.1", "D": "TRUE"},
            3: {"A": "", "B": "9223372036854775807", "C": "-inf", "D": "FALSE"},
            4: {"B": "-9223372036854775808"},
            5: {"A": "<&> \r\n\x01_x0041_", "C": "1e+300"},
        }
    }


def test_numbers_use_numeric_cells_unless_precision_would_be_lost():
    content = write_workbook_bytes(
        code=pa.array([12, 2**53 + 1]), text=pa.array(["=A1", "12"])
    )
    sheet_xml = (
        zipfile.ZipFile(io.BytesIO(content)).read("xl/worksheets/sheet1.xml").decode()
    )
    assert '<c r="A2"><v>12</v>' in sheet_xml and "<f>" not in sheet_xml
    assert all(
        f'<c r="{address}" t="s">' in sheet_xml for address in ("A3", "B2", "B3")
    )


def test_round_trip_supports_columns_beyond_z():
    columns = {f"c{index}": pa.array([index]) for index in range(710)}
    actual = read_sheet(
        write_workbook_bytes(**columns), "report", {name: [name] for name in columns}
    )
    assert actual == [[2, *map(str, range(710))]]


@deterministic_settings
@given(
    st.lists(
        st.tuples(st.none() | st.text() | st.text("_x0D\r"), st.floats()), max_size=5
    )
)
def test_round_trip_preserves_arbitrary_text_and_numbers(rows):
    texts = pa.array([text for text, _ in rows], pa.string())
    numbers = pa.array([number for _, number in rows], pa.float64())
    actual = read_sheet(
        write_workbook_bytes(a=texts, b=numbers), "report", {"a": ["a"], "b": ["b"]}
    )
    assert repr([(text, float(number)) for _, text, number in actual]) == repr(rows)


def build_large_export(times: int = 1000) -> bytes:
    return write_workbook_bytes(
        text=pa.array(["=1+1", "", None, "<&> \r\x01_x0041_", "NA"] * times),
        code=pa.array([12, 2**63 - 1, None, -3, 12] * times),
        value=pa.array([0.1, float("-inf"), None, 1e300, -1e-7] * times),
        flag=pa.array([True, False, None, None, True] * times),
    )


def replace_in_sheet_xml(content: bytes, old: str, new: str) -> bytes:
    source = zipfile.ZipFile(io.BytesIO(content))
    buffer = io.BytesIO()
    parts = {name: source.read(name).decode() for name in source.namelist()}
    before, found, after = parts["xl/worksheets/sheet1.xml"].rpartition(old)
    assert found
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, xml in (
            parts | {"xl/worksheets/sheet1.xml": before + new + after}
        ).items():
            archive.writestr(name, xml)
    return buffer.getvalue()


def read_rows_or_error_status(content: bytes) -> list | str:
    try:
        return read_sheet(
            content, "report", {n: [n] for n in ("flag", "text", "code", "value")}
        )
    except WorkbookError as error:
        return error.status


def test_large_export_is_read_with_vectorized_parsing():
    expected_rows = [
        ["TRUE", "=1+1", "12", "0.1"],
        ["FALSE", "", "9223372036854775807", "-inf"],
        [None, None, None, None],
        [None, "<&> \r\x01_x0041_", "-3", "1e+300"],
        ["TRUE", "NA", "12", "-1e-7"],
    ]
    with mock.patch.object(
        xlsx_format, "_stored_text", wraps=xlsx_format._stored_text
    ) as cell_parser_spy:
        actual = read_rows_or_error_status(build_large_export())
    assert actual == [
        [row_number, *row]
        for row_number, row in enumerate(expected_rows * 1000, start=2)
    ]
    assert cell_parser_spy.call_count < len(actual) / 100


@pytest.mark.parametrize("block_bytes", [1, 200, 5000])
@pytest.mark.parametrize(
    ("old", "new"),
    [
        ("</row>", "</row>"),
        ("</row>", '</row><!-- <row r="7"><c r="A7"><v>1</v></c></row> -->'),
        ("</row>", '</row><row r="7"><c r="A7"><v>1</v></c></row>'),
        (
            "</row>",
            '</row><row r="7"><c r="B7"><v>1</v></c><c r="A7"><v>2</v></c></row>',
        ),
        (
            "</row>",
            '</row><row r="7"><c r="A7"><v>1</v></c><c r="A7"><v>2</v></c></row>',
        ),
        ("</row>", '</row><row r="7"><c r="AA7"><v>1</v></c></row>'),
        (
            "</row>",
            '</row><row r="7"><c r="A7"><v>&#49;</v></c><c r="B7"><v></v></c></row>',
        ),
        ("</row>", '</row><row r="7"><c r="A7" t="s"><v>99</v></c></row>'),
        ("</row>", '</row><row r="0"></row>'),
        ("</row>", "</row><row/>"),
        ("</row>", "</row></row>"),
        ("</row>", ""),
        ("</worksheet>", ""),
        ("</worksheet>", "<pageMargins/></worksheet>"),
        ('<row r="1">', '<row r="2">'),
        ('<c r="D1"', '<c r="F1"'),
    ],
)
def test_modified_export_parses_identically_across_block_sizes(
    old, new, block_bytes, monkeypatch
):
    content = replace_in_sheet_xml(build_large_export(times=30), old, new)
    expected = read_rows_or_error_status(content)
    monkeypatch.setattr(xlsx_format, "_BLOCK_BYTES", block_bytes)
    assert read_rows_or_error_status(content) == expected
