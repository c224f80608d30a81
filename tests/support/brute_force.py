"""Row-by-row reference implementation of cell and workbook parsing in plain Python."""

import math
import re
from decimal import Decimal
from xml.parsers.expat import ExpatError
from zipfile import BadZipFile

from labscreen.vocabulary import (
    MISSING_MARKERS,
    NEGATIVE_WORDS,
    POSITIVE_WORDS,
    RESULT_HEADERS,
)
from tests.support.workbooks import read_workbook

_WHITESPACE = " \t\n\v\f\r"
_NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def measurement(cell: str) -> float | None:
    """Parse a cell as a float, or return None if it is not numeric."""
    text = cell.strip(_WHITESPACE)
    is_number = re.fullmatch(
        f"{_NUMBER_PATTERN}|[+-]?(nan|inf|infinity)", text, re.ASCII | re.IGNORECASE
    )
    return float(text) if is_number else None


def patient_code(cell: str) -> int | None:
    """Parse a cell as a 64-bit patient code, or return None if it is invalid or out of range."""
    text = cell.strip(_WHITESPACE)
    if not re.fullmatch(_NUMBER_PATTERN, text) or abs(float(text)) > 1e20:
        return None
    code = int(Decimal(text)) if abs(float(text)) > 0.1 else 0
    return code if -(2**63) <= code < 2**63 else None


def parse_result(*cells: str | None) -> tuple | None:
    """Parse a sheet row into (patient, test, measurement, flag), or return None if rejected."""
    raw_pat_code, test_code, value = (
        None if cell in MISSING_MARKERS else cell for cell in cells
    )
    if raw_pat_code is None or (pat_code := patient_code(raw_pat_code)) is None:
        return None
    flag = {
        **dict.fromkeys(NEGATIVE_WORDS, "N"),
        **dict.fromkeys(POSITIVE_WORDS, "Y"),
    }.get(value)
    if value is None or flag:
        return pat_code, test_code, None, flag
    if (number := measurement(value)) is None:
        return None
    return pat_code, test_code, None if math.isnan(number) else number, None


def read_sheet_rows(
    content: bytes | None, missing_markers=MISSING_MARKERS
) -> tuple[str, dict[int, tuple]]:
    """Return a workbook's status and its (patient, test, value) cells keyed by row number."""
    try:
        sheet_rows = read_workbook(content or b"").get("hard")
    except (BadZipFile, ExpatError, KeyError):
        return "unreadable", {}
    if sheet_rows is None:
        return "no_sheet", {}
    headers = sheet_rows.pop(1, {})
    column_letters = [
        next((letter for letter, header in headers.items() if header in aliases), None)
        for aliases in RESULT_HEADERS.values()
    ]
    if None in column_letters:
        return "missing_header", {}
    rows = {
        row_number: tuple(
            None if cell in missing_markers else cell
            for cell in map(row.get, column_letters)
        )
        for row_number, row in sheet_rows.items()
    }
    rows = {
        row_number: cells
        for row_number, cells in rows.items()
        if cells != (None, None, None)
    }
    return (
        "ok" if all(parse_result(*cells) for cells in rows.values()) else "bad_cells"
    ), rows
