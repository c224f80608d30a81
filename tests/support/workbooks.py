"""Build and read xlsx files independently of labscreen, so that its bugs cannot cancel out."""

import io
import posixpath
import re
import zipfile
from collections.abc import Mapping, Sequence
from pathlib import Path
from xml.dom import minidom
from xml.sax.saxutils import escape

HEADER = ("Код пациента", "Анализ", "Значение")

MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_OFFICE_RELS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
_PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"


def build_sheet_xml(rows_xml: str) -> str:
    """Wrap raw ``<row>`` elements in worksheet XML."""
    return f'<worksheet xmlns="{MAIN_NS}"><sheetData>{rows_xml}</sheetData></worksheet>'


def build_rows_xml(rows: Sequence[Sequence]) -> str:
    """Serialize rows, numbered from 1, as inline string and numeric cells, omitting None values."""

    def build_cell_xml(address: str, value: object) -> str:
        if isinstance(value, str):
            return f'<c r="{address}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'

    def build_cells_xml(row_number: int, row: Sequence) -> str:
        return "".join(
            build_cell_xml(f"{chr(65 + index)}{row_number}", value)
            for index, value in enumerate(row)
        )

    return "".join(
        f'<row r="{n}">{build_cells_xml(n, row)}</row>'
        for n, row in enumerate(rows, start=1)
    )


def build_xlsx_package(
    sheets: Mapping[str, str], shared_strings: str | None = None
) -> bytes:
    """Build an xlsx file from each sheet's XML and optional shared string ``<si>`` items."""
    rels = [
        (f"s{n}", "worksheet", f"worksheets/part{9 - n}.xml")
        for n in range(len(sheets))
    ]
    parts = {
        f"xl/{rel[2]}": xml for rel, xml in zip(rels, sheets.values(), strict=True)
    }
    sheet_entries = "".join(
        f'<sheet name="{name}" sheetId="{n + 1}" r:id="s{n}"/>'
        for n, name in enumerate(sheets)
    )
    parts["xl/workbook.xml"] = (
        f'<workbook xmlns="{MAIN_NS}" xmlns:r="{_OFFICE_RELS_NS}"><sheets>{sheet_entries}</sheets></workbook>'
    )
    if shared_strings is not None:
        rels.append(("t", "sharedStrings", "/xl/texts.xml"))
        parts["xl/texts.xml"] = f'<sst xmlns="{MAIN_NS}">{shared_strings}</sst>'
    parts["xl/_rels/workbook.xml.rels"] = _build_relationships_xml(rels)
    parts["_rels/.rels"] = _build_relationships_xml(
        [("w", "officeDocument", "xl/workbook.xml")]
    )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()


def build_workbook(
    *rows: Sequence, header: Sequence = HEADER, sheet: str = "hard"
) -> bytes:
    """Build an xlsx file with a single results sheet."""
    return build_xlsx_package({sheet: build_sheet_xml(build_rows_xml([header, *rows]))})


def write_workbooks(output_dir: Path, **workbooks: bytes) -> str:
    """Write each workbook to ``output_dir`` as ``<name>.xlsx`` and return the directory path."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, content in workbooks.items():
        (output_dir / f"{name}.xlsx").write_bytes(content)
    return str(output_dir)


def read_workbook(content: bytes) -> dict[str, dict[int, dict[str, str | None]]]:
    """Return cell text keyed by sheet name, row number and column letter."""
    archive = zipfile.ZipFile(io.BytesIO(content))

    def read_elements(part: str, tag: str) -> list:
        xml = archive.read(posixpath.join("/xl", part).lstrip("/"))
        return minidom.parseString(xml).getElementsByTagNameNS("*", tag)

    targets, shared_strings = {}, []
    for rel in read_elements("_rels/workbook.xml.rels", "Relationship"):
        targets[rel.getAttribute("Id")] = target = rel.getAttribute("Target")
        if rel.getAttribute("Type").endswith("/sharedStrings"):
            shared_strings = [
                _extract_text(item, "t") or "" for item in read_elements(target, "si")
            ]

    sheets = {}
    for entry in read_elements("workbook.xml", "sheet"):
        sheet_rows = sheets[entry.getAttribute("name")] = {}
        for row in read_elements(
            targets[entry.getAttributeNS(_OFFICE_RELS_NS, "id")], "row"
        ):
            row_values = sheet_rows[
                int(row.getAttribute("r") or max(sheet_rows, default=0) + 1)
            ] = {}
            for cell in row.getElementsByTagNameNS("*", "c"):
                letter = cell.getAttribute("r")[:1] or chr(
                    ord(max(row_values, default="@")) + 1
                )
                row_values[letter] = _cell_text(cell, shared_strings)
    return sheets


def exported_rows(path: Path, sheet: str = "report") -> list[tuple]:
    """Return the header and rows, asserting that ``sheet`` is the only sheet and skips no rows."""
    [(name, sheet_rows)] = read_workbook(path.read_bytes()).items()
    assert name == sheet
    assert list(sheet_rows) == list(range(1, len(sheet_rows) + 1))
    return [
        tuple(map(row_values.get, sheet_rows[1])) for row_values in sheet_rows.values()
    ]


def _build_relationships_xml(rels: Sequence[tuple[str, str, str]]) -> str:
    items = (
        f'<Relationship Id="{rel_id}" Type="{_OFFICE_RELS_NS}/{rel_type}" Target="{target}"/>'
        for rel_id, rel_type, target in rels
    )
    return f'<Relationships xmlns="{_PACKAGE_RELS_NS}">{"".join(items)}</Relationships>'


def _cell_text(cell: minidom.Element, shared_strings: list[str]) -> str | None:
    value = _extract_text(cell, "v")
    match cell.getAttribute("t"):
        case "inlineStr":
            return _extract_text(cell, "t")
        case "s":
            return shared_strings[int(value)]
        case "b":
            return {"1": "TRUE", "0": "FALSE"}[value]
        case "e":
            return None
    return value


def _extract_text(element: minidom.Element, tag: str) -> str | None:
    text_elements = [
        t
        for t in element.getElementsByTagNameNS("*", tag)
        if t.parentNode.localName != "rPh"
    ]
    text = "".join(
        node.data for text_element in text_elements for node in text_element.childNodes
    )
    return (
        re.sub("_x([0-9A-F]{4})_", lambda match: chr(int(match[1], 16)), text)
        if text_elements
        else None
    )
