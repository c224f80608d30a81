"""One sheet of one xlsx file, read or written inside a task (ECMA-376, values only).

Styles are ignored, so a date is read as the number that the file stores.
"""

import io
import lzma
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import suppress
from itertools import chain, islice
from string import ascii_uppercase
from typing import BinaryIO
from xml.etree import ElementTree
from xml.etree.ElementTree import Element
from xml.sax.saxutils import escape, quoteattr

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

UNREADABLE = "unreadable"
NO_SHEET = "no_sheet"
MISSING_HEADER = "missing_header"

# What the zip and XML libraries raise on a damaged file, and what a dangling pointer in one causes.
_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)

# Characters that XML cannot carry are stored as _xHHHH_, and so is the start of a look-alike.
_ESCAPED = re.compile(r"_x([0-9A-Fa-f]{4})_")
_TO_ESCAPE = re.compile(r"[\x00-\x08\x0b-\x1f\ufffe\uffff]|_(?=x[0-9A-Fa-f]{4})")

# Spreadsheet programs keep 15 digits of a number, so longer integers are written as text.
_MAX_EXACT_INTEGER = 10**15 - 1

# No more rows or strings than this are handled as Python objects in one piece.
_BATCH_SIZE = 10_000

# A plain cell holds just a number, the place of a shared string or a boolean. Rows of such cells
# are well-formed XML without escapes, so a whole block of them can be cut at its tags at once.
_PLAIN_CELL_PATTERN = (
    r'<c r="[A-Z]+[0-9]+"(?:><v>[0-9e.+-]+| t="[sb]"><v>[0-9]+)</v></c>'
)
_PLAIN_ROWS_PATTERN = (
    rf'\A(?:<row r="[1-9][0-9]{{0,8}}">(?:{_PLAIN_CELL_PATTERN})*</row>)+\z'
)
_BLOCK_BYTES = 1 << 19

# The namespaces and the fixed parts of a workbook with one sheet.
_MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_OFFICE_RELS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
_PACKAGE_NS_PREFIX = "http://schemas.openxmlformats.org/package/2006"
_CONTENT_TYPE_PREFIX = "application/vnd.openxmlformats-officedocument.spreadsheetml"
_PROLOG = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
_SHEET_START = f'{_PROLOG}<worksheet xmlns="{_MAIN_NS}"><sheetData>'.encode()
_SHEET_END = b"</sheetData></worksheet>"
_SHEET_PART = "xl/worksheets/sheet1.xml"
_STRINGS_PART = "xl/sharedStrings.xml"
_FIXED_PARTS = {
    "[Content_Types].xml": (
        f'<Types xmlns="{_PACKAGE_NS_PREFIX}/content-types"><Default Extension="rels" '
        'ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
        '<Default Extension="xml" ContentType="application/xml"/>'
        f'<Override PartName="/xl/workbook.xml" ContentType="{_CONTENT_TYPE_PREFIX}.sheet.main+xml"/>'
        f'<Override PartName="/{_STRINGS_PART}" ContentType="{_CONTENT_TYPE_PREFIX}.sharedStrings+xml"/>'
        f'<Override PartName="/{_SHEET_PART}" ContentType="{_CONTENT_TYPE_PREFIX}.worksheet+xml"/></Types>'
    ),
    "_rels/.rels": (
        f'<Relationships xmlns="{_PACKAGE_NS_PREFIX}/relationships"><Relationship Id="rId1" '
        f'Type="{_OFFICE_RELS_NS}/officeDocument" Target="xl/workbook.xml"/></Relationships>'
    ),
    "xl/_rels/workbook.xml.rels": (
        f'<Relationships xmlns="{_PACKAGE_NS_PREFIX}/relationships"><Relationship Id="rId1" '
        f'Type="{_OFFICE_RELS_NS}/worksheet" Target="worksheets/sheet1.xml"/><Relationship Id="rId2" '
        f'Type="{_OFFICE_RELS_NS}/sharedStrings" Target="sharedStrings.xml"/></Relationships>'
    ),
}


class WorkbookError(Exception):
    """Why a file gives no rows. ``status`` is one of the three names above."""

    def __init__(self, status: str, detail: str):
        super().__init__(detail)
        self.status = status


class _UnsupportedLayoutError(Exception):
    """A sheet has something other than plain rows, so it takes an XML parser to read it."""


class _ZeroCopyReader(pa.BufferReader):
    """Reads a file without copying it. Pointers outside a damaged file act as in ``io.BytesIO``."""

    def seek(self, position: int, whence: int = io.SEEK_SET) -> int:
        if position < 0 and whence == io.SEEK_SET:
            raise ValueError(f"negative seek value {position}")
        start = (0, self.tell(), self.size())[whence]
        return super().seek(min(max(start + position, 0), self.size()))

    def read(self, n_bytes: int | None = None) -> bytes:
        return super().read(None if n_bytes is None else min(n_bytes, self.size()))


def read_sheet(
    content: bytes | None, sheet: str, headers: Mapping[str, Sequence[str]]
) -> list[list]:
    """All rows of ``iterate_sheet`` as a list, which suits a short sheet."""
    batches = iterate_sheet(content, sheet, headers)
    return [
        [column[at].as_py() for column in b.columns]
        for b in batches
        for at in range(len(b))
    ]


def iterate_sheet(
    content: bytes | pa.Buffer | None, sheet: str, headers: Mapping[str, Sequence[str]]
) -> Iterator[pa.RecordBatch]:
    """Batches of the rows under the header row: the row number and a text per entry of ``headers``.

    Raises ``WorkbookFault`` and gives no row at all if any part of the file is damaged.
    """
    try:
        with zipfile.ZipFile(_ZeroCopyReader(content or b"")) as archive:
            if damaged := archive.testzip():
                raise zipfile.BadZipFile(f"Wrong checksum of {damaged}")
            return _read_data_batches(archive, sheet, headers)
    except _CORRUPT_FILE_ERRORS as error:
        raise WorkbookError(UNREADABLE, f"{type(error).__name__}: {error}") from error


def rows_to_batch(rows: Sequence[Sequence], names: Iterable[str]) -> pa.RecordBatch:
    """One or more rows, each its number and a text per name, as ``iterate_sheet`` gives them."""
    numbers, *texts = zip(*rows, strict=True)
    columns = [
        pa.array(numbers, pa.int32()),
        *(pa.array(cells, pa.string()) for cells in texts),
    ]
    return pa.record_batch(columns, ["sheet_row", *names])


def _buffer_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows, once all are read. They wait compressed, in about the size of their file."""
    first = list(islice(batches, 1))
    packed = [_compress_batch(batch) for batch in batches]
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return chain(
        first,
        (pa.ipc.open_stream(p, options=options).read_next_batch() for p in packed),
    )


def _compress_batch(batch: pa.RecordBatch) -> bytes:
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(
        sink := io.BytesIO(), batch.schema, options=options
    ) as stream:
        stream.write_batch(batch)
    return sink.getvalue()


def _read_data_batches(
    archive: zipfile.ZipFile, sheet: str, headers: Mapping[str, Sequence[str]]
) -> Iterator[pa.RecordBatch]:
    sheet_part, strings_part = _find_parts(archive, sheet)
    items = _iter_children(archive, strings_part, "*") if strings_part else ()
    strings = [_parse_string_item(item) for item in items]
    rows = _iter_sheet_rows(archive, sheet_part, strings)
    number, titles = next(rows, (1, {}))
    places = {
        name: min(
            (at for at, title in titles.items() if title in accepted), default=None
        )
        for name, accepted in headers.items()
    }
    absent = [name for name, at in places.items() if at is None or number != 1]
    if not absent and archive.getinfo(sheet_part).file_size > _BLOCK_BYTES:
        with suppress(_UnsupportedLayoutError), archive.open(sheet_part) as stream:
            return _buffer_batches(_iter_plain_batches(stream, strings, places))
    # The rest is read first even so: a damaged file counts as unreadable whatever its headers.
    batches = _buffer_batches(_batch_parsed_rows(rows, places))
    if absent:
        wanted = "; ".join(" or ".join(headers[name]) for name in absent)
        raise WorkbookError(MISSING_HEADER, f"Row 1 lacks {wanted}")
    return batches


def _iter_plain_batches(
    stream: BinaryIO, strings: list[str], places: Mapping[str, int]
) -> Iterator[pa.RecordBatch]:
    """The rows under the header of a sheet that is laid out as ``SheetWriter`` does it."""
    if stream.read(len(_SHEET_START)) != _SHEET_START:
        raise _UnsupportedLayoutError
    rest, header_rows = b"", 1
    while block := stream.read(_BLOCK_BYTES):
        rows, last_tag, rest = (rest + block).rpartition(b"</row>")
        if len(rest) > _BLOCK_BYTES:
            raise _UnsupportedLayoutError
        if last_tag:
            yield _parse_plain_rows(rows + last_tag, strings, places)[header_rows:]
            header_rows = 0
    if rest != _SHEET_END:
        raise _UnsupportedLayoutError


def _parse_plain_rows(
    rows: bytes, strings: list[str], places: Mapping[str, int]
) -> pa.RecordBatch:
    """The numbers and wanted columns of whole rows, without a Python object per row or cell."""
    xml = pa.array([rows], pa.binary())
    if pc.match_substring_regex(xml, _PLAIN_ROWS_PATTERN).false_count:
        raise _UnsupportedLayoutError
    # Cut before each address, a row gives its number, '2', and then cells like 'B2" t="s"><v>7'.
    pieces = pc.split_pattern(xml, ' r="').flatten()[1:].cast(pa.string())
    pieces = pc.ascii_rtrim(pieces, '"></v></c></row>')
    unlettered = pc.ascii_ltrim(pieces, ascii_uppercase)
    n_letters = np.asarray(pc.binary_length(pieces)) - np.asarray(
        pc.binary_length(unlettered)
    )
    numbers = pieces.filter(n_letters == 0).cast(pa.int32())
    row_of_piece = np.cumsum(n_letters == 0) - 1

    def column(letters: str) -> pa.Array:
        is_own = (n_letters == len(letters)) & np.asarray(
            pc.starts_with(pieces, letters)
        )
        piece_of_row = np.full(len(numbers), -1)
        own = np.flatnonzero(is_own)
        piece_of_row[row_of_piece[own]] = own
        cells = unlettered.take(pa.array(piece_of_row, mask=piece_of_row < 0))
        return _decode_plain_cells(pc.ascii_ltrim(cells, '0123456789"'), strings)

    texts = [column(_column_letters(place)) for place in places.values()]
    return pa.record_batch([numbers, *texts], ["sheet_row", *places])


def _decode_plain_cells(cells: pa.Array, strings: list[str]) -> pa.Array:
    """The texts of cells like '><v>1.5' and ' t="s"><v>7'. Equal strings are looked up once."""
    no_cell = pa.scalar(None, pa.string())
    coded = pc.if_else(
        pc.starts_with(cells, "><v>"), no_cell, cells
    ).dictionary_encode()
    stored = (
        cell.removeprefix(' t="').split('"><v>')
        for cell in coded.dictionary.to_pylist()
    )
    words = pa.array(
        [_stored_text(kind, value, strings) for kind, value in stored], pa.string()
    )
    return pc.coalesce(words.take(coded.indices), pc.ascii_ltrim(cells, "><v"))


def _batch_parsed_rows(
    rows: Iterator[tuple[int, dict]], places: Mapping[str, int | None]
) -> Iterator[pa.RecordBatch]:
    wanted = ((number, *map(texts.get, places.values())) for number, texts in rows)
    while piece := list(islice(wanted, _BATCH_SIZE)):
        yield rows_to_batch(piece, places)


def _iter_sheet_rows(
    archive: zipfile.ZipFile, sheet_part: str, strings: list[str]
) -> Iterator[tuple[int, dict]]:
    """Each row's number and its texts by column number. Both numbers are optional in the file."""
    number, column_numbers = 0, {}
    for row in _iter_children(archive, sheet_part, "*/{*}sheetData"):
        namespace = row.tag.removesuffix("row")
        value_tag = f"{namespace}v"
        inline_tag = f"{namespace}is"
        number = int(row.get("r", number + 1))
        column = 0
        texts = {}
        if not 0 < number < 2**31:
            raise ValueError(f"There can be no row {number}")
        for cell in row:
            if letters := cell.get("r", "").rstrip("0123456789"):
                if letters not in column_numbers:
                    column_numbers[letters] = _column_number(letters)
                column = column_numbers[letters]
            else:
                column += 1
            kind = cell.get("t")
            if kind == "inlineStr":
                item = cell.find(inline_tag)
                texts[column] = None if item is None else _parse_string_item(item)
            else:
                texts[column] = _stored_text(kind, cell.findtext(value_tag), strings)
        yield number, texts


def _stored_text(kind: str | None, value: str | None, strings: list[str]) -> str | None:
    if kind == "str" and value is not None:
        return _unescape(value)
    if not value or kind == "e":
        return None
    if kind == "s":
        return strings[int(value)]
    if kind == "b":
        return "TRUE" if value in ("1", "true") else "FALSE"
    return value


def _parse_string_item(item: Element) -> str:
    """A plain or rich string, without its phonetic hints."""
    text = ""
    for child in item:
        if child.tag.endswith("}t"):
            text += child.text or ""
        elif child.tag.endswith("}r"):
            text += child.findtext("{*}t", "")
    return _unescape(text)


def _unescape(text: str) -> str:
    if "_x" not in text:
        return text
    units = _ESCAPED.sub(lambda match: chr(int(match[1], 16)), text)
    return units.encode("utf-16", "surrogatepass").decode("utf-16", "replace")


def _find_parts(archive: zipfile.ZipFile, sheet: str) -> tuple[str, str | None]:
    """Where the sheet and the shared strings lie; file names inside a workbook mean nothing."""
    workbook = _read_relationships(archive, "")["officeDocument"]
    targets = _read_relationships(archive, workbook)
    for entry in ElementTree.fromstring(archive.read(workbook)).iterfind(
        "{*}sheets/{*}sheet"
    ):
        attributes = {name.rpartition("}")[2]: value for name, value in entry.items()}
        if attributes["name"] == sheet:
            return targets[attributes["id"]], targets.get("sharedStrings")
    raise WorkbookError(NO_SHEET, f"No sheet is named '{sheet}'")


def _read_relationships(archive: zipfile.ZipFile, part: str) -> dict[str, str]:
    """The parts that a part points to, by identifier and by type."""
    folder, name = posixpath.split(part)
    targets = {}
    for link in ElementTree.fromstring(
        archive.read(posixpath.join(folder, f"_rels/{name}.rels"))
    ):
        target = posixpath.normpath(
            posixpath.join(folder, link.attrib["Target"])
        ).lstrip("/")
        targets[link.attrib["Id"]] = targets[link.attrib["Type"].rpartition("/")[2]] = (
            target
        )
    return targets


def _iter_children(
    archive: zipfile.ZipFile, part: str, parent_path: str
) -> Iterator[Element]:
    """The children of one element of a part, holding only a chunk of its XML at a time."""
    builder = ElementTree.TreeBuilder()
    document = builder.start("document", {})
    parser = ElementTree.XMLParser(target=builder)
    with archive.open(part) as stream:
        while chunk := stream.read(1 << 14):
            parser.feed(chunk)
            if (parent := document.find(parent_path)) is not None:
                yield from parent[:-1]
                del parent[:-1]
    parser.close()
    yield from document.iterfind(f"{parent_path}/*")


def _column_number(letters: str) -> int:
    return sum(
        (ord(letter) - 64) * 26**place for place, letter in enumerate(reversed(letters))
    )


def _column_letters(number: int) -> str:
    higher, last = divmod(number - 1, 26)
    return (_column_letters(higher) if higher else "") + chr(65 + last)


class SheetWriter:
    """Streams Arrow columns of text, integers, doubles and booleans into a one-sheet workbook.

    Text is always written as a string cell, so that '=1+1' never becomes a formula. Null leaves
    the cell out, which keeps it apart from the empty text.
    """

    def __init__(self, sink: BinaryIO, sheet: str, header: Sequence[str]):
        self._archive = zipfile.ZipFile(
            sink, "w", zipfile.ZIP_DEFLATED, compresslevel=1
        )
        workbook = (
            f'<workbook xmlns="{_MAIN_NS}" xmlns:r="{_OFFICE_RELS_NS}"><sheets>'
            f'<sheet name={quoteattr(sheet)} sheetId="1" r:id="rId1"/></sheets></workbook>'
        )
        for part, xml in {**_FIXED_PARTS, "xl/workbook.xml": workbook}.items():
            self._archive.writestr(part, _PROLOG + xml)
        self._sheet = self._archive.open(_SHEET_PART, "w")
        self._sheet.write(_SHEET_START)
        self._next_row = 1
        self._strings: dict[str, int] = {}
        self.append([pa.array([title]) for title in header])

    def __enter__(self) -> "SheetWriter":
        return self

    def __exit__(self, *failure) -> None:
        with self._archive:
            with self._sheet:
                self._sheet.write(_SHEET_END)
            with self._archive.open(_STRINGS_PART, "w") as part:
                part.write(f'{_PROLOG}<sst xmlns="{_MAIN_NS}">'.encode())
                items = map(_build_string_item, self._strings)
                while xml := "".join(islice(items, _BATCH_SIZE)):
                    part.write(xml.encode())
                part.write(b"</sst>")

    def append(self, columns: Sequence[pa.Array]) -> None:
        """Add rows, given as columns of equal length."""
        first, self._next_row = self._next_row, self._next_row + len(columns[0])
        numbers = pa.array(np.arange(first, self._next_row)).cast(pa.string())
        cells = [
            _concat(
                f'<c r="{_column_letters(place)}',
                numbers,
                self._content(values),
                "</v></c>",
            )
            for place, values in enumerate(columns, start=1)
        ]
        rows = _concat(
            '<row r="', numbers, '">', *(xml.fill_null("") for xml in cells), "</row>"
        )
        self._sheet.write(
            b"".join(rows.cast(pa.binary()).to_numpy(zero_copy_only=False))
        )

    def _content(self, values: pa.Array) -> pa.Array:
        """Each cell's XML from the end of its address to the end of its value."""
        if pa.types.is_boolean(values.type):
            return pc.if_else(values, '" t="b"><v>1', '" t="b"><v>0')
        text = values.cast(pa.string())
        if pa.types.is_floating(values.type):
            numeric = pc.is_finite(values)
        elif pa.types.is_integer(values.type):
            numeric = pc.less_equal(
                pc.abs(values.cast(pa.float64(), safe=False)), _MAX_EXACT_INTEGER
            )
        else:
            return self._as_strings(text)
        others = self._as_strings(pc.if_else(numeric, None, text))
        return pc.if_else(numeric, _concat('"><v>', text), others)

    def _as_strings(self, text: pa.Array) -> pa.Array:
        coded = text.dictionary_encode()
        known = self._strings
        places = [
            str(known.setdefault(word, len(known)))
            for word in coded.dictionary.to_pylist()
        ]
        return _concat('" t="s"><v>', pa.array(places, pa.string())).take(coded.indices)


def _build_string_item(text: str) -> str:
    coded = _TO_ESCAPE.sub(lambda match: f"_x{ord(match[0]):04X}_", text)
    return f'<si><t xml:space="preserve">{escape(coded)}</t></si>'


def _concat(*pieces: pa.Array | str) -> pa.Array:
    return pc.binary_join_element_wise(*pieces, "")
