"""Low-level reader and writer for .xlsx files (ECMA-376), which Spark does not support natively.

This module only reads and writes raw cells in the zipped XML. Casting, validation, aggregation and
sorting are done in Spark.
"""

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched
from typing import BinaryIO, NamedTuple
from xml.etree import ElementTree
from xml.sax.saxutils import escape, quoteattr

MAX_ROWS = 1_048_576
MAX_COLUMNS = 16_384

# Exceptions that zipfile, zlib, the XML parser and our own lookups raise on an invalid workbook.
DAMAGE = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)

_BYTES_PER_READ = 1 << 20
_FORMATS = "http://schemas.openxmlformats.org"
_MAIN = f"{_FORMATS}/spreadsheetml/2006/main"
_LINKS = f"{_FORMATS}/officeDocument/2006/relationships"
_MEDIA = "application/vnd.openxmlformats-"
_PROLOG = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
# XLSX escapes characters that XML cannot represent as _xHHHH_.
_ESCAPED = re.compile("_x([0-9A-Fa-f]{4})_")
_TO_ESCAPE = re.compile(r"[\x00-\x08\x0b-\x1f\ufffe\uffff]|_(?=x)")
# The cell XML that most writers emit. Capture groups: shared string index, inline string, number.
_PLAIN_CELL = (
    r'(?:<c r="{letters}\d++"(?: s="\d++"|)(?: t="s"><v>(\d++)</v></c>'
    r'| t="inlineStr"><is><t(?: xml:space="preserve"|)>([^<&_\x00-\x1f]++)</t></is></c>'
    r'|(?: t="n"|)><v>([-+.\deE]++)</v></c>|/>)|)'
)
_MAX_PLAIN_COLUMNS = 64

# (row number, strings by column, numbers by column); an empty cell is None in both lists.
Row = tuple[int, list[str | None], list[float | None]]
TextRows = Iterable[Sequence[str | None]]


class Sheet(NamedTuple):
    """An input worksheet. Some workbooks use a 1904 epoch for serial dates instead of 1899."""

    name: str
    counts_from_1904: bool
    rows: Iterator[Row]


class SheetLayout(NamedTuple):
    """The name, column headers and per-column numeric flags of an output worksheet."""

    name: str
    headings: Sequence[str]
    numeric: Sequence[bool]


def _column_letters(place: int) -> str:
    """Convert a zero-based column index to column letters: A, B, ... Z, AA, ..."""
    quotient, remainder = divmod(place, 26)
    return (_column_letters(quotient - 1) if quotient else "") + chr(
        ord("A") + remainder
    )


def _column_index(letters: str) -> int:
    number = 0
    for letter in letters:
        number = 26 * number + ord(letter) - ord("A") + 1
    if not 0 < number <= MAX_COLUMNS:
        raise ValueError(f"Column {letters} lies outside the sheet.")
    return number - 1


def read_sheets(content: bytes) -> list[Sheet]:
    """Return the sheets in tab order, each with a lazy iterator over its non-blank rows."""
    archive = zipfile.ZipFile(io.BytesIO(content))
    workbook = ElementTree.fromstring(archive.read("xl/workbook.xml"))
    ns = workbook.tag.removesuffix("workbook")
    parts, shared_strings = {}, []
    for rel in ElementTree.fromstring(archive.read("xl/_rels/workbook.xml.rels")):
        part = posixpath.normpath(posixpath.join("/xl", rel.attrib["Target"])).lstrip(
            "/"
        )
        parts[rel.attrib["Id"]] = part
        if rel.attrib["Type"].endswith("/sharedStrings"):
            items = ElementTree.fromstring(archive.read(part)).findall(f"{ns}si")
            shared_strings = [_extract_text(item, ns) for item in items]
    properties = workbook.find(f"{ns}workbookPr")
    uses_1904 = properties is not None and properties.get("date1904") in ("1", "true")
    sheets = [
        Sheet(
            tab.attrib["name"],
            uses_1904,
            _iter_rows(archive, parts[rel_id], ns, shared_strings),
        )
        for tab in workbook.iter(f"{ns}sheet")
        for attribute, rel_id in tab.items()
        if attribute.endswith("}id")
    ]
    if not sheets:
        raise ValueError("The workbook has no sheet.")
    return sheets


def _extract_text(item: ElementTree.Element, ns: str) -> str:
    """Extract a string item's plain text or rich text runs, ignoring phonetic hints."""
    text = item.findtext(f"{ns}t")
    if text is None:
        text = "".join(run.findtext(f"{ns}t", "") for run in item.findall(f"{ns}r"))
    if "_x" not in text:
        return text
    code_units = _ESCAPED.sub(lambda match: chr(int(match[1], 16)), text)
    return code_units.encode("utf-16", "surrogatepass").decode("utf-16")


def _iter_rows(
    archive: zipfile.ZipFile, part: str, ns: str, shared_strings: list[str]
) -> Iterator[Row]:
    """Yield a sheet's non-blank rows, using a regex fast path for rows of plain cells.

    The regex is several times faster than XML parsing. All remaining markup goes to the XML parser,
    which also detects corruption.
    """
    parser, row_no = ElementTree.XMLPullParser(), 0
    with archive.open(part) as stream:
        chunk = stream.read(_BYTES_PER_READ)
        row_pattern = _plain_row_pattern(
            n_columns=chunk.partition(b"</row>")[0].count(b"<c ")
        )
        while chunk:
            for unmatched, *groups in batched(
                row_pattern.split(chunk), row_pattern.groups + 1
            ):
                if unmatched:
                    parser.feed(unmatched)
                    parser.flush()
                    for _, element in parser.read_events():
                        if element.tag == f"{ns}row":
                            row_no = _parse_row_number(element.get("r", row_no + 1))
                            if cells := _parse_cells(element, ns, shared_strings):
                                yield row_no, *cells
                            element.clear()
                if groups:
                    row_no = _parse_row_number(groups.pop(0))
                    if any(groups):
                        yield row_no, *_extract_matched_cells(groups, shared_strings)
            chunk = stream.read(_BYTES_PER_READ)
    parser.close()


def _parse_row_number(digits: bytes | str | int) -> int:
    if not 0 < (row_no := int(digits)) <= MAX_ROWS:
        raise ValueError(f"Row {row_no} lies outside the sheet.")
    return row_no


def _plain_row_pattern(n_columns: int) -> re.Pattern:
    indexes = range(min(n_columns, _MAX_PLAIN_COLUMNS))
    cells = "".join(
        _PLAIN_CELL.format(letters=_column_letters(index)) for index in indexes
    )
    return re.compile(rf'<row r="(\d++)"[^<>/]*+>{cells}</row>'.encode())


def _extract_matched_cells(
    groups: list[bytes | None], shared_strings: list[str]
) -> tuple[list, list]:
    texts = [
        shared_strings[int(index)] if index else text and text.decode()
        for index, text in zip(groups[::3], groups[1::3])
    ]
    return texts, [digits and float(digits) for digits in groups[2::3]]


def _parse_cells(
    row: ElementTree.Element, ns: str, shared_strings: list[str]
) -> tuple | None:
    """Parse any row element into ``(texts, numbers)``, or return None if the row is blank."""
    texts, numbers, index = {}, {}, -1
    for cell in row:
        letters = cell.get("r", "").rstrip("0123456789")
        index = _column_index(letters) if letters else index + 1
        cell_type = cell.get("t", "n")
        if raw := cell.findtext(f"{ns}v"):
            if cell_type == "n":
                numbers[index] = float(raw)
            else:
                texts[index] = shared_strings[int(raw)] if cell_type == "s" else raw
        elif (item := cell.find(f"{ns}is")) is not None:
            texts[index] = _extract_text(item, ns)
    indexes = range(max([*texts, *numbers], default=-1) + 1)
    return (
        (list(map(texts.get, indexes)), list(map(numbers.get, indexes)))
        if indexes
        else None
    )


class _SharedStrings(dict):
    """A shared string table that maps each string to the cell XML fragment referencing it."""

    def __missing__(self, text: str) -> str:
        content = self[text] = f' t="s"><v>{len(self)}</v>'
        return content

    def markup(self) -> str:
        escaped = (
            _TO_ESCAPE.sub(lambda match: f"_x{ord(match[0]):04X}_", text)
            for text in self
        )
        items = "".join(
            f'<si><t xml:space="preserve">{escape(text)}</t></si>' for text in escaped
        )
        return f'<sst xmlns="{_MAIN}">{items}</sst>'


def _number_cell_xml(digits: str) -> str:
    return f"><v>{digits}</v>" if digits[-1].isdigit() else ' t="e"><v>#NUM!</v>'


def _iter_sheet_xml(
    layout: SheetLayout, rows: TextRows, texts: _SharedStrings
) -> Iterator[str]:
    letters = [_column_letters(index) for index in range(len(layout.headings))]

    def serialize_row(row_no, cells, serializers):
        cell_xml = [
            f'<c r="{letter}{row_no}"{serialize(cell)}</c>'
            for letter, serialize, cell in zip(letters, serializers, cells)
            if cell is not None
        ]
        return f'<row r="{row_no}">{"".join(cell_xml)}</row>'

    yield f'{_PROLOG}<worksheet xmlns="{_MAIN}"><sheetData>'
    yield serialize_row(1, layout.headings, [texts.__getitem__] * len(letters))
    serializers = [
        _number_cell_xml if numeric else texts.__getitem__ for numeric in layout.numeric
    ]
    row_no = 1
    for row_no, cells in enumerate(rows, 2):
        if row_no > MAX_ROWS:
            raise ValueError(
                f"A sheet holds at most {MAX_ROWS} rows; export tables instead."
            )
        yield serialize_row(str(row_no), cells, serializers)
    yield f'</sheetData><autoFilter ref="A1:{letters[-1]}{row_no}"/></worksheet>'


def write_workbook(
    stream: BinaryIO, sheets: Iterable[tuple[SheetLayout, TextRows]]
) -> None:
    """Write sheets without buffering them in memory. Cells are strings, or None if empty."""
    shared_strings = _SharedStrings()
    tabs = []
    relationships = []
    content_types = [_content_type_xml("sharedStrings.xml", "sharedStrings")]
    with zipfile.ZipFile(stream, "w", zipfile.ZIP_DEFLATED, compresslevel=1) as archive:
        for sheet_no, (layout, rows) in enumerate(sheets, 1):
            part, name = f"worksheets/sheet{sheet_no}.xml", quoteattr(layout.name)
            with io.TextIOWrapper(
                archive.open(f"xl/{part}", "w"), "utf-8", newline=""
            ) as sheet:
                sheet.writelines(_iter_sheet_xml(layout, rows, shared_strings))
            tabs.append(
                f'<sheet name={name} sheetId="{sheet_no}" r:id="rId{sheet_no}"/>'
            )
            relationships.append(("worksheet", part))
            content_types.append(_content_type_xml(part, "worksheet"))
        relationships.append(("sharedStrings", "sharedStrings.xml"))
        parts = {
            "xl/sharedStrings.xml": shared_strings.markup(),
            "xl/workbook.xml": f'<workbook xmlns="{_MAIN}" xmlns:r="{_LINKS}">'
            f"<sheets>{''.join(tabs)}</sheets></workbook>",
            "xl/_rels/workbook.xml.rels": _relationships_xml(relationships),
            "_rels/.rels": _relationships_xml([("officeDocument", "xl/workbook.xml")]),
            "[Content_Types].xml": f'<Types xmlns="{_FORMATS}/package/2006/content-types">'
            f'<Default Extension="rels" ContentType="{_MEDIA}package.relationships+xml"/>'
            f"{_content_type_xml('workbook.xml', 'sheet.main')}{''.join(content_types)}</Types>",
        }
        for part, markup in parts.items():
            archive.writestr(part, _PROLOG + markup)


def _content_type_xml(part: str, kind: str) -> str:
    content_type = f"{_MEDIA}officedocument.spreadsheetml.{kind}+xml"
    return f'<Override PartName="/xl/{part}" ContentType="{content_type}"/>'


def _relationships_xml(relationships: Iterable[tuple[str, str]]) -> str:
    items = "".join(
        f'<Relationship Id="rId{rel_no}" Type="{_LINKS}/{rel_type}" Target="{target}"/>'
        for rel_no, (rel_type, target) in enumerate(relationships, 1)
    )
    return f'<Relationships xmlns="{_FORMATS}/package/2006/relationships">{items}</Relationships>'
