"""A slow, simple reference XLSX reader that shares no code with the library's reader."""

import io
import re
import zipfile
from string import ascii_uppercase
from xml.etree import ElementTree

COLUMN_LETTERS = [first + last for first in ["", "A", "B"] for last in ascii_uppercase]


def _parse_text(element) -> str:
    text = "".join(node.text or "" for node in element.iterfind(".//{*}t"))
    return re.sub("_x([0-9A-F]{4})_", lambda match: chr(int(match[1], 16)), text)


def _parse_cell_value(cell, shared_strings: list[str]):
    if cell.get("t") == "inlineStr":
        return _parse_text(cell)
    return (
        shared_strings[int(cell[-1].text)]
        if cell.get("t") == "s"
        else float(cell[-1].text)
    )


def _parse_rows(sheet, shared_strings: list[str]) -> dict[int, list]:
    rows = {}
    for row in sheet.iterfind(".//{*}row"):
        cells = {
            COLUMN_LETTERS.index(
                cell.get("r").removesuffix(row.get("r"))
            ): _parse_cell_value(cell, shared_strings)
            for cell in row
            if len(cell)
        }
        if cells:
            rows[int(row.get("r"))] = [
                cells.get(col_index) for col_index in range(max(cells) + 1)
            ]
    return rows


def open_workbook(content: bytes) -> dict[str, dict[int, list]] | None:
    """Return each sheet's non-blank rows by row number, in tab order, or None for a corrupt file."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        parts = {
            name.rpartition("/")[2]: ElementTree.fromstring(archive.read(name))
            for name in archive.namelist()
        }
    except (zipfile.BadZipFile, ElementTree.ParseError):
        return None
    shared_strings = [_parse_text(item) for item in parts.get("sharedStrings.xml", ())]
    targets = {rel.get("Id"): rel.get("Target") for rel in parts["workbook.xml.rels"]}
    return {
        sheet.get("name"): _parse_rows(
            parts[targets[rel_id].rpartition("/")[2]], shared_strings
        )
        for sheet in parts["workbook.xml"].iterfind(".//{*}sheet")
        for attribute, rel_id in sheet.items()
        if attribute.endswith("}id")
    }
