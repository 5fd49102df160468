"""Tests for reading and writing .xlsx cells. All XML in this module is synthetic test data."""

import io

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fjordtally.sources import xlsx
from tests.builders import make_xlsx_package, make_report_row, make_sheet, make_workbook
from tests.spreadsheets import open_workbook

LAYOUT = xlsx.SheetLayout("a & b", ["label", "amount"], [False, True])


def read_first_sheet(content: bytes) -> dict[int, dict]:
    """Return the first sheet's non-null cells, keyed by row number and column index."""
    return {
        row_no: {
            col_idx: number if text is None else text
            for col_idx, (text, number) in enumerate(zip(texts, numbers, strict=True))
            if (text, number) != (None, None)
        }
        for row_no, texts, numbers in xlsx.read_sheets(content)[0].rows
    }


def write_workbook_bytes(rows) -> bytes:
    stream = io.BytesIO()
    xlsx.write_workbook(stream, [(LAYOUT, rows)])
    return stream.getvalue()


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.text() | st.just("_x0041_"), st.floats(-1e308, 1e308)), max_size=5
    )
)
def test_text_and_numbers_round_trip_exactly(rows):
    content = write_workbook_bytes((text, repr(number)) for text, number in rows)
    expected = dict(enumerate([LAYOUT.headings, *map(list, rows)], 1))
    assert read_first_sheet(content) == {
        row_no: dict(enumerate(cells)) for row_no, cells in expected.items()
    }
    assert open_workbook(content) == {LAYOUT.name: expected}


def test_exceeding_row_limit_raises_instead_of_truncating(monkeypatch):
    monkeypatch.setattr(xlsx, "MAX_ROWS", 3)
    with pytest.raises(ValueError, match="at most 3 rows"):
        write_workbook_bytes([("a", "1")] * 3)


def test_parses_mixed_row_xml_formats():
    rows_xml = """
        <row r="1" spans="1:2"><c r="A1" s="3" t="s"><v>0</v></c><c r="B1"><v>1e3</v></c></row>
        <row><c><v>2</v></c><c/><c t="str"><f>A1</f><v>x &amp; y</v></c></row>
        <row r="3"/><row r="4"><c r="A4" s="1"/></row>
        <row r="5"><c r="B5" t="inlineStr"><is><t xml:space="preserve"> å </t></is></c></row>
        <row r="6"><c t='s' r='AB6'><v>1</v></c></row>
        <row r="7"><c r="A7" t="inlineStr"><is><t>a_x000D_&lt;_xD83D__xDEA2_</t></is></c></row>
        <row r="8"><c r="A8" t="inlineStr"><is><t></t></is></c></row>"""
    shared_strings_xml = "<si><t>one</t></si><si><r><t>tw</t></r><r><t>o</t></r><rPh><t>hint</t></rPh></si>"
    assert read_first_sheet(make_xlsx_package(rows_xml, shared_strings_xml)) == {
        1: {0: "one", 1: 1000.0},
        2: {0: 2.0, 2: "x & y"},
        5: {1: " å "},
        6: {27: "two"},
        7: {0: "a\r<\U0001f6a2"},
        8: {0: ""},
    }


@pytest.mark.parametrize("inline", [False, True])
@pytest.mark.parametrize("size", [7, 1500, 4001])
def test_parses_rows_across_chunk_boundaries(monkeypatch, inline, size):
    rows = [
        make_report_row(year=year, vessel_type="Tørrbulk", sum_co=None)
        for year in range(20)
    ]
    content = make_workbook(make_sheet(*rows), inline)
    expected = read_first_sheet(content)
    monkeypatch.setattr(xlsx, "_BYTES_PER_READ", size)
    assert list(read_first_sheet(content).items()) == list(expected.items())
    assert len(expected) == 21


@pytest.mark.parametrize(
    "rows",
    [
        '<row r="1"><c r="A1" t="s"><v>7</v></c></row>',
        '<row r="1"><c r="A1"><v>1.2.3</v></c></row>',
        '<row r="1"><c r="A1"><v>1</v></c></row><row r="2">',
        '<row r="9999999999"><c r="A1"><v>1</v></c></row>',
        '<row r="1"><c r="ZZZZZZZZ1"><v>1</v></c></row>',
    ],
)
def test_invalid_sheet_xml_raises(rows):
    with pytest.raises(xlsx.DAMAGE):
        read_first_sheet(make_xlsx_package(rows))


def test_single_byte_corruption_reads_correctly_or_raises_expected_error():
    content = make_workbook(make_sheet(make_report_row()))
    expected = read_first_sheet(content)
    for offset, byte in enumerate(content):
        try:
            actual = read_first_sheet(
                content[:offset] + bytes([byte ^ 0x55]) + content[offset + 1 :]
            )
        except xlsx.DAMAGE:
            continue
        assert actual == expected
