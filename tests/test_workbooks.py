"""Test workbook queries against a pure-Python reference, and ingestion from folders on disk."""

from collections import defaultdict
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from fjordtally.analysis.workbooks import summarise_folders
from fjordtally.errors import DeliveryRejected
from fjordtally.jobs.deliveries import consolidate_folder
from fjordtally.jobs.extra_columns import consolidate_with_extras, unpivot_extra_columns
from fjordtally.plans import streams, workbooks
from fjordtally.schema import LABELS, Release, fact_schema, report_schema
from fjordtally.sources.tables import table_path
from fjordtally.sources.workbooks import select_data_rows, read_reports, scan_folder
from tests.builders import (
    SERIAL_EPOCH,
    make_archived_file,
    make_report_row,
    make_sheet,
    table,
    make_workbook,
    write_files,
)
from tests.comparison import assert_same_rows, collect_records
from tests.spreadsheets import open_workbook

COLUMN_TYPES = {field.name: field.dataType.simpleString() for field in report_schema()}
VALID_WORKBOOK = make_workbook(
    make_sheet(make_report_row(), make_report_row(municipality_name="Herøy (7003)"))
)


def cast_cell(cell, data_type: str):
    if cell is None or isinstance(cell, str) != (data_type == "string"):
        return None
    if data_type == "smallint":
        return int(cell) if cell.is_integer() and -32768 <= cell <= 32767 else None
    if data_type == "timestamp":
        return SERIAL_EPOCH + timedelta(milliseconds=round(cell * 86_400_000))
    return cell


def parse_month(year_month: str | None) -> int | None:
    suffix = (year_month or "")[-2:]
    return int(suffix) if suffix.isascii() and suffix.lstrip("+-").isdigit() else None


class ReferenceWorkbook:
    """Pure-Python reference implementation for parsing and validating an archived workbook."""

    def __init__(self, file: dict, allowed_labels: set):
        self.file, self.path = file, file["file_path"]
        self.declared = report_schema(file["release_id"]).names
        sheets = open_workbook(file["file_bytes"])
        self.readable = sheets is not None
        sheet_rows = next(iter(sheets.values())) if sheets else {}
        header_row = sheet_rows.pop(1, [])
        self.header = [name for name in header_row if name]
        self.raw = {
            row_no: {
                name: dict(enumerate(row)).get(header_row.index(name))
                for name in COLUMN_TYPES
                if name in header_row
            }
            for row_no, row in sheet_rows.items()
        }
        self.rows = {
            row_no: {
                name: cast_cell(row.get(name), data_type)
                for name, data_type in COLUMN_TYPES.items()
            }
            for row_no, row in self.raw.items()
        }
        extra_columns = [
            name for name in dict.fromkeys(self.header) if name not in self.declared
        ]
        self.extras = {
            row_no: {
                name: dict(enumerate(row)).get(header_row.index(name))
                for name in extra_columns
            }
            for row_no, row in sheet_rows.items()
        }
        self.n_rows = len(self.rows) if self.readable else None
        self.status = next(self._faults(allowed_labels), "ok")

    def _faults(self, allowed_labels: set):
        if not self.readable:
            yield "unreadable"
        if set(self.declared) - set(self.header):
            yield "missing_column"
        populated_cells = [
            (name, self.rows[row_no][name])
            for row_no, row in self.raw.items()
            for name in self.declared
            if row[name] is not None
        ]
        if any(value is None for _, value in populated_cells):
            yield "bad_type"
        if {
            (self.file["release_id"], *cell)
            for cell in populated_cells
            if cell[0] in LABELS
        } - allowed_labels:
            yield "bad_label"
        if any(
            name == "year_month" and parse_month(value) is None
            for name, value in populated_cells
        ):
            yield "bad_month"

    def facts(self):
        for row_no, row in self.rows.items():
            values = {name: row[name] for name in self.declared}
            name, _, number = (row["municipality_name"] or "").partition(" (")
            if number and name != "Herøy":
                values["municipality_name"] = name
            values |= {
                "month": parse_month(row["year_month"]),
                "municipality_number": number[:4] or None,
            }
            lineage = {"file_path": self.path, "row_no": row_no}
            yield lineage | {name: values.get(name) for name in fact_schema().names}


@pytest.fixture
def books(data_dir) -> list[ReferenceWorkbook]:
    domain_rows = pq.read_table(table_path(data_dir, "label_domains")).to_pylist()
    allowed_labels = {
        (row["release_id"], row["column_name"], row["label"]) for row in domain_rows
    }
    files = (
        pq.read_table(table_path(data_dir, "workbooks"))
        .sort_by("file_path")
        .to_pylist()
    )
    return [
        ReferenceWorkbook(file, allowed_labels)
        for file in files
        if file["file_path"].endswith(".xlsx")
    ]


def group_workbooks(
    books: list[ReferenceWorkbook], *keys: str
) -> list[list[ReferenceWorkbook]]:
    groups = defaultdict(list)
    for book in books:
        groups[tuple(book.file[key] for key in keys)].append(book)
    return list(groups.values())


def test_reads_rows_without_cleaning(spark, data_dir, books):
    expected = [
        {"file_path": book.path, "row_no": row_no, **row}
        for book in books
        for row_no, row in book.rows.items()
    ]
    assert_same_rows(
        collect_records(workbooks.read_workbook_rows(spark, data_dir)), expected
    )


def test_audit_reports_first_failing_check(spark, data_dir, books):
    expected = {(book.path, book.status, book.n_rows) for book in books}
    assert set(workbooks.audit_workbooks(spark, data_dir).collect()) == expected


def test_loads_only_valid_deliveries_with_matching_headers(spark, data_dir, books):
    expected = [
        row
        for delivery in group_workbooks(books, "search_dir", "release_id")
        if all(
            book.status == "ok" and book.header == delivery[0].header
            for book in delivery
        )
        for book in delivery
        for row in book.facts()
    ]
    assert expected
    assert_same_rows(
        collect_records(workbooks.consolidate_workbooks(spark, data_dir)), expected
    )


def test_preserves_extra_columns_of_valid_workbooks(spark, data_dir, books):
    expected = [
        {
            "file_path": book.path,
            "row_no": row_no,
            "year": row["year"],
            "sum_co2e": row["sum_co2e"],
        }
        | {"extra_column": name, "extra_text": None, "extra_number": None}
        | {"extra_text" if isinstance(cell, str) else "extra_number": cell}
        for book in books
        if book.status == "ok"
        for row_no, row in book.rows.items()
        for name, cell in [
            item for item in book.extras[row_no].items() if item[1] is not None
        ]
        or [(None, None)]
    ]
    assert_same_rows(
        collect_records(workbooks.consolidate_extra_columns(spark, data_dir)), expected
    )


def test_extra_columns_are_stored_under_header_names(spark, domains, output):
    extras = {
        "a.b `c`": 1.0,
        "Year": "last",
        "month": 3.0,
        "sum_kwh_battery": "none",
        "void": None,
    }
    header = [*report_schema(Release.LEGACY).names, *extras]
    wide_workbook = make_workbook(
        make_sheet(
            make_report_row(**extras),
            make_report_row(**extras | {"a.b `c`": "x"}),
            header=header,
        )
    )
    files = [
        make_archived_file(
            "d/wide.xlsx", wide_workbook, release_id=Release.LEGACY.value
        )
    ]
    files += [
        make_archived_file("d/plain.xlsx", VALID_WORKBOOK),
        make_archived_file("d/cut.xlsx", VALID_WORKBOOK[:99]),
    ]
    result = consolidate_with_extras(table(spark, "workbooks", files), output, domains)
    assert result.facts.dtypes[-5:] == [
        ("Year_", "string"),
        ("a.b `c`", "struct<text:string,number:double>"),
        ("month_", "double"),
        ("sum_kwh_battery_", "string"),
        ("void", "string"),
    ]
    assert set(unpivot_extra_columns(result.facts).collect()) == {
        (None, None, None),
        ("Year", "last", None),
        ("a.b `c`", None, 1.0),
        ("a.b `c`", "x", None),
        ("month", None, 3.0),
        ("sum_kwh_battery", "none", None),
    }
    assert [row.error[:10] for row in result.refused.collect()] == ["unreadable"]
    with pytest.raises(FileExistsError):
        consolidate_with_extras(table(spark, "workbooks", files), output)


def test_distributed_recursive_listing_treats_glob_characters_literally(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("fjordtally.sources.files.ENTRIES_PER_VISIT", 2)
    expected_paths = [f"{a}/{b}*/{a}{b}.xlsx" for a in "xy_" for b in "12"] + [
        ".DS_Store"
    ]
    write_files(tmp_path / "lev 2", {"wrong.xlsx": VALID_WORKBOOK})
    folder = write_files(tmp_path / "lev [2]", dict.fromkeys(expected_paths, b""))
    actual_paths = [
        row.file_path.partition("[2]/")[2]
        for row in scan_folder(spark, folder).collect()
    ]
    assert sorted(actual_paths) == sorted(expected_paths)


def test_header_drift(spark, data_dir, books):
    expected = []
    for folder_books in group_workbooks(
        [book for book in books if book.readable], "search_dir"
    ):
        for book in folder_books:
            col_indices = [
                book.header.index(name) for name in book.declared if name in book.header
            ]
            expected.append(
                {
                    "file_path": book.path,
                    "missing_columns": [
                        name for name in book.declared if name not in book.header
                    ],
                    "extra_columns": [
                        name for name in book.header if name not in book.declared
                    ],
                    "same_order": col_indices == sorted(col_indices),
                    "stackable": book.header == folder_books[0].header,
                }
            )
    assert_same_rows(
        collect_records(workbooks.workbook_header_drift(spark, data_dir)), expected
    )


def test_streaming_ingestion_deduplicates_files_by_content(spark, data_dir, books):
    expected = []
    for copies in group_workbooks(books, "file_bytes"):
        earliest = min(copies, key=lambda book: (book.file["modified_at"], book.path))
        total_co2e = sum((row["sum_co2e"] or 0 for row in earliest.rows.values()), 0.0)
        expected.append(
            {
                "file_path": earliest.path,
                "n_copies": len(copies),
                "readable": earliest.readable,
                "n_rows": earliest.n_rows,
                "sum_co2e": total_co2e if earliest.readable else None,
            }
        )
    assert_same_rows(
        collect_records(streams.stream_workbook_intake(spark, data_dir)), expected
    )


def test_supports_1904_date_system_and_nulls_out_of_range_dates(spark):
    rows = make_sheet(
        make_report_row(timestamp_utc_generated=0.5),
        make_report_row(timestamp_utc_generated=1e300),
    )
    content = make_workbook(rows, book_options='<workbookPr date1904="1"/>')
    rows_df = select_data_rows(
        read_reports(
            table(spark, "workbooks", [make_archived_file("a/b.xlsx", content)])
        )
    )
    timestamps = [
        row["timestamp_utc_generated"]
        for row in collect_records(rows_df.orderBy("row_no"))
    ]
    assert timestamps == [datetime(1904, 1, 1, 12, tzinfo=UTC), None]


def test_folder_is_scanned_recursively_by_exact_extension(
    spark, domains, tmp_path, output
):
    files = {
        "a.xlsx": VALID_WORKBOOK,
        "år=2023/ny mappe/b.xlsx": VALID_WORKBOOK,
        "c.XLSX": b"x",
        "d.xlsx.bak": b"",
    }
    folder = write_files(tmp_path / "in", files)
    (summary,) = summarise_folders(scan_folder(spark, folder)).collect()
    assert summary[1:5] == ("ready", 2, 2, 2 * len(VALID_WORKBOOK))

    result = consolidate_folder(spark, folder, output, Release.CURRENT, domains)
    assert result.runs.select("n_files", "n_rows", "error").collect() == [(2, 4, None)]
    assert dict(result.facts.groupBy("municipality_name").count().collect()) == {
        "Brimsund": 2,
        "Herøy (7003)": 2,
    }
    with pytest.raises(FileExistsError):
        consolidate_folder(spark, folder, output, Release.CURRENT, domains)


def test_loads_workbooks_that_spark_treats_as_hidden(spark, domains, tmp_path, output):
    folder = write_files(
        tmp_path / "in",
        {
            "a.xlsx": VALID_WORKBOOK,
            "_i fjor/å.xlsx": VALID_WORKBOOK,
            ".b.xlsx": VALID_WORKBOOK,
        },
    )
    result = consolidate_folder(spark, folder, output, Release.CURRENT, domains)
    assert result.runs.select("n_files", "n_rows").collect() == [(3, 6)]


@pytest.mark.parametrize(
    ("files", "error", "complaint"),
    [
        ({}, FileNotFoundError, "No such folder"),
        ({"notes.txt": b"notes"}, FileNotFoundError, "No workbooks"),
        (
            {"a.xlsx": VALID_WORKBOOK, "empty.xlsx": b""},
            DeliveryRejected,
            "empty.xlsx: unreadable",
        ),
        (
            {"a.xlsx": VALID_WORKBOOK, "._a.xlsx": b"junk"},
            DeliveryRejected,
            "_a.xlsx: unreadable",
        ),
        (
            {"a.xlsx": make_workbook(make_sheet(make_report_row(phase="x")))},
            DeliveryRejected,
            "bad_label: phase",
        ),
    ],
)
def test_rejected_folder_leaves_no_output(
    spark, domains, tmp_path, output, files, error, complaint
):
    folder = write_files(tmp_path / "in", files)
    with pytest.raises(error, match=complaint):
        consolidate_folder(spark, folder, output, Release.CURRENT, domains)
    assert not Path(output).exists()
