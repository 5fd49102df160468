"""A small edge-case dataset: ties, nulls, skewed keys, malformed strings and corrupt files.

All data is synthetic, including the corrupt text and files. Measures are small integers, so that
sums are exact and reliably tie or cancel to zero.
"""

import csv
import io
import random
from datetime import date, timedelta

from fjordtally.schema import MEASURES, Release, report_schema
from tests.builders import (
    CURRENT_LABELS,
    EARLIER,
    LATER,
    LEGACY_LABELS,
    RUN_TIME,
    make_archived_file,
    make_domain_rows,
    make_fact_row,
    listed_file,
    make_xlsx_package,
    make_report_row,
    make_sheet,
    make_workbook,
)

QUOTED_LABEL = "O'Hare \\ ${env:HOME} (0001)"
EDGE_CASE_STRINGS = [
    "",
    " Cruise",
    "cruise",
    "Cruise\n",
    "Brimsund (6003)\n",
    "Brimsund (603)",
    "Herøy",
    "Ulmevåg (6403)",
    "a (b) (1234)",
    '<&>"/..%2F=_x0041_',
    "ﬃ ligature",
    "\U0001f6a2 ship",
    "merknad " * 60,
]
PERIODS = ["2024-7", "2024-13", "202407", "7", "2023-+1", "2023-12-01", "2022-12", None]
INVALID_PERIODS = ["2024-Q3", "", "2023- 5", "2023-07 ", "2024-０７", "2023-1\n", "-"]
TIMES = [EARLIER, RUN_TIME, RUN_TIME, LATER, None]
PLACES = [
    ("Brimsund", "6003"),
    ("Brimsund", None),
    ("brimsund", "6003"),
    ("Frostlandet", None),
    ("Herøy (6503)", "6503"),
    ("Herøy (7003)", "7003"),
    ("Ulmevåg", "6403"),
    ("Ulmevåg", "7549"),
    ("Ulmevåg", None),
    ("Avleholm", "0915"),
    ("tab\tand\x01control\r", ""),
    (None, None),
    (None, "6003"),
]


def _random_overrides(rng: random.Random, labels: dict) -> dict:
    """Return random overrides that change few dimensions, so that many rows share a key."""
    dimensions = {
        column: rng.choice([*choices, None])
        for column, choices in labels.items()
        if rng.random() < 0.2 or column == "version"
    }
    measures = {
        name: rng.choice([None, 0.0, -1.0, 1.0, 1.0, 2.0, 4.0, 2048.0])
        for name in MEASURES
    }
    return {**dimensions, **measures, "timestamp_utc_generated": rng.choice(TIMES)}


def _facts(rng: random.Random) -> list[dict]:
    rows = []
    for _ in range(400):
        name, number = rng.choice(
            PLACES * 3 + [(text, None) for text in EDGE_CASE_STRINGS]
        )
        row = make_fact_row(**_random_overrides(rng, CURRENT_LABELS))
        row["municipality_name"], row["municipality_number"] = name, number
        if rng.random() < 0.7:
            row["year"] = rng.choice([None, -3, 2019, 2021, 2022, 2023, 2024, 32767])
            row["month"] = rng.choice([None, -7, 0, 1, 7, 12, 13])
        if rng.random() < 0.1:
            row[rng.choice(["vessel_type", "phase", "gt_group"])] = rng.choice(
                EDGE_CASE_STRINGS
            )
        rows.append(row)
    return rows + rows[:30] + [make_fact_row()] * 200


def _make_report_rows(rng: random.Random, labels: dict, first_id: int) -> list[dict]:
    files = []
    for file_index in range(14):
        rows = [
            make_report_row(**_random_overrides(rng, labels))
            for _ in range(120 if file_index == 0 else 12)
        ]
        for row in rows:
            if rng.random() < 0.2:
                row["year"], row["year_month"] = rng.choice(
                    [None, 2023, 2024]
                ), rng.choice(PERIODS)
            if file_index in (3, 7, 8, 13) and rng.random() < 0.7:
                for column in ["municipality_name", rng.choice(list(labels))]:
                    row[column] = rng.choice(
                        [*EDGE_CASE_STRINGS, *CURRENT_LABELS[column]]
                    )
            if file_index in (5, 7) and rng.random() < 0.7:
                row["year_month"] = rng.choice(INVALID_PERIODS)
        files.append(rows)
    row_a = make_report_row(phase=None, sum_co=0.0)
    row_b = make_report_row(municipality_name=QUOTED_LABEL)
    files += [files[1][::-1], files[1], files[1][1:]]
    files += [[row_a, row_a, row_b], [row_a, row_b, row_b], [row_b, row_a, row_a]]
    files += [
        [make_report_row(sum_co=None, sum_ch4=2.0)],
        [make_report_row(sum_co=2.0, sum_ch4=None)],
    ]
    files += [
        [make_report_row(phase=None)],
        [make_report_row(phase="")],
        [make_report_row(vessel_type=None)],
    ]
    return [
        {**row, "file_id": file_id, "row_no": row_no}
        for file_id, rows in enumerate(files, first_id)
        for row_no, row in enumerate(rows, 2)
    ]


def _make_listing(rng: random.Random) -> list[dict]:
    """Build a file listing that omits some files with rows and includes some without any."""
    timestamps = [
        base + timedelta(hours=delay)
        for base in (EARLIER, RUN_TIME, LATER)
        for delay in (0, 21)
    ]
    return [
        listed_file(
            file_id, f"levering {file_id // 2}", received_at=rng.choice(timestamps)
        )
        for file_id in [*range(1, 30), *range(101, 130)]
        if file_id % 100 not in (9, 12)
    ]


def make_csv_line(**overrides) -> str:
    row = make_report_row(timestamp_utc_generated="2025-02-19 02:34:52.031") | overrides
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(
        row[name] for name in report_schema().names
    )
    return buffer.getvalue()


def _make_csv_lines() -> list[dict]:
    amounts = [
        "+.5",
        "5.",
        "-1E-3",
        "1e999",
        "NaN",
        "Infinity",
        "n/a",
        "12,5",
        " 1",
        "1d",
        "0x1p3",
    ]
    timestamps = [
        "2025-02-30 10:00:00.000",
        "2025-02-19 02:34:52",
        "2025-03-30 02:30:00.000",
        "45706",
    ]
    lines = [
        make_csv_line(),
        make_csv_line(),
        "",
        " ",
        "," * 29,
        ",".join(['""'] * 30),
        ",".join(report_schema().names),
        make_csv_line() + ",",
        make_csv_line().rpartition(",")[0],
        make_csv_line(municipality_name=QUOTED_LABEL),
        make_csv_line(year_month='say "07", 08'),
        *(make_csv_line(sum_kwh=amount) for amount in amounts),
        *(
            make_csv_line(year=year)
            for year in ["70000", "-32768", "2023.5", "2023 ", "#2023", None]
        ),
        *(make_csv_line(timestamp_utc_generated=timestamp) for timestamp in timestamps),
        *(make_csv_line(year_month=period) for period in PERIODS + INVALID_PERIODS[:5]),
        *(make_csv_line(vessel_type=text) for text in EDGE_CASE_STRINGS[:3]),
    ]
    return [
        {"file_id": 201, "line_no": n, "line_text": line}
        for n, line in enumerate(lines, 1)
    ]


def _make_workbooks() -> list[dict]:
    current_columns = report_schema().names
    legacy_columns = report_schema(Release.LEGACY).names
    valid_workbook = make_workbook(
        make_sheet(
            make_report_row(),
            None,
            make_report_row(municipality_name="Herøy (7003)", sum_co2e=None),
        )
    )
    legacy_release = {"release_id": Release.LEGACY.value}

    def make_workbook_with(**overrides) -> bytes:
        return make_workbook(
            make_sheet(make_report_row(), make_report_row(**overrides)), inline=True
        )

    duplicate_columns_sheet = make_sheet(
        make_report_row(), header=[*current_columns, "year", "note", "note"]
    )
    duplicate_columns_sheet[1][30] = "not a year"
    return [
        make_archived_file("good/a.xlsx", valid_workbook),
        make_archived_file(
            "good/år 2023/copy.xlsx", valid_workbook, modified_at=EARLIER
        ),
        make_archived_file("good/header only.xlsx", make_workbook(make_sheet())),
        make_archived_file(
            "good/loose period.xlsx",
            make_workbook_with(year_month="2024-7", phase=None),
        ),
        make_archived_file("good/ignored.XLSX", b"junk"),
        make_archived_file("good/ignored.xlsx.bak", valid_workbook),
        make_archived_file("none/notes.txt", b"notes"),
        make_archived_file("cut/a.xlsx", valid_workbook),
        make_archived_file("cut/b.xlsx", valid_workbook[: len(valid_workbook) // 2]),
        make_archived_file("lock/~$a.xlsx", b"\x07operator"),
        make_archived_file("lock/empty.xlsx", b""),
        make_archived_file(
            "torn/a.xlsx",
            make_xlsx_package('<row r="2"><c r="A2"><v>1</v></c></row><row'),
        ),
        make_archived_file("blank/a.xlsx", make_xlsx_package("")),
        make_archived_file(
            "blank/no header.xlsx", make_workbook([[], [2023, "2023-07"]])
        ),
        make_archived_file("order/a.xlsx", valid_workbook),
        make_archived_file(
            "order/b.xlsx",
            make_workbook(make_sheet(make_report_row(), header=current_columns[::-1])),
        ),
        make_archived_file(
            "reversed/a.xlsx",
            make_workbook(make_sheet(make_report_row(), header=current_columns[::-1])),
        ),
        make_archived_file(
            "extra/a.xlsx",
            make_workbook(make_sheet({"note": "x"}, header=["note", *current_columns])),
        ),
        make_archived_file("twice/a.xlsx", make_workbook(duplicate_columns_sheet)),
        make_archived_file(
            "short/a.xlsx",
            make_workbook(make_sheet(make_report_row(), header=legacy_columns)),
        ),
        make_archived_file(
            "short/b.xlsx",
            make_workbook(make_sheet(make_report_row(), header=legacy_columns)),
            **legacy_release,
        ),
        make_archived_file(
            "wide/a.xlsx",
            make_workbook_with(sum_kwh_battery="ukjent"),
            **legacy_release,
        ),
        make_archived_file(
            "newer/a.xlsx", make_workbook_with(phase="Fishing"), **legacy_release
        ),
        make_archived_file(
            "types/text.xlsx", make_workbook_with(sum_co2e="12,5", phase="x")
        ),
        make_archived_file("types/number.xlsx", make_workbook_with(year_month=202307)),
        make_archived_file("types/fraction.xlsx", make_workbook_with(year=2023.5)),
        make_archived_file("types/overflow.xlsx", make_workbook_with(year=70000)),
        make_archived_file(
            "types/time.xlsx", make_workbook_with(timestamp_utc_generated="i går")
        ),
        make_archived_file(
            "labels/a.xlsx",
            make_workbook_with(vessel_type=" Cruise", year_month="2024-Q3"),
        ),
        make_archived_file("month/a.xlsx", make_workbook_with(year_month="2024-Q3")),
    ]


def _make_requests(rng: random.Random) -> list[dict]:
    return [
        {
            "request_id": request_id,
            "municipality_name": rng.choice(
                ["Brimsund", "Ulmevåg", "Brimsund (6003)", "", "x"]
            ),
            "release_id": rng.choice([*Release, *Release, "2025"]),
            "value_column": rng.choice(
                [None, "", "verdi", "year", "Year", "voyage_type"]
            ),
            "out_path": f"exports/{rng.choice([0, request_id // 2])}.xlsx",
            "requested_at": rng.choice([EARLIER, RUN_TIME, LATER]),
        }
        for request_id in range(90)
    ]


def _make_specs() -> list[dict]:
    definitions = [
        ("plain", "x" * 31, "sum_nox", ["year", "phase"], None),
        ("other order", "å" * 31, "sum_nox", ["phase", "year"], ""),
        (
            "../up=1%20*",
            "s",
            "sum_bc",
            ["municipality_number", "month"],
            "a.b `c` ${d}",
        ),
        ("grand total", "s", "sum_bc", [], "year"),
        ("differs by case", "s", "sum_co", ["year"], "YEAR"),
        ("long sheet", "x" * 32, "sum_co", ["year"], None),
        ("upper case", "s", "SUM_CO2", ["year"], None),
        ("no measure", "s", None, ["year"], None),
        ("integer measure", "s", "year", ["phase"], None),
        ("no keys", "s", "sum_co", None, None),
        ("null key", "s", "sum_co", ["year", None], None),
        ("repeated key", "s", "sum_co", ["year", "year"], None),
        ("double key", "s", "sum_co", ["sum_kwh"], None),
        ("clash", "s", "sum_co", ["year"], "year"),
    ]
    columns = "variable_name", "sheet_name", "measure", "group_keys", "value_column"
    return [dict(zip(columns, definition)) for definition in definitions]


def _make_number_changes() -> list[dict]:
    chain = ["6003", *(str(number) for number in range(8000, 8011)), "0915"]
    changes = [(old, new, 2020) for old, new in zip(chain, chain[1:])]
    changes += [("6003", "9999", 2018), ("6403", "7600", 2024), ("6403", "7549", 2024)]
    changes += [
        ("6503", "7003", 2020),
        ("7003", "7004", 2020),
        ("7004", "7003", 2024),
        changes[0],
    ]
    return [
        {"old_number": old, "new_number": new, "changed_on": date(year, 1, 1)}
        for old, new, year in changes
    ]


def _domains() -> list[dict]:
    """Return the domain rows plus an unknown release and a tied-rank label that needs quoting."""
    extra_labels = [(Release.CURRENT.value, 1, QUOTED_LABEL), ("20260101", 0, "Herøy")]
    return make_domain_rows() + [
        dict(
            release_id=release,
            column_name="municipality_name",
            label_rank=rank,
            label=label,
        )
        for release, rank, label in extra_labels
    ]


def make_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    return {
        "emission_facts": _facts(rng),
        "report_rows": _make_report_rows(rng, CURRENT_LABELS, first_id=1),
        "legacy_rows": _make_report_rows(rng, LEGACY_LABELS, first_id=101),
        "csv_lines": _make_csv_lines(),
        "report_files": _make_listing(rng),
        "workbooks": _make_workbooks(),
        "export_requests": _make_requests(rng),
        "label_domains": _domains(),
        "variable_specs": _make_specs(),
        "number_changes": _make_number_changes(),
    }
