"""Test data builders for reports, facts and workbooks. All places and figures are synthetic."""

import io
import zipfile
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from fjordtally.schema import MEASURES, PLAN_AREA, ZONE, Release, report_schema
from fjordtally.settings import BROADCAST_BYTES, GROUP_ROWS, INLINE_LABELS
from fjordtally.sources.tables import TABLE_SCHEMAS, table_path

RUN_TIME = datetime(2025, 2, 19, 2, 34, 52, 31_000, tzinfo=UTC)
EARLIER = RUN_TIME - timedelta(days=90)
LATER = RUN_TIME + timedelta(days=170)
SERIAL_EPOCH = datetime(1899, 12, 30, tzinfo=UTC)

# Force the query plans meant for large data, even on small test inputs.
LARGE_DATA_CONF = {
    BROADCAST_BYTES.key: "-1",
    GROUP_ROWS.key: "1",
    INLINE_LABELS.key: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

LEGACY_LABELS = {
    "gt_group": ["Unknown", "gt1, 0-399", "gt2, 400-999"],
    "vessel_type": ["Cruise", "Tørrbulk", "Container/RoRo"],
    "phase": ["Cruise", "Node (berth)"],
    "voyage_type": ["Domestic", "Transitt"],
    ZONE: ["Indre sjøområde"],
    PLAN_AREA: ["Gråhavet"],
    "municipality_name": [
        "Brimsund (6003)",
        "Frostlandet",
        "Herøy (6503)",
        "Herøy (7003)",
        "Ulmevåg (6403)",
        "Avleholm (0915)",
    ],
    "county_name": ["Brimland", "Klemt og Lurv"],
    "municipality_voyage_type": ["Berthed", "Transit"],
    "version": ["v1.5.0"],
}
ADDED_LABELS = {
    "phase": ["Fishing"],
    "municipality_name": ["Ulmevåg (7549)"],
    "version": ["v1.6.0", "v1.7.0"],
}
CURRENT_LABELS = {
    name: labels + ADDED_LABELS.get(name, []) for name, labels in LEGACY_LABELS.items()
}


@contextmanager
def session_settings(spark, settings: dict[str, str]):
    """Temporarily apply Spark settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def make_domain_rows() -> list[dict]:
    return [
        {
            "release_id": release.value,
            "column_name": column,
            "label_rank": rank,
            "label": label,
        }
        for release, domains in [
            (Release.LEGACY, LEGACY_LABELS),
            (Release.CURRENT, CURRENT_LABELS),
        ]
        for column, labels in domains.items()
        for rank, label in enumerate(labels)
    ]


def make_report_row(**changes) -> dict:
    """Build a report row that is valid in both releases, then apply ``changes``."""
    return {
        "file_id": 1,
        "row_no": 2,
        "year": 2023,
        "year_month": "2023-07",
        **{column: labels[0] for column, labels in LEGACY_LABELS.items()},
        **dict.fromkeys(MEASURES, 1.0),
        "timestamp_utc_generated": RUN_TIME,
        **changes,
    }


def make_fact_row(**changes) -> dict:
    """Build the fact row derived from :func:`make_report_row`, then apply ``changes``."""
    derived = {
        "month": 7,
        "municipality_name": "Brimsund",
        "municipality_number": "6003",
    }
    return {**make_report_row(), **derived, **changes}


def listed_file(file_id: int, search_dir: str = "delivery", **changes) -> dict:
    return {
        "file_id": file_id,
        "search_dir": search_dir,
        "file_path": f"{search_dir}/report {file_id}.xlsx",
        "release_id": Release.CURRENT.value,
        "received_at": RUN_TIME,
        **changes,
    }


def make_archived_file(file_path: str, content: bytes, **changes) -> dict:
    return {
        "file_path": file_path,
        "search_dir": file_path.partition("/")[0],
        "release_id": Release.CURRENT.value,
        "modified_at": RUN_TIME,
        "file_bytes": content,
        **changes,
    }


def _to_arrow_table(name: str, rows) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[name]))


def table(spark, name: str, rows) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(name, rows), TABLE_SCHEMAS[name])


def make_reports_df(spark, *rows: dict) -> DataFrame:
    """Build a DataFrame of report rows, assigning ``row_no`` in input order."""
    return table(
        spark, "report_rows", ({**row, "row_no": n} for n, row in enumerate(rows, 2))
    )


def facts(spark, *rows: dict) -> DataFrame:
    return table(spark, "emission_facts", rows)


def inject_task_failure(df: DataFrame) -> DataFrame:
    """Simulate an outage by failing any task that evaluates ``sum_co2e``."""
    return df.withColumn("sum_co2e", F.raise_error("outage").cast("double"))


def write_files(folder: Path, files: dict[str, bytes]) -> str:
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return str(folder)


def write_tables(folder, **tables) -> str:
    for name, rows in tables.items():
        pq.write_table(_to_arrow_table(name, rows), table_path(folder, name))
    return str(folder)


def make_sheet(*rows: dict | None, header: list[str] | None = None) -> list[list]:
    """Build the cells of a report sheet. Pass None for a blank row."""
    header = report_schema().names if header is None else header
    return [
        header,
        *([row.get(name) for name in header] if row else [] for row in rows),
    ]


_MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def make_xlsx_package(
    sheet_data: str, shared_strings: str = "", book_options: str = ""
) -> bytes:
    """Build an XLSX package from the XML of its first sheet, stored after a notes sheet."""
    relationships = {"r1": "worksheets/sheet2.xml", "r2": "/xl/worksheets/sheet1.xml"}
    parts = {
        "xl/workbook.xml": f'<workbook {_MAIN_XMLNS} xmlns:r="{_RELATIONSHIPS_NS}">{book_options}<sheets>'
        '<sheet name="Data" sheetId="2" r:id="r1"/><sheet name="Notes" sheetId="1" r:id="r2"/>'
        "</sheets></workbook>",
        "xl/_rels/workbook.xml.rels": "<Relationships>"
        + "".join(
            f'<Relationship Id="{rel_id}" Type="{_RELATIONSHIPS_NS}/worksheet" Target="{target}"/>'
            for rel_id, target in relationships.items()
        )
        + f'<Relationship Id="r3" Type="{_RELATIONSHIPS_NS}/sharedStrings" Target="sharedStrings.xml"/>'
        "</Relationships>",
        "xl/worksheets/sheet1.xml": f"<worksheet {_MAIN_XMLNS}><sheetData>"
        '<row r="2"><c r="A2"><v>1999</v></c></row></sheetData></worksheet>',
        "xl/worksheets/sheet2.xml": f"<worksheet {_MAIN_XMLNS}><sheetData>"
        f"{sheet_data}</sheetData></worksheet>",
        "xl/sharedStrings.xml": f"<sst {_MAIN_XMLNS}>{shared_strings}</sst>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, part_xml in parts.items():
            archive.writestr(zipfile.ZipInfo(name), part_xml, zipfile.ZIP_DEFLATED)
    return buffer.getvalue()


def make_workbook(
    cells: list[list], inline: bool = False, book_options: str = ""
) -> bytes:
    """Build a workbook from rows of cells, independently of the library under test."""
    shared_strings, rows = [], []
    for row_no, row in enumerate(cells, 1):
        cells_xml = ""
        for col_index, value in enumerate(row):
            address = f'r="{"A" * (col_index // 26)}{chr(65 + col_index % 26)}{row_no}"'
            if isinstance(value, datetime):
                value = (value - SERIAL_EPOCH) / timedelta(days=1)
            if isinstance(value, str) and inline:
                cells_xml += (
                    f'<c {address} t="inlineStr"><is><t>{escape(value)}</t></is></c>'
                )
            elif isinstance(value, str):
                cells_xml += f'<c {address} t="s"><v>{len(shared_strings)}</v></c>'
                shared_strings.append(f"<si><t>{escape(value)}</t></si>")
            elif value is not None:
                cells_xml += f"<c {address}><v>{value!r}</v></c>"
        styled_blank = f'<c r="A{row_no}" s="1"/>'
        rows.append(f'<row r="{row_no}">{cells_xml or styled_blank}</row>')
    return make_xlsx_package("".join(rows), "".join(shared_strings), book_options)
