"""End-to-end CLI tests, from workbook ingestion to exporting a municipality's variables."""

from pathlib import Path

import pytest

from fjordtally.cli import main
from fjordtally.schema import PLAN_AREA, ZONE
from fjordtally.sources.periods import PeriodTable
from fjordtally.sources.tables import read_table, table_path
from fjordtally.streaming.workbooks import WorkbookIntake
from tests.awkward import make_csv_line
from tests.builders import (
    make_fact_row,
    facts,
    make_report_row,
    make_sheet,
    make_workbook,
    write_files,
)
from tests.spreadsheets import open_workbook

pytestmark = pytest.mark.usefixtures("spark")

BUILT_IN_LABELS = {
    ZONE: "Territorialområde",
    PLAN_AREA: "Norskehavet",
    "county_name": "Agder",
    "municipality_name": "Brimsund (4299)",
}


def run(command: str, **options) -> int:
    flags = (f"--{name.replace('_', '-')}={value}" for name, value in options.items())
    return main([command, "--release=20250304", *flags])


@pytest.fixture
def delivery(tmp_path) -> str:
    content = make_workbook(make_sheet(make_report_row(**BUILT_IN_LABELS, sum_kwh=2.5)))
    line = make_csv_line(**BUILT_IN_LABELS).encode()
    files = {"a.xlsx": content, "sub/b.xlsx": content, "c.csv": line + b"\nbad"}
    return write_files(tmp_path / "delivery", files)


def test_consolidates_workbooks_and_exports_variables(delivery, tmp_path, capsys):
    store_dir = tmp_path / "store"
    export_path = tmp_path / "variables.xlsx"
    assert run("consolidate", search_dir=delivery, output=store_dir) == 0
    assert "2 rows from 2 workbooks" in capsys.readouterr().out
    options = {
        "municipality": "Brimsund",
        "value_column": "verdi",
        "name_prefix": "skip_",
    }
    assert (
        run("variables", input=store_dir / "facts", output=export_path, **options) == 0
    )
    sheets = open_workbook(export_path.read_bytes())
    assert len(sheets) == 19
    assert sheets["skip_energ_per_voyage_type_kwh"] == {
        1: ["municipality_name", "vessel_type", "year", "voyage_type", "verdi"],
        2: ["Brimsund", "Cruise", 2023, "Domestic", 5.0],
    }


def test_validation_failure_prints_reason_and_exits_nonzero(
    delivery, tmp_path, output, capsys
):
    allowlist_path = tmp_path / "municipalities.txt"
    allowlist_path.write_text("Frostlandet\n", encoding="utf-8")
    assert (
        run(
            "consolidate",
            search_dir=delivery,
            output=output,
            municipalities=allowlist_path,
        )
        == 1
    )
    assert "a.xlsx: bad_label: municipality_name" in capsys.readouterr().err
    assert run("audit", search_dir=delivery, municipalities=allowlist_path) == 0
    assert capsys.readouterr().out.count("bad_label") == 2


def test_invalid_subfolder_does_not_block_other_subfolders(
    spark, tmp_path, output, capsys
):
    content = make_workbook(make_sheet(make_report_row(**BUILT_IN_LABELS)))
    files = {
        "vår/ny/a.xlsx": content,
        "høst/a.xlsx": content,
        "høst/b.xlsx": b"cut off",
    }
    root = write_files(tmp_path / "deliveries", files)
    assert run("consolidate-each", search_dir=root, output=output) == 0
    assert "høst/b.xlsx: unreadable" in capsys.readouterr().out
    loaded_df = read_table(spark, f"{output}/facts").select("file_path")
    assert loaded_df.collect() == [("vår/ny/a.xlsx",)]


def test_help_describes_the_named_queries(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    assert "county_rollup\n    Yearly energy" in capsys.readouterr().out


def test_csv_reports_are_loaded(delivery, output, capsys):
    assert run("consolidate-csv", search_dir=delivery, output=output) == 0
    assert "Set 1 lines aside" in capsys.readouterr().out


def test_watch_exits_after_processing_available_files(spark, delivery, output):
    assert run("watch", search_dir=delivery, output=output) == 0
    assert WorkbookIntake(spark, output).rows().count() == 1


def test_exports_custom_and_standard_variables(awkward_dir, output):
    facts_path, specs_path = (
        table_path(awkward_dir, name) for name in ("emission_facts", "variable_specs")
    )
    assert (
        run(
            "variables",
            input=facts_path,
            output=output,
            specs=specs_path,
            gases="co2",
            format="csv",
        )
        == 0
    )
    assert len(list(Path(output).glob("variable=*"))) == 10 + 5


def test_named_query_writes_output_table(spark, awkward_dir, output):
    assert (
        main(["query", "county_rollup", "--data-dir", awkward_dir, "--output", output])
        == 0
    )
    assert read_table(spark, output).select("area_level").distinct().count() == 3


def test_exports_variables_from_period_table(spark, tmp_path, output):
    for kwh in (1.0, 7.0):
        PeriodTable(spark, output).overwrite_periods(
            facts(spark, make_fact_row(sum_kwh=kwh))
        )
    export_path = tmp_path / "variables.xlsx"
    assert (
        run("variables", input=output, output=export_path, municipality="Brimsund") == 0
    )
    assert open_workbook(export_path.read_bytes())["energibehov_sum_kwh"][2][-1] == 7
