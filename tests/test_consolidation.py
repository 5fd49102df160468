"""Tests for consolidating typed rows and CSV text: publishing, quarantine and load failures."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from fjordtally.errors import SchemaMismatch
from fjordtally.jobs.consolidate import (
    consolidate_csv,
    consolidate_releases,
    consolidate_rows,
)
from fjordtally.jobs.deliveries import consolidate_deliveries
from fjordtally.plans import loads
from fjordtally.schema import Release, fact_schema, report_schema
from fjordtally.sources.csv_reports import scan_csv_folder
from fjordtally.sources.folders import literal
from fjordtally.sources.tables import table_path
from tests.awkward import make_csv_line
from tests.builders import (
    RUN_TIME,
    make_domain_rows,
    inject_task_failure,
    listed_file,
    make_report_row,
    make_reports_df,
    table,
    write_tables,
)
from tests.comparison import collect_records

CURRENT = Release.CURRENT


def test_every_row_is_either_published_or_quarantined_unchanged(spark, domains, output):
    reports_df = make_reports_df(
        spark,
        make_report_row(),
        make_report_row(phase="x", year_month="2024-Q3"),
        make_report_row(),
    )
    result = consolidate_rows(reports_df, domains, CURRENT, output)
    assert (result.n_read, result.n_published, result.n_quarantined) == (3, 2, 1)
    assert {row.row_no for row in result.facts.collect()} == {2, 4}
    invalid_row = collect_records(reports_df)[1]
    assert collect_records(result.quarantine) == [
        {**invalid_row, "failed_columns": ["phase", "year_month"]}
    ]


def test_input_is_read_once_and_stored_facts_have_no_extra_columns(
    spark, domains, output
):
    n_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_read.add(batch.num_rows)
            yield batch

    reports_df = make_reports_df(
        spark,
        make_report_row(),
        make_report_row(phase="", year_month=None, municipality_name=""),
    )
    result = consolidate_rows(
        reports_df.mapInArrow(count_rows, reports_df.schema), domains, CURRENT, output
    )
    assert n_read.value == 2
    assert sorted(path.name for path in Path(output).iterdir()) == [
        "facts",
        "quarantine",
    ]
    assert (
        spark.read.parquet(literal(f"{output}/facts")).columns[2:]
        == fact_schema().names
    )
    assert result.quarantine.select("year_month", "municipality_name").collect() == [
        (None, "")
    ]


def test_existing_output_raises_and_is_not_modified(spark, domains, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        consolidate_rows(
            make_reports_df(spark, make_report_row()), domains, CURRENT, str(tmp_path)
        )
    assert [path.name for path in tmp_path.iterdir()] == ["notes.txt"]


def test_failed_write_leaves_no_partial_output(spark, domains, output):
    with pytest.raises(Exception, match="outage"):
        consolidate_rows(
            inject_task_failure(make_reports_df(spark, make_report_row())),
            domains,
            CURRENT,
            output,
        )
    assert not Path(output).exists()


def test_raises_on_missing_input_or_wrong_release_schema(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="report_rows"):
        loads.consolidate_reports(spark, str(tmp_path))
    table(spark, "legacy_rows", [make_report_row()]).write.parquet(
        table_path(tmp_path, "report_rows")
    )
    with pytest.raises(SchemaMismatch, match="sum_kwh_battery"):
        loads.consolidate_reports(spark, str(tmp_path))


def test_timestamp_ntz_is_interpreted_as_utc(spark, tmp_path):
    timestamp_ntz = F.expr("TIMESTAMP_NTZ '2025-02-19 02:34:52.031'")
    reports_df = make_reports_df(spark, make_report_row()).withColumn(
        "timestamp_utc_generated", timestamp_ntz
    )
    reports_df.write.parquet(table_path(tmp_path, "report_rows"))
    data_dir = write_tables(tmp_path, label_domains=make_domain_rows())
    (loaded_row,) = collect_records(loads.consolidate_with_quarantine(spark, data_dir))
    assert loaded_row["timestamp_utc_generated"] == RUN_TIME


def test_invalid_row_fails_only_its_own_delivery(spark, either_size, domains, output):
    valid_rows = [make_report_row(file_id=file_id) for file_id in (1, 2, 3, 3, 9)]
    reports_df = make_reports_df(
        spark, *valid_rows, make_report_row(file_id=2, phase="")
    )
    folder_by_file_id = {1: "spring", 2: "spring", 3: "autumn", 4: "autumn"}
    files_df = table(
        spark,
        "report_files",
        [listed_file(*entry) for entry in folder_by_file_id.items()],
    )
    result = consolidate_deliveries(reports_df, files_df, domains, CURRENT, output)
    assert result.facts.select("search_dir", "file_id").collect() == [("autumn", 3)] * 2
    assert sorted(result.runs.collect()) == [
        ("autumn", 2, 0, 2, None),
        ("spring", 2, 1, 3, "spring/report 2.xlsx: invalid phase, first in row 7"),
    ]


def test_releases_are_validated_separately_and_missing_measures_stay_null(
    spark, domains, output
):
    rows = [make_report_row(), make_report_row(row_no=3, phase="Fishing")]
    dfs_by_release = {
        Release.LEGACY: table(spark, "legacy_rows", rows),
        CURRENT: table(spark, "report_rows", rows),
    }
    result = consolidate_releases(dfs_by_release, domains, output)
    assert sorted(
        result.facts.select("release_id", "row_no", "sum_kwh_battery").collect()
    ) == [
        (Release.LEGACY, 2, None),
        (CURRENT, 2, 1.0),
        (CURRENT, 3, 1.0),
    ]
    assert result.quarantine.select("release_id", "row_no").collect() == [
        (Release.LEGACY, 3)
    ]


def test_raises_on_column_type_mismatch_between_releases(spark, domains, output):
    reports_df = make_reports_df(spark, make_report_row())
    dfs_by_release = {
        Release.LEGACY: reports_df.withColumn("file_id", F.lit("1")),
        CURRENT: reports_df,
    }
    with pytest.raises(SchemaMismatch, match="file_id"):
        consolidate_releases(dfs_by_release, domains, output)


def test_invalid_csv_lines_are_quarantined_with_reason(spark, domains, output):
    # The corrupt lines are synthetic test data.
    out_of_range_reason = "impossible year, number or time"
    expected_reasons = {
        "": "wrong number of fields",
        make_csv_line() + ",": "wrong number of fields",
        make_csv_line(timestamp_utc_generated=None) + '"open': "wrong number of fields",
        ",".join(report_schema().names): "wrong type: year",
        make_csv_line(sum_co="12,5"): "wrong type: sum_co",
        make_csv_line(sum_bc="NaN"): "wrong type: sum_bc",
        make_csv_line(
            timestamp_utc_generated="2025-02-19"
        ): "wrong type: timestamp_utc_generated",
        make_csv_line(year=70000): out_of_range_reason,
        make_csv_line(sum_co="-1e999"): out_of_range_reason,
        make_csv_line(
            timestamp_utc_generated="2025-02-19 24:00:00.000"
        ): out_of_range_reason,
        make_csv_line(
            timestamp_utc_generated="2025-02-19 23:59:60.000"
        ): out_of_range_reason,
        make_csv_line(phase=" Cruise"): "invalid value: phase",
    }
    lines_df = spark.createDataFrame(
        [(text,) for text in expected_reasons], "line_text string"
    )
    result = consolidate_csv(lines_df, domains, CURRENT, output)
    assert dict(result.quarantine.collect()) == expected_reasons
    assert result.n_published == 0


def test_line_with_wrong_encoding_is_quarantined_byte_for_byte(
    spark, domains, tmp_path, output
):
    line = make_csv_line().encode("latin-1")
    (tmp_path / "report.csv").write_bytes(line)
    result = consolidate_csv(scan_csv_folder(spark, tmp_path), domains, CURRENT, output)
    assert result.quarantine.select(F.col("line_text").cast("binary")).collect() == [
        (line,)
    ]


@pytest.mark.parametrize("name", ["år 2023/july.csv", "_b.csv", "_old/c.csv", ".d.csv"])
def test_csv_files_are_discovered_recursively_and_parsed_exactly(
    spark, domains, tmp_path, output, name
):
    path = tmp_path / "lev [2]" / name
    path.parent.mkdir(parents=True)
    line = make_csv_line(
        gt_group="gt1, 0-399", sum_co="-1.5E-3", sum_bc=None, phase=None
    )
    quoted_line = '"2023"' + line.removeprefix("2023").replace(",,", ',"",')
    header = ",".join(report_schema().names)
    path.write_text(
        f"\ufeff{header}\r\n{line}\r\n{quoted_line}\r\n", encoding="utf-8", newline=""
    )
    result = consolidate_csv(
        scan_csv_folder(spark, tmp_path / "lev [2]"), domains, CURRENT, output
    )
    assert (result.n_published, result.n_quarantined) == (2, 0)
    (row,) = collect_records(result.facts.distinct())
    assert (row["gt_group"], row["sum_co"], row["month"]) == ("gt1, 0-399", -0.0015, 7)
    assert (row["sum_bc"], row["phase"], row["timestamp_utc_generated"]) == (
        None,
        None,
        RUN_TIME,
    )
