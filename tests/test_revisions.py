"""Tests for updating a consolidated table: upserts, republished periods and idempotent loads."""

import re
from datetime import timedelta
from pathlib import Path
from unittest.mock import Mock

import pytest

from fjordtally.jobs.incremental import ResumableLoad, IncrementalTotals
from fjordtally.jobs.revisions import (
    filter_latest_runs,
    republish_version,
    upsert_reports,
)
from fjordtally.jobs.vintages import Vintages
from fjordtally.schema import ELECTRIC_MEASURES, Release
from fjordtally.sources.periods import PeriodTable
from fjordtally.sources.tables import stage
from tests.builders import (
    EARLIER,
    LATER,
    RUN_TIME,
    make_fact_row,
    facts,
    inject_task_failure,
    listed_file,
    make_report_row,
    make_reports_df,
    table,
)
from tests.comparison import assert_same_rows, collect_records
from tests.test_plans import explain_plan, get_plan_operators


def run(year: int | None, at, kwh: float) -> dict:
    """Return the column values for one model run, using the year as the cell key."""
    return {"year": year, "timestamp_utc_generated": at, "sum_kwh": kwh}


def test_upsert_applies_only_strictly_newer_rows_and_is_idempotent(
    spark, domains, output
):
    existing = [
        run(1, EARLIER, 1),
        run(1, RUN_TIME, 2),
        run(2, RUN_TIME, 3),
        run(2, RUN_TIME, 3),
    ]
    existing += [run(None, None, 4), run(4, None, 5), run(9, RUN_TIME, 6)]
    incoming = [
        run(1, LATER, 10),
        run(1, LATER, 11),
        run(1, None, 12),
        run(2, RUN_TIME, 13),
    ]
    incoming += [run(None, EARLIER, 14), run(4, None, 15), run(5, None, 16)]
    reports_df = make_reports_df(
        spark,
        *(make_report_row(**values) for values in incoming),
        make_report_row(phase="unlisted")
    )

    period_table = PeriodTable(spark, output)
    period_table.overwrite_periods(
        facts(spark, *(make_fact_row(**values) for values in existing))
    )
    result = upsert_reports(period_table, reports_df, domains)
    assert sorted(result.facts.select("sum_kwh", "origin").collect()) == [
        *((kwh, "stored") for kwh in (3, 3, 5, 6)),
        (11, "replaced"),
        (14, "replaced"),
        (16, "inserted"),
    ]
    assert (result.n_inserted, result.n_replaced, result.n_ignored) == (1, 2, 2)
    assert period_table.quarantine(result.batch_no).count() == result.n_quarantined == 1

    rerun = upsert_reports(period_table, reports_df, domains)
    assert (rerun.n_inserted, rerun.n_replaced, rerun.n_ignored) == (0, 0, 5)
    assert_same_rows(
        collect_records(rerun.facts.drop("origin")),
        collect_records(result.facts.drop("origin")),
    )


def test_upsert_rewrites_only_changed_periods(spark, domains, output):
    period_table = PeriodTable(spark, output)
    period_table.overwrite_periods(
        facts(spark, *(make_fact_row(month=month) for month in (6, 7, 8)))
    )
    reports_df = make_reports_df(
        spark,
        make_report_row(timestamp_utc_generated=LATER),
        make_report_row(year_month="2023-08"),
    )
    for _ in range(2):
        upsert_reports(
            period_table, reports_df.drop(*ELECTRIC_MEASURES), domains, Release.LEGACY
        )
    assert dict(period_table.read().select("month", "batch_no").collect()) == {
        6: 0,
        7: 1,
        8: 0,
    }
    assert len(list(Path(output).glob("*/facts/*/*.parquet"))) == 4


def test_upsert_reads_only_required_rows_at_each_step(
    spark, domains, output, monkeypatch
):
    period_table = PeriodTable(spark, output)
    period_table.overwrite_periods(
        facts(spark, make_fact_row(), make_fact_row(month=9))
    )
    table_spy = Mock(wraps=period_table)
    stage_spy = Mock(wraps=stage)
    monkeypatch.setattr("fjordtally.jobs.revisions.stage", stage_spy)
    rows = [
        make_report_row(),
        make_report_row(year_month="2023-08"),
        make_report_row(year_month="2023-09", phase="unlisted"),
    ]
    result = upsert_reports(table_spy, make_reports_df(spark, *rows), domains)
    assert (result.n_inserted, result.n_ignored, result.n_quarantined) == (1, 1, 1)

    validated_df, candidates_df = (call.args[0] for call in stage_spy.call_args_list)
    assert "CollectMetrics" in get_plan_operators(
        validated_df
    ), "the periods should need no scan of their own"
    assert sorted(table_spy.read.call_args_list[0].kwargs["periods"]) == [
        "2023_7",
        "2023_8",
    ]
    assert candidates_df.select("origin").collect() == [("inserted",)]
    quarantine_df = table_spy.overwrite_periods.call_args.kwargs["quarantine"]
    assert re.search(r"PartitionFilters: \[.*NOT _valid", explain_plan(quarantine_df))


def test_upsert_handles_edge_case_periods_duplicates_and_no_valid_rows(
    spark, domains, output, either_size
):
    period_table = PeriodTable(spark, output)
    later_run = {"timestamp_utc_generated": LATER}
    period_table.overwrite_periods(
        facts(
            spark,
            make_fact_row(month=-7),
            make_fact_row(year=None, month=None),
            make_fact_row(),
        )
    )
    valid_rows = [
        make_report_row(year_month="2023-7", **later_run),
        make_report_row(year=None, year_month=None, **later_run),
    ]
    invalid_rows = [
        make_report_row(year_month="2023-Q3"),
        make_report_row(phase="", **later_run),
    ]

    def upsert(rows: list[dict]) -> tuple[int, ...]:
        result = upsert_reports(
            period_table, table(spark, "report_rows", rows), domains
        )
        return (
            result.n_inserted,
            result.n_replaced,
            result.n_quarantined,
            result.facts.count(),
        )

    assert upsert([]) == (0, 0, 0, 3)
    assert upsert(invalid_rows) == (0, 0, 2, 3)
    assert upsert(2 * (valid_rows + invalid_rows)) == (0, 2, 4, 3)
    assert dict(period_table.read().select("month", "batch_no").collect()) == {
        -7: 3,
        None: 3,
        7: 0,
    }
    invalid_df = table(spark, "report_rows", 2 * invalid_rows)
    assert period_table.quarantine(1).columns == [*invalid_df.columns, "failed_columns"]
    assert_same_rows(
        collect_records(period_table.quarantine(3).drop("failed_columns")),
        collect_records(invalid_df),
    )


def test_table_is_read_in_one_scan_after_many_loads(spark, output):
    period_table = PeriodTable(spark, output)
    for year in range(50):
        period_table.overwrite_periods(facts(spark, make_fact_row(year=year)))
    assert get_plan_operators(period_table.read()).count("Scan") == 1
    assert period_table.read().where("year = batch_no").count() == 50


def test_filter_latest_runs_keeps_ties_and_counts_duplicates(spark):
    runs = [run(1, EARLIER, 1), run(1, None, 2), run(1, LATER, 3), run(1, LATER, 3)]
    runs += [run(1, LATER, 4), run(2, None, 5), run(2, None, 6)]
    latest_df = filter_latest_runs(
        facts(spark, *(make_fact_row(**values) for values in runs))
    )
    assert sorted(latest_df.select("sum_kwh", "n_copies").collect()) == [
        (3, 2),
        (4, 1),
        (5, 1),
        (6, 1),
    ]


def test_republish_overwrites_only_delivered_periods(spark, domains, output):
    period_table = PeriodTable(spark, output)
    period_table.overwrite_periods(
        facts(
            spark,
            make_fact_row(),
            make_fact_row(),
            make_fact_row(month=8),
            make_fact_row(month=None),
        )
    )
    original_mtimes = {
        path: path.stat().st_mtime_ns for path in Path(output).rglob("*.parquet")
    }
    reports_df = make_reports_df(
        spark,
        make_report_row(version="v1.7.0", sum_kwh=5.0),
        make_report_row(version="v1.7.0", sum_kwh=6.0, year_month=None),
        make_report_row(version="v1.7.0", year_month="2023-08", phase="unlisted"),
        make_report_row(version="v1.6.0", year_month="2023-08"),
    )
    assert set(
        republish_version(period_table, reports_df, domains, "v1.7.0").collect()
    ) == {
        (2023, 7, True, 2, 1, 5.0, 1.0),
        (2023, 8, False, 0, 1, 1.0, 1.0),
        (2023, None, True, 1, 1, 6.0, 1.0),
    }
    assert {
        path: path.stat().st_mtime_ns for path in original_mtimes
    } == original_mtimes
    assert len(period_table.superseded_folders()) == 2
    assert period_table.read(as_of=0).count() == 4
    assert period_table.quarantine(1).select("phase").collect() == [("unlisted",)]

    first_run_records = collect_records(period_table.read().drop("batch_no"))
    republish_version(period_table, reports_df, domains, "v1.7.0")
    assert_same_rows(
        collect_records(period_table.read().drop("batch_no")), first_run_records
    )


def test_totals_are_independent_of_batching_and_process_each_file_once(
    spark, domains, output
):
    year_by_file_id = {1: 2023, 2: 2024, 3: 2024}
    reports_df = make_reports_df(
        spark,
        *(
            make_report_row(file_id=file_id, year=year)
            for file_id, year in year_by_file_id.items()
        )
    )
    totals = IncrementalTotals(spark, output)
    totals.create(facts(spark, make_fact_row(year=2022), make_fact_row()))
    for max_file_id in year_by_file_id:
        assert (
            totals.refresh(reports_df.where(reports_df.file_id <= max_file_id), domains)
            == 1
        )
    assert totals.refresh(reports_df, domains) == 0
    assert sorted(totals.read().select("year", "sum_kwh", "change_kind").collect()) == [
        (2022, 1.0, "unchanged"),
        (2023, 2.0, "updated"),
        (2024, 2.0, "inserted"),
    ]
    with pytest.raises(FileExistsError):
        totals.create(facts(spark, make_fact_row()))


def test_failed_load_exposes_no_partial_output_and_resumes(spark, domains, output):
    valid_rows = [make_report_row(file_id=file_id) for file_id in (1, 2, 2, 3, 9)]
    reports_df = make_reports_df(
        spark, *valid_rows, make_report_row(file_id=3, phase="")
    )
    files_df = table(spark, "report_files", map(listed_file, (1, 2, 3, 4)))
    job = ResumableLoad(spark, output)
    assert job.run(reports_df, files_df.where("file_id = 1"), domains) == 1
    with pytest.raises(Exception, match="outage"):
        job.run(inject_task_failure(reports_df), files_df, domains)
    assert job.summary().collect() == [(1, "loaded", 1, 1, 1.0)]

    assert job.run(reports_df, files_df, domains) == 2
    output_paths = sorted(Path(output).rglob("*"))
    assert job.run(reports_df, files_df, domains) == 0
    assert sorted(Path(output).rglob("*")) == output_paths
    assert sorted(job.summary().collect()) == [
        (1, "loaded", 1, 1, 1.0),
        (2, "loaded", 2, 2, 2.0),
        (3, "refused", 2, 0, 0.0),
    ]


def test_as_of_returns_point_in_time_value_of_each_cell(spark, domains, output):
    runs = [run(1, RUN_TIME, 1), run(1, EARLIER, 2), run(1, LATER, 3), run(2, None, 4)]
    reports_df = make_reports_df(
        spark,
        *(
            make_report_row(file_id=file_id, **values)
            for file_id, values in enumerate(runs)
        )
    )
    days = [RUN_TIME + timedelta(days=offset) for offset in range(-1, 4)]
    files = (
        listed_file(file_id, received_at=day) for file_id, day in enumerate(days[1:])
    )
    vintages = Vintages(spark, output)
    files = table(spark, "report_files", files)
    vintages.build(reports_df, files, domains)
    snapshots = [
        sorted(row.sum_kwh for row in vintages.as_of(day.date()).collect())
        for day in days
    ]
    assert snapshots == [[], [1], [1], [3], [3, 4]]
    with pytest.raises(FileExistsError):
        vintages.build(reports_df, files, domains)
