"""Tests for intermediate storage locations and the library's Spark session requirements."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext

from fjordtally.jobs.consolidate import consolidate_rows
from fjordtally.jobs.revisions import upsert_reports
from fjordtally.plans import loads, streams
from fjordtally.schema import Release
from fjordtally.session import get_shared_folder, with_settings
from fjordtally.sources.folders import create_temp_path
from fjordtally.sources.periods import PeriodTable
from tests.builders import make_report_row, make_reports_df, session_settings
from tests.comparison import assert_same_rows, query_duckdb, collect_records


def make_stub_session(master: str, conf: dict) -> SimpleNamespace:
    """Return a stub Spark session with no checkpoint directory set."""
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None, folders=[])
    context.setCheckpointDir = context.folders.append
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_cluster_uses_configured_checkpoint_dir():
    session = make_stub_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
    assert get_shared_folder(session) == "hdfs:///shared"
    assert session.sparkContext.folders == ["hdfs:///shared"]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_checkpoint_dir_raises(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_stub_session(master, {}))


def test_temp_paths_are_unique_and_under_shared_folder(spark):
    first_path = create_temp_path(spark, "x")
    second_path = create_temp_path(spark, "x")
    assert first_path != second_path
    assert Path(first_path).is_relative_to(get_shared_folder(spark))


def test_task_retries_do_not_affect_rows_or_counts(spark, domains, output):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")

    reports_df = make_reports_df(
        spark,
        *(make_report_row(year=year) for year in range(8)),
        make_report_row(phase="unlisted"),
    )
    flaky_df = reports_df.mapInArrow(fail_first_attempt, reports_df.schema)
    load_result = consolidate_rows(flaky_df, domains, Release.CURRENT, output)
    assert (
        load_result.n_published,
        load_result.n_quarantined,
        load_result.facts.count(),
    ) == (8, 1, 8)
    upsert_result = upsert_reports(
        PeriodTable(spark, f"{output} merged"), flaky_df, domains
    )
    assert (upsert_result.n_inserted, upsert_result.facts.count()) == (8, 8)


def test_with_settings_does_not_modify_caller_session(spark):
    with session_settings(spark, {"spark.sql.session.timeZone": "Europe/Oslo"}):
        isolated_df = with_settings(spark.range(3), {"spark.sql.caseSensitive": "true"})
    assert isolated_df.withColumn("ID", isolated_df.id + 1).select(
        "id", "ID"
    ).first() == (0, 1)
    assert (
        isolated_df.sparkSession.conf.get("spark.sql.session.timeZone") == "Europe/Oslo"
    )
    assert spark.conf.get("spark.sql.caseSensitive") == "false"


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (loads.consolidate_csv_reports, loads.CONSOLIDATE_CSV_REPORTS_SQL),
        (streams.stream_daily_intake, streams.STREAM_DAILY_INTAKE_SQL),
    ],
    ids=["parsing", "days"],
)
def test_results_are_independent_of_time_zone_and_ansi_mode(
    spark, awkward_dir, query, sql
):
    conf = {
        "spark.sql.session.timeZone": "Europe/Oslo",
        "spark.sql.ansi.enabled": "false",
    }
    with session_settings(spark, conf):
        result_df = query(spark, awkward_dir)
    assert_same_rows(collect_records(result_df), query_duckdb(awkward_dir, sql))
