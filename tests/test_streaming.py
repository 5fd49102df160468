"""Tests for streaming jobs: restarts, crash recovery and out-of-order data."""

import os
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from fjordtally.errors import DeliveryRejected
from fjordtally.sources import batches, folders
from fjordtally.sources.batches import BatchTable
from fjordtally.sources.tables import TABLE_SCHEMAS
from fjordtally.streaming.backfill import backfill
from fjordtally.streaming.reports import (
    IntakeMonitor,
    LabelAlerts,
    StreamingCells,
    StreamingFacts,
    StreamingTotals,
)
from fjordtally.streaming.workbooks import WorkbookIntake, read_workbook_stream
from tests.builders import (
    EARLIER,
    LATER,
    listed_file,
    make_report_row,
    make_sheet,
    table,
    make_workbook,
    write_files,
)

REPORT_ROWS_SCHEMA = TABLE_SCHEMAS["report_rows"]


class LandingZone:
    """A streaming source directory for report rows, with an append-only listing of their files."""

    def __init__(self, spark, folder: Path):
        self.spark = spark
        self.path = str(folder / "new rows")
        self.listing = str(folder / "listing")
        os.mkdir(self.path)
        self.stream = spark.readStream.schema(REPORT_ROWS_SCHEMA).parquet(self.path)

    def receive(self, *rows: dict) -> None:
        table(self.spark, "report_rows", rows).coalesce(1).write.parquet(
            self.path, "append"
        )

    def list(self, *files: dict) -> None:
        table(self.spark, "report_files", files).write.parquet(self.listing, "append")


@pytest.fixture
def inbox(spark, tmp_path) -> LandingZone:
    return LandingZone(spark, tmp_path)


@pytest.fixture(params=["before publishing", "after publishing"])
def crash(request):
    """Return a function that runs a job and fails it before Spark commits the micro-batch."""
    original_move = folders.move

    def move_with_failure(spark, source, target):
        is_batch = Path(target).name.startswith("batch-")
        if not is_batch or request.param == "after publishing":
            original_move(spark, source, target)
        if is_batch:
            raise OSError("outage")

    def run_until_crash(start_query) -> None:
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(folders, "move", move_with_failure)
            with pytest.raises(StreamingQueryException, match="outage"):
                start_query().awaitTermination()

    return run_until_crash


def test_rows_are_appended_exactly_once_after_crash(
    spark, inbox, domains, output, crash
):
    job = StreamingFacts(spark, output)
    inbox.receive(
        make_report_row(row_no=2), make_report_row(row_no=3, phase="unlisted")
    )
    crash(lambda: job.start(inbox.stream, domains))
    inbox.receive(make_report_row(row_no=4))
    job.start(inbox.stream, domains).awaitTermination()
    assert sorted(job.read().select("row_no", "month").collect()) == [(2, 7), (4, 7)]
    assert job.quarantine().select("row_no", "failed_columns").collect() == [
        (3, ["phase"])
    ]


def test_running_totals_count_rows_exactly_once_after_crash(
    spark, inbox, domains, output, crash
):
    job = StreamingTotals(spark, output)
    inbox.receive(make_report_row(sum_kwh=5.0, sum_ch4=None))
    crash(lambda: job.start(inbox.stream, domains))
    inbox.receive(make_report_row(sum_kwh=-2.0, sum_ch4=None))
    job.start(inbox.stream, domains).awaitTermination()
    assert job.read().select("n_rows", "sum_kwh", "sum_ch4").collect() == [
        (2, 3.0, 0.0)
    ]


def test_late_rows_do_not_overwrite_newer_rows_across_snapshots(
    spark, inbox, output, monkeypatch
):
    monkeypatch.setattr(batches, "SNAPSHOT_INTERVAL", 3)
    job = StreamingCells(spark, output)
    arrivals = [(EARLIER, 1), (LATER, 2), (None, 2), (EARLIER, 2), (EARLIER, 2)]
    for file_id, (generated_at, expected_file_id) in enumerate(arrivals, 1):
        inbox.receive(
            make_report_row(
                file_id=file_id, timestamp_utc_generated=generated_at, phase=None
            )
        )
        job.start(inbox.stream).awaitTermination()
        assert job.read().select("file_id", "n_seen").collect() == [
            (expected_file_id, file_id)
        ]
    assert len(list(Path(output).glob("batch-*/cells_snapshot"))) == 1


def test_alerts_are_deduplicated_per_label(spark, inbox, domains, output):
    job = LabelAlerts(spark, output)
    inbox.list(listed_file(1, "late"), listed_file(2, "early", received_at=EARLIER))
    for file_id in (1, 2):
        inbox.receive(
            make_report_row(file_id=file_id, phase="Drifting"),
            make_report_row(file_id=9, phase="Other"),
        )
        job.start(inbox.stream, inbox.listing, domains).awaitTermination()
    assert job.alerts().select("label", "file_id").collect() == [("Drifting", 1)]
    assert job.read().select("first_file_path", "n_rows").collect() == [
        ("early/report 2.xlsx", 2)
    ]


def test_running_monitor_detects_newly_listed_files_and_counts_each_once(
    spark, inbox, output
):
    monitor = IntakeMonitor(spark, output)
    inbox.list(listed_file(1))
    inbox.receive(make_report_row(file_id=1))
    query = monitor.start(inbox.stream, inbox.listing, every="100 milliseconds")
    try:
        query.processAllAvailable()
        inbox.list(listed_file(2))
        inbox.receive(make_report_row(file_id=1, row_no=3), make_report_row(file_id=2))
        query.processAllAvailable()
    finally:
        query.stop()
    assert monitor.read().select("n_files", "n_rows", "max_delay_ms").collect() == [
        (2, 3, 0)
    ]


def test_rows_arriving_before_their_file_is_listed_are_not_lost(
    spark, inbox, domains, output
):
    monitor = IntakeMonitor(spark, f"{output}/intake")
    alerts_job = LabelAlerts(spark, f"{output}/alerts")
    inbox.list(listed_file(1))
    inbox.receive(
        make_report_row(file_id=1), make_report_row(file_id=2, phase="Drifting")
    )
    monitor.start(inbox.stream, inbox.listing).awaitTermination()
    alerts_job.start(inbox.stream, inbox.listing, domains).awaitTermination()
    assert (monitor.read().first().n_rows, alerts_job.alerts().count()) == (1, 0)

    inbox.list(listed_file(2))
    assert (monitor.read().first().n_rows, alerts_job.read().first().n_rows) == (2, 1)
    for row_no in (3, 4, 5):
        assert alerts_job.alerts().select("label", "file_id").collect() == [
            ("Drifting", 2)
        ]
        inbox.receive(make_report_row(file_id=1, row_no=row_no))
        alerts_job.start(inbox.stream, inbox.listing, domains).awaitTermination()
    assert BatchTable(spark, f"{output}/alerts").read("alerts").count() == 1


def test_backfill_limits_batch_size_by_bytes(spark, inbox, output):
    for file_id in range(5):
        inbox.receive(make_report_row(file_id=file_id))
    job = StreamingCells(spark, output)
    backfill(spark, inbox.path, REPORT_ROWS_SCHEMA, job.start, max_batch_bytes=1)
    assert BatchTable(spark, output).numbers() == list(range(5))
    assert job.read().first().n_seen == 5


def test_backfill_processes_old_files_in_place_in_multiple_batches(
    spark, inbox, domains, output
):
    for file_id in range(5):
        inbox.receive(make_report_row(file_id=file_id))
    for path in sorted(Path(inbox.path).glob("*.parquet"))[1:]:
        os.utime(path, (1e9, 1e9))
    job = StreamingFacts(spark, output)
    backfill(
        spark,
        inbox.path,
        REPORT_ROWS_SCHEMA,
        lambda stream_df: job.start(stream_df, domains),
    )
    assert BatchTable(spark, output).numbers() == [0, 1, 2]
    assert sorted(row.file_id for row in job.read().collect()) == list(range(5))


def test_workbook_intake_deduplicates_files_and_tolerates_non_workbooks(
    spark, tmp_path, output
):
    workbook_bytes = make_workbook(
        make_sheet(make_report_row(), make_report_row(sum_co2e=2.0))
    )
    job = WorkbookIntake(spark, output)
    for files in [
        {"a.xlsx": workbook_bytes, "~$a.xlsx": b"lock"},
        {"ny/b.xlsx": workbook_bytes, "c.txt": b"x"},
    ]:
        job.start(
            read_workbook_stream(spark, write_files(tmp_path / "drop", files))
        ).awaitTermination()
    deliveries = job.read().drop("file_path").collect()
    assert sorted(deliveries) == [(1, False, None, None), (2, True, 2, 3)]
    assert job.rows().count() == 2


def test_workbook_intake_loads_old_files_and_reports_hidden_files(
    spark, tmp_path, output
):
    job = WorkbookIntake(spark, output)
    landing_dir = tmp_path / "drop [2]"
    job.watch(
        write_files(
            landing_dir, {"new.xlsx": make_workbook(make_sheet(make_report_row()))}
        )
    )
    write_files(
        landing_dir, {"old.xlsx": make_workbook(make_sheet(make_report_row(year=2001)))}
    )
    os.utime(landing_dir / "old.xlsx", (1e9, 1e9))
    job.watch(str(landing_dir))
    assert job.rows().count() == 2
    with pytest.raises(DeliveryRejected, match="_old/v.xlsx, _u.xlsx"):
        job.watch(
            write_files(
                landing_dir, {"_u.xlsx": b"u", "_old/v.xlsx": b"v", ".DS_Store": b"x"}
            )
        )
