"""Queries that replay a stored table through a streaming job and return its final output."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fjordtally.operators.labels import LabelDomains
from fjordtally.plans import sql
from fjordtally.sources.folders import create_temp_path
from fjordtally.sources.tables import TABLE_SCHEMAS, table_path
from fjordtally.streaming.backfill import backfill
from fjordtally.streaming.reports import (
    IntakeMonitor,
    LabelAlerts,
    StreamingCells,
    StreamingFacts,
    StreamingTotals,
)
from fjordtally.streaming.workbooks import WorkbookIntake


def _backfill_from_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    start: Callable,
    columns: Sequence[str] = (),
) -> None:
    """Backfill a streaming job from the named table, reading only ``columns`` if given."""
    table_schema = TABLE_SCHEMAS[name]
    schema = StructType(
        [table_schema[column] for column in columns or table_schema.names]
    )
    backfill(spark, table_path(data_dir, name), schema, start)


def stream_consolidate_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the consolidated table from a stream of report rows."""
    table = StreamingFacts(spark, create_temp_path(spark, "live-facts"))
    domains = LabelDomains.load(spark, data_dir)
    _backfill_from_table(
        spark, data_dir, "report_rows", partial(table.start, domains=domains)
    )
    return table.read()


STREAM_CONSOLIDATE_REPORTS_SQL = sql.valid_facts_sql()


def stream_municipality_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running totals for all municipalities after streaming every report row."""
    table = StreamingTotals(spark, create_temp_path(spark, "live-totals"))
    start = partial(table.start, domains=LabelDomains.load(spark, data_dir))
    _backfill_from_table(spark, data_dir, "report_rows", start, table.NEEDED_COLUMNS)
    return table.read()


STREAM_MUNICIPALITY_TOTALS_SQL = f"""
    SELECT {sql.BASE_KEYS}, count(*) AS n_rows, {sql.CLIMATE_TOTALS}
    FROM ({sql.valid_facts_sql()}) GROUP BY ALL"""


def stream_latest_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each cell from a stream of out-of-order report rows."""
    table = StreamingCells(spark, create_temp_path(spark, "live-cells"))
    _backfill_from_table(spark, data_dir, "report_rows", table.start)
    return table.read()


STREAM_LATEST_CELLS_SQL = f"""
    SELECT *, count(*) OVER cell AS n_seen FROM report_rows
    WINDOW cell AS (PARTITION BY {sql.REPORT_CELL_KEYS})
    QUALIFY row_number() OVER (cell ORDER BY {sql.NEWEST_FIRST}) = 1"""


def stream_label_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for out-of-domain labels found in a stream of report rows."""
    table = LabelAlerts(spark, create_temp_path(spark, "label-alerts"))
    listing_path = table_path(data_dir, "report_files")
    domains = LabelDomains.load(spark, data_dir)
    start = partial(table.start, listing=listing_path, domains=domains)
    _backfill_from_table(spark, data_dir, "report_rows", start, table.NEEDED_COLUMNS)
    return table.read()


STREAM_LABEL_ALERTS_SQL = f"""
    SELECT column_name, label, min(received_at) AS first_seen_at, max(received_at) AS last_seen_at,
           first(file_path ORDER BY received_at, file_id) AS first_file_path, count(*) AS n_rows
    FROM ({sql.UNLISTED_LABEL_ROWS}) JOIN report_files USING (file_id) GROUP BY ALL"""


def stream_daily_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return file counts, row counts and maximum arrival delay per day and model version."""
    table = IntakeMonitor(spark, create_temp_path(spark, "daily-intake"))
    start = partial(table.start, listing=table_path(data_dir, "report_files"))
    _backfill_from_table(spark, data_dir, "report_rows", start, table.NEEDED_COLUMNS)
    return table.read()


STREAM_DAILY_INTAKE_SQL = """
    SELECT to_timestamp(floor(epoch(received_at) / 86400) * 86400) AS day_start, version,
           count(DISTINCT file_id) AS n_files, count(*) AS n_rows,
           max(epoch_ms(received_at) - epoch_ms(timestamp_utc_generated)) AS max_delay_ms
    FROM report_rows JOIN report_files USING (file_id) GROUP BY ALL"""


def stream_workbook_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a stream of workbook files, deduplicating them so that each is loaded only once."""
    table = WorkbookIntake(spark, create_temp_path(spark, "workbook-intake"))
    _backfill_from_table(spark, data_dir, "workbooks", table.start)
    return table.read()
