"""Queries over workbook delivery folders archived in the ``workbooks`` table.

For a folder on disk, :func:`~fjordtally.sources.workbooks.scan_folder` returns the same DataFrame
of files, and :func:`~fjordtally.jobs.deliveries.consolidate_folder` runs the load end to end.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from fjordtally.analysis import workbooks as analysis
from fjordtally.jobs import deliveries
from fjordtally.jobs.extra_columns import consolidate_with_extras, unpivot_extra_columns
from fjordtally.operators.labels import LabelDomains
from fjordtally.session import ensure_parallelism
from fjordtally.sources.folders import create_temp_path
from fjordtally.sources.tables import stage, write_table
from fjordtally.sources.workbooks import (
    load_archived_files,
    select_data_rows,
    read_reports,
    find_unreadable_files,
)

log = logging.getLogger(__name__)


def _load_files_for_decoding(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(load_archived_files(spark, data_dir))


def consolidate_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate delivery folders whose workbooks are all valid and share the same header."""
    files = _load_files_for_decoding(spark, data_dir)
    domains = LabelDomains.load(spark, data_dir)
    return deliveries.consolidate_workbooks(
        files, domains, create_temp_path(spark, "consolidated")
    ).facts


def consolidate_extra_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate valid workbooks and unpivot the stored columns outside their release's schema."""
    files = _load_files_for_decoding(spark, data_dir)
    domains = LabelDomains.load(spark, data_dir)
    result = consolidate_with_extras(
        files, create_temp_path(spark, "consolidated"), domains
    )
    return unpivot_extra_columns(
        result.facts, "file_path", "row_no", "year", "sum_co2e"
    )


def discover_report_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the workbooks under each delivery folder and flag folders that have none."""
    return analysis.summarise_folders(load_archived_files(spark, data_dir))


DISCOVER_REPORT_FILES_SQL = """
    SELECT search_dir, IF(bool_or(taken), 'ready', 'no_files') AS status,
           count(*) FILTER (taken) AS n_files, count(*) FILTER (NOT taken) AS n_ignored,
           coalesce(sum(octet_length(file_bytes)) FILTER (taken), 0)::BIGINT AS n_bytes,
           coalesce(list(file_path ORDER BY file_path) FILTER (taken), []) AS file_paths
    FROM (SELECT *, suffix(file_path, '.xlsx') AS taken FROM workbooks) GROUP BY search_dir"""


def read_workbook_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read typed, unvalidated rows from all workbooks, recording and logging unreadable files."""
    files = _load_files_for_decoding(spark, data_dir).select("file_path", "file_bytes")
    reports = stage(read_reports(files), "decoded-workbooks")
    errors_path = create_temp_path(spark, "unreadable-files")
    if n_unreadable := write_table(find_unreadable_files(reports), errors_path):
        log.warning("%d workbooks could not be read; see %s", n_unreadable, errors_path)
    return select_data_rows(reports)


def audit_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the first validation check that each workbook would fail during consolidation."""
    files = _load_files_for_decoding(spark, data_dir)
    domains = LabelDomains.load(spark, data_dir)
    audit_results = analysis.audit(analysis.validate_workbooks(files, domains))
    return audit_results.select("file_path", "status", "n_rows")


def workbook_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each workbook's header with its release's schema and with the rest of its folder."""
    return analysis.detect_header_drift(_load_files_for_decoding(spark, data_dir))
