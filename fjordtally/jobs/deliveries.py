"""All-or-nothing consolidation: a delivery with any validation error publishes no rows.

Any number of deliveries can be validated in parallel. Results are aggregated per file and then per
delivery, so a large file or delivery keeps the parallelism of its input rows. The output folder
contains two Parquet tables: ``facts``, and ``runs`` with each delivery's counts and error.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fjordtally.analysis.workbooks import audit, validate_workbooks
from fjordtally.errors import DeliveryRejected
from fjordtally.operators.labels import LabelDomains
from fjordtally.operators.lookup import Lookup, join_lookup
from fjordtally.operators.validation import validate_rows, failed_columns, normalise
from fjordtally.schema import Release, report_schema
from fjordtally.session import checkpoint, run_concurrently
from fjordtally.sources import folders
from fjordtally.sources.tables import sort_for_storage, read_table, stage, write_table
from fjordtally.sources.workbooks import select_declared_rows, scan_folder

log = logging.getLogger(__name__)

_WORKBOOK_RUN_KEYS = ("search_dir", "release_id")


@dataclass(frozen=True)
class DeliveryLoadResult:
    """The tables written by a completed load. ``runs`` has ``n_files``, ``n_rows`` and any ``error``."""

    facts: DataFrame
    runs: DataFrame


def validate_files(
    reports_df: DataFrame, domains: LabelDomains, release: str
) -> DataFrame:
    """Return ``n_rows`` and any validation ``error`` per ``file_id``, without reading measures."""
    file_stats_df = (
        validate_rows(reports_df, domains, release)
        .groupBy("file_id")
        .agg(
            F.count("*").alias("n_rows"),
            F.bit_or("faults").alias("faults"),
            F.expr("min(row_no) FILTER (WHERE faults != 0)").alias("first_bad_row"),
        )
    )
    error = F.format_string(
        "invalid %s, first in row %d",
        F.array_join(failed_columns(), ", "),
        "first_bad_row",
    )
    return file_stats_df.select(
        "file_id", "n_rows", F.when(F.col("faults") != 0, error).alias("error")
    )


def _validate_listed_files(
    reports_df: DataFrame, files_df: DataFrame, domains: LabelDomains, release: str
) -> DataFrame:
    """Return validation results for the listed files that have rows or belong to this release."""
    file_results_df = files_df.join(
        validate_files(reports_df, domains, release), "file_id", "left"
    )
    return file_results_df.where(f"n_rows > 0 OR release_id = '{Release(release)}'")


def _aggregate_by_delivery(file_results_df: DataFrame) -> DataFrame:
    return file_results_df.groupBy("search_dir").agg(
        F.count("*").alias("n_files"),
        F.count("error").alias("n_faulty_files"),
        F.expr("coalesce(sum(n_rows), 0)").alias("n_rows"),
        F.expr("min(file_path || ': ' || error)").alias("error"),
    )


def validate_deliveries(
    reports_df: DataFrame, files_df: DataFrame, domains: LabelDomains, release: str
) -> DataFrame:
    """Return the ``runs`` that :func:`consolidate_deliveries` would report, as a dry run."""
    return _aggregate_by_delivery(
        _validate_listed_files(reports_df, files_df, domains, release)
    )


def consolidate_deliveries(
    reports_df: DataFrame,
    files_df: DataFrame,
    domains: LabelDomains,
    release: str,
    output: str,
) -> DeliveryLoadResult:
    """Load typed report rows, treating each ``search_dir`` in ``files_df`` as a delivery.

    Rows from files not listed in ``files_df`` are excluded.
    """
    folders.require_absent(reports_df.sparkSession, output)
    file_results_df = checkpoint(
        _validate_listed_files(reports_df, files_df, domains, release)
    )
    runs = Lookup(_aggregate_by_delivery(file_results_df))
    valid_files_df = _filter_to_valid_runs(
        file_results_df.select("file_id", "search_dir"), runs, ["search_dir"]
    )
    valid_df = join_lookup(reports_df, valid_files_df, ["file_id"]).select(
        "search_dir", *reports_df.columns
    )
    return _publish(valid_df, runs, output)


def consolidate_workbooks(
    files_df: DataFrame, domains: LabelDomains, output: str
) -> DeliveryLoadResult:
    """Load workbooks, treating each ``(search_dir, release_id)`` pair as a delivery.

    A delivery also fails if it has no workbooks, or if its workbooks' headers differ.
    """
    folders.require_absent(files_df.sparkSession, output)
    return _publish(*_validate_workbook_deliveries(files_df, domains), output)


def consolidate_folder(
    spark: SparkSession,
    search_dir: str,
    output: str,
    release: str,
    domains: LabelDomains | None = None,
) -> DeliveryLoadResult:
    """Load all workbooks under one folder, or raise without writing any output."""
    files_df = scan_folder(spark, search_dir, release)
    folders.require_absent(spark, output)
    valid_df, runs = _validate_workbook_deliveries(
        files_df, domains or LabelDomains.standard(spark)
    )
    run = runs.frame.first()
    if run is None or run.n_files == 0:
        raise FileNotFoundError(f"No workbooks below {search_dir}")
    if run.error:
        raise DeliveryRejected(run.error)
    return _publish(valid_df, runs, output)


def _validate_workbook_deliveries(
    files_df: DataFrame, domains: LabelDomains
) -> tuple[DataFrame, Lookup]:
    """Return the rows from valid deliveries and the validation result for every delivery."""
    # Stage the decoded data: decoding is by far the costliest step, and both the audit and load need it.
    validated_df = stage(validate_workbooks(files_df, domains), "decoded-workbooks")
    error_sql = """
        CASE WHEN count(file_path) = 0 THEN 'no workbooks'
             WHEN bool_or(status != 'ok') THEN min(file_path || ': ' || status || ': ' || detail)
             WHEN min(header) != max(header) THEN 'the headers of its workbooks differ' END"""
    runs = Lookup(
        audit(validated_df)
        .unionByName(files_df.select(*_WORKBOOK_RUN_KEYS), allowMissingColumns=True)
        .groupBy(*_WORKBOOK_RUN_KEYS)
        .agg(
            F.count("file_path").alias("n_files"),
            F.expr("coalesce(sum(n_rows), 0)").alias("n_rows"),
            F.expr(error_sql).alias("error"),
        )
    )
    valid_df = _filter_to_valid_runs(
        select_declared_rows(validated_df), runs, _WORKBOOK_RUN_KEYS
    )
    return valid_df.select("file_path", "row_no", *report_schema().names), runs


def _filter_to_valid_runs(
    df: DataFrame, runs: Lookup, join_keys: Sequence[str]
) -> DataFrame:
    return runs.where("error IS NULL").join(df, join_keys, "left_semi")


def _publish(valid_df: DataFrame, runs: Lookup, output: str) -> DeliveryLoadResult:
    """Write rows from valid deliveries to ``facts`` and all validation results to ``runs``."""
    spark = valid_df.sparkSession
    facts_df = normalise(valid_df)
    with folders.publishing(spark, output) as temp_output:
        n_rows, n_runs, n_failed = run_concurrently(
            spark,
            lambda: write_table(sort_for_storage(facts_df), f"{temp_output}/facts"),
            lambda: write_table(runs.frame, f"{temp_output}/runs"),
            runs.frame.where("error IS NOT NULL").count,
        )
    log.info(
        "%s: %d rows published from %d deliveries", output, n_rows, n_runs - n_failed
    )
    if n_failed:
        log.warning("%d of %d deliveries failed; see %s/runs", n_failed, n_runs, output)
    return DeliveryLoadResult(
        read_table(spark, f"{output}/facts", facts_df.schema),
        read_table(spark, f"{output}/runs", runs.frame.schema),
    )
