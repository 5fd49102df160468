"""Summarise incoming workbooks and find errors that would fail a load."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fjordtally.operators.labels import LabelDomains
from fjordtally.operators.lookup import join_lookup
from fjordtally.operators.validation import (
    PERIOD_ERROR_BIT,
    validate_values,
    failed_columns,
)
from fjordtally.session import checkpoint
from fjordtally.sources.workbooks import (
    HEADER_ROW,
    declared_columns,
    is_workbook,
    read_reports,
    read_sheet_cells,
)


def summarise_folders(files: DataFrame) -> DataFrame:
    """List the workbooks a load would read from each search directory, and count ignored files.

    Only paths are collected, not file contents, so each row is bounded by its directory listing.
    """
    is_included = is_workbook()
    return files.groupBy("search_dir").agg(
        F.when(F.bool_or(is_included), "ready").otherwise("no_files").alias("status"),
        F.count_if(is_included).alias("n_files"),
        F.count_if(~is_included).alias("n_ignored"),
        F.sum(F.when(is_included, F.col("n_bytes")).otherwise(0)).alias("n_bytes"),
        F.sort_array(F.collect_list(F.when(is_included, F.col("file_path")))).alias(
            "file_paths"
        ),
    )


def validate_workbooks(
    files: DataFrame, domains: LabelDomains, with_extras: bool = False
) -> DataFrame:
    """Validate each record from :func:`read_reports` against its file's release."""
    return validate_values(
        read_reports(files, with_extras), domains, F.col("release_id")
    )


def audit(validated: DataFrame) -> DataFrame:
    """Report the first failed check per workbook in the output of :func:`validate_workbooks`.

    ``status`` is ``unreadable``, ``missing_column``, ``bad_type``, ``bad_label``, ``bad_month`` or
    ``ok``. ``detail`` lists the failing columns, or the read error for an unreadable file.
    """
    expected_columns = declared_columns()
    type_errors = F.when(
        F.size("mistyped") > 0, F.array_intersect("mistyped", expected_columns)
    )
    workbooks = validated.groupBy("file_path", "search_dir", "release_id").agg(
        F.max("read_error").alias("read_error"),
        F.max("header").alias("header"),
        F.max(type_errors).alias("mistyped"),
        F.bit_or("faults").alias("faults"),
        F.count_if(F.col("row_no") > HEADER_ROW).alias("n_rows"),
    )
    status_sql = f"""
        CASE WHEN read_error IS NOT NULL THEN 'unreadable'
             WHEN size(missing) > 0 THEN 'missing_column'
             WHEN size(mistyped) > 0 THEN 'bad_type'
             WHEN faults NOT IN (0, {PERIOD_ERROR_BIT}) THEN 'bad_label'
             WHEN faults = {PERIOD_ERROR_BIT} THEN 'bad_month'
             ELSE 'ok' END"""
    error_columns_sql = """
        CASE WHEN size(missing) > 0 THEN missing
             WHEN size(mistyped) > 0 THEN mistyped
             WHEN faults != 0 THEN invalid END"""
    return workbooks.withColumns(
        {
            "missing": F.array_except(expected_columns, "header"),
            "invalid": failed_columns(),
        }
    ).selectExpr(
        "file_path",
        "search_dir",
        "release_id",
        f"{status_sql} AS status",
        f"coalesce(read_error, array_join({error_columns_sql}, ', ')) AS detail",
        "IF(read_error IS NULL, n_rows, NULL) AS n_rows",
        "header",
    )


def detect_header_drift(files: DataFrame) -> DataFrame:
    """Compare each readable workbook's header with its release schema and a reference header.

    The reference is the directory's first workbook by path; matching workbooks are ``stackable``.
    """
    workbooks = files.where(is_workbook()).drop("modified_at", "n_bytes")
    headers = checkpoint(
        read_sheet_cells(workbooks, columns=())
        .where(f"row_no = {HEADER_ROW} AND read_error IS NULL")
        .selectExpr("file_path", "search_dir", "release_id", "texts AS header")
    )
    references = headers.groupBy("search_dir").agg(
        F.min_by("header", "file_path").alias("leading")
    )
    joined = join_lookup(headers, references, ["search_dir"])
    return joined.withColumn("declared", declared_columns()).selectExpr(
        "file_path",
        "array_except(declared, header) AS missing_columns",
        "filter(header, name -> NOT array_contains(declared, name)) AS extra_columns",
        "array_intersect(header, declared) = array_intersect(declared, header) AS same_order",
        "header = `leading` AS stackable",
    )
