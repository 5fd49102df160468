"""Export output variables as workbooks with one sorted sheet per variable."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fjordtally.errors import computing
from fjordtally.functions.measures import total
from fjordtally.jobs.extracts import filter_by_municipality
from fjordtally.operators.labels import LabelDomains
from fjordtally.operators.variables import (
    STANDARD_VARIABLES,
    SumVariable,
    Variable,
    VariableTables,
)
from fjordtally.schema import Release
from fjordtally.session import checkpoint, ensure_parallelism
from fjordtally.sources import folders
from fjordtally.sources.workbook_sink import (
    SheetSource,
    validate_sheet_names,
    publish_workbook,
    publish_workbooks,
)
from fjordtally.sources.workbooks import HEADER_ROW, read_sheet_cells


def export_workbook(
    facts: DataFrame,
    output: str,
    municipality: str,
    domains: LabelDomains,
    variables: Sequence[Variable] = STANDARD_VARIABLES,
    *,
    release: str = Release.CURRENT,
    value_column: str | None = None,
) -> None:
    """Write one municipality's variables to the new .xlsx file ``output``."""
    folders.require_absent(facts.sparkSession, output)
    municipality_facts = filter_by_municipality(facts, municipality)
    publish_workbook(
        _build_sheet_sources(
            municipality_facts, variables, domains, release, value_column
        ),
        output,
    )


def export_workbooks(
    facts: DataFrame,
    output: str,
    domains: LabelDomains,
    variables: Sequence[Variable] = STANDARD_VARIABLES,
    *,
    release: str = Release.CURRENT,
    value_column: str | None = None,
) -> None:
    """Write one workbook per non-null municipality to the new folder ``output``.

    Facts are aggregated before they are partitioned, so a high-traffic port causes little task
    skew. Every variable's table must have a ``municipality_name`` column.
    """
    folders.require_absent(facts.sparkSession, output)
    facts_with_municipality = facts.where("municipality_name IS NOT NULL")
    sheets = _build_sheet_sources(
        facts_with_municipality, variables, domains, release, value_column
    )
    publish_workbooks(sheets, output, split_by="municipality_name")


def _build_sheet_sources(
    facts, variables, domains, release, value_column
) -> list[SheetSource]:
    validate_sheet_names([variable.sheet_name for variable in variables])
    tables = VariableTables(
        facts, variables, release=release, value_column=value_column, domains=domains
    )
    sheets = []
    for variable in variables:
        with computing(variable.name):
            rows, columns = tables.source(variable)
            # Checkpoint plug-ins now: the job that writes all sheets can't tell which one failed.
            sheet_rows = rows if isinstance(variable, SumVariable) else checkpoint(rows)
        sheets.append(SheetSource(variable.sheet_name, sheet_rows, columns))
    return sheets


def _read_exported_cells(spark: SparkSession, path: str) -> DataFrame:
    """Read all sheets of an exported file or folder; an unreadable file fails the query."""
    folders.require_input(spark, path)
    binary_files = spark.read.load(folders.literal(path), format="binaryFile")
    files = binary_files.selectExpr("path AS file_path", "content AS file_bytes")
    assert_readable = F.assert_true(
        F.isnull("read_error"), F.concat_ws(": ", "file_path", "read_error")
    )
    return read_sheet_cells(ensure_parallelism(files), all_sheets=True).where(
        assert_readable.isNull()
    )


def read_workbook(spark: SparkSession, path: str) -> DataFrame:
    """Read each data row of an exported workbook with its position, keys as strings, and value."""
    keys_as_text = "zip_with(texts, numbers, (text, number) -> coalesce(text, string(bigint(number))))"
    key_arrays = {
        name: F.slice(name, 1, F.size(name) - 1) for name in ("texts", "numbers")
    }
    return (
        _read_exported_cells(spark, path)
        .where(F.col("row_no") > HEADER_ROW)
        .withColumns({"value": F.element_at("numbers", -1), **key_arrays})
        .selectExpr(
            "sheet_no", "sheet_name", "row_no", f"{keys_as_text} AS key_values", "value"
        )
    )


def describe_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Read back exported workbooks and return each sheet's header, row count and total.

    The municipality is taken from a sheet's first column and the values from its last.
    """
    sheet_keys = ["file_path", "sheet_no", "sheet_name"]
    # Pre-aggregate data rows by their text values, which allows a hash aggregation without a sort.
    texts = F.expr(f"IF(row_no = {HEADER_ROW}, texts, slice(texts, 1, 1))")
    partial_totals = (
        _read_exported_cells(spark, folder)
        .groupBy(
            *sheet_keys,
            (F.col("row_no") == HEADER_ROW).alias("is_header"),
            texts.alias("texts"),
        )
        .agg(
            F.count("*").alias("n"),
            F.sum(F.try_element_at("numbers", F.lit(-1))).alias("sum"),
        )
    )
    sheets = partial_totals.groupBy(*sheet_keys).agg(
        F.expr("max(get(texts, 0)) FILTER (WHERE NOT is_header)").alias(
            "municipality_name"
        ),
        F.expr("max(texts) FILTER (WHERE is_header)").alias("header"),
        F.expr("sum(IF(is_header, 0, n))").alias("n_rows"),
        total("sum").alias("total"),
    )
    return sheets.select(
        "municipality_name", "sheet_no", "sheet_name", "header", "n_rows", "total"
    )
