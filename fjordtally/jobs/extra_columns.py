"""Consolidation with schema evolution: sheet columns outside the release schema are preserved."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from fjordtally.analysis.workbooks import audit, validate_workbooks
from fjordtally.functions.quoting import quoted_name
from fjordtally.operators.labels import LabelDomains
from fjordtally.operators.lookup import Lookup
from fjordtally.operators.validation import normalise
from fjordtally.schema import fact_schema
from fjordtally.sources import folders
from fjordtally.sources.tables import sort_for_storage, read_table, stage, write_parts
from fjordtally.sources.workbooks import select_declared_rows

log = logging.getLogger(__name__)

MAX_EXTRA_COLUMNS = 1000

_FACT_COLUMNS = ("file_path", "row_no", *fact_schema().names)


@dataclass(frozen=True)
class ExtraColumnsLoadResult:
    """The stored fact table, and the ``file_path`` and ``error`` of each rejected workbook."""

    facts: DataFrame
    refused: DataFrame


def consolidate_with_extras(
    files_df: DataFrame, output: str, domains: LabelDomains | None = None
) -> ExtraColumnsLoadResult:
    """Load all valid workbooks into the new folder ``output``, even if their headers differ.

    Each extra heading becomes a column, null for files that lack it. Its type is string, numeric, or
    a struct of both if the sheets mix types. Case-insensitive name collisions are resolved by
    appending underscores; the column metadata always stores the original ``heading``.
    """
    spark = files_df.sparkSession
    folders.require_absent(spark, output)
    validated_df = validate_workbooks(
        files_df, domains or LabelDomains.standard(spark), with_extras=True
    )
    validated_df = stage(validated_df, "decoded-workbooks")
    invalid_files_df = audit(validated_df).where("status != 'ok'")
    rejected_files = Lookup(
        invalid_files_df.selectExpr("file_path", "status || ': ' || detail AS error")
    )
    valid_df = rejected_files.join(validated_df, ["file_path"], "left_anti")
    facts_df = normalise(select_declared_rows(valid_df)).select(
        *_FACT_COLUMNS, *_extra_columns(valid_df)
    )
    with folders.publishing(spark, output) as temp_output:
        counts = write_parts(
            temp_output, facts=sort_for_storage(facts_df), refused=rejected_files.frame
        )
    if counts["refused"]:
        log.warning(
            "%d workbooks were refused; see %s/refused", counts["refused"], output
        )
    return ExtraColumnsLoadResult(
        read_table(spark, f"{output}/facts"), read_table(spark, f"{output}/refused")
    )


def unpivot_extra_columns(facts_df: DataFrame, *id_columns: str) -> DataFrame:
    """Unpivot to one row per non-null extra value, keeping ``id_columns``. Rows with none appear once."""

    def build_entry(field: StructField) -> Column:
        value, typed_values = F.col(quoted_name(field.name)), {
            "text": None,
            "number": None,
        }
        if isinstance(field.dataType, StructType):
            typed_values = {
                value_type: value[value_type] for value_type in typed_values
            }
        else:
            typed_values["text" if field.dataType == StringType() else "number"] = value
        entry = F.struct(
            *map(F.lit, (field.metadata["heading"], *typed_values.values()))
        )
        return F.when(value.isNotNull(), entry.cast(entry_schema))

    entry_schema = (
        "struct<extra_column: string, extra_text: string, extra_number: double>"
    )
    entries = F.array(
        *(
            build_entry(field)
            for field in facts_df.schema
            if "heading" in field.metadata
        )
    )
    return facts_df.select(
        *id_columns,
        F.inline_outer(F.array_compact(entries.cast(f"array<{entry_schema}>"))),
    )


def _extra_columns(records_df: DataFrame) -> list[Column]:
    cells_df = records_df.select(F.explode("extras").alias("heading", "cell"))
    type_counts_df = cells_df.groupBy("heading").agg(
        F.count("cell.text"), F.count("cell.number")
    )
    heading_stats = type_counts_df.orderBy("heading").take(MAX_EXTRA_COLUMNS + 1)
    if len(heading_stats) > MAX_EXTRA_COLUMNS:
        raise ValueError(
            f"The workbooks have more than {MAX_EXTRA_COLUMNS} extra columns."
        )
    columns, used_names = [], set(_FACT_COLUMNS)
    for heading, n_strings, n_numbers in heading_stats:
        name = heading
        value = F.try_element_at("extras", F.lit(heading))
        while name.casefold() in used_names:
            name += "_"
        used_names.add(name.casefold())
        if not (n_strings and n_numbers):
            value = value["number" if n_numbers else "text"]
        columns.append(value.alias(name, metadata={"heading": heading}))
    return columns
