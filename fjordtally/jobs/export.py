"""Export each output variable as a separate table, in a folder named ``variable=<name>``."""

import logging
import re
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructType

from fjordtally.errors import computing
from fjordtally.functions.quoting import quoted_name
from fjordtally.jobs.extracts import filter_by_municipality
from fjordtally.operators.labels import LabelDomains
from fjordtally.operators.variables import (
    STANDARD_VARIABLES,
    SumVariable,
    Variable,
    VariableTables,
    get_grouping_keys,
)
from fjordtally.schema import Release, fact_schema, build_schema
from fjordtally.session import (
    fingerprint_input,
    create_small_dataframe,
    started,
    with_settings,
)
from fjordtally.sources import folders
from fjordtally.sources.periods import read_facts
from fjordtally.sources.tables import read_table

log = logging.getLogger(__name__)

_RUN_MARKER = "_RUN_"
_EXPORT_OPTIONS_FILE = "_CHOICES.json"
_FORMAT_OPTIONS = {
    "parquet": {},
    "csv": {
        "header": True,
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
}


def _folder_name(variable: Variable) -> str:
    """Return the variable's partition folder name, escaped to prevent path traversal."""
    unsafe_pattern = r"[^A-Za-z0-9_.\-\x80-\U0010ffff]"
    return "variable=" + re.sub(
        unsafe_pattern, lambda match: f"%{ord(match[0]):02X}", variable.name
    )


def case_sensitivity_settings(
    variables: Sequence[Variable], value_column: str | None = None
) -> dict[str, str]:
    """Return the Spark config needed to write a value column that differs from a key only by case."""
    name_collisions = (
        variable.value_name(value_column).lower() in map(str.lower, variable.keys)
        for variable in variables
        if isinstance(variable, SumVariable)
    )
    return {"spark.sql.caseSensitive": "true"} if any(name_collisions) else {}


def get_completed_variables(
    spark: SparkSession, output: str, variables: Sequence[Variable] = STANDARD_VARIABLES
) -> dict[str, int]:
    """Map the name of each fully exported variable to the number of the run that wrote it."""
    markers = folders.glob_relative(spark, output, f"variable=*/{_RUN_MARKER}*")
    run_by_folder = dict(marker.split(f"/{_RUN_MARKER}") for marker in markers)
    return {
        variable.name: int(run_by_folder[folder])
        for variable in variables
        if (folder := _folder_name(variable)) in run_by_folder
    }


def export_variables(
    facts: DataFrame,
    output: str,
    variables: Sequence[Variable] = STANDARD_VARIABLES,
    *,
    release: str = Release.CURRENT,
    value_column: str | None = None,
    domains: LabelDomains | None = None,
    file_format: str = "parquet",
    resume: bool = False,
) -> list[str]:
    """Write one table per variable under ``output`` and return the names of those written.

    Tables are written concurrently but published sequentially, in order. The first failure raises
    :class:`VariableExportFailed` and leaves earlier tables in place. ``resume`` then writes only
    the remaining tables, provided the input, selection and options match the first run. Without
    ``resume``, the output must not already exist. Rows are sorted if ``domains`` is provided.
    """
    spark = facts.sparkSession
    if file_format not in _FORMAT_OPTIONS:
        raise ValueError(
            f"Unknown format {file_format!r}; use {' or '.join(_FORMAT_OPTIONS)}."
        )
    if not resume:
        folders.require_absent(spark, output)
    completed = get_completed_variables(spark, output, variables)
    run_no = max(completed.values(), default=0) + 1
    pending = [variable for variable in variables if variable.name not in completed]
    tables = VariableTables(
        with_settings(facts, case_sensitivity_settings(pending, value_column)),
        pending,
        release=release,
        value_column=value_column,
        domains=domains,
    )
    folders.require_same_config(
        spark,
        f"{output}/{_EXPORT_OPTIONS_FILE}",
        **fingerprint_input(facts),
        release=Release(release).value,
        format=file_format,
        value_column=value_column or None,
        sorting=domains is not None,
    )

    def stage_variable(variable: Variable, staging_dir: str) -> str:
        staged_path = f"{staging_dir}/{_folder_name(variable)}"
        tables.table(variable).write.save(
            staged_path, file_format, **_FORMAT_OPTIONS[file_format]
        )
        folders.touch(spark, f"{staged_path}/{_RUN_MARKER}{run_no}")
        return staged_path

    with (
        folders.staging_folder(spark, output) as staging_dir,
        started(
            spark,
            (partial(stage_variable, variable, staging_dir) for variable in pending),
        ) as futures,
    ):
        for variable, future in zip(pending, futures):
            with computing(variable.name):
                folders.move(
                    spark, future.result(), f"{output}/{_folder_name(variable)}"
                )
            log.info("%s: wrote variable %s", output, variable.name)
    return [variable.name for variable in pending]


def export_municipality(
    spark: SparkSession,
    facts_path: str,
    output: str,
    release: str,
    municipality: str,
    value_column: str | None = None,
    domains: LabelDomains | None = None,
) -> list[str]:
    """Export one municipality's sorted standard variables from the fact table at ``facts_path``."""
    release = Release(release)
    folders.require_absent(spark, output)
    return export_variables(
        filter_by_municipality(read_facts(spark, facts_path), municipality),
        output,
        release=release,
        value_column=value_column,
        domains=domains or LabelDomains.standard(spark),
    )


def read_variable(
    spark: SparkSession,
    output: str,
    variable: Variable,
    schema: StructType | None = None,
) -> DataFrame:
    """Read one variable's table from a Parquet export."""
    return read_table(spark, f"{output}/{_folder_name(variable)}", schema)


def read_export(
    spark: SparkSession,
    output: str,
    variables: Sequence[SumVariable] = STANDARD_VARIABLES,
    value_column: str | None = None,
    numbered: bool = False,
) -> DataFrame:
    """Read a full Parquet export as ``variable``, all grouping keys (null if unused) and ``value``.

    ``numbered`` adds ``row_no``, the row's position in its stored table. It is intended for
    single-municipality exports, where table size is bounded by the label domains regardless of the
    number of fact rows.
    """
    group_keys = get_grouping_keys(variables)
    value_names = dict.fromkeys(
        variable.value_name(value_column) for variable in variables
    )
    schema = build_schema(
        **{key: fact_schema()[key].dataType for key in group_keys},
        **dict.fromkeys(value_names, DoubleType()),
        variable=StringType(),
    )
    columns = [
        "variable",
        *group_keys,
        F.coalesce(*map(quoted_name, value_names)).alias("value"),
    ]
    if numbered:
        order_columns = "_metadata.file_name", "_metadata.row_index"
        window = Window.partitionBy("variable").orderBy(*order_columns)
        columns.append(F.row_number().over(window).cast("long").alias("row_no"))
    return read_table(spark, output, schema).select(*columns)


def describe_export(
    spark: SparkSession,
    output: str,
    variables: Sequence[SumVariable] = STANDARD_VARIABLES,
) -> DataFrame:
    """Return each completed table's position in the export, run number, row count and total."""
    completed = get_completed_variables(spark, output, variables)
    completed_df = create_small_dataframe(
        spark,
        (
            (variable.name, variable_no, completed[variable.name])
            for variable_no, variable in enumerate(variables, 1)
            if variable.name in completed
        ),
        build_schema(
            variable=StringType(),
            variable_no=IntegerType(),
            written_in_run=IntegerType(),
        ),
    )
    stats_df = (
        read_export(spark, output, variables)
        .groupBy("variable")
        .agg(F.count("*").alias("n_rows"), F.sum("value").alias("total"))
    )
    return completed_df.join(stats_df, "variable", "left").fillna(
        {"n_rows": 0, "total": 0.0}
    )
