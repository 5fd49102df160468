"""User-defined variables: sums configured in a spec table, plus an example plugin."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from fjordtally.functions.measures import KG_PER_TONNE
from fjordtally.functions.quoting import quoted_name
from fjordtally.jobs.export import (
    export_variables,
    case_sensitivity_settings,
    read_variable,
)
from fjordtally.operators.variables import PluginVariable, SumVariable
from fjordtally.schema import FactColumns, build_schema
from fjordtally.session import clone_session, create_small_dataframe

log = logging.getLogger(__name__)

MAX_DEFINITIONS = 1000

_STACKED_SCHEMA = build_schema(
    variable_name=StringType(),
    key_values=ArrayType(StringType()),
    sheet_name=StringType(),
    value_name=StringType(),
    value=DoubleType(),
)


@dataclass
class SpecValidationResult:
    """The accepted variables, and rejection reasons keyed by variable name."""

    accepted: list[SumVariable] = field(default_factory=list)
    refused: dict[str, str] = field(default_factory=dict)


def validate_specs(
    specs_df: DataFrame, fact_schema: StructType
) -> SpecValidationResult:
    """Validate variable specs against the fact schema. Name matching is exact and case-sensitive.

    A spec has ``variable_name, sheet_name, measure, group_keys, value_column``. Each adds to the
    query plan and produces its own table, so specs are collected to the driver as configuration.
    Raises ValueError if there are more than ``MAX_DEFINITIONS``.
    """
    result = SpecValidationResult()
    specs = specs_df.take(MAX_DEFINITIONS + 1)
    if len(specs) > MAX_DEFINITIONS:
        raise ValueError(
            f"An export takes at most {MAX_DEFINITIONS} definitions; split them up."
        )
    for spec in sorted(specs, key=lambda spec: spec.variable_name):
        try:
            result.accepted.append(_parse_variable_spec(spec, fact_schema))
        except ValueError as error:
            result.refused[spec.variable_name] = str(error)
            log.warning("Refused variable %s: %s", spec.variable_name, error)
    return result


def _parse_variable_spec(spec: Row, fact_schema: StructType) -> SumVariable:
    """Build a variable from a spec, raising ValueError with the reason if the spec is invalid."""
    column_types = {column.name: column.dataType for column in fact_schema}
    if not isinstance(column_types.get(spec.measure), DoubleType):
        raise ValueError(f"{spec.measure!r} is no measure of the facts.")
    if spec.group_keys is None:
        raise ValueError("The list of keys is missing.")
    for key in spec.group_keys:
        if not isinstance(column_types.get(key), StringType | IntegralType):
            raise ValueError(f"{key!r} is no text or integer column of the facts.")
    return SumVariable(
        name=spec.variable_name,
        sheet_name=spec.sheet_name,
        value_column=spec.value_column,
        measure=spec.measure,
        keys=tuple(spec.group_keys),
    )


def export_custom_variables(
    facts: DataFrame, specs_df: DataFrame, output: str
) -> SpecValidationResult:
    """Validate all specs, then write one table per accepted variable."""
    result = validate_specs(specs_df, facts.schema)
    export_variables(facts, output, result.accepted)
    return result


def read_custom_variables(
    spark: SparkSession,
    output: str,
    variables: Sequence[SumVariable],
    fact_schema: StructType,
) -> DataFrame:
    """Union tables with different grouping keys, storing each row's keys as strings in ``key_values``."""
    spark = clone_session(spark, case_sensitivity_settings(variables))
    variable_dfs = (
        _read_with_string_keys(spark, output, variable, fact_schema)
        for variable in variables
    )
    return reduce(
        DataFrame.union,
        variable_dfs,
        create_small_dataframe(spark, [], _STACKED_SCHEMA),
    )


def _read_with_string_keys(
    spark: SparkSession, output: str, variable: SumVariable, fact_schema: StructType
) -> DataFrame:
    value_field = StructField(variable.value_name(), DoubleType())
    schema = StructType([*(fact_schema[key] for key in variable.keys), value_field])
    return read_variable(spark, output, variable, schema).select(
        F.lit(variable.name),
        F.array(*(F.col(quoted_name(key)).cast("string") for key in variable.keys)),
        F.lit(variable.sheet_name),
        F.lit(value_field.name),
        quoted_name(value_field.name),
    )


def co2e_per_distance(
    facts: DataFrame,
    *,
    columns: FactColumns,
    variable_name: str,
    value_column: str | None,
) -> DataFrame:
    """Compute kilograms of CO2e per kilometre sailed as a ratio of totals, not a mean of ratios."""
    filtered_df = facts.where(
        F.isnotnull(columns.co2e) & (F.col(columns.distance_km) > 0)
    )
    ratio = KG_PER_TONNE * F.sum(columns.co2e) / F.sum(columns.distance_km)
    group_keys = columns.municipality_name, columns.year, columns.phase
    intensity_df = filtered_df.groupBy(*group_keys).agg(
        ratio.alias(value_column or variable_name)
    )
    return intensity_df.select(F.lit(variable_name).alias("variable_name"), "*")


CO2E_PER_KM = PluginVariable(
    name="co2e_per_km", value_column="intensity", function=co2e_per_distance
)
