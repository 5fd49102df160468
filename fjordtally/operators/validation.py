"""Validation of report rows, and their normalisation into facts.

A row is valid if every label is null or listed for its release, and its period is null or ends in
an integer. The result is a bitmask, ``faults``, with a bit per failing column. It is cheap to
shuffle and aggregate, and is decoded only for the few rows that fail.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fjordtally.functions.municipalities import municipality_name, municipality_number
from fjordtally.functions.periods import parse_month, is_parseable_period
from fjordtally.functions.quoting import sql_string_literals
from fjordtally.operators.labels import LabelDomains
from fjordtally.schema import LABELS, report_schema, require_schema

CHECKED_COLUMNS = tuple(sorted([*LABELS, "year_month"]))
LABEL_ERROR_BITS = {column: 1 << CHECKED_COLUMNS.index(column) for column in LABELS}
PERIOD_ERROR_BIT = 1 << CHECKED_COLUMNS.index("year_month")


def validate_labels(
    df: DataFrame,
    domains: LabelDomains,
    release: str | Column,
    output_col: str = "faults",
) -> DataFrame:
    """Add an error bitmask covering only the ten label columns."""
    return domains.flag_unlisted(df, release, LABEL_ERROR_BITS, output_col)


def validate_values(
    df: DataFrame, domains: LabelDomains, release: str | Column
) -> DataFrame:
    """Add ``faults``, the error bitmask for the labels and period, which is 0 for a valid row."""
    period_error = F.when(is_parseable_period(), 0).otherwise(PERIOD_ERROR_BIT)
    checked = validate_labels(df, domains, release)
    return checked.withColumn("faults", F.col("faults").bitwiseOR(period_error))


def validate_rows(df: DataFrame, domains: LabelDomains, release: str) -> DataFrame:
    """Enforce the release's schema, then apply :func:`validate_values`."""
    require_schema(df, report_schema(release))
    return validate_values(df, domains, release)


def _filter_failed(items_sql: str) -> Column:
    return F.expr(
        f"filter(array({items_sql}), (item, place) -> getbit(faults, place) = 1)"
    )


def failed_columns() -> Column:
    """Return the names of the columns flagged in ``faults``, in code-point order."""
    return _filter_failed(sql_string_literals(CHECKED_COLUMNS))


def failed_values() -> Column:
    """Return the values of the columns flagged in ``faults``, in :func:`failed_columns` order."""
    return _filter_failed(", ".join(CHECKED_COLUMNS))


def normalise(df: DataFrame) -> DataFrame:
    """Convert report rows to facts: parse the month and split the municipality name and number."""
    return df.withColumns(
        {
            "year_month": parse_month(),
            "municipality_name": municipality_name("municipality_name"),
            "municipality_number": municipality_number("municipality_name"),
        }
    ).withColumnRenamed("year_month", "month")


def accepted(checked: DataFrame) -> DataFrame:
    """Return the rows that passed validation, normalised into facts."""
    return normalise(checked.where("faults = 0").drop("faults"))


def rejected(checked: DataFrame) -> DataFrame:
    """Return the rows that failed validation, with their original values and ``failed_columns``."""
    invalid_df = checked.where("faults != 0")
    return invalid_df.withColumn("failed_columns", failed_columns()).drop("faults")


def find_unlisted_labels(
    df: DataFrame, domains: LabelDomains, release: str, *passthrough_cols: str
) -> DataFrame:
    """Return ``passthrough_cols``, ``column_name`` and ``label`` per unlisted label occurrence."""
    pairs = F.arrays_zip(
        failed_columns().alias("column_name"), failed_values().alias("label")
    )
    return (
        validate_labels(df, domains, release)
        .where("faults != 0")
        .select(*passthrough_cols, F.inline(pairs))
    )
