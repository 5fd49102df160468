"""Parsing and validation of reporting periods."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_month(period: Column | str = "year_month") -> Column:
    """Parse the last two characters as an integer, returning null if they are not numeric.

    There is no range check and no trimming: ``2024-7`` gives -7 and ``2024-13`` gives 13.
    """
    suffix = F.right(period, F.lit(2))
    return F.when(suffix.rlike(r"\A[+-]?[0-9]+\z"), suffix.try_cast("tinyint"))


def is_parseable_period(period: Column | str = "year_month") -> Column:
    """Check whether a period passes load validation: it is null or ends in an integer."""
    return F.isnull(period) | parse_month(period).isNotNull()


def has_valid_year_month() -> Column:
    """Check whether a fact row has a non-null year and a month between 1 and 12."""
    return F.col("year").isNotNull() & F.col("month").between(1, 12)
