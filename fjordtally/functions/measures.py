"""Sums and rates of measures."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600.0
GRAMS_PER_TONNE = 1_000_000.0
KG_PER_TONNE = 1000.0


def total(column: Column | str) -> Column:
    """Sum a column, ignoring nulls and returning 0 if there are no values. Used in all reporting."""
    return F.coalesce(F.sum(column), F.lit(0.0))


def totals(measures: Iterable[str]) -> list[Column]:
    """Return one total per measure, aliased to the measure name."""
    return [total(measure).alias(measure) for measure in measures]


def all_positive(*measures: str) -> Column:
    """Check whether all the given measures are non-null and greater than 0."""
    return F.expr(" AND ".join(f"{measure} > 0" for measure in measures))


def fuel_rate() -> Column:
    """Compute a row's fuel consumption in grams per kWh."""
    return F.try_divide(GRAMS_PER_TONNE * F.col("sum_fuel"), "sum_kwh")


def mean_power() -> Column:
    """Compute a row's mean power in kW."""
    return F.try_divide(SECONDS_PER_HOUR * F.col("sum_kwh"), "sum_seconds")
