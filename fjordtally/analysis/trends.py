"""Emission time series and trends.

Facts are aggregated first, so window functions process one row per period or municipality,
regardless of how many facts a municipality has.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fjordtally.functions.measures import totals
from fjordtally.functions.periods import has_valid_year_month
from fjordtally.operators.grid import fill_gaps

SERIES = ("municipality_name", "vessel_type")
MIN_TREND_YEARS = 3


def yearly_co2e(facts: DataFrame) -> DataFrame:
    """Sum CO2e per municipality, vessel type and year, excluding null years."""
    return (
        facts.where("year IS NOT NULL")
        .groupBy(*SERIES, "year")
        .agg(*totals(["sum_co2e"]))
    )


def monthly_series(facts: DataFrame) -> DataFrame:
    """Return each municipality's CO2e for every reported month, with a trailing 12-month total."""
    monthly_totals = (
        facts.where(has_valid_year_month() & F.isnotnull("municipality_name"))
        .groupBy("municipality_name", F.expr("year * 12 + month - 1").alias("period"))
        .agg(*totals(["sum_co2e"]))
    )
    trailing_window = (
        Window.partitionBy("municipality_name").orderBy("period").rangeBetween(-11, 0)
    )
    return fill_gaps(
        monthly_totals, "municipality_name", "period", {"sum_co2e": 0.0}
    ).select(
        "municipality_name",
        F.expr("CAST(floor(period / 12) AS SMALLINT) AS year"),
        F.expr("CAST(pmod(period, 12) + 1 AS TINYINT) AS month"),
        "sum_co2e",
        F.sum("sum_co2e").over(trailing_window).alias("co2e_12_months"),
    )


def yearly_change(facts: DataFrame) -> DataFrame:
    """Compare each series' yearly CO2e with the previous calendar year and with its first year."""
    by_series = Window.partitionBy(*SERIES).orderBy("year")
    is_consecutive = F.lag("year").over(by_series) == F.col("year") - 1
    previous_co2e = F.when(is_consecutive, F.lag("sum_co2e").over(by_series))
    return yearly_co2e(facts).withColumns(
        {
            "previous_co2e": previous_co2e,
            "ratio_to_previous": F.try_divide("sum_co2e", previous_co2e),
            "base_year": F.first("year").over(by_series),
            "ratio_to_base": F.try_divide(
                "sum_co2e", F.first("sum_co2e").over(by_series)
            ),
        }
    )


def top_emitters(facts: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each year's ``top_n`` municipalities by CO2e, with their share and top vessel type."""
    sort_key = F.when(
        F.isnotnull("vessel_type"), F.struct(-F.col("sum_co2e"), "vessel_type")
    )
    municipality_totals = (
        yearly_co2e(facts.where("municipality_name IS NOT NULL"))
        .groupBy("year", "municipality_name")
        .agg(
            F.min_by("vessel_type", sort_key).alias("top_vessel_type"),
            *totals(["sum_co2e"]),
        )
    )
    by_year = Window.partitionBy("year")
    return municipality_totals.select(
        "year",
        F.row_number()
        .over(by_year.orderBy(F.desc("sum_co2e"), "municipality_name"))
        .alias("place"),
        "municipality_name",
        "sum_co2e",
        F.try_divide("sum_co2e", F.sum("sum_co2e").over(by_year)).alias("share"),
        "top_vessel_type",
    ).where(F.col("place") <= top_n)


def linear_projection(facts: DataFrame, target_year: int = 2030) -> DataFrame:
    """Fit a least-squares trend per series and project it to ``target_year``, floored at 0."""
    # With years expressed as offsets from the target, the projection is the regression intercept.
    year_offset = F.col("year") - target_year
    projected_co2e = F.greatest(F.regr_intercept("sum_co2e", year_offset), F.lit(0.0))
    return (
        yearly_co2e(facts)
        .groupBy(*SERIES)
        .agg(
            F.count("*").cast("int").alias("n_years"),
            F.regr_slope("sum_co2e", year_offset).alias("slope"),
            projected_co2e.alias(f"co2e_{target_year}"),
        )
        .where(F.col("n_years") >= MIN_TREND_YEARS)
    )
