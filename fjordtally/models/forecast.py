"""Forecast each municipality's monthly ship energy demand.

Demand is modelled as municipality level times national seasonality times national growth. Most
municipalities have too little traffic to estimate their own seasonality. The level is a median,
which suits an absolute error metric and is robust to occasional reports that are off by 1000x.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType

from fjordtally.functions.measures import total
from fjordtally.functions.periods import has_valid_year_month
from fjordtally.operators.grid import fill_gaps
from fjordtally.schema import build_schema
from fjordtally.session import checkpoint, create_small_dataframe

# For the national index, cap monthly demand at this multiple of the municipality's upper quartile.
_CAP_IN_BUSY_MONTHS = 3
_BUSY_QUANTILE = 0.75
_MIN_TREND_YEARS = 3


def forecast_energy(facts: DataFrame, year: int) -> DataFrame:
    """Return monthly ``actual_kwh`` and ``forecast_kwh`` for ``year``, fitted on earlier years."""
    monthly = checkpoint(
        facts.where(
            has_valid_year_month()
            & F.isnotnull("municipality_name")
            & (F.col("year") <= year)
        )
        .groupBy(
            "municipality_name",
            F.expr(f"(year - {year}) * 12 + month - 1").alias("period"),
        )
        .agg(total("sum_kwh").alias("kwh"))
    )
    history = fill_gaps(
        monthly.where("period < 0"), "municipality_name", "period", {"kwh": 0.0}
    )
    index = _compute_national_index(history)
    index_table = create_small_dataframe(
        facts.sparkSession,
        index.items(),
        build_schema(period=IntegerType(), index=DoubleType()),
    )
    levels = (
        history.join(F.broadcast(index_table), "period")
        .groupBy("municipality_name")
        .agg(F.expr("greatest(median(try_divide(kwh, index)), 0)").alias("level"))
    )
    forecast_index = F.posexplode(F.lit([index[period] for period in range(12)])).alias(
        "period", "index"
    )
    return (
        levels.select("*", forecast_index)
        .join(monthly, ["municipality_name", "period"], "left")
        .selectExpr(
            "municipality_name",
            "CAST(period + 1 AS TINYINT) AS month",
            "coalesce(kwh, 0) AS actual_kwh",
            "level * index AS forecast_kwh",
        )
    )


def _compute_national_index(history: DataFrame) -> dict[int, float]:
    """Return seasonality times growth for past periods and the forecast year (periods 0 to 11)."""
    upper_quartile = F.percentile(
        F.when(F.col("kwh") > 0, F.col("kwh")), _BUSY_QUANTILE
    ).over(Window.partitionBy("municipality_name"))
    capped = F.greatest(
        F.least("kwh", _CAP_IN_BUSY_MONTHS * upper_quartile), F.lit(0.0)
    )
    by_period = history.withColumn("kwh", capped).groupBy("period").sum("kwh")
    national = pd.Series(dict(by_period.collect()), dtype=float).sort_index()
    if not national.sum() > 0:
        return dict.fromkeys([*national.index, *range(12)], 1.0)

    years = national.index // 12
    months = national.index % 12
    seasonality = (national.groupby(months).mean() / national.mean()).reindex(
        range(12), fill_value=1.0
    )
    expected = pd.Series(
        seasonality[months].to_numpy() * national.mean(), national.index
    )
    growth = (national.groupby(years).sum() / expected.groupby(years).sum()).fillna(0.0)
    trend = np.polyfit(
        growth.index, growth, deg=1 if len(growth) >= _MIN_TREND_YEARS else 0
    )
    growth[0] = max(trend[-1], 0.0)
    return {
        period: float(seasonality[period % 12] * growth[period // 12])
        for period in [*national.index, *range(12)]
    }
