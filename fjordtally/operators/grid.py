"""Gap filling for time series."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fjordtally.session import checkpoint_with_metrics


def fill_gaps(
    df: DataFrame, key_col: str, period_col: str, fill_values: Mapping[str, float]
) -> DataFrame:
    """Return a row per non-null key and observed period, using ``fill_values`` for missing values.

    ``period_col`` holds integer years or months, so its distinct values are few enough to collect.
    """
    series_df, metrics = checkpoint_with_metrics(df, steps=F.collect_set(period_col))
    periods = F.expr(
        f"CAST(array({', '.join(map(str, sorted(metrics['steps'])))}) AS ARRAY<INT>)"
    )
    grid_df = (
        series_df.select(key_col).distinct().withColumn(period_col, F.explode(periods))
    )
    return grid_df.join(series_df, [key_col, period_col], "left").fillna(
        dict(fill_values)
    )
