"""Exact medians of groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fjordtally.operators.lookup import join_lookup
from fjordtally.operators.ranking import with_running_total

SKETCH_ACCURACY = 2000
# Three times the sketch's rank error, so the bounds are guaranteed to contain both middle values.
_QUANTILE_MARGIN = 3 / SKETCH_ACCURACY


def exact_median(
    df: DataFrame, group_cols: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Return one row per group with the median of its non-null values.

    Spark's built-in ``median`` holds all of a group's distinct values in one task. Here a quantile
    sketch first bounds the median. Values below the lower bound are only counted, and the few
    within the bounds are ranked with a distributed running total.
    """
    values_df = df.select(*group_cols, F.col(value_col).alias("value")).where(
        "value IS NOT NULL"
    )
    bounds_df = values_df.groupBy(*group_cols).agg(
        F.count("*").alias("size"),
        F.percentile_approx(
            "value", [0.5 - _QUANTILE_MARGIN, 0.5 + _QUANTILE_MARGIN], SKETCH_ACCURACY
        ).alias("ends"),
    )
    # Values below the lower bound collapse into a single null, which sorts first.
    value_counts_df = (
        join_lookup(values_df, bounds_df, group_cols)
        .where("value <= ends[1]")
        .groupBy(
            *group_cols,
            "size",
            F.expr("IF(value >= ends[0], value, NULL)").alias("value"),
        )
        .agg(F.count("*").alias("copies"))
    )
    ranked_df = with_running_total(
        value_counts_df, group_cols, ["value"], F.col("copies"), "last_rank"
    )

    def value_at_rank(rank: str):
        return F.expr(
            f"max(IF({rank} BETWEEN last_rank - copies + 1 AND last_rank, value, NULL))"
        )

    median = value_at_rank("(size + 1) DIV 2") / 2 + value_at_rank("size DIV 2 + 1") / 2
    bounds_error = F.raise_error("The quantile sketch did not bracket the median.")
    return ranked_df.groupBy(*group_cols).agg(
        F.coalesce(median, bounds_error).alias(output_col)
    )
