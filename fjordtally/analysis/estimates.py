"""Sketches and samples: approximate summaries whose cost per group is independent of its size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fjordtally.functions.cells import row_hash
from fjordtally.functions.measures import all_positive, mean_power
from fjordtally.operators.lookup import join_lookup
from fjordtally.schema import FACT_CELL_KEYS

# 2^14 registers give a standard error of 0.8%, so a 5% error is about six standard errors.
HLL_PRECISION = 14
QUANTILE_ACCURACY = 1000
POWER_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}


def estimate_distinct_cells(facts: DataFrame) -> DataFrame:
    """Count rows and estimate distinct cells per municipality, by year and across all years.

    A row count far above the cell count indicates reports that were loaded twice. The overall
    estimate merges the yearly HyperLogLog sketches, so each fact is hashed only once.
    """
    keys = ["municipality_name", "year"]
    yearly_sketches = (
        facts.select(*keys, row_hash(FACT_CELL_KEYS).alias("cell"))
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg("cell", HLL_PRECISION).alias("cells"),
        )
    )
    return (
        yearly_sketches.groupingSets([keys, keys[:1]], *keys)
        .agg(
            F.expr("IF(grouping(year) = 0, 'year', 'all')").alias("span"),
            F.sum("n_rows").alias("n_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("cells")).alias("approx_cells"),
        )
        .select("span", *keys, "n_rows", "approx_cells")
    )


def power_quantiles(facts: DataFrame) -> DataFrame:
    """Estimate mean power quantiles per tonnage group and phase, with at most 0.1% rank error."""
    quantiles = F.percentile_approx(
        mean_power(), list(POWER_QUANTILES.values()), QUANTILE_ACCURACY
    )
    group_stats = (
        facts.where(all_positive("sum_kwh", "sum_seconds"))
        .groupBy("gt_group", "phase")
        .agg(F.count("*").alias("n_rows"), quantiles.alias("power"))
    )
    quantile_columns = {
        name: F.col("power")[i] for i, name in enumerate(POWER_QUANTILES)
    }
    return group_stats.withColumns(quantile_columns).drop("power")


def stratified_sample(
    df: DataFrame,
    strata: Sequence[str] = ("vessel_type", "phase"),
    sample_size: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Sample up to ``sample_size`` random rows per stratum and add their sampling weights.

    Rows are ranked by a hash of the seed, file ID and row number, so the sample is deterministic
    regardless of input order or task retries. For a ``sample_size`` of up to 1000, Spark applies
    the limit within each task first and shuffles only the remaining rows.
    """
    sort_key = F.xxhash64(F.lit(seed), "file_id", "row_no")
    rank = F.row_number().over(
        Window.partitionBy(*strata).orderBy(sort_key, "file_id", "row_no")
    )
    sampled = df.withColumn("place", rank).where(F.col("place") <= sample_size)
    stratum_sizes = df.groupBy(*strata).agg(F.count("*").alias("stratum_rows"))
    return join_lookup(sampled, stratum_sizes, strata).selectExpr(
        *df.columns,
        "stratum_rows",
        f"stratum_rows / least(stratum_rows, {sample_size}) AS weight",
    )
