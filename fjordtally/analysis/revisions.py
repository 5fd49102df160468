"""Compare reported values across releases and model versions.

Instead of being joined, the datasets are aggregated together, keeping the latest row from each per
cell. Cells that are reported many times are therefore reduced before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fjordtally.functions.cells import cell_keys, latest_row, row_hash
from fjordtally.functions.measures import total, totals
from fjordtally.operators.groups import with_group_aggregates
from fjordtally.operators.releases import union_release_frames
from fjordtally.schema import FACT_CELL_KEYS, GENERATED_AT, REPORT_CELL_KEYS, Release

MODEL_VERSIONS = ("v1.5.0", "v1.6.0", "v1.7.0")


def release_changes(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Compare releases per municipality and year: cell counts, and CO2e for cells in both."""
    is_new = F.col("release_id") == Release.CURRENT.value
    cells = (
        union_release_frames({Release.LEGACY: old_df, Release.CURRENT: new_df})
        .groupBy(*cell_keys(REPORT_CELL_KEYS))
        .agg(
            latest_row("sum_co2e", among=~is_new).alias("old"),
            latest_row("sum_co2e", among=is_new).alias("new"),
        )
    )
    in_both = F.expr("old IS NOT NULL AND new IS NOT NULL")
    comparison = cells.groupBy("municipality_name", "year").agg(
        F.count_if(F.isnull("new")).alias("n_old_only"),
        F.count_if(F.isnull("old")).alias("n_new_only"),
        F.count_if(in_both).alias("n_both"),
        total(F.when(in_both, F.col("old.sum_co2e"))).alias("old_co2e"),
        total(F.when(in_both, F.col("new.sum_co2e"))).alias("new_co2e"),
    )
    return comparison.withColumn("ratio", F.try_divide("new_co2e", "old_co2e"))


def version_changes(
    df: DataFrame, versions: Sequence[str] = MODEL_VERSIONS
) -> DataFrame:
    """Summarise CO2e changes between consecutive ``versions``, skipping any that lack the cell."""
    latest_per_version = [
        latest_row("version", "sum_co2e", among=F.col("version") == version)
        for version in versions
    ]
    histories = (
        df.where(F.col("version").isin(*versions))
        .groupBy(*cell_keys(REPORT_CELL_KEYS))
        .agg(F.array(*latest_per_version).alias("history"))
        .select("vessel_type", F.array_compact("history").alias("history"))
    )
    pairs_sql = "transform(history, (one, at) -> struct(one AS old, get(history, at + 1) AS new))"
    pairs = histories.selectExpr("vessel_type", f"inline({pairs_sql})").where(
        "new IS NOT NULL"
    )
    old_co2e = F.col("old.sum_co2e")
    new_co2e = F.col("new.sum_co2e")
    return pairs.groupBy(
        F.col("old.version").alias("from_version"),
        F.col("new.version").alias("to_version"),
        "vessel_type",
    ).agg(
        F.count("*").alias("n_cells"),
        F.count_if(new_co2e > old_co2e).alias("n_up"),
        F.count_if(new_co2e < old_co2e).alias("n_down"),
        total(F.when(new_co2e.isNotNull(), old_co2e)).alias("co2e_before"),
        total(F.when(old_co2e.isNotNull(), new_co2e)).alias("co2e_after"),
    )


def double_counting_report(facts: DataFrame) -> DataFrame:
    """Split the variables' CO2e per municipality and year into double-counted and net amounts.

    ``superseded_co2e`` comes from runs older than the cell's latest run, ``repeated_co2e`` from
    duplicate rows in the latest run, and ``net_co2e`` is the remainder.

    Only seven narrow columns are shuffled: two 64-bit hashes identify a cell within a municipality
    and year, and a third identifies a row within a cell and run.
    """

    def compute_co2e_breakdown(df: DataFrame) -> DataFrame:
        row_counts = df.groupBy(*df.columns).count()
        is_latest = f"{GENERATED_AT} <=> latest_run"
        return row_counts.selectExpr(
            "municipality_name",
            "year",
            "count * sum_co2e AS reported_co2e",
            f"IF({is_latest}, 0, count) * sum_co2e AS superseded_co2e",
            f"IF({is_latest}, count - 1, 0) * sum_co2e AS repeated_co2e",
            f"IF({is_latest}, sum_co2e, 0) AS net_co2e",
        )

    group_keys = ["municipality_name", "year", "cell_high", "cell_low"]
    hashes = {
        "cell_high": row_hash(FACT_CELL_KEYS, seed=1),
        "cell_low": row_hash(FACT_CELL_KEYS, seed=2),
        "figures": row_hash(
            [column for column in facts.columns if column not in FACT_CELL_KEYS]
        ),
    }
    hashed = facts.withColumns(hashes).select(
        *group_keys, GENERATED_AT, "figures", "sum_co2e"
    )
    cell_aggs = {"latest_run": F.max(GENERATED_AT)}
    breakdown = with_group_aggregates(
        hashed, group_keys, cell_aggs, then=compute_co2e_breakdown
    )
    return breakdown.groupBy("municipality_name", "year").agg(
        *totals(breakdown.columns[2:])
    )
