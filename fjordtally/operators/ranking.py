"""Distributed row numbers and running totals that never shuffle a large group to one task.

Rows are range-partitioned in sort order. Each partition computes local totals and then adds a
single offset: the total of its first group in the preceding partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType

from fjordtally.schema import build_schema
from fjordtally.session import (
    checkpoint,
    checkpoint_with_metrics,
    create_small_dataframe,
)
from fjordtally.settings import GROUP_ROWS

# monotonically_increasing_id() stores a row's offset within its partition in the low 33 bits.
_ROW_OFFSET_MASK = (1 << 33) - 1


def number_rows(sorted_df: DataFrame, output_col: str) -> DataFrame:
    """Add consecutive row numbers from 1 to a DataFrame whose last operation is ``orderBy``."""
    partitioned_df = checkpoint(
        sorted_df.withColumns(
            {
                "_block": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        )
    )
    local_row_number = F.col("_place").bitwiseAND(_ROW_OFFSET_MASK) + 1
    numbered_df = _with_block_offsets(partitioned_df, [], F.lit(1)).withColumn(
        output_col, F.col("_carry") + local_row_number
    )
    return numbered_df.drop("_block", "_place", "_carry")


def with_running_total(
    df: DataFrame,
    group_cols: Sequence[str],
    sort_cols: Sequence[str],
    weight: Column,
    output_col: str,
) -> DataFrame:
    """Add the cumulative sum of an integer ``weight`` per group, including the current row.

    ``sort_cols`` must uniquely identify a row within its group. A weight of 1 gives row numbers.
    """

    def cumulative_sum(*keys: str) -> Column:
        window = Window.partitionBy(*keys).orderBy(*sort_cols)
        return F.sum(weight).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )

    df, metrics = checkpoint_with_metrics(df, n_rows=F.count("*"))
    if metrics["n_rows"] <= GROUP_ROWS.of(df.sparkSession):
        return df.withColumn(output_col, cumulative_sum(*group_cols))
    partitioned_df = checkpoint(
        df.repartitionByRange(*group_cols, *sort_cols).withColumn(
            "_block", F.spark_partition_id()
        )
    )
    with_offsets_df = _with_block_offsets(partitioned_df, group_cols, weight)
    running_total = F.col("_carry") + cumulative_sum("_block", *group_cols)
    return with_offsets_df.withColumn(output_col, running_total).drop(
        "_block", "_carry"
    )


def _with_block_offsets(
    partitioned_df: DataFrame, group_cols: Sequence[str], weight: Column
) -> DataFrame:
    """Add ``_carry``, the total weight of the row's group in preceding partitions (``_block``).

    Only a partition's last group can continue into the next, so one row per partition is collected.
    """
    group_key = F.to_json(F.struct(*group_cols)) if group_cols else F.lit("")
    last_groups_df = (
        partitioned_df.groupBy("_block", *group_cols)
        .agg(F.sum(weight).alias("_weight"))
        .groupBy("_block")
        .agg(
            F.max(F.struct(*group_cols, group_key.alias("_group"), "_weight")).alias(
                "tail"
            )
        )
        .select("_block", "tail._group", "tail._weight")
    )
    offsets = []
    current_group = None
    current_total = 0
    for partition_id, last_group, last_weight in sorted(last_groups_df.collect()):
        offsets.append((partition_id, current_group, current_total))
        current_total = last_weight + (
            current_total if last_group == current_group else 0
        )
        current_group = last_group
    schema = build_schema(
        _block=IntegerType(), _open_group=StringType(), _carry=LongType()
    )
    return (
        partitioned_df.join(
            F.broadcast(
                create_small_dataframe(partitioned_df.sparkSession, offsets, schema)
            ),
            "_block",
        )
        .withColumn(
            "_carry",
            F.when(group_key == F.col("_open_group"), F.col("_carry")).otherwise(0),
        )
        .drop("_open_group")
    )
