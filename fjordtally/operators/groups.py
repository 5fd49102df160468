"""Skew-safe group aggregates for comparing each row with the rest of its group."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window

from fjordtally.functions.cells import row_hash
from fjordtally.operators.lookup import join_lookup
from fjordtally.operators.skew import HotKeys


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, Column],
    then: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Add group-level aggregates to every row, and apply ``then`` to the result.

    Regular keys use a window, which costs one shuffle. Hot keys are aggregated map-side and joined
    back, so their rows are never shuffled to a single task. ``then`` is applied to each branch
    before the union, so that further grouping within a key needs no second shuffle.
    """
    hot_keys = HotKeys(df, keys)
    regular_df = df.where(~hot_keys.is_hot())
    # With the hash first, the window's sort compares one number instead of several equal labels.
    window = Window.partitionBy(row_hash(keys), *keys)
    window_exprs = {
        name: aggregate.over(window) for name, aggregate in aggregates.items()
    }
    result_df = then(regular_df.repartition(*keys).withColumns(window_exprs))
    if not hot_keys:
        return result_df
    hot_df = df.where(hot_keys.is_hot())
    hot_agg_df = hot_df.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return result_df.unionByName(then(join_lookup(hot_df, hot_agg_df, keys)))
