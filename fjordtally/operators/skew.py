"""Hot key detection and salting for skewed data.

A *slice* is an equal share of the rows, with a few slices per core. A key is *hot* if its row count
approaches ``spark.fjordtally.groupRows`` and exceeds one slice. Hot keys are detected in a sample
and inlined in the query plan as hashes. They only select between equivalent execution strategies,
so a misclassified key can cost time but never changes a result.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fjordtally.functions.cells import row_hash
from fjordtally.functions.quoting import quoted_name
from fjordtally.session import get_core_count
from fjordtally.settings import GROUP_ROWS

# Beyond the largest 2000 keys, none can hold more than 0.05% of the rows.
_MAX_HOT_KEYS = 2000
# A key at the row limit averages twice this many sampled rows, so detection is almost certain.
_HOT_KEY_SAMPLE_ROWS = 25
_SLICES_PER_CORE = 4
_MAX_SLICE_ROWS = 5_000_000


class HotKeys:
    """The hot keys of a DataFrame, each with a share of ``n_slices`` proportional to its size."""

    def __init__(self, df: DataFrame, keys: Sequence[str]):
        spark = df.sparkSession
        self._hash = row_hash(keys)
        fraction = min(2 * _HOT_KEY_SAMPLE_ROWS / GROUP_ROWS.of(spark), 1.0)
        counts_df = (
            df.sample(fraction, seed=0)
            .select(self._hash.alias("key"))
            .rollup("key")
            .count()
        )
        key_counts = dict(
            counts_df.orderBy(F.desc("count"), "key").take(_MAX_HOT_KEYS + 1)
        )
        n_sampled = key_counts.pop(None, 0)
        self.n_slices = max(
            _SLICES_PER_CORE * get_core_count(spark),
            math.ceil(n_sampled / fraction / _MAX_SLICE_ROWS),
        )
        self._slices_by_key = {
            key: math.ceil(count * self.n_slices / n_sampled)
            for key, count in key_counts.items()
            if count >= _HOT_KEY_SAMPLE_ROWS and count * self.n_slices > n_sampled
        }

    def __len__(self) -> int:
        return len(self._slices_by_key)

    def is_hot(self) -> Column:
        """Return a predicate that is true for rows with a hot key."""
        return self._hash.isin(list(self._slices_by_key))

    def own_slice(self, varying: Sequence[str] = ()) -> Column:
        """Return a row's salt, hashed from its input partition ID and any ``varying`` columns.

        The partition ID spreads even exact duplicates. The salt is independent of row order, which
        can change when a task is retried.
        """
        if not self:
            return F.lit(0)
        return F.pmod(F.xxhash64(F.spark_partition_id(), *varying), self._slice_count())

    def every_slice(self) -> Column:
        """Return an expression that replicates a row for each salt value of its key."""
        return (
            F.explode(F.sequence(F.lit(0), self._slice_count() - 1))
            if self
            else F.lit(0)
        )

    def _slice_count(self) -> Column:
        entries = ", ".join(
            f"{key}L, {count}" for key, count in self._slices_by_key.items()
        )
        return F.coalesce(
            F.try_element_at(F.expr(f"map({entries})"), self._hash), F.lit(1)
        )


def repartition_for_write(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``keys`` for a partitioned write, salting hot keys across several tasks."""
    hot_keys = HotKeys(df, keys)
    measure_cols = [
        quoted_name(column) for column, dtype in df.dtypes if dtype == "double"
    ]
    salted_df = df.withColumn("_slice", hot_keys.own_slice(varying=measure_cols))
    return salted_df.repartition(hot_keys.n_slices, *keys, "_slice").drop("_slice")
