"""Joins of a large DataFrame to a lookup table, safe for any table size and any key skew."""

import copy
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from fjordtally.operators.skew import HotKeys
from fjordtally.session import checkpoint_with_metrics
from fjordtally.settings import BROADCAST_BYTES

_ROW_OVERHEAD_BYTES = 32
_VARIABLE_WIDTH_TYPES = (StringType, BinaryType, ArrayType, MapType, StructType)


def _estimate_row_bytes(schema: StructType) -> Column:
    fixed_bytes = _ROW_OVERHEAD_BYTES + 8 * len(schema)
    variable_size_exprs = [
        f"coalesce(octet_length(CAST({field.name} AS STRING)), 0)"
        for field in schema
        if isinstance(field.dataType, _VARIABLE_WIDTH_TYPES)
    ]
    return F.expr(" + ".join([f"{fixed_bytes}L", *variable_size_exprs]))


class Lookup:
    """A lookup table with few rows per key, checkpointed and sized in a single pass.

    It is broadcast only if its estimated size is within ``spark.fjordtally.broadcastBytes``.
    Otherwise both sides are shuffled, and hot keys are salted to spread them across tasks.
    """

    def __init__(self, df: DataFrame):
        self.frame, metrics = checkpoint_with_metrics(
            df, n_rows=F.count("*"), n_bytes=F.sum(_estimate_row_bytes(df.schema))
        )
        self.n_rows = metrics["n_rows"]
        self.fits_broadcast = (metrics["n_bytes"] or 0) <= BROADCAST_BYTES.of(
            df.sparkSession
        )

    def where(self, condition: Column | str) -> "Lookup":
        """Filter the rows, reusing the existing size estimate."""
        return self._narrowed(self.frame.where(condition))

    def select(self, *columns: Column | str) -> "Lookup":
        """Select a subset of the columns, reusing the existing size estimate."""
        return self._narrowed(self.frame.select(*columns))

    def _narrowed(self, df: DataFrame) -> "Lookup":
        lookup = copy.copy(self)
        lookup.frame = df
        return lookup

    def join(self, df: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
        """Join ``df`` to this table on ``keys``, using null-safe equality."""
        if self.fits_broadcast:
            return _join_null_safe(df, F.broadcast(self.frame), keys, how)
        hot_keys = HotKeys(df, keys)
        salted_df = df.withColumn("_salt", hot_keys.own_slice())
        replicated_df = self.frame.withColumn("_salt", hot_keys.every_slice())
        return _join_null_safe(
            salted_df, replicated_df.hint("merge"), [*keys, "_salt"], how
        ).drop("_salt")


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` through a single-use :class:`Lookup`."""
    return Lookup(lookup_df).join(df, keys, how)


def _join_null_safe(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    aliases = {key: f"_other_{key}" for key in keys}
    join_condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    return left_df.join(right_df.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )
