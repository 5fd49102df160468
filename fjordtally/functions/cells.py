"""Grouping keys and precedence rules for deduplicating report rows."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from fjordtally.schema import GENERATED_AT

PRECEDENCE = (GENERATED_AT, "file_id", "row_no")


def row_hash(columns: Sequence[str], seed: int = 0) -> Column:
    """Return a 64-bit hash of the columns. Unlike plain ``xxhash64``, null positions affect it."""
    # xxhash64 skips nulls, so follow each column with a sentinel that no label, measure or timestamp equals.
    hash_args = ", ".join(f"{column}, -1L" for column in columns)
    return F.expr(f"xxhash64({int(seed)}, {hash_args})")


def cell_keys(key_columns: Sequence[str]) -> list[Column | str]:
    """Return the grouping keys for a cell, prefixed with their hash.

    Spark uses sort-based aggregation for structs. With the hash first, most comparisons need only
    one number instead of a series of equal labels. The labels still determine equality.
    """
    return [row_hash(key_columns).alias("cell_hash"), *key_columns]


def latest_row(*payload_columns: str, among: Column | None = None) -> Column:
    """Aggregate to a struct of the latest row, by model run time, then file ID and row number.

    Null timestamps rank as oldest. Using ``max`` allows partial aggregation before the shuffle.
    """
    row = F.struct(
        *PRECEDENCE, *(column for column in payload_columns if column not in PRECEDENCE)
    )
    return F.max(row if among is None else F.when(among, row))
