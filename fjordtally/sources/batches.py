"""Append-only batch tables for repeated, resumable or streaming loads.

Each batch is a folder ``batch-<number>`` holding one or more Parquet tables, its *parts*. The
folder is published by a single rename, so the rows and their load metadata are committed
atomically. A table supports only one writer at a time.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fjordtally.session import create_small_dataframe
from fjordtally.sources import folders
from fjordtally.sources.tables import write_parts

# Minimum number of batches between two snapshots of a part.
SNAPSHOT_INTERVAL = 16


class BatchTable:
    """A table stored as a folder of numbered batches."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)

    def numbers(self) -> list[int]:
        """Return the published batch numbers, oldest first."""
        names = folders.glob_relative(self.spark, self.path, "batch-*")
        return [int(name.removeprefix("batch-")) for name in names]

    def next_number(self) -> int:
        return max(self.numbers(), default=-1) + 1

    def folder(self, number: int) -> str:
        return f"{self.path}/batch-{number:010d}"

    def has(self, number: int) -> bool:
        return folders.exists(self.spark, self.folder(number))

    def publish(self, number: int, **parts: DataFrame) -> None:
        """Write the parts of a batch and commit them atomically. Raise if the batch exists."""
        with folders.publishing(self.spark, self.folder(number)) as staging_path:
            write_parts(staging_path, **parts)

    def read(
        self, part: str, schema: StructType | None = None, since: int = 0
    ) -> DataFrame:
        """Read one part from batch ``since`` onward. A schema is required if no batches match."""
        paths = [
            f"{self.folder(number)}/{part}"
            for number in self.numbers()
            if number >= since
        ]
        return self.read_folders(paths, schema)

    def read_folders(
        self, paths: list[str], schema: StructType | None = None
    ) -> DataFrame:
        """Read the given part folders into a single DataFrame."""
        if paths:
            escaped_paths = list(map(folders.literal, paths))
            return self.spark.read.load(
                escaped_paths, "parquet", schema, recursiveFileLookup=True
            )
        if schema is None:
            raise FileNotFoundError(f"No batch has been published in {self.path}")
        return create_small_dataframe(self.spark, [], schema)


class MergedPart:
    """A merge-on-read part: upserts are stored as deltas, which ``merge`` reduces to current rows.

    Write cost therefore scales with the changes, not the table size. Once the deltas outgrow the
    last snapshot, a batch compacts them into a new one. This limits reads to roughly twice the
    table size, and compaction cost to roughly that of the deltas themselves.
    """

    def __init__(
        self, table: BatchTable, name: str, merge: Callable[[DataFrame], DataFrame]
    ):
        self.table = table
        self._changes = name
        self._snapshot = f"{name}_snapshot"
        self._merge = merge

    def upsert(self, changes: DataFrame, number: int, **other_parts: DataFrame) -> None:
        """Publish the changes, along with any other parts, as batch ``number``."""
        part = {self._changes: changes}
        if self._snapshot_is_due(number):
            part = {
                self._snapshot: self._merge(
                    changes.unionByName(self.unmerged(changes.schema))
                )
            }
        self.table.publish(number, **part, **other_parts)

    def unmerged(self, schema: StructType | None = None) -> DataFrame:
        """Read the latest snapshot and all later deltas without merging them."""
        return self.table.read_folders(self._live(), schema)

    def read(self) -> DataFrame:
        """Merge the latest snapshot with later deltas and return the current rows."""
        return self._merge(self.unmerged())

    def _snapshot_is_due(self, number: int) -> bool:
        if not number or number % SNAPSHOT_INTERVAL:
            return False
        base_size, *delta_sizes = (
            folders.count_bytes(self.table.spark, path) for path in self._live()
        )
        return sum(delta_sizes) >= base_size

    def _live(self) -> list[str]:
        delta_paths = []
        for number in reversed(self.table.numbers()):
            snapshot_path = f"{self.table.folder(number)}/{self._snapshot}"
            if folders.exists(self.table.spark, snapshot_path):
                return [snapshot_path, *delta_paths]
            delta_paths.insert(0, f"{self.table.folder(number)}/{self._changes}")
        return delta_paths
