"""Distributed recursive file listing and reading.

Spark's built-in readers treat paths as glob patterns, and skip empty files as well as files and
folders whose names start with ``_`` or a dot. Ingestion must not drop files for these reasons.
"""

import math
from collections import deque
from collections.abc import Iterable, Iterator
from functools import partial, reduce

import pyarrow as pa
from pyarrow.fs import FileSelector, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from fjordtally.session import checkpoint_with_metrics, get_core_count
from fjordtally.sources.folders import resolve_arrow_path, qualify_path, require_folder

# After listing this many entries under a folder, a task defers remaining subfolders to other tasks.
ENTRIES_PER_VISIT = 5000

_BYTES_PER_TASK = 32 << 20
_LISTING_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "modified_at": pa.timestamp("us", "UTC"),
        "n_bytes": pa.int64(),
        "is_folder": pa.bool_(),
    }
)


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List files recursively as ``file_path``, ``relative_path``, ``modified_at`` and ``n_bytes``.

    The result is repartitioned so that each partition's files fit in memory together.
    """
    require_folder(spark, folder)
    root = qualify_path(spark, folder).rstrip("/")
    n_cores = get_core_count(spark)
    pending = spark.range(1, numPartitions=1).select(F.lit(root).alias("file_path"))
    listings, n_bytes, n_pending = [], 0, 1
    while n_pending:
        entries, metrics = checkpoint_with_metrics(
            pending.mapInArrow(
                partial(_walk_folders, ENTRIES_PER_VISIT),
                from_arrow_schema(_LISTING_SCHEMA),
            ),
            n_folders=F.count_if("is_folder"),
            n_bytes=F.sum("n_bytes"),
        )
        listings.append(entries.where("NOT is_folder").drop("is_folder"))
        n_bytes = n_bytes + (metrics["n_bytes"] or 0)
        n_pending = metrics["n_folders"]
        pending = entries.where("is_folder").repartition(n_cores, "file_path")
    files = reduce(DataFrame.union, listings)
    partitioned = files.repartition(
        max(n_cores, math.ceil(n_bytes / _BYTES_PER_TASK)), "file_path"
    )
    return partitioned.withColumn(
        "relative_path", F.substr("file_path", F.lit(len(root) + 2))
    )


def is_hidden() -> Column:
    """Return whether Spark's readers would skip a listed file due to a hidden path component."""
    return F.col("relative_path").rlike(r"(\A|/)(\.|_[^=/]*(/|\z))")


def file_bytes(path: Column | str) -> Column:
    """Return a listed file's bytes, or null for a null path. Reads only if the column is used."""

    @F.arrow_udf("binary")
    def read_file(paths: pa.Array) -> pa.Array:
        return pa.array(
            [path and _read_content(path) for path in paths.to_pylist()], pa.binary()
        )

    return read_file(path)


def _read_content(qualified_path: str) -> bytes:
    fs, path = resolve_arrow_path(qualified_path)
    with fs.open_input_file(path) as stream:
        return stream.read()


def _walk_folders(
    budget: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the files under each folder, plus subfolders still unvisited after ``budget`` entries."""
    for batch in batches:
        for folder in batch["file_path"].to_pylist():
            fs, root = resolve_arrow_path(folder)
            queue, entries, n_listed = deque([root]), [], 0
            while queue and n_listed < budget:
                for entry in fs.get_file_info(FileSelector(queue.popleft())):
                    n_listed += 1
                    if entry.type == FileType.Directory:
                        queue.append(entry.path)
                    else:
                        entries.append((entry.path, entry.mtime, entry.size, False))
            entries += [(path, None, None, True) for path in queue]
            rows = [
                (folder + path.removeprefix(root), *metadata)
                for path, *metadata in entries
            ]
            if rows:
                yield pa.record_batch(list(zip(*rows)), schema=_LISTING_SCHEMA)
