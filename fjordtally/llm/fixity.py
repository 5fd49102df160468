"""Fixity auditing of replicated web archives using Merkle trees.

Each record in a file is a leaf of that file's tree. A leaf's parent depends only on the record
offset, so trees stay aligned across replicas even when records are missing. The audit compares the
roots and descends only into nodes that differ between replicas. File contents are read once and
never shuffled.
"""

import hashlib
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, chain, starmap

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from fjordtally.llm.warc import stream_records
from fjordtally.sources.folders import resolve_arrow_path
from fjordtally.sources.tables import stage

# Number of low offset bits masked at each tree level. A node covers a single record, then
# 64 KiB, 2 MiB, 64 MiB and finally the whole file.
LEVEL_BITS = (0, 16, 21, 26, 63)

_LEAVES_PER_BATCH = 10_000
_NODE_KEY = ["archive", "offset"]
_LEAF_SCHEMA = pa.schema(
    {
        "replica": pa.string(),
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "well_formed": pa.bool_(),
        "digest": pa.string(),
    }
)


def build_merkle_trees(files_df: DataFrame) -> list[DataFrame]:
    """Build and stage the tree levels for ``files_df`` (``replica``, ``archive``, ``content``).

    Provide ``file_path`` instead of ``content`` to stream files of any size. Levels are returned
    from leaves to roots. Each node has the start ``offset`` of its range and a SHA-256 ``digest``
    of its children's sorted offsets and digests. A null or empty file produces one empty leaf, and
    rows with a null replica or archive are dropped. Duplicate rows count once; different files
    with the same name are merged into one tree containing all their records. Other columns are
    ignored.
    """
    source_col = "content" if "content" in files_df.columns else "file_path"
    valid_df = files_df.select("replica", "archive", source_col).dropna(
        subset=["replica", "archive"]
    )
    levels = [
        stage(
            valid_df.mapInArrow(_hash_records, from_arrow_schema(_LEAF_SCHEMA)),
            "leaves",
        )
    ]
    for bits in LEVEL_BITS[1:]:
        children = F.sort_array(F.collect_set(F.struct("offset", "digest")))
        child_lines = F.transform(
            children, lambda child: F.concat_ws(" ", child["offset"], child["digest"])
        )
        grouped_by_parent = levels[-1].groupBy("replica", "archive", _range_start(bits))
        level_df = grouped_by_parent.agg(
            F.sha2(F.concat_ws("\n", F.lit(f"level {bits}"), child_lines), 256)
        )
        levels.append(stage(level_df.toDF("replica", *_NODE_KEY, "digest"), "nodes"))
    return levels


def audit_replicas(levels: Sequence[DataFrame], replicas: Sequence[str]) -> DataFrame:
    """Report differences between the given replicas by ``archive``, ``replica`` and ``finding``.

    Each record is compared with the version held by a strict majority of replicas at its offset:

    - ``corrupt``: this replica's bytes differ; ``missing``: it has no record starting there;
    - ``unexpected``: most replicas have no record at this offset;
    - ``disputed``: no version has a majority, so every replica is reported.

    Each finding includes the record's ``offset`` and ``length``, whether the actual record is
    ``well_formed``, and the ``expected_sha256`` and ``found_sha256``. Deleted or inserted bytes
    shift all later records, so those are reported too. An archive copy with no findings gets a
    single ``intact`` row. Empty input produces an empty result.
    """
    replicas = sorted(set(replicas))
    levels = [level_df.where(F.col("replica").isin(replicas)) for level_df in levels]
    nodes_df = levels[-1]
    for level_df, parent_bits in zip(levels[-2::-1], LEVEL_BITS[:0:-1]):
        mismatched_df = _find_mismatched_nodes(
            nodes_df, len(replicas)
        ).withColumnRenamed("offset", "parent")
        children_df = level_df.withColumn("parent", _range_start(parent_bits))
        nodes_df = children_df.join(mismatched_df, ["archive", "parent"], "left_semi")
    archive_replicas_df = (
        levels[-1]
        .select("archive")
        .distinct()
        .withColumn("replica", F.explode(F.lit(replicas)))
    )
    report_df = archive_replicas_df.join(
        _compare_to_majority(nodes_df, replicas), ["archive", "replica"], "left"
    )
    return report_df.fillna("intact", ["finding"])


def _hash_records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    files = (
        [cell.as_py() for cell in row]
        for batch in batches
        for row in zip(*batch.columns)
    )
    for leaves in batched(
        chain.from_iterable(starmap(_iter_leaves, files)), _LEAVES_PER_BATCH
    ):
        yield pa.record_batch(list(zip(*leaves)), schema=_LEAF_SCHEMA)


def _iter_leaves(
    replica: str, archive: str, source: bytes | str | None
) -> Iterator[tuple]:
    if isinstance(source, str):
        filesystem, path = resolve_arrow_path(source)
        reader = filesystem.open_input_file(path)
    else:
        reader = pa.BufferReader(source or b"")
    with reader as stream:
        for offset, data, well_formed in (
            stream_records(stream) if stream.size() else [(0, b"", False)]
        ):
            yield replica, archive, offset, len(data), well_formed, hashlib.sha256(
                data
            ).hexdigest()


def _range_start(bits: int) -> Column:
    return F.shiftleft(F.shiftright("offset", bits), bits)


def _find_mismatched_nodes(nodes_df: DataFrame, n_replicas: int) -> DataFrame:
    """Return the keys of nodes that are missing from a replica or whose digests differ."""
    is_consistent = (F.min("digest") == F.max("digest")) & (F.count("*") == n_replicas)
    return (
        nodes_df.groupBy(_NODE_KEY)
        .agg(is_consistent.alias("agreed"))
        .where("NOT agreed")
        .select(_NODE_KEY)
    )


def _compare_to_majority(leaves_df: DataFrame, replicas: list[str]) -> DataFrame:
    """Classify records by majority vote at each offset. An absent record also counts as a vote."""

    def count_votes(digest: Column) -> Column:
        return F.size(F.filter("held", lambda leaf: leaf["digest"] == digest))

    versions = F.sort_array(
        F.collect_set(F.struct("digest", "replica", "length", "well_formed"))
    )
    versions_df = leaves_df.groupBy(_NODE_KEY).agg(versions.alias("held"))
    majority_version = F.get(
        F.filter("held", lambda leaf: 2 * count_votes(leaf["digest"]) > len(replicas)),
        0,
    )
    expected_df = versions_df.select(
        "*",
        majority_version.alias("expected"),
        F.explode(F.lit(replicas)).alias("replica"),
    )
    replica_version = F.explode_outer(
        F.filter("held", lambda leaf: leaf["replica"] == F.col("replica"))
    )
    finding = F.expr(f"""CASE WHEN expected IS NOT NULL AND found IS NULL THEN 'missing'
                 WHEN expected.digest != found.digest THEN 'corrupt'
                 WHEN expected IS NOT NULL THEN NULL
                 WHEN 2 * size(array_distinct(held.replica)) >= {len(replicas)} THEN 'disputed'
                 WHEN found IS NOT NULL THEN 'unexpected' END""")
    findings_df = expected_df.withColumn("found", replica_version).select(
        "archive",
        "replica",
        finding.alias("finding"),
        "offset",
        F.coalesce("found.length", "expected.length").alias("length"),
        "found.well_formed",
        F.col("expected.digest").alias("expected_sha256"),
        F.col("found.digest").alias("found_sha256"),
    )
    return findings_df.where("finding IS NOT NULL")
