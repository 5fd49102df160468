"""Ingest report workbooks from a drop folder, deduplicating them by content."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fjordtally.errors import DeliveryRejected
from fjordtally.functions.measures import total
from fjordtally.operators.lookup import join_lookup
from fjordtally.schema import Release
from fjordtally.session import checkpoint, ensure_parallelism
from fjordtally.sources import folders
from fjordtally.sources.batches import BatchTable, MergedPart
from fjordtally.sources.files import is_hidden, list_files
from fjordtally.sources.workbooks import (
    HEADER_ROW,
    WORKBOOK_SUFFIX,
    select_data_rows,
    is_workbook,
    read_reports,
)
from fjordtally.streaming.backfill import UNLIMITED_FILE_AGE
from fjordtally.streaming.sink import start_stream

log = logging.getLogger(__name__)

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
_MAX_REPORTED_NAMES = 10
_HIDDEN_FILE_CHECK_INTERVAL_SECONDS = 300


def read_workbook_stream(
    spark: SparkSession, drop_dir: str, release: str = Release.CURRENT
) -> DataFrame:
    """Stream workbook files from ``drop_dir`` recursively, regardless of file age.

    Spark's file source ignores files and directories whose names start with ``_`` or a dot, so
    hidden workbooks raise :class:`DeliveryRejected` with their names.
    """
    _check_no_hidden_files(spark, drop_dir)
    files = spark.readStream.load(
        folders.literal(drop_dir),
        format="binaryFile",
        schema=_BINARY_FILE_SCHEMA,
        recursiveFileLookup=True,
        pathGlobFilter=f"*{WORKBOOK_SUFFIX}",
        maxFileAge=UNLIMITED_FILE_AGE,
    )
    return files.select(
        F.col("path").alias("file_path"),
        F.lit(str(drop_dir)).alias("search_dir"),
        F.lit(Release(release).value).alias("release_id"),
        F.col("modificationTime").alias("modified_at"),
        F.col("length").alias("n_bytes"),
        F.col("content").alias("file_bytes"),
    )


def _check_no_hidden_files(spark: SparkSession, drop_dir: str) -> None:
    def format_sample_paths(condition: Column) -> str:
        return ", ".join(
            file.relative_path
            for file in files.where(condition).take(_MAX_REPORTED_NAMES)
        )

    files = list_files(spark, drop_dir).where(is_workbook()).orderBy("file_path")
    if hidden_paths := format_sample_paths(is_hidden()):
        raise DeliveryRejected(
            f"Rename these hidden workbooks in {drop_dir}: {hidden_paths}"
        )
    if empty_paths := format_sample_paths(F.col("n_bytes") == 0):
        log.warning(
            "%s has workbook files without a byte in them: %s", drop_dir, empty_paths
        )


class WorkbookIntake:
    """Unvalidated rows from all distinct workbooks, identified by their SHA-256 content hash.

    Duplicate files are detected by hash alone, so they are never parsed.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = BatchTable(spark, path)
        self._copies = MergedPart(self._table, "copies", self._merge)

    @staticmethod
    def _merge(copy_counts: DataFrame) -> DataFrame:
        return copy_counts.groupBy("digest").agg(
            F.min("first_copy").alias("first_copy"), F.sum("n_copies").alias("n_copies")
        )

    def start(self, files: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume ingesting a stream of files, e.g. from :func:`read_workbook_stream`."""
        workbooks = files.where(is_workbook()).select(
            "file_path", "modified_at", "file_bytes"
        )
        return start_stream(workbooks, self._table, self._publish, every)

    def watch(
        self, drop_dir: str, release: str = Release.CURRENT, every: str | None = None
    ) -> None:
        """Ingest from ``drop_dir`` until the query ends, raising if a hidden workbook appears."""
        spark = self._table.spark
        query = self.start(read_workbook_stream(spark, drop_dir, release), every)
        try:
            while not query.awaitTermination(_HIDDEN_FILE_CHECK_INTERVAL_SECONDS):
                _check_no_hidden_files(spark, drop_dir)
        finally:
            query.stop()

    def _publish(self, files: DataFrame, batch_id: int) -> None:
        digests = files.selectExpr(
            "sha2(file_bytes, 256) AS digest",
            "struct(modified_at, file_path) AS first_copy",
            "1 AS n_copies",
        )
        copy_counts = checkpoint(self._merge(digests))
        unseen = copy_counts.join(
            self._copies.unmerged(copy_counts.schema), "digest", "left_anti"
        )
        new_files = join_lookup(
            ensure_parallelism(files),
            unseen.select("digest", "first_copy.*"),
            ["file_path", "modified_at"],
        )
        self._copies.upsert(copy_counts, batch_id, records=read_reports(new_files))

    def rows(self) -> DataFrame:
        """Return the raw data rows of all distinct workbooks."""
        return select_data_rows(self._table.read("records"))

    def read(self) -> DataFrame:
        """Return each distinct workbook's earliest file path, copy count and content summary."""
        is_readable = F.count("read_error") == 0
        summaries = (
            self._table.read("records")
            .groupBy("digest")
            .agg(
                is_readable.alias("readable"),
                F.when(is_readable, F.count_if(F.col("row_no") > HEADER_ROW)).alias(
                    "n_rows"
                ),
                F.when(is_readable, total("sum_co2e")).alias("sum_co2e"),
            )
        )
        copy_counts = self._copies.read().select(
            "digest", "first_copy.file_path", "n_copies"
        )
        return copy_counts.join(summaries, "digest").drop("digest")
