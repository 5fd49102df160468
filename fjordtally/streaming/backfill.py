"""Backfill a streaming job from historical reports."""

import math
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from fjordtally.sources import folders
from fjordtally.sources.tables import read_table, read_validated, create_writer

_ROWS_PER_SPLIT = 50_000
# By default, the file source ignores files over a week older than the latest file it has seen.
UNLIMITED_FILE_AGE = "36500d"


def backfill(
    spark: SparkSession,
    path: str,
    schema: StructType,
    start_query: Callable[[DataFrame], StreamingQuery],
    n_batches: int = 3,
    max_batch_bytes: int = 64 << 30,
) -> None:
    """Replay the Parquet table at ``path`` through the streaming query from ``start_query``.

    The query first processes a single file and stops, so that configuration errors fail fast. It
    then resumes from its checkpoint and processes the rest in ``n_batches - 1`` micro-batches, or
    more if needed to keep each within ``max_batch_bytes``. That limit bounds the data to reprocess
    after a crash.
    """
    df = read_validated(spark, path, schema)
    files = df.inputFiles()
    if len(files) < n_batches:
        path = _split_into_files(df, n_batches)
        files = read_table(spark, path, schema).inputFiles()

    def run_query(**options) -> None:
        reader = spark.readStream.schema(schema).options(
            maxFileAge=UNLIMITED_FILE_AGE, **options
        )
        start_query(reader.parquet(folders.literal(path))).awaitTermination()

    first_file_name = unquote(min(files).rpartition("/")[2])
    run_query(pathGlobFilter=folders.literal(first_file_name))
    bytes_per_batch = math.ceil(folders.count_bytes(spark, path) / (n_batches - 1))
    run_query(maxBytesPerTrigger=min(bytes_per_batch, max_batch_bytes))


def _split_into_files(df: DataFrame, min_files: int) -> str:
    """Copy ``df`` to a temp path as smaller files, since a micro-batch cannot split a file."""
    path = folders.create_temp_path(df.sparkSession, "backfill")
    rows_per_file = min(math.ceil(df.count() / min_files), _ROWS_PER_SPLIT)
    create_writer(df).option("maxRecordsPerFile", rows_per_file).parquet(path)
    return path
