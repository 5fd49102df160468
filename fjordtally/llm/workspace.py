"""Intermediate tables that survive executor loss and are deleted when their job finishes."""

import itertools
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from fjordtally.session import get_shared_folder
from fjordtally.sources import folders
from fjordtally.sources.tables import read_table

SaveFn = Callable[[DataFrame], DataFrame]


@contextmanager
def workspace(spark: SparkSession, frees_shuffles: bool = False) -> Iterator[SaveFn]:
    """Yield a function that writes a DataFrame to the shared folder and reads it back.

    The tables are deleted on exit, so the final result must be stored elsewhere. Joins between
    saved tables reshuffle both sides, which lets Spark split skewed keys. For jobs with many large
    steps, set ``frees_shuffles`` to release shuffle files after each save and keep disk usage low.
    """
    step_counter = itertools.count()
    with folders.staging_folder(spark, get_shared_folder(spark).rstrip("/")) as folder:

        def save(df: DataFrame) -> DataFrame:
            path = f"{folder}/step-{next(step_counter)}"
            df.write.parquet(path)
            if frees_shuffles:
                release_shuffles(spark)
            return read_table(spark, path, df.schema)

        yield save


def release_shuffles(spark: SparkSession) -> None:
    """Trigger cleanup of shuffle files from finished steps before the next large step starts.

    Spark's ContextCleaner relies on garbage collection, which it only requests every 30 minutes.
    The last query stays reachable until another has run, so run an empty query first.
    """
    spark.range(0).collect()
    spark._jvm.System.gc()


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
