"""Helpers for loading and filtering the text tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fjordtally.operators.lookup import join_lookup
from fjordtally.session import get_core_count
from fjordtally.sources import folders
from fjordtally.sources.tables import read_table, table_path

_MIN_BYTES_PER_CORE = 4 << 20


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, name))


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ``documents`` table, repartitioning it if too small for one split per core."""
    documents = load(spark, data_dir, "documents")
    n_cores = get_core_count(spark)
    n_bytes = folders.count_bytes(spark, table_path(data_dir, "documents"))
    return (
        documents
        if n_bytes >= n_cores * _MIN_BYTES_PER_CORE
        else documents.repartition(n_cores)
    )


def anti_join(df: DataFrame, exclusions: DataFrame, **keys: Column) -> DataFrame:
    """Return the rows whose ``keys`` are not in ``exclusions``. ``df`` may use any column names."""
    keyed = df.select(
        F.struct("*").alias("row"), *(key.alias(name) for name, key in keys.items())
    )
    unmatched = join_lookup(keyed, exclusions.select(*keys), list(keys), "left_anti")
    return unmatched.select("row.*")
