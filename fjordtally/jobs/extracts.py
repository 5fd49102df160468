"""Per-municipality extracts of the fact table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fjordtally.functions.measures import total
from fjordtally.functions.municipalities import safe_file_stem
from fjordtally.operators.skew import repartition_for_write
from fjordtally.sources import folders
from fjordtally.sources.tables import read_table, create_writer


def filter_by_municipality(facts: DataFrame, municipality: str) -> DataFrame:
    """Filter by exact municipality name (without its number); raise ValueError if no rows match."""
    municipality_facts = facts.where(F.col("municipality_name") == municipality)
    if municipality_facts.isEmpty():
        raise ValueError(f"There are no rows for municipality {municipality!r}.")
    return municipality_facts


def write_extracts(facts: DataFrame, output: str) -> DataFrame:
    """Write one partition per municipality, plus one for nulls, and return the written table.

    Partitions are named by :func:`safe_file_stem`. The original name stays in the data files,
    because partition values conflate empty strings with null and cannot represent every name.
    """
    folders.require_absent(facts.sparkSession, output)
    by_municipality = repartition_for_write(facts, ["municipality_name"]).withColumn(
        "extract", safe_file_stem(F.col("municipality_name"))
    )
    with folders.publishing(facts.sparkSession, output) as staging_path:
        create_writer(by_municipality).partitionBy("extract").parquet(staging_path)
    return read_table(facts.sparkSession, output, by_municipality.schema)


def read_extract(
    spark: SparkSession,
    folder: str,
    municipality: str | None,
    schema: StructType | None = None,
) -> DataFrame:
    """Read one municipality's extract without listing or scanning the other partitions."""
    stem = (
        spark.range(1)
        .select(safe_file_stem(F.lit(municipality).cast("string")))
        .first()[0]
    )
    return read_table(spark, f"{folder}/extract={stem}", schema)


def describe_extracts(extracts: DataFrame) -> DataFrame:
    """Return each extract's row count, municipality numbers, year range and total CO2e."""
    partial_totals = extracts.groupBy(
        "extract", "municipality_name", "municipality_number", "year"
    ).agg(F.count("*").alias("n_rows"), F.sum("sum_co2e").alias("sum_co2e"))
    return (
        partial_totals.groupBy("extract", "municipality_name")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sort_array(F.collect_set("municipality_number")).alias("numbers"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            total("sum_co2e").alias("sum_co2e"),
        )
        .drop("extract")
    )
