"""Parquet readers and writers, and schemas for the named tables of a data folder."""

from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampType,
)

from fjordtally.schema import (
    Release,
    fact_schema,
    report_row_schema,
    require_schema,
    build_schema,
)
from fjordtally.session import run_concurrently
from fjordtally.sources import folders

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_TIME = TimestampType()

ROW_TABLES = {Release.LEGACY: "legacy_rows", Release.CURRENT: "report_rows"}
TABLE_SCHEMAS = {
    "emission_facts": fact_schema(),
    "report_rows": report_row_schema(Release.CURRENT),
    "legacy_rows": report_row_schema(Release.LEGACY),
    "csv_lines": build_schema(file_id=_LONG, line_no=_INT, line_text=_TEXT),
    "report_files": build_schema(
        file_id=_LONG,
        search_dir=_TEXT,
        file_path=_TEXT,
        release_id=_TEXT,
        received_at=_TIME,
    ),
    "workbooks": build_schema(
        file_path=_TEXT,
        search_dir=_TEXT,
        release_id=_TEXT,
        modified_at=_TIME,
        file_bytes=BinaryType(),
    ),
    "export_requests": build_schema(
        request_id=_LONG,
        municipality_name=_TEXT,
        release_id=_TEXT,
        value_column=_TEXT,
        out_path=_TEXT,
        requested_at=_TIME,
    ),
    "label_domains": build_schema(
        release_id=_TEXT, column_name=_TEXT, label_rank=_INT, label=_TEXT
    ),
    "variable_specs": build_schema(
        variable_name=_TEXT,
        sheet_name=_TEXT,
        measure=_TEXT,
        group_keys=ArrayType(_TEXT),
        value_column=_TEXT,
    ),
    "number_changes": build_schema(
        old_number=_TEXT, new_number=_TEXT, changed_on=DateType()
    ),
}


def read_table(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a Parquet file or folder. Raise if it does not exist."""
    folders.require_input(spark, path)
    return spark.read.load(folders.literal(path), format="parquet", schema=schema)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_validated(
    spark: SparkSession, path: str, expected_schema: StructType
) -> DataFrame:
    """Read the expected columns of a table. Raise on a missing column or type mismatch.

    Without this check, Spark would read a missing column as null and its totals would end up as 0.
    """
    df = read_table(spark, path)
    # Timestamps without a time zone are read as UTC, which is what the reports use.
    ntz_columns = (column for column, dtype in df.dtypes if dtype == "timestamp_ntz")
    require_schema(
        df.withColumns({c: F.col(c).cast(_TIME) for c in ntz_columns}), expected_schema
    )
    return read_table(spark, path, expected_schema)


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a named table from a data folder and validate it against its declared schema."""
    return read_validated(spark, table_path(data_dir, name), TABLE_SCHEMAS[name])


def load_releases(spark: SparkSession, data_dir: str) -> dict[Release, DataFrame]:
    """Load the report rows for each release."""
    return {
        release: load(spark, data_dir, name) for release, name in ROW_TABLES.items()
    }


def create_writer(frame: DataFrame) -> DataFrameWriter:
    """Create a writer that disables Parquet dictionary encoding for the high-cardinality measures."""
    measures = (field.name for field in frame.schema if field.dataType == DoubleType())
    return frame.write.options(
        **{f"parquet.enable.dictionary#{name}": False for name in measures}
    )


def write_table(frame: DataFrame, path: str, partition_by: str | None = None) -> int:
    """Write a new Parquet folder and return the row count observed during the write."""
    observation = Observation()
    observed_df = frame.observe(observation, F.count("*").alias("n_rows"))
    create_writer(observed_df).parquet(path, partitionBy=partition_by)
    return observation.get["n_rows"]


def write_parts(folder: str, **parts: DataFrame) -> dict[str, int]:
    """Write several tables to a folder concurrently and return their row counts by name."""
    spark = next(iter(parts.values())).sparkSession
    writes = (
        partial(write_table, df, f"{folder}/{name}") for name, df in parts.items()
    )
    return dict(zip(parts, run_concurrently(spark, *writes)))


def sort_for_storage(facts: DataFrame, *partition_by: str) -> DataFrame:
    """Sort facts within partitions so that each output file is ordered by municipality.

    This needs no shuffle, and lets readers use Parquet page statistics to skip most of a file when
    filtering on a single municipality.
    """
    return facts.sortWithinPartitions(*partition_by, "municipality_name")


def publish_table(frame: DataFrame, output: str) -> DataFrame:
    """Write a table atomically and read it back."""
    with folders.publishing(frame.sparkSession, output) as staging_path:
        create_writer(frame).parquet(staging_path)
    return read_table(frame.sparkSession, output, frame.schema)


def stage(frame: DataFrame, purpose: str, partition_by: str | None = None) -> DataFrame:
    """Materialize a large intermediate result as Parquet to enable column pruning downstream.

    Steps that filter on the ``partition_by`` column also benefit from partition pruning.
    """
    path = folders.create_temp_path(frame.sparkSession, purpose)
    create_writer(frame).parquet(path, partitionBy=partition_by)
    return read_table(frame.sparkSession, path, frame.schema)
