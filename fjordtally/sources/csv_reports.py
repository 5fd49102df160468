"""Read and parse CSV reports.

Spark's CSV parser splits and casts the fields, but it is too permissive for ingestion: it accepts
``NaN``, padded numbers and partial dates. Each line is therefore also checked with per-type regexes.
"""

import io
from codecs import BOM_UTF8
from collections.abc import Iterable, Iterator
from itertools import batched
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, ShortType, StringType, TimestampType

from fjordtally.schema import (
    GENERATED_AT,
    Release,
    get_measures,
    report_schema,
    build_schema,
)
from fjordtally.sources.files import is_hidden, list_files
from fjordtally.sources.folders import literal, resolve_arrow_path

_LINES_PER_BATCH = 10_000
_CSV_OPTIONS = {"escape": '"', "columnNameOfCorruptRecord": "unconverted"}

_ANY_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'
_PATTERNS_BY_TYPE = {
    ShortType(): r"[+-]?\d++",
    DoubleType(): r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?",
    TimestampType(): r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{3}",
}


def scan_csv_folder(
    spark: SparkSession, folder: str, release: str = Release.CURRENT
) -> DataFrame:
    """Recursively read a folder's .csv files as ``file_path`` and ``line_text``, skipping headers.

    There are no multiline fields, so large files are split across tasks. Files that Spark treats
    as hidden are each streamed by a single task instead. Only the release's exact header is
    skipped; any other header fails parsing as a malformed record.
    """
    header = ",".join(report_schema(release).names)
    hidden_files = list_files(spark, folder).where(
        is_hidden() & F.col("file_path").endswith(".csv")
    )
    hidden_lines = hidden_files.mapInArrow(
        _stream_lines, "file_path string, value binary"
    )
    visible_lines = spark.read.text(
        literal(folder), pathGlobFilter="*.csv", recursiveFileLookup=True
    )
    lines = visible_lines.selectExpr("_metadata.file_path", "value AS line_text")
    lines = lines.union(hidden_lines.selectExpr("file_path", "string(value)"))
    return lines.where(F.col("line_text") != header)


def _stream_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield paths and lines as Spark's text reader would. Latin-1 round-trips arbitrary bytes."""
    for file_path in (
        path for batch in batches for path in batch["file_path"].to_pylist()
    ):
        fs, path = resolve_arrow_path(file_path)
        with fs.open_input_file(path) as stream:
            if stream.read(len(BOM_UTF8)) != BOM_UTF8:
                stream.seek(0)
            for lines in batched(io.TextIOWrapper(stream, "latin-1"), _LINES_PER_BATCH):
                values = [line.removesuffix("\n").encode("latin-1") for line in lines]
                uri = quote(file_path, safe="/:")
                yield pa.record_batch(
                    {"file_path": [uri] * len(values), "value": values}
                )


def parse_lines(lines: DataFrame, release: str = Release.CURRENT) -> DataFrame:
    """Parse ``line_text`` into the release's typed columns and add a ``parsed`` success flag."""
    schema = report_schema(release)
    types = {field.name: field.dataType for field in schema}
    # Cast timestamps from strings, since the CSV parser's handling depends on session settings.
    csv_schema = build_schema(
        **{**types, GENERATED_AT: StringType(), "unconverted": StringType()}
    )
    # Inlining a one-element array stops Catalyst from duplicating from_csv in downstream filters.
    records = lines.select(
        "*",
        F.inline(F.array(F.from_csv("line_text", csv_schema.toDDL(), _CSV_OPTIONS))),
    )
    timestamp = F.concat(GENERATED_AT, F.lit("Z")).try_cast("timestamp")
    abs_measures = ", ".join(f"abs({measure})" for measure in get_measures(release))
    is_valid = (
        F.isnull("unconverted")
        & _line_matches(_field_pattern(field.dataType) for field in schema)
        & F.expr(f"greatest(0, {abs_measures}) < double('inf')")
        & (F.isnull(GENERATED_AT) | timestamp.isNotNull())
    )
    return records.withColumns({"parsed": is_valid, GENERATED_AT: timestamp}).drop(
        "unconverted"
    )


def parse_error(release: str = Release.CURRENT) -> Column:
    """Return the error message for a ``line_text`` that failed to parse."""
    schema = report_schema(release)
    untyped_patterns = [_ANY_FIELD_PATTERN] * len(schema)
    error = F.when(~_line_matches(untyped_patterns), "wrong number of fields")
    for index, field in enumerate(schema):
        if field.dataType in _PATTERNS_BY_TYPE:
            pattern = rf"\A(?:{_ANY_FIELD_PATTERN},){{{index}}}{_field_pattern(field.dataType)}(?:,|\z)"
            error = error.when(
                ~F.col("line_text").rlike(pattern), f"wrong type: {field.name}"
            )
    return error.otherwise("impossible year, number or time")


def _field_pattern(dtype: DataType) -> str:
    """Return the regex for a field of the given type, allowing empty and quoted values."""
    pattern = _PATTERNS_BY_TYPE.get(dtype)
    return f'(?:{pattern}|"(?:{pattern})?")?' if pattern else _ANY_FIELD_PATTERN


def _line_matches(field_patterns: Iterable[str]) -> Column:
    return F.coalesce("line_text", F.lit("")).rlike(rf"\A{','.join(field_patterns)}\z")
