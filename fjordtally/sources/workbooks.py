"""Discover report workbooks and parse them into typed rows.

The readers take a *files* DataFrame with the columns ``file_path, search_dir, release_id,
modified_at, n_bytes, file_bytes``, from either a directory scan or a table of archived files.
Workbooks are compressed and not splittable, so each is read by a single task; the format limits a
sheet to about a million rows.
"""

from collections.abc import Iterator, Sequence
from itertools import batched, chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    ShortType,
    StringType,
    StructType,
    TimestampType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from fjordtally.functions.quoting import sql_string_literals
from fjordtally.schema import ELECTRIC_MEASURES, Release, report_schema, build_schema
from fjordtally.sources.files import file_bytes, list_files
from fjordtally.sources.tables import load
from fjordtally.sources.xlsx import DAMAGE, Sheet, read_sheets

WORKBOOK_SUFFIX = ".xlsx"
HEADER_ROW = 1

_ROWS_PER_BATCH = 4096
_CELL_SCHEMA = build_schema(
    sheet_no=IntegerType(),
    sheet_name=StringType(),
    counts_from_1904=BooleanType(),
    row_no=IntegerType(),
    texts=ArrayType(StringType()),
    numbers=ArrayType(DoubleType()),
    read_error=StringType(),
    further=ArrayType(StringType()),
)
_ARROW_CELL_SCHEMA = to_arrow_schema(_CELL_SCHEMA)

# Excel serial dates (days since 1899-12-30) of the epochs and the valid timestamp bounds.
_DAY_0001 = -693_593
_DAY_1904 = 1_462
_DAY_1970 = 25_569
_DAY_10000 = 2_958_466
_MILLIS_PER_DAY = 86_400_000


def scan_folder(
    spark: SparkSession, search_dir: str, release: str = Release.CURRENT
) -> DataFrame:
    """List a directory's files recursively. Workbook contents are read only when needed."""
    return _scan(spark, search_dir, release, F.col("file_path"), F.lit(str(search_dir)))


def scan_deliveries(
    spark: SparkSession, root: str, release: str = Release.CURRENT
) -> DataFrame:
    """List files with paths relative to ``root``, treating each top-level entry as a delivery."""
    relative_path = F.col("relative_path")
    return _scan(
        spark, root, release, relative_path, F.substring_index(relative_path, "/", 1)
    )


def _scan(
    spark: SparkSession,
    folder: str,
    release: str,
    file_path: Column,
    search_dir: Column,
) -> DataFrame:
    release_id = F.lit(Release(release).value)
    return list_files(spark, folder).select(
        file_path.alias("file_path"),
        search_dir.alias("search_dir"),
        release_id.alias("release_id"),
        "modified_at",
        "n_bytes",
        file_bytes(F.when(is_workbook(), F.col("file_path"))).alias("file_bytes"),
    )


def load_archived_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ``workbooks`` table in ``data_dir`` as a files DataFrame."""
    size = F.octet_length("file_bytes").cast("long")
    return load(spark, data_dir, "workbooks").withColumn("n_bytes", size)


def is_workbook() -> Column:
    """Return a predicate that matches workbooks by file extension alone (case-sensitive)."""
    return F.col("file_path").endswith(WORKBOOK_SUFFIX)


def declared_columns() -> Column:
    """Return the column names declared by each file's release, in sheet order."""
    legacy, current = (
        sql_string_literals(report_schema(release).names) for release in Release
    )
    return F.expr(
        f"IF(release_id = '{Release.LEGACY}', array({legacy}), array({current}))"
    )


def read_sheet_cells(
    files: DataFrame,
    columns: Sequence[str] | None = None,
    all_sheets: bool = False,
    with_further: bool = False,
) -> DataFrame:
    """Return one record per non-blank row, with cells split by type into ``texts`` and ``numbers``.

    ``columns`` selects columns by header name; None selects all of them. Each sheet has exactly one
    record with ``row_no`` 1, whose ``texts`` are its headers. An unreadable file produces only that
    record, with ``read_error`` set. Input columns other than ``file_bytes`` are passed through.
    ``with_further`` appends the remaining columns' cells and lists their headers in ``further``.
    """
    passthrough_fields = [field for field in files.schema if field.name != "file_bytes"]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            file_metadata = batch.drop_columns("file_bytes")
            decoded = (
                (index, cells)
                for index, content in enumerate(batch["file_bytes"])
                for cells in _decode_file(
                    content.as_py(), all_sheets, columns, with_further
                )
            )
            for indexes, cells in _coalesce_small_batches(decoded):
                row_metadata = file_metadata.take(indexes)
                names = row_metadata.schema.names + cells.schema.names
                yield pa.RecordBatch.from_arrays(
                    row_metadata.columns + cells.columns, names
                )

    return files.mapInArrow(decode, StructType([*passthrough_fields, *_CELL_SCHEMA]))


def _coalesce_small_batches(
    decoded: Iterator[tuple[int, pa.RecordBatch]],
) -> Iterator[tuple]:
    """Concatenate batches from small files, whose transfer overhead would exceed the read cost."""
    indexes, batches = [], []
    for index, batch in decoded:
        indexes += [index] * batch.num_rows
        batches.append(batch)
        if len(indexes) >= _ROWS_PER_BATCH:
            yield indexes, pa.concat_batches(batches)
            indexes, batches = [], []
    if batches:
        yield indexes, pa.concat_batches(batches)


def _decode_file(
    content: bytes, all_sheets: bool, *column_args
) -> list[pa.RecordBatch]:
    """Decode a file, buffering all its records because corruption may only surface at the end."""
    try:
        sheets = read_sheets(content)[: None if all_sheets else 1]
        records = chain.from_iterable(
            _iter_sheet_records(sheet, i, *column_args)
            for i, sheet in enumerate(sheets, 1)
        )
        return [_to_arrow(chunk) for chunk in batched(records, _ROWS_PER_BATCH)]
    except DAMAGE as error:
        reason = f"{type(error).__name__}: {error}"
        return [_to_arrow([(1, None, None, HEADER_ROW, None, None, reason, None)])]


def _iter_sheet_records(
    sheet: Sheet, sheet_no: int, columns, with_further: bool
) -> Iterator[tuple]:
    """Yield the header record, then one record per data row with the selected columns."""
    first_row_no, *header_cells = first_row = next(sheet.rows, (HEADER_ROW, [], []))
    rows = sheet.rows
    if first_row_no != HEADER_ROW:
        header_cells, rows = [], chain([first_row], rows)
    headers = {
        index: text or f"{number:.15g}"
        for index, (text, number) in enumerate(zip(*header_cells))
        if text or number is not None
    }
    first_index = {header: index for index, header in reversed(headers.items())}
    # Rows are padded past the last header so that index -1 is always an empty cell.
    indexes = (
        list(headers)
        if columns is None
        else [first_index.get(name, -1) for name in columns]
    )
    extra_headers = (
        [name for name in first_index if name not in columns] if with_further else None
    )
    indexes += map(first_index.get, extra_headers or ())
    padding = [None] * (max(headers, default=0) + 1)

    def select_cells(cells: list) -> list:
        return list(map((cells + padding).__getitem__, indexes))

    metadata = sheet_no, sheet.name, sheet.counts_from_1904
    yield *metadata, HEADER_ROW, list(headers.values()), None, None, extra_headers
    for row_no, texts, numbers in rows:
        yield *metadata, row_no, select_cells(texts), select_cells(
            numbers
        ), None, extra_headers


def _to_arrow(records: Sequence[tuple]) -> pa.RecordBatch:
    return pa.record_batch(list(zip(*records)), schema=_ARROW_CELL_SCHEMA)


def _cast_cell_sql(index: int, data_type: DataType) -> str:
    """Build SQL that casts a cell to ``data_type``, or to null if it is empty or cannot be cast."""
    number = f"get(numbers, {index})"
    if data_type == StringType():
        return f"IF(row_no = {HEADER_ROW}, NULL, get(texts, {index}))"
    if data_type == ShortType():
        return f"IF({number} = rint({number}), try_cast({number} AS SMALLINT), NULL)"
    if data_type == TimestampType():
        day = f"({number} + IF(counts_from_1904, {_DAY_1904}, 0))"
        millis = (
            f"floor({day} * {_MILLIS_PER_DAY} + 0.5) - {_DAY_1970 * _MILLIS_PER_DAY}"
        )
        is_in_range = f"{day} >= {_DAY_0001} AND {day} < {_DAY_10000}"
        return f"IF({is_in_range}, timestamp_millis({millis}), NULL)"
    return number


def read_reports(files: DataFrame, with_extras: bool = False) -> DataFrame:
    """Read the first sheet of each workbook in ``files`` and cast it to the report schema.

    Headers are matched exactly, in any order. Each workbook has one record with ``row_no`` 1 that
    holds its ``header`` or ``read_error``; the rest are data rows. A cell that cannot be cast
    becomes null, and its column name is added to the row's ``mistyped`` array.
    ``with_extras`` adds ``extras``, a map from each header not in the release's schema to its cell.
    """
    schema = report_schema()
    cast_exprs = {
        field.name: _cast_cell_sql(i, field.dataType) for i, field in enumerate(schema)
    }
    mistyped_sql = ", ".join(
        f"IF({expr} IS NULL AND (get(texts, {i}) IS NOT NULL"
        f" OR get(numbers, {i}) IS NOT NULL), '{name}', NULL)"
        for i, (name, expr) in enumerate(cast_exprs.items())
    )
    cells = read_sheet_cells(
        files.where(is_workbook()), schema.names, with_further=with_extras
    )
    extra_columns = {"extras": _extra_cells(schema.names)} if with_extras else {}
    return cells.withColumns(extra_columns).selectExpr(
        *(column for column in files.columns if column != "file_bytes"),
        *extra_columns,
        "row_no",
        *(f"{expr} AS {name}" for name, expr in cast_exprs.items()),
        f"IF(row_no = {HEADER_ROW}, texts, NULL) AS header",
        "read_error",
        f"IF(row_no = {HEADER_ROW}, array(), array_compact(array({mistyped_sql}))) AS mistyped",
    )


def _extra_cells(known_columns: list[str]) -> Column:
    """Build a map from each undeclared header to its cell as a ``(text, number)`` struct.

    Empty cells are omitted from data rows. The header row has every key, with null values.
    """
    names = F.concat(F.lit(known_columns), "further")
    is_header = F.col("row_no") == HEADER_ROW

    def get_cell(header: Column) -> Column:
        index = (F.array_position(names, header) - 1).cast("int")
        text = F.get("texts", index)
        number = F.get("numbers", index)
        has_value = ~is_header & (text.isNotNull() | number.isNotNull())
        return F.when(has_value, F.struct(text.alias("text"), number.alias("number")))

    extra_headers = F.array_except(
        F.when(is_header, F.col("texts")).otherwise(names), declared_columns()
    )
    cells = F.map_from_arrays(extra_headers, F.transform(extra_headers, get_cell))
    return F.map_filter(cells, lambda _, value: is_header | value.isNotNull())


def select_data_rows(reports: DataFrame) -> DataFrame:
    """Select the data rows from :func:`read_reports` and drop the parsing metadata columns."""
    return reports.where(f"row_no > {HEADER_ROW}").drop(
        "header", "read_error", "mistyped"
    )


def select_declared_rows(reports: DataFrame) -> DataFrame:
    """Select the data rows, nulling out columns that are not in each row's release schema."""
    is_current = F.col("release_id") != Release.LEGACY.value
    electric_columns = {
        name: F.when(is_current, F.col(name)) for name in ELECTRIC_MEASURES
    }
    return select_data_rows(reports).withColumns(electric_columns)


def find_unreadable_files(reports: DataFrame) -> DataFrame:
    """Return ``file_path`` and ``read_error`` for files :func:`read_reports` could not read."""
    return reports.where("read_error IS NOT NULL").select("file_path", "read_error")
