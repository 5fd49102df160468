"""Write tables as sheets of a single workbook, or of one workbook per municipality.

Spark partitions the rows by output file and sorts them; tasks then write them to the sheets of
XLSX archives. Each file is written by one task, and the format limits a sheet to about a million
rows. A larger sheet fails the job instead of being truncated.
"""

import re
import uuid
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import reduce
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from fjordtally.functions.municipalities import safe_file_stem
from fjordtally.functions.quoting import quoted_name
from fjordtally.session import get_core_count
from fjordtally.sources.folders import resolve_arrow_path, make_folder, publishing
from fjordtally.sources.workbooks import WORKBOOK_SUFFIX
from fjordtally.sources.xlsx import MAX_ROWS, SheetLayout, write_workbook

_VALID_SHEET_NAME = re.compile(r"(?!')[^\[\]:*?/\\\x00-\x1f]{1,31}(?<!')")
_TASKS_PER_CORE = 3


class SheetSource(NamedTuple):
    """A sheet's name, ordered rows and mapping from header to source column."""

    name: str
    rows: DataFrame
    columns: Mapping[str, str]

    def layout(self) -> SheetLayout:
        types = [self.rows.schema[column].dataType for column in self.columns.values()]
        is_numeric = [isinstance(dtype, NumericType) for dtype in types]
        return SheetLayout(self.name, list(self.columns), is_numeric)


Sheets = Sequence[SheetSource]


def validate_sheet_names(names: Sequence[str]) -> None:
    """Raise on invalid or duplicate sheet names, which spreadsheet applications would reject."""
    for name in names:
        if not _VALID_SHEET_NAME.fullmatch(name):
            raise ValueError(
                f"Sheet name {name!r} must be 1 to 31 characters without []:*?/\\."
            )
    if len({name.casefold() for name in names}) < len(names):
        raise ValueError("Sheet names must differ by more than case.")


def publish_workbook(sheets: Sheets, output: str) -> None:
    """Write the sheets to a new workbook file at ``output``."""
    spark = sheets[0].rows.sparkSession
    # A sentinel row that belongs to no sheet ensures the file is written even if all tables are empty.
    sentinel = spark.range(1, numPartitions=1).selectExpr(
        "NULL", "-1", "id", "NULL", "NULL"
    )
    with publishing(spark, output) as staging_path:
        _write(
            _union_source_rows(sheets).union(sentinel),
            sheets,
            staging_path,
            F.lit(""),
            n_tasks=1,
        )


def publish_workbooks(sheets: Sheets, output: str, split_by: str) -> None:
    """Write one workbook per value of the ``split_by`` column to a new folder at ``output``."""
    spark = sheets[0].rows.sparkSession
    file_name = F.concat(
        F.lit("/"), safe_file_stem(F.col("workbook")), F.lit(WORKBOOK_SUFFIX)
    )
    n_tasks = _TASKS_PER_CORE * get_core_count(spark)
    with publishing(spark, output) as staging_path:
        make_folder(spark, staging_path)
        _write(
            _union_source_rows(sheets, split_by),
            sheets,
            staging_path,
            file_name,
            n_tasks,
        )


def _get_source_columns(sheets: Sheets) -> dict[DataFrame, list[str]]:
    """Map each distinct source DataFrame to the columns that its sheets use, with doubles last."""
    by_source = defaultdict(dict)
    for sheet in sheets:
        types = dict(sheet.rows.dtypes)
        by_source[sheet.rows] |= {
            column: types[column] == "double" for column in sheet.columns.values()
        }
    return {
        df: sorted(is_double, key=is_double.get) for df, is_double in by_source.items()
    }


def _union_source_rows(sheets: Sheets, split_by: str | None = None) -> DataFrame:
    """Union the source DataFrames as ``workbook, source, place, texts, numbers``.

    A source shared by several sheets is included only once.
    """
    validate_sheet_names([sheet.name for sheet in sheets])
    dfs = []
    for source_id, (df, columns) in enumerate(_get_source_columns(sheets).items()):
        types = dict(df.dtypes)
        text_exprs = [
            f"string({quoted_name(name)})"
            for name in columns
            if types[name] != "double"
        ]
        dfs.append(
            df.selectExpr(
                f"string({quoted_name(split_by) if split_by else 'NULL'}) AS workbook",
                f"{source_id} AS source",
                "monotonically_increasing_id() AS place",
                f"array({', '.join(text_exprs)})::ARRAY<STRING> AS texts",
                f"array({', '.join(map(quoted_name, columns[len(text_exprs) :]))}) AS numbers",
            )
        )
    return reduce(DataFrame.union, dfs)


def _write(
    df: DataFrame, sheets: Sheets, staging_path: str, file_name: Column, n_tasks: int
) -> None:
    """Write each workbook's rows to ``staging_path`` with its ``file_name`` appended."""
    source_columns = _get_source_columns(sheets)
    specs = []
    for sheet in sheets:
        indices = list(map(source_columns[sheet.rows].index, sheet.columns.values()))
        specs.append((sheet.layout(), list(source_columns).index(sheet.rows), indices))

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = resolve_arrow_path(staging_path)
        for name, file_blocks in groupby(_iter_blocks(batches), itemgetter(0)):
            buffers = _buffer_by_source(file_blocks)
            sheet_data = (
                (layout, _cells(buffers[source_id], indices))
                for layout, source_id, indices in specs
            )
            # A retried or speculative task must never leave a partial file at the final path.
            temp_path = f"{root}.{uuid.uuid4().hex}"
            with fs.open_output_stream(temp_path) as stream:
                write_workbook(stream, sheet_data)
            fs.move(temp_path, root + name)
            yield pa.record_batch({"file_name": [name]})

    cells = F.concat("texts", F.col("numbers").cast("array<string>")).alias("cells")
    (
        df.repartition(n_tasks, "workbook")
        .sortWithinPartitions("workbook", "source", "place")
        .select(file_name.alias("file_name"), "source", cells)
        .mapInArrow(write_files, "file_name string")
        .write.save(format="noop", mode="append")
    )


def _iter_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, int, pa.ListArray]]:
    """Split sorted batches into blocks of consecutive rows with the same file name and source."""
    for batch in batches:
        keys = (
            batch[name].to_numpy(zero_copy_only=False)
            for name in ("file_name", "source")
        )
        offset = 0
        for key, group in groupby(zip(*(column.tolist() for column in keys))):
            n_rows = len(list(group))
            yield *key, batch["cells"].slice(offset, n_rows)
            offset += n_rows


def _buffer_by_source(blocks: Iterable[tuple]) -> dict[int, list[pa.ListArray]]:
    buffers, row_counts = defaultdict(list), Counter()
    for _, source_id, block in blocks:
        buffers[source_id].append(block)
        row_counts[source_id] += len(block)
        if row_counts[source_id] >= MAX_ROWS:
            raise ValueError(
                f"A sheet holds at most {MAX_ROWS} rows; export tables instead."
            )
    return buffers


def _cells(blocks: Iterable[pa.ListArray], column_indices: list[int]) -> Iterator[list]:
    """Yield each source row projected to a sheet's columns."""
    for block in blocks:
        grid = block.flatten().to_numpy(zero_copy_only=False).reshape(len(block), -1)
        yield from grid[:, column_indices].tolist()
