"""Helpers for comparing Spark results with expected rows from DuckDB or plain Python."""

import math
from collections import defaultdict
from functools import lru_cache
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from fjordtally.sources.tables import TABLE_SCHEMAS, table_path


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


@lru_cache(maxsize=4)
def stored_rows(data_dir, name: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, name)).to_pylist()


def filter_positive(rows: list[dict], *measures: str) -> list[dict]:
    return [row for row in rows if all((row[measure] or 0) > 0 for measure in measures)]


def group_rows(rows: list[dict], *keys: str) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return dict(groups)


def query_duckdb(data_dir, query: str) -> list[dict]:
    """Run a DuckDB query with a view registered for each known table in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            path = Path(table_path(data_dir, name))
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {name} AS FROM '{files}'")
        return connection.sql(query).to_arrow_table().to_pylist()


def _sort_key(record: dict):
    non_float_values = [
        str(value) for value in record.values() if not isinstance(value, float)
    ]
    return non_float_values, [
        value for value in record.values() if isinstance(value, float)
    ]


def _values_match(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that columns and rows match, ignoring row order and floating-point rounding."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert list(actual_row) == list(expected_row)
        assert all(map(_values_match, actual_row.values(), expected_row.values())), (
            actual_row,
            expected_row,
        )
