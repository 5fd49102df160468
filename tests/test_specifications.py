"""Tests that compare named queries with their reference SQL, executed in DuckDB."""

from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from fjordtally.errors import SchemaMismatch
from fjordtally.plans.catalogue import discover_queries, get_reference_sql
from fjordtally.session import started
from tests.builders import LARGE_DATA_CONF, session_settings
from tests.comparison import assert_same_rows, query_duckdb

QUERIES = discover_queries()
QUERIES_WITH_SPECS = [
    name for name, query in QUERIES.items() if get_reference_sql(query)
]
MUNICIPALITY_QUERIES = {
    "municipality_extract",
    "municipality_variables",
    "municipality_workbook",
}
SCHEMA_AGNOSTIC_QUERIES = {"profile_label_domains"}
MISSING_COLUMNS = {"version", "sum_ch4", "file_bytes", "line_text", "label_rank"}
SIZE_DEPENDENT_QUERIES = [
    "consolidate_reports",
    "double_counted_emissions",
    "emission_vintages",
    "export_request_outcomes",
    "extend_label_domains",
    "extracts_by_municipality",
    "fuel_rate_outliers",
    "latest_facts",
    "municipality_variables",
    "municipality_workbook",
    "ordered_variable",
    "refresh_variable_totals",
    "rejected_report_rows",
    "repeated_report_files",
    "stream_municipality_totals",
    "upsert_revised_reports",
]


@pytest.fixture(scope="module")
def data_dirs(
    sample_dir, odd_dir, awkward_dir, empty_dir, tmp_path_factory
) -> dict[str, str]:
    missing_columns_dir = tmp_path_factory.mktemp("lacking")
    for path in Path(awkward_dir).iterdir():
        table = pq.read_table(path)
        remaining_columns = [
            name for name in table.column_names if name not in MISSING_COLUMNS
        ]
        pq.write_table(table.select(remaining_columns), missing_columns_dir / path.name)
    return {
        "sample": sample_dir,
        "odd": odd_dir,
        "awkward": awkward_dir,
        "large": awkward_dir,
        "empty": empty_dir,
        "lacking": str(missing_columns_dir),
    }


@pytest.fixture(scope="module")
def runs(request, spark, data_dirs):
    """Run all selected cases concurrently, since a small query leaves most cores idle."""

    def run_query(query_name: str, dataset: str):
        session = spark.newSession()
        with session_settings(session, LARGE_DATA_CONF if dataset == "large" else {}):
            return QUERIES[query_name](session, data_dirs[dataset]).toArrow()

    module_items = (
        item for item in request.session.items if item.module is request.module
    )
    cases = [
        (item.callspec.params["name"], item.callspec.params["data"])
        for item in module_items
    ]
    with started(spark, (partial(run_query, *case) for case in cases)) as futures:
        yield dict(zip(cases, futures))


@pytest.mark.parametrize(
    ("name", "data"),
    [(name, data) for name in QUERIES_WITH_SPECS for data in ("sample", "awkward")]
    + [(name, "large") for name in SIZE_DEPENDENT_QUERIES],
)
def test_query_matches_reference_sql(runs, data_dirs, name, data):
    expected = query_duckdb(data_dirs[data], get_reference_sql(QUERIES[name]))
    assert expected, "an empty result would prove nothing"
    assert_same_rows(runs[name, data].result().to_pylist(), expected)


@pytest.mark.parametrize("data", ["odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_handles_nulls_and_duplicate_rows(runs, data_dirs, name, data):
    rows = runs[name, data].result().to_pylist()
    if name in QUERIES_WITH_SPECS:
        assert_same_rows(
            rows, query_duckdb(data_dirs[data], get_reference_sql(QUERIES[name]))
        )


@pytest.mark.parametrize("data", ["lacking"])
@pytest.mark.parametrize("name", sorted(QUERIES.keys() - SCHEMA_AGNOSTIC_QUERIES))
def test_missing_column_raises_schema_mismatch(runs, name, data):
    with pytest.raises(SchemaMismatch, match="is missing"):
        runs[name, data].result()


@pytest.mark.parametrize("data", ["empty"])
@pytest.mark.parametrize("name", sorted(QUERIES.keys() - MUNICIPALITY_QUERIES))
def test_empty_input_returns_empty_result(runs, name, data):
    assert runs[name, data].result().num_rows == 0


@pytest.mark.parametrize("data", ["empty"])
@pytest.mark.parametrize("name", sorted(MUNICIPALITY_QUERIES))
def test_municipality_without_rows_raises_error_with_its_name(runs, name, data):
    with pytest.raises(ValueError, match="Brimsund"):
        runs[name, data].result()
