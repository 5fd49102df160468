"""Tests for physical plan properties whose performance impact only shows at scale."""

import contextlib
import io
import re

import pytest

from fjordtally.jobs.revisions import filter_latest_runs
from fjordtally.jobs.workbook_export import export_workbooks
from fjordtally.operators.labels import LabelDomains
from fjordtally.operators.validation import accepted, validate_rows
from fjordtally.operators.variables import STANDARD_VARIABLES
from fjordtally.plans import exports, inventories, models, quality, variables
from fjordtally.schema import TOTAL_KEYS, Release
from fjordtally.sources.csv_reports import parse_lines
from fjordtally.sources.tables import sort_for_storage, load

# The JVM never JIT-compiles methods above this bytecode size, so they stay interpreted.
JIT_METHOD_SIZE_LIMIT = 8000


def explain_plan(df, mode: str = "formatted") -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue()


def get_plan_operators(df) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", explain_plan(df), re.MULTILINE)


@pytest.mark.parametrize(
    "query",
    [
        exports.variables_long,
        inventories.air_pollutant_inventory,
        inventories.emission_intensities,
        models.approx_power_quantiles,
        quality.measure_profile,
        variables.co2e_per_gt_tonn,
    ],
)
def test_facts_are_scanned_once_and_preaggregated_before_a_single_shuffle(
    spark, sample_dir, query
):
    operators = get_plan_operators(query(spark, sample_dir))
    assert (operators.count("Scan"), operators.count("Exchange")) == (1, 1)
    assert operators[operators.index("Exchange") - 1].endswith("HashAggregate")


def test_variable_query_prunes_unused_columns(spark, sample_dir):
    plan = explain_plan(variables.fuel_sum_tonn(spark, sample_dir))
    (read_schema,) = re.findall("ReadSchema: struct<(.*)>", plan)
    assert set(re.findall(r"(\w+):", read_schema)) == {*TOTAL_KEYS, "sum_fuel"}


def test_municipality_filter_is_pushed_down(spark, sample_dir):
    plan = explain_plan(exports.municipality_extract(spark, sample_dir))
    assert "EqualTo(municipality_name,Brimsund)" in plan


def test_parsing_and_validation_use_no_shuffle_join_or_python_udf(spark, sample_dir):
    parsed_df = parse_lines(load(spark, sample_dir, "csv_lines"))
    validated_df = validate_rows(
        parsed_df, LabelDomains.load(spark, sample_dir), Release.CURRENT
    )
    facts_df = sort_for_storage(accepted(validated_df.where("parsed")))
    assert set(get_plan_operators(facts_df)) <= {
        "Scan",
        "ColumnarToRow",
        "Generate",
        "Filter",
        "Project",
        "Sort",
    }
    assert explain_plan(facts_df).count("from_csv") == 1
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", explain_plan(facts_df, "codegen")
    )
    assert max(map(int, method_sizes)) <= JIT_METHOD_SIZE_LIMIT


def test_latest_run_deduplication_uses_one_shuffle(spark, sample_dir):
    assert (
        get_plan_operators(
            filter_latest_runs(load(spark, sample_dir, "emission_facts"))
        ).count("Exchange")
        == 1
    )


def test_sample_limit_is_applied_before_the_shuffle(spark, sample_dir):
    operators = get_plan_operators(models.sample_report_rows(spark, sample_dir))
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")


def count_shuffled_columns(df) -> list[int]:
    return [
        int(n)
        for n in re.findall(r"^\(\d+\) Exchange\nInput \[(\d+)", explain_plan(df), re.M)
    ]


def test_double_counting_query_shuffles_only_narrow_rows(spark, sample_dir):
    assert (
        max(count_shuffled_columns(quality.double_counted_emissions(spark, sample_dir)))
        <= 7
    )


def test_plausibility_is_scored_before_the_shuffle(spark, sample_dir, monkeypatch):
    monkeypatch.setattr(
        "fjordtally.models.plausibility.number_rows", lambda sorted_df, _: sorted_df
    )
    monkeypatch.setattr(
        "fjordtally.models.plausibility.checkpoint", lambda scored_df: scored_df
    )
    assert count_shuffled_columns(
        models.implausible_report_rows(spark, sample_dir)
    ) == [6]


def test_sheets_with_the_same_keys_are_shuffled_once(
    spark, sample_dir, output, monkeypatch
):
    write_args = []
    facts_df = load(spark, sample_dir, "emission_facts").dropna(
        subset="municipality_name"
    )
    monkeypatch.setattr(
        "fjordtally.sources.workbook_sink._write", lambda *args: write_args.extend(args)
    )
    same_key_variables = [
        variable for variable in STANDARD_VARIABLES if variable.keys == TOTAL_KEYS
    ]
    export_workbooks(
        facts_df, output, LabelDomains.load(spark, sample_dir), same_key_variables
    )
    assert len(same_key_variables) == 6
    assert write_args[0].count() == facts_df.select(*TOTAL_KEYS).distinct().count()
