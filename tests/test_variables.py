"""Tests for defining output variables and exporting them as tables, workbooks and extracts."""

import csv
from pathlib import Path

import pytest

from fjordtally.errors import SchemaMismatch, VariableExportFailed
from fjordtally.jobs import export, extracts
from fjordtally.jobs.custom import CO2E_PER_KM, validate_specs
from fjordtally.jobs.workbook_export import export_workbook, export_workbooks
from fjordtally.operators.variables import (
    STANDARD_VARIABLES,
    PluginVariable,
    SumVariable,
    register_variables,
    get_standard_variable,
    build_standard_variables,
)
from fjordtally.schema import TOTAL_KEYS, Release, fact_schema
from fjordtally.sources.tables import load, table_path
from fjordtally.sources.workbook_sink import validate_sheet_names
from tests.awkward import EDGE_CASE_STRINGS
from tests.builders import make_fact_row, facts, inject_task_failure
from tests.comparison import assert_same_rows, collect_records
from tests.spreadsheets import open_workbook

BY_PHASE_VARIABLE = get_standard_variable("ch4_per_fase_tonn")
SAMPLE_VARIABLES = STANDARD_VARIABLES[:4]


@pytest.fixture
def some_facts(spark):
    return facts(
        spark,
        make_fact_row(phase="Fishing", sum_ch4=None),
        make_fact_row(phase="Node (berth)", sum_ch4=0.1),
        make_fact_row(phase="Node (berth)", sum_ch4=0.2),
        make_fact_row(phase=None, sum_ch4=-2.0),
        make_fact_row(municipality_name="Herøy (6503)"),
        make_fact_row(municipality_name=None),
    )


def test_workbook_has_standard_sheets_and_headers(some_facts, domains, output):
    base_header = "municipality_name vessel_type municipality_voyage_type year"
    export_workbook(some_facts, output, "Brimsund", domains)
    sheets = open_workbook(Path(output).read_bytes())
    assert [(name, " ".join(rows[1])) for name, rows in sheets.items()] == [
        ("energibehov_sum_kwh", f"{base_header} sum_kwh"),
        ("energibehov_per_fase_kwh", f"{base_header} phase sum_kwh"),
        ("energibehov_per_gt_kwh", f"{base_header} gt_group sum_kwh"),
        (
            "energ_per_voyage_type_kwh",
            "municipality_name vessel_type year voyage_type sum_kwh",
        ),
        ("fuel_sum_tonn", f"{base_header} sum_fuel"),
        ("fuel_per_fase_tonn", f"{base_header} phase sum_fuel"),
        ("fuel_per_gt_tonn", f"{base_header} gt_group sum_fuel"),
        ("co2_sum_tonn", f"{base_header} sum_co2"),
        ("co2_per_fase_tonn", f"{base_header} phase sum_co2"),
        ("co2_per_gt_tonn", f"{base_header} gt_group sum_co2"),
        ("ch4_sum_tonn", f"{base_header} sum_ch4"),
        ("ch4_per_fase_tonn", f"{base_header} phase sum_ch4"),
        ("ch4_per_gt_tonn", f"{base_header} gt_group sum_ch4"),
        ("n2o_sum_tonn", f"{base_header} sum_n2o"),
        ("n2o_per_fase_tonn", f"{base_header} phase sum_n2o"),
        ("n2o_per_gt_tonn", f"{base_header} gt_group sum_n2o"),
        ("co2e_sum_tonn", f"{base_header} sum_co2e"),
        ("co2e_per_fase_tonn", f"{base_header} phase sum_co2e"),
        ("co2e_per_gt_tonn", f"{base_header} gt_group sum_co2e"),
    ]
    renamed = [
        variable.name
        for variable in STANDARD_VARIABLES
        if variable.name != variable.sheet_name
    ]
    assert renamed == ["energibehov_per_voyage_type_kwh"]


@pytest.mark.parametrize(
    ("define", "complaint"),
    [
        (lambda: build_standard_variables(["ozone"]), "ozone"),
        (
            lambda: SumVariable(name="x" * 32, measure="sum_co", keys=()),
            "31 characters",
        ),
        (
            lambda: PluginVariable(name="x", sheet_name="x" * 32, function=print),
            "31 characters",
        ),
        (
            lambda: SumVariable(name="x", measure="sum_co", keys=("year", "year")),
            "repeats",
        ),
        (lambda: BY_PHASE_VARIABLE.value_name("phase"), "also a key"),
        (lambda: register_variables(STANDARD_VARIABLES, BY_PHASE_VARIABLE), "twice"),
        (lambda: validate_sheet_names(["a/b"]), "a/b"),
        (lambda: validate_sheet_names(["Fuel", "fuel"]), "case"),
    ],
)
def test_invalid_definitions_are_rejected(define, complaint):
    with pytest.raises(ValueError, match=complaint):
        define()


def test_rejected_specs_include_reason(spark, awkward_dir):
    result = validate_specs(load(spark, awkward_dir, "variable_specs"), fact_schema())
    assert (len(result.accepted), len(result.refused)) == (5, 9)
    assert "SUM_CO2" in result.refused["upper case"]


@pytest.mark.parametrize(
    ("chosen", "named"), [(None, "sum_ch4"), ("", "sum_ch4"), ("a.b", "a.b")]
)
def test_exported_table_has_key_columns_and_one_value_column(
    spark, some_facts, output, chosen, named
):
    export.export_variables(
        some_facts,
        output,
        [SAMPLE_VARIABLES[3], BY_PHASE_VARIABLE],
        value_column=chosen,
    )
    exported_df = export.read_variable(spark, output, BY_PHASE_VARIABLE)
    assert exported_df.columns == [*TOTAL_KEYS, "phase", named]
    assert_same_rows(
        collect_records(exported_df),
        collect_records(BY_PHASE_VARIABLE.compute(some_facts, chosen)),
    )


def test_csv_tables_are_sorted_by_variable_key_order(some_facts, domains, output):
    phase_first_variable = SumVariable(
        name="turned", measure="sum_co", keys=("phase", "municipality_name")
    )
    variables = [BY_PHASE_VARIABLE, phase_first_variable]
    export.export_variables(
        some_facts, output, variables, domains=domains, file_format="csv"
    )
    (path,) = Path(output, "variable=turned").glob("*.csv")
    assert list(csv.reader(path.read_text(encoding="utf-8").splitlines())) == [
        ["phase", "municipality_name", "sum_co"],
        ["", "Brimsund", "1.0"],
        ["Cruise", "", "1.0"],
        ["Cruise", "Herøy (6503)", "1.0"],
        ["Node (berth)", "Brimsund", "2.0"],
        ["Fishing", "Brimsund", "1.0"],
    ]


def test_rejected_export_writes_nothing(spark, awkward_dir, some_facts, output):
    source = table_path(awkward_dir, "emission_facts")
    release = Release.CURRENT
    with pytest.raises(FileNotFoundError):
        export.export_municipality(spark, f"{source}.gone", output, release, "Brimsund")
    with pytest.raises(FileExistsError):
        export.export_municipality(spark, source, awkward_dir, release, "Brimsund")
    with pytest.raises(ValueError, match="Unknown release"):
        export.export_municipality(spark, source, output, "2025", "Brimsund")
    with pytest.raises(ValueError, match="BRIMSUND"):
        export.export_municipality(spark, source, output, release, "BRIMSUND")
    with pytest.raises(ValueError, match="also a key"):
        export.export_municipality(
            spark, source, output, release, "Brimsund", "gt_group"
        )
    with pytest.raises(SchemaMismatch, match="fuel_sum_tonn.*sum_fuel"):
        export.export_variables(some_facts.drop("sum_fuel"), output)
    assert not Path(output).exists()


def test_failed_export_reports_variable_and_resumes_without_rewriting(
    spark, some_facts, output
):
    failing_plugin = PluginVariable(
        name=SAMPLE_VARIABLES[2].name, function=lambda df, **_: inject_task_failure(df)
    )
    with pytest.raises(VariableExportFailed, match=SAMPLE_VARIABLES[2].name):
        export.export_variables(
            some_facts,
            output,
            [*SAMPLE_VARIABLES[:2], failing_plugin, SAMPLE_VARIABLES[3]],
        )
    assert export.get_completed_variables(spark, output) == {
        SAMPLE_VARIABLES[0].name: 1,
        SAMPLE_VARIABLES[1].name: 1,
    }
    original_mtimes = {
        path: path.stat().st_mtime_ns
        for path in Path(output).glob("variable=*/*.parquet")
    }

    exported_names = export.export_variables(
        some_facts, output, SAMPLE_VARIABLES, resume=True
    )
    assert exported_names == [SAMPLE_VARIABLES[2].name, SAMPLE_VARIABLES[3].name]
    assert {
        path: path.stat().st_mtime_ns for path in original_mtimes
    } == original_mtimes
    assert list(export.get_completed_variables(spark, output).values()) == [1, 1, 2, 2]
    assert (
        export.export_variables(some_facts, output, SAMPLE_VARIABLES, resume=True) == []
    )


def test_measure_and_workbook_plugin_failures_report_variable_name(
    some_facts, domains, output
):
    with pytest.raises(VariableExportFailed, match="co2e_sum_tonn"):
        export.export_variables(inject_task_failure(some_facts), output)
    failing_plugin = PluginVariable(
        name="own", function=lambda df, **_: inject_task_failure(df.repartition(2))
    )
    with pytest.raises(VariableExportFailed, match="'own'"):
        export_workbook(
            some_facts, output, "Brimsund", domains, [BY_PHASE_VARIABLE, failing_plugin]
        )
    assert not Path(output).exists()


def test_resume_with_different_options_is_rejected(
    spark, awkward_dir, sample_dir, output
):
    def resume_export(folder=awkward_dir, municipality="Brimsund", **options):
        municipality_df = load(spark, folder, "emission_facts").where(
            f"municipality_name = '{municipality}'"
        )
        return export.export_variables(
            municipality_df, output, SAMPLE_VARIABLES[:1], resume=True, **options
        )

    assert (resume_export(), resume_export()) == ([SAMPLE_VARIABLES[0].name], [])
    overrides_by_option = {
        "input": {"folder": sample_dir},
        "selection": {"municipality": "Ulmevåg"},
        "release": {"release": Release.LEGACY},
        "format": {"file_format": "csv"},
        "value_column": {"value_column": "verdi"},
    }
    for option_name, overrides in overrides_by_option.items():
        with pytest.raises(ValueError, match=f"another {option_name}"):
            resume_export(**overrides)


def test_plugin_receives_release_columns_variable_name_and_value_column(
    some_facts, output
):
    calls = []

    def record_call(df, *, columns, variable_name, value_column):
        calls.append((columns.kwh_battery, columns.fuel, variable_name, value_column))
        return df.groupBy().count()

    plugin = PluginVariable(name="spy", value_column="own", function=record_call)
    export.export_variables(some_facts, output, [plugin], release=Release.LEGACY)
    plugin.compute(some_facts, "chosen")
    assert calls == [
        (None, "sum_fuel", "spy", "own"),
        ("sum_kwh_battery", "sum_fuel", "spy", "chosen"),
    ]


def test_workbook_has_sorted_sheets_with_numbers_and_empty_cells(
    some_facts, domains, output
):
    variables = register_variables(STANDARD_VARIABLES, CO2E_PER_KM)
    export_workbook(some_facts, output, "Brimsund", domains, variables)
    sheets = open_workbook(Path(output).read_bytes())
    assert list(sheets) == [variable.sheet_name for variable in variables]
    key_values = ["Brimsund", "Cruise", "Berthed", 2023.0]
    assert sheets[BY_PHASE_VARIABLE.name] == {
        1: [*TOTAL_KEYS, "phase", "sum_ch4"],
        2: [*key_values, None, -2.0],
        3: [*key_values, "Node (berth)", 0.1 + 0.2],
        4: [*key_values, "Fishing", 0.0],
    }
    assert sheets["co2e_per_km"][1][-1] == "intensity"
    with pytest.raises(FileExistsError):
        export_workbook(some_facts, output, "Brimsund", domains)


def test_exports_one_workbook_per_non_null_municipality(spark, domains, output):
    facts_df = facts(
        spark,
        *(make_fact_row(municipality_name=name) for name in [*EDGE_CASE_STRINGS, None]),
    )
    export_workbooks(facts_df, output, domains, SAMPLE_VARIABLES)
    workbooks = [open_workbook(path.read_bytes()) for path in Path(output).iterdir()]
    assert sorted(
        workbook[SAMPLE_VARIABLES[0].name][2][0] for workbook in workbooks
    ) == sorted(EDGE_CASE_STRINGS)
    assert [path.name for path in Path(output).parent.iterdir()] == ["output"]


def test_each_extract_can_be_read_independently(spark, output):
    names = ["Herøy (6503)", "", None, "../a=b"]
    facts_df = facts(spark, *(make_fact_row(municipality_name=name) for name in names))
    extracts.write_extracts(facts_df, output)
    assert len(list(Path(output).glob("extract=*"))) == len(names)
    for name, row in zip(names, collect_records(facts_df)):
        assert collect_records(extracts.read_extract(spark, output, name)) == [row]
    with pytest.raises(FileExistsError):
        extracts.write_extracts(facts_df, output)
