"""Queries that publish variables and extracts from the consolidated table."""

from pyspark.sql import DataFrame, SparkSession

from fjordtally.analysis.requests import request_outcomes
from fjordtally.jobs import custom, export, extracts, workbook_export
from fjordtally.jobs.consolidate import consolidate_rows
from fjordtally.operators.labels import LabelDomains
from fjordtally.operators.ranking import number_rows
from fjordtally.operators.variables import (
    STANDARD_VARIABLES,
    compute_long_form,
    get_standard_variable,
)
from fjordtally.plans import sql
from fjordtally.schema import GENERATED_AT, MEASURES, Release, fact_schema
from fjordtally.sources.folders import create_temp_path
from fjordtally.sources.tables import load, table_path

DEFAULT_MUNICIPALITY = "Brimsund"

_ALL_KEYS = f"{sql.BASE_KEYS}, phase, gt_group, voyage_type"


def standard_variables_sql(facts: str = "emission_facts") -> str:
    """Build SQL for all standard variables in long format, including their sheet metadata."""
    return " UNION ALL BY NAME ".join(
        f"""SELECT '{variable.name}' AS variable, {variable_no} AS variable_no,
                   '{variable.sheet_name}' AS sheet_name, {[*variable.keys, variable.measure]} AS header,
                   {", ".join(variable.keys)}, coalesce(sum({variable.measure}), 0) AS value
            FROM {facts} GROUP BY ALL"""
        for variable_no, variable in enumerate(STANDARD_VARIABLES, 1)
    )


def municipality_variables(
    spark: SparkSession, data_dir: str, municipality: str = DEFAULT_MUNICIPALITY
) -> DataFrame:
    """Export one municipality's standard variables and return the rows numbered in stored order."""
    output_path = create_temp_path(spark, "variables")
    export.export_municipality(
        spark,
        table_path(data_dir, "emission_facts"),
        output_path,
        Release.CURRENT,
        municipality,
        domains=LabelDomains.load(spark, data_dir),
    )
    return export.read_export(spark, output_path, numbered=True)


MUNICIPALITY_VARIABLES_SQL = f"""
    SELECT variable, {_ALL_KEYS}, value,
           row_number() OVER (PARTITION BY variable ORDER BY {sql.domain_order_sql(_ALL_KEYS)})
               AS row_no
    FROM ({standard_variables_sql()}) t WHERE municipality_name = '{DEFAULT_MUNICIPALITY}'"""


def municipality_workbook(
    spark: SparkSession, data_dir: str, municipality: str = DEFAULT_MUNICIPALITY
) -> DataFrame:
    """Export one municipality's standard variables to a workbook and read back every row."""
    output_path = create_temp_path(spark, "variables.xlsx")
    facts = load(spark, data_dir, "emission_facts")
    domains = LabelDomains.load(spark, data_dir)
    workbook_export.export_workbook(facts, output_path, municipality, domains)
    return workbook_export.read_workbook(spark, output_path)


MUNICIPALITY_WORKBOOK_SQL = " UNION ALL ".join(
    f"""SELECT {sheet_no} AS sheet_no, '{variable.sheet_name}' AS sheet_name,
               1 + (row_number() OVER (ORDER BY {sql.domain_order_sql(", ".join(variable.keys))}))::INT
                   AS row_no,
               [{", ".join(f"{key}::VARCHAR" for key in variable.keys)}] AS key_values, value
        FROM (SELECT {", ".join(variable.keys)}, coalesce(sum({variable.measure}), 0) AS value
              FROM emission_facts WHERE municipality_name = '{DEFAULT_MUNICIPALITY}'
              GROUP BY ALL) t"""
    for sheet_no, variable in enumerate(STANDARD_VARIABLES, 1)
)


def variables_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all municipalities' standard variables in one scan and one shuffle, without exporting."""
    return compute_long_form(load(spark, data_dir, "emission_facts"))


VARIABLES_LONG_SQL = (
    f"SELECT variable, {_ALL_KEYS}, value FROM ({standard_variables_sql()})"
)


def all_municipality_variables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export one table per standard variable, covering all municipalities, and read them back."""
    output_path = create_temp_path(spark, "variables")
    export.export_variables(load(spark, data_dir, "emission_facts"), output_path)
    return export.read_export(spark, output_path)


ALL_MUNICIPALITY_VARIABLES_SQL = VARIABLES_LONG_SQL


def export_variable_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export workbooks for all municipalities and read back one summary row per sheet."""
    output_path = create_temp_path(spark, "workbooks")
    facts = load(spark, data_dir, "emission_facts")
    workbook_export.export_workbooks(
        facts, output_path, LabelDomains.load(spark, data_dir)
    )
    return workbook_export.describe_workbooks(spark, output_path)


EXPORT_VARIABLE_WORKBOOKS_SQL = f"""
    SELECT municipality_name, variable_no AS sheet_no, sheet_name, header,
           count(*) AS n_rows, sum(value) AS total
    FROM ({standard_variables_sql()}) WHERE municipality_name IS NOT NULL GROUP BY ALL"""


def reports_to_variables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate raw reports, then export and read back all municipalities' standard variables."""
    consolidation = consolidate_rows(
        load(spark, data_dir, "report_rows"),
        LabelDomains.load(spark, data_dir),
        Release.CURRENT,
        create_temp_path(spark, "consolidated"),
    )
    output_path = create_temp_path(spark, "variables")
    export.export_variables(consolidation.facts, output_path)
    return export.read_export(spark, output_path)


REPORTS_TO_VARIABLES_SQL = f"""
    WITH facts AS MATERIALIZED ({sql.valid_facts_sql()})
    SELECT variable, {_ALL_KEYS}, value FROM ({standard_variables_sql("facts")})"""


def custom_variables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and read back all valid custom variables. Invalid specs are logged and skipped."""
    facts = load(spark, data_dir, "emission_facts")
    output_path = create_temp_path(spark, "variables")
    validation = custom.export_custom_variables(
        facts, load(spark, data_dir, "variable_specs"), output_path
    )
    return custom.read_custom_variables(
        spark, output_path, validation.accepted, facts.schema
    )


_KEY_COLUMNS = [
    name for name in fact_schema().names if name not in (*MEASURES, GENERATED_AT)
]
CUSTOM_VARIABLES_SQL = f"""
    WITH specs AS (
        SELECT *, coalesce(nullif(value_column, ''), measure) AS value_name FROM variable_specs
        WHERE length(sheet_name) <= 31 AND measure IN {MEASURES}
          AND len(list_intersect(group_keys, {_KEY_COLUMNS})) = len(group_keys)
          AND NOT list_contains(group_keys, value_name)),
    facts AS (
        SELECT map({_KEY_COLUMNS},
                   [{", ".join(f"{key}::VARCHAR" for key in _KEY_COLUMNS)}]) AS texts,
               map({list(MEASURES)}, [{", ".join(MEASURES)}]) AS numbers
        FROM emission_facts)
    SELECT variable_name, key_values, sheet_name, value_name, coalesce(sum(amount), 0) AS value
    FROM (SELECT specs.*, [texts[name] FOR name IN group_keys] AS key_values,
                 numbers[measure] AS amount
          FROM specs, facts)
    GROUP BY ALL"""


def plugin_variable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the CO2e-per-kilometre plugin with a custom value column name and read it back."""
    facts = load(spark, data_dir, "emission_facts")
    output_path = create_temp_path(spark, "variables")
    export.export_variables(
        facts, output_path, [custom.CO2E_PER_KM], value_column="kg_per_km"
    )
    return export.read_variable(spark, output_path, custom.CO2E_PER_KM)


PLUGIN_VARIABLE_SQL = """
    SELECT 'co2e_per_km' AS variable_name, municipality_name, year, phase,
           1000 * sum(sum_co2e) / sum(distance_kilometers) AS kg_per_km
    FROM emission_facts WHERE sum_co2e IS NOT NULL AND distance_kilometers > 0 GROUP BY ALL"""


def export_request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the queued export requests and return the expected status and row count of each."""
    requests = load(spark, data_dir, "export_requests")
    return request_outcomes(requests, load(spark, data_dir, "emission_facts"))


EXPORT_REQUEST_OUTCOMES_SQL = f"""
    WITH sizes AS (
        SELECT municipality_name,
               6 * count(DISTINCT (vessel_type, municipality_voyage_type, year))
               + 6 * count(DISTINCT (vessel_type, municipality_voyage_type, year, phase))
               + 6 * count(DISTINCT (vessel_type, municipality_voyage_type, year, gt_group))
               + count(DISTINCT (vessel_type, year, voyage_type)) AS size
        FROM emission_facts GROUP BY ALL),
    screened AS (
        SELECT *, CASE WHEN release_id NOT IN ('20241128', '20250304') THEN 'bad_release'
                       WHEN size IS NULL THEN 'no_data' END AS refusal
        FROM export_requests LEFT JOIN sizes USING (municipality_name))
    SELECT request_id,
           CASE WHEN refusal IS NOT NULL THEN refusal
                WHEN row_number() OVER (PARTITION BY out_path, refusal
                                        ORDER BY requested_at, request_id) > 1 THEN 'output_exists'
                WHEN value_column IN {tuple(_ALL_KEYS.split(", "))} THEN 'failed'
                ELSE 'written' END AS status,
           IF(status = 'written', size, NULL) AS n_rows
    FROM screened"""


def municipality_extract(
    spark: SparkSession, data_dir: str, municipality: str = DEFAULT_MUNICIPALITY
) -> DataFrame:
    """Return all fact rows for one municipality."""
    return extracts.filter_by_municipality(
        load(spark, data_dir, "emission_facts"), municipality
    )


MUNICIPALITY_EXTRACT_SQL = f"""
    SELECT * FROM emission_facts WHERE municipality_name = '{DEFAULT_MUNICIPALITY}'"""


def extracts_by_municipality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the facts partitioned by municipality and return one summary row per partition."""
    facts = load(spark, data_dir, "emission_facts")
    return extracts.describe_extracts(
        extracts.write_extracts(facts, create_temp_path(spark, "extracts"))
    )


EXTRACTS_BY_MUNICIPALITY_SQL = """
    SELECT municipality_name, count(*) AS n_rows,
           list_sort(list_distinct(list(municipality_number))) AS numbers,
           min(year) AS first_year, max(year) AS last_year, coalesce(sum(sum_co2e), 0) AS sum_co2e
    FROM emission_facts GROUP BY municipality_name"""


def ordered_variable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return energy by phase for all municipalities, with rows numbered in label domain order."""
    variable = get_standard_variable("energibehov_per_fase_kwh")
    energy_df = variable.compute(load(spark, data_dir, "emission_facts"))
    sorted_df = LabelDomains.load(spark, data_dir).sort(energy_df, variable.keys)
    return number_rows(sorted_df, "row_no").select("row_no", *energy_df.columns)


ORDERED_VARIABLE_SQL = f"""
    SELECT row_number() OVER (ORDER BY {sql.domain_order_sql(sql.BASE_KEYS + ", phase")}) AS row_no, *
    FROM (SELECT {sql.BASE_KEYS}, phase, coalesce(sum(sum_kwh), 0) AS sum_kwh
          FROM emission_facts GROUP BY ALL) t"""
