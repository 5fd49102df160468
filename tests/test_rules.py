"""Tests for period, municipality, label and release rules."""

import pytest
from pyspark.sql import functions as F

from fjordtally.errors import SchemaMismatch
from fjordtally.functions.cells import row_hash
from fjordtally.functions.municipalities import safe_file_stem
from fjordtally.functions.quoting import sql_string_literals
from fjordtally.operators.labels import LabelDomains
from fjordtally.operators.validation import (
    accepted,
    validate_rows,
    validate_values,
    normalise,
    rejected,
)
from fjordtally.schema import (
    ELECTRIC_MEASURES,
    PLAN_AREA,
    ZONE,
    FactColumns,
    Release,
    fact_schema,
    report_schema,
)
from tests.awkward import EDGE_CASE_STRINGS, QUOTED_LABEL
from tests.builders import make_fact_row, facts, make_report_row, make_reports_df


def collect_column(df, column_name: str) -> list:
    return [row[column_name] for row in df.collect()]


def collect_failed_columns(validated_df) -> dict[int, list[str]]:
    return {row.row_no: row.failed_columns for row in rejected(validated_df).collect()}


def test_legacy_release_lacks_only_the_electric_measures():
    legacy_columns, current_columns = (
        report_schema(release).names for release in Release
    )
    assert (len(legacy_columns), len(current_columns)) == (28, 30)
    assert (
        tuple(name for name in current_columns if name not in legacy_columns)
        == ELECTRIC_MEASURES
    )
    assert FactColumns.of(Release.LEGACY).kwh_battery is None
    assert list(vars(FactColumns.of(Release.CURRENT)).values()) == fact_schema().names


def test_unknown_release_is_rejected():
    with pytest.raises(ValueError, match="20241128, 20250304"):
        report_schema("2025")


def test_month_is_parsed_from_last_two_characters_without_range_check(spark, domains):
    expected_months = {
        "2024-07": 7,
        "2024-7": -7,
        "2024-13": 13,
        "202407": 7,
        "7": 7,
        "+1": 1,
        None: None,
    }
    reports_df = make_reports_df(
        spark, *(make_report_row(year_month=period) for period in expected_months)
    )
    valid_df = accepted(validate_rows(reports_df, domains, Release.CURRENT))
    assert collect_column(valid_df, "month") == list(expected_months.values())


def test_period_without_plain_integer_suffix_fails_validation(spark, domains):
    periods = ["2024-Q3", "", "2023- 5", "2023-07 ", "2024-０７", "2023-1\n", "-", "1."]
    reports_df = make_reports_df(
        spark, *(make_report_row(year_month=period) for period in periods)
    )
    failures = collect_failed_columns(
        validate_rows(reports_df, domains, Release.CURRENT)
    )
    assert list(failures.values()) == [["year_month"]] * len(periods)


def test_municipality_is_split_and_only_the_ambiguous_name_keeps_its_number(spark):
    expected = {
        "Avleholm (0915)": ("Avleholm", "0915"),
        "Frostlandet": ("Frostlandet", None),
        "Herøy (6503)": ("Herøy (6503)", "6503"),
        "Ulmevåg (6403)": ("Ulmevåg", "6403"),
        "Ulmevåg (7549)": ("Ulmevåg", "7549"),
        None: (None, None),
    }
    normalised_df = normalise(
        make_reports_df(
            spark, *(make_report_row(municipality_name=label) for label in expected)
        )
    )
    assert normalised_df.columns == ["file_id", "row_no", *fact_schema().names]
    municipalities_df = normalised_df.select("municipality_name", "municipality_number")
    assert municipalities_df.collect() == list(expected.values())


def test_labels_require_exact_match_per_release_and_allow_nulls(
    spark, either_size, domains
):
    reports_df = make_reports_df(
        spark,
        make_report_row(phase=None, municipality_name=None),
        make_report_row(phase="Fishing"),
        make_report_row(vessel_type="cruise", county_name=""),
        make_report_row(municipality_name="Ulmevåg (6403)"),
    )
    common_failures = {4: ["county_name", "vessel_type"], 5: ["municipality_name"]}
    assert (
        collect_failed_columns(validate_rows(reports_df, domains, Release.CURRENT))
        == common_failures
    )
    assert collect_failed_columns(
        validate_rows(reports_df, domains, Release.LEGACY)
    ) == {3: ["phase"], **common_failures}


def test_validation_supports_per_row_release(spark, either_size, domains):
    reports_df = make_reports_df(
        spark, make_report_row(phase="Fishing"), make_report_row(phase="Fishing")
    )
    release_col = F.when(F.col("row_no") == 2, Release.CURRENT.value).otherwise(
        Release.LEGACY.value
    )
    assert collect_failed_columns(
        validate_values(reports_df, domains, release_col)
    ) == {3: ["phase"]}


def test_missing_column_or_wrong_type_raises_schema_mismatch(spark, domains):
    reports_df = (
        make_reports_df(spark, make_report_row())
        .drop("sum_bc")
        .withColumn("year", F.lit("2023"))
    )
    with pytest.raises(
        SchemaMismatch, match="year should be smallint.*sum_bc .* missing"
    ):
        validate_rows(reports_df, domains, Release.CURRENT)


BUILT_IN_LABELS = {
    ZONE: "Territorialområde",
    PLAN_AREA: "Norskehavet",
    "county_name": "Agder",
}


def test_built_in_labels_differ_by_release_and_accept_municipality_allowlist(spark):
    labels = BUILT_IN_LABELS | {"municipality_name": "Stavanger (1103)"}
    reports_df = make_reports_df(
        spark, make_report_row(**labels), make_report_row(**labels, version="v1.7.0")
    )
    default_domains = LabelDomains.standard(spark)
    restricted_domains = LabelDomains.standard(spark, ["Frost"])
    assert (
        collect_failed_columns(
            validate_rows(reports_df, default_domains, Release.CURRENT)
        )
        == {}
    )
    assert collect_failed_columns(
        validate_rows(reports_df, default_domains, Release.LEGACY)
    ) == {3: ["version"]}
    assert collect_failed_columns(
        validate_rows(reports_df, restricted_domains, Release.CURRENT)
    )[2] == ["municipality_name"]


def test_municipality_name_and_number_format_is_validated_without_allowlist(
    spark, either_size
):
    valid_names = [
        "Oslo (0301)",
        "Evje og Hornnes (4219)",
        "Sør-Odal (3415)",
        "Svalbard",
        None,
    ]
    invalid_names = [
        "Stavangr (11O3)",
        "Herøy",
        "Bergen (1201)",
        "oslo (0301)",
        "Oslo (0301)\n",
        "",
    ]
    reports_df = make_reports_df(
        spark,
        *(
            make_report_row(**BUILT_IN_LABELS, municipality_name=name)
            for name in valid_names + invalid_names
        ),
    )
    validated_df = validate_rows(
        reports_df, LabelDomains.standard(spark), Release.CURRENT
    )
    assert (
        collect_column(rejected(validated_df).orderBy("row_no"), "municipality_name")
        == invalid_names
    )


@pytest.mark.parametrize(
    ("key", "order"),
    [
        ("phase", [None, "Cruise", "Node (berth)", "Fishing", "", "Anchor", "anchor"]),
        (
            "municipality_name",
            [None, "Brimsund", "Herøy (7003)", "Ulmevåg", "Avleholm", "Herøy"],
        ),
    ],
)
def test_sort_puts_nulls_first_and_unknown_labels_last(
    spark, either_size, domains, key, order
):
    facts_df = facts(
        spark, *(make_fact_row(**{key: label}) for label in reversed(order))
    )
    sorted_df = domains.sort(facts_df, [key])
    assert sorted_df.columns == facts_df.columns
    assert collect_column(sorted_df, key) == order


def test_sql_string_literals_round_trip(spark):
    strings = [*EDGE_CASE_STRINGS, QUOTED_LABEL, "\\u0041", "''", "%_\\"]
    assert (
        spark.sql(f"SELECT array({sql_string_literals(strings)})").first()[0] == strings
    )


def test_row_hash_distinguishes_null_positions(spark):
    pairs = [("x", None), (None, "x"), ("x", ""), ("", "x")]
    df = spark.createDataFrame(pairs, "a string, b string")
    assert df.select(row_hash(["a", "b"])).distinct().count() == 4


def test_file_stems_are_safe_and_unique_for_similar_names(spark):
    names = [*EDGE_CASE_STRINGS, "Cruise", "Heroy", "unassigned", None]
    names_df = spark.createDataFrame([(name,) for name in names], "name string")
    stems_df = names_df.select(safe_file_stem(F.col("name")).alias("stem"))
    assert stems_df.where(
        F.col("stem").rlike(r"\A[a-z0-9-]{1,80}\z")
    ).distinct().count() == len(names)
