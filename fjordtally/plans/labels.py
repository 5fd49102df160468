"""Queries that maintain the label domains and the municipality list."""

from pyspark.sql import DataFrame, SparkSession

from fjordtally.analysis import domains as analysis
from fjordtally.operators.labels import LabelDomains
from fjordtally.operators.releases import union_release_frames
from fjordtally.plans import sql
from fjordtally.schema import LABELS
from fjordtally.sources.folders import create_temp_path
from fjordtally.sources.tables import (
    load,
    load_releases,
    publish_table,
    read_table,
    table_path,
)


def domain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find labels outside their release's domain, with row count, file count and first file ID."""
    return analysis.find_domain_violations(
        load_releases(spark, data_dir), LabelDomains.load(spark, data_dir)
    )


DOMAIN_VIOLATIONS_SQL = f"""
    WITH pooled AS ({sql.BOTH_RELEASES}),
    found AS (
        SELECT release_id, column_name, label, count(*) AS n_rows,
               count(DISTINCT file_id) AS n_files, min(file_id) AS first_file_id
        FROM ({sql.unpivot_labels_sql("pooled", "release_id, file_id")})
        ANTI JOIN label_domains USING (release_id, column_name, label) GROUP BY ALL)
    SELECT *, EXISTS (SELECT 1 FROM label_domains d WHERE d.column_name = f.column_name
                      AND d.label = f.label AND d.release_id != f.release_id) AS in_other_release
    FROM found f"""


def profile_label_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a sorted domain for every string column in the reports."""
    return analysis.profile_domains(
        read_table(spark, table_path(data_dir, "report_rows"))
    )


PROFILE_LABEL_DOMAINS_SQL = f"""
    SELECT column_name, label,
           (row_number() OVER (PARTITION BY column_name ORDER BY label) - 1)::INT AS label_rank,
           count(*) AS n_rows
    FROM ({sql.unpivot_labels_sql("report_rows", columns=(*LABELS, "year_month"))})
    GROUP BY column_name, label"""


def extend_label_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the next release's draft domains to a new table, with new labels after existing ones."""
    reports_df = load(spark, data_dir, "report_rows")
    domains = LabelDomains.load(spark, data_dir)
    return publish_table(
        analysis.extend_domains(reports_df, domains),
        create_temp_path(spark, "draft-domains"),
    )


EXTEND_LABEL_DOMAINS_SQL = f"""
    SELECT column_name, label,
           coalesce(label_rank,
                    coalesce(max(label_rank) OVER (PARTITION BY column_name), -1)
                    + row_number() OVER (PARTITION BY column_name, label_rank IS NULL
                                         ORDER BY label)
           )::INT AS label_rank,
           d.label_rank IS NULL AS is_new, coalesce(n, 0) AS n_rows
    FROM (FROM label_domains WHERE release_id = '20250304') d
    FULL JOIN (SELECT column_name, label, count(*) AS n
               FROM ({sql.unpivot_labels_sql("report_rows")}) GROUP BY ALL) USING (column_name, label)"""


def suggest_label_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest valid label for each unknown one, to tell typos from new categories."""
    reports_df = load(spark, data_dir, "report_rows")
    return analysis.suggest_corrections(reports_df, LabelDomains.load(spark, data_dir))


def split_municipality_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each distinct municipality label in the reports into name and number."""
    return analysis.split_labels(union_release_frames(load_releases(spark, data_dir)))


SPLIT_MUNICIPALITY_LABELS_SQL = rf"""
    SELECT label, IF(fits, regexp_extract(label, form, 1), NULL) AS base_name,
           IF(fits, nullif(regexp_extract(label, form, 2), ''), NULL) AS municipality_number,
           IF(base_name = 'Herøy', 'Herøy (' || municipality_number || ')', base_name)
               AS municipality_name,
           n_rows
    FROM (SELECT *, '^([^(]*)(?: \(([0-9]{{4}})\))?$' AS form, regexp_matches(label, form) AS fits
          FROM (SELECT municipality_name AS label, count(*) AS n_rows
                FROM ({sql.BOTH_RELEASES}) GROUP BY ALL))"""


def municipality_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each release's municipalities with their names, numbers and report row counts."""
    release_dfs = load_releases(spark, data_dir)
    return analysis.municipality_usage(release_dfs, LabelDomains.load(spark, data_dir))


MUNICIPALITY_DIMENSION_SQL = f"""
    SELECT release_id, label, label_rank, {sql.name_of("label")} AS municipality_name,
           {sql.number_of("label")} AS municipality_number,
           (SELECT count(*) FROM ({sql.BOTH_RELEASES}) r
            WHERE r.release_id = d.release_id AND r.municipality_name = d.label) AS n_rows
    FROM label_domains d WHERE column_name = 'municipality_name'"""


def derived_municipality_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ordered municipality name and number domains, with fact row counts per label."""
    facts = load(spark, data_dir, "emission_facts")
    return analysis.fact_domains(facts, LabelDomains.load(spark, data_dir))


_DERIVATIONS = {"municipality_name": sql.name_of, "municipality_number": sql.number_of}
DERIVED_MUNICIPALITY_DOMAINS_SQL = " UNION ALL ".join(
    f"""SELECT '{column}' AS column_name, yielded AS label,
               (row_number() OVER (ORDER BY first_rank, yielded) - 1)::INT AS label_rank,
               (SELECT count(*) FROM emission_facts WHERE {column} = yielded) AS n_rows
        FROM (SELECT {derive("label")} AS yielded, min(label_rank) AS first_rank
              FROM {sql.domain_sql("municipality_name")} GROUP BY ALL)"""
    for column, derive in _DERIVATIONS.items()
)
