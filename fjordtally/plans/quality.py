"""Data quality queries for reports and facts, and comparisons across releases and versions."""

from pyspark.sql import DataFrame, SparkSession

from fjordtally.analysis import quality, revisions
from fjordtally.operators.labels import LabelDomains
from fjordtally.operators.releases import union_release_frames
from fjordtally.plans import sql
from fjordtally.schema import MEASURES, Release, report_schema
from fjordtally.sources.tables import ROW_TABLES, load, load_releases


def rejected_report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return report rows that fail validation, with all failing columns and their values."""
    return quality.rejected_rows(
        load_releases(spark, data_dir), LabelDomains.load(spark, data_dir)
    )


def _failures_sql(release: Release) -> str:
    return " UNION ALL ".join(
        f"""SELECT '{release}' AS release_id, file_id, row_no, '{column}' AS name, {column} AS found
            FROM {ROW_TABLES[release]} WHERE NOT {check}"""
        for column, check in sql.column_conditions(release).items()
    )


REJECTED_REPORT_ROWS_SQL = f"""
    SELECT release_id, file_id, row_no,
           list(name ORDER BY name) AS failed_columns, list(found ORDER BY name) AS failed_values
    FROM ({_failures_sql(Release.LEGACY)} UNION ALL {_failures_sql(Release.CURRENT)})
    GROUP BY ALL"""


def detect_file_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the oldest release whose schema matches each report file's content."""
    rows = union_release_frames(load_releases(spark, data_dir))
    return quality.detect_release(rows, LabelDomains.load(spark, data_dir))


DETECT_FILE_RELEASE_SQL = f"""
    SELECT file_id, count(*) AS n_rows,
           count(*) FILTER (NOT fits_old) AS n_misfits_old,
           count(*) FILTER (NOT fits_new) AS n_misfits_new,
           CASE WHEN bool_and(fits_old) THEN '20241128'
                WHEN bool_and(fits_new) THEN '20250304' END AS release_id
    FROM (SELECT file_id, {sql.all_labels_valid_sql(Release.CURRENT)} AS fits_new,
                 {sql.all_labels_valid_sql(Release.LEGACY)}
                 AND sum_kwh_battery IS NULL AND sum_kwh_shore_power IS NULL AS fits_old
          FROM ({sql.BOTH_RELEASES}))
    GROUP BY file_id"""


def derive_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct period string, its parsed month and whether it passes validation."""
    return quality.profile_period_formats(
        union_release_frames(load_releases(spark, data_dir))
    )


DERIVE_MONTH_SQL = f"""
    SELECT year_month,
           IF({sql.PERIOD_IS_VALID}, TRY_CAST(right(year_month, 2) AS TINYINT), NULL) AS month,
           {sql.PERIOD_IS_VALID} AS accepted, count(*) AS n_rows
    FROM ({sql.BOTH_RELEASES}) GROUP BY year_month"""


def doubtful_report_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows whose period is missing, malformed or inconsistent with the year column."""
    return quality.find_malformed_periods(load(spark, data_dir, "report_rows"))


DOUBTFUL_REPORT_PERIODS_SQL = """
    SELECT file_id, row_no, year, year_month,
           CASE WHEN year IS NULL OR year_month IS NULL THEN 'missing'
                WHEN NOT regexp_full_match(year_month, '[0-9]{4}-[0-9]{2}') THEN 'format'
                WHEN TRY_CAST(year_month[6:7] AS INT) NOT BETWEEN 1 AND 12 THEN 'month_range'
                WHEN TRY_CAST(year_month[1:4] AS INT) != year THEN 'year_differs' END AS reason
    FROM report_rows WHERE reason IS NOT NULL"""


def period_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List missing months per municipality and year. Check these before relying on totals."""
    return quality.month_coverage(load(spark, data_dir, "emission_facts"))


PERIOD_COVERAGE_SQL = """
    WITH dated AS (
        FROM emission_facts
        WHERE municipality_name IS NOT NULL AND year IS NOT NULL AND month BETWEEN 1 AND 12),
    pairings AS (
        SELECT municipality_name, year, count(month) AS n_rows, list_distinct(list(month)) AS seen
        FROM (SELECT DISTINCT municipality_name,
                              unnest((SELECT list(DISTINCT year) FROM dated)) AS year FROM dated)
        LEFT JOIN dated USING (municipality_name, year) GROUP BY ALL)
    SELECT municipality_name, year, n_rows, len(seen)::INT AS n_months,
           [m::INT FOR m IN range(1, 13) IF NOT list_contains(seen, m)] AS missing_months
    FROM pairings"""


def measure_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each measure's nulls, zeros, negatives and min/max by model version and year."""
    return quality.profile_measures(load(spark, data_dir, "emission_facts"))


MEASURE_PROFILE_SQL = f"""
    SELECT version, year, measure, count(*) AS n_rows, count(*) FILTER (amount IS NULL) AS n_null,
           count(*) FILTER (amount = 0) AS n_zero, count(*) FILTER (amount < 0) AS n_negative,
           min(amount) AS min_value, max(amount) AS max_value, coalesce(sum(amount), 0) AS total
    FROM emission_facts UNPIVOT INCLUDE NULLS (amount FOR measure IN ({", ".join(MEASURES)}))
    GROUP BY ALL"""


def repeated_report_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate files by content, with the rows and CO2e they would double-count."""
    return quality.find_duplicate_files(load(spark, data_dir, "report_rows"))


REPEATED_REPORT_FILES_SQL = f"""
    SELECT file_id, min(file_id) OVER (PARTITION BY content) AS original_file_id, n_rows, sum_co2e
    FROM (SELECT file_id, count(*) AS n_rows, coalesce(sum(sum_co2e), 0) AS sum_co2e,
                 list_sort(list(to_json(row({", ".join(report_schema().names)}))::TEXT)) AS content
          FROM report_rows GROUP BY file_id)
    QUALIFY file_id > original_file_id"""


def fuel_rate_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows whose fuel-to-energy ratio is an outlier, for example due to a unit error."""
    return quality.find_fuel_outliers(load(spark, data_dir, "report_rows"))


FUEL_RATE_OUTLIERS_SQL = """
    SELECT *, IF(grams_per_kwh > group_median, 'high', 'low') AS direction
    FROM (SELECT file_id, row_no, vessel_type, phase, 1000000 * sum_fuel / sum_kwh AS grams_per_kwh,
                 median(grams_per_kwh) OVER (PARTITION BY vessel_type, phase) AS group_median
          FROM report_rows WHERE sum_fuel > 0 AND sum_kwh > 0)
    WHERE grams_per_kwh > 10 * group_median OR grams_per_kwh < group_median / 10"""


def compare_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare cells and CO2e between the legacy and current releases, per municipality and year."""
    old_rows = load(spark, data_dir, "legacy_rows")
    new_rows = load(spark, data_dir, "report_rows")
    return revisions.release_changes(old_rows, new_rows)


COMPARE_RELEASES_SQL = f"""
    WITH chosen AS (
        SELECT *, release_id = '20250304' AS is_new FROM ({sql.BOTH_RELEASES})
        QUALIFY row_number() OVER (
            PARTITION BY release_id, {sql.REPORT_CELL_KEYS} ORDER BY {sql.NEWEST_FIRST}) = 1)
    SELECT municipality_name, year,
           count(*) FILTER (NOT shared AND NOT is_new) AS n_old_only,
           count(*) FILTER (NOT shared AND is_new) AS n_new_only,
           count(*) FILTER (shared AND is_new) AS n_both,
           coalesce(sum(sum_co2e) FILTER (shared AND NOT is_new), 0) AS old_co2e,
           coalesce(sum(sum_co2e) FILTER (shared AND is_new), 0) AS new_co2e,
           new_co2e / nullif(old_co2e, 0) AS ratio
    FROM (SELECT *, count(*) OVER (PARTITION BY {sql.REPORT_CELL_KEYS}) = 2 AS shared FROM chosen)
    GROUP BY municipality_name, year"""


def model_version_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise cell revisions between successive model versions, by vessel type."""
    return revisions.version_changes(load(spark, data_dir, "report_rows"))


MODEL_VERSION_REVISIONS_SQL = f"""
    WITH chosen AS (
        FROM report_rows WHERE version IN ('v1.5.0', 'v1.6.0', 'v1.7.0')
        QUALIFY row_number() OVER (
            PARTITION BY version, {sql.REPORT_CELL_KEYS} ORDER BY {sql.NEWEST_FIRST}) = 1),
    pairs AS (
        SELECT version AS from_version, lead(version) OVER cell AS to_version, vessel_type,
               sum_co2e AS earlier, lead(sum_co2e) OVER cell AS later
        FROM chosen WINDOW cell AS (PARTITION BY {sql.REPORT_CELL_KEYS} ORDER BY version))
    SELECT from_version, to_version, vessel_type, count(*) AS n_cells,
           count(*) FILTER (later > earlier) AS n_up, count(*) FILTER (later < earlier) AS n_down,
           coalesce(sum(earlier) FILTER (later IS NOT NULL), 0) AS co2e_before,
           coalesce(sum(later) FILTER (earlier IS NOT NULL), 0) AS co2e_after
    FROM pairs WHERE to_version IS NOT NULL GROUP BY ALL"""


def double_counted_emissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the CO2e that comes from superseded or duplicate rows, per municipality and year."""
    return revisions.double_counting_report(load(spark, data_dir, "emission_facts"))


DOUBLE_COUNTED_EMISSIONS_SQL = f"""
    SELECT municipality_name, year, coalesce(sum(sum_co2e), 0) AS reported_co2e,
           coalesce(sum(sum_co2e) FILTER (age > 1), 0) AS superseded_co2e,
           coalesce(sum(sum_co2e) FILTER (age = 1 AND copy > 1), 0) AS repeated_co2e,
           coalesce(sum(sum_co2e) FILTER (age = 1 AND copy = 1), 0) AS net_co2e
    FROM (SELECT *, row_number() OVER (PARTITION BY {sql.FACT_COLUMNS}) AS copy,
                 rank() OVER (PARTITION BY {sql.FACT_CELL_KEYS}
                              ORDER BY timestamp_utc_generated DESC NULLS LAST) AS age
          FROM emission_facts)
    GROUP BY municipality_name, year"""
