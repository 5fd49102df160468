"""Queries that load reports into a consolidated table or update an existing one."""

from pyspark.sql import DataFrame, SparkSession

from fjordtally.jobs import consolidate, deliveries, revisions
from fjordtally.jobs.incremental import IncrementalTotals
from fjordtally.jobs.vintages import Vintages
from fjordtally.operators.labels import LabelDomains
from fjordtally.plans import sql
from fjordtally.schema import MEASURES, Release, report_schema
from fjordtally.session import ensure_parallelism
from fjordtally.sources.folders import create_temp_path
from fjordtally.sources.periods import PeriodTable
from fjordtally.sources.tables import ROW_TABLES, load, load_releases, publish_table


def _consolidate_release(
    spark: SparkSession, data_dir: str, release: Release
) -> DataFrame:
    return deliveries.consolidate_deliveries(
        load(spark, data_dir, ROW_TABLES[release]),
        load(spark, data_dir, "report_files"),
        LabelDomains.load(spark, data_dir),
        release,
        create_temp_path(spark, "consolidated"),
    ).facts


def _valid_deliveries_sql(release: Release) -> str:
    return f"""
        WITH listed AS (
            SELECT r.*, search_dir FROM {ROW_TABLES[release]} r JOIN report_files USING (file_id))
        SELECT search_dir, file_id, row_no, {sql.fact_projection_sql(release)} FROM listed
        WHERE search_dir NOT IN (
            SELECT search_dir FROM listed WHERE NOT {sql.row_valid_sql(release)})"""


def consolidate_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate current-release deliveries, skipping any that contain an invalid row."""
    return _consolidate_release(spark, data_dir, Release.CURRENT)


CONSOLIDATE_REPORTS_SQL = _valid_deliveries_sql(Release.CURRENT)


def consolidate_legacy_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate legacy deliveries that are valid under that release's narrower label domains."""
    return _consolidate_release(spark, data_dir, Release.LEGACY)


CONSOLIDATE_LEGACY_REPORTS_SQL = _valid_deliveries_sql(Release.LEGACY)


def delivery_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run each current-release delivery and return its file and row counts and any error."""
    return deliveries.validate_deliveries(
        load(spark, data_dir, "report_rows"),
        load(spark, data_dir, "report_files"),
        LabelDomains.load(spark, data_dir),
        Release.CURRENT,
    )


_FAILED_COLUMNS = ", ".join(
    f"IF({check}, NULL, '{name}')" for name, check in sql.column_conditions().items()
)
DELIVERY_OUTCOMES_SQL = f"""
    WITH verdicts AS (
        SELECT file_id, count(*) AS n,
               'invalid ' || array_to_string(list_sort(list_distinct(flatten(list(failed)))), ', ')
               || ', first in row ' || min(row_no) FILTER (list_count(failed) > 0) AS fault
        FROM (SELECT file_id, row_no, [{_FAILED_COLUMNS}] AS failed FROM report_rows)
        GROUP BY file_id)
    SELECT search_dir, count(*) AS n_files, count(fault) AS n_faulty_files,
           coalesce(sum(n), 0)::BIGINT AS n_rows, min(file_path || ': ' || fault) AS error
    FROM report_files LEFT JOIN verdicts USING (file_id)
    WHERE n > 0 OR release_id = '{Release.CURRENT}' GROUP BY search_dir"""


def consolidate_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate valid report rows, quarantining invalid rows instead of failing the load."""
    return consolidate.consolidate_rows(
        load(spark, data_dir, "report_rows"),
        LabelDomains.load(spark, data_dir),
        Release.CURRENT,
        create_temp_path(spark, "consolidated"),
    ).facts


CONSOLIDATE_WITH_QUARANTINE_SQL = sql.valid_facts_sql()


def consolidate_csv_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate CSV lines that parse and pass validation, skipping each file's header."""
    return consolidate.consolidate_csv(
        ensure_parallelism(load(spark, data_dir, "csv_lines").where("line_no != 1")),
        LabelDomains.load(spark, data_dir),
        Release.CURRENT,
        create_temp_path(spark, "consolidated"),
    ).facts


_CSV_FIELDS = ", ".join(
    f"nullif(fields[{index}], '') AS {name}"
    for index, name in enumerate(report_schema().names, 1)
)
_CSV_TYPES = {
    "year": ("SMALLINT", "[+-]?[0-9]+"),
    **dict.fromkeys(
        MEASURES, ("DOUBLE", r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
    ),
    "timestamp_utc_generated": (
        "TIMESTAMPTZ",
        r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{3}",
    ),
}
_CSV_CASTS = ", ".join(
    f"TRY_CAST({name} AS {sql_type}) AS {name}"
    for name, (sql_type, _) in _CSV_TYPES.items()
)
_CSV_TYPES_FIT = " AND ".join(
    f"({name} IS NULL OR regexp_full_match({name}, '{pattern}')"
    f" AND isfinite(TRY_CAST({name} AS {sql_type})))"
    for name, (sql_type, pattern) in _CSV_TYPES.items()
)
CONSOLIDATE_CSV_REPORTS_SQL = f"""
    WITH records AS (
        SELECT file_id, line_no,
               [CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
                FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
               ] AS fields
        FROM csv_lines WHERE line_no != 1),
    texts AS (SELECT file_id, line_no, {_CSV_FIELDS} FROM records WHERE len(fields) = 30),
    typed AS (SELECT * REPLACE ({_CSV_CASTS}) FROM (FROM texts WHERE {_CSV_TYPES_FIT}))
    SELECT file_id, line_no, {sql.fact_projection_sql()} FROM typed WHERE {sql.row_valid_sql()}"""


def union_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the valid rows of both releases, validating each against its own release's rules."""
    return consolidate.consolidate_releases(
        load_releases(spark, data_dir),
        LabelDomains.load(spark, data_dir),
        create_temp_path(spark, "consolidated"),
    ).facts


UNION_RELEASES_SQL = " UNION ALL BY NAME ".join(
    f"SELECT '{release}' AS release_id, * FROM ({sql.valid_facts_sql(ROW_TABLES[release], release)})"
    for release in (Release.CURRENT, Release.LEGACY)
)


def _copy_to_period_table(spark: SparkSession, data_dir: str) -> PeriodTable:
    table = PeriodTable(spark, create_temp_path(spark, "facts-by-period"))
    table.overwrite_periods(load(spark, data_dir, "emission_facts"))
    return table


def upsert_revised_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert newer model runs into a copy of the fact table, matching on the cell key."""
    rows = load(spark, data_dir, "report_rows")
    domains = LabelDomains.load(spark, data_dir)
    return revisions.upsert_reports(
        _copy_to_period_table(spark, data_dir), rows, domains
    ).facts


UPSERT_REVISED_REPORTS_SQL = f"""
    WITH held AS (SELECT *, to_json(row({sql.FACT_CELL_KEYS})) AS cell FROM emission_facts),
    candidates AS (
        SELECT *, to_json(row({sql.FACT_CELL_KEYS})) AS cell FROM ({sql.valid_facts_sql()})
        QUALIFY row_number() OVER (PARTITION BY {sql.FACT_CELL_KEYS} ORDER BY {sql.NEWEST_FIRST}) = 1),
    winners AS (
        SELECT * FROM candidates c WHERE NOT EXISTS (
            SELECT 1 FROM held h WHERE h.cell = c.cell
            AND coalesce(h.timestamp_utc_generated, '-infinity')
                >= coalesce(c.timestamp_utc_generated, '-infinity')))
    SELECT {sql.FACT_COLUMNS}, 'stored' AS origin FROM held ANTI JOIN winners USING (cell)
    UNION ALL
    SELECT {sql.FACT_COLUMNS}, IF(cell IN (SELECT cell FROM held), 'replaced', 'inserted')
    FROM winners"""


def replace_report_periods(
    spark: SparkSession, data_dir: str, version: str = "v1.7.0"
) -> DataFrame:
    """Summarise each period of the fact table after overwriting those a model version covers."""
    rows = load(spark, data_dir, "report_rows")
    domains = LabelDomains.load(spark, data_dir)
    return revisions.republish_version(
        _copy_to_period_table(spark, data_dir), rows, domains, version
    )


REPLACE_REPORT_PERIODS_SQL = f"""
    WITH sides AS (
        SELECT year, month, sum_kwh, sum_co2e, false AS incoming FROM emission_facts
        UNION ALL
        SELECT year, month, sum_kwh, sum_co2e, true FROM ({sql.valid_facts_sql()})
        WHERE version = 'v1.7.0'),
    marked AS (SELECT *, bool_or(incoming) OVER (PARTITION BY year, month) AS replaced FROM sides)
    SELECT year, month, replaced,
           count(*) FILTER (incoming != replaced) AS n_removed,
           count(*) FILTER (incoming = replaced) AS n_rows,
           coalesce(sum(sum_kwh) FILTER (incoming = replaced), 0) AS sum_kwh,
           coalesce(sum(sum_co2e) FILTER (incoming = replaced), 0) AS sum_co2e
    FROM marked GROUP BY year, month, replaced"""


def refresh_variable_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the fact table, then incrementally update the totals with valid new report rows."""
    totals = IncrementalTotals(spark, create_temp_path(spark, "totals"))
    totals.create(load(spark, data_dir, "emission_facts"))
    rows = load(spark, data_dir, "report_rows")
    totals.refresh(rows, LabelDomains.load(spark, data_dir))
    return totals.read()


REFRESH_VARIABLE_TOTALS_SQL = f"""
    SELECT {sql.BASE_KEYS}, {sql.CLIMATE_TOTALS},
           CASE WHEN bool_and(incoming) THEN 'inserted'
                WHEN bool_or(incoming) THEN 'updated'
                ELSE 'unchanged' END AS change_kind
    FROM (SELECT *, false AS incoming FROM emission_facts
          UNION ALL BY NAME
          SELECT *, true AS incoming FROM ({sql.valid_facts_sql()}))
    GROUP BY {sql.BASE_KEYS}"""


def latest_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the facts by keeping each cell's latest run and dropping exact duplicates."""
    deduplicated = revisions.filter_latest_runs(load(spark, data_dir, "emission_facts"))
    return publish_table(deduplicated, create_temp_path(spark, "latest-facts"))


LATEST_FACTS_SQL = f"""
    SELECT *, count(*) AS n_copies
    FROM (FROM emission_facts QUALIFY timestamp_utc_generated IS NOT DISTINCT FROM
              max(timestamp_utc_generated) OVER (PARTITION BY {sql.FACT_CELL_KEYS}))
    GROUP BY ALL"""


def emission_vintages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each municipality's annual CO2e as of each date on which reports for it arrived."""
    vintages = Vintages(spark, create_temp_path(spark, "vintages"))
    rows = load(spark, data_dir, "report_rows")
    files = load(spark, data_dir, "report_files")
    vintages.build(rows, files, LabelDomains.load(spark, data_dir))
    return vintages.daily_totals()


EMISSION_VINTAGES_SQL = f"""
    WITH known AS (
        SELECT *, to_json(row({sql.REPORT_CELL_KEYS})) AS cell,
               DATE '1970-01-01' + floor(epoch(received_at) / 86400)::INTEGER AS came_on
        FROM report_rows JOIN report_files USING (file_id) WHERE {sql.row_valid_sql()}),
    days AS (SELECT DISTINCT municipality_name AS place, year AS period, came_on AS day FROM known),
    standing AS (
        SELECT *, min(came_on) OVER (PARTITION BY cell, day) AS first_known
        FROM days JOIN known ON municipality_name IS NOT DISTINCT FROM place
            AND year IS NOT DISTINCT FROM period AND came_on <= day
        QUALIFY row_number() OVER (PARTITION BY cell, day ORDER BY {sql.NEWEST_FIRST}) = 1)
    SELECT municipality_name, year, day AS known_on, count(*) AS n_cells,
           count(*) FILTER (came_on = day AND first_known < day) AS n_revised,
           coalesce(sum(sum_co2e), 0) AS sum_co2e
    FROM standing GROUP BY ALL"""
