"""DuckDB SQL fragments shared by the reference queries."""

from fjordtally.schema import (
    CELL_LABELS,
    CLIMATE_MEASURES,
    LABELS,
    Release,
    fact_schema,
)

BASE_KEYS = "municipality_name, vessel_type, municipality_voyage_type, year"
REPORT_CELL_KEYS = ", ".join(["year", "year_month", *CELL_LABELS])
FACT_CELL_KEYS = ", ".join(["year", "month", "municipality_number", *CELL_LABELS])
FACT_COLUMNS = ", ".join(fact_schema().names)
NEWEST_FIRST = "timestamp_utc_generated DESC NULLS LAST, file_id DESC, row_no DESC"
CLIMATE_TOTALS = ", ".join(
    f"coalesce(sum({name}), 0) AS {name}" for name in CLIMATE_MEASURES
)
PERIOD_IS_VALID = (
    "(year_month IS NULL OR regexp_full_match(right(year_month, 2), '[+-]?[0-9]+'))"
)

BOTH_RELEASES = f"""
    SELECT '{Release.CURRENT}' AS release_id, * FROM report_rows
    UNION ALL BY NAME
    SELECT '{Release.LEGACY}' AS release_id, * FROM legacy_rows"""


def name_of(label: str) -> str:
    """Build an expression that maps a municipality label to its name in the consolidated table."""
    base = rf"regexp_replace({label}, ' \([0-9]{{4}}\)$', '')"
    return f"CASE WHEN {base} = 'Herøy' THEN {label} ELSE {base} END"


def number_of(label: str) -> str:
    """Build an expression that extracts the municipality number, or an empty string if absent."""
    return rf"regexp_extract({label}, ' \(([0-9]{{4}})\)$', 1)"


def domain_sql(column: str, release: str = Release.CURRENT) -> str:
    """Build the table reference and WHERE clause that select a column's label domain."""
    return f"label_domains WHERE release_id = '{release}' AND column_name = '{column}'"


def label_valid_sql(column: str, release: str = Release.CURRENT) -> str:
    """Build a predicate checking that a column's label is null or in its domain."""
    return f"({column} IS NULL OR {column} IN (SELECT label FROM {domain_sql(column, release)}))"


def column_conditions(release: str = Release.CURRENT) -> dict[str, str]:
    """Return the validation predicate for each checked column."""
    return {name: label_valid_sql(name, release) for name in LABELS} | {
        "year_month": PERIOD_IS_VALID
    }


def all_labels_valid_sql(release: str = Release.CURRENT) -> str:
    """Build a predicate checking that all ten label columns are valid."""
    return (
        "(" + " AND ".join(label_valid_sql(column, release) for column in LABELS) + ")"
    )


def row_valid_sql(release: str = Release.CURRENT) -> str:
    """Build a predicate checking that a row's labels and period are valid."""
    return f"({all_labels_valid_sql(release)} AND {PERIOD_IS_VALID})"


def fact_projection_sql(release: str = Release.CURRENT) -> str:
    """Build the SELECT list that converts a valid report row to a fact."""
    derived = {
        "month": "TRY_CAST(right(year_month, 2) AS TINYINT)",
        "municipality_name": name_of("municipality_name"),
        "municipality_number": f"nullif({number_of('municipality_name')}, '')",
    }
    return ", ".join(
        f"{derived.get(name, name)} AS {name}" for name in fact_schema(release).names
    )


def valid_facts_sql(table: str = "report_rows", release: str = Release.CURRENT) -> str:
    """Build a query that selects the valid report rows in ``table`` as facts."""
    return f"SELECT file_id, row_no, {fact_projection_sql(release)} FROM {table} WHERE {row_valid_sql(release)}"


def unpivot_labels_sql(
    source: str, id_columns: str = "file_id", columns: tuple[str, ...] = LABELS
) -> str:
    """Build a query that unpivots ``columns`` into ``column_name, label`` rows, dropping nulls."""
    return " UNION ALL ".join(
        f"SELECT {id_columns}, '{column}' AS column_name, {column} AS label"
        f" FROM {source} WHERE {column} IS NOT NULL"
        for column in columns
    )


UNLISTED_LABEL_ROWS = f"""
    SELECT * FROM ({unpivot_labels_sql("report_rows")})
    ANTI JOIN (FROM label_domains WHERE release_id = '{Release.CURRENT}')
        USING (column_name, label)"""


def domain_order_sql(keys: str) -> str:
    """Build an ORDER BY list for table alias ``t`` that sorts labels by their domain rank."""
    terms = []
    for key in keys.split(", "):
        if key in LABELS:
            label_expr = name_of("label") if key == "municipality_name" else "label"
            rank = f"(SELECT min(label_rank) FROM {domain_sql(key)} AND {label_expr} = t.{key})"
            terms += [f"t.{key} IS NOT NULL", f"{rank} NULLS LAST"]
        terms.append(f"t.{key} NULLS FIRST")
    return ", ".join(terms)
