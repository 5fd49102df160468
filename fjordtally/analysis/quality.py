"""Data quality checks on reports and facts: load errors and suspect data that passes validation."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fjordtally.functions.cells import row_hash
from fjordtally.functions.measures import all_positive, fuel_rate, total
from fjordtally.functions.periods import (
    has_valid_year_month,
    parse_month,
    is_parseable_period,
)
from fjordtally.operators.grid import fill_gaps
from fjordtally.operators.labels import LabelDomains
from fjordtally.operators.lookup import join_lookup
from fjordtally.operators.median import exact_median
from fjordtally.operators.releases import union_release_frames
from fjordtally.operators.validation import (
    validate_labels,
    validate_rows,
    failed_columns,
    failed_values,
)
from fjordtally.schema import ELECTRIC_MEASURES, Release, report_schema
from fjordtally.session import checkpoint

_FINGERPRINT_SEEDS = (1, 2)


def rejected_rows(
    dfs_by_release: Mapping[str, DataFrame], domains: LabelDomains
) -> DataFrame:
    """Return the location of each invalid row, with all its failing columns and their values."""
    validated = union_release_frames(
        {
            release: validate_rows(df, domains, release)
            for release, df in dfs_by_release.items()
        }
    )
    return validated.where("faults != 0").select(
        "release_id",
        "file_id",
        "row_no",
        failed_columns().alias("failed_columns"),
        failed_values().alias("failed_values"),
    )


def detect_release(df: DataFrame, domains: LabelDomains) -> DataFrame:
    """Count each file's nonconforming rows per release and pick the oldest release with none."""
    validated = validate_labels(df, domains, Release.LEGACY, "old_faults")
    validated = validate_labels(validated, domains, Release.CURRENT, "new_faults")
    has_electric = [
        f"{name} IS NOT NULL" for name in ELECTRIC_MEASURES if name in df.columns
    ]
    file_stats = validated.groupBy("file_id").agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.expr(" OR ".join(["old_faults != 0", *has_electric]))).alias(
            "n_misfits_old"
        ),
        F.count_if(F.expr("new_faults != 0")).alias("n_misfits_new"),
    )
    oldest_match_sql = f"""
        CASE WHEN n_misfits_old = 0 THEN '{Release.LEGACY}'
             WHEN n_misfits_new = 0 THEN '{Release.CURRENT}' END"""
    return file_stats.withColumn("release_id", F.expr(oldest_match_sql))


def profile_period_formats(df: DataFrame) -> DataFrame:
    """List each distinct ``year_month`` with its parsed month and whether a load accepts it."""
    parsed_columns = parse_month().alias("month"), is_parseable_period().alias(
        "accepted"
    )
    period_counts = df.groupBy("year_month").agg(F.count("*").alias("n_rows"))
    return period_counts.select("year_month", *parsed_columns, "n_rows")


def find_malformed_periods(df: DataFrame) -> DataFrame:
    """Find rows whose period is not a valid ``yyyy-MM`` in their year. Most of these still load."""
    reason_sql = r"""
        CASE WHEN year IS NULL OR year_month IS NULL THEN 'missing'
             WHEN NOT year_month RLIKE r'\A[0-9]{4}-[0-9]{2}\z' THEN 'format'
             WHEN right(year_month, 2) NOT BETWEEN '01' AND '12' THEN 'month_range'
             WHEN try_cast(left(year_month, 4) AS INT) != year THEN 'year_differs' END"""
    return df.selectExpr(
        "file_id", "row_no", "year", "year_month", f"{reason_sql} AS reason"
    ).where("reason IS NOT NULL")


def month_coverage(facts: DataFrame) -> DataFrame:
    """List each municipality's missing months for every year that any municipality reports."""
    reported = (
        facts.where(has_valid_year_month() & F.isnotnull("municipality_name"))
        .groupBy("municipality_name", "year")
        .agg(
            F.count("*").alias("n_rows"),
            F.expr("bit_or(shiftleft(1, month))").alias("months"),
        )
    )
    gap_filled = fill_gaps(
        reported, "municipality_name", "year", {"n_rows": 0, "months": 0}
    )
    return gap_filled.selectExpr(
        "municipality_name",
        "CAST(year AS SMALLINT) AS year",
        "n_rows",
        "bit_count(months) AS n_months",
        "filter(sequence(1, 12), month -> getbit(months, month) = 0) AS missing_months",
    )


def profile_measures(facts: DataFrame) -> DataFrame:
    """Profile each measure by model version and year: nulls, zeros, negatives, min, max and sum."""
    measures = [name for name, dtype in facts.dtypes if dtype == "double"]
    amount = F.col("amount")
    # Grouping by measure index is cheaper than grouping by name.
    unpivoted = facts.select(
        "*", F.posexplode(F.array(*measures)).alias("measure", "amount")
    )
    profiles = unpivoted.groupBy("version", "year", "measure").agg(
        F.count("*").alias("n_rows"),
        F.count_if(amount.isNull()).alias("n_null"),
        F.count_if(amount == 0).alias("n_zero"),
        F.count_if(amount < 0).alias("n_negative"),
        F.min(amount).alias("min_value"),
        F.max(amount).alias("max_value"),
        total(amount).alias("total"),
    )
    return profiles.withColumn("measure", F.get(F.lit(measures), "measure"))


def find_duplicate_files(df: DataFrame) -> DataFrame:
    """Find files that contain the same rows, in any order, as a file with a lower ID.

    A file's fingerprint is its row count and the exact sums of two differently seeded 64-bit row
    hashes. The sums ignore row order, reflect duplicate rows and are aggregated before the shuffle,
    so files are never compared row by row. A collision is far less likely than a hardware fault.
    """
    columns = [name for name in report_schema().names if name in df.columns]
    hashes = {f"hash_{seed}": row_hash(columns, seed) for seed in _FINGERPRINT_SEEDS}
    # Sum the hashes as signed 32-bit halves to avoid overflow, even for the largest file.
    halves = [
        f"shiftright(shiftleft({name}, {bits}), 32)"
        for name in hashes
        for bits in (0, 32)
    ]
    hash_sums = {f"half_{i}": F.expr(f"sum({half})") for i, half in enumerate(halves)}
    fingerprint_columns = ["n_rows", *hash_sums]
    fingerprints = checkpoint(
        df.withColumns(hashes)
        .groupBy("file_id")
        .agg(
            F.count("*").alias("n_rows"),
            *(expr.alias(name) for name, expr in hash_sums.items()),
            total("sum_co2e").alias("sum_co2e"),
        )
    )
    originals = (
        fingerprints.groupBy(*fingerprint_columns)
        .agg(F.min("file_id").alias("original_file_id"), F.count("*").alias("n_files"))
        .where("n_files > 1")
    )
    return (
        join_lookup(fingerprints, originals, fingerprint_columns)
        .where("file_id != original_file_id")
        .select("file_id", "original_file_id", "n_rows", "sum_co2e")
    )


def find_fuel_outliers(df: DataFrame, factor: float = 10.0) -> DataFrame:
    """Find rows whose fuel per kWh is over ``factor`` times above or below their group's median."""
    group_keys = ["vessel_type", "phase"]
    rates = df.where(all_positive("sum_fuel", "sum_kwh")).select(
        "file_id", "row_no", *group_keys, fuel_rate().alias("grams_per_kwh")
    )
    medians = exact_median(rates, group_keys, "grams_per_kwh", "group_median")
    rate = F.col("grams_per_kwh")
    median = F.col("group_median")
    direction = F.when(rate > median * factor, "high").when(
        rate < median / factor, "low"
    )
    joined = join_lookup(rates, medians, group_keys)
    return joined.withColumn("direction", direction).where("direction IS NOT NULL")
