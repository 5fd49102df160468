"""Label domain maintenance: find out-of-domain labels and derive updated domains."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fjordtally.functions.municipalities import (
    AMBIGUOUS_NAME,
    municipality_name,
    municipality_number,
    without_number,
)
from fjordtally.operators.labels import LabelDomains
from fjordtally.operators.lookup import join_lookup
from fjordtally.operators.ranking import with_running_total
from fjordtally.operators.releases import union_release_frames
from fjordtally.operators.validation import find_unlisted_labels
from fjordtally.schema import LABELS, Release
from fjordtally.session import checkpoint, get_core_count

_LABELS_PER_BLOCK = 512


def label_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``column_name, label, n_rows`` for each non-null value in ``columns``, in one scan."""
    return (
        df.unpivot([], list(columns), "column_name", "label")
        .where("label IS NOT NULL")
        .groupBy("column_name", "label")
        .agg(F.count("*").alias("n_rows"))
    )


def _add_label_rank(labels: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add a zero-based ``label_rank`` within each ``column_name``."""
    ranked = with_running_total(
        labels, ["column_name"], order_by, F.lit(1), "label_rank"
    )
    return ranked.withColumn("label_rank", F.expr("CAST(label_rank - 1 AS INT)"))


def profile_domains(df: DataFrame) -> DataFrame:
    """Build a domain for each string column, in code-point order, with row counts per label."""
    string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
    ranked = _add_label_rank(label_counts(df, string_columns), ["label"])
    return ranked.select("column_name", "label", "label_rank", "n_rows")


def extend_domains(
    df: DataFrame, domains: LabelDomains, release: str = Release.CURRENT
) -> DataFrame:
    """Append new labels from ``df`` to a release's domains, preserving existing ranks."""
    labels = checkpoint(
        domains.of_release(release)
        .join(label_counts(df, LABELS), ["column_name", "label"], "full")
        .selectExpr(
            "column_name",
            "label",
            "label_rank",
            "label_rank IS NULL AS is_new",
            "coalesce(n_rows, 0) AS n_rows",
        )
    )
    max_ranks = labels.groupBy("column_name").agg(
        F.max("label_rank").alias("last_rank")
    )
    new_labels = (
        _add_label_rank(labels.where("is_new"), ["label"])
        .join(
            F.broadcast(max_ranks.where(F.col("column_name").isin(*LABELS))),
            "column_name",
        )
        .withColumn("label_rank", F.expr("label_rank + coalesce(last_rank + 1, 0)"))
        .drop("last_rank")
    )
    return labels.where("NOT is_new").unionByName(new_labels)


def find_domain_violations(
    dfs_by_release: Mapping[str, DataFrame], domains: LabelDomains
) -> DataFrame:
    """Return labels outside their release's domain, with row and file counts and first file ID."""
    occurrences = union_release_frames(
        {
            release: find_unlisted_labels(df, domains, release, "file_id")
            for release, df in dfs_by_release.items()
        }
    )
    label_keys = ["release_id", "column_name", "label"]
    violations = (
        occurrences.groupBy(*label_keys, "file_id")
        .count()
        .groupBy(*label_keys)
        .agg(
            F.sum("count").alias("n_rows"),
            F.count("*").alias("n_files"),
            F.min("file_id").alias("first_file_id"),
        )
    )
    known_labels = domains.frame.selectExpr(
        "column_name", "label", "true AS listed"
    ).distinct()
    return violations.join(known_labels, ["column_name", "label"], "left").selectExpr(
        *violations.columns, "listed IS NOT NULL AS in_other_release"
    )


def suggest_corrections(
    df: DataFrame, domains: LabelDomains, release: str = Release.CURRENT
) -> DataFrame:
    """Suggest the closest domain label by edit distance for each unlisted label.

    Ties are broken by rank. Distances are computed per distinct label, not per row. Domain labels
    are joined as arrays of bounded length to avoid producing one row per pair.
    """
    unlisted_labels = (
        find_unlisted_labels(df, domains, release)
        .groupBy("column_name", "label")
        .agg(F.count("*").alias("n_rows"))
        # The data is small but CPU-intensive; Spark would otherwise coalesce it into one task.
        .repartition(get_core_count(df.sparkSession), "label")
    )
    label_blocks = (
        domains.of_release(release)
        .groupBy(
            "column_name", F.expr(f"label_rank DIV {_LABELS_PER_BLOCK}").alias("block")
        )
        .agg(F.collect_list(F.struct("label_rank", "label")).alias("listed"))
    )
    nearest_in_block_sql = """
        array_min(transform(listed, one -> struct(
            levenshtein(label, one.label) AS distance, one.label_rank, one.label AS suggestion)))"""
    return (
        join_lookup(unlisted_labels, label_blocks, ["column_name"], "left")
        .select(*unlisted_labels.columns, F.expr(nearest_in_block_sql).alias("nearest"))
        .groupBy(*unlisted_labels.columns)
        .agg(F.min("nearest").alias("nearest"))
        .select(*unlisted_labels.columns, "nearest.suggestion", "nearest.distance")
    )


def split_labels(df: DataFrame) -> DataFrame:
    """Split each distinct municipality label in unvalidated rows into name and number.

    Labels with parentheses other than the number's yield null parts. ``AMBIGUOUS_NAME`` only
    resolves to a municipality when the label includes its number.
    """
    labels = df.groupBy(F.col("municipality_name").alias("label")).count()
    base_name = without_number("label")
    number = municipality_number("label")
    is_well_formed = ~base_name.contains("(")
    is_resolvable = is_well_formed & (F.col("label") != AMBIGUOUS_NAME)
    return labels.select(
        "label",
        F.when(is_well_formed, base_name).alias("base_name"),
        F.when(is_well_formed, number).alias("municipality_number"),
        F.when(is_resolvable, municipality_name("label")).alias("municipality_name"),
        F.col("count").alias("n_rows"),
    )


def list_municipalities(domains: LabelDomains) -> DataFrame:
    """List each release's municipality labels with name and number (empty string if missing)."""
    return domains.frame.where("column_name = 'municipality_name'").select(
        "release_id",
        "label",
        "label_rank",
        municipality_name("label").alias("municipality_name"),
        F.coalesce(municipality_number("label"), F.lit("")).alias(
            "municipality_number"
        ),
    )


def municipality_usage(
    dfs_by_release: Mapping[str, DataFrame], domains: LabelDomains
) -> DataFrame:
    """Return the output of :func:`list_municipalities` with a report row count for each entry."""
    usage_counts = (
        union_release_frames(dfs_by_release)
        .groupBy("release_id", F.col("municipality_name").alias("label"))
        .agg(F.count("*").alias("n_rows"))
    )
    joined = list_municipalities(domains).join(
        usage_counts, ["release_id", "label"], "left"
    )
    return joined.fillna({"n_rows": 0})


def fact_domains(
    facts: DataFrame, domains: LabelDomains, release: str = Release.CURRENT
) -> DataFrame:
    """Derive the municipality name and number domains, with the fact row count for each value.

    Values keep the order of their source labels and are deduplicated if several labels yield them.
    """
    derived_columns = ["municipality_name", "municipality_number"]
    domain_values = (
        list_municipalities(domains)
        .where(F.col("release_id") == Release(release).value)
        .unpivot("label_rank", derived_columns, "column_name", "label")
        .groupBy("column_name", "label")
        .agg(F.min("label_rank").alias("source_rank"))
    )
    return (
        _add_label_rank(domain_values, ["source_rank", "label"])
        .join(label_counts(facts, derived_columns), ["column_name", "label"], "left")
        .selectExpr(
            "column_name", "label", "label_rank", "coalesce(n_rows, 0) AS n_rows"
        )
    )
