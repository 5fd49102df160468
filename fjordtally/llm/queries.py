"""Named queries over the text tables in a data directory, each a function of (spark, data_dir)."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fjordtally.llm.decontamination import contamination_report
from fjordtally.llm.jaccard import jaccard_join
from fjordtally.llm.licences import LicenceScanner
from fjordtally.llm.packing import pack_documents
from fjordtally.llm.pii.patterns import PATTERN_KINDS
from fjordtally.llm.pii.tagger import default_tagger
from fjordtally.llm.quality import TextClassifier, fit_classifier
from fjordtally.llm.repeats import deduplicate_substrings
from fjordtally.llm.tables import load, load_documents

# Favour recall: dropping a good document costs more than keeping a borderline one.
QUALITY_THRESHOLD = 0.3


def mixture_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 4096-token sequences that each match the corpus mixture."""
    return pack_documents(load_documents(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document substring deduplication counts and a digest of the remaining bytes.

    A byte is removed if it falls in a 50-byte window that also occurs in an earlier document.
    """
    return deduplicate_substrings(load_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a digest of the pattern-matched ones."""

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        return F.size(F.filter(pattern_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    pattern_spans = F.filter("found", lambda span: span["by_pattern"])
    documents = load_documents(spark, data_dir)
    return documents.select(
        "doc_id", default_tagger().spans("text").alias("found")
    ).select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in PATTERN_KINDS),
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(F.col("found")).alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that share a word 13-gram with a benchmark item, allowing two mismatches."""
    return contamination_report(
        load_documents(spark, data_dir), load(spark, data_dir, "benchmark")
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's component and links, at Jaccard >= 0.75 on five-word shingles."""
    return jaccard_join(load_documents(spark, data_dir))


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences detected in each document, with match positions and coverage."""
    documents = load_documents(spark, data_dir)
    return documents.select(
        "doc_id", LicenceScanner().matches("text").alias("matches")
    ).select(
        "doc_id",
        F.sort_array(F.array_distinct("matches.licence")).alias("licences"),
        F.coalesce(F.array_max("matches.coverage"), F.lit(0.0)).alias("best_coverage"),
        "matches",
    )


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set, which is excluded from training."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def quality_classifier(spark: SparkSession, data_dir: str) -> TextClassifier:
    """Train a classifier for ``labels.quality`` on the documents outside the holdout set."""
    train_labels = load(spark, data_dir, "labels").where(~is_held_out())
    return fit_classifier(load(spark, data_dir, "documents"), train_labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of good quality and whether it meets the threshold."""
    score = quality_classifier(spark, data_dir).score("text")
    scored = load_documents(spark, data_dir).select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    )
