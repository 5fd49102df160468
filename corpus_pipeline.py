"""From raw documents to packed training sequences, in five stages.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory with
the ``documents``, ``labels`` and ``benchmark`` tables. Each consumes the full output of the
previous stage, and all but the last preserve the input columns. Every stage accepts an empty
table. Null text is treated as an empty string but remains null in the output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fjordtally.llm.decontamination import drop_contaminated
from fjordtally.llm.jaccard import drop_near_duplicates
from fjordtally.llm.packing import pack_documents
from fjordtally.llm.pii.tagger import default_tagger
from fjordtally.llm.queries import QUALITY_THRESHOLD, quality_classifier
from fjordtally.llm.tables import load, load_documents
from fjordtally.llm.workspace import release_shuffles
from fjordtally.session import build_session
from fjordtally.sources.folders import require_absent
from fjordtally.sources.tables import publish_table, stage


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Score each text with the dataset's quality classifier and drop rows below the threshold."""
    return docs.where(
        quality_classifier(spark, sf_dir).score("text") >= QUALITY_THRESHOLD
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster, plus any with no words or no ID."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text overlaps a benchmark item."""
    return drop_contaminated(docs, load(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders such as ``[EMAIL]`` and recompute ``n_chars``."""
    redacted = docs.withColumn("text", default_tagger().redacted("text"))
    return redacted.withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 4096-token sequences; ``packing.assemble_sequences`` joins the pieces."""
    return pack_documents(docs, with_ids=True)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, staging each result as Parquet in the shared directory."""
    docs = load_documents(spark, sf_dir)
    for stage_name, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir), stage_name)
        release_shuffles(spark)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "data_dir", help="folder with the documents, labels and benchmark tables"
    )
    parser.add_argument(
        "output", help="where to write the packed pieces; never overwritten"
    )
    args, spark = parser.parse_args(), build_session()
    require_absent(spark, args.output)
    publish_table(run(spark, args.data_dir), args.output)


if __name__ == "__main__":
    main()
