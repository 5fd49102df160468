"""Helpers for building and reading small test corpora. All words and texts are synthetic."""

import random
import string

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

# Extra column names that collide with the operators' intermediate and output columns.
CLASHING_NAMES = (
    "id at key count block queue start end length offset score spans words seed item item_id home "
    "owner root family n_shingles component_id draw target ids shard hits level node digest "
    "row text_hash _salt _other_doc_id a.b"
).split()


def words(count, seed):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 9)))
        for _ in range(count)
    ]


def make_text(n_words, seed):
    return " ".join(words(n_words, seed))


def replace_words(text, n_edits, seed):
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    tokens = text.split(" ")
    for i, word in zip(
        random.Random(seed).sample(range(len(tokens)), n_edits), words(n_edits, seed)
    ):
        tokens[i] = word
    return " ".join(tokens)


def make_documents_df(spark, rows, partitions=3):
    """Build a DataFrame from (doc_id, text[, source]) rows, adding columns with colliding names."""
    rows = [(*row, "web")[:3] for row in rows]
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    df = spark.createDataFrame(table).repartition(partitions)
    return df.withColumns({name: F.lit("extra") for name in CLASHING_NAMES})


def read_rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def read_texts(data_dir):
    return {row["doc_id"]: row["text"] for row in read_rows(data_dir, "documents")}
