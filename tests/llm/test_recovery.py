"""Tests for operators under task failures, with hot keys spread across many small batches."""

import pytest
from pyspark import TaskContext

from fjordtally.llm.jaccard import jaccard_join
from fjordtally.llm.packing import pack_documents
from fjordtally.llm.repeats import deduplicate_substrings
from tests.builders import LARGE_DATA_CONF, session_settings
from tests.llm.brute_force import jaccard_components, without_repeats
from tests.llm.corpora import make_documents_df, replace_words, make_text
from tests.llm.test_jaccard import collect_by_doc_id
from tests.llm.test_packing import assert_packs_exactly, encode_texts
from tests.llm.test_repeats import get_removed_and_kept

TEXTS = {i: replace_words(make_text(80, -(i % 2)), i % 4, i) for i in range(2, 300)}


@pytest.fixture
def shaky(spark):
    """Yield a documents DataFrame whose read tasks each fail once, with broadcast joins disabled."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")

    small_batch_conf = {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}
    with session_settings(spark, LARGE_DATA_CONF | small_batch_conf):
        df = make_documents_df(spark, TEXTS.items(), partitions=10).select(
            "doc_id", "text", "source"
        )
        yield df.mapInArrow(fail_first_attempt, df.schema)


def test_jaccard_join_recovers_from_task_failures(shaky):
    assert collect_by_doc_id(jaccard_join(shaky, block_sets=32)) == jaccard_components(
        TEXTS
    )


def test_substring_deduplication_recovers_from_task_failures(shaky):
    actual = {
        row.doc_id: get_removed_and_kept(row)
        for row in deduplicate_substrings(shaky).collect()
    }
    assert actual == without_repeats(TEXTS)


def test_packing_recovers_from_task_failures(shaky):
    assert_packs_exactly(
        pack_documents(shaky, sequence_length=256).collect(), encode_texts(TEXTS), 256
    )
