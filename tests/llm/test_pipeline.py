"""End-to-end tests for the corpus pipeline. The email address used here is synthetic."""

import corpus_pipeline
from fjordtally.llm.tables import load
from fjordtally.sources.tables import stage
from tests.llm.corpora import (
    CLASHING_NAMES,
    make_documents_df,
    replace_words,
    read_rows,
    read_texts,
)
from tests.llm.test_packing import assert_packs_exactly, encode_texts


def run_stages(spark, docs_df, data_dir):
    for name, transform in corpus_pipeline.STAGES:
        docs_df = stage(transform(spark, docs_df, data_dir), name)
        yield docs_df


def test_each_stage_handles_its_target_rows_and_preserves_edge_cases(spark, sample_dir):
    stored_texts = read_texts(sample_dir)
    benchmark_texts = [row["text"] for row in read_rows(sample_dir, "benchmark")]
    high_quality_texts = (
        stored_texts[row["doc_id"]]
        for row in read_rows(sample_dir, "labels")
        if row["quality"]
    )
    candidates = (
        text
        for text in high_quality_texts
        if len(text) > 2000 and not any(map(str.isdigit, text))
    )
    clean_texts = list(
        {
            text[300:330]: text
            for text in candidates
            if not any(map(text.count, benchmark_texts))
        }.values()
    )
    texts = {
        1: clean_texts[0],
        2: clean_texts[1].upper().replace(" ", "!! "),
        3: replace_words(clean_texts[0], 2, 0),
        4: f"{clean_texts[2]}\n{benchmark_texts[0]}",
        5: f"{clean_texts[3]} ola@mail.example",
        6: None,
        7: "",
        8: (clean_texts[4] + "\n") * 300,
        None: clean_texts[5],
    }
    docs_df = make_documents_df(spark, [*texts.items(), (3, texts[3]), (4, texts[4])])
    docs_df = docs_df.selectExpr("*", "bigint(length(text)) AS n_chars")
    *filtered_dfs, packed_df = run_stages(spark, docs_df, sample_dir)
    dropped_ids = [
        texts.keys() - {row.doc_id for row in df.collect()} for df in filtered_dfs
    ]
    assert dropped_ids == [{2}, {2, 3}, {2, 3, 4}, {2, 3, 4}]
    assert all(df.dtypes == docs_df.dtypes for df in filtered_dfs)

    rows = filtered_dfs[-1].collect()
    expected = {doc_id: texts[doc_id] for doc_id in (1, 6, 7, 8, None)} | {
        5: f"{clean_texts[3]} [EMAIL]"
    }
    assert {row.doc_id: row.text for row in rows} == expected
    assert all(
        row.n_chars == (None if row.text is None else len(row.text)) for row in rows
    )
    assert all(row[name] == "extra" for row in rows for name in CLASHING_NAMES)
    assert_packs_exactly(packed_df.collect(), encode_texts(expected), 4096)


def test_pipeline_retains_most_of_stored_corpus(spark, corpus_dir):
    n_packed = (
        corpus_pipeline.run(spark, corpus_dir).select("doc_id").distinct().count()
    )
    assert 0.7 < n_packed / len(read_texts(corpus_dir)) < 0.9


def test_empty_table(spark, sample_dir):
    empty_df = load(spark, sample_dir, "documents").limit(0)
    assert [df.count() for df in run_stages(spark, empty_df, sample_dir)] == [0] * 5
