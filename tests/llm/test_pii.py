"""Tests for PII detection: pattern matching, the semi-Markov CRF and their Spark integration.

All names, addresses, numbers and keys in these tests are synthetic.
"""

import hashlib
import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fjordtally.llm.pii.examples import generate_synthetic_examples
from fjordtally.llm.pii.patterns import PATTERN_KINDS, find_pattern_spans
from fjordtally.llm.pii.semi_crf import Candidates, Example, SemiCrf
from fjordtally.llm.pii.tagger import default_tagger, fit_tagger
from fjordtally.llm.queries import personal_data
from tests.llm import brute_force
from tests.llm.corpora import make_documents_df, make_text, read_texts

TEXT_FRAGMENTS = [
    "1",
    "25",
    "256",
    "007",
    "4111 1111 1111 1111",
    ".",
    ".",
    "-",
    " ",
    "+",
    "(",
    ")",
    "@",
    "a",
    "é",
]


@settings(max_examples=1000, database=None, deadline=None)
@given(
    st.lists(st.sampled_from([*TEXT_FRAGMENTS, "1.2.3.4", "x@y.z"]), max_size=25).map(
        "".join
    )
)
def test_pattern_spans_match_brute_force(text):
    assert sorted(find_pattern_spans(text)) == sorted(brute_force.pattern_spans(text))


def enumerate_labellings(n_tokens, max_length, start=0):
    if start == n_tokens:
        yield []
    for end in range(start + 1, min(start + max_length, n_tokens) + 1):
        for label in (0, 1, 2) if end == start + 1 else (1, 2):
            yield from (
                [(start, end, label), *rest]
                for rest in enumerate_labellings(n_tokens, max_length, end)
            )


@pytest.mark.parametrize("seed", range(10))
def test_decoding_and_marginals_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    spans = [
        (start, end)
        for start in range(6)
        for end in range(start + 1, min(start + 3, 6) + 1)
    ]
    candidates = Candidates(*np.array(spans).T, np.arange(len(spans))[:, None])
    model = SemiCrf(
        rng.normal(-1, 2, (len(spans), 2)).astype(np.float32), rng.normal(size=(3, 3))
    )
    model.transitions[0, 0] = 0

    def score(segments):
        labels = [0, *(label for _, _, label in segments), 0]
        emission_score = sum(
            model.weights[spans.index((a, b)), label - 1]
            for a, b, label in segments
            if label
        )
        return emission_score + model.transitions[labels[:-1], labels[1:]].sum()

    expected, total = np.zeros((len(spans), 2)), 0
    for segments in enumerate_labellings(6, 3):
        total += math.exp(score(segments))
        for start, end, label in segments:
            expected[spans.index((start, end)), label - 1] += bool(label) * math.exp(
                score(segments)
            )
    expected_entities = [
        segment for segment in max(enumerate_labellings(6, 3), key=score) if segment[2]
    ]
    assert model.best_entities(model.contenders(candidates)) == expected_entities
    longer_example = Example(9, candidates, [])
    marginals, _ = model.expectations([Example(6, candidates, []), longer_example])
    assert marginals[: len(spans)] == pytest.approx(expected / total, abs=1e-4)


def test_held_out_exact_match_precision_and_recall():
    n_correct = n_expected = n_predicted = 0
    for text, spans in generate_synthetic_examples(1500, seed=99):
        predicted = {span for span, _ in default_tagger().find(text)}
        expected = {*spans, *find_pattern_spans(text)}
        n_correct += len(predicted & expected)
        n_expected = n_expected + len(expected)
        n_predicted = n_predicted + len(predicted)
    assert min(n_correct / n_expected, n_correct / n_predicted) >= 0.97


@pytest.mark.parametrize(
    "text, expected",
    [
        (
            "Ask Dr. Ingrid Vollan, who is at 12 Birch Road today",
            ["name:Ingrid Vollan", "address:12 Birch Road"],
        ),
        (
            "write to ola [at] example [dot] org soon",
            ["email:ola [at] example [dot] org"],
        ),
        ('set token = "9f3c0a7be41d52c86f0e" first', ["secret:9f3c0a7be41d52c86f0e"]),
        (
            "ring (202) 555-0143 or +1 (202) 555-0199 now",
            ["phone:(202) 555-0143", "phone:+1 (202) 555-0199"],
        ),
        (
            "Version 2.0 came on 2021-03-04 and cost $1,200.50 at most. Its name stays.",
            [],
        ),
    ],
)
def test_tags_hand_written_sentences(text, expected):
    assert [
        f"{kind}:{text[a:b]}" for (kind, a, b), _ in default_tagger().find(text)
    ] == expected


def test_stored_corpus_keeps_pattern_spans_and_adds_only_secrets(spark, corpus_dir):
    texts = read_texts(corpus_dir)
    rows = personal_data(spark, corpus_dir).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        base_spans = [
            f"{kind}:{start}:{end}"
            for kind, start, end in brute_force.pattern_spans(text)
        ]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(base_spans).encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == ",".join(base_spans).count(kind)
            for kind in PATTERN_KINDS
        )
        assert [
            span for span in row.spans.split(",") if span and "secret" not in span
        ] == base_spans
        assert row.spans.count("secret") >= text.lower().count(' token = "')
        assert "secret" not in row.spans or "token" in text.lower()


def test_tags_and_redacts_edge_case_rows(spark):
    long_text = make_text(200_000, 1)
    numeric_text = "7, " * 6000
    cases = {
        None: None,
        "": "",
        "🙂 ø a@b.example": "🙂 ø [EMAIL]",
        "from 10.0.0.1@host.example on": "from [EMAIL] on",
        f"{long_text} a@b.example": f"{long_text} [EMAIL]",
        f"{numeric_text}so (202) 555-0143": f"{numeric_text}so [PHONE]",
        "9" * 100_000 + "@": "9" * 100_000 + "@",
    }
    df = make_documents_df(spark, [*enumerate(cases), (None, ""), (None, "")])
    tagger = default_tagger()
    rows = df.select("text", tagger.redacted("text"), tagger.spans("text")).collect()
    assert len(rows) == len(cases) + 2
    for text, redacted, spans in rows:
        assert redacted == cases[text] and bool(spans) == (redacted != text)
        assert [span[:3] for span in spans if span.by_pattern] == sorted(
            find_pattern_spans(text or ""), key=lambda s: s[1]
        )
    assert make_documents_df(spark, []).select(tagger.spans("text")).collect() == []


def test_fit_tagger_learns_from_labelled_dataframe(spark):
    rows = [(f"member K-{i:04d} paid", [("account", 7, 13)]) for i in range(200)]
    rows += [(f"in {i:04d} we paid", []) for i in range(200)] + [
        (None, []),
        ("1", None),
    ]
    schema = "text string, spans array<struct<kind: string, start: int, end: int>>"
    tagger = fit_tagger(spark.createDataFrame(rows, schema), max_examples=300)
    assert tagger.find("in 1999 then K-9876 left") == [(("account", 13, 19), False)]
