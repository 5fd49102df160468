"""Column expressions that detect or redact PII in text without a shuffle.

Regex matches always take precedence. The semi-Markov model adds entities the patterns cannot match:
keys and passwords, names, street addresses, account numbers, IPv6 addresses, phone numbers without
a country code, and obfuscated e-mail addresses.
"""

import functools
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fjordtally.llm.pii.examples import generate_synthetic_examples
from fjordtally.llm.pii.features import CUE_PATTERN, FEATURE_BITS, Tokens, cue_regions
from fjordtally.llm.pii.patterns import KINDS, Span, find_pattern_spans
from fjordtally.llm.pii.semi_crf import Example, SemiCrf

DEFAULT_EXAMPLES = 3000
_TOKENS_PER_BATCH = 4096
_SPANS_TYPE = "array<struct<kind: string, start: long, end: long, by_pattern: boolean>>"
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "by_pattern": pa.bool_(),
        }
    )
)


@dataclass(frozen=True)
class Tagger:
    """PII tagger combining regex patterns with a fitted model (2 MB for any training set).

    Each text is scanned in full and independently, so other columns and duplicates have no effect.
    """

    model: SemiCrf

    def spans(self, text: Column | str) -> Column:
        """Return an array of (``kind``, ``start``, ``end``, ``by_pattern``) structs.

        Spans are sorted by start, then kind. Offsets are in code points. A null or empty text has
        no spans.
        """

        @F.arrow_udf(_SPANS_TYPE)
        def personal_spans(texts: pa.Array) -> pa.Array:
            spans_by_row = [[]] * len(texts)
            for row, text in _iter_texts_with_cues(texts):
                spans_by_row[row] = [
                    (*span, by_pattern) for span, by_pattern in self.find(text)
                ]
            return pa.array(spans_by_row, _SPANS_ARROW_TYPE)

        return personal_spans(text)

    def redacted(self, text: Column | str) -> Column:
        """Replace each PII span with a placeholder such as ``[EMAIL]``. Nulls are preserved.

        Overlapping spans are merged into one placeholder, using the kind of the earliest span.
        """

        @F.arrow_udf("string")
        def redacted_text(texts: pa.Array) -> pa.Array:
            replace_mask = np.zeros(len(texts), bool)
            replacements = []
            for row, text in _iter_texts_with_cues(texts):
                replace_mask[row] = True
                replacements.append(
                    _redact(text, (span for span, _ in self.find(text)))
                )
            return pc.replace_with_mask(
                texts, pa.array(replace_mask), pa.array(replacements, texts.type)
            )

        return redacted_text(text)

    def find(self, text: str) -> list[tuple[Span, bool]]:
        """Return the sorted spans of one text, each with a flag that is true for regex matches."""
        matches = [(span, True) for span in find_pattern_spans(text)]
        pattern_mask = np.zeros(len(text), bool)
        for span, _ in matches:
            pattern_mask[span.start : span.end] = True
        matches += [
            (span, False)
            for span in self._decode(text)
            if not pattern_mask[span.start : span.end].any()
        ]
        return sorted(
            matches, key=lambda entry: (entry[0].start, KINDS.index(entry[0].kind))
        )

    def _decode(self, text: str) -> Iterator[Span]:
        for region in cue_regions(text):
            tokens = Tokens.of(text, *region)
            scored_spans = []
            for batch_start in range(0, len(tokens.starts), _TOKENS_PER_BATCH):
                scored_spans += self.model.contenders(
                    tokens.candidates(batch_start, batch_start + _TOKENS_PER_BATCH)
                )
            for start, end, label in self.model.best_entities(scored_spans):
                yield Span(
                    KINDS[label - 1],
                    int(tokens.starts[start]),
                    int(tokens.ends[end - 1]),
                )


@functools.cache
def default_tagger() -> Tagger:
    """Return a tagger trained on synthetic data. Training takes seconds and is deterministic."""
    return _fit(generate_synthetic_examples(DEFAULT_EXAMPLES))


def fit_tagger(labelled: DataFrame, max_examples: int = 10_000) -> Tagger:
    """Train on short ``text`` passages labelled with ``spans`` (``kind``, ``start``, ``end``).

    At most ``max_examples`` distinct rows are sampled by hash. Rows with a null text or null spans
    are ignored, as are spans that have an unknown kind or are not candidates.
    """
    spans = F.transform(
        "spans", lambda span: F.struct(span["kind"], span["start"], span["end"])
    )
    distinct_rows = labelled.select("text", spans.alias("spans")).dropna().distinct()
    return _fit(distinct_rows.orderBy(F.xxhash64("text", "spans")).take(max_examples))


def _fit(labelled: Iterable[tuple[str, list]]) -> Tagger:
    examples = []
    for text, spans in labelled:
        labels = {
            (start, end): KINDS.index(kind) + 1
            for kind, start, end in spans
            if kind in KINDS
        }
        for region in cue_regions(text):
            tokens = Tokens.of(text, *region)
            starts, ends, _ = candidates = tokens.candidates()
            char_spans = zip(
                tokens.starts[starts].tolist(), tokens.ends[ends - 1].tolist()
            )
            entities = [
                (start, end, labels[span])
                for start, end, span in zip(starts, ends, char_spans)
                if span in labels
            ]
            examples.append(Example(len(tokens.starts), candidates, entities))
    return Tagger(SemiCrf.blank(1 << FEATURE_BITS, len(KINDS) + 1).fit(examples))


def _iter_texts_with_cues(texts: pa.Array) -> Iterator[tuple[int, str]]:
    has_cue = pc.match_substring_regex(texts, CUE_PATTERN)
    return (
        (row, texts[row].as_py()) for row in pc.indices_nonzero(has_cue).to_pylist()
    )


def _redact(text: str, spans: Iterable[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += text[cursor:start], f"[{kind.upper()}]"
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
