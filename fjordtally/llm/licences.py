"""Detect licence notices in text by patience alignment against templates, without a shuffle.

A match must cover most of its template, so it must contain one of the template's longest words.
Only the windows around these *keywords* are aligned, and texts with no keyword are not tokenised.
"""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from fjordtally.llm.licence_notices import STANDARD_NOTICES, Notice
from fjordtally.llm.patience import Pair, align

_WORD = re.compile(r"[^\W_]+")
# Maximum match length relative to the template, allowing for inserted names and numbering.
_MAX_SPAN_RATIO = 1.25
_MATCHES_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "licence": pa.string(),
            "coverage": pa.float64(),
            "start": pa.int64(),
            "end": pa.int64(),
        }
    )
)


def _tokenise(text: str) -> list[str]:
    return [word.lower() for word in _WORD.findall(text)]


class _Match(NamedTuple):
    n_matched: int
    coverage: float
    first_word: int
    last_word: int
    licence: str


class _Template:
    def __init__(self, notice: Notice, min_coverage: float):
        self.licence = notice.licence
        self.words = _tokenise(notice.text)
        self.required, self.counts = set(_tokenise(notice.required)), Counter(
            self.words
        )
        if not self.words or not self.required <= self.counts.keys():
            raise ValueError(
                f"The notice of {self.licence} is empty or lacks a required word."
            )
        self.least_matched = math.ceil(min_coverage * len(self.words))
        self.longest_match = int(_MAX_SPAN_RATIO * len(self.words))
        positions_by_length = sorted(
            range(len(self.words)), key=lambda pos: -len(self.words[pos])
        )
        longest_required = [
            pos for pos in positions_by_length if self.words[pos] in self.required
        ][:1]
        keywords = {
            self.words[pos]
            for pos in longest_required
            or positions_by_length[: len(positions_by_length) - self.least_matched + 1]
        }
        self.key_places = [
            (word, pos) for pos, word in enumerate(self.words) if word in keywords
        ]

    def matches(
        self, words: list[str], keyword_positions: dict[str, list[int]]
    ) -> Iterator[_Match]:
        """Yield matches by aligning the template with the window around each keyword occurrence."""
        padding = self.longest_match - self.least_matched
        for offset in {
            pos - template_pos
            for word, template_pos in self.key_places
            for pos in keyword_positions.get(word, ())
        }:
            start = max(offset - padding, 0)
            window = words[start : offset + len(self.words) + padding]
            if not self.required.issubset(window):
                continue
            if (self.counts & Counter(window)).total() < self.least_matched:
                continue
            matched_positions = self._densest(align(window, self.words))
            if len(matched_positions) >= self.least_matched and self.required <= {
                window[pos] for pos in matched_positions
            }:
                coverage = len(matched_positions) / len(self.words)
                yield _Match(
                    len(matched_positions),
                    coverage,
                    start + matched_positions[0],
                    start + matched_positions[-1],
                    self.licence,
                )

    def _densest(self, pairs: list[Pair]) -> list[int]:
        """Return the largest run of aligned text positions that fits the maximum match length."""
        positions = [pos for pos, _ in pairs]
        left = 0
        best_window = slice(0, 0)
        for right, pos in enumerate(positions):
            while pos - positions[left] >= self.longest_match:
                left += 1
            if right + 1 - left > best_window.stop - best_window.start:
                best_window = slice(left, right + 1)
        return positions[best_window]


class LicenceScanner:
    """Detect notices with at least ``min_coverage`` of their words appearing in order in a text.

    Words are alphanumeric runs, compared case-insensitively. Overlapping matches are resolved by
    most matched words, then highest coverage, earliest start and smallest identifier.
    """

    def __init__(
        self, notices: Sequence[Notice] = STANDARD_NOTICES, min_coverage: float = 0.75
    ):
        if not 0 < min_coverage <= 1:
            raise ValueError("The coverage must be above 0 and at most 1.")
        self._templates = [_Template(notice, min_coverage) for notice in notices]
        self._key_words = {
            word for template in self._templates for word, _ in template.key_places
        }

    def matches(self, text: Column | str) -> Column:
        """Return an array of (``licence``, ``coverage``, ``start``, ``end``), sorted by start.

        Offsets are in code points. Each text is scanned in full, independently of other columns
        and duplicate rows. Null or empty texts have no matches, and a repeated notice is reported
        once per occurrence.
        """
        keyword_pattern = (
            f"(^|[^a-z0-9])({'|'.join(sorted(self._key_words))})($|[^a-z0-9])"
        )

        @F.arrow_udf(from_arrow_type(_MATCHES_ARROW_TYPE))
        def licence_matches(texts: pa.Array) -> pa.Array:
            results = [[]] * len(texts)
            has_keyword = pc.match_substring_regex(
                texts, keyword_pattern, ignore_case=True
            )
            for row in pc.indices_nonzero(has_keyword).to_pylist():
                results[row] = self.find(texts[row].as_py())
            return pa.array(results, _MATCHES_ARROW_TYPE)

        return licence_matches(text)

    def find(self, text: str) -> list[tuple[str, float, int, int]]:
        """Return the non-overlapping licence matches in a single text."""
        words = _tokenise(text)
        keyword_positions = defaultdict(list)
        for pos, word in enumerate(words):
            if word in self._key_words:
                keyword_positions[word].append(pos)
        candidates = {
            match
            for template in self._templates
            for match in template.matches(words, keyword_positions)
        }
        selected, covered_positions = [], set()
        for match in sorted(
            candidates, key=lambda m: (-m.n_matched, -m.coverage, *m[2:])
        ):
            word_range = range(match.first_word, match.last_word + 1)
            if covered_positions.isdisjoint(word_range):
                selected.append(match)
                covered_positions.update(word_range)
        spans = [word.span() for word in _WORD.finditer(text)] if selected else []
        return [
            (
                match.licence,
                match.coverage,
                spans[match.first_word][0],
                spans[match.last_word][1],
            )
            for match in sorted(selected, key=lambda match: match.first_word)
        ]
