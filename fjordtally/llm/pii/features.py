"""Tokenisation, candidate span generation and span-level features for the PII model.

The model only sees token classes: word shapes and a few keywords that signal PII. A span is a
candidate if it contains or closely follows a *cue* (a digit, an at sign or a trigger word). Text
far from any cue has no candidates and is never tokenised.
"""

import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from fjordtally.llm.arrays import lengths_to_offsets
from fjordtally.llm.hashing import GOLDEN_GAMMA, mix
from fjordtally.llm.pii.semi_crf import Candidates

MAX_ENTITY_TOKENS = 16
FEATURE_BITS = 16

# Keywords with a dedicated token class, matched case-insensitively.
WORD_CLASSES = {
    "title": (
        "mr",
        "mrs",
        "ms",
        "dr",
        "prof",
        "herr",
        "frau",
        "mme",
        "señor",
        "señora",
    ),
    "naming": ("name", "dear", "regards", "sincerely"),
    "secret": ("token", "secret", "password", "passwd", "apikey", "api_key", "bearer"),
    "dot": ("dot",),
    "at": ("at",),
    "is": ("is",),
    "calling": ("tel", "phone", "call", "mobile", "fax"),
    "account": ("iban", "ssn", "account"),
    "street": ("street", "road", "avenue", "lane", "drive", "boulevard"),
    "domain": ("com", "org", "net", "edu", "gov", "io"),
}
_CUE_CLASSES = ("title", "naming", "secret", "dot")
_CLASS_OF_WORD = {word: name for name, words in WORD_CLASSES.items() for word in words}
_CUE_WORDS = "|".join(word for name in _CUE_CLASSES for word in WORD_CLASSES[name])

# Valid in both the Python and Arrow regex engines. Matches every text that has a span of any kind.
CUE_PATTERN = rf"[0-9@]+|\b(?i:{_CUE_WORDS})\b"
_CUE = re.compile(CUE_PATTERN)
_TOKEN = re.compile(r"\w+|[^\w\s]|\n")
_MAX_CUE_DISTANCE = 2
_CONTEXT_TOKENS = 3
_CONTEXT_WINDOW = re.compile(
    rf"\w*+(?:[^\S\n]*+(?:\w++|.)){{0,{MAX_ENTITY_TOKENS + _CONTEXT_TOKENS}}}", re.S
)
_LENGTH_BIN_EDGES = np.array(
    [1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12, 13, 16, 20, 24, 32, 48]
)


def cue_regions(text: str) -> Iterator[tuple[int, int]]:
    """Yield disjoint character ranges that cover all candidates and their context windows."""
    reversed_text, start, end = text[::-1], 0, 0
    for cue in _CUE.finditer(text):
        if cue.start() >= end:
            window_start = (
                len(text)
                - _CONTEXT_WINDOW.match(reversed_text, len(text) - cue.start()).end()
            )
            if window_start > end:
                yield from [(start, end)] if end else []
                start = window_start
        end = _CONTEXT_WINDOW.match(text, cue.end()).end()
    yield from [(start, end)] if end else []


def _token_class(token: str, n_digits: int) -> str:
    if n_digits == len(token):
        return f"digits{min(n_digits, 13)}"
    if n_digits:
        charset = "hex" if not token.strip("0123456789abcdefABCDEF") else "mixed"
        return f"{charset}{token.isupper():d}{min((len(token) + 3) // 4, 6)}"
    if not token[0].isalpha():
        return token[0]
    shape = "lower" if token.islower() else "upper" if token.isupper() else "capital"
    return _CLASS_OF_WORD.get(token.lower(), shape)


class Tokens(NamedTuple):
    """Per-token offsets, classes, digit counts and word and cue flags for a text region."""

    starts: np.ndarray
    ends: np.ndarray
    classes: np.ndarray
    n_digits: np.ndarray
    is_word: np.ndarray
    is_cue: np.ndarray

    @classmethod
    def of(cls, text: str, start: int, end: int) -> "Tokens":
        rows, cache = [], {}
        for match in _TOKEN.finditer(text, start, end):
            token = match[0]
            if token not in cache:
                n_digits = 0 if token.isalpha() else sum(map(token.count, "0123456789"))
                class_name = _token_class(token, n_digits)
                is_cue = n_digits > 0 or class_name == "@" or class_name in _CUE_CLASSES
                cache[token] = (
                    zlib.crc32(class_name.encode()),
                    n_digits,
                    token[-1].isalnum(),
                    is_cue,
                )
            rows.append(match.span() + cache[token])
        return cls(*np.array(rows, np.int64).reshape(-1, len(cls._fields)).T)

    def candidates(self, first: int = 0, stop: int | None = None) -> Candidates:
        """Return candidates starting in token range ``[first, stop)``. Each ends with a word."""
        low = max(first - _CONTEXT_TOKENS, 0)
        high = None if stop is None else stop + MAX_ENTITY_TOKENS + _CONTEXT_TOKENS
        window = Tokens(*(column[low:high] for column in self))
        ends = np.flatnonzero(window.is_word)[:, None] + 1
        starts, ends = np.broadcast_arrays(
            ends - np.arange(1, MAX_ENTITY_TOKENS + 1), ends
        )
        in_range = (starts >= first - low) & (
            starts < (len(self.starts) if stop is None else stop) - low
        )
        starts = starts[in_range]
        ends = ends[in_range]
        cue_cumsum = lengths_to_offsets(window.is_cue)
        has_cue = (
            cue_cumsum[ends] > cue_cumsum[np.maximum(starts - _MAX_CUE_DISTANCE, 0)]
        )
        starts, ends = starts[has_cue], ends[has_cue]
        return Candidates(starts + low, ends + low, window._features(starts, ends))

    def _features(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        no_space_before = np.zeros(len(self.starts), np.int64)
        no_space_before[1:] = self.starts[1:] == self.ends[:-1]
        class_hash = mix(np.pad(self.classes, _CONTEXT_TOKENS))
        class_spacing_hash = mix(
            np.pad(self.classes * 2 + no_space_before, _CONTEXT_TOKENS)
        )
        first = starts + _CONTEXT_TOKENS
        stop = ends + _CONTEXT_TOKENS
        n_tokens = ends - starts

        def sum_spans(values: np.ndarray, skip: int = 0) -> np.ndarray:
            prefix_sums = lengths_to_offsets(values.view(np.int64))
            return prefix_sums[ends] - prefix_sums[starts + skip]

        # Represent a span's overall pattern by the sum of its token bigram hashes.
        bigram_hash = mix(np.roll(class_hash, 1) * GOLDEN_GAMMA + class_spacing_hash)[
            _CONTEXT_TOKENS:-_CONTEXT_TOKENS
        ]
        pattern = sum_spans(bigram_hash, 1), class_hash[first]
        n_gaps = n_tokens - 1 - sum_spans(no_space_before, 1)
        n_symbols = n_tokens - sum_spans(self.is_word)
        digit_bin = np.searchsorted(
            _LENGTH_BIN_EDGES, sum_spans(self.n_digits), "right"
        )
        length_bin = np.searchsorted(
            _LENGTH_BIN_EDGES, self.ends[ends - 1] - self.starts[starts]
        )
        n_ats, n_dots = (
            np.minimum(
                sum_spans(
                    np.isin(self.classes, [zlib.crc32(x) for x in names]).astype(
                        np.int64
                    )
                ),
                3,
            )
            for names in ((b"at", b"@"), (b"dot",))
        )
        templates = [
            (np.zeros_like(starts),),
            pattern,
            (*pattern, class_hash[first - 1]),
            (n_tokens, n_gaps, n_symbols),
            (digit_bin, length_bin),
            (digit_bin, n_tokens),
            (n_ats, n_dots, class_hash[stop - 1]),
            (class_hash[first], class_hash[stop - 1]),
            (
                class_hash[first],
                np.where(n_tokens > 1, class_spacing_hash[first + 1], 0),
            ),
            (
                np.where(n_tokens > 1, class_hash[stop - 2], 0),
                class_spacing_hash[stop - 1],
            ),
            (no_space_before[starts], np.append(no_space_before, 0)[ends]),
            (class_hash[first - 1], no_space_before[starts]),
            (class_hash[first - 1], class_spacing_hash[first]),
            (class_hash[first - 2], class_hash[first - 1]),
            (class_hash[first - 3], class_hash[first - 2], class_hash[first - 1]),
            (class_spacing_hash[stop],),
            (
                class_hash[stop - 1],
                class_spacing_hash[stop],
                class_spacing_hash[stop + 1],
            ),
        ]
        features = np.empty((len(starts), len(templates)), np.int32)
        for template_index, parts in enumerate(templates):
            hashes = np.full(len(starts), template_index + 1, np.uint64) * GOLDEN_GAMMA
            for part in parts:
                hashes = (hashes ^ hashes >> 29 ^ part.view(np.uint64)) * GOLDEN_GAMMA
            features[:, template_index] = hashes >> (64 - FEATURE_BITS)
        return features
