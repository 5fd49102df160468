"""Align two word sequences using the patience diff algorithm."""

from bisect import bisect_left
from collections import Counter
from collections.abc import Sequence
from itertools import pairwise

Pair = tuple[int, int]


def align(text: Sequence[str], template: Sequence[str]) -> list[Pair]:
    """Return index pairs of matching words, in increasing order in both sequences.

    Words that occur exactly once in each sequence are candidate anchors, and their longest
    increasing subsequence is kept. Each gap between anchors is then aligned the same way, since a
    word that repeats overall may be unique within a gap. Equal words adjacent to an anchor are
    matched greedily.
    """
    matches = []
    gaps = [((-1, -1), (len(text), len(template)))]
    while gaps:
        (low, template_low), (high, template_high) = gaps.pop()
        while 0 <= low < high - 1 and template_low < template_high - 1:
            if text[low + 1] != template[template_low + 1]:
                break
            low, template_low = low + 1, template_low + 1
            matches.append((low, template_low))
        while low + 1 < high < len(text) and template_low < template_high - 1:
            if text[high - 1] != template[template_high - 1]:
                break
            high, template_high = high - 1, template_high - 1
            matches.append((high, template_high))
        text_positions, template_positions = _unique_word_positions(
            text, low + 1, high
        ), _unique_word_positions(template, template_low + 1, template_high)
        anchors = longest_increasing_subsequence(
            [
                (i, template_positions[word])
                for word, i in text_positions.items()
                if word in template_positions
            ]
        )
        if anchors:
            matches += anchors
            gaps += pairwise([(low, template_low), *anchors, (high, template_high)])
    return sorted(matches)


def _unique_word_positions(
    words: Sequence[str], start: int, stop: int
) -> dict[str, int]:
    counts = Counter(words[start:stop])
    return {words[i]: i for i in range(start, stop) if counts[words[i]] == 1}


def longest_increasing_subsequence(pairs: Sequence[Pair]) -> list[Pair]:
    """Return a longest subsequence with increasing second elements, using patience sorting."""
    pile_tops, pile_nodes = [], []
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        pile_nodes[pile : pile + 1] = [(pair, pile_nodes[pile - 1] if pile else None)]
    subsequence = []
    node = pile_nodes[-1] if pile_nodes else None
    while node:
        pair, node = node
        subsequence.append(pair)
    return subsequence[::-1]
