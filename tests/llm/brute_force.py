"""Brute-force reference implementations of the corpus operators, used as test oracles."""

import re
from collections import Counter, defaultdict


def shingles(text, width=5):
    words = re.findall(r"[^\x20\x09-\x0d]+", (text or "").encode().lower().decode())
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def jaccard_components(texts, width=5, threshold_pct=75):
    """Map each document ID to its shingle count, its component's minimum ID and its degree."""
    shingles_by_doc = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    inverted_index = defaultdict(list)
    for doc_id, doc_shingles in shingles_by_doc.items():
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    neighbors = {}
    for doc_id, doc_shingles in shingles_by_doc.items():
        overlap_counts = Counter(
            other_id
            for shingle in doc_shingles
            for other_id in inverted_index[shingle]
            if other_id != doc_id
        )
        neighbors[doc_id] = [
            other_id
            for other_id, n in overlap_counts.items()
            if 100 * n
            >= threshold_pct * (len(doc_shingles) + len(shingles_by_doc[other_id]) - n)
        ]
    roots = {}
    for root in sorted(shingles_by_doc):
        stack = [root]
        while stack:
            if (doc_id := stack.pop()) not in roots:
                roots[doc_id] = root
                stack += neighbors[doc_id]
    return {
        doc_id: (len(doc_shingles), roots[doc_id], len(neighbors[doc_id]))
        for doc_id, doc_shingles in shingles_by_doc.items()
    }


def without_repeats(texts, min_length=50):
    """Map each document ID to its removed duplicate spans and its remaining bytes."""
    seen_windows, results = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        windows = [data[i : i + min_length] for i in range(len(data) - min_length + 1)]
        duplicate_mask = bytearray(len(data))
        for i, window in enumerate(windows):
            if window in seen_windows:
                duplicate_mask[i : i + min_length] = b"x" * min_length
        seen_windows.update(windows)
        deduplicated = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results[doc_id] = [
            run.span() for run in re.finditer(b"x+", duplicate_mask)
        ], deduplicated
    return results


def _passes_luhn(digits):
    doubled = "".join(
        str(int(digit) * (1 + i % 2)) for i, digit in enumerate(reversed(digits))
    )
    return sum(map(int, doubled)) % 10 == 0


def pattern_spans(text):
    """Return (kind, start, end) for each valid PII match, sorted by start, then pattern order."""
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    spans = []
    for kind, pattern in patterns.items():
        for match in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", match[0])
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (kind == "card" and 12 <= len(digits) <= 19 and _passes_luhn(digits))
                or (kind == "phone" and 9 <= len(digits) <= 15)
            ):
                spans.append((kind, *match.span()))
    return sorted(spans, key=lambda span: span[1])
