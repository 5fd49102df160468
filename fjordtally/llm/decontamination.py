"""Detect benchmark contamination in training texts with spaced seeds, using only Spark built-ins.

A *mask* such as ``1110111`` selects which words of an n-gram to hash. Documents and benchmark items
are hashed at every position, and matching hashes give candidate alignments between them.
Each candidate is then verified word by word. The masks are validated to be *lossless*: wherever
the allowed substitutions occur in a window, at least one mask placement avoids them all.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fjordtally.llm.tables import anti_join
from fjordtally.operators.lookup import Lookup, join_lookup

_TEXT_KEY = ["doc_id", "text_hash"]


@dataclass(frozen=True)
class OverlapConfig:
    """Leak criteria: ``window`` aligned words with at most ``substitutions`` mismatches.

    A shorter item must match in full, with as many substitutions as the masks are guaranteed to
    tolerate. Items shorter than every mask are ignored because they could match by chance.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1110111", "110100111")

    def __post_init__(self):
        if self.tolerance(self.window) < self.substitutions:
            raise ValueError(
                "These masks would miss some windows with that many substitutions."
            )

    def tolerance(self, n_words: int) -> int:
        """Return the number of substitutions allowed in ``n_words`` words, or -1 if no mask fits."""
        placements = [
            {shift + offset for offset, bit in enumerate(mask) if bit == "1"}
            for mask in self.masks
            for shift in range(n_words - len(mask) + 1)
        ]
        for count in range(self.substitutions + 1):
            for mismatch_positions in combinations(range(n_words), count):
                if not any(
                    placement.isdisjoint(mismatch_positions) for placement in placements
                ):
                    return count - 1
        return self.substitutions


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return each verified alignment of a ``benchmark`` item (``item_id``, ``text``) and a text.

    Each row has ``doc_id``, ``text_hash``, ``item_id``, and the text span from the first matching
    window to the last: ``start_word`` (zero-based), ``n_words`` and ``n_substituted``. Words are
    lowercased alphanumeric tokens, so punctuation and whitespace are ignored.

    Each row is matched on its own text, even if its id is null or not unique, and duplicate rows
    count once. Null and empty texts never match, and long texts are not truncated. Items with
    identical words are deduplicated, keeping the smallest id. No other columns are read.
    """
    items_by_words = benchmark.groupBy(_word_hashes("text").alias("words"))
    items = Lookup(
        items_by_words.agg(F.min("item_id").alias("item_id")).withColumn(
            "item", F.xxhash64("words")
        )
    )
    item_seeds = _generate_seeds(items.frame, ["item"], overlap).withColumnRenamed(
        "at", "item_at"
    )

    texts = documents.select("doc_id", "text", _text_hash())
    text_seeds = _generate_seeds(
        texts.select(*_TEXT_KEY, _evaluate_once(_word_hashes("text"), "words")),
        _TEXT_KEY,
        overlap,
    )
    hits = join_lookup(text_seeds, item_seeds, ["seed"]).withColumn(
        "shift", F.expr("at - item_at")
    )
    hits_by_text = hits.groupBy(_TEXT_KEY).agg(
        F.collect_set(F.struct("item", "shift")).alias("hits")
    )

    candidates = join_lookup(texts, hits_by_text, _TEXT_KEY)
    candidates = candidates.select(
        *_TEXT_KEY, "hits", _evaluate_once(_word_hashes("text"), "text_words")
    )
    alignments = items.join(
        candidates.select(*_TEXT_KEY, "text_words", F.inline("hits")), ["item"]
    )
    return _verify_alignments(alignments, overlap).distinct()


def contamination_report(
    documents: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated``, leaked ``item_ids`` and longest leak length.

    An empty benchmark flags no rows, and an empty input gives an empty result.
    """
    leaks_by_text = find_leaks(documents, benchmark, overlap).groupBy(_TEXT_KEY)
    leak_summary = leaks_by_text.agg(
        F.sort_array(F.collect_set("item_id")).alias("ids"),
        F.max("n_words").alias("most"),
    )
    return join_lookup(
        documents.select("doc_id", _text_hash()), leak_summary, _TEXT_KEY, "left"
    ).select(
        "doc_id",
        F.col("most").isNotNull().alias("contaminated"),
        F.coalesce("ids", F.array()).alias("item_ids"),
        F.coalesce("most", F.lit(0)).cast("long").alias("longest_leak_words"),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop rows that contain a benchmark leak, preserving all columns."""
    leaks = find_leaks(documents, benchmark, overlap)
    return anti_join(documents, leaks, doc_id=F.col("doc_id"), text_hash=_text_hash())


def _text_hash() -> Column:
    return F.xxhash64("text").alias("text_hash")


def _word_hashes(text_column: str) -> Column:
    words = F.regexp_extract_all(F.lower(text_column), F.lit(r"[\p{L}\p{N}]+"), 0)
    return F.transform(words, lambda word: F.xxhash64(word))


def _evaluate_once(column: Column, name: str) -> Column:
    """Wrap an expensive column so Catalyst cannot inline it into later filters and expressions."""
    return F.explode(F.array(column)).alias(name)


def _generate_seeds(
    df: DataFrame, key_columns: list[str], overlap: OverlapConfig
) -> DataFrame:
    """Generate a ``seed`` for each mask at each position ``at`` in ``words`` where the mask fits."""
    seed_cases = []
    for mask_index, mask in enumerate(overlap.masks):
        selected_words = ", ".join(
            f"get(words, at + {offset})"
            for offset, bit in enumerate(mask)
            if bit == "1"
        )
        mask_fits = f"mask = {mask_index} AND at + {len(mask)} <= size(words)"
        seed_cases.append(
            f"WHEN {mask_fits} THEN xxhash64({mask_index}, {selected_words})"
        )
    with_masks = df.select(
        *key_columns,
        "words",
        F.explode(F.lit(list(range(len(seed_cases))))).alias("mask"),
    )
    with_positions = with_masks.select("*", F.posexplode("words").alias("at", "word"))
    seeds = with_positions.select(
        *key_columns, "at", F.expr(f"CASE {' '.join(seed_cases)} END AS seed")
    )
    return seeds.where("seed IS NOT NULL")


def _verify_alignments(alignments: DataFrame, overlap: OverlapConfig) -> DataFrame:
    """Keep alignments where a window of the item matches the text within the substitution limit."""
    window_size = F.least(F.size("words"), F.lit(overlap.window))
    max_mismatches = F.get(
        F.lit([overlap.tolerance(n) for n in range(overlap.window + 1)]), window_size
    )

    def flag_mismatch(word: Column, position: Column) -> Column:
        return (word != F.get("text_words", position + F.col("shift"))).cast("int")

    def count_mismatches(start: Column, length: Column) -> Column:
        """Count mismatched words in a span, or return null if it extends beyond the text."""
        return F.aggregate(
            F.slice("differs", start + 1, length), F.lit(0), lambda acc, x: acc + x
        )

    starts = F.sequence(F.lit(0), F.size("words") - window_size)
    matching_starts = F.filter(
        starts, lambda start: count_mismatches(start, window_size) <= max_mismatches
    )
    compared = alignments.select(
        "*", _evaluate_once(F.transform("words", flag_mismatch), "differs")
    )
    matched = compared.select("*", _evaluate_once(matching_starts, "starts")).where(
        "size(starts) > 0"
    )
    span_start = F.array_min("starts")
    n_words = F.array_max("starts") + window_size - span_start
    return matched.select(
        *_TEXT_KEY,
        "item_id",
        (span_start + F.col("shift")).alias("start_word"),
        n_words.alias("n_words"),
        count_mismatches(span_start, n_words).alias("n_substituted"),
    )
