"""Exact Jaccard similarity self-join on word shingles, using a size-aware heavy-light algorithm.

1. Deduplicate identical sets, keeping the smallest ``doc_id`` as the representative.
2. Enumerate subsets of small sets and add large sets to posting lists (see ``signatures``).
3. Group sets that share their longest posting list into a family, split into bounded-size blocks.
   For each set, count the posting lists it shares with each family.
4. For each pair of blocks, verify the candidates that overlap enough with the other block (see
   ``tiles``). This emits one row per set with its link count and partial component, never pairs.
5. Merge the partial connected components.

Within a large cluster of near-duplicates, comparisons are skipped for sets that are provably
linked. When link counts are not needed, they are also skipped for sets that are already connected.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fjordtally.llm.arrays import (
    run_start_mask,
    list_array,
    concat_ranges,
    offsets_to_row_indices,
    row_sums,
    run_offsets,
    rebatch_by_text_size,
)
from fjordtally.llm.components import component_roots
from fjordtally.llm.occurrences import Occurrences, summarise_shared_keys
from fjordtally.llm.shingles import ShingleSets
from fjordtally.llm.signatures import (
    MAX_SMALL_SET_SIZE,
    SUBSET_BIT,
    Similarity,
    SizeCosts,
    compute_signature_keys,
)
from fjordtally.llm.tables import anti_join
from fjordtally.llm.tiles import SETS_PER_BLOCK, Tiling
from fjordtally.llm.workspace import SaveFn, release_shuffles, workspace
from fjordtally.operators.lookup import join_lookup
from fjordtally.session import run_concurrently
from fjordtally.sources.tables import stage

# Cap the broadcast of common shingles at 8 MB.
_MAX_COMMON_SHINGLES = 1_000_000
_PROFILE_CHUNK_BYTES = 4 << 20

_SET_KEY = ["n_shingles", "digest_high", "digest_low"]
_OVERLAP_BOUND_COLUMNS = ["least_lists", "n_unlisted"]
_PROFILE_SCHEMA = (
    "doc_id long, n_shingles long, digest_high long, digest_low long, least_lists long, "
    "n_unlisted long, repeated array<long>, crowding double"
)
_LISTS_SCHEMA = (
    "doc_id long, family long, weight long, lists array<struct<list long, weight long>>"
)
_SUBSET_WEIGHT = 1 << 32


def jaccard_join(
    documents_df: DataFrame,
    similarity: Similarity = Similarity(),
    count_links: bool = True,
    block_sets: int = SETS_PER_BLOCK,
) -> DataFrame:
    """Return one row per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links``.

    ``component_id`` is the smallest id in the connected component. ``n_links`` counts the other
    documents at or above the threshold, including exact duplicates, and is omitted when
    ``count_links`` is false. Shingles are compared by 63-bit hashes. ``block_sets`` limits the work
    per task and does not affect the result.

    Null or blank texts have no shingles or links, and long texts are not truncated. Rows with a
    null id are dropped. Rows sharing an id are treated as one document, using the largest shingle
    set. Only ``doc_id`` and ``text`` are read. Empty input produces an empty result.
    """
    spark = documents_df.sparkSession
    texts_df = documents_df.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string")
    )
    texts_df = texts_df.where("doc_id IS NOT NULL")
    with workspace(spark) as save:
        profiles = save(
            texts_df.mapInArrow(
                partial(_profile_shingle_sets, similarity), _PROFILE_SCHEMA
            )
        )
        (members_df, sets_df), common_shingles, (size_boundary, n_keys) = (
            run_concurrently(
                spark,
                partial(_deduplicate_sets, profiles, save),
                partial(_common_shingles, profiles, save),
                partial(_plan_keys, profiles, similarity, block_sets),
            )
        )
        postings_df = _shared_posting_lists(
            texts_df, similarity, size_boundary, common_shingles, n_keys
        ).join(sets_df, "doc_id")
        candidates_df = save(postings_df.where("weight >= least_lists"))
        release_shuffles(spark)
        candidate_texts_df = join_lookup(
            texts_df, candidates_df.select("doc_id"), ["doc_id"], "left_semi"
        )
        tiling = Tiling(
            save(candidate_texts_df.distinct()), similarity, block_sets, save
        )
        links_df = tiling.links(candidates_df, count_links)
        roots_df = component_roots(links_df.select("doc_id", "root"), save)
        result_df = _build_document_results(
            members_df, save(_build_set_results(sets_df, links_df, roots_df))
        )
        return stage(result_df if count_links else result_df.drop("n_links"), "jaccard")


def drop_near_duplicates(
    documents_df: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the document with the smallest id in each component, with all its rows and columns.

    Documents with no words or a null id never match, so they are always kept.
    """
    components_df = jaccard_join(documents_df, similarity, count_links=False)
    return anti_join(
        documents_df,
        components_df.where("doc_id != component_id"),
        doc_id=F.col("doc_id"),
    )


def _profile_shingle_sets(
    similarity: Similarity, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Fingerprint each shingle set and measure its overlap with other distinct sets in its batch.

    ``repeated`` contains the shared shingles. ``crowding`` is the fraction of other sets in each
    posting list, summed over the set's prefix.
    """
    for batch in rebatch_by_text_size(batches, _PROFILE_CHUNK_BYTES):
        sets = ShingleSets.of_texts(batch["text"], similarity.words)
        sizes, (digest_high, digest_low) = sets.sizes, sets.digests()
        distinct_rows = np.sort(np.unique(digest_high, return_index=True)[1])
        shingles, offsets = sets.take(distinct_rows)
        sorted_shingles = np.sort(shingles)
        repeated_shingles, n_other_sets = np.unique(
            sorted_shingles[~run_start_mask(sorted_shingles)], return_counts=True
        )
        repeated_indices = pd.Index(repeated_shingles).get_indexer(shingles)
        hits = np.flatnonzero(repeated_indices >= 0)
        rows = distinct_rows[offsets_to_row_indices(offsets)[hits]]
        n_other_sets = n_other_sets[repeated_indices[hits]]
        n_repeated = np.bincount(rows, minlength=len(sizes))
        in_prefix = (
            concat_ranges(sizes - n_repeated, n_repeated)
            < similarity.list_prefix(sizes)[rows]
        )
        scan_costs = n_other_sets[np.lexsort((n_other_sets, rows))] * in_prefix
        repeated_offsets = np.searchsorted(rows, np.arange(len(sizes) + 1))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": sizes,
                "digest_high": digest_high,
                "digest_low": digest_low,
                "least_lists": similarity.least_lists(sizes),
                "n_unlisted": sizes - similarity.list_prefix(sizes),
                "repeated": list_array(shingles[hits].view(np.int64), repeated_offsets),
                "crowding": np.bincount(rows, scan_costs, len(sizes))
                / len(distinct_rows),
            }
        )


def _deduplicate_sets(profiles: DataFrame, save: SaveFn) -> tuple[DataFrame, DataFrame]:
    """Return each document's set, and the distinct non-empty sets with their min id and count."""
    largest_set = F.max(F.struct(*_SET_KEY, *_OVERLAP_BOUND_COLUMNS)).alias("set")
    members_df = save(
        profiles.groupBy("doc_id").agg(largest_set).select("doc_id", "set.*")
    )
    grouped_by_set = members_df.where("n_shingles > 0").groupBy(
        *_SET_KEY, *_OVERLAP_BOUND_COLUMNS
    )
    return members_df, save(
        grouped_by_set.agg(
            F.min("doc_id").alias("doc_id"), F.count("*").alias("n_copies")
        )
    )


def _common_shingles(profiles: DataFrame, save: SaveFn) -> np.ndarray:
    """Return the most frequently repeated shingles, rarest first, capped before collecting."""
    counts_df = save(
        profiles.select(F.explode("repeated").alias("shingle"))
        .groupBy("shingle")
        .count()
    )
    frequency_bin = F.floor(F.log2("count"))
    min_bin, cumulative_count = 64, 0
    for bin_id, n_shingles in sorted(
        counts_df.groupBy(frequency_bin).count().collect(), reverse=True
    ):
        cumulative_count += n_shingles
        if cumulative_count <= _MAX_COMMON_SHINGLES:
            min_bin = bin_id
    common_shingles = counts_df.where(frequency_bin >= min_bin).toArrow()
    return common_shingles.sort_by([("count", "ascending"), ("shingle", "ascending")])[
        "shingle"
    ].to_numpy()


def _plan_keys(
    profiles: DataFrame, similarity: Similarity, block_sets: int
) -> tuple[int, int]:
    """Return the lowest-cost boundary between small and large sets, and the estimated key count."""
    capped_size = F.least("n_shingles", F.lit(MAX_SMALL_SET_SIZE + 1))
    size_stats_df = profiles.groupBy(capped_size).agg(
        F.count("*"), F.sum("crowding"), F.sum("n_shingles")
    )
    totals = np.zeros((MAX_SMALL_SET_SIZE + 2, 3))
    for set_size, *sums in size_stats_df.collect():
        totals[set_size] = sums
    n_sets, crowding, n_shingles = totals.T
    # Posting lists are scanned per block, not per set.
    costs = SizeCosts(
        n_sets[:-1].astype(np.int64), crowding[:-1] * n_sets.sum() / block_sets
    )
    return costs.cheapest_boundary(similarity), int(
        similarity.list_prefix(n_shingles.sum())
    )


def _shared_posting_lists(
    texts_df: DataFrame,
    similarity: Similarity,
    size_boundary: int,
    common_shingles: np.ndarray,
    n_keys: int,
) -> DataFrame:
    """Return ``lists``, total ``weight`` and ``family`` for each set with shared signature keys."""
    shingle_order_broadcast = texts_df.sparkSession.sparkContext.broadcast(
        pd.Index(common_shingles)
    )

    def extract_signatures(batch: pa.RecordBatch) -> Occurrences:
        sets = ShingleSets.of_texts(batch["text"], similarity.words)
        keys, rows = compute_signature_keys(
            sets, similarity, size_boundary, shingle_order_broadcast.value
        )
        return Occurrences.of(keys, batch["doc_id"].to_numpy()[rows], keys & SUBSET_BIT)

    required_columns = ["company", "count", "owner", "place", "first_owner"]
    return summarise_shared_keys(
        texts_df,
        extract_signatures,
        n_keys,
        required_columns,
        _merge_posting_lists,
        _LISTS_SCHEMA,
    )


def _merge_posting_lists(*columns: np.ndarray) -> pa.RecordBatch:
    """Merge posting lists with identical members, weighting each by the number of lists merged.

    A shared subset is weighted high enough to meet any overlap threshold. A set's family id is the
    first member of its longest posting list.
    """
    order = np.lexsort(columns[:3])
    list_ids, list_sizes, doc_ids, is_subset, first_doc_ids = (
        column[order] for column in columns
    )
    list_offsets = run_offsets(run_start_mask(doc_ids, list_ids))
    weights = row_sums(np.where(is_subset, _SUBSET_WEIGHT, 1), list_offsets)
    list_starts = list_offsets[:-1]
    set_offsets = run_offsets(run_start_mask(doc_ids[list_starts]))
    longest_list_rows = list_starts[
        np.lexsort(
            (first_doc_ids[list_starts], -list_sizes[list_starts], doc_ids[list_starts])
        )[set_offsets[:-1]]
    ]
    posting_lists = pa.StructArray.from_arrays(
        [list_ids[list_starts], weights], ["list", "weight"]
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids[longest_list_rows],
            "family": first_doc_ids[longest_list_rows],
            "weight": row_sums(weights, set_offsets),
            "lists": list_array(posting_lists, set_offsets),
        }
    )


def _build_set_results(
    sets_df: DataFrame, links_df: DataFrame, roots_df: DataFrame
) -> DataFrame:
    link_counts_df = links_df.groupBy("doc_id").agg(F.sum("n_links").alias("n_near"))
    joined_df = sets_df.join(link_counts_df, "doc_id", "left").join(
        roots_df.toDF("doc_id", "root"), "doc_id", "left"
    )
    n_links = F.coalesce("n_near", F.lit(0)) + F.col("n_copies") - 1
    return joined_df.select(
        *_SET_KEY, F.coalesce("root", "doc_id").alias("root"), n_links.alias("n_links")
    )


def _build_document_results(
    members_df: DataFrame, set_results_df: DataFrame
) -> DataFrame:
    return members_df.join(set_results_df, _SET_KEY, "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("root", "doc_id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )
