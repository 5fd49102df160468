"""Exact verification of Jaccard similarity join candidates, in tasks of bounded size.

A *candidate* is a distinct shingle set. It has ``doc_id``, ``n_copies``, ``n_shingles`` (of which
``n_unlisted`` are outside its prefix), its shared inverted ``lists`` and their total ``weight``,
and a ``family`` of sets that are likely to be similar. Families are split into *blocks*, and a pair
of blocks forms a *tile*. Two sets are *linked* if they meet the similarity threshold.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fjordtally.llm.arrays import run_start_mask, row_sums, run_offsets
from fjordtally.llm.shingles import ShingleSets
from fjordtally.llm.signatures import Similarity
from fjordtally.llm.workspace import SaveFn
from fjordtally.operators.lookup import Lookup, join_lookup

SETS_PER_BLOCK = 256
# A set occupies one slot in a block per this many shingles, rounded up.
_SHINGLES_PER_PLACE = 2048


class Tiling:
    """Finds links between candidates, looking up their ``texts`` by ``doc_id``."""

    def __init__(
        self, texts: DataFrame, similarity: Similarity, block_sets: int, save: SaveFn
    ):
        self._texts, self._similarity = texts, similarity
        self._block_sets, self._save = block_sets, save

    def links(self, candidates: DataFrame, count_links: bool) -> DataFrame:
        """Return ``doc_id``, a ``root`` in its component, and partial ``n_links`` counts to sum."""
        cores = self._cores(candidates, count_links)
        percent = self._similarity.percent
        slack = F.expr(f"{100 + percent} * n_unlisted - {percent} * n_shingles")
        with_core = join_lookup(
            candidates, cores.select("doc_id", "core"), ["doc_id"], "left"
        )
        # Sets with too little overlap to link to a set of the same size go in separate families.
        is_linkable = self._may_link("weight", "n_shingles", "leeway")
        family = F.coalesce("core", F.xxhash64("family", is_linkable))
        sliced = self._sliced(
            with_core.withColumn("leeway", slack).withColumn("family", family)
        )
        verified = self._compare(self._save(self._scan_lists(sliced)))

        totals = cores.groupBy("core").agg(
            F.expr("min(doc_id) root"), F.expr("sum(n_copies) n")
        )
        implied = join_lookup(cores, totals, ["core"]).selectExpr(
            "doc_id", "root", "n - n_copies"
        )
        return self._save(verified.union(implied))

    def _large_families(self, sets: DataFrame) -> Lookup:
        """Return the families that span multiple blocks, with their block count as ``n_slices``."""
        n_slots = F.sum(F.ceil(F.col("n_shingles") / _SHINGLES_PER_PLACE))
        sizes = sets.groupBy("family").agg(
            F.ceil(n_slots / self._block_sets).alias("n_slices")
        )
        return Lookup(sizes.where("n_slices > 1"))

    def _sliced(self, sets: DataFrame) -> DataFrame:
        sized = (
            self._large_families(sets)
            .join(sets, ["family"], "left")
            .fillna(1, "n_slices")
        )
        return sized.withColumn("slice", F.pmod(F.xxhash64("doc_id"), "n_slices"))

    def _cores(self, candidates: DataFrame, count_links: bool) -> DataFrame:
        """Return each large family's *core*: the sets that can skip comparison with each other.

        Each slice is compared only with the first, so the cost is linear in the family size.
        """
        similarity = self._similarity
        schema = "doc_id long, n_copies long, core long"
        core_mask_fn = _find_clique if count_links else _find_hub_component

        def find_core(tile: pa.Table) -> pa.Table:
            tile, sets = _deduplicate_sets(tile, similarity)
            slices = tile["slice"].to_numpy()
            trial = tile["trial"].to_numpy()
            in_core = core_mask_fn(sets, np.flatnonzero(slices == 0), similarity)
            return tile.select(["doc_id", "n_copies", "core"]).filter(
                in_core & (slices == trial)
            )

        large_families = self._large_families(candidates)
        if not large_families.n_rows:
            return candidates.select(
                "doc_id", "n_copies", F.col("family").alias("core")
            ).limit(0)
        assigned = self._save(_assign_to_large_families(candidates, large_families))
        # The set with the fewest unique shingles is most likely the original, so always sample it.
        centrality = F.expr(
            "struct(weight / (n_shingles - n_unlisted), n_copies, doc_id)"
        )
        centres = assigned.groupBy("family").agg(
            F.max(centrality)["doc_id"].alias("centre")
        )
        sliced = join_lookup(self._sliced(assigned), centres, ["family"])
        sliced = sliced.withColumn("slice", F.expr("IF(doc_id = centre, 0, slice)"))
        trial = (
            "explode(IF(slice = 0, sequence(0, n_slices - 1), array(slice))) AS trial"
        )
        members = sliced.selectExpr(
            "doc_id", "n_copies", "xxhash64(family) AS core", "slice", trial
        )
        tiles = join_lookup(self._texts, members, ["doc_id"]).groupBy("core", "trial")
        return self._save(tiles.applyInArrow(find_core, schema))

    def _scan_lists(self, sliced: DataFrame) -> DataFrame:
        """Pair each set and its ``block`` with every ``other`` block it may link to.

        A block qualifies if its family appears in enough of the set's inverted lists.
        """
        set_cols = [
            "doc_id",
            "n_copies",
            "n_shingles",
            "least_lists",
            "leeway",
            "family",
            "slice",
        ]
        postings = sliced.withColumn("list", F.explode("lists.list"))
        list_stats = postings.groupBy(
            "list", F.col("family").alias("met"), "n_slices"
        ).agg(
            F.min("n_shingles").alias("smallest"),
            F.max("leeway").alias("laxest"),
            F.max("weight").alias("heaviest"),
            F.count("*").alias("count"),
        )
        joined = sliced.select(*set_cols, "core", F.inline("lists")).join(
            self._save(list_stats), "list"
        )
        matches = joined.where("met != family OR count > 1 AND core IS NULL")
        overlaps = matches.groupBy(*set_cols, "met", "n_slices").agg(
            F.least(F.sum("weight"), F.max("heaviest")).alias("in_common"),
            F.min("smallest").alias("smallest"),
            F.max("laxest").alias("laxest"),
        )
        linkable = overlaps.where(self._may_link("in_common", "smallest", "laxest"))
        other_blocks = (
            "transform(sequence(0, n_slices - 1), slice -> xxhash64(met, slice))"
        )
        return linkable.where("in_common >= least_lists").selectExpr(
            "doc_id",
            "n_copies",
            "xxhash64(family, slice) AS block",
            f"explode({other_blocks}) AS other",
        )

    def _may_link(
        self, prefix_overlap: str, other_size: str, other_slack: str
    ) -> Column:
        """Return whether two sets share enough inverted lists for a link to be possible.

        A link requires ``(100 + percent) * overlap >= percent * (size + other size)``. Any overlap
        outside those lists must come from the unlisted shingles of the set whose prefix ends first.
        The ``leeway`` column holds a set's slack: its own terms of that inequality.
        """
        percent = self._similarity.percent
        own_bound = f"{percent} * {other_size} - leeway"
        other_bound = f"{percent} * n_shingles - {other_slack}"
        return F.expr(
            f"{100 + percent} * {prefix_overlap} >= least({own_bound}, {other_bound})"
        )

    def _compare(self, block_pairs: DataFrame) -> DataFrame:
        """Return each linked set's smallest reachable id and link count within each tile."""
        similarity = self._similarity

        def compare_tile(tile: pa.Table) -> pa.Table:
            tile, sets = _deduplicate_sets(tile, similarity)
            ids, block, other = (
                tile[name].to_numpy() for name in ("doc_id", "block", "other")
            )
            adjacency = _build_adjacency_matrix(sets, similarity) & (
                other[:, None] == block
            )
            roots = ids[_label_connected_components(adjacency)]
            n_links = adjacency @ tile["n_copies"].to_numpy()
            return pa.table({"doc_id": ids, "root": roots, "n_links": n_links}).filter(
                n_links > 0
            )

        tile_keys = {
            "low": F.least("block", "other"),
            "high": F.greatest("block", "other"),
        }
        tiles = join_lookup(self._texts, block_pairs, ["doc_id"]).withColumns(tile_keys)
        return tiles.groupBy(*tile_keys).applyInArrow(
            compare_tile, "doc_id long, root long, n_links long"
        )


def _assign_to_large_families(
    candidates: DataFrame, large_families: Lookup
) -> DataFrame:
    """Assign sets to large families by plurality vote of their inverted lists.

    Only sets that share a list with a large family are returned. This recovers near-duplicates that
    were put in a smaller family because they lack their group's first key.
    """
    members = large_families.join(candidates, ["family"]).select(
        "family", "n_slices", F.inline("lists")
    )
    top_families = members.groupBy("list").agg(
        F.max(F.struct("n_slices", "family"))["family"].alias("top")
    )
    set_cols = ["doc_id", "n_shingles", "n_copies", "weight", "n_unlisted"]
    postings = candidates.select(*set_cols, F.explode("lists.list").alias("list"))
    votes = join_lookup(postings, top_families, ["list"]).groupBy(set_cols)
    return votes.agg(F.mode("top", deterministic=True).alias("family"))


def _deduplicate_sets(
    tile: pa.Table, similarity: Similarity
) -> tuple[pa.Table, ShingleSets]:
    """Return a tile's rows and shingle sets sorted by id, keeping the largest set per id."""
    sets = ShingleSets.of_texts(tile["text"], similarity.words)
    ids = tile["doc_id"].to_numpy()
    order = np.lexsort((*sets.digests()[::-1], sets.sizes, ids))
    indices = order[run_offsets(run_start_mask(ids[order]))[1:] - 1]
    return tile.drop_columns("text").take(indices), sets.take(indices)


def _build_adjacency_matrix(sets: ShingleSets, similarity: Similarity) -> np.ndarray:
    overlaps = sets.overlaps()
    adjacency = 100 * overlaps >= similarity.percent * (
        sets.sizes[:, None] + sets.sizes - overlaps
    )
    np.fill_diagonal(adjacency, False)
    return adjacency


def _label_connected_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each row of a symmetric adjacency matrix with the lowest index in its component."""
    labels = np.arange(len(adjacency))
    while True:
        min_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        if np.array_equal(min_labels, labels):
            return labels
        labels = min_labels[min_labels]


def _find_clique(
    sets: ShingleSets, sample: np.ndarray, similarity: Similarity
) -> np.ndarray:
    """Return a mask of sets within half the distance threshold of the sample's majority shingles.

    Jaccard distance satisfies the triangle inequality, so every pair of these sets is linked.
    """
    shingles, counts = np.unique(sets.take(sample).values, return_counts=True)
    centre = shingles[2 * counts > len(sample)]
    overlaps = row_sums(np.isin(sets.values, centre).astype(np.int64), sets.offsets)
    return 200 * overlaps >= (100 + similarity.percent) * (
        sets.sizes + len(centre) - overlaps
    )


def _find_hub_component(
    sets: ShingleSets, sample: np.ndarray, similarity: Similarity
) -> np.ndarray:
    """Return a mask of sets connected to the set with the highest degree within the sample."""
    adjacency = _build_adjacency_matrix(sets, similarity)
    hub = sample[
        np.argsort(-adjacency[np.ix_(sample, sample)].sum(axis=1), kind="stable")[:1]
    ]
    labels = _label_connected_components(adjacency)
    return np.isin(labels, labels[hub])
