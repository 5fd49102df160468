"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fjordtally.llm.workspace import SaveFn


def component_roots(input_edges: DataFrame, save: SaveFn) -> DataFrame:
    """Map each ``node`` to the smallest node of its component, ``root``. Root nodes are omitted.

    ``input_edges`` has two node id columns. Neighbours are aggregated to their minimum, never
    collected, so node degree is unbounded. A path of n nodes converges in about log n iterations.
    """
    endpoint_columns = input_edges.columns
    edges = input_edges.select(
        F.greatest(*endpoint_columns).alias("node"),
        F.least(*endpoint_columns).alias("root"),
    )
    edges = edges.where("node != root")
    while True:
        # Small star: connect each node and its smaller neighbours to the smallest of them.
        min_neighbours = save(_min_neighbours(edges))
        propagated_edges = (
            edges.join(min_neighbours, "node")
            .where("root != lowest")
            .select("root", "lowest")
        )
        edges = min_neighbours.union(propagated_edges).toDF("node", "root")
        # Large star: connect each node's larger neighbours to its smallest neighbour.
        root_min_neighbours = save(_min_neighbours(edges)).withColumnRenamed(
            "node", "root"
        )
        joined_edges = edges.join(root_min_neighbours, "root", "left")
        edges = save(
            joined_edges.select("node", F.coalesce("lowest", "root").alias("root"))
        )
        if _is_star_forest(edges):
            return edges.distinct()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has exactly one root, treating each root as its own root."""
    root_assignments = edges.union(edges.select("root", "root"))
    conflict_flags = root_assignments.groupBy("node").agg(
        (F.min("root") != F.max("root")).alias("torn")
    )
    return conflict_flags.where("torn").count() == 0
