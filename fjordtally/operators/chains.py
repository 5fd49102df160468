"""Resolution of successor chains to their terminal nodes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fjordtally.session import checkpoint_with_metrics


def resolve_chains(edges_df: DataFrame) -> DataFrame:
    """Map each ``source`` to the ``target`` at the end of its chain.

    ``edges_df`` holds one ``target`` per ``source``. Pointer jumping doubles the path length on
    each iteration, so a chain of n edges takes about log2(n) iterations. Once an iteration resolves
    nothing new, the remaining sources lead into a cycle and are dropped.
    """
    paths_df = edges_df.select("source", "target", F.lit(False).alias("ended"))
    n_resolved = 0
    while True:
        next_hop_df = paths_df.toDF("via", "next_target", "next_ended")
        extended_df = paths_df.join(
            next_hop_df, F.col("target") == F.col("via"), "left"
        ).select(
            "source",
            F.coalesce("next_target", "target").alias("target"),
            F.coalesce("next_ended", F.lit(True)).alias("ended"),
        )
        paths_df, metrics = checkpoint_with_metrics(
            extended_df, ended=F.count_if("ended"), all=F.count("*")
        )
        if metrics["ended"] in (n_resolved, metrics["all"]):
            return paths_df.where("ended").drop("ended")
        n_resolved = metrics["ended"]
