"""Cluster municipalities into peer groups with a similar mix of ship traffic, using k-means.

Regardless of input size, the facts aggregate to one short profile per municipality. MLlib's k-means
runs on the profiles concurrently with several seeds, and the best result is kept to guard against
poor local optima.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fjordtally.functions.quoting import double_literal, sql_string_array
from fjordtally.session import checkpoint, run_concurrently

_MAX_ITERATIONS = 300
_INIT_STEPS = 4


@dataclass(frozen=True)
class PeerGroups:
    """Each municipality's group and distance to its centroid, and each centroid's vessel mix."""

    members: DataFrame
    centres: DataFrame


def group_municipalities(
    facts: DataFrame, n_groups: int = 5, n_starts: int = 16
) -> PeerGroups:
    """Cluster municipalities by each vessel type's share of their energy demand.

    If there are fewer distinct profiles than ``n_groups``, each forms its own group.
    """
    profiles, vessel_types = _build_profiles(facts)
    centroids = (
        _fit_best_centroids(profiles, n_groups, n_starts) if vessel_types else []
    )

    centroids_sql = f"CAST({double_literal(sorted(centroids))} AS ARRAY<ARRAY<DOUBLE>>)"
    nearest_sql = f"""
        array_min(transform({centroids_sql}, (centre, number) -> struct(
            sqrt(aggregate(zip_with(profile, centre, (a, b) -> a - b), 0D, (sum, d) -> sum + d * d))
                AS distance,
            number AS peer_group)))"""
    members = profiles.withColumn(
        "nearest", F.explode(F.array(F.expr(nearest_sql)))
    ).select("municipality_name", "sum_kwh", "nearest.peer_group", "nearest.distance")
    centroid_shares = (
        facts.sparkSession.sql(
            f"SELECT posexplode({centroids_sql}) AS (peer_group, share)"
        )
        .withColumn("vessel_type", F.expr(sql_string_array(vessel_types)))
        .select("peer_group", F.inline(F.arrays_zip("vessel_type", "share")))
    )
    return PeerGroups(members, centroid_shares)


def _build_profiles(facts: DataFrame) -> tuple[DataFrame, list[str]]:
    """Return ``sum_kwh`` and ``profile`` per municipality, and vessel types in profile order."""
    vessel_mix = checkpoint(
        facts.where(
            "municipality_name IS NOT NULL AND vessel_type IS NOT NULL AND sum_kwh > 0"
        )
        .groupBy("municipality_name", "vessel_type")
        .agg(F.sum("sum_kwh").alias("kwh"))
        .groupBy("municipality_name")
        .agg(
            F.sum("kwh").alias("sum_kwh"),
            F.map_from_entries(F.collect_list(F.struct("vessel_type", "kwh"))).alias(
                "mix"
            ),
        )
    )
    distinct_types = vessel_mix.select(F.explode(F.map_keys("mix"))).distinct()
    vessel_types = sorted(row[0] for row in distinct_types.collect())
    shares_sql = f"transform({sql_string_array(vessel_types)}, kind -> coalesce(mix[kind], 0) / sum_kwh)"
    return vessel_mix.withColumn("profile", F.expr(shares_sql)), vessel_types


def _fit_best_centroids(
    profiles: DataFrame, n_groups: int, n_starts: int
) -> list[list[float]]:
    """Return the centroids of the best run: most non-empty clusters, then lowest squared error."""
    vectors = profiles.select(array_to_vector(F.col("profile")).alias("features"))

    def fit_kmeans(seed: int) -> tuple[int, float, list[list[float]]]:
        kmeans = KMeans(
            k=n_groups, seed=seed, initSteps=_INIT_STEPS, maxIter=_MAX_ITERATIONS, tol=0
        )
        model = kmeans.fit(vectors)
        clusters = zip(model.clusterCenters(), model.summary.clusterSizes)
        centroids = [centroid.tolist() for centroid, size in clusters if size]
        return -len(centroids), model.summary.trainingCost, centroids

    fit_tasks = (partial(fit_kmeans, seed) for seed in range(n_starts))
    return min(run_concurrently(profiles.sparkSession, *fit_tasks))[2]
