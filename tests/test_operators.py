"""Tests comparing the skew-safe operators' small- and large-input plans with pure Python."""

import random
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from fjordtally.operators.chains import resolve_chains
from fjordtally.operators.grid import fill_gaps
from fjordtally.operators.groups import with_group_aggregates
from fjordtally.operators.lookup import Lookup, join_lookup
from fjordtally.operators.median import exact_median
from fjordtally.operators.ranking import number_rows, with_running_total
from fjordtally.operators.skew import HotKeys, repartition_for_write
from fjordtally.settings import BROADCAST_BYTES
from tests.builders import session_settings

_RNG = random.Random(3)
KEYS = ["hot"] * 12 + [None] * 4 + ["", "a", "b"]
ROWS = [
    (_RNG.choice(KEYS), row_id, float(_RNG.randrange(-40, 40))) for row_id in range(300)
]
ROWS += [("single", 300, 1.5), ("pair", 301, 1.0), ("pair", 302, 2.0)]


@pytest.fixture
def rows(spark):
    return spark.createDataFrame(ROWS, "key string, id long, amount double")


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame where key 0 has a third of the rows and other keys are unique."""
    return spark.range(60_000, numPartitions=12).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "id"
    )


def group_by_key() -> dict:
    groups = defaultdict(list)
    for key, row_id, amount in ROWS:
        groups[key].append((row_id, amount))
    return groups


def max_hot_key_share(df) -> float:
    partition_counts = (
        df.groupBy(F.spark_partition_id()).agg(F.count_if(F.col("key") == 0)).collect()
    )
    return max(count for _, count in partition_counts) / sum(
        count for _, count in partition_counts
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_is_null_safe_and_loses_no_rows(spark, rows, either_size, how):
    notes = {"hot": "h", None: "n", "pair": "p", "absent": "x"}
    lookup_df = spark.createDataFrame(notes.items(), "key string, note string")
    expected = {
        "inner": [(*row, notes[row[0]]) for row in ROWS if row[0] in notes],
        "left": [(*row, notes.get(row[0])) for row in ROWS],
        "left_semi": [row for row in ROWS if row[0] in notes],
        "left_anti": [row for row in ROWS if row[0] not in notes],
    }
    assert Counter(join_lookup(rows, lookup_df, ["key"], how).collect()) == Counter(
        expected[how]
    )


def test_broadcast_threshold_uses_bytes_not_row_count(spark):
    with session_settings(spark, {BROADCAST_BYTES.key: "10000"}):
        assert Lookup(spark.range(100)).fits_broadcast
        assert not Lookup(
            spark.range(2).selectExpr("repeat('x', 6000) AS text")
        ).fits_broadcast


def test_only_high_frequency_keys_are_detected_as_hot(lopsided):
    assert lopsided.where(HotKeys(lopsided, ["key"]).is_hot()).count() == 20_000
    assert not HotKeys(lopsided, ["id"])


def test_high_frequency_keys_are_not_hot_with_enough_keys_per_core(spark):
    assert not HotKeys(spark.range(4_000_000).selectExpr("id % 100 AS key"), ["key"])


def test_shuffle_join_distributes_hot_key_across_partitions(
    spark, lopsided, nothing_is_small
):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        joined_df = join_lookup(lopsided, lopsided.select("key").distinct(), ["key"])
        assert max_hot_key_share(joined_df) < 0.4


def test_group_aggregates_keep_hot_key_distributed_across_partitions(lopsided):
    result_df = with_group_aggregates(lopsided, ["key"], {"size": F.count("*")})
    assert max_hot_key_share(result_df.where("size IN (1, 20000)")) < 0.4


def test_repartition_for_write_splits_only_hot_keys(spark, lopsided):
    skewed_df = lopsided.withColumn("key", F.col("key") % 99)
    settings = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        partitioned_rows = (
            repartition_for_write(skewed_df, ["key"])
            .withColumn("task", F.spark_partition_id())
            .collect()
        )
    partitions_per_key = Counter(
        key for key, _ in {(row.key, row.task) for row in partitioned_rows}
    )
    assert len(partitioned_rows) == 60_000
    assert partitions_per_key.pop(0) >= 4
    assert set(partitions_per_key.values()) == {1}


def test_group_aggregates_are_added_to_every_row(rows, either_size):
    result_df = with_group_aggregates(
        rows, ["key"], {"size": F.count("*"), "last": F.max("id")}
    )
    groups = group_by_key()
    expected = [(*row, len(groups[row[0]]), max(groups[row[0]])[0]) for row in ROWS]
    assert Counter(result_df.collect()) == Counter(expected)


def test_rows_are_numbered_across_partitions(rows, nothing_is_small):
    numbered_df = number_rows(rows.orderBy(F.desc("amount"), "id"), "place")
    sorted_rows = sorted(ROWS, key=lambda row: (-row[2], row[1]))
    assert set(numbered_df.collect()) == {
        (*row, row_number) for row_number, row in enumerate(sorted_rows, 1)
    }


def test_running_total_accumulates_per_group_across_partitions(rows, either_size):
    result_df = with_running_total(rows, ["key"], ["id"], F.col("id"), "so_far")
    groups = group_by_key()
    expected = {
        (*row, sum(row_id for row_id, _ in groups[row[0]] if row_id <= row[1]))
        for row in ROWS
    }
    assert Counter(result_df.collect()) == Counter(expected)


def test_median_handles_small_tied_and_even_sized_groups(rows, either_size):
    expected = {
        key: statistics.median(x for _, x in group)
        for key, group in group_by_key().items()
    }
    assert dict(exact_median(rows, ["key"], "amount", "median").collect()) == expected


def test_median_is_exact_for_groups_far_larger_than_the_sketch(spark, either_size):
    values_df = spark.range(100_001, numPartitions=5).selectExpr(
        "id % 2 AS key", "sqrt(id) AS x"
    )
    expected = dict(values_df.groupBy("key").agg(F.median("x")).collect())
    actual = dict(exact_median(values_df, ["key"], "x", "median").collect())
    assert actual == pytest.approx(expected, rel=1e-15)


@pytest.mark.parametrize("seed", range(3))
def test_chains_resolve_to_terminal_nodes_and_exclude_cycles(spark, seed):
    rng = random.Random(seed)
    edges = {node: node + 1 for node in range(100, 100 + rng.randrange(5, 40))}
    edges |= {node: rng.randrange(33) for node in range(30)} | {
        50: 50,
        51: 52,
        52: 51,
        53: 52,
    }
    expected = {}
    for source in edges:
        path = [source]
        while path[-1] in edges and len(path) <= len(edges):
            path.append(edges[path[-1]])
        if path[-1] not in edges:
            expected[source] = path[-1]
    resolved_df = resolve_chains(
        spark.createDataFrame(edges.items(), "source int, target int")
    )
    assert dict(resolved_df.collect()) == expected


def test_gaps_are_filled_only_at_observed_steps(spark):
    series_df = spark.createDataFrame(
        [("a", 1, 5.0), ("b", 4, 7.0)], "key string, step int, x double"
    )
    filled_rows = sorted(fill_gaps(series_df, "key", "step", {"x": 0.0}).collect())
    assert filled_rows == [("a", 1, 5.0), ("a", 4, 0.0), ("b", 1, 0.0), ("b", 4, 7.0)]
