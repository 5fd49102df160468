"""Anomaly ranking of new report rows, based on the ratios between their measures.

Absolute values vary widely, but ratios are stable: power, speed, fuel rate and emission factors.
From the facts, the model fits a baseline per peer group: the distribution of each log ratio, and
how often the ratio is zero or infinite. A row's score is the largest deviation among its ratios,
in standard deviations. Small or unseen peer groups fall back to the global baseline.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fjordtally.functions.cells import row_hash
from fjordtally.functions.measures import (
    GRAMS_PER_TONNE,
    KG_PER_TONNE,
    SECONDS_PER_HOUR,
)
from fjordtally.operators.lookup import Lookup
from fjordtally.operators.ranking import number_rows
from fjordtally.schema import AIR_POLLUTANTS
from fjordtally.session import checkpoint


class RatioCheck(NamedTuple):
    """The ratio ``factor * above / below``, compared among rows of the same ``peers`` class."""

    name: str
    factor: float
    above: str
    below: str
    peers: str

    def kind(self) -> str:
        """Return SQL that classifies the ratio as negative, regular, zero or infinite.

        The result is null for 0/0, or if an operand is null and the other is not negative.
        """
        numerator, denominator = self.above, self.below
        return f"""
            CASE WHEN {numerator} < 0 OR {denominator} < 0 THEN {_NEGATIVE}
                 WHEN {numerator} > 0 AND {denominator} > 0 THEN {_REGULAR}
                 WHEN {numerator} = 0 AND {denominator} > 0 THEN {_ZERO}
                 WHEN {numerator} > 0 AND {denominator} = 0 THEN {_ENDLESS} END"""

    def observed(self) -> str:
        """Return SQL that computes the ratio."""
        return f"try_divide({self.factor}D * {self.above}, {self.below})"


PEER_CLASSES = {"operation": ("phase", "gt_group"), "fleet": ("vessel_type",)}
RATIO_CHECKS = (
    RatioCheck("power_kw", SECONDS_PER_HOUR, "sum_kwh", "sum_seconds", "operation"),
    RatioCheck(
        "speed_kmh", SECONDS_PER_HOUR, "distance_kilometers", "sum_seconds", "operation"
    ),
    RatioCheck(
        "fuel_grams_per_kwh", GRAMS_PER_TONNE, "sum_fuel", "sum_kwh", "operation"
    ),
    *(
        RatioCheck(
            f"{name}_kg_per_tonne_fuel",
            KG_PER_TONNE,
            f"sum_{name}",
            "sum_fuel",
            "fleet",
        )
        for name in ("co2", "co2e", "ch4", "n2o", *AIR_POLLUTANTS)
    ),
)
MIN_CLASS_ROWS = 100
NEGATIVE_SCORE = 100.0

_BINS_PER_LOG_UNIT = 20
_MIN_LOG_SPREAD = 0.1
# Spread is estimated from the 1% tails, 2.33 standard deviations out in a normal distribution.
# That is wide enough to cover subpopulations such as gas-fuelled ships, yet ignores rare errors.
_TAIL, _TAIL_SIGMAS = 0.01, 2.33
_REGULAR, _ZERO, _ENDLESS, _NEGATIVE = range(4)


def rank_implausible(report_df: DataFrame, facts_df: DataFrame) -> DataFrame:
    """Return each row's ``score``, rank (``place``, highest score first) and worst ``relation``.

    ``observed`` is that ratio's value in the row and ``usual`` is its peer group median. Ties
    between ratios go to the first in ``RATIO_CHECKS``. Rows are scored within their partitions
    and are shuffled only for the ranking.
    """
    baseline_map = F.map_from_entries(F.collect_list(F.struct("relation", "norm")))
    baselines = Lookup(
        _fit_baselines(facts_df).groupBy("peers").agg(baseline_map.alias("norms"))
    )
    peer_keys = {**_peer_hashes(), "overall": F.lit(None).cast("long")}
    for name, peer_key in peer_keys.items():
        peer_lookup = baselines.select("peers", F.col("norms").alias(name))
        report_df = peer_lookup.join(
            report_df.withColumn("peers", peer_key), ["peers"], "left"
        )
    ratios = F.array(*map(_ratio_with_baseline, range(len(RATIO_CHECKS)), RATIO_CHECKS))
    worst = F.array_max(F.transform(ratios, _score_ratio)).alias("worst")
    # Checkpoint, since sorting samples its input first and would otherwise score every row twice.
    worst_df = checkpoint(report_df.select("file_id", "row_no", worst)).select(
        "*", "worst.*"
    )
    has_score = F.col("score").isNotNull()
    scored_df = worst_df.select(
        "file_id",
        "row_no",
        F.coalesce("score", F.lit(0.0)).alias("score"),
        *(
            F.when(has_score, worst_df[name]).alias(name)
            for name in ("relation", "observed", "usual")
        ),
    )
    return number_rows(scored_df.orderBy(F.desc("score"), "file_id", "row_no"), "place")


def _peer_hashes() -> dict[str, Column]:
    return {name: row_hash(columns) for name, columns in PEER_CLASSES.items()}


def _compute_ratios(facts_df: DataFrame) -> DataFrame:
    """Unpivot the facts into one row per fact and ratio check."""
    stack_args = ", ".join(
        f"{index}, {check.peers}, {check.kind()}, {check.observed()}"
        for index, check in enumerate(RATIO_CHECKS)
    )
    stack_sql = (
        f"stack({len(RATIO_CHECKS)}, {stack_args}) AS (relation, peers, kind, observed)"
    )
    return facts_df.withColumns(_peer_hashes()).selectExpr(stack_sql)


def _fit_baselines(facts_df: DataFrame) -> DataFrame:
    """Fit each ratio's baseline (``norm``) per peer group, plus a global one with null ``peers``.

    The facts are aggregated into histograms, from which all quantiles are computed.
    """
    log_bin = F.rint(F.ln("observed") * _BINS_PER_LOG_UNIT).alias("bin")
    histograms_df = (
        _compute_ratios(facts_df).groupBy("relation", "peers", "kind", log_bin).count()
    )
    log_quantiles = F.percentile(
        F.col("bin") / _BINS_PER_LOG_UNIT, [_TAIL, 0.5, 1 - _TAIL], F.col("count")
    )

    def estimate_spread(tail: Column) -> Column:
        return F.greatest(
            F.abs(tail - log_quantiles[1]) / _TAIL_SIGMAS, F.lit(_MIN_LOG_SPREAD)
        )

    def score_rarity(kind: int) -> Column:
        """Return the z-score where normal density, relative to its peak, is this kind's share."""
        n_rows = F.sum(F.when(F.col("kind") == kind, F.col("count")).otherwise(0))
        return F.sqrt(-2 * F.ln((n_rows + 0.5) / (F.sum("count") + 1)))

    baseline = F.struct(
        log_quantiles[1].alias("centre"),
        estimate_spread(log_quantiles[0]).alias("spread_below"),
        estimate_spread(log_quantiles[2]).alias("spread_above"),
        F.array(*map(score_rarity, (_REGULAR, _ZERO, _ENDLESS))).alias("rarities"),
    )
    return (
        histograms_df.where(F.col("kind") != _NEGATIVE)
        .groupingSets([["relation", "peers"], ["relation"]], "relation", "peers")
        .agg(F.sum("count").alias("n_rows"), baseline.alias("norm"))
        .where(f"n_rows >= {MIN_CLASS_ROWS} OR peers IS NULL")
    )


def _ratio_with_baseline(number: int, relation: RatioCheck) -> Column:
    return F.expr(
        f"""struct({number} AS number, '{relation.name}' AS relation, {relation.kind()} AS kind,
                   {relation.observed()} AS observed,
                   coalesce({relation.peers}[{number}], overall[{number}]) AS norm)"""
    )


def _score_ratio(ratio: Column) -> Column:
    """Return a struct of the ratio's score, a tie-breaker and the fields that explain the score."""
    baseline, kind = ratio["norm"], ratio["kind"]
    offset = F.ln(ratio["observed"]) - baseline["centre"]
    deviation = F.greatest(
        offset / baseline["spread_above"],
        -offset / baseline["spread_below"],
        F.get(baseline["rarities"], kind),
    )
    return F.struct(
        F.when(kind == _NEGATIVE, NEGATIVE_SCORE).otherwise(deviation).alias("score"),
        (-ratio["number"]).alias("precedence"),
        ratio["relation"].alias("relation"),
        ratio["observed"].alias("observed"),
        F.exp(baseline["centre"]).alias("usual"),
    )
