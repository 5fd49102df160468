"""Estimate a typical fuel rate per ship class that is robust to outliers.

The rate minimises the pseudo-Huber loss, the sum of sqrt(s^2 + (x - f)^2) over a class's rates x.
Optimising directly on the facts would cost one scan per iteration. Instead, one scan aggregates the
rows into bins that are narrow near an initial estimate and widen with distance. Each bin's first
three moments define a two-point Gaussian quadrature rule that approximates its rows. The loss is
smooth enough for this to be accurate to about ten digits.
"""

import math
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fjordtally.functions.measures import all_positive, fuel_rate
from fjordtally.operators.lookup import join_lookup
from fjordtally.session import checkpoint_with_metrics, get_core_count

SMOOTHING_GRAMS = 10.0
SHIP_CLASS_KEYS = ("vessel_type", "gt_group")

# Bins per natural-log unit of distance. The full double range needs under 100,000 bins per class.
_BINS_PER_LOG_UNIT = 64
_MAX_ITERATIONS = 50
_FIT_SCHEMA = (
    "vessel_type string, gt_group string, n_rows long, rate double, resolved boolean"
)


def fit_fuel_rates(facts: DataFrame) -> DataFrame:
    """Fit a robust ``grams_per_kwh`` per ship class to its ``n_rows`` rows with fuel and energy."""
    rates = facts.where(all_positive("sum_fuel", "sum_kwh")).select(
        *SHIP_CLASS_KEYS, fuel_rate().alias("x")
    )
    estimates = rates.groupBy(*SHIP_CLASS_KEYS).agg(
        F.percentile_approx("x", 0.5, 100).alias("guess")
    )
    converged_fits = []
    # Another pass is needed only if a fitted rate falls in wide bins, far from the last estimate.
    for _ in range(_MAX_ITERATIONS):
        bins = _compute_bin_moments(
            join_lookup(rates, estimates, SHIP_CLASS_KEYS), SHIP_CLASS_KEYS
        )
        by_class = bins.repartition(
            get_core_count(facts.sparkSession), *SHIP_CLASS_KEYS
        ).groupBy(*SHIP_CLASS_KEYS)
        fits, metrics = checkpoint_with_metrics(
            by_class.applyInPandas(_fit_class, _FIT_SCHEMA),
            n_open=F.count_if(~F.col("resolved")),
        )
        converged_fits.append(fits.where("resolved"))
        if not metrics["n_open"]:
            fitted = reduce(DataFrame.union, converged_fits)
            return fitted.selectExpr(
                *SHIP_CLASS_KEYS, "n_rows", "rate AS grams_per_kwh"
            )
        estimates = fits.where("NOT resolved").selectExpr(
            *SHIP_CLASS_KEYS, "rate AS guess"
        )
    raise RuntimeError(f"The fuel rates did not settle in {_MAX_ITERATIONS} passes.")


def _compute_bin_moments(rates: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    bin_index = F.expr(
        f"floor(asinh((x - guess) / {SMOOTHING_GRAMS}D) * {_BINS_PER_LOG_UNIT})"
    )
    return rates.groupBy(*group_cols, bin_index.alias("bin")).agg(
        F.count("*").alias("n"),
        F.min("x").alias("low"),
        F.max("x").alias("high"),
        F.avg("x").alias("centre"),
        F.stddev_pop("x").alias("spread"),
        F.expr("nanvl(coalesce(skewness(x), 0), 0)").alias("skewness"),
    )


def _fit_class(key: tuple, bins: pd.DataFrame) -> pd.DataFrame:
    n, mean, std = (bins[name].to_numpy(float) for name in ("n", "centre", "spread"))
    half_skew = bins["skewness"].to_numpy() / 2
    radius = np.hypot(1, half_skew)
    points = np.concatenate(
        [mean + std * (half_skew - radius), mean + std * (half_skew + radius)]
    )
    lower_weights = n * (1 + half_skew / radius) / 2
    weights = np.concatenate([lower_weights, n - lower_weights])

    low, high = bins["low"].min(), bins["high"].max()
    while low < (mid := low + (high - low) / 2) < high:
        low, high = (
            (mid, high) if _loss_derivative(mid, points, weights) < 0 else (low, mid)
        )
    converged = np.all(
        std * _BINS_PER_LOG_UNIT <= np.hypot(SMOOTHING_GRAMS, mean - high)
    )
    return pd.DataFrame([(*key, bins["n"].sum(), high, converged)])


def _loss_derivative(rate: float, points: np.ndarray, weights: np.ndarray) -> float:
    """Compute the loss derivative as the sum of signed weights minus a smoothing correction.

    This form avoids catastrophic cancellation between distant points on opposite sides.
    """
    residuals = rate - points
    signed_weights = weights * np.sign(residuals)
    norms = np.hypot(SMOOTHING_GRAMS, residuals)
    corrections = (
        SMOOTHING_GRAMS / norms * SMOOTHING_GRAMS / (norms + np.abs(residuals))
    )
    return math.fsum(signed_weights) - signed_weights @ corrections
