"""Estimation of the CH4 and N2O global warming potentials each model version used for CO2e.

Normalised by its CO2e, an inlier lies on the plane ``a * ch4 + b * n2o = 1 - co2``. The fit uses
RANSAC (Fischler and Bolles 1981): planes through random pairs of rows are scored on all rows, and
the best is refitted to nearby rows until the inlier count stops improving. Every step is an
aggregation over all rows, so an outlier affects only its own contribution to the score.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fjordtally.functions.measures import all_positive
from fjordtally.operators.lookup import join_lookup
from fjordtally.session import checkpoint_with_metrics

TOLERANCE = 1e-4

_N_TRIALS = 16
_PLANE_COLUMNS = ["version", "ch4_factor", "n2o_factor"]
_RESIDUAL = "(sum_co2e - (sum_co2 + ch4_factor * sum_ch4 + n2o_factor * sum_n2o))"
# Refit weights by residual, in multiples of the tolerance. Wide bands recover rows that a rough
# fit excluded. High powers approximate a minimax fit, which retains borderline inliers.
_WEIGHTS = (
    *(f"IF(miss <= {band}, 1, 0)" for band in (1, 3, 30)),
    *(f"IF(miss <= 1.5, pow(miss, {power}), 0)" for power in (6, 30)),
)
_STEP_LENGTHS = (1.0, 1 / 6, 1 / 30)
# Keeps the normal equations non-singular when all rows have the same mix of gases.
_RIDGE = 1 + 1e-9


def fit_warming_factors(facts_df: DataFrame) -> DataFrame:
    """Fit ``ch4_factor`` and ``n2o_factor`` per version, and report the share of inliers."""
    gas_cols = ["sum_co2", "sum_ch4", "sum_n2o", "sum_co2e"]
    emissions_df = facts_df.select("version", *gas_cols).where(
        F.isnotnull("version") & all_positive(*gas_cols)
    )
    planes_df = _sample_candidate_planes(emissions_df, gas_cols)
    n_inliers = -1
    while True:
        best_df, metrics = checkpoint_with_metrics(
            _select_best_planes(planes_df, emissions_df), n=F.sum("n_explained")
        )
        if (metrics["n"] or 0) <= n_inliers:
            inlier_share = (F.col("n_explained") / F.col("n_rows")).alias(
                "explained_share"
            )
            return best_df.select(
                "version", "n_rows", "ch4_factor", "n2o_factor", inlier_share
            )
        best_df = best_df.select(_PLANE_COLUMNS)
        n_inliers = metrics["n"] or 0
        joined_df = join_lookup(emissions_df, best_df, ["version"])
        planes_df = best_df.union(_refit_planes(joined_df, _WEIGHTS, _STEP_LENGTHS))


def _sample_candidate_planes(df: DataFrame, gas_cols: list[str]) -> DataFrame:
    """Bucket each version's rows at random, sample one per bucket, and fit a plane per pair."""
    bucketed_df = df.withColumns(
        {"heap": F.floor(F.rand(1) * 2 * _N_TRIALS), "draw": F.rand(1 << 20)}
    )
    sampled_df = bucketed_df.groupBy("version", "heap").agg(
        *(F.min_by(gas, "draw").alias(gas) for gas in gas_cols)
    )
    trials_df = sampled_df.selectExpr(
        "*", "heap div 2 AS trial", "0D AS ch4_factor", "0D AS n2o_factor"
    )
    return _refit_planes(trials_df, ("1",), (1.0,), "trial")


def _with_residuals(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*",
        "sum_ch4 / sum_co2e AS x",
        "sum_n2o / sum_co2e AS y",
        f"{_RESIDUAL} / sum_co2e AS r",
        f"abs(r) / {TOLERANCE}D AS miss",
    )


def _select_best_planes(planes_df: DataFrame, emissions_df: DataFrame) -> DataFrame:
    """Select the plane with most inliers per version, breaking ties by truncated squared error."""
    residuals_df = _with_residuals(
        join_lookup(emissions_df, planes_df.distinct(), ["version"])
    )
    scores_df = residuals_df.groupBy(_PLANE_COLUMNS).agg(
        F.expr(f"count_if(abs({_RESIDUAL}) <= {TOLERANCE}D * sum_co2e) AS n_explained"),
        F.expr("-sum(least(miss * miss, 4)) AS closeness"),
        F.count("*").alias("n_rows"),
    )
    sort_key = F.struct(
        "n_explained", "closeness", "ch4_factor", "n2o_factor", "n_rows"
    )
    return (
        scores_df.groupBy("version")
        .agg(F.max(sort_key).alias("best"))
        .select("version", "best.*")
    )


def _refit_planes(
    df: DataFrame, weights: tuple, step_lengths: tuple, *keys: str
) -> DataFrame:
    """Generate candidates by stepping from each plane towards its weighted least-squares fits."""

    def solve_correction(weight: str) -> Column:
        xx, xy, yy, xr, yr = (
            F.expr(f"sum({weight} * {a} * {b})")
            for a, b in ("xx", "xy", "yy", "xr", "yr")
        )
        xx, yy = xx * _RIDGE, yy * _RIDGE
        numerators = {"ch4": yy * xr - xy * yr, "n2o": xx * yr - xy * xr}
        return F.struct(
            *(
                F.try_divide(numerator, xx * yy - xy * xy).alias(gas)
                for gas, numerator in numerators.items()
            )
        )

    corrections = F.array(*map(solve_correction, weights)).alias("corrections")
    fits_df = _with_residuals(df).groupBy(*_PLANE_COLUMNS, *keys).agg(corrections)
    updates_df = fits_df.select(*_PLANE_COLUMNS, F.inline("corrections")).withColumn(
        "step", F.explode(F.lit(list(step_lengths)))
    )
    return updates_df.fillna(0.0, ["ch4", "n2o"]).selectExpr(
        "version",
        *(f"{gas}_factor + step * {gas} AS {gas}_factor" for gas in ("ch4", "n2o")),
    )
