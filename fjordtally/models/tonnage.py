"""Tonnage group classification for traffic of unknown tonnage.

Engine power grows with a ship's size, so the model is a linear discriminant on the logarithm of
mean power. Its expected value is a sum of effects of tonnage group, phase and vessel type, and each
vessel type has its own prior over the groups. Training is a single aggregation; prediction is a
single SQL expression, with no shuffle or Python UDF.
"""

import logging
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fjordtally.functions.measures import all_positive, mean_power
from fjordtally.functions.quoting import double_literal, quoted_text
from fjordtally.operators.labels import LabelDomains
from fjordtally.schema import Release

log = logging.getLogger(__name__)

UNKNOWN_TONNAGE = "Unknown"

_FACTOR_BITS = {"gt_group": 1, "phase": 2, "vessel_type": 4}
_RIDGE_PENALTY = 0.1
_PRIOR_ROWS = 2.0
_MIN_NOISE = 0.05
_INTERQUARTILE_SIGMAS = 1.349


@dataclass(frozen=True)
class TonnageModel:
    """Fitted parameters: additive ``effects`` on log power by column and label, and log priors."""

    baseline: float
    effects: dict[str, dict[str, float]]
    noise: float
    priors: dict[str, float]
    priors_by_vessel: dict[str, list[float]]

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_group``, relying more on the prior if features are missing or unseen."""
        if not self.priors:
            return df.withColumn("predicted_group", F.lit(None).cast("string"))
        effects_sql = " - ".join(
            _lookup_sql(column, self.effects[column], 0.0)
            for column in ("phase", "vessel_type")
        )
        priors_sql = _lookup_sql(
            "vessel_type", self.priors_by_vessel, list(self.priors.values())
        )
        scores_sql = ", ".join(
            f"struct(_priors[{index}] - {self._misfit(group)}, {quoted_text(group)} AS name)"
            for index, group in enumerate(self.priors)
        )
        return (
            df.withColumn("_log_power", _log_power())
            .selectExpr(
                "*", f"_log_power - {effects_sql} AS _size", f"{priors_sql} AS _priors"
            )
            .selectExpr(
                *df.columns, f"greatest({scores_sql}, NULL).name AS predicted_group"
            )
        )

    def _misfit(self, group: str) -> str:
        """Return SQL for the negative log-likelihood of ``_size`` given a group, or 0 if null."""
        expected = double_literal(
            self.baseline + self.effects["gt_group"].get(group, 0.0)
        )
        return f"coalesce(pow((_size - {expected}) / {double_literal(self.noise)}, 2) / 2, 0)"


@dataclass(frozen=True)
class TonnagePredictions:
    """Non-training rows with ``predicted_group``, and the accuracy on those of known tonnage."""

    rows: DataFrame
    accuracy: float | None


def predict_tonnage(
    df: DataFrame,
    domains: LabelDomains,
    train_before: int,
    release: str = Release.CURRENT,
) -> TonnagePredictions:
    """Train on rows of known tonnage before the year ``train_before``, and predict for the rest."""
    flagged_df = domains.flag_unlisted(
        df, release, _FACTOR_BITS, "unlisted"
    ).withColumn(
        "known", F.expr(f"{_listed_label_sql('gt_group')} != '{UNKNOWN_TONNAGE}'")
    )
    is_training = F.expr(f"coalesce(known AND year < {train_before}, false)")
    model = _fit_model(_compute_cell_statistics(flagged_df.where(is_training)))
    predictions_df = model.predict(flagged_df.where(~is_training))
    accuracy_expr = F.avg(F.expr("CAST(gt_group = predicted_group AS INT)"))
    accuracy = predictions_df.where("known").agg(accuracy_expr).first()[0]
    log.info("Accuracy on held-out rows of known tonnage: %s", accuracy)
    return TonnagePredictions(predictions_df.drop("unlisted", "known"), accuracy)


def _log_power() -> Column:
    return F.when(all_positive("sum_kwh", "sum_seconds"), F.log(mean_power()))


def _listed_label_sql(column: str) -> str:
    return f"IF(unlisted & {_FACTOR_BITS[column]} = 0, {column}, NULL)"


def _compute_cell_statistics(training_df: DataFrame) -> pd.DataFrame:
    """Collect row counts and the median and IQR of log power per combination of factors.

    Unlisted labels count as null, so the closed domains bound the number of combinations.
    """
    cells_df = (
        training_df.withColumn("log_power", _log_power())
        .groupBy(
            *(
                F.expr(_listed_label_sql(column)).alias(column)
                for column in _FACTOR_BITS
            )
        )
        .agg(
            F.count("*").alias("n_rows"),
            F.count("log_power").alias("n_powered"),
            F.percentile_approx("log_power", [0.25, 0.5, 0.75], 200).alias("quartiles"),
        )
        .selectExpr(
            "*", "quartiles[1] AS middle", "quartiles[2] - quartiles[0] AS width"
        )
        .drop("quartiles")
    )
    return pd.DataFrame(cells_df.collect(), columns=cells_df.columns).sort_values(
        list(_FACTOR_BITS)
    )


def _fit_model(cells: pd.DataFrame) -> TonnageModel:
    shares = cells.groupby("gt_group")["n_rows"].sum().astype(float) / max(
        cells["n_rows"].sum(), 1
    )
    priors_by_vessel = {}
    for vessel_type, vessel_cells in cells.groupby("vessel_type"):
        counts = (
            vessel_cells.groupby("gt_group")["n_rows"]
            .sum()
            .add(_PRIOR_ROWS * shares, fill_value=0)
        )
        priors_by_vessel[vessel_type] = np.log(
            counts[shares.index] / counts.sum()
        ).tolist()
    baseline, effects, noise = _fit_power(cells[cells["n_powered"] > 0])
    return TonnageModel(
        baseline, effects, noise, np.log(shares).to_dict(), priors_by_vessel
    )


def _fit_power(cells: pd.DataFrame) -> tuple[float, dict, float]:
    """Fit a ridge regression of each cell's median log power on its labels, weighted by count."""
    if cells.empty:
        return 0.0, {column: {} for column in _FACTOR_BITS}, 1.0
    weights = cells["n_powered"].to_numpy(float)
    baseline = np.average(cells["middle"], weights=weights)
    labels = [
        (column, label)
        for column in _FACTOR_BITS
        for label in cells[column].dropna().unique()
    ]
    design = np.column_stack(
        [cells[column] == label for column, label in labels]
    ).astype(float)
    weighted = design.T * weights
    coefficients = np.linalg.solve(
        weighted @ design + _RIDGE_PENALTY * np.eye(len(labels)),
        weighted @ (cells["middle"] - baseline),
    )
    effects = {column: {} for column in _FACTOR_BITS}
    for (column, label), coefficient in zip(labels, coefficients):
        effects[column][label] = coefficient
    noise = np.average(cells["width"], weights=weights**2) / _INTERQUARTILE_SIGMAS
    return baseline, effects, max(noise, _MIN_NOISE)


def _lookup_sql(column: str, values: dict, default: float | list[float]) -> str:
    """Return SQL that maps a column's labels to ``values``, with ``default`` for any other."""
    cases = " ".join(
        f"WHEN {quoted_text(label)} THEN {double_literal(value)}"
        for label, value in values.items()
    )
    default_sql = double_literal(default)
    return f"CASE {column} {cases} ELSE {default_sql} END" if cases else default_sql
