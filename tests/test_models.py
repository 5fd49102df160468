"""Tests validating the models against brute-force fits, holdout data and synthetic ground truth."""

import random
from collections import Counter, defaultdict
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from fjordtally.models.forecast import forecast_energy
from fjordtally.models.fuel_rates import fit_fuel_rates
from fjordtally.models.peers import group_municipalities
from fjordtally.models.plausibility import rank_implausible
from fjordtally.models.tonnage import predict_tonnage
from fjordtally.models.warming import fit_warming_factors
from fjordtally.operators.labels import LabelDomains
from fjordtally.plans import models
from fjordtally.schema import MEASURES, Release
from fjordtally.sources.tables import load
from tests.builders import make_fact_row, facts, make_report_row, make_reports_df
from tests.comparison import group_rows, filter_positive, stored_rows

GASES = ("sum_co2", "sum_ch4", "sum_n2o", "sum_co2e")


def find_optimal_rate(rates) -> float:
    """Return the f minimising sum(sqrt(100 + (x - f)^2)) over rates x, by gradient bisection."""
    # With a few widely spaced rates, the gradient is too small for native float precision.
    rates = np.array(list(map(Decimal if len(rates) < 10 else np.longdouble, rates)))
    low, high = rates.min(), rates.max()
    for _ in range(120):
        midpoint = (low + high) / 2
        is_increasing = (
            np.sum((midpoint - rates) / np.sqrt(100 + (midpoint - rates) ** 2)) > 0
        )
        low, high = (low, midpoint) if is_increasing else (midpoint, high)
    return float(midpoint)


def test_fuel_rate_minimises_the_loss_over_all_rows(spark, model_dir):
    rows = filter_positive(
        stored_rows(model_dir, "emission_facts"), "sum_fuel", "sum_kwh"
    )
    expected = {
        (*key, len(group)): find_optimal_rate(
            [1e6 * row["sum_fuel"] / row["sum_kwh"] for row in group]
        )
        for key, group in group_rows(rows, "vessel_type", "gt_group").items()
    }
    result = models.robust_fuel_rates(spark, model_dir).collect()
    assert {row[:3]: row.grams_per_kwh for row in result} == pytest.approx(
        expected, rel=1e-7
    )


def test_fuel_rate_fit_handles_constant_and_bimodal_rates(spark):
    rng = random.Random(1)
    rates = {
        "equal": [250.0] * 3,
        "pair": [200.0, 200_000.0],
        "camps": [rng.gauss(mean, 8) for mean in [200, 3000] * 200],
    }
    rows = [
        make_fact_row(gt_group=key, sum_fuel=x, sum_kwh=1e6)
        for key, group in rates.items()
        for x in group
    ]
    actual = dict(
        fit_fuel_rates(facts(spark, *rows))
        .select("gt_group", "grams_per_kwh")
        .collect()
    )
    expected = {
        "equal": 250.0,
        "pair": 100_100.0,
        "camps": find_optimal_rate(rates["camps"]),
    }
    assert actual == pytest.approx(expected, rel=1e-8)


def compute_forecast_errors(spark, data_dir: str) -> dict[str, float]:
    """Return the total absolute error in the holdout year for the model and two naive baselines."""
    monthly_kwh = defaultdict(float)
    for row in stored_rows(data_dir, "emission_facts"):
        monthly_kwh[row["municipality_name"], row["month"], row["year"]] += (
            row["sum_kwh"] or 0
        )
    result = models.forecast_monthly_energy(spark, data_dir).collect()
    actual = np.array([monthly_kwh[*row[:2], 2024] for row in result])
    assert [row.actual_kwh for row in result] == pytest.approx(actual)
    forecasts = {
        "model": [row.forecast_kwh for row in result],
        "last year": [monthly_kwh[*row[:2], 2023] for row in result],
        "zero": 0,
    }
    return {
        name: np.abs(actual - forecast).sum() for name, forecast in forecasts.items()
    }


def test_forecast_beats_seasonal_naive_baseline_on_sparse_data(spark, sample_dir):
    errors = compute_forecast_errors(spark, sample_dir)
    assert errors["model"] < errors["last year"]


def test_forecast_beats_both_baselines_on_large_sample(spark, large_sample_dir):
    errors = compute_forecast_errors(spark, large_sample_dir)
    assert errors["model"] < min(errors["last year"], errors["zero"])


def test_forecast_covers_all_training_municipalities_without_data_leakage(
    spark, data_dir
):
    facts_df = load(spark, data_dir, "emission_facts")
    train_df = facts_df.where("year < 2024 AND month BETWEEN 1 AND 12").select(
        "municipality_name"
    )
    with_holdout, without_holdout = (
        {row[:2]: row.forecast_kwh for row in forecast_energy(df, 2024).collect()}
        for df in (facts_df, facts_df.where("year < 2024"))
    )
    municipalities = train_df.dropna().collect()
    assert set(with_holdout) == {
        (*municipality, month)
        for municipality in municipalities
        for month in range(1, 13)
    }
    assert all(0 <= forecast < np.inf for forecast in with_holdout.values())
    assert with_holdout == pytest.approx(without_holdout, rel=1e-9)


def test_tonnage_prediction_beats_majority_class_baseline(spark, sample_dir):
    entries = group_rows(
        stored_rows(sample_dir, "label_domains"), "release_id", "column_name"
    )
    known_labels = {
        entry["label"] for entry in entries[Release.CURRENT, "gt_group"]
    } - {"Unknown"}
    report_rows = stored_rows(sample_dir, "report_rows")
    pre_cutoff_rows = [
        row for row in report_rows if row["year"] is not None and row["year"] < 2024
    ]
    train_counts = Counter(
        row["gt_group"] for row in pre_cutoff_rows if row["gt_group"] in known_labels
    )
    domains = LabelDomains.load(spark, sample_dir)
    result = predict_tonnage(
        load(spark, sample_dir, "report_rows"), domains, train_before=2024
    )
    predictions = result.rows.collect()
    assert len(predictions) == len(report_rows) - train_counts.total()
    assert {row.predicted_group for row in predictions} <= train_counts.keys()
    holdout_rows = [row for row in predictions if row.gt_group in known_labels]
    accuracy = np.mean([row.gt_group == row.predicted_group for row in holdout_rows])
    baseline_accuracy = np.mean(
        [
            row.gt_group == max(train_counts, key=train_counts.get)
            for row in holdout_rows
        ]
    )
    assert result.accuracy == pytest.approx(accuracy)
    assert accuracy >= baseline_accuracy + 0.25


def test_tonnage_prediction_uses_power_without_label_leakage(spark, domains):
    small, large = "gt1, 0-399", "gt2, 400-999"
    train_rows = [
        make_report_row(gt_group=small, sum_kwh=kwh)
        for kwh in (0.9, 1.0, 1.1, None, -1.0)
    ]
    train_rows += [
        make_report_row(gt_group=large, sum_kwh=kwh) for kwh in (9.0, 10.0, 11.0, 0.0)
    ]
    test_rows = [
        make_report_row(gt_group="Unknown", sum_kwh=12.0),
        make_report_row(gt_group="GT1", sum_kwh=1.0, phase=None),
        make_report_row(gt_group=None, sum_kwh=8.0, vessel_type="unseen"),
        make_report_row(gt_group=large, sum_kwh=1.0, year=None),
    ]
    result = predict_tonnage(
        make_reports_df(spark, *train_rows, *test_rows), domains, train_before=2024
    )
    assert [row.predicted_group for row in result.rows.collect()] == [
        large,
        small,
        large,
        small,
    ]
    assert result.accuracy == 0


def test_tonnage_prediction_handles_empty_rows_and_empty_training_set(spark, domains):
    reports_df = make_reports_df(
        spark, {"year": 2020, "gt_group": "gt1, 0-399"}, {}, make_report_row(phase="?")
    )
    for cutoff_year, expected in [(2024, ["gt1, 0-399"] * 2), (2000, [None] * 3)]:
        result = predict_tonnage(
            reports_df, domains, train_before=cutoff_year
        ).rows.collect()
        assert [row.predicted_group for row in result] == expected


def explained_share(rows: list[dict], ch4_factor: float, n2o_factor: float) -> float:
    emissions = np.array([[row[gas] for gas in GASES] for row in rows])
    return np.mean(
        np.abs(emissions @ [1, ch4_factor, n2o_factor, -1]) <= 1e-4 * emissions[:, 3]
    )


def test_warming_factor_fit_reports_explained_share(spark, model_dir):
    rows_by_version = group_rows(
        filter_positive(stored_rows(model_dir, "emission_facts"), *GASES), "version"
    )
    rows_by_version.pop((None,), None)
    result = models.implied_warming_factors(spark, model_dir).collect()
    assert sorted(row[:1] for row in result) == sorted(rows_by_version)
    for row in result:
        version_rows = rows_by_version[row[:1]]
        assert row.n_rows == len(version_rows)
        assert row.explained_share == explained_share(
            version_rows, row.ch4_factor, row.n2o_factor
        )
        standard_gwp_share = max(
            explained_share(version_rows, *factors)
            for factors in [(25, 298), (28, 265), (29.8, 273)]
        )
        assert standard_gwp_share < 0.99 or row.explained_share >= 0.98


def test_recovers_known_warming_factors_despite_extreme_outliers(spark):
    rng, rows = random.Random(5), []
    for i in range(600):
        co2 = rng.lognormvariate(0, 2)
        ch4 = co2 * rng.choice([2e-5, 1e-2]) * rng.uniform(1, 2)
        n2o = co2 * rng.uniform(4e-5, 6e-5)
        rows.append(
            make_fact_row(
                **dict(zip(GASES, [co2, ch4, n2o, co2 + 81.2 * ch4 + 130 * n2o]))
            )
        )
        if i % 100 == 0:
            rows[-1][rng.choice(GASES)] *= 1000
    (fit,) = fit_warming_factors(facts(spark, *rows)).collect()
    assert (fit.ch4_factor, fit.n2o_factor) == pytest.approx((81.2, 130), rel=1e-3)
    assert fit.explained_share == 0.99


@pytest.mark.parametrize("noise", [0, 0.95e-4])
def test_warming_factors_are_robust_to_mild_outliers(spark, noise):
    rows = []
    for seed in range(12):
        rng = random.Random(seed)
        for i in range(1000):
            co2 = rng.lognormvariate(0, 1)
            ch4 = co2 * 0.011 * rng.uniform(1, 1.1)
            n2o = co2 * rng.uniform(4e-5, 6e-5)
            co2e = (co2 + 28 * ch4 + 265 * n2o) * (1 + noise * rng.triangular(-1, 1, 1))
            emissions = [co2, ch4 * (1 if i % 125 else 1.15), n2o, co2e]
            rows.append(make_fact_row(**dict(zip(GASES, emissions)), version=str(seed)))
    shares = [
        fit.explained_share
        for fit in fit_warming_factors(facts(spark, *rows)).collect()
    ]
    assert len(shares) == 12 and min(shares) >= 0.98


def find_min_cost(profiles: np.ndarray, n_restarts: int = 200) -> float:
    rng, costs = np.random.default_rng(11), []
    for _ in range(n_restarts):
        centroids = rng.choice(profiles, 5, replace=False)
        for _ in range(25):
            squared_distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
            assignments = squared_distances.argmin(axis=1)
            centroids = np.stack(
                [
                    profiles[assignments == cluster].mean(axis=0)
                    for cluster in set(assignments)
                ]
            )
        costs.append(squared_distances.min(axis=1).sum())
    return min(costs)


@pytest.mark.parametrize(
    "data_dir", ["sample", "large_sample", "odd", "awkward"], indirect=True
)
def test_peer_clustering_converges_to_near_optimal_cost(spark, data_dir):
    result = group_municipalities(load(spark, data_dir, "emission_facts"))
    kwh_totals = defaultdict(Counter)
    for row in filter_positive(stored_rows(data_dir, "emission_facts"), "sum_kwh"):
        if None not in (row["municipality_name"], row["vessel_type"]):
            kwh_totals[row["municipality_name"]][row["vessel_type"]] += row["sum_kwh"]
    members = result.members.collect()
    vessel_types = sorted(set().union(*kwh_totals.values()))
    assert sorted(row.municipality_name for row in members) == sorted(kwh_totals)

    kwh_matrix = np.array(
        [
            [
                kwh_totals[row.municipality_name][vessel_type]
                for vessel_type in vessel_types
            ]
            for row in members
        ]
    )
    assert [row.sum_kwh for row in members] == pytest.approx(kwh_matrix.sum(axis=1))
    profiles = kwh_matrix / kwh_matrix.sum(axis=1, keepdims=True)
    assignments = np.array([row.peer_group for row in members])
    centroids = np.stack(
        [profiles[assignments == cluster].mean(axis=0) for cluster in range(5)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert (distances.argmin(axis=1) == assignments).all()
    assert [row.distance for row in members] == pytest.approx(distances.min(axis=1))
    assert [row.share for row in sorted(result.centres.collect())] == pytest.approx(
        centroids.ravel()
    )
    assert (distances.min(axis=1) ** 2).sum() <= 1.1 * find_min_cost(profiles)


def test_cluster_count_is_capped_at_distinct_profile_count(spark):
    vessel_types = {"a": "Cruise", "b": "Cruise", "c": "Tørrbulk"}
    facts_df = facts(
        spark,
        *(
            make_fact_row(municipality_name=name, vessel_type=vessel_type)
            for name, vessel_type in vessel_types.items()
        ),
    )
    members = sorted(group_municipalities(facts_df).members.collect())
    assert [(row.peer_group, row.distance) for row in members] == [
        (1, 0),
        (1, 0),
        (0, 0),
    ]


def test_injected_outliers_rank_first_and_report_the_anomalous_ratio(spark, sample_dir):
    # Inject synthetic outliers by multiplying NOx by 1000 in every 97th row.
    is_outlier = F.expr("(file_id + row_no) % 97 = 0 AND sum_nox > 0 AND sum_fuel > 0")
    reports_df = load(spark, sample_dir, "report_rows")
    corrupted_df = reports_df.withColumn(
        "sum_nox", F.when(is_outlier, 1000).otherwise(1) * F.col("sum_nox")
    )
    ranked_rows = rank_implausible(
        corrupted_df, load(spark, sample_dir, "emission_facts")
    ).collect()
    ranked_rows.sort(key=lambda row: row.place)
    assert [row.place for row in ranked_rows] == list(range(1, reports_df.count() + 1))
    assert [row.score for row in ranked_rows] == sorted(
        (row.score for row in ranked_rows), reverse=True
    )
    outlier_keys = set(
        reports_df.where(is_outlier).select("file_id", "row_no").collect()
    )
    outlier_rows = [row for row in ranked_rows if row[:2] in outlier_keys]
    assert (
        np.mean([row.place <= 0.03 * len(ranked_rows) for row in outlier_rows]) >= 0.95
    )
    assert (
        np.mean([row.relation == "nox_kg_per_tonne_fuel" for row in outlier_rows])
        >= 0.95
    )


def test_ranks_rows_with_negative_values_unseen_labels_or_null_measures(spark):
    unseen_label_row = make_report_row(vessel_type="new", sum_co=9.0)
    reports_df = make_reports_df(
        spark,
        make_report_row(**dict.fromkeys(MEASURES)),
        unseen_label_row,
        make_report_row(sum_bc=-1.0),
    )
    ranked_df = rank_implausible(
        reports_df, facts(spark, *[make_fact_row()] * 200)
    ).orderBy("place")
    assert ranked_df.select("row_no", "relation").collect() == [
        (4, "bc_kg_per_tonne_fuel"),
        (3, "co_kg_per_tonne_fuel"),
        (2, None),
    ]
