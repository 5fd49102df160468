"""Approximation, sampling and ML queries, tested against error bounds rather than reference SQL."""

from pyspark.sql import DataFrame, SparkSession

from fjordtally.analysis import estimates
from fjordtally.models.forecast import forecast_energy
from fjordtally.models.fuel_rates import fit_fuel_rates
from fjordtally.models.peers import group_municipalities
from fjordtally.models.plausibility import rank_implausible
from fjordtally.models.tonnage import predict_tonnage
from fjordtally.models.warming import fit_warming_factors
from fjordtally.operators.labels import LabelDomains
from fjordtally.sources.folders import create_temp_path
from fjordtally.sources.tables import load, publish_table

HELD_OUT_YEAR = 2024


def approx_distinct_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare row and approximate distinct cell counts per municipality to find duplicate loads."""
    return estimates.estimate_distinct_cells(load(spark, data_dir, "emission_facts"))


def approx_power_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of mean power per tonnage group and phase for plausibility checks."""
    return estimates.power_quantiles(load(spark, data_dir, "emission_facts"))


def sample_report_rows(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Draw a stratified sample of 20 report rows per vessel type and phase for manual review."""
    return estimates.stratified_sample(load(spark, data_dir, "report_rows"), seed=seed)


def robust_fuel_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a fuel rate per ship class, robust to outliers from battery operation and unit errors."""
    return fit_fuel_rates(load(spark, data_dir, "emission_facts"))


def forecast_monthly_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual monthly energy per municipality for the held-out year."""
    return forecast_energy(load(spark, data_dir, "emission_facts"), HELD_OUT_YEAR)


def predict_tonnage_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the tonnage group for report rows that lack one or are held out from training."""
    rows = load(spark, data_dir, "report_rows")
    domains = LabelDomains.load(spark, data_dir)
    predictions = predict_tonnage(rows, domains, train_before=HELD_OUT_YEAR).rows
    return predictions.select("file_id", "row_no", "gt_group", "predicted_group")


def implied_warming_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the CH4 and N2O global warming potentials implied by each model version's CO2e."""
    return fit_warming_factors(load(spark, data_dir, "emission_facts"))


def municipality_peer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster municipalities into five groups by traffic mix and write the cluster centres."""
    groups = group_municipalities(load(spark, data_dir, "emission_facts"))
    publish_table(groups.centres, create_temp_path(spark, "peer-group-centres"))
    return groups.members


def implausible_report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all new report rows by how anomalous they are relative to the stored facts."""
    facts = load(spark, data_dir, "emission_facts")
    return rank_implausible(load(spark, data_dir, "report_rows"), facts)
