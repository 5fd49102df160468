"""One query per standard variable, covering all municipalities.

Each sums a measure by municipality, vessel type, local voyage type, year and an optional extra key.
Null keys form their own groups, municipalities with the same name are aggregated together, and
groups with only null values sum to 0.
"""

from pyspark.sql import DataFrame, SparkSession

from fjordtally.operators.variables import get_standard_variable
from fjordtally.plans.sql import BASE_KEYS
from fjordtally.sources.tables import load

_BY_PHASE = f"{BASE_KEYS}, phase"
_BY_TONNAGE = f"{BASE_KEYS}, gt_group"
_BY_VOYAGE_TYPE = "municipality_name, vessel_type, year, voyage_type"


def _compute_variable(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return get_standard_variable(name).compute(load(spark, data_dir, "emission_facts"))


def _total_sql(measure: str, keys: str) -> str:
    sum_expr = f"coalesce(sum({measure}), 0) AS {measure}"
    return f"SELECT {keys}, {sum_expr} FROM emission_facts GROUP BY ALL"


def energibehov_sum_kwh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total energy demand in kWh."""
    return _compute_variable(spark, data_dir, "energibehov_sum_kwh")


def energibehov_per_fase_kwh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return energy demand in kWh by operating phase."""
    return _compute_variable(spark, data_dir, "energibehov_per_fase_kwh")


def energibehov_per_gt_kwh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return energy demand in kWh by tonnage group."""
    return _compute_variable(spark, data_dir, "energibehov_per_gt_kwh")


def energibehov_per_voyage_type_kwh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return energy demand in kWh by national instead of local voyage type."""
    return _compute_variable(spark, data_dir, "energibehov_per_voyage_type_kwh")


def fuel_sum_tonn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total tonnes of fuel."""
    return _compute_variable(spark, data_dir, "fuel_sum_tonn")


def fuel_per_fase_tonn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tonnes of fuel by operating phase."""
    return _compute_variable(spark, data_dir, "fuel_per_fase_tonn")


def fuel_per_gt_tonn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tonnes of fuel by tonnage group."""
    return _compute_variable(spark, data_dir, "fuel_per_gt_tonn")


def co2_sum_tonn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total tonnes of CO2."""
    return _compute_variable(spark, data_dir, "co2_sum_tonn")


def co2_per_fase_tonn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tonnes of CO2 by operating phase."""
    return _compute_variable(spark, data_dir, "co2_per_fase_tonn")


def co2_per_gt_tonn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tonnes of CO2 by tonnage group."""
    return _compute_variable(spark, data_dir, "co2_per_gt_tonn")


def ch4_sum_tonn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total tonnes of methane."""
    return _compute_variable(spark, data_dir, "ch4_sum_tonn")


def ch4_per_fase_tonn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tonnes of methane by operating phase."""
    return _compute_variable(spark, data_dir, "ch4_per_fase_tonn")


def ch4_per_gt_tonn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tonnes of methane by tonnage group."""
    return _compute_variable(spark, data_dir, "ch4_per_gt_tonn")


def n2o_sum_tonn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total tonnes of nitrous oxide."""
    return _compute_variable(spark, data_dir, "n2o_sum_tonn")


def n2o_per_fase_tonn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tonnes of nitrous oxide by operating phase."""
    return _compute_variable(spark, data_dir, "n2o_per_fase_tonn")


def n2o_per_gt_tonn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tonnes of nitrous oxide by tonnage group."""
    return _compute_variable(spark, data_dir, "n2o_per_gt_tonn")


def co2e_sum_tonn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total tonnes of CO2 equivalents."""
    return _compute_variable(spark, data_dir, "co2e_sum_tonn")


def co2e_per_fase_tonn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tonnes of CO2 equivalents by operating phase."""
    return _compute_variable(spark, data_dir, "co2e_per_fase_tonn")


def co2e_per_gt_tonn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tonnes of CO2 equivalents by tonnage group."""
    return _compute_variable(spark, data_dir, "co2e_per_gt_tonn")


ENERGIBEHOV_SUM_KWH_SQL = _total_sql("sum_kwh", BASE_KEYS)
ENERGIBEHOV_PER_FASE_KWH_SQL = _total_sql("sum_kwh", _BY_PHASE)
ENERGIBEHOV_PER_GT_KWH_SQL = _total_sql("sum_kwh", _BY_TONNAGE)
ENERGIBEHOV_PER_VOYAGE_TYPE_KWH_SQL = _total_sql("sum_kwh", _BY_VOYAGE_TYPE)
FUEL_SUM_TONN_SQL = _total_sql("sum_fuel", BASE_KEYS)
FUEL_PER_FASE_TONN_SQL = _total_sql("sum_fuel", _BY_PHASE)
FUEL_PER_GT_TONN_SQL = _total_sql("sum_fuel", _BY_TONNAGE)
CO2_SUM_TONN_SQL = _total_sql("sum_co2", BASE_KEYS)
CO2_PER_FASE_TONN_SQL = _total_sql("sum_co2", _BY_PHASE)
CO2_PER_GT_TONN_SQL = _total_sql("sum_co2", _BY_TONNAGE)
CH4_SUM_TONN_SQL = _total_sql("sum_ch4", BASE_KEYS)
CH4_PER_FASE_TONN_SQL = _total_sql("sum_ch4", _BY_PHASE)
CH4_PER_GT_TONN_SQL = _total_sql("sum_ch4", _BY_TONNAGE)
N2O_SUM_TONN_SQL = _total_sql("sum_n2o", BASE_KEYS)
N2O_PER_FASE_TONN_SQL = _total_sql("sum_n2o", _BY_PHASE)
N2O_PER_GT_TONN_SQL = _total_sql("sum_n2o", _BY_TONNAGE)
CO2E_SUM_TONN_SQL = _total_sql("sum_co2e", BASE_KEYS)
CO2E_PER_FASE_TONN_SQL = _total_sql("sum_co2e", _BY_PHASE)
CO2E_PER_GT_TONN_SQL = _total_sql("sum_co2e", _BY_TONNAGE)
