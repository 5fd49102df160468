"""Queries for emission inventories and trends."""

from pyspark.sql import DataFrame, SparkSession

from fjordtally.analysis import inventories, trends
from fjordtally.plans import sql
from fjordtally.schema import PLAN_AREA, ZONE
from fjordtally.sources.tables import load

_YEARLY_CO2E = """
    SELECT municipality_name, vessel_type, year, coalesce(sum(sum_co2e), 0) AS sum_co2e
    FROM emission_facts WHERE year IS NOT NULL GROUP BY ALL"""


def county_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up yearly energy, fuel and greenhouse gases to municipality, county and national level."""
    return inventories.area_rollup(load(spark, data_dir, "emission_facts"))


COUNTY_ROLLUP_SQL = f"""
    SELECT 'municipality' AS area_level, year, county_name, municipality_name, {sql.CLIMATE_TOTALS}
    FROM emission_facts GROUP BY ALL
    UNION ALL
    SELECT 'county', year, county_name, NULL, {sql.CLIMATE_TOTALS} FROM emission_facts GROUP BY ALL
    UNION ALL
    SELECT 'nation', year, NULL, NULL, {sql.CLIMATE_TOTALS} FROM emission_facts GROUP BY ALL"""


def sea_area_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly totals by sea area and voyage type, including open-sea traffic."""
    return inventories.sea_area_totals(load(spark, data_dir, "emission_facts"))


SEA_AREA_INVENTORY_SQL = f"""
    SELECT {ZONE} AS zone_name, {PLAN_AREA} AS plan_area, voyage_type, year,
           coalesce(sum(sum_fuel), 0) AS sum_fuel, coalesce(sum(sum_co2e), 0) AS sum_co2e,
           coalesce(sum(distance_kilometers), 0) AS distance_kilometers,
           coalesce(sum(sum_co2e) FILTER (municipality_name IS NULL), 0) AS co2e_unassigned
    FROM emission_facts GROUP BY ALL"""


def air_pollutant_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total and at-berth emissions of the seven air pollutants per municipality and year."""
    return inventories.air_pollutant_totals(load(spark, data_dir, "emission_facts"))


AIR_POLLUTANT_INVENTORY_SQL = " UNION ALL ".join(
    f"""SELECT municipality_name, year, '{pollutant}' AS pollutant,
               coalesce(sum(sum_{pollutant}), 0) AS tonnes,
               coalesce(sum(sum_{pollutant}) FILTER (municipality_voyage_type = 'Berthed'), 0)
                   AS tonnes_berthed,
               count(*) FILTER (sum_{pollutant} IS NULL) AS n_missing
        FROM emission_facts GROUP BY ALL"""
    for pollutant in ("nox", "sox", "pm10", "pm2_5", "bc", "co", "nmvoc")
)


def harmonised_co2e(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate yearly CO2e per municipality using the same warming potentials for all model versions."""
    return inventories.restated_co2e(load(spark, data_dir, "emission_facts"))


HARMONISED_CO2E_SQL = " UNION ALL ".join(
    f"""SELECT municipality_name, year, '{assessment}' AS assessment,
               coalesce(sum(sum_co2 + {ch4} * sum_ch4 + {n2o} * sum_n2o) FILTER (complete), 0)
                   AS restated_co2e,
               coalesce(sum(sum_co2e) FILTER (complete), 0) AS reported_co2e,
               coalesce(sum(sum_co2e) FILTER (NOT complete), 0) AS incomplete_co2e,
               count(*) FILTER (NOT complete) AS n_incomplete
        FROM (SELECT *, sum_co2 + sum_ch4 + sum_n2o + sum_co2e IS NOT NULL AS complete
              FROM emission_facts)
        GROUP BY ALL"""
    for assessment, ch4, n2o in [("AR4", 25, 298), ("AR5", 28, 265), ("AR6", 29.8, 273)]
)


def shore_power_uptake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shares of ship energy demand met by batteries and shore power per municipality."""
    return inventories.electrification_shares(load(spark, data_dir, "emission_facts"))


SHORE_POWER_UPTAKE_SQL = """
    SELECT *, sum_kwh_battery / nullif(sum_kwh, 0) AS battery_share,
           sum_kwh_shore_power / nullif(sum_kwh, 0) AS shore_power_share
    FROM (SELECT municipality_name, vessel_type, year, count(*) AS n_rows,
                 count(*) FILTER (complete) AS n_complete,
                 coalesce(sum(sum_kwh) FILTER (complete), 0) AS sum_kwh,
                 coalesce(sum(sum_kwh_battery) FILTER (complete), 0) AS sum_kwh_battery,
                 coalesce(sum(sum_kwh_shore_power) FILTER (complete), 0) AS sum_kwh_shore_power
          FROM (SELECT *, sum_kwh + sum_kwh_battery + sum_kwh_shore_power IS NOT NULL AS complete
                FROM emission_facts)
          GROUP BY ALL)"""


def emission_intensities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean power, fuel rate and emission factors per ship class, phase and year."""
    return inventories.intensities(load(spark, data_dir, "emission_facts"))


def _ratio_sql(numerator: str, denominator: str) -> str:
    filter_clause = f"FILTER ({denominator} > 0)"
    return f"sum({numerator}) {filter_clause} / sum({denominator} + 0 * {numerator}) {filter_clause}"


EMISSION_INTENSITIES_SQL = f"""
    SELECT vessel_type, gt_group, phase, year,
           3600 * {_ratio_sql("sum_kwh", "sum_seconds")} AS mean_kw,
           1000000 * {_ratio_sql("sum_fuel", "sum_kwh")} AS fuel_grams_per_kwh,
           {_ratio_sql("sum_co2e", "sum_fuel")} AS co2e_per_tonne_fuel,
           1000 * {_ratio_sql("sum_co2e", "distance_kilometers")} AS co2e_kg_per_km
    FROM emission_facts GROUP BY ALL"""


def shared_name_municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find same-named municipalities that the variables aggregate together, with each one's share."""
    return inventories.find_ambiguous_names(load(spark, data_dir, "emission_facts"))


SHARED_NAME_MUNICIPALITIES_SQL = """
    SELECT *,
           sum_co2e / nullif(sum(sum_co2e) OVER (PARTITION BY municipality_name, year), 0) AS share
    FROM (SELECT municipality_name, municipality_number, year, count(*) AS n_rows,
                 coalesce(sum(sum_co2e), 0) AS sum_co2e
          FROM emission_facts
          WHERE municipality_name IN (SELECT municipality_name FROM emission_facts GROUP BY ALL
                                      HAVING count(DISTINCT municipality_number) > 1)
          GROUP BY ALL)"""


def current_municipality_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly CO2e by current municipality number, resolving renumberings transitively."""
    changes = load(spark, data_dir, "number_changes")
    return inventories.restate_on_current_numbers(
        load(spark, data_dir, "emission_facts"), changes
    )


CURRENT_MUNICIPALITY_TOTALS_SQL = """
    WITH RECURSIVE successors AS (
        FROM number_changes QUALIFY row_number() OVER (
            PARTITION BY old_number ORDER BY changed_on DESC, new_number) = 1),
    walks AS (
        SELECT old_number AS origin, old_number AS reached, [old_number] AS met FROM successors
        UNION ALL
        SELECT origin, new_number, list_append(met, new_number)
        FROM walks JOIN successors ON reached = old_number WHERE NOT list_contains(met, new_number))
    SELECT coalesce(reached, municipality_number) AS current_number, year,
           count(DISTINCT municipality_number) AS n_numbers, count(*) AS n_rows,
           coalesce(sum(sum_co2e), 0) AS sum_co2e
    FROM emission_facts
    LEFT JOIN (FROM walks WHERE reached NOT IN (SELECT old_number FROM successors))
        ON municipality_number = origin
    GROUP BY ALL"""


def monthly_municipality_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled monthly CO2e series per municipality, with a trailing twelve-month total."""
    return trends.monthly_series(load(spark, data_dir, "emission_facts"))


MONTHLY_MUNICIPALITY_SERIES_SQL = """
    WITH sums AS (
        SELECT municipality_name, year, month, sum(sum_co2e) AS co2e FROM emission_facts
        WHERE municipality_name IS NOT NULL AND year IS NOT NULL AND month BETWEEN 1 AND 12
        GROUP BY ALL),
    slots AS (
        FROM (SELECT DISTINCT municipality_name FROM sums), (SELECT DISTINCT year, month FROM sums))
    SELECT municipality_name, year, month, coalesce(co2e, 0) AS sum_co2e,
           sum(coalesce(co2e, 0)) OVER (
               PARTITION BY municipality_name ORDER BY year::INT * 12 + month
               RANGE BETWEEN 11 PRECEDING AND CURRENT ROW) AS co2e_12_months
    FROM slots LEFT JOIN sums USING (municipality_name, year, month)"""


def yearly_emission_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare CO2e per municipality and vessel type with the previous year and the first year."""
    return trends.yearly_change(load(spark, data_dir, "emission_facts"))


YEARLY_EMISSION_CHANGE_SQL = f"""
    SELECT *,
           sum(sum_co2e) OVER (series RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING) AS previous_co2e,
           sum_co2e / nullif(previous_co2e, 0) AS ratio_to_previous,
           min(year) OVER series AS base_year,
           sum_co2e / nullif(arg_min(sum_co2e, year) OVER series, 0) AS ratio_to_base
    FROM ({_YEARLY_CO2E})
    WINDOW series AS (PARTITION BY municipality_name, vessel_type ORDER BY year::INT)"""


def top_emitting_municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten municipalities by ship emissions for each year."""
    return trends.top_emitters(load(spark, data_dir, "emission_facts"))


TOP_EMITTING_MUNICIPALITIES_SQL = f"""
    SELECT year,
           (row_number() OVER (PARTITION BY year ORDER BY co2e DESC, municipality_name))::INT
               AS place,
           municipality_name, co2e AS sum_co2e,
           co2e / nullif(sum(co2e) OVER (PARTITION BY year), 0) AS share, top_vessel_type
    FROM (SELECT year, municipality_name, sum(sum_co2e) AS co2e,
                 first(vessel_type ORDER BY sum_co2e DESC, vessel_type)
                     FILTER (vessel_type IS NOT NULL) AS top_vessel_type
          FROM ({_YEARLY_CO2E}) WHERE municipality_name IS NOT NULL GROUP BY ALL)
    QUALIFY place <= 10"""


def co2e_trend_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project a linear CO2e baseline to 2030 for each municipality and vessel type."""
    return trends.linear_projection(load(spark, data_dir, "emission_facts"))


CO2E_TREND_PROJECTION_SQL = f"""
    SELECT municipality_name, vessel_type, count(*)::INT AS n_years,
           covar_pop(sum_co2e, year) / var_pop(year) AS slope,
           greatest(avg(sum_co2e) + slope * (2030 - avg(year)), 0) AS co2e_2030
    FROM ({_YEARLY_CO2E}) GROUP BY municipality_name, vessel_type HAVING count(*) >= 3"""
