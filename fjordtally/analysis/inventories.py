"""Emission inventories beyond the standard variables. Each scans the fact table once."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fjordtally.functions.measures import (
    GRAMS_PER_TONNE,
    KG_PER_TONNE,
    SECONDS_PER_HOUR,
    total,
    totals,
)
from fjordtally.operators.chains import resolve_chains
from fjordtally.schema import (
    AIR_POLLUTANTS,
    CLIMATE_MEASURES,
    ELECTRIC_MEASURES,
    PLAN_AREA,
    ZONE,
)

# 100-year global warming potentials of methane and nitrous oxide, by IPCC assessment report.
GLOBAL_WARMING_POTENTIALS = {
    "AR4": (25.0, 298.0),
    "AR5": (28.0, 265.0),
    "AR6": (29.8, 273.0),
}


def area_rollup(facts: DataFrame) -> DataFrame:
    """Roll up yearly totals by municipality, county and nation, as indicated by ``area_level``."""
    keys = ["year", "county_name", "municipality_name"]
    # Pre-aggregate by municipality so the higher levels do not reprocess the facts.
    municipality_totals = facts.groupBy(*keys).agg(*totals(CLIMATE_MEASURES))
    level_sql = "CASE grouping_id() WHEN 0 THEN 'municipality' WHEN 1 THEN 'county' ELSE 'nation' END"
    return (
        municipality_totals.groupingSets([keys, keys[:2], keys[:1]], *keys)
        .agg(F.expr(level_sql).alias("area_level"), *totals(CLIMATE_MEASURES))
        .select("area_level", *keys, *CLIMATE_MEASURES)
    )


def sea_area_totals(facts: DataFrame) -> DataFrame:
    """Return yearly totals per sea area and voyage type, plus the CO2e with no municipality."""
    unassigned_co2e = F.when(F.isnull("municipality_name"), F.col("sum_co2e"))
    return facts.groupBy(
        F.col(ZONE).alias("zone_name"),
        F.col(PLAN_AREA).alias("plan_area"),
        "voyage_type",
        "year",
    ).agg(
        *totals(["sum_fuel", "sum_co2e", "distance_kilometers"]),
        total(unassigned_co2e).alias("co2e_unassigned"),
    )


def air_pollutant_totals(facts: DataFrame) -> DataFrame:
    """Sum the tonnes of each air pollutant per municipality and year, overall and at berth."""
    amounts_sql = ", ".join(f"""struct(
            '{name}' AS pollutant,
            coalesce(sum(sum_{name}), 0) AS tonnes,
            coalesce(sum(IF(at_berth, sum_{name}, NULL)), 0) AS tonnes_berthed,
            count(*) - count(sum_{name}) AS n_missing)""" for name in AIR_POLLUTANTS)
    return (
        facts.withColumn("at_berth", F.col("municipality_voyage_type") == "Berthed")
        .groupBy("municipality_name", "year")
        .agg(F.expr(f"array({amounts_sql})").alias("amounts"))
        .select("municipality_name", "year", F.inline("amounts"))
    )


def restated_co2e(facts: DataFrame) -> DataFrame:
    """Return yearly CO2e per municipality, as reported and recomputed for each IPCC assessment.

    Model versions weight the gases differently, so only restated values are comparable across
    years. ``restated_co2e`` and ``reported_co2e`` cover the same rows: those where all three gases
    and CO2e are non-null. Other rows are counted in ``n_incomplete``, and their CO2e is summed in
    ``incomplete_co2e``.
    """
    restated_sql = ", ".join(
        f"'{assessment}', sum_co2 + {ch4_gwp}D * sum_ch4 + {n2o_gwp}D * sum_n2o"
        for assessment, (ch4_gwp, n2o_gwp) in GLOBAL_WARMING_POTENTIALS.items()
    )
    gas_columns = ["sum_co2", "sum_ch4", "sum_n2o", "sum_co2e"]
    is_complete = F.expr(" AND ".join(f"{name} IS NOT NULL" for name in gas_columns))
    gas_totals = facts.groupBy("municipality_name", "year").agg(
        *(total(F.when(is_complete, F.col(name))).alias(name) for name in gas_columns),
        total(F.when(~is_complete, F.col("sum_co2e"))).alias("incomplete_co2e"),
        F.count_if(~is_complete).alias("n_incomplete"),
    )
    return gas_totals.selectExpr(
        "municipality_name",
        "year",
        f"stack({len(GLOBAL_WARMING_POTENTIALS)}, {restated_sql}) AS (assessment, restated_co2e)",
        "sum_co2e AS reported_co2e",
        "incomplete_co2e",
        "n_incomplete",
    )


def electrification_shares(facts: DataFrame) -> DataFrame:
    """Compute the shares of energy supplied by batteries and by shore power.

    Only rows with all three energy measures are summed, so missing values are not treated as zero.
    """
    energy_columns = ("sum_kwh", *ELECTRIC_MEASURES)
    is_complete = F.expr(" AND ".join(f"{name} IS NOT NULL" for name in energy_columns))
    energy_totals = facts.groupBy("municipality_name", "vessel_type", "year").agg(
        F.count("*").alias("n_rows"),
        F.count_if(is_complete).alias("n_complete"),
        *(
            total(F.when(is_complete, F.col(name))).alias(name)
            for name in energy_columns
        ),
    )
    return energy_totals.withColumns(
        {
            "battery_share": F.try_divide("sum_kwh_battery", "sum_kwh"),
            "shore_power_share": F.try_divide("sum_kwh_shore_power", "sum_kwh"),
        }
    )


def _ratio_of_sums(numerator: str, denominator: str, scale: float = 1.0) -> Column:
    filter_sql = f"FILTER (WHERE {numerator} IS NOT NULL AND {denominator} > 0)"
    return F.expr(
        f"{scale}D * sum({numerator}) {filter_sql} / sum({denominator}) {filter_sql}"
    )


def intensities(facts: DataFrame) -> DataFrame:
    """Compute mean power, fuel rate and emission factors per ship class, phase and year.

    Each metric is a ratio of sums over rows with a non-null numerator and a positive denominator,
    so rows with larger values carry more weight.
    """
    return facts.groupBy("vessel_type", "gt_group", "phase", "year").agg(
        _ratio_of_sums("sum_kwh", "sum_seconds", SECONDS_PER_HOUR).alias("mean_kw"),
        _ratio_of_sums("sum_fuel", "sum_kwh", GRAMS_PER_TONNE).alias(
            "fuel_grams_per_kwh"
        ),
        _ratio_of_sums("sum_co2e", "sum_fuel").alias("co2e_per_tonne_fuel"),
        _ratio_of_sums("sum_co2e", "distance_kilometers", KG_PER_TONNE).alias(
            "co2e_kg_per_km"
        ),
    )


def _co2e_by(facts: DataFrame, *keys: str) -> DataFrame:
    return facts.groupBy(*keys).agg(F.count("*").alias("n_rows"), *totals(["sum_co2e"]))


def find_ambiguous_names(facts: DataFrame) -> DataFrame:
    """Find names that map to several municipality numbers, with each number's yearly CO2e share."""
    named_facts = facts.where("municipality_name IS NOT NULL")
    co2e_totals = _co2e_by(
        named_facts, "municipality_name", "municipality_number", "year"
    )
    by_name = Window.partitionBy("municipality_name")
    by_name_and_year = Window.partitionBy("municipality_name", "year")
    is_shared = F.min("municipality_number").over(by_name) < F.max(
        "municipality_number"
    ).over(by_name)
    return (
        co2e_totals.withColumn("is_shared", is_shared)
        .where("is_shared")
        .withColumn(
            "share", F.try_divide("sum_co2e", F.sum("sum_co2e").over(by_name_and_year))
        )
        .drop("is_shared")
    )


def restate_on_current_numbers(
    facts: DataFrame, number_changes: DataFrame
) -> DataFrame:
    """Restate yearly CO2e by current municipality number, applying all renumberings and mergers.

    Each number is mapped using its latest change. Numbers whose changes form a cycle are unchanged.
    """
    latest_first = F.struct(-F.unix_date("changed_on"), "new_number")
    successors = number_changes.groupBy(F.col("old_number").alias("source")).agg(
        F.min_by("new_number", latest_first).alias("target")
    )
    return (
        _co2e_by(facts, "municipality_number", "year")
        .join(
            resolve_chains(successors),
            F.col("municipality_number") == F.col("source"),
            "left",
        )
        .groupBy(
            F.coalesce("target", "municipality_number").alias("current_number"), "year"
        )
        .agg(
            F.count("municipality_number").alias("n_numbers"),
            F.sum("n_rows").alias("n_rows"),
            *totals(["sum_co2e"]),
        )
    )
