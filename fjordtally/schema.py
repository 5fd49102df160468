"""Report releases, their columns and their declared Spark schemas.

A *report row* is a raw worksheet row. A *fact* is a report row that passed validation, with its
period parsed to a month and its municipality split into name and number. A *cell* is identified by
a period and the nine labels other than ``version``; later model runs restate the same cell.
"""

import enum
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ByteType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from fjordtally.errors import SchemaMismatch


class Release(enum.StrEnum):
    """A report schema version, identified by its first publication date."""

    LEGACY = "20241128"
    CURRENT = "20250304"

    @classmethod
    def _missing_(cls, value):
        raise ValueError(
            f"Unknown release {value!r}; known releases are {', '.join(cls)}."
        )


# Column names in the published reports, each group in sheet order.
ZONE = "maritime_borders_norwegian_economic_zone_area_name"
PLAN_AREA = "management_plan_marine_areas_area_name_norwegian"
CELL_LABELS = (
    "gt_group",
    "vessel_type",
    "phase",
    "voyage_type",
    ZONE,
    PLAN_AREA,
    "municipality_name",
    "county_name",
    "municipality_voyage_type",
)
MEASURES = (
    "sum_seconds",
    "sum_kwh",
    "sum_kwh_battery",
    "sum_kwh_shore_power",
    "sum_fuel",
    "sum_co2",
    "sum_nmvoc",
    "sum_co",
    "sum_ch4",
    "sum_n2o",
    "sum_sox",
    "sum_pm10",
    "sum_pm2_5",
    "sum_nox",
    "sum_bc",
    "sum_co2e",
    "distance_kilometers",
)
GENERATED_AT = "timestamp_utc_generated"

LABELS = (*CELL_LABELS, "version")
ELECTRIC_MEASURES = ("sum_kwh_battery", "sum_kwh_shore_power")
CLIMATE_MEASURES = ("sum_kwh", "sum_fuel", "sum_co2", "sum_ch4", "sum_n2o", "sum_co2e")
AIR_POLLUTANTS = ("nox", "sox", "pm10", "pm2_5", "bc", "co", "nmvoc")
REPORT_CELL_KEYS = ("year", "year_month", *CELL_LABELS)
FACT_CELL_KEYS = ("year", "month", "municipality_number", *CELL_LABELS)
TOTAL_KEYS = ("municipality_name", "vessel_type", "municipality_voyage_type", "year")


def build_schema(**types: DataType) -> StructType:
    """Build a schema of nullable columns, in argument order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def get_measures(release: str) -> tuple[str, ...]:
    """Return a release's measure columns. The legacy release has no battery or shore power."""
    excluded = ELECTRIC_MEASURES if Release(release) is Release.LEGACY else ()
    return tuple(measure for measure in MEASURES if measure not in excluded)


def report_schema(release: str = Release.CURRENT) -> StructType:
    """Return the schema of a report sheet, with columns in sheet order."""
    return build_schema(
        year=ShortType(),
        year_month=StringType(),
        **dict.fromkeys(CELL_LABELS, StringType()),
        **dict.fromkeys(get_measures(release), DoubleType()),
        version=StringType(),
        timestamp_utc_generated=TimestampType(),
    )


def report_row_schema(release: str = Release.CURRENT) -> StructType:
    """Return the report schema prefixed with lineage columns for the source file and sheet row."""
    lineage_fields = build_schema(file_id=LongType(), row_no=IntegerType())
    return StructType([*lineage_fields, *report_schema(release)])


def fact_schema(release: str = Release.CURRENT) -> StructType:
    """Return the schema of the consolidated table."""
    month = StructField("month", ByteType())
    fields = [
        month if field.name == "year_month" else field
        for field in report_schema(release)
    ]
    return StructType([*fields, StructField("municipality_number", StringType())])


def require_schema(df: DataFrame, expected_schema: StructType) -> None:
    """Raise ``SchemaMismatch`` if an expected column is missing or has the wrong type."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} "
        f"but is {actual_types.get(field.name, 'missing')}"
        for field in expected_schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaMismatch("; ".join(mismatches))


@dataclass(frozen=True)
class FactColumns:
    """Logical-to-physical column name mapping that keeps plug-in variables release-independent."""

    year: str = "year"
    month: str = "month"
    gt_group: str = "gt_group"
    vessel_type: str = "vessel_type"
    phase: str = "phase"
    voyage_type: str = "voyage_type"
    zone: str = ZONE
    plan_area: str = PLAN_AREA
    municipality_name: str = "municipality_name"
    county_name: str = "county_name"
    municipality_voyage_type: str = "municipality_voyage_type"
    seconds: str = "sum_seconds"
    kwh: str = "sum_kwh"
    kwh_battery: str | None = "sum_kwh_battery"
    kwh_shore_power: str | None = "sum_kwh_shore_power"
    fuel: str = "sum_fuel"
    co2: str = "sum_co2"
    nmvoc: str = "sum_nmvoc"
    co: str = "sum_co"
    ch4: str = "sum_ch4"
    n2o: str = "sum_n2o"
    sox: str = "sum_sox"
    pm10: str = "sum_pm10"
    pm2_5: str = "sum_pm2_5"
    nox: str = "sum_nox"
    bc: str = "sum_bc"
    co2e: str = "sum_co2e"
    distance_km: str = "distance_kilometers"
    version: str = "version"
    generated_at: str = GENERATED_AT
    municipality_number: str = "municipality_number"

    @classmethod
    def of(cls, release: str) -> "FactColumns":
        """Return the column names for a release, with None for measures it does not report."""
        if Release(release) is Release.LEGACY:
            return cls(kwh_battery=None, kwh_shore_power=None)
        return cls()
