"""Revision history of reported values, for reproducing totals as of any earlier date."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fjordtally.functions.cells import PRECEDENCE, cell_keys, latest_row
from fjordtally.operators.labels import LabelDomains
from fjordtally.operators.lookup import join_lookup
from fjordtally.operators.skew import HotKeys
from fjordtally.operators.validation import validate_rows, rejected
from fjordtally.schema import REPORT_CELL_KEYS, Release
from fjordtally.sources import folders
from fjordtally.sources.tables import read_table, write_parts

_MICROS_PER_DAY = 86_400_000_000


class Vintages:
    """A history table (SCD Type 2) of each cell's values with their UTC validity dates.

    A row is valid from ``known_on`` (inclusive) to ``replaced_on`` (exclusive, null while current).
    If a day's highest-precedence row was already superseded on arrival, the two dates are equal.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, str(path)

    def build(
        self,
        rows: DataFrame,
        files: DataFrame,
        domains: LabelDomains,
        release: str = Release.CURRENT,
    ) -> None:
        """Create the table from report rows, using each file's arrival date as ``known_on``.

        Invalid rows go to ``quarantine``. Rows from files not listed in ``files`` are excluded.
        """
        folders.require_absent(self._spark, self._path)
        validated = validate_rows(rows, domains, release)
        arrival_dates = files.select(
            "file_id", _utc_day("received_at").alias("known_on")
        )
        dated_rows = join_lookup(
            validated.where("faults = 0").drop("faults"), arrival_dates, ["file_id"]
        )
        history = _build_history(dated_rows, HotKeys(rows, REPORT_CELL_KEYS))
        with folders.publishing(self._spark, self._path) as staging_path:
            write_parts(staging_path, history=history, quarantine=rejected(validated))

    def history(self) -> DataFrame:
        return read_table(self._spark, f"{self._path}/history")

    def as_of(self, day: date) -> DataFrame:
        """Return the row that was current for each cell at the end of ``day``."""
        return self.history().where(
            (F.col("known_on") <= day)
            & (F.isnull("replaced_on") | (F.col("replaced_on") > day))
        )

    def daily_totals(self) -> DataFrame:
        """Return known and revised cell counts and CO2e per municipality, year and arrival date."""
        changes = self.history().selectExpr(
            "municipality_name",
            "year",
            "known_on != replaced_on AS held",
            "stack(2, known_on, 1, replaced_on, -1) AS (day, sign)",
            # Use decimals so that retracted values cancel exactly. Only extreme values overflow.
            "try_cast(sum_co2e AS DECIMAL(28, 15)) AS exact",
            "IF(exact IS NULL, sum_co2e, 0) AS absurd",
        )
        keys = "municipality_name", "year"
        by_day = changes.where("day IS NOT NULL").groupBy(
            *keys, F.col("day").alias("known_on")
        )
        daily_deltas = by_day.agg(
            F.sum("sign").alias("cells"),
            F.expr("count_if(sign < 0 AND held)").alias("n_revised"),
            F.expr("sum(IF(sign < 0, -exact, exact))").alias("exact"),
            F.expr("sum(sign * absurd)").alias("absurd"),
        )
        cumulative_window = Window.partitionBy(*keys).orderBy("known_on")
        exact_sum, overflow_sum = (
            F.coalesce(F.sum(name).over(cumulative_window).cast("double"), F.lit(0.0))
            for name in ("exact", "absurd")
        )
        n_cells = F.sum("cells").over(cumulative_window).alias("n_cells")
        return daily_deltas.select(
            *keys,
            "known_on",
            n_cells,
            "n_revised",
            (exact_sum + overflow_sum).alias("sum_co2e"),
        )


def _utc_day(timestamp_column: str) -> Column:
    micros = F.unix_micros(timestamp_column)
    days = (micros - F.pmod(micros, _MICROS_PER_DAY)) / _MICROS_PER_DAY
    return F.date_from_unix_date(days.cast("int"))


def _latest_row_per_day(dated_rows: DataFrame) -> DataFrame:
    value_columns = [
        name
        for name in dated_rows.columns
        if name not in (*REPORT_CELL_KEYS, "known_on")
    ]
    return dated_rows.groupBy(*cell_keys(REPORT_CELL_KEYS), "known_on").agg(
        latest_row(*value_columns).alias("row")
    )


def _build_history(dated_rows: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Select each cell's latest row per day and derive validity dates, sharing one shuffle by cell.

    Hot keys are pre-aggregated to one row per day, so the number of days bounds a task's input.
    """
    if hot_keys:
        hot_rows = _latest_row_per_day(dated_rows.where(hot_keys.is_hot()))
        non_hot_rows = dated_rows.where(~hot_keys.is_hot())
        dated_rows = non_hot_rows.unionByName(
            hot_rows.select(*REPORT_CELL_KEYS, "row.*", "known_on")
        )
    daily = _latest_row_per_day(dated_rows.repartition(*REPORT_CELL_KEYS))
    cell_window = Window.partitionBy("cell_hash", *REPORT_CELL_KEYS).orderBy("known_on")
    precedence = F.struct(*(f"row.{name}" for name in PRECEDENCE))
    flagged = daily.withColumn(
        "takes_over", precedence == F.max(precedence).over(cell_window)
    )
    next_change = F.expr("lead(IF(takes_over, known_on, NULL)) IGNORE NULLS").over(
        cell_window
    )
    replaced_on = F.when(F.col("takes_over"), next_change).otherwise(F.col("known_on"))
    return flagged.select(
        *REPORT_CELL_KEYS, "row.*", "known_on", replaced_on.alias("replaced_on")
    )
