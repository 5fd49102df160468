"""A consolidated table partitioned by year and month, with atomic partition overwrites."""

from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fjordtally.schema import fact_schema, require_schema
from fjordtally.session import run_concurrently
from fjordtally.sources import folders
from fjordtally.sources.batches import BatchTable
from fjordtally.sources.tables import (
    sort_for_storage,
    read_table,
    write_table,
    create_writer,
)

PERIOD_KEYS = ("year", "month")

_MANIFEST = "_MANIFEST.json"


def period_name() -> Column:
    """Return a fact's period partition value, such as ``2024_7`` or ``2024_none``."""
    return F.concat_ws(
        "_", *(F.expr(f"coalesce(string({key}), 'none')") for key in PERIOD_KEYS)
    )


class PeriodLoadResult(NamedTuple):
    """The published batch number and quarantined row count of a load."""

    batch_no: int
    n_quarantined: int


class PeriodTable:
    """A fact table partitioned by batch and period. Each batch's manifest lists active partitions.

    Unlike an in-place partition overwrite, a load replaces all of its periods atomically, never
    deletes files that a running query needs and preserves previously published data. A read takes
    one manifest lookup and one scan, regardless of the number of loads.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._batches = BatchTable(spark, path)

    def exists(self) -> bool:
        return folders.exists(self._spark, f"{self._batches.folder(0)}/{_MANIFEST}")

    def overwrite_periods(
        self, facts: DataFrame, quarantine: DataFrame | None = None
    ) -> PeriodLoadResult:
        """Overwrite the periods present in ``facts`` and store quarantined rows in the same batch.

        The ``origin`` column, which records each fact's provenance, is also stored if present.
        """
        require_schema(facts, fact_schema())
        batch_no = self._batches.next_number()
        manifest = self._manifest()
        columns = [
            name for name in (*fact_schema().names, "origin") if name in facts.columns
        ]
        batch_df = facts.select(
            *columns, F.lit(batch_no).alias("batch_no"), period_name().alias("period")
        )
        # Rebalancing writes a small period as one file and splits a large one across tasks.
        writer = create_writer(
            sort_for_storage(batch_df.hint("rebalance", "period"), "period")
        )
        with folders.publishing(
            self._spark, self._batches.folder(batch_no)
        ) as staging_path:
            _, n_quarantined = run_concurrently(
                self._spark,
                lambda: writer.parquet(f"{staging_path}/facts", partitionBy="period"),
                lambda: (
                    0
                    if quarantine is None
                    else write_table(quarantine, f"{staging_path}/quarantine")
                ),
            )
            for folder in folders.glob_relative(
                self._spark, f"{staging_path}/facts", "period=*"
            ):
                manifest[folder.removeprefix("period=")] = batch_no
            folders.write_json(self._spark, f"{staging_path}/{_MANIFEST}", manifest)
        return PeriodLoadResult(batch_no, n_quarantined)

    def read(
        self, as_of: int | None = None, periods: Collection[str] | None = None
    ) -> DataFrame:
        """Read the facts with ``origin`` and ``batch_no`` as of batch ``as_of`` (default: latest).

        If ``periods`` is given, all other partitions are pruned before file listing.
        """
        paths = [
            self._folder(batch_no, period)
            for period, batch_no in self._manifest(as_of).items()
            if periods is None or period in periods
        ]
        schema = fact_schema().add("origin", "string").add("batch_no", "integer")
        return self._batches.read_folders(paths, schema)

    def periods_of(self, batch_no: int) -> set[str]:
        """Return the names of the periods that a batch overwrote or added."""
        return {
            period
            for period, number in self._manifest(batch_no).items()
            if number == batch_no
        }

    def quarantine(self, batch_no: int) -> DataFrame:
        """Read the quarantined rows of a batch."""
        return read_table(self._spark, f"{self._batches.folder(batch_no)}/quarantine")

    def superseded_folders(self) -> list[str]:
        """List the folders used only by ``as_of`` reads, which a retention policy may clean up."""
        all_folders = folders.glob_relative(
            self._spark, self._batches.path, "batch-*/facts/period=*"
        )
        active_paths = {
            self._folder(batch_no, period)
            for period, batch_no in self._manifest().items()
        }
        return sorted(
            {f"{self._batches.path}/{folder}" for folder in all_folders} - active_paths
        )

    def _folder(self, batch_no: int, period: str) -> str:
        return f"{self._batches.folder(batch_no)}/facts/period={period}"

    def _manifest(self, as_of: int | None = None) -> dict[str, int]:
        """Read the mapping from each period to the batch that holds its facts."""
        batch_no = self._batches.next_number() - 1 if as_of is None else as_of
        if batch_no < 0:
            return {}
        return folders.read_json(
            self._spark, f"{self._batches.folder(batch_no)}/{_MANIFEST}"
        )


def read_facts(spark: SparkSession, path: str) -> DataFrame:
    """Read facts from a plain Parquet table or a :class:`PeriodTable`."""
    table = PeriodTable(spark, path)
    return (
        table.read().select(fact_schema().names)
        if table.exists()
        else read_table(spark, path)
    )
