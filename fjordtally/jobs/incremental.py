"""Resumable, idempotent loads that process each report file exactly once.

Each batch stores the list of processed files alongside its output. Both are committed by one
atomic rename, so a file is either both recorded and loaded, or neither.
"""

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType

from fjordtally.functions.measures import total, totals
from fjordtally.jobs.deliveries import validate_files
from fjordtally.operators.labels import LabelDomains
from fjordtally.operators.lookup import Lookup, join_lookup
from fjordtally.operators.validation import accepted, validate_rows, normalise, rejected
from fjordtally.schema import CLIMATE_MEASURES, TOTAL_KEYS, Release, build_schema
from fjordtally.session import checkpoint_with_metrics, create_small_dataframe
from fjordtally.sources.batches import BatchTable
from fjordtally.sources.tables import sort_for_storage

log = logging.getLogger(__name__)

_FILE_ID_SCHEMA = build_schema(file_id=LongType())
_PROCESSED_FILES_SCHEMA = build_schema(
    file_id=LongType(),
    status=StringType(),
    settled_in_run=IntegerType(),
    error=StringType(),
)


class ResumableLoad(BatchTable):
    """A consolidated table that loads or rejects each file atomically."""

    def facts(self) -> DataFrame:
        """Return the rows of all loaded files."""
        return self.read("facts")

    def settled_files(self) -> DataFrame:
        """Return each processed file's status (``loaded`` or ``refused``), run number and error."""
        return self.read("files", _PROCESSED_FILES_SCHEMA)

    def run(
        self,
        rows: DataFrame,
        files: DataFrame,
        domains: LabelDomains,
        release: str = Release.CURRENT,
        cutoffs: Sequence[datetime] = (),
    ) -> int:
        """Load or reject the unprocessed ``files`` that have rows, and return the file count.

        A batch is committed for the files received before each of ``cutoffs``, and one at the end.
        """
        processed_files = self.settled_files()
        run_no = 1
        if self.numbers():
            run_no += processed_files.agg(F.max("settled_in_run")).first()[0] or 1
        pending = Lookup(
            validate_files(rows, domains, release)
            .join(files.select("file_id", "received_at"), "file_id")
            .join(processed_files, "file_id", "left_anti")
        )
        if pending.n_rows or run_no == 1:
            batch_index = sum(
                ((F.col("received_at") >= cutoff).cast("int") for cutoff in cutoffs),
                F.lit(0),
            )
            for index in range(len(cutoffs) + 1):
                self._settle(rows, pending.where(batch_index == index), run_no)
        log.info("%s: run %d settled %d files", self.path, run_no, pending.n_rows)
        return pending.n_rows

    def _settle(self, rows: DataFrame, files: Lookup, run_no: int) -> None:
        facts = normalise(
            files.where("error IS NULL").join(rows, ["file_id"], "left_semi")
        )
        file_statuses = files.frame.selectExpr(
            "file_id",
            "IF(error IS NULL, 'loaded', 'refused') AS status",
            f"{run_no} AS settled_in_run",
            "error",
        )
        self.publish(
            self.next_number(), facts=sort_for_storage(facts), files=file_statuses
        )

    def summary(self) -> DataFrame:
        """Return each processed file with its stored row count and total CO2e."""
        file_totals = (
            self.facts()
            .groupBy("file_id")
            .agg(F.count("*").alias("n_rows"), total("sum_co2e").alias("sum_co2e"))
        )
        processed_files = self.settled_files().drop("error")
        return processed_files.join(file_totals, "file_id", "left").fillna(
            {"n_rows": 0, "sum_co2e": 0.0}
        )


class IncrementalTotals:
    """Energy, fuel and greenhouse-gas totals, updated incrementally from new reports.

    A refresh reads only the new rows and the stored totals, never the consolidated table.
    ``change_kind`` records the cumulative effect of all refreshes on a total: ``unchanged``,
    ``updated`` or ``inserted``.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._batches = BatchTable(spark, path)

    def create(self, facts: DataFrame) -> None:
        """Write the initial totals; fail if totals already exist."""
        initial_totals = facts.groupBy(*TOTAL_KEYS).agg(
            *totals(CLIMATE_MEASURES), F.lit("unchanged").alias("change_kind")
        )
        self._batches.publish(
            0,
            totals=initial_totals,
            files=create_small_dataframe(facts.sparkSession, [], _FILE_ID_SCHEMA),
        )

    def read(self) -> DataFrame:
        """Return the totals as of the last refresh."""
        return self._batches.read("totals", since=self._batches.next_number() - 1)

    def applied_files(self) -> DataFrame:
        """Return the ids of the files already included in the totals."""
        return self._batches.read("files", _FILE_ID_SCHEMA)

    def refresh(
        self, rows: DataFrame, domains: LabelDomains, release: str = Release.CURRENT
    ) -> int:
        """Merge valid rows from files not yet applied, and return the number of new files.

        The locations of invalid rows are recorded in the batch's ``rejections``.
        """
        applied = self.applied_files().withColumn("applied", F.lit(True))
        incoming_files, counts = checkpoint_with_metrics(
            rows.select("file_id").distinct().join(applied, "file_id", "left"),
            new=F.count_if(F.isnull("applied")),
            applied=F.count("applied"),
        )
        if not counts["new"]:
            return 0
        new_files = incoming_files.where("applied IS NULL").select("file_id")
        # Join against the smaller file list: it is more likely to be broadcast, avoiding a shuffle.
        if counts["applied"] > counts["new"]:
            rows = join_lookup(rows, new_files, ["file_id"], "left_semi")
        elif counts["applied"]:
            rows = join_lookup(
                rows, incoming_files.where("applied"), ["file_id"], "left_anti"
            )
        validated = validate_rows(rows, domains, release)
        increments = accepted(validated).select(
            *TOTAL_KEYS, *CLIMATE_MEASURES, F.lit("inserted").alias("change_kind")
        )
        change_kind = """
            CASE WHEN every(change_kind = 'unchanged') THEN 'unchanged'
                 WHEN every(change_kind = 'inserted') THEN 'inserted'
                 ELSE 'updated' END"""
        merged = (
            self.read()
            .unionByName(increments)
            .groupBy(*TOTAL_KEYS)
            .agg(*totals(CLIMATE_MEASURES), F.expr(change_kind).alias("change_kind"))
        )
        self._batches.publish(
            self._batches.next_number(),
            totals=merged,
            files=new_files,
            rejections=rejected(validated).select(
                "file_id", "row_no", "failed_columns"
            ),
        )
        return counts["new"]
