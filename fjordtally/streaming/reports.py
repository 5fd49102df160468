"""Tables maintained incrementally from a stream of report rows.

Each class wraps a table at a path: ``start`` starts or resumes its streaming query, and the other
methods can read it at any time. Reports can arrive years late, so no query uses a watermark.
Instead, updates are commutative, making results independent of batch boundaries and arrival order.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fjordtally.functions.cells import cell_keys, latest_row
from fjordtally.functions.measures import totals
from fjordtally.jobs.consolidate import consolidate_rows
from fjordtally.operators.labels import LabelDomains
from fjordtally.operators.validation import (
    CHECKED_COLUMNS,
    accepted,
    validate_values,
    find_unlisted_labels,
)
from fjordtally.schema import (
    CLIMATE_MEASURES,
    GENERATED_AT,
    REPORT_CELL_KEYS,
    TOTAL_KEYS,
    Release,
    report_schema,
    require_schema,
)
from fjordtally.session import checkpoint, get_core_count, with_settings
from fjordtally.sources import folders
from fjordtally.sources.batches import BatchTable, MergedPart
from fjordtally.sources.tables import TABLE_SCHEMAS, read_validated
from fjordtally.streaming.sink import start_stream

_LABEL_KEYS = ["column_name", "label"]
_SECONDS_PER_DAY = 86_400
_PARTITIONS = "spark.sql.shuffle.partitions"
_LISTING_METADATA_FILE = "_LISTING.json"


def _register_listing(table: BatchTable, listing: str) -> None:
    """Record the file listing's path in the table's metadata so that any reader can locate it."""
    metadata_path = f"{table.path}/{_LISTING_METADATA_FILE}"
    folders.require_same_config(
        table.spark, metadata_path, listing=folders.qualify_path(table.spark, listing)
    )


def _read_file_listing(table: BatchTable) -> DataFrame:
    """Read the current file listing. Metrics are stored per file, so entries may arrive late."""
    listing = folders.read_json(table.spark, f"{table.path}/{_LISTING_METADATA_FILE}")[
        "listing"
    ]
    return read_validated(table.spark, listing, TABLE_SCHEMAS["report_files"])


class StreamingFacts:
    """Consolidated fact and quarantine tables; each row is appended exactly once to one of them."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = BatchTable(spark, path)

    def start(
        self,
        stream_df: DataFrame,
        domains: LabelDomains,
        release: str = Release.CURRENT,
        every: str | None = None,
    ) -> StreamingQuery:
        """Start the query, loading each micro-batch with the same logic as the batch job."""

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            consolidate_rows(batch_df, domains, release, self._table.folder(batch_id))

        require_schema(stream_df, report_schema(release))
        return start_stream(stream_df, self._table, write_batch, every)

    def read(self) -> DataFrame:
        """Return the facts for all valid rows processed so far."""
        return self._table.read("facts")

    def quarantine(self) -> DataFrame:
        """Return the invalid rows processed so far, unchanged, with their ``failed_columns``."""
        return self._table.read("quarantine")


class StreamingTotals:
    """Running energy, fuel and greenhouse-gas totals of the valid rows.

    The totals are held in Spark's state store, which stays small because the label domains are
    bounded. After each micro-batch, the updated totals are written to the table.
    """

    NEEDED_COLUMNS = ("year", *CHECKED_COLUMNS, *CLIMATE_MEASURES)

    def __init__(self, spark: SparkSession, path: str):
        self._totals = MergedPart(BatchTable(spark, path), "totals", self._merge)

    @staticmethod
    def _merge(updates: DataFrame) -> DataFrame:
        """Keep the latest update per key, ordering by ``n_rows`` since it only increases."""
        return updates.groupBy(*TOTAL_KEYS).agg(
            F.max("n_rows").alias("n_rows"),
            *(
                F.max_by(measure, "n_rows").alias(measure)
                for measure in CLIMATE_MEASURES
            ),
        )

    def start(
        self,
        stream_df: DataFrame,
        domains: LabelDomains,
        release: str = Release.CURRENT,
        every: str | None = None,
    ) -> StreamingQuery:
        """Start the streaming aggregation, excluding invalid rows."""

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._totals.upsert(batch_df, batch_id)

        running_totals = (
            accepted(validate_values(stream_df, domains, release))
            .groupBy(*TOTAL_KEYS)
            .agg(F.count("*").alias("n_rows"), *totals(CLIMATE_MEASURES))
        )
        # Each state partition writes files in every batch, and Spark cannot coalesce small ones.
        spark = stream_df.sparkSession
        n_partitions = min(int(spark.conf.get(_PARTITIONS)), get_core_count(spark))
        running_totals = with_settings(running_totals, {_PARTITIONS: str(n_partitions)})
        return start_stream(running_totals, self._totals.table, write_batch, every)

    def read(self) -> DataFrame:
        """Return row counts and sums per municipality, vessel type, local voyage type and year."""
        return self._totals.read()


class StreamingCells:
    """The latest row for each report cell, with ``n_seen``, the number of rows received for it.

    Each micro-batch upserts its latest row per cell. Cells never expire and there are nearly as
    many cells as rows, so the table itself serves as the state; a state store would duplicate it.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._cells = MergedPart(BatchTable(spark, path), "cells", self._merge)

    @staticmethod
    def _merge(df: DataFrame) -> DataFrame:
        value_columns = [
            name for name in df.columns if name not in (*REPORT_CELL_KEYS, "n_seen")
        ]
        cells = df.groupBy(*cell_keys(REPORT_CELL_KEYS)).agg(
            latest_row(*value_columns).alias("row"), F.sum("n_seen").alias("n_seen")
        )
        return cells.select("*", "row.*").selectExpr(*df.columns)

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query. Input rows are neither validated nor normalised."""

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._cells.upsert(self._merge(batch_df), batch_id)

        return start_stream(
            stream_df.withColumn("n_seen", F.lit(1)),
            self._cells.table,
            write_batch,
            every,
        )

    def read(self) -> DataFrame:
        """Return the latest row for each cell."""
        return self._cells.read()


class LabelAlerts:
    """Alerts for the first occurrence of each unlisted label, with running usage statistics.

    A row is counted once its file appears in the file listing, even if the row arrived earlier.
    """

    NEEDED_COLUMNS = ("file_id", *CHECKED_COLUMNS)

    def __init__(self, spark: SparkSession, path: str):
        self._table = BatchTable(spark, path)
        self._sightings = MergedPart(self._table, "sightings", self._merge)

    @staticmethod
    def _merge(label_counts: DataFrame) -> DataFrame:
        return label_counts.groupBy(*_LABEL_KEYS, "file_id").agg(
            F.sum("n_rows").alias("n_rows")
        )

    def start(
        self,
        stream_df: DataFrame,
        listing: str,
        domains: LabelDomains,
        release: str = Release.CURRENT,
        every: str | None = None,
    ) -> StreamingQuery:
        """Start the query, looking up file arrival times and paths in the table at ``listing``."""

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            batch_counts = checkpoint(self._merge(batch_df))
            all_counts = batch_counts.union(
                self._sightings.unmerged(batch_counts.schema)
            )
            self._sightings.upsert(batch_counts, batch_id, alerts=self._due(all_counts))

        _register_listing(self._table, listing)
        occurrences = find_unlisted_labels(
            stream_df, domains, release, "file_id"
        ).withColumn("n_rows", F.lit(1))
        return start_stream(occurrences, self._table, write_batch, every)

    def _per_label(self, label_counts: DataFrame) -> DataFrame:
        joined = label_counts.join(_read_file_listing(self._table), "file_id")
        return joined.groupBy(*_LABEL_KEYS).agg(
            F.min(F.struct("received_at", "file_id", "file_path")).alias("first_file"),
            F.max("received_at").alias("last_seen_at"),
            F.sum("n_rows").alias("n_rows"),
        )

    def _due(self, label_counts: DataFrame) -> DataFrame:
        """Return pending alerts: labels from listed files that are not yet in the alert log."""
        alerts = self._per_label(label_counts).select(*_LABEL_KEYS, "first_file.*")
        return alerts.join(
            self._table.read("alerts", alerts.schema), _LABEL_KEYS, "left_anti"
        )

    def alerts(self) -> DataFrame:
        """Return one alert per label, with the first listed file that contained it.

        Includes both logged alerts and pending alerts for files listed since the last micro-batch.
        """
        return self._table.read("alerts").union(self._due(self._sightings.unmerged()))

    def read(self) -> DataFrame:
        """Return each label's first and last arrival time, first source file and row count."""
        return self._per_label(self._sightings.unmerged()).selectExpr(
            *_LABEL_KEYS,
            "first_file.received_at AS first_seen_at",
            "last_seen_at",
            "first_file.file_path AS first_file_path",
            "n_rows",
        )


class IntakeMonitor:
    """File counts, row counts and arrival delay per arrival date and model version.

    Metrics are stored per file, so a file that spans several micro-batches is counted once.
    """

    NEEDED_COLUMNS = ("file_id", "version", GENERATED_AT)

    def __init__(self, spark: SparkSession, path: str):
        self._files = MergedPart(BatchTable(spark, path), "files", self._merge)

    @staticmethod
    def _merge(metrics: DataFrame) -> DataFrame:
        return metrics.groupBy("file_id", "version").agg(
            F.sum("n_rows").alias("n_rows"), F.min("oldest_run").alias("oldest_run")
        )

    def start(
        self, stream_df: DataFrame, listing: str, every: str | None = None
    ) -> StreamingQuery:
        """Start the query. File arrival times come from the table at ``listing``."""

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._files.upsert(self._merge(batch_df), batch_id)

        _register_listing(self._files.table, listing)
        metrics = stream_df.selectExpr(
            "file_id", "version", "1 n_rows", f"{GENERATED_AT} oldest_run"
        )
        return start_stream(metrics, self._files.table, write_batch, every)

    def read(self) -> DataFrame:
        """Return file and row counts and max model-run-to-arrival delay per UTC day and version."""
        # Truncate epoch seconds to get UTC days regardless of the session time zone.
        seconds = F.unix_seconds("received_at")
        day_start = F.timestamp_seconds(seconds - F.pmod(seconds, _SECONDS_PER_DAY))
        delay = F.unix_millis("received_at") - F.unix_millis("oldest_run")
        return (
            self._files.read()
            .join(_read_file_listing(self._files.table), "file_id")
            .groupBy(day_start.alias("day_start"), "version")
            .agg(
                F.count("*").alias("n_files"),
                F.sum("n_rows").alias("n_rows"),
                F.max(delay).alias("max_delay_ms"),
            )
        )
