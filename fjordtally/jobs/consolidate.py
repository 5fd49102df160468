"""Row-level consolidation: publish valid rows and quarantine invalid ones.

Each job writes a new folder with two Parquet tables, ``facts`` and ``quarantine``. Every input row
ends up in exactly one of them, and the folder is published atomically. The input is read only once,
with no shuffle.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fjordtally.functions.quoting import quoted_name
from fjordtally.operators.labels import LabelDomains
from fjordtally.operators.releases import union_release_frames
from fjordtally.operators.validation import (
    validate_rows,
    failed_columns,
    normalise,
    rejected,
)
from fjordtally.sources import folders
from fjordtally.sources.csv_reports import parse_error, parse_lines
from fjordtally.sources.tables import sort_for_storage, read_table, write_table

log = logging.getLogger(__name__)

_RAW_ONLY_COLUMNS = ("year_month", "municipality_name")
_PAYLOAD_COLUMN = "municipality_number"
# The ``faults`` bitmask for an unparseable CSV line: every check is marked as failed.
_UNPARSED = -1


@dataclass(frozen=True)
class ConsolidationResult:
    """The fact and quarantine tables written by a completed load, with their row counts."""

    facts: DataFrame
    quarantine: DataFrame
    n_published: int
    n_quarantined: int

    @property
    def n_read(self) -> int:
        return self.n_published + self.n_quarantined


def consolidate_rows(
    reports_df: DataFrame, domains: LabelDomains, release: str, output: str
) -> ConsolidationResult:
    """Load typed report rows, quarantining invalid ones unchanged with their ``failed_columns``."""
    return _publish(validate_rows(reports_df, domains, release), rejected, output)


def consolidate_releases(
    dfs_by_release: Mapping[str, DataFrame], domains: LabelDomains, output: str
) -> ConsolidationResult:
    """Load several releases into one table, validating each against its own schema and labels.

    Rows include their ``release_id``. Columns missing from a release are filled with null, never 0.
    """
    validated_df = union_release_frames(
        {
            release: validate_rows(df, domains, release)
            for release, df in dfs_by_release.items()
        }
    )
    return _publish(validated_df, rejected, output)


def consolidate_csv(
    lines_df: DataFrame, domains: LabelDomains, release: str, output: str
) -> ConsolidationResult:
    """Load CSV records from ``line_text``, quarantining invalid lines unchanged with a ``reason``."""
    validated_df = validate_rows(parse_lines(lines_df, release), domains, release)
    fault_mask = F.when(F.col("parsed"), F.col("faults")).otherwise(_UNPARSED)
    validation_error = F.concat(
        F.lit("invalid value: "), F.array_join(failed_columns(), ", ")
    )
    reason = F.when(F.col("faults") == _UNPARSED, parse_error(release)).otherwise(
        validation_error
    )
    return _publish(
        validated_df.withColumn("faults", fault_mask).drop("parsed"),
        lambda invalid_df: invalid_df.select(*lines_df.columns, reason.alias("reason")),
        output,
        unpublished=["line_text"],
    )


def _publish(
    validated_df: DataFrame,
    to_quarantine: Callable[[DataFrame], DataFrame],
    output: str,
    unpublished: Sequence[str] = (),
) -> ConsolidationResult:
    """Split rows by validity in one partitioned write, then restore invalid rows for quarantine."""
    spark = validated_df.sparkSession
    raw_columns = [*_RAW_ONLY_COLUMNS, *unpublished]
    flagged_df = _to_fact_schema(validated_df, raw_columns).drop(*unpublished)
    template_df = flagged_df.drop("valid")
    with (
        folders.publishing(spark, output) as temp_output,
        folders.staging_folder(spark, temp_output) as staging_dir,
    ):
        n_read = write_table(
            sort_for_storage(flagged_df, "valid"),
            f"{staging_dir}/rows",
            partition_by="valid",
        )
        valid_path = f"{staging_dir}/rows/valid=true"
        invalid_path = f"{staging_dir}/rows/valid=false"
        for path in (valid_path, invalid_path):
            if not folders.exists(spark, path):
                template_df.where("false").write.parquet(path)
        folders.move(spark, valid_path, f"{temp_output}/facts")
        restored_df = _restore_invalid_rows(
            read_table(spark, invalid_path, template_df.schema), raw_columns
        )
        quarantine_df = to_quarantine(
            restored_df.select(*map(quoted_name, validated_df.columns))
        )
        n_invalid = write_table(quarantine_df, f"{temp_output}/quarantine")
    counts = n_read - n_invalid, n_invalid
    log.info("%s: %d rows read, %d published, %d quarantined", output, n_read, *counts)
    return ConsolidationResult(
        read_table(spark, f"{output}/facts", template_df.schema),
        read_table(spark, f"{output}/quarantine", quarantine_df.schema),
        *counts,
    )


def _to_fact_schema(validated_df: DataFrame, raw_columns: Sequence[str]) -> DataFrame:
    """Convert all rows to the fact schema plus a ``valid`` flag, as one write needs one schema.

    To avoid losing data, invalid rows store their ``faults`` and ``raw_columns`` as JSON in the
    municipality number column. Raw values are cast to binary so even badly encoded text round-trips.
    """
    is_valid = F.col("faults") == 0
    binary_columns = (
        F.col(column).cast("binary").alias(column) for column in raw_columns
    )
    payload = F.to_json(F.struct("faults", *binary_columns))
    flagged_df = validated_df.withColumns(
        {"valid": is_valid, "originals": F.when(~is_valid, payload)}
    )
    with_payload_df = normalise(flagged_df).withColumn(
        _PAYLOAD_COLUMN, F.coalesce("originals", _PAYLOAD_COLUMN)
    )
    return with_payload_df.drop("faults", "originals")


def _restore_invalid_rows(
    invalid_df: DataFrame, raw_columns: Sequence[str]
) -> DataFrame:
    """Restore ``faults`` and the raw columns from the payload added by :func:`_to_fact_schema`."""
    payload_schema = ", ".join(
        ["faults INT", *(f"{column} BINARY" for column in raw_columns)]
    )
    payload = F.from_json(_PAYLOAD_COLUMN, payload_schema)
    return invalid_df.withColumns(
        {
            "faults": payload.faults,
            **{column: payload[column].cast("string") for column in raw_columns},
        }
    )
