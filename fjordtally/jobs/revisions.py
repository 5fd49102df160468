"""Merge newer model runs into a consolidated table without double counting."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from fjordtally.functions.cells import cell_keys, latest_row
from fjordtally.functions.measures import total
from fjordtally.functions.periods import parse_month
from fjordtally.operators.groups import with_group_aggregates
from fjordtally.operators.labels import LabelDomains
from fjordtally.operators.lookup import join_lookup
from fjordtally.operators.validation import accepted, validate_rows, rejected
from fjordtally.schema import FACT_CELL_KEYS, GENERATED_AT, Release, fact_schema
from fjordtally.session import with_settings
from fjordtally.sources.periods import (
    PERIOD_KEYS,
    PeriodLoadResult,
    PeriodTable,
    period_name,
)
from fjordtally.sources.tables import stage

log = logging.getLogger(__name__)

_CANDIDATE_OUTCOMES = ("inserted", "replaced", "ignored")
# A partitioned write sorts its rows unless the writer limit exceeds the files per task (two here).
_UNSORTED_WRITE_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "3"}


@dataclass(frozen=True)
class UpsertResult:
    """The merged table as stored, its batch number, and the count for each upsert outcome."""

    facts: DataFrame
    batch_no: int
    n_quarantined: int
    n_inserted: int
    n_replaced: int
    n_ignored: int


def upsert_reports(
    table: PeriodTable,
    rows: DataFrame,
    domains: LabelDomains,
    release: str = Release.CURRENT,
) -> UpsertResult:
    """Upsert report rows into a table, reading them once and rewriting only the changed periods.

    Incoming rows are deduplicated to the latest valid row per cell. That row is inserted if the
    cell is new, replaces the cell's stored rows if strictly newer than all of them, and is ignored
    otherwise. ``origin`` records the outcome for each row of ``facts``. Invalid rows are quarantined.
    """
    valid, invalid, incoming_periods = _stage_by_validity(
        validate_rows(rows, domains, release)
    )
    is_upsert = F.col("origin") != "ignored"
    observation = Observation()
    candidates = _get_upsert_candidates(
        table.read(periods=incoming_periods), accepted(valid)
    ).observe(
        observation,
        _collect_period_names(among=is_upsert).alias("changed"),
        *(
            F.count_if(F.col("origin") == outcome).alias(f"n_{outcome}")
            for outcome in _CANDIDATE_OUTCOMES
        ),
    )
    upserts = stage(candidates.where(is_upsert), "candidates")
    metrics = dict(observation.get)

    stored = table.read(periods=metrics.pop("changed").split())
    replaced_keys = upserts.where("origin = 'replaced'").select(*FACT_CELL_KEYS)
    unchanged = join_lookup(stored, replaced_keys, FACT_CELL_KEYS, "left_anti")
    unchanged_facts = unchanged.selectExpr(*fact_schema().names, "'stored' AS origin")
    load_result = _publish(table, unchanged_facts.unionByName(upserts), invalid)
    log.info("%d cells inserted, %d replaced, %d ignored", *metrics.values())
    origin = f"IF(batch_no = {load_result.batch_no}, origin, 'stored') AS origin"
    return UpsertResult(
        table.read().selectExpr(*fact_schema().names, origin), *load_result, **metrics
    )


def _stage_by_validity(validated: DataFrame) -> tuple[DataFrame, DataFrame, list[str]]:
    """Stage rows by validity in one pass; return valid rows, invalid rows and valid rows' periods."""
    is_valid = F.col("_valid")
    observation = Observation()
    flagged = (
        with_settings(validated, _UNSORTED_WRITE_CONF)
        .withColumns({"_valid": F.col("faults") == 0, "month": parse_month()})
        .observe(observation, _collect_period_names(among=is_valid).alias("periods"))
    )
    staged = stage(flagged.drop("month"), "checked-rows", partition_by="_valid")
    valid, invalid = (
        staged.where(predicate).drop("_valid") for predicate in (is_valid, ~is_valid)
    )
    return valid, invalid, observation.get["periods"].split()


def _collect_period_names(among: Column) -> Column:
    """Aggregate the distinct period names of rows matching ``among``, separated by spaces."""
    return F.concat_ws(" ", F.collect_set(F.when(among, period_name())))


def _get_upsert_candidates(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return each incoming cell's latest row and ``origin``, without reading stored measures."""
    stored_timestamps = stored.selectExpr(
        *FACT_CELL_KEYS, f"{GENERATED_AT} AS stored_at", "true AS is_stored"
    )
    value_columns = [name for name in fact_schema().names if name not in FACT_CELL_KEYS]
    missing_fields = [
        field for field in fact_schema() if field.name not in incoming.columns
    ]
    incoming = incoming.withColumns(
        {field.name: F.lit(None).cast(field.dataType) for field in missing_fields}
    )
    cells = (
        incoming.unionByName(stored_timestamps, allowMissingColumns=True)
        .groupBy(*cell_keys(FACT_CELL_KEYS))
        .agg(
            latest_row(*value_columns, among=F.isnull("is_stored")).alias("candidate"),
            F.max("is_stored").alias("is_stored"),
            F.max("stored_at").alias("stored_at"),
        )
    )
    candidate_timestamp = f"candidate.{GENERATED_AT}"
    origin = f"""
        CASE WHEN is_stored IS NULL THEN 'inserted'
             WHEN coalesce({candidate_timestamp} > stored_at, {candidate_timestamp} IS NOT NULL) THEN 'replaced'
             ELSE 'ignored' END AS origin"""
    candidates = cells.where("candidate IS NOT NULL")
    return candidates.selectExpr(
        *FACT_CELL_KEYS, *(f"candidate.{name}" for name in value_columns), origin
    )


def _publish(
    table: PeriodTable, facts: DataFrame, validated: DataFrame
) -> PeriodLoadResult:
    load_result = table.overwrite_periods(facts, quarantine=rejected(validated))
    if load_result.n_quarantined:
        log.warning("Batch %d set %d invalid rows aside", *load_result)
    return load_result


def republish_version(
    table: PeriodTable, rows: DataFrame, domains: LabelDomains, version: str
) -> DataFrame:
    """Overwrite only the periods for which the given model version has valid rows.

    The version's invalid rows go to the batch's quarantine. Returns one row per period of the
    resulting table: whether it was ``replaced``, the number of rows removed, and its final row
    count, energy and CO2 equivalents.
    """
    validated = validate_rows(
        rows.where(F.col("version") == version), domains, Release.CURRENT
    )
    batch_no = _publish(table, accepted(validated), validated).batch_no
    removed = table.read(as_of=batch_no - 1, periods=table.periods_of(batch_no))
    return (
        table.read()
        .unionByName(
            removed.selectExpr(*PERIOD_KEYS, "true AS is_removed"),
            allowMissingColumns=True,
        )
        .groupBy(*PERIOD_KEYS)
        .agg(
            (F.max("batch_no") == batch_no).alias("replaced"),
            F.count("is_removed").alias("n_removed"),
            F.count("batch_no").alias("n_rows"),
            total("sum_kwh").alias("sum_kwh"),
            total("sum_co2e").alias("sum_co2e"),
        )
    )


def filter_latest_runs(facts: DataFrame) -> DataFrame:
    """Return the distinct rows of each cell's latest model run, with their count in ``n_copies``."""

    def deduplicate_latest(df: DataFrame) -> DataFrame:
        latest = df.where(F.col(GENERATED_AT).eqNullSafe(F.col("latest_run")))
        return latest.groupBy(*facts.columns).agg(F.count("*").alias("n_copies"))

    cell_aggregates = {"latest_run": F.max(GENERATED_AT)}
    return with_group_aggregates(
        facts, FACT_CELL_KEYS, cell_aggregates, then=deduplicate_latest
    )
