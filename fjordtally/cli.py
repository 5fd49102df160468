"""Consolidate ship emission reports and export output variables from them."""

import argparse
import dataclasses
import logging
import sys
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from fjordtally.analysis.workbooks import audit, validate_workbooks
from fjordtally.errors import VariableExportFailed
from fjordtally.jobs.consolidate import consolidate_csv
from fjordtally.jobs.custom import validate_specs
from fjordtally.jobs.deliveries import consolidate_folder, consolidate_workbooks
from fjordtally.jobs.export import export_variables
from fjordtally.jobs.extracts import filter_by_municipality
from fjordtally.jobs.workbook_export import export_workbook, export_workbooks
from fjordtally.operators.labels import LabelDomains
from fjordtally.operators.variables import (
    Gas,
    Variable,
    register_variables,
    build_standard_variables,
)
from fjordtally.plans.catalogue import discover_queries
from fjordtally.schema import Release
from fjordtally.session import build_session
from fjordtally.sources.csv_reports import scan_csv_folder
from fjordtally.sources.periods import read_facts
from fjordtally.sources.tables import TABLE_SCHEMAS, publish_table, read_validated
from fjordtally.sources.workbooks import scan_deliveries, scan_folder
from fjordtally.streaming.workbooks import WorkbookIntake

_MAX_DISPLAY_ROWS = 50
# Spark's 1 GB default is not enough to process several large workbooks concurrently.
_LOCAL_MEMORY = "8g"


def _domains(spark: SparkSession, options: argparse.Namespace) -> LabelDomains:
    if options.domains:
        return LabelDomains(
            read_validated(spark, options.domains, TABLE_SCHEMAS["label_domains"])
        )
    labels_text = (
        options.municipalities.read_text(encoding="utf-8")
        if options.municipalities
        else ""
    )
    return LabelDomains.standard(
        spark, [line for line in labels_text.splitlines() if line]
    )


def _write_or_show(df: DataFrame, output: str | None) -> None:
    if output:
        publish_table(df, output)
    else:
        df.show(_MAX_DISPLAY_ROWS, truncate=False)


def _consolidate(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load all workbooks under a folder into one table; write nothing if any is invalid."""
    domains = _domains(spark, options)
    result = consolidate_folder(
        spark, options.search_dir, options.output, options.release, domains
    )
    run = result.runs.first()
    print(
        f"Wrote {run.n_rows} rows from {run.n_files} workbooks to {options.output}/facts"
    )


def _consolidate_each(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load each subfolder as a separate delivery, skipping those that fail validation."""
    files_df = scan_deliveries(spark, options.search_dir, options.release)
    result = consolidate_workbooks(files_df, _domains(spark, options), options.output)
    _write_or_show(
        result.runs.orderBy(result.runs.error.isNull(), "search_dir"), output=None
    )


def _consolidate_csv(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load all CSV reports under a folder into one table, quarantining invalid lines."""
    lines_df = scan_csv_folder(spark, options.search_dir, options.release)
    result = consolidate_csv(
        lines_df, _domains(spark, options), options.release, options.output
    )
    print(f"Wrote {result.n_published} rows to {options.output}/facts")
    print(f"Set {result.n_quarantined} lines aside in {options.output}/quarantine")


def _audit(spark: SparkSession, options: argparse.Namespace) -> None:
    """Report the validation status and any failure reason for each workbook under a folder."""
    files_df = scan_folder(spark, options.search_dir, options.release)
    audit_df = audit(validate_workbooks(files_df, _domains(spark, options)))
    failures_first_df = audit_df.orderBy(audit_df.status == "ok", "file_path")
    _write_or_show(
        failures_first_df.select("file_path", "status", "detail", "n_rows"),
        options.output,
    )


def _watch(spark: SparkSession, options: argparse.Namespace) -> None:
    """Watch a folder and ingest each distinct workbook once, without validation."""
    WorkbookIntake(spark, options.output).watch(
        options.search_dir, options.release, options.every
    )


def _select_variables(
    facts_df: DataFrame, options: argparse.Namespace
) -> list[Variable]:
    variables = build_standard_variables(options.gases)
    if options.specs:
        specs_df = read_validated(
            facts_df.sparkSession, options.specs, TABLE_SCHEMAS["variable_specs"]
        )
        variables = register_variables(
            variables, *validate_specs(specs_df, facts_df.schema).accepted
        )
    prefix = options.name_prefix
    return [
        dataclasses.replace(
            variable,
            name=prefix + variable.name,
            sheet_name=prefix + variable.sheet_name,
        )
        for variable in variables
    ]


def _variables(spark: SparkSession, options: argparse.Namespace) -> None:
    """Export the output variables for one or all municipalities."""
    facts_df = read_facts(spark, options.input)
    export_kwargs = {
        "variables": _select_variables(facts_df, options),
        "domains": _domains(spark, options),
        "release": options.release,
        "value_column": options.value_column,
    }
    if options.format != "xlsx":
        if options.municipality is not None:
            facts_df = filter_by_municipality(facts_df, options.municipality)
        export_variables(
            facts_df,
            options.output,
            file_format=options.format,
            resume=options.resume,
            **export_kwargs,
        )
    elif options.resume:
        raise ValueError("Workbooks appear all at once, so there is nothing to resume.")
    elif options.municipality is not None:
        export_workbook(facts_df, options.output, options.municipality, **export_kwargs)
    else:
        export_workbooks(facts_df, options.output, **export_kwargs)
    print(f"{options.output} holds {len(export_kwargs['variables'])} variables")


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a named query over a data folder."""
    _write_or_show(
        discover_queries()[options.name](spark, options.data_dir), options.output
    )


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="fjordtally", description=__doc__)
    parser.add_argument(
        "--memory",
        default=_LOCAL_MEMORY,
        help="Spark's heap on this machine (default: %(default)s); spark-submit sets its own",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler, *parents: argparse.ArgumentParser, **kwargs):
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            parents=parents,
            **kwargs,
        )
        subparser.set_defaults(run=handler)
        return subparser

    folder_args, release_args, label_args, output_args, report_args = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    folder_args.add_argument(
        "--search-dir", required=True, help="folder to search at any depth"
    )
    release_args.add_argument(
        "--release", required=True, choices=list(map(str, Release))
    )
    output_args.add_argument(
        "--output", required=True, help="where to write; never overwritten"
    )
    report_args.add_argument(
        "--output", help="write a Parquet table instead of showing the first rows"
    )
    label_source_group = label_args.add_mutually_exclusive_group()
    label_source_group.add_argument(
        "--domains", help="Parquet table of allowed labels (default: built in)"
    )
    label_source_group.add_argument(
        "--municipalities",
        type=Path,
        help="text file with one 'Name (dddd)' per line, to go with the built-in labels",
    )

    add_command(
        "consolidate", _consolidate, folder_args, output_args, release_args, label_args
    )
    add_command(
        "consolidate-each",
        _consolidate_each,
        folder_args,
        output_args,
        release_args,
        label_args,
    )
    add_command(
        "consolidate-csv",
        _consolidate_csv,
        folder_args,
        output_args,
        release_args,
        label_args,
    )
    add_command("audit", _audit, folder_args, release_args, label_args, report_args)
    watch_parser = add_command("watch", _watch, folder_args, output_args, release_args)
    watch_parser.add_argument(
        "--every", help="keep looking at this interval, such as '5 minutes'"
    )

    export_parser = add_command(
        "variables", _variables, output_args, release_args, label_args
    )
    export_parser.add_argument(
        "--input", required=True, help="the facts, as Parquet or stored by period"
    )
    export_parser.add_argument(
        "--municipality", help="its name without number (default: all)"
    )
    export_parser.add_argument(
        "--format", choices=["xlsx", "parquet", "csv"], default="xlsx"
    )
    export_parser.add_argument(
        "--value-column", help="name of the value column (default: the measure)"
    )
    export_parser.add_argument(
        "--gases", nargs="*", choices=list(map(str, Gas)), default=list(Gas)
    )
    export_parser.add_argument(
        "--specs", help="Parquet table of further variable definitions"
    )
    export_parser.add_argument(
        "--name-prefix", default="", help="put before every table and sheet name"
    )
    export_parser.add_argument(
        "--resume", action="store_true", help="finish an interrupted table export"
    )

    queries = discover_queries()
    query_parser = add_command(
        "query",
        _query,
        report_args,
        epilog="\n".join(
            f"{name}\n    {query_fn.__doc__}" for name, query_fn in queries.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    query_parser.add_argument(
        "name", choices=queries, metavar="NAME", help="one of those listed below"
    )
    query_parser.add_argument(
        "--data-dir", required=True, help="folder of <table>.parquet tables"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command. Expected errors are printed to stderr and return exit code 1."""
    options = _parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("fjordtally").setLevel(logging.INFO)
    try:
        options.run(build_session({"spark.driver.memory": options.memory}), options)
    except (FileNotFoundError, FileExistsError, ValueError) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    except VariableExportFailed as export_error:
        print(f"error: {export_error}\n{export_error.__cause__}", file=sys.stderr)
        return 1
    return 0
