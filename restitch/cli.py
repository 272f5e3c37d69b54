"""Command-line interface. Exits with 0 on success, 1 if a table or the job failed, and 2 on invalid settings."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from restitch.jobs.backfill import dry_run, run_backfill
from restitch.jobs.settings import (
    SettingsError,
    TenantSettings,
    load_settings,
    load_tenant_settings,
)
from restitch.jobs.staging import stage_restore
from restitch.jobs.tenants import run_tenant_backfill
from restitch.jobs.verification import verify_output
from restitch.jobs.widened import run_widened_backfill
from restitch.plans.spec import TABLE_ID
from restitch.session import build_session
from restitch.sources.catalog import read_catalog, read_column_defaults
from restitch.sources.schemas import ROW_IMAGES


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code."""
    options = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("restitch").setLevel(logging.INFO)
    try:
        return options.run(spark or build_session(), options)
    except SettingsError as error:
        print(error, file=sys.stderr)
        return 2


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "restitch", description="Mend a change feed from two restores of a database."
    )
    subparsers = parser.add_subparsers(required=True)
    for handler in (plan, stage, diff, backfill, verify, tenants, widened):
        subparser = subparsers.add_parser(
            handler.__name__, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument("settings", help="the JSON settings file")
        if handler is stage:
            subparser.add_argument("folder", help="a new folder for the staged tables")
    return parser


def plan(spark: SparkSession, options: argparse.Namespace) -> int:
    """Show how each selected table would be compared."""
    settings = load_settings(spark, options.settings)
    selected_df = (
        settings.read_catalog(spark).diff_plan(settings.publications).filter("selected")
    )
    for table in selected_df.orderBy(*TABLE_ID).toLocalIterator():
        key_description = (
            f" by {table.key_source} key ({table.key_columns})"
            if table.key_columns
            else ""
        )
        null_warning = ", which may be null" if table.nullable_key else ""
        print(
            f"{table.schema_name}.{table.table_name}: {table.diff_kind}{key_description}{null_warning}"
        )
    return 0


def stage(spark: SparkSession, options: argparse.Namespace) -> int:
    """Copy the old side of all published tables and register it in Spark's catalog."""
    settings = load_settings(spark, options.settings)
    catalog = settings.read_catalog(spark)
    tables = catalog.table_specs(catalog.publication_names())
    for table in stage_restore(spark, settings.old, tables, options.folder):
        print(f"staged {table.schema}.{table.name}")
    return 0


def diff(spark: SparkSession, options: argparse.Namespace) -> int:
    """Count the changes that a backfill would send, without sending any."""
    result = dry_run(spark, load_settings(spark, options.settings))
    counts_df = result.changes.groupBy(*TABLE_ID, "op").count().orderBy(*TABLE_ID, "op")
    for schema, table, op, count in counts_df.toLocalIterator():
        print(f"{schema}.{table}: {count} {op}")
    for failure in result.failures:
        print(f"{failure.schema_name}.{failure.table_name}: Error - {failure.error}")
    return 1 if result.failures else 0


def backfill(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run the backfill, or finish one that stopped."""
    return _print_report(
        run_backfill(spark, load_settings(spark, options.settings)).report
    )


def verify(spark: SparkSession, options: argparse.Namespace) -> int:
    """Check that the stored events of every selected table turn its old rows into its new ones."""
    exit_code = 0
    for table in verify_output(
        spark, load_settings(spark, options.settings)
    ).toLocalIterator():
        count_summary = f"{table.old_rows} old - {table.out_rows} out + {table.in_rows} in, {table.new_rows} new"
        detail = table.error if table.old_rows is None else count_summary
        print(
            f"{table.schema_name}.{table.table_name}: {table.status}"
            + (f" ({detail})" if detail else "")
        )
        exit_code = exit_code if table.status == "verified" else 1
    return exit_code


def tenants(spark: SparkSession, options: argparse.Namespace) -> int:
    """Backfill any number of tables at once from exported row images."""
    settings = load_tenant_settings(spark, options.settings)
    return _print_report(
        run_tenant_backfill(**_build_tenant_arguments(spark, settings))
    )


def widened(spark: SparkSession, options: argparse.Namespace) -> int:
    """Backfill from row images the tables that gained a column, taking its default as the old value."""
    settings = load_tenant_settings(spark, options.settings)
    defaults = read_column_defaults(spark, settings.catalog)
    return _print_report(
        run_widened_backfill(
            defaults=defaults, **_build_tenant_arguments(spark, settings)
        )
    )


def _build_tenant_arguments(
    spark: SparkSession, settings: TenantSettings
) -> dict[str, object]:
    images_df = spark.read.schema(ROW_IMAGES).parquet(settings.images)
    return vars(settings) | {
        "images": images_df,
        "catalog": read_catalog(spark, settings.catalog),
    }


def _print_report(report_df: DataFrame) -> int:
    exit_code, summary = 0, "No tables selected"
    for table in report_df.orderBy(*TABLE_ID).toLocalIterator():
        print(table.report_line)
        exit_code = 1 if table.status == "error" else exit_code
        summary = f"Ran from {table.started_at} to {table.ended_at}, {table.elapsed_seconds:.1f} s"
    print(summary)
    return exit_code
