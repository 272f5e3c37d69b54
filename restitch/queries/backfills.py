"""End-to-end database backfills, including dry runs and setup."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from restitch.functions import json_text
from restitch.functions.sql import with_computed_columns
from restitch.jobs.backfill import dry_run, run_backfill
from restitch.jobs.settings import Settings, load_settings, parse_settings
from restitch.jobs.staging import describe_staged, iter_published_tables, stage_restore
from restitch.jobs.tenants import run_tenant_backfill
from restitch.jobs.verification import verify_output
from restitch.jobs.widened import run_widened_backfill
from restitch.operators.image_diff import digest_images
from restitch.operators.skew import TableLookup
from restitch.plans.spec import TABLE_ID
from restitch.queries.database import (
    EVENTS,
    NEW,
    OLD,
    RESTORE_TIMES,
    TENANT_PUBLICATIONS,
    ZONE,
    Database,
)
from restitch.sources.catalog import read_column_defaults
from restitch.storage.files import SharedPath
from restitch.storage.workspace import materialize, new_scratch_path

_RESULT_COLUMNS = (*TABLE_ID, "status", "inserts", "updates", "deletes")


def backfill_settings(
    spark: SparkSession, data_dir: str, **overrides: object
) -> Settings:
    """Write a settings file to a new output directory as a record of the run, then load it."""
    output_dir = new_scratch_path(spark, "backfill")
    settings_path = SharedPath(spark, output_dir) / "_settings.json"
    settings_path.create_text(
        json.dumps(Database(spark, data_dir).settings(output_dir) | overrides, indent=2)
    )
    return load_settings(spark, str(settings_path))


def backfill_zoned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the core publications with wall-clock times in the database time zone; return the written events."""
    settings = backfill_settings(
        spark, data_dir, event_time=RESTORE_TIMES[NEW], wall_time_zone=ZONE
    )
    return _backfill_with_wall_code(spark, settings)


def backfill_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the core publications with wall-clock times interpreted as UTC; return the written events."""
    return _backfill_with_wall_code(spark, backfill_settings(spark, data_dir))


def _backfill_with_wall_code(spark: SparkSession, settings: Settings) -> DataFrame:
    """Run a backfill and return its events with ``wall_code``, the table's first ``timestamp`` column as encoded."""
    events = run_backfill(spark, settings).events
    timestamp_columns = settings.read_catalog(spark).live_columns(["timestamp"])
    first_column_lookup = TableLookup(
        timestamp_columns.selectExpr(*TABLE_ID, "columns[0].name AS name")
    )
    before_expr, after_expr = (
        f"from_json({json_text.round_oversized_numbers('value')}, 'payload STRUCT<{side}: MAP<STRING, STRING>>').payload.{side}[name]"
        for side in ("before", "after")
    )
    wall_code_expr = f"IF(name IS NULL, NULL, try_cast(IF(op = 'd', {before_expr}, {after_expr}) AS BIGINT))"
    return first_column_lookup.join(events, "left", spread_by="value").selectExpr(
        *TABLE_ID,
        "op",
        "row_key",
        f"{wall_code_expr} AS wall_code",
        "value AS event_text",
    )


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the core publications and return each table's outcome: no differences, rows sent or an error."""
    return run_backfill(spark, backfill_settings(spark, data_dir)).report.select(
        *_RESULT_COLUMNS, "rows_sent", "report_line"
    )


def verify_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the core publications, then verify per table that the written events turn the old rows into the new."""
    settings = backfill_settings(spark, data_dir, wall_time_zone=ZONE)
    run_backfill(spark, settings)
    return verify_output(spark, settings)


def diff_many_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes from a dry run over all tables in the core publications. Failed tables are logged."""
    settings = parse_settings(
        Database(spark, data_dir).settings(new_scratch_path(spark, "backfill"))
    )
    return dry_run(spark, settings).changes


def backfill_tenant_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all tenant tables from their exported rows and return the result for each table."""
    database = Database(spark, data_dir)
    output_dir = new_scratch_path(spark, "tenant-backfill")
    report = run_tenant_backfill(
        database.images(), database.catalog(), TENANT_PUBLICATIONS, EVENTS, output_dir
    )
    return report.select(*_RESULT_COLUMNS)


def backfill_widened_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the tenant tables with added columns and return the written events.

    ``old_value`` is the first added column's value in the event's before image. ``only_gained`` flags
    updates caused solely by the added columns.
    """
    database = Database(spark, data_dir)
    output_dir = new_scratch_path(spark, "widened-backfill")
    images = database.images()
    catalog = database.catalog()
    defaults = read_column_defaults(spark, data_dir)
    report = run_widened_backfill(
        images, catalog, defaults, TENANT_PUBLICATIONS, EVENTS, output_dir
    )
    added_columns = report.filter("status = 'sent'").select(*TABLE_ID, "gained_columns")

    original_columns_expr = (
        "filter(columns, c -> NOT array_contains(gained_columns, c.name)) AS columns"
    )
    plans = (
        catalog.table_plans()
        .join(added_columns, TABLE_ID)
        .selectExpr(*TABLE_ID, "key", original_columns_expr)
    )
    digests = materialize(
        digest_images(images, plans).select("image_id", "row_digest"), "older-columns"
    )
    events = TableLookup(added_columns).join(
        spark.read.parquet(f"{output_dir}/events"), spread_by="value"
    )
    for side, other_side in (("before", "after"), ("after", "before")):
        # Use the other side's ID when an image is missing, since null join keys would all shuffle to one partition.
        keyed_events = events.selectExpr(
            "*", f"coalesce({side}_id, {other_side}_id) AS image_id"
        )
        events = keyed_events.join(
            digests.withColumnRenamed("row_digest", f"{side}_rest"), "image_id"
        ).drop("image_id")

    before_fields = json_text.members(
        f"variant_get({json_text.parse_lossless('value')}, '$.payload.before')"
    )
    parsed_events = with_computed_columns(
        events,
        old=f"{before_fields}[gained_columns[0]]",
        content="CAST(old AS STRING)",
        kind=json_text.lossless_kind("old", "content"),
    )
    return parsed_events.selectExpr(
        *TABLE_ID,
        "op",
        "before_id",
        "after_id",
        f"IF(kind IN ('string', 'number', 'boolean'), {json_text.lossless_text('kind', 'content')}, NULL) AS old_value",
        "op = 'u' AND before_rest = after_rest AS only_gained",
        "value AS event_text",
    )


def stage_old_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the old restore of every published ``public`` table and return statistics for each under its new name."""
    database = Database(spark, data_dir)
    tables = iter_published_tables(
        database.catalog().publications.filter("schema_name = 'public'")
    )
    staged = stage_restore(
        spark, database.restore(OLD), tables, new_scratch_path(spark, "staged-restore")
    )
    return describe_staged(spark, staged)
