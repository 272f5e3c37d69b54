"""Backfill job: diff two restores of every published table and publish each change as an event."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import asdict, dataclass
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from restitch.jobs.concurrency import Result, map_concurrently
from restitch.jobs.outbox import Outbox, TableResult
from restitch.jobs.report import (
    OP_COUNTS,
    records_to_dataframe,
    extract_error_message,
    format_delivery_error,
    write_report,
)
from restitch.jobs.settings import Settings
from restitch.operators.diff import diff_by_unique_key, diff_table, has_hot_key
from restitch.operators.events import EventOptions, to_events, with_table_metadata
from restitch.plans.spec import TABLE_ID, TableSpec
from restitch.sinks.batches import assign_batch_numbers, fail_on_oversized
from restitch.sinks.lines import write_lines
from restitch.sources.restores import Restore, read_aligned_pair
from restitch.storage.files import SharedPath
from restitch.storage.workspace import materialize, new_scratch_path, write_table

log = logging.getLogger(__name__)

_RESULT_SCHEMA = "schema_name STRING, table_name STRING, inserts BIGINT, updates BIGINT, deletes BIGINT, error STRING"
_CHANGE_SCHEMA = "schema_name STRING, table_name STRING, op STRING, row_key STRING"


@dataclass(frozen=True)
class BackfillRun:
    """Output of a completed run: per-table ``results`` sorted by name, plus the persisted report and events."""

    results: list[TableResult]
    report: DataFrame
    events: DataFrame


@dataclass(frozen=True)
class DryRun:
    """Output of a dry run: the ``changes`` a backfill would publish, and ``failures`` for tables whose diff failed."""

    changes: DataFrame
    failures: list[TableResult]


def run_backfill(
    spark: SparkSession, settings: Settings, outbox: Outbox | None = None
) -> BackfillRun:
    """Run a backfill, or resume the one started in the same output directory.

    Each table runs as a separate Spark job, so one failure does not stop the others. Events are persisted in
    size-limited batches before being published to the broker, if configured, so a table with a failed diff or an
    oversized event publishes nothing. A persisted table is never diffed again, but it is still delivered to any
    broker that has not received it, and is reported as failed until delivery succeeds.
    """
    started_at = datetime.now(UTC)
    settings = settings.with_zone(spark)
    outbox = outbox or Outbox(spark, settings.output)
    outbox.open(settings.identity())

    def process_table(table: TableSpec) -> TableResult:
        result = outbox.result_of(table) or _store_table(spark, settings, table, outbox)
        if settings.broker and result.has_events:
            try:
                outbox.parcel_of(table).deliver(settings.broker)
            except Exception as error:
                raise RuntimeError(format_delivery_error(error)) from error
        return result

    results = for_each_table(spark, settings, process_table)
    results_df = records_to_dataframe(spark, map(asdict, results), _RESULT_SCHEMA)
    return BackfillRun(
        results,
        write_report(results_df, started_at, settings.events, settings.output),
        outbox.read(),
    )


def dry_run(spark: SparkSession, settings: Settings) -> DryRun:
    """List the ``op`` and ``row_key`` of every change in the selected tables, without encoding or publishing.

    A table's changes are committed only after its diff completes, so a failed table leaves no partial output.
    """
    scratch_dir = SharedPath(spark, new_scratch_path(spark, "dry-run"))
    (scratch_dir / "changes").make_folder()

    def write_changes(table: TableSpec) -> None:
        changes = with_table_metadata(
            compute_table_changes(spark, settings, table), table
        )
        dir_name = uuid4().hex
        changes.select(*TABLE_ID, "op", "row_key").write.parquet(
            str(scratch_dir / dir_name)
        )
        (scratch_dir / dir_name).rename_to(scratch_dir / "changes" / dir_name)

    failures = list(filter(None, for_each_table(spark, settings, write_changes)))
    changes = spark.read.schema(_CHANGE_SCHEMA).parquet(
        str(scratch_dir / "changes"), recursiveFileLookup=True
    )
    return DryRun(changes, failures)


def backfill_table(
    spark: SparkSession,
    old: Restore,
    new: Restore,
    table: TableSpec,
    options: EventOptions,
    output: str,
) -> DataFrame:
    """Backfill a single table from a caller-supplied spec, without a catalog, and return its persisted changes.

    Typed changes are written to ``output/changes``. Events are written to ``output/events`` as JSON Lines only
    after both restores have been fully read.
    """
    changes = write_table(
        diff_table(*read_aligned_pair(spark, old, new, table), table),
        f"{output}/changes",
    )
    write_lines(to_events(changes, table, options), f"{output}/events")
    return changes


def compute_table_changes(
    spark: SparkSession, settings: Settings, table: TableSpec
) -> DataFrame:
    """Compute a table's typed changes between the old and new restores.

    A unique-key diff scans each side several times, so slow sources are first materialized to Parquet. Files do
    not enforce primary keys; if a corrupt restore has a heavily duplicated (hot) key, the unique-key diff is used
    to produce the same changes without a many-to-many join on that key.
    """
    restores = (settings.old, settings.new)
    aligned_dfs = read_aligned_pair(spark, *restores, table)
    check_hot_keys = (
        table.keys
        and table.key_is_primary
        and not any(restore.is_slow for restore in restores)
    )
    if check_hot_keys and has_hot_key(*aligned_dfs, table.keys, table.json_columns):
        log.warning("%s: the primary key is null or repeated", table.full_name)
        return diff_by_unique_key(*aligned_dfs, table.keys, table.json_columns)
    sides = zip(aligned_dfs, restores, strict=True)
    is_multi_pass = table.keys and table.value_names and not table.key_is_primary
    old_df, new_df = (
        materialize(df, "landed") if is_multi_pass and restore.is_slow else df
        for df, restore in sides
    )
    return diff_table(old_df, new_df, table, settings.null_safe_keys)


def for_each_table(
    spark: SparkSession, settings: Settings, func: Callable[[TableSpec], Result]
) -> list[Result | TableResult]:
    """Apply ``func`` to every selected table, recording errors as per-table results instead of aborting the run."""

    def try_process_table(table: TableSpec) -> Result | TableResult:
        try:
            return func(table)
        except Exception as error:
            message = extract_error_message(error)
            log.error("%s failed: %s", table.full_name, message)
            log.debug("details for %s", table.full_name, exc_info=True)
            return TableResult(table.schema, table.name, error=message)

    tables = settings.read_catalog(spark).table_specs(settings.publications)
    return map_concurrently(
        spark, try_process_table, tables, settings.max_concurrent_tables
    )


def _store_table(
    spark: SparkSession, settings: Settings, table: TableSpec, outbox: Outbox
) -> TableResult:
    events = to_events(
        compute_table_changes(spark, settings, table), table, settings.events
    )
    batched = assign_batch_numbers(
        fail_on_oversized(events, settings.max_batch_bytes), settings.max_batch_bytes
    )
    observation = Observation()
    staging_path = outbox.new_draft()
    batched.observe(observation, *map(F.expr, OP_COUNTS)).write.parquet(
        str(staging_path)
    )
    counts = observation.get
    result = TableResult(table.schema, table.name, **counts)
    outbox.store(table, staging_path, result)
    log.info("%s: %d events stored", table.full_name, sum(counts.values()))
    return result
