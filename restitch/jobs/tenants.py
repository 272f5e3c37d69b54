"""Backfill from exported row images, for databases with thousands of tables.

Running one Spark job per table would be dominated by scheduling overhead. Instead, all tables share a few jobs,
and per-table failures are recorded as result rows rather than raised as exceptions.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import asdict
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from restitch.jobs.outbox import Outbox
from restitch.jobs.report import OP_COUNTS, format_delivery_error, write_report
from restitch.operators.events import EventOptions, event_text, with_envelope
from restitch.operators.image_diff import diff_images, digest_images, find_failed_tables
from restitch.operators.images import column_types, image_json_expr, with_encoded_fields
from restitch.operators.skew import TableLookup
from restitch.plans.catalog import Catalog
from restitch.plans.spec import TABLE_ID
from restitch.sinks.batches import (
    MAX_BATCH_BYTES,
    MESSAGE_BYTES,
    assign_batch_numbers,
    oversize_error_expr,
)
from restitch.sinks.brokers import Broker
from restitch.storage.files import SharedPath
from restitch.storage.identity import compute_config_digest
from restitch.storage.workspace import materialize, write_table

log = logging.getLogger(__name__)

_RESULTS = "_results/tables"
_COUNTS = ("inserts", "updates", "deletes")


def run_tenant_backfill(
    images: DataFrame,
    catalog: Catalog,
    publications: Sequence[str],
    options: EventOptions,
    output: str,
    snaps: tuple[int, int] = (1, 2),
    broker: Broker | None = None,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Write change events for all published tables to ``output/events`` and return the stored report.

    ``snaps`` holds the snapshot IDs of the old and new restores. A table fails and publishes nothing if any of its
    images is not a JSON object or is missing a live column, or if any of its events exceeds the size limit.
    See `TenantBackfill` for restart behaviour.
    """
    backfill = TenantBackfill(
        Outbox(images.sparkSession, output), options, snaps, max_batch_bytes
    )
    if backfill.open([images, catalog.tables, catalog.columns], publications):
        backfill.store(
            images, materialize(catalog.table_plans(publications), "table-plans")
        )
    return backfill.finish(broker)


class TenantBackfill:
    """The steps of a row image backfill. Events and results for all tables are committed together.

    If the output folder already contains them, a rerun skips the diff and delivers the events unless they have
    already been delivered.
    """

    def __init__(
        self,
        outbox: Outbox,
        options: EventOptions,
        snaps: tuple[int, int],
        max_batch_bytes: int,
    ):
        self._outbox = outbox
        self._options = options
        self._snaps = snaps
        self._limit = max_batch_bytes
        self._started_at = datetime.now(UTC)

    def open(self, inputs: Sequence[DataFrame], publications: Sequence[str]) -> bool:
        """Claim the output folder for these input files and return whether the events still need to be written."""
        input_digest = compute_config_digest([sorted(df.inputFiles()) for df in inputs])
        selection = {
            "inputs": input_digest,
            "snaps": list(self._snaps),
            "publications": sorted(publications),
        }
        self._outbox.open(asdict(self._options) | selection)
        return not self._outbox.all_tables.place.exists()

    def store(
        self, images: DataFrame, plans: DataFrame, notes: DataFrame | None = None
    ) -> None:
        """Diff the tables in ``plans`` and write their events and results.

        ``notes`` has one row per table to report, with an ``error`` if the table has already failed, plus any
        extra columns to include in the report.
        """
        images = images.filter(F.col("snap").isin(*self._snaps))
        digests = materialize(digest_images(images, plans), "image-digests")
        changes = materialize(diff_images(digests, *self._snaps), "image-changes")
        staging_dir, counts = self._draft(
            build_image_events(changes, images, plans, self._options)
        )

        notes = (
            plans.selectExpr(*TABLE_ID, "CAST(NULL AS STRING) AS error")
            if notes is None
            else notes
        )
        results = notes.join(counts, TABLE_ID, "left").join(
            find_failed_tables(digests), TABLE_ID, "left"
        )
        results = results.withColumn(
            "error", F.coalesce("error", "reason", "oversize")
        ).drop("reason", "oversize")
        results.fillna(0, _COUNTS).write.parquet(str(staging_dir / _RESULTS))
        staging_dir.rename_to(self._outbox.all_tables.place)

    def finish(self, broker: Broker | None) -> DataFrame:
        """Deliver the stored events and write the report. A delivery failure fails every table that has events."""
        outbox_entry = self._outbox.all_tables
        results = self._outbox.spark.read.parquet(
            (outbox_entry.place / _RESULTS).escaped()
        )
        if broker:
            try:
                outbox_entry.deliver(broker)
            except Exception as error:
                log.debug("details of the failed delivery", exc_info=True)
                delivery_error = F.when(
                    F.expr(" + ".join(_COUNTS)) > 0, format_delivery_error(error)
                )
                results = results.withColumn(
                    "error", F.coalesce("error", delivery_error)
                )
        results = results.withColumns(
            {name: F.when(F.col("error").isNull(), F.col(name)) for name in _COUNTS}
        )
        return write_report(
            results, self._started_at, self._options, str(self._outbox.folder)
        )

    def _draft(self, events: DataFrame) -> tuple[SharedPath, DataFrame]:
        """Stage events, excluding tables with an oversized event. Return the staging path and counts for all tables."""
        staging_dir = self._outbox.new_draft()
        size_metrics = Observation()
        observed = assign_batch_numbers(events, self._limit).observe(
            size_metrics, F.expr(f"max({MESSAGE_BYTES}) AS largest")
        )
        staged = write_table(observed, str(staging_dir))
        max_size_expr = f"max({MESSAGE_BYTES})"
        error_expr = f"IF({max_size_expr} > {self._limit:d}, {oversize_error_expr(max_size_expr, self._limit)}, NULL) AS oversize"
        counts = staged.groupBy(*TABLE_ID).agg(*map(F.expr, (*OP_COUNTS, error_expr)))
        if (size_metrics.get["largest"] or 0) > self._limit:
            staging_dir = self._outbox.new_draft()
            failed_tables = TableLookup(
                counts.filter("oversize IS NOT NULL").select(*TABLE_ID)
            )
            failed_tables.join(staged, "left_anti", spread_by="value").write.parquet(
                str(staging_dir)
            )
        return staging_dir, counts


def build_image_events(
    changes: DataFrame, images: DataFrame, table_plans: DataFrame, options: EventOptions
) -> DataFrame:
    """Build one event per change from `diff_images`, with live columns only, plus ``before_id`` and ``after_id``.

    Before and after images are paired before encoding to avoid shuffling the encoded text.
    """
    sides = changes.selectExpr(
        "*", "stack(2, false, before_id, true, after_id) AS (is_new, image_id)"
    )
    paired = (
        sides.join(images.select("image_id", "image"), "image_id")
        .groupBy(*TABLE_ID, "op", "before_id", "after_id")
        .agg(
            F.expr("max(IF(is_new, NULL, image)) AS before"),
            F.expr("max(IF(is_new, image, NULL)) AS after"),
        )
    )
    type_lookup = column_types(table_plans, "array_distinct(key.name) AS key_names")
    encoded = type_lookup.join(paired, spread_by="before_id, after_id")
    for side in ("before", "after"):
        encoded = with_encoded_fields(
            encoded.withColumnRenamed(side, "image"), options.wall_time_zone
        ).selectExpr(
            "* EXCEPT (image, fields)",
            f"filter(fields, f -> column_types[f.name] IS NOT NULL) AS {side}",
        )
    key_field_expr = "filter(coalesce(after, before), f -> f.name = name)[0]"
    key_expr = (
        f"IF(size(key_names) = 0, NULL, transform(key_names, name -> {key_field_expr}))"
    )
    return with_envelope(encoded, options).selectExpr(
        *TABLE_ID,
        "op",
        f"array_join(transform({key_expr}, f -> IF(f.kind = 'null', '', f.text)), '|') AS row_key",
        f"{image_json_expr(key_expr)} AS key",
        f"{event_text(image_json_expr('before'), image_json_expr('after'))} AS value",
        "before_id",
        "after_id",
    )
