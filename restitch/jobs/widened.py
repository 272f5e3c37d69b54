"""Backfill for tables with columns added between the restores, which the other backfills reject.

A consumer that applied the schema change has the column's default in every pre-existing row, so the default is
used as the old value. Rows that still have the default are therefore treated as unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restitch.functions import json_text
from restitch.functions.sql import literal
from restitch.jobs.outbox import Outbox
from restitch.jobs.tenants import TenantBackfill
from restitch.operators.events import EventOptions
from restitch.operators.images import with_members
from restitch.operators.skew import TableLookup
from restitch.plans.catalog import Catalog
from restitch.plans.spec import TABLE_ID
from restitch.sinks.batches import MAX_BATCH_BYTES
from restitch.sinks.brokers import Broker
from restitch.storage.workspace import materialize

_EMPTY_OBJECT = literal(r"\A\s*\{\s*\}")


def run_widened_backfill(
    images: DataFrame,
    catalog: Catalog,
    defaults: DataFrame,
    publications: Sequence[str],
    options: EventOptions,
    output: str,
    snaps: tuple[int, int] = (1, 2),
    broker: Broker | None = None,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Like `restitch.jobs.tenants.run_tenant_backfill`, but only for published tables with added columns.

    ``defaults`` has the schema `restitch.sources.schemas.COLUMN_DEFAULTS`. The report lists each table's
    ``gained_columns``. A table fails if any of them has a non-constant default, since the old values are unknown.
    """
    backfill = TenantBackfill(
        Outbox(images.sparkSession, output), options, snaps, max_batch_bytes
    )
    if backfill.open([images, catalog.tables, catalog.columns, defaults], publications):
        plans = materialize(catalog.table_plans(publications), "table-plans")
        is_old = f"snap = {snaps[0]:d}"
        widened = materialize(
            _with_defaults(gained_columns(images.filter(is_old), plans), defaults),
            "widened-tables",
        )
        suffix_expr = f"IF(image RLIKE {_EMPTY_OBJECT}, '}}', concat(',', substr(image, instr(image, '{{') + 1)))"
        filled_images = TableLookup(
            widened.filter("error IS NULL").select(*TABLE_ID, "members")
        ).join(images)
        filled_images = filled_images.selectExpr(
            "* EXCEPT (image, members)",
            f"IF({is_old}, concat('{{', members, {suffix_expr}), image) AS image",
        )
        backfill.store(filled_images, plans, notes=widened.drop("members"))
    return backfill.finish(broker)


def gained_columns(old_images: DataFrame, table_plans: DataFrame) -> DataFrame:
    """Return ``attnum`` and ``name`` of live columns missing from all old images, provided all are JSON objects."""
    parsed = with_members(
        TableLookup(table_plans.select(*TABLE_ID, "columns")).join(old_images)
    )
    # A non-object image counts as containing every column, so its table reports no added columns.
    presence_expr = """transform(columns, c -> named_struct(
        'attnum', c.attnum, 'name', c.name, 'is_held', coalesce(map_contains_key(members, c.name), true)))"""
    by_column = parsed.selectExpr(*TABLE_ID, f"inline({presence_expr})").groupBy(
        *TABLE_ID, "attnum", "name"
    )
    return (
        by_column.agg(F.expr("bool_or(is_held) AS is_held"))
        .filter("NOT is_held")
        .drop("is_held")
    )


def _with_defaults(added_columns: DataFrame, defaults: DataFrame) -> DataFrame:
    """Return each table's ``gained_columns``, their defaults as JSON ``members``, and an ``error`` if any is unusable."""
    declared_defaults = defaults.selectExpr("*", "true AS is_declared").distinct()
    default_expr = "IF(is_declared, default_json, 'null')"
    member_expr = (
        f"concat({json_text.json_string('name')}, ':', {default_expr}) AS member"
    )
    column_expr = f"struct(attnum, name, {member_expr}, IF({json_text.parse_strict(default_expr)} IS NULL, name, NULL) AS unusable)"
    error_expr = "concat('no constant default for ', array_join(gained.unusable, ', '))"
    return (
        added_columns.join(declared_defaults, [*TABLE_ID, "attnum"], "left")
        .groupBy(*TABLE_ID)
        .agg(F.expr(f"sort_array(collect_list({column_expr})) AS gained"))
        .selectExpr(
            *TABLE_ID,
            "gained.name AS gained_columns",
            "array_join(gained.member, ',') AS members",
            f"IF(size(array_compact(gained.unusable)) = 0, NULL, {error_expr}) AS error",
        )
    )
