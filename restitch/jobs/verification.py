"""Verify a backfill's stored output independently of the keys and joins used by the diff that produced it."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from restitch.functions import json_text
from restitch.functions.encoding import encoded_image
from restitch.functions.sql import with_computed_columns
from restitch.jobs.backfill import for_each_table
from restitch.jobs.outbox import Outbox, TableResult
from restitch.jobs.report import records_to_dataframe
from restitch.jobs.settings import Settings
from restitch.operators.diff import count_copies, has_duplicate_keys
from restitch.plans.spec import TableSpec
from restitch.sources.restores import read_aligned_pair

_TOTALS = ("old_rows", "out_rows", "in_rows", "new_rows", "bad_events")
_VERIFICATION_SCHEMA = f"schema_name STRING, table_name STRING, status STRING, {' BIGINT, '.join(_TOTALS)} BIGINT, error STRING"


def verify_output(spark: SparkSession, settings: Settings) -> DataFrame:
    """Return one row per selected table, with a ``status`` showing whether its events reconcile the two restores.

    Each row is hashed as the image a consumer would see. The checksums must satisfy ``old - out + in = new``, where
    out and in are the events' ``before`` and ``after`` images. Rows common to both restores cancel out before
    encoding. Row counts for all four terms are also returned.

    ==================  =========================================================================
    ``verified``        checksums match, and events were delivered if a broker is configured
    ``not_backfilled``  the table has no stored output because it failed or was never run
    ``bad_events``      an event is not valid JSON, or its ``op`` is inconsistent with its images
    ``repeated_keys``   checksums differ, as expected when the table has duplicate keys
    ``mismatch``        checksums differ and there are no duplicate keys to explain it
    ``undelivered``     events are correct but have not been delivered to the broker
    ``error``           the table could not be checked; see the ``error`` column
    ==================  =========================================================================
    """
    json_text.allow_duplicate_keys(spark)
    settings, outbox = settings.with_zone(spark), Outbox(spark, settings.output)

    def verify(table: TableSpec) -> dict[str, object]:
        result = (
            _verify_table(spark, settings, table, outbox)
            if outbox.result_of(table)
            else {"status": "not_backfilled"}
        )
        return {"schema_name": table.schema, "table_name": table.name, **result}

    results = for_each_table(spark, settings, verify)
    records = (
        (
            asdict(result) | {"status": "error"}
            if isinstance(result, TableResult)
            else result
        )
        for result in results
    )
    return records_to_dataframe(spark, records, _VERIFICATION_SCHEMA)


def _verify_table(
    spark: SparkSession, settings: Settings, table: TableSpec, outbox: Outbox
) -> dict[str, object]:
    outbox_entry, (old, new) = outbox.parcel_of(table), read_aligned_pair(
        spark, settings.old, settings.new, table
    )
    restore_checksums = _compute_restore_checksums(
        old, new, table, settings.events.wall_time_zone
    )
    checksums = restore_checksums.unionByName(
        _compute_event_checksums(outbox_entry.events()), allowMissingColumns=True
    )
    totals = checksums.agg(
        *(
            F.expr(f"coalesce(sum({name}), 0) AS {name}")
            for name in (*_TOTALS, "balance")
        )
    ).first()
    if totals.bad_events:
        status = "bad_events"
    elif totals.balance:
        status = (
            "repeated_keys"
            if table.keys
            and has_duplicate_keys(old, new, table.keys, table.json_columns)
            else "mismatch"
        )
    elif (
        settings.broker
        and totals.out_rows + totals.in_rows
        and not outbox_entry.is_delivered(settings.broker)
    ):
        status = "undelivered"
    else:
        status = "verified"
    return totals.asDict() | {"status": status}


def _image_checksum(image: str) -> str:
    return f"IF({json_text.is_present(image)}, CAST(xxhash64(to_json({image})) AS DECIMAL(20)), 0)"


def _compute_event_checksums(events: DataFrame) -> DataFrame:
    payload_exprs = {
        name: f"variant_get(event, '$.payload.{name}')"
        for name in ("before", "after", "op")
    }
    has_before = json_text.is_present("before")
    has_after = json_text.is_present("after")
    expected_op = f"CASE WHEN {has_before} THEN IF({has_after}, 'u', 'd') WHEN {has_after} THEN 'c' END"
    raw_events = events.selectExpr("value", "op AS listed_op")
    parsed = with_computed_columns(
        raw_events, event=json_text.parse_normalised("value"), **payload_exprs
    )
    return parsed.selectExpr(
        f"CAST({has_before} AS BIGINT) AS out_rows",
        f"CAST({has_after} AS BIGINT) AS in_rows",
        f"IF({json_text.string_value('op')} = listed_op AND listed_op = {expected_op}, 0L, 1L) AS bad_events",
        f"{_image_checksum('after')} - {_image_checksum('before')} AS balance",
    )


def _compute_restore_checksums(
    old: DataFrame, new: DataFrame, table: TableSpec, time_zone: str | None
) -> DataFrame:
    text_expr = f"IF(old_copies = new_copies, NULL, {encoded_image('row', new.schema, table.columns, time_zone)})"
    row_counts = count_copies(old, new, table.json_columns)
    rows = with_computed_columns(
        row_counts, text=text_expr, image=json_text.parse_normalised("text")
    )
    return rows.selectExpr(
        "old_copies AS old_rows",
        "new_copies AS new_rows",
        f"(old_copies - new_copies) * {_image_checksum('image')} AS balance",
    )
