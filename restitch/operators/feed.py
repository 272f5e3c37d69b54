"""Validate, decode and compact the live change feed, and detect gaps that require a backfill.

*Messages* are rows of `restitch.sources.schemas.FEED_MESSAGES`. Each body is parsed once, in the scan stage,
and only the extracted values are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restitch.functions import json_text
from restitch.functions.decoding import (
    decode_row,
    extract_image_fields,
    count_decode_failures,
)
from restitch.functions.sql import (
    all_of,
    get_field,
    floor_div,
    literal,
    with_computed_columns,
)
from restitch.operators.changes import key_struct_expr
from restitch.operators.skew import with_previous
from restitch.plans.spec import TableSpec

_PAYLOAD_SCHEMA = "STRUCT<op: VARIANT, ts_ms: VARIANT, before: VARIANT, after: VARIANT>"
_IMAGE_EXPR = "IF(op = 'd', payload.before, payload.after)"
_BODY_DIGEST_EXPR = "unhex(sha2(body, 256)) AS body_digest"


def parse_messages(messages: DataFrame) -> DataFrame:
    """Add ``verdict``, ``payload`` (a struct of variants) and, for valid messages, ``op`` and ``ts_ms``.

    ``verdict`` is the first matching validation status: ``tombstone``, ``not_json``, ``no_payload``, ``bad_op``,
    ``bad_time``, ``no_image`` or ``valid``. Supports streaming DataFrames.
    """
    json_text.allow_duplicate_keys(messages.sparkSession)
    verdict_expr = f"""CASE
        WHEN body IS NULL THEN 'tombstone'
        WHEN document IS NULL THEN 'not_json'
        WHEN payload IS NULL THEN 'no_payload'
        WHEN (op IN ('c', 'u', 'd')) IS NOT TRUE THEN 'bad_op'
        WHEN ts_ms IS NULL THEN 'bad_time'
        WHEN NOT {json_text.is_object(_IMAGE_EXPR)} THEN 'no_image'
        ELSE 'valid'
    END"""
    parsed_messages = with_computed_columns(
        messages,
        document=json_text.parse_strict("body"),
        payload=f"try_variant_get(document, '$.payload', '{_PAYLOAD_SCHEMA}')",
        op=json_text.string_value("payload.op"),
        ts_ms=json_text.integer_value("payload.ts_ms"),
        verdict=verdict_expr,
    )
    return parsed_messages.selectExpr(
        "* EXCEPT (document, op, ts_ms)",
        "IF(verdict = 'valid', op, NULL) AS op",
        "IF(verdict = 'valid', ts_ms, NULL) AS ts_ms",
    )


def decode_events(
    messages: DataFrame, table: TableSpec, time_zone: str | None = None
) -> DataFrame:
    """Apply `parse_messages` to the topic of one keyed table and decode each event's row image.

    Adds the typed structs ``key`` and ``row`` (the new row, or the old one for a delete) and ``undecoded``,
    the number of values set to null because decoding failed. An otherwise valid message with an incomplete key
    is marked ``bad_key``. Messages are not deduplicated. Supports streaming DataFrames.
    """
    decoded_messages = with_computed_columns(
        parse_messages(messages.filter(f"topic = {literal(table.full_name)}")),
        fields=extract_image_fields(
            f"IF(verdict = 'valid', {_IMAGE_EXPR}, NULL)", table.columns
        ),
        row=decode_row("fields", table.columns, time_zone),
    )
    has_key = all_of(f"{get_field('row', name)} IS NOT NULL" for name in table.keys)
    return decoded_messages.selectExpr(
        "* EXCEPT (verdict, fields)",
        f"IF(verdict = 'valid' AND NOT {has_key}, 'bad_key', verdict) AS verdict",
        f"{key_struct_expr('row', table.keys)} AS key",
        f"{count_decode_failures('fields', 'row', table.columns)} AS undecoded",
    )


def decode_valid_events(
    messages: DataFrame, table: TableSpec, time_zone: str | None = None
) -> DataFrame:
    """Return only the valid rows from `decode_events`."""
    return decode_events(messages, table, time_zone).filter("verdict = 'valid'")


def find_outages(messages: DataFrame, min_gap_ms: int) -> DataFrame:
    """Find gaps of at least ``min_gap_ms`` between the event times of valid messages, numbered chronologically.

    Such a gap cannot fit inside a time bucket of that length, so messages are first aggregated to the minimum and
    maximum timestamp per bucket. The global window then sorts only a few rows per day, regardless of message volume.
    """
    time_buckets = (
        parse_messages(messages)
        .filter("verdict = 'valid'")
        .groupBy(F.expr(floor_div("ts_ms", min_gap_ms)))
        .agg(F.expr("min(ts_ms) AS first_ms"), F.expr("max(ts_ms) AS last_ms"))
    )
    return (
        time_buckets.selectExpr(
            "lag(last_ms) OVER (ORDER BY first_ms) AS lost_ms", "first_ms AS back_ms"
        )
        .filter(f"try_add(lost_ms, {min_gap_ms:d}) <= back_ms")
        .selectExpr(
            "row_number() OVER (ORDER BY back_ms) AS outage_no",
            "*",
            "try_subtract(back_ms, lost_ms) AS gap_ms",
        )
    )


def compact_events(
    events: DataFrame, table: TableSpec, time_zone: str | None = None
) -> DataFrame:
    """Compact `decode_valid_events` output to one net change per ``key``, as a diff of two restores would produce.

    ``before`` comes from the first event and ``after`` from the last; rows inserted and then deleted are omitted.
    Also returns ``event_count``, ``first_seq_no`` and ``last_seq_no``. Events are deduplicated by message body.
    """
    with_old_fields = with_computed_columns(
        events, old_fields=extract_image_fields("payload.before", table.columns)
    )
    before_expr = f"{decode_row('old_fields', table.columns, time_zone)} AS before"
    boundary_events = (
        _deduplicate_events(with_old_fields, ["key", "ts_ms", "op", before_expr, "row"])
        .groupBy("key")
        .agg(
            F.expr("count(*) AS event_count"),
            F.expr(
                "min_by(struct(seq_no, op, before), struct(ts_ms, seq_no)) AS first"
            ),
            F.expr("max_by(struct(seq_no, op, row), struct(ts_ms, seq_no)) AS last"),
        )
    )
    return boundary_events.filter("first.op <> 'c' OR last.op <> 'd'").selectExpr(
        "key",
        "CASE WHEN first.op = 'c' THEN 'c' WHEN last.op = 'd' THEN 'd' ELSE 'u' END AS op",
        "IF(first.op = 'c', NULL, first.before) AS before",
        "IF(last.op = 'd', NULL, last.row) AS after",
        "event_count",
        "first.seq_no AS first_seq_no",
        "last.seq_no AS last_seq_no",
    )


def find_continuity_breaks(events: DataFrame, block_ms: int = 60_000) -> DataFrame:
    """Return the `decode_valid_events` rows inconsistent with their key's previous event, with the ``break_kind``.

    Hot keys are processed in parallel, in time blocks of ``block_ms``. Events are deduplicated by message body.
    """
    normalised = f"variant_get({json_text.parse_normalised('body')}, '$.payload', '{_PAYLOAD_SCHEMA}')"
    payloads = with_computed_columns(
        events,
        exact=f"IF({json_text.needs_normalising('body')}, {normalised}, payload)",
    )
    digest_exprs = (
        f"IF({json_text.is_object(f'exact.{side}')}, xxhash64(to_json(exact.{side})), NULL) AS {side}_digest"
        for side in ("before", "after")
    )
    lagged_events = with_previous(
        _deduplicate_events(payloads, ["key", "ts_ms", "op", *digest_exprs]),
        group=["key"],
        order=["ts_ms", "seq_no"],
        block=floor_div("ts_ms", block_ms),
        value="struct(seq_no, op, after_digest)",
    )
    break_kind_expr = """CASE
        WHEN previous.op = 'd' THEN IF(op = 'c', NULL, 'missed_insert')
        WHEN op = 'c' THEN 'missed_delete'
        WHEN before_digest <> previous.after_digest THEN 'missed_update'
    END"""
    return (
        lagged_events.filter("previous IS NOT NULL")
        .selectExpr(
            "seq_no",
            "previous.seq_no AS previous_seq_no",
            "key",
            f"{break_kind_expr} AS break_kind",
        )
        .filter("break_kind IS NOT NULL")
    )


def _deduplicate_events(events: DataFrame, select_exprs: Sequence[str]) -> DataFrame:
    """Deduplicate by body, keeping the lowest ``seq_no`` and ``select_exprs``, which must derive from the body."""
    projected = events.selectExpr("seq_no", _BODY_DIGEST_EXPR, *select_exprs)
    return (
        projected.groupBy(*projected.columns[1:])
        .agg(F.expr("min(seq_no) AS seq_no"))
        .drop("body_digest")
    )
