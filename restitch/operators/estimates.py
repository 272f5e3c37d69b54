"""Size estimates for a backfill and its message broker, computed before publishing."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restitch.functions.comparison import RowEquality
from restitch.functions.sql import any_of, get_field, floor_div, quoted
from restitch.operators.changes import CHANGED_ROW
from restitch.plans.spec import TableSpec

_MICROS_PER_DAY = 86_400_000_000

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_SKETCH_BITS = 14

# The relative rank error of the approximate quantiles is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def estimate_change_counts(
    old_df: DataFrame, new_df: DataFrame, table: TableSpec
) -> DataFrame:
    """Return ``estimated_changes`` per ``op`` by comparing 64-bit fingerprints instead of full rows.

    Only the fingerprints are shuffled and nothing is sorted, so the cost is largely independent of table width.
    There is no sampling: the only sources of error are hash collisions and duplicate keys, which count once.
    """
    equality = RowEquality(new_df, table.json_columns)
    union_df = old_df.selectExpr("struct(*) AS row", "false AS is_new").union(
        new_df.selectExpr("struct(*)", "true")
    )
    has_null_key = any_of(f"{get_field('row', name)} IS NULL" for name in table.keys)
    identity_hash = (
        f"IF({has_null_key}, NULL, {equality.fingerprint('row', table.keys or None)})"
    )
    content_hash = equality.fingerprint("row", table.value_names if table.keys else ())

    def count_unmatched(side: str, other_side: str) -> str:
        keyed_count = f"IF(identity IS NULL, {side}, IF({other_side} = 0, 1, 0))"
        return f"coalesce(sum({keyed_count if table.keys else f'greatest({side} - {other_side}, 0)'}), 0)"

    return (
        union_df.selectExpr(
            "is_new", f"{identity_hash} AS identity", f"{content_hash} AS content"
        )
        .groupBy("identity")
        .agg(
            F.expr("count_if(NOT is_new) AS olds"),
            F.expr("count_if(is_new) AS news"),
            F.expr("min(content) <> max(content) AS differs"),
        )
        .agg(
            F.expr(f"{count_unmatched('news', 'olds')} AS c"),
            F.expr("count_if(olds > 0 AND news > 0 AND differs) AS u"),
            F.expr(f"{count_unmatched('olds', 'news')} AS d"),
        )
        .selectExpr("stack(3, 'c', c, 'u', u, 'd', d) AS (op, estimated_changes)")
    )


def find_frequent_values(changes: DataFrame, column: str, share: float) -> DataFrame:
    """Return the column values that occur in at least ``share`` of the changes, with their ``estimated_changes``.

    Each task keeps a fixed-size frequent-items sketch, which avoids a shuffle by value. The count error is well
    under a quarter of the threshold: values at the threshold are always reported, and values just below it may be.
    """
    top_k = ceil(2 / share)
    top_k_expr = (
        f"approx_top_k({get_field(CHANGED_ROW, column)}, {top_k}, {16 * top_k})"
    )
    return (
        changes.agg(F.expr(f"{top_k_expr} AS frequent"), F.expr("count(*) AS total"))
        .selectExpr("total", "inline(frequent)")
        .filter(f"count >= total * {0.75 * share}")
        .selectExpr(f"item AS {quoted(column)}", "count AS estimated_changes")
    )


def compute_size_quantiles(
    messages: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Return per-topic body size statistics in bytes: exact count, total and maximum, and approximate quantiles."""
    fractions = ", ".join(str(percentile / 100) for percentile in percentiles)
    sizes = messages.filter("body IS NOT NULL").selectExpr(
        "seq_no", "topic", "octet_length(body) AS size"
    )
    return (
        sizes.distinct()
        .groupBy("topic")
        .agg(
            F.expr("count(*) AS message_count"),
            F.expr("sum(size) AS total_bytes"),
            F.expr("max(size) AS max_bytes"),
            F.expr(
                f"percentile_approx(size, array({fractions}), {_QUANTILE_ACCURACY}) AS quantiles"
            ),
        )
        .selectExpr(
            "* EXCEPT (quantiles)",
            *(
                f"quantiles[{i}] AS p{percentile}_bytes"
                for i, percentile in enumerate(percentiles)
            ),
        )
    )


def estimate_distinct_keys(messages: DataFrame) -> DataFrame:
    """Estimate the daily and cumulative number of distinct changed keys per topic and UTC day.

    Each day is aggregated into one HyperLogLog sketch. The cumulative count comes from their running union.
    """
    day_expr = f"date_from_unix_date(CAST({floor_div('unix_micros(enqueued_at)', _MICROS_PER_DAY)} AS INT))"
    keyed_messages = messages.filter("message_key IS NOT NULL").selectExpr(
        "seq_no", "topic", f"{day_expr} AS utc_day", "xxhash64(message_key) AS key_hash"
    )
    return (
        keyed_messages.distinct()
        .groupBy("topic", "utc_day")
        .agg(
            F.expr("count(*) AS message_count"),
            F.expr(f"hll_sketch_agg(key_hash, {_SKETCH_BITS}) AS sketch"),
        )
        .selectExpr(
            "* EXCEPT (sketch)",
            "hll_sketch_estimate(sketch) AS day_keys",
            "hll_sketch_estimate(hll_union_agg(sketch, true) OVER (PARTITION BY topic ORDER BY utc_day))"
            " AS running_keys",
        )
    )
