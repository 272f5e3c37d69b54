"""Preflight data quality checks for issues that would fail a backfill or affect downstream consumers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restitch.functions import temporal
from restitch.functions.encoding import encode_text
from restitch.functions.sql import literal, quoted, named_struct
from restitch.operators.image_diff import digest_images
from restitch.operators.images import extract_column_texts, with_members
from restitch.operators.skew import TableLookup, smaller_tasks
from restitch.plans.catalog import Catalog
from restitch.plans.spec import DATE_AND_TIME_TYPES, TABLE_ID
from restitch.storage.workspace import materialize

# A short key takes about a quarter of a digest's bytes in a shuffle, but nearly as much memory once it is grouped.
_KEY_COMPRESSION = 4


def describe_sides(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return row and null counts per ``side`` and column. Each side is aggregated in one scan."""

    def profile_side(side: str, df: DataFrame) -> DataFrame:
        column_names = ", ".join(map(literal, df.columns))
        non_null_counts = ", ".join(f"count({quoted(name)})" for name in df.columns)
        return (
            df.selectExpr(
                "count(*) AS row_count", f"array({non_null_counts}) AS filled"
            )
            .selectExpr(
                "*", f"posexplode(array({column_names})) AS (place, column_name)"
            )
            .selectExpr(
                f"'{side}' AS side",
                "column_name",
                "place + 1 AS column_no",
                "row_count",
                "row_count - filled[place] AS null_count",
            )
        )

    return profile_side("old", old).union(profile_side("new", new))


def find_dst_transition_rows(df: DataFrame, column: str, time_zone: str) -> DataFrame:
    """Return the rows whose local time falls in a DST gap or overlap in ``time_zone``.

    Adds ``problem`` and both encodings of the value: ``zoned_us`` and ``utc_us``.
    """
    local_time = quoted(column)
    return df.selectExpr(
        "*",
        f"{temporal.classify_dst_transition(local_time, time_zone)} AS problem",
        f"{temporal.epoch_micros(temporal.to_utc(local_time, time_zone))} AS zoned_us",
        f"{temporal.epoch_micros(local_time)} AS utc_us",
    ).filter("problem IS NOT NULL")


def profile_key_uniqueness(images: DataFrame, catalog: Catalog) -> DataFrame:
    """Count JSON objects with null or duplicate keys per keyed table and restore. Runs eagerly."""
    with smaller_tasks(images.sparkSession, _KEY_COMPRESSION):
        plans = catalog.without_types().table_plans().filter("size(key) > 0")
        digests = digest_images(images, plans, keys_only=True).filter("is_object")
        return materialize(_count_keys(digests), "key-counts")


def _count_keys(digests: DataFrame) -> DataFrame:
    key_counts = digests.groupBy(*TABLE_ID, "snap", "key_digest").agg(
        F.expr("count(*) AS images")
    )
    return (
        key_counts.groupBy(*TABLE_ID, "snap")
        .agg(
            F.expr("sum(images) AS image_count"),
            F.expr("sum(IF(key_digest IS NULL, images, 0)) AS null_key_rows"),
            F.expr("count_if(key_digest IS NOT NULL AND images > 1) AS repeated_keys"),
            F.expr("sum(IF(key_digest IS NULL, 0, images - 1)) AS surplus_rows"),
        )
        .selectExpr("*", "repeated_keys = 0 AS is_unique")
    )


def detect_schema_drift(images: DataFrame, catalog: Catalog) -> DataFrame:
    """Count JSON objects that are missing a current column or have an extra field, per table, restore and field."""

    def build_drift_expr(fields_expr: str, drift_type: str) -> str:
        return f"transform({fields_expr}, name -> {named_struct({'field_name': 'name', 'drift': literal(drift_type)})})"

    expected_columns = catalog.table_columns().selectExpr(
        *TABLE_ID, "columns.name AS column_names"
    )
    missing = build_drift_expr(
        "array_except(column_names, map_keys(members))", "missing"
    )
    extra = build_drift_expr("array_except(map_keys(members), column_names)", "extra")
    return (
        with_members(TableLookup(expected_columns).join(images))
        .selectExpr(*TABLE_ID, "snap", f"inline(concat({missing}, {extra}))")
        .groupBy(*TABLE_ID, "snap", "field_name", "drift")
        .agg(F.expr("count(*) AS image_count"))
    )


def find_unconvertible_values(
    images: DataFrame, catalog: Catalog, time_zone: str | None = None
) -> DataFrame:
    """Find date and time columns with strings that would be sent unconverted, and each column's most frequent one.

    Convertible strings are aggregated into one group before the shuffle; only the others are counted by value.
    """
    group_cols = [*TABLE_ID, "attnum", "column_name", "type_name"]
    # Precision only determines the output unit; it never makes a conversion fail.
    encoded = encode_text(
        "raw_text", "column.source_type", str(temporal.DEFAULT_PRECISION), time_zone
    )
    raw_values = extract_column_texts(images, catalog, DATE_AND_TIME_TYPES).filter(
        "raw_text IS NOT NULL"
    )
    return (
        raw_values.selectExpr(
            *TABLE_ID,
            "column.attnum",
            "column.name AS column_name",
            "column.source_type AS type_name",
            f"IF({encoded} IS NULL, raw_text, NULL) AS bad_value",
        )
        .groupBy(*group_cols, "bad_value")
        .agg(F.expr("count(*) AS strings"))
        .groupBy(*group_cols)
        .agg(
            F.expr("sum(strings) AS value_count"),
            F.expr("sum(strings) FILTER (WHERE bad_value IS NOT NULL) AS bad_count"),
            F.expr(
                "min(struct(-strings, bad_value)) FILTER (WHERE bad_value IS NOT NULL) AS commonest"
            ),
        )
        .filter("bad_count > 0")
        .selectExpr("* EXCEPT (commonest)", "commonest.bad_value AS top_bad_value")
    )
