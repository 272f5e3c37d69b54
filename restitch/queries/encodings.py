"""Queries that encode values from typed tables and exported row images in change event format."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType, IntegerType, LongType, StringType

from restitch.functions import encoding, json_text, temporal
from restitch.functions.sql import quoted, with_computed_columns
from restitch.operators import images
from restitch.plans.spec import ColumnSpec
from restitch.queries.database import ACCOUNTS, DEVICES, NEW, ZONE, Database

# Columns shared by many tenant tables.
_COMMON_FIELDS = (
    ColumnSpec("id", "int8", LongType()),
    ColumnSpec("code", "text", StringType()),
    ColumnSpec("site", "int4", IntegerType()),
    ColumnSpec("seq", "int8", LongType()),
    ColumnSpec("ext_ref", "uuid", StringType()),
    ColumnSpec("paid", "bool", BooleanType()),
)

_PRECISION = {column.name: column.precision for column in ACCOUNTS.columns}


def encode_time_adaptive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode account times as milliseconds or microseconds since midnight, with invalid values in separate columns."""
    cutoff, sweep = (
        temporal.encode_time(name, str(_PRECISION[name]))
        for name in ("cutoff_time", "sweep_time")
    )
    return (
        Database(spark, data_dir)
        .new_accounts()
        .selectExpr(
            "account_id",
            f"CAST({cutoff} AS INT) AS cutoff_ms",
            "IF(cutoff_ms IS NULL, cutoff_time, NULL) AS cutoff_kept",
            f"{sweep} AS sweep_us",
            "IF(sweep_us IS NULL, sweep_time, NULL) AS sweep_kept",
        )
    )


def encode_timetz_iso(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise account ``timetz`` values to ISO format, preserving offsets. Invalid values pass through unchanged."""
    return (
        Database(spark, data_dir)
        .new_accounts()
        .selectExpr(
            "account_id",
            "call_time",
            f"{temporal.encode_zoned_time('call_time')} AS encoded",
        )
        .selectExpr(
            "account_id",
            "coalesce(encoded, call_time) AS call_iso",
            "call_time IS NOT NULL AND encoded IS NULL AS kept",
        )
    )


def encode_timestamp_zoned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode account wall-clock timestamps as epoch values, interpreting them in the database time zone."""
    return _encode_wall_times(Database(spark, data_dir).new_accounts(), ZONE)


def encode_timestamp_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode account wall-clock timestamps as epoch values, interpreting them as UTC."""
    return _encode_wall_times(Database(spark, data_dir).new_accounts(), None)


def _encode_wall_times(accounts: DataFrame, time_zone: str | None) -> DataFrame:
    return accounts.selectExpr(
        "account_id",
        f"{temporal.encode_wall_time('created_at', _PRECISION['created_at'], time_zone)} AS created_ms",
        f"{temporal.encode_wall_time('updated_at', _PRECISION['updated_at'], time_zone)} AS updated_us",
    )


def encode_decimal_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode account decimals as exact strings so that consumers do not lose precision."""
    return (
        Database(spark, data_dir)
        .new_accounts()
        .selectExpr(
            "account_id",
            f"{encoding.format_decimal('balance')} AS balance_text",
            f"{encoding.format_decimal('fee_rate')} AS fee_rate_text",
        )
    )


def encode_interval_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format account grace periods as PostgreSQL interval strings."""
    interval_expr = encoding.format_interval_struct("grace_period")
    return (
        Database(spark, data_dir)
        .new_accounts()
        .selectExpr("account_id", f"{interval_expr} AS grace_text")
    )


def encode_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each account as an event's JSON row image, and also return the re-encoded fields as columns."""
    json_text.allow_duplicate_keys(spark)
    accounts = Database(spark, data_dir).new_accounts()
    image_expr = encoding.encoded_image("row", accounts.schema, ACCOUNTS.columns)
    fields_schema = """balance STRING, fee_rate STRING, opened_on INT, cutoff_time STRING, call_time STRING,
               created_at BIGINT, updated_at BIGINT, last_login STRING, grace_period STRING, badge STRING"""
    return (
        with_computed_columns(
            accounts.selectExpr("account_id", "struct(*) AS row"), image=image_expr
        )
        .selectExpr(
            "account_id",
            f"from_json({json_text.round_oversized_numbers('image')}, '{fields_schema}') AS fields",
            "image",
        )
        .select("account_id", "fields.*", "image")
    )


def project_row_image(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialise each device as a JSON object of all 121 columns, key first, including null fields."""
    null_markers = ", ".join(
        f"IF(row.{quoted(name)} IS NULL, '.', '')" for name in DEVICES.column_names
    )
    return (
        Database(spark, data_dir)
        .rows(DEVICES, NEW)
        .selectExpr("struct(*) AS row")
        .selectExpr(
            "row.serial_no",
            f"{len(DEVICES.columns)} AS field_count",
            f"length(concat({null_markers})) AS null_count",
            f"{encoding.build_plain_image('row', DEVICES.column_names, DEVICES.keys)} AS image",
        )
    )


def decode_row_image(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each exported image's common fields into a typed record. Malformed images yield nulls instead of failing."""
    decoded = images.decode_images(Database(spark, data_dir).images(), _COMMON_FIELDS)
    return decoded.selectExpr("image_id", "record IS NOT NULL AS decoded", "record.*")


def encode_date_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all exported dates as days since the Unix epoch; ``kept`` flags values that pass through unchanged."""
    return _select_exported_texts(
        Database(spark, data_dir),
        "date",
        f"unix_date({temporal.parse_date('raw_text')}) AS epoch_days",
        "raw_text IS NOT NULL AND epoch_days IS NULL AS kept",
    )


def parse_timestamp_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all exported wall-clock timestamps, tolerating padding, extra fractional digits and unexpected offsets."""
    wall_time_expr = temporal.parse_wall_time("raw_text")
    return _select_exported_texts(
        Database(spark, data_dir), "timestamp", f"{wall_time_expr} AS wall_time"
    )


def encode_timestamp_observed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode exported timestamps as UTC epoch values, inferring the unit from the text if precision is inconclusive."""
    unit_expr = temporal.wall_text_unit("raw_text", "column.precision")
    return _select_exported_texts(
        Database(spark, data_dir),
        "timestamp",
        f"IF({temporal.parse_wall_time('raw_text')} IS NULL, NULL, {unit_expr}) AS time_unit",
        f"{temporal.encode_wall_text('raw_text', 'column.precision')} AS epoch_value",
    )


def encode_timestamptz_iso(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode exported ``timestamptz`` values as UTC ISO strings. Values without an offset use the database time zone."""
    utc_expr = temporal.encode_instant_text("raw_text", ZONE)
    return _select_exported_texts(
        Database(spark, data_dir),
        "timestamptz",
        f"coalesce({utc_expr}, raw_text) AS utc_text",
    )


def _select_exported_texts(
    database: Database, source_type: str, *output_exprs: str
) -> DataFrame:
    raw_values = images.extract_column_texts(
        database.images(), database.catalog(), [source_type]
    )
    return raw_values.selectExpr("image_id", "column.attnum", "raw_text", *output_exprs)


def encode_row_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every field of every exported row according to its catalog type."""
    database = Database(spark, data_dir)
    images_with_types = images.column_types(database.catalog().live_columns()).join(
        database.images(), "left"
    )
    return (
        images.with_encoded_fields(images_with_types)
        .selectExpr("image_id", "inline(fields)")
        .selectExpr(
            "image_id",
            "name AS field_name",
            "kind AS json_type",
            "IF(kind IN ('string', 'number', 'boolean'), text, NULL) AS value_text",
        )
    )
