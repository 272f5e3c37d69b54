"""Decode and encode the exported row images of many tables using column metadata from the catalog.

*Images* are rows of `restitch.sources.schemas.ROW_IMAGES`. Column types are materialized and then
joined by table, so thousands of tables with different schemas share a single Spark plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from restitch.functions import json_text
from restitch.functions.decoding import decode_row, extract_image_fields
from restitch.functions.encoding import NUMBER_ENCODED_TYPES, encode_text
from restitch.functions.sql import literal, with_computed_columns
from restitch.operators.skew import TableLookup
from restitch.plans.catalog import Catalog
from restitch.plans.spec import DATE_AND_TIME_TYPES, NUMERIC_TYPES, TABLE_ID, ColumnSpec

# Map of a table's live columns, keyed by name. For duplicate names, the first occurrence is kept.
_COLUMNS_BY_NAME = """map_from_entries(transform(
    filter(columns, (c, place) -> array_position(columns.name, c.name) = place + 1),
    c -> struct(c.name, named_struct('source_type', c.source_type, 'precision', c.precision))))"""


def with_members(
    images: DataFrame, parse_expr: str = json_text.parse_strict("image")
) -> DataFrame:
    """Add ``members``: the image as a map from field names to variants, or null if it is no JSON object."""
    json_text.allow_duplicate_keys(images.sparkSession)
    return with_computed_columns(images, members=json_text.members(parse_expr))


def project_images(
    images: DataFrame, parse_expr: str, field_names: Sequence[str]
) -> DataFrame:
    """Move ``image`` into ``excerpt``: a variant with only the fields in ``names``, or null if it is no JSON object.

    An image that may hold an escaped surrogate stays unparsed in ``image``. Names that differ only in unpaired
    ones make Spark fail the job, which an image that is dropped later must not do.
    """
    json_text.allow_duplicate_keys(images.sparkSession)
    may_have_surrogate = r"(contains(image, '\\ud') OR contains(image, '\\uD'))"
    projection = f"map_filter({json_text.members(parse_expr)}, (name, value) -> name IN {_sql_in_list(field_names)})"
    return images.selectExpr(
        "* EXCEPT (image)",
        f"IF({may_have_surrogate}, NULL, to_variant_object({projection})) AS excerpt",
        f"IF({may_have_surrogate}, image, NULL) AS image",
    )


def decode_images(images: DataFrame, columns: Sequence[ColumnSpec]) -> DataFrame:
    """Add ``record``: the named fields as a typed struct, or null if the image is no JSON object."""
    json_text.allow_duplicate_keys(images.sparkSession)
    parsed_images = with_computed_columns(
        images, fields=extract_image_fields(json_text.parse_strict("image"), columns)
    )
    return parsed_images.selectExpr(
        "* EXCEPT (fields)", f"{decode_row('fields', columns)} AS record"
    )


def extract_column_texts(
    images: DataFrame, catalog: Catalog, source_types: Sequence[str]
) -> DataFrame:
    """Return one row per image and live ``column`` whose type is in ``source_types``.

    ``raw_text`` is the column's string value in the image, or null if the field is missing or not a string.
    Images of tables with no matching column are never parsed.
    """
    parsed_images = with_members(
        TableLookup(catalog.live_columns(source_types)).join(images)
    )
    raw_text = json_text.string_value("members[c.name]")
    column_texts = (
        f"transform(columns, c -> named_struct('column', c, 'raw_text', {raw_text}))"
    )
    return parsed_images.selectExpr("image_id", *TABLE_ID, f"inline({column_texts})")


def column_types(table_columns: DataFrame, *extra_exprs: str) -> TableLookup:
    """Build a lookup from per-table ``columns`` that adds the ``column_types`` required by `with_encoded_fields`."""
    return TableLookup(
        table_columns.selectExpr(
            *TABLE_ID, f"{_COLUMNS_BY_NAME} AS column_types", *extra_exprs
        )
    )


def with_encoded_fields(images: DataFrame, time_zone: str | None = None) -> DataFrame:
    """Add ``fields``: every top-level image field, encoded for an event. Requires a ``column_types`` column.

    Each field is a struct of ``name``, ``kind`` (its JSON type after encoding) and ``text`` (the value of a string,
    or the JSON text of any other type). Date and time strings are encoded as in `restitch.functions.encoding`,
    numerics become strings exactly as written, and all other values are unchanged. ``fields`` is null if the image
    is not a JSON object.
    """
    kind = json_text.lossless_kind("members[name]", "content")
    raw_fields = f"""zip_with(map_keys(members), CAST(map_values(members) AS ARRAY<STRING>), (name, content) -> named_struct(
        'name', name, 'content', content, 'kind', {kind}, 'source_type', column_types[name].source_type))"""
    encoded_text = encode_text(
        "f.content", "f.source_type", "column_types[f.name].precision", time_zone
    )
    temporal_field = f"""transform(array({encoded_text}), encoded -> named_struct(
        'name', f.name,
        'kind', IF(encoded IS NOT NULL AND f.source_type IN {_sql_in_list(NUMBER_ENCODED_TYPES)}, 'number', 'string'),
        'text', coalesce(encoded, f.content)))[0]"""
    default_field = f"""named_struct(
        'name', f.name,
        'kind', IF(f.kind = 'number' AND f.source_type IN {_sql_in_list(NUMERIC_TYPES)}, 'string', f.kind),
        'text', {json_text.lossless_text("f.kind", "f.content")})"""
    is_temporal = (
        f"f.kind = 'string' AND f.source_type IN {_sql_in_list(DATE_AND_TIME_TYPES)}"
    )
    encoded_fields = f"transform({raw_fields}, f -> IF({is_temporal}, {temporal_field}, {default_field}))"
    parsed_images = with_members(images, json_text.parse_lossless("image"))
    return with_computed_columns(parsed_images, fields=encoded_fields).drop("members")


def image_json_expr(fields_expr: str) -> str:
    """Build the SQL that serializes an array of encoded fields to a JSON object. A null array yields null."""
    value_expr = f"IF(f.kind = 'string', {json_text.json_string('f.text')}, f.text)"
    members_expr = f"transform({fields_expr}, f -> concat({json_text.json_string('f.name')}, ':', {value_expr}))"
    return f"concat('{{', array_join({members_expr}, ','), '}}')"


def _sql_in_list(values: Sequence[str]) -> str:
    return f"({', '.join(map(literal, values))})"
