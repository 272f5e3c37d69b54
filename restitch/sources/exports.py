"""Read and write restores as text exports: CSV with a header, or JSON Lines.

A lost value would be published as a change, so both formats are lossless and a malformed record fails the
job. CSV follows PostgreSQL's ``COPY`` dialect: an unquoted empty field for null, ``""`` for an empty string,
doubled quotes, and line breaks inside quoted fields. Multiline CSV is not splittable, so large tables should
be exported as multiple files.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from restitch.functions.sql import all_of, literal, quoted
from restitch.plans.spec import TableSpec
from restitch.sources.restores import MissingTableError, Restore
from restitch.storage.files import SharedPath

FORMATS = ("csv", "json")

_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Spark reads any field equal to nullValue as null, even if quoted. Use a sentinel that cannot occur in
# PostgreSQL data so that only unquoted empty fields are read as null.
_CSV_READ_OPTIONS = {
    "multiLine": True,
    "nullValue": "\0null",
    "enforceSchema": False,
    "unescapedQuoteHandling": "RAISE_ERROR",
    "mode": "FAILFAST",
}
_TIMESTAMP_FORMAT_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}


@dataclass(frozen=True)
class ExportRestore(Restore):
    """A restore stored as text exports under ``path/schema/table``.

    ``schemas`` maps each ``schema.table`` to a DDL schema in file column order, e.g. ``"id BIGINT, note STRING"``.
    """

    path: str
    format: str
    schemas: Mapping[str, str]

    is_slow = True

    def __post_init__(self) -> None:
        _validate_format(self.format)

    def read(self, spark: SparkSession, table: TableSpec) -> DataFrame:
        """Read the table with its declared schema. Records with a null primary key are treated as malformed."""
        table_dir = SharedPath(spark, f"{self.path}/{table.schema}/{table.name}")
        if table.full_name not in self.schemas or not table_dir.exists():
            raise MissingTableError(f"no stored source for {table.full_name}")
        df = read_export(
            spark,
            table_dir.escaped(),
            self.format,
            StructType.fromDDL(self.schemas[table.full_name]),
        )
        if not (table.keys and table.key_is_primary):
            return df
        has_key = all_of(f"{quoted(name)} IS NOT NULL" for name in table.keys)
        return _validate_rows(
            df, has_key, f"a record in {table_dir} has no primary key"
        )


def read_export(
    spark: SparkSession, path: str, format: str, schema: StructType
) -> DataFrame:
    """Read an export. A malformed record or mismatched header raises an error when an action runs."""
    _validate_format(format)
    if format == "csv":
        return spark.read.options(
            **_CSV_DIALECT, **_CSV_READ_OPTIONS, timeZone="UTC"
        ).csv(path, schema)
    # Parse each line as an array, because Spark's JSON source silently drops a second record on the same line.
    records = F.from_json(
        F.expr("concat('[', value, ']')"),
        f"ARRAY<STRUCT<{schema.toDDL()}>>",
        {"mode": "FAILFAST", "timeZone": "UTC"},
    )
    lines = (
        spark.read.text(path)
        .filter("trim(value) <> ''")
        .select(F.posexplode_outer(records))
    )
    return _validate_rows(
        lines, "pos = 0 AND col IS NOT NULL", f"a line in {path} is not one record"
    ).select("col.*")


def write_export(df: DataFrame, path: str, format: str) -> None:
    """Write ``df`` to a new directory so that it round-trips losslessly through `read_export`."""
    _validate_format(format)
    dialect = _CSV_DIALECT if format == "csv" else {"ignoreNullFields": False}
    df.write.options(**dialect, **_TIMESTAMP_FORMAT_OPTIONS).save(path, format=format)


def _validate_rows(df: DataFrame, condition: str, error_msg: str) -> DataFrame:
    return df.filter(f"IF({condition}, true, raise_error({literal(error_msg)}))")


def _validate_format(format: str) -> None:
    if format not in FORMATS:
        raise ValueError(f"exports are {' or '.join(FORMATS)}, not {format!r}")
