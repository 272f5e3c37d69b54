"""Source table and column specifications used by jobs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import DataType, StructField, StructType

from restitch.functions.temporal import DEFAULT_PRECISION

# Columns that identify the source table in DataFrames holding rows from multiple tables.
TABLE_ID = ["schema_name", "table_name"]

# PostgreSQL type names, grouped by how their values are handled.
TIME_TYPES = ("time", "timetz", "timestamp", "timestamptz")
DATE_AND_TIME_TYPES = ("date", *TIME_TYPES)
NUMERIC_TYPES = ("numeric", "decimal")
JSON_TYPES = ("json", "jsonb")


@dataclass(frozen=True)
class ColumnSpec:
    """A source column.

    ``type_name`` is the case-insensitive PostgreSQL type name, and ``precision`` is the number of fractional-second
    digits for time types. ``data_type`` is only required to parse the column from text, such as exports or events.
    """

    name: str
    type_name: str
    data_type: DataType | None = None
    precision: int = DEFAULT_PRECISION

    @property
    def source_type(self) -> str:
        """The lowercase PostgreSQL type name."""
        return self.type_name.lower()


@dataclass(frozen=True)
class TableSpec:
    """A source table with its live columns and optional row key.

    A primary key is assumed to be non-null and unique. Any other key may contain nulls and is checked for duplicates.
    """

    schema: str
    name: str
    columns: tuple[ColumnSpec, ...]
    keys: tuple[str, ...] = ()
    key_is_primary: bool = True

    def __post_init__(self) -> None:
        unknown_keys = [key for key in self.keys if key not in self.column_names]
        if unknown_keys:
            raise ValueError(
                f"the key of {self.full_name} names unknown columns: {', '.join(unknown_keys)}"
            )

    @property
    def full_name(self) -> str:
        """The qualified ``schema.table`` name, which is also the table's topic in the change feed."""
        return f"{self.schema}.{self.name}"

    @property
    def column_names(self) -> list[str]:
        """All column names, in table order."""
        return [column.name for column in self.columns]

    @property
    def value_names(self) -> list[str]:
        """The names of the non-key columns."""
        return [name for name in self.column_names if name not in self.keys]

    @property
    def json_columns(self) -> list[str]:
        """The names of the JSON and numeric columns, which are compared as parsed JSON when stored as text."""
        return [
            column.name
            for column in self.columns
            if column.source_type in JSON_TYPES + NUMERIC_TYPES
        ]

    @property
    def row_type(self) -> StructType:
        """The declared Spark schema of a row."""
        untyped_columns = [
            column.name for column in self.columns if column.data_type is None
        ]
        if untyped_columns:
            raise ValueError(
                f"{self.full_name} declares no Spark type for: {', '.join(untyped_columns)}"
            )
        return StructType(
            [StructField(column.name, column.data_type) for column in self.columns]
        )
