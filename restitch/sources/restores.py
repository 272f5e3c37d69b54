"""Read tables from restores, which are point-in-time snapshots of a database."""

from __future__ import annotations

import re
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    LongType,
    StructType,
)

from restitch.functions.comparison import RowEquality
from restitch.functions.sql import literal, quoted
from restitch.plans.spec import TableSpec
from restitch.storage.files import SharedPath

# Column holding the restore number when multiple restores are stored in the same files.
RESTORE_COLUMN = "snap"

_MAX_DECIMAL_PRECISION = 38


class MissingTableError(LookupError):
    """Raised when a table is missing from a restore."""


class MissingColumnsError(LookupError):
    """Raised when a restored table is missing columns required for comparison."""


class UnknownTimeZoneError(LookupError):
    """Raised when a restore may have a time zone but it cannot be determined."""


class Restore(ABC):
    """Base class for reading tables from a database snapshot. Subclasses are dataclasses."""

    # Whether rescanning a table is more expensive than staging it as Parquet.
    is_slow = False

    @abstractmethod
    def read(self, spark: SparkSession, table: TableSpec) -> DataFrame:
        """Read all stored source columns of the table. Raises `MissingTableError` if it does not exist."""

    def identity(self) -> object:
        """Return a JSON-serializable value that uniquely identifies this restore."""
        return asdict(self)

    def time_zone(self, spark: SparkSession) -> str | None:
        """Return the time zone the database uses to interpret local timestamps, if the restore sets one."""
        return None


@dataclass(frozen=True)
class FileRestore(Restore):
    """A restore stored in a self-describing file format, such as Parquet or ORC.

    Tables are read from ``path/schema/table``, unless ``tables`` maps each ``schema.table`` to a path relative to
    ``path``. If ``number`` is set, files containing multiple restores are filtered to that restore.
    """

    path: str
    format: str = "parquet"
    tables: Mapping[str, str] | None = None
    number: int | None = None

    def read(self, spark: SparkSession, table: TableSpec) -> DataFrame:
        """See `Restore.read`."""
        relative_path = (
            f"{table.schema}/{table.name}"
            if self.tables is None
            else self.tables.get(table.full_name)
        )
        table_path = SharedPath(spark, f"{self.path}/{relative_path}")
        if relative_path is None or not table_path.exists():
            raise MissingTableError(f"no stored source for {table.full_name}")
        df = spark.read.load(table_path.escaped(), format=self.format)
        if self.number is None or RESTORE_COLUMN not in df.columns:
            return df
        return select_restore(df, self.number)


@dataclass(frozen=True)
class TableRestore(Restore):
    """A restore whose tables are registered in a Spark catalog, in schemas ending in ``schema_suffix``.

    If a suffix is set, as it is for staged tables, schema and table names are sanitized with `catalog_name`.
    """

    catalog: str | None = None
    schema_suffix: str = ""

    def read(self, spark: SparkSession, table: TableSpec) -> DataFrame:
        """See `Restore.read`."""
        names = (table.schema + self.schema_suffix, table.name)
        parts = (
            self.catalog,
            *(map(catalog_name, names) if self.schema_suffix else names),
        )
        qualified_name = ".".join(quoted(part) for part in parts if part)
        if not spark.catalog.tableExists(qualified_name):
            raise MissingTableError(
                f"no stored source for {table.full_name}: {qualified_name} does not exist"
            )
        return spark.table(qualified_name)


def catalog_name(name: str) -> str:
    """Sanitize ``name`` for Spark's catalog, appending a hash to avoid collisions if the name changes.

    The catalog is case-insensitive and rejects most special characters, whereas a database may contain both
    ``parcels`` and ``"Parcels"``.
    """
    sanitized = re.sub("[^a-z0-9_]", "_", name.lower())
    return (
        name
        if sanitized == name
        else f"{sanitized}_{sha256(name.encode()).hexdigest()[:12]}"
    )


def select_restore(df: DataFrame, restore_number: int) -> DataFrame:
    """Filter ``df`` to a single restore and drop the restore number column."""
    return df.filter(f"{RESTORE_COLUMN} = {restore_number:d}").drop(RESTORE_COLUMN)


def read_aligned_pair(
    spark: SparkSession, old: Restore, new: Restore, table: TableSpec
) -> tuple[DataFrame, DataFrame]:
    """Read a table's current columns from both restores and align their schemas for comparison."""
    if not table.columns:
        raise MissingColumnsError(
            f"the catalog lists no live column of {table.full_name}"
        )
    return align_schemas(
        old.read(spark, table), new.read(spark, table), table.column_names
    )


def align_schemas(
    old: DataFrame, new: DataFrame, columns: Sequence[str] | None = None
) -> tuple[DataFrame, DataFrame]:
    """Select ``columns`` (by default those of ``new``) from both DataFrames and cast them to common types.

    Columns are matched by exact name. Columns dropped since the old restore are ignored. A selected column missing
    from either side is an error, because its values are unknown. A column whose type changed is cast to the new
    type, or to a wider numeric type if old values would lose precision. If no type fits both sides, the first lossy
    cast fails the job with the column name, so that a cast never masks a change.
    """
    selected_cols = new.columns if columns is None else list(columns)
    old_types, new_types = (
        {field.name: field.dataType for field in df.schema} for df in (old, new)
    )
    for side, types in (("old", old_types), ("new", new_types)):
        missing_cols = [name for name in selected_cols if name not in types]
        if missing_cols:
            raise MissingColumnsError(
                f"columns missing in the {side} restore: {', '.join(missing_cols)}"
            )

    old, new = (df.selectExpr(*map(quoted, selected_cols)) for df in (old, new))
    cols_to_cast = [
        name
        for name in selected_cols
        if old_types[name].simpleString() != new_types[name].simpleString()
    ]
    if not cols_to_cast:
        return old, new
    target_types = {
        name: _common_type(old_types[name], new_types[name]) for name in cols_to_cast
    }

    def cast_columns(df: DataFrame) -> DataFrame:
        return df.withColumns(
            {
                name: _checked_cast(df, name, target)
                for name, target in target_types.items()
            }
        )

    return cast_columns(old), cast_columns(new)


def _common_type(old: DataType, new: DataType) -> DataType:
    if isinstance(old, IntegralType) and isinstance(new, IntegralType):
        return LongType()
    if isinstance(old, DoubleType) and isinstance(new, FloatType):
        return old
    if isinstance(old, DecimalType) and isinstance(new, DecimalType):
        scale = max(old.scale, new.scale)
        precision = scale + max(old.precision - old.scale, new.precision - new.scale)
        return (
            DecimalType(precision, scale)
            if precision <= _MAX_DECIMAL_PRECISION
            else new
        )
    return new


def _checked_cast(df: DataFrame, name: str, target: DataType) -> Column:
    """Cast the column to ``target``, failing the job if any value does not round-trip losslessly."""
    source = next(field.dataType for field in df.schema if field.name == name)
    col_expr, equality = quoted(name), RowEquality(df)
    if source.simpleString() == target.simpleString():
        return F.col(col_expr)
    cast_expr = f"try_cast({col_expr} AS {_type_sql(target)})"
    round_trip_expr = f"try_cast({cast_expr} AS {_type_sql(source)})"
    msg = literal(
        f"column {name} has values of type {source.simpleString()} that {target.simpleString()} cannot hold"
    )
    is_lossless = f"{equality.comparable(name, round_trip_expr)} <=> {equality.comparable(name, col_expr)}"
    return F.expr(f"IF({is_lossless}, {cast_expr}, raise_error({msg}))")


def _type_sql(data_type: DataType) -> str:
    return StructType().add("value", data_type).toDDL().removeprefix("value ")
