"""Equality semantics shared by every comparison in the library.

Comparisons are null-safe, including inside nested values. Strings must match exactly, NaN equals NaN and 0.0
equals -0.0. Array order is significant and map order is not. String columns listed in ``json_columns`` are
compared as parsed JSON, falling back to string comparison for invalid JSON.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from restitch.functions import json_text
from restitch.functions.sql import any_of, get_field, literal, named_struct


class RowEquality:
    """Builds SQL expressions that compare row structs with the schema of ``df``."""

    def __init__(self, df: DataFrame, json_columns: Collection[str] = ()):
        self._types = {field.name: field.dataType for field in df.schema}
        self._json_columns = {
            name for name in json_columns if isinstance(self._types[name], StringType)
        }
        if self._json_columns:
            json_text.allow_duplicate_keys(df.sparkSession)

    @property
    def columns(self) -> list[str]:
        """The column names, in schema order."""
        return list(self._types)

    def is_plain(self, name: str) -> bool:
        """Return whether the column can use Spark's native equality without normalisation."""
        return name not in self._json_columns and _supports_equality(self._types[name])

    def comparable(self, name: str, value: str) -> str:
        """Normalise a column's ``value`` so that Spark can compare and group by it."""
        if name in self._json_columns:
            return f"coalesce(concat('json ', {json_text.canonicalise(value)}), concat('text ', {value}))"
        return _to_comparable(value, self._types[name])

    def column_differs(
        self, name: str, left: str = "before", right: str = "after"
    ) -> str:
        """Build a predicate for whether two rows differ in the given column. Never null."""
        left_value = get_field(left, name)
        right_value = get_field(right, name)
        is_equal = f"{self.comparable(name, left_value)} <=> {self.comparable(name, right_value)}"
        if name in self._json_columns:
            # Most documents are unchanged, so short-circuit on identical strings to skip parsing.
            is_equal = f"{left_value} <=> {right_value} OR {is_equal}"
        return f"(NOT ({is_equal}))"

    def differs(
        self,
        left: str = "before",
        right: str = "after",
        columns: Iterable[str] | None = None,
    ) -> str:
        """Build a predicate for whether two rows differ in any of ``columns`` (default: all). Never null."""
        if columns is None and all(map(self.is_plain, self._types)):
            return f"(NOT ({left} <=> {right}))"
        names = self._types if columns is None else columns
        return any_of(self.column_differs(name, left, right) for name in names)

    def same_state(self, left: str, right: str) -> str:
        """Build a predicate for whether two rows are both null, or both non-null and equal."""
        return f"(({left} IS NULL) = ({right} IS NULL) AND NOT {self.differs(left, right)})"

    def op(self, left: str = "before", right: str = "after") -> str:
        """Derive the CDC operation (``'c'``, ``'u'`` or ``'d'``) from two versions of a row; null if unchanged."""
        return f"""CASE
            WHEN {left} IS NULL THEN IF({right} IS NULL, NULL, 'c')
            WHEN {right} IS NULL THEN 'd'
            WHEN {self.differs(left, right)} THEN 'u'
        END"""

    def changed_columns(self, left: str = "before", right: str = "after") -> str:
        """Build an array of the names of columns that differ between two rows, in schema order."""
        names = (
            f"IF({self.column_differs(name, left, right)}, {literal(name)}, NULL)"
            for name in self._types
        )
        return f"array_compact(array({', '.join(names)}))"

    def fingerprint(
        self, row: str, columns: Iterable[str] | None = None, seed: int = 0
    ) -> str:
        """Build a 64-bit hash of ``columns`` (default: all). Rows equal in those columns have the same hash."""
        hash_args = [str(seed)]
        for name in self._types if columns is None else columns:
            value = get_field(row, name)
            if name in self._json_columns:
                value = self.comparable(name, value)
            hash_args.append(_hash_inputs(value, self._types[name]))
        return f"xxhash64({', '.join(hash_args)})"


def _supports_equality(data_type: DataType) -> bool:
    if isinstance(data_type, ArrayType):
        return _supports_equality(data_type.elementType)
    if isinstance(data_type, StructType):
        return all(_supports_equality(field.dataType) for field in data_type)
    return not isinstance(data_type, (MapType, VariantType))


def _to_comparable(value: str, data_type: DataType) -> str:
    """Recursively convert maps to sorted entry arrays and variants to canonical JSON."""
    if _supports_equality(data_type):
        return value
    if isinstance(data_type, ArrayType):
        return f"transform({value}, _item -> {_to_comparable('_item', data_type.elementType)})"
    if isinstance(data_type, MapType):
        return f"sort_array({_to_comparable(f'map_entries({value})', ArrayType(_entry_type(data_type)))})"
    if isinstance(data_type, StructType):
        fields = {
            field.name: _to_comparable(get_field(value, field.name), field.dataType)
            for field in data_type
        }
        return f"IF({value} IS NULL, NULL, {named_struct(fields)})"
    return json_text.canonicalise(f"to_json({value})")


def _hash_inputs(value: str, data_type: DataType) -> str:
    """Build the arguments for ``xxhash64``. It skips nulls, so each value is preceded by a null flag."""
    if isinstance(data_type, ArrayType):
        content = f"transform({value}, _item -> xxhash64({_hash_inputs('_item', data_type.elementType)}))"
    elif isinstance(data_type, MapType):
        entry_hash = f"xxhash64({_hash_inputs('_item', _entry_type(data_type))})"
        content = f"sort_array(transform(map_entries({value}), _item -> {entry_hash}))"
    elif isinstance(data_type, StructType):
        content = ", ".join(
            _hash_inputs(get_field(value, field.name), field.dataType)
            for field in data_type
        )
    else:
        content = _to_comparable(value, data_type)
    return f"{value} IS NULL, {content}"


def _entry_type(map_type: MapType) -> StructType:
    return StructType().add("key", map_type.keyType).add("value", map_type.valueType)
