"""Load a data directory as lists of dictionaries and DuckDB views, with catalog lookups and row-level diffs."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cached_property
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from restitch.queries import catalog_sql
from tests.plain.values import (
    NOT_JSON,
    encode_field,
    encode_value,
    frozen,
    parse_json_object,
    parse_json,
)

LEDGER_KEY = ("account_id", "line_no")
LEDGER_VALUES = ("amount", "currency", "stage", "booked_at", "value_date", "memo")


class Column(NamedTuple):
    attnum: int
    name: str
    type_name: str
    precision: int


class Change(NamedTuple):
    op: str
    before: dict | None
    after: dict | None

    @property
    def row(self) -> dict:
        return self.before if self.after is None else self.after


def get_values(row: dict, column_names: Iterable[str]) -> tuple:
    return tuple(row[name] for name in column_names)


def table_of(row: dict) -> tuple[str, str]:
    return row["schema_name"], row["table_name"]


def group_by(rows: Iterable, key: Callable) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def typed_content(row: dict):
    """Normalize a typed row for comparison. For accounts, parse ``attrs`` as JSON and ignore ``flags`` order."""
    if "attrs" not in row:
        return frozen(row)
    parsed = parse_json(row["attrs"])
    attrs = ("text", row["attrs"]) if parsed is NOT_JSON else ("json", parsed)
    return frozen(
        row
        | {
            "attrs": attrs,
            "flags": None if row["flags"] is None else dict(row["flags"]),
        }
    )


def diff(
    old_rows: list[dict],
    new_rows: list[dict],
    key: Callable | None,
    normalize: Callable = typed_content,
) -> Iterator[Change]:
    """Yield the changes from ``old_rows`` to ``new_rows``.

    ``key`` extracts a row's key values, or is None for a keyless table.
    """
    get_join_key = normalize if key is None else lambda row: frozen(key(row))
    old_by_key = group_by(old_rows, get_join_key)
    new_by_key = group_by(new_rows, get_join_key)
    for join_key in {*old_by_key, *new_by_key}:
        before_rows, after_rows = old_by_key[join_key], new_by_key[join_key]
        if key is None:
            before_rows, after_rows = (
                before_rows[len(after_rows) :],
                after_rows[len(before_rows) :],
            )
        elif before_rows and after_rows and None not in join_key:
            yield from (
                Change("u", b, a)
                for b in before_rows
                for a in after_rows
                if normalize(b) != normalize(a)
            )
            continue
        yield from (Change("d", before, None) for before in before_rows)
        yield from (Change("c", None, after) for after in after_rows)


class Tables:
    """Provides access to the Parquet tables in a data directory."""

    def __init__(self, folder: Path):
        self.folder = str(folder)
        self._rows: dict[str, list[dict]] = {}
        self._duck = duckdb.connect()
        self._duck.execute("SET TimeZone = 'UTC'")
        for file in folder.glob("*.parquet"):
            self._duck.execute(f"CREATE VIEW {file.stem} AS FROM '{file}'")

    def sql(self, query: str) -> pa.Table:
        return pa.table(self._duck.sql(query))

    def rows(self, table_name: str, snap: int | None = None) -> list[dict]:
        """Return a table's rows. If ``snap`` is given, filter to that snapshot and drop the ``snap`` column."""
        if table_name not in self._rows:
            self._rows[table_name] = pq.read_table(
                f"{self.folder}/{table_name}.parquet"
            ).to_pylist()
        if snap is None:
            return self._rows[table_name]
        snapshot_rows = (
            row for row in self._rows[table_name] if row.get("snap", snap) == snap
        )
        return [
            {column: value for column, value in row.items() if column != "snap"}
            for row in snapshot_rows
        ]

    @cached_property
    def columns(self) -> dict[tuple[str, str], list[Column]]:
        """The non-dropped user columns of each table, in ``attnum`` order, with lower-case type names."""
        columns_by_table = defaultdict(list)
        for row in sorted(self.rows("cat_columns"), key=lambda row: row["attnum"]):
            if row["attnum"] > 0 and not row["is_dropped"]:
                precision = (
                    6 if row["time_precision"] is None else row["time_precision"]
                )
                column = Column(
                    row["attnum"],
                    row["column_name"],
                    row["type_name"].lower(),
                    precision,
                )
                columns_by_table[table_of(row)].append(column)
        return columns_by_table

    @cached_property
    def keys(self) -> dict[tuple[str, str], list[str]]:
        """The key columns of each existing table."""
        plans = self.sql(catalog_sql.DIFF_PLAN).to_pylist()
        return {
            table_of(plan): (
                plan["key_columns"].split(",") if plan["key_columns"] else []
            )
            for plan in plans
        }

    def published(self, publications: Sequence[str]) -> set[tuple[str, str]]:
        published_tables = {
            table_of(row)
            for row in self.rows("cat_publications")
            if row["pubname"] in publications
        }
        return published_tables & set(self.keys)

    @cached_property
    def images(self) -> list[dict]:
        """The row images with their parsed ``fields`` (None if the image is not a JSON object)."""
        rows = sorted(self.rows("row_images"), key=lambda row: row["image_id"])
        return [row | {"fields": parse_json_object(row["image"])} for row in rows]

    def sides(self, table_name: str) -> tuple[list[dict], list[dict]]:
        """Return the old and new snapshots of a stored table, aligned to the same columns."""
        if table_name != "accounts":
            return self.rows(table_name, 1), self.rows(table_name, 2)
        old_rows = [
            {column: row[column] for column in row if column != "legacy_code"}
            for row in self.rows("accounts_old")
        ]
        return old_rows, self.rows("accounts_new")

    def changes(self, table_name: str, key_columns: Sequence[str]) -> list[Change]:
        return list(
            diff(
                *self.sides(table_name),
                (lambda row: get_values(row, key_columns)) if key_columns else None,
            )
        )

    def ledger_changes(
        self, old_snap: int = 1, new_snap: int = 2
    ) -> dict[tuple[int, int], Change]:
        snapshots = self.rows("ledger_lines", old_snap), self.rows(
            "ledger_lines", new_snap
        )
        changes = diff(*snapshots, lambda row: get_values(row, LEDGER_KEY))
        return {get_values(change.row, LEDGER_KEY): change for change in changes}

    def encoded(
        self, table_name: str, row: dict | None, time_zone: str | None = None
    ) -> dict | None:
        """Encode a stored table's row as it would appear in a parsed change event."""
        if row is None:
            return None
        columns = self.columns["public", table_name]
        return {
            col.name: encode_value(
                row[col.name], col.type_name, col.precision, time_zone
            )
            for col in columns
        }

    def encoded_image(self, image: dict) -> dict:
        """Encode an exported row image's fields as they would appear in a parsed change event."""
        types = {
            col.name: (col.type_name, col.precision)
            for col in reversed(self.columns[table_of(image)])
        }
        return {
            name: encode_field(value, *types.get(name, [None]))
            for name, value in (image["fields"] or {}).items()
        }

    @cached_property
    def image_changes(self) -> dict[tuple[str, str], list[Change] | None]:
        """The row image changes for each existing table, or None if an image is malformed or missing columns."""
        by_snapshot = group_by(
            self.images, lambda image: (table_of(image), image["snap"])
        )
        return {
            table: self._diff_images(
                table, by_snapshot[table, 1], by_snapshot[table, 2]
            )
            for table in self.keys
        }

    def _diff_images(
        self, table: tuple[str, str], old_images: list[dict], new_images: list[dict]
    ) -> list[Change] | None:
        column_names = [column.name for column in self.columns[table]]
        key_columns = self.keys[table]
        if any(
            image["fields"] is None or set(column_names) - set(image["fields"])
            for image in old_images + new_images
        ):
            return None
        key = (
            (lambda image: get_values(image["fields"], key_columns))
            if key_columns
            else None
        )
        return list(
            diff(
                old_images,
                new_images,
                key,
                lambda image: frozen(get_values(image["fields"], column_names)),
            )
        )
