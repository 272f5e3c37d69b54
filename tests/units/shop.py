"""A small file-backed database for end-to-end job tests."""

from __future__ import annotations

import json
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from restitch.sources import schemas

_CATALOG = {
    "tables": schemas.CATALOG_TABLES,
    "publications": schemas.CATALOG_PUBLICATIONS,
    "columns": schemas.CATALOG_COLUMNS,
    "indexes": schemas.CATALOG_INDEXES,
}


class Shop:
    """Two restores and a catalog under one directory. All tables are in schema ``shop`` and publication ``all``."""

    def __init__(self, folder: Path):
        self.folder = folder
        self.output = folder / "output"
        self._catalog = {name: [] for name in _CATALOG}

    def add(
        self,
        name: str,
        old: dict | None,
        new: dict,
        key: str | None = "primary",
        **column_types: str,
    ) -> None:
        """Add a table from dicts that map column names to values.

        ``key`` sets the constraint on the first column: ``primary``, ``unique`` or ``None``.
        Catalog column types default to ``text`` unless overridden in ``column_types``.
        """
        for side, columns in (("old", old), ("new", new)):
            if columns is not None:
                self.store(side, name, columns)
        table = {"schema_name": "shop", "table_name": name}
        self._catalog["tables"].append(table)
        self._catalog["publications"].append(table | {"pubname": "all"})
        base_column = table | {"not_null": False, "is_dropped": False}
        self._catalog["columns"] += [
            base_column
            | {
                "attnum": attnum,
                "column_name": column,
                "type_name": column_types.get(column, "text"),
            }
            for attnum, column in enumerate(new, 1)
        ]
        flags = dict.fromkeys(
            ["is_partial", "has_expressions", "is_replica_identity"], False
        )
        flags |= {
            "is_primary": key == "primary",
            "is_unique": key is not None,
            "is_valid": True,
        }
        self._catalog["indexes"].append(
            table | flags | {"index_id": len(self._catalog["indexes"]), "attnums": [1]}
        )

    def store(self, side: str, name: str, columns: dict) -> None:
        folder = self.folder / side / "shop" / name
        folder.mkdir(parents=True, exist_ok=True)
        pq.write_table(pa.table(columns), folder / "rows.parquet")

    def settings_file(self, **overrides) -> str:
        for name, schema in _CATALOG.items():
            arrow_table = pa.Table.from_pylist(
                self._catalog[name], to_arrow_schema(schema)
            )
            pq.write_table(arrow_table, self.folder / f"cat_{name}.parquet")
        restores = {
            side: {"kind": "files", "path": str(self.folder / side)}
            for side in ("old", "new")
        }
        settings = {
            "db": "shop",
            "catalog": str(self.folder),
            "publications": ["all"],
            "output": str(self.output),
        }
        (self.folder / "settings.json").write_text(
            json.dumps(settings | restores | overrides)
        )
        return str(self.folder / "settings.json")
