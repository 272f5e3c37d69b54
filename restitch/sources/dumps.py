"""Read file dumps that store nested values in the database's native text format."""

from __future__ import annotations

import json
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from restitch.functions.nested_text import as_json, is_nested
from restitch.functions.sql import quoted
from restitch.plans.spec import TableSpec
from restitch.sources.restores import FileRestore
from restitch.storage.files import SharedPath

METADATA_FILE = "database.json"


@dataclass(frozen=True)
class DumpRestore(FileRestore):
    """A `FileRestore` with a `METADATA_FILE` alongside its tables, for example::

        {"settings": {"TimeZone": "Europe/Oslo"}, "composites": {"place": {"town": "text", "zip": "int4"}}}

    Array, ``hstore`` and composite columns stored as text are parsed to variants, then compared and published as JSON.
    """

    is_slow = True

    def read(self, spark: SparkSession, table: TableSpec) -> DataFrame:
        """See `Restore.read`."""
        df = super().read(spark, table)
        composites = self._description(spark).get("composites", {})
        string_cols = {
            field.name for field in df.schema if isinstance(field.dataType, StringType)
        }
        nested_cols = (
            col
            for col in table.columns
            if col.name in string_cols and is_nested(col.type_name, composites)
        )
        json_exprs = {
            col.name: as_json(quoted(col.name), col.type_name, composites)
            for col in nested_cols
        }
        return df.withColumns(
            {
                name: F.parse_json(F.expr(json_expr))
                for name, json_expr in json_exprs.items()
            }
        )

    def time_zone(self, spark: SparkSession) -> str | None:
        """See `Restore.time_zone`."""
        settings = self._description(spark).get("settings", {})
        return next(
            (value for name, value in settings.items() if name.lower() == "timezone"),
            None,
        )

    def _description(self, spark: SparkSession) -> dict[str, Any]:
        return json.loads((SharedPath(spark, self.path) / METADATA_FILE).read_text())
