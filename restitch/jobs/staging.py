"""Staging job: register the old restore in the Spark catalog so it can be queried alongside the new one.

After staging, the old database can be shut down. Both restores can then be queried with plain SQL, or diffed using
a `restitch.sources.restores.TableRestore` with `STAGED_SUFFIX`.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from restitch.functions.sql import literal, quoted
from restitch.jobs.concurrency import map_concurrently
from restitch.jobs.report import records_to_dataframe
from restitch.plans.spec import TABLE_ID, TableSpec
from restitch.sources.restores import MissingTableError, Restore, catalog_name

log = logging.getLogger(__name__)

# The old restore's ``public`` schema is staged as ``public_fdw``, the conventional name for a foreign schema.
STAGED_SUFFIX = "_fdw"


@dataclass(frozen=True)
class StagedTable:
    """The Spark catalog name of a table staged from the old restore."""

    schema: str
    name: str

    @property
    def identifier(self) -> str:
        """The quoted, schema-qualified name for use in SQL and ``spark.table``."""
        return f"{quoted(self.schema)}.{quoted(self.name)}"


def iter_published_tables(publications: DataFrame) -> Iterator[TableSpec]:
    """Yield a name-only `TableSpec` for each distinct table across all publications."""
    for row in (
        publications.select(*TABLE_ID).distinct().orderBy(*TABLE_ID).toLocalIterator()
    ):
        yield TableSpec(*row, columns=())


def stage_restore(
    spark: SparkSession, restore: Restore, tables: Iterable[TableSpec], folder: str
) -> list[StagedTable]:
    """Copy tables, with all their stored columns, to the new ``folder``, register them and compute statistics.

    Tables previously staged in the same schemas are dropped from the catalog, but their files are retained. Tables
    missing from the restore are skipped, and any other error fails the job. Names that are invalid in the Spark
    catalog are sanitized with `catalog_name`.
    """

    def iter_tables_with_schema_reset() -> Iterator[TableSpec]:
        cleared_schemas = set()
        for table in tables:
            if table.schema not in cleared_schemas:
                _drop_staged_tables(
                    spark, catalog_name(table.schema + STAGED_SUFFIX), folder
                )
                cleared_schemas.add(table.schema)
            yield table

    def stage_table(table: TableSpec) -> StagedTable | None:
        try:
            df = restore.read(spark, table)
        except MissingTableError as error:
            log.info("skipped: %s", error)
            return None
        target = StagedTable(
            catalog_name(table.schema + STAGED_SUFFIX), catalog_name(table.name)
        )
        df.write.saveAsTable(
            target.identifier, format="parquet", path=f"{folder}/{uuid4().hex}"
        )
        spark.sql(f"ANALYZE TABLE {target.identifier} COMPUTE STATISTICS")
        return target

    return [
        target
        for target in map_concurrently(
            spark, stage_table, iter_tables_with_schema_reset()
        )
        if target
    ]


def describe_staged(
    spark: SparkSession, staged_tables: Iterable[StagedTable]
) -> DataFrame:
    """Read each staged table through the Spark catalog and return its ``row_count`` and ``column_count``."""

    def describe_table(table: StagedTable) -> dict[str, object]:
        df = spark.table(table.identifier)
        counts = {"row_count": df.count(), "column_count": len(df.columns)}
        return {"staged_schema": table.schema, "table_name": table.name, **counts}

    schema = (
        "staged_schema STRING, table_name STRING, row_count BIGINT, column_count INT"
    )
    return records_to_dataframe(
        spark, map_concurrently(spark, describe_table, staged_tables), schema
    )


def _drop_staged_tables(spark: SparkSession, schema: str, folder: str) -> None:
    location = literal(f"{folder}/{schema}")
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {quoted(schema)} LOCATION {location}")
    table_rows = (
        spark.sql(f"SHOW TABLES IN {quoted(schema)}")
        .filter("NOT isTemporary")
        .collect()
    )
    existing = [StagedTable(schema, row.tableName) for row in table_rows]
    # Dropping a managed table would delete its files. Staging only creates external tables, so it owns no others.
    unowned = [
        table.name
        for table in existing
        if spark.catalog.getTable(table.identifier).tableType != "EXTERNAL"
    ]
    if unowned:
        raise RuntimeError(
            f"schema {schema} holds tables that were not staged: {', '.join(unowned)}"
        )
    for table in existing:
        spark.sql(f"DROP TABLE {table.identifier}")
