"""Load a database catalog from exported files or directly from PostgreSQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from restitch.plans.catalog import Catalog
from restitch.sources import schemas
from restitch.sources.jdbc import JdbcRestore

_USER_TABLES = """(
    SELECT rel.oid, space.nspname::text AS schema_name, rel.relname::text AS table_name
    FROM pg_class AS rel JOIN pg_namespace AS space ON space.oid = rel.relnamespace
    WHERE rel.relkind IN ('r', 'p') AND space.nspname NOT IN ('pg_catalog', 'information_schema')
) AS tables"""

# PostgreSQL system catalog queries for the four catalog tables defined in `restitch.sources.schemas`.
POSTGRES_CATALOG = {
    "tables": f"SELECT schema_name, table_name FROM {_USER_TABLES}",
    "publications": """
        SELECT pubname::text, schemaname::text AS schema_name, tablename::text AS table_name
        FROM pg_publication_tables""",
    "columns": f"""
        SELECT schema_name, table_name, attnum::int, attname::text AS column_name,
               coalesce(typname::text, '-') AS type_name,
               CASE WHEN typcategory = 'D' THEN nullif(atttypmod, -1) END AS time_precision,
               attnotnull AS not_null, attisdropped AS is_dropped
        FROM {_USER_TABLES}
        JOIN pg_attribute ON attrelid = tables.oid
        LEFT JOIN pg_type ON pg_type.oid = atttypid""",
    "indexes": f"""
        SELECT indexrelid::bigint AS index_id, schema_name, table_name,
               (string_to_array(indkey::text, ' ')::int[])[1:indnkeyatts] AS attnums,
               indisprimary AS is_primary, indisunique AS is_unique, indisvalid AS is_valid,
               indpred IS NOT NULL AS is_partial, indexprs IS NOT NULL AS has_expressions,
               indisreplident AS is_replica_identity
        FROM {_USER_TABLES}
        JOIN pg_index ON indrelid = tables.oid""",
}


def read_catalog(spark: SparkSession, path: str) -> Catalog:
    """Read the catalog from the four exported ``cat_*.parquet`` tables under ``path``."""
    return Catalog(
        tables=spark.read.schema(schemas.CATALOG_TABLES).parquet(
            f"{path}/cat_tables.parquet"
        ),
        publications=spark.read.schema(schemas.CATALOG_PUBLICATIONS).parquet(
            f"{path}/cat_publications.parquet"
        ),
        columns=spark.read.schema(schemas.CATALOG_COLUMNS).parquet(
            f"{path}/cat_columns.parquet"
        ),
        indexes=spark.read.schema(schemas.CATALOG_INDEXES).parquet(
            f"{path}/cat_indexes.parquet"
        ),
    )


def read_column_defaults(spark: SparkSession, path: str) -> DataFrame:
    """Read the column defaults exported with the catalog."""
    return spark.read.schema(schemas.COLUMN_DEFAULTS).parquet(
        f"{path}/cat_column_defaults.parquet"
    )


def read_foreign_keys(spark: SparkSession, path: str) -> DataFrame:
    """Read the foreign keys exported with the catalog."""
    return spark.read.schema(schemas.FOREIGN_KEYS).parquet(
        f"{path}/cat_foreign_keys.parquet"
    )


def read_postgres_catalog(spark: SparkSession, database: JdbcRestore) -> Catalog:
    """Read the catalog over JDBC. Requires PostgreSQL 11 or later."""
    return Catalog(
        **{name: database.query(spark, sql) for name, sql in POSTGRES_CATALOG.items()}
    )
