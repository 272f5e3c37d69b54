"""Catalog queries for published tables and their keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from restitch.plans.spec import TABLE_ID
from restitch.queries.database import CORE_PUBLICATIONS, TENANT_PUBLICATIONS
from restitch.sources.catalog import read_catalog

_PUBLICATIONS = CORE_PUBLICATIONS + TENANT_PUBLICATIONS


def catalog_published_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the existing tables in the core and tenant publications."""
    return read_catalog(spark, data_dir).published_tables(_PUBLICATIONS)


def catalog_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's primary key columns, empty if it has no primary key."""
    return (
        read_catalog(spark, data_dir)
        .table_keys()
        .selectExpr(
            *TABLE_ID,
            "primary_index.index_id",
            "coalesce(primary_index.key.name, array()) AS names",
        )
        .selectExpr(
            *TABLE_ID,
            "index_id",
            "array_join(names, ',') AS key_columns",
            "size(names) AS key_width",
        )
    )


def catalog_best_unique_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best qualifying unique index for each table that has one."""
    return (
        read_catalog(spark, data_dir)
        .table_keys()
        .filter("unique_index IS NOT NULL")
        .selectExpr(
            *TABLE_ID,
            "unique_index.index_id",
            "array_join(unique_index.key.name, ',') AS key_columns",
            "unique_index.is_replica_identity",
            "unique_index.all_not_null",
        )
    )


def catalog_column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each live column with its type, precision and whether it is a key or compared column."""
    return read_catalog(spark, data_dir).column_roles()


def catalog_diff_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's diff strategy, whether its key is nullable, and whether a run would select it."""
    return read_catalog(spark, data_dir).diff_plan(_PUBLICATIONS)
