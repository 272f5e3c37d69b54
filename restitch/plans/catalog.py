"""Table selection, comparison keys and column roles for all tables in a database.

Each table's columns are collected into one array, bounded by PostgreSQL's limit of 1,600 columns. All joins and
aggregations are keyed by table, so each catalog table is shuffled once regardless of the table count. Columns and
indexes use sort-merge joins, because they compress so well that Spark would otherwise broadcast millions of rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restitch.functions.sql import literal
from restitch.functions.temporal import DEFAULT_PRECISION
from restitch.plans.spec import TABLE_ID, TIME_TYPES, ColumnSpec, TableSpec

_UNIQUE_CANDIDATE = """is_unique AND is_valid AND NOT (is_primary OR is_partial OR has_expressions)
    AND size(key) > 0"""
_UNIQUE_RANK = (
    "struct(NOT is_replica_identity, NOT all_not_null, size(attnums), index_id)"
)


@dataclass(frozen=True)
class Catalog:
    """The catalog of the new restore, using the schemas in `restitch.sources.schemas`.

    Names are matched exactly. Duplicate tables and publication memberships are counted once.
    """

    tables: DataFrame
    publications: DataFrame
    columns: DataFrame
    indexes: DataFrame

    def publication_names(self) -> list[str]:
        """Return the distinct publication names."""
        return self.publications.selectExpr("collect_set(pubname)").first()[0]

    def published_tables(self, publications: Sequence[str]) -> DataFrame:
        """Return one row per existing table in any of the given publications, with its ``publication_count``."""
        memberships = self.publications.filter(
            F.col("pubname").isin(list(publications))
        )
        counts = memberships.groupBy(*TABLE_ID).agg(
            F.expr("size(collect_set(pubname)) AS publication_count")
        )
        return counts.join(self.tables, TABLE_ID, "left_semi")

    def without_types(self) -> Catalog:
        """Return a copy of the catalog with each column's type and precision set to null.

        Spark cannot prune fields from collected structs, so it would otherwise read and shuffle unused types.
        """
        null_columns = {
            "type_name": F.lit(None).cast("string"),
            "time_precision": F.lit(None).cast("int"),
        }
        return replace(self, columns=self.columns.withColumns(null_columns))

    def live_columns(self, source_types: Sequence[str] | None = None) -> DataFrame:
        """Collect each table's non-dropped user columns into an ordered ``columns`` array.

        Each element has ``attnum``, ``name``, ``type_name``, the lowercase ``source_type``, ``precision`` with the
        default applied, and ``not_null``. If ``source_types`` is given, only columns of those types are included.
        Tables with no matching columns are omitted.
        """
        live_df = self.columns.filter("attnum > 0 AND NOT is_dropped")
        if source_types is not None:
            live_df = live_df.filter(F.lower("type_name").isin(list(source_types)))
        column_struct = f"""struct(attnum, column_name AS name, type_name, lower(type_name) AS source_type,
                            coalesce(time_precision, {DEFAULT_PRECISION}) AS precision, not_null)"""
        return live_df.groupBy(*TABLE_ID).agg(
            F.expr(f"sort_array(collect_list({column_struct})) AS columns")
        )

    def table_columns(self) -> DataFrame:
        """Return `live_columns` for exactly the existing tables, with an empty array for tables that have none."""
        return (
            self.tables.distinct()
            .join(self.live_columns().hint("merge"), TABLE_ID, "left")
            .selectExpr(*TABLE_ID, "coalesce(columns, array()) AS columns")
        )

    def table_keys(self) -> DataFrame:
        """Return `table_columns` with each table's ``primary_index`` and best ``unique_index``, null if absent.

        Both are structs of ``index_id``, ``key`` (live columns in index order), ``is_replica_identity``
        and ``all_not_null``. A unique index qualifies if it is valid, is not partial and has no expressions.
        Candidates are ranked by replica identity, then no nullable columns, then fewest columns, then oldest.
        """
        resolved_indexes = (
            self.table_columns()
            .join(
                self.indexes.filter("is_primary OR is_unique").hint("merge"),
                TABLE_ID,
                "left",
            )
            .selectExpr(
                "*",
                "flatten(transform(attnums, n -> filter(columns, c -> c.attnum = n))) AS key",
            )
            .selectExpr("*", "forall(key, c -> c.not_null) AS all_not_null")
        )
        index_struct = "struct(index_id, key, is_replica_identity, all_not_null)"
        return resolved_indexes.groupBy(*TABLE_ID).agg(
            F.expr("first(columns) AS columns"),
            F.expr(
                f"min_by({index_struct}, index_id) FILTER (WHERE is_primary) AS primary_index"
            ),
            F.expr(
                f"min_by({index_struct}, {_UNIQUE_RANK}) FILTER (WHERE {_UNIQUE_CANDIDATE}) AS unique_index"
            ),
        )

    def table_plans(self, publications: Sequence[str] | None = None) -> DataFrame:
        """Return each table's ``columns``, comparison ``key`` (possibly empty) and ``key_source``.

        If ``publications`` is given, only tables in those publications are included.
        """
        key_source_expr = """CASE WHEN size(coalesce(primary_index.key, array())) > 0 THEN 'primary'
                         WHEN unique_index IS NOT NULL THEN 'unique' ELSE 'none' END"""
        key_expr = "IF(key_source = 'primary', primary_index.key, coalesce(unique_index.key, array()))"
        plans = (
            self.table_keys()
            .selectExpr("*", f"{key_source_expr} AS key_source")
            .selectExpr(*TABLE_ID, "columns", f"{key_expr} AS key", "key_source")
        )
        if publications is None:
            return plans
        return plans.join(
            self.publications.filter(F.col("pubname").isin(list(publications))),
            TABLE_ID,
            "left_semi",
        )

    def column_roles(self) -> DataFrame:
        """Return one row per live column, with its type, precision and role in the comparison."""
        is_time = f"column.source_type IN ({', '.join(map(literal, TIME_TYPES))})"
        is_key = "array_contains(key_attnums, column.attnum)"
        return (
            self.table_plans()
            .selectExpr(
                *TABLE_ID,
                "key.attnum AS key_attnums",
                "posexplode(columns) AS (place, column)",
            )
            .selectExpr(
                *TABLE_ID,
                "column.attnum",
                "place + 1 AS column_no",
                "column.name AS column_name",
                "column.type_name",
                f"IF({is_time}, column.precision, NULL) AS effective_precision",
                f"{is_key} AS is_key",
                f"size(key_attnums) > 0 AND NOT {is_key} AS is_compared",
            )
        )

    def diff_plan(self, publications: Sequence[str]) -> DataFrame:
        """Return each table's diff strategy, whether its key is nullable, and whether a run would select it."""
        return (
            self.table_plans()
            .join(self.published_tables(publications), TABLE_ID, "left")
            .selectExpr(
                *TABLE_ID,
                "key_source",
                "array_join(key.name, ',') AS key_columns",
                """CASE WHEN size(key) = 0 THEN 'keyless'
                        WHEN size(array_except(columns.attnum, key.attnum)) = 0 THEN 'keys_only'
                        ELSE 'keyed' END AS diff_kind""",
                "array_contains(key.not_null, false) AS nullable_key",
                "size(columns) AS live_columns",
                "publication_count IS NOT NULL AS selected",
            )
        )

    def table_specs(self, publications: Sequence[str]) -> Iterator[TableSpec]:
        """Lazily yield a `TableSpec` for each table in the given publications, ordered by schema and table name."""
        for plan in self.table_plans(publications).orderBy(*TABLE_ID).toLocalIterator():
            yield TableSpec(
                plan.schema_name,
                plan.table_name,
                tuple(
                    ColumnSpec(
                        column.name, column.type_name, precision=column.precision
                    )
                    for column in plan.columns
                ),
                keys=tuple(column.name for column in plan.key),
                key_is_primary=plan.key_source == "primary",
            )
