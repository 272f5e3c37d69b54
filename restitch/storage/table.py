"""Parquet tables updated through labelled, atomic commits."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from restitch.storage.files import SharedPath

# Number of parts at which `StoredTable.merge` compacts the table regardless of their size.
MAX_PARTS = 64


class StoredTable:
    """A Parquet table with a commit log, used for replicas, history tables and streaming results.

    Each commit writes a new directory under ``parts``, then a small commit file under ``steps`` that lists
    the table's active parts. A failure before the commit file is written leaves the table unchanged, and a
    label that is already committed is skipped, so retries are idempotent. Files are never deleted.
    Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = SharedPath(spark, folder)
        self._records = self._folder / "steps"
        self._step_count = 0
        self._labels: set[str] = set()
        self._parts: dict[str, int] = {}
        self._schema: StructType | None = None

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        self._catch_up()
        return self._step_count > 0

    def labels(self) -> frozenset[str]:
        """Return the labels of all commits."""
        self._catch_up()
        return frozenset(self._labels)

    def has_applied(self, label: str) -> bool:
        """Return whether a commit with this label exists."""
        self._catch_up()
        return label in self._labels

    def read(self) -> DataFrame:
        """Read the current snapshot. Later commits do not affect the returned DataFrame."""
        if not self.exists():
            raise FileNotFoundError(f"no table has been stored in {self._folder}")
        return self._read_parts(self._parts)

    def replace(self, df: DataFrame, label: str | None = None) -> None:
        """Overwrite the table with ``df``."""
        self._write_step(df, label, keep_parts=False)

    def append(self, df: DataFrame, label: str | None = None) -> None:
        """Append ``df`` to the table."""
        self._write_step(df, label, keep_parts=True)

    def merge(
        self,
        df: DataFrame,
        reduce_fn: Callable[[DataFrame], DataFrame],
        label: str | None = None,
    ) -> None:
        """Merge ``df`` into the table. Use `read_merged` to read the result.

        ``reduce_fn`` combines rows with the same key and must be associative. To keep frequent small commits cheap,
        they are appended as deltas until their total size reaches that of the base part; then the table is compacted.
        """
        if self._is_due_for_rewrite():
            self.replace(reduce_fn(self.read().unionByName(df)), label)
        else:
            self.append(reduce_fn(df), label)

    def read_merged(self, reduce_fn: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Read a table written with `merge`, returning one row per key."""
        df = self.read()
        return df if len(self._parts) == 1 else reduce_fn(df)

    def unused_folders(self) -> list[str]:
        """Return the paths of superseded or uncommitted parts, which are safe to delete while no job uses the table."""
        self._catch_up()
        return [
            self._part_path(name)
            for name in (self._folder / "parts").names()
            if name not in self._parts
        ]

    def _is_due_for_rewrite(self) -> bool:
        self._catch_up()
        sizes = list(self._parts.values())
        return bool(sizes) and (sum(sizes[1:]) >= sizes[0] or len(sizes) >= MAX_PARTS)

    def _read_parts(self, part_names: Iterable[str]) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(
            *map(self._part_path, part_names)
        )

    def _part_path(self, part_name: str) -> str:
        return f"{self._folder}/parts/{part_name}"

    def _next_record(self) -> SharedPath:
        return self._records / f"{self._step_count:010d}.json"

    def _catch_up(self) -> None:
        while (commit_file := self._next_record()).exists():
            commit = json.loads(commit_file.read_text())
            self._step_count += 1
            self._labels.add(commit["label"])
            self._parts = commit["parts"]
            self._schema = StructType.fromJson(commit["schema"])

    def _write_step(self, df: DataFrame, label: str | None, keep_parts: bool) -> None:
        part_name = uuid4().hex
        label = label or part_name
        if self.has_applied(label):
            return
        df.write.parquet(self._part_path(part_name))
        new_part = {
            part_name: SharedPath(self._spark, self._part_path(part_name)).size()
        }
        parts = self._parts | new_part if keep_parts else new_part
        commit = {"label": label, "parts": parts, "schema": df.schema.jsonValue()}
        self._next_record().create_text(json.dumps(commit))


class KeyedTable(StoredTable):
    """A merge-on-read `StoredTable` with one row per key, where a commit writes only the changed rows."""

    def __init__(
        self, spark: SparkSession, folder: str, key: Callable[[DataFrame], str]
    ):
        """``key`` returns the SQL key expression for a given DataFrame."""
        super().__init__(spark, folder)
        self._key = key

    def upsert(
        self, df: DataFrame, label: str | None = None, may_rewrite: bool = True
    ) -> None:
        """Upsert ``df``, which must contain at most one row per key.

        Rows are appended as deltas. If ``may_rewrite`` is true, the table is compacted once the deltas reach the
        size of the base part or the table has `MAX_PARTS` parts.
        """
        if may_rewrite and self._is_due_for_rewrite():
            self.replace(self._stamped(self._overlay(self.read(), df)), label)
        else:
            self.append(self._stamped(df), label)

    def read(self) -> DataFrame:
        """Return the latest row for each key. While the deltas are small, Spark can avoid shuffling the base part."""
        df = super().read()
        base_part, *delta_parts = self._parts
        if not delta_parts:
            return df.drop("_step")
        deltas_by_key = self._read_parts(delta_parts).groupBy(F.expr(self._key(df)))
        updates_df = deltas_by_key.agg(
            F.expr("max_by(struct(*), _step) AS latest")
        ).select("latest.*")
        return self._overlay(self._read_parts([base_part]), updates_df).drop("_step")

    def _stamped(self, df: DataFrame) -> DataFrame:
        self._catch_up()
        return df.withColumn("_step", F.lit(self._step_count))

    def _overlay(self, base_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        key = F.expr(self._key(base_df))
        unchanged_df = base_df.join(
            updates_df.select(key.alias("_changed")),
            key == F.col("_changed"),
            "left_anti",
        )
        return unchanged_df.unionByName(updates_df)
