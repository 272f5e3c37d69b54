"""Streaming jobs that process a restore incrementally as its files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import IntegralType, StringType

from restitch.functions.comparison import RowEquality
from restitch.functions.sql import quoted
from restitch.operators.changes import classify_changes
from restitch.operators.diff import deletes, join_on_key
from restitch.operators.events import EventOptions, event_text, with_envelope
from restitch.operators.images import column_types, image_json_expr, with_encoded_fields
from restitch.plans.catalog import Catalog
from restitch.plans.spec import TABLE_ID, TableSpec
from restitch.storage.buckets import get_or_create_bucketed_copy
from restitch.storage.files import SharedPath
from restitch.storage.table import StoredTable
from restitch.streaming.base import (
    BYTES_PER_BATCH,
    AppendJob,
    StreamJob,
    read_parquet_stream,
)

_BATCHES_PER_RESTORE = 8


class StreamingRestoreDiffJob(StreamJob):
    """Diffs a new restore against the old one as its Parquet files arrive in ``landing_dir``.

    Inserts and updates are written as rows arrive. Deletes are deferred until `finish`, since a missing row may
    still arrive. The table must have a primary key and declared Spark types.

    The old restore is copied once and bucketed by key, so only incoming rows are shuffled. A micro-batch may still
    need a full scan of that copy, so the batch size limit scales up to a fixed fraction of the copy's size.
    """

    def __init__(self, old: DataFrame, landing_dir: str, folder: str, table: TableSpec):
        bucketed_path = SharedPath(old.sparkSession, folder) / "old"
        self.old = get_or_create_bucketed_copy(old, table.keys, bucketed_path)
        max_bytes = max(BYTES_PER_BATCH, bucketed_path.size() // _BATCHES_PER_RESTORE)
        super().__init__(
            read_parquet_stream(
                old.sparkSession, landing_dir, table.row_type, max_bytes
            ),
            folder,
        )
        self.landing = landing_dir
        self.table = table
        self.store = StoredTable(self.spark, f"{folder}/changes")

    def writer(self) -> DataStreamWriter:
        """See `StreamJob.writer`."""
        return self.stream.writeStream.foreachBatch(self._compare)

    def finish(self) -> None:
        """Finalize the restore: process the remaining files, then write a delete for each key still missing."""
        self.drain()
        new = self.spark.read.schema(self.table.row_type).parquet(self.landing)
        self.store.append(deletes(self.old, new, self.table.keys), "deletes")

    def result(self) -> DataFrame:
        """Return the changes detected so far."""
        return (
            self.store.read()
            if self.store.exists()
            else self._upserts(self.old, self.no_input())
        )

    def _compare(self, batch_df: DataFrame, batch_id: int) -> None:
        # Exports are usually sorted by key, in which case this range filter prunes most of the old restore.
        leading_key = F.col(quoted(self.table.keys[0]))
        pruned_old = self.old
        if isinstance(
            batch_df.schema[self.table.keys[0]].dataType, (IntegralType, StringType)
        ):
            pruned_old = self.old.filter(
                leading_key.between(
                    *batch_df.agg(F.min(leading_key), F.max(leading_key)).first()
                )
            )
        self.store.append(self._upserts(pruned_old, batch_df), f"batch {batch_id}")

    def _upserts(self, old: DataFrame, batch_df: DataFrame) -> DataFrame:
        joined = join_on_key(
            old, batch_df, self.table.keys, "right", self.table.json_columns
        )
        return classify_changes(joined, RowEquality(old, self.table.json_columns))


class ImagePublishingJob(AppendJob):
    """Converts exported row images to encoded insert events as they arrive.

    Events are written to ``route=events``. Images that belong to an unknown table or are not JSON objects are
    written to ``route=quarantine`` with their raw text and ``outcome``.
    """

    def __init__(
        self, images: DataFrame, folder: str, catalog: Catalog, options: EventOptions
    ):
        super().__init__(images, folder)
        self.options = options
        self.column_types = column_types(catalog.table_columns())

    def routed(self, df: DataFrame) -> DataFrame:
        """See `AppendJob.routed`."""
        outcome_expr = """CASE WHEN column_types IS NULL THEN 'unknown_table'
                          WHEN fields IS NULL THEN 'bad_image' ELSE 'published' END"""
        images_with_types = self.column_types.join(df, "left")
        inserts = with_encoded_fields(
            images_with_types, self.options.wall_time_zone
        ).selectExpr("*", "'c' AS op", f"{outcome_expr} AS outcome")
        is_published = "outcome = 'published'"
        return with_envelope(inserts, self.options).selectExpr(
            "image_id",
            *TABLE_ID,
            "outcome",
            f"IF({is_published}, size(filter(fields, f -> f.kind = 'number')), NULL) AS number_fields",
            f"IF({is_published}, {event_text('NULL', image_json_expr('fields'))}, NULL) AS event_text",
            f"IF({is_published}, NULL, image) AS image",
            f"IF({is_published}, 'events', 'quarantine') AS route",
        )

    def result(self) -> DataFrame:
        """Return one row per image processed so far, with its outcome."""
        return self.output().drop("image", "route")
