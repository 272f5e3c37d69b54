"""Streaming jobs that consume the live change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restitch.operators import replica, traffic
from restitch.operators.feed import parse_messages, decode_valid_events
from restitch.plans.spec import TableSpec
from restitch.storage.table import StoredTable
from restitch.streaming.base import AppendJob, UpsertJob, deduplicate_stream


class DeduplicationJob(AppendJob):
    """Deduplicates an at-least-once feed, writing one body per duplicate group to ``route=bodies``.

    Keyed messages are duplicates if topic, key and body are identical. Unkeyed messages are never deduplicated by
    content, since identical rows in a keyless table are separate changes. Each distinct message also emits a small
    receipt record, used to count duplicates. The streaming state stores only hashes, never message bodies.
    """

    def routed(self, df: DataFrame) -> DataFrame:
        """See `AppendJob.routed`."""
        dedup_key_expr = "to_json(array(topic, message_key, IF(message_key IS NULL, CAST(seq_no AS STRING), body)))"
        bodies_and_receipts = (
            df.filter("body IS NOT NULL")
            .selectExpr("*", f"unhex(sha2({dedup_key_expr}, 256)) AS copy_set")
            .selectExpr(
                "topic",
                "copy_set",
                "stack(2, 'bodies', NULL, message_key, body, 'receipts', seq_no, NULL, NULL)"
                " AS (route, seq_no, message_key, body)",
            )
        )
        return deduplicate_stream(bodies_and_receipts, ["copy_set", "seq_no"])

    def bodies(self) -> DataFrame:
        """Return the ``topic``, ``message_key`` and ``body`` of each deduplicated message."""
        return (
            self.output()
            .filter("route = 'bodies'")
            .select("topic", "message_key", "body")
        )

    def result(self) -> DataFrame:
        """Return the lowest ``seq_no``, the ``topic`` and the number of ``copies`` for each duplicate group."""
        return (
            self.output()
            .filter("route = 'receipts'")
            .groupBy("topic", "copy_set")
            .agg(F.expr("min(seq_no) AS seq_no"), F.expr("count(*) AS copies"))
            .select("seq_no", "topic", "copies")
        )


class LiveReplicaJob(UpsertJob):
    """Maintains the latest version of each row in a table, tolerating late, duplicate and replayed events."""

    def __init__(self, messages: DataFrame, folder: str, table: TableSpec):
        super().__init__(messages, folder)
        self.table = table

    def prepare(self, df: DataFrame) -> DataFrame:
        """Convert events to row versions. Keeping the latest is idempotent, so no deduplication state is needed."""
        return replica.events_to_versions(decode_valid_events(df, self.table))

    def fold(self, df: DataFrame) -> DataFrame:
        """See `UpsertJob.fold`."""
        return replica.get_latest_versions(df)


class ChangeRateJob(UpsertJob):
    """Counts inserts, updates, deletes, bytes and late arrivals per topic and hour of event time."""

    def __init__(self, messages: DataFrame, folder: str, late_after_ms: int):
        super().__init__(messages, folder)
        self.late_after_ms = late_after_ms

    def prepare(self, df: DataFrame) -> DataFrame:
        """See `UpsertJob.prepare`."""
        valid_messages = parse_messages(df).filter("verdict = 'valid'")
        return deduplicate_stream(
            traffic.compute_rate_counts(valid_messages, self.late_after_ms), ["seq_no"]
        ).drop("seq_no")

    def fold(self, df: DataFrame) -> DataFrame:
        """See `UpsertJob.fold`."""
        return traffic.aggregate_hourly_rates(df)


class OutageDetectionJob(UpsertJob):
    """Tracks periods of continuous delivery per topic. The end of a period indicates a feed outage."""

    def __init__(self, messages: DataFrame, folder: str, max_silence_ms: int):
        super().__init__(messages, folder)
        self.max_silence_ms = max_silence_ms

    def prepare(self, df: DataFrame) -> DataFrame:
        """See `UpsertJob.prepare`."""
        return traffic.to_arrival_periods(
            deduplicate_stream(df.select("seq_no", "topic", "enqueued_at"), ["seq_no"])
        )

    def fold(self, df: DataFrame) -> DataFrame:
        """See `UpsertJob.fold`."""
        return traffic.merge_periods(df, self.max_silence_ms)


class SupersededChangesJob(UpsertJob):
    """Flags backfill changes that are superseded by newer live events and must not be published after them.

    The result contains each change's ``key`` and ``backfill_op``, the number of superseding events
    (``newer_events``) and the latest such event (``last``).
    """

    def __init__(
        self,
        messages: DataFrame,
        folder: str,
        table: TableSpec,
        changes: DataFrame,
        backfill_ms: int,
    ):
        super().__init__(messages, folder)
        self.table = table
        self.backfill_ms = backfill_ms
        # Materialize once to avoid recomputing the restore diff for every micro-batch.
        self.backfill = StoredTable(self.spark, f"{folder}/backfill")
        self.backfill.replace(
            replica.with_key(changes, table).selectExpr("key", "op AS backfill_op"),
            "changes",
        )

    def prepare(self, df: DataFrame) -> DataFrame:
        """See `UpsertJob.prepare`."""
        newer_events = decode_valid_events(df, self.table).filter(
            f"ts_ms > {self.backfill_ms:d}"
        )
        return deduplicate_stream(
            newer_events.select("seq_no", "key", "ts_ms", "op"), ["seq_no"]
        )

    def contributions(self, batch_df: DataFrame) -> DataFrame:
        """Pre-aggregate events by key so that a hot key is joined to the backfill only once."""
        key_aggregates = batch_df.groupBy("key").agg(
            F.expr("count(*) AS newer_events"),
            F.expr("max(struct(ts_ms, seq_no, op)) AS last"),
        )
        return key_aggregates.join(self.backfill.read(), "key")

    def fold(self, df: DataFrame) -> DataFrame:
        """See `UpsertJob.fold`."""
        return df.groupBy("key", "backfill_op").agg(
            F.expr("sum(newer_events) AS newer_events"), F.expr("max(last) AS last")
        )
