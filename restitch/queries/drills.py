"""Recovery drills: run real jobs with injected faults to verify that no data is lost."""

from __future__ import annotations

from contextlib import suppress
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from restitch.jobs.backfill import run_backfill
from restitch.jobs.outbox import Outbox, TableResult
from restitch.operators.changes import changed_row_exprs
from restitch.operators.events import to_events
from restitch.plans.spec import TABLE_ID, TableSpec
from restitch.queries.backfills import backfill_settings
from restitch.queries.database import EVENTS, LEDGER, Database
from restitch.queries.events import parse_ledger_events
from restitch.sinks.brokers import ProducerBroker, read_produced_messages
from restitch.sinks.faults import FlakyProducer, RunInterrupted
from restitch.storage.files import SharedPath
from restitch.storage.workspace import new_scratch_path


class FaultInjectingOutbox(Outbox):
    """An outbox that commits one table, then interrupts the run after the next is written but before it is committed."""

    def store(
        self, table: TableSpec, staging_path: SharedPath, result: TableResult
    ) -> None:
        """Store the first table and raise `RunInterrupted` for any later one."""
        if self.all_tables.place.names():
            raise RunInterrupted
        super().store(table, staging_path, result)


def sink_publish_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish ledger events through a producer that rejects every batch twice, and count deliveries per event."""
    output_dir = SharedPath(spark, new_scratch_path(spark, "delivered-events")).uri()
    broker = ProducerBroker(
        partial(FlakyProducer, output_dir, refusals=2), first_pause_seconds=0.001
    )
    broker.publish(to_events(Database(spark, data_dir).changes(LEDGER), LEDGER, EVENTS))
    return (
        parse_ledger_events(read_produced_messages(spark, output_dir))
        .selectExpr(
            *changed_row_exprs(LEDGER.keys), "op", "xxhash64(key, value) AS message"
        )
        .groupBy(*LEDGER.keys, "op", "message")
        .agg(F.expr("count(*) AS deliveries"))
        .drop("message")
    )


def backfill_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a backfill during its second table, resume it, and count events by table and operation."""
    settings = backfill_settings(spark, data_dir)
    with suppress(RunInterrupted):
        run_backfill(
            spark,
            replace(settings, max_concurrent_tables=1),
            FaultInjectingOutbox(spark, settings.output),
        )
    return (
        run_backfill(spark, settings)
        .events.groupBy(*TABLE_ID, "op")
        .agg(F.expr("count(*) AS event_count"))
    )
