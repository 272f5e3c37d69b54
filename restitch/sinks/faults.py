"""Fault-injection sinks for testing recovery before running a production backfill."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame

from restitch.sinks.brokers import FolderProducer, Message


class FlakyProducer(FolderProducer):
    """A `FolderProducer` that fails ``refusals`` times per batch before succeeding."""

    def __init__(self, uri: str, refusals: int):
        super().__init__(uri)
        self._refusals = refusals
        self._refused = 0

    def send(self, batch: Sequence[Message]) -> None:
        """Raise a simulated connection error or write the batch."""
        if self._refused < self._refusals:
            self._refused += 1
            raise ConnectionError("the batch was refused")
        self._refused = 0
        super().send(batch)


class RunInterrupted(BaseException):
    """Aborts the entire run, like a manual interrupt, instead of failing a single table."""


class InterruptingBroker:
    """A broker that accepts and discards the events of ``after_tables`` tables, then interrupts the run."""

    destination = "nowhere"

    def __init__(self, after_tables: int):
        self._tables_left = count(after_tables, -1)

    def publish(self, events: DataFrame) -> None:
        """Discard a table's events, or raise `RunInterrupted`, leaving them stored but unpublished."""
        if next(self._tables_left) <= 0:
            raise RunInterrupted
