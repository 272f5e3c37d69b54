"""Publish events to a message broker with at-least-once delivery.

Each task sends its own partition. Retrying a task or rerunning a failed table resends its events, so
consumers must tolerate duplicates.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, field
from itertools import chain, groupby
from operator import itemgetter
from typing import Protocol
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from restitch.sinks.batches import (
    MAX_BATCH_BYTES,
    assign_batch_numbers,
    fail_on_oversized,
)
from restitch.storage.files import SharedPath

DEFAULT_RETRIES = 8
_MAX_BACKOFF_SECONDS = 30.0

# A UTF-8 encoded (key, value) pair. The key is None for tables without a key.
Message = tuple[bytes | None, bytes]


class Producer(Protocol):
    """A connection to a broker. Implement this protocol to wrap the broker's native client."""

    def send(self, batch: Sequence[Message]) -> None:
        """Send the entire batch, or raise on failure."""

    def close(self) -> None:
        """Close the connection."""


class Broker(Protocol):
    """A destination for events."""

    @property
    def destination(self) -> object:
        """A JSON-serializable destination identifier. A backfill publishes each table once per destination."""

    def publish(self, events: DataFrame) -> None:
        """Publish the ``key`` and ``value`` of every event, or raise on failure."""


@dataclass(frozen=True)
class KafkaBroker:
    """Publishes to a Kafka-compatible broker using Spark's connector, which handles batching and retries.

    ``options`` are passed to the connector. Unless they set ``topic``, each table uses the topic ``schema.table``.
    """

    options: Mapping[str, str] = field(repr=False)
    retries: int = DEFAULT_RETRIES

    @property
    def destination(self) -> object:
        """See `Broker.destination`."""
        return [self.options.get(name) for name in ("kafka.bootstrap.servers", "topic")]

    def publish(self, events: DataFrame) -> None:
        """See `Broker.publish`."""
        records = events.selectExpr(
            "concat(schema_name, '.', table_name) AS topic", "key", "value"
        )
        records.write.format("kafka").option("kafka.retries", self.retries).options(
            **self.options
        ).save()


@dataclass(frozen=True)
class ProducerBroker:
    """Publishes to any other broker using a producer that ``connect`` creates in each task.

    A failed batch is retried up to ``retries`` times with exponential backoff before the task fails.
    Empty partitions do not open a producer, and producers are always closed, even on failure.
    """

    connect: Callable[[], Producer] = field(repr=False)
    retries: int = DEFAULT_RETRIES
    max_batch_bytes: int = MAX_BATCH_BYTES
    first_pause_seconds: float = 0.5
    destination: object = field(default="producer", repr=False)

    def publish(self, events: DataFrame) -> None:
        """Send events in their stored batches, assigning batches first if there is no ``batch_no`` column."""
        if "batch_no" not in events.columns:
            events = assign_batch_numbers(
                fail_on_oversized(events, self.max_batch_bytes), self.max_batch_bytes
            )
        encoded = events.selectExpr(
            "lane",
            "batch_no",
            "CAST(key AS BINARY) AS key",
            "CAST(value AS BINARY) AS value",
        )
        encoded.mapInArrow(self._send_chunks, "sent BIGINT").write.format("noop").mode(
            "append"
        ).save()

    def send_batches(self, batches: Iterable[Sequence[Message]]) -> int:
        """Send batches through a single producer and return the number of messages sent."""
        batches = iter(batches)
        first_batch = next(batches, None)
        if first_batch is None:
            return 0
        sent_count = 0
        with closing(self.connect()) as producer:
            for batch in chain([first_batch], batches):
                self._send(producer, batch)
                sent_count += len(batch)
        return sent_count

    def _send_chunks(
        self, arrow_batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(
            zip(*batch.to_pydict().values(), strict=True) for batch in arrow_batches
        )
        message_batches = (
            [row[2:] for row in batch] for _, batch in groupby(rows, itemgetter(0, 1))
        )
        yield pa.record_batch({"sent": [self.send_batches(message_batches)]})

    def _send(self, producer: Producer, batch: Sequence[Message]) -> None:
        for attempt in range(self.retries):
            try:
                return producer.send(batch)
            except Exception:
                time.sleep(
                    min(self.first_pause_seconds * 2**attempt, _MAX_BACKOFF_SECONDS)
                )
        return producer.send(batch)


class FolderProducer:
    """A producer that writes each batch to a JSON Lines file, for file-based consumers.

    ``uri`` is a shared directory URI supported by ``pyarrow.fs``.
    """

    def __init__(self, uri: str):
        self._files, self._folder = fs.FileSystem.from_uri(
            uri.replace("s3a://", "s3://", 1)
        )
        self._files.create_dir(self._folder)

    def send(self, batch: Sequence[Message]) -> None:
        """Write the batch atomically by writing a hidden file and then renaming it."""
        records = (
            {"key": None if key is None else key.decode(), "value": value.decode()}
            for key, value in batch
        )
        filename = f"batch-{uuid4().hex}.json"
        with self._files.open_output_stream(f"{self._folder}/_{filename}") as stream:
            stream.write(
                "".join(json.dumps(record) + "\n" for record in records).encode()
            )
        self._files.move(f"{self._folder}/_{filename}", f"{self._folder}/{filename}")

    def close(self) -> None:
        """Do nothing, as there is no connection to close."""


def read_produced_messages(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``key`` and ``value`` of all messages written by a `FolderProducer`, if any."""
    paths = [path] if SharedPath(spark, path).exists() else []
    return spark.read.json(paths, "key STRING, value STRING")
