"""Shared utilities and base classes for streaming jobs: file sources, deduplication and checkpointing."""

from __future__ import annotations

from abc import ABC, abstractmethod

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from restitch.storage.files import SharedPath
from restitch.storage.table import StoredTable

# Limit the input size of each micro-batch so that progress is checkpointed while processing a backlog.
BYTES_PER_BATCH = 16 * 2**30


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType, max_bytes: int = BYTES_PER_BATCH
) -> DataFrame:
    """Stream a single Parquet file, or the existing and newly arriving Parquet files in a directory."""
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", max_bytes)
    if not SharedPath(spark, path).is_file():
        return reader.parquet(path)
    # The file source treats a plain path as a directory, so use a glob pattern to select a single file.
    parent_dir, _, filename = path.rpartition("/")
    return reader.parquet(f"{parent_dir}/{{{filename}}}")


def deduplicate_stream(df: DataFrame, keys: list[str]) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row to arrive. Keys stay in the state store indefinitely.

    A streaming ``dropDuplicates`` shuffles every duplicate, so a hot key would overload one task. To avoid this
    skew, each Arrow batch is deduplicated before the shuffle. Only the key columns are sent to Python.
    """

    def is_first_in_batch(key_batch: pa.Array) -> pa.Array:
        row_indices = np.arange(len(key_batch))
        indexed_keys = pa.Table.from_struct_array(key_batch).append_column(
            "place", pa.array(row_indices)
        )
        first_occurrences = indexed_keys.group_by(keys, use_threads=False).aggregate(
            [("place", "min")]
        )
        return pa.array(np.isin(row_indices, first_occurrences["place_min"]))

    is_first_udf = F.arrow_udf(is_first_in_batch, "BOOLEAN").asNondeterministic()
    return df.filter(is_first_udf(F.struct(*keys))).dropDuplicates(keys)


class StreamJob(ABC):
    """A job that consumes ``stream`` and stores its checkpoint and results under ``folder``."""

    def __init__(self, stream: DataFrame, folder: str):
        self.spark = stream.sparkSession
        self.stream = stream
        self.folder = folder

    @abstractmethod
    def writer(self) -> DataStreamWriter:
        """Build the stream writer that defines the job's query and sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the results written so far."""

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start or resume from the checkpoint, passing any keyword arguments to Spark's ``trigger``."""
        writer = self.writer().option("checkpointLocation", f"{self.folder}/progress")
        return (writer.trigger(**trigger) if trigger else writer).start()

    def drain(self) -> None:
        """Process all available input, then stop."""
        self.start(availableNow=True).awaitTermination()

    def no_input(self) -> DataFrame:
        """Return an empty batch DataFrame with the stream's schema."""
        return self.spark.read.schema(self.stream.schema).parquet()


class AppendJob(StreamJob):
    """An append-only job that writes to ``output/route=...`` partitions using Spark's file sink."""

    @abstractmethod
    def routed(self, df: DataFrame) -> DataFrame:
        """Transform the input into output rows with a ``route`` column."""

    def writer(self) -> DataStreamWriter:
        """See `StreamJob.writer`."""
        writer = (
            self.routed(self.stream).writeStream.format("parquet").partitionBy("route")
        )
        return writer.option("path", f"{self.folder}/output")

    def output(self) -> DataFrame:
        """Read all routes. Reading from the output root uses the sink's metadata log to skip uncommitted files."""
        empty_df = self.routed(self.no_input())
        if not SharedPath(self.spark, f"{self.folder}/output").exists():
            return empty_df
        return self.spark.read.schema(empty_df.schema).parquet(f"{self.folder}/output")


class UpsertJob(StreamJob):
    """A job that maintains one row per key in a `StoredTable`.

    Each micro-batch is reduced with `fold` and committed under its batch ID, so replays are idempotent.
    """

    def __init__(self, stream: DataFrame, folder: str):
        super().__init__(stream, folder)
        self.store = StoredTable(self.spark, f"{folder}/table")

    @abstractmethod
    def prepare(self, df: DataFrame) -> DataFrame:
        """Apply the query's streaming transformations, which may be stateful."""

    def contributions(self, batch_df: DataFrame) -> DataFrame:
        """Convert a prepared micro-batch to the stored table's schema."""
        return batch_df

    @abstractmethod
    def fold(self, df: DataFrame) -> DataFrame:
        """Reduce stored and incoming rows by key. Must be commutative and associative."""

    def writer(self) -> DataStreamWriter:
        """See `StreamJob.writer`."""
        return self.prepare(self.stream).writeStream.foreachBatch(self._merge)

    def result(self) -> DataFrame:
        """See `StreamJob.result`."""
        if not self.store.exists():
            return self.fold(self.contributions(self.prepare(self.no_input())))
        return self.store.read_merged(self.fold)

    def _merge(self, batch_df: DataFrame, batch_id: int) -> None:
        label = f"batch {batch_id}"
        if self.store.has_applied(label):
            # The batch was committed but not checkpointed. It must still run to update the query's state.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.store.merge(self.contributions(batch_df), self.fold, label)
