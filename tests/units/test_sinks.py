"""Tests for message batching and delivery."""

import random
from functools import partial

import numpy as np
import pytest
from pyspark.errors import PySparkException

from restitch.sinks.batches import (
    NO_OPEN_BATCH,
    assign_batch_numbers,
    find_batch_starts,
    batch_by_partition,
    fail_on_oversized,
)
from restitch.sinks.brokers import (
    FolderProducer,
    ProducerBroker,
    read_produced_messages,
)
from restitch.sinks.faults import FlakyProducer
from tests.compare import assert_rows, get_final_plan, create_df, rows_of
from tests.plain.feed import batch_messages


class RecordingProducer:
    def __init__(self, refusals=0):
        self.refusals = refusals
        self.attempts = 0
        self.batches = []
        self.closed = False

    def send(self, batch):
        self.attempts += 1
        if self.attempts <= self.refusals:
            raise ConnectionError("refused")
        self.batches.append([len(value) for _, value in batch])

    def close(self):
        self.closed = True


def send(producer, *batches):
    broker = ProducerBroker(lambda: producer, first_pause_seconds=0)
    return broker.send_batches(
        [(None, b"x" * size) for size in batch] for batch in batches
    )


@pytest.mark.parametrize(
    "batches",
    [[[40, 60], [1]], [[60], [60], [60]], [[0, 100, 0], [100]]],
    ids=["exact fit", "over half", "empty messages"],
)
def test_batches_are_packed_greedily(batches):
    sizes = sum(batches, [])
    producer = RecordingProducer()
    start_flags, remaining_bytes = find_batch_starts(
        np.array(sizes), NO_OPEN_BATCH, 100
    )
    assert list(start_flags) == [i == 0 for batch in batches for i in range(len(batch))]
    assert remaining_bytes == 100 - sum(batches[-1])
    assert (
        send(producer, *batches) == len(sizes)
        and producer.batches == batches
        and producer.closed
    )


def test_batch_is_retried_up_to_eight_times():
    assert send(RecordingProducer(refusals=8), [1]) == 1
    producer = RecordingProducer(refusals=9)
    with pytest.raises(ConnectionError):
        send(producer, [1])
    assert producer.attempts == 9 and producer.closed


def test_message_size_limit_includes_key_bytes(spark, tmp_path):
    broker = ProducerBroker(
        partial(FolderProducer, tmp_path.as_uri()), max_batch_bytes=100
    )
    with pytest.raises(PySparkException, match="101 bytes"):
        broker.publish(create_df(spark, [("k", "v" * 100)], "key STRING, value STRING"))


def test_batching_passes_only_message_sizes_to_python_udf(spark):
    events_df = spark.range(7).selectExpr(
        "CAST(id AS STRING) AS key", "to_json(struct(id)) AS value"
    )
    plan = get_final_plan(assign_batch_numbers(fail_on_oversized(events_df, 100), 100))
    assert (
        plan.count("ArrowEvalPython") == 1
        and "MapInArrow" not in plan
        and "Exchange" not in plan
    )
    assert plan.count("StructsToJson") == 1


def test_no_producer_is_opened_without_events(spark, tmp_path):
    output_dir = tmp_path / "delivered"
    empty_df = spark.range(8).filter("id < 0").selectExpr("'k' AS key", "'v' AS value")
    ProducerBroker(partial(FolderProducer, output_dir.as_uri())).publish(empty_df)
    assert (
        not output_dir.exists()
        and read_produced_messages(spark, str(output_dir)).isEmpty()
    )


def test_publish_tolerates_failures_until_retries_are_exhausted(spark, tmp_path):
    rows = [(None, "größe"), ('{"id":1}', "a\nb")]
    df = create_df(spark, rows, "key STRING, value STRING")
    connect = partial(FlakyProducer, tmp_path.as_uri(), 2)
    with pytest.raises(PySparkException, match="refused"):
        ProducerBroker(connect, retries=1, first_pause_seconds=0).publish(df)
    ProducerBroker(connect, retries=2, first_pause_seconds=0).publish(df)
    assert_rows(read_produced_messages(spark, str(tmp_path)), rows)


def test_batch_numbers_continue_across_arrow_record_batches(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"})
    events_df = spark.range(7, numPartitions=1).selectExpr(
        "'é' AS key", "repeat('é', 14) AS value"
    )
    assert [
        number for *_, number, _ in rows_of(assign_batch_numbers(events_df, limit=100))
    ] == [1, 1, 1, 2, 2, 2, 3]


@pytest.mark.parametrize("segment_span", [3, 40, 10**6])
def test_batch_by_partition_is_independent_of_segment_span(spark, segment_span):
    rng = random.Random(segment_span)
    sizes_by_topic = {
        "tiny": [0, 0, 1, 2],
        "mixed": range(101),
        "full": [0, 50, 100],
        "failing": [30] * 40 + [101],
    }
    rows = [
        {
            "seq_no": seq_no,
            "topic": topic,
            "partition_no": seq_no % 2,
            "body": "x" * rng.choice(sizes_by_topic[topic]),
        }
        for seq_no, topic in enumerate(rng.choices(list(sizes_by_topic), k=900), -100)
    ]
    schema = "seq_no BIGINT, topic STRING, partition_no INT, body STRING"
    messages_df = create_df(
        spark, [tuple(row.values()) for row in rows + rows[:50]], schema
    )
    assert_rows(
        batch_by_partition(messages_df, 100, segment_span), batch_messages(rows, 100)
    )
