"""Tests for streaming jobs on incremental input, deleting the last commit between runs to simulate a crash."""

import json

import pytest

from restitch.operators import skew
from restitch.operators.changes import as_changes
from restitch.operators.events import EventOptions
from restitch.sources.catalog import read_catalog
from restitch.sources.schemas import FEED_MESSAGES, ROW_IMAGES
from restitch.streaming.base import read_parquet_stream
from restitch.streaming.feed import (
    ChangeRateJob,
    DeduplicationJob,
    LiveReplicaJob,
    OutageDetectionJob,
    SupersededChangesJob,
)
from restitch.streaming.restores import StreamingRestoreDiffJob, ImagePublishingJob
from tests.compare import assert_rows, create_df
from tests.units.notes import NOTES, make_event, hour, make_message
from tests.units.shop import Shop


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that writes each input batch and runs a new job instance.

    The last checkpoint commit is deleted before each restart, forcing a replay of the previous micro-batch.
    """

    def run_batches(job_factory, *batches, schema=FEED_MESSAGES):
        landing_dir = str(tmp_path / "landing")
        job_dir = tmp_path / "job"
        for batch_id, rows in enumerate(batches):
            for commit_file in job_dir.glob(f"progress/commits/*{batch_id - 1}*"):
                commit_file.unlink()
            create_df(spark, rows, schema).coalesce(1).write.parquet(
                landing_dir, mode="append"
            )
            job = job_factory(
                read_parquet_stream(spark, landing_dir, schema), str(job_dir)
            )
            job.drain()
        return job

    return run_batches


def test_deduplicates_messages_across_batches(deliver):
    job = deliver(
        DeduplicationJob,
        [
            make_message(5, "a", "k"),
            make_message(6, "a"),
            make_message(7, None, "k"),
            make_message(8, "a", "other"),
        ],
        [
            make_message(5, "a", "k"),
            make_message(1, "a", "k"),
            make_message(6, "a"),
            make_message(2, "a"),
        ],
    )
    assert_rows(job.result().drop("topic"), [(1, 2), (2, 1), (6, 1), (8, 1)])
    assert_rows(
        job.bodies().drop("topic"),
        [("k", "a"), (None, "a"), (None, "a"), ("other", "a")],
    )


def test_late_events_do_not_overwrite_newer_updates_or_deletes(deliver):
    job = deliver(
        lambda stream, job_dir: LiveReplicaJob(stream, job_dir, NOTES),
        [
            make_message(1, make_event("u", 20, 1, "newer")),
            make_message(2, make_event("d", 20, 2)),
            make_message(3, make_event("c", 20, 3, "first")),
        ],
        [
            make_message(4, make_event("u", 10, 1, "late")),
            make_message(5, make_event("c", 10, 2, "late")),
        ],
        [make_message(6, make_event("u", 20, 3, None))],
    )
    assert_rows(
        job.result().select("key.id", "op", "row.text"),
        [(1, "u", "newer"), (2, "d", None), (3, "u", None)],
    )


def test_change_rates_count_each_message_once(deliver):
    body = make_event("c", -1, 1)
    job = deliver(
        lambda stream, job_dir: ChangeRateJob(stream, job_dir, late_after_ms=1),
        [make_message(1, body)],
        [make_message(1, body), make_message(2, body, at_hour=1)],
    )
    assert_rows(job.result().drop("topic"), [(-3_600_000, 2, 0, 0, 2 * len(body), 1)])


def test_late_message_merges_two_sessions(deliver):
    job = deliver(
        lambda stream, job_dir: OutageDetectionJob(
            stream, job_dir, max_silence_ms=7_200_000
        ),
        [make_message(hour_no, None, at_hour=hour_no) for hour_no in (0, 4, 5, 6, 9)],
        [make_message(hour_no, None, at_hour=hour_no) for hour_no in (2, 5)],
    )
    assert_rows(
        job.result().drop("topic"), [(hour(0), hour(6), 5), (hour(9), hour(9), 1)]
    )


def test_detects_backfill_changes_superseded_by_newer_events(spark, deliver):
    changes_df = as_changes(create_df(spark, [(1, "a"), (2, "b")], NOTES.row_type), "c")
    job = deliver(
        lambda stream, job_dir: SupersededChangesJob(
            stream, job_dir, NOTES, changes_df, backfill_ms=10
        ),
        [
            make_message(1, make_event("d", 30, 1)),
            make_message(2, make_event("u", 10, 2)),
            make_message(3, make_event("u", 30, 3)),
        ],
        [
            make_message(1, make_event("d", 30, 1)),
            make_message(4, make_event("u", 20, 1)),
        ],
    )
    assert_rows(
        job.result().select("key.id", "backfill_op", "newer_events", "last.op"),
        [(1, "c", 2, "d")],
    )


def test_deletes_are_deferred_until_restore_finishes(spark, tmp_path, deliver):
    old = create_df(
        spark, [(1, "same"), (2, "old"), (3, "gone"), (4, "same")], NOTES.row_type
    )
    job = deliver(
        lambda _, job_dir: StreamingRestoreDiffJob(
            old, str(tmp_path / "landing"), job_dir, NOTES
        ),
        [(1, "same"), (2, "new")],
        [],
        [(4, "same"), (5, "added")],
        schema=NOTES.row_type,
    )
    assert_rows(job.result().select("op", "after.id"), [("u", 2), ("c", 5)])
    job.finish()
    job.finish()
    assert_rows(
        job.result().select("op", "before.id"), [("u", 2), ("c", None), ("d", 3)]
    )


@pytest.mark.parametrize("broadcast_bytes", [skew.BROADCAST_BYTES, 0])
def test_row_images_are_published_or_quarantined(
    spark, tmp_path, monkeypatch, deliver, broadcast_bytes
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", broadcast_bytes)
    shop = Shop(tmp_path)
    shop.add("notes", None, {"id": [1]})
    shop.settings_file()
    # Row image 2 is deliberately truncated so that it cannot be parsed.
    job = deliver(
        lambda stream, job_dir: ImagePublishingJob(
            stream, job_dir, read_catalog(spark, str(tmp_path)), EventOptions("shop")
        ),
        [(1, "shop", "notes", 2, '{"id": 1.50}'), (2, "shop", "notes", 2, '{"id"')],
        [(3, "shop", "notes", 2, '{"id": 1.50}'), (4, "shop", "Notes", 2, "{}")],
        schema=ROW_IMAGES,
    )
    quarantine_df = (
        job.output()
        .filter("route = 'quarantine'")
        .select("image_id", "outcome", "image")
    )
    assert_rows(quarantine_df, [(2, "bad_image", '{"id"'), (4, "unknown_table", "{}")])
    published_rows = job.result().filter("outcome = 'published'").collect()
    assert [
        json.loads(row.event_text)["payload"]["after"] for row in published_rows
    ] == [{"id": 1.5}] * 2


def test_empty_stream_produces_empty_result(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    stream = read_parquet_stream(spark, str(tmp_path / "landing"), FEED_MESSAGES)
    for job in (
        DeduplicationJob(stream, str(tmp_path / "a")),
        LiveReplicaJob(stream, str(tmp_path / "b"), NOTES),
    ):
        job.drain()
        assert job.result().isEmpty()
