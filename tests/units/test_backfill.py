"""Tests for the backfill job, its configuration and its CLI against a small database."""

import json
from dataclasses import replace

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from restitch import cli
from restitch.jobs.backfill import dry_run, for_each_table, run_backfill
from restitch.jobs.concurrency import map_concurrently
from restitch.jobs.outbox import Outbox
from restitch.jobs.settings import SettingsError, load_settings
from restitch.jobs.verification import verify_output
from restitch.queries.drills import FaultInjectingOutbox
from restitch.sinks.brokers import read_produced_messages
from restitch.sinks.faults import RunInterrupted, InterruptingBroker
from restitch.sources.schemas import COLUMN_DEFAULTS, ROW_IMAGES
from tests.compare import assert_rows, create_df, rows_of
from tests.plain.values import build_envelope
from tests.units.shop import Shop

OLD = {"id": [1, 2, 3], "v": ["a", "b", "c"]}
NEW = {"id": [2, 3, 4], "v": ["b", "x", "d"]}


@pytest.fixture
def shop(tmp_path):
    return Shop(tmp_path)


def run(spark, shop, **overrides):
    return run_backfill(spark, load_settings(spark, shop.settings_file(**overrides)))


def folder_broker_config(uri):
    return {
        "kind": "producer",
        "factory": "restitch.sinks.brokers:FolderProducer",
        "options": {"uri": uri},
    }


def lines(backfill):
    return sorted(line for (line,) in rows_of(backfill.report.select("report_line")))


def test_duplicate_primary_keys_do_not_cause_join_explosion(spark, shop):
    ids, values = [7] * 300_000, ["same"] * 300_000
    shop.add(
        "damaged",
        *({"id": ids + side["id"], "v": values + side["v"]} for side in (OLD, NEW)),
    )
    assert lines(run(spark, shop)) == ["shop.damaged: 3 rows sent"]


def test_failed_tables_publish_no_events_and_do_not_block_others(spark, shop):
    shop.add("absent", None, NEW)
    shop.add("changed", OLD, NEW)
    shop.add("oversized", OLD, {"id": [1, 2], "v": ["small", "x" * 2000]})
    shop.add("same", OLD, OLD)
    shop.add("widened", {"id": [1]}, NEW)
    backfill = run(spark, shop, max_batch_bytes=1000)
    oversized = build_envelope(
        ("shop", "oversized"),
        "u",
        {"id": 2, "v": "b"},
        {"id": 2, "v": "x" * 2000},
        db="shop",
    )
    event_size = len('{"id":2}') + len(json.dumps(oversized, separators=(",", ":")))
    assert lines(backfill) == [
        "shop.absent: Error - no stored source for shop.absent",
        "shop.changed: 3 rows sent",
        f"shop.oversized: Error - an event of {event_size} bytes exceeds the batch limit of 1000 bytes",
        "shop.same: No differences",
        "shop.widened: Error - columns missing in the old restore: v",
    ]
    assert_rows(
        backfill.events.select("table_name", "op", "row_key"),
        zip(["changed"] * 3, "duc", "134", strict=True),
    )
    assert (
        backfill.report.filter("started_at < ended_at AND elapsed_seconds > 0").count()
        == 5
    )

    failures = dry_run(spark, load_settings(spark, shop.settings_file())).failures
    assert [failure.table_name for failure in failures] == ["absent", "widened"]


def test_stored_and_delivered_batches_respect_size_limit(spark, shop, tmp_path):
    shop.add(
        "long", {"id": [0], "v": ["a"]}, {"id": list(range(200)), "v": ["b"] * 200}
    )
    broker_dir = tmp_path / "delivered"
    events = run(
        spark, shop, max_batch_bytes=2000, broker=folder_broker_config(str(broker_dir))
    ).events
    sizes_df = events.selectExpr(
        "lane", "batch_no", "octet_length(key || value) AS size"
    )
    stored_sizes = sorted(
        size for *_, size in rows_of(sizes_df.groupBy("lane", "batch_no").sum("size"))
    )
    batches = (
        map(json.loads, file.read_text().splitlines())
        for file in broker_dir.glob("batch-*")
    )
    assert stored_sizes == sorted(
        sum(len(message["key"] + message["value"]) for message in batch)
        for batch in batches
    )
    assert 1500 < stored_sizes[-1] <= 2000
    assert_rows(
        read_produced_messages(spark, str(broker_dir)),
        rows_of(events.select("key", "value")),
    )


def test_stored_events_are_delivered_once_per_broker_without_recomputing_diff(
    spark, shop, tmp_path
):
    shop.add("changed", OLD, NEW)
    run(spark, shop)
    # Make both restores identical, so a recomputed diff would be empty.
    shop.store("old", "changed", NEW)
    (error,) = lines(run(spark, shop, broker=folder_broker_config("nowhere://x")))
    assert (
        error.startswith("shop.changed: Error - stored but not delivered")
        and "Unrecognized filesystem" in error
    )
    for destination in (f"{tmp_path}/first", f"{tmp_path}/first", f"{tmp_path}/second"):
        assert lines(run(spark, shop, broker=folder_broker_config(destination))) == [
            "shop.changed: 3 rows sent"
        ]
        assert read_produced_messages(spark, destination).count() == 3


def test_interrupted_delivery_resumes_on_next_run(spark, shop):
    for name in ("first", "second"):
        shop.add(name, OLD, NEW)
    settings = load_settings(spark, shop.settings_file(max_concurrent_tables=1))
    for max_deliveries in (1, 0):
        with pytest.raises(RunInterrupted):
            run_backfill(
                spark, replace(settings, broker=InterruptingBroker(max_deliveries))
            )
    for max_deliveries in (1, 0):
        backfill = run_backfill(
            spark, replace(settings, broker=InterruptingBroker(max_deliveries))
        )
        assert [result.error for result in backfill.results] == [None, None]


def test_dry_run_reports_table_read_failure(spark, shop):
    for name in ("damaged", "sound"):
        shop.add(name, OLD, NEW)
    # Add a corrupt file that sorts after the valid file used for schema inference.
    (shop.folder / "old/shop/damaged/second.parquet").write_text("no Parquet")
    result = dry_run(spark, load_settings(spark, shop.settings_file()))
    assert [failure.table_name for failure in result.failures] == ["damaged"]
    assert_rows(
        result.changes.select("table_name", "op"), [("sound", op) for op in "cud"]
    )


def test_for_each_table_handles_large_catalog(spark, shop):
    shop.add("t", None, NEW)
    settings = load_settings(spark, shop.settings_file())
    names = [f"t{i:05}" for i in range(10_050)]
    for file in shop.folder.glob("cat_*.parquet"):
        arrow_table = pq.read_table(file)
        catalog_rows = [
            row | {"table_name": name}
            for row in arrow_table.to_pylist()
            for name in names
        ]
        pq.write_table(pa.Table.from_pylist(catalog_rows, arrow_table.schema), file)
    assert for_each_table(spark, settings, lambda table: table.name) == names


def test_map_concurrently_consumes_input_lazily(spark):
    completed = []

    def generate_items():
        for i in range(50):
            assert i - len(completed) < 3
            yield i

    assert (
        len(map_concurrently(spark, completed.append, generate_items(), at_a_time=3))
        == 50
    )


def test_verification_reports_status_for_every_table(spark, shop, tmp_path):
    for name in ("sound", "wrong_op", "unreadable"):
        shop.add(name, OLD, NEW)
    shop.add("failed", None, NEW)
    shop.add("repeated", OLD, {"id": [1, 1], "v": ["x", "y"]}, key="unique")
    run(spark, shop)
    shop.add("never_run", OLD, NEW)
    # Deliberately corrupt one table's old restore and another table's events.
    shop.store("old", "unreadable", {"id": [1]})
    for file in shop.output.glob("events/*wrong_op/*.parquet"):
        events = pq.read_table(file)
        corrupt_values = pc.replace_substring(events["value"], '"op":"u"', '"op":"x"')
        pq.write_table(
            events.drop_columns("value").append_column("value", corrupt_values), file
        )
        file.with_name(f".{file.name}.crc").unlink()

    expected = {
        "sound": "verified",
        "wrong_op": "bad_events",
        "unreadable": "error",
        "repeated": "repeated_keys",
    }
    expected |= dict.fromkeys(["failed", "never_run"], "not_backfilled")
    for broker, overrides in (
        (None, {}),
        (folder_broker_config(str(tmp_path / "unused")), {"sound": "undelivered"}),
    ):
        status_df = verify_output(
            spark, load_settings(spark, shop.settings_file(broker=broker))
        )
        assert (
            dict(rows_of(status_df.select("table_name", "status")))
            == expected | overrides
        )


@pytest.mark.parametrize(
    ("stored", "given", "used", "hours"),
    [
        ({"TimeZone": "Asia/Tokyo"}, None, "Asia/Tokyo", -9),
        ({"TimeZone": "Asia/Tokyo"}, "UTC", "UTC", 0),
        ({}, None, "UTC", 0),
    ],
)
def test_time_zone_defaults_to_new_restore_and_is_reported(
    spark, shop, stored, given, used, hours
):
    old, new = (
        {"id": [1], "at": ["1970-01-01 00:00:00"], "flags": [text]}
        for text in ('"a"=>"1"', '"a"=>NULL')
    )
    shop.add("timed", old, new, at="timestamp", flags="hstore")
    for side, settings in (("old", {"TimeZone": "Europe/Oslo"}), ("new", stored)):
        (shop.folder / side / "database.json").write_text(
            json.dumps({"settings": settings})
        )
    dumps = {
        side: {"kind": "dump", "path": str(shop.folder / side)}
        for side in ("old", "new")
    }
    backfill = run(spark, shop, wall_time_zone=given, **dumps)
    after = json.loads(backfill.events.first().value)["payload"]["after"]
    assert after == {"id": 1, "at": hours * 3_600_000_000, "flags": {"a": None}}
    assert backfill.report.first().wall_time_zone == used


def test_empty_table_selection_produces_empty_output(spark, shop):
    shop.add("changed", OLD, NEW)
    backfill = run(spark, shop, publications=[])
    assert backfill.report.isEmpty() and backfill.events.isEmpty()


def test_restart_skips_completed_tables_and_retries_the_rest(spark, shop):
    for name, old in (("first", OLD), ("late", None), ("second", OLD), ("third", OLD)):
        shop.add(name, old, NEW)
    settings = load_settings(spark, shop.settings_file())
    with pytest.raises(RunInterrupted):
        run_backfill(
            spark,
            replace(settings, max_concurrent_tables=1),
            FaultInjectingOutbox(spark, settings.output),
        )
    assert list(shop.output.glob("_unfinished/*/*.parquet"))
    assert_rows(
        spark.read.parquet(str(shop.output / "events")).groupBy("table_name").count(),
        [("first", 3)],
    )

    shop.store("old", "late", OLD)
    # Make the completed table's restores identical, so a recomputed diff would be empty.
    shop.store("old", "first", NEW)
    run_backfill(spark, settings)
    files = sorted(shop.output.glob("events/*/*"))
    third_run = run_backfill(spark, settings)
    assert lines(third_run) == [
        f"shop.{name}: 3 rows sent" for name in ("first", "late", "second", "third")
    ]
    assert (
        sorted(shop.output.glob("events/*/*")) == files
        and Outbox(spark, str(shop.output)).read().count() == 12
    )


def test_rejects_reusing_output_directory_with_different_settings(spark, shop):
    run(spark, shop)
    with pytest.raises(SettingsError, match="other settings"):
        run(spark, shop, event_time="2030-01-01T00:00:00Z")
    with pytest.raises(SettingsError, match="other settings: new"):
        run(
            spark, shop, new={"kind": "files", "path": str(shop.folder / "next outage")}
        )


def test_supports_arbitrary_table_and_column_names(spark, shop):
    names = [
        "row",
        "op",
        "before",
        "after",
        "key0",
        "c0",
        "c1",
        "side",
        "is_new",
        "copies",
    ]
    names += ["a.b", "`'\" ${x}", "größe"]
    old, new = (
        {name: ["same", value] for name in names} | {"row": ["1", "2"]}
        for value in ("old", "new")
    )
    for key in ("primary", "unique", None):
        shop.add(f"it's.a [{key}] table=%", old, new, key)
    backfill = run(spark, shop)
    assert [result.error for result in backfill.results] == [None] * 3
    payloads = [
        json.loads(value)["payload"]
        for (value,) in rows_of(backfill.events.select("value"))
    ]
    assert sorted(payload["op"] for payload in payloads) == ["c", "d", "u", "u"]
    assert all(
        payload["after"] in (None, {name: new[name][1] for name in names})
        for payload in payloads
    )


def test_cli_exit_codes_and_output(spark, shop, tmp_path, capsys):
    def run_command(name, *args, **overrides):
        exit_code = cli.main([name, shop.settings_file(**overrides), *args], spark)
        return exit_code, capsys.readouterr().out.splitlines()

    shop.add("changed", OLD, NEW, key="unique")
    assert run_command("plan") == (
        0,
        ["shop.changed: keyed by unique key (id), which may be null"],
    )
    assert run_command("diff") == (0, [f"shop.changed: 1 {op}" for op in "cdu"])
    assert run_command("backfill", db=None) == (2, [])

    shop.add("absent", None, NEW)
    for folder in ("staged", "staged again"):
        assert run_command("stage", str(tmp_path / folder)) == (
            0,
            ["staged shop_fdw.changed"],
        )
    assert list((tmp_path / "staged").glob("*/*.parquet"))
    assert (
        "3 rows"
        in dict(
            row[:2] for row in spark.sql("DESCRIBE EXTENDED shop_fdw.changed").collect()
        )["Statistics"]
    )

    exit_code, stdout = run_command(
        "backfill", old={"kind": "tables", "schema_suffix": "_fdw"}
    )
    assert (
        exit_code == 1
        and stdout[0].startswith("shop.absent: Error")
        and stdout[1] == "shop.changed: 3 rows sent"
    )

    not_backfilled_line = "shop.absent: not_backfilled"
    row_counts = "(3 old - 2 out + 2 in, 3 new)"
    assert run_command("verify") == (
        1,
        [not_backfilled_line, f"shop.changed: verified {row_counts}"],
    )
    shop.store("old", "absent", OLD)
    output_override = {"output": str(tmp_path / "complete")}
    assert (
        run_command("backfill", **output_override)[0]
        == run_command("verify", **output_override)[0]
        == 0
    )
    shop.store("new", "changed", NEW | {"v": ["edited since", "x", "d"]})
    assert run_command("verify") == (
        1,
        [not_backfilled_line, f"shop.changed: mismatch {row_counts}"],
    )


def test_stages_and_diffs_tables_with_arbitrary_names(spark, shop, tmp_path):
    for name, old in (("parcels", OLD), ("Parcels", NEW), ("größe (alt)", OLD)):
        shop.add(name, old, NEW)
    assert (
        cli.main(["stage", shop.settings_file(), str(tmp_path / "staged")], spark) == 0
    )
    backfill = run(spark, shop, old={"kind": "tables", "schema_suffix": "_fdw"})
    sent_lines = ["shop.größe (alt): 3 rows sent", "shop.parcels: 3 rows sent"]
    assert lines(backfill) == ["shop.Parcels: No differences", *sent_lines]


def test_tenants_command_isolates_failures_and_resumes(spark, shop, tmp_path, capsys):
    for name in ("edited", "huge", "narrow", "same"):
        shop.add(name, None, NEW)
    rows = [
        ("edited", 7, '{"id": 1, "v": "a"}'),
        ("edited", 8, '{"v": "b", "id": 1.0}'),
        ("narrow", 7, '{"id": 1}'),
    ]
    rows += [
        ("huge", 8, json.dumps({"id": id_, "v": "x" * size}))
        for id_, size in enumerate([1, 1_100_000])
    ]
    images_dir = str(tmp_path / "images")
    broker_dir = str(tmp_path / "delivered")
    create_df(
        spark, [(i, "shop", *row) for i, row in enumerate(rows)], ROW_IMAGES
    ).write.parquet(images_dir)

    for uri, outcome in (
        ("nowhere://x", "Error - stored but not delivered"),
        *[(broker_dir, "1 rows sent")] * 2,
    ):
        settings = shop.settings_file(
            images=images_dir, old=7, new=8, broker=folder_broker_config(uri)
        )
        assert cli.main(["tenants", settings], spark) == 1
        edited, huge, narrow, same = capsys.readouterr().out.splitlines()[:4]
        assert edited.startswith(f"shop.edited: {outcome}") and huge.startswith(
            "shop.huge: Error - an event of 1100"
        )
        assert (
            narrow
            == "shop.narrow: Error - image 2 lacks the columns v (unusable images: 1)"
        )
        assert same == "shop.same: No differences"
    assert read_produced_messages(spark, broker_dir).count() == 1
    assert (
        cli.main(
            ["tenants", shop.settings_file(images=images_dir, old=8, new=7)], spark
        )
        == 2
    )


def test_widened_command_reports_added_columns_and_non_constant_defaults(
    spark, shop, tmp_path, capsys
):
    defaults, rows = {"clocked": None, "constant": '"a"', "unwidened": '"a"'}, []
    for name in defaults:
        shop.add(name, None, NEW)
        old = '{"id": 1, "v": "z"}' if name == "unwidened" else '{"id": 1}'
        rows += [
            (name, 1, old),
            (name, 2, '{"id": 1, "v": "a"}'),
            (name, 2, '{"id": 2, "v": "b"}'),
        ]
    images_dir = str(tmp_path / "images")
    default_rows = [("shop", name, 2, value) for name, value in defaults.items()]
    create_df(
        spark, [(i, "shop", *row) for i, row in enumerate(rows)], ROW_IMAGES
    ).write.parquet(images_dir)
    create_df(spark, default_rows, COLUMN_DEFAULTS).write.parquet(
        str(shop.folder / "cat_column_defaults.parquet")
    )

    assert (
        cli.main(
            ["widened", shop.settings_file(images=images_dir, old=1, new=2)], spark
        )
        == 1
    )
    stdout = capsys.readouterr().out.splitlines()[:-1]
    assert stdout == [
        "shop.clocked: Error - no constant default for v",
        "shop.constant: 1 rows sent",
    ]
    assert (
        rows_of(spark.read.json(f"{shop.output}/reports/*").select("gained_columns"))
        == [(["v"],)] * 2
    )
