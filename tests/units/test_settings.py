"""Tests for parsing and validating the settings file."""

import pytest

from restitch.jobs.settings import SettingsError, load_settings, parse_settings
from restitch.operators.events import EventOptions
from restitch.sinks.brokers import FolderProducer, KafkaBroker
from restitch.sources.restores import FileRestore, TableRestore

MINIMAL_SETTINGS = {
    "db": "shop",
    "old": {"kind": "tables", "schema_suffix": "_fdw"},
    "new": {"kind": "files", "path": "/restores/new"},
    "catalog": "/restores/catalog",
    "output": "/backfill",
}


def test_applies_defaults():
    settings = parse_settings(MINIMAL_SETTINGS)
    assert (settings.old, settings.new) == (
        TableRestore(schema_suffix="_fdw"),
        FileRestore("/restores/new"),
    )
    assert settings.events == EventOptions(
        "shop", "2025-08-22T14:00:00Z", wall_time_zone=None
    )
    assert (settings.publications, settings.broker, settings.max_batch_bytes) == (
        (),
        None,
        1_048_576,
    )


def test_jdbc_restore_is_default_catalog_and_repr_hides_password(monkeypatch):
    # The URL and password are dummy test values.
    monkeypatch.setenv("RESTORE_PASSWORD", "made-up")
    credentials = {"password": "env:RESTORE_PASSWORD"}
    jdbc_config = {
        "kind": "jdbc",
        "url": "jdbc:postgresql://db.example/shop",
        "properties": credentials,
    }
    settings = parse_settings(MINIMAL_SETTINGS | {"new": jdbc_config, "catalog": None})
    assert settings.catalog is settings.new and settings.new.properties == {
        "password": "made-up"
    }
    assert "made-up" not in repr(settings)


def test_parses_broker_settings(tmp_path):
    kafka_config = {"kind": "kafka", "options": {"topic": "changes"}, "retries": 3}
    assert parse_settings(
        MINIMAL_SETTINGS | {"broker": kafka_config}
    ).broker == KafkaBroker({"topic": "changes"}, 3)
    factory = "restitch.sinks.brokers:FolderProducer"
    producer_config = {
        "kind": "producer",
        "factory": factory,
        "options": {"uri": str(tmp_path)},
    }
    assert isinstance(
        parse_settings(MINIMAL_SETTINGS | {"broker": producer_config}).broker.connect(),
        FolderProducer,
    )


@pytest.mark.parametrize(
    ("change", "message"),
    [
        ({"db": None}, "settings.db is missing"),
        ({"output": ""}, "settings.output must not be empty"),
        ({"publication": ["a"]}, "settings.publication is not a known setting"),
        ({"publications": "a"}, "settings.publications must be a list"),
        ({"publications": [1]}, "settings.publications must hold only strings"),
        ({"event_time": "yesterday"}, "event_time must be an ISO 8601 instant"),
        ({"wall_time_zone": "Mars/Olympus"}, "wall_time_zone must name a time zone"),
        (
            {"max_concurrent_tables": 0},
            "settings.max_concurrent_tables must be at least 1",
        ),
        ({"max_batch_bytes": True}, "settings.max_batch_bytes must be an integer"),
        ({"old": {"kind": "tape"}}, "settings.old.kind must be one of"),
        (
            {"old": {"kind": "files", "path": "/a", "url": "b"}},
            "settings.old.url is not a known setting",
        ),
        (
            {"broker": {"kind": "producer", "factory": "no.such:thing"}},
            "settings.broker.factory cannot be imported",
        ),
        (
            {"broker": {"kind": "kafka", "options": {"a": "env:NOT_SET_ANYWHERE"}}},
            "NOT_SET_ANYWHERE",
        ),
    ],
)
def test_invalid_settings_raise_descriptive_errors(change, message):
    with pytest.raises(SettingsError, match=message):
        parse_settings(MINIMAL_SETTINGS | change)


def test_load_settings_rejects_missing_file_and_invalid_json(spark, tmp_path):
    settings_path = tmp_path / "settings.json"
    with pytest.raises(SettingsError, match="no settings file"):
        load_settings(spark, str(settings_path))
    settings_path.write_text("{")
    with pytest.raises(SettingsError, match="is not JSON"):
        load_settings(spark, str(settings_path))
