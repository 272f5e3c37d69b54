"""Parsing and validation of the backfill's JSON settings file. The README describes every setting."""

from __future__ import annotations

import json
import os
from collections.abc import Mapping
from dataclasses import asdict, dataclass, replace
from functools import partial
from pkgutil import resolve_name
from typing import Any
from zoneinfo import ZoneInfo, ZoneInfoNotFoundError

from pyspark.sql import SparkSession

from restitch.jobs.concurrency import MAX_CONCURRENT_TABLES
from restitch.operators.events import DEFAULT_EVENT_TIME, EventOptions, to_epoch_ms
from restitch.plans.catalog import Catalog
from restitch.sinks.batches import MAX_BATCH_BYTES
from restitch.sinks.brokers import DEFAULT_RETRIES, Broker, KafkaBroker, ProducerBroker
from restitch.sources.catalog import read_catalog, read_postgres_catalog
from restitch.sources.dumps import DumpRestore
from restitch.sources.exports import FORMATS, ExportRestore
from restitch.sources.jdbc import JdbcRestore
from restitch.sources.restores import (
    FileRestore,
    Restore,
    TableRestore,
    UnknownTimeZoneError,
)
from restitch.storage.files import SharedPath
from restitch.storage.identity import compute_config_digest

_REQUIRED = object()
_JSON_KINDS = {
    str: "a string",
    int: "an integer",
    bool: "true or false",
    list: "a list",
    dict: "an object",
}


class SettingsError(ValueError):
    """Raised when settings are missing, invalid or inconsistent."""


@dataclass(frozen=True)
class Settings:
    """Backfill configuration. ``catalog`` is a directory of exported catalog tables or a JDBC source."""

    old: Restore
    new: Restore
    catalog: str | JdbcRestore
    publications: tuple[str, ...]
    events: EventOptions
    output: str
    broker: Broker | None = None
    null_safe_keys: bool = False
    max_batch_bytes: int = MAX_BATCH_BYTES
    max_concurrent_tables: int = MAX_CONCURRENT_TABLES

    def read_catalog(self, spark: SparkSession) -> Catalog:
        """Read the catalog of the new restore."""
        if isinstance(self.catalog, JdbcRestore):
            return read_postgres_catalog(spark, self.catalog)
        return read_catalog(spark, self.catalog)

    def with_zone(self, spark: SparkSession) -> Settings:
        """Return a copy with the time zone resolved, defaulting to the new restore's if none is configured."""
        try:
            zone = self.events.wall_time_zone or self.new.time_zone(spark)
        except UnknownTimeZoneError as error:
            raise SettingsError(
                f"settings.wall_time_zone is needed, because {error}"
            ) from error
        if zone and not _is_valid_timezone(zone):
            raise SettingsError(
                f"settings.wall_time_zone is needed, because {zone} is not the name of a time zone"
            )
        return replace(self, events=replace(self.events, wall_time_zone=zone))

    def identity(self) -> dict[str, object]:
        """Return a fingerprint of the settings that determine a table's events.

        It contains no secrets. Each output directory is tied to a single fingerprint.
        """
        catalog = (
            self.catalog.identity()
            if isinstance(self.catalog, JdbcRestore)
            else self.catalog
        )
        sources = {
            "old": self.old.identity(),
            "new": self.new.identity(),
            "catalog": catalog,
        }
        digests = {
            name: compute_config_digest(source) for name, source in sources.items()
        }
        return asdict(self.events) | digests | {"null_safe_keys": self.null_safe_keys}


@dataclass(frozen=True)
class TenantSettings:
    """Configuration for a backfill from exported row images. ``snaps`` holds the old and new snapshot numbers."""

    images: str
    snaps: tuple[int, int]
    catalog: str
    publications: tuple[str, ...]
    options: EventOptions
    output: str
    broker: Broker | None = None
    max_batch_bytes: int = MAX_BATCH_BYTES


def load_settings(spark: SparkSession, path: str) -> Settings:
    """Read and validate a settings file from any file system that Spark can access."""
    return parse_settings(_read_json(spark, path))


def load_tenant_settings(spark: SparkSession, path: str) -> TenantSettings:
    """Read and validate the settings file for a backfill from exported row images."""
    with _Section(_read_json(spark, path), "settings") as root:
        max_batch_bytes = root.at_least("max_batch_bytes", 1, MAX_BATCH_BYTES)
        return TenantSettings(
            images=root.take("images", str),
            snaps=(root.take("old", int), root.take("new", int)),
            catalog=root.take("catalog", str),
            publications=tuple(root.texts("publications", list, [])),
            options=_parse_event_options(root),
            output=root.take("output", str),
            broker=_parse_broker(root, max_batch_bytes),
            max_batch_bytes=max_batch_bytes,
        )


def parse_settings(document: Any) -> Settings:
    """Build validated `Settings` from parsed JSON. Unknown keys are rejected, since they are usually typos."""
    with _Section(document, "settings") as root:
        new = _parse_restore(root.section("new"))
        max_batch_bytes = root.at_least("max_batch_bytes", 1, Settings.max_batch_bytes)
        return Settings(
            old=_parse_restore(root.section("old")),
            new=new,
            catalog=root.take(
                "catalog", str, new if isinstance(new, JdbcRestore) else _REQUIRED
            ),
            publications=tuple(root.texts("publications", list, [])),
            events=_parse_event_options(root),
            output=root.take("output", str),
            broker=_parse_broker(root, max_batch_bytes),
            null_safe_keys=root.take("null_safe_keys", bool, Settings.null_safe_keys),
            max_batch_bytes=max_batch_bytes,
            max_concurrent_tables=root.at_least(
                "max_concurrent_tables", 1, Settings.max_concurrent_tables
            ),
        )


def _read_json(spark: SparkSession, path: str) -> Any:
    file = SharedPath(spark, path)
    if not file.is_file():
        raise SettingsError(f"there is no settings file {path}")
    try:
        return json.loads(file.read_text())
    except json.JSONDecodeError as error:
        raise SettingsError(f"{path} is not JSON: {error}") from error


def _parse_event_options(root: _Section) -> EventOptions:
    event_time = root.take("event_time", str, DEFAULT_EVENT_TIME)
    zone = root.take("wall_time_zone", str, None)
    try:
        to_epoch_ms(event_time)
    except ValueError as error:
        raise root.problem("event_time", "must be an ISO 8601 instant") from error
    if zone and not _is_valid_timezone(zone):
        raise root.problem(
            "wall_time_zone", "must name a time zone, such as Europe/Paris"
        )
    return EventOptions(root.take("db", str), event_time, zone)


def _is_valid_timezone(name: str) -> bool:
    try:
        ZoneInfo(name)
    except (ZoneInfoNotFoundError, ValueError, OSError):
        return False
    return True


def _parse_restore(section: _Section) -> Restore:
    with section:
        kind = section.choice("kind", ("files", "dump", "exports", "tables", "jdbc"))
        if kind in ("files", "dump"):
            return (FileRestore if kind == "files" else DumpRestore)(
                section.take("path", str),
                section.take("format", str, FileRestore.format),
                section.texts("tables", dict, None),
                section.take("number", int, None),
            )
        if kind == "exports":
            return ExportRestore(
                section.take("path", str),
                section.choice("format", FORMATS),
                section.texts("schemas", dict),
            )
        if kind == "tables":
            return TableRestore(
                section.take("catalog", str, None),
                section.take("schema_suffix", str, ""),
            )
        return JdbcRestore(
            section.take("url", str),
            section.options("properties"),
            section.at_least("connections", 1, JdbcRestore.connections),
            section.at_least("fetch_size", 1, JdbcRestore.fetch_size),
        )


def _parse_broker(root: _Section, max_batch_bytes: int) -> Broker | None:
    if not root.has("broker"):
        return None
    with root.section("broker") as section:
        options = section.options("options")
        retries = section.at_least("retries", 0, DEFAULT_RETRIES)
        if section.choice("kind", ("kafka", "producer")) == "kafka":
            return KafkaBroker(options, retries)
        name = section.take("factory", str)
        try:
            factory = resolve_name(name)
        except (ImportError, AttributeError, ValueError) as error:
            raise section.problem("factory", f"cannot be imported: {error}") from error
        return ProducerBroker(
            partial(factory, **options),
            retries,
            max_batch_bytes,
            destination=[name, options],
        )


class _Section:
    """A validating reader for one JSON object in the settings. Raises on context exit if any key was not read."""

    def __init__(self, values: Any, place: str):
        if not isinstance(values, dict):
            raise SettingsError(f"{place} must be an object")
        self._unread = {
            name: value for name, value in values.items() if value is not None
        }
        self._place = place

    def __enter__(self) -> _Section:
        return self

    def __exit__(self, exc_type: type | None, *_: object) -> None:
        if exc_type is None and self._unread:
            raise self.problem(min(self._unread), "is not a known setting")

    def problem(self, name: str, message: str) -> SettingsError:
        return SettingsError(f"{self._place}.{name} {message}")

    def has(self, name: str) -> bool:
        return name in self._unread

    def take(self, name: str, expected_type: type, default: Any = _REQUIRED) -> Any:
        if not self.has(name):
            if default is _REQUIRED:
                raise self.problem(name, "is missing")
            return default
        value = self._unread.pop(name)
        if type(value) is not expected_type:
            raise self.problem(name, f"must be {_JSON_KINDS[expected_type]}")
        if value == "" and default != "":
            raise self.problem(name, "must not be empty")
        return value

    def section(self, name: str) -> _Section:
        return _Section(self.take(name, dict), f"{self._place}.{name}")

    def choice(self, name: str, choices: tuple[str, ...]) -> str:
        value = self.take(name, str)
        if value not in choices:
            raise self.problem(name, f"must be one of {', '.join(choices)}")
        return value

    def at_least(self, name: str, minimum: int, default: int) -> int:
        value = self.take(name, int, default)
        if value < minimum:
            raise self.problem(name, f"must be at least {minimum}")
        return value

    def texts(self, name: str, expected_type: type, default: Any = _REQUIRED) -> Any:
        """Read a list or object whose values must all be strings."""
        value = self.take(name, expected_type, default)
        if not all(
            isinstance(item, str)
            for item in (value.values() if isinstance(value, dict) else value or ())
        ):
            raise self.problem(name, "must hold only strings")
        return value

    def options(self, name: str) -> Mapping[str, str]:
        """Read a string mapping, resolving ``env:NAME`` from the environment to keep secrets out of the file."""
        resolved = dict(self.texts(name, dict, {}))
        for option, value in resolved.items():
            if value.startswith("env:"):
                env_var = value.removeprefix("env:")
                if env_var not in os.environ:
                    raise self.problem(
                        f"{name}.{option}", f"needs the environment variable {env_var}"
                    )
                resolved[option] = os.environ[env_var]
        return resolved
