"""The backfill output directory, which also tracks which events have been committed and delivered."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass
from urllib.parse import quote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from restitch.jobs.settings import SettingsError
from restitch.operators.events import EVENT_SCHEMA
from restitch.plans.spec import TableSpec
from restitch.sinks.brokers import Broker
from restitch.storage.files import SharedPath
from restitch.storage.identity import compute_config_digest

_STORED_SCHEMA = f"{EVENT_SCHEMA}, batch_no BIGINT, lane INT"
_RESULT_FILE = "_result.json"


@dataclass(frozen=True)
class TableResult:
    """The result for one table: its event counts, or an error message if it failed."""

    schema_name: str
    table_name: str
    inserts: int | None = None
    updates: int | None = None
    deletes: int | None = None
    error: str | None = None

    @property
    def has_events(self) -> bool:
        """Whether the table has any events to deliver."""
        return bool(self.inserts or self.updates or self.deletes)


class OutboxEntry:
    """A set of events that is committed atomically and delivered as a unit.

    An entry is written to a staging path and committed to ``place`` with a single rename, so readers never see
    partial output. The file system must support atomic directory renames. Each completed delivery writes a marker
    file next to the events, which prevents redelivery to that destination.
    """

    def __init__(self, spark: SparkSession, place: SharedPath):
        self._spark = spark
        self.place = place

    def events(self) -> DataFrame:
        """Read the committed events, including their ``lane`` and ``batch_no``."""
        return (
            self._spark.read.schema(_STORED_SCHEMA)
            .parquet(self.place.escaped())
            .drop("table")
        )

    def is_delivered(self, broker: Broker) -> bool:
        """Return whether all events have been delivered to the broker's destination."""
        return self._receipt(broker).exists()

    def deliver(self, broker: Broker) -> None:
        """Publish the events unless already delivered. An interrupted delivery restarts from the beginning."""
        if not self.is_delivered(broker):
            broker.publish(self.events())
            self._receipt(broker).create_text("")

    def _receipt(self, broker: Broker) -> SharedPath:
        return self.place / f"_delivered-{compute_config_digest(broker.destination)}"


class Outbox:
    """Stores one `OutboxEntry` per committed table under ``events``. Staging data in ``_unfinished`` is ignored."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = SharedPath(spark, folder)
        self.all_tables = OutboxEntry(spark, self.folder / "events")

    def open(self, identity: Mapping[str, object]) -> None:
        """Prepare the directory for a run, raising `SettingsError` if it belongs to a different backfill."""
        identity_file = self.folder / "_backfill.json"
        if not identity_file.exists():
            identity_file.create_text(json.dumps(identity))
        stored_identity = json.loads(identity_file.read_text())
        if mismatched_keys := [
            name
            for name, value in identity.items()
            if stored_identity.get(name) != value
        ]:
            raise SettingsError(
                f"{self.folder} holds a backfill with other settings: {', '.join(mismatched_keys)}"
            )

    def parcel_of(self, table: TableSpec) -> OutboxEntry:
        """Return the outbox entry for a table, whether or not it has been committed."""
        schema, name = (
            quote(part, safe="").replace(".", "%2E")
            for part in (table.schema, table.name)
        )
        return OutboxEntry(self.spark, self.all_tables.place / f"table={schema}.{name}")

    def result_of(self, table: TableSpec) -> TableResult | None:
        """Return a table's result, or None if its diff has not been committed yet."""
        result_file = self.parcel_of(table).place / _RESULT_FILE
        return (
            TableResult(**json.loads(result_file.read_text()))
            if result_file.exists()
            else None
        )

    def new_draft(self) -> SharedPath:
        """Return a unique staging path for a new entry."""
        return self.folder / f"_unfinished/{uuid4().hex}"

    def store(
        self, table: TableSpec, staging_path: SharedPath, result: TableResult
    ) -> None:
        """Atomically commit a table's staged events together with its result."""
        (staging_path / _RESULT_FILE).create_text(json.dumps(asdict(result)))
        self.all_tables.place.make_folder()
        staging_path.rename_to(self.parcel_of(table).place)

    def read(self) -> DataFrame:
        """Read the events of all committed tables."""
        self.all_tables.place.make_folder()
        return self.all_tables.events()
