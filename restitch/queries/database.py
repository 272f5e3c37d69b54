"""Table specs, restores and data directory layout of the accounting database used by the predefined queries."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from restitch.operators.diff import diff_table
from restitch.operators.events import EventOptions, to_epoch_ms
from restitch.operators.references import get_valid_foreign_keys
from restitch.plans.catalog import Catalog
from restitch.plans.spec import ColumnSpec, TableSpec
from restitch.sources import schemas
from restitch.sources.catalog import read_catalog, read_foreign_keys
from restitch.sources.restores import (
    RESTORE_COLUMN,
    FileRestore,
    select_restore,
    read_aligned_pair,
)
from restitch.streaming.base import read_parquet_stream

NAME = "db1"
ZONE = "America/New_York"
EVENTS = EventOptions(NAME)

CORE_PUBLICATIONS = ("pub1", "pub2")
TENANT_PUBLICATIONS = ("pub_tenants", "pub_billing")

# Snapshot time of each restore. Change feed outages span restores 1 to 2 and 3 to 4.
RESTORE_TIMES = {
    1: "2025-08-19T05:00:00Z",
    2: "2025-08-22T14:00:00Z",
    3: "2025-08-26T09:00:00Z",
    4: "2025-08-28T18:00:00Z",
}
RESTORE_MS = {
    restore_number: to_epoch_ms(timestamp)
    for restore_number, timestamp in RESTORE_TIMES.items()
}
OUTAGE_RESTORE_PAIRS = ((1, 2), (3, 4))
OLD, NEW = OUTAGE_RESTORE_PAIRS[0]

ACCOUNTS = TableSpec(
    "public",
    "accounts",
    (
        ColumnSpec("account_id", "int8"),
        ColumnSpec("parent_id", "int8"),
        ColumnSpec("display_name", "varchar"),
        ColumnSpec("tier", "account_tier"),
        ColumnSpec("is_verified", "bool"),
        ColumnSpec("risk_score", "float8"),
        ColumnSpec("balance", "numeric"),
        ColumnSpec("fee_rate", "numeric"),
        ColumnSpec("opened_on", "date"),
        ColumnSpec("cutoff_time", "time", precision=3),
        ColumnSpec("sweep_time", "time"),
        ColumnSpec("call_time", "timetz"),
        ColumnSpec("created_at", "timestamp", precision=3),
        ColumnSpec("updated_at", "timestamp"),
        ColumnSpec("last_login", "timestamptz"),
        ColumnSpec("grace_period", "interval"),
        ColumnSpec("terms_xml", "xml"),
        ColumnSpec("attrs", "json"),
        ColumnSpec("tag_list", "_text"),
        ColumnSpec("flags", "hstore"),
        ColumnSpec("postal", "postal_place"),
        ColumnSpec("badge", "bytea"),
    ),
    keys=("account_id",),
)

LEDGER = TableSpec(
    "public",
    "ledger_lines",
    (
        ColumnSpec("account_id", "int8", LongType()),
        ColumnSpec("line_no", "int8", LongType()),
        ColumnSpec("amount", "numeric", DecimalType(14, 2)),
        ColumnSpec("currency", "varchar", StringType()),
        ColumnSpec("stage", "text", StringType()),
        ColumnSpec("booked_at", "timestamp", TimestampNTZType()),
        ColumnSpec("value_date", "date", DateType()),
        ColumnSpec("memo", "text", StringType()),
    ),
    keys=("account_id", "line_no"),
)

ROLE_GRANTS = TableSpec(
    "public",
    "role_grants",
    (
        ColumnSpec("account_id", "int8", LongType()),
        ColumnSpec("role_code", "text", StringType()),
    ),
    keys=("account_id", "role_code"),
    key_is_primary=False,
)

ACCESS_LOG = TableSpec(
    "public",
    "access_log",
    (
        ColumnSpec("account_id", "int8", LongType()),
        ColumnSpec("logged_at", "timestamptz", TimestampType()),
        ColumnSpec("endpoint", "text", StringType()),
        ColumnSpec("http_status", "int4", IntegerType()),
        ColumnSpec("elapsed_ms", "int4", IntegerType()),
    ),
)

DEVICES = TableSpec(
    "public",
    "devices",
    (
        ColumnSpec("serial_no", "text", StringType()),
        ColumnSpec("account_id", "int8", LongType()),
        ColumnSpec("model_name", "text", StringType()),
        *(ColumnSpec(f"opt_{i:03d}", "int4", IntegerType()) for i in range(1, 119)),
    ),
    keys=("serial_no",),
    key_is_primary=False,
)

# Tables that store all restores in one file. The accounts schema changed, so that table has one file per restore.
_SHARED_FILES = (
    "ledger_lines",
    "role_grants",
    "access_log",
    "devices",
    "nation",
    "region",
)
_ACCOUNT_FILES = {OLD: "accounts_old", NEW: "accounts_new"}


class Database:
    """Readers for the directory of Parquet tables holding the database's restores, catalog, exports and change feed."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder)

    def restore(self, restore_number: int) -> FileRestore:
        """Return the old or new restore of all stored tables."""
        file_names = {name: name for name in _SHARED_FILES} | {
            "accounts": _ACCOUNT_FILES[restore_number]
        }
        table_paths = {
            f"public.{table}": f"{file_name}.parquet"
            for table, file_name in file_names.items()
        }
        return FileRestore(self.folder, tables=table_paths, number=restore_number)

    def settings(self, output_dir: str) -> dict[str, object]:
        """Build the settings file contents for a backfill of the core publications."""
        return {
            "db": NAME,
            "old": {"kind": "files", **asdict(self.restore(OLD))},
            "new": {"kind": "files", **asdict(self.restore(NEW))},
            "catalog": self.folder,
            "publications": list(CORE_PUBLICATIONS),
            "output": output_dir,
        }

    def accounts(self) -> tuple[DataFrame, DataFrame]:
        """Read the old and new accounts with aligned schemas."""
        return read_aligned_pair(
            self.spark, self.restore(OLD), self.restore(NEW), ACCOUNTS
        )

    def new_accounts(self) -> DataFrame:
        """Read the accounts from the new restore."""
        return self.restore(NEW).read(self.spark, ACCOUNTS)

    def series(self, table: TableSpec) -> DataFrame:
        """Read all restores of a table that stores them in one file, with the restore number in ``snap``."""
        return self._read(table.name, table.row_type.add(RESTORE_COLUMN, IntegerType()))

    def rows(self, table: TableSpec, restore_number: int) -> DataFrame:
        """Read one restore from a table's `series`."""
        return select_restore(self.series(table), restore_number)

    def pair(
        self, table: TableSpec, old_restore: int = OLD, new_restore: int = NEW
    ) -> tuple[DataFrame, DataFrame]:
        """Read two restores from a table's `series`."""
        series = self.series(table)
        return select_restore(series, old_restore), select_restore(series, new_restore)

    def changes(
        self, table: TableSpec, old_restore: int = OLD, new_restore: int = NEW
    ) -> DataFrame:
        """Return the changes between two restores in a table's `series`."""
        return diff_table(*self.pair(table, old_restore, new_restore), table)

    def catalog(self) -> Catalog:
        """Read the catalog of the new restore."""
        return read_catalog(self.spark, self.folder)

    def foreign_keys(self) -> DataFrame:
        """Return the foreign keys that can be resolved against the catalog's live columns."""
        return get_valid_foreign_keys(
            read_foreign_keys(self.spark, self.folder), self.catalog().live_columns()
        )

    def images(self) -> DataFrame:
        """Read the row images exported from the tenant tables."""
        return self._read("row_images", schemas.ROW_IMAGES)

    def messages(self) -> DataFrame:
        """Read the change feed messages sent by the live connector."""
        return self._read("feed_messages", schemas.FEED_MESSAGES)

    def message_stream(self) -> DataFrame:
        """Read `messages` as a streaming DataFrame."""
        return read_parquet_stream(
            self.spark, f"{self.folder}/feed_messages.parquet", schemas.FEED_MESSAGES
        )

    def _read(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}.parquet")
