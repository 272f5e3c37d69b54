"""Restitch: backfill a change data capture (CDC) feed by diffing two database restores on Spark."""

from restitch.jobs.backfill import dry_run, run_backfill
from restitch.jobs.settings import Settings, load_settings
from restitch.jobs.tenants import run_tenant_backfill
from restitch.operators.diff import diff_table
from restitch.operators.events import EventOptions, to_events
from restitch.plans.spec import ColumnSpec, TableSpec

__all__ = [
    "ColumnSpec",
    "EventOptions",
    "Settings",
    "TableSpec",
    "diff_table",
    "dry_run",
    "load_settings",
    "run_backfill",
    "run_tenant_backfill",
    "to_events",
]
