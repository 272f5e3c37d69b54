"""Spark session defaults tuned for these jobs. The library also works with any other session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.ui.enabled": "false",
    # Let adaptive query execution handle skewed joins, even if that adds a shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Variable substitution breaks tables whose column names contain patterns like ${name}.
    "spark.sql.variable.substitute": "false",
    # Streaming state holds every message sequence number, which is too much to keep on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create the session. Master, memory and ``spark.checkpoint.dir`` are the cluster's to name."""
    return (
        SparkSession.builder.appName("restitch")
        .config(map=DEFAULTS | dict(overrides or {}))
        .getOrCreate()
    )
