"""Read and write events as directories of UTF-8 JSON Lines files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from restitch.functions.sql import literal


def write_lines(events: DataFrame, path: str) -> None:
    """Write events to a new directory, one ``value`` per line."""
    events.select("value").write.text(path)


def read_lines(spark: SparkSession, path: str, topic: str) -> DataFrame:
    """Read JSON Lines files as messages on ``topic`` for `restitch.operators.feed`, with a null ``seq_no``."""
    return spark.read.text(path).selectExpr(
        "CAST(NULL AS BIGINT) AS seq_no", f"{literal(topic)} AS topic", "value AS body"
    )
