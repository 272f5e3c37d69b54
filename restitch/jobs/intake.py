"""Validation and routing of raw broker messages."""

from __future__ import annotations

from pyspark.sql import DataFrame

from restitch.operators.feed import parse_messages

_ROUTE = "CASE verdict WHEN 'valid' THEN 'events' WHEN 'tombstone' THEN 'tombstones' ELSE 'quarantine' END"


def validate_feed(messages: DataFrame, output: str) -> DataFrame:
    """Validate and deduplicate messages, write them with their body and verdict, and return the persisted rows.

    A single pass writes three Parquet partitions under the new directory ``output``: ``route=events`` for valid
    messages, ``route=tombstones`` for tombstones, which are not errors, and ``route=quarantine`` for the rest.
    """
    routed_df = (
        parse_messages(messages)
        .selectExpr("* EXCEPT (payload)", f"{_ROUTE} AS route")
        .distinct()
    )
    routed_df.write.partitionBy("route").parquet(output)
    return messages.sparkSession.read.schema(routed_df.schema).parquet(output)
