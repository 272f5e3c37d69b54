"""Bucketed table copies for repeated joins on the same key without a shuffle or sort."""

from __future__ import annotations

import json
from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame

from restitch.functions.sql import literal, quoted
from restitch.storage.files import SharedPath


def get_or_create_bucketed_copy(
    df: DataFrame, keys: Sequence[str], path: SharedPath
) -> DataFrame:
    """Return the bucketed copy at ``path``, creating it with one bucket per shuffle partition if it is missing.

    Spark only reads bucketing metadata from its catalog, so the files are temporarily registered as a table.
    """
    spark = df.sparkSession
    metadata_file = path / "buckets.json"
    table_name = f"buckets_{uuid4().hex}"
    try:
        if not metadata_file.exists():
            num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
            repartitioned_df = df.repartition(num_buckets, *map(quoted, keys))
            writer = repartitioned_df.write.bucketBy(num_buckets, list(keys)).sortBy(
                list(keys)
            )
            writer.saveAsTable(
                table_name, format="parquet", path=(path / table_name).uri()
            )
            metadata_file.create_text(
                json.dumps({"files": table_name, "buckets": num_buckets})
            )
        metadata = json.loads(metadata_file.read_text())
        keys_sql = ", ".join(map(quoted, keys))
        spark.sql(f"""
            CREATE TABLE IF NOT EXISTS {table_name} ({df.schema.toDDL()}) USING parquet
            CLUSTERED BY ({keys_sql}) SORTED BY ({keys_sql}) INTO {metadata["buckets"]:d} BUCKETS
            LOCATION {literal((path / metadata["files"]).uri())}""")
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
