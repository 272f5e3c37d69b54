"""Working folders below ``spark.checkpoint.dir``, and results that outlive the loss of an executor."""

from __future__ import annotations

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{_get_checkpoint_dir(spark).rstrip('/')}/restitch/{prefix}-{uuid4().hex}"


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="restitch-"))
    return sc.getCheckpointDir()


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new Parquet directory and return a DataFrame backed by the written files."""
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Compute ``df`` once and truncate its lineage by writing it to Parquet.

    Unlike a checkpoint, the written table supports column pruning and provides size statistics that let
    Spark decide whether to broadcast it.
    """
    return write_table(df, new_scratch_path(df.sparkSession, prefix))


def materialize_with_sum(
    df: DataFrame, prefix: str, value_expr: str
) -> tuple[DataFrame, int]:
    """Call `materialize` and sum the integer expression ``value_expr`` in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(observation, F.expr(f"sum({value_expr}) AS total")), prefix
    )
    return materialized_df, observation.get["total"] or 0
