"""Pipeline from raw documents to packed training sequences: filter, deduplicate, decontaminate, pack.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables. Stages fit any
models they need on their input documents, and all but the last return a subset of the input rows with columns
unchanged. Every stage accepts an empty DataFrame, and rows with a null or duplicate id get no special handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from restitch.llm.decontamination import drop_contaminated
from restitch.llm.language import keep_known_languages, train_language_model
from restitch.llm.packing import pack_pieces
from restitch.llm.quality import keep_high_quality
from restitch.llm.queries import (
    QUALITY_THRESHOLD,
    LANGUAGE_FOLD,
    SEQUENCE_LENGTH,
    in_fold,
    build_quality_model,
    read_table,
    build_token_pieces,
)
from restitch.llm.simhash import drop_near_duplicates
from restitch.storage.workspace import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, blank and low-quality texts. Without classifier labels, drop only null and blank texts."""
    return keep_high_quality(docs, build_quality_model(docs, sf_dir), QUALITY_THRESHOLD)


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, contain no letters, or match no corpus language, regardless of ``lang``."""
    return keep_known_languages(
        docs, train_language_model(docs.filter(~in_fold(*LANGUAGE_FOLD)))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Null and blank texts form one cluster."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ``ids`` and position. Null text yields only the EOS token."""
    packed_df = pack_pieces(
        materialize(build_token_pieces(docs), "pieces"), SEQUENCE_LENGTH
    )
    return packed_df.selectExpr("* EXCEPT (ids)", "ids")


STAGES = [
    ("quality", filter_quality),
    ("language", filter_language),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
