"""DataFrame transformations shared by the corpus operators. All of them tolerate heavily skewed groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from restitch.llm.tasks import text_column
from restitch.storage.workspace import materialize_with_sum

MAX_BROADCAST_KEYS = 1_000_000


def bounded_sample(df: DataFrame, key: str, max_rows: int, total: int) -> DataFrame:
    """Sample up to ``max_rows`` of the ``total`` rows, taking the smallest ``key`` hashes in ascending order."""
    uniform_hash = F.shiftrightunsigned(F.xxhash64(F.lit("sample"), key), 11) / 2.0**53
    # Pre-filter so that each task does not emit its own max_rows candidates.
    return (
        df.filter(uniform_hash < (1.1 * max_rows + 100) / max(total, 1))
        .orderBy(uniform_hash)
        .limit(max_rows)
    )


def sample_labelled_texts(
    documents: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Return the distinct ``text`` and ``label`` pairs for a uniform sample of up to ``max_rows`` labelled ids.

    ``labels`` has columns ``doc_id`` and ``label``. Rows with a null id or a label other than 0 or 1 are ignored.
    """
    valid_labels = (
        labels.filter(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1))
        .select("doc_id", "label")
        .distinct()
    )
    sampled_labels = bounded_sample(
        valid_labels, "doc_id", max_rows, valid_labels.count()
    )
    texts = documents.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return texts.select(text_column(), F.col("label").cast("int")).distinct()


def keep_most_frequent(
    counts: DataFrame, limit: int, per: Sequence[str] = ()
) -> DataFrame:
    """Keep up to ``limit`` rows with the highest ``count`` per group. Tied rows are all kept or all dropped.

    Assumes a small number of groups. The cutoff is computed from a histogram of the counts, which has fewer than
    ``sqrt(2 * sum(count))`` entries, so the input rows are never sorted.
    """
    histogram = counts.groupBy(*per, "count").agg(F.count("*").alias("_rows"))
    cumulative_rows = F.sum("_rows").over(
        Window.partitionBy(*per).orderBy(F.desc("count"))
    )
    within_limit = histogram.withColumn("_rows", cumulative_rows).filter(
        F.col("_rows") <= limit
    )
    if not per:
        return counts.filter(
            F.col("count") >= F.lit(within_limit.agg(F.min("count")).first()[0])
        )
    cutoffs = within_limit.groupBy(*per).agg(F.min("count").alias("_least"))
    return (
        counts.join(F.broadcast(cutoffs), list(per))
        .filter("count >= _least")
        .drop("_least")
    )


def text_hash() -> Column:
    """Return a hash of ``text``. Combined with ``doc_id``, it distinguishes rows with null or duplicate ids."""
    return F.xxhash64("text").alias("text_hash")


def filter_by_keys(documents: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Filter documents with a ``semi`` or ``anti`` join against ``keys`` on ``doc_id`` and `text_hash`.

    The keys are materialized and counted. Up to `MAX_BROADCAST_KEYS`, they are broadcast to avoid shuffling the text;
    above that, both sides are shuffled.
    """
    distinct_keys, key_count = materialize_with_sum(
        keys.select("doc_id", "text_hash").distinct(), "row-keys", "1"
    )
    if not key_count:
        return documents if how == "anti" else documents.limit(0)
    join_condition = documents["doc_id"].eqNullSafe(distinct_keys["doc_id"]) & (
        F.xxhash64(documents["text"]) == distinct_keys["text_hash"]
    )
    return documents.join(
        distinct_keys.hint("broadcast" if key_count <= MAX_BROADCAST_KEYS else "merge"),
        join_condition,
        how,
    )
