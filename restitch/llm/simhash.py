"""Near-duplicate text detection by Hamming distance between SimHash fingerprints (Charikar, 2002)."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from restitch.llm.arrays import (
    to_byte_buffer,
    sizes_to_offsets,
    concat_ranges,
    rebatch_by_key,
)
from restitch.llm.components import EDGE_SCHEMA, connected_components, contract_to_stars
from restitch.llm.frames import bounded_sample, filter_by_keys, text_hash
from restitch.llm.tasks import Columns, map_batches, map_texts
from restitch.llm.vantage import find_close_pairs, plan_shards, route_to_shards
from restitch.llm.words import split_words
from restitch.operators.skew import (
    explode_salts,
    salt,
    collect_salts,
    with_group_aggregates,
)
from restitch.storage.workspace import materialize, materialize_with_sum

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SHARD_SIZE = 2**15
# The upper tree levels are built from a sample collected to the driver: 256 fingerprints per shard, up to this limit.
MAX_SAMPLE_SIZE = 2**22

_SEED = 42
_SAMPLE_PER_SHARD = 256
_LEAF_BATCH_SIZE = 16
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)


def fingerprint(spark: SparkSession, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the signed 64-bit SimHash of ``text``. A bit is set if it is set in more than half of the shingle hashes.

    The text is split on ASCII whitespace, with A-Z lowercased. A shingle is ``shingle_words`` consecutive words joined
    by spaces, or all words if there are fewer. Every occurrence is hashed with XXH64. A text with no words yields zero.
    """
    columns = map_texts(
        spark, partial(_compute_fingerprints, shingle_words), "fingerprint BIGINT"
    )
    return columns["fingerprint"].alias("fingerprint")


def group_near_duplicates(
    documents: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``text_hash``, `fingerprint` and ``component_id`` (see `group_fingerprints`).

    Null, empty and whitespace-only texts all have fingerprint zero, so they form one group.
    """
    fingerprints = documents.select(
        "doc_id", text_hash(), fingerprint(documents.sparkSession, shingle_words)
    )
    return group_fingerprints(materialize(fingerprints, "fingerprints"), max_distance)


def group_fingerprints(
    df: DataFrame, max_distance: int = MAX_DISTANCE, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Add ``component_id``, the minimum ``doc_id`` connected through fingerprints at most ``max_distance`` bits apart.

    The result is exact; sampling only affects how the work is partitioned. Fingerprints are deduplicated before the
    search and each shard returns a spanning forest of its edges, so duplicate groups are never expanded into all pairs.
    Rows with a null ID are linked like any other; ``root``, the group's minimum fingerprint, also identifies groups
    whose IDs are all null. ``df`` is read twice, so materialize it first.
    """
    salted = df.drop("component_id", "root").withColumn("_salt", salt("doc_id"))
    distinct = salted.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first_id"), collect_salts()
    )
    distinct, count = materialize_with_sum(distinct, "distinct-fingerprints", "1")

    edges = _find_near_duplicate_edges(
        distinct.select("fingerprint"), count, max_distance, shard_size
    )
    roots = connected_components(edges).withColumnRenamed("node", "fingerprint")
    grouped = with_group_aggregates(
        distinct.join(roots, "fingerprint"),
        "root",
        "fingerprint",
        least=F.min("first_id"),
    )
    groups = distinct.join(
        grouped.select("fingerprint", "root", "least"), "fingerprint", "left"
    ).selectExpr(
        "fingerprint",
        "_salts",
        "coalesce(least, first_id) AS component_id",
        "coalesce(root, fingerprint) AS root",
    )
    return salted.join(explode_salts(groups), ["fingerprint", "_salt"]).drop("_salt")


def drop_near_duplicates(
    documents: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest ID in each `group_near_duplicates` group, with its columns unchanged.

    A row with a null ID is kept only if all IDs in its group are null. Ties on both ID and text are broken arbitrarily.
    """
    groups = group_near_duplicates(
        documents, shingle_words=shingle_words, max_distance=max_distance
    )
    keys = materialize(
        groups.groupBy("root", "component_id", "doc_id", "text_hash").count(),
        "duplicate-groups",
    )
    has_min_id = F.col("doc_id").eqNullSafe(F.col("component_id"))
    candidates = with_group_aggregates(
        keys.filter(has_min_id), "root", "text_hash", chosen=F.min("text_hash")
    )
    ties_df = materialize(
        candidates.filter("text_hash != chosen OR count > 1"), "contested-rows"
    )

    unique_df = filter_by_keys(
        documents,
        ties_df.unionByName(keys.filter(~has_min_id), allowMissingColumns=True),
        "anti",
    )
    duplicates_df = filter_by_keys(
        documents, ties_df.filter("text_hash = chosen"), "semi"
    )
    return unique_df.union(duplicates_df.dropDuplicates(["doc_id", "text"]))


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> Columns:
    words = split_words(pc.ascii_lower(texts))
    buffer, offsets = to_byte_buffer(pc.binary_join_element_wise(words.values, "", " "))
    widths = np.minimum(words.counts, shingle_words)
    counts = np.where(widths > 0, words.counts - widths + 1, 0)
    first_words = concat_ranges(words.offsets[:-1], counts)
    text = buffer.tobytes()
    spans = zip(
        memoryview(offsets[first_words]),
        memoryview(offsets[first_words + np.repeat(widths, counts)] - 1),
    )
    hashes = np.fromiter(
        (xxh64_intdigest(text[start:stop], _SEED) for start, stop in spans),
        "<u8",
        len(first_words),
    )
    return {
        "fingerprint": [
            _majority_bits(group)
            for group in np.split(hashes, sizes_to_offsets(counts)[1:-1])
        ]
    }


def _majority_bits(hashes: np.ndarray) -> int:
    # Building a histogram for each of the 8 bytes is much faster than counting 64 bits individually.
    bin_indices = hashes.view(np.uint8).reshape(-1, 8) + np.arange(0, 8 * 256, 256)
    bit_counts = (
        np.bincount(bin_indices.ravel(), minlength=8 * 256).reshape(8, 256)
        @ _BYTE_TO_BITS
    )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes), bitorder="little"),
        "little",
        signed=True,
    )


def _find_near_duplicate_edges(
    fingerprints: DataFrame, count: int, max_distance: int, shard_size: int
) -> DataFrame:
    """Partition distinct fingerprints into overlapping vantage-point tree shards and find the edges within each."""
    sample_size = min(count * _SAMPLE_PER_SHARD // shard_size, count, MAX_SAMPLE_SIZE)
    sample = _unsigned_fingerprints(
        bounded_sample(fingerprints, "fingerprint", sample_size, count).toArrow()
    )
    points_per_shard = max(
        sample_size * shard_size // max(count, 1), _SAMPLE_PER_SHARD // 4
    )
    trees = fingerprints.sparkSession.sparkContext.broadcast(
        plan_shards(sample, points_per_shard, max_distance)
    )

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch_group in batched(filter(len, batches), 100):
            points = _unsigned_fingerprints(pa.concat_batches(batch_group))
            shards, members = zip(
                *(
                    routed
                    for tree in trees.value
                    for routed in route_to_shards(tree, points)
                )
            )
            shards = np.repeat(shards, [len(shard_points) for shard_points in members])
            yield {
                "shard": shards,
                "fingerprint": np.concatenate(members).view(np.int64),
            }

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch, shard_slices in rebatch_by_key(batches, "shard"):
            yield from (
                _find_shard_edges(batch[shard_slice], max_distance)
                for shard_slice in shard_slices
            )

    sharded_df = map_batches(
        fingerprints, route_batches, "shard BIGINT, fingerprint BIGINT"
    )
    return map_batches(
        sharded_df.repartition("shard").sortWithinPartitions("shard", "fingerprint"),
        find_edges,
        EDGE_SCHEMA,
    )


def _find_shard_edges(batch: pa.RecordBatch, max_distance: int) -> Columns:
    forest = (np.zeros(0, np.uint64),) * 2
    for pairs in batched(
        find_close_pairs(
            _unsigned_fingerprints(batch), batch["shard"][0].as_py(), max_distance
        ),
        _LEAF_BATCH_SIZE,
    ):
        forest = contract_to_stars(*map(np.concatenate, zip(forest, *pairs)))
    return {"node": forest[0].view(np.int64), "other": forest[1].view(np.int64)}


def _unsigned_fingerprints(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
    return batch["fingerprint"].to_numpy().view(np.uint64)
