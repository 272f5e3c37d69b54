"""Partition rows into equally sized shards clustered by metadata, using a k-d tree.

Each tree node covers a range of shard IDs. A node is split along its widest dimension at the byte-weighted median or,
for an odd number of shards, at the quantile proportional to each child's shard count. All nodes in a level are split
together with a few aggregations over the narrow metadata table; only one row per node is collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from restitch.functions.sql import quoted
from restitch.operators.skew import with_position
from restitch.storage.workspace import materialize

# Bounds the broadcast size: each level's splits are broadcast, with at most one split per two shards.
MAX_SHARDS = 2**21

_COORDINATE_RANGE = 2**30
_HISTOGRAM_BUCKETS = 1_024
_ROWS_PER_BLOCK = 100_000


@dataclass(frozen=True)
class Dimension:
    """A metadata column. ``bounds`` is the finite min and max of a numeric column, or None for a categorical one."""

    name: str
    bounds: tuple[float, float] | None

    def coordinate(self) -> Column:
        """Map values to integers below 2**31, keeping numeric order and category equality. Null and NaN sort first."""
        value = F.col(quoted(self.name))
        if self.bounds is None:
            return F.when(value.isNull(), 0).otherwise(
                1 + F.pmod(F.xxhash64(value), F.lit(_COORDINATE_RANGE))
            )
        low, high = self.bounds
        value = value.cast("double")
        scaled = F.least(
            F.greatest((value / 2 - low / 2) / (high / 2 - low / 2 or 1.0), F.lit(0.0)),
            F.lit(1.0),
        )
        return F.when(value.isNull() | F.isnan(value), 0).otherwise(
            1 + F.floor(scaled * _COORDINATE_RANGE)
        )


class Split(NamedTuple):
    """A split of the node starting at ``shard``. Rows whose key on ``axis`` exceeds ``key`` advance ``step`` shards."""

    shard: int
    step: int
    axis: int
    key: int


class _SplitSearch(NamedTuple):
    """Search state for a split in the key range [``low``, ``high``], with ``wanted`` of its bytes going left."""

    shard: int
    step: int
    axis: int
    low: int
    high: int
    wanted: float


@dataclass(frozen=True)
class ShardTree:
    """A fitted k-d tree: its splits by level and the number of rows it was fitted on."""

    dimensions: tuple[Dimension, ...]
    levels: tuple[tuple[Split, ...], ...]
    shards: int
    rows: int


def fit_shard_tree(
    df: DataFrame,
    dimensions: Sequence[str],
    *,
    target_bytes: int | None = None,
    shards: int | None = None,
    tolerance: float = 0.001,
) -> ShardTree:
    """Fit a k-d tree on rows with ``doc_id`` and ``size`` (bytes), splitting until the leaves reach ``target_bytes``.

    If ``shards`` is given instead, the target is the total size divided by ``shards``. A dimension's width is its
    range, or its cardinality if categorical, relative to the whole table; ties go to the first dimension. Rows with
    equal values are ordered by a hash of ID and size, so heavily skewed values can still be split. Each split is off
    by at most half a row or ``tolerance`` times the target size, whichever is larger.

    A null size counts as zero. Rows with the same ID, size and dimension values land in the same shard. Shards may be
    empty if there are too few rows, or next to a row that is larger than the target.
    """
    if (target_bytes is None) == (shards is None) or not dimensions:
        raise ValueError(
            "give at least one dimension, and either target_bytes or shards"
        )
    axes, row_count, total_bytes = _compute_stats(df, dimensions)
    shards = max(1, math.ceil(total_bytes / target_bytes)) if shards is None else shards
    if not 1 <= shards <= MAX_SHARDS:
        raise ValueError(
            f"the number of shards must be between 1 and {MAX_SHARDS}, not {shards}"
        )

    points = materialize(
        df.select(_keys(axes).alias("keys"), _size().alias("size")), "shard-points"
    )
    levels, spans, root_widths = [], {0: shards}, None
    while spans := {shard: span for shard, span in spans.items() if span > 1}:
        assigned_df = _traverse_tree(points, levels)
        nodes = [
            node
            for node in _describe_nodes(assigned_df, axes).collect()
            if node.shard in spans
        ]
        searches = []
        for node in nodes:
            root_widths = root_widths or node.widths
            axis = max(
                range(len(axes)), key=lambda i: node.widths[i] / (root_widths[i] or 1)
            )
            step = spans[node.shard] // 2
            left_bytes = node.bytes * step / spans[node.shard]
            searches.append(
                _SplitSearch(
                    node.shard,
                    step,
                    axis,
                    node.lows[axis],
                    node.highs[axis],
                    left_bytes,
                )
            )
        splits = _find_splits(assigned_df, searches, tolerance * total_bytes / shards)
        levels.append(tuple(sorted(splits)))
        right_spans = {
            split.shard + split.step: spans[split.shard] - split.step
            for split in splits
        }
        spans = {split.shard: split.step for split in splits} | right_spans
    return ShardTree(axes, tuple(filter(None, levels)), shards, row_count)


def assign_shards(df: DataFrame, tree: ShardTree) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's zero-based position in its shard in deterministic pseudo-random order."""
    payload = F.struct(
        *(
            F.col(quoted(name))
            for name in df.columns
            if name.lower() not in ("shard", "slot")
        )
    )
    points = df.select(
        payload.alias("row"),
        _keys(tree.dimensions).alias("keys"),
        _random_key().alias("draw"),
    )
    block_width = 2**32 // math.ceil((tree.rows + 1) / (tree.shards * _ROWS_PER_BLOCK))
    order_by = "draw, row.doc_id, keys"
    ranked_df = with_position(
        _traverse_tree(points, tree.levels),
        ["shard"],
        order_by,
        f"draw div {block_width}",
    )
    return ranked_df.select(
        "row.*", F.col("shard").cast("int"), (F.col("position") - 1).alias("slot")
    )


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write the output of `assign_shards` as Parquet to a new directory, partitioned by shard and sorted by slot."""
    sharded_df.orderBy("shard", "slot").write.partitionBy("shard").parquet(output_dir)


def _size() -> Column:
    return F.coalesce(F.col("size").cast("long"), F.lit(0))


def _random_key() -> Column:
    return F.shiftrightunsigned(F.xxhash64("doc_id", _size()), 32)


def _keys(dimensions: Sequence[Dimension]) -> Column:
    """Build one sort key per dimension: the coordinate in the high bits and a hash tiebreaker in the low bits."""
    return F.array(
        *(
            F.shiftleft(dimension.coordinate(), 32) + _random_key()
            for dimension in dimensions
        )
    )


def _compute_stats(
    df: DataFrame, columns: Sequence[str]
) -> tuple[tuple[Dimension, ...], int, int]:
    """Return the dimensions with their bounds, the row count and the total size in bytes."""
    numeric_columns = [
        name for name in columns if isinstance(df.schema[name].dataType, NumericType)
    ]
    values = (F.col(quoted(name)).cast("double") for name in numeric_columns)
    finite = (F.when(F.abs(value) < math.inf, value) for value in values)
    count, total, *ranges = df.agg(
        F.count("*"), F.sum(_size()), *(F.array(F.min(x), F.max(x)) for x in finite)
    ).first()
    bounds = {
        name: (low or 0.0, high or 0.0)
        for name, (low, high) in zip(numeric_columns, ranges)
    }
    return (
        tuple(Dimension(name, bounds.get(name)) for name in columns),
        count,
        total or 0,
    )


def _with_node_attributes(
    assigned_df: DataFrame, nodes: Sequence[Split | _SplitSearch]
) -> DataFrame:
    """Add each point's node attributes, or nulls if unmatched. A single node, such as the root, needs no join."""
    if len(nodes) == 1:
        shard, *values = nodes[0]
        attributes = (F.when(F.col("shard") == shard, value) for value in values)
        return assigned_df.withColumns(dict(zip(nodes[0]._fields[1:], attributes)))
    nodes_df = assigned_df.sparkSession.createDataFrame(
        pa.Table.from_pylist([node._asdict() for node in nodes])
    )
    return assigned_df.join(F.broadcast(nodes_df), "shard", "left")


def _traverse_tree(points: DataFrame, levels: Sequence[Sequence[Split]]) -> DataFrame:
    """Route each point down the tree and add ``shard``, the first shard ID of the node it reaches."""
    assigned_df = points.withColumn("shard", F.lit(0).cast("long"))
    for splits in levels:
        joined = _with_node_attributes(assigned_df, splits)
        assigned_df = joined.selectExpr(
            *points.columns,
            "shard + IF(keys[CAST(axis AS INT)] > key, step, 0) AS shard",
        )
    return assigned_df


def _describe_nodes(
    assigned_df: DataFrame, dimensions: Sequence[Dimension]
) -> DataFrame:
    keys = [F.col("keys")[axis] for axis in range(len(dimensions))]
    widths = [
        (
            F.max(coordinate) - F.min(coordinate)
            if dimension.bounds
            else F.approx_count_distinct(coordinate) - 1
        )
        for dimension, coordinate in zip(
            dimensions, (F.shiftright(key, 32) for key in keys)
        )
    ]
    return assigned_df.groupBy("shard").agg(
        F.sum("size").alias("bytes"),
        F.array(*widths).alias("widths"),
        F.array(*map(F.min, keys)).alias("lows"),
        F.array(*map(F.max, keys)).alias("highs"),
    )


def _find_splits(
    assigned_df: DataFrame, searches: Sequence[_SplitSearch], tolerance_bytes: float
) -> list[Split]:
    """Narrow each search to the histogram bucket containing its split until it is a single key or within tolerance."""
    splits = []
    while searches:
        pending = {search.shard: search for search in searches}
        buckets, searches = _find_split_buckets(assigned_df, searches).collect(), []
        for shard, low, high, left_bytes, size in buckets:
            search = pending[shard]._replace(low=low, high=high, wanted=left_bytes)
            if low < high and size > tolerance_bytes:
                searches.append(search)
            else:
                splits.append(
                    Split(
                        shard,
                        search.step,
                        search.axis,
                        high if 2 * left_bytes >= size else low - 1,
                    )
                )
    return splits


def _find_split_buckets(
    assigned_df: DataFrame, searches: Sequence[_SplitSearch]
) -> DataFrame:
    histogram = (
        _with_node_attributes(assigned_df, searches)
        .withColumn("key", F.expr("keys[CAST(axis AS INT)]"))
        .filter("key BETWEEN low AND high")
        .groupBy(
            "shard",
            "wanted",
            F.expr(f"(key - low) div ((high - low) div {_HISTOGRAM_BUCKETS} + 1)"),
        )
        .agg(
            F.min("key").alias("low"),
            F.max("key").alias("high"),
            F.sum("size").alias("size"),
        )
    )
    preceding_bytes = F.sum("size").over(
        Window.partitionBy("shard").orderBy("low")
    ) - F.col("size")
    candidates = histogram.withColumn(
        "wanted", F.col("wanted") - preceding_bytes
    ).filter("size >= wanted")
    first_bucket = F.min(F.struct("low", "high", "wanted", "size"))
    return (
        candidates.groupBy("shard")
        .agg(first_bucket.alias("bucket"))
        .select("shard", "bucket.*")
    )
