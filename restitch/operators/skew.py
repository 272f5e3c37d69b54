"""Joins, window operations and row expansion that stay parallel under data skew."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from restitch.plans.spec import TABLE_ID
from restitch.storage.workspace import materialize_with_sum

COPIES_PER_CHUNK = 100_000
BROADCAST_BYTES = 32 * 2**20
ROWS_PER_SALT = 5_000

# Only this many of the largest tables are salted. Any other table holds under 0.1% of the rows.
_SALTED_TABLES = 1_000
_MAX_SALTS = 65_536

# A stream cannot be counted in advance, so all its tables get this many salts.
_STREAM_SALTS = 32

# The salts that a group uses are tracked in a bitmap of this many longs.
_SALT_WORDS = 4
_SALTS = 64 * _SALT_WORDS

_PARTITION_SIZE_CONFIGS = (
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize",
)


def core_count(spark: SparkSession) -> int:
    """Return the task count that saturates the cluster, allowing for cores that dynamic allocation may add later."""
    cores = spark.sparkContext.defaultParallelism
    if spark.conf.get("spark.dynamicAllocation.enabled", "false") == "true":
        return max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return cores


@contextmanager
def smaller_tasks(spark: SparkSession, factor: int) -> Iterator[None]:
    """Temporarily divide the session's target sizes for coalescing shuffle partitions by ``factor``.

    Adaptive execution uses compressed sizes, so highly compressible rows would put memory pressure on a few tasks.
    """
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    original_sizes = {
        config_key: spark.conf.get(config_key) for config_key in _PARTITION_SIZE_CONFIGS
    }
    try:
        for config_key, size in original_sizes.items():
            spark.conf.set(config_key, max(parse_bytes(size) // factor, 1))
        yield
    finally:
        for config_key, size in original_sizes.items():
            spark.conf.set(config_key, size)


def salt(spread_by: str) -> Column:
    """Return ``_salt``, a hash bucket that distributes a group's rows and is deterministic across task retries."""
    return F.pmod(F.xxhash64(spread_by), F.lit(_SALTS)).cast("int").alias("_salt")


def collect_salts() -> Column:
    """Aggregate the `salt` values that occur in a group into ``_salts``, a fixed-size bitmap."""
    words = (
        f"bit_or(IF(_salt div 64 = {index}, shiftleft(1L, _salt % 64), 0L))"
        for index in range(_SALT_WORDS)
    )
    return F.expr(f"array({', '.join(words)}) AS _salts")


def explode_salts(groups_df: DataFrame) -> DataFrame:
    """Emit one row per salt in the `collect_salts` bitmap, to be joined back to its group by key and ``_salt``.

    A single-row group produces one row, so only large groups incur the cost of replication.
    """
    words_df = groups_df.selectExpr("*", "posexplode(_salts) AS (_word, _bits)").filter(
        "_bits != 0"
    )
    bits_df = words_df.selectExpr("*", "explode(sequence(0, 63)) AS _bit").filter(
        "bit_get(_bits, _bit) = 1"
    )
    return bits_df.selectExpr(
        "* EXCEPT (_salts, _word, _bits, _bit)", "64 * _word + _bit AS _salt"
    )


def with_group_aggregates(
    df: DataFrame,
    key: str,
    spread_by: str,
    *,
    having: str = "true",
    few_rows: bool = False,
    **aggregates: Column,
) -> DataFrame:
    """Add per-``key`` aggregates to each row and keep the groups that satisfy ``having``. ``key`` must not be null.

    A window would send each group to a single task, so rows are salted by ``spread_by`` and joined instead. Both sides
    of the join grow with the input, so neither is broadcast unless the caller sets ``few_rows`` based on a row count.
    """
    salted_df = df.select("*", salt(spread_by))
    groups_df = salted_df.groupBy(key).agg(
        collect_salts(), *(expr.alias(name) for name, expr in aggregates.items())
    )
    exploded_df = explode_salts(groups_df.filter(having))
    return salted_df.join(
        exploded_df if few_rows else exploded_df.hint("merge"), [key, "_salt"]
    ).drop("_salt")


def salted_join(
    df: DataFrame,
    dim_df: DataFrame,
    key: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to ``dim_df`` on a possibly skewed ``key``, salting by ``spread_by``. ``df`` is read twice."""
    salted_df = df.select("*", salt(spread_by))
    matched_df = salted_df.groupBy(*key).agg(collect_salts()).join(dim_df, list(key))
    return salted_df.join(explode_salts(matched_df), [*key, "_salt"], how).drop("_salt")


def repeat_rows(
    df: DataFrame, copies: str, spread_by: str, chunk_size: int = COPIES_PER_CHUNK
) -> DataFrame:
    """Repeat each row by the count in column ``copies``, which must be positive.

    Large counts are split into chunks and repartitioned across all cores before being exploded. The partition
    count is explicit because the chunks are tiny, and adaptive execution would otherwise coalesce them.
    """
    chunks_df = df.selectExpr(
        "*", f"explode(sequence(0L, {copies} - 1, {chunk_size}L)) AS _done"
    )
    shuffled_df = chunks_df.repartition(core_count(df.sparkSession), spread_by, "_done")
    repeat_count = f"CAST(least({copies} - _done, {chunk_size}) AS INT)"
    return shuffled_df.selectExpr(
        "*", f"explode(array_repeat(true, {repeat_count})) AS _copy"
    ).drop("_done", "_copy")


class TableLookup:
    """A lookup of source table metadata, at most one row per table, for joining to the row images of those tables.

    The metadata is materialized eagerly and measured uncompressed, since a catalog compresses too well for its file
    size to be a useful estimate. Up to `BROADCAST_BYTES` it is broadcast and the images are not shuffled. Beyond that
    both sides are shuffled, and the images of the largest tables are salted to spread them over many tasks.
    """

    def __init__(self, metadata_df: DataFrame):
        self._facts, size_bytes = materialize_with_sum(
            metadata_df, "table-facts", "octet_length(to_json(struct(*)))"
        )
        self._is_small = size_bytes <= BROADCAST_BYTES

    @property
    def shuffles_images(self) -> bool:
        """Whether the metadata is too large to broadcast, so that `join` has to shuffle the images."""
        return not self._is_small

    def distinct_items(self, column: str, limit: int) -> list | None:
        """Return the distinct non-null items of array ``column`` across all tables, or None if more than ``limit``."""
        items = (
            self._facts.select(F.explode(column)).dropna().distinct().take(limit + 1)
        )
        return [item for (item,) in items] if len(items) <= limit else None

    def join(
        self, images: DataFrame, how: str = "inner", spread_by: str = "image_id"
    ) -> DataFrame:
        """Join table metadata to the images, or to any other rows distinguished by the ``spread_by`` columns."""
        if self._is_small:
            return images.join(F.broadcast(self._facts), TABLE_ID, how)
        if images.isStreaming:
            images, dim_df = (
                df.withColumn("_salts", F.lit(_STREAM_SALTS))
                for df in (images, self._facts)
            )
        else:
            largest_df = (
                images.groupBy(*TABLE_ID)
                .count()
                .orderBy(F.desc("count"), *TABLE_ID)
                .limit(_SALTED_TABLES)
            )
            salt_count = f"least(ceil(count / {ROWS_PER_SALT}), {_MAX_SALTS})"
            salt_counts_df = F.broadcast(
                largest_df.selectExpr(*TABLE_ID, f"{salt_count} AS _salts")
            )
            images, dim_df = (
                df.join(salt_counts_df, TABLE_ID, "left")
                for df in (images, self._facts)
            )
        salted_df = images.selectExpr(
            "* EXCEPT (_salts)",
            f"pmod(xxhash64({spread_by}), coalesce(_salts, 1)) AS _salt",
        )
        exploded_df = dim_df.selectExpr(
            "* EXCEPT (_salts)",
            "explode(sequence(0L, coalesce(_salts, 1) - 1)) AS _salt",
        )
        return salted_df.join(
            exploded_df.hint("shuffle_hash"), [*TABLE_ID, "_salt"], how
        ).drop("_salt")


def with_previous(
    df: DataFrame, group: Sequence[str], order: Sequence[str], block: str, value: str
) -> DataFrame:
    """Add ``previous``, the lag of the non-null expression ``value`` within each group.

    ``block`` must be non-decreasing along ``order``. The lag is computed per block, and only the first row of
    each block takes its value from the preceding block, so no task sorts a whole group.
    """
    keys = ", ".join(group)
    ordering = ", ".join(order)
    block_window = f"PARTITION BY {keys}, _block ORDER BY {ordering}"
    blocks_df = df.selectExpr(
        "*", f"{block} AS _block", f"{value} AS _value"
    ).selectExpr(
        "* EXCEPT (_value)",
        f"lag(_value) OVER ({block_window}) AS _inside",
        f"last(_value) OVER ({block_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS _last",
    )
    cross_block_window = (
        f"PARTITION BY {keys}, IF(_inside IS NULL, NULL, _block) ORDER BY _block"
    )
    return blocks_df.selectExpr(
        "* EXCEPT (_block, _inside, _last)",
        f"coalesce(_inside, lag(_last) OVER ({cross_block_window})) AS previous",
    )


def with_position(
    df: DataFrame, group: Sequence[str], order: str, block: str
) -> DataFrame:
    """Add ``position``, the one-based row number within each group. The group columns must not be null.

    ``block`` must be non-decreasing along ``order``. Rows are numbered within their block and offset by the
    sizes of the preceding blocks, so no task sorts a whole group.
    """
    keys = ", ".join(group)
    blocks_df = df.selectExpr("*", f"{block} AS _block")
    offsets_df = (
        blocks_df.groupBy(*group, "_block")
        .agg(F.expr("count(*) AS _size"))
        .selectExpr(
            *group,
            "_block",
            f"sum(_size) OVER (PARTITION BY {keys} ORDER BY _block) - _size AS _offset",
        )
    )
    return blocks_df.join(offsets_df, [*group, "_block"]).selectExpr(
        "* EXCEPT (_block, _offset)",
        f"_offset + row_number() OVER (PARTITION BY {keys}, _block ORDER BY {order}) AS position",
    )
