"""Tests that the skew helpers match the standard Spark operations and distribute hot keys across partitions."""

import random

import pytest
from pyspark.sql import functions as F

from restitch.operators import skew
from tests.compare import assert_rows, get_final_plan, create_df, rows_of


def largest_partition_fraction(df):
    sizes = [
        size
        for _, size in rows_of(
            df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
        )
    ]
    return max(sizes) / sum(sizes)


@pytest.fixture(scope="module")
def ordered_rows(spark):
    rng = random.Random(1)
    return create_df(
        spark,
        [(rng.choice("aaab"), n) for n in rng.sample(range(900), 200)],
        "g STRING, n INT",
    )


def test_repeat_rows_distributes_large_count_across_partitions(spark):
    counts_df = create_df(
        spark, [("hot", 1001), ("cold", 1)], "name STRING, copies BIGINT"
    )
    repeated_df = skew.repeat_rows(counts_df, "copies", spread_by="name", chunk_size=10)
    assert_rows(repeated_df.groupBy("name").count(), [("hot", 1001), ("cold", 1)])
    assert largest_partition_fraction(repeated_df) < 0.7


def test_with_previous_equals_lag(ordered_rows):
    expected = rows_of(
        ordered_rows.selectExpr("*", "lag(n) OVER (PARTITION BY g ORDER BY n)")
    )
    assert_rows(
        skew.with_previous(ordered_rows, ["g"], ["n"], block="n div 20", value="n"),
        expected,
    )


def test_with_position_equals_row_number(ordered_rows):
    expected = rows_of(
        ordered_rows.selectExpr("*", "row_number() OVER (PARTITION BY g ORDER BY n)")
    )
    assert_rows(
        skew.with_position(ordered_rows, ["g"], "n", block="n div 20"), expected
    )


@pytest.mark.parametrize(
    ("limit", "join"), [(10**6, "BroadcastHashJoin"), (10, "ShuffledHashJoin")]
)
def test_table_lookup_is_broadcast_only_below_threshold(
    spark, configure, monkeypatch, limit, join
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", limit)
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 20)
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    images_df = spark.range(3000).selectExpr(
        "id AS image_id",
        "'s' AS schema_name",
        "decode(id, 0, 'cold', 1, 'new', 'hot') AS table_name",
    )
    lookup_df = create_df(
        spark,
        [("s", "hot", 1), ("s", "cold", 2)],
        "schema_name STRING, table_name STRING, fact INT",
    )
    joined_df = skew.TableLookup(lookup_df).join(images_df, "left")
    assert_rows(
        joined_df.groupBy("table_name", "fact").count(),
        [("hot", 1, 2998), ("cold", 2, 1), ("new", None, 1)],
    )
    assert (
        join in get_final_plan(joined_df)
        and largest_partition_fraction(joined_df) < 0.7
    )


def test_streaming_lookup_distributes_hot_table_across_partitions(
    spark, configure, monkeypatch, tmp_path
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    images_df = spark.range(0, 3000, 1, 1).selectExpr(
        "id AS image_id", "'s' AS schema_name", "'hot' AS table_name"
    )
    images_df.write.parquet(str(tmp_path / "images"))
    lookup = skew.TableLookup(
        create_df(
            spark, [("s", "hot", 1)], "schema_name STRING, table_name STRING, fact INT"
        )
    )
    joined_df = lookup.join(
        spark.readStream.schema(images_df.schema).parquet(str(tmp_path / "images"))
    )
    max_fractions = []
    writer = joined_df.writeStream.foreachBatch(
        lambda df, _: max_fractions.append(largest_partition_fraction(df))
    )
    writer.trigger(availableNow=True).start(
        checkpointLocation=str(tmp_path / "progress")
    ).awaitTermination()
    assert len(max_fractions) == 1 and max_fractions[0] < 0.4


def test_with_group_aggregates_distributes_hot_key_across_partitions(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    df = spark.range(6_000).selectExpr("id", "IF(id < 5000, -1, id) AS key")
    with_size_df = skew.with_group_aggregates(df, "key", "id", size=F.count("*"))
    assert_rows(with_size_df.groupBy("size").count(), [(5_000, 5_000), (1, 1_000)])
    assert largest_partition_fraction(with_size_df) < 0.25


def test_salted_join_distributes_hot_key_across_partitions(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    df = spark.range(6_000).selectExpr("id", "IF(id < 5000, 0, id) AS key")
    joined_df = skew.salted_join(
        df,
        spark.range(5_500).selectExpr("id AS key", "true AS found"),
        ["key"],
        "id",
        "left",
    )
    assert_rows(joined_df.groupBy("found").count(), [(True, 5_500), (None, 500)])
    assert largest_partition_fraction(joined_df) < 0.25


def test_smaller_tasks_reduces_partition_size_only_within_context(spark, configure):
    configure(
        {
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1m",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1m",
            "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
        }
    )
    keys_df = spark.range(100_000).selectExpr("-id AS key").distinct()
    with pytest.raises(LookupError), skew.smaller_tasks(spark, 4):
        assert largest_partition_fraction(keys_df) < 0.6
        raise LookupError
    assert largest_partition_fraction(keys_df) == 1
