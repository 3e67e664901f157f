"""Tests for the skew-tolerant operators that replace windows and joins when a group may be too large for one task."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    exp,
    lit,
    pmod,
    repeat,
    row_number,
    when,
)

from tests.support import assert_same_rows, get_physical_plan
from wardlight.operators import ordering, skew

ROWS = 30_000


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 2000 + 1)
    return spark.range(ROWS).withColumns(
        {"key": key, "amount": pmod(F.hash("id"), lit(7))}
    )


def test_row_index_follows_sort_order_across_partitions(skewed, as_if_large):
    indexed_df = ordering.with_row_index(skewed, [desc("amount"), "id"])
    rows = indexed_df.collect()
    assert indexed_df.rdd.getNumPartitions() == 8
    assert [row.row_index for row in rows] == list(range(ROWS))
    assert rows == sorted(rows, key=lambda row: (-row.amount, row.id))


def test_group_positions_match_window_functions(skewed, as_if_large):
    window = Window.partitionBy("key")
    expected = skewed.select(
        "*",
        row_number().over(window.orderBy("amount", "id")) - 1,
        count("*").over(window),
    )
    assert_same_rows(
        ordering.with_group_positions(skewed, ["key"], ["amount", "id"]).collect(),
        expected.collect(),
    )


def test_partitioned_running_totals_match_window_functions(skewed, as_if_large):
    df = skewed.withColumn(
        "value", when(col("id") == 0, float("inf")).otherwise(exp(col("id") / 1000))
    )
    totals_df = ordering.with_running_totals(df, ["key"], "value", ["amount"])
    assert max(totals_df.rdd.glom().map(len).collect()) < ROWS / 6
    assert_same_rows(
        totals_df.collect(),
        ordering.with_window_totals(df, ["key"], ["value"], ["amount"]).collect(),
    )


def test_group_limit_is_applied_before_shuffle(skewed):
    assert "Partial" in get_physical_plan(
        ordering.top_n_per_group(skewed, ["key"], ["amount", "id"], 70)
    )


def test_large_group_limit_is_applied_per_partition_first(skewed):
    top_df = ordering.top_n_per_group(skewed, ["key"], ["amount", "id"], 1100)
    assert get_physical_plan(top_df).count(
        "Window ["
    ) == 2 and "hashpartitioning(_slice" in get_physical_plan(top_df)
    ranked_df = skewed.withColumn(
        "place", row_number().over(Window.partitionBy("key").orderBy("amount", "id"))
    )
    assert_same_rows(top_df.collect(), ranked_df.where("place <= 1100").collect())


def test_hot_key_is_spread_across_salt_buckets(skewed, as_if_large):
    bucket_counts = (
        skew.HotKeys.find(skewed, ["key"])
        .deal(skewed, ["id"])
        .groupBy("key", skew.SALT_COLUMN)
        .count()
    )
    assert bucket_counts.agg(F.max("count")).first()[0] < ROWS / 3 / 6


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_lookup_too_large_to_broadcast_uses_salted_join(
    spark, skewed, as_if_large, how
):
    lookup_df = spark.range(0, 1000, 2).select(
        col("id").alias("key"), (col("id") * 2).alias("twice")
    )
    joined_df = skew.lookup_join(skewed, lookup_df, ["key"], ["id"], how)
    assert "Broadcast" not in get_physical_plan(
        joined_df
    ) and skew.SALT_COLUMN in get_physical_plan(joined_df)
    assert_same_rows(joined_df.collect(), skewed.join(lookup_df, "key", how).collect())


def test_salted_join_matches_keys_of_different_integer_types(
    spark, skewed, as_if_large
):
    lookup_df = spark.range(1).select(col("id").cast("int").alias("key"))
    assert (
        skew.salted_join(skewed, lookup_df, ["key"], ["id"], "inner").count()
        == ROWS / 3
    )


def test_small_lookup_uses_broadcast_join(spark, skewed):
    assert "Broadcast" in get_physical_plan(
        skew.lookup_join(skewed, spark.range(5).toDF("key"), ["key"], ["id"])
    )


def test_size_estimate_includes_string_bytes(spark):
    assert (
        skew.estimate_size_in_bytes(
            spark.range(10).select(array(repeat(lit("é"), 1000)).alias("texts"))
        )
        > 20_000
    )
