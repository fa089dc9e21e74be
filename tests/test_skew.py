"""Tests that salted joins match unsalted joins and distribute hot keys across partitions."""

import pytest
from pyspark.sql.functions import col, count_distinct, lit, spark_partition_id, when

from nextbuy.operators.skew import detect_hot_keys, salted_lookup_join
from tests.support import assert_same_rows


@pytest.fixture
def rows(spark):
    keys = ["hot", None, "hot", "unmatched"] * 200 + ["a", "b", "b"]
    return spark.createDataFrame([(key,) for key in keys], "key string").repartition(8)


@pytest.fixture
def lookup(spark):
    entries = [("hot", 1), ("hot", 2), ("b", 3), (None, 4), ("unused", 5)]
    return spark.createDataFrame(entries, "key string, value int")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(as_if_large, rows, lookup, how):
    assert_same_rows(
        salted_lookup_join(rows, lookup, ["key"], how), rows.join(lookup, "key", how)
    )


def test_duplicate_rows_with_hot_or_null_key_span_multiple_partitions(
    as_if_large, rows, lookup
):
    joined_df = salted_lookup_join(rows, lookup, ["key"], "left").withColumn(
        "task", spark_partition_id()
    )
    partition_counts = dict(
        joined_df.groupBy("key").agg(count_distinct("task")).collect()
    )
    assert partition_counts["hot"] >= 3
    assert partition_counts[None] >= 3


def test_hot_keys_match_across_types(spark, as_if_large):
    skewed_df = spark.range(0, 80, 1, 8).select(lit(7).alias("key"))
    assert (
        salted_lookup_join(skewed_df, spark.range(10).toDF("key"), ["key"]).count()
        == 80
    )


def test_detects_only_frequent_keys_as_hot(spark):
    keys_df = spark.range(60_000).select(
        when(col("id") % 3 > 0, col("id")).alias("key")
    )
    assert len(detect_hot_keys(keys_df, ["key"])) == 1


def test_salted_join_rejects_unsupported_join_type(rows, lookup):
    with pytest.raises(ValueError, match="full join"):
        salted_lookup_join(rows, lookup, ["key"], "full")
