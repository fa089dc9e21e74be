"""Test distributed ranks, running totals and lags against built-in window functions."""

import math
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    lag,
    lit,
    ntile,
    row_number,
    sequence,
    struct,
)

from nextbuy.functions.buckets import ntile_from_rank
from nextbuy.operators.ordering import (
    SLICE,
    with_rank,
    with_running_totals,
    with_range_slice,
    with_previous_row,
)
from nextbuy.operators.quantiles import exact_quantiles
from tests.support import INF, NAN, assert_same_rows

parametrize_grouping = pytest.mark.parametrize(
    "by", [[], ["kind"]], ids=["whole", "grouped"]
)


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(1)
    kinds = rng.choices(["big", None, "", "a", "b"], [60, 20, 1, 10, 10], k=600) + [
        "alone"
    ]
    values = [
        (k, rng.choice([0, 0, 0, 1, 2]), n, n * 7 % 10) for n, k in enumerate(kinds)
    ]
    return spark.createDataFrame(
        values, "kind string, level int, id int, amount bigint"
    )


@parametrize_grouping
def test_rank_matches_row_number(rows, by):
    order_by = [desc("level"), "id"]
    window = Window.partitionBy(*by)
    expected = rows.select(
        "*", count("*").over(window), row_number().over(window.orderBy(*order_by))
    )
    assert_same_rows(with_rank(rows, by, order_by), expected)


@parametrize_grouping
def test_running_totals_match_window_sum(rows, by):
    order_by = [desc("level"), "id"]
    window = Window.partitionBy(*by)
    total = F.sum("amount")
    expected = rows.select(
        "*", total.over(window.orderBy(*order_by)), total.over(window)
    )
    assert_same_rows(with_running_totals(rows, by, order_by, ["amount"]), expected)


@parametrize_grouping
def test_previous_row_matches_lag(rows, by):
    window = Window.partitionBy(*by).orderBy("level", "id")
    expected = rows.select("*", lag(struct("kind", "id")).over(window))
    assert_same_rows(
        with_previous_row(rows, by, ["level", "id"], ["kind", "id"]), expected
    )


@parametrize_grouping
def test_rank_on_empty_input(rows, by):
    assert with_rank(rows.limit(0), by, ["id"]).collect() == []


def test_skewed_group_is_split_into_balanced_slices(rows):
    slice_counts = (
        with_range_slice(rows, ["kind"], ["level", "id"])
        .groupBy(SLICE)
        .count()
        .collect()
    )
    assert max(row["count"] for row in slice_counts) < 120


@pytest.mark.parametrize("tiles", [1, 4, 10])
def test_ntile_from_rank_matches_ntile_across_group_sizes(spark, tiles):
    ranks_df = spark.range(1, 45).select(
        "id", explode(sequence(lit(1), "id")).alias("rank")
    )
    builtin_ntile = ntile(tiles).over(Window.partitionBy("id").orderBy("rank"))
    pairs = ranks_df.select(
        ntile_from_rank(col("rank"), col("id"), tiles), builtin_ntile
    ).collect()
    assert all(actual == expected for actual, expected in pairs)


@pytest.mark.parametrize("parts", [10, 64, 250])
def test_exact_quantiles(spark, parts):
    values = [None, NAN, INF, -INF, *[2.0] * 30, *(n / 7 for n in range(-20, 47))]
    sorted_values = sorted(
        0.0 if value is None or math.isnan(value) else value for value in values
    )
    df = spark.createDataFrame([(value,) for value in values], "x double")
    expected = {
        k: sorted_values[-(-k * len(values) // parts) - 1] for k in range(1, parts)
    }
    assert exact_quantiles(df, ["x"], parts) == {"x": expected}
