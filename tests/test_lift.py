"""Test lift reports against manually verified cases."""

import random

import pytest
from pyspark.sql.functions import col, lit, when

from nextbuy.functions.scores import is_true_buyer
from nextbuy.operators.lift import approximate_lift, lift_report
from nextbuy.operators.ranking import top_customers
from tests.support import assert_same_rows, session_options

CUSTOMERS_SCHEMA = "customer_id string, synthetic_true_propensity int"
SCORES_SCHEMA = "customer_id string, propensity_score double, propensity_label int"


def tables(spark, true_propensities, scores):
    """Build customer and score DataFrames, assigning the scores to the first customer IDs."""
    customer_rows = [
        (f"c{n:05d}", propensity) for n, propensity in enumerate(true_propensities)
    ]
    score_rows = [
        (f"c{n:05d}", score, int(score > 0.5)) for n, score in enumerate(scores)
    ]
    return spark.createDataFrame(
        customer_rows, CUSTOMERS_SCHEMA
    ), spark.createDataFrame(score_rows, SCORES_SCHEMA)


@pytest.fixture
def twelve(spark):
    true_propensities = [90, 80, 40, 70, 50, 60, 10, None, 20, 55, 99, 5]
    return tables(
        spark, true_propensities, [0.9, 0.8, 0.7, 0.7, 0.6, 0.5, 0.4, 0.3, 0.2, 0.1]
    )


def test_ties_break_by_id_and_unscored_customers_are_ranked_but_not_counted(twelve):
    expected = [
        (1, 2, 3, 3, 5, 10, 0.5, 2 / 3, 4 / 3),
        (2, 2, 3, 2, 5, 10, 0.5, 2 / 3, 4 / 3),
        (3, 0, 3, 0, 5, 10, 0.5, 0.0, 0.0),
        (4, 1, 1, 0, 5, 10, 0.5, 1.0, 2.0),
    ]
    assert_same_rows(lift_report(*twelve, is_true_buyer(), buckets=4), expected)


def test_lift_is_null_for_buckets_of_unscored_customers(twelve):
    bottom_df = lift_report(*twelve, is_true_buyer()).filter("bucket > 8")
    assert_same_rows(
        bottom_df.select("bucket", "total", "lift"), [(9, 0, None), (10, 0, None)]
    )


def test_lift_report_is_empty_without_customers(spark):
    assert lift_report(*tables(spark, [], [0.5]), is_true_buyer()).collect() == []


def test_duplicate_keys_on_both_sides_do_not_cause_join_explosion(spark):
    """A many-to-many join would produce ten billion rows and hang this test."""
    duplicates_df = spark.range(100_000).select(
        lit("walk-in").alias("customer_id"), "id"
    )
    customers_df = duplicates_df.withColumn(
        "synthetic_true_propensity", when(col("id") % 4 == 0, 99)
    )
    scores_df = duplicates_df.withColumns(
        {"propensity_score": lit(0.7), "propensity_label": lit(1)}
    )
    report_df = lift_report(customers_df, scores_df, is_true_buyer())
    expected = [(bucket, int(bucket <= 3), 1) for bucket in range(1, 11)]
    assert_same_rows(
        report_df.select("bucket", "num_positive_actual", "total"), expected
    )


def test_approximate_lift_has_cutoffs_within_tolerance_and_exact_counts(spark):
    rng = random.Random(3)
    scores = [
        rng.choice([0.0, 0.25, rng.random(), rng.random()]) for _ in range(20_000)
    ]
    true_propensities = [rng.choice([None, 50, int(100 * score)]) for score in scores]
    report = sorted(
        approximate_lift(
            *tables(spark, true_propensities, scores), is_true_buyer()
        ).collect()
    )
    assert [row.bucket for row in report] == list(range(1, 11))
    assert report[-1].cutoff == 0
    upper_bound = 2
    for row in report:
        assert row.cutoff in scores
        assert (
            sum(s > row.cutoff for s in scores) / len(scores) <= row.bucket / 10 + 0.002
        )
        assert (
            sum(s >= row.cutoff for s in scores) / len(scores)
            >= row.bucket / 10 - 0.002
        )
        in_bucket = [
            p or 0
            for p, s in zip(true_propensities, scores)
            if row.cutoff <= s < upper_bound
        ]
        assert (row.total, row.num_positive_actual) == (
            len(in_bucket),
            sum(p > 50 for p in in_bucket),
        )
        upper_bound = row.cutoff


def test_approximate_lift_without_scores_has_empty_buckets(spark):
    report_df = approximate_lift(*tables(spark, [60], []), is_true_buyer())
    assert_same_rows(
        report_df, [(bucket, None, 0, 0, None, None) for bucket in range(1, 11)]
    )


def test_top_customers_match_above_and_below_window_group_limit_threshold(
    spark, twelve
):
    _, scores_df = twelve
    baseline = top_customers(scores_df, ["propensity_label"], 3).collect()
    with session_options(spark, {"spark.sql.optimizer.windowGroupLimitThreshold": "2"}):
        assert_same_rows(top_customers(scores_df, ["propensity_label"], 3), baseline)
    assert sorted(int(row.customer_id[1:]) for row in baseline) == [0, 1, 2, 5, 6, 7]
