"""Test exact and approximate classification metrics against their definitions."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from nextbuy.columns import LABEL_COL
from nextbuy.operators import bootstrap
from nextbuy.operators.comparison import compare_auc_with_pinned
from nextbuy.operators.metrics import (
    approximate_roc_auc,
    best_thresholds,
    classification_metrics,
)
from nextbuy.operators.profiling import approximate_quantiles, pairwise_correlations
from nextbuy.operators.runs import approximate_reach
from tests.support import INF, NAN, assert_same_rows, pairwise_auc


def create_scored_df(spark, **groups):
    rows = [
        (name, score, label) for name, pairs in groups.items() for score, label in pairs
    ]
    return spark.createDataFrame(
        rows, f"name string, propensity_score double, {LABEL_COL} int"
    )


def generate_score_label_pairs(count, score_fn=lambda p: p):
    rng = random.Random(5)
    probabilities = [rng.random() for _ in range(count)]
    return [(score_fn(p), int(rng.random() < p)) for p in probabilities]


def test_classification_metrics_with_tied_scores(spark):
    scores = [0.9, 0.8, 0.8, 0.5, 0.5, 0.3, 0.2, 0.1, 0.1, 0.05]
    df = create_scored_df(spark, all=zip(scores, [1, 1, 0, 1, 0, 0, 1, 0, 0, 0]))
    expected = (10, 4, 2, 1, 2, 5, 19 / 24, 0.7, 4 / 7, 2 / 3, 0.5)
    assert_same_rows(classification_metrics(df), [expected])


def test_grouped_auc_matches_pairwise_auc(spark):
    groups = {
        "distinct": generate_score_label_pairs(400),
        "tied": generate_score_label_pairs(300, lambda p: int(p * 3) / 3),
        "extreme": [(INF, 1), (INF, 0), (-INF, 0), (0.0, 1), (-0.0, 0)],
        "one_class": [(0.2, 0), (0.7, 0)],
    }
    result = classification_metrics(create_scored_df(spark, **groups), ["name"]).select(
        "name", "roc_auc"
    )
    assert_same_rows(
        result, [(name, pairwise_auc(pairs)) for name, pairs in groups.items()]
    )


def test_classification_metrics_on_empty_input(spark):
    assert_same_rows(
        classification_metrics(create_scored_df(spark)), [(*[0] * 6, None, *[0.0] * 4)]
    )


def test_selects_highest_threshold_without_positive_labels(spark):
    result = best_thresholds(create_scored_df(spark, a=[(0.2, 0), (0.4, 0)]), ["name"])
    assert_same_rows(result, [("a", 0.4, 0, 1, 0, 0.0, 0.0)])


def test_approximate_auc_is_within_error_bound(spark):
    df = create_scored_df(
        spark,
        spread=generate_score_label_pairs(30_000),
        crowded=generate_score_label_pairs(30_000, lambda p: 0.25 + p * 1e-9),
        tied=generate_score_label_pairs(30_000, lambda p: max(p, 0.6)),
        tiny=[(0.1, 0), (0.2, 1), (0.2, 0)],
        one_class=[(0.5, 1)],
    )
    exact = {row.name: row for row in classification_metrics(df, ["name"]).collect()}
    estimates = approximate_roc_auc(df, ["name"]).collect()
    assert len(estimates) == len(exact)
    for name, positives, negatives, auc in estimates:
        assert (positives, positives + negatives) == (
            exact[name].positives,
            exact[name].row_count,
        )
        assert auc == pytest.approx(exact[name].roc_auc, abs=0.002)


def test_bootstrap_is_deterministic_and_matches_numpy_resampling(spark, monkeypatch):
    monkeypatch.setattr(bootstrap, "SCORES_PER_PIECE", 16)
    pairs = generate_score_label_pairs(300, lambda p: int(p * 80) / 80)
    df = create_scored_df(spark, both=pairs, one_class=[(0.9, 1), (0.1, 1)])
    result = bootstrap.bootstrap_confidence_intervals(df, ["name"], seed=1).collect()
    assert_same_rows(
        bootstrap.bootstrap_confidence_intervals(df.repartition(3), ["name"], seed=1),
        result,
    )
    intervals = {(row.name, row.metric): tuple(row)[2:] for row in result}
    assert intervals["one_class", "val_roc_auc"] == (None, None, None)

    def reference_metrics(sample):
        actual = sample[:, 1] == 1
        predicted = sample[:, 0] > 0.5
        true_positives = (actual & predicted).sum()
        return {
            "val_roc_auc": (np.sign(sample[actual, :1] - sample[~actual, 0]).mean() + 1)
            / 2,
            "val_accuracy": (actual == predicted).mean(),
            "val_f1": 2 * true_positives / (actual.sum() + predicted.sum()),
            "val_precision": true_positives / predicted.sum(),
            "val_recall": true_positives / actual.sum(),
        }

    rng = np.random.default_rng(0)
    resamples = [reference_metrics(rng.choice(pairs, len(pairs))) for _ in range(3_000)]
    for name, value in reference_metrics(np.array(pairs)).items():
        low, high = np.percentile(
            [resample[name] for resample in resamples], [2.5, 97.5]
        )
        estimate, *bounds = intervals["both", name]
        assert estimate == pytest.approx(value)
        assert bounds == pytest.approx([low, high], abs=0.15 * (high - low))


def test_auc_comparison_is_undefined_with_too_few_samples_per_class(spark):
    pinned_rows = [(5, "a", 0.9, 1), (5, "b", 0.1, 0)]
    rows = [*pinned_rows, (1, "a", 0.2, 0), (1, "b", 0.3, 0), (2, "a", 0.5, 1)]
    schema = f"model_version bigint, customer_id string, propensity_score double, {LABEL_COL} int"
    result = compare_auc_with_pinned(
        spark.createDataFrame(rows, schema), pinned_version=5
    )
    assert_same_rows(
        result, [(1, 2, 0.0, 1.0, -1.0, None), (2, 1, None, None, None, None)]
    )


def test_correlation_is_null_for_constant_or_all_null_columns(spark):
    rows = [(float(n), -2.0 * n, 0.1, None) for n in range(50)] + [
        (INF, NAN, 0.1, None)
    ]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    result = pairwise_correlations(df, {name: col(name) for name in df.columns})
    expected = [("a", "b", 50, -1.0), ("a", "c", 50, None), ("a", "d", 0, None)]
    assert_same_rows(result.filter("column_a = 'a'"), expected)


def test_approximate_quantiles_are_within_error_bound(spark):
    rng = random.Random(2)
    finite_values = [rng.choice([0.0, rng.lognormvariate(0, 3)]) for _ in range(30_000)]
    rows = [(value, None) for value in [*finite_values, None, NAN, INF, -INF]]
    result = approximate_quantiles(
        spark.createDataFrame(rows, "x double, y int"), ["x", "y"]
    )
    assert result.count() == 14
    for feature, percent, count, value in result.collect():
        if feature == "y":
            assert (count, value) == (0, None)
            continue
        assert count == len(finite_values)
        assert sum(v < value for v in finite_values) / count <= percent / 100 + 0.002
        assert sum(v <= value for v in finite_values) / count >= percent / 100 - 0.002


def test_approximate_reach_is_within_tolerance_and_ignores_duplicates(spark):
    def create_run_df(day, start, end):
        return spark.range(start, end).select(
            lit(f"2025-01-0{day}T00:00:00+00:00").alias("scored_at"),
            when(col("id") > 0, col("id").cast("string")).alias("customer_id"),
            (col("id") % 2).alias("propensity_label"),
        )

    scores_df = (
        create_run_df(1, 0, 3)
        .union(create_run_df(2, 0, 100_001))
        .union(create_run_df(3, 60_001, 160_001))
    )
    result = sorted(approximate_reach(scores_df).collect())
    expected = [(3, 1, 2, 1), (100_001, 5e4, 1e5, 5e4), (100_000, 5e4, 16e4, 8e4)]
    assert [tuple(row)[1:] for row in result] == [
        pytest.approx(e, rel=0.03) for e in expected
    ]
    result_with_duplicates = sorted(
        approximate_reach(scores_df.union(scores_df).repartition(1)).collect()
    )
    assert [tuple(row)[2:] for row in result_with_duplicates] == [
        tuple(row)[2:] for row in result
    ]
