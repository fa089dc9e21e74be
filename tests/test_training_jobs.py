"""Tests for the metrics, outputs and resume behavior of tuning and training jobs."""

import math
import random
from dataclasses import asdict, replace
from datetime import date
from itertools import combinations
from statistics import fmean

import pytest
from nextbuy.operators import search
from nextbuy.plans import experiments
from nextbuy.plans.shared_sql import SPLIT_BUCKET
from nextbuy.workspace import Workspace
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    pairwise_auc,
    reference_scores,
    reference_feature_vector,
    stop,
    override_input_table,
)

TARGET = "purchased_next_30d"


def read_labelled_rows(config, table, condition="true"):
    connection = connect_duckdb(config.data_dir)
    relation = connection.sql(f"FROM {table} WHERE {TARGET} IN (0, 1) AND {condition}")
    return [dict(zip(relation.columns, row)) for row in relation.fetchall()]


def compute_score_label_pairs(model, rows):
    scores = reference_scores(
        model, (reference_feature_vector(model, row) for row in rows)
    )
    return [(score, row[TARGET]) for score, row in zip(scores, rows)]


def score_validation_set(config, model):
    return compute_score_label_pairs(
        model, read_labelled_rows(config, "training_customers", f"{SPLIT_BUCKET} >= 80")
    )


def mean_log_loss(pairs):
    return fmean(-math.log(score if label else 1 - score) for score, label in pairs)


def load_latest_model(spark, config, name=None):
    registry = Workspace(spark, config).registry
    return registry.load(registry.versions(name or config.model_name)[-1])


def test_backtest_trains_on_each_quarter_and_evaluates_on_later_quarters(
    spark, config, medium_tables
):
    config = replace(config, data_dir=str(medium_tables))
    results = sorted(experiments.out_of_time_backtest(spark, config).collect())
    quarter_starts = [
        date(year, month, 1) for year in (2024, 2025) for month in (1, 4, 7, 10)
    ][1:-1]
    assert [(row.train_day, row.test_day) for row in results] == list(
        combinations(quarter_starts, 2)
    )
    assert all(0.6 < row.roc_auc < 0.9 for row in results)

    sql = """
        SELECT count(*) FILTER (known AND purchased_at >= '2024-07-01'),
            bool_or(purchased_at >= '2025-07-01' AND purchased_at < '2025-07-31')::INT
        FROM (SELECT DISTINCT *, greatest(purchased_at, received_at) < '2025-07-01' AS known
              FROM purchases WHERE customer_id IS NOT NULL)
        GROUP BY customer_id HAVING bool_or(known)
    """
    pairs = connect_duckdb(medium_tables).sql(sql).fetchall()
    last_result = results[-1]
    assert (last_result.test_rows, last_result.test_buyers) == (
        len(pairs),
        sum(label for _, label in pairs),
    )
    assert last_result.count_roc_auc == pytest.approx(pairwise_auc(pairs))


def test_proposed_params_stay_in_search_space_and_outperform_random_search():
    space = search.SearchSpace()
    rng = random.Random(0)

    def objective(params):
        return (
            0.9
            - abs(math.log(params.learning_rate / 0.03)) / 50
            - params.max_depth / 100
        )

    random_params = [space.draw(rng) for _ in range(24)]
    completed_trials = [
        asdict(params) | {"val_roc_auc": objective(params)} for params in random_params
    ]
    proposed_params = [
        search.propose_settings(space, completed_trials, rng) for _ in range(50)
    ]
    for params in random_params + proposed_params:
        assert params.max_depth in space.depths
        assert params.n_estimators in space.tree_counts
        assert 0.0001 <= params.learning_rate <= 0.1
    assert (
        fmean(map(objective, proposed_params))
        > fmean(map(objective, random_params)) + 0.02
    )


def test_out_of_fold_scores_have_no_label_leakage(spark, config, tmp_path):
    scores_df = experiments.cross_validated_scores(spark, config)
    assert scores_df.count() == len(read_labelled_rows(config, "training_customers"))
    metrics = (Workspace(spark, config).output / "cross_validation.json").read_json()
    first_fold_df = scores_df.filter("fold = 0")
    auc = pairwise_auc(first_fold_df.select("propensity_score", TARGET).collect())
    assert metrics["folds"][0]["val_roc_auc"] == pytest.approx(auc)
    assert metrics["mean_roc_auc"] > 0.6

    flip_label_expr = f"if({SPLIT_BUCKET} < 20, 1 - {TARGET}, {TARGET}) AS {TARGET}"
    sql = f"SELECT * REPLACE ({flip_label_expr}) FROM training_customers"
    other_config = replace(config, output_dir=str(tmp_path / "other"))
    flipped_df = experiments.cross_validated_scores(
        spark, override_input_table(other_config, "training_customers", sql, tmp_path)
    )
    assert_same_rows(
        flipped_df.filter("fold = 0").drop(TARGET), first_fold_df.drop(TARGET)
    )


def test_backward_elimination_retains_predictive_features(spark, config, medium_tables):
    config = replace(config, data_dir=str(medium_tables))
    results = experiments.backward_feature_elimination(spark, config).collect()
    subsets = {row.feature_count: set(row.features.split(",")) for row in results}
    assert (
        [len(subsets[count]) for count in sorted(subsets)]
        == sorted(subsets)
        == [4, 6, 8, 10, 12, 14]
    )
    assert (
        {"order_count_365d"}
        < subsets[4]
        < subsets[6]
        < subsets[8]
        < subsets[10]
        < subsets[12]
        < subsets[14]
    )
    assert all(row.val_roc_auc > 0.7 for row in results)


def test_linear_baseline_exceeds_minimum_auc(spark, config, medium_tables):
    config = replace(config, data_dir=str(medium_tables))
    scores_df = experiments.logistic_baseline(spark, config)
    auc = pairwise_auc(scores_df.select("propensity_score", TARGET).collect())
    metrics = (Workspace(spark, config).output / "baseline_metrics.json").read_json()
    assert 0.75 < auc == pytest.approx(metrics["val_roc_auc"])


def test_linear_baseline_scores_all_edge_case_rows(spark, config):
    scores = experiments.logistic_baseline(spark, config).collect()
    assert len(scores) == len(
        read_labelled_rows(config, "training_customers", f"{SPLIT_BUCKET} >= 80")
    )
    assert all(0 <= row.propensity_score <= 1 for row in scores)
