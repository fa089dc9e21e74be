"""Experiment jobs that fit temporary models without registering them."""

from statistics import fmean, stdev

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from nextbuy.columns import CUSTOMER_ID_COL, SCORE_COL
from nextbuy.functions.names import column
from nextbuy.operators.backtest import backtest, get_backtest_dates
from nextbuy.operators.features import filter_labelled
from nextbuy.operators.linear import fit_linear
from nextbuy.operators.metrics import validation_summary
from nextbuy.operators.scoring import with_predicted_label
from nextbuy.operators.selection import FOLD, eliminate_features, out_of_fold_scores
from nextbuy.operators.split import is_training_row
from nextbuy.plans.preparation import load_or_build_training_features, training_holdout
from nextbuy.sources.scratch import scratch_scope
from nextbuy.sources.small import collect_small, small_frame
from nextbuy.workspace import ConfigSource, Workspace

_ELIMINATION_SCHEMA = """
    feature_count int, features string, train_rows bigint, val_rows bigint, val_roc_auc double
"""
_BACKTEST_SCHEMA = """
    train_day date, test_day date, train_rows bigint, train_buyers bigint, test_rows bigint,
    test_buyers bigint, roc_auc double, count_roc_auc double
"""


@scratch_scope()
def cross_validated_scores(
    spark: SparkSession, setup: ConfigSource, folds: int = 5
) -> DataFrame:
    """Compute out-of-fold scores for all labelled training rows, with folds grouped by customer.

    Writes ``cross_validated_scores``, and saves per-fold metrics and the AUC mean and standard
    deviation to ``cross_validation.json``.
    """
    workspace = Workspace(spark, setup)
    config = workspace.config
    target = workspace.rules.target
    labelled_df = filter_labelled(load_or_build_training_features(workspace), target)
    settings = workspace.best_settings()
    scored_df = out_of_fold_scores(
        labelled_df,
        workspace.rules,
        settings,
        folds,
        config.seed,
        config.parallel_fits,
        config.trainer,
    )
    stored_df = workspace.table("cross_validated_scores").replace(
        scored_df.select(
            CUSTOMER_ID_COL, col(FOLD).alias("fold"), column(target), SCORE_COL
        )
    )
    metrics = collect_small(
        validation_summary(filter_labelled(stored_df, target), ["fold"])
    )
    aucs = [fold["val_roc_auc"] for fold in metrics if fold["val_roc_auc"] is not None]
    (workspace.output / "cross_validation.json").write_json(
        {
            "mean_roc_auc": fmean(aucs) if aucs else None,
            "stddev_roc_auc": stdev(aucs) if len(aucs) > 1 else None,
            "folds": sorted(metrics, key=lambda fold: fold["fold"]),
        }
    )
    return stored_df


@scratch_scope()
def backward_feature_elimination(
    spark: SparkSession, setup: ConfigSource, step: int = 2, fewest: int = 4
) -> DataFrame:
    """Iteratively drop the least important features and retrain to find how many are needed."""
    workspace = Workspace(spark, setup)
    results = eliminate_features(
        training_holdout(workspace), workspace.best_settings(), step, fewest
    )
    return small_frame(spark, results, _ELIMINATION_SCHEMA)


@scratch_scope()
def logistic_baseline(spark: SparkSession, setup: ConfigSource) -> DataFrame:
    """Score the validation split with logistic regression as a baseline for the tree model.

    Writes ``baseline_scores`` and saves the metrics to ``baseline_metrics.json``.
    """
    workspace = Workspace(spark, setup)
    labelled_df = workspace.read_labelled("training_customers")
    is_train = is_training_row(workspace.config.seed)
    model = fit_linear(labelled_df.filter(is_train), workspace.rules)
    scored_df = model.scores(
        labelled_df.filter(~is_train), keep=[CUSTOMER_ID_COL, workspace.rules.target]
    )
    stored_df = workspace.table("baseline_scores").replace(
        with_predicted_label(scored_df)
    )
    metrics = validation_summary(
        filter_labelled(stored_df, workspace.rules.target)
    ).first()
    (workspace.output / "baseline_metrics.json").write_json(metrics.asDict())
    return stored_df


@scratch_scope()
def out_of_time_backtest(spark: SparkSession, setup: ConfigSource) -> DataFrame:
    """Train on each quarterly purchase snapshot and evaluate on later snapshots.

    Use the results to choose a retraining frequency. ``count_roc_auc`` is the baseline AUC from
    ranking by the trailing year's order count alone.
    """
    workspace = Workspace(spark, setup)
    config = workspace.config
    purchases_df = workspace.read("purchases")
    snapshot_dates = get_backtest_dates(purchases_df)
    results = backtest(
        purchases_df,
        snapshot_dates,
        config.settings,
        config.trainer,
        config.parallel_fits,
    )
    return small_frame(spark, results, _BACKTEST_SCHEMA)
