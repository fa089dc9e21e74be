"""Model selection: cross-validation, learning curves, early stopping and feature elimination."""

from dataclasses import replace
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from nextbuy.columns import SCORE_COL
from nextbuy.functions.scores import sigmoid
from nextbuy.models.model import BoostedTreeModel, BoostingParams
from nextbuy.operators.boosting import TrainerOptions, extend, fit
from nextbuy.operators.features import FeatureRules
from nextbuy.operators.holdout import (
    DEFAULT_PARALLEL_FITS,
    Holdout,
    auc_rank,
    fit_single_model,
)
from nextbuy.operators.losses import staged_losses
from nextbuy.operators.metrics import validation_summary
from nextbuy.operators.scoring import with_scores, with_staged_margins
from nextbuy.operators.split import assign_fold, is_training_row
from nextbuy.session import run_concurrently
from nextbuy.sources.small import collect_small

FOLD = "_fold"


def out_of_fold_scores(
    df: DataFrame,
    rules: FeatureRules,
    params: BoostingParams,
    num_folds: int,
    seed: int,
    parallel_fits: int = DEFAULT_PARALLEL_FITS,
    options: TrainerOptions = TrainerOptions(),
) -> DataFrame:
    """Assign each labelled row a ``FOLD`` and score it with a model fitted on the other folds."""
    df = df.withColumn(FOLD, assign_fold(num_folds, seed))

    def score_fold(fold: int) -> DataFrame:
        is_held_out = col(FOLD) == fold
        model = fit_single_model(df.filter(~is_held_out), rules, params, options)
        return with_scores(df.filter(is_held_out), model)

    scored_folds = run_concurrently(
        df.sparkSession, score_fold, range(num_folds), parallel_fits
    )
    return reduce(lambda acc, fold_df: acc.union(fold_df), scored_folds)


def learning_curve(
    df: DataFrame, model: BoostedTreeModel, seed: int, first_count: int
) -> list[dict[str, Any]]:
    """Return train and validation row counts and log loss per tree count from ``first_count``."""
    curve = [
        {"tree_count": count, "train_rows": 0, "val_rows": 0}
        for count in range(first_count, len(model.trees) + 1)
    ]
    for split, in_split in (
        ("train", is_training_row(seed)),
        ("val", ~is_training_row(seed)),
    ):
        for loss in collect_small(
            staged_losses(df.filter(in_split), model, first_count)
        ):
            point = curve[loss["tree_count"] - first_count]
            point.update(
                {
                    f"{split}_rows": loss["row_count"],
                    f"{split}_log_loss": loss["log_loss"],
                }
            )
    return curve


def fit_with_early_stopping(
    holdout: Holdout, params: BoostingParams, patience: int
) -> tuple[BoostedTreeModel, list[dict[str, Any]]]:
    """Add up to ``n_estimators`` trees, stopping after ``patience`` with no validation AUC gain.

    Returns the model truncated to its best iteration, and the validation metrics per tree count.
    """
    model = holdout.training.untrained(params)
    curve: list[dict[str, Any]] = []
    # Evaluation takes a few shuffles, so run it in batches of 2 * patience trees.
    while batch_size := min(2 * patience, params.n_estimators - len(model.trees)):
        model = extend(holdout.training, model, batch_size)
        for point in _validation_curve(holdout, model, first_count=len(curve) + 1):
            curve.append(point)
            best_count = min(curve, key=auc_rank)["tree_count"]
            if point["tree_count"] in (best_count + patience, params.n_estimators):
                return model.with_trees(model.trees[:best_count]), curve
    return model, curve


def _validation_curve(
    holdout: Holdout, model: BoostedTreeModel, first_count: int
) -> list[dict[str, Any]]:
    staged_margins = with_staged_margins(holdout.validation, model, first_count)
    summary = validation_summary(
        staged_margins.withColumn(SCORE_COL, sigmoid(col("margin"))), ["tree_count"]
    )
    metrics_by_count = {point["tree_count"]: point for point in collect_small(summary)}
    defaults = {
        "train_rows": holdout.training.row_count,
        "val_rows": 0,
        "val_roc_auc": None,
    }
    return [
        {"tree_count": count, **defaults, **metrics_by_count.get(count, {})}
        for count in range(first_count, len(model.trees) + 1)
    ]


def eliminate_features(
    holdout: Holdout, params: BoostingParams, step: int, min_features: int
) -> list[dict[str, Any]]:
    """Recursively drop the ``step`` least important features, keeping at least ``min_features``.

    Importance comes only from the fitted trees, so the validation set is used only for evaluation.
    """
    results = []
    while True:
        model = fit(holdout.training, params)
        features = sorted(model.encoder.features)
        feature_summary = {
            "feature_count": len(features),
            "features": ",".join(features),
        }
        results.append(feature_summary | holdout.evaluate(model))
        if len(features) - step < min_features:
            return results
        least_important = sorted(features, key=model.feature_importance().get)[:step]
        holdout = replace(holdout, training=holdout.training.without(least_important))
