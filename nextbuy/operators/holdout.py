"""Holdout validation: fit on a training split and evaluate on a validation split."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame

from nextbuy.models.model import BoostedTreeModel, BoostingParams
from nextbuy.operators.boosting import (
    TrainerOptions,
    TrainingSet,
    fit,
    build_training_set,
)
from nextbuy.operators.features import FeatureRules, filter_labelled
from nextbuy.operators.metrics import EMPTY_VALIDATION_SUMMARY, validation_summary
from nextbuy.operators.scoring import with_scores_per_model
from nextbuy.operators.split import DEFAULT_SEED, is_training_row
from nextbuy.operators.vocabulary import fit_encoder
from nextbuy.sources.scratch import scratch_scope
from nextbuy.sources.small import collect_small

DEFAULT_PARALLEL_FITS = 8


@dataclass(frozen=True)
class Holdout:
    """A training set with the encoder fitted on it, and labelled rows held out for validation."""

    training: TrainingSet
    validation: DataFrame

    def evaluate(self, model: BoostedTreeModel) -> dict[str, Any]:
        """Return both split sizes and the model's confusion counts and validation metrics."""
        return self.evaluate_all([model])[0]

    def evaluate_all(self, models: Sequence[BoostedTreeModel]) -> list[dict[str, Any]]:
        """Evaluate multiple models in a single scan of the validation set."""
        model_metrics = evaluate_models(self.validation, models)
        return [
            {"train_rows": self.training.row_count, **metrics}
            for metrics in model_metrics
        ]


def evaluate_models(
    df: DataFrame, models: Sequence[BoostedTreeModel]
) -> list[dict[str, Any]]:
    """Compute each model's validation metrics in a single scan of the labelled rows."""
    summary_df = validation_summary(
        with_scores_per_model(df, models, "_model"), ["_model"]
    )
    metrics_by_model = {row.pop("_model"): row for row in collect_small(summary_df)}
    return [
        metrics_by_model.get(i, dict(EMPTY_VALIDATION_SUMMARY))
        for i in range(len(models))
    ]


def learn_training_set(
    df: DataFrame, rules: FeatureRules, options: TrainerOptions = TrainerOptions()
) -> TrainingSet:
    """Fit an encoder on labelled rows and build a boosting training set from the same rows."""
    return build_training_set(df, fit_encoder(df, rules), options)


def fit_single_model(
    df: DataFrame,
    rules: FeatureRules,
    settings: BoostingParams,
    options: TrainerOptions,
) -> BoostedTreeModel:
    """Fit an encoder and one model on labelled rows, then immediately release the encoded data."""
    encoder = fit_encoder(df, rules)
    with scratch_scope():
        return fit(build_training_set(df, encoder, options), settings)


def split_holdout(
    features_df: DataFrame,
    rules: FeatureRules,
    seed: int = DEFAULT_SEED,
    options: TrainerOptions = TrainerOptions(),
) -> Holdout:
    """Split a feature table's labelled rows 80/20 by customer."""
    labelled_df = filter_labelled(features_df, rules.target)
    is_train = is_training_row(seed)
    return Holdout(
        learn_training_set(labelled_df.filter(is_train), rules, options),
        labelled_df.filter(~is_train),
    )


def auc_rank(result: Mapping[str, Any]) -> float:
    """Return a sort key that orders by descending validation AUC, with undefined values last."""
    return 1.0 if result["val_roc_auc"] is None else -result["val_roc_auc"]
