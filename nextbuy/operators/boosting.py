"""Distributed second-order gradient boosting with log loss.

Executors aggregate histograms over all rows and find the best splits, using one pass per tree
level, and ``growth`` assembles the trees. Multiple models can share the same passes.
"""

import math
from collections.abc import Callable, Collection, Iterator, Sequence
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from nextbuy.columns import LABEL_COL
from nextbuy.models.binning import Binning
from nextbuy.models.encoder import FeatureEncoder
from nextbuy.models.model import BoostedTreeModel, BoostingParams
from nextbuy.models.tree import Tree
from nextbuy.operators.blocks import MAX_SUMS, BlockDataset, run_passes, tasks_per_pass
from nextbuy.operators.gradients import LeafAggregator
from nextbuy.operators.growth import TreeGrower, grow_trees, compute_leaf_weights
from nextbuy.operators.quantiles import bin_edges
from nextbuy.operators.vocabulary import encode
from nextbuy.session import run_concurrently
from nextbuy.sources.scratch import materialize, scratch_scope


@dataclass(frozen=True)
class TrainerOptions:
    """The maximum number of bins per feature slot and an optional cap on leaf weights."""

    bins: int = 256
    max_leaf_weight: float | None = None

    def __post_init__(self) -> None:
        if self.bins < 2 or (
            self.max_leaf_weight is not None and self.max_leaf_weight <= 0
        ):
            raise ValueError(f"cannot boost with {self}")


@dataclass(frozen=True)
class TrainingSet:
    """Encoded, labelled rows and their bin edges, materialized once for reuse across fits."""

    encoded: DataFrame
    encoder: FeatureEncoder
    binning: Binning
    row_count: int
    positives: int
    max_leaf_weight: float | None

    def untrained(self, settings: BoostingParams) -> BoostedTreeModel:
        """Return a model with no trees, which predicts the overall purchase rate for every row."""
        base_rate = min(max(self.positives / self.row_count, 1e-6), 1 - 1e-6)
        return BoostedTreeModel(
            self.encoder, math.log(base_rate / (1 - base_rate)), (), settings
        )

    def without(self, features: Collection[str]) -> Self:
        """Return a copy of the training set with the given features dropped."""
        slot_indices = [
            i for i, name in enumerate(self.encoder.features) if name not in features
        ]
        encoder = FeatureEncoder(tuple(self.encoder.slots[i] for i in slot_indices))
        encoded_df = self.encoded.select(
            *(self.encoder.slot_names[i] for i in slot_indices), LABEL_COL
        )
        return replace(
            self,
            encoded=encoded_df.toDF(*encoder.slot_names, LABEL_COL),
            encoder=encoder,
            binning=Binning(tuple(self.binning.edges[i] for i in slot_indices)),
        )


def build_training_set(
    rows: DataFrame, encoder: FeatureEncoder, options: TrainerOptions = TrainerOptions()
) -> TrainingSet:
    """Encode labelled rows and compute bin edges per slot. Raise ``ValueError`` on empty input."""
    encoded_df = materialize(encode(rows, encoder, LABEL_COL))
    row_count, positives = encoded_df.agg(count("*"), F.sum(LABEL_COL)).first()
    if not row_count:
        raise ValueError("there are no labelled rows to train on")
    # Approximate quantiles depend on row order, which would make the model nondeterministic.
    with scratch_scope():
        edges = bin_edges(encoded_df, encoder.slot_names, options.bins)
    binning = Binning(tuple(map(np.array, edges)))
    return TrainingSet(
        encoded_df, encoder, binning, row_count, positives, options.max_leaf_weight
    )


def fit(training_set: TrainingSet, settings: BoostingParams) -> BoostedTreeModel:
    """Train a model from scratch."""
    return extend(training_set, training_set.untrained(settings), settings.n_estimators)


def extend(
    training_set: TrainingSet, model: BoostedTreeModel, num_trees: int
) -> BoostedTreeModel:
    """Resume training for ``num_trees`` more trees. The result matches an uninterrupted fit."""
    return train_models(training_set, [(model, num_trees)])[0]


def train_models(
    training_set: TrainingSet,
    requests: Sequence[tuple[BoostedTreeModel, int]],
    on_finish: Callable[[int, BoostedTreeModel], None] = lambda index, model: None,
) -> list[BoostedTreeModel]:
    """Add the requested number of trees to each model, calling ``on_finish`` as each completes.

    Models share passes over the data. They are split into concurrent groups only when the dataset
    is too small to saturate the cluster.
    """
    spark = training_set.encoded.sparkSession
    max_concurrency = spark.sparkContext.defaultParallelism // tasks_per_pass(
        spark, training_set.row_count
    )
    num_groups = min(max(1, max_concurrency), len(requests))
    trained_models = {}

    def train_group(group_id: int) -> None:
        for index, model in _train_with_shared_passes(
            training_set, requests[group_id::num_groups]
        ):
            trained_models[group_id + index * num_groups] = model
            on_finish(group_id + index * num_groups, model)

    run_concurrently(spark, train_group, range(num_groups), max(1, num_groups))
    return [trained_models[index] for index in range(len(requests))]


def refit_leaves(
    rows: DataFrame, model: BoostedTreeModel
) -> tuple[BoostedTreeModel, list[np.ndarray]]:
    """Refit a model's leaf weights on labelled rows, one tree at a time, keeping its splits.

    Returns the new model and, for each tree, the number of rows ending at each node. Cover values
    are kept from the original training data, since a leaf may receive none of the new rows.
    """
    binning = Binning.at_thresholds(model.trees, len(model.encoder.slots))

    def refit_trees(blocks: BlockDataset) -> Iterator[tuple[Tree, np.ndarray]]:
        for tree in model.trees:
            aggregator = LeafAggregator(binning.tree_on_bins(tree))
            sums = blocks.totals({0: aggregator})[0].T
            weights = compute_leaf_weights(sums, model.settings.learning_rate)
            blocks.add(0, aggregator.tree.with_fields(weight=weights))
            yield tree.with_fields(weight=weights), sums[2].astype(np.int64)

    encoded_df = encode(rows, model.encoder, LABEL_COL)
    refitted = list(
        run_passes(
            encoded_df, rows.count(), binning, [model.with_trees([])], refit_trees
        )
    )
    return model.with_trees(tree for tree, _ in refitted), [
        counts for _, counts in refitted
    ]


def _train_with_shared_passes(
    training_set: TrainingSet, requests: Sequence[tuple[BoostedTreeModel, int]]
) -> Iterator[tuple[int, BoostedTreeModel]]:
    """Yield ``(request index, trained model)`` as each model finishes training."""
    models = [model for model, _ in requests]
    target_tree_counts = [len(model.trees) + num_trees for model, num_trees in requests]
    yield from (
        (index, model)
        for index, (model, num_trees) in enumerate(requests)
        if not num_trees
    )

    growers = [
        TreeGrower(
            m.settings, n, training_set.binning.sizes, training_set.max_leaf_weight
        )
        for m, n in requests
    ]
    trees = [list(model.trees) for model in models]

    def boost(blocks: BlockDataset) -> Iterator[tuple[int, BoostedTreeModel]]:
        for index, tree in grow_trees(growers, MAX_SUMS, blocks):
            trees[index].append(training_set.binning.tree_on_values(tree))
            if len(trees[index]) == target_tree_counts[index]:
                blocks.retire(index)
                yield index, models[index].with_trees(trees[index])

    yield from run_passes(
        training_set.encoded,
        training_set.row_count,
        training_set.binning,
        models,
        boost,
    )
