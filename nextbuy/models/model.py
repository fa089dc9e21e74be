"""A gradient-boosted tree classifier and its hyperparameters."""

from collections.abc import Iterable
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import batched
from typing import Self

import numpy as np

from nextbuy.models.encoder import FeatureEncoder
from nextbuy.models.leaf_masks import LeafMasks
from nextbuy.models.tree import Tree

# Mask size is quadratic in the number of trees, so large models are split into groups of trees.
_TREES_PER_MASK = 128


@dataclass(frozen=True)
class BoostingParams:
    """Boosting hyperparameters. The tuned defaults apply until a search saves better values."""

    max_depth: int = 5
    learning_rate: float = 0.04626568533193174
    n_estimators: int = 100

    def __post_init__(self) -> None:
        if self.max_depth < 1 or self.learning_rate <= 0 or self.n_estimators < 0:
            raise ValueError(f"cannot boost with {self}")


@dataclass(frozen=True)
class BoostedTreeModel:
    """A fitted gradient-boosted tree classifier.

    A row's margin (the log-odds of a purchase) is the base margin plus one leaf weight per tree.
    """

    encoder: FeatureEncoder
    base_margin: float
    trees: tuple[Tree, ...]
    settings: BoostingParams

    def with_trees(self, trees: Iterable[Tree]) -> Self:
        """Return a copy of the model with its trees replaced."""
        return replace(self, trees=tuple(trees))

    @property
    def size_in_bytes(self) -> int:
        """The approximate serialized size of the model when sent to a task."""
        categories = (
            category for slot in self.encoder.text_slots for category in slot.listed
        )
        return sum(tree.nodes.nbytes for tree in self.trees) + sum(map(len, categories))

    def margins(self, batch: np.ndarray) -> np.ndarray:
        """Predict each encoded row's margin. Rows reaching the same leaves get identical values."""
        return self.margins_with(batch, 0, batch[:1])[0]

    def margins_with(
        self, batch: np.ndarray, slot: int, alternatives: np.ndarray
    ) -> np.ndarray:
        """Return one row of margins per row of ``alternatives``, substituted into ``slot``."""
        margins = np.full(alternatives.shape, self.base_margin)
        for masks in self._leaf_masks:
            margins += masks.sums(batch, slot, alternatives)
        return margins

    def staged_margins(self, batch: np.ndarray, first_count: int = 0) -> np.ndarray:
        """Return one row of margins per boosting stage, from ``first_count`` trees to all trees."""
        initial_margins = self.with_trees(self.trees[:first_count]).margins(batch)
        tree_outputs = (tree.predict(batch) for tree in self.trees[first_count:])
        return np.cumsum([initial_margins, *tree_outputs], axis=0)

    def feature_importance(self) -> dict[str, float]:
        """Return each feature's share of the variance in tree outputs over the training rows."""
        importance = np.zeros(len(self.encoder.slots))
        for tree in self.trees:
            splits = tree.nodes[tree.splits]
            left = splits["left_node"]
            right = splits["right_node"]
            mean = tree.mean_weights()
            cover = tree.nodes["cover"]
            variance_reduction = (
                (mean[left] - mean[right]) ** 2
                * cover[left]
                * cover[right]
                / splits["cover"]
            )
            np.add.at(importance, splits["slot"], variance_reduction)
        return dict(
            zip(self.encoder.features, (importance / (importance.sum() or 1)).tolist())
        )

    @cached_property
    def _leaf_masks(self) -> list[LeafMasks]:
        num_slots = len(self.encoder.slots)
        return [
            LeafMasks(trees, num_slots)
            for trees in batched(self.trees, _TREES_PER_MASK)
        ]
