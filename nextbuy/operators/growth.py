"""Grow trees from the splits found in each pass over the data, and compute their leaf weights.

Each model's trees are grown sequentially, so every split uses up-to-date gradients.
"""

from collections.abc import Iterator, Sequence

import numpy as np

from nextbuy.models.model import BoostingParams
from nextbuy.models.tree import LEAF, NODE_DTYPE, Tree
from nextbuy.operators.blocks import BlockDataset
from nextbuy.operators.gradients import HistogramAggregator
from nextbuy.operators.splits import L2_PENALTY, MIN_GAIN, can_split

_ROOT = 1


def compute_leaf_weights(sums: np.ndarray, learning_rate: float) -> np.ndarray:
    """Compute leaf weights from per-leaf residual and hessian sums."""
    return learning_rate * sums[0] / (sums[1] + L2_PENALTY)


class TreeGrower:
    """Tracks one model's tree in progress and the number of trees remaining (``owed``).

    Nodes are keyed by binary heap index, so a tree does not depend on the order of its splits.
    """

    def __init__(
        self,
        settings: BoostingParams,
        remaining_trees: int,
        bins_per_slot: np.ndarray,
        max_weight: float | None,
    ):
        self.settings = settings
        self.owed = remaining_trees
        self._sizes = bins_per_slot
        self._max_weight = max_weight or np.inf
        self._plant()

    def plan(self, max_sums: int) -> HistogramAggregator:
        """Build an aggregator for as many pending leaves as fit in ``max_sums``, and at least one."""
        max_leaves = max(1, max_sums // (3 * int(self._sizes.sum())))
        node_indices = self._numbers()
        leaves = [node_indices[heap_index] for heap_index in self._waiting[:max_leaves]]
        return HistogramAggregator(self._shape(), leaves, self._sizes)

    def advance(self, splits: np.ndarray) -> Tree | None:
        """Apply the best splits to the evaluated leaves, and return the tree if it is complete."""
        evaluated_leaves, self._waiting = (
            self._waiting[: len(splits)],
            self._waiting[len(splits) :],
        )
        for heap_index, (gain, slot, threshold, parent_sums, left_sums) in zip(
            evaluated_leaves, splits.tolist()
        ):
            self._sums[heap_index] = parent_sums
            if gain > MIN_GAIN:
                self._tests[heap_index] = slot, threshold
                child_sums = {
                    2 * heap_index: left_sums,
                    2 * heap_index + 1: parent_sums - left_sums,
                }
                self._sums |= child_sums
                if heap_index.bit_length() < self.settings.max_depth:
                    self._waiting += [
                        child for child in child_sums if can_split(child_sums[child])
                    ]
        return None if self._waiting else self._harvest()

    def _plant(self) -> None:
        self._sums: dict[int, np.ndarray] = {_ROOT: np.zeros(3)}
        self._tests: dict[int, tuple[int, int]] = {}
        self._waiting = [_ROOT]

    def _harvest(self) -> Tree:
        sums = np.transpose([self._sums[heap_index] for heap_index in self._numbers()])
        weights = compute_leaf_weights(sums, self.settings.learning_rate)
        tree = self._shape()
        weights[tree.splits] = 0
        self.owed -= 1
        self._plant()
        clipped_weights = weights.clip(-self._max_weight, self._max_weight)
        return tree.with_fields(weight=clipped_weights, cover=sums[2])

    def _numbers(self) -> dict[int, int]:
        return {
            heap_index: node_index
            for node_index, heap_index in enumerate(sorted(self._sums))
        }

    def _shape(self) -> Tree:
        node_indices = self._numbers()
        nodes = [
            (
                (
                    *self._tests[heap_index],
                    node_indices[2 * heap_index],
                    node_indices[2 * heap_index + 1],
                    0,
                    0,
                )
                if heap_index in self._tests
                else (LEAF, 0, 0, 0, 0, 0)
            )
            for heap_index in node_indices
        ]
        return Tree(np.array(nodes, NODE_DTYPE))


def grow_trees(
    growers: Sequence[TreeGrower], max_sums: int, blocks: BlockDataset
) -> Iterator[tuple[int, Tree]]:
    """Grow the remaining trees, yielding ``(model_index, tree)`` as each one is completed.

    Models share each pass within the ``max_sums`` budget; other work is deferred to a later pass.
    """
    while active_indices := [
        model_index for model_index, grower in enumerate(growers) if grower.owed
    ]:
        aggregators, remaining_budget = {}, max_sums
        for model_index in active_indices:
            if remaining_budget > 0:
                aggregators[model_index] = growers[model_index].plan(remaining_budget)
                remaining_budget -= aggregators[model_index].size
        for model_index, splits in blocks.totals(aggregators).items():
            if completed_tree := growers[model_index].advance(splits):
                blocks.add(model_index, completed_tree)
                yield model_index, completed_tree
