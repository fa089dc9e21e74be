"""Aggregate log-loss gradient statistics in a boosting pass, per leaf or per leaf and bin.

The first axis holds three sums: residuals (negative gradients), hessians and row counts. All trees
in this module split on bin indices.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np

from nextbuy.models.tree import Tree
from nextbuy.operators.blocks import Block, NodeAggregator
from nextbuy.operators.splits import find_best_splits

# Quantizing to multiples of this unit makes addition and subtraction exact, so ties between splits
# resolve the same way regardless of row partitioning or pass order.
_GRADIENT_UNIT = 2.0**-24
# Row counts below this limit are packed into the low bits of the hessian sum, saving one of three
# aggregations. Centred on the midpoint of their range, the hessians just fit a double's other bits.
_COUNT_RANGE = 2**16
_HESSIAN_MIDPOINT = 0.125 / _GRADIENT_UNIT


@dataclass(frozen=True)
class LeafAggregator(NodeAggregator):
    """Sums gradient statistics over the rows routed to each leaf of a tree."""

    tree: Tree

    @property
    def shape(self) -> tuple[int, int, int]:
        """The shape of the sums: (3 statistics, nodes, 1)."""
        return 3, len(self.tree.nodes), 1

    def sums(self, block: Block) -> np.ndarray:
        """Compute the per-node sums for one block."""
        leaf_indices = self.tree.route(block.bins).astype(np.intp)
        row_stats = (*_gradients_and_hessians(block.labels, block.margins), None)
        node_sums = [
            np.bincount(leaf_indices, weights, len(self.tree.nodes))
            for weights in row_stats
        ]
        return np.reshape(node_sums, self.shape)

    def conclude(self, totals: np.ndarray) -> np.ndarray:
        """Return the residual sum, hessian sum and row count of each node."""
        return totals[:, :, 0].T


@dataclass(frozen=True)
class HistogramAggregator(NodeAggregator):
    """Builds gradient histograms for selected leaves. ``sizes`` lists each slot's bin count in order."""

    tree: Tree
    leaves: Sequence[int]
    sizes: np.ndarray

    @property
    def shape(self) -> tuple[int, int, int]:
        """The shape of the histograms: (3 statistics, selected leaves, total bins)."""
        return 3, len(self.leaves), int(self.sizes.sum())

    def sums(self, block: Block) -> np.ndarray:
        """Compute the histograms for one block."""
        chunk_size = _COUNT_RANGE - 1
        starts = range(0, len(block.labels), chunk_size)
        chunks = (
            Block(*(array[..., start : start + chunk_size] for array in block))
            for start in starts
        )
        return reduce(np.add, map(self._sums_of_few, chunks))

    def conclude(self, totals: np.ndarray) -> np.ndarray:
        """Return the best split for each leaf."""
        return find_best_splits(totals, self.sizes)

    def _sums_of_few(self, block: Block) -> np.ndarray:
        """Compute one chunk's histograms. Rows in other leaves go to an extra, discarded bucket."""
        num_leaves = len(self.leaves)
        index_dtype = np.min_scalar_type((num_leaves + 1) * self.sizes.max())
        leaf_positions = np.full(len(self.tree.nodes), num_leaves, index_dtype)
        leaf_positions[list(self.leaves)] = range(num_leaves)
        leaf_positions = leaf_positions.take(self.tree.route(block.bins), mode="wrap")
        residuals, hessians = np.rint(
            _gradients_and_hessians(block.labels, block.margins) / _GRADIENT_UNIT
        )
        row_stats = residuals, (hessians - _HESSIAN_MIDPOINT) * _COUNT_RANGE + 1

        sums = np.empty(self.shape)
        flat_indices = np.empty(len(leaf_positions), np.intp)
        for num_bins, end, bins in zip(
            self.sizes.tolist(), self.sizes.cumsum(), block.bins
        ):
            flat_indices[:] = leaf_positions * num_bins + bins
            for histogram, weights in zip(sums[:, :, end - num_bins : end], row_stats):
                histogram[:] = np.bincount(
                    flat_indices, weights, (num_leaves + 1) * num_bins
                ).reshape(-1, num_bins)[:num_leaves]

        centred_hessian_sums = np.floor(sums[1] / _COUNT_RANGE)
        sums[2] = sums[1] - centred_hessian_sums * _COUNT_RANGE
        sums[1] = centred_hessian_sums + sums[2] * _HESSIAN_MIDPOINT
        sums[:2] *= _GRADIENT_UNIT
        return sums


def _gradients_and_hessians(labels: np.ndarray, margins: np.ndarray) -> np.ndarray:
    probabilities = 1 / (1 + np.exp(-margins))
    return np.array([labels - probabilities, probabilities * (1 - probabilities)])
