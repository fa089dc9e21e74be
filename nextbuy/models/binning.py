"""Quantize encoded feature values into compact bin indices without changing tree predictions."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from typing import Self

import numpy as np

from nextbuy.models.tree import Tree, create_leaves

# Up to this many edges, comparing against every edge is faster than a binary search.
_SMALL_EDGE_COUNT = 100


@dataclass(frozen=True, eq=False)
class Binning:
    """Ascending bin edges per slot. A value's bin index is the number of edges at or below it."""

    edges: tuple[np.ndarray, ...]

    @classmethod
    def at_thresholds(cls, trees: Iterable[Tree], num_slots: int) -> Self:
        """Build a binning whose edges are the trees' distinct split thresholds for each slot."""
        nodes = np.concatenate([create_leaves(0), *(tree.nodes for tree in trees)])
        return cls(
            tuple(
                np.unique(nodes["threshold"][nodes["slot"] == s])
                for s in range(num_slots)
            )
        )

    @property
    def sizes(self) -> np.ndarray:
        """The number of bins per slot."""
        return np.array([len(edges) + 1 for edges in self.edges])

    @property
    def dtype(self) -> np.dtype:
        """The smallest dtype that can hold every bin index."""
        return np.min_scalar_type(self.sizes.max() - 1)

    def bins(self, slot: int, values: np.ndarray) -> np.ndarray:
        """Map one slot's values to bin indices."""
        edges = self.edges[slot]
        if len(edges) > _SMALL_EDGE_COUNT:
            return edges.searchsorted(values, "right")
        return (values >= edges[:, None]).view(np.uint8).sum(axis=0, dtype=np.uint8)

    def apply(self, batch: np.ndarray) -> np.ndarray:
        """Map a batch of encoded rows to bin indices."""
        return np.array(
            [self.bins(slot, values) for slot, values in enumerate(batch)], self.dtype
        )

    def tree_on_bins(self, tree: Tree) -> Tree:
        """Return an equivalent tree that splits on bin indices. Thresholds must be bin edges."""
        return _map_thresholds(
            tree, lambda slot, edge: self.edges[slot].searchsorted(edge) + 1
        )

    def tree_on_values(self, tree: Tree) -> Tree:
        """Convert bin index thresholds back to feature values, inverting ``tree_on_bins``."""
        return _map_thresholds(
            tree, lambda slot, bin_index: self.edges[slot][int(bin_index) - 1]
        )


def _map_thresholds(tree: Tree, convert: Callable[[int, float], float]) -> Tree:
    split_indices = tree.splits
    thresholds = tree.nodes["threshold"].copy()
    split_conditions = tree.nodes[split_indices][["slot", "threshold"]].tolist()
    thresholds[split_indices] = [
        convert(slot, threshold) for slot, threshold in split_conditions
    ]
    return tree.with_fields(threshold=thresholds)
