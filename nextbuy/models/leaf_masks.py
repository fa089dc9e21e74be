"""Score many trees at once with leaf bitmasks, based on QuickScorer (Lucchese et al., SIGIR 2015).

Each (slot, bin) pair has a mask with one bit per leaf, set if the leaf is reachable for that bin.
ANDing a row's masks across all slots leaves one set bit per tree. This replaces per-node traversal
with a few vectorized operations per row, and each alternative value for a slot costs one extra AND.
"""

from collections.abc import Sequence

import numpy as np

from nextbuy.models.binning import Binning
from nextbuy.models.tree import LEAF, Tree

_WORD_BITS = 32
# Process rows in chunks small enough for their masks to fit in the CPU cache.
_CHUNK_WORDS = 40_000


class LeafMasks:
    """Leaf bitmasks for a group of trees. Each tree's leaves start on a 32-bit word boundary."""

    def __init__(self, trees: Sequence[Tree], num_slots: int):
        self._binning = Binning.at_thresholds(trees, num_slots)
        bins_per_slot = self._binning.sizes.tolist()
        padding_leaf = ([0] * num_slots, [0] * num_slots, 0.0)
        leaves = []
        for tree in trees:
            leaves += _leaf_ranges(self._binning.tree_on_bins(tree), bins_per_slot)
            leaves += [padding_leaf] * (-len(leaves) % _WORD_BITS)
        starts, ends, weights = map(np.array, zip(*leaves))

        self._masks = []
        for slot, num_bins in enumerate(bins_per_slot):
            bins = np.arange(num_bins)[:, None]
            is_reachable = (starts[:, slot] <= bins) & (bins < ends[:, slot])
            self._masks.append(
                np.packbits(is_reachable, axis=1, bitorder="little").view("<u4")
            )
        # Pad each word's weights with a zero, which is selected when the word has no bits set.
        self._weights = np.pad(
            weights.reshape(-1, _WORD_BITS), ((0, 0), (0, 1))
        ).ravel()
        self._word_starts = np.arange(0, len(self._weights), _WORD_BITS + 1)

    def sums(
        self, batch: np.ndarray, slot: int, alternatives: np.ndarray
    ) -> np.ndarray:
        """Sum each row's leaf weights with ``slot`` set to each of its alternative values."""
        bins = self._binning.apply(batch)
        alternative_bins = [self._binning.bins(slot, values) for values in alternatives]
        sums = np.empty(alternatives.shape)
        chunk_size = 1 + _CHUNK_WORDS // len(self._word_starts)
        for chunk in (
            slice(start, start + chunk_size)
            for start in range(0, batch.shape[1], chunk_size)
        ):
            base_mask = ~np.uint32(0)
            for other_slot, masks in enumerate(self._masks):
                if other_slot != slot:
                    base_mask &= masks.take(bins[other_slot, chunk], axis=0)
            for result, slot_bins in zip(sums, alternative_bins):
                leaf_mask = base_mask & self._masks[slot].take(slot_bins[chunk], axis=0)
                bit_indices = np.bitwise_count(leaf_mask - np.uint32(1))
                result[chunk] = self._weights[self._word_starts + bit_indices].sum(
                    axis=1
                )
        return sums


def _leaf_ranges(
    tree: Tree, bins_per_slot: list[int]
) -> list[tuple[list[int], list[int], float]]:
    """Return ``(starts, ends, weight)`` per leaf, with a ``[start, end)`` bin range per slot."""
    nodes, leaves = tree.nodes.tolist(), []
    stack = [(0, [0] * len(bins_per_slot), bins_per_slot)]
    while stack:
        node, starts, ends = stack.pop()
        slot, threshold, left, right, weight, _ = nodes[node]
        if slot == LEAF:
            leaves.append((starts, ends, weight))
            continue
        left_ends, right_starts = list(ends), list(starts)
        left_ends[slot] = min(ends[slot], threshold)
        right_starts[slot] = max(starts[slot], threshold)
        stack += [(left, starts, left_ends), (right, right_starts, ends)]
    return leaves
