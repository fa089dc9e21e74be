"""Exact Shapley values for boosted trees, marginalizing absent features by node cover.

These are the path-dependent TreeSHAP values of Lundberg et al., "From local explanations to global
understanding with explainable AI for trees" (2020). Each leaf defines a separate cooperative game
over the few slots on its decision path, and its contributions depend only on which of those slots
route a row off that path. Each leaf therefore needs just one small lookup table, which can be
indexed for a whole batch of rows at once.
"""

from functools import lru_cache

import numpy as np

from nextbuy.models.model import BoostedTreeModel
from nextbuy.models.tree import LEAF

# Per-worker size limit for cached leaf tables. Only the most recently explained model is cached.
MAX_KEPT_BYTES = 128 * 2**20

_quadrature = lru_cache(np.polynomial.legendre.leggauss)


def expected_margin(model: BoostedTreeModel) -> float:
    """Return the SHAP base value: the expected margin when no feature values are known."""
    return model.base_margin + float(
        sum(tree.mean_weights()[0] for tree in model.trees)
    )


def shapley_values(model: BoostedTreeModel, batch: np.ndarray) -> np.ndarray:
    """Return each slot's contribution to each row's margin, with the same shape as ``batch``."""
    values = np.zeros(batch.shape)
    table_cache = _kept_tables(b"".join(tree.nodes.tobytes() for tree in model.trees))
    for tree in model.trees:
        nodes = tree.nodes.tolist()
        # Each entry holds a node, the cover fraction of each slot on its path, and a per-row mask
        # with one bit per path slot, set if that slot's value routes the row off the path.
        stack = [(0, {}, np.zeros(batch.shape[1], np.uint8))]
        while stack:
            node, shares, off_path_mask = stack.pop()
            slot, threshold, left, right, weight, cover = nodes[node]
            if slot == LEAF:
                table = weight * table_cache[tuple(shares.values())]
                mask_indices = off_path_mask.astype(np.intp)
                for path_slot, contributions in zip(shares, table):
                    values[path_slot] += contributions.take(mask_indices, mode="wrap")
                continue
            goes_left = batch[slot] < threshold
            for child, is_off_path in ((left, ~goes_left), (right, goes_left)):
                child_shares = {
                    **shares,
                    slot: shares.get(slot, 1.0) * nodes[child][-1] / cover,
                }
                bit = 1 << list(child_shares).index(slot)
                slot_mask = is_off_path.view(np.uint8) * np.min_scalar_type(bit).type(
                    bit
                )
                stack.append((child, child_shares, off_path_mask | slot_mask))
    return values


class _LeafTableCache(dict):
    """Leaf tables keyed by cover shares, computed on demand and cached up to ``MAX_KEPT_BYTES``.

    Entries are never evicted: every batch visits the leaves in the same order, so eviction would
    only drop a table that is needed sooner than the new one.
    """

    kept_bytes = 0

    def __missing__(self, cover_shares: tuple[float, ...]) -> np.ndarray:
        table = _leaf_table(cover_shares)
        if self.kept_bytes + table.nbytes <= MAX_KEPT_BYTES:
            self[cover_shares] = table
            self.kept_bytes += table.nbytes
        return table


@lru_cache(maxsize=1)
def _kept_tables(model_nodes: bytes) -> _LeafTableCache:
    return _LeafTableCache()


def _leaf_table(cover_shares: tuple[float, ...]) -> np.ndarray:
    """Compute Shapley values for a unit-weight leaf, indexed by (path slot, off-path mask).

    A slot's value is the integral over t in [0, 1] of its marginal contribution when every other
    slot is present with probability t. The integrand is a polynomial, so Gauss-Legendre quadrature
    is exact.
    """
    num_slots = len(cover_shares)
    shares = np.array(cover_shares)
    points, weights = _quadrature(num_slots // 2 + 1)
    on_path = 1 - (np.arange(2**num_slots) >> np.arange(num_slots)[:, None] & 1)
    marginal_effect = on_path - shares[:, None]
    path_probs = shares[:, None, None] + marginal_effect[:, :, None] * (points + 1) / 2
    return marginal_effect * ((path_probs.prod(axis=0) / path_probs) @ (weights / 2))
