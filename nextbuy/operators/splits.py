"""Histogram-based split finding, using the objective of Chen and Guestrin (2016)."""

import numpy as np

# Added to each leaf's hessian sum, which shrinks the weights of small leaves.
L2_PENALTY = 1.0
# Each child needs the minimum hessian sum or, since a rare positive class can keep that sum low,
# the minimum row count. The split's gain must also exceed MIN_GAIN.
MIN_CHILD_HESSIAN = 1.0
MIN_CHILD_ROWS = 20
MIN_GAIN = 1e-6

# ``whole`` and ``left`` hold (residual sum, hessian sum, row count) for the parent and left child.
SPLIT_DTYPE = np.dtype(
    [
        ("gain", np.float64),
        ("slot", np.int32),
        ("threshold", np.int32),
        ("whole", np.float64, 3),
        ("left", np.float64, 3),
    ]
)


def find_best_splits(histograms: np.ndarray, bins_per_slot: np.ndarray) -> np.ndarray:
    """Return each leaf's highest-gain split as a ``SPLIT_DTYPE`` record, taking the first on ties.

    ``histograms`` has shape (statistics, leaves, bins), with bins grouped by ``bins_per_slot``.
    """
    parent = histograms[:, :, : bins_per_slot[0]].sum(axis=2, keepdims=True)
    # Subtracting the parent totals at each slot's first bin resets the cumulative sum there.
    slot_offsets = np.cumsum(bins_per_slot) - bins_per_slot
    increments = histograms.copy()
    increments[:, :, slot_offsets[1:]] -= parent
    left = increments.cumsum(axis=2)
    right = parent - left
    is_valid = _can_be_leaf(left) & _can_be_leaf(right)
    gains = (
        _structure_score(left) + _structure_score(right) - _structure_score(parent)
    ) * is_valid
    leaf_indices = np.arange(len(gains))
    best_bins = gains.argmax(axis=1)

    splits = np.empty(len(gains), SPLIT_DTYPE)
    splits["gain"] = gains[leaf_indices, best_bins]
    splits["slot"] = slot_offsets.searchsorted(best_bins, "right") - 1
    splits["threshold"] = best_bins - slot_offsets[splits["slot"]] + 1
    splits["whole"] = parent[:, :, 0].T
    splits["left"] = left[:, leaf_indices, best_bins].T
    return splits


def can_split(stats: np.ndarray) -> bool:
    """Return whether a leaf's hessian sum and row count are large enough for two children."""
    return stats[1] // MIN_CHILD_HESSIAN + stats[2] // MIN_CHILD_ROWS >= 2


def _can_be_leaf(stats: np.ndarray) -> np.ndarray:
    return (stats[1] >= MIN_CHILD_HESSIAN) | (stats[2] >= MIN_CHILD_ROWS)


def _structure_score(stats: np.ndarray) -> np.ndarray:
    return stats[0] ** 2 / (stats[1] + L2_PENALTY)
