"""Gradient-boosted trees on a bounded sample, with isotonic calibration."""

from dataclasses import dataclass

import numpy as np

from nextbuy.llm.training import (
    Bins,
    find_best_split,
    log_loss_derivatives,
    build_gradient_histogram,
    leaf_weight,
    prior_log_odds,
    sigmoid,
    split_gains,
)

# Weight of the uncalibrated probability in the score. Breaks ties within a calibration step.
_TIE_BREAK = 0.001


@dataclass(frozen=True)
class TreeParams:
    """Ensemble hyperparameters and the number of cross-validation folds used for calibration."""

    trees: int = 60
    depth: int = 3
    bins: int = 64
    learning_rate: float = 0.15
    min_gain: float = 1.0
    folds: int = 5


@dataclass(frozen=True)
class Forest:
    """Complete binary trees stored in heap order, indexed by tree and node.

    A row goes to the right child when its bin exceeds the node's split threshold in ``cuts``.
    """

    base: float
    features: np.ndarray
    cuts: np.ndarray
    weights: np.ndarray

    def margins(self, binned: np.ndarray) -> np.ndarray:
        """Predict each row's log-odds from bin indices of shape (features, rows)."""
        row_indices = np.arange(binned.shape[1])
        margins = np.full(len(row_indices), self.base)
        for features, thresholds, weights in zip(
            self.features, self.cuts, self.weights, strict=True
        ):
            node = np.ones(len(row_indices), int)
            for _ in range(len(weights).bit_length() - 1):
                node = 2 * node + (
                    binned[features[node], row_indices] > thresholds[node]
                )
            margins += weights[node - len(weights)]
        return margins


@dataclass(frozen=True)
class CalibratedTrees:
    """A tree ensemble with a calibration curve that maps margins to observed positive rates."""

    bins: Bins
    forest: Forest
    margins: np.ndarray
    rates: np.ndarray

    def probabilities(self, values: np.ndarray) -> np.ndarray:
        """Predict the calibrated positive-class probability for each row of feature values."""
        margins = self.forest.margins(self.bins.of(values))
        calibrated = np.interp(margins, self.margins, self.rates)
        return (1 - _TIE_BREAK) * calibrated + _TIE_BREAK * sigmoid(margins)


def fit_calibrated_trees(
    values: np.ndarray, labels: np.ndarray, params: TreeParams = TreeParams()
) -> CalibratedTrees:
    """Fit the ensemble on all rows and calibrate it on out-of-fold margins."""
    bins = Bins.fit(values, params.bins)
    binned = bins.of(values)
    held_out_margins = np.zeros(len(labels))
    for fold in range(params.folds):
        held_out = np.arange(len(labels)) % params.folds == fold
        forest = _fit_forest(binned[:, ~held_out], labels[~held_out], params)
        held_out_margins[held_out] = forest.margins(binned[:, held_out])
    forest = _fit_forest(binned, labels, params)
    return CalibratedTrees(bins, forest, *fit_isotonic(held_out_margins, labels))


def fit_isotonic(
    margins: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic regression by pooling adjacent violators (PAVA) and return its knots."""
    if not len(margins):
        return np.zeros(1), np.full(1, 0.5)
    unique_margins, inverse = np.unique(margins, return_inverse=True)
    blocks = []
    for high, positives, count in zip(
        unique_margins, np.bincount(inverse, labels), np.bincount(inverse), strict=True
    ):
        low = high
        while blocks and blocks[-1][2] * count >= positives * blocks[-1][3]:
            low, _, prev_positives, prev_count = blocks.pop()
            positives, count = positives + prev_positives, count + prev_count
        blocks.append((low, high, positives, count))
    knots = {
        margin: positives / count
        for *bounds, positives, count in blocks
        for margin in bounds
    }
    return np.array(list(knots)), np.array(list(knots.values()))


def _fit_forest(binned: np.ndarray, labels: np.ndarray, params: TreeParams) -> Forest:
    shape = (params.trees, 2**params.depth)
    row_indices = np.arange(len(labels))
    # Nodes with too little gain to split keep a threshold above all bins, so every row goes left.
    forest = Forest(
        prior_log_odds(labels),
        np.zeros(shape, int),
        np.full(shape, params.bins),
        np.zeros(shape),
    )
    margins = np.full(len(labels), forest.base)
    for features, thresholds, weights in zip(
        forest.features, forest.cuts, forest.weights, strict=True
    ):
        derivatives, node = log_loss_derivatives(margins, labels), np.ones(
            len(labels), int
        )
        for level_width in 2 ** np.arange(params.depth):
            hist_indices = (node - level_width) * params.bins + binned
            hist = np.stack(
                [
                    build_gradient_histogram(
                        idx, derivatives, level_width * params.bins
                    )
                    for idx in hist_indices
                ],
                1,
            )
            gains = split_gains(hist.reshape(2, len(binned), level_width, params.bins))
            for node_id, node_gains in enumerate(gains.swapaxes(0, 1), level_width):
                if node_gains.max() >= params.min_gain:
                    features[node_id] = node_gains.max(axis=1).argmax()
                    thresholds[node_id] = find_best_split(node_gains[features[node_id]])
            node = 2 * node + (binned[features[node], row_indices] > thresholds[node])
        leaf = node - len(weights)
        weights[:] = params.learning_rate * leaf_weight(
            build_gradient_histogram(leaf, derivatives, len(weights))
        )
        margins += weights[leaf]
    return forest
