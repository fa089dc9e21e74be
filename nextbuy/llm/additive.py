"""A generalised additive model with pairwise interactions (Lou et al., 2012 and 2013).

The log-odds are a sum of lookup table entries, with one table per feature and per selected feature
pair. Training uses cyclic boosting: shallow trees are fitted to one term at a time with a low
learning rate, so correlated features share their effect. Each tree is added to its term's table.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np

from nextbuy.llm.training import (
    Bins,
    find_best_split,
    log_loss_derivatives,
    build_gradient_histogram,
    leaf_gain,
    leaf_weight,
    prior_log_odds,
    sigmoid,
    split_gains,
)


@dataclass(frozen=True)
class AdditiveParams:
    """Hyperparameters for lookup table size, boosting cycles and learning rate.

    ``resolution`` is the minimum bin width in standard deviations. It prevents overfitting to a
    feature that happens to separate the classes in the sample by a very small gap.
    """

    bins: int = 64
    resolution: float = 0.2
    leaves: int = 3
    cycles: int = 100
    pairs: int = 6
    pair_bins: int = 16
    pair_cycles: int = 40
    learning_rate: float = 0.05


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted additive model.

    ``tables`` is indexed by feature and bin. ``pair_tables`` is indexed by feature pair and the
    flattened index of the pair's two coarser bins.
    """

    intercept: float
    bins: Bins
    tables: np.ndarray
    pair_bins: Bins
    pairs: tuple[tuple[int, int], ...]
    pair_tables: np.ndarray

    def contributions(self, values: np.ndarray) -> np.ndarray:
        """Return per-row log-odds contributions: main effects first, then interactions."""
        main_effects = np.take_along_axis(self.tables, self.bins.of(values), axis=1)
        bin_indices = _pair_bin_indices(
            self.pair_bins.of(values), self.pairs, self.pair_bins.count
        )
        return np.vstack(
            [main_effects, np.take_along_axis(self.pair_tables, bin_indices, axis=1)]
        )

    def probabilities(self, values: np.ndarray) -> np.ndarray:
        """Predict the positive-class probability for each row of feature values."""
        return sigmoid(sum(self.contributions(values), self.intercept))


def fit_additive(
    values: np.ndarray, labels: np.ndarray, params: AdditiveParams = AdditiveParams()
) -> AdditiveModel:
    """Fit the main effects, then the pairwise interactions that best explain the residuals."""
    quantized = _quantize(values, params.resolution)
    bins = Bins.fit(quantized, params.bins)
    pair_bins = Bins.fit(quantized, params.pair_bins)
    intercept = prior_log_odds(labels)
    num_pair_bins = params.pair_bins
    margins = np.full(len(labels), intercept)

    def boost(
        binned: np.ndarray, table_size: int, cycles: int, fit_tree: Callable
    ) -> np.ndarray:
        tables = np.zeros((len(binned), table_size))
        for _ in range(cycles):
            for table, bin_indices in zip(tables, binned, strict=True):
                hist = build_gradient_histogram(
                    bin_indices, log_loss_derivatives(margins, labels), table_size
                )
                update = params.learning_rate * fit_tree(hist)
                table += update
                margins[:] += update[bin_indices]
        return tables

    tables = boost(
        bins.of(values),
        bins.count,
        params.cycles,
        lambda hist: _fit_single_feature_tree(hist, params.leaves),
    )
    coarse_binned = pair_bins.of(values)
    pairs = _rank_interactions(
        coarse_binned, num_pair_bins, log_loss_derivatives(margins, labels)
    )[: params.pairs]
    pair_tables = boost(
        _pair_bin_indices(coarse_binned, pairs, num_pair_bins),
        num_pair_bins * num_pair_bins,
        params.pair_cycles,
        lambda hist: _fit_interaction_tree(
            hist.reshape(2, num_pair_bins, num_pair_bins)
        ).ravel(),
    )
    return AdditiveModel(intercept, bins, tables, pair_bins, tuple(pairs), pair_tables)


def _quantize(values: np.ndarray, resolution: float) -> np.ndarray:
    """Round each value to the midpoint of an interval ``resolution`` standard deviations wide."""
    if not len(values):
        return values
    step_sizes = np.maximum(resolution * values.std(axis=0), 1e-9)
    return (np.floor(values / step_sizes) + 0.5) * step_sizes


def _pair_bin_indices(
    binned: np.ndarray, pairs: Sequence[tuple[int, int]], num_bins: int
) -> np.ndarray:
    first, second = np.array(pairs, int).reshape(-1, 2).T
    return binned[first] * num_bins + binned[second]


def _fit_single_feature_tree(hist: np.ndarray, max_leaves: int) -> np.ndarray:
    """Grow a single-feature tree best-first and return the leaf weight for each bin."""
    boundaries = [0, hist.shape[1]]
    for _ in range(max_leaves - 1):
        candidates = [
            (split_gains(hist[:, start:end]), start)
            for start, end in pairwise(boundaries)
        ]
        gains, start = max(candidates, key=lambda candidate: candidate[0].max())
        boundaries = sorted({*boundaries, start + find_best_split(gains) + 1})
    return np.repeat(
        leaf_weight(np.add.reduceat(hist, boundaries[:-1], axis=1)), np.diff(boundaries)
    )


def _sum_quadrants(hist: np.ndarray) -> np.ndarray:
    """Return a 2D histogram's quadrant sums, indexed by derivative, quadrant and split pair."""
    top_left = hist.cumsum(axis=1).cumsum(axis=2)
    top = top_left[:, :, -1:]
    left = top_left[:, -1:]
    total = top_left[:, -1:, -1:]
    return np.stack(
        [top_left, top - top_left, left - top_left, total - top - left + top_left],
        axis=1,
    )


def _fit_interaction_tree(hist: np.ndarray) -> np.ndarray:
    """Fit the best tree that splits each of two features once; return weights per bin pair."""
    quadrants = _sum_quadrants(hist)
    gains = leaf_gain(quadrants).sum(axis=0)
    row, column = np.unravel_index(gains.argmax(), gains.shape)
    rows, columns = np.indices(gains.shape)
    return leaf_weight(quadrants[:, :, row, column])[
        2 * (rows > row) + (columns > column)
    ]


def _rank_interactions(
    binned: np.ndarray, num_bins: int, derivatives: np.ndarray
) -> list[tuple[int, int]]:
    """Rank all feature pairs by the gain of a single interaction tree, highest first."""

    def interaction_gain(pair: tuple[int, int]) -> float:
        hist = build_gradient_histogram(
            _pair_bin_indices(binned, [pair], num_bins)[0],
            derivatives,
            num_bins * num_bins,
        )
        return (
            leaf_gain(_sum_quadrants(hist.reshape(2, num_bins, num_bins)))
            .sum(axis=0)
            .max()
        )

    return sorted(
        combinations(range(len(binned)), 2), key=interaction_gain, reverse=True
    )
