"""Plan sequence packing from a histogram of lengths (Krell et al., 2021).

Each combination of up to three lengths that fills a window is a matrix column, and non-negative
least squares (NNLS) finds the repeat counts that best reproduce the histogram. The counts are
rounded and the remainder is packed greedily. The cost depends on the window size, not on the
corpus size.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np

# Maximum number of length bins for NNLS. Lengths are rounded up to a bin boundary.
STEPS = 512
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class PackingPattern:
    """The ordered chunk lengths of a packed sequence, and the number of sequences using them."""

    lengths: tuple[int, ...]
    repeats: int


def plan_patterns(histogram: Mapping[int, int], window: int) -> list[PackingPattern]:
    """Return packing patterns that each fit in ``window`` and exactly cover the histogram."""
    if any(not 0 < length <= window for length in histogram):
        raise ValueError(f"lengths must be from 1 to {window}")
    remaining = Counter(histogram)
    return [
        *_generate_nnls_patterns(remaining, window),
        *_generate_greedy_patterns(remaining, window),
    ]


def enumerate_length_triples(total: int) -> np.ndarray:
    """Return all non-increasing triples that sum to ``total``. A 0 marks an unused slot."""
    return np.array(
        [
            (total - middle - smallest, middle, smallest)
            for smallest in range(total // 3 + 1)
            for middle in range(smallest, (total - smallest) // 2 + 1)
        ]
    )


def solve_nnls(combinations: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Solve for the non-negative repeat counts of the combinations that best fit ``counts``.

    Uses the Lawson-Hanson active-set method. The solution has at most one combination per distinct
    length in use, so the rounding error is small. ``counts[0]`` is ignored.
    """
    scale = max(1.0, counts[1:].max())
    target = np.append(0, counts[1:] / scale)
    active, repeats = np.zeros(0, int), np.zeros(0)
    columns = np.zeros((0, len(target)))
    gram = np.zeros((0, 0))
    for _ in range(10 * len(target)):
        neg_gradient = (target - repeats @ columns)[combinations].sum(axis=1)
        if neg_gradient.max(initial=0) < _TOLERANCE:
            break
        column = np.bincount(combinations[neg_gradient.argmax()], minlength=len(target))
        column[0] = 0
        active = np.append(active, neg_gradient.argmax())
        repeats = np.append(repeats, 0)
        columns = np.vstack([columns, column])
        gram = np.pad(gram, (0, 1))
        gram[-1] = gram[:, -1] = columns @ column

        while ((unconstrained := np.linalg.solve(gram, columns @ target)) < 0).any():
            # Step towards the unconstrained solution until a count hits 0; drop that combination.
            infeasible = np.flatnonzero(unconstrained < 0)
            step_sizes = repeats[infeasible] / (
                repeats[infeasible] - unconstrained[infeasible]
            )
            repeats += step_sizes.min() * (unconstrained - repeats)
            keep_mask = np.arange(len(active)) != infeasible[step_sizes.argmin()]
            active = active[keep_mask]
            repeats = repeats[keep_mask]
            columns = columns[keep_mask]
            gram = gram[keep_mask][:, keep_mask]
        repeats = unconstrained
    solution = np.zeros(len(combinations))
    solution[active] = repeats * scale
    return solution


def _generate_nnls_patterns(
    remaining: Counter, window: int
) -> Iterator[PackingPattern]:
    """Yield patterns from the rounded NNLS solution, consuming ``remaining`` as counts allow."""
    num_bins = min(window, STEPS)
    bins = [[] for _ in range(num_bins + 1)]
    for length in sorted(remaining):
        bins[-(-length * num_bins // window)].append(length)
    counts = np.array([sum(map(remaining.get, lengths)) for lengths in bins], float)
    combinations = enumerate_length_triples(num_bins)
    combinations = combinations[
        ((counts[combinations] > 0) | (combinations == 0)).all(axis=1)
    ]
    repeats = np.rint(solve_nnls(combinations, counts)).astype(np.int64)

    for index in np.flatnonzero(repeats):
        repeats_left = int(repeats[index])
        while repeats_left:
            lengths = []
            for bin_id in filter(None, combinations[index]):
                available = (
                    length
                    for length in bins[bin_id]
                    if remaining[length] > lengths.count(length)
                )
                lengths.append(max(available, default=0))
            if 0 in lengths:
                break
            yield (pattern := _allocate_pattern(remaining, lengths, repeats_left))
            repeats_left -= pattern.repeats


def _generate_greedy_patterns(
    remaining: Counter, window: int
) -> Iterator[PackingPattern]:
    """Consume ``remaining`` by packing the longest chunk with those that minimise padding."""
    while remaining:
        longest = max(remaining)
        others = remaining - Counter([longest])
        yield _allocate_pattern(
            remaining,
            [longest, *_solve_subset_sum(others, window - longest)],
            remaining[longest],
        )


def _solve_subset_sum(remaining: Counter, capacity: int) -> list[int]:
    """Return the lengths with the largest sum within ``capacity``, preferring longer ones."""
    # Bit n is set if a subset of the chunks seen so far sums to n.
    reachable, history = 1, []
    for length in sorted(remaining, reverse=True):
        for _ in range(min(remaining[length], capacity // length)):
            history.append((length, reachable))
            reachable |= reachable << length & (2 << capacity) - 1
        if reachable >> capacity:
            break
    total, subset = reachable.bit_length() - 1, []
    for length, prev_reachable in reversed(history):
        if not prev_reachable >> total & 1:
            subset.append(length)
            total -= length
    return subset[::-1]


def _allocate_pattern(
    remaining: Counter, lengths: list[int], max_repeats: int
) -> PackingPattern:
    required = Counter(lengths)
    repeats = min(
        max_repeats, *(remaining[length] // count for length, count in required.items())
    )
    for length, count in required.items():
        remaining[length] -= count * repeats
        if not remaining[length]:
            del remaining[length]
    return PackingPattern(tuple(lengths), repeats)
