"""Hyperparameter search for boosted trees. Trials share one holdout split and their scans of it.

The best trial is selected on the same holdout that later evaluates the final model, so the metrics
of a tuned model are somewhat optimistic. Cross-validation gives a more stable estimate.
"""

import math
import random
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass
from itertools import batched
from statistics import NormalDist, fmean
from typing import Any

from nextbuy.models.model import BoostedTreeModel, BoostingParams
from nextbuy.operators.boosting import train_models
from nextbuy.operators.holdout import DEFAULT_PARALLEL_FITS, Holdout, auc_rank
from nextbuy.session import run_concurrently
from nextbuy.sources.registry import ModelRegistry, ModelVersion

Trial = dict[str, Any]


@dataclass(frozen=True)
class SearchSpace:
    """Hyperparameter search space. Learning rates are sampled log-uniformly between two bounds."""

    depths: Sequence[int] = (4, 5, 6, 8)
    learning_rates: Sequence[float] = (0.0001, 0.1)
    tree_counts: Sequence[int] = (50, 100, 150, 200)

    @property
    def log_rates(self) -> tuple[float, float]:
        """The logarithms of the learning-rate bounds."""
        low, high = self.learning_rates
        return math.log(low), math.log(high)

    def draw(self, rng: random.Random) -> BoostingParams:
        """Sample a random set of hyperparameters."""
        rate = math.exp(rng.uniform(*self.log_rates))
        return BoostingParams(
            rng.choice(self.depths), rate, rng.choice(self.tree_counts)
        )


def settings_of(trial: Mapping[str, Any]) -> BoostingParams:
    """Return the hyperparameters of a trial."""
    return BoostingParams(
        trial["max_depth"], trial["learning_rate"], trial["n_estimators"]
    )


def search_hyperparameters(
    holdout: Holdout,
    space: SearchSpace,
    wave_sizes: Sequence[int],
    seed: int,
    parallel_fits: int = DEFAULT_PARALLEL_FITS,
    completed_trials: Sequence[Trial] = (),
    on_trial_complete: Callable[[Trial], None] = lambda trial: None,
) -> list[Trial]:
    """Run trials in waves of the given sizes and return each trial's hyperparameters and metrics.

    The first wave is sampled at random and is deterministic for a given seed. Later waves are
    proposed from all previous results. ``on_trial_complete`` is called as each trial finishes. To
    resume a search, pass the ``completed_trials`` of the earlier attempt, which are not rerun.
    """
    rng = random.Random(seed)
    train_data = holdout.training
    results = {trial["trial"]: trial for trial in completed_trials}

    def run_batch(trials: Sequence[Trial]) -> None:
        def record_result(index: int, model: BoostedTreeModel) -> None:
            trial = trials[index] | holdout.evaluate(model)
            on_trial_complete(trial)
            results[trial["trial"]] = trial

        params = map(settings_of, trials)
        train_models(
            train_data,
            [(train_data.untrained(p), p.n_estimators) for p in params],
            record_result,
        )

    history: list[Trial] = []
    for wave, size in enumerate(wave_sizes, start=1):
        trial_ids = range(len(history) + 1, len(history) + size + 1)
        proposed = [
            {"trial": n, "wave": wave, **asdict(propose_settings(space, history, rng))}
            for n in trial_ids
        ]
        for batch in batched(
            [t for t in proposed if t["trial"] not in results], parallel_fits
        ):
            run_batch(batch)
        history += [results[trial_id] for trial_id in trial_ids]
    return history


def successive_halving(
    holdout: Holdout,
    space: SearchSpace,
    seed: int,
    registry: ModelRegistry,
    parallel_fits: int = DEFAULT_PARALLEL_FITS,
) -> list[Trial]:
    """Run one stage per tree count in the space, keeping the best half of the candidates each time.

    Remaining candidates are warm-started from their existing trees. Each fitted model is saved to
    ``registry`` with its metrics as it finishes, and models already saved there are not refitted.
    """
    rng = random.Random(seed)
    train_data = holdout.training
    candidate_ids = range(1, 2 ** (len(space.tree_counts) - 1) + 1)
    active_models = {
        candidate_id: train_data.untrained(space.draw(rng))
        for candidate_id in candidate_ids
    }
    history: list[Trial] = []
    for stage, tree_count in enumerate(sorted(space.tree_counts), start=1):
        results = []
        for batch in batched(sorted(active_models), parallel_fits):
            fits = _load_or_fit_candidates(
                holdout, {n: active_models[n] for n in batch}, tree_count, registry
            )
            for candidate_id in batch:
                version, active_models[candidate_id] = fits[candidate_id]
                results.append(
                    {
                        "candidate": candidate_id,
                        **asdict(version.settings),
                        **version.metrics,
                    }
                )
        results.sort(key=auc_rank)
        history += [
            {"stage": stage, "stage_rank": n, **r}
            for n, r in enumerate(results, start=1)
        ]
        for pruned in results[len(results) // 2 :]:
            del active_models[pruned["candidate"]]
    return history


def _load_or_fit_candidates(
    holdout: Holdout,
    models: Mapping[int, BoostedTreeModel],
    tree_count: int,
    registry: ModelRegistry,
) -> dict[int, tuple[ModelVersion, BoostedTreeModel]]:
    """Load each candidate with ``tree_count`` trees, fitting and registering any missing ones."""
    fits = {
        candidate_id: (version, registry.load(version))
        for candidate_id in models
        for version in registry.ready_versions(_candidate_name(candidate_id))
        if version.n_estimators == tree_count
    }
    missing = {
        candidate_id: model
        for candidate_id, model in models.items()
        if candidate_id not in fits
    }
    if missing:
        fit_requests = [
            (model, tree_count - len(model.trees)) for model in missing.values()
        ]
        trained = train_models(holdout.training, fit_requests)
        entries = zip(
            trained, map(_candidate_name, missing), holdout.evaluate_all(trained)
        )
        versions = run_concurrently(
            registry.root.spark, lambda e: registry.register(*e), entries, len(trained)
        )
        fits.update(zip(missing, zip(versions, trained)))
    return fits


def _candidate_name(number: int) -> str:
    return f"candidate-{number}"


def propose_settings(
    space: SearchSpace,
    history: Sequence[Trial],
    rng: random.Random,
    num_candidates: int = 8,
) -> BoostingParams:
    """Propose hyperparameters using the tree-structured Parzen estimator (Bergstra et al., 2011).

    Samples candidates near the best 25% of trials and returns the one with the highest density
    ratio between those trials and the rest.
    """
    if not history:
        return space.draw(rng)
    ranked = [settings_of(trial) for trial in sorted(history, key=auc_rank)]
    good_count = math.ceil(len(ranked) / 4)
    good_kde = _ParzenEstimator(space, ranked[:good_count])
    bad_kde = _ParzenEstimator(space, ranked[good_count:])
    candidates = [good_kde.draw(rng) for _ in range(num_candidates)]
    return max(candidates, key=lambda params: good_kde.at(params) / bad_kde.at(params))


class _ParzenEstimator:
    """Per hyperparameter, an equal-weight mixture of a uniform prior and one kernel per point."""

    def __init__(self, space: SearchSpace, points: Sequence[BoostingParams]):
        self.space = space
        self.points = points
        self.low, self.high = space.log_rates
        bandwidth = (self.high - self.low) / 10
        self.kernels = [
            NormalDist(math.log(point.learning_rate), bandwidth) for point in points
        ]

    def draw(self, rng: random.Random) -> BoostingParams:
        prior_sample = self.space.draw(rng)
        depth_source, count_source = rng.choices([*self.points, prior_sample], k=2)
        kernel = rng.choice([*self.kernels, None])
        rate = prior_sample.learning_rate
        if kernel:
            quantile = rng.uniform(kernel.cdf(self.low), kernel.cdf(self.high))
            rate = math.exp(kernel.inv_cdf(quantile))
        return BoostingParams(depth_source.max_depth, rate, count_source.n_estimators)

    def at(self, point: BoostingParams) -> float:
        log_rate = math.log(point.learning_rate)
        rate_densities = [
            k.pdf(log_rate) / (k.cdf(self.high) - k.cdf(self.low)) for k in self.kernels
        ]
        same_depth = [other.max_depth == point.max_depth for other in self.points]
        same_count = [other.n_estimators == point.n_estimators for other in self.points]
        return (
            fmean([*rate_densities, 1 / (self.high - self.low)])
            * fmean([*same_depth, 1 / len(self.space.depths)])
            * fmean([*same_count, 1 / len(self.space.tree_counts)])
        )
