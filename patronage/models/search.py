"""Random and Bayesian hyperparameter search. Each trial is cross-validated with ordinary Spark fits."""

import itertools
import math
import random
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, Row
from pyspark.sql.functions import count, isnotnull

from patronage.models.training import Learner, TrainingSet

Metric = Callable[[str, str], Column]
# Lower and upper bound of each hyperparameter. Values are truncated to integers if both bounds are integers.
Bounds = Mapping[str, tuple[float, float]]

_NUM_CANDIDATES = 10_000
_LENGTH_SCALES = (0.25, 0.5, 1.0, 2.0, 4.0)
_KERNEL_JITTER = 1e-6


def cross_validate(
    training_set: TrainingSet, learner: Learner, *metrics: Metric
) -> Row:
    """Return the number of rows assigned to a fold, followed by each metric over their out-of-fold predictions."""
    predictions_df = training_set.predictions(prediction=training_set.fit(learner))
    out_of_fold_df = predictions_df.filter(isnotnull(training_set.assignments[0].name))
    return out_of_fold_df.agg(
        count("*"), *(metric(training_set.label, "prediction") for metric in metrics)
    ).first()


def sample_param_grid(
    grid: Mapping[str, Sequence], num_trials: int, seed: int
) -> list[dict]:
    """Sample up to ``num_trials`` parameter combinations from the grid, without replacement."""
    combinations = list(itertools.product(*grid.values()))
    sampled = random.Random(seed).sample(
        combinations, min(num_trials, len(combinations))
    )
    return [dict(zip(grid, values, strict=True)) for values in sampled]


def rank_trials(losses: Sequence[float]) -> list[int]:
    """Return each trial's 1-based rank by ascending loss, breaking ties in favour of the earlier trial."""
    sorted_indices = sorted(range(len(losses)), key=losses.__getitem__)
    return [sorted_indices.index(trial_index) + 1 for trial_index in range(len(losses))]


class Trial(NamedTuple):
    """The exact hyperparameters used in a trial, and the resulting loss."""

    guided: bool
    settings: dict
    loss: float


def _matern_kernel(x1: np.ndarray, x2: np.ndarray, length_scale: float) -> np.ndarray:
    distance = (
        math.sqrt(5) * np.linalg.norm(x1[:, None] - x2[None], axis=2) / length_scale
    )
    return (1 + distance + distance**2 / 3) * np.exp(-distance)


def expected_improvement(
    observed: np.ndarray, losses: np.ndarray, candidates: np.ndarray
) -> np.ndarray:
    """Compute each candidate's expected improvement over the best observed loss, in standardised units.

    The loss is modelled as a Gaussian process with a Matern 5/2 kernel, using the length scale with the highest
    marginal likelihood (Snoek, Larochelle and Adams, 2012).
    """
    scaled_losses = (losses - losses.mean()) / (losses.std() or 1.0)
    covariances = {
        scale: _matern_kernel(observed, observed, scale)
        + _KERNEL_JITTER * np.eye(len(observed))
        for scale in _LENGTH_SCALES
    }

    def neg_log_likelihood(scale: float) -> float:
        return (
            scaled_losses @ np.linalg.solve(covariances[scale], scaled_losses)
            + np.linalg.slogdet(covariances[scale])[1]
        )

    scale = min(covariances, key=neg_log_likelihood)
    cross_covariance = _matern_kernel(observed, candidates, scale)
    weights = np.linalg.solve(covariances[scale], cross_covariance)
    posterior_std = np.sqrt(
        np.maximum(1 - (cross_covariance * weights).sum(axis=0), _KERNEL_JITTER**2)
    )
    z = (scaled_losses.min() - scaled_losses @ weights) / posterior_std
    cdf = 0.5 * np.vectorize(math.erfc)(-z / math.sqrt(2))
    return posterior_std * (z * cdf + np.exp(-(z**2) / 2) / math.sqrt(2 * math.pi))


def bayesian_search(
    loss_fn: Callable[[dict], float],
    bounds: Bounds,
    guided_trials: int,
    seed: int,
    random_trials: int = 2,
) -> list[Trial]:
    """Run random trials, then guided trials that each pick the candidate with the highest expected improvement.

    The random trials use Latin hypercube sampling: each draws every parameter from a different stratum of its range.
    """
    rng = np.random.default_rng(seed)
    low, high = np.array(list(bounds.values()), dtype=float).T
    integer_mask = np.array(
        [
            isinstance(lower, int) and isinstance(upper, int)
            for lower, upper in bounds.values()
        ]
    )
    width = np.where(high > low, high - low, 1.0)
    strata = np.column_stack([rng.permutation(random_trials) for _ in bounds])
    trials: list[Trial] = []
    for trial_index in range(random_trials + guided_trials):
        is_guided = trial_index >= random_trials
        unit_samples = rng.random((_NUM_CANDIDATES if is_guided else 1, len(bounds)))
        candidates = low + (high - low) * (
            unit_samples
            if is_guided
            else (strata[trial_index] + unit_samples) / random_trials
        )
        candidates = np.where(integer_mask, np.trunc(candidates), candidates)
        best_index = 0
        if is_guided:
            observed = np.array([list(trial.settings.values()) for trial in trials])
            losses = np.array([trial.loss for trial in trials])
            best_index = expected_improvement(
                observed / width, losses, candidates / width
            ).argmax()
        values = (
            int(x) if is_integer else float(x)
            for x, is_integer in zip(candidates[best_index], integer_mask, strict=True)
        )
        params = dict(zip(bounds, values, strict=True))
        trials.append(Trial(is_guided, params, loss_fn(params)))
    return trials
