"""Linear models solved from moments that Spark aggregates in a single pass.

That pass is shared by all folds and penalties. The solvers tolerate constant and duplicate features.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import ClassVar

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import aggregate, lit, zeroifnull, zip_with

from patronage.models.training import VALUES, ModelSet, FoldSplit, TrainingSet
from patronage.operators.columns import constant_array
from patronage.operators.moments import Moments

# Components with an eigenvalue below this fraction of the largest are rounding noise and get zero weight.
_RANK_TOLERANCE = 1e-12


@dataclass(frozen=True)
class LinearModel:
    """A fitted linear model. Bayesian ridge also records its estimated noise and weight precisions."""

    reads: ClassVar[str] = VALUES

    weights: list[float]
    intercept: float
    noise_precision: float | None = None
    weight_precision: float | None = None

    @classmethod
    def through_means(
        cls, moments: Moments, weights: np.ndarray, *precisions: float
    ) -> LinearModel:
        """Build a model from ``weights``, with the intercept set so that the feature means predict the mean label."""
        intercept = moments.mean[-1] - moments.mean[:-1] @ weights
        return cls(weights.tolist(), float(intercept), *map(float, precisions))

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        weights = constant_array(self.weights, "double")
        terms = zip_with(VALUES, weights, lambda x, weight: zeroifnull(x) * weight)
        return df.withColumn(
            output_col,
            aggregate(terms, lit(self.intercept), lambda acc, term: acc + term),
        )

    def squared_error(self, moments: Moments) -> float:
        """Return the sum of squared errors over the rows summarised by ``moments``."""
        residual_coefs = np.append(self.weights, -1.0)
        bias = moments.mean @ residual_coefs + self.intercept
        return float(
            max(residual_coefs @ moments.scatter @ residual_coefs, 0.0)
            + moments.count * bias**2
        )

    def save(self, path: str) -> dict:
        return {"kind": "linear", **asdict(self)}


class LinearLearner(ABC):
    """Base class for learners that only need the moments of the features and the label."""

    @abstractmethod
    def solve(self, moments: Moments) -> LinearModel:
        """Fit a model to the rows summarised by ``moments``."""

    def fit(
        self, training_set: TrainingSet, splits: Sequence[FoldSplit | None]
    ) -> list[LinearModel]:
        return [self.solve(training_set.moments(split)) for split in splits]


@dataclass(frozen=True)
class MeanRegressor(LinearLearner):
    """Predicts the mean label for every row."""

    def solve(self, moments: Moments) -> LinearModel:
        return LinearModel.through_means(moments, np.zeros(len(moments.mean) - 1))


@dataclass(frozen=True)
class LeastSquares(LinearLearner):
    """Minimises the mean squared error plus ``penalty`` times the squared weights of standardised features.

    The intercept is not penalised. If the solution is not unique, the one with the minimum-norm standardised
    weights is used.
    """

    penalty: float = 0.0

    def solve(self, moments: Moments) -> LinearModel:
        weights = np.zeros(len(moments.mean) - 1)
        non_constant = np.flatnonzero(moments.varies[:-1])
        if non_constant.size:
            norms = np.sqrt(np.diag(moments.scatter)[non_constant])
            eigvals, eigvecs = np.linalg.eigh(
                moments.scatter[np.ix_(non_constant, non_constant)]
                / np.outer(norms, norms)
            )
            rank_mask = eigvals > _RANK_TOLERANCE * eigvals[-1]
            projections = eigvecs[:, rank_mask].T @ (
                moments.scatter[non_constant, -1] / norms
            )
            weights[non_constant] = (
                eigvecs[:, rank_mask]
                @ (projections / (eigvals[rank_mask] + self.penalty))
                / norms
            )
        return LinearModel.through_means(moments, weights)


@dataclass(frozen=True)
class BayesianRidge(LinearLearner):
    """Ridge regression that estimates its penalty by maximising the evidence (MacKay, 1992).

    ``prior`` is the shape and rate of the gamma priors on both precisions.
    """

    max_iterations: int = 300
    tolerance: float = 1e-3
    prior: float = 1e-6

    def solve(self, moments: Moments) -> LinearModel:
        gram = moments.scatter[:-1, :-1]
        xty = moments.scatter[:-1, -1]
        label_scatter = moments.scatter[-1, -1]
        if label_scatter <= 0:
            return MeanRegressor().solve(moments)

        def invert_penalised_gram(penalty: float) -> np.ndarray:
            # Features range from ratios to epoch seconds; scaling to a unit diagonal keeps the small ones accurate.
            penalised_gram = gram + penalty * np.eye(len(gram))
            norms = np.sqrt(np.diag(penalised_gram))
            scale = np.outer(norms, norms)
            return np.linalg.pinv(penalised_gram / scale, hermitian=True) / scale

        noise_precision = moments.count / label_scatter
        weight_precision = 1.0
        prev_weights = None
        for _ in range(self.max_iterations):
            gram_inv = invert_penalised_gram(weight_precision / noise_precision)
            weights = gram_inv @ xty
            effective_dof = np.trace(gram_inv @ gram)
            sse = max(label_scatter - 2 * weights @ xty + weights @ gram @ weights, 0.0)
            weight_precision = (effective_dof + 2 * self.prior) / (
                weights @ weights + 2 * self.prior
            )
            noise_precision = (moments.count - effective_dof + 2 * self.prior) / (
                sse + 2 * self.prior
            )
            if (
                prev_weights is not None
                and np.abs(weights - prev_weights).sum() < self.tolerance
            ):
                break
            prev_weights = weights
        return LinearModel.through_means(
            moments,
            invert_penalised_gram(weight_precision / noise_precision) @ xty,
            noise_precision,
            weight_precision,
        )


def out_of_fold_rmse(training_set: TrainingSet, models: ModelSet) -> float | None:
    """Compute the pooled out-of-fold RMSE of linear models from cached moments, without rescanning the data."""
    folds = [
        (model, training_set.moments(split, left_out=True))
        for split, model in models.members
    ]
    row_count = sum(moments.count for _, moments in folds)
    return (
        math.sqrt(
            sum(model.squared_error(moments) for model, moments in folds) / row_count
        )
        if row_count
        else None
    )
