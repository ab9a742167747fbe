"""A linear-chain conditional random field (CRF) with binary labels."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_CONVERGENCE_TOLERANCE = 0.01


class LabelledSequence(NamedTuple):
    """A non-empty training sequence with a feature row, an incoming edge type and a label for each item."""

    features: np.ndarray
    edges: np.ndarray
    labels: np.ndarray


@dataclass(frozen=True)
class LinearChainCrf:
    """A CRF that scores label 1 as ``features @ weights`` and edges as ``transitions[edge_type, previous, next]``."""

    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, features: np.ndarray, edge_types: Sequence[int]) -> list[bool]:
        """Return the highest-scoring label sequence using the Viterbi algorithm. Ties resolve to label 0."""
        if not len(features):
            return []
        emissions = (features @ self.weights).tolist()
        transitions = self.transitions.tolist()
        best_0 = 0.0
        best_1 = emissions[0]
        backpointers = []
        for emission, edge_type in zip(emissions[1:], edge_types[1:]):
            (t00, t01), (t10, t11) = transitions[edge_type]
            backpointers.append(
                (best_1 + t10 > best_0 + t00, best_1 + t11 > best_0 + t01)
            )
            best_0, best_1 = (
                max(best_0 + t00, best_1 + t10),
                max(best_0 + t01, best_1 + t11) + emission,
            )
        labels = [best_1 > best_0]
        for backpointer in reversed(backpointers):
            labels.append(backpointer[labels[-1]])
        return labels[::-1]


class CrfLogLikelihood:
    """The log-likelihood of labelled sequences, with the forward-backward algorithm vectorized across sequences."""

    def __init__(self, sequences: Sequence[LabelledSequence]):
        features, self._edges, labels = (
            np.concatenate(field) for field in zip(*sequences)
        )
        self._features = features.astype(np.float64)
        self._labels = labels.astype(np.int64)
        lengths = np.array([len(sequence.labels) for sequence in sequences])
        self._starts = starts = np.cumsum(lengths) - lengths
        self._steps = [
            starts[lengths > step] + step for step in range(1, lengths.max())
        ]
        self._later = np.setdiff1d(np.arange(len(labels)), starts)

    def at(self, model: LinearChainCrf) -> tuple[float, np.ndarray]:
        """Return the log-likelihood and its gradient: observed minus expected counts for weights, then transitions."""
        emissions = np.column_stack(
            [np.zeros(len(self._labels)), self._features @ model.weights]
        )
        potentials = model.transitions[self._edges] + emissions[:, None, :]
        forward = emissions.copy()
        backward = np.zeros_like(emissions)
        for indices in self._steps:
            path_scores = forward[indices - 1, :, None] + potentials[indices]
            forward[indices] = np.logaddexp(path_scores[:, 0], path_scores[:, 1])
        for indices in reversed(self._steps):
            path_scores = potentials[indices] + backward[indices, None, :]
            backward[indices - 1] = np.logaddexp(
                path_scores[:, :, 0], path_scores[:, :, 1]
            )

        edge_idx = self._later
        log_beliefs = forward + backward
        log_z = np.logaddexp(log_beliefs[:, 0], log_beliefs[:, 1])
        edge_grads = -np.exp(
            forward[edge_idx - 1, :, None]
            + potentials[edge_idx]
            + (backward - log_z[:, None])[edge_idx, None, :]
        )
        gold_pairs = self._labels[edge_idx - 1], self._labels[edge_idx]
        edge_grads[(np.arange(len(edge_idx)), *gold_pairs)] += 1
        transition_grads = [
            edge_grads[self._edges[edge_idx] == edge_type].sum(axis=0)
            for edge_type in range(len(model.transitions))
        ]
        weight_grads = (
            self._labels - np.exp(log_beliefs[:, 1] - log_z)
        ) @ self._features
        gold_score = (
            emissions[self._starts, self._labels[self._starts]].sum()
            + potentials[(edge_idx, *gold_pairs)].sum()
        )
        return gold_score - log_z[self._starts].sum(), np.concatenate(
            [weight_grads, *transition_grads], axis=None
        )


def fit_crf(
    sequences: Sequence[LabelledSequence],
    num_edge_types: int,
    l2_penalty: float = 1.0,
    max_iter: int = 200,
) -> LinearChainCrf:
    """Fit a CRF by maximizing the L2-regularized conditional log-likelihood with BFGS and backtracking line search."""
    likelihood = CrfLogLikelihood(sequences)
    num_features = sequences[0].features.shape[1]

    def to_model(params: np.ndarray) -> LinearChainCrf:
        return LinearChainCrf(
            params[:num_features], params[num_features:].reshape(num_edge_types, 2, 2)
        )

    def loss_and_grad(params: np.ndarray) -> tuple[float, np.ndarray]:
        log_likelihood, grad = likelihood.at(to_model(params))
        return (
            l2_penalty * (params @ params) / 2 - log_likelihood,
            l2_penalty * params - grad,
        )

    params, identity = np.zeros(num_features + 4 * num_edge_types), np.eye(
        num_features + 4 * num_edge_types
    )
    (loss, grad), inverse_hessian = loss_and_grad(params), identity / np.sqrt(
        len(sequences)
    )
    for _ in range(max_iter):
        step = -inverse_hessian @ grad
        if -(step @ grad) < _CONVERGENCE_TOLERANCE:
            break
        while (trial := loss_and_grad(params + step))[0] > loss + 1e-4 * (step @ grad):
            step /= 3
        grad_delta = trial[1] - grad
        update = identity - np.outer(step, grad_delta) / (step @ grad_delta)
        inverse_hessian = update @ inverse_hessian @ update.T + np.outer(step, step) / (
            step @ grad_delta
        )
        params, (loss, grad) = params + step, trial
    return to_model(params)
