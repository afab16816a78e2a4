"""A generative model of labelling functions (voters), conditioned on a latent true label.

Given the label, each voter depends on at most one other. These dependencies form the Chow-Liu tree
of the voters' conditional mutual information, so correlated voters are not double-counted. The
model is fitted by expectation-maximization on counts of vote combinations.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from pricetrail.llm.linear import sigmoid

_NUM_ITERATIONS = 50

# Pseudo-count used to smooth each rate, and the prior firing rates for the negative and positive
# class. The prior also breaks the symmetry between the two classes.
_PRIOR_DOCUMENTS = 1.0
_PRIOR_RATES = np.array([0.001, 0.2])

# Dependencies with a weaker within-class correlation are excluded from the tree.
_MIN_CORRELATION = 0.3


@dataclass(frozen=True)
class LabelModel:
    """A fitted model. `rates[label, voter, parent_fired]` is the probability that a voter fires.

    `parents` holds each voter's parent, or -1 for a root. `accuracies` holds each voter's
    precision, and `correlations` holds pairwise voter correlations conditioned on the label.
    """

    prevalence: float
    parents: np.ndarray
    rates: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    @classmethod
    def fit(
        cls, votes: np.ndarray, counts: np.ndarray, labels: np.ndarray, num_voters: int
    ) -> LabelModel:
        """Fit to `votes` bitmasks weighted by document `counts`. Unknown `labels` are NaN."""
        fired = _unpack_votes(votes, num_voters)
        is_labelled = ~np.isnan(labels)
        posterior = 1 - 0.5 ** fired.sum(axis=1)
        # If both classes have labels, the first iteration uses only the labelled rows.
        weights = counts * is_labelled if {0, 1} <= set(labels[is_labelled]) else counts
        for _ in range(_NUM_ITERATIONS):
            soft_labels = np.where(is_labelled, labels, posterior)
            model = cls._maximize(
                fired, np.stack([1 - soft_labels, soft_labels]) * weights
            )
            posterior = model.posterior(votes)
            weights = counts
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the positive label for each vote bitmask."""
        fired = _unpack_votes(votes, len(self.parents))
        rates = self.rates[
            :, np.arange(len(self.parents)), _parent_votes(fired, self.parents)
        ]
        loglik_neg, loglik_pos = np.log(np.where(fired, rates, 1 - rates)).sum(axis=2)
        return sigmoid(
            loglik_pos - loglik_neg + np.log(self.prevalence / (1 - self.prevalence))
        )

    @classmethod
    def _maximize(cls, fired: np.ndarray, weights: np.ndarray) -> LabelModel:
        """Run the M-step, where `weights[label, row]` is the expected document count."""
        totals = weights.sum(axis=1, keepdims=True)
        fire_counts = weights @ fired
        marginal_rates = (fire_counts + _PRIOR_DOCUMENTS * _PRIOR_RATES[:, None]) / (
            totals + _PRIOR_DOCUMENTS
        )
        joint = _joint_counts(fired, weights)
        correlations = _correlations(joint)
        parents = _maximum_spanning_forest(
            _mutual_information(joint) * (np.abs(correlations) > _MIN_CORRELATION)
        )

        parent_votes = _parent_votes(fired, parents)
        pseudo_counts = _PRIOR_DOCUMENTS * marginal_rates
        rates = [
            (weights @ (fired * mask) + pseudo_counts)
            / (weights @ mask + _PRIOR_DOCUMENTS)
            for mask in (1 - parent_votes, parent_votes)
        ]
        return cls(
            prevalence=float((totals[1, 0] + 0.1) / (totals.sum() + 1)),
            parents=parents,
            rates=np.clip(np.stack(rates, axis=2), 1e-12, 1 - 1e-12),
            accuracies=(fire_counts[1] + 0.5) / (fire_counts.sum(axis=0) + 1),
            correlations=correlations,
        )


def _unpack_votes(votes: np.ndarray, num_voters: int) -> np.ndarray:
    return (votes[:, None] >> np.arange(num_voters)) & 1


def _parent_votes(fired: np.ndarray, parents: np.ndarray) -> np.ndarray:
    return fired[:, parents] * (parents >= 0)


def _joint_counts(fired: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return weighted document counts indexed by `[label, vote of i, vote of j, i, j]`."""
    indicators = (1.0 - fired, 1.0 * fired)
    return (
        np.array(
            [[[(a.T * w) @ b for b in indicators] for a in indicators] for w in weights]
        )
        + 1e-9
    )


def _correlations(joint: np.ndarray) -> np.ndarray:
    determinant = joint[:, 1, 1] * joint[:, 0, 0] - joint[:, 1, 0] * joint[:, 0, 1]
    covariance = (determinant / joint.sum(axis=(1, 2))).sum(axis=0)
    stddev = np.sqrt(np.diag(covariance) + _PRIOR_DOCUMENTS)
    return covariance / np.outer(stddev, stddev)


def _mutual_information(joint: np.ndarray) -> np.ndarray:
    marginal_product = joint.sum(axis=1, keepdims=True) * joint.sum(
        axis=2, keepdims=True
    )
    expected = marginal_product / joint.sum(axis=(1, 2), keepdims=True)
    return (joint * np.log(joint / expected)).sum(axis=(0, 1, 2))


def _maximum_spanning_forest(weights: np.ndarray) -> np.ndarray:
    """Run Prim's algorithm on the positive-weight edges and return each node's parent, or -1."""
    parents = np.full(len(weights), -1)
    best_weights = np.zeros(len(weights))
    unvisited = np.ones(len(weights), bool)
    while unvisited.any():
        node = np.argmax(np.where(unvisited, best_weights, -1))
        unvisited[node] = False
        improved = unvisited & (weights[node] > best_weights)
        parents[improved], best_weights[improved] = node, weights[node, improved]
    return parents
