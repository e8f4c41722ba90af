"""A generative label model that estimates the accuracies and dependencies of noisy voters (labelling functions).

Given a document's latent class, each vote depends on at most one other voter's vote. Expectation-maximisation
estimates the probabilities, and relearns the dependencies in each iteration as the spanning forest with maximum
conditional mutual information (Chow-Liu). Two voters that always agree therefore count as one.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

_MAX_ITERATIONS = 100
_TOLERANCE = 1e-6
# Pseudocount added to each cell of each contingency table.
_SMOOTHING = 0.05
# Weaker dependencies are ignored, since they would explain away agreement that is due to the class.
_MIN_CORRELATION = 0.2


@dataclass(frozen=True)
class LabelModel:
    """A fitted model with conditional probabilities ``chances[voter, class, parent's vote, vote]``.

    ``parents`` is -1 for a voter with no parent. ``accuracies`` holds the fraction of each voter's votes that are
    correct, and ``correlations`` holds the pairwise within-class correlations between voters.
    """

    prior: float
    parents: np.ndarray
    chances: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    @classmethod
    def fit(
        cls,
        patterns: np.ndarray,
        unlabelled_counts: np.ndarray,
        labelled_counts: np.ndarray,
        polarity: np.ndarray,
    ) -> Self:
        """Fit the model to distinct vote patterns, in which each voter either abstains or votes for its ``polarity``.

        For each pattern, ``unlabelled_counts`` holds the number of unlabelled documents and ``labelled_counts`` the
        numbers labelled class 0 and class 1. Labelled documents are optional.
        """
        margin = patterns @ np.where(polarity, 1, -1)
        posterior = (
            labelled_counts[:, 1]
            + np.where(margin > 0, 1 - 0.5 ** np.abs(margin), 0.01)
        ) / (labelled_counts.sum(axis=1) + 1)
        for _ in range(_MAX_ITERATIONS):
            weights = labelled_counts + unlabelled_counts[:, None] * np.column_stack(
                [1 - posterior, posterior]
            )
            model = cls._estimate(patterns, weights, polarity)
            previous_posterior = posterior
            posterior = model.posterior(patterns)
            if np.abs(posterior - previous_posterior).max(initial=0) < _TOLERANCE:
                break
        return model

    def posterior(self, patterns: np.ndarray) -> np.ndarray:
        """Return the posterior probability of class 1 for each vote pattern."""
        votes = patterns.astype(np.int64)
        log_likelihood_ratios = np.log(self.chances[:, 1] / self.chances[:, 0])
        log_odds = log_likelihood_ratios[
            np.arange(len(self.parents)), votes[:, self.parents], votes
        ].sum(axis=1)
        return sigmoid(log_odds + np.log(self.prior / (1 - self.prior)))

    @classmethod
    def _estimate(
        cls, patterns: np.ndarray, weights: np.ndarray, polarity: np.ndarray
    ) -> Self:
        voters = np.arange(patterns.shape[1])
        one_hot = (
            np.stack([~patterns, patterns], axis=2)
            .reshape(len(patterns), 2 * len(voters))
            .astype(float)
        )
        cooccurrences = np.array(
            [one_hot.T @ (one_hot * weight[:, None]) for weight in weights.T]
        )
        # counts[class, voter, other voter, vote, other vote]
        counts = (
            cooccurrences.reshape(2, len(voters), 2, len(voters), 2).swapaxes(2, 3)
            + _SMOOTHING
        )
        joint = counts / counts.sum(axis=(3, 4), keepdims=True)
        marginal_product = joint.sum(axis=4, keepdims=True) * joint.sum(
            axis=3, keepdims=True
        )
        priors = (weights.sum(axis=0) + _SMOOTHING) / (weights.sum() + 2 * _SMOOTHING)
        covariances = np.tensordot(priors, (joint - marginal_product)[..., 1, 1], 1)
        variances = priors @ marginal_product[:, voters, voters, 0, 1]
        correlations = covariances / np.sqrt(np.outer(variances, variances))
        # Each dependency adds two parameters, so its log-likelihood gain must exceed their BIC penalty.
        gains = (counts * np.log(joint / marginal_product)).sum(
            axis=(0, 3, 4)
        ) - np.log(max(weights.sum(), 2))
        parents = _maximum_spanning_forest(
            gains * (np.abs(correlations) >= _MIN_CORRELATION)
        )

        marginals = joint[:, voters, voters].sum(axis=3).swapaxes(0, 1)[:, :, None, :]
        conditionals = counts[:, parents, voters].swapaxes(0, 1) + marginals
        conditionals /= conditionals.sum(axis=3, keepdims=True)
        vote_probs = np.where(
            (parents >= 0)[:, None, None, None], conditionals, marginals
        )
        vote_counts = counts[:, voters, voters, 1, 1]
        return cls(
            priors[1],
            parents,
            vote_probs,
            vote_counts[polarity.astype(int), voters] / vote_counts.sum(axis=0),
            correlations,
        )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _maximum_spanning_forest(gains: np.ndarray) -> np.ndarray:
    """Return each node's parent (-1 for roots) in the maximum spanning forest of positive-gain edges."""
    parents = np.full(len(gains), -1)
    best_gains = np.zeros(len(gains))
    visited = np.zeros(len(gains), bool)
    for _ in gains:
        node = np.where(visited, -1, best_gains).argmax()
        visited[node] = True
        improved = ~visited & (gains[node] > best_gains)
        parents[improved], best_gains[improved] = node, gains[node, improved]
    return parents
