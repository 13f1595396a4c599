"""A generative label model for noisy, correlated labelling functions (LFs) and a latent class.

Given the class, each LF depends on at most one other. The dependency tree is chosen to explain the
most correlation (Chow and Liu, 1968), so redundant LFs are not double-counted. The tree and vote
rates are learned by expectation maximisation from labelled or unlabelled votes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from shopsignals.llm.training import sigmoid

# Pseudocount per cell. Where no labels constrain the model, it drifts by about this per iteration.
_SMOOTHING = 0.01


@dataclass(frozen=True)
class LabelModel:
    """``rates[c, v, p]`` is the vote rate of LF ``v`` given class ``c`` and parent vote ``p``.

    ``accuracies`` holds the probability of class 1 given each LF's vote, and ``correlations`` holds
    the pairwise within-class correlations. The first LF is the root and has no parent.
    """

    prior: float
    parents: np.ndarray
    rates: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of class 1 for each row of votes (1 = vote, 0 = abstain)."""
        log_odds = np.full(len(votes), np.log(self.prior / (1 - self.prior)))
        for lf, parent in enumerate(self.parents):
            rates = self.rates[:, lf, votes[:, parent]]
            likelihoods = np.where(votes[:, lf], rates, 1 - rates)
            log_odds += np.log(likelihoods[1] / likelihoods[0])
        return sigmoid(log_odds)


def fit_label_model(
    votes: np.ndarray,
    counts: np.ndarray,
    labels: np.ndarray,
    initial_posteriors: np.ndarray,
    iterations: int = 20,
) -> LabelModel:
    """Fit the model to rows of ``votes`` weighted by ``counts``; missing labels are NaN.

    Labelled rows, however few, are upweighted to at least four times the total unlabelled weight.
    Otherwise the classes would drift away from the labels to fit the rarest vote patterns.
    """
    is_labelled = ~np.isnan(labels)
    label_weight = max(
        1.0, 4 * counts[~is_labelled].sum() / max(counts[is_labelled].sum(), 1)
    )
    counts = np.where(is_labelled, label_weight * counts, counts)
    posteriors = initial_posteriors
    for _ in range(iterations):
        model = _maximisation_step(
            votes, counts, np.where(is_labelled, labels, posteriors)
        )
        posteriors = model.posterior(votes)
    return model


def _maximisation_step(
    votes: np.ndarray, counts: np.ndarray, posteriors: np.ndarray
) -> LabelModel:
    lf_indices = np.arange(votes.shape[1])
    prior = (counts @ posteriors + 0.5) / (counts.sum() + 1)
    outcomes = np.hstack([1 - votes, votes])
    # joint[class, a, i, b, j] counts the rows where LF i outputs a and LF j outputs b. Smoothing in
    # proportion to the class priors keeps a low-coverage LF from favouring either class.
    joint = np.array(
        [
            (outcomes.T * (counts * posterior)) @ outcomes + _SMOOTHING * class_prior
            for posterior, class_prior in (
                (1 - posteriors, 1 - prior),
                (posteriors, prior),
            )
        ]
    ).reshape(2, 2, len(lf_indices), 2, len(lf_indices))

    pair_probs = joint / joint.sum(axis=(1, 3), keepdims=True)
    independent = pair_probs.sum(axis=1, keepdims=True) * pair_probs.sum(
        axis=3, keepdims=True
    )
    parents = _maximum_spanning_tree(
        (joint * np.log(pair_probs / independent)).sum(axis=(0, 1, 3))
    )

    vote_counts = joint[:, 1].sum(axis=2)[:, :, 0]
    conditional_rates = (joint[:, 1] / joint.sum(axis=1)).transpose(0, 1, 3, 2)
    rates = conditional_rates[:, lf_indices, parents]
    rates[:, 0] = pair_probs[:, 1, 0, :, 0].sum(axis=1, keepdims=True)

    weights = np.array([1 - prior, prior])
    covariances = np.tensordot(weights, (pair_probs - independent)[:, 1, :, 1], 1)
    variances = np.tensordot(weights, independent[:, 1, :, 0], 1).diagonal()
    correlations = covariances / np.sqrt(np.outer(variances, variances))
    return LabelModel(
        prior, parents, rates, vote_counts[1] / vote_counts.sum(axis=0), correlations
    )


def _maximum_spanning_tree(weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in the maximum spanning tree rooted at 0 (Prim's algorithm)."""
    parents = np.zeros(len(weights), int)
    visited = np.arange(len(weights)) == 0
    while not visited.all():
        cut_weights = np.where(visited[:, None] & ~visited, weights, -np.inf)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[child], visited[child] = parent, True
    return parents
