"""A generative model of noisy labeling functions (LFs), after Ratner et al., 2016.

Given the latent class, the votes follow a forest in which each LF depends on at most one
other. Expectation maximisation alternates between the class posterior and the maximum
likelihood forest (Chow and Liu, 1968), so correlated LFs are not double-counted. Fitting
needs no ground truth, only the count of each vote pattern, regardless of corpus size.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from hearthbook.llm.logistic import sigmoid

UNKNOWN = -1

_ITERATIONS = 200
_SMOOTHING = 0.1
# Weaker correlations are attributed to the class; otherwise the forest would absorb its signal.
_MIN_CORRELATION = 0.3


@dataclass(frozen=True)
class LabelModel:
    """The parameters of a fitted label model.

    ``rates[c, j, v]`` is the probability that LF ``j`` fires in class ``c`` when its parent's
    vote is ``v``. A root LF is its own parent. ``accuracies`` holds each LF's accuracy when it
    fires, and ``correlations`` holds the pairwise within-class correlations of the LFs.
    """

    prior: float
    parents: np.ndarray
    rates: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of class 1 for each row of votes (1 = fired, 0 = abstained)."""
        lf_ids = np.arange(votes.shape[1])
        rates = self.rates[:, lf_ids, votes[:, self.parents] * (self.parents != lf_ids)]
        log_likelihoods = np.log(np.where(votes, rates, 1 - rates)).sum(axis=2)
        return sigmoid(
            np.log(self.prior / (1 - self.prior))
            + log_likelihoods[1]
            - log_likelihoods[0]
        )


def fit_label_model(
    votes: np.ndarray,
    counts: np.ndarray,
    classes: np.ndarray,
    labels: np.ndarray | None = None,
) -> LabelModel:
    """Fit the model to rows of ``votes`` that occur ``counts`` times.

    ``classes`` is the class that each LF votes for. EM starts from a majority vote in which
    highly correlated LFs share one vote. ``labels`` optionally fixes the class of some rows,
    and is ``UNKNOWN`` for the others.
    """
    labels = np.full(len(votes), UNKNOWN) if labels is None else labels
    correlations = _estimate_parameters(
        votes, np.stack([counts, counts]) / 2, classes
    ).correlations
    vote_weights = (2 * classes - 1) / np.maximum((correlations**2).sum(axis=1), 1)
    posterior = sigmoid(
        4 * (votes @ vote_weights) / np.abs(vote_weights).min(initial=1) - 2
    )
    for iteration in range(_ITERATIONS):
        posterior = np.where(labels == UNKNOWN, posterior, labels)
        weights = np.stack([counts * (1 - posterior), counts * posterior])
        model = _estimate_parameters(votes, weights, classes)
        posterior, previous = model.posterior(votes), posterior
        if iteration and np.allclose(
            posterior[labels == UNKNOWN], previous[labels == UNKNOWN]
        ):
            break
    return model


def _estimate_parameters(
    votes: np.ndarray, weights: np.ndarray, classes: np.ndarray
) -> LabelModel:
    one_hot = np.stack([1 - votes, votes]).astype(np.float64)
    # joint[c, a, b, i, j]: weighted count of class c rows where LF i votes a and LF j votes b.
    joint = (
        np.einsum("cn,ani,bnj->cabij", weights, one_hot, one_hot, optimize=True)
        + _SMOOTHING
    )
    totals = joint.sum(axis=(1, 2), keepdims=True)
    marginal_i = joint.sum(axis=2, keepdims=True)
    marginal_j = joint.sum(axis=1, keepdims=True)
    gains = (joint * np.log(joint * totals / (marginal_i * marginal_j))).sum(
        axis=(0, 1, 2)
    )
    covariance = (joint - marginal_i * marginal_j / totals)[:, 1, 1].sum(axis=0)
    std = np.sqrt(np.maximum(np.diag(covariance), 1))
    correlations = covariance / np.outer(std, std)
    # Apply the Bayesian information criterion penalty for the two parameters each edge adds.
    net_gains = gains - np.log(weights.sum() + 2)
    parents = _maximum_spanning_forest(
        np.where(np.abs(correlations) >= _MIN_CORRELATION, net_gains, 0)
    )

    lf_ids = np.arange(votes.shape[1])
    fire_counts = marginal_i[:, 1, 0, lf_ids, lf_ids]
    conditional_rates = (joint[:, 1] / marginal_j[:, 0])[
        :, :, lf_ids, parents
    ].transpose(0, 2, 1)
    marginal_rates = fire_counts / totals[:, 0, 0, lf_ids, lf_ids]
    rates = np.where(
        (parents == lf_ids)[:, None], marginal_rates[:, :, None], conditional_rates
    )
    return LabelModel(
        prior=float((weights[1].sum() + _SMOOTHING) / (weights.sum() + 2 * _SMOOTHING)),
        parents=parents,
        rates=rates,
        accuracies=fire_counts[classes, lf_ids] / fire_counts.sum(axis=0),
        correlations=correlations,
    )


def _maximum_spanning_forest(gains: np.ndarray) -> np.ndarray:
    """Return each LF's parent in the maximum-gain spanning forest, using Prim's algorithm."""
    parents = np.arange(len(gains))
    best_gains = np.zeros(len(gains))
    unvisited = np.ones(len(gains), bool)
    while unvisited.any():
        node = np.flatnonzero(unvisited)[best_gains[unvisited].argmax()]
        unvisited[node] = False
        improved = unvisited & (gains[node] > best_gains)
        parents[improved], best_gains[improved] = node, gains[node, improved]
    return parents
