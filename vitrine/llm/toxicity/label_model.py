"""A generative label model that combines labeling function (LF) votes into a toxicity probability.

Given the latent label, each LF depends on at most one other. The dependency tree maximises
conditional mutual information (Chow and Liu, 1968), so correlated LFs aren't double-counted.
Expectation maximisation fits the tree and its probabilities from counts of distinct vote patterns.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np

ITERATIONS = 30
SMOOTHING = 0.1
# Weaker correlations are ignored; otherwise the tree would absorb agreement caused by the label.
MIN_CORRELATION = 0.3


@dataclass(frozen=True)
class LabelModel:
    """A fitted label model.

    `rates[label, LF, parent's vote, own vote]` holds conditional probabilities. `accuracies` gives
    how often each LF is correct when it votes, and `correlations` its correlation with its parent
    conditional on the label.
    """

    prior: np.ndarray
    parents: np.ndarray
    rates: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    @classmethod
    def fit(
        cls,
        ballots: np.ndarray,
        counts: np.ndarray,
        labels: np.ndarray,
        says_toxic: Sequence[bool],
    ) -> Self:
        """Fit on distinct vote patterns (boolean rows of `ballots`) and their document `counts`.

        `labels` is 0 or 1 where those documents' label is known, and NaN elsewhere. It may be all
        NaN, since the fit is initialised from the majority vote.
        """
        margin = ballots @ np.where(says_toxic, 1, -1)
        p_toxic = 1 / (1 + np.exp(-4.0 * margin))
        for _ in range(ITERATIONS):
            p_toxic = np.where(np.isnan(labels), p_toxic, labels)
            model = cls._maximise(
                ballots, counts * np.array([1 - p_toxic, p_toxic]), says_toxic
            )
            p_toxic = model.posterior(ballots)
        return model

    def posterior(self, ballots: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the label 'toxic' for each row of votes."""
        votes = ballots.astype(int)
        likelihoods = self.rates[
            :, np.arange(len(self.parents)), votes[:, self.parents], votes
        ]
        log_clean, log_toxic = np.log(self.prior)[:, None] + np.log(likelihoods).sum(
            axis=2
        )
        return np.exp(log_toxic - np.logaddexp(log_clean, log_toxic))

    @classmethod
    def _maximise(
        cls, ballots: np.ndarray, weights: np.ndarray, says_toxic: Sequence[bool]
    ) -> Self:
        """Run the M-step. `weights[label]` is the expected document count per vote pattern."""
        lf_ids = np.arange(ballots.shape[1])
        states = np.stack([~ballots, ballots], axis=2).astype(float)
        joint = (
            np.einsum("yn,nia,njb->yijab", weights, states, states, optimize=True)
            + SMOOTHING
        )
        marginal_i = joint.sum(axis=4, keepdims=True)
        marginal_j = joint.sum(axis=3, keepdims=True)
        independent = marginal_i * marginal_j / marginal_i.sum(axis=3, keepdims=True)
        parents = _maximum_spanning_tree(
            (joint * np.log(joint / independent)).sum(axis=(0, 3, 4))
        )

        tables = joint[:, parents, lf_ids]
        expected = independent[:, parents, lf_ids]
        scale = np.sqrt(expected[..., 0, 0] * expected[..., 1, 1]).sum(axis=0)
        correlations = (
            (tables - expected)[..., 1, 1].sum(axis=0) / scale * (parents != lf_ids)
        )
        tables = np.where(
            abs(correlations)[:, None, None] >= MIN_CORRELATION, tables, expected
        )
        vote_counts = weights @ ballots + SMOOTHING
        return cls(
            prior=(weights.sum(axis=1) + 1) / (weights.sum() + 2),
            parents=parents,
            rates=tables / tables.sum(axis=3, keepdims=True),
            accuracies=vote_counts[np.array(says_toxic, int), lf_ids]
            / vote_counts.sum(axis=0),
            correlations=correlations,
        )


def _maximum_spanning_tree(weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in a maximum spanning tree. The root, node 0, is its own parent."""
    parents = np.zeros(len(weights), int)
    in_tree = np.arange(len(weights)) == 0
    while not in_tree.all():
        cut_weights = np.where(in_tree[:, None] & ~in_tree, weights, -np.inf)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[child], in_tree[child] = parent, True
    return parents
