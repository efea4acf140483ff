"""A generative model of noisy, correlated labelling functions (LFs) given a latent label.

Based on Ratner et al., "Data Programming" (2016). Given the label, each LF may depend on one other
LF, so that correlated LFs are not double-counted. Accuracies and dependencies are estimated from
vote pattern counts.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# Prior accuracy of each LF, weighted as a pseudo-count of one document.
_PRIOR_ACCURACY = 0.8
_CLASS_PRIORS = np.array([0.9, 0.1])
_MAX_ITERATIONS = 100


@dataclass(frozen=True)
class LabelModel:
    """Fitted label model parameters.

    Attributes:
        shares: Class priors of the negative and positive labels.
        parents: Index of the LF that each LF depends on, or -1 if there is none.
        speaks: Probability that an LF votes, indexed by label, LF and whether its parent voted.
        accuracies: Accuracy of each LF when it does not abstain.
        correlations: Pairwise LF correlations, conditional on the label.
    """

    shares: np.ndarray
    parents: np.ndarray
    speaks: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    def log_joint(self, votes: np.ndarray) -> np.ndarray:
        """Return the joint log probability of each label and row of votes, indexed by label."""
        parent_votes = _get_parent_votes(votes, self.parents).astype(int)
        vote_probs = self.speaks[:, np.arange(votes.shape[1]), parent_votes]
        return (
            np.log(np.where(votes, vote_probs, 1 - vote_probs)).sum(2)
            + np.log(self.shares)[:, None]
        )

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of the positive label for each row of votes."""
        log_negative, log_positive = self.log_joint(votes)
        return sigmoid(log_positive - log_negative)


class VoteCounts(NamedTuple):
    """Vote patterns (``votes``) with their ``counts`` and ``known`` labels (NaN if unlabelled)."""

    votes: np.ndarray
    counts: np.ndarray
    known: np.ndarray

    def weights(self, posteriors: np.ndarray) -> np.ndarray:
        """Return each row's expected count per label. Known labels override ``posteriors``."""
        positive_probs = np.where(np.isnan(self.known), posteriors, self.known)
        return self.counts * np.stack([1 - positive_probs, positive_probs])

    def log_likelihood(self, model: LabelModel) -> float:
        """Return the log likelihood of the votes and known labels under ``model``."""
        log_negative, log_positive = model.log_joint(self.votes)
        log_marginal = np.logaddexp(log_negative, log_positive)
        log_labelled = np.where(self.known == 1, log_positive, log_negative)
        return self.counts @ np.where(np.isnan(self.known), log_marginal, log_labelled)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return (1 + np.tanh(log_odds / 2)) / 2


def fit_label_model(vote_counts: VoteCounts, is_positive_lf: np.ndarray) -> LabelModel:
    """Fit a label model by starting from independent LFs and greedily adding dependencies.

    A dependency is kept if its log likelihood gain covers the Bayesian information criterion (BIC)
    penalty. Known labels are optional.
    """
    model = _run_em(vote_counts, is_positive_lf, np.full(len(is_positive_lf), -1))
    bic_penalty = np.log(vote_counts.counts.sum() + 2)
    while True:
        # The model may have mistaken correlated LFs for the label, so also search for
        # dependencies without conditioning on it.
        weightings = (
            vote_counts.weights(model.posterior(vote_counts.votes)),
            vote_counts.counts[None] * 1.0,
        )
        proposals = [
            _add_best_edge(model.parents, vote_counts.votes, weights)
            for weights in weightings
        ]
        candidates = [
            _run_em(vote_counts, is_positive_lf, parents) for parents in proposals
        ]
        best = max(candidates, key=vote_counts.log_likelihood)
        if (
            vote_counts.log_likelihood(best)
            < vote_counts.log_likelihood(model) + bic_penalty
        ):
            return model
        model = best


def _run_em(
    vote_counts: VoteCounts, is_positive_lf: np.ndarray, parents: np.ndarray
) -> LabelModel:
    posteriors = vote_counts.votes @ np.where(is_positive_lf, 1, -1) > 0
    for _ in range(_MAX_ITERATIONS):
        model = _maximisation_step(
            vote_counts.votes, vote_counts.weights(posteriors), parents, is_positive_lf
        )
        previous = posteriors
        posteriors = model.posterior(vote_counts.votes)
        if np.allclose(previous, posteriors, atol=1e-4):
            break
    return model


def _get_parent_votes(votes: np.ndarray, parents: np.ndarray) -> np.ndarray:
    return votes[:, parents] & (parents >= 0)


def _maximisation_step(
    votes: np.ndarray,
    weights: np.ndarray,
    parents: np.ndarray,
    is_positive_lf: np.ndarray,
) -> LabelModel:
    """Estimate the model parameters from each row's expected counts, ``weights[label]``."""
    matches_label = np.stack([~is_positive_lf, is_positive_lf])
    prior = np.where(matches_label, _PRIOR_ACCURACY, 1 - _PRIOR_ACCURACY)
    class_totals = weights.sum(axis=1)
    vote_totals = weights @ votes + prior
    vote_probs = vote_totals / (class_totals[:, None] + 1)
    parent_votes = _get_parent_votes(votes, parents)
    conditional_probs = [
        (weights @ (votes & mask) + vote_probs) / (weights @ mask + 1)
        for mask in (~parent_votes, parent_votes)
    ]
    centred = [votes - probs for probs in vote_probs]
    covariances = sum((x.T * w) @ x for x, w in zip(centred, weights, strict=True))
    scales = np.sqrt(np.diag(covariances) + 1)
    return LabelModel(
        shares=(class_totals + _CLASS_PRIORS) / (class_totals.sum() + 1),
        parents=parents,
        speaks=np.clip(np.stack(conditional_probs, axis=2), 1e-12, 1 - 1e-12),
        accuracies=(vote_totals * matches_label).sum(axis=0) / vote_totals.sum(axis=0),
        correlations=covariances / np.outer(scales, scales),
    )


def _add_best_edge(
    parents: np.ndarray, votes: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Connect the two LFs in different trees that have the highest mutual information.

    Mutual information is computed separately for each row of ``weights`` and summed.
    """
    mutual_info = np.zeros((len(parents), len(parents)))
    for class_weights in weights:
        for left in (votes, ~votes):
            for right in (votes, ~votes):
                observed = (left.T * class_weights) @ right
                expected = np.outer(class_weights @ left, class_weights @ right) / max(
                    class_weights.sum(), 1e-12
                )
                mutual_info += observed * np.log(
                    (observed + 1e-12) / (expected + 1e-12)
                )
    roots = np.arange(len(parents))
    for _ in parents:
        roots = np.where(parents[roots] >= 0, parents[roots], roots)
    mutual_info[roots[:, None] == roots] = 0
    parent, child = np.unravel_index(mutual_info.argmax(), mutual_info.shape)
    new_parents = parents.copy()
    # Re-root the child's tree at the child by reversing the edges on its path to the old root.
    while mutual_info.max() > 0 and child >= 0:
        new_parents[child] = parent
        parent, child = child, parents[child]
    return new_parents
