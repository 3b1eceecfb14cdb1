"""Weak supervision: learn from noisy labeling functions that may abstain, without ground truth.

Both models train on counts of distinct patterns rather than individual examples, so their size is
independent of the corpus size.
"""

from dataclasses import dataclass

import numpy as np

NO, ABSTAIN, YES = -1, 0, 1
# Pseudocounts that favour high labeling function accuracy and stabilise estimates on small corpora.
PRIOR_VOTES = 4.5
PRIOR_CORRECT_VOTES = 4.0
# Pseudocounts of negative and positive candidates for each kind.
PRIOR_CANDIDATES = np.array([7.0, 3.0])
TOLERANCE = 1e-7


@dataclass(frozen=True)
class LabelModel:
    """Class-conditional vote probabilities and class priors for each kind of candidate.

    ``votes`` is indexed by kind, labeling function, class and vote + 1. ``shares`` holds the class
    priors, indexed by kind and class.
    """

    votes: np.ndarray
    shares: np.ndarray

    def posterior(self, kinds: np.ndarray, patterns: np.ndarray) -> np.ndarray:
        """Return each candidate's positive-class probability given its kind and vote pattern."""
        likelihoods = self.votes[
            kinds[:, None], np.arange(patterns.shape[1]), :, patterns + 1
        ]
        joint = self.shares[kinds] * likelihoods.prod(axis=1)
        return joint[:, 1] / joint.sum(axis=1)

    def reliabilities(self) -> np.ndarray:
        """Return the estimated accuracy by kind and labeling function, excluding abstentions."""
        joint = self.votes * self.shares[:, None, :, None]
        correct = joint[..., 0, NO + 1] + joint[..., 1, YES + 1]
        return correct / (correct + joint[..., 0, YES + 1] + joint[..., 1, NO + 1])


def fit_label_model(
    kinds: np.ndarray, patterns: np.ndarray, counts: np.ndarray, n_kinds: int
) -> LabelModel:
    """Fit by expectation-maximisation (Dawid and Skene, 1979) until the posteriors converge.

    Labeling functions are assumed to be no worse than chance, which makes the classes identifiable.
    They are also assumed to abstain at the same rate on both classes; otherwise the model would
    treat any frequent pattern as a class.
    """
    kind_counts = np.eye(n_kinds)[kinds] * counts[:, None]
    n_votes = kind_counts.T @ (patterns != ABSTAIN)
    coverage = (n_votes + 1) / (kind_counts.sum(axis=0)[:, None] + 2)
    probs = 1 / (1 + np.exp(-2.0 * patterns.sum(axis=1) + 1))
    while True:
        correct = (patterns == YES) * probs[:, None] + (patterns == NO) * (
            1 - probs[:, None]
        )
        accuracy = (
            (kind_counts.T @ correct + PRIOR_CORRECT_VOTES) / (n_votes + PRIOR_VOTES)
        ).clip(0.5)
        pos_likelihood = np.stack(
            [coverage * (1 - accuracy), 1 - coverage, coverage * accuracy], axis=-1
        )
        class_counts = (
            kind_counts.T @ np.stack([1 - probs, probs], axis=1) + PRIOR_CANDIDATES
        )
        model = LabelModel(
            np.stack([pos_likelihood[..., ::-1], pos_likelihood], axis=2),
            class_counts / class_counts.sum(axis=1, keepdims=True),
        )
        prev_probs = probs
        probs = model.posterior(kinds, patterns)
        if np.abs(probs - prev_probs).max(initial=0) < TOLERANCE:
            return model


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, counts: np.ndarray, ridge: float = 0.1
) -> np.ndarray:
    """Fit L2-regularised logistic regression weights to soft labels using damped Newton steps."""

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        penalty = ridge * weights @ weights / 2
        return counts @ (np.logaddexp(0, logits) - targets * logits) + penalty

    weights = np.zeros(features.shape[1])
    while True:
        probs = 0.5 + 0.5 * np.tanh(features @ weights / 2)
        gradient = features.T @ (counts * (probs - targets)) + ridge * weights
        hessian = (features.T * counts * probs * (1 - probs)) @ features
        step = np.linalg.solve(hessian + ridge * np.eye(len(weights)), gradient)
        while np.abs(step).max() >= TOLERANCE and loss(weights - step) >= loss(weights):
            step /= 2
        if np.abs(step).max() < TOLERANCE:
            return weights
        weights = weights - step
