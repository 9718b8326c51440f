"""Estimate labeller accuracies without ground truth, using expectation-maximisation (EM).

Each labeller votes good (1) or bad (-1), or abstains (0). Following Dawid and Skene (1979), votes
are conditionally independent given the true class. Accuracy is estimated per class because good
text passes nearly every heuristic, while bad text fails only those that target its defect.
"""

from typing import NamedTuple

import numpy as np

from ratebook.llm.logistic import sigmoid

# Prior accuracies and their pseudo-count. They initialise the model and keep the estimates for
# labellers that rarely vote close to the prior.
_PRIOR_ON_GOOD = 0.99
_PRIOR_ON_BAD = 0.4
_PRIOR_VOTES = 8


class LabelModel(NamedTuple):
    """The prior probability of a good document and each labeller's per-class accuracy."""

    good_share: float
    on_good: np.ndarray
    on_bad: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the good class for each row of votes."""
        good_evidence = (votes > 0) @ np.log(self.on_good / (1 - self.on_bad))
        bad_evidence = (votes < 0) @ np.log(self.on_bad / (1 - self.on_good))
        return sigmoid(
            np.log(self.good_share / (1 - self.good_share))
            + good_evidence
            - bad_evidence
        )


def fit_label_model(
    patterns: np.ndarray, counts: np.ndarray, max_steps: int = 500
) -> LabelModel:
    """Fit a label model to distinct vote `patterns`, weighted by their `counts`."""

    def estimate_accuracy(
        class_counts: np.ndarray, correct_vote: int, prior: float
    ) -> np.ndarray:
        n_correct = class_counts @ (patterns == correct_vote)
        n_votes = class_counts @ (patterns != 0)
        return (n_correct + prior * _PRIOR_VOTES) / (n_votes + _PRIOR_VOTES)

    n_good = n_bad = np.zeros(len(counts))
    for _ in range(max_steps):
        model = LabelModel(
            (n_good.sum() + 1) / (n_good.sum() + n_bad.sum() + 2),
            estimate_accuracy(n_good, 1, _PRIOR_ON_GOOD),
            estimate_accuracy(n_bad, -1, _PRIOR_ON_BAD),
        )
        prev_n_good = n_good
        n_good = counts * model.posterior(patterns)
        n_bad = counts - n_good
        if np.allclose(n_good, prev_n_good, rtol=1e-9):
            break
    return model
