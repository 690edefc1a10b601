"""Weak supervision: estimate the accuracy of labeling rules without ground-truth labels.

Rules vote ``GOOD`` or ``BAD``, or abstain. Errors are assumed independent given a row's latent class, and abstentions
carry no information (Dawid and Skene, "Maximum Likelihood Estimation of Observer Error-Rates", 1979). A single
aggregation counts the rows per vote pattern, which is sufficient for expectation-maximization. There are at most
``3 ** rules`` patterns regardless of row count, so the fit uses every row without rescanning the data.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import exp, lit

GOOD, ABSTAIN, BAD = 1, 0, -1
MAX_RULES = 12
MAX_ITERATIONS = 500
# (correct, incorrect) pseudocounts per rule. A rule rarely flags a good row and detects only some kinds of bad rows.
PRIOR_VOTES_ON_GOOD = (10.0, 0.1)
PRIOR_VOTES_ON_BAD = (1.0, 1.0)


@dataclass(frozen=True)
class LabelModel:
    """The prior probability of a good row and each rule's accuracy on good and bad rows."""

    good_share: float
    accuracy_on_good: Mapping[str, float]
    accuracy_on_bad: Mapping[str, float]

    def posterior(self, votes: Mapping[str, Column]) -> Column:
        """Return the probability that a row is good given its votes, or ``good_share`` if all rules abstain."""
        log_odds = lit(math.log(self.good_share / (1 - self.good_share)))
        for name, vote in votes.items():
            acc_good = self.accuracy_on_good[name]
            acc_bad = self.accuracy_on_bad[name]
            log_likelihood_ratios = [
                math.log((1 - acc_good) / acc_bad),
                0.0,
                math.log(acc_good / (1 - acc_bad)),
            ]
            log_odds += lit(log_likelihood_ratios)[vote - BAD]
        return 1 / (1 + exp(-log_odds))


def fit_label_model(df: DataFrame, votes: Mapping[str, Column]) -> LabelModel:
    """Estimate the rules' accuracies from their agreement across all rows. Empty input yields the priors."""
    if len(votes) > MAX_RULES:
        raise ValueError(
            f"At most {MAX_RULES} rules can vote, which bounds the table of their patterns"
        )
    pattern_counts = (
        df.groupBy(*(vote.alias(name) for name, vote in votes.items()))
        .count()
        .collect()
    )
    table = np.array(sorted(pattern_counts), float).reshape(-1, len(votes) + 1)
    good_votes = table[:, :-1] == GOOD
    bad_votes = table[:, :-1] == BAD
    counts = table[:, -1]

    # Initialize patterns with no BAD vote as good, to determine which latent class represents good rows.
    p_good = 1.0 - bad_votes.any(axis=1)
    for _ in range(MAX_ITERATIONS):
        good_prior = (counts @ p_good + 2) / (counts.sum() + 3)
        acc_good = _estimate_accuracies(
            counts * p_good, good_votes, bad_votes, PRIOR_VOTES_ON_GOOD
        )
        acc_bad = _estimate_accuracies(
            counts * (1 - p_good), bad_votes, good_votes, PRIOR_VOTES_ON_BAD
        )
        # A rule may be uninformative, but a BAD vote must never increase the probability that a row is good.
        acc_bad = np.maximum(acc_bad, 1 - acc_good)
        joint_good = good_prior * _likelihoods(acc_good, good_votes, bad_votes)
        joint_bad = (1 - good_prior) * _likelihoods(acc_bad, bad_votes, good_votes)
        prev_p_good = p_good
        p_good = joint_good / (joint_good + joint_bad)
        if np.allclose(prev_p_good, p_good, rtol=0, atol=1e-9):
            break
    return LabelModel(
        float(good_prior),
        dict(zip(votes, acc_good.tolist())),
        dict(zip(votes, acc_bad.tolist())),
    )


def _estimate_accuracies(
    weights: np.ndarray,
    correct: np.ndarray,
    incorrect: np.ndarray,
    prior: tuple[float, float],
) -> np.ndarray:
    hits = weights @ correct + prior[0]
    misses = weights @ incorrect + prior[1]
    return hits / (hits + misses)


def _likelihoods(
    accuracies: np.ndarray, correct: np.ndarray, incorrect: np.ndarray
) -> np.ndarray:
    return np.exp(correct @ np.log(accuracies) + incorrect @ np.log1p(-accuracies))
