"""Estimate the accuracy of document labeling rules without ground-truth labels.

This is the two-class model of Dawid and Skene (1979). Each document is either good or bad, and each rule has a
separate accuracy for each class, conditional on not abstaining.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, exp, when

from tablewright.frames import collect_bounded
from tablewright.functions.columns import sum_columns

GOOD, ABSTAIN, BAD = 1, 0, -1

MAX_VOTE_PATTERNS = 3**12

# Priors, and their strength as a pseudo-count of documents. A rule rarely rejects a good document, but detects
# only one kind of bad document. These priors identify which class is the good one, and stabilize the estimates
# on corpora that are very small or contain no bad documents.
_PRIOR_GOOD_SHARE = 0.8
_PRIOR_ACCURACY_ON_GOOD = 0.99
_PRIOR_ACCURACY_ON_BAD = 0.3
_PRIOR_DOCUMENTS = 20


@dataclass(frozen=True)
class LabelModel:
    """The estimated fraction of good documents and each rule's per-class accuracy."""

    good_share: float
    accuracy_on_good: dict[str, float]
    accuracy_on_bad: dict[str, float]

    def posterior(self, votes: Mapping[str, Column]) -> Column:
        """Return the probability that a document is good given its votes. Abstentions are ignored."""
        log_likelihood_ratios = []
        for name, rule_vote in votes.items():
            good_accuracy = self.accuracy_on_good[name]
            bad_accuracy = self.accuracy_on_bad[name]
            good_vote_llr = math.log(good_accuracy / (1 - bad_accuracy))
            bad_vote_llr = math.log((1 - good_accuracy) / bad_accuracy)
            log_likelihood_ratios.append(
                when(rule_vote == GOOD, good_vote_llr)
                .when(rule_vote == BAD, bad_vote_llr)
                .otherwise(0.0)
            )
        log_odds = math.log(self.good_share / (1 - self.good_share)) + sum_columns(
            log_likelihood_ratios
        )
        return 1 / (1 + exp(-log_odds))


def vote(good_when: Column, bad_when: Column) -> Column:
    """Build a rule's vote column. The rule abstains when both conditions are false or null."""
    return when(bad_when, BAD).when(good_when, GOOD).otherwise(ABSTAIN)


def fit_label_model(
    df: DataFrame,
    votes: Mapping[str, Column],
    min_accuracy_on_good: float = 0.98,
    max_iterations: int = 500,
    tolerance: float = 1e-9,
) -> LabelModel:
    """Estimate the rules' accuracies from their votes on every row, using expectation-maximization (EM).

    The likelihood depends only on the frequency of each vote pattern. A single aggregation counts the patterns
    (at most ``3 ** n`` for ``n`` rules), so the iterations do not rescan the data.

    ``min_accuracy_on_good`` is a lower bound on each rule's accuracy on good documents. Without it, the best fit to a
    mostly low-quality corpus separates two kinds of bad documents. Lower it for rules that often reject good ones.
    """
    pattern_counts_df = df.groupBy(array(*votes.values()).alias("votes")).count()
    pattern_counts = sorted(
        collect_bounded(pattern_counts_df, MAX_VOTE_PATTERNS, "combinations of votes")
    )
    patterns = np.array([pattern for pattern, _ in pattern_counts]).reshape(
        len(pattern_counts), len(votes)
    )
    row_counts = np.array([count for _, count in pattern_counts], float)
    good_votes = patterns == GOOD
    bad_votes = patterns == BAD

    def estimate_rate(
        weights: np.ndarray, successes: np.ndarray, trials: np.ndarray, prior: float
    ) -> np.ndarray:
        return (weights @ successes + _PRIOR_DOCUMENTS * prior) / (
            weights @ trials + _PRIOR_DOCUMENTS
        )

    # Initialize P(good) to 1 with no BAD votes, 0.5 with one, and 0 with two or more.
    p_good = np.maximum(1 - bad_votes.sum(axis=1) / 2, 0)
    for _ in range(max_iterations):
        good_share = estimate_rate(
            row_counts, p_good, np.ones_like(p_good), _PRIOR_GOOD_SHARE
        )
        good_accuracy = estimate_rate(
            row_counts * p_good,
            good_votes,
            good_votes | bad_votes,
            _PRIOR_ACCURACY_ON_GOOD,
        )
        good_accuracy = np.maximum(good_accuracy, min_accuracy_on_good)
        bad_accuracy = estimate_rate(
            row_counts * (1 - p_good),
            bad_votes,
            good_votes | bad_votes,
            _PRIOR_ACCURACY_ON_BAD,
        )
        log_likelihood_ratios = good_votes @ np.log(
            good_accuracy / (1 - bad_accuracy)
        ) + bad_votes @ np.log((1 - good_accuracy) / bad_accuracy)
        prev_p_good = p_good
        p_good = 1 / (
            1 + (1 - good_share) / good_share * np.exp(-log_likelihood_ratios)
        )
        if np.abs(p_good - prev_p_good).max(initial=0) < tolerance:
            break
    return LabelModel(
        float(good_share),
        dict(zip(votes, good_accuracy.tolist())),
        dict(zip(votes, bad_accuracy.tolist())),
    )
