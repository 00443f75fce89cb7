"""Quality filtering by weak supervision: rules vote, and their accuracy is learned without labels.

Each rule labels a document good or bad, or abstains. Spark counts each vote pattern across the
corpus, and expectation-maximisation on these counts estimates each rule's vote distribution for
good and bad documents (Dawid and Skene, 1979). Documents are filtered on their posterior
probability of being good, so failing a single unreliable rule does not reject a document.

Edge cases: null or empty text has all-zero counts, gets no votes, fails the base checks and is
rejected. Long texts are not truncated. The posterior threshold is inclusive. Each input row yields
one output row, even if its id is null or duplicated. Empty input yields empty output.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import log
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, expr, lit, when

from earshot.llm.signals import compute_text_signals
from earshot.llm.training import sigmoid
from earshot.workspace import eager_checkpoint

BAD, ABSTAIN, GOOD = range(3)

# Limits the number of vote patterns to 3**12, about half a million.
MAX_RULES = 12

_MIN_WORDS = 50
_MAX_REPEAT_PERCENT = 50
# Pseudocounts (bad, abstain, good) for every rule on bad and on good documents. They keep all
# estimates nonzero and encode the prior that a rule is right more often than wrong.
_PRIOR_VOTES = np.array([[0.5, 0.25, 0.25], [0.05, 0.25, 0.7]])
_MAX_PASSES = 200


@dataclass(frozen=True)
class Rule:
    """Labelling function based on `measure`, a SQL expression over the text signals.

    Votes good within the `good` range, bad outside the wider `tolerable` range, and abstains in
    between. Also abstains if the measure is null or the text has fewer than `min_words` words.
    """

    name: str
    measure: str
    good: tuple[float, float]
    tolerable: tuple[float, float]
    min_words: int = 20

    def vote(self) -> Column:
        """Return a column that evaluates to `BAD`, `ABSTAIN` or `GOOD`."""
        value = when(col("n_words") >= self.min_words, expr(self.measure))
        label = when(value.between(*self.good), GOOD).when(
            ~value.between(*self.tolerable), BAD
        )
        return label.otherwise(ABSTAIN)


RULES = (
    Rule("word_length", "try_divide(word_chars, n_words)", (3.5, 8), (3, 10)),
    Rule("symbols", "try_divide(n_symbols, n_words)", (0, 0.02), (0, 0.1)),
    Rule("letters", "try_divide(n_letters, word_chars)", (0.9, 1), (0.75, 1)),
    Rule("plain_words", "try_divide(n_plain_words, n_words)", (0.85, 1), (0.7, 1)),
    Rule(
        "short_words", "try_divide(n_short_words, n_words)", (0.12, 0.7), (0.06, 0.85)
    ),
    Rule("capitals", "try_divide(n_capitals, n_letters)", (0, 0.1), (0, 0.3)),
    Rule("exclamations", "try_divide(n_exclamations, n_words)", (0, 0.03), (0, 0.15)),
    Rule("sentence_ends", "try_divide(n_stops, n_words)", (0.02, 0.2), (0.005, 0.35)),
    Rule("duplicate_lines", "try_divide(n_dup_lines, n_lines)", (0, 0.1), (0, 0.3)),
    Rule("repeated_phrases", "try_divide(n_repeat_words, n_words)", (0, 0.2), (0, 0.4)),
    Rule("echoes", "try_divide(n_echoes, n_words)", (0, 0.06), (0, 0.2)),
    Rule("top_word", "try_divide(n_top_word, n_words)", (0, 0.15), (0, 0.25)),
)


@dataclass(frozen=True)
class LabelModel:
    """Dawid-Skene model with class prior `good_share` and `likelihoods[rule, is_good, vote]`."""

    rules: tuple[Rule, ...]
    good_share: float
    likelihoods: np.ndarray

    @classmethod
    def fit(cls, signals: DataFrame, rules: Sequence[Rule] = RULES) -> Self:
        """Fit the model to the votes on all rows of `signals`."""
        if not 1 <= len(rules) <= MAX_RULES:
            raise ValueError(f"there must be from 1 to {MAX_RULES} rules")
        pattern = sum(rule.vote() * 3**i for i, rule in enumerate(rules))
        table = (
            signals.groupBy(pattern.alias("pattern"))
            .count()
            .toArrow()
            .sort_by("pattern")
        )
        patterns = table["pattern"].to_numpy()
        counts = table["count"].to_numpy()
        votes = np.array([patterns // 3**i % 3 for i in range(len(rules))], np.uint8)
        return cls(tuple(rules), *_expectation_maximisation(votes, counts))

    def accuracies(self) -> dict[str, float]:
        """Return each rule's estimated accuracy, excluding abstentions."""
        joint = self.likelihoods * np.array([[1 - self.good_share], [self.good_share]])
        p_correct = joint[:, 0, BAD] + joint[:, 1, GOOD]
        coverage = joint[..., [BAD, GOOD]].sum(axis=(1, 2))
        return dict(
            zip((rule.name for rule in self.rules), (p_correct / coverage).tolist())
        )

    def posterior(self) -> Column:
        """Return the posterior probability that a document is good, given its signals."""
        prior, log_ratios = _log_odds(self.good_share, self.likelihoods)
        terms = (
            lit(vote_weights)[rule.vote()]
            for rule, vote_weights in zip(self.rules, log_ratios.tolist())
        )
        return 1 / (1 + exp(-sum(terms, lit(prior))))


def evaluate_quality(
    documents: DataFrame, rules: Sequence[Rule] = RULES, min_posterior: float = 0.5
) -> DataFrame:
    """Return `doc_id`, the text signals, `posterior`, `base_failed` and `kept` for each row.

    A text fails the base checks if it has fewer than 50 words or more than half of its words are in
    repeated phrases. Any other text is kept if its posterior is at least `min_posterior`.
    """
    signals = eager_checkpoint(compute_text_signals(documents))
    n_words = col("n_words")
    n_repeat_words = col("n_repeat_words")
    base_failed = (n_words < _MIN_WORDS) | (
        100 * n_repeat_words > _MAX_REPEAT_PERCENT * n_words
    )
    scored = signals.withColumn("posterior", LabelModel.fit(signals, rules).posterior())
    is_kept = ~base_failed & (col("posterior") >= min_posterior)
    return scored.withColumns({"base_failed": base_failed, "kept": is_kept})


def _expectation_maximisation(
    votes: np.ndarray, counts: np.ndarray
) -> tuple[float, np.ndarray]:
    """Run EM on `votes[rule, pattern]`, initially assuming two `BAD` votes mean a bad document."""
    posteriors = sigmoid(4 * (1.5 - (votes == BAD).sum(axis=0)))
    for _ in range(_MAX_PASSES):
        class_counts = counts * (1 - posteriors), counts * posteriors
        vote_counts = _PRIOR_VOTES + [
            [np.bincount(rule_votes, weights, 3) for weights in class_counts]
            for rule_votes in votes
        ]
        likelihoods = vote_counts / vote_counts.sum(axis=2, keepdims=True)
        class_prior = float((class_counts[1].sum() + 1) / (counts.sum() + 2))

        prior, log_ratios = _log_odds(class_prior, likelihoods)
        previous = posteriors
        posteriors = sigmoid(prior + sum(map(np.take, log_ratios, votes)))
        if np.allclose(posteriors, previous, rtol=0, atol=1e-6):
            break
    return class_prior, likelihoods


def _log_odds(class_prior: float, likelihoods: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the prior log-odds of the good class and the log-likelihood ratio per rule and vote."""
    return log(class_prior / (1 - class_prior)), np.log(
        likelihoods[:, 1] / likelihoods[:, 0]
    )
