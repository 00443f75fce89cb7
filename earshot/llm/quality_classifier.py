"""Document quality classifier trained with positive-unlabelled (PU) learning; needs no negatives.

1. Train an initial model to separate the trusted documents from the unlabelled corpus.
2. Assume the top-scoring corpus documents are all good. The fraction of the corpus in that score
   range, divided by the fraction of held-out trusted documents in it, estimates the *class prior*:
   the proportion of the corpus that is good (best-bin estimation, Garg et al., 2021).
3. Use the prior to estimate the loss on negatives as the corpus loss minus the positives' share.
   The final model minimises this unbiased risk, clamped to be non-negative (Kiryo et al., 2017).

Training uses the full corpus: each random shard trains from the shared weights, and the per-shard
weights are averaged (iterative parameter mixing, McDonald et al., 2010).

Edge cases: null text is scored as an empty string. Long texts are not truncated. Trusted ids may
be null, duplicated or unmatched; if fewer than two match, every score is 0.5. Each input row yields
one output row, even if its id is null or duplicated. Empty input yields empty output.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from math import ceil, log, sqrt
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    exp,
    floor,
    greatest,
    lit,
    pmod,
    xxhash64,
)

from earshot.llm.signals import compute_text_signals
from earshot.llm.training import minimise_adam, sample_labelled, sigmoid
from earshot.workspace import eager_checkpoint

# Model features, as (numerator, denominator) pairs of text signals.
RATIOS = (
    ("n_words", "word_chars"),
    ("n_symbols", "n_words"),
    ("n_dup_lines", "n_lines"),
    ("n_repeat_words", "n_words"),
    ("n_lines", "n_words"),
    ("n_letters", "word_chars"),
    ("n_capitals", "n_letters"),
    ("n_digits", "word_chars"),
    ("n_stops", "n_words"),
    ("n_exclamations", "n_words"),
    ("n_distinct_words", "n_words"),
    ("n_top_word", "n_words"),
    ("n_echoes", "n_words"),
    ("n_plain_words", "n_words"),
    ("n_short_words", "n_words"),
    ("n_shouted_words", "n_words"),
)

_GradientFn = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]

_SCORE_BINS = 1000
_L2_PENALTY = 1e-4
_MARGIN_FACTOR = 5


@dataclass(frozen=True)
class QualityModel:
    """Logistic model with one weight per feature in `RATIOS`, followed by the bias."""

    weights: tuple[float, ...]
    class_prior: float = 0.5

    @classmethod
    def fit(
        cls,
        signals: DataFrame,
        trusted_ids: DataFrame,
        max_trusted: int = 20_000,
        rows_per_shard: int = 20_000,
        num_rounds: int = 2,
    ) -> Self:
        """Fit on all rows of `signals`, using at most `max_trusted` of them as positive examples.

        Each task trains on about `rows_per_shard` rows. The final model is trained for
        `num_rounds` rounds of parameter mixing.
        """
        features = signals.select("doc_id", *_feature_columns())
        sampled_ids = broadcast(
            sample_labelled(signals, trusted_ids.select("doc_id"), max_trusted)
        )
        positives = _design_matrix(
            features.join(sampled_ids, "doc_id").dropDuplicates(["doc_id"]).toArrow()
        )
        weights = np.zeros(len(RATIOS) + 1)
        if len(positives) < 2:
            return cls(tuple(weights))
        shard_key = pmod(
            xxhash64("doc_id"), lit(ceil(signals.count() / rows_per_shard))
        )

        weights = _train_and_average(
            features, shard_key, positives[::2], _logistic_loss_gradients, weights
        )
        holdout_scores = sigmoid(positives[1::2] @ weights)
        prior, threshold = _estimate_prior_and_threshold(
            signals, cls(tuple(weights)).score(), holdout_scores
        )
        weights[-1] -= log(threshold / (1 - threshold))
        for _ in range(num_rounds):
            weights = _train_and_average(
                features,
                shard_key,
                positives,
                partial(_non_negative_risk_gradients, prior),
                weights,
            )
        return cls(tuple(weights.tolist()), prior)

    def score(self) -> Column:
        """Return a quality score from 0 to 1, computed from each row's signals. Higher is better."""
        terms = (
            float(weight) * feature
            for weight, feature in zip(self.weights, _feature_columns())
        )
        return 1 / (1 + exp(-sum(terms, lit(float(self.weights[-1])))))


def score_quality(documents: DataFrame, trusted_ids: DataFrame) -> DataFrame:
    """Return `doc_id` and `score` per row. `trusted_ids` holds the `doc_id` of positive examples."""
    signals = eager_checkpoint(compute_text_signals(documents))
    return signals.select(
        "doc_id", QualityModel.fit(signals, trusted_ids).score().alias("score")
    )


def _feature_columns() -> list[Column]:
    """Return each ratio, bounded to [0, 1] and square-rooted to spread out small values."""
    ratios = (
        col(numerator) / greatest(numerator, denominator, lit(1))
        for numerator, denominator in RATIOS
    )
    return [
        F.sqrt(ratio).cast("float").alias(f"ratio_{i}")
        for i, ratio in enumerate(ratios)
    ]


def _design_matrix(features: pa.Table) -> np.ndarray:
    """Build the feature matrix, sorted by `doc_id`, with a trailing column of ones for the bias."""
    columns = features.sort_by("doc_id").drop_columns("doc_id").columns
    return np.column_stack(
        [*(column.to_numpy() for column in columns), np.ones(len(features))]
    )


def _logistic_loss_gradients(
    good: np.ndarray, corpus: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-logit gradients of the trusted-versus-corpus logistic loss, given the scores."""
    return (good - 1) / len(good), corpus / len(corpus)


def _non_negative_risk_gradients(
    prior: float, good: np.ndarray, corpus: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-logit gradients of the non-negative PU risk with sigmoid loss, given the scores.

    The risk is `prior * mean(1 - good) + max(0, mean(corpus) - prior * mean(good))`.
    """
    positive_grads = -prior * good * (1 - good) / len(good)
    if corpus.mean() < prior * good.mean():
        return positive_grads, np.zeros_like(corpus)
    return 2 * positive_grads, corpus * (1 - corpus) / len(corpus)


def _train_and_average(
    features: DataFrame,
    shard_key: Column,
    positives: np.ndarray,
    gradient_fn: _GradientFn,
    initial_weights: np.ndarray,
) -> np.ndarray:
    """Train each shard from `initial_weights` and average the results, weighted by row count."""

    def train_shard(shard: pa.Table) -> pa.Table:
        corpus = _design_matrix(shard)
        # Centre the features so the bias need not compensate for every update to the other weights.
        centre = np.append(positives[:, :-1].mean(axis=0), 0)
        matrices = (positives - centre, corpus - centre)
        is_bias = np.arange(len(initial_weights)) == len(RATIOS)

        def compute_gradient(weights: np.ndarray) -> np.ndarray:
            logit_grads = gradient_fn(
                *(sigmoid(matrix @ weights) for matrix in matrices)
            )
            return (
                sum(map(np.matmul, logit_grads, matrices))
                + _L2_PENALTY * weights * ~is_bias
            )

        weights = minimise_adam(
            compute_gradient,
            initial_weights + is_bias * (centre @ initial_weights),
            steps=200,
            rate=0.3,
        )
        weights -= is_bias * (centre @ weights)
        row_counts = np.full(len(initial_weights), len(corpus))
        return pa.table(
            {
                "place": np.arange(len(initial_weights)),
                "total": weights * row_counts,
                "rows": row_counts,
            }
        )

    shard_weights = features.groupBy(shard_key).applyInArrow(
        train_shard, "place bigint, total double, rows bigint"
    )
    mean_weights = shard_weights.groupBy("place").agg(
        F.round(F.sum("total") / F.sum("rows"), 6)
    )
    return np.array([weight for _, weight in sorted(mean_weights.collect())])


def _estimate_prior_and_threshold(
    signals: DataFrame, score: Column, holdout_scores: np.ndarray
) -> tuple[float, float]:
    """Estimate the class prior and the score above which the corpus resembles the trusted set."""
    corpus_hist = np.zeros(_SCORE_BINS + 1)
    for bin_index, count in (
        signals.groupBy(floor(score * _SCORE_BINS)).count().collect()
    ):
        corpus_hist[bin_index] = count
    trusted_hist = np.bincount(
        (holdout_scores * _SCORE_BINS).astype(int), minlength=_SCORE_BINS + 1
    )
    histograms = corpus_hist, trusted_hist
    corpus_tail, trusted_tail = (
        np.cumsum(hist[::-1])[::-1] / hist.sum() for hist in histograms
    )
    # A wide error margin avoids selecting a small bin by chance, which would reject good documents.
    margin = _MARGIN_FACTOR * sum(1 / sqrt(hist.sum()) for hist in histograms)
    best_bin = np.argmin((corpus_tail + margin) / trusted_tail.clip(1e-12))
    prior = min(corpus_tail[best_bin] / trusted_tail[best_bin], 1)
    return float(prior), float(np.clip(best_bin, 0.5, _SCORE_BINS - 0.5) / _SCORE_BINS)
