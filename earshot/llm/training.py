"""Shared training utilities for the learned filters: bounded sampling and an Adam optimiser."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64


def sample_labelled(documents: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Sample at most `limit` distinct rows of `labels` whose `doc_id` exists in `documents`.

    Rows are ordered by a hash of the id, so the sample is independent of partitioning and row order.
    """
    matched = labels.join(documents.select("doc_id"), "doc_id", "left_semi").distinct()
    return matched.orderBy(xxhash64("doc_id"), *matched.columns).limit(limit)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def minimise_adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    initial_weights: np.ndarray,
    steps: int,
    rate: float,
    floor: np.ndarray | float = -np.inf,
) -> np.ndarray:
    """Minimise an objective with Adam (Kingma and Ba, 2015).

    The learning rate decays linearly from `rate`, and weights are clipped to a minimum of `floor`.
    """
    weights = initial_weights
    first_moment = np.zeros_like(initial_weights)
    second_moment = np.zeros_like(initial_weights)
    for step in range(1, steps + 1):
        grad = gradient_fn(weights)
        first_moment += 0.1 * (grad - first_moment)
        second_moment += 0.01 * (grad**2 - second_moment)
        update = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        weights = np.maximum(weights - rate * (1 - (step - 1) / steps) * update, floor)
    return weights
