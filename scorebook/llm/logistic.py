"""Ridge logistic regression for a bounded sample with a few dense features."""

from dataclasses import dataclass

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame


@dataclass(frozen=True)
class LinearClassifier:
    """A binary classifier whose log odds of label 1 are ``features @ weights + intercept``."""

    weights: np.ndarray
    intercept: float

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row. Rows are summed separately, so batching has no effect."""
        return sigmoid((features * self.weights).sum(axis=1) + self.intercept)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_logistic(
    sample: DataFrame, prior_weights: np.ndarray, base_rate: float, penalty: float = 1.0
) -> LinearClassifier:
    """Fit a logistic regression of ``label`` (from 0 to 1) on ``features``, using damped Newton steps.

    The L2 penalty shrinks the weights towards ``prior_weights`` and the intercept towards the log odds of
    ``base_rate``, so an empty sample returns these priors. ``sample`` is collected to the driver, so the caller must
    limit its size.
    """
    rows = (
        sample.select("doc_id", "features", "label")
        .toArrow()
        .sort_by("label")
        .sort_by("doc_id")
    )
    n_features = len(prior_weights)
    labels = rows["label"].to_numpy()
    design = np.column_stack(
        [
            pc.list_flatten(rows["features"]).to_numpy().reshape(-1, n_features),
            np.ones(len(labels)),
        ]
    )
    prior = np.append(prior_weights, np.log(base_rate / (1 - base_rate)))

    def loss(weights: np.ndarray) -> float:
        log_odds = design @ weights
        return (
            np.logaddexp(0, log_odds) - labels * log_odds
        ).sum() + penalty * np.square(weights - prior).sum() / 2

    weights = prior
    for _ in range(100):
        probs = sigmoid(design @ weights)
        hessian = (design.T * (probs * (1 - probs))) @ design + penalty * np.eye(
            n_features + 1
        )
        step = np.linalg.solve(
            hessian, design.T @ (probs - labels) + penalty * (weights - prior)
        )
        current_loss = loss(weights)
        while np.abs(step).max() > 1e-6 and loss(weights - step) > current_loss:
            step /= 2
        weights = weights - step
        if np.abs(step).max() <= 1e-6:
            break
    return LinearClassifier(weights[:-1], float(weights[-1]))
