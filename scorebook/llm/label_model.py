"""Generative label model for weak supervision, combining labeling function (LF) votes into a single probability.

Each LF either fires or abstains. Conditioned on the true label, the LFs form a dependency tree, so correlated LFs are
not double-counted. Expectation-maximization alternates between estimating the posterior labels and the model
parameters: the class balance, the tree that maximizes conditional mutual information (Chow and Liu, 1968), and each
LF's firing rates. Fitting needs only the counts of distinct vote patterns, regardless of corpus size.
"""

from dataclasses import dataclass

import numpy as np

from scorebook.llm.logistic import sigmoid

_SMOOTHING = 0.5
_MAX_STEPS = 200


@dataclass(frozen=True)
class LabelModel:
    """Fitted label model. ``joint[y, i, j, a, b]`` is P(LF i outputs a, LF j outputs b | label y)."""

    balance: np.ndarray
    joint: np.ndarray
    parents: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each row of votes."""
        votes = votes.astype(int)
        lf_indices = np.arange(len(self.parents))
        parent_joint = self.joint[:, lf_indices, self.parents]
        conditional_probs = parent_joint / parent_joint.sum(axis=2, keepdims=True)
        conditional_probs[:, 0] = parent_joint[:, 0].sum(axis=2, keepdims=True)
        log_likelihood_ratios = np.log(conditional_probs[1] / conditional_probs[0])[
            lf_indices, votes, votes[:, self.parents]
        ]
        return sigmoid(
            log_likelihood_ratios.sum(axis=1)
            + np.log(self.balance[1] / self.balance[0])
        )

    def accuracies(self, polarity: np.ndarray) -> np.ndarray:
        """Return each LF's accuracy when it fires, where ``polarity`` gives the label it votes for."""
        firing_probs = self.balance[:, None] * self._firing_rates()
        return firing_probs[polarity, np.arange(len(polarity))] / firing_probs.sum(
            axis=0
        )

    def correlations(self) -> np.ndarray:
        """Return the pairwise correlations between LFs, conditioned on the label."""
        rates = self._firing_rates()
        covariance = np.tensordot(
            self.balance,
            self.joint[..., 1, 1] - rates[:, :, None] * rates[:, None, :],
            1,
        )
        stddev = np.sqrt(self.balance @ (rates * (1 - rates)))
        return covariance / np.outer(stddev, stddev)

    def _firing_rates(self) -> np.ndarray:
        return self.joint[:, :, 0, 1].sum(axis=-1)


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, labels: np.ndarray, polarity: np.ndarray
) -> LabelModel:
    """Fit the model to vote patterns occurring ``counts`` times. ``labels`` holds each pattern's true label, or NaN.

    Labels are optional. When present, labeled patterns get at least as much total weight as unlabeled ones, so they
    still determine which class is which in a very large corpus.
    """
    votes = votes.astype(float)
    is_labeled = ~np.isnan(labels)
    weights = counts.astype(float)
    if is_labeled.any() and not is_labeled.all():
        weights[~is_labeled] *= min(
            1.0, weights[is_labeled].sum() / weights[~is_labeled].sum()
        )
    posterior = np.where(is_labeled, labels, votes @ (2 * polarity - 1) > 0)
    for _ in range(_MAX_STEPS):
        model = _run_m_step(votes, weights * np.stack([1 - posterior, posterior]))
        posterior, prev_posterior = (
            np.where(is_labeled, labels, model.posterior(votes)),
            posterior,
        )
        if weights @ np.abs(posterior - prev_posterior) <= 1e-7 * weights.sum():
            break
    return model


def _run_m_step(votes: np.ndarray, class_weights: np.ndarray) -> LabelModel:
    n_lfs = votes.shape[1]
    one_hot = np.stack([1 - votes, votes], axis=2).reshape(len(votes), 2 * n_lfs)
    cooccurrence = np.stack(
        [(one_hot.T * weights) @ one_hot for weights in class_weights]
    )
    cooccurrence = cooccurrence.reshape(2, n_lfs, 2, n_lfs, 2).transpose(0, 1, 3, 2, 4)
    class_totals = class_weights.sum(axis=1)
    # Smooth in proportion to the class balance so that unseen vote combinations do not favor the minority class.
    balance = (class_totals + 1) / (class_totals.sum() + 2)
    cooccurrence += _SMOOTHING * balance.reshape(2, 1, 1, 1, 1)
    joint = cooccurrence / cooccurrence.sum(axis=(3, 4), keepdims=True)
    marginal_product = joint.sum(axis=4, keepdims=True) * joint.sum(
        axis=3, keepdims=True
    )
    mutual_information = np.tensordot(
        balance, (joint * np.log(joint / marginal_product)).sum(axis=(3, 4)), 1
    )
    return LabelModel(balance, joint, _maximum_spanning_tree(mutual_information))


def _maximum_spanning_tree(edge_weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in the maximum spanning tree rooted at node 0, using Prim's algorithm."""
    parents = np.zeros(len(edge_weights), int)
    in_tree = np.arange(len(edge_weights)) == 0
    while not in_tree.all():
        frontier_weights = np.where(in_tree[:, None] & ~in_tree, edge_weights, -np.inf)
        parent, child = np.unravel_index(
            frontier_weights.argmax(), frontier_weights.shape
        )
        parents[child], in_tree[child] = parent, True
    return parents
