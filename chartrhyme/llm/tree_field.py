"""Tree-structured conditional random field: exact sum-product inference and supervised training."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import cycle, islice

import numpy as np

_AVERAGED_STEPS = 400
_LEARNING_RATE = 2.0
_WEIGHT_DECAY = 1e-3


@dataclass(frozen=True)
class Forest:
    """A batch of trees, so message passing takes one step per depth instead of one per node.

    Each node has a row of `features` and a parent. `levels` lists the nodes at each depth.
    """

    features: np.ndarray
    parents: np.ndarray
    levels: Sequence[np.ndarray]

    @classmethod
    def of(
        cls, features: np.ndarray, local_parents: np.ndarray, depths: np.ndarray
    ) -> "Forest":
        """Build a forest from concatenated trees, each root first with local parent indices."""
        roots = np.maximum.accumulate(np.where(depths == 0, np.arange(len(depths)), 0))
        levels = np.split(
            np.argsort(depths, kind="stable"), np.cumsum(np.bincount(depths))[:-1]
        )
        return cls(features, local_parents + roots, levels)


def _softmax_with_log_norm(scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the softmax along the last axis and its log normalizer."""
    max_score = scores.max(axis=-1, keepdims=True)
    weights = np.exp(scores - max_score)
    total = weights.sum(axis=-1, keepdims=True)
    return weights / total, (max_score + np.log(total))[..., 0]


@dataclass(frozen=True)
class TreeField:
    """Tree CRF with log-potentials `unary[feature, state]` and `pairwise[parent, child]` states."""

    unary: np.ndarray
    pairwise: np.ndarray

    def marginals(self, forest: Forest) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's state marginals and the expected counts of parent-child state pairs."""
        beliefs = sum(self.unary[column] for column in forest.features.T)
        roots, *child_levels = forest.levels
        conditionals = []
        for level in reversed(child_levels):
            conditional, message = _softmax_with_log_norm(
                self.pairwise + beliefs[level][:, None, :]
            )
            np.add.at(beliefs, forest.parents[level], message)
            conditionals.append(conditional)

        node_probs = np.empty_like(beliefs)
        pair_counts = np.zeros_like(self.pairwise)
        node_probs[roots] = _softmax_with_log_norm(beliefs[roots])[0]
        for level, conditional in zip(child_levels, reversed(conditionals)):
            joint = node_probs[forest.parents[level]][:, :, None] * conditional
            node_probs[level] = joint.sum(axis=1)
            pair_counts += joint.sum(axis=0)
        return node_probs, pair_counts

    def _gradients(self, forest: Forest, states: np.ndarray) -> list[np.ndarray]:
        """Return mean per-tree negative log-likelihood gradients: expected minus observed counts."""
        node_grad, pair_grad = self.marginals(forest)
        node_grad[np.arange(len(states)), states] -= 1
        for level in forest.levels[1:]:
            np.subtract.at(pair_grad, (states[forest.parents[level]], states[level]), 1)
        feature_ids = forest.features.ravel()
        width = forest.features.shape[1]
        unary_grad = [
            np.bincount(feature_ids, np.repeat(grad, width), len(self.unary))
            for grad in node_grad.T
        ]
        return [
            grad / len(forest.levels[0])
            for grad in (np.column_stack(unary_grad), pair_grad)
        ]

    @classmethod
    def fit(
        cls,
        batches: Sequence[tuple[Forest, np.ndarray]],
        n_features: int,
        n_states: int,
    ) -> "TreeField":
        """Maximize the penalized likelihood of the labelled node states with AdaGrad.

        Parameters are averaged over the second half of training to reduce mini-batch noise.
        """
        parameters = [np.zeros((n_features, n_states)), np.zeros((n_states, n_states))]
        grad_sq_sums = [np.ones_like(param) for param in parameters]
        means = [np.zeros_like(param) for param in parameters]
        for step, (forest, states) in enumerate(
            islice(cycle(batches), 2 * _AVERAGED_STEPS)
        ):
            grads = cls(*parameters)._gradients(forest, states)
            for param, grad, grad_sq_sum, mean in zip(
                parameters, grads, grad_sq_sums, means
            ):
                grad += _WEIGHT_DECAY * param
                grad_sq_sum += grad**2
                param -= _LEARNING_RATE * grad / np.sqrt(grad_sq_sum)
                mean += param * (step >= _AVERAGED_STEPS) / _AVERAGED_STEPS
        return cls(*means)
