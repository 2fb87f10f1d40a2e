"""Exact inference for tree-structured graphical models with one binary variable per node."""

import numpy as np

from forecourt.llm.arrays import run_starts


class Forest:
    """A set of trees, defined by each node's parent and depth and traversed level by level."""

    def __init__(self, parents: np.ndarray, depths: np.ndarray):
        order = depths.argsort(kind="stable")
        self.parents = parents
        self.roots, *self._levels = np.split(
            order, np.flatnonzero(run_starts(depths[order]))[1:]
        )

    def subtree_sums(self, values: np.ndarray) -> np.ndarray:
        """Return the sum of ``values`` over each node and its descendants."""
        sums = values.astype(float)
        for level in reversed(self._levels):
            np.add.at(sums, self.parents[level], sums[level])
        return sums

    def path_sums(self, values: np.ndarray) -> np.ndarray:
        """Return the sum of ``values`` over each node and its ancestors."""
        sums = values.astype(float)
        for level in self._levels:
            sums[level] += sums[self.parents[level]]
        return sums

    def marginals(
        self, scores: np.ndarray, potentials: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's state-1 marginal and its joint with its parent, using sum-product.

        The log weight of an assignment is the sum of ``scores`` over the nodes in state 1, plus
        ``potentials[node, parent_state, node_state]`` over all non-root nodes.
        """
        beliefs = np.column_stack([np.zeros_like(scores), scores])
        conditionals = np.zeros_like(potentials)
        for level in reversed(self._levels):
            log_weights = potentials[level] + beliefs[level, None, :]
            message = np.logaddexp(log_weights[..., 0], log_weights[..., 1])
            conditionals[level] = np.exp(log_weights - message[..., None])
            np.add.at(beliefs[:, 1], self.parents[level], message[:, 1] - message[:, 0])

        node_probs = 0.5 + 0.5 * np.tanh(beliefs[:, 1] / 2)
        joint_probs = np.zeros_like(potentials)
        for level in self._levels:
            parent_probs = node_probs[self.parents[level]]
            joint_probs[level] = (
                np.column_stack([1 - parent_probs, parent_probs])[..., None]
                * conditionals[level]
            )
            node_probs[level] = joint_probs[level, :, 1].sum(axis=1)
        return node_probs, joint_probs
