"""A tree-structured conditional random field with binary states and exact inference by sum-product message passing.

Each node has one potential: a 2 x 2 table indexed by its parent's state and its own. The log potential is the sum of
the weights of the node's features. Roots have a virtual parent fixed in state 1. Inference is batched across trees,
one depth level at a time.
"""

import numpy as np

from candlemill.llm.optimize import minimize


class Forest:
    """Trees defined by parent indices (-1 for a root; parents precede children) and (node, feature) pairs."""

    def __init__(self, parents: np.ndarray, nodes: np.ndarray, features: np.ndarray):
        self.parents = parents
        self.nodes = nodes
        self.features = features
        depths = [-1] * (len(parents) + 1)
        for node, parent in enumerate(parents.tolist()):
            depths[node] = depths[parent] + 1
        self._levels = np.split(
            np.argsort(depths[:-1], kind="stable"),
            np.cumsum(np.bincount(depths[:-1]))[:-1],
        )

    def log_potentials(self, weights: np.ndarray) -> np.ndarray:
        weights_by_cell = weights.reshape(-1, 4).T.copy()
        sums = [
            np.bincount(self.nodes, cell[self.features], len(self.parents))
            for cell in weights_by_cell
        ]
        return np.stack(sums, axis=1).reshape(-1, 2, 2)

    def sum_product(self, log_potentials: np.ndarray) -> tuple[np.ndarray, float]:
        """Return each node's pairwise marginals over (parent state, node state), and the log partition function."""
        child_messages, upward_messages = np.zeros((2, len(self.parents), 2))
        for depth, level in reversed(list(enumerate(self._levels))):
            upward_messages[level] = np.logaddexp.reduce(
                log_potentials[level] + child_messages[level, None, :], axis=2
            )
            if depth:
                np.add.at(child_messages, self.parents[level], upward_messages[level])
        # These start as conditionals, P(node state | parent state); the downward pass makes them joint probabilities.
        joint = np.exp(
            log_potentials + child_messages[:, None, :] - upward_messages[:, :, None]
        )
        roots, *lower_levels = self._levels
        joint[roots, 0] = 0.0
        for level in lower_levels:
            joint[level] *= joint[self.parents[level]].sum(axis=1)[:, :, None]
        return joint, float(upward_messages[roots, 1].sum())

    def marginals(self, weights: np.ndarray) -> np.ndarray:
        """Return each node's marginal probability of state 1."""
        return self.sum_product(self.log_potentials(weights))[0][:, :, 1].sum(axis=1)

    def fit(
        self,
        states: np.ndarray,
        feature_count: int,
        penalty: float,
        max_iterations: int,
    ) -> np.ndarray:
        """Return the weights that maximize the likelihood of ``states``, with an L2 ``penalty``.

        The loss includes a piecewise training term that normalizes each potential locally (Sutton and McCallum, 2005).
        Otherwise the strong signal from long articles would be enough to fit every training page, and the features
        that identify short articles would never be learned.
        """
        observed = np.zeros((len(states), 2, 2))
        observed[np.arange(len(states)), np.append(states, 1)[self.parents], states] = (
            1.0
        )

        def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
            log_potentials = self.log_potentials(weights)
            expected, log_partition = self.sum_product(log_potentials)
            local_log_partitions = np.logaddexp.reduce(
                log_potentials.reshape(-1, 4), axis=1
            )
            residuals = (
                (
                    expected
                    + np.exp(log_potentials - local_log_partitions[:, None, None])
                    - 2 * observed
                )
                .reshape(-1, 4)
                .T.copy()
            )
            gradient = np.stack(
                [
                    np.bincount(self.features, cell[self.nodes], feature_count)
                    for cell in residuals
                ],
                1,
            )
            loss = (
                log_partition
                + local_log_partitions.sum()
                - 2 * np.vdot(observed, log_potentials)
            )
            return (
                loss + penalty / 2 * np.vdot(weights, weights),
                gradient.reshape(weights.shape) + penalty * weights,
            )

        return minimize(objective, np.zeros((feature_count, 2, 2)), max_iterations)
