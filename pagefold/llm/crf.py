"""Linear-chain conditional random fields (Lafferty, McCallum and Pereira, 2001) over batches of sequences."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from pagefold.llm.batches import RaggedArray, concat_ranges


@dataclass(frozen=True)
class Features:
    """Sparse indicator features for ``n_items`` items.

    Each block pairs a matrix of feature IDs with the item index of each matrix column.
    """

    n_items: int
    blocks: Sequence[tuple[np.ndarray, np.ndarray]]

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Sum one label's weights over the features of each item."""
        return sum(
            np.bincount(items, weights.take(ids).sum(0), self.n_items)
            for ids, items in self.blocks
        )

    def totals(self, values: np.ndarray, n_features: int) -> np.ndarray:
        """Sum ``values`` over the items that have each feature."""
        return sum(
            np.bincount(row, values[items], n_features)
            for ids, items in self.blocks
            for row in ids
        )


@dataclass(frozen=True)
class LinearChainCRF:
    """A CRF with log-potentials ``weights[label, feature]`` and ``transitions[label, next label]``."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: Features,
        sequences: RaggedArray,
        labels: np.ndarray,
        shape: tuple[int, int],
        penalty: float,
        steps: int,
        step_size: float = 0.1,
    ) -> LinearChainCRF:
        """Fit the model to item sequences by maximising the L2-regularised log-likelihood of ``labels`` with Adam.

        ``shape`` is ``(n_labels, n_features)``.
        """
        model = cls(
            np.zeros(shape, np.float32), np.zeros((shape[0], shape[0]), np.float32)
        )
        parameters = (model.weights, model.transitions)
        moments = [np.zeros((2, *param.shape), np.float32) for param in parameters]
        for step in range(1, steps + 1):
            for param, gradient, (first_moment, second_moment) in zip(
                parameters, model._slopes(features, sequences, labels), moments
            ):
                gradient = gradient - penalty * param
                first_moment += 0.2 * (gradient - first_moment)
                second_moment += 0.02 * (gradient**2 - second_moment)
                param += (
                    step_size
                    * first_moment
                    / (1 - 0.8**step)
                    / (np.sqrt(second_moment / (1 - 0.98**step)) + 1)
                )
        return model

    def emissions(self, features: Features) -> np.ndarray:
        """Compute emission potentials per item and label, scaled so that each item's maximum is 1."""
        scores = np.array(
            [features.scores(weights) for weights in self.weights], np.float32
        )
        return np.ascontiguousarray(np.exp(np.maximum(scores - scores.max(0), -30)).T)

    def marginals(self, emissions: np.ndarray, sequences: RaggedArray) -> np.ndarray:
        """Compute the marginal probability of each label at each position, given the whole sequence."""
        _, marginals, packed_indices = self._forward_backward(emissions, sequences)
        return marginals.take(packed_indices, 0)

    def _forward_backward(
        self, emissions: np.ndarray, sequences: RaggedArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return forward probabilities, marginals and each position's row index into both.

        Rows are packed time-major, longest sequence first, so one matrix product advances all sequences.
        """
        lengths = sequences.lengths
        batch_sizes = len(sequences) - np.cumsum(np.bincount(lengths, minlength=1))[:-1]
        step_offsets = np.cumsum(batch_sizes) - batch_sizes
        length_ranks = np.argsort(np.argsort(-lengths, kind="stable"))
        packed_indices = step_offsets[concat_ranges(0, lengths)] + np.repeat(
            length_ranks, lengths
        )
        packed_items = np.empty_like(sequences.values)
        packed_items[packed_indices] = sequences.values
        packed_emissions = emissions.take(packed_items, 0)
        transition_potentials = np.exp(self.transitions - self.transitions.max())
        row_sum_matrix = np.ones_like(transition_potentials)
        steps = np.column_stack([step_offsets[:-1], step_offsets[1:], batch_sizes[1:]])

        forward = packed_emissions.copy()
        backward = np.ones_like(packed_emissions)
        for prev_start, start, batch_size in map(np.ndarray.tolist, steps):
            step_forward = forward[start : start + batch_size]
            step_forward *= forward[prev_start : prev_start + batch_size].dot(
                transition_potentials
            )
            step_forward /= step_forward.dot(row_sum_matrix)
        for prev_start, start, batch_size in map(np.ndarray.tolist, steps[::-1]):
            weighted_backward = (
                packed_emissions[start : start + batch_size]
                * backward[start : start + batch_size]
            )
            np.divide(
                weighted_backward.dot(transition_potentials.T),
                weighted_backward.dot(row_sum_matrix),
                out=backward[prev_start : prev_start + batch_size],
            )
        backward *= forward
        return forward, backward / backward.dot(row_sum_matrix), packed_indices

    def _slopes(
        self, features: Features, sequences: RaggedArray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute the log-likelihood gradient: observed minus expected feature and transition counts."""
        n_labels, n_features = self.weights.shape
        forward, marginals, packed_indices = self._forward_backward(
            self.emissions(features), sequences
        )
        observed = np.eye(n_labels, dtype=np.float32)[labels]
        residuals = (
            np.bincount(sequences.values, column, features.n_items)
            for column in (observed - marginals[packed_indices]).T
        )
        next_positions = np.flatnonzero(concat_ranges(0, sequences.lengths))
        transition_potentials = np.exp(self.transitions)
        prev_forward = forward[packed_indices[next_positions - 1]]
        expected_transitions = transition_potentials * (
            prev_forward.T
            @ (
                marginals[packed_indices[next_positions]]
                / (prev_forward @ transition_potentials)
            )
        )
        weight_gradient = np.array(
            [features.totals(residual, n_features) for residual in residuals],
            np.float32,
        )
        return (
            weight_gradient,
            observed[next_positions - 1].T @ observed[next_positions]
            - expected_transitions,
        )
