"""A lightweight gradient-boosted classifier for scoring spans inside a task while the text is still in memory."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

_N_BINS = 64
_LEARNING_RATE = 0.3
_LEAF_PENALTY = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """Symmetric trees: at each level, tree ``t`` tests whether ``features[t, level]`` exceeds ``cuts[t, level]``.

    The positive-class log-odds are ``slope * margin + intercept``, where the margin sums the ``leaves`` reached.
    """

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray
    slope: float = 1.0
    intercept: float = 0.0

    @classmethod
    def fit(
        cls, samples: np.ndarray, labels: np.ndarray, n_trees: int = 50, depth: int = 5
    ) -> BoostedTrees:
        """Fit the trees by minimising logistic loss with Newton steps and histogram-based split finding."""
        candidates = [_candidate_thresholds(column) for column in samples.T]
        bins = np.array(
            [
                np.searchsorted(thresholds, column)
                for thresholds, column in zip(candidates, samples.T)
            ]
        )
        global_bins = bins + np.arange(len(bins))[:, None] * _N_BINS
        model = cls(
            np.zeros((n_trees, depth), int),
            np.zeros((n_trees, depth)),
            np.zeros((n_trees, 2**depth)),
        )
        margins = np.zeros(len(samples))
        for tree in range(n_trees):
            probs, leaf_ids = _sigmoid(margins), np.zeros(len(samples), int)
            residuals, hessians = labels - probs, probs * (1 - probs)
            tiled_stats = np.tile(residuals, len(bins)), np.tile(hessians, len(bins))
            for level in range(depth):
                feature, split_bin = _find_best_split(
                    global_bins, leaf_ids, 2**level, *tiled_stats
                )
                model.features[tree, level], model.cuts[tree, level] = (
                    feature,
                    candidates[feature][split_bin],
                )
                leaf_ids = 2 * leaf_ids + (bins[feature] > split_bin)
            residual_sums, hessian_sums = (
                np.bincount(leaf_ids, values, 2**depth)
                for values in (residuals, hessians)
            )
            model.leaves[tree] = (
                _LEARNING_RATE * residual_sums / (hessian_sums + _LEAF_PENALTY)
            )
            margins += model.leaves[tree][leaf_ids]
        return model

    def calibrated(self, samples: np.ndarray, labels: np.ndarray) -> BoostedTrees:
        """Return a copy with probabilities calibrated on held-out samples using Platt scaling (Platt, 1999)."""
        inputs = np.column_stack([self._margins(samples), np.ones(len(samples))])
        targets = np.where(
            labels, 1 - 1 / (labels.sum() + 2), 1 / (len(labels) - labels.sum() + 2)
        )
        coefficients = np.zeros(2)
        for _ in range(25):
            probs = _sigmoid(inputs @ coefficients)
            hessian = inputs.T * (probs * (1 - probs)) @ inputs + 1e-3 * np.eye(2)
            coefficients += np.linalg.solve(hessian, inputs.T @ (targets - probs))
        return replace(self, slope=coefficients[0], intercept=coefficients[1])

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each sample."""
        return _sigmoid(self.slope * self._margins(samples) + self.intercept)

    def _margins(self, samples: np.ndarray) -> np.ndarray:
        leaf_ids = (samples[:, self.features] > self.cuts) @ 2 ** np.arange(
            self.cuts.shape[1]
        )[::-1]
        return self.leaves[np.arange(len(self.leaves)), leaf_ids].sum(1)


def _candidate_thresholds(column: np.ndarray) -> np.ndarray:
    """Return upper bin edges, chosen from the midpoints between consecutive distinct values."""
    values = np.unique(column)
    midpoints = np.append((values[1:] + values[:-1]) / 2, np.inf)
    return midpoints[np.linspace(0, len(midpoints) - 1, _N_BINS).astype(int)]


def _find_best_split(
    global_bins: np.ndarray,
    leaf_ids: np.ndarray,
    n_leaves: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> tuple[int, int]:
    """Return the feature and last left-side bin of the split with the highest total gain across all leaves."""
    shape = (n_leaves, len(global_bins), _N_BINS)
    hist_indices = (global_bins + leaf_ids * len(global_bins) * _N_BINS).ravel()
    left_residual, left_hessian = (
        np.bincount(hist_indices, values, np.prod(shape)).reshape(shape).cumsum(2)
        for values in (residuals, hessians)
    )
    right_residual = left_residual[..., -1:] - left_residual
    right_hessian = left_hessian[..., -1:] - left_hessian
    gains = left_residual**2 / (
        left_hessian + _LEAF_PENALTY
    ) + right_residual**2 / (right_hessian + _LEAF_PENALTY)
    return divmod(int(gains.sum(0).argmax()), _N_BINS)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
