"""Gradient-boosted trees for binary classification, calibrated with Platt scaling."""

from dataclasses import dataclass, replace
from typing import Self

import numpy as np

_SPLITS_PER_FEATURE = 32


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees, stored one per row in heap order.

    A sample goes to the right child if its feature value exceeds the node's threshold in ``cuts``.
    """

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray
    slope: float = 1.0
    intercept: float = 0.0

    @classmethod
    def fit(
        cls,
        samples: np.ndarray,
        labels: np.ndarray,
        num_trees: int = 60,
        depth: int = 4,
        learning_rate: float = 0.3,
    ) -> Self:
        """Minimize the logistic loss with Newton steps, choosing each split from gradient histograms."""
        bin_edges = np.quantile(
            samples, np.linspace(0, 1, _SPLITS_PER_FEATURE), axis=0, method="lower"
        ).T
        bins = np.column_stack(
            [np.searchsorted(*pair) for pair in zip(bin_edges, samples.T, strict=True)]
        )
        global_bins = bins + _SPLITS_PER_FEATURE * np.arange(len(bin_edges))
        model = cls(
            np.zeros((num_trees, 1 << depth), int),
            np.zeros((num_trees, 1 << depth)),
            np.zeros((num_trees, 1 << depth)),
        )
        margins = np.zeros(len(samples))
        sample_indices = np.arange(len(samples))
        for tree in range(num_trees):
            probs = _sigmoid(margins)
            residuals, hessians = labels - probs, probs * (1 - probs)
            nodes = np.zeros(len(samples), int)
            for width in 1 << np.arange(depth):
                hist_indices = (global_bins + bin_edges.size * nodes[:, None]).ravel()
                histograms = [
                    np.bincount(
                        hist_indices,
                        np.repeat(x, len(bin_edges)),
                        width * bin_edges.size,
                    )
                    for x in (residuals, hessians)
                ]
                resid_sum, hess_sum = np.reshape(
                    histograms, (2, width, *bin_edges.shape)
                ).cumsum(-1)
                gains = resid_sum**2 / (hess_sum + 1) + (
                    resid_sum[..., -1:] - resid_sum
                ) ** 2 / (hess_sum[..., -1:] - hess_sum + 1)
                feature, split_bin = np.divmod(
                    gains.reshape(width, -1).argmax(1), _SPLITS_PER_FEATURE
                )
                model.features[tree, width : 2 * width] = feature
                model.cuts[tree, width : 2 * width] = bin_edges[feature, split_bin]
                nodes = 2 * nodes + (
                    bins[sample_indices, feature[nodes]] > split_bin[nodes]
                )
            resid_sum, hess_sum = (
                np.bincount(nodes, x, 1 << depth) for x in (residuals, hessians)
            )
            model.leaves[tree] = learning_rate * resid_sum / (hess_sum + 1)
            margins += model.leaves[tree, nodes]
        return model

    def calibrated(self, samples: np.ndarray, labels: np.ndarray) -> Self:
        """Return a copy of the model with Platt scaling fitted on the given held-out samples."""
        targets = np.where(
            labels, 1 - 1 / (labels.sum() + 2), 1 / ((~labels).sum() + 2)
        )
        inputs = np.column_stack([self.margins(samples), np.ones(len(samples))])
        coefs = np.zeros(2)
        for _ in range(25):
            probs = _sigmoid(inputs @ coefs)
            hessian = (inputs.T * (probs * (1 - probs))) @ inputs + 1e-6 * np.eye(2)
            coefs += np.linalg.solve(hessian, inputs.T @ (targets - probs))
        return replace(self, slope=coefs[0], intercept=coefs[1])

    def margins(self, samples: np.ndarray) -> np.ndarray:
        """Return each sample's raw margin: the sum of its leaf values across all trees."""
        tree_ids = np.arange(len(self.leaves))
        width = self.leaves.shape[1]
        nodes = np.ones((len(samples), len(tree_ids)), int)
        for _ in range(width.bit_length() - 1):
            nodes = 2 * nodes + (
                np.take_along_axis(samples, self.features[tree_ids, nodes], 1)
                > self.cuts[tree_ids, nodes]
            )
        return self.leaves[tree_ids, nodes - width].sum(1)

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each sample."""
        return _sigmoid(self.slope * self.margins(samples) + self.intercept)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
