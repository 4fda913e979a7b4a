"""Compute exact Shapley values of a forest's mean path length on Arrow batches.

A leaf's contribution depends only on which of its intervals contain the row. Blocks of eight adjacent leaves share most
of their intervals, so each block's few hundred membership combinations are precomputed in a lookup table.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from farelens.kernels.evaluation import (
    Batches,
    LeafBoxes,
    Lookup,
    Nodes,
    matrix_to_list_array,
    make_evaluator,
    count_trees,
)


def shapley_values(nodes: Nodes, batches: Batches) -> Iterator[pa.Array]:
    """For each batch of feature columns, yield a list per row with one Shapley value per feature."""
    evaluate = make_evaluator(nodes, _build_shapley_lookup, padding=8)
    for matrix in map(np.stack, batches):
        yield matrix_to_list_array(evaluate(matrix) / count_trees(nodes))


def _build_shapley_lookup(boxes: LeafBoxes, members: Sequence[np.ndarray]) -> Lookup:
    """Build a Shapley value lookup with one table per block of eight leaves.

    Each table is indexed by a mixed-radix number with one digit per feature, identifying the row's membership byte.
    """
    blocks = np.arange(len(boxes.length) // 8)
    strides = np.ones(len(blocks), np.int32)
    digits, present_by_feature = [], []
    for bitmasks in members:
        is_present = np.zeros((len(blocks), 256), bool)
        is_present[blocks, bitmasks] = True
        digits.append(
            (np.cumsum(is_present, axis=1, dtype=np.int32)[blocks, bitmasks] - 1)
            * strides
        )
        strides = strides * is_present.sum(axis=1, dtype=np.int32)
        present_by_feature.append(is_present)
    digits = [digit.astype(np.min_scalar_type(strides.max())) for digit in digits]

    leaf_values = _compute_leaf_shapley_values(boxes.share, boxes.length)
    leaf_bits = np.arange(256) >> np.arange(8)[:, None] & 1
    tables = []
    for block, values in enumerate(leaf_values.reshape(len(blocks), -1, len(members))):
        indices = np.arange(8)[:, None] << len(members)
        for feature, is_present in enumerate(present_by_feature):
            indices = (
                (leaf_bits[:, is_present[block], None] << feature) + indices[:, None, :]
            ).reshape(8, -1)
        tables.append(values.take(indices, axis=0).sum(axis=0))

    def lookup(bins: np.ndarray) -> np.ndarray:
        indices = digits[0].take(bins[0], axis=0)
        for digit, feature_bins in zip(digits[1:], bins[1:]):
            indices += digit.take(feature_bins, axis=0)
        totals = np.zeros(bins.shape[::-1])
        for table, table_indices in zip(tables, indices.T):
            totals += table.take(table_indices, axis=0)
        return totals

    return lookup


def _compute_leaf_shapley_values(
    cover_fractions: np.ndarray, path_lengths: np.ndarray
) -> np.ndarray:
    """Return Shapley values ``[leaf, subset, feature]``, where ``subset`` is a bitmask of the intervals containing the row.

    A leaf's payoff is its path length times one factor per feature: 0 or 1 if the feature is in the coalition, otherwise
    its cover fraction. With each feature included with probability t, a Shapley value is the integral over t of the
    payoff's partial derivative (Owen, 1972). The integrand is a polynomial, so Gauss-Legendre quadrature is exact.
    """
    num_features = cover_fractions.shape[1]
    points, weights = np.polynomial.legendre.leggauss((num_features + 1) // 2)
    inclusion_prob = (points + 1) / 2
    outside_factor = cover_fractions[:, :, None] * (1 - inclusion_prob)
    inside_factor = outside_factor + inclusion_prob

    payoff = path_lengths[:, None, None] * weights / 2
    for feature in range(num_features):
        payoff = np.concatenate(
            [
                payoff * outside_factor[:, None, feature],
                payoff * inside_factor[:, None, feature],
            ],
            axis=1,
        )
    inside_values = payoff @ (
        (1 - cover_fractions[:, :, None]) / inside_factor
    ).transpose(0, 2, 1)
    outside_values = payoff @ (-1 / (1 - inclusion_prob[:, None]))
    return np.where(
        np.arange(2**num_features)[:, None] >> np.arange(num_features) & 1,
        inside_values,
        outside_values,
    )
