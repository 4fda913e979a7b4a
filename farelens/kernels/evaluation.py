"""Vectorized forest evaluation on Arrow batches.

Each leaf is a bounding box with one interval per feature. Split thresholds divide each feature into bins, and a lookup
table maps each bin to the boxes containing it, so a batch takes a few gathers instead of one traversal per row and tree.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from farelens.schema import FEATURES

Nodes = Mapping[str, np.ndarray]
Batches = Iterable[Sequence[pa.Array]]
Lookup = Callable[[np.ndarray], np.ndarray]

# Path lengths are summed as fixed-point integers in this unit, so floating-point error cannot break exact ties.
PATH_LENGTH_UNIT = 2.0**-44

# Lookup table size is quadratic in the number of trees, so cap the trees per table.
_TREES_PER_LOOKUP = 25
# Keeps the intermediate arrays in the CPU cache.
_ROWS_PER_CHUNK = 2000


class LeafBoxes(NamedTuple):
    """Leaf bounding boxes ``low < x <= high``. ``share`` is the fraction of training rows passing an interval's splits."""

    low: np.ndarray
    high: np.ndarray
    share: np.ndarray
    length: np.ndarray


def average_path_length(num_rows: np.ndarray | int) -> np.ndarray:
    """Return the expected number of additional splits needed to isolate one of ``num_rows`` rows."""
    num_rows = np.asarray(num_rows, dtype=float)
    estimate = (
        2 * (np.log(np.maximum(num_rows - 1, 1)) + np.euler_gamma)
        - 2 * (num_rows - 1) / num_rows
    )
    return np.where(num_rows > 2, estimate, num_rows - 1)


def count_trees(nodes: Nodes) -> int:
    """Return the number of trees by counting root nodes."""
    return int(np.count_nonzero(nodes["node_id"] == 1))


def typical_length(nodes: Nodes) -> float:
    """Return the expected path length for the trees' sample size, or 1 for a single row, which needs no split."""
    return float(average_path_length(nodes["n_rows"].max())) or 1.0


def total_lengths(forests: Sequence[Nodes], batches: Batches) -> Iterator[pa.Array]:
    """For each batch of feature columns, yield every row's total path length per forest, in ``PATH_LENGTH_UNIT``."""
    evaluators = [make_path_length_evaluator(nodes) for nodes in forests]
    for matrix in map(np.stack, batches):
        yield matrix_to_list_array(
            np.column_stack([evaluate(matrix) for evaluate in evaluators])
        )


def make_path_length_evaluator(nodes: Nodes) -> Lookup:
    """Build a function mapping a ``(features, rows)`` matrix to each row's total path length, in ``PATH_LENGTH_UNIT``."""
    return make_evaluator(nodes, _build_path_length_lookup, padding=64)


def make_normalized_length_evaluator(nodes: Nodes) -> Lookup:
    """Like ``make_path_length_evaluator``, but compute each row's mean path length divided by the expected length."""
    evaluate = make_path_length_evaluator(nodes)
    scale = PATH_LENGTH_UNIT / count_trees(nodes) / typical_length(nodes)
    return lambda matrix: evaluate(matrix) * scale


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(0, matrix.size + 1, matrix.shape[1]), matrix.ravel()
    )


def make_evaluator(
    nodes: Nodes,
    build_lookup: Callable[[LeafBoxes, Sequence[np.ndarray]], Lookup],
    padding: int,
) -> Lookup:
    """Build a function mapping a ``(features, rows)`` matrix to each row's lookup values, summed over all trees.

    ``build_lookup`` receives the leaf boxes of a group of trees and, per feature, a bitmask for each bin marking the boxes
    that contain it. It returns a function of the rows' bin indices.
    """
    feature_thresholds = [
        nodes["threshold"][nodes["feature"] == feature]
        for feature in range(len(FEATURES))
    ]
    global_edges = [
        np.union1d(thresholds, [np.inf]) for thresholds in feature_thresholds
    ]
    lookups = []
    for boxes in _iter_leaf_boxes(nodes, padding):
        local_edges, members = zip(
            *map(_build_bin_bitmasks, boxes.low.T.copy(), boxes.high.T.copy())
        )
        bin_maps = [
            np.searchsorted(local, edges)
            for local, edges in zip(local_edges, global_edges)
        ]
        lookups.append((build_lookup(boxes, members), bin_maps))

    def evaluate(matrix: np.ndarray) -> np.ndarray:
        global_bins = [
            np.searchsorted(edges, values)
            for edges, values in zip(global_edges, matrix)
        ]
        chunk_offsets = range(_ROWS_PER_CHUNK, matrix.shape[1], _ROWS_PER_CHUNK)
        total = 0
        for lookup, bin_maps in lookups:
            local_bins = np.stack(
                [
                    bin_map.take(feature_bins)
                    for bin_map, feature_bins in zip(bin_maps, global_bins)
                ]
            )
            total = total + np.concatenate(
                [lookup(chunk) for chunk in np.split(local_bins, chunk_offsets, axis=1)]
            )
        return total

    return evaluate


def _iter_leaf_boxes(nodes: Nodes, padding: int) -> Iterator[LeafBoxes]:
    """Return left-to-right leaf boxes per group of trees, padding each tree with empty boxes to a multiple of ``padding``."""
    tree, node, depth, row_counts = (
        nodes[name].astype(np.int64)
        for name in ("tree_id", "node_id", "node_depth", "n_rows")
    )
    node_keys = tree << 32 | node
    key_order = np.argsort(node_keys)
    leaves = np.flatnonzero(nodes["feature"] < 0)
    leaves = leaves[
        np.lexsort((node[leaves] << (depth.max() - depth[leaves]), tree[leaves]))
    ]

    _, first_leaf, leaf_counts = np.unique(
        tree[leaves], return_index=True, return_counts=True
    )
    tree_offsets = np.concatenate(
        [[0], np.cumsum(-(-leaf_counts // padding) * padding)]
    )
    box_idx = np.arange(len(leaves)) + np.repeat(
        tree_offsets[:-1] - first_leaf, leaf_counts
    )
    shape = (tree_offsets[-1], len(FEATURES))
    boxes = LeafBoxes(
        np.full(shape, np.inf),
        np.full(shape, np.inf),
        np.ones(shape),
        np.zeros(tree_offsets[-1]),
    )
    boxes.low[box_idx] = -np.inf
    boxes.length[box_idx] = depth[leaves] + average_path_length(row_counts[leaves])

    child = leaves
    for _ in range(depth.max()):
        has_parent = node[child] > 1
        box_idx = box_idx[has_parent]
        child = child[has_parent]
        parent = key_order[
            np.searchsorted(
                node_keys, tree[child] << 32 | node[child] >> 1, sorter=key_order
            )
        ]
        interval_idx = (box_idx, nodes["feature"][parent])
        threshold = nodes["threshold"][parent]
        is_right = node[child] % 2 == 1
        boxes.low[interval_idx] = np.maximum(
            boxes.low[interval_idx], np.where(is_right, threshold, -np.inf)
        )
        boxes.high[interval_idx] = np.minimum(
            boxes.high[interval_idx], np.where(is_right, np.inf, threshold)
        )
        boxes.share[interval_idx] *= row_counts[child] / row_counts[parent]
        child = parent

    group_offsets = tree_offsets[_TREES_PER_LOOKUP:-1:_TREES_PER_LOOKUP]
    return map(LeafBoxes, *(np.split(field, group_offsets) for field in boxes))


def _build_bin_bitmasks(
    low: np.ndarray, high: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the upper bin edges defined by the intervals and, for each bin, a bitmask of the intervals containing it."""
    edges = np.union1d(np.append(low, np.inf), high)
    return edges, np.packbits(
        (low < edges[:, None]) & (edges[:, None] <= high), axis=1, bitorder="little"
    )


def _build_path_length_lookup(
    boxes: LeafBoxes, members: Sequence[np.ndarray]
) -> Lookup:
    """Build a path length lookup. ANDing a row's bin bitmasks leaves one set bit per tree, identifying the row's leaf."""
    members = [bitmasks.view("<u8") for bitmasks in members]
    lengths = np.pad(
        np.rint(boxes.length / PATH_LENGTH_UNIT).astype(np.int64).reshape(-1, 64),
        ((0, 0), (0, 1)),
    )
    word_offsets = np.arange(len(lengths)) * 65

    def lookup(bins: np.ndarray) -> np.ndarray:
        leaf_mask = members[0].take(bins[0], axis=0)
        for bitmasks, feature_bins in zip(members[1:], bins[1:]):
            leaf_mask &= bitmasks.take(feature_bins, axis=0)
        # popcount(word - 1) is the index of the word's only set bit. A zero word gives 64, where the padded length is 0.
        leaf_mask -= 1
        return lengths.take(np.bitwise_count(leaf_mask) + word_offsets).sum(axis=1)

    return lookup
