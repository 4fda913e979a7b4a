"""Grow a batch of isolation trees, level by level, from a pool of rows sampled by Spark."""

import numpy as np
import pyarrow as pa

from farelens.schema import FEATURES


def draw_tree_samples(
    population_size: int, trees: int, sample_size: int, seed: int
) -> np.ndarray:
    """Return each tree's row indices into a pool that is a randomly ordered uniform sample of the population.

    Each tree independently samples indices from the full population. The distinct indices are mapped to the pool's
    first rows, so samples overlap exactly as often as if each tree had sampled the table directly.
    """
    rng = np.random.default_rng(seed)
    indices = np.stack(
        [
            rng.choice(
                population_size, min(sample_size, population_size), replace=False
            )
            for _ in range(trees)
        ]
    )
    return np.unique(indices, return_inverse=True)[1].reshape(indices.shape)


def grow_trees(
    pool: pa.Table, sample_indices: np.ndarray, tree_ids: range, seed: int
) -> pa.Table:
    """Grow each tree on its row of ``sample_indices`` and return the node table. The pool's row order does not matter."""
    pool = pool.sort_by([(name, "ascending") for name in ("ticket", *FEATURES)])
    sample_size = sample_indices.shape[1]
    max_depth = (sample_size - 1).bit_length()
    rng = np.random.default_rng([seed, tree_ids.stop])
    matrix = np.column_stack(
        [pool[name].to_numpy()[sample_indices[tree_ids].ravel()] for name in FEATURES]
    )
    tree = np.repeat(tree_ids, sample_size)
    node = np.ones_like(tree)

    levels = []
    while len(tree):
        order = np.lexsort((node, tree))
        tree, node, matrix = tree[order], node[order], matrix[order]
        node_offsets = np.flatnonzero(np.diff(tree << 32 | node, prepend=-1))
        row_counts = np.diff(node_offsets, append=len(tree))
        feature, threshold = _choose_random_splits(
            matrix, node_offsets, rng, allowed=len(levels) < max_depth
        )
        level = {
            "tree_id": tree[node_offsets].astype(np.int32),
            "node_id": node[node_offsets].astype(np.int32),
            "node_depth": np.full(len(node_offsets), len(levels), np.int32),
            "feature": feature.astype(np.int32),
            "threshold": threshold,
            "n_rows": row_counts,
        }
        levels.append(pa.table(level))

        feature, threshold = np.repeat(feature, row_counts), np.repeat(
            threshold, row_counts
        )
        node = 2 * node + (matrix[np.arange(len(tree)), feature] > threshold)
        tree, node, matrix = (values[feature >= 0] for values in (tree, node, matrix))
    return pa.concat_tables(levels)


def _choose_random_splits(
    matrix: np.ndarray,
    node_offsets: np.ndarray,
    rng: np.random.Generator,
    allowed: bool,
) -> tuple[np.ndarray, np.ndarray]:
    """Choose a random non-constant feature and a threshold within its range for each node; -1 and 0 for a leaf."""
    low, high = np.minimum.reduceat(matrix, node_offsets), np.maximum.reduceat(
        matrix, node_offsets
    )
    is_splittable = (low < high) & allowed
    feature = np.where(is_splittable, rng.random(is_splittable.shape), -1).argmax(
        axis=1
    )
    low, high = (
        bounds[np.arange(len(node_offsets)), feature] for bounds in (low, high)
    )
    threshold = np.minimum(rng.uniform(low, high), np.nextafter(high, low))
    has_split = is_splittable.any(axis=1)
    return np.where(has_split, feature, -1), np.where(has_split, threshold, 0.0)
