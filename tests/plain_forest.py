"""Naive reference implementations of isolation forest and Shapley values, used to verify the optimised versions."""

import math
from itertools import combinations
from random import Random

import numpy as np

# Maps each node ID to (feature index, threshold, training row count).
Tree = dict[int, tuple[int, float, int]]


def expected_depth(n_rows: int) -> float:
    return (
        n_rows - 1
        if n_rows <= 2
        else 2 * (math.log(n_rows - 1) + 0.5772156649015329) - 2 * (n_rows - 1) / n_rows
    )


def build_tree(points: np.ndarray, rng: Random, sample_size: int = 256) -> Tree:
    sample = points[rng.sample(range(len(points)), min(sample_size, len(points)))]
    tree, stack = {}, [(1, sample)]
    while stack:
        node_id, rows = stack.pop()
        splittable_features = np.flatnonzero(np.ptp(rows, axis=0)).tolist()
        if not splittable_features or node_id.bit_length() - 1 == math.ceil(
            math.log2(len(sample))
        ):
            tree[node_id] = (-1, 0.0, len(rows))
            continue
        feature = rng.choice(splittable_features)
        threshold = rng.uniform(rows[:, feature].min(), rows[:, feature].max())
        tree[node_id] = (feature, float(threshold), len(rows))
        left_mask = rows[:, feature] <= threshold
        stack += [(2 * node_id, rows[left_mask]), (2 * node_id + 1, rows[~left_mask])]
    return tree


def expected_path_lengths(
    tree: Tree, points: np.ndarray, coalition: tuple[int, ...], node_id: int = 1
) -> np.ndarray:
    """Return each point's expected path length, following splits on coalition features and weighting other splits by row count."""
    feature, threshold, n_rows = tree[node_id]
    if feature < 0:
        return np.full(
            len(points), node_id.bit_length() - 1 + expected_depth(n_rows), dtype=float
        )
    left, right = (
        expected_path_lengths(tree, points, coalition, child_id)
        for child_id in (2 * node_id, 2 * node_id + 1)
    )
    if feature in coalition:
        return np.where(points[:, feature] <= threshold, left, right)
    return (left * tree[2 * node_id][2] + right * tree[2 * node_id + 1][2]) / n_rows


def raw_scores(trees: list[Tree], points: np.ndarray) -> np.ndarray:
    mean_path_lengths = np.mean(
        [expected_path_lengths(tree, points, tuple(range(7))) for tree in trees], axis=0
    )
    return -(2 ** (-mean_path_lengths / expected_depth(trees[0][1][2])))


def shapley(trees: list[Tree], points: np.ndarray) -> np.ndarray:
    coalitions = [
        coalition for size in range(8) for coalition in combinations(range(7), size)
    ]
    coalition_values = {
        coalition: np.mean(
            [expected_path_lengths(tree, points, coalition) for tree in trees], axis=0
        )
        for coalition in coalitions
    }
    shapley_values = np.zeros(points.shape)
    for coalition in coalitions:
        for feature in set(range(7)) - set(coalition):
            marginal_contribution = (
                coalition_values[tuple(sorted([*coalition, feature]))]
                - coalition_values[coalition]
            )
            shapley_values[:, feature] += marginal_contribution / (
                7 * math.comb(6, len(coalition))
            )
    return shapley_values


def trees_to_rows(trees: list[Tree], version: int = 1) -> list[dict]:
    columns = (
        "model_version",
        "tree_id",
        "node_id",
        "node_depth",
        "feature",
        "threshold",
        "n_rows",
    )
    return [
        dict(
            zip(columns, (version, tree_id, node_id, node_id.bit_length() - 1, *split))
        )
        for tree_id, tree in enumerate(trees)
        for node_id, split in tree.items()
    ]


def rows_to_trees(nodes: list) -> list[Tree]:
    trees = {}
    for node in nodes:
        trees.setdefault(node.tree_id, {})[node.node_id] = (
            node.feature,
            node.threshold,
            node.n_rows,
        )
    return [trees[tree_id] for tree_id in range(len(trees))]
