"""Tests for training, scoring and Shapley values against a reference isolation forest implementation."""

import math
from random import Random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from farelens.forest import model
from farelens.forest.explanation import compute_shapley_values
from farelens.forest.model import Forest
from farelens.forest.scoring import label_trips, with_scores
from farelens.forest.training import ForestSettings, fit_forest
from farelens.kernels.growth import draw_tree_samples
from farelens.schema import FEATURES, VERSIONED_NODE_SCHEMA
from tests import plain_forest
from tests.building import make_df, values
from tests.comparing import assert_same_rows

PHI_COLUMNS = [f"phi_{name}" for name in FEATURES]

SMALL_TREE = {
    1: (0, 2.0, 8),
    2: (1, 0.0, 7),
    3: (-1, 0.0, 1),
    4: (-1, 0.0, 5),
    5: (-1, 0.0, 2),
}


def create_features_df(spark, points):
    return spark.createDataFrame(
        pa.table({"id": np.arange(len(points))} | dict(zip(FEATURES, points.T)))
    )


def create_forest(spark, trees):
    return Forest.load(
        make_df(spark, plain_forest.trees_to_rows(trees), VERSIONED_NODE_SCHEMA)
    )


def generate_gaussian_points(num_rows: int) -> np.ndarray:
    return np.random.default_rng(num_rows).normal(size=(num_rows, 7)).round(2)


def test_single_tree_matches_hand_computed_values(spark):
    points = np.pad(
        np.array([[0, -1], [0, 1], [3, 1], [2, 0]], float), ((0, 0), (0, 5))
    )
    features_df = create_features_df(spark, points)
    forest = create_forest(spark, [SMALL_TREE])
    shapley_df = compute_shapley_values(
        with_scores(features_df, forest), forest, "id", "raw_score"
    )
    actual = np.array(
        values(shapley_df, "id", "base_value", "path_length", "raw_score", *PHI_COLUMNS)
    )
    expected = [
        [3.579388, 4.327020, -0.402564, 0.392181, 0.355452],
        [3.579388, 3.0, -0.532139, 0.309242, -0.888629],
        [3.579388, 1.0, -0.810355, -2.164694, -0.414694],
        [3.579388, 4.327020, -0.402564, 0.392181, 0.355452],
    ]
    np.testing.assert_allclose(actual[:, 1:6], expected, atol=1e-6)
    assert not actual[:, 6:].any()


def test_scores_match_tree_traversal(spark):
    points = generate_gaussian_points(12_000)
    rng = Random(1)
    trees = [plain_forest.build_tree(points, rng, sample_size=2048) for _ in range(30)]
    scores = values(
        with_scores(
            create_features_df(spark, points).coalesce(1), create_forest(spark, trees)
        ),
        "id",
        "raw_score",
    )
    np.testing.assert_allclose(
        np.array(scores)[:, 1], plain_forest.raw_scores(trees, points), rtol=1e-12
    )


def test_shapley_values_match_brute_force_enumeration(spark):
    points = generate_gaussian_points(300)
    rng = Random(2)
    trees = [plain_forest.build_tree(points, rng) for _ in range(27)]
    shapley_df = compute_shapley_values(
        create_features_df(spark, points), create_forest(spark, trees), "id"
    )
    actual = np.array(values(shapley_df, "id", *PHI_COLUMNS))[:, 1:]
    np.testing.assert_allclose(actual, plain_forest.shapley(trees, points), atol=1e-12)


@pytest.mark.parametrize("rows", [2, 5, 100, 256])
def test_trees_satisfy_split_and_stopping_criteria(spark, rows):
    points = generate_gaussian_points(rows) * [1, 1, 0, 1, 1, 1, 1]
    points[: rows // 3] = points[0]
    trees = plain_forest.rows_to_trees(
        fit_forest(
            create_features_df(spark, points), ForestSettings(trees=30)
        ).collect()
    )
    assert len(trees) == 30
    for tree in trees:
        queue, visited = [(1, points)], set()
        for node_id, node_points in queue:
            feature, threshold, size = tree[node_id]
            visited.add(node_id)
            should_be_leaf = not np.ptp(
                node_points, axis=0
            ).any() or node_id.bit_length() - 1 == math.ceil(math.log2(rows))
            assert (
                size == len(node_points) > 0
                and ((feature, threshold) == (-1, 0)) == should_be_leaf
            )
            if not should_be_leaf:
                left_mask = node_points[:, feature] <= threshold
                queue += [
                    (2 * node_id, node_points[left_mask]),
                    (2 * node_id + 1, node_points[~left_mask]),
                ]
        assert visited == set(tree)


def test_training_depends_on_seed_but_not_row_order(spark):
    points = np.concatenate([generate_gaussian_points(30_000), np.zeros((15_000, 7))])
    nodes_df = fit_forest(create_features_df(spark, points))
    assert values(nodes_df.where("node_id = 1"), "n_rows") == [256] * 100
    assert_same_rows(
        fit_forest(create_features_df(spark, points[::-1]).repartition(7)), nodes_df
    )
    assert values(
        fit_forest(create_features_df(spark, points), ForestSettings(seed=1))
    ) != values(nodes_df)


def test_injected_outliers_score_lowest(spark):
    points = generate_gaussian_points(2001)
    points[:20] += np.random.default_rng(0).choice([-8, 8], (20, 7))
    features_df = create_features_df(spark, points)
    labelled_pdf = pd.DataFrame(
        label_trips(features_df, Forest.load(fit_forest(features_df)), "id")
        .toArrow()
        .to_pydict()
    )
    assert set(labelled_pdf.nsmallest(20, "anomaly_score").id) == set(range(20))
    assert (
        labelled_pdf.is_anomaly.sum() == 100
        and (labelled_pdf.anomaly_score == 0).sum() == 1
    )


def test_trips_at_threshold_are_not_flagged(spark):
    points = np.zeros((100, 7))
    points[:30, 0] = 3
    labelled_df = label_trips(
        create_features_df(spark, points), create_forest(spark, [SMALL_TREE])
    )
    assert values(labelled_df, "min(anomaly_score)", "sum(is_anomaly)") == [(0.0, 0)]


def test_training_requires_at_least_two_trips(spark):
    with pytest.raises(ValueError, match="at least two trips"):
        fit_forest(create_features_df(spark, generate_gaussian_points(1)))


def test_rejects_empty_or_oversized_forest(spark, monkeypatch):
    with pytest.raises(ValueError, match="between 1 and"):
        Forest.newest(make_df(spark, [], VERSIONED_NODE_SCHEMA))
    monkeypatch.setattr(model, "MAX_NODES", 4)
    with pytest.raises(ValueError, match="between 1 and 4 nodes"):
        create_forest(spark, [SMALL_TREE])


@pytest.mark.parametrize(
    ("population", "expected"), [(100, 100), (71_500, 21_550), (10**12, 25_600)]
)
def test_tree_sample_overlap_matches_independent_sampling(population, expected):
    samples = draw_tree_samples(population, trees=100, sample_size=256, seed=42)
    assert all(len(set(sample)) == min(256, population) for sample in samples)
    assert (
        samples.max() + 1
        == len(np.unique(samples))
        == pytest.approx(expected, rel=0.01)
    )
