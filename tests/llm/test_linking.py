"""Tests for connected components and LSH bucket search against an all-pairs reference."""

from random import Random

import pytest

from farelens.llm import linking
from farelens.llm.components import connected_components
from farelens.operators import joins
from farelens.sources.scratch import materialize
from tests.building import configured, measure_shuffle_bytes, values
from tests.llm import plain


def get_non_root_nodes(components: dict) -> list[tuple]:
    return sorted((node, root) for node, root in components.items() if node != root)


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = Random(1)
    edges = [(node, node + 1) for node in range(40)] + [
        (700, leaf) for leaf in range(100, 1300)
    ]
    edges += [(rng.randrange(-90, -1), rng.randrange(-90, -1)) for _ in range(60)]
    edges_df = spark.createDataFrame(
        [*edges, *edges[:5], (None, 3)], "id bigint, other bigint"
    )
    assert values(connected_components(edges_df)) == get_non_root_nodes(
        plain.components(range(-90, 1300), edges)
    )


def test_skewed_bucket_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(linking, "ELEMENTS_PER_BLOCK", 300)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 20)
    rng = Random(2)
    sets = {
        item_id: frozenset(rng.sample(range(17), rng.randint(9, 13)))
        for item_id in range(200)
    }
    sets |= {item_id: sets[7] for item_id in range(200, 260)}
    rows = [
        (item_id, hash(elements), sorted(elements), 0)
        for item_id, elements in sets.items()
    ]
    items_df = materialize(
        spark.createDataFrame(
            rows, "id bigint, digest bigint, elements array<bigint>, bucket bigint"
        )
    )
    classes_df = linking.similarity_classes(
        items_df,
        lambda distinct_df: distinct_df.select("id", "bucket"),
        lambda _: items_df.select("id", "elements"),
        80,
    )
    expected = plain.similarity_components(sets, 80)
    assert 20 < len(set(expected.values())) < 180
    assert values(classes_df) == get_non_root_nodes(expected)


def test_sets_are_shuffled_only_for_candidate_comparisons(spark):
    num_items, set_size = 400, 500
    # Each duplicate pair has its own bucket, except for three pairs that collide in one and need the fallback search.
    elements_expr = (
        f"transform(sequence(1, {set_size}), n -> xxhash64(id DIV 2, n)) AS elements"
    )
    duplicates_df = spark.range(num_items).selectExpr(
        "id", "id AS digest", elements_expr, "greatest(id DIV 2, 2) AS bucket"
    )
    items_df, actual = materialize(duplicates_df), []

    def run_linking():
        buckets_df = items_df.select("id", "bucket")
        sets_df = items_df.select("id", "elements")
        actual.extend(
            values(
                linking.similarity_classes(
                    items_df, lambda _: buckets_df, lambda _: sets_df, 80
                )
            )
        )

    with configured(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        assert measure_shuffle_bytes(spark, run_linking) < 3 * num_items * set_size * 8
    assert actual == [(item_id, item_id - 1) for item_id in range(1, num_items, 2)]


def test_buckets_of_exact_duplicates_are_shuffled_at_most_once(spark):
    num_items, num_bands = 400, 500
    buckets_expr = (
        f"transform(sequence(1, {num_bands}), n -> xxhash64(id DIV 2, n)) AS buckets"
    )
    items_df = materialize(
        spark.range(num_items).selectExpr("id", "id DIV 2 AS digest", buckets_expr)
    )
    actual = []

    def explode_buckets(distinct_df):
        return distinct_df.selectExpr("id", "explode(buckets) AS bucket")

    def run_linking():
        sets_df = items_df.selectExpr("id", "buckets AS elements")
        actual.extend(
            values(
                linking.similarity_classes(
                    items_df, explode_buckets, lambda _: sets_df, 80
                )
            )
        )

    with configured(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        assert (
            measure_shuffle_bytes(spark, run_linking)
            < 3 * (num_items // 2) * num_bands * 8
        )
    assert actual == [(item_id, item_id - 1) for item_id in range(1, num_items, 2)]


def test_tune_bands_picks_widest_bands_that_meet_recall_target():
    assert linking.tune_bands(128, 85, 1e-6) == (25, 5)
    assert linking.tune_bands(128, 100, 1e-6) == (1, 128)
    with pytest.raises(ValueError, match="too few"):
        linking.tune_bands(4, 50, 1e-6)
