"""Tests for SetSketch near-deduplication against an all-pairs reference."""

import numpy as np
import pytest

from farelens.llm import queries
from farelens.llm.kernels.registers import JointLikelihood, compute_registers
from farelens.llm.near_duplicates import (
    drop_near_duplicates,
    merge_sketches,
    near_duplicate_components,
    sketch_documents,
)
from tests.building import values
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
    perturb_text,
    read_texts,
)


def assert_matches_brute_force(actual_df, texts):
    shingle_sets = {doc_id: plain.shingles(text) for doc_id, text in texts.items()}
    roots = plain.similarity_components(shingle_sets, 85)
    expected = {
        doc_id: (len(shingle_sets[doc_id]), root, root == doc_id)
        for doc_id, root in roots.items()
    }
    assert (
        collect_by_doc_id(actual_df, "n_shingles", "component_id", "kept") == expected
    )


def test_sample_corpus_matches_brute_force(spark, corpus_dir):
    assert_matches_brute_force(
        queries.near_duplicate_groups(spark, corpus_dir), read_texts(corpus_dir)
    )


def test_edge_case_and_near_threshold_texts_match_brute_force(spark):
    words = [f"w{index}" for index in range(24)]
    threshold_pair = [" ".join(words), " ".join(words[:21])]
    near_threshold_texts = [
        perturb_text(generate_text(0, 150), seed % 5, seed) for seed in range(150)
    ]
    long_texts = [
        generate_text(1, 50_000),
        perturb_text(generate_text(1, 50_000), 20, 0).upper(),
    ]
    texts = dict(
        enumerate(
            [
                *threshold_pair,
                *EDGE_CASE_TEXTS,
                *EDGE_CASE_TEXTS,
                "É",
                "é",
                *near_threshold_texts,
                *long_texts,
            ],
            start=-1,
        )
    )
    actual_df = near_duplicate_components(documents(spark, texts), threshold_pct=85)
    assert_matches_brute_force(actual_df, texts)
    assert collect_by_doc_id(actual_df, "component_id")[0] == -1


def test_keeps_one_row_per_component_and_preserves_columns(spark):
    rows = [
        (5, generate_text(1)),
        (2, perturb_text(generate_text(1), 1, 0)),
        (3, generate_text(2)),
        (3, generate_text(2)),
        (None, generate_text(2)),
        (8, None),
        (9, ""),
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert (values(deduplicated_df, "doc_id"), deduplicated_df.columns) == (
        [2, 3, 8, 9, None],
        docs_df.columns,
    )


def test_merged_sketches_equal_sketch_of_union(spark):
    parts = [(1, generate_text(1, 900)), (1, generate_text(2, 900)), (1, None)]
    union = (2, f"{parts[0][1]} {parts[1][1]}")
    merged_df = merge_sketches(
        sketch_documents(documents(spark, [*parts, union]), shingle_words=1), "doc_id"
    )
    sketches = collect_by_doc_id(merged_df, "registers", "estimated_shingles")
    assert sketches[1] == sketches[2]
    assert sketches[1][1] == pytest.approx(len(set(union[1].lower().split())), rel=0.25)


@pytest.mark.parametrize(
    ("size", "other_size", "common"),
    [(1000, 1000, 920), (1000, 500, 400), (20, 17, 17), (50, 50, 0)],
)
def test_joint_estimate_approximates_jaccard_similarity(size, other_size, common):
    hashes = np.random.default_rng(3).integers(
        0, 2**64, (300, size + other_size - common), np.uint64
    )
    subsets = (hashes[:, :size], hashes[:, -other_size:])
    registers = (
        compute_registers(subset.ravel(), subset.shape[1] * np.arange(301), 128)
        for subset in subsets
    )
    errors = (
        JointLikelihood(
            *registers, np.full(300, size), np.full(300, other_size)
        ).estimate()
        - common / hashes.shape[1]
    )
    assert abs(errors.mean()) < 0.01 and errors.std() < 0.045
