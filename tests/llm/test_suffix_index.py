"""Tests for the suffix array index, checked against a reference that tracks all previously seen substrings."""

import hashlib
from random import Random

import pytest

from farelens.frames import union_all
from farelens.llm import queries, suffix_index
from farelens.llm.suffix_index import (
    SuffixIndex,
    remove_repeated_strings,
    documents_to_passages,
)
from tests.building import values
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
    read_texts,
)


def generate_overlapping_texts(count: int) -> dict[int, str]:
    """Generate texts with shared boilerplate and substrings of a common source, sized near the minimum match length."""
    rng = Random(1)
    source_text = generate_text(0, 400, "fr")

    def sample_substring() -> str:
        start = rng.randrange(len(source_text))
        return source_text[start : start + rng.randint(35, 70)] + rng.choice(
            ["", "\0", generate_text(rng.random(), 5)]
        )

    return {
        3 * i
        - 9: f"{sample_substring()}{sample_substring()} All rights reserved by the authors. {sample_substring()}"
        for i in range(count)
    }


@pytest.mark.parametrize(
    ("batches", "bytes_per_shard", "hot"), [(1, 10**6, 10**6), (5, 2000, 10)]
)
def test_deduplication_is_independent_of_batch_and_shard_counts(
    spark, monkeypatch, batches, bytes_per_shard, hot
):
    monkeypatch.setattr(suffix_index, "BYTES_PER_INDEX_SHARD", bytes_per_shard)
    monkeypatch.setattr(suffix_index, "BYTES_PER_SCREEN_SHARD", 10 * bytes_per_shard)
    monkeypatch.setattr(suffix_index, "HOT_OCCURRENCES", hot)
    boundary_texts = [
        "y" * 49,
        "y" * 49,
        "y" * 50,
        "y" * 50,
        "\0" * 60,
        "\0" * 51,
        "ab" * 3000,
        "ba" * 40,
        generate_text(5, 30) * 2,
    ]
    texts = generate_overlapping_texts(120) | dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *EDGE_CASE_TEXTS,
                *boundary_texts,
                generate_text(6, 40_000),
            ],
            start=1000,
        )
    )
    deduplicated_df = remove_repeated_strings(documents(spark, texts), batches=batches)
    assert collect_by_doc_id(
        deduplicated_df, "runs", "kept"
    ) == plain.remove_duplicate_substrings(texts, 50)


def test_removals_match_reference_on_stored_corpus(spark, corpus_dir):
    texts = read_texts(corpus_dir)
    expected = {
        doc_id: (
            len(texts[doc_id].encode()),
            sum(stop - start for start, stop in removed_spans),
            len(removed_spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, (
            removed_spans,
            retained_bytes,
        ) in plain.remove_duplicate_substrings(texts, 50).items()
    }
    removals_df = queries.repeated_string_removals(spark, corpus_dir)
    assert (
        collect_by_doc_id(removals_df, "n_bytes", "n_removed", "n_spans", "kept_sha256")
        == expected
    )


def test_saved_index_adds_batches_incrementally_and_merges_equal_levels(
    spark, tmp_path
):
    texts = generate_overlapping_texts(50)
    index_path = str(tmp_path)
    SuffixIndex(depth=40, shards=3).save(spark, index_path)
    span_dfs, level_counts = [], []
    for offset in range(0, 50, 10):
        batch_df = documents(spark, list(texts.items())[offset : offset + 10])
        index, batch_spans_df = SuffixIndex.load(spark, index_path).add(
            documents_to_passages(batch_df)
        )
        index.save(spark, index_path)
        span_dfs.append(batch_spans_df)
        level_counts.append(len(index.levels))
    assert level_counts == [1, 1, 2, 1, 2]
    expected = {
        doc_id: spans
        for doc_id, (spans, _) in plain.remove_duplicate_substrings(texts, 40).items()
        if spans
    }
    assert collect_by_doc_id(union_all(span_dfs), "runs") == expected
    with pytest.raises(ValueError, match="only ids above"):
        index.add(documents(spark, {0: "too early"}))


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    rows = [(doc_id, "z" * 60) for doc_id in (1, 1, 2, 2, None)]
    deduplicated_df = remove_repeated_strings(documents(spark, rows))
    assert values(deduplicated_df, "doc_id", "length(kept)") == [
        (1, 60),
        (1, 60),
        (2, 0),
        (2, 0),
        (None, 60),
    ]
    assert remove_repeated_strings(documents(spark, {})).collect() == []
