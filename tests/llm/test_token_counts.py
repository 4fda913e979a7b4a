"""Tests for segment tree token counts, checked against re-encoding the full text."""

import os
from random import Random

import pytest

from farelens.llm import queries
from farelens.llm.personal_data import redact
from farelens.llm.token_counts import apply_edits, build_segment_trees
from farelens.sources.scratch import materialize
from tests.building import values
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
    read_texts,
)

TOKENIZER_EDGE_CASES = [
    "",
    " ",
    "  ",
    "\n\n",
    "\u00a0",
    "\u3000",
    "'s",
    "'",
    "é",
    "🚕",
    "42",
    "! !",
    "<|endoftext|>",
    "word",
    generate_text(9, 200),
]


def edits(spark, rows):
    return spark.createDataFrame(
        rows, "doc_id bigint, start int, stop int, replacement string"
    )


def test_counts_stay_correct_across_successive_random_edits(spark, encode):
    rng = Random(1)
    random_texts = [
        "".join(rng.choices(TOKENIZER_EDGE_CASES, k=rng.randrange(1, 150)))
        for _ in range(150)
    ]
    texts = dict(enumerate([*EDGE_CASE_TEXTS, *random_texts]))
    docs_df = documents(spark, texts)
    trees_df = materialize(build_segment_trees(docs_df))
    for _ in range(3):
        assert collect_by_doc_id(trees_df, "n_tokens") == {
            doc_id: len(encode(text)) for doc_id, text in texts.items()
        }
        edit_rows = []
        for doc_id in texts:
            text = texts[doc_id] or ""
            starts = sorted(set(rng.choices(range(len(text) + 1), k=8)), reverse=True)
            for start, max_stop in zip(starts, [len(text), *starts]):
                stop = min(start + rng.choice([0, 1, 3, 900]), max_stop)
                replacement = rng.choice(TOKENIZER_EDGE_CASES)
                edit_rows.append((doc_id, start, stop, replacement))
                text = text[:start] + replacement + text[stop:]
            texts[doc_id] = text
        docs_df = trees_df = materialize(
            apply_edits(docs_df, trees_df, edits(spark, edit_rows))
        )
    assert collect_by_doc_id(trees_df, "text", "n_tokens") == {
        doc_id: (text, len(encode(text))) for doc_id, text in texts.items()
    }


def test_small_edit_avoids_reencoding_full_text(spark, encode):
    text = generate_text(1, 80_000)
    docs_df = documents(spark, {1: text, 2: "untouched"})
    [row] = apply_edits(
        docs_df,
        build_segment_trees(docs_df),
        edits(spark, [(1, 200_000, 200_005, " x ")]),
    ).collect()
    assert (
        row.n_tokens == len(encode(f"{text[:200_000]} x {text[200_005:]}"))
        and row.n_reencoded < 600
    )


def test_handles_invalid_edits_duplicate_rows_and_empty_input(spark):
    docs_df = documents(spark, [(1, "abcdef"), (1, "abcdef"), (None, "abcdef")])
    invalid_edits = [
        (1, 2, 4, "overlap"),
        (1, 5, 4, "backwards"),
        (1, -1, 0, "early"),
        (1, None, 1, "?"),
        (None, 0, 1, "?"),
    ]
    edits_df = edits(
        spark,
        [
            (1, 1, 3, None),
            (1, 1, 3, None),
            (1, 90, 99, "!"),
            (7, 0, 1, "absent"),
            *invalid_edits,
        ],
    )
    assert values(
        apply_edits(docs_df, build_segment_trees(docs_df), edits_df), "text", "n_edits"
    ) == [("adef!", 2)]
    empty_df = documents(spark, {})
    assert values(apply_edits(empty_df, build_segment_trees(empty_df), edits_df)) == []


def test_counts_reflect_redaction_of_stored_corpus(spark, corpus_dir, encode):
    redacted_texts = collect_by_doc_id(
        redact(spark.read.parquet(f"{corpus_dir}/documents.parquet")), "text"
    )
    expected = {
        doc_id: (len(encode(text)), len(encode(redacted_texts[doc_id])))
        for doc_id, text in read_texts(corpus_dir).items()
    }
    assert (
        collect_by_doc_id(
            queries.token_counts_after_redaction(spark, corpus_dir),
            "n_tokens",
            "n_tokens_edited",
        )
        == expected
    )


def test_rejects_tokenizer_that_normalises_text(spark):
    with pytest.raises(ValueError, match="byte-level"):
        build_segment_trees(
            documents(spark, {}),
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"),
        )
