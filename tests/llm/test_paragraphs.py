"""Tests for paragraph deduplication, using an all-pairs reference and injected duplicate passages."""

from random import Random

from farelens.llm import queries
from farelens.llm.paragraphs import remove_repeated_paragraphs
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


def test_keeps_near_duplicate_paragraphs_only_in_first_document(spark):
    rng = Random(1)
    paragraphs = {
        (doc_id, line_no): perturb_text(
            generate_text(rng.randrange(40), rng.choice([10, 90, 100])),
            rng.randrange(4),
            doc_id,
        )
        for doc_id in range(60)
        for line_no in range(4)
    }
    shingle_sets = {
        key: plain.shingles(text)
        for key, text in paragraphs.items()
        if len(plain.words(text)) >= 20
    }
    duplicate_keys = {
        key
        for key, root in plain.similarity_components(shingle_sets, 80).items()
        if root[0] < key[0]
    }

    def join_paragraphs(doc_id: int, excluded_keys=()) -> str:
        return "".join(
            f"{paragraphs[doc_id, line_no]}\n"
            for line_no in range(4)
            if (doc_id, line_no) not in excluded_keys
        )

    docs_df = documents(
        spark, {doc_id: join_paragraphs(doc_id) for doc_id in range(60)}
    )
    assert 20 < len(duplicate_keys) < len(shingle_sets) - 40
    cleaned_df = remove_repeated_paragraphs(docs_df, passage_words=0)
    assert collect_by_doc_id(cleaned_df, "text") == {
        doc_id: join_paragraphs(doc_id, duplicate_keys) for doc_id in range(60)
    }


def test_removes_quoted_passages_and_preserves_edge_case_rows(spark):
    passage = generate_text(1, 50, "fr")
    long_text = generate_text(2, 50_000)
    unchanged_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, f"{passage}\n{passage}"),
        (None, passage),
        (21, long_text),
        (21, long_text),
    ]
    texts_with_passage = {
        doc_id: f"{generate_text(doc_id, 200)} {passage} {generate_text(doc_id + 100, 200)}"
        for doc_id in range(30, 40)
    }
    cleaned_df = remove_repeated_paragraphs(
        documents(
            spark, [*unchanged_rows, *texts_with_passage.items(), (50, long_text)]
        )
    )
    expected = values(documents(spark, unchanged_rows), "doc_id", "coalesce(text, '')")
    assert (
        values(cleaned_df.filter("doc_id < 30 OR doc_id IS NULL"), "doc_id", "text")
        == expected
    )
    actual = collect_by_doc_id(cleaned_df, "text")
    for doc_id in texts_with_passage:
        assert actual[doc_id].startswith(generate_text(doc_id, 200)) and actual[
            doc_id
        ].endswith(generate_text(doc_id + 100, 200))
        assert len(plain.words(actual[doc_id])) <= 425
    assert actual[50].strip() == ""


def test_removes_long_duplicates_and_preserves_unique_text_in_sample_corpus(
    spark, corpus_dir
):
    removed_counts = collect_by_doc_id(
        queries.paragraph_removals(spark, corpus_dir), "n_removed"
    )
    ngram_indexes = {5: {}, 50: {}}
    for doc_id, text in sorted(read_texts(corpus_dir).items()):
        words = plain.words(text.lower())
        duplicate_counts = {
            size: sum(
                first_doc_by_ngram.setdefault(
                    tuple(words[start : start + size]), doc_id
                )
                < doc_id
                for start in range(len(words) - size + 1)
            )
            for size, first_doc_by_ngram in ngram_indexes.items()
        }
        assert removed_counts[doc_id] > 0 or not duplicate_counts[50]
        assert removed_counts[doc_id] == 0 or duplicate_counts[5]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_paragraphs(documents(spark, {})).collect() == []
