"""Tests for the quality rules, checked against reference counts and labelled documents."""

import math

import pytest

from farelens.llm import queries
from farelens.llm.quality import (
    QualityRules,
    drop_low_quality,
    jensen_shannon_distance,
    judge_documents,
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

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def test_counts_match_reference_for_edge_case_and_long_texts(spark):
    repetitive_texts = [
        "a b c a b c d",
        "a a a a",
        "x\n \nx\n \n\nx\r\nx <#> $",
        "\u2028\n\u2028",
        generate_text(1, 60_000) * 2,
    ]
    texts = dict(enumerate([*EDGE_CASE_TEXTS, *repetitive_texts]))
    actual = collect_by_doc_id(judge_documents(documents(spark, texts)), *COUNT_COLUMNS)
    assert actual == {doc_id: plain.text_counts(text) for doc_id, text in texts.items()}
    assert actual[len(EDGE_CASE_TEXTS)] == (7, 7, 0, 0, 6)


def test_jensen_shannon_distance_matches_known_values(spark):
    pairs = [("1, 3", "2, 6"), ("5, 0", "0, 2"), ("1, 0", "1, 1"), ("0, 0", "1, 1")]
    actual = values(
        spark.range(1),
        *(jensen_shannon_distance(f"array({a})", f"array({b})") for a, b in pairs),
    )
    assert actual == [(0, 1, pytest.approx(math.sqrt(1.5 - 0.75 * math.log2(3))), None)]


def test_drops_low_quality_documents_even_when_their_duplicates_dominate(spark):
    # The low-quality rows are synthetic, built by deliberately corrupting normal text.
    clean_rows = [
        (doc_id, generate_text(doc_id, 200, lang), lang)
        for doc_id, lang in enumerate(["en", "de"] * 20)
    ]
    edge_case_rows = [
        (None, generate_text(50), None),
        (50, generate_text(51), "xx"),
        clean_rows[0],
    ]
    low_quality_rows = [
        *(
            (doc_id, generate_text(60).upper().replace(" ", "!! "), "en")
            for doc_id in range(100, 160)
        ),
        (None, generate_text(61).replace(" ", "$$$ "), "en"),
        (
            0,
            " ".join(word for word in generate_text(62, 1500).split() if len(word) > 4),
            "en",
        ),
        (63, generate_text(63, 1000, "fr"), "de"),
        (64, generate_text(64, 49), "en"),
        (65, generate_text(65, 40) * 3, "en"),
        (66, None, "en"),
    ]
    docs_df = documents(spark, clean_rows + edge_case_rows + low_quality_rows)
    filtered_df = drop_low_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert values(filtered_df, "doc_id", "text") == values(
        documents(spark, clean_rows + edge_case_rows), "doc_id", "text"
    )


def test_rejects_short_menus_and_keeps_short_prose(spark):
    # The navigation menus are synthetic: generated words separated by pipes.
    menus = {100 + i: " | ".join(generate_text(100 + i, 30).split()) for i in range(10)}
    texts = (
        {i: generate_text(i, 50 + 5 * i) for i in range(40)}
        | menus
        | {200: "a | b | c | d | e | f"}
    )
    rules = QualityRules(min_words=10, max_character_distance=1)
    actual = collect_by_doc_id(
        judge_documents(documents(spark, texts), rules), "kept", "word_distance IS NULL"
    )
    assert actual == {doc_id: (doc_id not in menus, doc_id == 200) for doc_id in texts}


def test_empty_input_returns_no_rows(spark):
    assert values(drop_low_quality(documents(spark, {}))) == []


def test_verdicts_agree_with_held_out_labels(spark, corpus_dir):
    verdicts_df = queries.quality_verdicts(spark, corpus_dir)
    counts_by_doc_id = {
        doc_id: plain.text_counts(text)
        for doc_id, text in read_texts(corpus_dir).items()
    }
    expected = {
        doc_id: (*counts, counts[0] < 50 or 2 * counts[4] > counts[0])
        for doc_id, counts in counts_by_doc_id.items()
    }
    assert collect_by_doc_id(verdicts_df, *COUNT_COLUMNS, "base_failed") == expected
    labelled_df = verdicts_df.filter("NOT base_failed").join(
        spark.read.parquet(f"{corpus_dir}/labels.parquet"), "doc_id"
    )
    [(good_pass_rate, bad_pass_rate)] = values(
        labelled_df,
        *(f"avg(int(kept)) FILTER (WHERE quality = {label})" for label in (1, 0)),
    )
    assert good_pass_rate > 0.99 and bad_pass_rate < 0.1
