"""Tests for PII detection and redaction. All addresses, numbers and credentials here are synthetic."""

import hashlib

import pytest
from hypothesis import given
from hypothesis import strategies as st

from farelens.llm import queries
from farelens.llm.kernels.candidates import find_high_confidence_spans
from farelens.llm.personal_data import (
    default_detector,
    find_personal_data,
    fit_detector,
    redact,
)
from farelens.llm.personal_data_examples import generate_synthetic_examples
from tests.building import values
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
    read_texts,
)

PII_FRAGMENTS = [
    "a",
    "_",
    "@",
    ".",
    "-",
    " ",
    "+",
    "(",
    "é",
    "1",
    "0",
    "255",
    "256",
    "1.2",
    "b.c",
    "4111 1111 1111 1111",
    "+1 555",
]


@given(st.lists(st.sampled_from(PII_FRAGMENTS), max_size=25).map("".join))
def test_high_confidence_spans_are_leftmost_validated_matches(text):
    assert find_high_confidence_spans(text) == plain.find_validated_pii_spans(text)


def test_redacts_ambiguous_values_based_on_context(spark):
    expected = {
        "🚕 Mail jo@mail.example.com or +1 (017) 555-0100.": "🚕 Mail [EMAIL] or [PHONE].",
        "Reach 10.0.0.1@host.example now": "Reach [EMAIL] now",
        "Please call 312-555-0142 today": "Please call [PHONE] today",
        "Ask jo.doe [at] example [dot] org about it": "Ask [EMAIL] about it",
        "They were born 1984-03-17 in town": "They were born [BIRTH_DATE] in town",
        "My SSN is 000-12-3456.": "My SSN is [NATIONAL_ID].",
        'set token = "00112233aabbccdd4455eeff66778899a0b1c2d3" here': 'set token = "[SECRET]" here',
    }
    non_pii_texts = [
        "see commit 00112233aabbccdd4455eeff66778899a0b1c2d3 for it",
        "Your order 3125550142 ships on 2024-03-17 at 12:30:45",
        "Licensed under Version 2.0. Note: everything else stays",
        "The war of 1914-1918 cost 1 250 000 lives",
    ]
    texts = dict(enumerate([*expected, *non_pii_texts, *EDGE_CASE_TEXTS]))
    docs_df = documents(spark, texts)
    assert redact(docs_df).columns == docs_df.columns
    assert collect_by_doc_id(redact(docs_df), "text") == {
        doc_id: expected.get(text, text) for doc_id, text in texts.items()
    }


def test_precision_and_recall_on_held_out_examples():
    examples = generate_synthetic_examples(1500, seed=7)
    predictions = [
        {span[:3] for span in default_detector().spans(text)} for text, _ in examples
    ]
    true_positives = sum(
        len(spans & labels) for spans, (_, labels) in zip(predictions, examples)
    )
    assert true_positives > 0.95 * sum(
        map(len, predictions)
    ) and true_positives > 0.95 * sum(len(labels) for _, labels in examples)


def test_fit_detector_learns_from_annotated_data(spark):
    rows = [
        (text, [span for span in spans if span[0] != "phone"])
        for text, spans in generate_synthetic_examples(1500)
    ]
    annotated_df = spark.createDataFrame(
        rows, "text string, spans array<struct<kind: string, start: int, stop: int>>"
    )
    assert [
        span[0]
        for span in fit_detector(annotated_df).spans(
            "call 312-555-0142, SSN: 000-12-3456"
        )
    ] == ["national_id"]
    with pytest.raises(ValueError, match="too few"):
        fit_detector(annotated_df, max_examples=2)


def test_handles_long_texts_duplicate_rows_and_empty_input(spark):
    prefixes = [
        "a" * 300_000,
        "7" * 300_000,
        "1." * 50_000,
        "a-" * 100_000,
        generate_text(1, 40_000),
    ]
    rows = [(None, f"{prefix} and jo@example.com") for prefix in prefixes]
    actual_df = find_personal_data(documents(spark, rows * 2))
    assert values(actual_df, "element_at(spans, -1).start") == sorted(
        len(prefix) + 5 for prefix in prefixes * 2
    )
    assert values(find_personal_data(documents(spark, {}))) == []


def test_sample_corpus_spans_match_reference(spark, corpus_dir):
    rows_by_doc = {
        row.doc_id: row
        for row in queries.personal_data_spans(spark, corpus_dir).collect()
    }
    for doc_id, text in read_texts(corpus_dir).items():
        expected_spans, row = (
            sorted(plain.find_validated_pii_spans(text), key=lambda span: span[1]),
            rows_by_doc[doc_id],
        )
        serialized_spans = [
            f"{kind}:{start}:{stop}" for kind, start, stop in expected_spans
        ]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in expected_spans)
            for kind in ("email", "ip", "card", "phone")
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span in serialized_spans
        ] == serialized_spans
        assert bool(row.spans) == bool(
            expected_spans
            or 'token = "' in text.lower()
            or "AKIA" in text
            or "password=" in text
        )
