"""Tests for spot signatures and pruned matching, checked against reference chains and an all-pairs comparison."""

from itertools import islice

import pytest
import regex

from farelens.llm.spot_signatures import (
    SpotSignatureSettings,
    fingerprint_documents,
    jaccard_similarity,
    matching_classes,
)
from farelens.sources.scratch import materialize
from tests.building import values
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
    perturb_text,
)


def reference_spot_signatures(
    text: str | None, scheme: SpotSignatureSettings = SpotSignatureSettings()
) -> set:
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
    anchor_positions = [
        pos for pos, word in enumerate(words) if word in scheme.anchors
    ] or range(len(words))
    step = scheme.spot_distance

    def build_chain(anchor_pos: int) -> list[str]:
        content_words = (
            words[pos]
            for pos in range(anchor_pos + 1, len(words))
            if words[pos] not in scheme.anchors
        )
        return list(islice(content_words, step - 1, step * scheme.chain_length, step))

    return {
        (words[anchor_pos], *build_chain(anchor_pos)) for anchor_pos in anchor_positions
    } or {text or ""}


@pytest.mark.parametrize(
    "scheme",
    [
        SpotSignatureSettings(),
        SpotSignatureSettings(
            frozenset({"the", "of"}), chain_length=2, spot_distance=2
        ),
    ],
)
def test_signature_jaccard_similarity_matches_reference(spark, scheme):
    pairs = [
        (generate_text(seed), perturb_text(generate_text(seed), seed, 0))
        for seed in range(30)
    ]
    pairs += [("", ""), ("?", "!"), ("x y z w", "y z w")]
    pairs_df = spark.createDataFrame(
        [(doc_id, *pair) for doc_id, pair in enumerate(pairs)],
        "doc_id int, a string, b string",
    )
    expected = [
        len(reference_spot_signatures(a, scheme) & reference_spot_signatures(b, scheme))
        / len(
            reference_spot_signatures(a, scheme) | reference_spot_signatures(b, scheme)
        )
        for a, b in pairs
    ]
    signatures_df = pairs_df.selectExpr(
        "doc_id", f"{scheme.signatures('a')} AS a", f"{scheme.signatures('b')} AS b"
    )
    assert collect_by_doc_id(
        signatures_df, jaccard_similarity("a", "b")
    ) == pytest.approx(dict(enumerate(expected)))


def test_fingerprint_ignores_navigation_menu_and_case(spark):
    texts = {
        1: generate_text(1),
        2: f"Home | News | Login\n{generate_text(1).upper()}",
        3: generate_text(2),
        4: None,
        5: "",
    }
    fingerprints = collect_by_doc_id(
        fingerprint_documents(documents(spark, texts)), "fingerprint"
    )
    assert (
        fingerprints[1]
        == fingerprints[2]
        != fingerprints[3]
        != fingerprints[4]
        == fingerprints[5]
    )


def test_pruning_preserves_all_matches(spark):
    variants = [
        perturb_text(generate_text(seed % 4, 100 + 9 * (seed % 7)), seed % 6, seed)
        for seed in range(160)
    ]
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *variants,
                generate_text(9, 40_000),
                perturb_text(generate_text(9, 40_000), 50, 0),
            ]
        )
    )
    expected = plain.similarity_components(
        {doc_id: reference_spot_signatures(text) for doc_id, text in texts.items()}, 80
    )
    assert 20 < len(set(expected.values())) < 140
    docs_df = documents(spark, [*texts.items(), (20, texts[20]), (None, texts[20])])
    classes_df = matching_classes(materialize(fingerprint_documents(docs_df)))
    assert collect_by_doc_id(classes_df, "class_id") == expected | {None: None}


def test_empty_input_returns_no_rows(spark):
    assert (
        values(
            matching_classes(materialize(fingerprint_documents(documents(spark, {}))))
        )
        == []
    )
