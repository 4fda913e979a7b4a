"""Tests for domain classification on held-out documents and for fitting sampling rates to a target mix."""

from collections import Counter

import numpy as np
import pytest

from farelens.llm import queries
from farelens.llm.domains import DomainClassifier
from farelens.llm.mixing import fit_sampling_rates, mix_documents, mixing_rates
from farelens.sources.scratch import materialize
from tests.building import values
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
)

ROWS = [
    (doc_id, generate_text(doc_id, 60, lang), lang)
    for doc_id, lang in enumerate(["en", "en", "en", "de"] * 100)
]


def labels(spark, rows):
    return spark.createDataFrame(
        [(doc_id, lang) for doc_id, _, lang in rows], "doc_id bigint, domain string"
    )


def test_posteriors_identify_held_out_languages_and_reflect_mixed_text(spark):
    docs_df = documents(spark, [*ROWS, (1000, "the der"), (1001, None)])
    classifier = DomainClassifier.fit(
        docs_df, labels(spark, [*ROWS[:40], (50, "", None)]), ["en", "de", "absent"]
    )
    posteriors = collect_by_doc_id(classifier.posteriors(docs_df), "posteriors")
    assert classifier.domains == ("de", "en")
    assert all(
        posteriors[doc_id][classifier.domains.index(lang)] > 0.9
        for doc_id, _, lang in ROWS[40:]
    )
    assert 0.05 < posteriors[1000][0] < 0.95 and posteriors[1001] == pytest.approx(
        [0.25, 0.75]
    )


@pytest.mark.parametrize(
    ("weights", "attainable"), [([0.25, 0.35, 0.4], True), ([0.0, 0.0, 1.0], False)]
)
def test_sampling_rates_solve_bounded_least_squares(spark, weights, attainable):
    rng = np.random.default_rng(1)
    rows = zip(
        rng.integers(1, 500, 300).tolist(), rng.dirichlet([0.5, 0.2, 0.1], 300).tolist()
    )
    memberships_df = materialize(
        spark.createDataFrame(
            rows, "n_tokens bigint, posteriors array<double>"
        ).coalesce(1)
    )
    token_counts, posteriors, rates = map(
        np.array,
        zip(
            *fit_sampling_rates(
                memberships_df, weights, 3, token_budget=40_000
            ).collect()
        ),
    )
    residuals = (rates * token_counts) @ posteriors - 40_000 * np.array(weights)
    gradient = posteriors @ (residuals / (token_counts @ posteriors))
    assert 0 <= rates.min() and rates.max() <= 3
    assert np.abs(np.clip(rates - gradient, 0, 3) - rates).max() < 0.03
    assert (np.abs(residuals).max() < 40) == attainable


def test_sample_corpus_meets_language_targets(spark, corpus_dir):
    share_exprs = (
        f"sum(rate * n_tokens * p_{lang}) / sum(n_tokens)"
        for lang in queries.LANGUAGE_TARGETS
    )
    [actual] = values(queries.language_mix(spark, corpus_dir), *share_exprs)
    assert actual == pytest.approx(tuple(queries.LANGUAGE_TARGETS.values()), abs=0.001)


def test_sampled_documents_match_targets_regardless_of_partitioning(spark):
    edge_case_rows = [
        *enumerate(EDGE_CASE_TEXTS, start=1000),
        (None, generate_text(1)),
        ROWS[3],
    ]
    docs_df = documents(spark, ROWS + edge_case_rows)
    targets = {"en": 1, "de": 1}
    mixed_df = mix_documents(docs_df, labels(spark, ROWS[:40]), targets)
    lang_counts = Counter(values(mixed_df.filter("doc_id < 1000"), "lang"))
    assert mixed_df.columns == docs_df.columns and lang_counts["en"] == pytest.approx(
        lang_counts["de"], rel=0.15
    )
    coalesced_mixed_df = mix_documents(
        docs_df.coalesce(1), labels(spark, ROWS[:40]), targets
    )
    assert values(coalesced_mixed_df, "doc_id") == values(mixed_df, "doc_id")


def test_mixing_rates_handles_empty_inputs_and_rejects_negative_targets(spark):
    docs_df = documents(spark, {1: generate_text(1, 50_000), 2: None})
    assert values(
        mixing_rates(docs_df, labels(spark, []), {"en": 1}), "n_tokens", "copies"
    ) == [(0, 1), (50_000, 1)]
    assert (
        values(mixing_rates(documents(spark, {}), labels(spark, ROWS), {"en": 1})) == []
    )
    with pytest.raises(ValueError, match="negative"):
        mixing_rates(docs_df, labels(spark, []), {"en": -1})
