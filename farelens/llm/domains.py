"""Estimate per-document domain probabilities with a naive Bayes classifier over hashed word features."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from farelens.frames import aggregate, project
from farelens.llm.text import double_array_literal, let, literal, texts, total, words
from farelens.sources.scratch import materialize

# Number of hashed features per domain. This caps the model size regardless of the vocabulary size.
NUM_FEATURES = 1 << 16
SMOOTHING = 0.5

_FEATURE_HASH_EXPR = f"if(word IS NOT NULL, pmod(xxhash64(word), {NUM_FEATURES}), NULL)"


@dataclass(frozen=True)
class DomainClassifier:
    """Naive Bayes domain classifier.

    ``weights`` has one row per ``feature``, with its log-probability for ``domains[i]`` in column ``weight_<i>``.
    """

    domains: tuple[str, ...]
    log_priors: tuple[float, ...]
    weights: DataFrame

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        domains: Sequence[str],
        max_examples: int = 20_000,
    ) -> Self:
        """Train on a random sample of at most ``max_examples`` rows from ``labels`` (``doc_id``, ``domain``).

        Labels whose domain is null or not in ``domains`` are ignored. Domains with no labelled words are dropped.
        """
        valid_labels = project(
            labels.filter(col("domain").isin(*domains)),
            "bigint(doc_id) AS doc_id",
            "domain",
        ).distinct()
        sample = valid_labels.orderBy(xxhash64("doc_id"), "doc_id", "domain").limit(
            max_examples
        )
        examples = texts(documents).join(broadcast(sample), "doc_id")
        occurrences = examples.selectExpr(
            "domain", f"posexplode({words('text')}) AS (place, word)"
        )
        hashed = project(occurrences, "domain", "place", feature=_FEATURE_HASH_EXPR)
        counts = materialize(
            aggregate(
                hashed,
                "domain",
                "feature",
                uses="count(*)",
                texts="count_if(place = 0)",
            )
        )
        domain_stats = sorted(
            aggregate(counts, "domain", uses="sum(uses)", texts="sum(texts)").collect()
        )
        weight_exprs = {
            f"weight_{i}": f"ln((sum(if(domain = {literal(stats.domain)}, uses, 0)) + {SMOOTHING}D) "
            f"/ {stats.uses + SMOOTHING * NUM_FEATURES}D)"
            for i, stats in enumerate(domain_stats)
        }
        return cls(
            tuple(stats.domain for stats in domain_stats),
            tuple(math.log(stats.texts) for stats in domain_stats),
            aggregate(counts, "feature", uses="sum(uses)", **weight_exprs),
        )

    def posteriors(self, documents: DataFrame) -> DataFrame:
        """Return ``n_tokens`` (word count) and domain ``posteriors`` for each ``doc_id``.

        Naive Bayes assumes words are independent, which makes it overconfident on most texts. To compensate, the
        log-likelihood is divided by the square root of the text length. Documents with no words get the priors.
        Rows with the same ID are treated as one document, as are all rows with a null ID.
        """
        occurrences = project(
            texts(documents), "doc_id", word=f"explode_outer({words('text')})"
        )
        weighted = project(occurrences, "doc_id", feature=_FEATURE_HASH_EXPR).join(
            broadcast(self.weights), "feature", "left"
        )
        sum_exprs = ", ".join(
            f"coalesce(sum(weight_{i}), 0)" for i in range(len(self.domains))
        )
        scored = aggregate(
            weighted,
            "doc_id",
            n_tokens="count(feature)",
            evidence=f"CAST(array({sum_exprs}) AS array<double>)",
        )
        softmax_expr = let(
            "transform(odds, it -> it / whole)",
            scores=f"zip_with(evidence, {double_array_literal(self.log_priors)}, (it, prior) -> prior + it / sqrt(n_tokens + 1))",
            odds="transform(scores, it -> exp(it - array_max(scores)))",
            whole=total("odds"),
        )
        return project(scored, "doc_id", "n_tokens", posteriors=softmax_expr)
