"""Sample documents so that each domain gets its target share of tokens, using soft domain assignments.

A document with t tokens, posteriors p and sampling rate r contributes r * t * p to the expected tokens per domain.
Rates are fitted by projected gradient descent to minimize the squared error between those totals and their targets.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from farelens.frames import aggregate, project
from farelens.llm.domains import DomainClassifier
from farelens.llm.text import double_array_literal, literal
from farelens.sources.scratch import keeps_only_result, materialize

CHECKPOINT_INTERVAL = 10


@keeps_only_result
def mixing_rates(
    documents: DataFrame,
    labels: DataFrame,
    targets: Mapping[str, float],
    max_rate: float = 4.0,
    token_budget: float | None = None,
    seed: int = 42,
) -> DataFrame:
    """Return ``n_tokens`` (word count), domain ``posteriors``, ``rate`` and sampled ``copies`` for each ``doc_id``.

    ``labels`` provides the ``domain`` of a subset of documents, and ``targets`` maps each domain to a weight. Weights
    are normalized over the domains that have labelled text; if none of those has a positive weight, every rate is 1.
    The budget defaults to the corpus size, capped so that the scarcest domain can meet its target within ``max_rate``.
    Rows with the same id, including null, count as one document. The random draws depend only on the seed and the id.
    """
    if not targets or min(targets.values()) < 0 or max_rate <= 0:
        raise ValueError(
            "Mixing needs target weights that are not negative, and a positive highest rate."
        )
    classifier = DomainClassifier.fit(documents, labels, list(targets))
    weights = [targets[domain] for domain in classifier.domains]
    rates = fit_sampling_rates(
        materialize(classifier.posteriors(documents)), weights, max_rate, token_budget
    )
    domains_expr = (
        f"CAST(array({', '.join(map(literal, classifier.domains))}) AS array<string>)"
    )
    return project(
        rates,
        "doc_id",
        "n_tokens",
        f"map_from_arrays({domains_expr}, posteriors) AS posteriors",
        "rate",
        copies=f"floor(rate + shiftrightunsigned(xxhash64({seed}, doc_id), 12) / {2**52}D)",
    )


def mix_documents(
    documents: DataFrame,
    labels: DataFrame,
    targets: Mapping[str, float],
    **options: float,
) -> DataFrame:
    """Resample documents, emitting each row with all its columns once per copy assigned by ``mixing_rates``."""
    sampled = mixing_rates(documents, labels, targets, **options).filter("copies > 0")
    sampled_ids = project(sampled, doc_id="explode(array_repeat(doc_id, int(copies)))")
    return documents.join(
        sampled_ids, documents["doc_id"].eqNullSafe(sampled_ids.doc_id)
    ).select(documents["*"])


def fit_sampling_rates(
    memberships: DataFrame,
    weights: Sequence[float],
    max_rate: float,
    token_budget: float | None = None,
    tolerance: float = 1e-4,
    max_steps: int = 200,
) -> DataFrame:
    """Add a fitted ``rate`` column to a materialized DataFrame with ``n_tokens`` and ``posteriors``.

    Each step runs one aggregation that collects a single number per domain. Each domain's error is normalized by its
    available tokens, so a step size of 1 converges. Iteration stops once no total changes by more than ``tolerance``
    times the budget, so infeasible targets yield the closest feasible totals.
    """
    rates = project(memberships, "*", rate="1D")
    available = _compute_expected_tokens(rates, len(weights))
    weights = [
        weight if tokens else 0
        for weight, tokens in zip(weights, available, strict=True)
    ]
    if not any(weights):
        return rates
    shares = [weight / sum(weights) for weight in weights]
    max_budget = min(
        max_rate * tokens / share
        for tokens, share in zip(available, shares, strict=True)
        if share
    )
    budget = min(sum(available), max_budget) if token_budget is None else token_budget
    base_rate = min(budget / sum(available), max_rate)
    rates, totals = rates.withColumn("rate", lit(float(base_rate))), [
        base_rate * tokens for tokens in available
    ]
    for step in range(1, max_steps + 1):
        errors = [
            (total - share * budget) / (tokens or 1)
            for total, share, tokens in zip(totals, shares, available, strict=True)
        ]
        gradient = " + ".join(
            f"posteriors[{i}] * {double_array_literal(errors)}[{i}]"
            for i in range(len(errors))
        )
        rates = rates.withColumn(
            "rate",
            expr(f"least(greatest(rate - ({gradient}), 0D), {float(max_rate)}D)"),
        )
        if step % CHECKPOINT_INTERVAL == 0:
            rates = materialize(rates)
        previous_totals, totals = totals, _compute_expected_tokens(rates, len(weights))
        if (
            max(
                abs(old - new) for old, new in zip(previous_totals, totals, strict=True)
            )
            <= tolerance * budget
        ):
            break
    return rates


def _compute_expected_tokens(rates: DataFrame, num_domains: int) -> list[float]:
    sum_exprs = ", ".join(
        f"coalesce(sum(rate * n_tokens * posteriors[{i}]), 0)"
        for i in range(num_domains)
    )
    return (
        aggregate(rates, documents="count(*)", totals=f"array({sum_exprs})")
        .first()
        .totals
    )
