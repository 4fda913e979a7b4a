"""Compare the per-trip scores and labels of candidate forests against a champion model."""

from collections.abc import Iterator, Mapping, Sequence
from itertools import batched, chain, pairwise

from pyspark.sql import DataFrame

from farelens.forest.model import Forest
from farelens.forest.scoring import path_length, raw_score, with_total_path_lengths
from farelens.forest.training import DEFAULT_FOREST_SETTINGS
from farelens.frames import aggregate, project, union_all
from farelens.functions.numeric import double
from farelens.operators.moments import unpivot_measures
from farelens.operators.percentiles import compute_percentiles
from farelens.sources.scratch import materialize

# Limits how much is broadcast and held for a single scan of the trips.
FORESTS_PER_SCAN = 8


def iter_stored_forests(store: DataFrame) -> Iterator[tuple[int, Forest]]:
    """Lazily load ``(version, forest)`` pairs from a model store, latest version first."""
    versions = sorted(
        (
            row.model_version
            for row in store.select("model_version").distinct().collect()
        ),
        reverse=True,
    )
    return (
        (version, Forest.load(store.filter(f"model_version = {version}")))
        for version in versions
    )


def compare_versions(
    features: DataFrame,
    store: DataFrame,
    contamination_pct: float = DEFAULT_FOREST_SETTINGS.contamination_pct,
) -> DataFrame:
    """Run ``compare_forests`` for every stored ``model_version`` against the latest."""
    versions = iter_stored_forests(store)
    latest = next(versions, None)
    if latest is None:
        raise ValueError("The model store is empty.")
    comparisons = (
        compare_forests(
            features,
            [latest[1]],
            {version: [forest] for version, forest in batch},
            contamination_pct,
        )
        for batch in batched(chain([latest], versions), FORESTS_PER_SCAN)
    )
    return union_all(comparisons).withColumnRenamed("candidate", "model_version")


def sweep_forest_sizes(
    features: DataFrame,
    forest: Forest,
    sizes: Sequence[int],
    contamination_pct: float = DEFAULT_FOREST_SETTINGS.contamination_pct,
) -> DataFrame:
    """Compare the first N trees against the full forest for each N in ``sizes``. Each tree is evaluated once."""
    boundaries = sorted(
        {0, forest.trees, *(size for size in sizes if size < forest.trees)}
    )
    subforests = {
        start: forest.part(range(start, stop)) for start, stop in pairwise(boundaries)
    }
    candidates = {
        size: [subforest for start, subforest in subforests.items() if start < size]
        for size in sizes
    }
    comparison = compare_forests(
        features, list(subforests.values()), candidates, contamination_pct
    )
    return comparison.withColumnRenamed("candidate", "trees")


def compare_forests(
    features: DataFrame,
    champion: Sequence[Forest],
    candidates: Mapping[int, Sequence[Forest]],
    contamination_pct: float = DEFAULT_FOREST_SETTINGS.contamination_pct,
) -> DataFrame:
    """Return the threshold, anomaly count, and score and label agreement with the champion for each ``candidate`` id.

    Each forest is passed as a sequence of subforests. Shared subforests are evaluated only once.
    """
    subforests = list(dict.fromkeys(chain(champion, *candidates.values())))

    def score_column(forest: Sequence[Forest]) -> str:
        return "score_" + "_".join(
            str(subforests.index(subforest)) for subforest in forest
        )

    def score_expr(forest: Sequence[Forest]) -> str:
        total_length = " + ".join(
            f"total_lengths[{subforests.index(subforest)}]" for subforest in forest
        )
        return raw_score(
            path_length(total_length, sum(subforest.trees for subforest in forest)),
            forest[0].typical_length,
        )

    score_exprs = {
        score_column(forest): score_expr(forest)
        for forest in (champion, *candidates.values())
    }
    scored = materialize(
        project(with_total_path_lengths(features, subforests), **score_exprs)
    )
    percentiles = compute_percentiles(
        unpivot_measures(scored, list(score_exprs)),
        "value",
        [contamination_pct],
        by=["measure"],
    )
    thresholds = {row.measure: row.percentile for row in percentiles.collect()}
    metric_structs = (
        _agreement_metrics_expr(
            candidate_id, score_column(forest), score_column(champion), thresholds
        )
        for candidate_id, forest in candidates.items()
    )
    return project(
        aggregate(scored, candidates=f"array({', '.join(metric_structs)})"),
        "inline(candidates)",
    )


def _agreement_metrics_expr(
    candidate_id: int,
    candidate_col: str,
    champion_col: str,
    thresholds: Mapping[str, float],
) -> str:
    candidate_flag, champion_flag = (
        f"({name} < {double(thresholds.get(name))})"
        for name in (candidate_col, champion_col)
    )
    both_vary = f"min({candidate_col}) < max({candidate_col}) AND min({champion_col}) < max({champion_col})"
    correlation = f"try_divide(covar_pop({candidate_col}, {champion_col}), sqrt(var_pop({candidate_col}) * var_pop({champion_col})))"
    return f"""struct(
        {candidate_id}L AS candidate,
        count(*) AS trips,
        {double(thresholds.get(candidate_col))} AS score_offset,
        count_if({candidate_flag}) AS anomalies,
        count_if({candidate_flag} AND {champion_flag}) AS shared_anomalies,
        count_if({candidate_flag} <> {champion_flag}) AS label_changes,
        avg(abs({candidate_col} - {champion_col})) AS mean_abs_difference,
        if({both_vary}, {correlation}, NULL) AS score_correlation
    )"""
