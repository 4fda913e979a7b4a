"""Measure how well a forest detects inflated fares, distances and durations.

The flagged fraction is fixed by the contamination setting, so accuracy is measured on trips with injected faults.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from farelens.forest.inputs import scorable
from farelens.forest.model import Forest
from farelens.forest.scoring import score_offset, with_scores
from farelens.forest.training import DEFAULT_FOREST_SETTINGS
from farelens.frames import (
    aggregate,
    alias_expressions,
    create_local_dataframe,
    over,
    project,
    union_all,
)
from farelens.functions.numeric import double
from farelens.functions.trip import RATIOS
from farelens.operators.zscores import Baselines, with_zscores
from farelens.sources.scratch import keeps_only_result, materialize

METERED_MEASURES = ("fare", "trip_miles", "trip_seconds")

# Number of bins used to partition the ranking of raw scores, which lie between -1 and 0.
SCORE_BINS = 100_000

_FAULT_SCHEMA = {"fault": "int", "measure": "string", "factor": "bigint"}


@keeps_only_result
def inflation_recall(
    clean: DataFrame,
    forest: Forest,
    factors: Sequence[int],
    contamination_pct: float = DEFAULT_FOREST_SETTINGS.contamination_pct,
) -> DataFrame:
    """Return detection metrics per ``measure`` and ``factor``, using copies of all trips with that measure scaled by the factor.

    ``catch_rate`` is the fraction of unflagged trips whose copy is flagged, using the originals' baselines and threshold.
    ``auc`` is the exact probability that a random copy scores below a random original, with ties counted as half.
    """
    faults = [
        (fault_id, *fault)
        for fault_id, fault in enumerate(product(METERED_MEASURES, factors))
    ]
    baselines = Baselines.of(clean)
    time_columns = ("trip_hour", "day_of_week")
    scored_df = with_scores(scorable(with_zscores(clean, baselines)), forest)
    original_df = materialize(
        project(scored_df, *METERED_MEASURES, *time_columns, "raw_score")
    )
    offset = double(score_offset(original_df, contamination_pct))

    faults_expr = (
        f"inline(array({', '.join(_inject_fault_expr(*fault) for fault in faults)}))"
    )
    inflated_df = project(
        original_df, *time_columns, faults_expr, normal=f"raw_score >= {offset}"
    )
    derived_df = project(
        inflated_df,
        "*",
        **{name: RATIOS[name] for name in ("avg_speed_mph", "fare_per_mile")},
    )
    inflated_df = materialize(
        with_scores(with_zscores(derived_df, baselines), forest).select(
            "fault", "normal", "raw_score"
        )
    )

    score_counts_df = aggregate(
        union_all([original_df.select("raw_score"), inflated_df]),
        "raw_score",
        "fault",
        size="count(*)",
        normal="count_if(normal)",
        caught=f"count_if(normal AND raw_score < {offset})",
    )
    metrics_df = aggregate(
        _with_higher_scoring_originals(materialize(score_counts_df)),
        "fault",
        trips="sum(size)",
        normal_trips="sum(normal)",
        caught_trips="sum(caught)",
        catch_rate="try_divide(sum(caught), sum(normal))",
        auc="sum(size * originals_above) / pow(sum(size), 2)",
    )
    report_df = (
        create_local_dataframe(clean.sparkSession, faults, _FAULT_SCHEMA)
        .join(metrics_df, "fault", "left")
        .drop("fault")
    )
    return report_df.fillna(0, ["trips", "normal_trips", "caught_trips"])


def _inject_fault_expr(fault_id: int, measure: str, factor: int) -> str:
    measure_exprs = {
        name: f"double({name}) * {factor if name == measure else 1}"
        for name in METERED_MEASURES
    }
    return f"struct({fault_id} AS fault, {', '.join(alias_expressions(measure_exprs))})"


def _with_higher_scoring_originals(score_counts_df: DataFrame) -> DataFrame:
    """Add ``originals_above``: higher-scoring originals plus half the ties, counted over higher bins and the row's own bin."""
    binned_df = project(
        score_counts_df,
        "*",
        bin=f"floor(raw_score * {SCORE_BINS})",
        originals="if(fault IS NULL, size, 0)",
    )
    bin_counts_df = aggregate(binned_df, "bin", originals="sum(originals)")
    higher_bins_df = broadcast(
        project(
            bin_counts_df,
            "bin",
            in_higher_bins=f"sum(originals) {over([], 'bin DESC')} - originals",
        )
    )
    running_count = f"sum(originals) {over(['bin'], 'raw_score DESC')}"
    ties = f"sum(originals) {over(['bin'], 'raw_score DESC', 'RANGE BETWEEN CURRENT ROW AND CURRENT ROW')}"
    return project(
        binned_df.join(higher_bins_df, "bin"),
        "*",
        originals_above=f"in_higher_bins + {running_count} - {ties} / 2",
    )
