"""Walk-forward backtest of monthly retraining: fit on history, score the next month, and check alert rate stability."""

from datetime import date
from itertools import batched, groupby
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from farelens.forest.inputs import build_feature_matrix
from farelens.forest.model import Forest, with_model_column
from farelens.forest.scoring import raw_score
from farelens.forest.training import (
    DEFAULT_FOREST_SETTINGS,
    ForestSettings,
    fit_forest_per_group,
)
from farelens.frames import (
    aggregate,
    alias_expressions,
    create_local_dataframe,
    project,
)
from farelens.functions import temporal
from farelens.functions.numeric import double, zscore
from farelens.kernels.dispatch import fold_lengths
from farelens.operators.percentiles import compute_percentiles
from farelens.operators.sampling import (
    filter_sample_candidates,
    sampling_threshold,
    with_random_draws,
    worth_narrowing,
)
from farelens.operators.zscores import Baselines, running_stats
from farelens.schema import MEASURES, START_COLUMN, ZSCORE_COLUMN_BY_MEASURE
from farelens.sources.scratch import materialize, scope

# Limits how many forests are broadcast and how many scores are materialized at once.
MONTHS_PER_JOB = 12

_REPORT = {
    "month_start": "date",
    "train_trips": "bigint",
    "test_trips": "bigint",
    "score_offset": "double",
    "train_anomalies": "bigint",
    "test_anomalies": "bigint",
}


class _Fold(NamedTuple):
    """A test month and the baselines computed from all earlier trips."""

    month: date
    baselines: Baselines


def backtest_monthly(
    cleaned_trips: DataFrame, settings: ForestSettings = DEFAULT_FOREST_SETTINGS
) -> DataFrame:
    """Report the fitted score threshold and train/test anomaly counts for each month with at least two earlier trips."""
    fold_batches = batched(_build_folds(cleaned_trips), MONTHS_PER_JOB)
    return create_local_dataframe(
        cleaned_trips.sparkSession,
        [
            row
            for folds in fold_batches
            for row in _evaluate_folds(cleaned_trips, folds, settings)
        ],
        _REPORT,
    )


def _build_folds(cleaned_trips: DataFrame) -> list[_Fold]:
    history = {}
    for month, stats in groupby(
        sorted(running_stats(cleaned_trips).collect()), lambda row: row.month_start
    ):
        stats = list(stats)
        means = {row.measure: row.history_mean for row in stats}
        stddevs = {row.measure: row.history_stddev for row in stats}
        history[month] = Baselines(stats[0].history_trips, means, stddevs)
    return [
        _Fold(month, baselines)
        for month, baselines in zip(list(history)[1:], history.values())
        if baselines.trips >= 2
    ]


def _evaluate_folds(
    cleaned_trips: DataFrame, folds: tuple[_Fold, ...], settings: ForestSettings
) -> list:
    with scope(cleaned_trips.sparkSession):
        scored = _scores(
            cleaned_trips,
            folds,
            materialize(_fit_fold_forests(cleaned_trips, folds, settings)),
        )
        thresholds = compute_percentiles(
            scored.filter("NOT tested"),
            "raw_score",
            [settings.contamination_pct],
            ["month_start"],
        )
        report = aggregate(
            scored.filter("tested").join(broadcast(thresholds), "month_start"),
            "month_start",
            train_trips="max(row_count)",
            test_trips="count(*)",
            score_offset="max(percentile)",
            train_anomalies="max(rows_below)",
            test_anomalies="count_if(raw_score < percentile)",
        )
        return report.collect()


def _fit_fold_forests(
    cleaned_trips: DataFrame, folds: tuple[_Fold, ...], settings: ForestSettings
) -> DataFrame:
    """Fit a forest per fold from shared random draws. A trip's draw depends only on its own month, never on later trips."""
    candidates = with_random_draws(
        _select_training_candidates(cleaned_trips, folds, settings),
        settings.pool_size,
        settings.seed,
    )
    fold_structs = ", ".join(_fold_constants_expr(fold) for fold in folds)
    training_rows = project(candidates, "*", f"inline(array({fold_structs}))").filter(
        "own_month < month_start"
    )
    zscore_exprs = {
        name: zscore(measure, f"{measure}_mean", f"{measure}_deviation")
        for measure, name in ZSCORE_COLUMN_BY_MEASURE.items()
    }
    matrix = build_feature_matrix(
        project(training_rows, "*", **zscore_exprs),
        "month_start",
        "train_trips",
        "ticket",
        "draw",
    )
    return fit_forest_per_group(matrix, ["month_start"], "train_trips", settings)


def _select_training_candidates(
    cleaned_trips: DataFrame, folds: tuple[_Fold, ...], settings: ForestSettings
) -> DataFrame:
    """Select trips that any fold could train on. A trip's sampling probability peaks in the first fold after its month."""
    earlier_trips = cleaned_trips.filter(
        f"{START_COLUMN} < TIMESTAMP_NTZ '{folds[-1].month}'"
    )
    inputs = project(
        earlier_trips,
        *MEASURES,
        "trip_hour",
        "day_of_week",
        own_month=temporal.month_start(START_COLUMN),
    )
    if not worth_narrowing(settings.pool_size, folds[-1].baselines.trips):
        return inputs
    threshold_cases = " ".join(
        f"WHEN own_month < DATE '{fold.month}' THEN {sampling_threshold(settings.pool_size, fold.baselines.trips)}"
        for fold in folds
    )
    return filter_sample_candidates(
        inputs, f"CASE {threshold_cases} END", settings.seed
    )


def _fold_constants_expr(fold: _Fold) -> str:
    constants = {
        "month_start": f"DATE '{fold.month}'",
        "train_trips": f"{fold.baselines.trips}L",
    }
    constants |= {
        f"{name}_mean": double(fold.baselines.means[name]) for name in MEASURES
    }
    constants |= {
        f"{name}_deviation": double(fold.baselines.deviations[name])
        for name in MEASURES
    }
    return f"struct({', '.join(alias_expressions(constants))})"


def _scores(
    cleaned_trips: DataFrame, folds: tuple[_Fold, ...], nodes: DataFrame
) -> DataFrame:
    """Score each trip for every fold whose train or test set includes it. Only one row per trip is materialized."""
    path_lengths = materialize(_compute_fold_path_lengths(cleaned_trips, folds, nodes))
    stack_args = ", ".join(
        f"DATE '{fold.month}', length_{index}" for index, fold in enumerate(folds)
    )
    trip_folds = project(
        path_lengths,
        "own_month",
        f"stack({len(folds)}, {stack_args}) AS (month_start, length)",
    )
    train_test_rows = trip_folds.filter("own_month <= month_start")
    return project(
        train_test_rows,
        "month_start",
        raw_score=raw_score("length"),
        tested="own_month = month_start",
    )


def _compute_fold_path_lengths(
    cleaned_trips: DataFrame, folds: tuple[_Fold, ...], nodes: DataFrame
) -> DataFrame:
    """Return each trip's month and one path length column per fold, using a single scan and a single UDF pass."""
    models = [
        (
            Forest.load(nodes.filter(f"month_start = DATE '{month}'")).nodes,
            *(
                np.array([stats[name] for name in MEASURES])
                for stats in (baselines.means, baselines.deviations)
            ),
        )
        for month, baselines in folds
    ]
    trips_in_range = cleaned_trips.filter(
        f"{START_COLUMN} < CAST(add_months(DATE '{folds[-1].month}', 1) AS TIMESTAMP_NTZ)"
    )
    with_month = project(
        trips_in_range, "*", own_month=temporal.month_start(START_COLUMN)
    )
    first_fold_expr = " + ".join(
        f"int(own_month > DATE '{fold.month}')" for fold in folds
    )
    input_exprs = [
        first_fold_expr,
        *(f"double({name})" for name in (*MEASURES, "trip_hour", "day_of_week")),
    ]
    with_lengths = with_model_column(
        with_month, "lengths", "array<double>", fold_lengths, models, input_exprs
    )
    return project(
        with_lengths,
        "own_month",
        **{f"length_{index}": f"lengths[{index}]" for index in range(len(folds))},
    )
