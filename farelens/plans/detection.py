"""Anomaly detection job: train a forest on the feature mart, label all trips, explain the model and save results."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Row

from farelens.concurrency import run_concurrently
from farelens.forest.explanation import EXPLAINED_TRIPS, feature_importance
from farelens.forest.inputs import build_feature_matrix, select_model_input
from farelens.forest.model import Forest
from farelens.forest.scoring import anomaly_results
from farelens.forest.training import (
    DEFAULT_FOREST_SETTINGS,
    ForestSettings,
    fit_forest_from_pool,
    count_training_trips,
)
from farelens.operators.anomaly_reports import anomaly_rate
from farelens.operators.joins import pin_few
from farelens.operators.sampling import sample_exact, subsample
from farelens.sources.scratch import materialize, scope
from farelens.sources.warehouse import Table

log = logging.getLogger(__name__)

RESULTS_TABLE = "anomaly_results"


@dataclass(frozen=True)
class DetectionReport:
    """Summary metrics of an anomaly detection run, with feature importances in descending order."""

    trips: int
    anomalies: int
    anomaly_pct: float
    importance: dict[str, float]


def detect_anomalies(
    features: Table, results: Table, settings: ForestSettings = DEFAULT_FOREST_SETTINGS
) -> DetectionReport:
    """Train on the feature table, score and label all its trips, and overwrite the results table.

    Computing feature importance on the sample uses a single task, so it runs concurrently with scoring.
    """
    trips = select_model_input(features.read())
    with _train_forest_with_sample(trips, settings) as (forest, sample):
        jobs = (
            partial(_save_results, trips, forest, results, settings),
            feature_importance(sample, forest).collect,
        )
        metrics, ranking = run_concurrently(results.spark, jobs)
    importance = {
        row.feature: row.importance
        for row in sorted(ranking, key=lambda row: row.importance_rank)
    }
    report = DetectionReport(
        metrics.trips, metrics.anomalies, metrics.anomaly_pct, importance
    )
    log.info("%s: %s", results.name, report)
    return report


def publish_anomaly_results(
    features: DataFrame,
    forest: Forest,
    results: Table,
    contamination_pct: float = DEFAULT_FOREST_SETTINGS.contamination_pct,
) -> DataFrame:
    """Overwrite the results table with the trips labelled by the forest. Intermediate scores are not retained."""
    with scope(results.spark):
        return results.replace(anomaly_results(features, forest, contamination_pct))


def train_and_explain(
    trips: DataFrame, settings: ForestSettings = DEFAULT_FOREST_SETTINGS
) -> tuple[Forest, DataFrame]:
    """Train a forest and return it with its feature importance ranking."""
    with _train_forest_with_sample(trips, settings) as (forest, sample):
        return forest, pin_few(feature_importance(sample, forest))


@contextmanager
def _train_forest_with_sample(
    trips: DataFrame, settings: ForestSettings
) -> Iterator[tuple[Forest, DataFrame]]:
    """Yield a trained forest and an explanation sample, valid only within the context. Both share one sample pool."""
    population = count_training_trips(trips)
    sample_size = max(settings.pool_size, EXPLAINED_TRIPS)
    with scope(trips.sparkSession):
        pool = materialize(
            sample_exact(
                build_feature_matrix(trips), sample_size, settings.seed, population
            )
        )
        forest = Forest.load(fit_forest_from_pool(pool, population, settings))
        yield forest, subsample(pool, EXPLAINED_TRIPS)


def _save_results(
    trips: DataFrame, forest: Forest, results: Table, settings: ForestSettings
) -> Row:
    return anomaly_rate(
        publish_anomaly_results(trips, forest, results, settings.contamination_pct)
    ).first()
