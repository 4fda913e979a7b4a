"""Scoring, labelling, explanation and model comparison queries that use the saved isolation forests."""

from pyspark.sql import DataFrame, SparkSession

from farelens.forest import comparison, explanation, scoring
from farelens.forest.inputs import build_feature_matrix
from farelens.forest.sensitivity import inflation_recall
from farelens.forest.training import DEFAULT_FOREST_SETTINGS
from farelens.frames import project
from farelens.operators import merge
from farelens.operators.cleaning import clean_trips
from farelens.operators.sampling import sample_exact
from farelens.operators.windows import LoadWindow, extract_windows
from farelens.plans.detection import RESULTS_TABLE, publish_anomaly_results
from farelens.queries.common import (
    NEXT_MONTH,
    read_repartitioned_features,
    load_latest_forest,
    read_repartitioned_clean_trips,
    read_features,
)
from farelens.schema import FEATURES, KEY_COLUMN
from farelens.sources.dataset import Dataset
from farelens.sources.scratch import staged
from farelens.sources.splits import spread
from farelens.sources.warehouse import Warehouse


def score_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trip's path length and raw score with the latest forest."""
    return project(
        _load_scored_trips(spark, data_dir),
        KEY_COLUMN,
        "trip_date",
        "path_length",
        "raw_score",
    )


def anomaly_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact score thresholds that flag 1%, 2%, 5% and 10% of trips."""
    with staged(_load_scored_trips(spark, data_dir).select("raw_score")) as scores:
        return scoring.thresholds(scores, [1, 2, 5, 10])


def approx_anomaly_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 5% threshold (0.1% rank error) from a histogram built during scoring, without persisting scores."""
    estimate = scoring.thresholds(
        _load_scored_trips(spark, data_dir),
        [DEFAULT_FOREST_SETTINGS.contamination_pct],
        rank_error=0.001,
    )
    return estimate.drop("contamination_pct")


def label_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh and return the results table using the latest forest, without retraining."""
    results_table = Warehouse.temporary(spark).table(RESULTS_TABLE)
    return publish_anomaly_results(
        read_repartitioned_features(spark, data_dir),
        load_latest_forest(spark, data_dir),
        results_table,
    )


def score_new_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the trips that the March load would insert, using the historical baselines and threshold."""
    dataset = Dataset(spark, data_dir)
    stored_trips = dataset.stored_trips()
    batch = extract_windows(dataset.source_trips(), [LoadWindow.opening(NEXT_MONTH)])
    detector = scoring.AnomalyDetector.calibrate(
        load_latest_forest(spark, data_dir), clean_trips(spread(stored_trips))
    )
    labelled_trips = detector.label(
        clean_trips(
            merge.find_new_trips(
                batch, stored_trips, merge.WINDOW_CHANNEL, batch.count()
            )
        )
    )
    return project(
        labelled_trips,
        KEY_COLUMN,
        "trip_date",
        "company",
        "fare",
        "anomaly_score",
        "is_anomaly",
    )


def shapley_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each trip's path length into Shapley values for its seven features."""
    features = read_repartitioned_features(spark, data_dir)
    forest = load_latest_forest(spark, data_dir)
    return explanation.compute_shapley_values(features, forest, KEY_COLUMN, "trip_date")


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the latest forest's features by mean absolute Shapley value on a sample of trips."""
    sample = sample_exact(
        build_feature_matrix(read_features(spark, data_dir)),
        explanation.EXPLAINED_TRIPS,
    )
    return explanation.feature_importance(sample, load_latest_forest(spark, data_dir))


def explain_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top two contributing features per anomaly. Shapley values are computed only for flagged trips."""
    forest = load_latest_forest(spark, data_dir)
    output_columns = (KEY_COLUMN, "trip_date", "company")
    labelled_trips = scoring.label_trips(
        read_repartitioned_features(spark, data_dir), forest, *output_columns, *FEATURES
    )
    return explanation.find_top_contributors(
        labelled_trips.filter("is_anomaly = 1"),
        forest,
        *output_columns,
        "anomaly_score"
    )


def shapley_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate Shapley values over all trips to show which hours, weekdays and z-score bins drive anomalies."""
    return explanation.compute_shapley_dependence(
        read_repartitioned_features(spark, data_dir),
        load_latest_forest(spark, data_dir),
    )


def compare_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the scores and labels of each saved model version with those of the latest version."""
    version_comparison = comparison.compare_versions(
        read_repartitioned_features(spark, data_dir),
        Dataset(spark, data_dir).forest_nodes(),
    )
    return version_comparison.drop("score_offset")


def forest_size_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how anomaly labels converge as more of the latest forest's trees are used."""
    tree_counts = [10, 25, 50, 75, 100]
    sweep_results = comparison.sweep_forest_sizes(
        read_repartitioned_features(spark, data_dir),
        load_latest_forest(spark, data_dir),
        tree_counts,
    )
    return project(
        sweep_results,
        "trees",
        "score_offset",
        "anomalies",
        "shared_anomalies",
        "mean_abs_difference",
    )


def _load_scored_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.with_scores(
        read_repartitioned_features(spark, data_dir),
        load_latest_forest(spark, data_dir),
    )


def planted_fraud_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the latest forest's recall on normal trips whose fare, distance or duration is inflated 2x or 5x."""
    return inflation_recall(
        read_repartitioned_clean_trips(spark, data_dir),
        load_latest_forest(spark, data_dir),
        factors=(2, 5),
    )
