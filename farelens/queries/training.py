"""Queries that train new isolation forests. Training is seeded, so results are deterministic for the same input."""

from pyspark.sql import DataFrame, SparkSession

from farelens.forest.backtest import backtest_monthly
from farelens.forest.comparison import compare_versions
from farelens.forest.inputs import scorable
from farelens.forest.per_company import label_per_company
from farelens.forest.training import fit_forest
from farelens.frames import aggregate, project
from farelens.operators.windows import LoadWindow
from farelens.operators.zscores import with_zscores
from farelens.plans import detection, loading, marts, refresh
from farelens.plans.registry import ModelStore, score_days
from farelens.queries.common import (
    FIRST_MONTH,
    LAST_MONTH,
    NEXT_MONTH,
    copy_raw_table,
    read_repartitioned_clean_trips,
    read_clean_trips,
    read_features,
)
from farelens.sources.dataset import Dataset
from farelens.sources.warehouse import Warehouse


def fit_isolation_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a forest on the stored trips and save it as a table with one row per node."""
    return (
        Warehouse.temporary(spark)
        .table("fitted_forest")
        .replace(fit_forest(read_features(spark, data_dir)))
    )


def train_and_explain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a forest and rank its features by mean absolute Shapley value."""
    _, feature_importance = detection.train_and_explain(read_features(spark, data_dir))
    return feature_importance


def detect_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature mart, run anomaly detection end to end and return the results table."""
    warehouse = Warehouse.temporary(spark)
    marts.build_features(warehouse, read_repartitioned_clean_trips(spark, data_dir))
    results_table = warehouse.table(detection.RESULTS_TABLE)
    detection.detect_anomalies(warehouse.table(marts.FEATURE_TABLE), results_table)
    return results_table.read()


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all tables from the source and return daily counts of loaded, valid, scored and flagged trips."""
    source = Dataset(spark, data_dir).source_trips()
    return refresh.full_refresh(
        source, FIRST_MONTH, LAST_MONTH, Warehouse.temporary(spark)
    )


def retrain_and_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register a new version in a copy of the model store, then load every version and summarise its trip scores."""
    model_store = ModelStore.open(Warehouse.temporary(spark))
    model_store.nodes.append(Dataset(spark, data_dir).forest_nodes())
    version = model_store.newest_version() + 1
    model_store.retrain(read_clean_trips(spark, data_dir), version)

    nodes = model_store.nodes.read()
    forest_sizes = aggregate(
        nodes, "model_version", trees="count_if(node_id = 1)", nodes="count(*)"
    )
    features = scorable(
        with_zscores(
            read_repartitioned_clean_trips(spark, data_dir),
            model_store.baselines(version),
        )
    )
    version_comparison = compare_versions(features, nodes).join(
        forest_sizes, "model_version"
    )
    is_new_expr = f"model_version = {version} AS is_new"
    return project(
        version_comparison,
        "model_version",
        is_new_expr,
        "trees",
        "nodes",
        "trips",
        "score_offset",
        "anomalies",
    )


def score_with_registered_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register a model, then load the March trips and score them using the saved model artifacts."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    march_window = LoadWindow.opening(NEXT_MONTH)
    raw_table = copy_raw_table(dataset, warehouse)
    model_store = ModelStore.open(warehouse)
    model_store.retrain(read_clean_trips(spark, data_dir), version=1)
    loading.load_windows(dataset.source_trips(), [march_window], raw_table)

    scored_table = warehouse.table("scored_trips", partition_by="trip_date")
    score_days(raw_table, march_window.days(), model_store, scored_table)
    return scored_table.read()


def monthly_retrain_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips in each month that a forest trained on all earlier months would have flagged."""
    return backtest_monthly(read_clean_trips(spark, data_dir))


def company_anomaly_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train one forest per company and use it to score and label that company's trips."""
    return label_per_company(read_features(spark, data_dir))
