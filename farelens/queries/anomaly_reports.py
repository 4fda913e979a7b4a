"""Anomaly reports on the stored trips, labelled by the latest saved forest."""

from pyspark.sql import DataFrame, SparkSession

from farelens.forest.scoring import label_trips
from farelens.operators import anomaly_reports as reports
from farelens.queries.common import read_repartitioned_features, load_latest_forest
from farelens.schema import KEY_COLUMN, ROUTE_COLUMNS, ZSCORES


def anomaly_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scored trip count, anomaly count and anomaly percentage."""
    return reports.anomaly_rate(_load_labelled_trips(spark, data_dir))


def anomalies_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips and anomalies per day, using a single score threshold for all days."""
    return reports.anomalies_per_day(_load_labelled_trips(spark, data_dir, "trip_date"))


def top_anomaly_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten companies with the most anomalous trips."""
    return reports.top_anomaly_companies(
        _load_labelled_trips(spark, data_dir, "company")
    )


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of anomaly scores with a bin width of 0.01."""
    return reports.score_histogram(_load_labelled_trips(spark, data_dir))


def anomalies_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the anomaly count, rate and lift by weekday and hour."""
    return reports.anomalies_by_weekday_hour(
        _load_labelled_trips(spark, data_dir, "day_of_week", "trip_hour")
    )


def anomaly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare anomalous and normal trips on fare, distance, speed and fare per mile."""
    return reports.anomaly_profile(
        _load_labelled_trips(spark, data_dir, *reports.PROFILED_MEASURES)
    )


def zscore_forest_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per month flagged by the forest only, the z-score rule only, both or neither."""
    return reports.zscore_agreement(
        _load_labelled_trips(spark, data_dir, "trip_date", *ZSCORES)
    )


def taxi_anomaly_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each taxi's anomaly rate, total anomalous fare and most anomalous trip, for fraud investigation."""
    return reports.taxi_anomaly_rates(
        _load_labelled_trips(spark, data_dir, "taxi_id", KEY_COLUMN, "fare")
    )


def route_anomaly_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route's anomaly rate, with mean speed and fare per mile for normal and anomalous trips."""
    return reports.route_anomaly_rates(
        _load_labelled_trips(
            spark, data_dir, *ROUTE_COLUMNS, "avg_speed_mph", "fare_per_mile"
        )
    )


def _load_labelled_trips(
    spark: SparkSession, data_dir: str, *passthrough_columns: str
) -> DataFrame:
    return label_trips(
        read_repartitioned_features(spark, data_dir),
        load_latest_forest(spark, data_dir),
        *passthrough_columns
    )
