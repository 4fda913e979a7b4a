"""Prepare the forest's seven input features from the feature mart."""

from pyspark.sql import DataFrame

from farelens.frames import project
from farelens.functions.trip import DATE_PARTS
from farelens.schema import FEATURES, KEY_COLUMN, ROUTE_COLUMNS, ZSCORES

# Null z-scores are imputed with 0 (the mean). The hour and weekday are not scaled.
FEATURE_EXPRS = {name: f"coalesce(CAST({name} AS DOUBLE), 0D)" for name in FEATURES}


def scorable(features: DataFrame) -> DataFrame:
    """Filter to the trips used for training: those with non-null fare and speed z-scores."""
    return features.filter("fare_zscore IS NOT NULL AND speed_zscore IS NOT NULL")


def select_model_input(features: DataFrame) -> DataFrame:
    """Select the anomaly detection input from the feature mart: scorable trips, without the taxi id and tip amount."""
    trip_cols = (
        KEY_COLUMN,
        *DATE_PARTS,
        "fare",
        "trip_miles",
        "trip_seconds",
        "tip_percentage",
        "avg_speed_mph",
        "fare_per_mile",
    )
    return project(
        scorable(features),
        *trip_cols,
        *ZSCORES,
        "payment_type",
        "company",
        *ROUTE_COLUMNS,
    )


def build_feature_matrix(features: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Select ``passthrough_cols`` and the seven features as non-null doubles."""
    return project(features, *passthrough_cols, **FEATURE_EXPRS)
