"""Baselines, z-score outliers, percentiles and samples of the stored trips."""

from pyspark.sql import DataFrame, SparkSession

from farelens.forest import inputs
from farelens.forest.drift import compute_monthly_drift
from farelens.forest.explanation import EXPLAINED_TRIPS
from farelens.functions.trip import IS_VALID
from farelens.operators import zscores
from farelens.operators.clipping import clip_until_stable
from farelens.operators.percentiles import monthly_quantiles
from farelens.operators.sampling import sample_exact
from farelens.queries.common import read_clean_trips, read_features
from farelens.schema import KEY_COLUMN
from farelens.sources.dataset import Dataset


def global_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baseline means and standard deviations used for z-scores."""
    return zscores.global_stats(read_clean_trips(spark, data_dir))


def running_global_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative baseline statistics by month."""
    return zscores.running_stats(read_clean_trips(spark, data_dir))


def zscore_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips more than three standard deviations from the mean on any measure."""
    return zscores.find_outliers(
        zscores.build_feature_mart(read_clean_trips(spark, data_dir))
    )


def route_zscore_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips that are z-score outliers for their route, even if they are not global outliers."""
    return zscores.find_route_outliers(read_clean_trips(spark, data_dir))


def iterative_zscore_clipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each measure's baseline after iterative sigma clipping has removed all outliers."""
    return clip_until_stable(read_clean_trips(spark, data_dir))


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and the 1st and 99th percentiles of each measure per month."""
    return monthly_quantiles(read_clean_trips(spark, data_dir), [1, 25, 50, 75, 99])


def model_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the feature mart rows and columns used for anomaly detection."""
    return inputs.select_model_input(
        zscores.build_feature_mart(read_clean_trips(spark, data_dir))
    )


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seven model features for every scorable trip."""
    return inputs.build_feature_matrix(read_features(spark, data_dir), KEY_COLUMN)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each month's feature drift against all earlier months, as a signal for retraining."""
    return compute_monthly_drift(read_features(spark, data_dir))


def sample_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic uniform sample of exactly 10,000 valid trips, or all of them if there are fewer."""
    return sample_exact(
        Dataset(spark, data_dir).stored_trips().filter(IS_VALID), EXPLAINED_TRIPS
    ).drop("ticket")
