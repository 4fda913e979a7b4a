"""Anomaly reports over trips labelled with ``anomaly_score`` and ``is_anomaly``."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from farelens.frames import aggregate, over, project
from farelens.functions import temporal
from farelens.functions.numeric import double, exact_mean, exact_sum, round_half_away
from farelens.operators.moments import unpivot_measures
from farelens.operators.percentiles import compute_percentiles
from farelens.operators.reports import TOP_COMPANIES, rank_companies
from farelens.operators.zscores import OUTLIER_THRESHOLD, largest_zscore
from farelens.schema import KEY_COLUMN, ROUTE_COLUMNS

PROFILED_MEASURES = ("fare", "trip_miles", "avg_speed_mph", "fare_per_mile")

_COUNT_EXPRS = {"trips": "count(*)", "anomalies": "count_if(is_anomaly = 1)"}


def anomaly_rate(labelled: DataFrame) -> DataFrame:
    """Return a single row with the trip count, anomaly count and anomaly percentage."""
    percentage = round_half_away("try_divide(anomalies, trips) * 100D", 2)
    return project(aggregate(labelled, **_COUNT_EXPRS), "*", anomaly_pct=percentage)


def anomalies_per_day(labelled: DataFrame) -> DataFrame:
    """Count trips and anomalies per day. Days without trips are omitted."""
    return aggregate(
        project(labelled, "is_anomaly", trip_date=temporal.day("trip_date")),
        "trip_date",
        **_COUNT_EXPRS,
    )


def top_anomaly_companies(labelled: DataFrame, count: int = TOP_COMPANIES) -> DataFrame:
    """Return the companies with the most anomalies."""
    return rank_companies(
        aggregate(labelled, "company", **_COUNT_EXPRS), "anomalies", count
    )


def score_histogram(labelled: DataFrame, width: float = 0.01) -> DataFrame:
    """Count trips per anomaly score bin. Lower edges are inclusive, so the negative bins hold the anomalies."""
    binned_df = project(labelled, score_bin=f"floor(anomaly_score / {double(width)})")
    histogram_df = aggregate(binned_df, "score_bin", trips="count(*)")
    return project(
        histogram_df, "score_bin", f"score_bin * {double(width)} AS bin_start", "trips"
    )


def anomalies_by_weekday_hour(labelled: DataFrame) -> DataFrame:
    """Compute the anomaly rate for each of the 168 hours of the week, and its ``lift`` over the overall rate."""
    hourly_df = aggregate(labelled, "day_of_week", "trip_hour", **_COUNT_EXPRS)
    overall_rate = f"sum(anomalies) {over([])} / sum(trips) {over([])}"
    return project(
        hourly_df,
        "*",
        anomaly_share="anomalies / trips",
        lift=f"try_divide(anomalies / trips, {overall_rate})",
    )


def anomaly_profile(labelled: DataFrame) -> DataFrame:
    """Compute the mean, min, max and exact median of fare, distance, speed and fare per mile by ``is_anomaly``."""
    group_cols = ["is_anomaly", "measure"]
    values_df = unpivot_measures(labelled, PROFILED_MEASURES, "is_anomaly")
    stats_df = aggregate(
        values_df,
        *group_cols,
        mean_value="avg(value)",
        min_value="min(value)",
        max_value="max(value)",
    )
    joined_df = stats_df.join(
        broadcast(compute_percentiles(values_df, "value", [50], group_cols)), group_cols
    )
    profile_df = joined_df.withColumnsRenamed(
        {"row_count": "trips", "percentile": "median_value"}
    )
    return project(
        profile_df,
        *group_cols,
        "trips",
        "mean_value",
        "min_value",
        "median_value",
        "max_value",
    )


def zscore_agreement(
    labelled: DataFrame, threshold: float = OUTLIER_THRESHOLD
) -> DataFrame:
    """Count trips per month flagged by the isolation forest only, the z-score rule only, both or neither."""
    flags_df = project(
        labelled,
        month_start=temporal.month_start("trip_date"),
        by_forest="is_anomaly = 1",
        by_zscore=f"coalesce({largest_zscore()} > {double(threshold)}, false)",
    )
    return aggregate(
        flags_df,
        "month_start",
        flagged_by_both="count_if(by_forest AND by_zscore)",
        forest_only="count_if(by_forest AND NOT by_zscore)",
        zscore_only="count_if(NOT by_forest AND by_zscore)",
        flagged_by_neither="count_if(NOT by_forest AND NOT by_zscore)",
    )


def taxi_anomaly_rates(labelled: DataFrame) -> DataFrame:
    """Return each taxi's anomaly rate, total fare from anomalous trips, and most anomalous trip."""
    most_anomalous = f"min(struct(anomaly_score, {KEY_COLUMN} IS NULL, {KEY_COLUMN}))"
    return aggregate(
        labelled.filter("taxi_id IS NOT NULL"),
        "taxi_id",
        **_COUNT_EXPRS,
        anomaly_share="avg(is_anomaly)",
        anomalous_fare=exact_sum("if(is_anomaly = 1, fare, 0D)"),
        worst_score=f"{most_anomalous}.anomaly_score",
        worst_key=f"{most_anomalous}.{KEY_COLUMN}",
    )


def route_anomaly_rates(labelled: DataFrame) -> DataFrame:
    """Return each route's anomaly rate, with mean speed and fare per mile for anomalous and normal trips.

    A route is an ordered pair of areas. An unknown area is treated as a separate area.
    """
    mean_exprs = {
        f"{label}_{measure}": exact_mean(f"if(is_anomaly = {flag}, {measure}, NULL)")
        for measure in ("avg_speed_mph", "fare_per_mile")
        for label, flag in (("normal", 0), ("anomalous", 1))
    }
    return aggregate(
        labelled,
        *ROUTE_COLUMNS,
        **_COUNT_EXPRS,
        anomaly_share="avg(is_anomaly)",
        **mean_exprs,
    )
