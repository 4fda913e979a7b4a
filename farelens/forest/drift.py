"""Measure feature drift between new trips and the history a forest would have been trained on."""

from pyspark.sql import DataFrame

from farelens.frames import aggregate, over, project
from farelens.functions import temporal
from farelens.operators.moments import unpivot_measures
from farelens.schema import FEATURES, ZSCORE_COLUMN_BY_MEASURE, ZSCORES

QUANTILE_BINS = 20


def compute_monthly_drift(features: DataFrame) -> DataFrame:
    """Compute, per month and feature, the distance between the month's distribution and that of all earlier trips.

    ``shifted_share`` is the total variation distance: the fraction of the month's trips that would have to change bins
    for the distributions to match. It is null for the first month. Each hour and weekday is its own bin. Z-score features
    are binned by quantiles of the underlying measure over all trips because, unlike the standard deviation, quantiles
    are robust to outliers from meter faults.
    """
    measure_by_zscore = {
        zscore: measure for measure, zscore in ZSCORE_COLUMN_BY_MEASURE.items()
    }
    values = project(
        features,
        "trip_hour",
        "day_of_week",
        month_start=temporal.month_start("trip_date"),
        **measure_by_zscore,
    )
    # Measures are recorded in hundredths or whole seconds, so their cardinality does not grow with the trip count.
    value_counts = aggregate(
        unpivot_measures(values, FEATURES, "month_start"),
        "month_start",
        "measure",
        "value",
        size="count(*)",
    )
    rows_below = f"sum(size) {over(['measure'], 'value')} - sum(size) {over(['measure', 'value'])}"
    quantile_bin = f"{QUANTILE_BINS} * ({rows_below}) DIV sum(size) {over(['measure'])}"
    binned = project(
        value_counts,
        "month_start",
        "measure",
        "size",
        bin=f"if(measure IN {ZSCORES}, {quantile_bin}, value)",
    )
    bin_counts = aggregate(binned, "month_start", "measure", "bin", size="sum(size)")
    totals = project(
        bin_counts,
        "month_start",
        "size",
        feature="measure",
        in_month=f"sum(size) {over(['measure', 'month_start'])}",
        so_far=f"sum(size) {over(['measure'], 'month_start')}",
        earlier_in_bin=f"sum(size) {over(['measure', 'bin'], 'month_start')} - size",
    )
    excess_share = (
        "greatest(size / in_month - earlier_in_bin / (so_far - in_month), 0D)"
    )
    return aggregate(
        totals,
        "month_start",
        "feature",
        trips="sum(size)",
        earlier_trips="max(so_far - in_month)",
        shifted_share=f"sum(if(so_far > in_month, {excess_share}, NULL))",
    )
