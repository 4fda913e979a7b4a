"""Mergeable summary statistics: counts, means and variances that can be combined from partial aggregates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from farelens.frames import over, project

MOMENTS_SCHEMA = {
    "size": "bigint",
    "mean": "double",
    "squares": "double",
    "low": "double",
    "high": "double",
}


def unpivot_measures(
    df: DataFrame, measures: Sequence[str], *passthrough_cols: str
) -> DataFrame:
    """Unpivot ``measures`` into rows of ``measure`` and ``value`` (cast to double), keeping ``passthrough_cols``."""
    struct_exprs = ", ".join(
        f"struct('{name}' AS measure, CAST({name} AS DOUBLE) AS value)"
        for name in measures
    )
    return project(df, *passthrough_cols, f"inline(array({struct_exprs}))")


def moment_exprs(value: str, window: str = "") -> dict[str, str]:
    """Build ``MOMENTS_SCHEMA`` expressions for a group or window. ``squares`` is the sum of squared deviations."""
    return {
        "size": f"count({value}) {window}",
        "mean": f"avg({value}) {window}",
        "squares": f"var_pop({value}) {window} * count({value}) {window}",
        "low": f"min({value}) {window}",
        "high": f"max({value}) {window}",
    }


def with_running_moments(
    partials_df: DataFrame, partition_by: Sequence[str], order_by: str
) -> DataFrame:
    """Add cumulative moments over each group's partial aggregates, as ``running_*`` columns.

    Means are shifted by the first partial's mean to preserve precision when the variance is small relative to the mean.
    """
    running_window = over(partition_by, order_by, "ROWS UNBOUNDED PRECEDING")
    shifted_df = project(partials_df, "*", pivot_mean=f"first(mean) {running_window}")
    running_count = f"sum(size) {running_window}"
    shifted_sum = f"sum(size * (mean - pivot_mean)) {running_window}"
    shifted_sum_squares = (
        f"sum(squares + size * pow(mean - pivot_mean, 2)) {running_window}"
    )
    running_df = project(
        shifted_df,
        "*",
        running_size=running_count,
        running_mean=f"pivot_mean + {shifted_sum} / {running_count}",
        running_squares=f"greatest({shifted_sum_squares} - pow({shifted_sum}, 2) / {running_count}, 0D)",
        running_low=f"min(low) {running_window}",
        running_high=f"max(high) {running_window}",
    )
    return running_df.drop("pivot_mean")


def combine_moments(left_prefix: str, right_prefix: str) -> dict[str, str]:
    """Build expressions that merge two sets of moments, identified by column prefix. Either side may be empty."""
    left_count, right_count = (
        f"coalesce({prefix}size, 0)" for prefix in (left_prefix, right_prefix)
    )
    right_weight = f"try_divide({right_count}, {left_count} + {right_count})"
    mean_delta = f"coalesce({right_prefix}mean - {left_prefix}mean, 0D)"
    within_sum_squares = (
        f"coalesce({left_prefix}squares, 0D) + coalesce({right_prefix}squares, 0D)"
    )
    return {
        "size": f"{left_count} + {right_count}",
        "mean": f"coalesce({left_prefix}mean, {right_prefix}mean) + {mean_delta} * {right_weight}",
        "squares": f"{within_sum_squares} + pow({mean_delta}, 2) * {left_count} * {right_weight}",
        "low": f"least({left_prefix}low, {right_prefix}low)",
        "high": f"greatest({left_prefix}high, {right_prefix}high)",
    }


def deviation(prefix: str = "") -> str:
    """Build the sample standard deviation from moments: null for fewer than two values, exactly 0 if all are equal."""
    count_col, sum_squares_col, min_col, max_col = (
        prefix + name for name in ("size", "squares", "low", "high")
    )
    return f"CASE WHEN {count_col} < 2 THEN NULL WHEN {min_col} = {max_col} THEN 0D ELSE sqrt({sum_squares_col} / ({count_col} - 1)) END"
