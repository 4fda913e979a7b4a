"""Iterative sigma clipping, which removes outliers until convergence so that meter faults do not inflate baselines.

Rescanning the trips on every iteration would take dozens of scans. Instead, one scan reduces each measure to a
fine-grained histogram with exact moments per bin, whose size is independent of the trip count, and clipping drops
whole bins. Another scan is needed only when a cutoff falls inside a bin and must be applied to individual trips.
"""

from pyspark.sql import DataFrame, Row

from farelens.frames import aggregate, create_local_dataframe, project
from farelens.functions.numeric import double, magnitude_bin, zscore
from farelens.kernels.clipping import CLIP_RESULT_SCHEMA, clip_histogram
from farelens.operators.moments import unpivot_measures, moment_exprs
from farelens.operators.zscores import OUTLIER_THRESHOLD
from farelens.schema import MEASURES, to_ddl

_REPORT_SCHEMA = {
    "measure": "string",
    "rounds": "bigint",
    "kept_trips": "bigint",
    "removed_trips": "bigint",
    "mean_value": "double",
    "stddev_value": "double",
    "min_value": "double",
    "max_value": "double",
}


def clip_until_stable(
    clean_df: DataFrame, threshold: float = OUTLIER_THRESHOLD
) -> DataFrame:
    """Sigma-clip each measure until convergence.

    Return the number of iterations that removed values, and the inliers' count, mean, standard deviation and range.
    """
    if threshold < 1:
        raise ValueError(
            "A limit below one standard deviation could remove every value."
        )
    # Inlier predicate for each measure that has not yet converged.
    active_predicates = {measure: "true" for measure in MEASURES}
    results_by_measure: dict[str, list[Row]] = {measure: [] for measure in MEASURES}
    while active_predicates:
        scan_results = _scan(clean_df, active_predicates, threshold).collect()
        for result in scan_results:
            results_by_measure[result.measure].append(result)
        active_predicates = {
            result.measure: _inlier_predicate(result, threshold)
            for result in scan_results
            if not result.settled
        }
    return create_local_dataframe(
        clean_df.sparkSession,
        [
            _build_report_row(measure, results_by_measure[measure])
            for measure in MEASURES
        ],
        _REPORT_SCHEMA,
    )


def _scan(
    clean_df: DataFrame, predicates: dict[str, str], threshold: float
) -> DataFrame:
    inliers_df = project(
        clean_df,
        **{
            measure: f"if({condition}, {measure}, NULL)"
            for measure, condition in predicates.items()
        },
    )
    binned_df = project(
        unpivot_measures(inliers_df, list(predicates)).filter("value IS NOT NULL"),
        "*",
        bin=magnitude_bin("value"),
    )
    histograms_df = aggregate(binned_df, "measure", "bin", **moment_exprs("value"))
    return histograms_df.groupBy("measure").applyInArrow(
        lambda bins: clip_histogram(bins, threshold), to_ddl(CLIP_RESULT_SCHEMA)
    )


def _inlier_predicate(result: Row, threshold: float) -> str:
    """Build the predicate for the next scan. Inliers always form one interval, so its bounds cover earlier cutoffs."""
    zscore_expr = zscore(result.measure, double(result.mean), double(result.deviation))
    range_predicate = (
        f"{result.measure} BETWEEN {double(result.low)} AND {double(result.high)}"
    )
    return f"{range_predicate} AND abs({zscore_expr}) <= {double(threshold)}"


def _build_report_row(measure: str, scan_results: list[Row]) -> tuple:
    if not scan_results:
        return measure, 0, 0, 0, None, None, None, None
    last = scan_results[-1]
    num_iterations = sum(result.cuts for result in scan_results)
    return (
        measure,
        num_iterations,
        last.kept,
        scan_results[0].scanned - last.kept,
        last.mean,
        last.deviation,
        last.low,
        last.high,
    )
