"""Sigma clipping on one measure's histogram, removing whole bins of outliers."""

import numpy as np
import pyarrow as pa

CLIP_RESULT_SCHEMA = {
    "measure": "string",
    "scanned": "bigint",
    "cuts": "bigint",
    "settled": "boolean",
    "kept": "bigint",
    "mean": "double",
    "deviation": "double",
    "low": "double",
    "high": "double",
}


def clip_histogram(bins: pa.Table, max_zscore: float) -> pa.Table:
    """Clip iteratively until no value exceeds ``max_zscore``, or until an iteration would split a bin.

    In the latter case ``settled`` is false: ``cuts`` includes that iteration, but the statistics describe the values before it.
    """
    bins = bins.sort_by("low")
    counts, means, sq_devs, low, high = (
        bins[name].to_numpy() for name in ("size", "mean", "squares", "low", "high")
    )
    input_count, iterations = counts.sum(), 0
    while True:
        retained_count = counts.sum()
        mean = (counts * means).sum() / retained_count
        has_variance = low[0] < high[-1]
        stddev = (
            np.sqrt(
                (sq_devs + counts * (means - mean) ** 2).sum() / (retained_count - 1)
            )
            if has_variance
            else 0.0
        )
        low_in_range, high_in_range = (
            _within_zscore_limit(bounds - mean, stddev, max_zscore)
            for bounds in (low, high)
        )
        converged = low_in_range.all() and high_in_range.all()
        iterations += not converged
        if converged or (low_in_range != high_in_range).any() or not low_in_range.any():
            break
        counts, means, sq_devs, low, high = (
            values[low_in_range] for values in (counts, means, sq_devs, low, high)
        )

    result = (
        bins["measure"][0],
        input_count,
        iterations,
        converged,
        retained_count,
        mean,
        stddev,
        low[0],
        high[-1],
    )
    columns = {name: [value] for name, value in zip(CLIP_RESULT_SCHEMA, result)}
    return pa.table(
        columns
        if retained_count > 1
        else columns | {"deviation": pa.nulls(1, pa.float64())}
    )


def _within_zscore_limit(
    residuals: np.ndarray, stddev: float, max_zscore: float
) -> np.ndarray:
    """Return a mask of absolute z-scores within ``max_zscore`` after rounding to four decimals; all true if ``stddev`` is 0."""
    if stddev == 0:
        return np.ones(len(residuals), bool)
    return (
        np.floor(np.abs(residuals / stddev) * 1e4 + np.nextafter(0.5, 0)) / 1e4
        <= max_zscore
    )
