"""Percentile computation that scales to any number of rows.

Spark's exact ``percentile`` collects all distinct values of a group in one task. Here each pass only builds a histogram
of bounded size, finds the bin containing the target rank, and refines that bin in the next pass. A pass narrows the
search by four orders of magnitude, so two or three are usually enough.

Between passes, the state is one bracket per group and percentile: the ``size`` values from ``low`` to ``high``, the
``rows_before`` them in sorted order, and the ``next_value`` after them.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from farelens.frames import aggregate, over, project
from farelens.functions import temporal
from farelens.functions.numeric import BINS_PER_MAGNITUDE, magnitude_bin
from farelens.operators.joins import join_group_summary, pin, pin_few
from farelens.operators.moments import unpivot_measures
from farelens.schema import MEASURES

# Use decimal arithmetic so that an integer position is never missed due to floating-point rounding.
_POSITION = "CAST(pct AS DECIMAL(9, 6)) * (row_count - 1) * 0.01"
_RANK = f"floor({_POSITION})"


def compute_percentiles(
    df: DataFrame,
    value_expr: str,
    pcts: Sequence[float],
    by: Sequence[str] = (),
    rank_error: float = 0.0,
) -> DataFrame:
    """Return the ``row_count``, ``percentile`` and exact number of ``rows_below`` it for each group and ``pct``.

    The percentile lies at position ``pct / 100 * (row_count - 1)`` of the sorted values, interpolated linearly. With a
    ``rank_error``, the search stops once it is within that fraction of the rows, usually after one pass. Nulls are
    ignored, and groups without values are omitted. ``df`` is scanned once per pass, so it should be cheap to read.
    """
    if not pcts or not all(0 <= pct <= 100 for pct in pcts):
        raise ValueError(
            f"Percentiles must lie between 0 and 100, but they are {list(pcts)}."
        )
    values = project(df, *by, value=f"nanvl(CAST({value_expr} AS DOUBLE), NULL)")
    pct_expr = f"explode(array({', '.join(map(str, dict.fromkeys(pcts)))}))"
    needs_refinement = f"low < high AND size > row_count * {rank_error}"

    pin_fn = pin if by else pin_few
    brackets = pin_fn(_find_initial_brackets(values, by, pct_expr))
    while not brackets.filter(needs_refinement).isEmpty():
        joined = join_group_summary(
            project(values, "*", pct=pct_expr),
            brackets,
            [*by, "pct"],
            weight="row_count",
        )
        refined = _refine_brackets(
            joined.filter(f"{needs_refinement} AND value BETWEEN low AND high"),
            [*by, "pct"],
        )
        brackets = pin_fn(
            brackets.filter(f"NOT ({needs_refinement})").unionByName(refined)
        )

    # Within a run of equal values, only the last one has a different next value to interpolate towards.
    interpolation_offset = f"(next_value - low) * CAST({_POSITION} - {_RANK} AS DOUBLE)"
    percentile = f"low + if(low = high AND {_RANK} = rows_before + size - 1, coalesce({interpolation_offset}, 0D), 0D)"
    rows_below = f"rows_before + if({percentile} > low, size, 0)"
    return project(
        brackets, *by, "pct", "row_count", percentile=percentile, rows_below=rows_below
    )


def _find_initial_brackets(
    values: DataFrame, by: Sequence[str], pct_expr: str
) -> DataFrame:
    bin_window = over(by, "bin")
    bins = project(
        _build_histogram(values, magnitude_bin("value"), *by),
        "*",
        row_count=f"sum(size) {over(by)}",
        rows_before=f"sum(size) {bin_window} - size",
        next_value=f"lead(low) {bin_window}",
    )
    return _filter_bins_containing_rank(project(bins.drop("bin"), "*", pct=pct_expr))


def _refine_brackets(
    bracket_values: DataFrame, bracket_keys: Sequence[str]
) -> DataFrame:
    bin_expr = f"floor((value - low) / (high - low) * {BINS_PER_MAGNITUDE})"
    bin_window = over(bracket_keys, "bin")
    bins = project(
        _build_histogram(
            bracket_values,
            bin_expr,
            *bracket_keys,
            "row_count",
            "rows_before",
            "next_value",
        ),
        *bracket_keys,
        "row_count",
        "size",
        "low",
        "high",
        rows_before=f"rows_before + sum(size) {bin_window} - size",
        next_value=f"coalesce(lead(low) {bin_window}, next_value)",
    )
    return _filter_bins_containing_rank(bins)


def _build_histogram(values: DataFrame, bin_expr: str, *keys: str) -> DataFrame:
    binned = project(values, *keys, "value", bin=bin_expr)
    return aggregate(
        binned, *keys, "bin", size="count(value)", low="min(value)", high="max(value)"
    )


def _filter_bins_containing_rank(bins: DataFrame) -> DataFrame:
    return bins.filter(f"{_RANK} BETWEEN rows_before AND rows_before + size - 1")


def monthly_quantiles(
    clean_trips: DataFrame, pcts: Sequence[int], rank_error: float = 0.001
) -> DataFrame:
    """Estimate monthly percentiles of each measure to within ``rank_error``, usually in a single scan."""
    values = unpivot_measures(
        clean_trips, MEASURES, f"{temporal.month_start('trip_date')} AS month_start"
    )
    percentiles = compute_percentiles(
        values, "value", pcts, ["month_start", "measure"], rank_error
    )
    return project(
        percentiles,
        "month_start",
        "measure",
        pct="CAST(pct AS BIGINT)",
        trips="row_count",
        estimate="percentile",
    )
