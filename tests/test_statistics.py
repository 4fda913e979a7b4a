"""Tests for percentiles, clipping, moments and sampling, using NumPy as the reference."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from farelens.frames import aggregate, project
from farelens.functions.trip import IS_VALID
from farelens.operators import joins
from farelens.operators.clipping import clip_until_stable
from farelens.operators.moments import deviation, moment_exprs, with_running_moments
from farelens.operators.percentiles import compute_percentiles
from farelens.operators.sampling import (
    filter_sample_candidates,
    sample_exact,
    subsample,
    with_random_draws,
)
from farelens.queries import statistics
from farelens.queries.statistics_sql import MEASURED_VALUES
from farelens.schema import MEASURES
from farelens.sources.dataset import Dataset
from farelens.sources.scratch import materialize
from tests.building import values
from tests.comparing import assert_same_rows, run_sql

RNG = np.random.default_rng(3)
DISTRIBUTIONS = {
    "bell": RNG.normal(0, 100, 5001),
    "crowded": np.append(0.5 + RNG.random(3000) * 1e-11, [-1e300, 1e300]),
    "one third tied": np.append(RNG.random(2000), [0.04] * 1000),
    "two values": np.repeat([1.0, 2.0], 50),
    "neighbouring doubles": np.repeat([1.0, np.nextafter(1.0, 2)], [10, 10]),
    "median just after a close pair": np.array([1.0, 1.0 + 1e-9, 5.0, 6.0]),
    "single": np.array([-3.0]),
    None: np.array([1.0, 2.0, 4.0, 9.0]),
}


@pytest.fixture(scope="module")
def shaped(spark):
    rows = [
        {"shape": name, "x": float(x)}
        for name, samples in DISTRIBUTIONS.items()
        for x in samples
    ]
    missing_value_rows = [
        {"shape": "bell", "x": None},
        {"shape": "bell", "x": np.nan},
        {"shape": "only nulls", "x": None},
    ]
    return materialize(
        spark.createDataFrame(
            pa.Table.from_pylist(rows + missing_value_rows)
        ).repartition(3)
    )


def test_exact_percentiles_match_numpy_interpolation(shaped):
    pcts = [0, 0.5, 5, 50, 100]
    results = compute_percentiles(shaped, "x", pcts, by=["shape"]).collect()
    assert Counter(row.shape for row in results) == dict.fromkeys(
        DISTRIBUTIONS, len(pcts)
    )
    for row in results:
        samples = DISTRIBUTIONS[row.shape]
        assert row.percentile == pytest.approx(
            np.percentile(samples, float(row.pct)), rel=1e-15, abs=1e-16
        )
        assert (row.row_count, row.rows_below) == (
            len(samples),
            np.count_nonzero(samples < row.percentile),
        )


def test_approx_percentiles_are_within_rank_error(shaped):
    for row in compute_percentiles(
        shaped, "x", [5, 50], ["shape"], rank_error=0.01
    ).collect():
        samples = DISTRIBUTIONS[row.shape]
        assert (
            row.rows_below
            == np.count_nonzero(samples < row.percentile)
            <= (row.pct / 100 + 0.01) * len(samples) + 1
        )
        assert (
            np.count_nonzero(samples <= row.percentile)
            >= (row.pct / 100 - 0.01) * len(samples) - 1
        )


@pytest.mark.parametrize("folder", ["city_dir", "awkward_dir"])
def test_monthly_quantiles_are_within_rank_error(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    grouped_values = (
        run_sql(MEASURED_VALUES, data_dir)
        .to_pandas()
        .groupby(["month_start", "measure"])
        .value
    )
    estimates = statistics.approx_measure_quantiles(spark, data_dir).collect()
    assert len(estimates) == 5 * grouped_values.ngroups
    for row in estimates:
        samples = grouped_values.get_group((row.month_start, row.measure))
        assert (
            row.trips == len(samples) and samples.min() <= row.estimate <= samples.max()
        )
        assert (samples < row.estimate).sum() <= (row.pct / 100 + 0.001) * row.trips + 1
        assert (samples <= row.estimate).sum() >= (
            row.pct / 100 - 0.001
        ) * row.trips - 1


def test_clipping_is_exact_when_thresholds_fall_inside_bins(spark):
    rng = np.random.default_rng(5)
    samples = [
        rng.lognormal(0, 0.7, 2000),
        1e6 + rng.standard_t(4, 2000),
        np.full(2000, 0.1),
        np.append(np.full(1999, 2.0), 500.0),
        rng.normal(0, 1e-6, 2000),
    ]
    columns = dict(zip(MEASURES, samples))
    for row in clip_until_stable(spark.createDataFrame(pa.table(columns))).collect():
        inliers, iterations = columns[row.measure], 0
        while (
            np.ptp(inliers)
            and (
                is_outlier := np.abs(
                    (inliers - inliers.mean()) / inliers.std(ddof=1)
                ).round(4)
                > 3
            ).any()
        ):
            inliers = inliers[~is_outlier]
            iterations = iterations + 1
        assert row[1:4] == (iterations, len(inliers), 2000 - len(inliers))
        assert row[4:] == pytest.approx(
            (inliers.mean(), inliers.std(ddof=1), inliers.min(), inliers.max()),
            rel=1e-8,
            abs=1e-15,
        )


def test_running_moments_are_numerically_stable_with_large_mean(spark):
    samples = 1e9 + RNG.random(300)
    part_ids = np.arange(300) // 100
    df = spark.createDataFrame(pa.table({"part": part_ids, "x": samples}))
    moments_df = with_running_moments(
        aggregate(df, "part", **moment_exprs("x")), [], "part"
    )
    stddevs = [
        stddev for _, stddev in values(moments_df, "part", deviation("running_"))
    ]
    assert stddevs == pytest.approx(
        [samples[:end].std(ddof=1) for end in (100, 200, 300)], rel=1e-6
    )


def test_duplicates_and_nulls_are_sampled_proportionally(spark):
    df = spark.range(90_000).selectExpr(
        "CASE WHEN id < 30000 THEN 'hot' WHEN id < 45000 THEN 'copied' END AS kind",
        "CASE WHEN id < 30000 THEN NULL WHEN id < 45000 THEN id % 30 ELSE id END AS number",
    )
    sample_df = materialize(sample_exact(df, 4000))
    for result_df, size in ((sample_df, 4000), (subsample(sample_df, 2000), 2000)):
        kind_counts = Counter(values(result_df, "kind"))
        assert kind_counts.total() == size
        proportions = [kind_counts[kind] / size for kind in ("hot", "copied", None)]
        assert proportions == pytest.approx([1 / 3, 1 / 6, 1 / 2], abs=0.03)
    assert sample_df.drop("ticket").exceptAll(df).isEmpty()
    assert_same_rows(sample_exact(df.repartition(5), 4000), sample_df)
    assert values(sample_exact(df, 4000, seed=1), "number") != values(
        sample_df, "number"
    )


@pytest.fixture(scope="module")
def copied(spark):
    """Return 600,000 rows split evenly across duplicate group sizes of 1, 3, 40, 500, 5,000 and 100,000."""
    group_sizes_df = spark.range(600_000).selectExpr(
        "id", "array(1, 3, 40, 500, 5000, 100000)[int(id DIV 100000)] AS alike"
    )
    return group_sizes_df.selectExpr(
        "alike", "nullif(id % 100000 DIV alike, 0) AS number"
    )


def test_random_draws_are_uniform_across_duplicate_group_sizes(copied):
    low_draw_counts = Counter(
        values(with_random_draws(copied, 30_000).where("draw < 0.05"), "alike")
    )
    assert list(low_draw_counts.values()) == pytest.approx([5000] * 6, abs=300)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_candidate_filter_keeps_draws_below_threshold_and_prunes_most_other_rows(
    copied, seed
):
    candidates_df = filter_sample_candidates(copied.repartition(seed + 2), "5e-4", seed)
    assert_same_rows(
        *(
            with_random_draws(df, 300, seed).where("draw < 5e-4")
            for df in (candidates_df, copied)
        )
    )
    assert candidates_df.distinct().count() < copied.distinct().count() / 50


def test_sample_is_unchanged_when_candidates_exceed_broadcast_limit(
    copied, monkeypatch
):
    expected = sample_exact(copied, 100).toArrow()
    monkeypatch.setattr(joins, "MAX_BROADCAST_HASHES", 0)
    assert_same_rows(sample_exact(copied, 100), expected)
    assert expected.num_rows == 100


def test_sampling_small_table_returns_all_valid_rows(spark, awkward_dir):
    valid_df = Dataset(spark, awkward_dir).stored_trips().where(IS_VALID)
    assert_same_rows(statistics.sample_trips(spark, awkward_dir), valid_df)


def test_trip_sample_preserves_month_and_payment_type_distributions(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    valid_df = Dataset(spark, data_dir).stored_trips().where(IS_VALID)
    sample_df = statistics.sample_trips(spark, data_dir)
    dimensions = {"month": "month(trip_start_timestamp)", "payment": "payment_type"}
    population_pdf, sample_pdf = (
        project(df, **dimensions).toArrow().to_pandas() for df in (valid_df, sample_df)
    )
    assert len(sample_pdf) == 10_000
    for dimension in dimensions:
        proportions = (
            pdf[dimension].value_counts(normalize=True)
            for pdf in (population_pdf, sample_pdf)
        )
        assert next(proportions).sub(next(proportions), fill_value=0).abs().max() < 0.02
