"""Tests for randomized queries: their invariants and their agreement with a reference isolation forest."""

import math
from datetime import date
from random import Random

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from farelens.forest import backtest, per_company
from farelens.forest.training import ForestSettings
from farelens.operators.merge import with_trip_date
from farelens.plans import detection, refresh
from farelens.plans.loading import GateError
from farelens.plans.registry import ModelStore, score_days
from farelens.queries import (
    common_sql,
    loading_sql,
    marts_sql,
    scoring,
    scoring_sql,
    statistics_sql,
    training,
)
from farelens.queries.common import read_clean_trips, read_features
from farelens.schema import FEATURES, MEASURES
from farelens.sources import scratch
from tests import plain_forest
from tests.building import (
    TABLE_SCHEMAS,
    configured,
    list_data_files,
    make_df,
    trip,
    values,
)
from tests.comparing import assert_same_rows, run_sql

SMALL_FOREST_SETTINGS = ForestSettings(trees=10, sample_size=16)


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def assert_flags_bottom_five_percent(labelled_pdf: pd.DataFrame) -> None:
    expected_count = math.ceil((len(labelled_pdf) - 1) / 20)
    flagged_count = labelled_pdf.is_anomaly.sum()
    assert (labelled_pdf.is_anomaly == (labelled_pdf.anomaly_score < 0)).all()
    assert (
        flagged_count
        <= expected_count
        <= flagged_count + (labelled_pdf.anomaly_score == 0).sum()
    )


def build_reference_trees(points: np.ndarray) -> list[plain_forest.Tree]:
    rng = Random(11)
    return [plain_forest.build_tree(points, rng) for _ in range(100)]


def add_reference_scores(
    labelled_pdf: pd.DataFrame, matrix: pd.DataFrame
) -> pd.DataFrame:
    """Return trips with a unique key, adding ``plain``: their score from a reference forest trained on them."""
    joined_pdf = labelled_pdf.drop_duplicates("unique_key", keep=False).merge(
        matrix.drop_duplicates("unique_key", keep=False)
    )
    points = joined_pdf[list(FEATURES)].to_numpy()
    return joined_pdf.assign(
        plain=plain_forest.raw_scores(build_reference_trees(points), points)
    )


@pytest.fixture(scope="module")
def matrix(city_dir):
    return run_sql(
        f"{statistics_sql.FEATURE_MATRIX} ORDER BY ALL", city_dir
    ).to_pandas()


@pytest.fixture(scope="module")
def rearranged_dir(awkward_dir, tmp_path_factory):
    """Copy the edge-case tables with their rows permuted and split across three files each."""
    output_dir = tmp_path_factory.mktemp("rearranged")
    for name in TABLE_SCHEMAS:
        table = pq.read_table(f"{awkward_dir}/{name}.parquet")
        (output_dir / f"{name}.parquet").mkdir()
        for part, row_indices in enumerate(
            np.array_split(np.random.default_rng(0).permutation(table.num_rows), 3)
        ):
            pq.write_table(
                table.take(row_indices),
                output_dir / f"{name}.parquet" / f"{part}.parquet",
            )
    return str(output_dir)


@pytest.mark.parametrize(
    "query",
    [
        training.detect_anomalies,
        training.train_and_explain,
        training.retrain_and_register,
        training.monthly_retrain_backtest,
    ],
)
def test_results_are_independent_of_row_order_and_file_layout(
    spark, awkward_dir, rearranged_dir, query
):
    assert_same_rows(query(spark, rearranged_dir), query(spark, awkward_dir))


def test_detection_scores_match_tree_traversal_on_edge_cases(spark, awkward_dir):
    trees = plain_forest.rows_to_trees(
        training.fit_isolation_forest(spark, awkward_dir).collect()
    )
    points = (
        run_sql(statistics_sql.FEATURE_MATRIX, awkward_dir)
        .to_pandas()[list(FEATURES)]
        .to_numpy()
    )
    reference_scores = np.sort(plain_forest.raw_scores(trees, points))
    actual = values(training.detect_anomalies(spark, awkward_dir), "anomaly_score")
    np.testing.assert_allclose(
        actual, reference_scores - np.percentile(reference_scores, 5), atol=1e-12
    )


def test_detection_agrees_with_reference_forest(spark, city_dir, matrix):
    results_pdf = to_pandas(training.detect_anomalies(spark, city_dir))
    assert len(results_pdf) == len(matrix)
    assert_flags_bottom_five_percent(results_pdf)
    scores_pdf = add_reference_scores(results_pdf, matrix)
    assert scores_pdf.anomaly_score.rank().corr(scores_pdf.plain.rank()) > 0.9
    assert (
        scores_pdf[scores_pdf.plain < scores_pdf.plain.quantile(0.05)].is_anomaly.mean()
        > 0.7
    )


def test_saved_forest_has_all_trees_and_consistent_node_sizes(spark, awkward_dir):
    trees = plain_forest.rows_to_trees(
        training.fit_isolation_forest(spark, awkward_dir).collect()
    )
    assert [tree[1][2] for tree in trees] == [256] * 100
    for tree in trees:
        assert all(
            size == tree[2 * node_id][2] + tree[2 * node_id + 1][2]
            for node_id, (feature, _, size) in tree.items()
            if feature >= 0
        )


def test_new_forest_feature_importance_agrees_with_reference_forest(
    spark, city_dir, matrix
):
    ranking_pdf = to_pandas(training.train_and_explain(spark, city_dir)).set_index(
        "feature"
    )
    points = matrix[list(FEATURES)].to_numpy()
    expected = np.abs(
        plain_forest.shapley(build_reference_trees(points)[:40], points[::20])
    ).mean(axis=0)
    np.testing.assert_allclose(
        ranking_pdf.importance[list(FEATURES)], expected, atol=0.15
    )
    assert list(
        ranking_pdf.sort_values("importance", ascending=False).importance_rank
    ) == [1, 2, 3, 4, 5, 6, 7]
    assert set(ranking_pdf.sampled_trips) == {len(matrix)}


def test_importance_on_small_table_equals_mean_over_all_trips(spark, awkward_dir):
    shapley_pdf = run_sql(scoring_sql.SHAPLEY_VALUES, awkward_dir).to_pandas()
    for row in scoring.feature_importance(spark, awkward_dir).collect():
        assert row.importance == pytest.approx(
            shapley_pdf[f"phi_{row.feature}"].abs().mean(), abs=1e-4
        )
        assert row.sampled_trips == len(shapley_pdf)


def test_sampled_importance_approximates_mean_over_all_trips(spark, data_root):
    shapley_pdf = to_pandas(scoring.shapley_values(spark, str(data_root / "sf0.1")))
    for row in scoring.feature_importance(spark, str(data_root / "sf0.1")).collect():
        assert row.importance == pytest.approx(
            shapley_pdf[f"phi_{row.feature}"].abs().mean(), rel=0.05
        )
        assert row.sampled_trips == 10_000


@pytest.mark.parametrize("folder", ["city_dir", "awkward_dir"])
def test_approx_threshold_rank_error_is_within_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    scores = run_sql(scoring_sql.SCORE_TRIPS, data_dir)["raw_score"].to_numpy()
    trip_count, offset, anomaly_count = scoring.approx_anomaly_threshold(
        spark, data_dir
    ).first()
    assert trip_count == len(scores)
    assert (
        anomaly_count
        == np.count_nonzero(scores < offset - 1e-12)
        <= 0.051 * trip_count + 1
    )
    assert np.count_nonzero(scores <= offset + 1e-12) >= 0.049 * trip_count - 1


def test_full_refresh_totals_reconcile_with_loaded_trips(spark, awkward_dir):
    funnel_df = training.full_refresh(spark, awkward_dir)
    expected_sql = f"""
        SELECT trip_date, count(*) AS loaded_trips, count(trip_end_timestamp) AS valid_trips,
            round(sum(trip_total) FILTER (WHERE trip_end_timestamp IS NOT NULL), 2) AS total_revenue,
            valid_trips AS scored_trips
        FROM ({loading_sql.BACKFILL_MONTHS}) GROUP BY trip_date"""
    assert_same_rows(funnel_df.drop("anomalies"), run_sql(expected_sql, awkward_dir))
    [(scored_count, flagged_count)] = values(
        funnel_df, "sum(scored_trips)", "sum(anomalies)"
    )
    assert flagged_count == math.ceil((scored_count - 1) / 20)


@pytest.mark.parametrize(
    ("source", "failure"), [([], GateError), ([trip("only one")], ValueError)]
)
def test_full_refresh_stops_at_failed_stage(spark, warehouse, source, failure):
    with pytest.raises(failure):
        refresh.full_refresh(
            make_df(spark, source), date(2023, 3, 1), date(2023, 3, 1), warehouse
        )
    table_names = {
        table.name for table in spark.catalog.listTables(warehouse.namespace)
    }
    assert not table_names & {"anomaly_results", *refresh.REPORTS}


def test_model_registration_is_idempotent_and_preserves_scoring(
    spark, warehouse, awkward_dir
):
    store = ModelStore.open(warehouse)
    history_df = read_clean_trips(spark, awkward_dir)
    assert store.newest_version() == 0 and store.retrain(
        history_df, 1, SMALL_FOREST_SETTINGS
    )
    original_nodes = store.nodes.read().toArrow()
    assert not store.retrain(history_df.limit(50), 1, SMALL_FOREST_SETTINGS)
    assert_same_rows(store.nodes.read(), original_nodes)
    assert_flags_bottom_five_percent(to_pandas(store.detector(1).label(history_df)))
    with pytest.raises(LookupError):
        store.detector(2)


def test_loaded_month_is_scored_with_forest_trained_on_prior_history(
    spark, awkward_dir
):
    march_sql = f"""
        WITH {common_sql.FEATURE_CTES}, loaded AS ({common_sql.clean_trips_sql(f"(FROM ({loading_sql.MONTHLY_LOAD}))")})
        FROM ({common_sql.with_zscores_sql("loaded")}) WHERE date_trunc('month', trip_date) = DATE '2023-03-01'"""
    trees = plain_forest.rows_to_trees(
        training.fit_isolation_forest(spark, awkward_dir).collect()
    )
    train_scores, march_scores = (
        plain_forest.raw_scores(
            trees,
            run_sql(statement, awkward_dir)
            .to_pandas()[list(FEATURES)]
            .fillna(0)
            .to_numpy(),
        )
        for statement in (statistics_sql.FEATURE_MATRIX, march_sql)
    )
    actual = values(
        training.score_with_registered_model(spark, awkward_dir), "anomaly_score"
    )
    np.testing.assert_allclose(
        actual, np.sort(march_scores) - np.percentile(train_scores, 5), atol=1e-12
    )


def test_score_days_overwrites_only_requested_partitions(spark, warehouse, awkward_dir):
    store = ModelStore.open(warehouse)
    raw_table = warehouse.raw_trips()
    scored_table = warehouse.table("scored", partition_by="trip_date")
    days = [date(2023, 3, day) for day in (1, 2, 3)]
    store.retrain(read_clean_trips(spark, awkward_dir), 1, SMALL_FOREST_SETTINGS)
    raw_table.append(
        with_trip_date(
            make_df(
                spark, [trip("a"), trip("b", "03-02 08:00"), trip("c", "03-03 08:00")]
            )
        )
    )
    score_days(raw_table, days, store, scored_table)

    store.retrain(read_clean_trips(spark, awkward_dir), 2, SMALL_FOREST_SETTINGS)
    raw_table.clear_days(days[2:])
    score_days(raw_table, days[1:], store, scored_table)
    assert values(scored_table.read(), "unique_key", "model_version") == [
        ("a", 1),
        ("b", 2),
    ]


def test_model_registration_preserves_existing_versions(spark, city_dir):
    v1, v2, v3 = sorted(training.retrain_and_register(spark, city_dir).collect())
    [expected] = run_sql(
        f"FROM ({scoring_sql.ANOMALY_THRESHOLDS}) WHERE contamination_pct = 5", city_dir
    ).to_pylist()
    assert [row[:3] for row in (v1, v2, v3)] == [
        (1, False, 100),
        (2, False, 100),
        (3, True, 100),
    ]
    assert v1.nodes + v2.nodes == run_sql("FROM forest_nodes", city_dir).num_rows
    assert v2[4:] == pytest.approx(
        (expected["trips"], expected["score_offset"], expected["anomalies"]), rel=1e-12
    )
    assert (
        v3.score_offset == pytest.approx(v2.score_offset, abs=0.05)
        and v3.nodes <= 51_100
    )


def test_backtest_alert_rate_is_stable_on_unseen_months(spark, city_dir, matrix):
    months = sorted(training.monthly_retrain_backtest(spark, city_dir).collect())
    assert months[-1].train_trips + months[-1].test_trips == len(matrix)
    for month, next_month in zip(months, months[1:]):
        assert next_month.train_trips == month.train_trips + month.test_trips
        assert month.train_anomalies == math.ceil((month.train_trips - 1) / 20)
        assert month.test_anomalies / month.test_trips == pytest.approx(0.05, abs=0.03)


def test_backtest_month_agrees_with_reference_forest(spark, city_dir):
    month = max(
        training.monthly_retrain_backtest(spark, city_dir).collect(),
        key=lambda row: row.test_trips,
    )
    trips_pdf = run_sql(f"{marts_sql.CLEAN_TRIPS} ORDER BY ALL", city_dir).to_pandas()
    train_mask = trips_pdf.trip_date < month.month_start
    test_mask = trips_pdf.trip_month == month.month_start.month
    measures_pdf = trips_pdf[list(MEASURES)]
    zscores_pdf = (
        (measures_pdf - measures_pdf[train_mask].mean())
        / measures_pdf[train_mask].std()
    ).round(4)
    points = np.column_stack([zscores_pdf, trips_pdf.trip_hour, trips_pdf.day_of_week])

    scores = plain_forest.raw_scores(build_reference_trees(points[train_mask]), points)
    offset = np.percentile(scores[train_mask], 5)
    assert (month.train_trips, month.test_trips) == (train_mask.sum(), test_mask.sum())
    assert month.score_offset == pytest.approx(offset, abs=0.03)
    assert month.test_anomalies / month.test_trips == pytest.approx(
        np.mean(scores[test_mask] < offset), abs=0.02
    )


def test_backtest_does_not_leak_future_trips(spark, awkward_dir, monkeypatch):
    clean_df = read_clean_trips(spark, awkward_dir)
    expected_df = backtest.backtest_monthly(clean_df, SMALL_FOREST_SETTINGS).where(
        "month_start < DATE '2023-04-01'"
    )
    monkeypatch.setattr(backtest, "MONTHS_PER_JOB", 3)
    assert_same_rows(
        backtest.backtest_monthly(
            clean_df.where("trip_date < DATE '2023-04-01'"), SMALL_FOREST_SETTINGS
        ),
        expected_df,
    )
    assert expected_df.count() == 4


def test_sample_prefiltering_preserves_backtest_results(spark, city_dir, monkeypatch):
    clean_df = read_clean_trips(spark, city_dir)
    expected_df = backtest.backtest_monthly(clean_df, SMALL_FOREST_SETTINGS)
    monkeypatch.setattr(backtest, "worth_narrowing", lambda size, population: True)
    assert_same_rows(
        backtest.backtest_monthly(clean_df, SMALL_FOREST_SETTINGS), expected_df
    )


def test_each_company_is_scored_against_its_own_trips(spark, city_dir, matrix):
    labelled_pdf = to_pandas(training.company_anomaly_models(spark, city_dir)).fillna(
        {"company": "(none)"}
    )
    assert len(labelled_pdf) == len(matrix)
    assert (
        labelled_pdf.pooled
        == (labelled_pdf.groupby("company").company.transform("size") < 256)
    ).all()
    for _, group_pdf in labelled_pdf.groupby(
        labelled_pdf.company.mask(labelled_pdf.pooled, "(pool)")
    ):
        assert set(group_pdf.model_trips) == {len(group_pdf)}
        assert_flags_bottom_five_percent(group_pdf)
        scores_pdf = add_reference_scores(group_pdf, matrix)
        assert scores_pdf.anomaly_score.rank().corr(scores_pdf.plain.rank()) > 0.85


def test_sharding_large_companies_preserves_results(spark, awkward_dir, monkeypatch):
    features_df = read_features(spark, awkward_dir)
    expected_df = per_company.label_per_company(features_df, SMALL_FOREST_SETTINGS)
    monkeypatch.setattr(per_company, "TRIPS_PER_SHARD", 2)
    monkeypatch.setattr(per_company, "FLEETS_SCORED_IN_PLACE", 0)
    with configured(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "37"):
        assert_same_rows(
            per_company.label_per_company(
                features_df.repartition(3), SMALL_FOREST_SETTINGS
            ),
            expected_df,
        )


def test_single_pooled_trip_is_not_flagged(spark, awkward_dir):
    labelled_df = per_company.label_per_company(
        read_features(spark, awkward_dir).limit(1), SMALL_FOREST_SETTINGS
    )
    assert values(
        labelled_df, "pooled", "model_trips", "anomaly_score", "is_anomaly"
    ) == [(True, 1, 0.0, 0)]


def test_sample_prefiltering_preserves_per_company_results(
    spark, city_dir, monkeypatch
):
    features_df = read_features(spark, city_dir)
    settings = ForestSettings(trees=3, sample_size=16)
    expected_df = per_company.label_per_company(features_df, settings)
    monkeypatch.setattr(per_company, "worth_narrowing", lambda size, population: True)
    assert_same_rows(per_company.label_per_company(features_df, settings), expected_df)


def test_detection_leaves_no_intermediate_files(spark, warehouse, awkward_dir):
    features_table = warehouse.table("features")
    results_table = warehouse.table("results")
    features_table.replace(read_features(spark, awkward_dir))
    files_before = list_data_files(scratch.get_checkpoint_root(spark))
    detection.detect_anomalies(features_table, results_table, SMALL_FOREST_SETTINGS)
    assert (
        list_data_files(scratch.get_checkpoint_root(spark)) - files_before
        == list_data_files(results_table.location)
        != set()
    )
