"""Tests for the physical plan properties that jobs need in order to scale to large tables."""

import re
from datetime import date

import pytest

from farelens.forest import backtest, per_company
from farelens.forest.training import ForestSettings
from farelens.functions.temporal import date_partition_filter
from farelens.operators import merge
from farelens.operators.summary import hourly_summary
from farelens.operators.windows import LoadWindow, extract_window, extract_windows
from farelens.operators.zscores import build_feature_mart
from farelens.queries import loading, marts, quality, scoring, statistics
from farelens.queries.common import SCHEDULED_WINDOWS, read_clean_trips, read_features
from farelens.sources.dataset import Dataset
from tests.building import configured, get_query_plan, count_plan_operators


def test_extract_filters_are_pushed_down(spark, city_dir):
    plan = get_query_plan(
        extract_window(
            Dataset(spark, city_dir).source_trips(),
            LoadWindow.opening(date(2023, 3, 1)),
        )
    )
    assert (
        "LessThan(trip_start_timestamp,2023-04-01T00:00)" in plan
        and "GreaterThan(fare,0.0)" in plan
    )


def test_report_prunes_unused_columns(spark, city_dir):
    [read_schema] = re.findall(
        r"ReadSchema: (.*)", get_query_plan(marts.trips_by_weekday(spark, city_dir))
    )
    assert "string" not in read_schema


def test_date_filter_prunes_partitions(warehouse):
    df = (
        warehouse.raw_trips()
        .read()
        .where(date_partition_filter("trip_date", [date(2023, 3, 1), None]))
    )
    assert re.search(r"PartitionFilters: .*2023-03-01", get_query_plan(df))


def test_deduplication_limits_rows_per_key_before_shuffle(spark, city_dir):
    deduplicated_df = loading.dedup_trips(spark, city_dir)
    assert (
        count_plan_operators(deduplicated_df, "WindowGroupLimit"),
        count_plan_operators(deduplicated_df, "Exchange"),
    ) == (2, 1)


def test_large_merge_shuffles_each_side_once(spark, city_dir):
    dataset = Dataset(spark, city_dir)
    batch_df = extract_windows(dataset.source_trips(), SCHEDULED_WINDOWS)
    inserts_df = merge.find_new_trips(
        batch_df,
        dataset.stored_trips().hint("merge"),
        merge.WINDOW_CHANNEL,
        batch_rows=10**12,
    )
    assert (
        count_plan_operators(inserts_df, "Exchange"),
        count_plan_operators(inserts_df, "WindowGroupLimit"),
    ) == (2, 2)
    assert "ReadSchema: struct<unique_key:string>" in get_query_plan(inserts_df)


def test_summary_aggregates_before_each_shuffle(spark, city_dir):
    summary_df = hourly_summary(read_clean_trips(spark, city_dir))
    assert (
        count_plan_operators(summary_df, "Exchange"),
        count_plan_operators(summary_df, "HashAggregate"),
        count_plan_operators(summary_df, "Expand|Sort"),
    ) == (2, 4, 0)


def test_zscores_avoid_shuffles_joins_and_python_udfs(spark, city_dir):
    assert (
        count_plan_operators(
            build_feature_mart(read_clean_trips(spark, city_dir)),
            r"\w*(Exchange|Join|Python)",
        )
        == 0
    )


def test_scoring_evaluates_python_udf_once_without_shuffle(spark, city_dir):
    scored_df = scoring.score_trips(spark, city_dir)
    assert (
        count_plan_operators(scored_df, "ArrowEvalPython"),
        count_plan_operators(scored_df, "Exchange"),
    ) == (1, 0)


@pytest.mark.parametrize(
    "query",
    [scoring.shapley_values, scoring.shapley_dependence, scoring.explain_anomalies],
)
def test_shapley_values_are_computed_once(spark, city_dir, query):
    assert get_query_plan(query(spark, city_dir)).count("evaluate(") == 1


@pytest.mark.parametrize(
    "query",
    [
        loading.load_counts,
        loading.infer_batch_types,
        quality.batch_quality_gate,
        quality.window_quality_gate,
        quality.reconcile_source_and_raw,
        marts.payment_mix,
        statistics.route_zscore_outliers,
    ],
)
def test_relational_queries_avoid_python_udfs_and_nested_loop_joins(
    spark, city_dir, query
):
    assert (
        count_plan_operators(
            query(spark, city_dir), r"\w*(Python|Pandas|Arrow|Cartesian|NestedLoop)\w*"
        )
        == 0
    )


def capture_materialized_plans(monkeypatch, module) -> list[str]:
    """Patch ``module.materialize`` to append each DataFrame's query plan to the returned list."""
    plans = []
    original_materialize = module.materialize
    monkeypatch.setattr(
        module,
        "materialize",
        lambda df: plans.append(get_query_plan(df)) or original_materialize(df),
    )
    return plans


def test_conflicting_duplicates_uses_two_scans_and_one_broadcast_join(spark, city_dir):
    with configured(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        conflicts_df = quality.conflicting_duplicates(spark, city_dir)
        assert [
            count_plan_operators(conflicts_df, operator)
            for operator in ("Scan", "BroadcastHashJoin", r"\w*Join")
        ] == [2, 1, 1]


def test_backtest_scores_all_folds_in_one_scan(spark, city_dir, monkeypatch):
    plans = capture_materialized_plans(monkeypatch, backtest)
    assert (
        backtest.backtest_monthly(
            read_clean_trips(spark, city_dir), ForestSettings(trees=5)
        ).count()
        > 3
    )
    [scoring_plan] = [plan for plan in plans if "ArrowEvalPython" in plan]
    assert [
        count_plan_operators(scoring_plan, operator)
        for operator in ("Scan", "ArrowEvalPython", "Exchange")
    ] == [1, 1, 0]


def test_largest_companies_are_scored_without_shuffle(spark, city_dir, monkeypatch):
    plans = capture_materialized_plans(monkeypatch, per_company)
    per_company.label_per_company(
        read_features(spark, city_dir), ForestSettings(trees=5)
    )
    [scoring_plan] = [plan for plan in plans if "evaluate(" in plan]
    assert (
        count_plan_operators(scoring_plan, "Scan parquet"),
        count_plan_operators(scoring_plan, "Exchange"),
    ) == (1, 0)
