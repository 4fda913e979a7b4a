"""Tests that joins return the same rows below and above their broadcast thresholds."""

from collections import Counter

import pytest

from farelens.frames import aggregate
from farelens.operators import joins
from farelens.queries import (
    loading,
    loading_sql,
    quality,
    quality_sql,
    statistics,
    statistics_sql,
    streams,
    streams_sql,
)
from tests.building import configured, values
from tests.comparing import assert_same_rows, run_sql


@pytest.fixture
def tiny_limits(spark, monkeypatch):
    """Lower the library's broadcast thresholds so small inputs exceed them, and disable Spark's auto-broadcast."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_GROUPS", 2)
    monkeypatch.setattr(joins, "MAX_BROADCAST_HASHES", 0)
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEY_BYTES", 0)
    with configured(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield


@pytest.fixture(params=["broadcast", "shuffled"])
def rows(spark, request):
    if request.param == "shuffled":
        request.getfixturevalue("tiny_limits")
    return spark.range(90).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id % 10) END AS key"
    )


def test_join_group_summary_matches_rows_on_group_key(rows):
    summary_df = aggregate(rows, "key", members="count(*)").filter("NOT key <=> '1'")
    expected = [(i, 3 if i % 3 == 1 else 30) for i in range(90) if i % 30 != 1]
    assert (
        values(
            joins.join_group_summary(rows, summary_df, ["key"], "members"),
            "id",
            "members",
        )
        == expected
    )


def test_hot_keys_are_not_shuffled(spark, tiny_limits, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_GROUPS", 10)
    key_expr = "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id) END AS key"
    df = spark.range(0, 9000, 1, 30).selectExpr(key_expr)
    with configured(spark, "spark.sql.adaptive.enabled", "false"):
        joined_df = joins.join_group_summary(
            df, aggregate(df, "key", members="count(*)"), ["key"], "members"
        )
        assert Counter(values(joined_df, "members")) == {1: 3000, 3000: 6000}
        assert max(Counter(values(joined_df, "spark_partition_id()")).values()) < 500


@pytest.mark.parametrize("size", [2, 50], ids=["few", "many"])
def test_materialized_summary_is_computed_once(spark, tiny_limits, size):
    rows_processed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_processed.add(batch.num_rows)
            yield batch

    df = spark.range(size)
    summary = joins.pin(
        aggregate(df.mapInArrow(count_rows, df.schema), "id", members="count(*)")
    )
    assert (
        values(joins.join_group_summary(df, summary, ["id"], "members"), "members")
        == [1] * size
    )
    assert rows_processed.value == size


def test_anti_join_keeps_null_keys(spark, rows):
    excluded_keys_df = spark.sql(
        "SELECT explode(array('hot', '1', 'absent', NULL)) AS key"
    )
    expected = [i for i in range(90) if i % 3 and i % 30 != 1]
    assert values(joins.anti_join(rows, excluded_keys_df, "key"), "id") == expected


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (loading.monthly_load, loading_sql.MONTHLY_LOAD),
        (loading.load_batch_files, loading_sql.LOAD_BATCH_FILES),
        (quality.conflicting_duplicates, quality_sql.CONFLICTING_DUPLICATES),
        (quality.publishing_delays, quality_sql.PUBLISHING_DELAYS),
        (statistics.route_zscore_outliers, statistics_sql.ROUTE_ZSCORE_OUTLIERS),
        (streams.stream_upsert_corrections, streams_sql.STREAM_UPSERT_CORRECTIONS),
        (streams.stream_zscore_alerts, streams_sql.STREAM_ZSCORE_ALERTS),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_queries_match_reference_sql_above_broadcast_thresholds(
    spark, awkward_dir, tiny_limits, query, statement
):
    assert_same_rows(query(spark, awkward_dir), run_sql(statement, awkward_dir))


def test_salted_join_distributes_hot_key_and_keeps_all_matching_rows(spark):
    df = spark.range(30_000).selectExpr("id", "if(id < 20000, -1, id) AS key")
    summary_df = aggregate(df, "key", size="count(*)").filter("key < 25000")
    with configured(spark, "spark.sql.adaptive.enabled", "false"):
        joined_df = joins.salted_join(df, summary_df, "key", "size", "id")
        with configured(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
            actual = values(joined_df, "id", "size", "spark_partition_id()")
    assert [row[:2] for row in actual] == [
        (i, 20_000 if i < 20_000 else 1) for i in range(25_000)
    ]
    assert max(Counter(row[2] for row in actual).values()) < 8_000


@pytest.mark.parametrize(
    ("words", "most_suspects"), [(joins.FILTER_WORDS, 1010), (2, 5000)]
)
def test_bloom_filter_has_no_false_negatives_at_any_size(
    spark, monkeypatch, words, most_suspects
):
    monkeypatch.setattr(joins, "FILTER_WORDS", words)
    candidate_ids, unmatched_ids = map(
        values,
        joins.split_by_keys(spark.range(5000), spark.range(1000), "nullif(id, 0)"),
    )
    assert (
        candidate_ids[:1000] == list(range(1000))
        and len(candidate_ids) <= most_suspects
    )
    assert sorted(candidate_ids + unmatched_ids) == list(range(5000))
