"""Tests for table replacement, key indexing, compaction and repair, including failure recovery."""

import re
from datetime import date

import pytest
from pyspark.errors import PySparkException

from farelens.functions.trip import identity
from farelens.operators.windows import LoadWindow
from farelens.plans import compaction, loading
from farelens.plans.repair import removed_rows, repair
from farelens.schema import FEED_SCHEMA
from farelens.sources import key_index, paths
from farelens.sources.rewrite import read_for_update, overwrite_partitions
from farelens.sources.warehouse import Table, Warehouse
from farelens.streaming.corrections import upsert
from farelens.streaming.loading import insert_messages
from tests.building import (
    configured,
    list_data_files,
    make_dated_trips_df,
    make_df,
    make_message,
    get_query_plan,
    count_plan_operators,
    trip,
    values,
)

FIRST, SECOND = date(2023, 3, 1), date(2023, 3, 2)


def reopen_in_new_namespace(warehouse: Warehouse) -> Warehouse:
    """Open the same warehouse location in a new namespace with no registered tables."""
    return Warehouse.open(
        warehouse.spark.newSession(), f"{warehouse.namespace}_again", warehouse.location
    )


@pytest.mark.parametrize("partition_by", [None, "parity"])
def test_failed_replace_preserves_existing_rows(spark, warehouse, partition_by):
    table = warehouse.table("numbers", partition_by)
    numbers_df = spark.range(200).selectExpr("id", "int(id % 2) AS parity")
    table.replace(numbers_df)
    table.replace(table.read().filter("id < 100"))
    with pytest.raises(PySparkException, match="midway"):
        table.replace(numbers_df.filter("assert_true(id != 150, 'midway') IS NULL"))
    for table_handle in (
        table,
        reopen_in_new_namespace(warehouse).table("numbers", partition_by),
    ):
        assert values(table_handle.read(), "id") == list(range(100))
    assert values(table.replace(numbers_df.filter("id = 7")), "id") == [7]


def test_key_index_reads_only_matching_partitions_after_appends_and_upserts(
    spark, warehouse
):
    target = warehouse.raw_trips()
    target.append(
        make_dated_trips_df(
            spark, trip("old", "01-01 08:00"), trip("undated", None), trip("other")
        )
    )
    key_index.rebuild_key_index(target)
    target.append(make_dated_trips_df(spark, trip("later", "02-01 08:00")))
    upsert(
        make_df(
            spark, [make_message(1, "04-02 00:00", "old", "04-01 08:00")], FEED_SCHEMA
        ),
        target,
    )

    batch_df = make_df(
        spark, [trip("old"), trip("undated"), trip("later"), trip("new")]
    )
    for batch_rows in (4, 10**4, 10**9):
        matched_df = key_index.read_matching_partitions(
            reopen_in_new_namespace(warehouse).raw_trips(),
            batch_df,
            identity(),
            batch_rows,
        )
        assert values(matched_df, "unique_key") == ["later", "old", "undated"]


def test_indexed_load_skips_partitions_without_matching_keys(spark, warehouse):
    target = warehouse.raw_trips()
    target.append(
        make_dated_trips_df(
            spark, trip("moved", "01-01 08:00"), trip("unrelated", "01-02 08:00")
        )
    )
    key_index.rebuild_key_index(target)
    source_df = make_df(
        spark, [trip("moved"), trip("new"), trip(None), trip("april", "04-05 08:00")]
    )
    loading.load_window(source_df, FIRST, target)

    # Temporarily corrupt the file so that the backfills fail if they read it.
    [unrelated_file] = list_data_files(f"{target.location}/trip_date=2023-01-02")
    original_bytes = unrelated_file.read_bytes()
    unrelated_file.write_bytes(bytes(len(original_bytes)))
    for _ in range(2):
        loading.backfill(source_df, FIRST, date(2023, 4, 1), target)
    unrelated_file.write_bytes(original_bytes)
    expected = [("april", 4), ("moved", 1), ("new", 3), ("unrelated", 1), (None, 3)]
    assert values(target.read(), "unique_key", "month(trip_date)") == expected


def test_key_index_is_not_shuffled_and_small_batches_prune_buckets(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(key_index, "KEYS_PER_BUCKET", 10)
    target = warehouse.raw_trips()
    target.append(make_dated_trips_df(spark, *(trip(str(i)) for i in range(45))))
    key_index.rebuild_key_index(target)
    hashes_df = make_df(spark, [trip("7")]).selectExpr(
        f"xxhash64({identity()}) AS key_hash"
    )
    assert "SelectedBucketsCount: 1 out of 5" in get_query_plan(
        key_index.lookup_index_entries(target, hashes_df, 1)
    )
    with configured(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        large_lookup_df = key_index.lookup_index_entries(target, hashes_df, 10**9)
        shuffle_inputs = re.findall(
            r"\(\d+\) Exchange\nInput (.*)", get_query_plan(large_lookup_df)
        )
        assert shuffle_inputs and not any(
            "trip_date" in columns for columns in shuffle_inputs
        )
        assert (
            count_plan_operators(large_lookup_df, "Sort"),
            large_lookup_df.count(),
        ) == (0, 1)


@pytest.mark.parametrize("failing_write", [0, 1], ids=["keys", "trips"])
def test_insert_retry_after_failed_write_stores_rows_exactly_once(
    spark, warehouse, monkeypatch, failing_write
):
    target, writes = warehouse.raw_trips(), []
    batch_df = make_df(
        spark,
        [make_message(1, "03-01 09:00", "a"), make_message(2, "03-01 09:00", None)],
        FEED_SCHEMA,
    )

    def append_or_fail(table, df, original_append=Table.append):
        if len(writes) == failing_write:
            raise OSError("storage is down")
        writes.append(original_append(table, df))

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Table, "append", append_or_fail)
        insert_messages(batch_df, target)
    for _ in range(2):
        insert_messages(batch_df, target)
        assert values(target.read(), "message_id") == [1, 2]


def test_rewrite_recovers_from_failed_move_and_removes_staged_files(
    spark, warehouse, monkeypatch
):
    target, move_calls = warehouse.raw_trips(), []
    target.append(make_dated_trips_df(spark, trip("a"), trip("b", "03-02 08:00")))

    def fail_after_first_move(*args, original_move=paths.move):
        move_calls.append(args)
        if move_calls[0] is not args:
            raise OSError("storage is down")
        original_move(*args)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(paths, "move", fail_after_first_move)
        overwrite_partitions(
            target,
            [FIRST, SECOND, None],
            make_dated_trips_df(spark, trip("c"), trip("d", None)),
        )
    assert values(read_for_update(target), "unique_key") == ["c", "d"]
    assert list_data_files(warehouse.location) == list_data_files(target.location)


def test_large_partition_compaction_respects_file_limit_and_is_idempotent(
    spark, warehouse
):
    target = warehouse.raw_trips()
    for batch_id in range(6):
        target.append(
            make_dated_trips_df(
                spark,
                *(trip(f"{hash((batch_id, i)):x}") for i in range(2000)),
                trip("", None),
            )
        )
    expected_rows = values(target.read())
    partition_bytes = sum(
        file.stat().st_size
        for file in list_data_files(f"{target.location}/trip_date={FIRST}")
    )
    report_df = compaction.compact_days(target, file_bytes=partition_bytes * 6 // 10)
    assert [row[:2] for row in values(report_df)] == [(FIRST, 6), (None, 6)]
    assert (
        values(report_df, "files_after") in ([1, 1], [1, 2])
        and values(target.read()) == expected_rows
    )
    compacted_files = list_data_files(target.location)
    compaction.compact_days(target, file_bytes=partition_bytes * 6 // 10)
    assert list_data_files(target.location) == compacted_files


def test_compaction_aborts_if_rows_would_change(spark, warehouse, monkeypatch):
    target = warehouse.raw_trips()
    for _ in range(2):
        target.append(make_dated_trips_df(spark, trip("a")))
    monkeypatch.setattr(compaction, "_in_files", lambda df, *_: df.distinct())
    with pytest.raises(RuntimeError, match="2023-03-01"):
        compaction.compact_days(target)
    assert values(read_for_update(target), "unique_key") == ["a", "a"]


def test_repair_audits_removed_rows_and_preserves_unaffected_partitions(
    spark, warehouse
):
    target = warehouse.raw_trips()
    unchanged_trip = trip("sound", "03-05 08:00")
    target.append(
        make_dated_trips_df(
            spark,
            trip("gone"),
            trip("gone", None),
            trip("moved"),
            trip(None),
            unchanged_trip,
            unchanged_trip,
        )
    )
    source_df = make_df(
        spark,
        [
            trip("moved", "03-02 08:00"),
            trip("late", fare=30.0),
            trip("late", fare=20.0),
            unchanged_trip,
        ],
    )
    unaffected_files = list_data_files(f"{target.location}/trip_date=2023-03-05")

    assert repair(source_df, LoadWindow.opening(FIRST), target).count() == 3
    expected = [
        ("late", 1, 20),
        ("moved", 2, 10),
        ("sound", 5, 10),
        ("sound", 5, 10),
        (None, 1, 10),
    ]
    assert values(target.read(), "unique_key", "day(trip_date)", "fare") == expected
    audit_rows = values(removed_rows(target).read(), "unique_key", "finding")
    assert audit_rows == [("gone", "withdrawn")] * 2 + [("moved", "changed")]
    files = list_data_files(warehouse.location)
    assert unaffected_files < files
    assert (
        repair(source_df, LoadWindow.opening(FIRST), target).isEmpty()
        and list_data_files(warehouse.location) == files
    )
