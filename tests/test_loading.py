"""Tests for loading trips from the source table and from batch files."""

import logging
import math
from datetime import date

import pytest

from farelens.operators import quality
from farelens.operators.cleaning import conform_to_schema
from farelens.operators.merge import with_trip_date
from farelens.operators.windows import LoadWindow, monthly_windows
from farelens.plans import loading
from farelens.plans.file_loading import file_grades, load_files
from farelens.schema import BATCH_LINE_SCHEMA, TRIP_SCHEMA
from farelens.sources.dataset import Dataset
from farelens.sources.rewrite import PartitionRewrite
from farelens.sources.warehouse import Table
from farelens.streaming.loading import load_arriving_files
from farelens.streaming.replay import replay
from tests.building import make_batch_file, csv_line, make_df, trip, values
from tests.comparing import assert_same_rows

JANUARY, FEBRUARY, MARCH, JUNE = (date(2023, month, 1) for month in (1, 2, 3, 6))

SOURCE_TRIPS = [
    trip("a", "01-01 00:15"),
    trip("a", "01-01 00:15"),
    trip("b", "01-01 00:45", tips=None),
    trip("c", "03-02 23:00"),
    trip(None, "03-02 10:00"),
    trip("d", "07-01 12:00", trip_end_timestamp=None),
    trip("zero fare", "01-05 12:00", fare=0.0),
    trip("no start", None),
    trip("too late", "07-02 00:00"),
]


def test_windows_overlap_unless_calendar_months_are_requested():
    assert monthly_windows(FEBRUARY, MARCH) == [
        (FEBRUARY, date(2023, 3, 4)),
        (MARCH, date(2023, 4, 1)),
    ]
    assert [
        window.end for window in monthly_windows(date(2022, 12, 9), FEBRUARY, None)
    ] == [JANUARY, FEBRUARY, MARCH]


def test_conform_to_schema_casts_strings_to_declared_types(spark):
    trips_df = make_df(spark, [trip("a", tips=math.nan)])
    strings_df = trips_df.selectExpr(
        *(f"string({name})" for name in reversed(TRIP_SCHEMA))
    )
    assert_same_rows(
        conform_to_schema(strings_df), make_df(spark, [trip("a", tips=None)])
    )


def test_quality_gate_counts_null_and_nan_as_violations(spark):
    batch = [
        trip("a", fare=None),
        trip("a", fare=math.nan),
        trip(None, trip_miles=-1.0),
        trip(None, None),
    ]
    counts = quality.compute_quality_gate_counts(make_df(spark, batch)).first().asDict()
    assert counts == {"batch_rows": 4, "bad_fare": 2, "bad_miles": 1, "null_start": 1}


def test_load_reports_counts_and_drops_staging_table(spark, warehouse, caplog):
    warehouse.table("raw_taxi_trips_staging").replace(
        make_df(spark, [trip("left by a crash")])
    )
    report = loading.load_window(
        make_df(spark, SOURCE_TRIPS), JANUARY, warehouse.raw_trips()
    )
    assert report == loading.LoadReport(
        3, 2, 2, 2, dict.fromkeys(TRIP_SCHEMA, 0) | {"tips": 1}
    )
    assert "1 rows repeat a key" in caplog.text
    assert [table.name for table in spark.catalog.listTables(warehouse.namespace)] == [
        "raw_taxi_trips"
    ]


def test_empty_batch_fails_and_loads_nothing(spark, warehouse):
    with pytest.raises(loading.GateError, match="empty"):
        loading.load_window(
            make_df(spark, SOURCE_TRIPS), date(2023, 4, 1), warehouse.raw_trips()
        )
    assert warehouse.raw_trips().read().isEmpty()


def test_reload_inserts_only_null_key_trip(spark, warehouse):
    target = warehouse.raw_trips()
    loading.load_window(make_df(spark, SOURCE_TRIPS), MARCH, target)
    loading.load_window(
        make_df(spark, [trip("c", "03-20 08:00", fare=99.0), trip(None), trip(None)]),
        MARCH,
        target,
    )
    assert values(target.read(), "unique_key", "fare") == [
        ("c", 10.0),
        (None, 10.0),
        (None, 10.0),
    ]


def test_backfill_skips_failed_windows_and_reports_each_window(
    spark, warehouse, caplog
):
    caplog.set_level(logging.INFO, "farelens")
    gate_results = loading.backfill(
        make_df(spark, SOURCE_TRIPS), JANUARY, JUNE, warehouse.raw_trips()
    )
    assert [
        result.window.start.month for result in gate_results if result.problems
    ] == [4, 5]
    assert values(warehouse.raw_trips().read(), "unique_key") == [
        "a",
        "b",
        "c",
        "d",
        None,
        None,
    ]
    assert "Window 2023-03-01: 1 rows in" in caplog.text


def test_backfill_rerun_inserts_only_late_arriving_trips(spark, warehouse):
    for source_trips in (SOURCE_TRIPS, [*SOURCE_TRIPS, trip("late")]):
        loading.backfill(
            make_df(spark, source_trips), JANUARY, MARCH, warehouse.raw_trips()
        )
    assert values(warehouse.raw_trips().read(), "unique_key") == [
        "a",
        "b",
        "c",
        "late",
        None,
        None,
    ]


def test_backfill_matches_incremental_monthly_loads(spark, warehouse, awkward_dir):
    source_df = Dataset(spark, awkward_dir).source_trips()
    backfill_table = warehouse.raw_trips("at_once")
    incremental_table = warehouse.raw_trips("one_by_one")
    loading.backfill(source_df.repartition(5), JANUARY, MARCH, backfill_table)
    for month in (JANUARY, FEBRUARY, MARCH):
        loading.load_window(source_df, month, incremental_table)
    assert_same_rows(backfill_table.read(), incremental_table.read())


def test_resume_backfill_adds_no_duplicates_after_journal_write_failure(
    spark, warehouse, monkeypatch
):
    source_df = make_df(spark, SOURCE_TRIPS)
    windows = monthly_windows(JANUARY, MARCH)
    target = warehouse.raw_trips()
    journal = warehouse.table("journal")
    loading.resume_backfill(source_df, windows[:1], target, journal)

    def fail_on_journal_append(table, df, original_append=Table.append):
        if table == journal:
            raise OSError("storage is down")
        original_append(table, df)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Table, "append", fail_on_journal_append)
        loading.resume_backfill(source_df, windows, target, journal)

    assert [
        result.window
        for result in loading.resume_backfill(source_df, windows, target, journal)
    ] == windows[1:]
    assert (
        loading.resume_backfill(
            make_df(spark, [trip("late")]), windows, target, journal
        )
        == []
    )
    assert values(target.read(), "unique_key") == ["a", "b", "c", None, None]


@pytest.mark.parametrize(
    "load",
    [
        lambda spark, trips, target: loading.load_window(
            make_df(spark, trips), MARCH, target
        ),
        lambda spark, trips, target: loading.backfill(
            make_df(spark, trips), MARCH, MARCH, target
        ),
        lambda spark, trips, target: loading.backfill_incomplete_days(
            make_df(spark, trips), MARCH, MARCH, target
        ),
        lambda spark, trips, target: load_files(
            make_df(spark, make_batch_file(1, map(csv_line, trips)), BATCH_LINE_SCHEMA),
            target,
        ),
    ],
    ids=["window", "backfill", "catch-up", "files"],
)
def test_load_after_interrupted_partition_rewrite_loses_no_data(spark, warehouse, load):
    target = warehouse.raw_trips()
    target.append(with_trip_date(make_df(spark, [trip("a")])))
    PartitionRewrite.of(target).prepare([MARCH], target.read())
    target.clear_days([MARCH])

    load(spark, [trip("a", fare=99.0), trip("b")], target)
    PartitionRewrite.of(target).finish()
    assert values(target.read(), "unique_key", "fare") == [("a", 10.0), ("b", 10.0)]


def test_backfill_incomplete_days_skips_up_to_date_partitions(spark, warehouse):
    target = warehouse.raw_trips()
    last_day = date(2023, 3, 3)
    loading.load_windows(
        make_df(spark, [trip("a")]), [LoadWindow.opening(MARCH)], target
    )
    files_before = set(target.read().inputFiles())
    source_df = make_df(
        spark,
        [trip("a"), trip(None), trip("b", "03-02 08:00"), trip(None, "03-02 09:00")],
    )

    report_df = loading.backfill_incomplete_days(source_df, MARCH, last_day, target)
    expected = [(1, 2, 0, 1, "current"), (0, 2, 2, 2, "loaded"), (0, 0, 0, 0, "empty")]
    assert [row[1:] for row in values(report_df)] == expected
    assert {
        file for file in target.read().inputFiles() if "2023-03-01" in file
    } == files_before
    assert values(
        loading.backfill_incomplete_days(source_df, MARCH, last_day, target),
        "inserted_rows",
    ) == [0, 0, 0]


def test_load_files_is_idempotent_and_reports_failure_reasons(spark, warehouse, caplog):
    batch_lines = [
        *make_batch_file(
            1,
            [csv_line(trip("a", fare=fare)) for fare in (20.0, 5.0)]
            + [csv_line(trip(None))],
        ),
        *make_batch_file(2, []),
        # The second line is deliberately truncated.
        *make_batch_file(3, [csv_line(trip("b", fare=0.0)), "c,cab"]),
        *make_batch_file(4, [csv_line(trip("a")), csv_line(trip("b", trip_seconds=0))]),
    ]
    lines_df = make_df(spark, batch_lines, BATCH_LINE_SCHEMA)
    target = warehouse.raw_trips()
    for _ in range(2):
        gate_results_df = load_files(lines_df, target)
        assert values(target.read(), "unique_key", "fare", "batch_id") == [
            ("a", 20, 1),
            ("b", 10, 4),
            (None, 10, 1),
        ]
    assert values(gate_results_df, "batch_id", "reason") == [
        (1, None),
        (2, "empty"),
        (3, "malformed_lines,bad_fare"),
        (4, None),
    ]
    assert (
        "File 1: 1 lines repeat a key" in caplog.text
        and "File 2 is not loaded: empty" in caplog.text
    )


def test_backfill_interrupted_after_write_journals_only_earlier_windows(
    spark, warehouse
):
    target = warehouse.raw_trips()
    journal = warehouse.table("journal")

    def interrupt_on_march(window):
        if window.start == MARCH:
            raise InterruptedError

    with pytest.raises(InterruptedError):
        loading.resume_backfill(
            make_df(spark, SOURCE_TRIPS),
            monthly_windows(JANUARY, JUNE),
            target,
            journal,
            interrupt_on_march,
        )
    assert values(journal.read(), "window_start") == [JANUARY, FEBRUARY]
    assert set(values(target.read(), "window_start")) == {JANUARY, FEBRUARY, MARCH}


@pytest.mark.parametrize("streamed", [False, True])
def test_reports_all_warnings_and_failures_across_many_files(
    spark, warehouse, caplog, streamed
):
    duplicate_lines = [
        row
        for batch_id in range(150)
        for row in make_batch_file(batch_id, [csv_line(trip(f"k{batch_id}"))] * 2)
    ]
    invalid_lines = [
        row
        for batch_id in range(150, 180)
        for row in make_batch_file(batch_id, [csv_line(trip("free", fare=0.0))])
    ]
    lines_df = make_df(spark, duplicate_lines + invalid_lines, BATCH_LINE_SCHEMA)
    target = warehouse.raw_trips()
    if streamed:
        replay(
            lines_df,
            "batch_id",
            lambda stream_df: load_arriving_files(
                stream_df, target, warehouse.table("ledger")
            ),
        )
    else:
        load_files(lines_df, target)
    expected = [
        (batch_id, "warn", None) if batch_id < 150 else (batch_id, "fail", "bad_fare")
        for batch_id in range(180)
    ]
    assert (
        values(file_grades(target).read(), "batch_id", "verdict", "reason") == expected
    )
    assert (
        caplog.text.count("repeat a key"),
        caplog.text.count("is not loaded: bad_fare"),
    ) == (150, 30)
