"""Tests for exporting load windows as CSV and loading those exports."""

from datetime import date

import pytest

from farelens.operators.windows import monthly_windows
from farelens.plans.exports import export_windows, load_exports
from farelens.plans.file_loading import load_files
from farelens.schema import TRIP_SCHEMA
from farelens.sources.batch_lines import read_batch_lines
from tests.building import csv_line, make_df, trip, values

WINDOWS = monthly_windows(date(2023, 1, 1), date(2023, 5, 1))


def test_export_round_trips_with_one_or_multiple_part_files(spark, warehouse, tmp_path):
    source_df = make_df(
        spark, [trip(f"k{i}", company='B, "C"') for i in range(9)]
    ).coalesce(1)
    for num_parts in (1, 3):
        export_dir = tmp_path / f"in{num_parts}"
        target = warehouse.raw_trips(f"from_{num_parts}")
        export_windows(source_df, WINDOWS[2:3], str(export_dir), fewest_files=num_parts)
        assert len(list(export_dir.rglob("part-*.csv"))) == num_parts
        load_files(read_batch_lines(spark, str(export_dir)), target)
        assert values(target.read(), *TRIP_SCHEMA) == values(source_df)
        assert values(target.read(), "batch_id", "line_no") == [
            (20230301, line_no) for line_no in range(2, 11)
        ]


def test_rejects_unrelated_files_with_same_batch_id(spark, tmp_path):
    for name in ("trips-2023-03-01.csv", "trips-2023-04-01.csv", "north-7.csv"):
        (tmp_path / name).write_text("header\n")
    assert values(read_batch_lines(spark, str(tmp_path)), "batch_id") == [
        7,
        20230301,
        20230401,
    ]
    (tmp_path / "south-007.csv").write_text("header\n")
    with pytest.raises(
        ValueError, match="north-7.csv and .*south-007.csv both have the batch number 7"
    ):
        read_batch_lines(spark, str(tmp_path))


def test_exports_are_validated_and_recorded_and_rerun_skips_loaded_windows(
    spark, warehouse, tmp_path, caplog
):
    trips = [
        trip("a", "02-10 08:00", company="two\nlines"),
        trip("a", "02-11 08:00"),
        trip("b", "03-10 08:00"),
    ]
    source_df = make_df(spark, [*trips, trip(None, "04-10 08:00", company="")])
    target = warehouse.raw_trips()
    progress = warehouse.table("progress")
    export_windows(source_df, WINDOWS[:4], str(tmp_path))
    # Deliberately add a part file with a malformed fare to the March export.
    malformed_csv = f"{','.join(TRIP_SCHEMA)}\n{csv_line(trip('c'), fare='ten')}\n"
    (tmp_path / "2023-03-01" / "trip_batch.csv" / "part-9.csv").write_text(
        malformed_csv
    )

    assert load_exports(str(tmp_path), WINDOWS, target, progress) == WINDOWS[::2]
    assert values(
        progress.read(), "month(window_start)", "reason", "batch_rows", "inserted_rows"
    ) == [
        (1, "empty", 0, 0),
        (2, None, 2, 1),
        (3, "malformed_lines", 2, 0),
        (4, None, 1, 1),
        (5, "missing", 0, 0),
    ]
    assert "2023-02-01: 1 rows repeat a key" in caplog.text

    export_windows(source_df, WINDOWS[2:3], str(tmp_path))
    assert load_exports(str(tmp_path), WINDOWS[1:4], target, progress) == []
    assert values(target.read(), "unique_key", "company") == [
        ("a", "two\nlines"),
        ("b", "A"),
        (None, None),
    ]
    assert progress.read().count() == 6
