"""CLI integration tests that run jobs in sequence against a single warehouse."""

import shutil
from pathlib import Path
from typing import get_args
from urllib.parse import urlparse

import pytest

from farelens.cli import StreamJobName, main
from farelens.operators.merge import with_trip_date
from farelens.plans.refresh import REPORTS
from farelens.schema import FEED_SCHEMA, TRIP_SCHEMA
from farelens.sources.csv import read_csv
from farelens.streaming.monitors import hourly_quality, quality_increments_table
from tests.building import (
    csv_line,
    list_data_files,
    make_df,
    make_message,
    trip,
    values,
    write_tables,
)


@pytest.fixture
def run(spark, warehouse):
    common_args = [
        "--warehouse",
        warehouse.location,
        "--namespace",
        warehouse.namespace,
    ]
    return lambda *args: main([*common_args, *map(str, args)])


def test_end_to_end_from_source_to_reports(run, warehouse, awkward_dir):
    source_args = ("--source", f"{awkward_dir}/taxi_trips.parquet")
    assert run("load", *source_args, "--first-day", "2023-04-01") == 1
    assert (
        run(
            "backfill",
            *source_args,
            "--first-month",
            "2023-01-01",
            "--last-month",
            "2023-03-01",
        )
        == 0
    )
    assert (
        run(
            "catch-up",
            *source_args,
            "--first-day",
            "2023-06-29",
            "--last-day",
            "2023-06-30",
        )
        == 0
    )
    assert run("compact", "--first-day", "2023-03-01", "--last-day", "2023-03-31") == 0
    assert [run(command) for command in ("build-marts", "detect", "write-reports")] == [
        0,
        0,
        0,
    ]

    trip_count = warehouse.table("clean_trips").read().count()
    for report_name in set(REPORTS) - {"top_companies", "top_anomaly_companies"}:
        report_df = warehouse.table(report_name).read()
        assert (
            report_df.selectExpr(
                f"sum({'trips' if 'trips' in report_df.columns else 'total_trips'})"
            ).first()[0]
            == trip_count
        )


def test_checks_pass_on_valid_data_and_fail_on_duplicate_keys_or_stale_data(
    run, spark, warehouse
):
    warehouse.raw_trips().append(
        with_trip_date(make_df(spark, [trip("a"), trip("b", company=None)]))
    )
    assert [run(command) for command in ("build-marts", "check-keys")] == [0, 0]
    as_of_timestamps = (
        "2023-03-04T08:00",
        "2023-03-04T09:00+01:00",
        "2023-03-04T08:01",
    )
    assert [run("check-freshness", "--as-of", as_of) for as_of in as_of_timestamps] == [
        0,
        0,
        1,
    ]

    warehouse.raw_trips().append(with_trip_date(make_df(spark, [trip("a")])))
    assert run("check-keys") == 1
    failed_checks_df = warehouse.table("key_tests").read().filter("NOT passed")
    assert values(failed_checks_df, "table_name", "test_name", "failures") == [
        ("raw_taxi_trips", "unique", 1)
    ]


def test_export_contains_only_valid_trips_in_load_window(
    run, spark, warehouse, tmp_path
):
    write_tables(
        tmp_path,
        taxi_trips=[trip("a"), trip("free", fare=0.0), trip("later", "04-01 00:00")],
    )
    assert (
        run(
            "export",
            "--source",
            tmp_path / "taxi_trips.parquet",
            "--first-day",
            "2023-03-01",
        )
        == 0
    )
    assert values(
        read_csv(spark, f"{warehouse.location}/exports/2023-03-01/trip_batch.csv"),
        "unique_key",
    ) == ["a"]


@pytest.mark.parametrize(
    "setting", ["--trees=0", "--sample-size=1", "--seed=-1", "--contamination-pct=51"]
)
def test_rejects_invalid_forest_settings(run, setting):
    with pytest.raises(SystemExit, match="2"):
        run("detect", setting)


def test_loads_csv_files_from_directory(run, warehouse, tmp_path):
    for batch_id, fare in ((1, 10.0), (2, 0.0)):
        (tmp_path / f"batch-{batch_id}.csv").write_text(
            f"{','.join(TRIP_SCHEMA)}\n{csv_line(trip(f'k{batch_id}', fare=fare))}\n"
        )
    assert run("load-files", "--folder", tmp_path) == 0
    assert values(warehouse.table("file_grades").read(), "batch_id", "reason") == [
        (1, None),
        (2, "bad_fare"),
    ]
    assert values(
        warehouse.raw_trips().read(), "unique_key", "batch_id", "line_no"
    ) == [("k1", 1, 2)]


@pytest.mark.parametrize("job", sorted(set(get_args(StreamJobName)) - {"score"}))
def test_stream_exits_successfully_with_no_input(run, tmp_path, job):
    assert run("stream", "--job", job, "--landing", tmp_path) == 0


def test_streams_resume_after_table_compaction(run, spark, warehouse, tmp_path):
    def ingest_messages(*messages):
        make_df(spark, list(messages), FEED_SCHEMA).coalesce(1).write.parquet(
            str(tmp_path), mode="append"
        )
        assert [
            run("stream", "--job", job, "--landing", tmp_path)
            for job in ("quality", "gaps")
        ] == [0, 0]

    assert run("compact-streams") == 0
    initial_messages = [make_message(i, f"03-01 09:0{i}", "a") for i in range(3)]
    for message in initial_messages:
        ingest_messages(message)
    assert run("compact-streams") == 0
    increments_table = quality_increments_table(warehouse)
    assert values(increments_table.read(), "epoch", "messages") == [(1, 2), (2, 1)]
    assert len(list_data_files(increments_table.beside("receipts").location)) == 1
    assert warehouse.table("feed_activity").read().count() == 1

    # Delete the last micro-batch's checkpoint commit so the monitor replays it.
    for commit_file in Path(
        urlparse(warehouse.location).path, "_checkpoints/quality/commits"
    ).glob("*2*"):
        commit_file.unlink()
    ingest_messages(initial_messages[0], make_message(3, "03-03 09:02", "b"))
    assert run("stream", "--job", "quality", "--landing", tmp_path) == 0
    assert values(
        hourly_quality(increments_table.read()), "deliveries", "messages"
    ) == [(1, 1), (4, 3)]
    assert values(warehouse.table("feed_gaps").read(), "silent_seconds") == [
        2 * 24 * 3600
    ]


def test_registered_model_scores_feed(run, warehouse, awkward_dir, tmp_path):
    shutil.copy(f"{awkward_dir}/trip_feed.parquet", tmp_path)
    assert run("stream", "--job", "load", "--landing", tmp_path) == 0
    assert run("retrain", "--version", 1) == 0
    assert run("stream", "--job", "score", "--landing", tmp_path) == 0
    assert (
        warehouse.table("scored_messages").read().filter("is_anomaly = 1").count() > 0
    )


def test_batch_scoring_uses_training_settings(run, spark, warehouse):
    trips = [trip(str(i), fare=1.1**i, trip_miles=i + 1.0) for i in range(41)]
    warehouse.raw_trips().append(with_trip_date(make_df(spark, trips)))
    assert run("retrain", "--version", 7, "--trees", 30, "--contamination-pct", 25) == 0
    assert run("score", "--first-day", "2023-03-01", "--last-day", "2023-03-01") == 0
    assert values(
        warehouse.table("forest_nodes").read(), "count(DISTINCT tree_id)"
    ) == [30]
    assert values(
        warehouse.table("scored_trips").read(), "max(model_version)", "sum(is_anomaly)"
    ) == [(7, 10)]


def test_runs_query_by_name(run, warehouse, awkward_dir):
    assert run("query", "--name", "top_companies", "--data", awkward_dir) == 0
    assert warehouse.table("top_companies_result").read().count() == 10
    with pytest.raises(LookupError, match="top_companies"):
        run("query", "--name", "no_such_query", "--data", awkward_dir)
