"""The streaming jobs under repeated micro-batches, other batch boundaries, disorder and late redeliveries."""

from pathlib import Path

import pytest

from farelens.queries import streams, streams_sql
from farelens.schema import FEED_SCHEMA
from farelens.streaming.alerts import alert_on_fares
from farelens.streaming.messages import message_table
from farelens.streaming.replay import read_landing_stream, replay, run_available_now
from tests.building import make_df, make_message, values
from tests.comparing import assert_same_rows, run_sql

ORDER_DEPENDENT_JOBS = [
    streams.stream_load_trips,
    streams.stream_trips_summary,
    streams.stream_zscore_alerts,
]
ORDER_INDEPENDENT_JOBS = [
    streams.stream_upsert_corrections,
    streams.stream_score_trips,
    streams.stream_quality_monitor,
    streams.stream_freshness_gaps,
]


def run_with_batch_replay(folder: Path, instalments, job) -> None:
    """Run the job after each instalment. The second one's commit is lost, so Spark repeats that micro-batch."""
    for number, rows in enumerate(instalments):
        rows.write.parquet(str(folder / "landing"), mode="append")
        stream = rows.sparkSession.readStream.schema(rows.schema).parquet(
            str(folder / "landing")
        )
        run_available_now(job(stream), str(folder / "checkpoint"))
        if number == 1:
            (folder / "checkpoint" / "commits" / "1").unlink()
            (folder / "checkpoint" / "commits" / ".1.crc").unlink(missing_ok=True)


@pytest.fixture
def check(spark, awkward_dir, tmp_path, monkeypatch):
    """Checks a query's result when ``cut`` decides what arrives together."""

    def run(query, cut):
        monkeypatch.setattr(
            streams,
            "replay",
            lambda rows, _, job: run_with_batch_replay(tmp_path, cut(rows), job),
        )
        assert_same_rows(
            query(spark, awkward_dir),
            run_sql(getattr(streams_sql, query.__name__.upper()), awkward_dir),
        )

    return run


def split_into_three_batches(feed, number: str):
    numbered = feed.selectExpr("*", f"{number} AS third")
    return [numbered.filter(f"third = {third}").drop("third") for third in range(3)]


@pytest.mark.parametrize("query", ORDER_DEPENDENT_JOBS)
def test_an_ordered_feed_that_delivers_everything_again(check, query):
    def cut(feed):
        first, second, third = split_into_three_batches(
            feed, "ntile(3) OVER (ORDER BY publish_time, message_id) - 1"
        )
        return [first, second, third.union(first)]

    check(query, cut)


@pytest.mark.parametrize("query", ORDER_INDEPENDENT_JOBS)
def test_a_feed_in_disorder_with_copies_in_different_batches(check, query):
    check(
        query,
        lambda feed: split_into_three_batches(
            feed, "row_number() OVER (ORDER BY message_id) % 3"
        ),
    )


def test_batch_files_with_a_repeated_micro_batch(check):
    check(
        streams.stream_batch_files,
        lambda lines: split_into_three_batches(
            lines, "dense_rank() OVER (ORDER BY batch_id) DIV 3"
        ),
    )


def test_a_message_that_arrives_out_of_order_is_compared_with_all_that_arrived_before(
    spark, warehouse, tmp_path
):
    usual = [
        make_message(number, "03-02 10:00", "a", fare=fare)
        for number, fare in enumerate([9.0, 10.0, 11.0], start=10)
    ]
    delayed = [make_message(1, "03-01 10:00", "b", fare=50.0), usual[0]]
    alerts = message_table(warehouse, "alerts")
    instalments = [
        make_df(spark, rows, FEED_SCHEMA) for rows in (usual, delayed, delayed)
    ]
    run_with_batch_replay(
        tmp_path, instalments, lambda feed: alert_on_fares(feed, alerts)
    )
    assert values(alerts.read(), "message_id", "earlier_trips", "fare_zscore") == [
        (1, 3, 40.0)
    ]


@pytest.mark.parametrize(
    ("days", "expected"),
    [
        (range(1, 13), [[0, 1, 2, 3], [4, 5, 6, 7], [8, 9, 10, 11]]),
        ([1, 2, 2, 2, 2, 2], [[0], [1, 2, 3, 4, 5]]),
    ],
)
def test_a_replay_delivers_each_row_once_and_in_order(spark, days, expected):
    feed = make_df(
        spark,
        [
            make_message(number, f"03-{day:02} 00:00", "a")
            for number, day in enumerate(days)
        ],
        FEED_SCHEMA,
    )
    batches = []

    def record(stream):
        return stream.writeStream.foreachBatch(
            lambda batch, _: batches.append(values(batch, "message_id"))
        )

    replay(feed, "publish_time", record, instalments=3)
    assert batches == expected


@pytest.mark.parametrize(
    "query", [streams.stream_load_trips, streams.stream_freshness_gaps]
)
def test_a_limit_on_bytes_makes_more_micro_batches_and_the_same_result(
    spark, city_dir, monkeypatch, query
):
    in_two, runs = query(spark, city_dir), []
    limit = Path(city_dir, "trip_feed.parquet").stat().st_size // 10 + 1

    def replay_in_ten(rows, order, job):
        replay(
            rows,
            order,
            lambda stream: runs.append(stream) or job(stream),
            bytes_per_trigger=limit,
        )

    monkeypatch.setattr(streams, "replay", replay_in_ten)
    assert_same_rows(query(spark, city_dir), in_two)
    assert len(runs) == 10


def test_landed_files_beyond_the_limit_wait_for_later_triggers(spark, tmp_path):
    for number in range(3):
        spark.range(number, number + 1, 1, 1).write.parquet(
            str(tmp_path / "landing"), mode="append"
        )
    batches = []
    stream = read_landing_stream(
        spark, str(tmp_path / "landing"), "id bigint", bytes_per_trigger=1
    )
    run_available_now(
        stream.writeStream.foreachBatch(lambda batch, _: batches.append(values(batch))),
        str(tmp_path / "state"),
    )
    assert batches == [[0], [1], [2]]
