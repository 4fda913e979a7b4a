"""Tests for reports and audits on small tables with hand-computed expected results."""

from datetime import date
from random import Random

import pytest

from farelens.queries import anomaly_reports, loading, quality, scoring, statistics
from tests import plain_forest
from tests.building import (
    at,
    make_batch_file,
    csv_line,
    make_message,
    trip,
    values,
    write_tables,
)

FEBRUARY = date(2023, 2, 1)
FIRST = date(2023, 3, 1)
SECOND = date(2023, 3, 2)

SOURCE_TRIPS = [
    trip("same"),
    trip("same"),
    trip("moved", tips=None),
    trip("moved", "03-02 08:00", fare=12.0),
    trip("late", company=None, payment_type="Dispute"),
    trip("free", fare=0.0),
    trip(None, "03-10 08:00"),
]
STORED_TRIPS = [
    trip("same"),
    trip("moved", fare=7.0),
    trip("gone", payment_type="Dispute"),
    trip(None, None),
]
FEED_MESSAGES = [
    make_message(1, "03-01 08:11", "a"),
    make_message(1, "03-01 08:11", "a"),
    make_message(2, "03-01 08:15", "b", payment_type="Dispute"),
    make_message(3, "03-03 00:00", "a", "03-02 08:00", trip_total=12.5),
]

# A single split that isolates trips with a fare more than two standard deviations above the mean.
HIGH_FARE_TREE_NODES = plain_forest.trees_to_rows(
    [{1: (0, 2.0, 256), 2: (-1, 0.0, 255), 3: (-1, 0.0, 1)}]
)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("by_hand"),
        taxi_trips=SOURCE_TRIPS,
        raw_taxi_trips=STORED_TRIPS,
        trip_feed=FEED_MESSAGES,
    )


@pytest.fixture(scope="module")
def one_dear_trip(tmp_path_factory):
    """Write a dataset with 24 fares of 10 and one outlier of 60 (mean 12, standard deviation 10)."""
    trips = [
        *(trip(str(i)) for i in range(24)),
        trip("dear", fare=60.0, trip_miles=4.0),
    ]
    return write_tables(
        tmp_path_factory.mktemp("dear"),
        raw_taxi_trips=trips,
        forest_nodes=HIGH_FARE_TREE_NODES,
    )


def test_null_profile(spark, folder):
    march_nulls_df = quality.null_profile(spark, folder).filter(
        "window_start = '2023-03-01' AND null_rows > 0"
    )
    assert values(march_nulls_df, "column_name", "batch_rows", "null_rows") == [
        (column, 4, 1) for column in ("company", "tips", "unique_key")
    ]


def test_load_counts(spark, folder):
    assert values(loading.load_counts(spark, folder))[1:3] == [
        (FEBRUARY, 5, 3, 2, 1, 5),
        (FIRST, 6, 4, 3, 1, 6),
    ]


def test_key_violations(spark, folder, tmp_path):
    duplicate_keys_dir = write_tables(
        tmp_path, raw_taxi_trips=[*map(trip, ["a", "a", "a", "A", None, None])]
    )
    assert values(quality.unique_key_violations(spark, duplicate_keys_dir)) == [
        ("a", 3)
    ]
    null_columns = values(quality.not_null_violations(spark, folder), "column_name")
    assert null_columns == ["trip_end_timestamp", "trip_start_timestamp", "unique_key"]


def test_conflicting_duplicates(spark, folder):
    conflicting_columns = "trip_start_timestamp,trip_end_timestamp,fare,tips"
    assert values(quality.conflicting_duplicates(spark, folder)) == [
        ("moved", 2, 2, conflicting_columns, FIRST, SECOND)
    ]


def test_reconciliation(spark, folder):
    assert values(quality.reconcile_source_and_raw(spark, folder)) == [
        ("gone", "withdrawn", 0, 1, None, 10.0),
        ("late", "missing", 1, 0, 10.0, None),
        ("moved", "changed", 2, 1, 12.0, 7.0),
    ]


def test_disputed_records(spark, folder):
    actual = values(
        quality.disputed_trip_records(spark, folder),
        "origin",
        "unique_key",
        "message_id",
    )
    assert actual == [
        ("raw_taxi_trips", "gone", None),
        ("taxi_trips", "late", None),
        ("trip_feed", "b", 2),
    ]


def test_inferred_types(spark, tmp_path):
    # Two fields in these synthetic lines are deliberately corrupted.
    lines = [
        csv_line(trip("a", tolls=None), fare="7", tips="none"),
        csv_line(trip("b", tolls=None), fare="8"),
    ]
    inferred_types_df = loading.infer_batch_types(
        spark, write_tables(tmp_path, trip_batch_lines=make_batch_file(1, lines))
    )
    drifted_or_empty = values(
        inferred_types_df.filter("drifted OR filled_fields = 0"),
        "column_name",
        "filled_fields",
        "inferred_type",
    )
    assert drifted_or_empty == [
        ("fare", 2, "bigint"),
        ("tips", 2, "string"),
        ("tolls", 0, "empty"),
    ]


def test_publishing_delays(spark, folder):
    assert values(quality.publishing_delays(spark, folder)) == [
        ("A", 2, 180, pytest.approx(297.6), 300)
    ]


def test_correction_impact(spark, folder):
    impact_df = quality.correction_impact(spark, folder)
    assert values(impact_df) == [
        (FIRST, 2, 20, 1, 10, -10),
        (SECOND, 0, 0, 1, 12.5, 12.5),
    ]


def test_contradictory_trips(spark, tmp_path):
    trips = [
        trip("sound"),
        trip("early", trip_end_timestamp=at("03-01 07:45")),
        trip("tip", tips=1.0),
        trip("b", fare=9.99),
    ]
    report_df = quality.contradictory_trips(
        spark, write_tables(tmp_path, raw_taxi_trips=trips)
    )
    assert values(report_df) == [("A", 4, 1, 1, 1, 1, 3)]


def test_model_input(spark, one_dear_trip):
    model_input_df = statistics.model_input(spark, one_dear_trip)
    assert values(model_input_df, "fare", "fare_zscore", "seconds_zscore") == [
        (10, -0.2, None)
    ] * 24 + [(60, 4.8, None)]
    assert len(model_input_df.columns) == 20 and not {"taxi_id", "tips"} & set(
        model_input_df.columns
    )


def test_route_anomaly_rates(spark, one_dear_trip):
    assert values(anomaly_reports.route_anomaly_rates(spark, one_dear_trip)) == [
        (8, 32, 25, 1, 0.04, 12, 24, 5, 15)
    ]


def test_injected_fraud_recall(spark, one_dear_trip):
    metrics_by_scenario = {
        row[:2]: row[2:]
        for row in values(scoring.planted_fraud_recall(spark, one_dear_trip))
    }
    assert metrics_by_scenario.pop(("fare", 5)) == (25, 24, 24, 1.0, 0.98)
    assert list(metrics_by_scenario.values()) == [(25, 24, 0, 0.0, 0.5)] * 5


def test_detects_drift_from_halved_fares_despite_meter_faults(spark, tmp_path):
    rng, trips = Random(1), []
    for month, fare_multiplier in (("01", 1.0), ("02", 1.0), ("03", 0.5)):
        for i in range(6000):
            miles = 0.01 if i % 100 == 0 else round(rng.uniform(1, 12), 2)
            fare = round(fare_multiplier * (rng.uniform(3, 6) + 2.25 * miles), 2)
            trips.append(trip(None, f"{month}-01 08:00", trip_miles=miles, fare=fare))
    drift_df = statistics.feature_drift(
        spark, write_tables(tmp_path, raw_taxi_trips=trips)
    )
    shifted_shares = dict(
        values(
            drift_df.filter("feature = 'fare_per_mile_zscore'"),
            "month(month_start)",
            "shifted_share",
        )
    )
    assert (
        shifted_shares[1] is None
        and shifted_shares[2] < 0.05
        and shifted_shares[3] > 0.5
    )
